"""Exact co-occurrence pairs of group members, for data with groups too large to self-join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr, monotonically_increasing_id

from linkloom.functions.objects import collect_sorted
from linkloom.operators.joins import skew_aware_join
from linkloom.operators.ranking import top_n_per_key, with_surrogate_keys
from linkloom.scratch import materialize

BLOCK_SIZE = 200
# Each group in a member's suffix costs one join. A shorter suffix only produces more candidate pairs.
MAX_SUFFIX_LENGTH = 3


def generate_blocked_pairs(
    memberships: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Generate each group's member pairs ``a`` < ``b``, with ``group_size``, from distinct (group, member) rows.

    Use this when every pair is needed. Large groups are split into blocks, and each pair of blocks forms
    a separate tile, so no task holds a whole large group or generates more than one tile's pairs at a time.
    Extra columns must be constant within a group and are passed through. If ``group_size`` is among them,
    it is not recomputed. It may be an overestimate, which only produces more tiles.
    """
    passthrough_cols = [
        "group_size",
        *(
            name
            for name in memberships.columns
            if name not in ("group", "member", "group_size")
        ),
    ]
    with_sizes = (
        memberships
        if "group_size" in memberships.columns
        else skew_aware_join(memberships, _get_shared_group_sizes(memberships), "group")
    )
    num_blocks_expr = f"((group_size + {block_size} - 1) DIV {block_size})"
    replicated = with_sizes.selectExpr(
        "*",
        f"pmod(xxhash64(member), {num_blocks_expr}) AS block",
        f"explode(sequence(0, {num_blocks_expr} - 1)) AS other",
    ).selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
    # Set the partition count explicitly, or AQE would coalesce partitions based on their size before the explode.
    num_partitions = int(
        memberships.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiles = (
        replicated.repartition(num_partitions, "group", "low", "high")
        .groupBy("group", "low", "high", *passthrough_cols)
        .agg(
            expr("collect_list(member) FILTER (WHERE block = low) AS lows"),
            expr("collect_list(member) FILTER (WHERE block = high) AS highs"),
        )
    )
    return (
        tiles.selectExpr(
            *passthrough_cols, "low < high AS apart", "highs", "explode(lows) AS one"
        )
        .selectExpr(*passthrough_cols, "apart", "one", "explode(highs) AS another")
        .filter("apart OR one < another")
        .selectExpr(
            "least(one, another) AS a", "greatest(one, another) AS b", *passthrough_cols
        )
    )


def find_frequent_pairs(
    memberships: DataFrame, at_least: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find member pairs ``a`` < ``b`` that share ``at_least`` groups, from distinct (group, member) rows.

    Returns a, b, together, and each member's group count as groups_a and groups_b. ``memberships`` is
    read twice in one query plan, so it should be materialized or end in a shuffle, such as ``distinct``.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each member's largest groups, up to
    ``at_least - 1`` of them, form a suffix that is excluded from candidate generation, so very large groups
    are not expanded into pairs. A qualifying pair is still found through its smallest shared group.
    The suffix groups are then checked for each candidate pair.
    """
    if at_least < 1:
        raise ValueError(f"at_least must be 1 or more, not {at_least}")
    suffix_length = min(at_least - 1, MAX_SUFFIX_LENGTH)
    with_sizes = materialize(_with_group_sizes(memberships))
    shared_memberships = with_sizes.filter("group IS NOT NULL")
    members = with_surrogate_keys(
        _summarize_members(with_sizes, shared_memberships, suffix_length), "code"
    )
    eligible_members = members.filter(f"groups >= {at_least}")
    suffix_cols = [f"held_{i}" for i in range(suffix_length)]
    # Members are ordered by prefix boundary, so the prefix of ``a`` ends first. Any shared group that is
    # not in both prefixes is therefore in the suffix of ``a``, and in either the suffix or the prefix of ``b``.
    suffix_exprs = [
        "get(held, 0).group_size AS cut",
        *(f"get(held, {i}).group AS held_{i}" for i in range(suffix_length)),
    ]
    prefixes = (
        skew_aware_join(shared_memberships, eligible_members, "member")
        .filter("held IS NULL OR struct(group_size, group) < held[0]")
        .selectExpr(
            "group", f"struct({', '.join(suffix_exprs)}, code) AS member", "group_size"
        )
    )
    suffix_overlap_expr = (
        " + ".join(
            f"int(a.{a_col} = b.{b_col})"
            for a_col in suffix_cols
            for b_col in suffix_cols
        )
        or "0"
    )
    pairs = (
        generate_blocked_pairs(
            _adjust_prefix_group_sizes(prefixes, members, block_size), block_size
        )
        .selectExpr(
            "a.code AS a",
            "b.code AS b",
            *(f"a.{suffix_col}" for suffix_col in suffix_cols),
            f"{suffix_overlap_expr} AS both_held",
        )
        .groupBy("a", "b", *suffix_cols)
        .agg(expr("count(*) + max(both_held) AS together"))
    )
    for num_checked, suffix_col in enumerate(suffix_cols):
        candidates = pairs.filter(
            f"together + {suffix_length - num_checked} >= {at_least}"
        )
        prefix_lookup = prefixes.selectExpr(
            "member.code AS b", f"group AS {suffix_col}", "1 AS found"
        )
        pairs = skew_aware_join(
            candidates, prefix_lookup, ["b", suffix_col], "left"
        ).selectExpr(
            f"* EXCEPT (together, found, {suffix_col})",
            "together + coalesce(found, 0) AS together",
        )
    return _decode_pairs(pairs.filter(f"together >= {at_least}"), eligible_members)


def _with_group_sizes(memberships: DataFrame) -> DataFrame:
    """Add ``group_size`` and replace ``group`` with an integer id. Both are null for single-member groups."""
    # Sort so that a retried task assigns the same ids.
    sizes = _get_shared_group_sizes(memberships).sortWithinPartitions("group")
    groups = sizes.withColumn("code", monotonically_increasing_id())
    return skew_aware_join(memberships, groups, "group", "left").selectExpr(
        "code AS group", "member", "group_size"
    )


def _summarize_members(
    memberships: DataFrame, shared_memberships: DataFrame, suffix_length: int
) -> DataFrame:
    """Return each member's group count (``groups``) and largest shared groups in ascending order (``held``)."""
    group_counts = memberships.groupBy("member").agg(count("*").alias("groups"))
    largest_groups = top_n_per_key(
        shared_memberships,
        ["member"],
        [desc("group_size"), desc("group")],
        suffix_length,
    )
    suffixes = group_counts.join(
        largest_groups.selectExpr("member", "struct(group_size, group) AS held"),
        "member",
        "left",
    )
    return suffixes.groupBy("member", "groups").agg(
        collect_sorted("held").alias("held")
    )


def _adjust_prefix_group_sizes(
    prefixes: DataFrame, members: DataFrame, block_size: int
) -> DataFrame:
    """Subtract suffix memberships from ``group_size`` where that could reduce the group's block count."""
    large_suffix_groups = members.selectExpr("inline(held)").filter(
        f"group_size > {block_size}"
    )
    suffix_counts = materialize(
        large_suffix_groups.groupBy("group").agg(count("*").alias("holders"))
    )
    return skew_aware_join(prefixes, suffix_counts, "group", "left").selectExpr(
        "group", "member", "group_size - coalesce(holders, 0) AS group_size"
    )


def _decode_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs = skew_aware_join(
            pairs,
            members.selectExpr(
                f"code AS {side}", f"struct(member, groups) AS of_{side}"
            ),
            side,
        )
    ordered = pairs.selectExpr(
        "least(of_a, of_b) AS a", "greatest(of_a, of_b) AS b", "together"
    )
    return ordered.selectExpr(
        "a.member AS a",
        "b.member AS b",
        "together",
        "a.groups AS groups_a",
        "b.groups AS groups_b",
    )


def _get_shared_group_sizes(memberships: DataFrame) -> DataFrame:
    return (
        memberships.groupBy("group")
        .agg(count("*").alias("group_size"))
        .filter("group_size > 1")
    )
