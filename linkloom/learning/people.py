"""Entity resolution for individuals recorded under multiple keys.

A name match alone is weak evidence, because different people often share a name. Two keys form a
candidate pair when they have compatible names and share a blocking key: a country, an institution or
a MinHash value of their collaborator set. Each key is compared only with the first key that has the
same name and blocking key, which keeps the cost linear however many people share a name. Candidate
pairs are then scored on all evidence, and accepted matches are clustered by connected components.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace

from linkloom.functions.text import strip_accents, words
from linkloom.model import DOCUMENT_ID, Tables
from linkloom.operators.components import connected_components
from linkloom.operators.joins import skew_aware_join, union_by_name
from linkloom.operators.ranking import with_surrogate_keys
from linkloom.plans.affiliations import INSTITUTION_KEY, PERSON_KEY, get_affiliations
from linkloom.plans.links import keyed_contributions
from linkloom.scratch import materialize

MINHASH_SLOTS = 32
# A collaborator with this many resources gets half the weight of one with very few.
PROLIFIC_THRESHOLD = 50
MIN_MATCH_SCORE = 2.0

# Each signal's contribution to the match score. A shared country with no negative evidence just meets the threshold.
EVIDENCE_WEIGHTS = {
    "same_country": 2.0,
    "other_country": -3.0,
    "same_institution": 1.5,
    "separate_circles": -1.0,
    "close_circles": 4.0,
}
# Fraction of MinHash slots that must match for the full "close_circles" weight; fewer matches get partial weight.
COLLABORATOR_SIMILARITY_THRESHOLD = 0.125


def match_individuals(tables: Tables, min_score: float = MIN_MATCH_SCORE) -> DataFrame:
    """Return the keys of duplicated individuals: uuid_individual, fullname, merge_into, key_count and score.

    ``merge_into`` is the person's smallest key. ``score`` is the key's highest match score.
    """
    names = materialize(_find_ambiguous_names(tables))
    ambiguous_people = with_surrogate_keys(
        names.groupBy(PERSON_KEY).agg(F.min("fullname").alias("fullname")), "node"
    )
    nodes = ambiguous_people.select(PERSON_KEY, "node")
    attributes = materialize(_extract_attributes(tables, nodes))
    signatures = materialize(
        _build_collaborator_signatures(keyed_contributions(tables), nodes)
    )
    node_names = materialize(
        skew_aware_join(names, nodes, PERSON_KEY)
        .select("node", "family", "initial", "given")
        .distinct()
    )
    blocking_keys = union_by_name(
        [attributes, materialize(_collaborator_blocking_keys(signatures, node_names))]
    )
    scored_pairs = _score_candidates(
        materialize(_generate_candidate_pairs(node_names, blocking_keys)),
        attributes,
        signatures,
    )
    matches = materialize(scored_pairs.filter(col("score") >= min_score))

    endpoints = matches.selectExpr("explode(array(source, target)) AS node", "score")
    best_scores = endpoints.groupBy("node").agg(F.max("score").alias("score"))
    matched_keys = ambiguous_people.join(connected_components(matches), "node").join(
        best_scores, "node"
    )
    clusters = matched_keys.groupBy("component").agg(
        F.min(PERSON_KEY).alias("merge_into"), count("*").alias("key_count")
    )
    return skew_aware_join(matched_keys, clusters, "component").select(
        PERSON_KEY, "fullname", "merge_into", "key_count", "score"
    )


def _find_ambiguous_names(tables: Tables) -> DataFrame:
    """Return parsed names that share a family name and initial with another key. ``given`` is null for an initial.

    Ignores case, accents, apostrophes, parenthesized notes, middle names and "family, given" ordering.
    """
    cleaned_name = regexp_replace(strip_accents("fullname"), r"\([^()]*+\)|['’]", "")
    name_parts = words(regexp_replace(cleaned_name, r"(?s)\A([^,]*+),(.*)", "$2 $1"))
    people = (
        tables["individual"]
        .filter(f"{PERSON_KEY} != ''")
        .select(PERSON_KEY, "fullname")
        .distinct()
    )
    parsed = materialize(people.withColumn("parts", name_parts))
    names = parsed.filter("size(parts) > 1").selectExpr(
        PERSON_KEY,
        "fullname",
        "element_at(parts, -1) AS family",
        "left(parts[0], 1) AS initial",
        "nullif(parts[0], initial) AS given",
    )
    blocks = names.groupBy("family", "initial").agg(
        F.expr(f"min({PERSON_KEY}) < max({PERSON_KEY}) AS is_shared")
    )
    return skew_aware_join(
        names, blocks.filter("is_shared"), ["family", "initial"], "left_semi"
    )


def _extract_attributes(tables: Tables, nodes: DataFrame) -> DataFrame:
    """Return each node's countries and institutions as distinct (node, kind, clue) rows."""
    attributes = union_by_name(
        [
            tables["individual"].selectExpr(
                PERSON_KEY, "'country' AS kind", "upper(trim(country)) AS clue"
            ),
            get_affiliations(tables).selectExpr(
                PERSON_KEY, "'institution' AS kind", f"{INSTITUTION_KEY} AS clue"
            ),
        ]
    )
    return (
        skew_aware_join(attributes.filter("clue != ''"), nodes, PERSON_KEY)
        .drop(PERSON_KEY)
        .distinct()
    )


def _build_collaborator_signatures(
    contributions: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Build a weighted MinHash signature of each node's collaborators, as (node, slots) rows.

    The fraction of matching slots estimates the similarity of two collaborator sets. Per-resource signatures
    are merged into per-person ones, which avoids enumerating all co-contributor pairs. Collaborators are
    down-weighted in large teams, and again if they appear on many resources, as shared office accounts do.
    For this estimate, people and resources are identified by 64-bit hashes of their keys.
    """
    hashed = contributions.selectExpr(
        f"xxhash64({DOCUMENT_ID}) AS team", f"xxhash64({PERSON_KEY}) AS seed"
    )
    memberships = materialize(hashed.distinct())
    penalties = memberships.groupBy("seed").agg(
        F.expr(f"1 + count(*) / {PROLIFIC_THRESHOLD} AS handicap")
    )
    team_sizes = memberships.groupBy("team").agg(count("*").alias("size"))
    members = skew_aware_join(
        skew_aware_join(memberships, penalties, "seed"), team_sizes, "team"
    )
    hash_exprs = [
        f"shiftrightunsigned(xxhash64(seed, {slot}), 1) * handicap"
        for slot in range(MINHASH_SLOTS)
    ]

    # Most teams have far fewer members than a signature has slots, so shuffle the members that can supply a minimum.
    argmin_sql = ", ".join(
        f"min_by(struct(seed, handicap), {hash_expr})" for hash_expr in hash_exprs
    )
    teams = union_by_name(
        members.filter(condition)
        .groupBy("team", "size")
        .agg(F.expr(f"{agg_expr} AS contenders"))
        for condition, agg_expr in (
            (f"size <= {MINHASH_SLOTS}", "collect_list(struct(seed, handicap))"),
            (f"size > {MINHASH_SLOTS}", f"array_distinct(array({argmin_sql}))"),
        )
    )
    seeds = nodes.selectExpr(f"xxhash64({PERSON_KEY}) AS seed", "node")
    node_teams = skew_aware_join(
        skew_aware_join(memberships, seeds, "seed"), teams, "team"
    ).select("node", "size", "contenders")
    collaborators = node_teams.hint("rebalance", "node").selectExpr(
        "node", "size", "inline(contenders)"
    )
    slot_hashes = collaborators.selectExpr(
        "node",
        "size",
        *(f"{hash_expr} AS slot_{slot}" for slot, hash_expr in enumerate(hash_exprs)),
    )
    signature_sql = ", ".join(
        f"min_by(slot_{slot}, slot_{slot} * size * size)"
        for slot in range(MINHASH_SLOTS)
    )
    return slot_hashes.groupBy("node").agg(F.expr(f"array({signature_sql}) AS slots"))


def _collaborator_blocking_keys(signatures: DataFrame, names: DataFrame) -> DataFrame:
    """Return MinHash values shared within a name block as (node, kind, clue) rows. The rest cannot yield a pair."""
    blocks = names.selectExpr("node", "xxhash64(family, initial) AS block").distinct()
    slots = skew_aware_join(signatures, blocks, "node").selectExpr(
        "node", "block", "explode(slots) AS slot"
    )
    keyed_slots = slots.selectExpr("node", "slot", "xxhash64(block, slot) AS mark")
    shared_slots = skew_aware_join(
        keyed_slots,
        keyed_slots.groupBy("mark").count().filter("count > 1"),
        "mark",
        "left_semi",
    )
    return shared_slots.selectExpr("node", "'circle' AS kind", "string(slot) AS clue")


def _generate_candidate_pairs(names: DataFrame, blocking_keys: DataFrame) -> DataFrame:
    """Return (source, target) node pairs with compatible names and a shared blocking key.

    An initial is paired with a full given name only if that is the only given name in the block.
    """
    keyed_names = skew_aware_join(blocking_keys, names, "node")
    block_cols = ["family", "initial", "kind", "clue"]
    full_names = keyed_names.filter("given IS NOT NULL")
    first_per_name = full_names.groupBy(*block_cols, "given").agg(
        F.min("node").alias("first")
    )
    first_per_block = keyed_names.groupBy(*block_cols).agg(
        F.expr(
            "coalesce(min(node) FILTER (WHERE given IS NOT NULL), min(node)) AS first"
        ),
        F.expr("min(given) <=> max(given) AS is_clear"),
    )
    pairs = union_by_name(
        [
            skew_aware_join(full_names, first_per_name, [*block_cols, "given"]),
            skew_aware_join(
                keyed_names.filter("given IS NULL"),
                first_per_block.filter("is_clear"),
                block_cols,
            ),
        ]
    )
    return (
        pairs.filter("node != first")
        .selectExpr("node AS source", "first AS target")
        .distinct()
    )


def _score_candidates(
    candidates: DataFrame, attributes: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Compute each candidate pair's ``score``. An evidence type counts only if both keys have values for it."""
    source_attrs = skew_aware_join(
        candidates, attributes.withColumnRenamed("node", "source"), "source"
    )
    target_attrs = attributes.selectExpr(
        "node AS target", "kind", "clue", "1 AS shared"
    )
    comparable_attrs = skew_aware_join(
        source_attrs,
        target_attrs.select("target", "kind").distinct(),
        ["target", "kind"],
        "left_semi",
    )
    pair_signatures = candidates
    for side in ("source", "target"):
        pair_signatures = skew_aware_join(
            pair_signatures, signatures.toDF(side, f"{side}_slots"), side
        )
    overlap_expr = "size(array_intersect(source_slots, target_slots)) AS shared"
    signature_overlap = pair_signatures.selectExpr(
        "source", "target", "'circle' AS kind", overlap_expr
    )
    overlap_counts = (
        union_by_name(
            [
                skew_aware_join(
                    comparable_attrs, target_attrs, ["target", "kind", "clue"], "left"
                ),
                signature_overlap,
            ]
        )
        .groupBy("source", "target")
        .pivot("kind", ["country", "institution", "circle"])
        .agg(F.expr("sum(coalesce(shared, 0))"))
    )
    evidence_exprs = {
        "same_country": "country > 0",
        "other_country": "country = 0",
        "same_institution": "institution > 0",
        "separate_circles": "circle = 0",
        "close_circles": f"least(1, coalesce(circle, 0) / {COLLABORATOR_SIMILARITY_THRESHOLD * MINHASH_SLOTS})",
    }
    score_expr = " + ".join(
        f"{EVIDENCE_WEIGHTS[name]}D * coalesce(double({expr}), 0)"
        for name, expr in evidence_exprs.items()
    )
    return overlap_counts.selectExpr("source", "target", f"{score_expr} AS score")
