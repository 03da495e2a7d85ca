"""Filter captures against blocklists and allowlists as of each page's fetch time, using only built-in functions.

Each list is a changelog with ``list_name``, ``verdict`` ('block' or 'allow'), ``pattern``, ``action`` ('add' or
'remove') and ``effective_at``. A host pattern also matches its subdomains. A pattern with a path matches that
path and its subpaths, on that exact host only.

Patterns and URLs are normalised by dropping the scheme, user, port, leading ``www.``, query, fragment and
empty path segments. Only the path is case-sensitive.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    lag,
    lead,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    rtrim,
    sequence,
    split,
    struct,
    substring_index,
    to_date,
    transform,
    when,
)

from linkloom.llm.frames import unpack_rows
from linkloom.operators.joins import skew_aware_join
from linkloom.scratch import materialize, materialize_with_metric

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
# The DNS limit on labels, which no listed host can exceed.
_MAX_DOMAIN_LABELS = 127
_ENTRY_COLUMNS = ["key", "list_name", "verdict"]


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Build the ``[valid_from, valid_to)`` intervals of each list entry. ``valid_to`` is null while it is active.

    ``key`` is the normalised pattern. Adds and removes are idempotent, so duplicate rows have no effect.
    If an add and a remove share a timestamp, the remove takes precedence. Rows with a null, an
    unknown verdict or action, or a pattern without a host are ignored, as are other columns.
    """
    host, segments = _parse_url(col("pattern"))
    valid_changes = changes.filter(
        col("verdict").isin("block", "allow") & col("action").isin("add", "remove")
    )
    keyed_changes = valid_changes.select(
        when(host != "", concat_ws("/", host, segments)).alias("key"),
        "list_name",
        "verdict",
        col("effective_at").cast("timestamp").alias("valid_from"),
        (col("action") == "add").alias("listed"),
    )
    states = (
        keyed_changes.dropna()
        .groupBy(*_ENTRY_COLUMNS, "valid_from")
        .agg(F.min("listed").alias("listed"))
    )
    # Drop no-op changes within each day first, to avoid sending an entry's entire changelog through one task.
    transitions = _filter_state_changes(
        states, Window.partitionBy(*_ENTRY_COLUMNS, to_date("valid_from")), before=None
    )
    transitions = _filter_state_changes(
        transitions.repartition(*_ENTRY_COLUMNS),
        Window.partitionBy(*_ENTRY_COLUMNS),
        before=False,
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy(*_ENTRY_COLUMNS).orderBy("valid_from")
    )
    return transitions.withColumn("valid_to", valid_to).filter("listed").drop("listed")


def flag_blocked_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Flag whether each row's ``url`` was ``blocked`` as of ``fetched_at``, and add the matching entry.

    ``n_matches`` counts the active entries that match. The most specific takes precedence, with ties broken by
    allow over block and then by list name. That entry is reported in ``matched_list``,
    ``matched_pattern`` and ``listed_since``. Rows with a null url or timestamp, or without a host, match nothing.
    """
    intervals, max_depth = materialize_with_metric(
        build_validity_intervals(changes), F.max(regexp_count("key", lit("/")))
    )
    fetches = (
        captures.select("url", col("fetched_at").cast("timestamp")).dropna().distinct()
    )
    lookups = fetches.select(
        "*", explode(_candidate_lookup_keys(col("url"), max_depth or 0)).alias("key")
    )
    # Keys that match the same URL extend one another, so the longest is the most specific.
    precedence = struct(
        (-length("key")).alias("rank"), "verdict", "list_name", "key", "valid_from"
    )
    best_matches = (
        _join_as_of(lookups, intervals)
        .groupBy("url", "fetched_at")
        .agg(count("*").alias("n_matches"), F.min(precedence).alias("entry"))
    )
    rows = captures.select(
        "url", col("fetched_at").cast("timestamp"), struct("*").alias("row")
    )
    result = struct(
        col("entry.verdict").eqNullSafe("block").alias("blocked"),
        coalesce("n_matches", lit(0)).alias("n_matches"),
        col("entry.list_name").alias("matched_list"),
        col("entry.key").alias("matched_pattern"),
        col("entry.valid_from").alias("listed_since"),
    )
    return unpack_rows(
        skew_aware_join(rows, best_matches, ["url", "fetched_at"], "left").withColumn(
            "result", result
        )
    )


def _parse_url(url: Column) -> tuple[Column, Column]:
    host = regexp_replace(
        lower(regexp_extract(url, _URL_PATTERN, 1)), r"^www\.|\.$", ""
    )
    return host, array_remove(
        split(rtrim(regexp_extract(url, _URL_PATTERN, 2)), "/"), ""
    )


def _candidate_lookup_keys(url: Column, max_depth: int) -> Column:
    """Return the keys that match a URL: its host, parent domains and path prefixes of up to ``max_depth`` segments."""

    def build_keys(parts: Column) -> Column:
        host = parts["host"]
        labels = parts["labels"]
        segments = parts["segments"]
        domains = transform(
            labels,
            lambda _, i: array_join(F.slice(labels, i + 1, _MAX_DOMAIN_LABELS), "."),
        )
        paths = transform(
            segments, lambda _, i: concat_ws("/", host, F.slice(segments, 1, i + 1))
        )
        return concat(domains, paths)

    host, segments = _parse_url(url)
    labels = split(substring_index(host, ".", -_MAX_DOMAIN_LABELS), r"\.")
    parts = struct(
        host.alias("host"),
        labels.alias("labels"),
        F.slice(segments, 1, max_depth).alias("segments"),
    )
    # Wrap in a single-element array so the URL is parsed once rather than once per key.
    return flatten(transform(array(parts), build_keys))


def _filter_state_changes(
    states: DataFrame, window: WindowSpec, before: bool | None
) -> DataFrame:
    """Keep rows whose ``listed`` state differs from the previous row's. ``before`` is the initial state."""
    previous = lag("listed", default=before).over(window.orderBy("valid_from"))
    return (
        states.withColumn("same", col("listed").eqNullSafe(previous))
        .filter("NOT same")
        .drop("same")
    )


def _join_as_of(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each lookup row to the intervals that share its key and contain its ``fetched_at``.

    Each key's history is split into as many equal-width periods as it has intervals, and the join is on key and period.
    Each row thus joins to about one interval per list however often the key was listed, and hot hosts spread across tasks.
    """
    period_specs = intervals.groupBy("key").agg(
        expr("unix_micros(min(valid_from)) AS origin"),
        expr(
            "(unix_micros(max(valid_from)) - unix_micros(min(valid_from))) DIV count(*) + 1 AS width"
        ),
        expr("count(*) - 1 AS last_period"),
    )
    period_specs = materialize(period_specs)

    def to_period(time_column: str) -> Column:
        return expr(
            f"least((unix_micros({time_column}) - origin) DIV width, last_period)"
        )

    binned_intervals = skew_aware_join(intervals, period_specs, "key").select(
        *intervals.columns,
        explode(sequence(to_period("valid_from"), to_period("valid_to"))).alias(
            "period"
        ),
    )
    binned_lookups = skew_aware_join(lookups, period_specs, "key").select(
        *lookups.columns, to_period("fetched_at").alias("period")
    )
    candidates = skew_aware_join(binned_lookups, binned_intervals, ["key", "period"])
    return candidates.filter(
        "valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)"
    )
