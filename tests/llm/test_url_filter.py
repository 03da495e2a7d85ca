"""Tests for the URL filter against a per-capture replay of the list change log. All hosts and lists are synthetic."""

import random
from datetime import datetime, timedelta

from linkloom.llm.url_filter import flag_blocked_captures, build_validity_intervals
from tests.llm.corpus import with_conflicting_columns

CHANGE_SCHEMA = "list_name string, verdict string, pattern string, action string, effective_at timestamp"
CAPTURE_SCHEMA = "url string, fetched_at timestamp"
VERDICT_COLUMNS = [
    "blocked",
    "n_matches",
    "matched_list",
    "matched_pattern",
    "listed_since",
]


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=hour)


def reference_verdict(changes, host: str, path: str, fetched_at: datetime) -> tuple:
    listed_since = {}
    for list_name, verdict, pattern, action, effective_at in sorted(
        changes, key=lambda change: (change[4], change[3])
    ):
        is_match = (
            f"{host}{path}/".startswith(f"{pattern}/")
            if "/" in pattern
            else f".{host}".endswith(f".{pattern}")
        )
        if is_match and effective_at <= fetched_at:
            entry = (-len(pattern), verdict, list_name, pattern)
            listed_since.setdefault(entry, effective_at)
            if action == "remove":
                del listed_since[entry]
    if not listed_since:
        return False, 0, None, None, None
    _, verdict, list_name, pattern = min(listed_since)
    return (
        verdict == "block",
        len(listed_since),
        list_name,
        pattern,
        listed_since[min(listed_since)],
    )


def test_verdicts_match_replay_of_long_change_log(spark):
    choice = random.Random(0).choice
    hours = range(200)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "xa.test", "b.test"]
    paths = ["", "/p", "/p/q", "/pq"]
    changes = [
        (
            choice("kl"),
            choice(["block", "allow"]),
            choice(hosts) + choice(paths),
            choice(["add", "remove"]),
            timestamp_at_hour(choice(hours)),
        )
        for _ in range(1500)
    ]
    captures = [
        (
            choice(hosts),
            choice(paths) + choice(["", "/z"]),
            timestamp_at_hour(choice(range(-5, 220))),
        )
        for _ in range(500)
    ]
    captures_df = spark.createDataFrame(
        [(f"https://{host}{path}", fetched_at) for host, path, fetched_at in captures],
        CAPTURE_SCHEMA,
    )
    flagged_df = flag_blocked_captures(
        captures_df, spark.createDataFrame(changes, CHANGE_SCHEMA)
    )
    expected = [
        (
            f"https://{host}{path}",
            fetched_at,
            *reference_verdict(changes, host, path, fetched_at),
        )
        for host, path, fetched_at in captures
    ]
    assert sorted(flagged_df.collect()) == sorted(expected)
    plan = flagged_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("EvalPython", "InArrow", "InPandas", "NestedLoop", "Cartesian")
    )


def test_builds_validity_intervals_from_changes(spark):
    events = [
        ("remove", 0),
        ("add", 1),
        ("add", 30),
        ("remove", 50),
        ("add", 60),
        ("remove", 60),
        ("add", 70),
    ] * 2
    changes = [
        ("l", "block", "HTTP://WWW.A.test/", action, timestamp_at_hour(hour))
        for action, hour in events
    ]
    changes += [(*changes[1][:i], None, *changes[1][i + 1 :]) for i in range(5)]
    changes += [
        ("l", "block", "/no/host", "add", timestamp_at_hour(0)),
        ("l", "maybe", "b.test", "add", timestamp_at_hour(0)),
    ]
    intervals_df = build_validity_intervals(
        with_conflicting_columns(spark.createDataFrame(changes, CHANGE_SCHEMA))
    )
    assert intervals_df.orderBy("valid_from").collect() == [
        ("a.test", "l", "block", timestamp_at_hour(1), timestamp_at_hour(50)),
        ("a.test", "l", "block", timestamp_at_hour(70), None),
    ]


def test_handles_edge_case_captures(spark):
    patterns = ["a.test", "b.test/Secret", "[::1]"]
    changes_df = spark.createDataFrame(
        [("l", "block", pattern, "add", timestamp_at_hour(0)) for pattern in patterns],
        CHANGE_SCHEMA,
    )
    blocked_urls = [
        "HTTPS://user:p@ss@WWW.A.TEST.:8080",
        " a.test?x=/y",
        "//b.test//Secret/#top",
        "http://[::1]:80/",
        f"http://{'x.' * 50_000}a.test/{'y/' * 50_000}",
        *["http://a.test/"] * 2,
    ]
    unblocked_urls = [
        None,
        "",
        "http://",
        "not a url",
        "http://a.test@c.test/",
        "http://b.test/secret",
        "http://a.test.c.test",
    ]
    rows = [
        *((url, timestamp_at_hour(1)) for url in blocked_urls + unblocked_urls),
        ("http://a.test/", None),
    ]
    captures_df = with_conflicting_columns(
        spark.createDataFrame(rows, CAPTURE_SCHEMA)
    ).withColumnRenamed("kept", "blocked")
    flagged_df = flag_blocked_captures(captures_df, changes_df)
    assert flagged_df.columns == captures_df.columns + VERDICT_COLUMNS[1:]
    actual = flagged_df.collect()
    assert sorted(row.url for row in actual if row.blocked) == sorted(blocked_urls)
    assert [row.KEY for row in actual] == ["extra"] * len(rows)


def test_empty_tables(spark):
    captures_df = spark.createDataFrame(
        [("a.test", timestamp_at_hour(0))], CAPTURE_SCHEMA
    )
    changes_df = spark.createDataFrame([], CHANGE_SCHEMA)
    assert flag_blocked_captures(captures_df, changes_df).select(
        VERDICT_COLUMNS
    ).collect() == [(False, 0, None, None, None)]
    assert flag_blocked_captures(captures_df.limit(0), changes_df).collect() == []
