"""Tests for JSON object validation in every job that reads stored bodies, using synthetic valid and invalid input."""

import json

import pyarrow as pa
import pytest

from linkloom.functions.bodies import with_changed_fields, parse_json_bodies
from linkloom.model import ROOT_COLUMNS, ROOT_FIELDS
from linkloom.plans.index_reports import (
    profile_field_kinds,
    detect_index_drift,
    extract_index_edges,
)
from tests.support.compare import collect_sorted_tuples

BODY_PREFIX = json.dumps(dict.fromkeys(ROOT_FIELDS, ""))[:-1] + ',"keywords":["k"]'
VALID_BODIES = {
    "plain": f" \n{BODY_PREFIX}}}\r\n",
    "repeated keys": BODY_PREFIX + ',"rights":[{"lod_pid":1,"lod_pid":"l"}]}',
    "a little deep": BODY_PREFIX + ',"a":[[{"b":[[{"c":[1,1]}]]},{"b":{"c":2}}]]}',
    "very deep": BODY_PREFIX + ',"a":' + "[" * 50_000 + "true" + "]" * 50_000 + "}",
}
INVALID_BODIES = {
    "trailing member": BODY_PREFIX + '},"x":1',
    "trailing bracket": BODY_PREFIX + '},"x"]',
    "two objects": f"{BODY_PREFIX}}},{BODY_PREFIX}}}",
    "unclosed": BODY_PREFIX + ',"a":' + "[" * 50_000,
    "brackets": "[" * 20_000,
    "not a number": BODY_PREFIX + ',"a":NaN}',
    "list": f"[{BODY_PREFIX}}}]",
}


def make_index_df(spark, bodies: dict[str, str]):
    return spark.createDataFrame(
        pa.table({"uuid_rda": list(bodies), "body": list(bodies.values())})
    )


@pytest.fixture
def index(spark):
    return make_index_df(spark, VALID_BODIES | INVALID_BODIES)


def test_drift_detection_marks_invalid_bodies_as_outdated(index):
    resources_df = index.selectExpr(
        "uuid_rda", *(f"'' AS {name}" for name in ROOT_FIELDS)
    )
    expected = [(key, "current", None) for key in VALID_BODIES] + [
        (key, "outdated", list(ROOT_FIELDS)) for key in INVALID_BODIES
    ]
    assert collect_sorted_tuples(detect_index_drift(resources_df, index)) == sorted(
        expected
    )


def test_edge_extraction_skips_invalid_bodies(index):
    expected = [(key, "keywords", 1, "k") for key in VALID_BODIES] + [
        ("repeated keys", "rights", 1, "l")
    ]
    assert collect_sorted_tuples(extract_index_edges(index)) == sorted(expected)


def test_field_profiling_skips_invalid_bodies(index):
    expected = [(name, "empty", 4, 4) for name in ROOT_FIELDS] + [
        ("keywords", "text", 4, 4)
    ]
    expected += [
        ("rights.lod_pid", "text", 1, 1),
        ("a.b.c", "number", 3, 1),
        ("a", "boolean", 1, 1),
    ]
    assert collect_sorted_tuples(profile_field_kinds(index).drop("conflict")) == sorted(
        expected
    )


def test_detects_changed_fields(index):
    diff_df = with_changed_fields(
        index.selectExpr("*", f"'{BODY_PREFIX}}}' AS new"),
        "body",
        "new",
        ["keywords", "rights"],
    )
    expected = (
        dict.fromkeys(VALID_BODIES, [])
        | {"repeated keys": ["rights"]}
        | dict.fromkeys(INVALID_BODIES, ["keywords"])
    )
    assert dict(diff_df.select("uuid_rda", "changed").collect()) == expected


def test_typical_bodies_are_parsed_in_the_jvm(index):
    jvm_parsed_df = parse_json_bodies(index).filter(
        "members IS NOT NULL AND undecided IS NULL"
    )
    assert collect_sorted_tuples(jvm_parsed_df.select("uuid_rda")) == [
        ("a little deep",),
        ("plain",),
    ]


def test_handles_very_long_strings_and_arrays(spark):
    contributors = [{"uuid_individual": "i"}] * 700_000
    body = json.dumps(
        dict.fromkeys(ROOT_FIELDS, "")
        | {"title": "x" * 21_000_000, "iscontributor": contributors}
    )
    index_df = make_index_df(spark, {"r": body})
    column_exprs = {"uuid_rda": "'r'", "title": "repeat('x', 21000000 + id)"}
    resources_df = spark.range(1).selectExpr(
        *(f"{column_exprs.get(name, repr(''))} AS {name}" for name in ROOT_COLUMNS)
    )
    assert collect_sorted_tuples(detect_index_drift(resources_df, index_df)) == [
        ("r", "current", None)
    ]
    assert dict(extract_index_edges(index_df).groupBy("target").count().collect()) == {
        "i": 700_000
    }
