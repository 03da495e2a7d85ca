"""Tests for column expressions on synthetic edge cases."""

import itertools
import json
from datetime import date, timedelta

import pytest
from linkloom.functions.dates import normalize_date_column
from linkloom.functions.delimited import split_record
from linkloom.operators.columns import clean_column_names


def test_converts_all_serial_numbers_to_dates(spark):
    serials_df = spark.range(100_000).selectExpr("id", "lpad(id, 5, '0') AS dc_date")
    expected = {
        n: str(date(1899, 12, 31) + timedelta(n - (n > 59))) for n in range(100_000)
    }
    assert dict(normalize_date_column(serials_df).collect()) == expected
    assert (expected[59], expected[60], expected[45_000]) == (
        "1900-02-28",
        "1900-02-28",
        "2023-03-15",
    )


def test_splits_large_records_in_linear_time_without_stack_overflow(spark):
    record_expr = """'"' || repeat('a""', 500000) || '", x' || repeat(' ', 500000) || 'y' || repeat(' ,', 50000)"""
    cells = (
        spark.range(1)
        .selectExpr(f"{record_expr} AS text")
        .select(split_record("text", ","))
        .first()[0]
    )
    assert list(map(len, cells)) == [1_000_000, 500_002] + [0] * 50_000


def test_clean_column_names_resolves_collisions(spark):
    df = spark.sql("SELECT 1, 2, 3, 4, 5, 6, 7").toDF(
        "A", "a", "b!", "x.y", "b?", "c", "c"
    )
    assert clean_column_names(df).first().asDict() == {"a": 1, "xy": 4, "b": 5, "c": 7}
    with pytest.raises(ValueError, match="'!!!'"):
        clean_column_names(spark.range(1).toDF("!!!"))
