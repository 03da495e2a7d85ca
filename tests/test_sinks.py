"""Test persisted tables, upserts and the scratch directory."""

import json
import os
import random
import shutil

import pytest
from linkloom.sinks.keyed import KeyedTable


def test_upsert_rebuckets_table_when_bucket_size_is_exceeded(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("linkloom.sinks.keyed.BUCKET_BYTES", 40_000)
    df = spark.range(2000).selectExpr("md5(string(id)) AS k", "id")
    KeyedTable(spark, str(tmp_path), ["k"], buckets=1).upsert(df)
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.reclaim()
    assert table.bucket_count() == len(list(tmp_path.glob("**/part-*"))) > 8
    assert (
        table.read().count(),
        table.get("cfcd208495d565ef66e7dff9f98764da").first().id,
    ) == (2000, 0)
