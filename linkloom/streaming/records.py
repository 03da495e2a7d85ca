"""Streaming ingestion of delimited records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from linkloom.plans.deliveries import (
    IS_MALFORMED,
    classify_records,
    parse_file_layouts,
    build_named_cells,
)
from linkloom.scratch import materialize
from linkloom.streaming.batches import stream_writer

_SCHEMA = """
    record_id bigint, cells array<struct<name: string, value: string>>, reason string, record_text string,
    area string, folder string, table_name string
"""


class LandingZone:
    """An output with three areas: 'tables' (cleaned rows), 'quarantine' (malformed records) and 'blank'.

    Each area is partitioned by folder and table. One file sink writes all three, so each batch is committed
    to all of them atomically and exactly once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def load(
        self,
        records_df: DataFrame,
        files_df: DataFrame,
        checkpoint_dir: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Append a stream of records, skipping those from unused files and files with an invalid header."""
        classified_df = classify_records(
            records_df, materialize(parse_file_layouts(files_df))
        )
        output_df = classified_df.select(
            "record_id",
            when(col("outcome") == "stored", build_named_cells()).alias("cells"),
            expr(f"if({IS_MALFORMED}, outcome, NULL) AS reason"),
            expr(f"if({IS_MALFORMED}, record_text, NULL) AS record_text"),
            expr(
                "decode(outcome, 'stored', 'tables', 'blank', 'blank', 'quarantine') AS area"
            ),
            "folder",
            "table_name",
        )
        writer = stream_writer(output_df, checkpoint_dir, interval).partitionBy(
            "area", "folder", "table_name"
        )
        return writer.start(self._path, "parquet")

    def rows(self, folder: str, table_name: str) -> DataFrame:
        """Return record_id and cells for the cleaned rows of one table."""
        partition_filter = (col("folder") == folder) & (col("table_name") == table_name)
        return (
            self._read()
            .filter("area = 'tables'")
            .filter(partition_filter)
            .select("record_id", "cells")
        )

    def quarantine(self) -> DataFrame:
        return self._read().filter("area = 'quarantine'").drop("area", "cells")

    def summary(self) -> DataFrame:
        """Count stored, quarantined and blank records, and characters in stored cells, per folder and table."""
        char_count_expr = "length(concat_ws('', cells.value))"
        by_table = self._read().groupBy("folder", "table_name")
        return by_table.agg(
            expr("count_if(area = 'tables') AS stored_rows"),
            expr("count_if(area = 'quarantine') AS quarantined_rows"),
            expr("count_if(area = 'blank') AS blank_rows"),
            expr(f"sum({char_count_expr}) AS total_chars"),
        )

    def _read(self) -> DataFrame:
        # An empty partition value reads back as null.
        return (
            self._spark.read.schema(_SCHEMA)
            .parquet(self._path)
            .fillna("", ["folder", "table_name"])
        )
