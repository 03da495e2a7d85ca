"""Streaming jobs on the feed of re-exported resource rows. Late data is never dropped, and redelivery is idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from linkloom.functions.bodies import columns_to_json
from linkloom.functions.dates import is_serial_date, utc_date
from linkloom.model import DOCUMENT_ID, Tables
from linkloom.operators.joins import skew_aware_join
from linkloom.plans.documents import build_root_expressions, select_root_rows
from linkloom.plans.links import get_resource_ids
from linkloom.plans.updates import UPDATE_ORDER, newer_updates
from linkloom.scratch import materialize
from linkloom.sinks.index import DocumentIndex
from linkloom.sinks.keyed import KeyedTable, create_keyed_copy
from linkloom.streaming.batches import for_each_batch
from linkloom.streaming.builder import DocumentBuilder


def maintain_index(
    updates_df: DataFrame,
    tables: Tables,
    index: DocumentIndex,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Rebuild and upsert a resource's document whenever a newer version of its row arrives.

    A document has the columns of the resource table plus any extra columns in the feed. The index itself records
    which update each body came from, so the job keeps no other state.
    """
    builder = DocumentBuilder(tables)
    feed_columns = [name for name in updates_df.columns if name not in UPDATE_ORDER]
    root_exprs = build_root_expressions(
        feed_columns, [*select_root_rows(tables).columns, *feed_columns]
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        newer_df = newer_updates(batch_df, index.fetch(batch_df))
        roots_df = materialize(
            newer_df.selectExpr(
                f"struct({', '.join(UPDATE_ORDER)}) AS _update", *root_exprs
            ),
            compact=True,
        )
        documents_df = builder.documents(roots_df)
        body = columns_to_json(documents_df.columns[1:]).alias("body")
        index.upsert(documents_df.select(DOCUMENT_ID, body, "_update.*"), keys=roots_df)

    return for_each_batch(
        updates_df.fillna(""), upsert_batch, [index], checkpoint_dir, interval
    )


def open_activity_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that ``monitor_updates`` writes, with one row per export day and resource."""
    return KeyedTable(spark, path, [DOCUMENT_ID, "export_day"])


def monitor_updates(
    updates_df: DataFrame,
    tables: Tables,
    activity_table: KeyedTable,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count each resource's updates and spreadsheet serial dates per UTC export day. See ``summarize_daily_updates``.

    There is no watermark because rows can arrive weeks late, so the deduplication state retains every update ID.
    """
    events_df = updates_df.fillna("").select(
        "update_id",
        utc_date("exported_at").alias("export_day"),
        DOCUMENT_ID,
        is_serial_date(col("dc_date")).alias("is_serial"),
    )
    by_day = events_df.dropDuplicates(["update_id"]).groupBy("export_day", DOCUMENT_ID)
    counts_df = by_day.agg(
        count("*").alias("updates"), count_if("is_serial").alias("serial_dates")
    )
    known_resources = create_keyed_copy(
        get_resource_ids(tables).withColumn("is_new", lit(False)), DOCUMENT_ID
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        activity_table.upsert(
            skew_aware_join(
                batch_df, known_resources.fetch(batch_df), DOCUMENT_ID, "left"
            ).fillna(True, ["is_new"])
        )

    return for_each_batch(
        counts_df, upsert_batch, [activity_table], checkpoint_dir, interval
    )


def summarize_daily_updates(activity_df: DataFrame) -> DataFrame:
    """Count updates, distinct resources, resources not in the catalogue and spreadsheet serial dates per export day."""
    return activity_df.groupBy("export_day").agg(
        F.sum("updates").alias("updates"),
        count("*").alias("resources"),
        count_if("is_new").alias("new_resources"),
        F.sum("serial_dates").alias("serial_dates"),
    )
