"""Recovery drills: inject a failure halfway through an export, restart the job and return its final state."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from linkloom.errors import InvalidInputError
from linkloom.jobs.contents import store_contents
from linkloom.jobs.load import load_tables
from linkloom.jobs.progress import INDEXING, SAVING_TABLES, Progress, log, log_progress
from linkloom.jobs.publish import publish_view
from linkloom.jobs.run import run
from linkloom.model import DOCUMENT_ID, ROOT_COLUMNS
from linkloom.scratch import new_scratch_path
from linkloom.sinks.index import DocumentIndex
from linkloom.sinks.saved import TableStore
from linkloom.sources.archive import ArchivedDelivery, read_archive
from linkloom.sources.delivery import Delivery


class SimulatedFailure(Exception):
    """Raised to interrupt a job during a recovery drill."""


def reload_tables_after_stop(
    spark: SparkSession, data_dir: str, before: str = "previous", after: str = "current"
) -> DataFrame:
    """Overwrite one export's tables with the next, failing and restarting midway, and list the store's contents."""
    store = TableStore(spark, new_scratch_path(spark, "store"))

    def load_delivery(delivery: Delivery, progress: Progress) -> None:
        load_tables(delivery, store, delivery.name, progress)
        if delivery.name == after:
            publish_view(store.read())

    _run_recovery_drill(spark, data_dir, load_delivery, before, after, SAVING_TABLES)
    return store_contents(store).withColumnRenamed("run_id", "folder")


def reindex_after_stop(
    spark: SparkSession, data_dir: str, before: str = "previous", after: str = "current"
) -> DataFrame:
    """Index two exports in sequence, failing and restarting during the second, and return the index."""
    store_dir = new_scratch_path(spark, "store")
    index_dir = new_scratch_path(spark, "index")

    def index_delivery(delivery: Delivery, progress: Progress) -> None:
        num_slices = 2 if delivery.name == after else 1
        options = {
            "root_columns": ROOT_COLUMNS,
            "slices": num_slices,
            "run_id": delivery.name,
            "progress": progress,
        }
        run(spark, delivery, store_dir, index_dir, **options)

    _run_recovery_drill(spark, data_dir, index_delivery, before, after, INDEXING)
    return (
        DocumentIndex(spark, index_dir)
        .read()
        .selectExpr(DOCUMENT_ID, "run_id AS folder", "body")
    )


def fail_halfway(stopped_step: str) -> Progress:
    """Return a progress callback that raises ``SimulatedFailure`` after the first half of ``stopped_step``."""

    def on_progress(step: str, number: int, total: int) -> None:
        if step == stopped_step and number > total // 2:
            raise SimulatedFailure(f"{step}: stopped before {number} of {total}")

    return on_progress


def _run_recovery_drill(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Delivery, Progress], None],
    before: str,
    after: str,
    stopped_step: str,
) -> None:
    archive = read_archive(spark, data_dir)
    old_delivery = ArchivedDelivery(archive, before)
    new_delivery = ArchivedDelivery(archive, after)
    attempts = (
        (old_delivery, log_progress),
        (new_delivery, fail_halfway(stopped_step)),
        (new_delivery, log_progress),
    )
    for delivery, progress in attempts:
        try:
            with suppress(SimulatedFailure):
                job(delivery, progress)
        except InvalidInputError as error:
            log.warning("%s", error)
