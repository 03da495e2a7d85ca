"""Archived deliveries: files from many folders, stored as a table of files and a table of records."""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.scratch import materialize
from linkloom.sources.catalogue import read_data_set
from linkloom.sources.delivery import DeliveredFile, Delivery


class Archive(NamedTuple):
    """The archived files and their records. See ``linkloom.plans.deliveries`` for the schemas."""

    files: DataFrame
    records: DataFrame


def read_archive(spark: SparkSession, data_dir: str) -> Archive:
    return Archive(
        *(
            read_data_set(spark, data_dir, name)
            for name in ("export_files", "export_records")
        )
    )


class ArchivedDelivery(Delivery):
    """A delivery read from one folder of an archive."""

    def __init__(self, archive: Archive, folder: str):
        super().__init__(folder, archive.files.filter(col("folder") == folder))
        self._archive = archive

    def _unchecked_records(self) -> DataFrame:
        return self._records

    def _records_of(self, file: DeliveredFile) -> DataFrame:
        return self._records.filter(f"file_id = {file.file_id}")

    @cached_property
    def _records(self) -> DataFrame:
        """Loadable records, materialized and partitioned by file to avoid rescanning the archive for each table."""
        is_loadable = col("file_id").isin([file.file_id for file in self.loadable])
        return materialize(
            self._archive.records.filter(is_loadable), partition_by=["file_id"]
        )
