"""Queries on the archive of delivered files."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.names import infer_delimiter
from linkloom.jobs.load import load_with_quarantine
from linkloom.plans import deliveries, delivery_reports
from linkloom.scratch import new_scratch_path
from linkloom.sinks.saved import SavedTable, TableStore
from linkloom.sources.archive import ArchivedDelivery, read_archive


def name_file_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's delimiter and table name, and which file is used when table names collide."""
    return deliveries.assign_table_names(
        read_archive(spark, data_dir).files.drop("header_text")
    )


def clean_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized name of every header column, and which is kept when names collide."""
    return deliveries.explode_header_cells(read_archive(spark, data_dir).files)


def read_delimited_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw record into cells, or flag it as blank or malformed."""
    files, records = read_archive(spark, data_dir)
    parsed_records = deliveries.split_records(
        records, files.withColumn("delimiter", infer_delimiter("file_name"))
    )
    return parsed_records.select("record_id", "file_id", "status", "cells")


def validate_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each folder can be loaded, with its unexpected files, invalid headers and malformed records."""
    files, records = read_archive(spark, data_dir)
    return deliveries.summarize_folder_validation(
        records, deliveries.parse_file_layouts(files)
    )


def check_view_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing tables, missing columns and name collisions that would prevent building a folder's view."""
    return delivery_reports.find_view_input_problems(
        read_archive(spark, data_dir).files
    )


def date_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repaired and still-invalid dates for each file with a date column."""
    return delivery_reports.audit_date_repairs(*read_archive(spark, data_dir))


def profile_loaded_columns(
    spark: SparkSession, data_dir: str, folder: str = "current"
) -> DataFrame:
    """Profile a folder's columns, all loaded as strings, with counts and an inferred type for each."""
    return delivery_reports.profile_columns(*read_archive(spark, data_dir), folder)


def export_diff(
    spark: SparkSession, data_dir: str, before: str = "previous", after: str = "current"
) -> DataFrame:
    """Return the rows added or removed between two exports, ignoring name formatting, delimiter and order."""
    return delivery_reports.diff_exports(*read_archive(spark, data_dir), before, after)


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, folder: str = "external"
) -> DataFrame:
    """Load an export despite malformed records, and return the quarantined records with their rejection reason."""
    work_dir = new_scratch_path(spark, "quarantine")
    quarantine = SavedTable(spark, f"{work_dir}/quarantine")
    delivery = ArchivedDelivery(read_archive(spark, data_dir), folder)
    load_with_quarantine(delivery, TableStore(spark, f"{work_dir}/store"), quarantine)
    return quarantine.read()
