"""Reports on archived deliveries. Records are parsed as the loader would parse them, but no tables are written."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    every,
    expr,
    lit,
    when,
)

from linkloom.functions.dates import (
    is_valid_date,
    is_serial_date,
    is_year,
    normalize_date,
)
from linkloom.functions.text import is_full_match
from linkloom.model import DATE_COLUMN, ROOT_TABLE
from linkloom.plans.deliveries import (
    classify_records,
    parse_file_layouts,
    summarize_folder_validation,
    loadable,
    build_named_cells,
    split_records,
)
from linkloom.plans.documents import get_required_columns
from linkloom.plans.relations import LISTS


def find_view_input_problems(files: DataFrame) -> DataFrame:
    """Find the missing tables, missing columns and name collisions that prevent building each folder's view."""

    def string_array_sql(names: Collection[str]) -> str:
        return f"array({', '.join(map(repr, names))})"

    def problems_sql(problem_type: str, names_sql: str) -> str:
        return f"transform({names_sql}, name -> struct(name AS column_name, '{problem_type}' AS problem))"

    required_sql = ", ".join(
        f"'{table}', {string_array_sql(columns)}"
        for table, columns in get_required_columns().items()
    )
    folders = files.select("folder").distinct()
    expected = folders.selectExpr(
        "folder", f"explode(map({required_sql})) AS (table_name, needed)"
    )
    used_layouts = parse_file_layouts(files).filter("used")
    actual = used_layouts.selectExpr(
        "folder", "table_name", "coalesce(columns.name, array()) AS present"
    )
    collisions_sql = f"array_intersect(present, if(table_name = '{ROOT_TABLE}', {string_array_sql(LISTS)}, array()))"
    return expected.join(actual, ["folder", "table_name"], "left").selectExpr(
        "folder",
        "table_name",
        f"""inline(if(
            present IS NULL,
            {problems_sql("missing_table", string_array_sql([""]))},
            {problems_sql("missing_column", "array_except(needed, present)")} || {problems_sql("name_clash", collisions_sql)}
        ))""",
    )


def audit_date_repairs(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return record counts and min/max normalized values by date format for each file with a date column."""
    date_position = expr(
        f"get(filter(columns, column -> column.name = '{DATE_COLUMN}'), 0).position"
    )
    layouts_with_date = (
        parse_file_layouts(files)
        .withColumn("position", date_position)
        .filter("position IS NOT NULL")
    )
    complete_records = split_records(records, layouts_with_date).filter(
        "array_size(cells) >= width"
    )
    date = col("date")
    date_format = (
        when(date == "", "empty")
        .when(is_serial_date(date), "serial")
        .when(is_year(date), "year")
        .when(is_valid_date(date), "iso")
        .otherwise("other")
    )
    return (
        complete_records.selectExpr("file_id", "element_at(cells, position) AS date")
        .select(
            "file_id", date_format.alias("form"), normalize_date(date).alias("repaired")
        )
        .groupBy("file_id", "form")
        .agg(
            count("*").alias("records"),
            F.min("repaired").alias("least_value"),
            F.max("repaired").alias("greatest_value"),
        )
    )


def profile_columns(files: DataFrame, records: DataFrame, folder: str) -> DataFrame:
    """Return counts, maximum length and the narrowest compatible type for each column loaded from ``folder``."""
    rows = _get_stored_rows(records, _get_accepted_layouts(files, records, [folder]))
    value_counts = (
        rows.selectExpr("table_name", "inline(cells)")
        .groupBy("table_name", "name", "value")
        .count()
    )
    value = col("value")
    # Candidate types from narrowest to widest, each with a predicate for non-empty values.
    type_checks = {
        "empty": lit(False),
        "integer": is_full_match(value, "-?[0-9]{1,18}"),
        "decimal": is_full_match(value, r"-?[0-9]{1,18}(?:\.[0-9]+)?"),
        "date": is_valid_date(value),
    }
    candidate_types = (
        when(every((value == "") | predicate), type_name)
        for type_name, predicate in type_checks.items()
    )
    return value_counts.groupBy("table_name", expr("name AS column_name")).agg(
        expr("sum(count) AS row_count"),
        expr("sum(if(value = '', count, 0)) AS empty_cells"),
        expr("count_if(value != '') AS distinct_values"),
        expr("max(length(value)) AS max_length"),
        coalesce(*candidate_types, lit("text")).alias("suggested_type"),
    )


def diff_exports(
    files: DataFrame, records: DataFrame, before: str, after: str
) -> DataFrame:
    """Return rows whose occurrence counts differ between two folders, comparing only their common columns."""
    # Each folder has at most one file per table, so each window holds one or two lists of column names.
    column_names = collect_list("columns.name").over(Window.partitionBy("table_name"))
    common_columns_sql = "filter(columns, column -> forall(names, of_file -> array_contains(of_file, column.name)))"
    layouts = _get_accepted_layouts(files, records, [before, after])
    layouts = layouts.withColumn("names", column_names).withColumn(
        "columns", expr(common_columns_sql)
    )
    row_counts = (
        _get_stored_rows(records, layouts)
        .groupBy("table_name", "cells")
        .agg(
            count_if(col("folder") == before).alias("copies_before"),
            count_if(col("folder") == after).alias("copies_after"),
        )
    )
    return row_counts.filter("copies_before != copies_after")


def _get_accepted_layouts(
    files: DataFrame, records: DataFrame, folders: list[str]
) -> DataFrame:
    """Return the layouts of loadable files in the ``folders`` that pass validation."""
    layouts = parse_file_layouts(files.filter(col("folder").isin(folders)))
    accepted_folders = [
        row.folder
        for row in summarize_folder_validation(records, layouts)
        .filter("accepted")
        .collect()
    ]
    return loadable(layouts).filter(col("folder").isin(accepted_folders))


def _get_stored_rows(records: DataFrame, layouts: DataFrame) -> DataFrame:
    stored_records = classify_records(records, layouts).filter("outcome = 'stored'")
    return stored_records.select(
        "folder", "table_name", build_named_cells().alias("cells")
    )
