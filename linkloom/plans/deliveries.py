"""Parsing and validation rules for loading delivered files into tables.

``files`` has the columns file_id, folder, file_name and header_text. ``records`` has record_id,
file_id and record_text. Any number of folders can be processed in a single pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count_if,
    element_at,
    explode,
    is_valid_utf8,
    isnotnull,
    regexp_replace,
    struct,
    transform,
    when,
)

from linkloom.functions.dates import normalize_date
from linkloom.functions.delimited import count_fields, is_blank, split_record
from linkloom.functions.headers import deduplicate_header_fields, rank_header_fields
from linkloom.functions.names import infer_delimiter, table_name
from linkloom.model import DATE_COLUMN
from linkloom.operators.joins import skew_aware_join, union_by_name

IS_MALFORMED = "outcome IN ('broken', 'short', 'undecodable')"


def assign_table_names(files: DataFrame) -> DataFrame:
    """Add each file's delimiter, table_name and ``used`` flag.

    If several files in a folder map to the same table, the one whose name sorts last is used.
    """
    delimiter = infer_delimiter("file_name")
    with_table_names = files.withColumns(
        {
            "delimiter": delimiter,
            "table_name": when(delimiter.isNotNull(), table_name("file_name")),
        }
    )
    rank_expr = "row_number() OVER (PARTITION BY folder, table_name ORDER BY file_name DESC, file_id DESC)"
    return with_table_names.selectExpr(
        "*", f"delimiter IS NOT NULL AND {rank_expr} = 1 AS used"
    )


def parse_file_layouts(files: DataFrame) -> DataFrame:
    """Apply ``assign_table_names`` and parse each file's header.

    ``header`` holds all header fields and ``width`` their count. ``columns`` holds the fields that become
    table columns, sorted by name. ``bad_header`` is set if the header is missing, blank or unparseable,
    or if a field name is empty after normalization.
    """
    return (
        assign_table_names(files)
        .withColumn("header_text", regexp_replace("header_text", r"\A\ufeff", ""))
        .withColumn(
            "header", rank_header_fields(split_record("header_text", col("delimiter")))
        )
        .withColumns(
            {
                "width": array_size("header"),
                "columns": deduplicate_header_fields("header"),
                "bad_header": F.expr("coalesce(get(header, 0).name, '') = ''"),
            }
        )
    )


def loadable(layouts: DataFrame) -> DataFrame:
    """Filter to the files that are marked ``used`` and have a valid header."""
    return layouts.filter("used AND NOT bad_header")


def explode_header_cells(files: DataFrame) -> DataFrame:
    """Return one row per header field, with its raw and clean names and whether it is ``kept`` as a column."""
    header_fields = parse_file_layouts(files).selectExpr(
        "file_id", "columns.position AS positions", "inline(header)"
    )
    return header_fields.selectExpr(
        "file_id",
        "position",
        "raw_name",
        "name AS clean_name",
        "array_contains(positions, position) AS kept",
    )


def split_records(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join each record to its file layout, and add its parsed ``cells`` and a ``status``: ok, blank or broken."""
    joined = skew_aware_join(
        records, layouts.filter("delimiter IS NOT NULL"), "file_id"
    )
    cells = _evaluate_once(split_record("record_text", col("delimiter")))
    status = (
        when(isnotnull("cells"), "ok")
        .when(is_blank("record_text"), "blank")
        .otherwise("broken")
    )
    return joined.withColumn("cells", cells).withColumn("status", status)


def classify_records(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Apply ``split_records`` to loadable files and add an ``outcome``: stored, blank, or one of three errors.

    The errors are broken (unparseable), short (fewer fields than the header) and undecodable (invalid UTF-8).
    Extra fields are allowed.
    """
    return _with_outcome(split_records(records, loadable(layouts)), array_size("cells"))


def check_records(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Classify records like ``classify_records``, but count the fields without extracting them."""
    field_count = _evaluate_once(count_fields("record_text", col("delimiter")))
    return _with_outcome(
        skew_aware_join(records, loadable(layouts), "file_id"), field_count
    )


def build_named_cells() -> Column:
    """Build the stored form of a classified record: (name, value) pairs sorted by name, with dates normalized."""

    def to_named_cell(column: Column) -> Column:
        value = element_at("cells", column["position"])
        normalized = when(
            column["name"] == DATE_COLUMN, normalize_date(value)
        ).otherwise(value)
        return struct(column["name"].alias("name"), normalized.alias("value"))

    return transform("columns", to_named_cell)


def get_malformed_records(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the malformed records, each with its rejection reason."""
    malformed = check_records(records, layouts).filter(IS_MALFORMED)
    return malformed.selectExpr(
        "record_id",
        "table_name",
        "outcome AS reason",
        "width AS expected_cells",
        "found_cells",
        "record_text",
    )


def summarize_folder_validation(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Count the files, unsupported extensions, bad headers and malformed records in each folder.

    A folder is ``accepted`` if it has no errors.
    """
    file_flags = layouts.selectExpr(
        "folder",
        "true AS files",
        "delimiter IS NULL AS bad_extensions",
        "used AND bad_header AS bad_headers",
    )
    malformed = check_records(records, layouts).filter(IS_MALFORMED)
    flags = union_by_name(
        [file_flags, malformed.selectExpr("folder", "true AS bad_records")]
    )
    counts = flags.groupBy("folder").agg(
        *(count_if(name).alias(name) for name in flags.columns[1:])
    )
    return counts.selectExpr(
        "*", "bad_extensions + bad_headers + bad_records = 0 AS accepted"
    )


def _with_outcome(records: DataFrame, field_count: Column) -> DataFrame:
    outcome = (
        when(~is_valid_utf8("record_text"), "undecodable")
        .when(F.expr("found_cells >= width"), "stored")
        .when(F.expr("found_cells < width"), "short")
        .when(is_blank("record_text"), "blank")
        .otherwise("broken")
    )
    return records.withColumn("found_cells", field_count).withColumn("outcome", outcome)


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that Spark doesn't inline it into every filter on it."""
    return explode(array(expr))
