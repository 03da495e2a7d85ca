"""Validation of date strings and conversion of spreadsheet serial dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    floor,
    lit,
    unix_seconds,
    when,
)

from linkloom.functions.text import is_full_match
from linkloom.model import DATE_COLUMN

# Spreadsheets count days from this epoch and assign serial number 60 to the nonexistent 29 February 1900.
SERIAL_DATE_EPOCH = "1899-12-31"
EXCEL_LEAP_BUG_SERIAL = 60

ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_serial_date(text: Column) -> Column:
    return is_full_match(text, "[0-9]{5}")


def is_year(text: Column) -> Column:
    return is_full_match(text, "[0-9]{4}")


def matches_date_format(text: Column) -> Column:
    """Return whether ``text`` has the format yyyy-mm-dd, without checking that the date is valid."""
    return is_full_match(text, ISO_DATE_PATTERN)


def is_valid_date(text: Column) -> Column:
    """Return whether ``text`` is a valid Gregorian date in yyyy-mm-dd format, in year 1 or later."""
    return (
        matches_date_format(text) & (text >= "0001") & text.try_cast("date").isNotNull()
    )


def serial_to_date(serial: Column) -> Column:
    """Convert a spreadsheet serial date to a yyyy-mm-dd string, independent of time zone."""
    days = serial - (serial >= EXCEL_LEAP_BUG_SERIAL).cast("int")
    return date_add(lit(SERIAL_DATE_EPOCH).cast("date"), days).cast("string")


def normalize_date(text: Column) -> Column:
    """Convert serial dates (exactly five ASCII digits) to yyyy-mm-dd, leaving other values unchanged."""
    return when(is_serial_date(text), serial_to_date(text.try_cast("int"))).otherwise(
        text
    )


def normalize_date_column(df: DataFrame, column: str = DATE_COLUMN) -> DataFrame:
    """Apply ``normalize_date`` to ``column`` if it exists."""
    return (
        df.withColumn(column, normalize_date(col(column)))
        if column in df.columns
        else df
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
