"""Normalization of column, table and label names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    lit,
    lower,
    ltrim,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    try_element_at,
)

# Supported file extensions and their delimiters.
DELIMITERS = {".csv": ",", ".tsv": "\t", ".psv": "|"}

# Unicode whitespace characters, plus the byte-order mark.
_WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)
_EXTENSION_PATTERN = r"\.[^.]*\z"


def clean_name(text: Column | str) -> Column:
    """Trim and lowercase a name, replace hyphens and spaces with ``_``, and keep only ``a-z 0-9 _ #``.

    ``No# (total)`` becomes ``no#_total``. Cleaning is idempotent, and the result may be empty.
    """
    trimmed = trim(text, lit(_WHITESPACE_CHARS))
    return lower(
        regexp_replace(_separators_to_underscores(trimmed), "[^a-zA-Z0-9_#]+", "")
    )


def infer_delimiter(file_name: Column | str) -> Column:
    """Infer the delimiter from the file extension, or return null if it is unsupported.

    Matching is case-sensitive, and a bare extension such as ``.csv`` is not a valid file name.
    """
    extension = regexp_extract(file_name, f"(?s).({_EXTENSION_PATTERN})", 1)
    delimiters = create_map(
        *(lit(text) for pair in DELIMITERS.items() for text in pair)
    )
    return try_element_at(delimiters, extension)


def table_name(file_name: Column | str) -> Column:
    """Derive a table name from a file name: ``My-Table 1.csv`` becomes ``my_table_1``. Other punctuation is kept."""
    return lower(
        _separators_to_underscores(
            regexp_replace(
                ltrim(file_name, lit(_WHITESPACE_CHARS)), _EXTENSION_PATTERN, ""
            )
        )
    )


def _separators_to_underscores(text: Column) -> Column:
    return replace(replace(text, lit("-"), lit("_")), lit(" "), lit("_"))
