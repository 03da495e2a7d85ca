"""Parsing of delimited records into fields.

Spaces around a field are trimmed. A field that then starts with a double quote extends to its closing
quote, and quotes inside it are escaped by doubling. Other quotes and backslashes are literal text.

``from_csv`` cannot be configured to follow these rules: it trims tabs as well as spaces and silently
accepts malformed quoting. All quantifiers below are possessive, so matching takes linear time and
constant stack space regardless of field length.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

from linkloom.functions.names import DELIMITERS
from linkloom.functions.text import is_full_match

Delimiter = Column | str

_OPEN_QUOTE_PATTERN = '"(?:[^"]++|"")*+'


def _field_pattern(delimiter: str) -> str:
    return rf' *+(?:{_OPEN_QUOTE_PATTERN}" *+|(?!")[^{delimiter}\r\n]*+)'


def _record_pattern(delimiter: str) -> str:
    return f"{_field_pattern(delimiter)}(?:[{delimiter}]{_field_pattern(delimiter)})*+"


def _open_record_pattern(delimiter: str) -> str:
    return f"(?:{_field_pattern(delimiter)}[{delimiter}])*+ *+{_OPEN_QUOTE_PATTERN}"


def _trimmed_field_pattern(delimiter: str) -> str:
    return rf'\G *+({_OPEN_QUOTE_PATTERN}"|(?: *+[^{delimiter} ]++)*+) *+[{delimiter}]'


def match_first_record(text: str, delimiter: str) -> tuple[str, str] | None:
    """Return the first record and its line terminator (``''`` at end of input), or None if it is malformed."""
    match = re.match(rf"({_record_pattern(delimiter)})(\r\n|\r|\n|\Z)", text)
    return (match[1], match[2]) if match else None


def is_record_prefix(text: str, delimiter: str) -> bool:
    """Return whether ``text`` is a valid prefix of a single record, possibly ending partway through a CRLF."""
    return bool(
        re.fullmatch(
            rf"{_record_pattern(delimiter)}\r?|{_open_record_pattern(delimiter)}", text
        )
    )


def has_quoted_line_break(text: str, delimiter: str) -> bool:
    """Return whether any line of ``text`` except the last ends inside a quoted field."""
    return any(
        re.fullmatch(_open_record_pattern(delimiter), line)
        for line in text.split("\n")[:-1]
        if '"' in line
    )


def is_blank(text: str) -> Column:
    return expr(f"trim({text}) = ''")


def is_well_formed(text: str, delimiter: Delimiter) -> Column:
    """Return false if the record has an unclosed quote, text after a closing quote, or an unquoted line break."""
    return _branch_by_delimiter(
        delimiter, lambda sep: expr(_well_formed_sql(text, sep))
    )


def has_unclosed_quote(text: Column, delimiter: Delimiter) -> Column:
    """Return whether ``text`` is a valid record prefix that ends inside a quoted field."""
    return _branch_by_delimiter(
        delimiter, lambda sep: is_full_match(text, _open_record_pattern(sep))
    )


def parse_fields(text: str, delimiter: str) -> Column:
    """Parse the record in column ``text`` into field values. The record must be well formed."""
    return expr(_fields_sql(text, delimiter))


def split_record(text: str, delimiter: Delimiter) -> Column:
    """Split the record in column ``text`` into field values, or return null if it is blank or malformed."""
    return _when_well_formed(text, delimiter, _fields_sql)


def count_fields(text: str, delimiter: Delimiter) -> Column:
    """Count the fields that ``split_record`` would return. This is much faster than extracting them."""
    return _when_well_formed(text, delimiter, _field_count_sql)


def _when_well_formed(
    text: str, delimiter: Delimiter, build_sql: Callable[[str, str], str]
) -> Column:
    def build_expr(sep: str) -> Column:
        return expr(f"if({_well_formed_sql(text, sep)}, {build_sql(text, sep)}, NULL)")

    return when(~is_blank(text), _branch_by_delimiter(delimiter, build_expr))


# Most records have no quotes or padding, so these expressions give them a fast path that skips the regexes.


def _well_formed_sql(text: str, delimiter: str) -> str:
    return rf"""
        CASE WHEN contains({text}, '"') THEN {text} RLIKE r'\A{_record_pattern(delimiter)}\z'
        ELSE NOT (contains({text}, '\n') OR contains({text}, '\r')) END
    """


def _fields_sql(text: str, delimiter: str) -> str:
    return f"""
        CASE WHEN contains({text}, '"') OR contains({text}, ' {delimiter}') OR contains({text}, '{delimiter} ')
        THEN transform(
            regexp_extract_all({text} || '{delimiter}', r'{_trimmed_field_pattern(delimiter)}'),
            cell -> if(startswith(cell, '"'), replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)
        )
        ELSE split(trim({text}), r'{re.escape(delimiter)}') END
    """


def _field_count_sql(text: str, delimiter: str) -> str:
    return f"""
        CASE WHEN contains({text}, '"') THEN regexp_count({text} || '{delimiter}', r'{_field_pattern(delimiter)}[{delimiter}]')
        ELSE octet_length({text}) - octet_length(replace({text}, '{delimiter}')) + 1 END
    """


def _branch_by_delimiter(
    delimiter: Delimiter, build_expr: Callable[[str], Column]
) -> Column:
    """Build one branch per delimiter, so that each regex is a constant and is compiled only once."""
    if isinstance(delimiter, str):
        return build_expr(delimiter)
    return coalesce(
        *(when(delimiter == sep, build_expr(sep)) for sep in DELIMITERS.values())
    )
