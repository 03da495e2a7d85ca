"""Helpers for comparing results as multisets of rows and running reference SQL queries in DuckDB."""

import math
from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from linkloom.model import SOURCE_TABLES
from linkloom.queries.equivalents import load_equivalent_sql
from linkloom.sources.catalogue import SCHEMAS
from tests.support.catalogues import write_catalogue


def run_sql(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(query)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def run_reference_query(data_dir: str, name: str) -> list[dict]:
    """Run one of the library's SQL files in DuckDB and return its rows."""
    return run_sql(data_dir, load_equivalent_sql([name])[name])


def write_catalogue_from_folder(data_dir: str, folder: str, output_dir: Path) -> str:
    """Load an archived folder with the reference SQL and write it as a catalogue for further queries."""
    records = defaultdict(dict)
    for cell in run_reference_query(data_dir, "loaded_cells"):
        if cell["folder"] == folder and cell["table_name"] in SOURCE_TABLES:
            records[cell["table_name"], cell["record_id"]][cell["name"]] = cell["value"]
    tables = defaultdict(list)
    for (table, _), cells in records.items():
        tables[table].append(tuple(map(cells.get, SOURCE_TABLES[table])))
    return write_catalogue(output_dir / folder, **tables)


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in ascending order, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(actual_df: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that rows match, ignoring row order and float rounding. Column, field and list order must match."""

    def comparison_key(row: dict) -> str:
        return repr(
            {
                name: "float" if isinstance(value, float) else value
                for name, value in row.items()
            }
        )

    actual = sorted(collect_dicts(actual_df), key=comparison_key)
    expected = sorted(expected, key=comparison_key)
    for actual_row, expected_row in zip(actual, expected):
        assert comparison_key(actual_row) == comparison_key(
            expected_row
        ), f"found {actual_row}\nwanted {expected_row}"
        for name, value in actual_row.items():
            assert not isinstance(value, float) or math.isclose(
                value, expected_row[name]
            ), f"{actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"
