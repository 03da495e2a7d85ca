"""Helpers for writing small test catalogues in the Parquet storage layout."""

from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linkloom.model import SOURCE_TABLES
from linkloom.sources.catalogue import DATA_SET_BY_TABLE, SCHEMAS, get_stored_name

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_catalogue(folder: Path, **rows_by_name: list[tuple]) -> str:
    """Write all data sets as Parquet. Rows are keyed by source table or data set name; missing values are null."""
    rows_by_data_set = defaultdict(list)
    for name, rows in rows_by_name.items():
        if name in SOURCE_TABLES:
            columns = [get_stored_name(column) for column in SOURCE_TABLES[name]]
            rows_by_data_set[DATA_SET_BY_TABLE[name]] += [
                dict(zip(columns, row), source_table=name) for row in rows
            ]
        else:
            rows_by_data_set[name] += [
                dict(zip(_arrow_schema(name).names, row)) for row in rows
            ]
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        table = pa.Table.from_pylist(rows_by_data_set[name], _arrow_schema(name))
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=5_000)
    return str(folder)


def _arrow_schema(data_set: str) -> pa.Schema:
    fields = (field.split() for field in SCHEMAS[data_set].split(", "))
    return pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
