"""The stored catalogue: a directory of Parquet data sets, some of which combine several source tables."""

from collections.abc import Collection, Iterable, Iterator, Mapping
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkloom.functions.dates import normalize_date_column
from linkloom.model import EDITABLE_NODES, ROOT_TABLE, SOURCE_TABLES, Tables
from linkloom.operators.joins import union_by_name

# Source table -> output column name -> SQL expression.
Selections = Mapping[str, Mapping[str, str]]

# Data sets that hold one source table each.
_SINGLE_TABLE_DATA_SETS = {
    ROOT_TABLE: "resources",
    "individual": "individual",
    "institutions": "institutions",
    "individual_resource": "individual_resource",
    "subject_resource": "subject_resource",
}

# Data sets that hold several source tables, with source_table as the discriminator column.
_MULTI_TABLE_DATA_SETS = {
    "resource_links": (
        "resource_workflow",
        "resource_rights",
        "resource_relation",
        "resource_pathway",
        "group_resource",
    ),
    "affiliation_links": (
        "individual_institution",
        "individual_member",
        "individual_groupall",
        "individual_group",
        "institution_country",
        "institution_organisationtype",
        "institution_institutionrole",
    ),
    "vocabularies": (
        "workflow",
        "rights",
        "relation",
        "pathway",
        "orgtype",
        "institution_roles",
        "workinggroup",
        "interestgroup",
    ),
}

# Source column name -> stored column name, where the two differ.
_STORED_COLUMN_NAMES = {
    "group": "group_name",
    "type": "rights_type",
    "source": "pathway_source",
}

DATA_SET_BY_TABLE = _SINGLE_TABLE_DATA_SETS | {
    table: data_set
    for data_set, tables in _MULTI_TABLE_DATA_SETS.items()
    for table in tables
}


def get_stored_name(column: str) -> str:
    return _STORED_COLUMN_NAMES.get(column, column)


def _build_source_column_expr(column: str) -> str:
    """Alias a stored column to its source name, with ``''`` for null. Leave source_table as is for filter pushdown."""
    return (
        column
        if column == "source_table"
        else f"coalesce({get_stored_name(column)}, '') AS `{column}`"
    )


def _get_columns(tables: Iterable[str]) -> list[str]:
    return list(
        dict.fromkeys(column for table in tables for column in SOURCE_TABLES[table])
    )


def _build_string_schema(tables: Iterable[str]) -> str:
    return ", ".join(
        f"{get_stored_name(column)} string" for column in _get_columns(tables)
    )


SCHEMAS = {
    **{
        data_set: _build_string_schema([table])
        for table, data_set in _SINGLE_TABLE_DATA_SETS.items()
    },
    **{
        data_set: f"source_table string, {_build_string_schema(tables)}"
        for data_set, tables in _MULTI_TABLE_DATA_SETS.items()
    },
    "export_files": "file_id bigint, folder string, file_name string, header_text string",
    "export_records": "record_id bigint, file_id bigint, record_text string",
    "indexed_documents": "uuid_rda string, body string",
    "resource_updates": f"update_id bigint, exported_at timestamp, {_build_string_schema([ROOT_TABLE])}",
    "node_updates": f"update_id bigint, exported_at timestamp, source_table string, {_build_string_schema(EDITABLE_NODES)}",
}


def read_data_set(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a data set as stored. The explicit schema avoids a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


class Catalogue(Mapping[str, DataFrame]):
    """The 25 source tables of a stored catalogue. Data sets are opened lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str, repair_dates: bool = True):
        self._spark = spark
        self._data_dir = data_dir
        self._repair_dates = repair_dates
        self._data_sets: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        return _extract_table(self._data_set(DATA_SET_BY_TABLE[table]), table)

    def __contains__(self, table: object) -> bool:
        return table in SOURCE_TABLES

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)

    def gather(self, selections: Selections) -> DataFrame:
        """Union the selections like the module-level ``gather``, with one scan per data set instead of per table."""
        dfs = []
        for data_set, tables in groupby(
            sorted(selections, key=DATA_SET_BY_TABLE.get), DATA_SET_BY_TABLE.get
        ):
            data_set_selections = {table: selections[table] for table in tables}
            if data_set in _MULTI_TABLE_DATA_SETS:
                dfs.append(
                    _select_from_multi_table(
                        self._data_set(data_set), data_set_selections
                    )
                )
            else:
                dfs.append(_select_and_union(self, data_set_selections))
        return union_by_name(dfs)

    def rows_with(self, table: str, **filters: Collection[str]) -> DataFrame:
        """Apply ``rows_with`` before filling nulls, since only filters on raw columns are pushed down to Parquet."""
        stored_df = read_data_set(self._spark, self._data_dir, DATA_SET_BY_TABLE[table])
        for column, values in filters.items():
            stored_col = col(get_stored_name(column))
            stored_df = stored_df.filter(
                stored_col.isin(*values) | (stored_col.isNull() & lit("" in values))
            )
        return _extract_table(
            self._delivered(stored_df, DATA_SET_BY_TABLE[table]), table
        )

    def _data_set(self, name: str) -> DataFrame:
        if name not in self._data_sets:
            self._data_sets[name] = self._delivered(
                read_data_set(self._spark, self._data_dir, name), name
            )
        return self._data_sets[name]

    def _delivered(self, stored_df: DataFrame, name: str) -> DataFrame:
        tables = [
            table for table, data_set in DATA_SET_BY_TABLE.items() if data_set == name
        ]
        columns = _get_columns(tables) + (
            ["source_table"] if name in _MULTI_TABLE_DATA_SETS else []
        )
        df = stored_df.selectExpr(*map(_build_source_column_expr, columns))
        return normalize_date_column(df) if self._repair_dates else df


def _extract_table(data_set_df: DataFrame, table: str) -> DataFrame:
    if table in _SINGLE_TABLE_DATA_SETS:
        return data_set_df
    return data_set_df.filter(f"source_table = '{table}'").selectExpr(
        *SOURCE_TABLES[table]
    )


def rows_with(tables: Tables, table: str, **filters: Collection[str]) -> DataFrame:
    """Return rows where each named key or label column has one of the given values, using filter pushdown."""
    if isinstance(tables, Catalogue):
        return tables.rows_with(table, **filters)
    df = tables[table]
    for column, values in filters.items():
        df = df.filter(col(column).isin(*values))
    return df


def gather(tables: Tables, selections: Selections) -> DataFrame:
    """Union several tables into one DataFrame with source_table followed by the columns selected from each.

    A column is null in the rows of tables that don't select it.
    """
    return (
        tables.gather(selections)
        if isinstance(tables, Catalogue)
        else _select_and_union(tables, selections)
    )


def _select_and_union(tables: Tables, selections: Selections) -> DataFrame:
    return union_by_name(
        tables[table].selectExpr(
            f"'{table}' AS source_table",
            *(f"{sql} AS {name}" for name, sql in columns.items()),
        )
        for table, columns in selections.items()
    )


def _select_from_multi_table(df: DataFrame, selections: Selections) -> DataFrame:
    def build_column_expr(name: str) -> str:
        exprs = [columns.get(name, "NULL") for columns in selections.values()]
        cases = " ".join(
            f"WHEN '{table}' THEN {sql}" for table, sql in zip(selections, exprs)
        )
        return exprs[0] if len(set(exprs)) == 1 else f"CASE source_table {cases} END"

    column_names = dict.fromkeys(
        name for columns in selections.values() for name in columns
    )
    filtered_df = df.filter(col("source_table").isin(*selections))
    return filtered_df.selectExpr(
        "source_table",
        *(f"{build_column_expr(name)} AS {name}" for name in column_names),
    )
