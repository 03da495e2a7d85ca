"""Build documents (resource rows with nine nested lists) and serialize them to JSON."""

from collections import ChainMap
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by

from linkloom.errors import ViewInputError
from linkloom.functions.bodies import columns_to_json
from linkloom.model import (
    DOCUMENT_ID,
    RESOURCE_LINK_TABLES,
    ROOT_TABLE,
    ROOT_COLUMNS,
    SOURCE_TABLES,
    Tables,
)
from linkloom.operators.joins import attach, hot_keys, skew_aware_join
from linkloom.parallel import run_concurrently
from linkloom.plans.affiliations import INSTITUTION_KEY, PERSON_KEY
from linkloom.plans.relations import (
    CONTRIBUTOR_LISTS,
    LIST_SOURCES,
    LISTS,
    build_document_lists,
)
from linkloom.scratch import materialize
from linkloom.sources.catalogue import rows_with

# Person and institution tables, identified by the key in their first column.
_PERSON_TABLES = [
    table
    for table, (key, *_) in SOURCE_TABLES.items()
    if key in (PERSON_KEY, "uuid_rda_member")
]
_INSTITUTION_TABLES = [
    table for table, (key, *_) in SOURCE_TABLES.items() if key == INSTITUTION_KEY
]


def get_required_columns(
    list_names: Iterable[str] = LISTS,
) -> dict[str, tuple[str, ...]]:
    """Return the columns, by table, required to build documents with the given lists."""
    source_tables = (table for name in list_names for table in LIST_SOURCES[name])
    return {ROOT_TABLE: (DOCUMENT_ID,)} | {
        table: SOURCE_TABLES[table] for table in source_tables
    }


def validate_inputs(tables: Tables, list_names: Collection[str] = LISTS) -> None:
    """Raise ``ViewInputError`` listing all missing tables, missing columns and name collisions, if any."""
    problems = []
    for table, required_columns in get_required_columns(list_names).items():
        if table not in tables:
            problems.append(f"table {table} is missing")
            continue
        available_columns = tables[table].columns
        problems += [
            f"table {table} lacks column {name}"
            for name in required_columns
            if name not in available_columns
        ]
        if table == ROOT_TABLE:
            problems += [
                f"column {name} of {ROOT_TABLE} has the name of a list"
                for name in list_names
                if name in available_columns
            ]
    if problems:
        raise ViewInputError("the documents can't be built", problems)


class NestedLists:
    """Nested lists for all document ids, ready to join to root rows. Empty lists are null.

    Lists are aggregated before joining to avoid join fan-out. With ``whole``, they share more computation,
    which suits reading full documents but leaves little to gain from column pruning.
    """

    def __init__(
        self, tables: Tables, list_names: Collection[str] = LISTS, whole: bool = False
    ):
        # Each join holds sorter memory until its task ends, so the small lists share one join. Keeping the large
        # lists separate lets Spark prune them when a query doesn't select them.
        small_lists = tuple(
            name for name in list_names if name not in CONTRIBUTOR_LISTS
        )
        large_lists = tuple(name for name in CONTRIBUTOR_LISTS if name in list_names)
        list_groups = filter(
            None,
            (
                [small_lists, large_lists]
                if whole
                else [small_lists, *((name,) for name in large_lists)]
            ),
        )
        self._names = list_names
        self._frames = run_concurrently(
            tables[ROOT_TABLE].sparkSession,
            lambda group: build_document_lists(tables, group),
            list_groups,
        )

    def attach(self, roots: DataFrame, distinct_ids: bool = False) -> DataFrame:
        """Append the list columns to ``roots``. Hot keys are detected and salted unless ``distinct_ids`` is set."""
        salts = None if distinct_ids else hot_keys(roots, DOCUMENT_ID)
        return attach(roots, self._frames, DOCUMENT_ID, salts).selectExpr(
            *_quote_identifiers(roots.columns), *self._names
        )


def build_root_expressions(
    available_columns: Sequence[str], columns: Sequence[str] | None = None
) -> list[str]:
    """Build SQL expressions for a document's root ``columns``, using null for missing columns.

    Defaults to the id, the remaining ``available_columns``, and then any missing standard columns.
    """
    names = dict.fromkeys(
        [DOCUMENT_ID, *(columns or [*available_columns, *ROOT_COLUMNS])]
    )
    return [
        f"`{name}`" if name in available_columns else f"string(NULL) AS `{name}`"
        for name in names
    ]


def select_root_rows(tables: Tables, columns: Sequence[str] | None = None) -> DataFrame:
    """Project resource rows onto the document's root columns. See ``build_root_expressions``."""
    return tables[ROOT_TABLE].selectExpr(
        *build_root_expressions(tables[ROOT_TABLE].columns, columns)
    )


def deduplicate_roots(roots: DataFrame) -> DataFrame:
    """Keep the row whose JSON body sorts last for each id. Lists depend only on the id, so they aren't compared."""
    row_struct = expr(f"struct({', '.join(_quote_identifiers(roots.columns))})")
    deduplicated = roots.groupBy(DOCUMENT_ID).agg(
        max_by(row_struct, columns_to_json(roots.columns)).alias("_row")
    )
    return deduplicated.selectExpr(
        *(name if name == DOCUMENT_ID else f"_row.`{name}`" for name in roots.columns)
    )


def documents(
    tables: Tables,
    list_names: Collection[str] = LISTS,
    root_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Build one document per resource row, including duplicates."""
    return NestedLists(tables, list_names).attach(
        select_root_rows(tables, root_columns)
    )


def build_documents_for_roots(
    roots: DataFrame,
    tables: Tables,
    list_names: Collection[str] = LISTS,
    distinct_ids: bool = False,
) -> DataFrame:
    """Join the nested lists to the given root rows, preserving all root columns.

    Unrelated resources, people and institutions are filtered out on read, so downstream work
    scales with ``roots`` rather than with the full catalogue.
    """
    filtered_tables = ChainMap({ROOT_TABLE: materialize(roots, compact=True)}, tables)
    required_tables = get_required_columns(list_names)

    def filter_by_keys(table_names: Iterable[str], keys: DataFrame) -> None:
        for table in table_names:
            if table in required_tables:
                join_key = SOURCE_TABLES[table][0]
                filtered_tables[table] = skew_aware_join(
                    tables[table], keys.toDF(join_key), join_key, "left_semi"
                )

    filter_by_keys(
        RESOURCE_LINK_TABLES, filtered_tables[ROOT_TABLE].select(DOCUMENT_ID).distinct()
    )
    if "individual_resource" in required_tables:
        # Materialize these links because they are reused and determine which nodes are needed.
        for link_table, key, node_tables in (
            ("individual_resource", PERSON_KEY, _PERSON_TABLES),
            ("individual_institution", INSTITUTION_KEY, _INSTITUTION_TABLES),
        ):
            filtered_tables[link_table] = materialize(
                filtered_tables[link_table], compact=True
            )
            filter_by_keys(
                node_tables, filtered_tables[link_table].select(key).distinct()
            )
    return NestedLists(filtered_tables, list_names, whole=True).attach(
        filtered_tables[ROOT_TABLE], distinct_ids
    )


def get_documents_by_id(tables: Tables, ids: Collection[str]) -> DataFrame:
    """Build documents for a small set of ids, pushing the id filter down to the scans for data skipping."""
    link_tables = {
        table: rows_with(tables, table, uuid_resource=ids)
        for table in RESOURCE_LINK_TABLES
    }
    filtered_tables = ChainMap(
        {ROOT_TABLE: rows_with(tables, ROOT_TABLE, uuid_rda=ids)}, link_tables, tables
    )
    return build_documents_for_roots(select_root_rows(filtered_tables), filtered_tables)


def serialize_documents(unique_documents: DataFrame) -> DataFrame:
    """Serialize documents with distinct ids to the index schema: uuid_rda and ``body``."""
    return unique_documents.select(
        DOCUMENT_ID, columns_to_json(unique_documents.columns).alias("body")
    )


def _quote_identifiers(names: Iterable[str]) -> list[str]:
    return [f"`{name}`" for name in names]
