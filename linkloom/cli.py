"""Command-line interface. See ``python -m linkloom --help``."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linkloom.errors import InvalidInputError
from linkloom.jobs.catalog import publish_catalog
from linkloom.jobs.load import dump_json, load_tables, load_with_quarantine
from linkloom.jobs.progress import log
from linkloom.jobs.publish import index_changes, publish_store
from linkloom.jobs.run import run
from linkloom.model import ROOT_TABLE
from linkloom.plans.documents import validate_inputs
from linkloom.queries.listing import discover_queries
from linkloom.session import build_session
from linkloom.sinks.bulk import REQUEST_BYTES, HandOver
from linkloom.sinks.index import DocumentIndex
from linkloom.sinks.keyed import DEFAULT_NUM_BUCKETS
from linkloom.sinks.saved import SavedTable, TableStore
from linkloom.sinks.text_index import TextIndex
from linkloom.sources.folder import open_folder, read_folder
from linkloom.sources.literal import literal_rows


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if the input is invalid or missing."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(build_session(options.master), options)
    except InvalidInputError as error:
        print(error.summary + ":", *error.reasons, sep="\n  ", file=sys.stderr)
        return 1
    except FileNotFoundError as error:
        print(f"not found: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of delimited files, build the documents and upsert them into the index."""
    report = run(
        spark,
        options.folder,
        options.store,
        options.index,
        dump_dir=options.dump_json,
        encoding=options.encoding,
        database=options.database,
        buckets=options.buckets,
        slices=options.slices,
        run_id=options.run_id,
    )
    print(
        f"Saved {len(report.tables)} tables and updated the index in {report.seconds:.2f} s"
    )


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate a folder and check that it has all inputs required to build the documents."""
    tables = read_folder(spark, options.folder, options.encoding)
    validate_inputs(tables)
    print(f"{options.folder} is sound and complete: {len(tables)} tables")


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save a folder's files as tables, without building documents."""
    source = open_folder(spark, options.folder, options.encoding)
    store = TableStore(spark, options.store)
    if options.quarantine:
        quarantine = SavedTable(spark, options.quarantine)
        tables = load_with_quarantine(source, store, quarantine)
        print(f"Set {quarantine.read().count()} damaged records aside")
    else:
        tables = load_tables(source, store)
    if options.dump_json:
        dump_json(spark, tables, options.dump_json)
    print(f"Saved {len(tables)} tables")


def _reindex(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build documents from the saved tables and upsert new or changed ones into the index."""
    publish_store(TableStore(spark, options.store))
    print(
        f"Wrote {index_changes(DocumentIndex(spark, options.index)).count()} documents"
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the saved tables and view_resource in Spark's catalog, for other sessions and tools."""
    publish_catalog(TableStore(spark, options.store), options.database)


def _get(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the stored document with the given id."""
    row = _existing(DocumentIndex(spark, options.index)).document(options.id).first()
    if not row.found:
        raise FileNotFoundError(f"the document {options.id!r}")
    print(row.body)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Repartition the index into more buckets if needed. Writes already remove superseded documents."""
    _existing(DocumentIndex(spark, options.index)).grow()


def _list_superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List superseded folders in a store, dump, export or index that are safe to delete."""
    for folder in (
        TableStore(spark, options.path).superseded()
        + DocumentIndex(spark, options.path).superseded()
    ):
        print(folder)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the index as bulk request files for a search engine."""
    bulk_export = HandOver(spark, options.target)
    bulk_export.replace(
        _existing(DocumentIndex(spark, options.index)).read(), options.request_bytes
    )
    print(
        f"Wrote {bulk_export.requests.location()}; {bulk_export.unsendable.read().count()} documents can't be sent"
    )


def _index_text(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build a full-text index of the titles, descriptions and keywords in the saved tables."""
    TextIndex(spark, options.words).replace(
        TableStore(spark, options.store).read([ROOT_TABLE, "subject_resource"])
    )


def _search(spark: SparkSession, options: argparse.Namespace) -> None:
    """Find the ten most relevant resources for each search query."""
    queries_df = literal_rows(
        spark, [[text] for text in options.text], "search_text string"
    )
    _write_or_show(
        _existing(TextIndex(spark, options.words)).search(queries_df), options.output
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement on the saved tables and view_resource."""
    publish_store(TableStore(spark, options.store))
    _write_or_show(spark.sql(options.statement), options.output)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query on a stored catalogue."""
    _write_or_show(
        discover_queries()[options.name](spark, options.data_dir), options.output
    )


def _existing[Index: (DocumentIndex, TextIndex)](index: Index) -> Index:
    if not index.exists():
        raise FileNotFoundError(index.path)
    return index


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


_LOAD_OPTIONS = ("--encoding", "--dump-json")
_COMMANDS = {
    "run": (
        _run,
        "folder",
        "store",
        "index",
        *_LOAD_OPTIONS,
        "--database",
        "--buckets",
        "--slices",
        "--run-id",
    ),
    "check": (_validate, "folder", "--encoding"),
    "load": (_load, "folder", "store", *_LOAD_OPTIONS, "--quarantine"),
    "reindex": (_reindex, "store", "index"),
    "publish": (_publish, "store", "database"),
    "get": (_get, "index", "id"),
    "compact": (_compact, "index"),
    "superseded": (_list_superseded, "path"),
    "export": (_export, "index", "target", "--request-bytes"),
    "index-text": (_index_text, "store", "words"),
    "search": (_search, "words", "text", "--output"),
    "sql": (_sql, "store", "statement", "--output"),
    "query": (_query, "name", "data_dir", "--output"),
}
_ARGUMENTS = {
    "folder": {"help": "a folder of .csv, .tsv and .psv files"},
    "store": {"help": "the folder of saved tables"},
    "index": {"help": "the folder of the document index"},
    "target": {
        "help": "the folder for the requests and the report of unsendable documents"
    },
    "database": {
        "help": "a database of Spark's catalog, which is created if it is missing"
    },
    "id": {"help": "a uuid_rda"},
    "path": {"help": "the folder of a store, dump, export or index"},
    "words": {"help": "the folder of the text index"},
    "text": {"nargs": "+", "help": "what to search for"},
    "statement": {"help": "Spark SQL"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "the folder of the catalogue's Parquet data sets"},
    "--dump-json": {
        "metavar": "DIR",
        "help": "also dump each cleaned table as JSON lines",
    },
    "--encoding": {
        "default": "utf-8",
        "help": "of the files, if they have one byte per character: cp1252, say",
    },
    "--database": {
        "help": "also publish the tables and the view in this database of Spark's catalog"
    },
    "--buckets": {
        "type": int,
        "default": DEFAULT_NUM_BUCKETS,
        "help": "hash buckets of a new index; take one per expected GB",
    },
    "--request-bytes": {
        "type": int,
        "default": REQUEST_BYTES,
        "help": "the most that a request may hold",
    },
    "--slices": {
        "type": int,
        "default": 1,
        "help": "index the documents in this many parts",
    },
    "--run-id": {
        "default": "",
        "help": "name this export, so that a restart skips finished work",
    },
    "--quarantine": {
        "metavar": "DIR",
        "help": "set damaged records aside instead of refusing the folder",
    },
    "--output": {
        "metavar": "DIR",
        "help": "write all rows as Parquet instead of showing the first",
    },
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "linkloom", description="Nested documents from node and link files."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
