"""CLI for the corpus operators. Each job reads Parquet or WARC and writes its full result to a new directory."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from linkloom.llm import bpe, packing, quality_classifier, quality_rules, toxicity, warc
from linkloom.llm.embeddings import group_similar_embeddings
from linkloom.llm.simhash import drop_near_duplicates
from linkloom.llm.substrings import drop_repeated_passages
from linkloom.llm.url_filter import flag_blocked_captures
from linkloom.session import build_session


def archive(spark: SparkSession, pages: str, output: str) -> None:
    """Write pages (page_id, url, html) as WARC archives."""
    warc.write_warc(spark.read.parquet(pages), output)


def salvage(spark: SparkSession, archives: str, output: str) -> None:
    """Read WARC archives into a table partitioned by record type. Corrupt byte ranges have the type 'quarantined'."""
    warc.read_warc(spark, archives).write.parquet(output, partitionBy="record_type")


def filter_urls(
    spark: SparkSession, captures: str, list_changes: str, output: str
) -> None:
    """Keep the captures (url, fetched_at) that were not blocklisted at fetch time."""
    flagged_df = flag_blocked_captures(
        spark.read.parquet(captures), spark.read.parquet(list_changes)
    )
    flagged_df.filter("NOT blocked").write.parquet(output)


def filter_by_rules(
    spark: SparkSession, documents: str, labels: str, output: str
) -> None:
    """Keep the documents that pass both the fixed rules and a tree model trained on labels (doc_id, quality)."""
    documents_df = spark.read.parquet(documents)
    rules = quality_rules.fit_quality_rules(documents_df, spark.read.parquet(labels))
    quality_rules.filter_by_rules(documents_df, rules).write.parquet(output)


def filter_by_classifier(spark: SparkSession, documents: str, output: str) -> None:
    """Keep the documents accepted by a quality classifier trained without labels."""
    documents_df = spark.read.parquet(documents)
    classifier = quality_classifier.fit_quality_classifier(documents_df)
    quality_classifier.filter_by_classifier(documents_df, classifier).write.parquet(
        output
    )


def score_toxicity(
    spark: SparkSession, documents: str, labels: str, output: str
) -> None:
    """Add each document's toxicity score and toxic sentences, using a model trained on labels (doc_id, toxic)."""
    documents_df = spark.read.parquet(documents)
    toxicity.score_toxicity(
        documents_df, toxicity.fit_toxicity(documents_df, spark.read.parquet(labels))
    ).write.parquet(output)


def dedup_documents(spark: SparkSession, documents: str, output: str) -> None:
    """Keep the first document in each group of near-duplicates."""
    drop_near_duplicates(spark.read.parquet(documents)).write.parquet(output)


def dedup_passages(spark: SparkSession, documents: str, output: str) -> None:
    """Remove duplicate passages from the documents, keeping the first occurrence."""
    drop_repeated_passages(spark.read.parquet(documents)).write.parquet(output)


def group_vectors(spark: SparkSession, embeddings: str, output: str) -> None:
    """Assign each vector (vec_id, embedding) to a near-duplicate group and flag the one to keep."""
    group_similar_embeddings(spark.read.parquet(embeddings)).write.parquet(output)


def encode(spark: SparkSession, documents: str, rank_file: str, output: str) -> None:
    """Replace each text with its packed token ids."""
    bpe.encode(spark.read.parquet(documents), rank_file).drop("text").write.parquet(
        output
    )


def decode(spark: SparkSession, encoded: str, rank_file: str, output: str) -> None:
    """Replace packed token ids with their decoded bytes."""
    bpe.decode(spark.read.parquet(encoded), rank_file).drop("ids").write.parquet(output)


def pack(spark: SparkSession, documents: str, tokenizer_file: str, output: str) -> None:
    """Tokenize the documents and pack them into training sequences."""
    documents_df = spark.read.parquet(documents)
    packed_df = packing.pack_chunks(
        packing.tokenize_and_chunk(documents_df, tokenizer_file),
        packing.estimate_pool_count(documents_df),
    )
    packing.assemble_sequences(packed_df).write.parquet(output)


JOBS = (
    archive,
    salvage,
    filter_urls,
    filter_by_rules,
    filter_by_classifier,
    score_toxicity,
    dedup_documents,
    dedup_passages,
    group_vectors,
    encode,
    decode,
    pack,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named by the first argument. The remaining arguments are its paths, in parameter order."""
    parser = argparse.ArgumentParser(prog="python -m linkloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for param_name in list(inspect.signature(job).parameters)[1:]:
            subparser.add_argument(param_name)
    args = vars(parser.parse_args(argv))
    args.pop("job")(build_session(), **args)
    return 0
