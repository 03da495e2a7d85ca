"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus's Parquet datasets. All
stages but the last preserve the input columns, whatever their names, including null values. Stages are independent
of each other and process full texts without truncation. An empty corpus produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from linkloom.llm.quality_classifier import filter_by_classifier, fit_quality_classifier
from linkloom.llm.quality_rules import filter_by_rules, fit_quality_rules
from linkloom.llm.queries import packing_layout, read_table
from linkloom.llm.simhash import drop_near_duplicates
from linkloom.llm.substrings import drop_repeated_passages
from linkloom.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with fixed quality rules and decision trees trained on the corpus labels.

    Null and empty texts are dropped. Only the text is evaluated, so duplicate rows get the same result and null
    ids are allowed.
    """
    return filter_by_rules(
        docs, fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on weak labels derived from the same documents.

    Null and empty texts are dropped. Only the text is evaluated, so duplicate rows get the same result and null
    ids are allowed.
    """
    return filter_by_classifier(docs, fit_quality_classifier(docs))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates.

    Null and empty texts form one group. Identical rows are deduplicated, but all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages after their first occurrence and recompute ``n_chars``. No documents are dropped.

    Null text becomes an empty string. Null ids sort last, and among duplicate rows only one keeps its text.
    """
    deduped_df = drop_repeated_passages(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a sequence.

    Null or empty text becomes a single end token. Every row is packed, including those with null or duplicate ids.
    """
    return packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
