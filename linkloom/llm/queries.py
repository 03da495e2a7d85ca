"""Predefined ``(spark, data_dir)`` queries over a stored corpus. Large values are returned as digests.

``data_dir`` contains Parquet datasets: ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from linkloom.llm import bpe, embeddings, packing, simhash, substrings, toxicity, warc
from linkloom.llm.quality_classifier import classify_quality, fit_quality_classifier
from linkloom.llm.quality_rules import apply_quality_rules, fit_quality_rules
from linkloom.llm.segments import TOKEN_ID, vocabulary_path
from linkloom.scratch import materialize, new_scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and a digest of its remaining words."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(documents, vocabulary_path(RANK_FILE)).select(
        "doc_id",
        (octet_length("ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality classifier without labels and return each document's score and ``kept`` flag."""
    documents = read_table(spark, data_dir, "documents")
    return classify_quality(documents, fit_quality_classifier(documents)).select(
        "doc_id", "score", "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences. Holds out 20% of the labels for evaluation."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(documents, labels.filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int")
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "offending",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read the records back. Revisit records report the original response's payload."""
    warc_dir = new_scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records = warc.read_warc(spark, warc_dir).selectExpr(
        "CAST(fields['warc-page-id'] AS long) AS page_id",
        "CAST(octet_length(payload) AS long) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "record_id",
        "refers_to",
    )
    resolved = warc.resolve_revisits(
        materialize(records), ["page_id", "payload_bytes", "payload_digest"]
    )
    return resolved.selectExpr(
        "page_id",
        "if(refers_to IS NULL, payload_bytes, original.payload_bytes) AS payload_bytes",
        "if(refers_to IS NULL, payload_digest, original.payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest doc_id in its near-duplicate group."""
    groups = simhash.group_by_simhash(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and the trees fitted to the labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = fit_quality_rules(documents, read_table(spark, data_dir, "labels"))
    return apply_quality_rules(documents, rules).drop("text")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group's representative, and whether it is that representative."""
    return embeddings.group_similar_embeddings(
        read_table(spark, data_dir, "embeddings")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(documents: DataFrame) -> DataFrame:
    """Chunk and pack ``documents``, replacing each chunk's token ids with a checksum."""
    chunks = packing.tokenize_and_chunk(documents, vocabulary_path(TOKENIZER_FILE))
    checksummed = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_chunks(checksummed, packing.estimate_pool_count(documents))
