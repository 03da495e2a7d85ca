"""Full-text search of the catalogue: a persisted inverted index, ranked by BM25 (Robertson and Zaragoza, 2009)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    log1p,
    size,
)

from linkloom.model import DOCUMENT_ID, Tables
from linkloom.operators.joins import skew_aware_join
from linkloom.operators.ranking import top_n_per_key, with_surrogate_keys
from linkloom.operators.spreading import repartition_for_fanout
from linkloom.plans.documents import select_root_rows
from linkloom.plans.links import get_keyword_links, get_resource_ids
from linkloom.scratch import materialize, materialize_with_metric
from linkloom.sinks.keyed import KeyedTable

DEFAULT_TOP_K = 10
# Term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

_SEARCHES_PER_ROW = 1024
_SCHEMA = f"word string, {DOCUMENT_ID} string, weight double"


class TextIndex:
    """An inverted index of BM25 weights per term and document. A search reads only the buckets of its query terms."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._postings = KeyedTable(spark, path, ["word", DOCUMENT_ID], _SCHEMA)

    def exists(self) -> bool:
        return self._postings.exists()

    def replace(self, tables: Tables) -> None:
        """Rebuild the index from each resource ID's distinct titles, distinct descriptions and distinct keywords."""
        root_texts_df = select_root_rows(tables).unpivot(
            DOCUMENT_ID, ["title", "dc_description"], "field", "text"
        )
        keywords_df = get_keyword_links(tables).selectExpr(
            DOCUMENT_ID, "'keyword'", "keyword"
        )
        # IDs are longer than most terms, so use a numeric surrogate key until the last step.
        documents_df = with_surrogate_keys(get_resource_ids(tables), "document")
        texts_df = (
            skew_aware_join(root_texts_df.union(keywords_df), documents_df, DOCUMENT_ID)
            .drop(DOCUMENT_ID)
            .distinct()
        )
        tokens_df = texts_df.select(
            "document", explode(_tokenize("text")).alias("word")
        )
        counts_df = tokens_df.groupBy("document", "word").agg(count("*").alias("uses"))
        term_freqs_df, total_tokens = materialize_with_metric(counts_df, F.sum("uses"))
        doc_count = documents_df.count()

        doc_lengths_df = (
            term_freqs_df.groupBy("document")
            .agg(F.sum("uses").alias("length"))
            .join(documents_df, "document")
        )
        doc_freqs_df = term_freqs_df.groupBy("word").agg(count("*").alias("holders"))
        idf = log1p((doc_count - col("holders") + 0.5) / (col("holders") + 0.5))
        length_norm = BM25_K1 * (
            1 - BM25_B + BM25_B * col("length") * (doc_count / (total_tokens or 1))
        )
        weight = idf * (BM25_K1 + 1) * col("uses") / (col("uses") + length_norm)
        term_stats_df = skew_aware_join(
            skew_aware_join(term_freqs_df, doc_freqs_df, "word"),
            doc_lengths_df,
            "document",
        )
        self._postings.replace(
            term_stats_df.select("word", DOCUMENT_ID, weight.alias("weight"))
        )
        self._postings.reclaim()

    def search(self, queries_df: DataFrame, top_k: int = DEFAULT_TOP_K) -> DataFrame:
        """For each distinct ``search_text``, return the ``top_k`` documents that match any of its terms.

        Scores are compared to six decimal places, and ties are broken by ID.
        """
        texts_df = with_surrogate_keys(
            queries_df.select("search_text").distinct(), "search"
        )
        terms_df = texts_df.select(
            "search", explode(array_distinct(_tokenize("search_text"))).alias("word")
        )
        by_term = terms_df.groupBy(
            "word", expr(f"search DIV {_SEARCHES_PER_ROW} AS part")
        )
        lookup_df = materialize(
            by_term.agg(collect_list("search").alias("searches")).drop("part")
        )
        postings_df = skew_aware_join(
            self._postings.fetch(lookup_df), lookup_df, "word"
        )
        (match_count,) = postings_df.select(F.sum(size("searches"))).first()
        # Shuffle each posting by document once for all queries. After that, only each task's top scores are shuffled.
        matches_df = repartition_for_fanout(
            postings_df, DOCUMENT_ID, match_count or 0
        ).withColumn("search", explode("searches"))
        scores_df = matches_df.groupBy("search", DOCUMENT_ID).agg(
            F.sum("weight").alias("score")
        )
        top_hits_df = top_n_per_key(
            scores_df, ["search"], [F.round("score", 6).desc(), DOCUMENT_ID], top_k
        )
        return top_hits_df.join(texts_df, "search").selectExpr(
            "search_text", "_rank AS hit_rank", DOCUMENT_ID, "score"
        )


def _tokenize(column: str) -> Column:
    """Split a text column into lowercase tokens of Unicode letters and numbers."""
    return expr(
        rf"transform(regexp_extract_all({column}, r'[\p{{L}}\p{{N}}]+', 0), word -> lower(word))"
    )
