"""Bag-of-words features for resources, and a DataFrame-backed naive Bayes model."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    exp,
    explode,
    floor,
    inline,
    log,
    log1p,
    sqrt,
    struct,
)

from linkloom.functions.text import extract_terms
from linkloom.model import DOCUMENT_ID, ROOT_TABLE, Tables
from linkloom.operators.joins import skew_aware_join
from linkloom.operators.ranking import with_surrogate_keys
from linkloom.operators.spreading import repartition_for_fanout
from linkloom.plans.links import get_keyword_links, get_resource_ids
from linkloom.scratch import materialize, materialize_with_metric

RESOURCE = "resource"

# Logarithms are summed as fixed-point integers in this unit, so that results don't depend on row order.
_UNIT = 1e-8


def encode_resource_ids(tables: Tables) -> DataFrame:
    """Assign each non-empty resource id a numeric surrogate key, ``resource``, to avoid repeating the id per word."""
    return with_surrogate_keys(
        get_resource_ids(tables)
        .filter(f"{DOCUMENT_ID} != ''")
        .sortWithinPartitions(DOCUMENT_ID),
        RESOURCE,
    )


def extract_resource_words(tables: Tables, resources_df: DataFrame) -> DataFrame:
    """Return distinct (resource, word) pairs from the titles, descriptions and keywords of all rows per resource.

    ``resources_df`` is the output of ``encode_resource_ids``.
    """
    texts_df = tables[ROOT_TABLE].selectExpr(
        DOCUMENT_ID, "concat_ws(' ', title, dc_description) AS text"
    )
    encoded_df = skew_aware_join(
        texts_df.union(get_keyword_links(tables)), resources_df, DOCUMENT_ID
    )
    return materialize(
        encoded_df.select(
            RESOURCE, explode(extract_terms("text")).alias("word")
        ).distinct(),
        compact=True,
    )


class NaiveBayesModel(NamedTuple):
    """Multinomial naive Bayes model, stored as DataFrames so that it scales to any number of words and labels.

    ``uses`` holds the resource count per word and label. ``labels`` holds each label's example count
    (``examples``), word count (``words``) and surrogate key (``code``).
    """

    uses: DataFrame
    labels: DataFrame

    def classify(self, words_df: DataFrame, smoothing: float) -> DataFrame:
        """Predict a ``label`` and ``confidence`` for each resource with at least one word in the vocabulary.

        Only labels that share a word with the resource are candidates. Naive Bayes assumes that words are
        independent, which makes it overconfident, so the confidence is its probability with temperature
        scaling based on text length.
        """
        vocab_size = self.uses.select("word").distinct().count()
        weight = floor(log1p(col("uses") / smoothing) / _UNIT).alias("weight")
        grouped_by_word = skew_aware_join(self.uses, self.labels, "label").groupBy(
            "word"
        )
        weights_df = grouped_by_word.agg(
            collect_list(struct("code", weight)).alias("known")
        )
        # Shuffle each word's weights as arrays in one row and explode them only after repartitioning by resource.
        # A sort-merge join keeps a word's rows adjacent, so the repeated weights compress well in the shuffle.
        weighted_df = skew_aware_join(
            words_df,
            weights_df.select("word", "known.code", "known.weight").hint("merge"),
            "word",
        )
        lengths_df, num_resources = materialize_with_metric(
            words_df.groupBy(RESOURCE).agg(count("*").alias("length")), count("*")
        )
        repartitioned_df = repartition_for_fanout(
            weighted_df, RESOURCE, num_resources * self.labels.count()
        )
        exploded_df = repartitioned_df.select(
            RESOURCE, inline(arrays_zip("code", "weight"))
        )
        weight_sums_df = exploded_df.groupBy(RESOURCE, "code").agg(
            F.sum("weight").alias("weight")
        )
        unseen_log_prob = log(smoothing / (col("words") + smoothing * vocab_size))
        score = (
            log("examples") + col("length") * unseen_log_prob + col("weight") * _UNIT
        )
        candidates_df = skew_aware_join(weight_sums_df, self.labels, "code").join(
            lengths_df, RESOURCE
        )
        scaled_scores_df = candidates_df.select(
            RESOURCE, "label", (score / sqrt("length")).alias("score")
        )
        score_gaps_df = scaled_scores_df.withColumn(
            "behind", F.max("score").over(Window.partitionBy(RESOURCE)) - col("score")
        )
        return score_gaps_df.groupBy(RESOURCE).agg(
            F.min(struct("behind", "label"))["label"].alias("label"),
            (round(1 / _UNIT) / F.sum(F.round(exp(-col("behind")) / _UNIT))).alias(
                "confidence"
            ),
        )


def fit_naive_bayes(words_df: DataFrame, train_df: DataFrame) -> NaiveBayesModel:
    """Fit a model on the (resource, label) pairs in ``train_df``. A multi-label resource counts towards each label."""
    word_counts_df = materialize(
        skew_aware_join(words_df, train_df, RESOURCE)
        .groupBy("word", "label")
        .agg(count("*").alias("uses"))
    )
    example_counts_df = train_df.groupBy("label").agg(count("*").alias("examples"))
    word_totals_df = word_counts_df.groupBy("label").agg(F.sum("uses").alias("words"))
    return NaiveBayesModel(
        word_counts_df,
        with_surrogate_keys(
            example_counts_df.join(word_totals_df, "label", "left"), "code"
        ),
    )
