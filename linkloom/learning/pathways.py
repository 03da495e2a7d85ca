"""Subject pathway suggestions for every resource, from a model trained on curated links."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, right, when

from linkloom.learning.features import (
    RESOURCE,
    encode_resource_ids,
    fit_naive_bayes,
    extract_resource_words,
)
from linkloom.model import DOCUMENT_ID, Tables
from linkloom.operators.joins import attach, skew_aware_join
from linkloom.plans.links import select_resource_links
from linkloom.scratch import materialize

# Labelled resources whose id ends in one of these are held out, so that accuracy can be measured.
HOLDOUT_SUFFIXES = ("0", "1", "2", "3")


def suggest_pathways(tables: Tables, smoothing: float = 0.3) -> DataFrame:
    """Return each resource's ``split`` (train, test or unlabelled), suggested pathway and confidence.

    A resource that shares no words with the training set falls back to the most frequent pathway, with that
    pathway's prior probability as the confidence. Without training labels, the suggestions are null.
    """
    resources_df = encode_resource_ids(tables)
    labels_df = materialize(_build_labels(tables, resources_df))
    words_df = extract_resource_words(tables, resources_df)
    model = fit_naive_bayes(
        words_df,
        labels_df.filter("split = 'train'").selectExpr(
            RESOURCE, "uuid_pathway AS label"
        ),
    )
    most_frequent_df = model.labels.selectExpr(
        "min_by(label, (-examples, label))", "max(examples) / sum(examples)"
    )
    fallback_label, fallback_confidence = most_frequent_df.first()
    lookup_dfs = [
        labels_df.select(RESOURCE, "split").distinct(),
        model.classify(words_df, smoothing),
    ]
    return attach(resources_df, lookup_dfs, RESOURCE).select(
        DOCUMENT_ID,
        expr("coalesce(split, 'unlabelled') AS split"),
        coalesce("label", lit(fallback_label)).alias("suggested_pathway"),
        coalesce("confidence", lit(fallback_confidence)).alias("confidence"),
    )


def _build_labels(tables: Tables, resources_df: DataFrame) -> DataFrame:
    links_df = select_resource_links(tables, "resource_pathway", "uuid_pathway").filter(
        f"{DOCUMENT_ID} != ''"
    )
    valid_links_df = skew_aware_join(
        links_df, tables["pathway"], "uuid_pathway", "left_semi"
    ).distinct()
    is_held_out = right(DOCUMENT_ID, lit(1)).isin(*HOLDOUT_SUFFIXES)
    return skew_aware_join(valid_links_df, resources_df, DOCUMENT_ID).withColumn(
        "split", when(is_held_out, "test").otherwise("train")
    )
