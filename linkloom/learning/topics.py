"""Topic clustering of resource text, to suggest candidates for new pathways."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    get,
    lit,
    pmod,
    xxhash64,
)

from linkloom.functions.objects import collect_ordered_by
from linkloom.learning.features import (
    RESOURCE,
    NaiveBayesModel,
    encode_resource_ids,
    fit_naive_bayes,
    extract_resource_words,
)
from linkloom.model import Tables
from linkloom.operators.joins import skew_aware_join
from linkloom.operators.ranking import top_n_per_key
from linkloom.scratch import materialize, materialize_with_metric

TOPIC_COUNT = 16
# On short texts k-means tends to combine distinct topics. Over-clustering first avoids that.
CLUSTERS_PER_TOPIC = 3
K_MEANS_ITERATIONS = 8
# Maximum number of hashed features. Applies only to k-means, because its centroids are dense.
DIMENSIONS = 1 << 16


def resource_topics(
    tables: Tables, num_topics: int = TOPIC_COUNT, num_top_words: int = 8, seed: int = 1
) -> DataFrame:
    """Return each resource's topic, with the topic's size and most distinctive words.

    K-means on TF-IDF vectors finds many small clusters, the closest of these are merged into topics,
    and a naive Bayes model of the topics' words then makes the final assignment. Topics are numbered
    from 1 in descending order of size. A resource that shares no word with another has no topic.
    """
    resource_ids = encode_resource_ids(tables)
    all_words = extract_resource_words(tables, resource_ids)
    vocabulary, vocab_size = materialize_with_metric(
        all_words.groupBy("word").count().filter("count > 1"), count("*")
    )
    words = materialize(
        skew_aware_join(all_words, vocabulary, "word", "left_semi"), compact=True
    )
    if vocab_size:
        initial_labels = materialize(
            _cluster_resources(
                words, min(DIMENSIONS, max(1024, 8 * vocab_size)), num_topics, seed
            )
        )
    else:
        initial_labels = words.selectExpr(RESOURCE, "0 AS label")
    model = fit_naive_bayes(words, initial_labels)
    assignments = materialize(model.classify(words, smoothing=1.0).drop("confidence"))
    resources = resource_ids.join(assignments, RESOURCE, "left").drop(RESOURCE)
    return skew_aware_join(
        resources,
        materialize(_describe_topics(model, assignments, num_top_words)),
        "label",
        "left",
    ).drop("label")


def _cluster_resources(
    words: DataFrame, num_features: int, num_topics: int, seed: int
) -> DataFrame:
    """Cluster the resources and return each one's initial topic as ``label``."""
    # Hash words before collecting them to bound the set size, even for the largest resource.
    hashes = words.groupBy(RESOURCE).agg(
        collect_set(pmod(xxhash64("word"), lit(1 << 20))).alias("hashes")
    )
    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="hashes", outputCol="present"
    )
    vectors = materialize(
        hashing_tf.transform(hashes).drop("hashes").sortWithinPartitions(RESOURCE)
    )
    doc_freqs, num_docs = vectors.select(
        Summarizer.sum(col("present")), count("*")
    ).first()
    idf = Vectors.dense(np.log1p(num_docs / np.maximum(doc_freqs.toArray(), 1)))
    tfidf = ElementwiseProduct(
        scalingVec=idf, inputCol="present", outputCol="tfidf"
    ).transform(vectors)
    model = KMeans(
        featuresCol="tfidf",
        k=num_topics * CLUSTERS_PER_TOPIC,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=K_MEANS_ITERATIONS,
        seed=seed,
    ).fit(tfidf)
    cluster_sums = np.array(
        [
            centroid * size
            for centroid, size in zip(
                model.clusterCenters(), model.summary.clusterSizes
            )
        ]
    )
    label = get(
        lit(_merge_closest_clusters(cluster_sums, num_topics)), col("prediction")
    )
    return model.transform(tfidf).select(RESOURCE, label.alias("label"))


def _merge_closest_clusters(cluster_sums: np.ndarray, num_groups: int) -> list[int]:
    """Merge clusters, given as vector sums, into ``num_groups`` groups and return each cluster's group id.

    Each agglomerative step merges the two best-aligned groups: those that minimize ``|a| + |b| - |a + b|``.
    """
    group_ids = np.arange(len(cluster_sums))
    cluster_gram = cluster_sums @ cluster_sums.T
    while len(groups := np.unique(group_ids)) > num_groups:
        membership = groups[:, None] == group_ids
        group_gram = membership @ cluster_gram @ membership.T
        norms = np.sqrt(group_gram.diagonal())
        merge_cost = np.add.outer(norms, norms) - np.sqrt(
            np.add.outer(norms**2, norms**2) + 2 * group_gram
        )
        np.fill_diagonal(merge_cost, np.inf)
        target, source = np.unravel_index(merge_cost.argmin(), merge_cost.shape)
        group_ids[group_ids == groups[source]] = groups[target]
    return group_ids.tolist()


def _describe_topics(
    model: NaiveBayesModel, assignments: DataFrame, num_top_words: int
) -> DataFrame:
    """Return each label's topic number, size and top words, ranked by frequency above the cross-topic mean."""
    num_topics = model.labels.count()
    word_freqs = skew_aware_join(model.uses, model.labels, "label").selectExpr(
        "word", "label", "uses / words AS share"
    )
    mean_freq = (
        F.sum("share").over(Window.partitionBy("word")) / num_topics
        if num_topics > 1
        else lit(0)
    )
    distinctive_words = word_freqs.withColumn(
        "excess", F.round(col("share") - mean_freq, 12)
    ).filter("excess > 0")
    top_words = top_n_per_key(
        distinctive_words, ["label"], [desc("excess"), "word"], num_top_words
    )
    topic_words = top_words.groupBy("label").agg(
        collect_ordered_by("word", "_rank").alias("words")
    )
    # There is only one row per topic, so the unpartitioned window is safe.
    summaries = (
        assignments.groupBy("label")
        .agg(count("*").alias("topic_resources"))
        .join(topic_words, "label", "left")
    )
    return summaries.selectExpr(
        "label",
        "row_number() OVER (ORDER BY topic_resources DESC, label) AS topic",
        "topic_resources",
        "coalesce(words, array()) AS topic_words",
    )
