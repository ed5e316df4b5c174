"""Topic clustering for talks, using spherical k-means on the term frequencies of their abstracts.

With k equal to the number of topics, k-means often merges two topics and splits a third. It is therefore run with
several times as many clusters, and the closest clusters are then merged.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.text import words
from plenaria.operators.groups import top_k_per_group
from plenaria.sources.database import Source, open_database
from plenaria.sources.scratch import materialize
from plenaria.sources.warehouse import open_warehouse, replace

_CLUSTERS_PER_TOPIC = 4
_NUM_FEATURES = 2**12
# K-means runs until no centroid moves further than this. MLlib also requires an iteration limit, so use the maximum.
_TOLERANCE = 1e-4
_UNLIMITED_ITERATIONS = 2**31 - 1
_TALKS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 8
_KEYWORDS_PER_TOPIC = 10


def cluster_talk_topics(
    spark: SparkSession, source: Source, output: str | None = None, topics: int = 12
) -> DataFrame:
    """Cluster talks into topics by their full abstracts, to help plan conference tracks.

    Returns ``entry_id, n_words, topic`` for talks with at least one word, and writes it to ``talk_topics``. The top
    keywords of each topic are written to ``topic_words``.
    """
    abstracts = open_database(spark, source).once("talks", "description")
    talks = abstracts.select("entry_id", words("description").alias("words"))
    labelled_talks = materialize(
        _assign_topics(materialize(talks).filter(F.size("words") > 0), topics)
    )
    warehouse = open_warehouse(spark, output, "talk_topics")
    talk_topics = labelled_talks.select(
        "entry_id", F.size("words").alias("n_words"), "topic"
    )
    warehouse.commit(
        [
            replace("talk_topics", talk_topics),
            replace("topic_words", _extract_topic_keywords(labelled_talks)),
        ]
    )
    return warehouse.read("talk_topics")


def _assign_topics(talks: DataFrame, topics: int) -> DataFrame:
    n_talks = talks.count()
    if not n_talks:
        return talks.withColumn("topic", F.lit(0))
    # MLlib samples initial centroids by position, so partitioning and row order must not depend on the file layout.
    n_partitions = max(_MIN_PARTITIONS, n_talks // _TALKS_PER_PARTITION)
    sorted_talks = talks.repartition(n_partitions, "entry_id").sortWithinPartitions(
        "entry_id"
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_FEATURES
    )
    n_clusters = topics * _CLUSTERS_PER_TOPIC
    kmeans = KMeans(
        k=n_clusters,
        distanceMeasure="cosine",
        initMode="random",
        tol=_TOLERANCE,
        maxIter=_UNLIMITED_ITERATIONS,
        seed=1,
    )
    model = kmeans.fit(hashing_tf.transform(sorted_talks))
    cluster_to_topic = _merge_clusters(
        np.array(model.clusterCenters()), np.array(model.summary.clusterSizes), topics
    )
    clustered = model.transform(hashing_tf.transform(talks))
    return clustered.select(
        *talks.columns, F.lit(cluster_to_topic)[F.col("prediction")].alias("topic")
    )


def _merge_clusters(centroids: np.ndarray, sizes: np.ndarray, topics: int) -> list[int]:
    """Map each cluster to a topic by repeatedly merging the two groups with the smallest loss of cosine similarity."""
    vector_sums = centroids * sizes[: len(centroids), np.newaxis]
    groups = [[cluster] for cluster in range(len(centroids))]
    while len(groups) > topics:
        dot_products = vector_sums @ vector_sums.T
        squared_norms = np.diag(dot_products)
        loss = np.add.outer(np.sqrt(squared_norms), np.sqrt(squared_norms)) - np.sqrt(
            np.add.outer(squared_norms, squared_norms) + 2 * dot_products
        )
        loss[np.tril_indices(len(groups))] = np.inf
        target_idx, source_idx = np.unravel_index(loss.argmin(), loss.shape)
        vector_sums[target_idx] += vector_sums[source_idx]
        vector_sums = np.delete(vector_sums, source_idx, axis=0)
        groups[target_idx] += groups.pop(source_idx)
    cluster_to_topic = {
        cluster: topic for topic, group in enumerate(groups) for cluster in group
    }
    return [cluster_to_topic[cluster] for cluster in range(len(centroids))]


def _extract_topic_keywords(labelled_talks: DataFrame) -> DataFrame:
    """Return ``topic, place, word, n_talks`` for the words that are frequent in a topic's talks and rare in others."""
    topic_words = labelled_talks.select(
        "topic", F.explode(F.array_distinct("words")).alias("word")
    )
    counts = topic_words.groupBy("topic", "word").agg(F.count("*").alias("n_talks"))
    counts_with_totals = counts.join(
        counts.groupBy("word").agg(F.sum("n_talks").alias("overall")), "word"
    )
    keyword_score = F.col("n_talks") / F.col("overall") * F.col("n_talks")
    keywords = top_k_per_group(
        counts_with_totals,
        ["topic"],
        [keyword_score.desc(), "word"],
        _KEYWORDS_PER_TOPIC,
    )
    return keywords.select("topic", "place", "word", "n_talks")
