"""k-means clustering of patients' condition sets, initialized by greedy splitting.

On sparse binary vectors, random initialization often yields poor or empty clusters. Instead, each
new cluster comes from the single-category split that reduces variance the most, and Lloyd's
algorithm then updates the centroids. Each iteration reads only the distinct sets and their counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.runtime import create_local_dataframe, materialize
from cohortspark.stats.fit import warn_not_converged
from cohortspark.vocabulary import CATEGORY_COL, PATIENT_KEY

MAX_ITERATIONS = 100
# Each iteration collects one category co-occurrence matrix per cluster to the driver.
MAX_CATEGORIES = 1_000
PROFILE_SCHEMA = (
    f"cluster_no int, patients bigint, {CATEGORY_COL} string, patient_share double"
)


@dataclass
class Cluster:
    """Summary statistics for the patients nearest to the centroid ``centre``.

    ``together`` is the co-occurrence matrix: ``[i, j]`` counts patients with categories i and j.
    """

    centre: np.ndarray
    size: int
    together: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.diag(self.together) / self.size

    def best_split(self) -> tuple[float, list[np.ndarray]]:
        """Return the variance reduction and subcluster means of the best single-category split."""
        totals = np.diag(self.together)
        splits = [(0.0, [self.mean])]
        for support, cooccurrences in zip(totals, self.together, strict=True):
            if 0 < support < self.size:
                mean_with = cooccurrences / support
                mean_without = (totals - cooccurrences) / (self.size - support)
                gain = (
                    support
                    * (self.size - support)
                    / self.size
                    * np.sum((mean_with - mean_without) ** 2)
                )
                splits.append((gain, [mean_with, mean_without]))
        return max(splits, key=lambda split: split[0])


def cluster_patients(
    onsets_df: DataFrame, categories: Sequence[str], num_clusters: int
) -> tuple[DataFrame, DataFrame]:
    """Group patients into ``num_clusters`` clusters, capped at the number of distinct sets.

    Returns:
        The per-patient assignments, with ``conditions``, ``cluster_no`` (1 is the largest) and
        ``squared_distance`` to the cluster mean; and the cluster profiles, with each cluster's
        size and share of patients by category.
    """
    if len(categories) > MAX_CATEGORIES:
        raise ValueError(
            f"Group the definition into at most {MAX_CATEGORIES} categories first"
        )
    category_names = F.lit(list(categories)).cast("array<string>")
    category_index = (F.array_position(category_names, F.col(CATEGORY_COL)) - 1).cast(
        "int"
    )
    patients_df = materialize(
        onsets_df.groupBy(PATIENT_KEY).agg(
            F.sort_array(F.collect_list(category_index)).alias("members")
        )
    )
    clusters = _fit_kmeans(
        materialize(patients_df.groupBy("members").count()),
        len(categories),
        num_clusters,
    )
    indices_by_size = sorted(range(len(clusters)), key=lambda i: -clusters[i].size)
    cluster_numbers = [indices_by_size.index(i) + 1 for i in range(len(clusters))]
    nearest = F.col("nearest")
    squared_distance = _squared_distances([cluster.mean for cluster in clusters])[
        nearest
    ]
    assignments_df = patients_df.withColumn(
        "nearest", _nearest_centroid([cluster.centre for cluster in clusters])
    ).select(
        PATIENT_KEY,
        F.size("members").alias("conditions"),
        F.lit(cluster_numbers)[nearest].cast("int").alias("cluster_no"),
        F.greatest(squared_distance, F.lit(0.0)).alias("squared_distance"),
    )
    profile_rows = [
        (cluster_no, cluster.size, category, share)
        for cluster_no, cluster in zip(cluster_numbers, clusters, strict=True)
        for category, share in zip(categories, cluster.mean, strict=True)
    ]
    return assignments_df, create_local_dataframe(
        onsets_df.sparkSession, profile_rows, PROFILE_SCHEMA
    )


def _fit_kmeans(
    set_counts_df: DataFrame, num_categories: int, num_clusters: int
) -> list[Cluster]:
    centroids, clusters = [np.zeros(num_categories)], []
    for _ in range(MAX_ITERATIONS):
        clusters = _assign_and_aggregate(set_counts_df, centroids, num_categories)
        new_centroids = [cluster.mean for cluster in clusters]
        if 0 < len(clusters) < num_clusters:
            splits = [cluster.best_split() for cluster in clusters]
            best_index = int(np.argmax([gain for gain, _ in splits]))
            new_centroids[best_index : best_index + 1] = splits[best_index][1]
        if not new_centroids or np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    else:
        warn_not_converged("The clustering", MAX_ITERATIONS)
    return clusters


def _assign_and_aggregate(
    set_counts_df: DataFrame, centroids: list[np.ndarray], num_categories: int
) -> list[Cluster]:
    """Assign each set to its nearest centroid and aggregate the non-empty clusters in one pass."""
    indices = F.sequence(F.lit(0), F.lit(num_categories - 1))
    multi_hot = F.transform(
        indices, lambda i: F.array_contains("members", i).cast("double")
    )
    cluster_total_key = -1
    sums_df = (
        set_counts_df.withColumns(
            {
                "nearest": _nearest_centroid(centroids),
                "vector": array_to_vector(multi_hot),
            }
        )
        .withColumn("having", F.explode(F.array_append("members", cluster_total_key)))
        .groupBy("nearest", "having")
        .agg(
            F.sum("count"),
            Summarizer.sum(F.col("vector"), F.col("count").cast("double")),
        )
    )
    clusters = [
        Cluster(centroid, 0, np.zeros((num_categories, num_categories)))
        for centroid in centroids
    ]
    for cluster_index, category_index, size, vector_sum in sums_df.collect():
        if category_index == cluster_total_key:
            clusters[cluster_index].size = size
        else:
            clusters[cluster_index].together[category_index] = np.rint(
                vector_sum.toArray()
            )
    return [cluster for cluster in clusters if cluster.size]


def _squared_distances(centroids: list[np.ndarray]) -> Column:
    """Compute the squared distance from a set to each centroid, in time linear in the set size."""

    def squared_distance(centroid: np.ndarray) -> Column:
        squared_norm = F.lit(float(centroid @ centroid))
        deltas = F.lit(1 - 2 * centroid)
        return F.aggregate("members", squared_norm, lambda acc, i: acc + deltas[i])

    return F.array(*map(squared_distance, centroids)).cast("array<double>")


def _nearest_centroid(centroids: list[np.ndarray]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
