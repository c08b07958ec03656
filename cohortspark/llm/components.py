"""Connected components of a graph given as an edge list of integer ids."""

from collections.abc import Iterable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.tasks import map_rows
from cohortspark.runtime import materialize
from cohortspark.sources.filesystem import HadoopPath, child_path

LINK_SCHEMA = "node long, root long"
# Corresponds to about 50 MB of Python objects in the final union-find task.
MAX_TASK_LINKS = 250_000


def connected_components(
    links: DataFrame, max_task_links: int = MAX_TASK_LINKS
) -> DataFrame:
    """Map each ``node`` to the smallest id in its component as ``root``; roots are omitted.

    ``links`` contains edges from a ``node`` to a smaller ``root``. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until the graph is a star forest, and each result is written to
    the shared scratch directory. Once at most ``max_task_links`` edges remain, the computation
    finishes with union-find in a single task instead.
    """
    spark = links.sparkSession
    links = materialize(links.distinct())
    with HadoopPath.scratch(spark) as scratch_dir:
        paths = (child_path(scratch_dir, str(index)) for index in count())

        def write_and_reload(df: DataFrame) -> DataFrame:
            """Round-trip through Parquet to reset the size estimate, which every join squares.

            A checkpoint would preserve the estimate.
            """
            df.write.parquet(path := next(paths))
            return spark.read.schema(df.schema).parquet(path)

        while links.count() > max_task_links:
            if _is_star_forest(links):
                return materialize(links)
            for step in (_large_star, _small_star):
                # Writing this side out separately lets AQE split the skewed join on a hub node.
                least = links.groupBy(F.col("node").alias("id")).agg(
                    F.min("root").alias("least")
                )
                links = write_and_reload(
                    step(links, write_and_reload(least)).distinct()
                )
        return materialize(map_rows(links.coalesce(1), stars, LINK_SCHEMA))


def stars(links: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Use union-find to link each non-root node to the smallest node in its component."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent_node := parent.get(node, node)) != node:
            parent[node] = parent.get(parent_node, parent_node)
            node = parent[node]
        return node

    for edge in links:
        smaller, larger = sorted(map(find_root, edge))
        if smaller != larger:
            parent[larger] = smaller
    return [(node, find_root(node)) for node in parent]


def _large_star(links: DataFrame, least: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with its smallest neighbor, if that is smaller."""
    joined = links.join(least, F.col("root") == F.col("id"), "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame, least: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbors to the smallest of them."""
    joined = links.join(least, F.col("node") == F.col("id"))
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(new_node.alias("node"), F.col("least").alias("root"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one root and is not itself a root."""
    endpoints = links.select("node", F.lit(True).alias("is_leaf")).union(
        links.select("root", F.lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("is_leaf").alias("is_leaf"), F.count("*").alias("n")
    )
    return degrees.filter(F.col("is_leaf") & (F.col("n") > 1)).isEmpty()
