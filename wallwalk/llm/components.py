"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallwalk.llm.frames import Store
from wallwalk.operators.joins import join_facts


def connected_components(pairs_df: DataFrame, materialize: Store) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest node in its component.

    ``pairs_df`` is an undirected edge list with two integer columns and may contain duplicates. The number of
    iterations is logarithmic in component size. Neighbours are aggregated to their minimum, never collected.
    """
    edges_df = pairs_df.select(
        F.greatest(*pairs_df.columns).alias("node"),
        F.least(*pairs_df.columns).alias("root"),
    )
    edges_df = materialize(edges_df.filter("node > root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)).distinct())
    return edges_df


def _min_neighbors(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbors_df = _min_neighbors(edges_df).withColumnRenamed("node", "root")
    return join_facts(edges_df, min_neighbors_df, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return join_facts(edges_df, _min_neighbors(edges_df), "node").select(
        new_node.alias("node"), F.col("lowest").alias("root")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    endpoints_df = edges_df.select("node", F.lit(True).alias("has_root")).union(
        edges_df.select("root", F.lit(False))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("degree")
    )
    return degrees_df.filter("has_root AND degree > 1").count() == 0
