"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from barscreen.operators.skew import salted_join
from barscreen.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite ``node, parent`` edges so that each node points to its component's minimum node.

    The minimum node itself has no output row. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase
    the edge count and shorten paths by a constant factor per iteration.
    """
    endpoints = ("node", "parent")
    oriented = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    edges = _deduplicate_and_checkpoint(oriented)
    while not _is_star_forest(edges):
        edges = _deduplicate_and_checkpoint(
            _small_star(_deduplicate_and_checkpoint(_large_star(edges)))
        )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, grandparents, ["parent"], ["node"], "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = salted_join(edges, _min_parent_per_node(edges), ["node"], ["parent"])
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("least").alias("parent"))


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _deduplicate_and_checkpoint(edges: DataFrame) -> DataFrame:
    return checkpoint(edges.filter(col("node") != col("parent")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    return (
        edges.unpivot([], ["node", "parent"], "role", "vertex")
        .groupBy("vertex")
        .agg((bool_or(col("role") == "node") & (count("*") > 1)).alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
