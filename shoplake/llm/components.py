"""Connected components of a graph too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on the smallest node around it, itself included."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("least"))
    return edges.join(least, "a").select(F.col("least").alias("a"), "b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    hung = edges.join(least, "b").select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
    return hung.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b), its root being the smallest node that it reaches.

    Two kinds of step alternate until the graph is a set of stars, which takes about as many
    rounds as the logarithm of the longest path. Neighbours are never gathered in a list, so
    one node may have any number of them. Every round is written to the shared checkpoint
    folder. Nodes without a link to another node aren't in the result.
    """
    edges = cut_lineage(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct())
    while True:
        hung = edges.groupBy(F.col("b").alias("a")).agg(F.count("*").alias("n"))
        chained = edges.join(hung, "a", "left_semi")
        if hung.where("n > 1").isEmpty() and chained.isEmpty():
            break
        edges = cut_lineage(_small_star(_large_star(edges)))
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(roots)
