"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.storage import cut


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for all ids in ``links`` (columns ``a``, ``b``): the smallest id reachable.

    In each round every node joins the neighbour that comes first in an order drawn anew, links are
    redrawn between the merged nodes, and those within one vanish. The first neighbour is an
    aggregate, so a node with very many links is combined before any shuffle. Long chains shrink by
    a constant share in each round, whatever their ids.
    """
    edges = first = cut(links.select("a", "b").where("a <> b").distinct())
    merged: list[DataFrame] = []
    while not edges.isEmpty():
        place = lambda node: F.struct(F.xxhash64(node, F.lit(len(merged))), F.col(node))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = (both.select("a", place("b").alias("next")).groupBy(F.col("a").alias("node"))
                   .agg(F.min("next").alias("next")).where(F.col("next") < place("node"))
                   .select("node", F.col("next.b").alias("parent")))
        merged.append(cut(parents))
        edges = _moved(_moved(edges, "a", merged[-1]), "b", merged[-1])
        edges = cut(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    nodes = first.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("root", F.col("id"))
    for parents in merged:
        nodes = _moved(nodes, "root", parents)
    nodes = cut(nodes)
    return nodes.join(nodes.groupBy("root").agg(F.min("id").alias("component")), "root").select("id", "component")


def _moved(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """``rows`` with the nodes in ``column`` replaced by their parents."""
    return (rows.join(parents, F.col(column) == F.col("node"), "left")
            .withColumn(column, F.coalesce("parent", column)).drop("node", "parent"))
