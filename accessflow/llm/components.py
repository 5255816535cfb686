"""Connected components of a graph of links, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (columns a, b) to the smallest node it can reach.

    Returns node, root for every node that has a link to another node.  Each
    round hangs the neighbours of every node below the smallest of them,
    first its larger neighbours and then its smaller ones, so that trees of
    any depth become stars within a few rounds, about the logarithm of their
    depth.  A round is written to shared storage before the next begins.
    Its joins have a row per node and are never broadcast, since the driver
    would hold the tables of several rounds at once.
    """
    edges = _directed(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")))
    edges = stored(edges, "components")
    before = None
    while (now := _signature(edges)) != before:
        before = now
        edges = stored(_hang_smaller(_hang_larger(edges)), "components")
    return edges


def _directed(edges: DataFrame) -> DataFrame:
    return edges.where("node > root").distinct()


def _signature(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(node, root))").alias("h")).first()
    return row.n, row.h


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour or itself."""
    near = edges.select(F.col("root").alias("at"), F.col("node").alias("other"))
    low = edges.groupBy(F.col("node").alias("at")).agg(F.min("root").alias("low"))
    hung = near.join(low.hint("merge"), "at", "left").select(
        F.col("other").alias("node"), F.coalesce("low", "at").alias("root")
    )
    return _directed(hung)


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("node").agg(F.min("root").alias("low"))
    hung = edges.join(low.hint("merge"), "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return _directed(hung.unionByName(low.withColumnRenamed("low", "root")))
