"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilframe.llm.texts import stored

#: Edges that are worth a file and a task of their own.
FILE_EDGES = 100_000


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger (or else its smaller) neighbours, and with the latter itself, to the smallest node beside it."""
    if larger:
        edges = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    if larger:
        moved = edges.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected with, for all nodes but those.

    ``edges`` has two columns of one type. Nodes link to ever smaller ones, first over their
    larger and then over their smaller neighbours, until every component is a star; that takes
    about as many rounds as the logarithm of its longest path. Edges with a null are ignored.
    Edges never become more, so each round is stored in as many files as the one before it calls for.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (F.col(a) != F.col(b)).alias("apart")).where("apart").drop("apart").distinct()
    before = None
    while True:
        edges = stored(edges, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, edges = state, _to_smallest(_to_smallest(edges, larger=True), larger=False).coalesce(1 + state[0] // FILE_EDGES)
