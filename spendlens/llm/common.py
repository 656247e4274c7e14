"""Helpers shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.tables import ensure_checkpoint_dir

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SPACE = " \t\n\x0b\x0c\r"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps read
    it instead of computing it again, also after the loss of an executor."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def connected(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Components of an undirected graph: one row (node, component) for every
    node in a link to another one, ``component`` being its smallest node.

    Each round rewires all edges to the smallest neighbour, first from the
    larger nodes and then from the smaller ones, until every edge points to the
    smallest node of its component.  The number of rounds grows with the
    logarithm of the longest path.  Links with a null end are ignored.
    """
    low, high = F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi")
    links = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").select(low, high).distinct()
    links, before = saved(links), None
    while True:
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        smallest = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("m", "hi").alias("m"))
        # every larger neighbour of a node now hangs on that node's smallest one
        links = (
            both.where("lo > hi").join(smallest, "hi").select(F.col("m").alias("lo"), F.col("lo").alias("hi"))
            .unionByName(smallest.where("m < hi").select(F.col("m").alias("lo"), "hi"))
            .distinct()
        )
        # and every node, with its smaller neighbours, on the smallest of these
        smallest = links.groupBy("hi").agg(F.min("lo").alias("m"))
        links = (
            links.join(smallest, "hi").where("lo > m").select(F.col("m").alias("lo"), F.col("lo").alias("hi"))
            .unionByName(smallest.select(F.col("m").alias("lo"), "hi"))
            .distinct()
        )
        links = saved(links)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("lo", "hi").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            )
        before = state
