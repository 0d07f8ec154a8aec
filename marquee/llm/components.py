"""Connected components of a link table, without gathering any node's links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); ``root`` is the component's least node.

    Each round first links every node's larger neighbours to its least one, then its
    smaller ones.  Both keep components whole and only ever replace a link by one to a
    smaller node, until every node is linked to its root alone.  The number of rounds
    grows with the logarithm of the longest chain.
    """

    def one_way(df: DataFrame) -> DataFrame:
        return df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    links = one_way(links).checkpoint()
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        links = one_way(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = one_way(smaller.union(least)).checkpoint()
        before, state = state, links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
