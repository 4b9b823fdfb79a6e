"""Connected components of link tables, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.sources.sinks import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b) that isn't the smallest of its component.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest neighbour, until only stars are left; the number of links never grows.
    A node with very many links is a skewed join key, which Spark splits.
    """
    stars = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or now[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        lower = hung.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = materialize(lower.union(least).distinct())
