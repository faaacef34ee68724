"""Connected components of a link table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.session import written


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's greater neighbours to its smallest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    joined = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
    return joined.union(least.select("a", "m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(a, b)`` links to ``(id, component)``: every linked id with the
    smallest id that it can reach.  Ids are numbers or texts.

    Rounds of star operations shrink each component to a star around its
    smallest id.  All steps are aggregations and joins on single links, so a
    component may hold any share of the ids.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    links = written(links.filter("a <> b").select(a.alias("a"), b.alias("b")).distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(a, b))").alias("x")).first()
        if found == state or found.n == 0:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        state = found
        links = written(_small_star(_large_star(links).distinct()).distinct(), "links")
