"""Connected components of a link table, by alternating star contractions.

Each round points every node at the smallest node it can see, first among its
larger neighbours and then among its smaller ones, until every component is a
star around its smallest node.  Rounds are joins and minima over link rows;
no node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecon.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in the columns ``a`` and ``b`` of ``links``.

    Nodes without a link to another node aren't in the result.
    """
    spark = links.sparkSession
    stars = materialize(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                            F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(stars)
    while state[0]:
        stars = materialize(spark, _towards_smaller(_towards_larger(stars)), "links")
        before, state = state, _state(stars)
        if state == before:
            break
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _towards_larger(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours point at the smallest of the node and its neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m")).select("n", F.least("n", "m").alias("m"))
    return both.join(least, both["a"] == least["n"]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _towards_smaller(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours all point at the smallest of them."""
    links = links.distinct()
    least = links.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
    joined = links.join(least, links["a"] == least["n"])
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b") \
        .union(least.select(F.col("n").alias("a"), F.col("m").alias("b"))).distinct()
