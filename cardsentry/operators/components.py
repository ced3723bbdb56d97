"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.session import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the least of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return (
        both.filter("b > a").join(least, "a")
        .select(F.col("b").alias("a"), F.col("root").alias("b")).filter("a <> b").distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the least of these neighbours."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    return (
        down.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        .unionByName(least.select("a", F.col("root").alias("b")))
        .filter("a <> b").distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node that it can reach.

    ``links`` has two columns ``a`` and ``b`` of one type, numbers or text, either way round, repeats
    allowed.  Returns ``node`` and ``component``; nodes without a link to
    another node do not appear.  Each pass at least halves long chains, so
    the number of passes grows with the logarithm of the longest one.  Only
    a count and a checksum reach the driver.
    """
    links = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    before = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
