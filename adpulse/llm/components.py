"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import checkpointed


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))")).first())


def smallest_reachable(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node that is not its own smallest.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Links turn into
    stars within a logarithmic number of rounds.  Neighbour lists are never gathered:
    each step takes a minimum per node and joins it back, which Spark pre-aggregates
    and splits for hubs.  Each round ends in a checkpoint, so lost executors do not
    restart the iteration.  NULL ends are ignored.
    """
    links = checkpointed(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct())
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        stars = (both.where("low > high").join(least, "high")
                 .select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct())
        least = stars.groupBy("high").agg(F.min("low").alias("least"))
        nearer = stars.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).where("high > low")
        links = checkpointed(nearer.unionByName(least.withColumnRenamed("least", "low")).distinct())
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
