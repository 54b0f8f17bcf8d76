"""Connected components of link tables by alternating stars."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.session import work_dir


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has a link; columns node and component.

    `links` has the columns a and b.  Every round ties a node's larger neighbours, then
    the node and its smaller ones, to the smallest of them, until nothing changes; each
    round's links are written to the shared folder, so a lost executor costs one round.
    """
    spark, folder = links.sparkSession, work_dir(links.sparkSession, "links")

    def stored(rows: DataFrame, number: int) -> DataFrame:
        rows.distinct().write.parquet(f"{folder}/{number}")
        return spark.read.parquet(f"{folder}/{number}")

    pairs = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), 0)
    state = None
    for number in itertools.count(1):
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        pairs = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = pairs.groupBy("a").agg(F.min("b").alias("low"))
        pairs = pairs.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        pairs = stored(pairs.select("x.*").where("a != b"), number)
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
