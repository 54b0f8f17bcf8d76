"""Mix text sources to target weights with Sainte-Laguë quotas of equal-token blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlake.llm import common


def source_targets(sizes: DataFrame, share: float = 1.5, most_repeats: float = 2.0,
                   weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Words that each source should give.

    `sizes` has source and source_size.  Sources in code point order (null last) take
    `weights` in turn and share `share` times all words.  A source stops at
    `most_repeats` times its size; the excess is shared by weight among the others.
    The level at which a source is full is its limit over its weight.  Filling sources in
    that order, the level left for the others rises up to the first that stays open and
    only falls from there, so the final level is the largest among those not full.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumn("weight", F.element_at(cycle, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    rows = rows.withColumn("limit", most_repeats * F.col("source_size")).withColumn("full", F.col("limit") / F.col("weight"))
    everything = Window.partitionBy()
    by_level = Window.orderBy("full", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    rows = (rows.withColumn("total", share * F.sum("source_size").over(everything))
            .withColumn("filled", F.coalesce(F.sum("limit").over(by_level), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_level), F.lit(0.0)))
            .withColumn("level", (F.col("total") - F.col("filled")) / F.col("open")))
    stop = F.max(F.when(F.col("level") <= F.col("full"), F.col("level"))).over(everything)
    return rows.select("source", "source_size", F.least("limit", F.coalesce(stop * F.col("weight"), "limit")).alias("target"))


def apportion(parties: DataFrame, group: list[str], key: list[str], votes: str, seats: str) -> DataFrame:
    """Sainte-Laguë: give each group's seats to the highest quotients votes / (2 n - 1).

    Adds `quota`.  Rounding votes against a slightly too large and a slightly too small
    divisor bounds every party's seats from below and above; only the seats in between,
    at most two a party, are ranked.  Ties go to the smaller key.
    """
    w = Window.partitionBy(*group)
    votes_c, seats_c = F.col(votes).cast("double"), F.col(seats)
    total, n = F.sum(votes_c).over(w), F.sum(F.when(votes_c > 0, 1).otherwise(0)).over(w)
    seat = F.when(total > 0, votes_c / total)
    rows = (parties.withColumn("_low", F.greatest(F.lit(0), F.floor(seat * (seats_c - n / 2) + 0.4999999)))
            .withColumn("_high", F.ceil(seat * (seats_c + n / 2) + 0.5000001))
            .na.fill(0, ["_low", "_high"]))
    rows = rows.withColumn("_left", seats_c - F.sum("_low").over(w))
    more = F.when(F.col("_high") > F.col("_low"), F.sequence(F.col("_low") + 1, F.col("_high"))).otherwise(F.array().cast("array<bigint>"))
    ranked = rows.withColumn("_n", F.explode_outer(more)).withColumn("_quotient", votes_c / (2 * F.col("_n") - 1))
    best = F.row_number().over(w.orderBy(F.col("_quotient").desc_nulls_last(), *key, "_n"))
    won = F.when(F.col("_n").isNotNull() & (best <= F.col("_left")), 1).otherwise(0)
    ranked = ranked.withColumn("_won", won)
    same = [c for c in parties.columns]
    return ranked.groupBy(*same, "_low").agg(F.sum("_won").alias("_won")).select(
        *same, (F.col("_low") + F.col("_won")).alias("quota"))


def mix(documents: DataFrame, share: float = 1.5, most_repeats: int = 2, weights: tuple[float, ...] = (3, 1, 2),
        block_words: int = 64, shard_documents: int = 20_000, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Each source's documents are dealt by hash into shards of about `shard_documents`.
    Sources get whole blocks by their targets, their shards by their words.  A shard
    gives every document as often as its quota holds all its words, then goes through
    its documents in seeded order and takes those that still fit.  Documents are taken
    whole and at most `most_repeats` times.  Adds size, source_size, target and taken to the
    input's columns doc_id and source; `text_key` tells repeated ids apart.  Null or blank
    texts have size 0 and are never taken; equal rows are interchangeable.
    """
    docs = documents.select(
        "doc_id", "source", common.text_key("text").alias("text_key"),
        F.coalesce(F.regexp_count("text", F.lit(common.WORD)), F.lit(0)).cast("long").alias("size"))
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sources.select("source", "source_size"), share, most_repeats, weights)
    blocks = targets.withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long"))
    blocks = apportion(blocks, [], ["source"], "target", "blocks").withColumnRenamed("quota", "source_blocks")
    counts = sources.select(F.col("source").alias("_source"), F.ceil(F.col("n") / shard_documents).alias("shards"))
    blocks = blocks.join(counts, F.col("source").eqNullSafe(F.col("_source"))).select(
        "_source", "source_size", "target", "source_blocks", "shards")
    order = F.xxhash64(F.lit(seed), "doc_id", "text_key")
    docs = (docs.join(blocks, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("order", order).withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "order"), F.col("shards"))))
    full = F.col("target") >= most_repeats * F.col("source_size")
    shards = docs.groupBy("source", "shard", "source_blocks", full.alias("full")).agg(F.sum("size").alias("shard_size"))
    shards = apportion(shards, ["source"], ["shard"], "shard_size", "source_blocks").select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size",
        F.when(F.col("full"), most_repeats * F.col("shard_size"))
        .otherwise(F.least(F.col("quota") * block_words, most_repeats * F.col("shard_size"))).alias("words"))
    docs = docs.join(shards, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    columns = ["doc_id", "source", "text_key", "size", "source_size", "target"]
    types = {f.name: f.dataType.simpleString() for f in docs.schema}
    return docs.select(*columns, "order", "words", "shard").groupBy("source", "shard").applyInArrow(
        _fill, ", ".join(f"{c} {types[c]}" for c in columns) + ", taken long")


def _fill(shard: pa.Table) -> pa.Table:
    """Take a shard's documents until its quota of words is used up."""
    shard = shard.sort_by([("order", "ascending"), ("size", "ascending")])
    size, words = shard["size"].to_numpy(), shard["words"][0].as_py()
    passes, left = divmod(words, max(1, int(size.sum())))
    taken, at = size * passes, 0
    while left and at < len(size):
        fits = int(np.searchsorted(np.cumsum(size[at:]), left, side="right"))
        taken[at:at + fits] += size[at:at + fits]
        left -= int(size[at:at + fits].sum())
        at += fits + 1  # the next document is longer than what is left
    return shard.drop_columns(["order", "words", "shard"]).append_column("taken", pa.array(taken, pa.int64()))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as taken, in the columns of `documents`."""
    taken = mix(documents, **options).where("taken > 0").groupBy("doc_id", "text_key").agg(
        F.max(F.expr("taken div size")).cast("int").alias("_copies"))
    rows = documents.withColumn("_key", common.text_key("text")).join(
        taken.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text_key"), "_copies"),
        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_text_key")))
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*[documents[c] for c in documents.columns])


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents: one row per document with the words taken from it."""
    return mix(common.table(spark, tables_dir, "documents")).drop("text_key", "source")
