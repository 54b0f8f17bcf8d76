"""Hard negatives by maximum inner product search with coordinate pruning.

Vectors are dealt into blocks.  Within a block they are put into buckets of similar length,
and each bucket keeps every coordinate's values, divided by the length, in sorted order.  A
score that an anchor still has to reach gives the least cosine in a bucket, and that gives
a range of feasible values for each of the anchor's largest coordinates.  Only vectors in all
of these ranges are scored; the score to reach rises with every better vector found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlake.llm import common
from fieldlake.llm.whitening import finite
from fieldlake.session import work_dir

#: Vectors and anchors that meet in one task at a time.
BLOCK, ANCHORS = 16_384, 1_024
#: Most vectors in a bucket, and the coordinates of an anchor that are looked at.
BUCKET, FOCUS = 1_024, 4


class Block:
    """Vectors in buckets of falling length, with sorted coordinates."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        lengths = np.sqrt((vectors.astype(float)**2).sum(1))
        order = np.lexsort((ids, -lengths))
        self.ids, self.labels, self.vectors, lengths = ids[order], labels[order], vectors[order], lengths[order]
        self.buckets, at = [], 0
        while at < len(ids):
            end = min(at + BUCKET, max(at + BUCKET // 16, int(np.searchsorted(-lengths, -0.9 * lengths[at], side="right"))), len(ids))
            unit = self.vectors[at:end] / np.maximum(lengths[at:end, None], 1e-300)
            places = np.argsort(unit, axis=0)
            self.buckets.append((at, end, lengths[at], lengths[end - 1], places, np.take_along_axis(unit, places, 0)))
            at = end

    @staticmethod
    def _feasible(bucket, unit: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray | None:
        """Places in the bucket that can have this cosine with the anchor, or None for all."""
        _, _, _, _, places, values = bucket
        count, ranges = np.zeros(len(places), np.uint8), 0
        angle = np.arccos(min(1.0, max(-1.0, cosine)))
        for f in focus.tolist():
            own = np.arccos(min(1.0, max(-1.0, unit[f])))
            low, high = np.cos(min(np.pi, own + angle)) - 1e-9, np.cos(max(0.0, own - angle)) + 1e-9
            a, b = np.searchsorted(values[:, f], (low, high))
            if b - a < len(places):
                count[places[a:b, f]] += 1
                ranges += 1
        return np.flatnonzero(count == ranges) if ranges else None

    def best(self, anchor: np.ndarray, barred_id: int, barred_label: int | None, windows: list[tuple[float, float]], most: int):
        """For each window of scores the `most` best vectors in it: ids and scores, ties by smaller id.

        Vectors with the barred id or label are passed over.
        """
        length = float(np.sqrt((anchor.astype(float)**2).sum()))
        unit = anchor / max(length, 1e-300)
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(windows)
        needed = [low for low, _ in windows]
        for bucket in self.buckets:
            at, end, longest, shortest, *_ = bucket
            bound, places = min(needed), None
            reach = length * (longest if bound > 0 else shortest)
            if reach > 0 and np.isfinite(bound):
                if bound > reach * (1 + 1e-9) + 1e-9:
                    continue
                places = self._feasible(bucket, unit, focus, bound / reach)
            here = slice(at, end) if places is None else at + places
            exact = self.vectors.dtype == anchor.dtype == float  # small whole numbers; others are multiplied as integers
            scores = (self.vectors[here] @ anchor if exact else self.vectors[here].astype(np.int64) @ anchor.astype(np.int64)).astype(np.int64)
            ids = self.ids[here]
            kept = (scores >= bound) & (ids != barred_id)
            if barred_label is not None:
                kept &= self.labels[here] != barred_label
            if not kept.any():
                continue
            ids, scores = ids[kept], scores[kept]
            for i, (low, high) in enumerate(windows):
                inside = (scores >= max(low, needed[i])) & (scores <= high)
                if inside.any():
                    both = np.concatenate((found[i][0], ids[inside])), np.concatenate((found[i][1], scores[inside]))
                    first = np.lexsort((both[0], -both[1]))[:most]
                    found[i] = both[0][first], both[1][first]
                    if len(first) == most:
                        needed[i] = max(low, int(found[i][1][-1]))
        return found


def _matrix(column) -> np.ndarray:
    """Rows of an Arrow list column whose lists are equally long; whole numbers stay exact."""
    values, ends = common.ragged(column.combine_chunks())
    rows = values.reshape(len(ends) - 1, -1) if len(ends) > 1 and len(values) else np.zeros((len(ends) - 1, 0), np.int64)
    small = not rows.size or float(np.abs(rows).max())**2 * rows.shape[1] < 2.0**53
    return rows.astype(float) if small else rows


def _meet(anchors: DataFrame, vectors: DataFrame, keys: list[str], run, schema: str) -> DataFrame:
    """Bring each group of anchors together with each block of vectors of the same keys and dimension."""
    groups = max(1, -(-anchors.count() // ANCHORS))
    blocks = max(1, -(-vectors.count() // BLOCK))
    cells = ["group", "block", "size", *keys]

    def dealt(rows: DataFrame, id_: str, own: str, count: int, other: str, others: int) -> DataFrame:
        rows = rows.select(*[F.col(c).alias(c) for c in rows.columns])  # own columns, as both sides may be one table
        return (rows.withColumn(own, F.pmod(F.xxhash64(F.lit(5), id_), F.lit(count)).cast("int")).withColumn("size", F.size("vector"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    left = dealt(anchors, "anchor_id", "group", groups, "block", blocks)
    right = dealt(vectors, "vec_id", "block", blocks, "group", groups)
    return left.groupBy(*cells).cogroup(right.groupBy(*cells)).applyInArrow(run, schema)


def nearest_of_label(anchors: DataFrame, vectors: DataFrame, most: int) -> DataFrame:
    """The `most` other vectors of each anchor's label with the highest scores: anchor_id, positive_id, positive_score."""
    schema = "anchor_id long, positive_id long, positive_score long"

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = [[np.zeros(0, np.int64)] * 3]
        if left.num_rows and right.num_rows:
            block = Block(right["vec_id"].to_numpy(), right["label"].to_numpy(), _matrix(right["vector"]))
            for anchor, x in zip(left["anchor_id"].to_pylist(), _matrix(left["vector"]), strict=True):
                [(ids, scores)] = block.best(x, anchor, None, [(-np.inf, np.inf)], most)
                rows.append([np.full(len(ids), anchor), ids, scores])
        return pa.table([np.concatenate(c) for c in zip(*rows, strict=True)], ["anchor_id", "positive_id", "positive_score"])

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return _meet(anchors, vectors, ["label"], run, schema).withColumn("_n", F.row_number().over(order)).where(
        F.col("_n") <= most).drop("_n")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90) -> DataFrame:
    """For each anchor and positive the best-scoring vectors of other labels within reach of the positive's score.

    `vectors` has vec_id, label and vector (whole numbers, array<bigint>), none null;
    `anchors` names some of its ids in vec_id.  An id that repeats counts once, with its
    smallest label and vector.  Scores are exact inner products below 2^63; vectors of another
    dimension are never compared.  A negative scores `lowest` to `highest` percent of the
    positive.  Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; anchors without partners give no rows.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "negatives")
    vectors.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("x")).select(
        "vec_id", "x.label", "x.vector").write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    asked = vectors.join(anchors.select("vec_id").distinct(), "vec_id").withColumnRenamed("vec_id", "anchor_id")
    found = nearest_of_label(asked, vectors, positives)
    windows = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives"))
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = [[np.zeros(0, np.int64)] * 5]
        if left.num_rows and right.num_rows:
            block = Block(right["vec_id"].to_numpy(), right["label"].to_numpy(), _matrix(right["vector"]))
            for anchor, label, x, partners in zip(left["anchor_id"].to_pylist(), left["label"].to_pylist(),
                                                  _matrix(left["vector"]), left["positives"].to_pylist(), strict=True):
                # Whole scores from lowest to highest percent; a positive below zero has none.
                reach = {s: (-(-lowest * s // 100), highest * s // 100) for s in {p["positive_score"] for p in partners}}
                reach = {s: w for s, w in reach.items() if w[0] <= w[1]}
                if not reach:
                    continue
                best = dict(zip(reach, block.best(x, anchor, label, list(reach.values()), negatives), strict=True))
                for p in partners:
                    ids, scores = best.get(p["positive_score"], ((), ()))
                    if len(ids):
                        rows.append([np.full(len(ids), anchor), np.full(len(ids), p["positive_id"]), ids,
                                     np.full(len(ids), p["positive_score"]), scores])
        return pa.table([np.concatenate(c) for c in zip(*rows, strict=True)], names)

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    mined = _meet(asked.join(windows, "anchor_id"), vectors, [], run, schema)
    return mined.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mined_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, in 256ths rounded down; every seventh one's label moves on by one."""
    table = common.table(spark, tables_dir, "embeddings").where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding"))
    vectors = table.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
