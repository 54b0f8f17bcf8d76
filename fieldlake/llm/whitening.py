"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are reduced to a small upper bidiagonal matrix B with X V = U B, one
column a step.  A step is one pass over the rows: each task multiplies its rows by a vector
and the result by its rows transposed, and the partial products are added.  A left vector
is as long as the table, so none is stored: every one is X w for a short w, and tasks
rebuild them from the w's to keep new ones orthogonal to all before.  The singular values
and vectors of B give the deviations and components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm import common
from fieldlake.session import work_dir

#: Vectors stored together as one row.
BLOCK = 4096
#: Partial results that go to the driver at once; more are added up in tasks first.
FAN_IN = 512


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors of `size` numbers as matrices of up to `BLOCK` rows, written to the shared folder."""
    def pack(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                values, _ = common.ragged(part.column(1))
                ids = part.column(0).fill_null(0).to_numpy().astype("<i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.tobytes()]), pa.array([part.column(0).is_null().to_numpy(zero_copy_only=False).tobytes()]),
                     pa.array([values.astype("<f8").tobytes()], pa.binary())], names=["ids", "nulls", "matrix"])

    folder = work_dir(vectors.sparkSession, "whitening")
    vectors.where(F.size("vector") == size).select("vec_id", "vector").mapInArrow(
        pack, "ids binary, nulls binary, matrix binary").write.parquet(f"{folder}/blocks")
    return vectors.sparkSession.read.parquet(f"{folder}/blocks")


class Rows:
    """Sums over all stored rows, each found in one pass."""

    def __init__(self, blocks: DataFrame, size: int):
        self.blocks, self.size = blocks.select("matrix"), size
        self.parts = blocks.rdd.getNumPartitions()
        self.shift = np.zeros((2, size))

    def total(self, product) -> np.ndarray:
        """Sum of `product(centred rows)`, an array of doubles, over all blocks."""
        size, shift = self.size, self.shift

        def partial(batches):
            found = None
            for batch in batches:
                for data in batch.column(0):
                    rows = np.frombuffer(data.as_buffer(), "<f8").reshape(-1, size)
                    part = product(rows - shift[0] - shift[1])
                    found = part if found is None else found + part
            if found is not None:
                yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()])], names=["part"])

        def add(batches):
            found = [np.frombuffer(data.as_buffer()) for batch in batches for data in batch.column(0)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([sum(found[1:], found[0]).tobytes()])], names=["part"])

        parts, left = self.blocks.mapInArrow(partial, "part binary"), self.parts
        while left > FAN_IN:
            left = -(-left // FAN_IN)
            parts = parts.repartition(left).mapInArrow(add, "part binary")
        return np.sum([np.frombuffer(r.part) for r in parts.collect()], axis=0)

    def centre(self) -> int:
        """Find the mean in two passes, the second for what rounding left, and return the number of rows."""
        count = 0
        for i in range(2):
            *sums, count = self.total(lambda rows: np.append(rows.sum(0), len(rows)))
            self.shift[i] = np.array(sums) / count
        return int(count)


def bidiagonalise(rows: Rows, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """V and B with X V = U B for centred rows X; V is a full basis, so no direction is missed.

    Where the recurrence ends early (equal or vanishing deviations) it goes on from a new
    direction orthogonal to all before.
    """
    size = rows.size
    right, left, back = np.zeros((size, size)), np.zeros((size, size)), np.zeros((size, size))  # v, w and X' X w
    b = np.zeros((size, size))
    rng, scale = np.random.default_rng(seed), 0.0

    def orthogonal(x: np.ndarray, known: np.ndarray) -> np.ndarray:
        for _ in range(3):
            x = x - known @ (known.T @ x)
        return x

    v = rng.standard_normal(size)
    v /= np.linalg.norm(v)
    for k in range(size):
        right[:, k] = v
        w, known = v - (b[k - 1, k] * left[:, k - 1] if k else 0), left[:, :k]
        while True:  # a second time only if much had to be taken off
            def step(x, w=w, known=known):
                u = x @ w
                return np.concatenate((u @ x, u @ (x @ known), [u @ u]))

            found = rows.total(step)
            z, overlap, norm = found[:size], found[size:-1], float(found[-1])
            w, z, rest = w - known @ overlap, z - back[:, :k] @ overlap, norm - float(overlap @ overlap)
            if float(overlap @ overlap) <= 1e-16 * norm or rest <= (1e-14 * scale) ** 2:
                break
        scale = max(scale, np.sqrt(norm))
        alpha = np.sqrt(max(rest, 0.0))
        if alpha > 1e-13 * scale:
            b[k, k], left[:, k], back[:, k] = alpha, w / alpha, z / alpha
        if k + 1 < size:
            v = orthogonal(back[:, k] - b[k, k] * right[:, k], right[:, :k + 1])
            beta = np.linalg.norm(v)
            if beta > 1e-12 * scale:
                b[k, k + 1] = beta
            else:
                v = orthogonal(rng.standard_normal(size), right[:, :k + 1])
                beta = np.linalg.norm(v)
            v = v / beta
    return right, b


@dataclass
class Whitening:
    """Components of centred vectors, largest deviation first, and the vectors they were fitted to."""

    blocks: DataFrame
    rows: Rows
    count: int
    directions: np.ndarray  # a column for each component
    deviations: np.ndarray
    explained: np.ndarray  # share of the whole variance

    def scaled(self) -> np.ndarray:
        return self.directions / self.deviations

    def identity_error(self) -> float:
        """Largest difference between the whitened vectors' covariance and the identity."""
        scaled, k = self.scaled(), len(self.deviations)
        if not k:
            return 0.0

        def moments(x):
            w = x @ scaled
            return np.concatenate(((w.T @ w).ravel(), w.sum(0)))

        found = self.rows.total(moments) / self.count
        mean = found[k * k:]
        return float(np.abs(found[:k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max())

    def transform(self) -> DataFrame:
        """vec_id, vector and whitened (one number for each component) of every fitted row."""
        size, shift, scaled = self.rows.size, self.rows.shift, self.scaled()
        k = scaled.shape[1]

        def lists(values: np.ndarray, width: int):
            return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * width, pa.int32()), pa.array(values.ravel()))

        def run(batches):
            for batch in batches:
                for ids, nulls, matrix in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    x = np.frombuffer(matrix, "<f8").reshape(-1, size)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.frombuffer(ids, "<i8"), mask=np.frombuffer(nulls, bool)), lists(x, size),
                         lists((x - shift[0] - shift[1]) @ scaled, k)], names=["vec_id", "vector", "whitened"])

        return self.blocks.select("ids", "nulls", "matrix").mapInArrow(run, "vec_id long, vector array<double>, whitened array<double>")


def fit(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fit to all rows of `vectors` (vec_id, vector): at most `components` with a deviation above zero.

    Vectors must hold finite numbers only.  Where lengths differ, those of the commonest
    length (of equally common ones, the largest) take part.  None if there is no row.
    """
    lengths = vectors.groupBy(F.size("vector").alias("size")).count().where("size > 0")
    first = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if first is None:
        return None
    blocks = _blocks(vectors, first["size"])
    rows = Rows(blocks, first["size"])
    count = rows.centre()
    right, b = bidiagonalise(rows)
    _, deviations, turned = np.linalg.svd(b)
    variance = deviations**2
    kept = min(components, int((deviations > 1e-12 * max(1e-300, deviations[0])).sum()))
    return Whitening(blocks, rows, count, (right @ turned.T)[:, :kept], deviations[:kept] / np.sqrt(count),
                     variance[:kept] / max(1e-300, variance.sum()))


def finite(vector: str) -> F.Column:
    """Whether a vector is there and holds finite numbers only."""
    x = F.col(vector)
    return F.coalesce(x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's coordinates on the first 32 components, in 64ths rounded down, and its squared distance from the mean."""
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    table = common.table(spark, tables_dir, "embeddings").where(finite("embedding"))
    shifted = F.transform("embedding", lambda c: (F.floor(64 * c.cast("double")) + 1_000_000).cast("double"))
    model = fit(table.select(F.col("vec_id").cast("long").alias("vec_id"), shifted.alias("vector")))
    if model is None:
        return spark.createDataFrame([], schema)
    rows, n = model.transform(), F.lit(model.count).cast("long")
    sums = rows.agg(*[F.sum(F.get("vector", F.lit(i)).cast("long")) for i in range(model.rows.size)]).first()
    apart = F.zip_with("vector", F.array(*[F.lit(s).cast("long") for s in sums]), lambda x, s: F.try_subtract(F.try_multiply(n, x.cast("long")), s))
    squared = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))  # null beyond 64 bits
    rows = rows.select("vec_id", squared.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(e)) for e in model.explained])
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                       F.get(shares, F.col("at")).alias("explained"), F.lit(model.identity_error()).alias("identity_error"))
