"""Near-duplicate embeddings by NN-descent.

Each vector keeps a short list of its nearest known neighbours.  Lists start from cells
of random hyperplanes and improve in rounds that compare the neighbours of each vector
with one another.  Every link found joins two components for good.  Lists then make room
for the nearest vectors outside the own component, so that no number of near partners
hides a link to another group.  After each round an audit compares a sample with all
vectors and adds the links it finds; rounds go on until nearly all were known.  Within
components links are counted exactly.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlake.llm import common
from fieldlake.llm.graph import components
from fieldlake.session import work_dir

NEIGHBOURS = 8
BLOCK = 512
SAMPLE = 4096


def _units(column) -> np.ndarray:
    """Unit vectors in double precision of a binary Arrow column of doubles or floats."""
    rows = column.to_pylist()
    kind = "<f4" if rows and rows[0][:1] == b"f" else "<f8"
    x = np.array([np.frombuffer(r, kind, offset=8) for r in rows], float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _entries(vectors: DataFrame) -> DataFrame:
    """vec_id, a hash that equal vectors share, and the vector's bytes (null if unusable)."""
    letter = b"f" if "float" in vectors.schema["embedding"].dataType.simpleString() else b"d"
    kind = "<f4" if letter == b"f" else "<f8"

    def run(batches):
        for batch in batches:
            out = []
            for row in batch.column(1).to_pylist():
                x = np.array([np.nan if v is None else v for v in row or [0.0]], kind) + 0
                out.append(letter.ljust(8) + x.tobytes() if np.isfinite(x).all() and x.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["vec_id", "vector"])

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(run, "vec_id long, vector binary")
    return rows.withColumn("entry", F.xxhash64("vector"))


def _best(names: np.ndarray, groups: np.ndarray, units: np.ndarray, most: int, least: float) -> pa.RecordBatch:
    """Each vector's nearest ones of other groups among those given.

    Links that tie together all that hang together here are added, however many nearer
    ones a vector has.
    """
    near = units @ units.T
    near[groups[:, None] == groups[None, :]] = -2
    every, most = np.arange(len(names)), min(most, len(names) - 1)
    rows, best = np.repeat(every, most), np.argpartition(-near, most - 1, axis=1)[:, :most].ravel()
    linked, lowest, over = near >= least, every, every.copy()
    while linked.any():
        offered = np.where(linked, lowest, len(names))
        at = offered.argmin(1)
        lower = offered[every, at] < lowest
        if not lower.any():
            break
        over[lower], lowest = at[lower], np.where(lower, offered[every, at], lowest)
    tied = np.flatnonzero(over != every)
    rows, best = np.concatenate((rows, tied)), np.concatenate((best, over[tied]))
    kept = near[rows, best] > -2
    return pa.RecordBatch.from_pydict({"a": names[rows[kept]], "b": names[best[kept]], "near": near[rows, best][kept]})


def _in_groups(rows: DataFrame, key: str, most: int, least: float, mixed: bool) -> DataFrame:
    """Compare the vectors of each key, or with `mixed` of neighbouring keys, in blocks; columns key, entry, component, vector.

    Rows are dealt by range, so that a key with many rows is spread over tasks.
    """
    def run(batches):
        held_key, names, groups, vectors = None, [], [], []
        for batch in batches:
            for k, entry, group, vector in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if len(names) >= BLOCK or (not mixed and k != held_key):
                    if len(names) > 1:
                        yield _best(np.array(names), np.array(groups), _units(pa.array(vectors)), most, least)
                    names, groups, vectors = [], [], []
                held_key = k
                names.append(entry)
                groups.append(group)
                vectors.append(vector)
        if len(names) > 1:
            yield _best(np.array(names), np.array(groups), _units(pa.array(vectors)), most, least)

    rows = rows.select(key, "entry", "component", "vector").repartitionByRange(key, "entry")
    return rows.sortWithinPartitions(key, "entry").mapInArrow(run, "a long, b long, near double").dropDuplicates(["a", "b"])


def _cells(entries: DataFrame, seed: int, bits: int) -> DataFrame:
    """Key vectors by the sides of `bits` random hyperplanes that they lie on."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                units = _units(batch.column(2))
                planes = np.random.default_rng(seed).standard_normal((units.shape[1], bits))
                keys = (units @ planes > 0) @ (1 << np.arange(bits))
                yield pa.RecordBatch.from_arrays([pa.array(keys), *batch.columns], names=["cell", "entry", "component", "vector"])

    return entries.select("entry", "component", "vector").mapInArrow(run, "cell long, entry long, component long, vector binary")


def _grouped(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each entry's component, its own name if it has no link."""
    return entries.select("entry", "vector").join(groups.withColumnRenamed("node", "entry"), "entry", "left").withColumn(
        "component", F.coalesce("component", "entry"))


def _shortest(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The nearest ones outside each vector's component, and two inside it that lead to theirs."""
    rows = lists.dropDuplicates(["a", "b"])
    for end in "ab":
        rows = rows.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group")), end, "left")
    rows = rows.withColumn("apart", F.coalesce("a_group", "a") != F.coalesce("b_group", "b"))
    best = Window.partitionBy("a", "apart").orderBy(F.col("near").desc(), "b")
    rows = rows.withColumn("n", F.row_number().over(best)).where((F.col("n") <= NEIGHBOURS) & (F.col("apart") | (F.col("n") <= 2)))
    return rows.select("a", "b", "near")


def _audit(known: DataFrame, least: float, number: int, enough: int, folder: str) -> tuple[float, DataFrame]:
    """Compare a sample with all vectors; returns its recall and the missed links, as pairs a and b.

    Recall is the mean, over linked vectors, of the share of their links inside their
    component.  The largest component and all others are judged apart and the lower
    mean counts, so that one large group cannot hide what is missed elsewhere.  The
    sample grows until it holds `enough` linked vectors outside the largest component, or
    all vectors.
    """
    spark = known.sparkSession
    largest = known.groupBy("component").count().orderBy(F.desc("count"), "component").first()
    shares, missed, last = ([], []), None, None
    order = F.xxhash64(F.lit(number + 5), "entry")
    for part in itertools.count():
        rest = known if last is None else known.where(order > last)
        asked = rest.withColumn("order", order).orderBy("order").limit(SAMPLE).collect()
        if not asked:
            break
        last = asked[-1].order
        names, own = np.array([r.entry for r in asked]), np.array([r.component for r in asked])
        units = _units(pa.array([bytes(r.vector) for r in asked]))

        def run(batches, names=names, own=own, units=units):
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK):
                    entries, groups, vectors = batch.slice(at, BLOCK).columns
                    groups = groups.to_numpy()
                    linked = (_units(vectors) @ units.T >= least) & (entries.to_numpy()[:, None] != names)
                    same = groups[:, None] == own
                    inside = (linked & same).sum(0)
                    held = np.flatnonzero(inside)
                    row, column = np.nonzero(linked & ~same)
                    pairs, counts = np.unique(np.stack((column, groups[row])), axis=1, return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "own": np.concatenate((own[held], own[pairs[0]])), "asked": np.concatenate((names[held], names[pairs[0]])),
                        "component": np.concatenate((own[held], pairs[1])), "links": np.concatenate((inside[held], counts))})

        rows = known.select("entry", "component", "vector").mapInArrow(run, "own long, asked long, component long, links long")
        rows.groupBy("own", "asked", "component").agg(F.sum("links").alias("links")).write.parquet(f"{folder}/audit{number}-{part}")
        rows = spark.read.parquet(f"{folder}/audit{number}-{part}")
        inside = F.sum(F.when(F.col("own") == F.col("component"), F.col("links")).otherwise(0))
        for r in rows.groupBy("own", "asked").agg((inside / F.sum("links")).alias("share")).collect():
            shares[r.own != largest.component].append(r.share)
        rows = rows.where("own != component").select(F.col("own").alias("a"), F.col("component").alias("b"))
        missed = rows if missed is None else missed.unionAll(rows)
        if len(shares[1]) >= enough:
            break
    if missed is None:
        missed = spark.createDataFrame([], "a long, b long")
    return min((float(np.mean(s)) for s in shares if s), default=1.0), missed


def _count_links(members: DataFrame, least: float) -> DataFrame:
    """Exact number of linked vectors of each entry within its component.

    A component is dealt into blocks, and each pair of blocks is one task's work.
    """
    def counted(names, copies, asking, vectors):
        units, names, copies, asking = _units(pa.array(vectors)), np.array(names), np.array(copies), np.array(asking)
        facing, others, weights = units[~asking], names[~asking], copies[~asking]
        units, names = units[asking], names[asking]
        for at in range(0, len(names), BLOCK):
            near = (units[at:at + BLOCK] @ facing.T >= least) & (names[at:at + BLOCK, None] != others)
            yield pa.RecordBatch.from_pydict({"entry": names[at:at + BLOCK], "others": near @ weights})

    def run(batches):
        key, held = None, ([], [], [], [])
        for batch in batches:
            for component, cell, *row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if (component, cell) != key:
                    if held[0]:
                        yield from counted(*held)
                    key, held = (component, cell), ([], [], [], [])
                for values, value in zip(held, row, strict=True):
                    values.append(value)
        if held[0]:
            yield from counted(*held)

    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / (8 * BLOCK)).alias("blocks"))
    block = F.pmod(F.xxhash64("entry", F.lit(3)), "blocks")
    cells = F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: F.array(
        F.struct((block * F.col("blocks") + i).alias("cell"), F.lit(True).alias("asking")),
        F.struct((i * F.col("blocks") + block).alias("cell"), F.lit(False).alias("asking")))))
    rows = members.join(sizes, "component").withColumn("at", F.explode(cells))
    rows = rows.select("component", "at.cell", "entry", "copies", "at.asking", "vector").repartition("component", "cell")
    return rows.sortWithinPartitions("component", "cell").mapInArrow(run, "entry long, others long").groupBy("entry").agg(
        F.sum("others").alias("others"))


def link(vectors: DataFrame, least: float = 0.95, recall: float = 0.995) -> DataFrame:
    """Link vectors with a cosine of at least `least`.

    `vectors` has vec_id and embedding (array of float or double, all of one length).
    Returns vec_id, n_links, component_id (smallest vec_id reachable) and recall (of the
    last audit, before the links it missed were added).  Vectors that are null, zero or hold null or non-finite parts link with
    nothing; equal vectors always link.  Ends once an audit finds `recall` of the links; each
one that fails adds what it found and doubles the next sample, at last to all vectors.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "neighbours")
    _entries(vectors).write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    rows.where("vector is not null").groupBy("entry").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies")).write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    bits = max(0, (entries.count() // 128).bit_length())
    groups = spark.createDataFrame([], "node long, component long")
    lists = spark.createDataFrame([], "a long, b long, near double")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def joined_by(links: DataFrame, groups: DataFrame) -> DataFrame:
        return components(links.unionAll(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    for number in itertools.count():
        known = _grouped(entries, groups)
        near = _in_groups(_cells(known, number + 1, bits), "cell", NEIGHBOURS, least, mixed=True)
        if number == 0:
            near = near.unionAll(_in_groups(_cells(known, 0, bits), "cell", NEIGHBOURS, least, mixed=True))
        near = stored(near, f"near{number}")
        lists = stored(_shortest(lists.unionAll(near), groups), f"lists{number}")
        both = lists.select(F.col("a").alias("of"), F.col("b").alias("entry")).unionAll(
            lists.select(F.col("b").alias("of"), F.col("a").alias("entry"))).distinct()
        joined = stored(_in_groups(both.join(known, "entry"), "of", 2, least, mixed=False), f"joined{number}")
        lists = lists.unionAll(joined)
        links = near.unionAll(joined).where(F.col("near") >= least).select("a", "b")
        groups = joined_by(links, groups)
        found, missed = _audit(_grouped(entries, groups), least, number, 256 << number, folder)
        if not missed.isEmpty():
            groups = joined_by(missed, groups)
        if found >= recall:
            break
    members = entries.join(groups.withColumnRenamed("node", "entry"), "entry")
    exact = _count_links(members, least).join(members.select("entry", "component"), "entry")
    rows = rows.drop("vector").join(entries.select("entry", "copies"), "entry", "left").join(exact, "entry", "left")
    rows = rows.withColumn("group", F.coalesce("component", F.when(F.col("copies").isNotNull(), F.col("entry"))))
    smallest = rows.where("group is not null").groupBy("group").agg(F.min("vec_id").alias("smallest"))
    return rows.join(smallest, "group", "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("smallest", "vec_id").alias("component_id"), F.lit(found).alias("recall"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95."""
    found = link(common.table(spark, tables_dir, "embeddings"))
    return found.select("vec_id", "n_links", "component_id", F.expr("vec_id <=> component_id").alias("kept"), "recall")
