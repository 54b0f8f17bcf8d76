"""Near-duplicate texts by an inverted join on MinHash signature coordinates.

A text's set of word shingles has a signature of `COORDINATES` minima, of which two
texts share each with a chance equal to their similarity.  Texts with equal sets become
one entry.  An entry is posted under its rarest coordinate-value pairs, as many as two
entries with `MATCHES` equal ones must share one of.  Within a posting list the equal
coordinates of two signatures are counted, and a pair that met in earlier lists is
skipped.  Pairs above the match threshold are then compared on their full sets.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm import common
from fieldlake.llm.graph import components
from fieldlake.session import work_dir

#: A pair as similar as 0.8 has fewer than 15 of 32 equal coordinates once in 150,000 times.
COORDINATES, MATCHES = 32, 15
#: Rows of a posting list that are compared at once, and coordinate-value pairs whose counts are known to all tasks.
BLOCK, FREQUENT = 1024, 1 << 16
#: What a task finds in its posting lists.
FOUND = "a long, least long, b long, equal long, again long"
#: A posted row holds its coordinates and a mask of those it is posted under, in units of 16 bits.
WIDTH = COORDINATES + 2
_FACTORS = np.random.default_rng(11).integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.arange(1, 257, dtype=np.uint64)
_CODES[ord("A"):ord("Z") + 1] += np.uint64(32)
_CODES[[0x20, *range(0x09, 0x0E)]] = 0


@functools.lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    powers, inverses = np.full(size, _MIX), np.full(size, pow(int(_MIX), -1, 2**64), np.uint64)
    powers[0] = inverses[0] = 1
    return np.multiply.accumulate(powers), np.multiply.accumulate(inverses)


def hashed_words(texts: list[bytes]):
    """For each text the hashes of its words, A-Z lower-cased; about a megabyte is hashed at a time."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) < 1 << 20):
            size += len(texts[end]) + 1
            end += 1
        codes = _CODES[np.frombuffer(b" ".join(texts[at:end]) + b" ", np.uint8)]
        powers, inverses = _powers(max(1 << 20, 1 << (size - 1).bit_length()))
        edges = np.flatnonzero(np.diff(codes != 0, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate(([np.uint64(0)], np.cumsum(codes * powers[:size])))
        words = (sums[ends] - sums[starts]) * inverses[starts]
        words = (words ^ words >> np.uint64(31)) * _MIX
        words ^= words >> np.uint64(29)
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts[at:end])]))
        yield from (words[a:b] for a, b in itertools.pairwise(bounds))
        at = end


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words; fewer words make one run."""
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    found = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        found = (found ^ words[i:len(words) - size + 1 + i]) * _MIX
        found ^= found >> np.uint64(29)
    return np.unique(found)


def _signature(found: np.ndarray) -> np.ndarray:
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for at in range(0, len(found), 8192):
        least = np.minimum(least, (found[at:at + 8192, None] * _FACTORS).min(0))
    return (least ^ least >> np.uint64(31)).astype("<u4")


def _name(found: np.ndarray) -> int:
    """A hash that names a set of shingles."""
    return int(np.bitwise_xor.reduce(found * _MIX ^ found >> np.uint64(31)).astype(np.int64)) ^ len(found)


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, number of shingles, a hash that names the set, and its signature."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def run(batches):
        for batch in batches:
            sets = [shingles(words, size) for words in hashed_words(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([_name(s) for s in sets], pa.int64()),
                 pa.array([_signature(s).tobytes() for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "entry", "signature"])

    return rows.mapInArrow(run, "doc_id long, n_shingles long, entry long, signature binary")


def frequent_marks(entries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The `FREQUENT` most common coordinate-value pairs, in order, with their counts.

    They only set the order in which an entry's pairs are posted, so the bound drops nothing.
    """
    def count(batches):
        for batch in batches:
            marks = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4").reshape(-1, COORDINATES)
            keys, counts = np.unique(_keys(marks), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["key", "n"])

    counts = entries.select("signature").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") > BLOCK // 16).orderBy(F.desc("n"), "key").limit(FREQUENT).toPandas().sort_values("key")
    return top["key"].to_numpy(np.int64), top["n"].to_numpy(np.int64)


def _keys(marks: np.ndarray) -> np.ndarray:
    return marks.astype(np.int64) << 8 | np.arange(COORDINATES)


def _post(entries: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Each entry under its rarest coordinates, as many as two linked entries must share one of."""
    common, counts = np.append(frequent[0], np.iinfo(np.int64).max), np.append(frequent[1], 0)

    def post(batches):
        for batch in batches:
            marks = np.frombuffer(b"".join(batch.column(2).to_pylist()), "<u4").reshape(-1, COORDINATES)
            keys = _keys(marks)
            at = np.searchsorted(common, keys)
            order = np.argsort(np.where(common[at] == keys, counts[at], 0), axis=1, kind="stable")[:, :COORDINATES - MATCHES + 1]
            posted = np.bitwise_or.reduce(np.uint32(1) << order.astype(np.uint32), axis=1)
            short = np.hstack((marks.astype("<u2"), posted.astype("<u4")[:, None].view("<u2"))).tobytes()
            small = pa.array([short[i:i + 2 * WIDTH] for i in range(0, len(short), 2 * WIDTH)], pa.binary())
            for i in range(order.shape[1]):
                yield pa.RecordBatch.from_arrays([pa.array(np.take_along_axis(keys, order[:, i:i + 1], 1)[:, 0]), *batch.columns[:2], small],
                                                 names=["key", "entry", "group", "marks"])

    return entries.select("entry", "group", "signature").mapInArrow(post, "key long, entry long, group long, marks binary")


def _lists(batches):
    """Posting lists of rows in order of key and cell: their columns, and whether one may go on in another partition."""
    held, first = None, True
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            if not batch.num_rows:
                continue
            marks = np.frombuffer(b"".join(batch.column(5).to_pylist()), "<u2").reshape(-1, WIDTH)
            rows = (*(batch.column(i).to_numpy() for i in range(5)), marks)
            held = rows if held is None else tuple(np.concatenate(x) for x in zip(held, rows, strict=True))
        if held is None:
            return
        new = (held[0][1:] != held[0][:-1]) | (held[1][1:] != held[1][:-1])
        edges = np.concatenate(([0], np.flatnonzero(new) + 1, [len(held[0])]))
        whole = len(edges) - (1 if batch is None else 2)
        for i in range(whole):
            edge = first or (batch is None and i == whole - 1)
            first = False
            if edge or edges[i + 1] - edges[i] > 1:
                yield tuple(x[edges[i]:edges[i + 1]] for x in held), edge
        held = tuple(x[edges[whole]:] for x in held)


def _collisions(left: tuple, right: tuple) -> np.ndarray:
    """Equal coordinates of each left and right row of a list; 0 below `MATCHES`, within a group and for pairs met before.

    Coordinates are compared on 16 bits, so only a pair with two earlier lists in common has surely met before.
    """
    before = np.uint32((1 << int(left[0][0] & 255)) - 1)
    posted, facing = (x[5][:, COORDINATES:].copy().view("<u4")[:, 0] for x in (left, right))
    found = np.zeros((len(left[0]), len(right[0])), np.uint8)
    for at in range(0, len(found), 64):
        here = slice(at, at + 64)
        equal = np.packbits(left[5][here, None, :COORDINATES] == right[5][None, :, :COORDINATES], axis=2, bitorder="little").view("<u4")[:, :, 0]
        count = np.bitwise_count(equal)
        count[(count < MATCHES) | (left[3][here, None] == right[3])
              | (np.bitwise_count(equal & posted[here, None] & facing & before) > 1)] = 0
        found[here] = count
    return found


def _joined(hit: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked row, left ones first, beside the smallest one it is linked with, directly or over others."""
    rows, columns = np.flatnonzero(hit.any(1)), np.flatnonzero(hit.any(0))
    hit, names = hit[np.ix_(rows, columns)], np.concatenate((left[rows], right[columns]))
    distinct, label = np.unique(names, return_inverse=True)
    top = np.int32(len(distinct))
    a, b = np.split(label.astype(np.int32), [len(rows)])
    while len(names):
        nearer = np.minimum(a, np.where(hit, b, top).min(1))
        further = np.minimum(b, np.where(hit, nearer[:, None], top).min(0))
        if (nearer == a).all() and (further == b).all():
            break
        a, b = nearer, further
    return names, distinct[np.concatenate((a, b))]


def _batches(found, size: int = 1 << 14):
    """Rows of `FOUND`, gathered from many small lists."""
    held, count = [], 0
    for part in itertools.chain(found, [None]):
        if part is not None:
            held.append(part)
            count += len(part[0])
        if held and (part is None or count >= size):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*held, strict=True)], names=["a", "least", "b", "equal", "again"])
            held, count = [], 0


def first_candidates(posted: DataFrame) -> DataFrame:
    """Collisions within each `BLOCK` neighbours of a posting list.

    A row holds an entry, the smallest one that it collides with, directly or over others,
    and its best match with their equal coordinates.  One with -1 of these names in `again`
    a list that is longer.  Lists are dealt by range, so a long one spreads over several tasks.
    """
    def meet(batches):
        for rows, edge in _lists(batches):
            for at in range(0, len(rows[0]), BLOCK):
                block = tuple(x[at:at + BLOCK] for x in rows)
                count = _collisions(block, block)
                if count.any():
                    most = count.max(1).astype(np.int64)
                    matched = most > 0
                    a, least = (x[:matched.sum()] for x in _joined(count > 0, block[2], block[2]))
                    yield a, least, block[2][count.argmax(1)[matched]], most[matched], np.zeros(len(a), np.int64)
            if edge or len(rows[0]) > BLOCK:
                yield *np.zeros((3, 1), np.int64), np.full(1, -1), rows[0][:1]

    rows = posted.select("key", F.lit(0).alias("cell"), "entry", "group", F.lit(1).alias("role"), "marks")
    return rows.repartitionByRange("key", "entry").sortWithinPartitions("key", "entry").mapInArrow(
        lambda batches: _batches(meet(batches)), FOUND)


def _dealt(rows: DataFrame, weight: str, most: int) -> DataFrame:
    """Rows of each key dealt into cells in which all pairs of different groups meet.

    The rows outside the key's largest group (role 2) face all of its rows (role 1).  A
    cell holds about `BLOCK` rows and a weight of `most` from either side.
    """
    sizes = rows.groupBy("key", "group").agg(F.count(F.lit(1)).alias("n"), F.sum(weight).alias("weight"))
    sizes = sizes.groupBy("key").agg(F.sum("n").alias("n"), F.sum("weight").alias("weight"),
                                     F.max(F.struct("n", "weight", "group")).alias("main")).where("main.n < n")

    def cells(n, weight):
        return F.ceil(F.greatest(n / BLOCK, weight / most))

    sizes = sizes.select("key", F.col("main.group").alias("main"), cells(F.col("n"), F.col("weight")).alias("wide"), cells(
        F.col("n") - F.col("main.n"), F.col("weight") - F.col("main.weight")).alias("high"))
    spread = F.xxhash64("entry", F.lit(3))
    row, column = F.pmod(spread, "high"), F.pmod(spread, "wide")
    facing = F.transform(F.sequence(F.lit(0).cast("long"), F.col("high") - 1), lambda i: F.struct(
        (i * F.col("wide") + column).alias("cell"), F.lit(1).alias("role")))
    asking = F.transform(F.sequence(F.lit(0).cast("long"), F.col("wide") - 1), lambda i: F.struct(
        (row * F.col("wide") + i).alias("cell"), F.lit(2).alias("role")))
    rows = rows.join(sizes, "key").withColumn("at", F.explode(F.when(F.col("group") != F.col("main"), F.concat(facing, asking)).otherwise(facing)))
    return rows.withColumns({"cell": F.col("at.cell"), "role": F.col("at.role")})


def further_candidates(posted: DataFrame, again: DataFrame) -> DataFrame:
    """Edges that join the entries of different groups that collide in the lists named by `again`."""
    def meet(batches):
        for rows, _ in _lists(batches):
            left, right = (tuple(x[rows[4] == role] for x in rows) for role in (2, 1))
            if len(left[0]) and len(right[0]):
                a, least = _joined(_collisions(left, right) > 0, left[2], right[2])
                yield a, least, *np.zeros((3, len(a)), np.int64)

    rows = _dealt(posted.join(again, "key", "left_semi").withColumn("weight", F.lit(1)), "weight", BLOCK)
    return rows.select("key", "cell", "entry", "group", "role", "marks").repartition("key", "cell").sortWithinPartitions(
        "key", "cell").mapInArrow(lambda batches: _batches(meet(batches)), FOUND)


def _sets(wanted: DataFrame, documents: DataFrame, size: int) -> DataFrame:
    """The full shingle sets of the wanted entries, read from one document each."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted.select("entry", "doc_id"), "doc_id").select(
        "entry", F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def read(batches):
        for batch in batches:
            sets = [shingles(words, size) for words in hashed_words(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([_name(s) for s in sets], pa.int64()),
                pa.array([s.tobytes() for s in sets], pa.binary())], names=["entry", "found", "set"])

    return texts.mapInArrow(read, "entry long, found long, set binary").where("entry = found").dropDuplicates(["entry"]).select("entry", "set")


def _similar(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which left and right sets share `percent` of their union, from exact counts of common shingles."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    values = [np.concatenate(side) for side in (left, right)]
    common = np.intersect1d(*(np.unique(v) for v in values))
    places = []
    for value, size in zip(values, sizes, strict=True):
        column = np.minimum(np.searchsorted(common, value), max(len(common) - 1, 0))
        known = common[column] == value if len(common) else np.zeros(len(value), bool)
        row, column = np.repeat(np.arange(len(size)), size)[known], column[known]
        order = np.argsort(column, kind="stable")
        places.append((row[order], column[order]))
    shared = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(common), 1024):
        parts = []
        for (row, column), size in zip(places, sizes, strict=True):
            here = slice(*np.searchsorted(column, [at, at + 1024]))
            parts.append(np.zeros((len(size), 1024), np.float32))
            parts[-1][row[here], column[here] - at] = 1
        shared += parts[0] @ parts[1].T
    return 100 * shared.astype(np.int64) >= percent * (sizes[0][:, None] + sizes[1] - shared.astype(np.int64))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def compare(batches):
        for batch in batches:
            kept = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.concatenate((x, y))
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                kept.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    rows = pairs.join(sets.select(F.col("entry").alias("a"), F.col("set").alias("x")), "a")
    rows = rows.join(sets.select(F.col("entry").alias("b"), F.col("set").alias("y")), "b").select("a", "b", "x", "y")
    return rows.mapInArrow(compare, "a long, b long")


def _between_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges that join groups of one cluster with similar full sets; `key` names the cluster."""
    def compare(_, table):
        role = table["role"].to_numpy()
        names, groups = table["entry"].to_numpy(), table["group"].to_numpy()
        found = [np.frombuffer(s, np.uint64) for s in table["set"].to_pylist()]
        left, right = np.flatnonzero(role == 2), np.flatnonzero(role == 1)
        a = b = names[:0]
        if len(left) and len(right):
            hit = _similar([found[i] for i in left], [found[i] for i in right], percent) & (groups[left][:, None] != groups[right])
            a, b = _joined(hit, names[left], names[right])
        return pa.table({"a": a, "b": b})

    rows = _dealt(members, "n_shingles", 1 << 20).select("key", "cell", "role", "group", "entry").join(sets, "entry")
    return rows.groupBy("key", "cell").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets share `percent` of their union, directly or over others.

    Returns doc_id, n_shingles, component_id (the group's smallest doc_id) and entry (a
    hash of the shingle set), a row for each document.  Texts without words link with
    nothing and keep their own id; equal texts always link.  Each entry's best match is
    confirmed first, which settles most groups.  Entries that collide, directly or over
    others, form a cluster, and where one still holds several groups, all pairs between
    these are compared on their full sets.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "minhash")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def grouped(links: DataFrame) -> DataFrame:
        return components(links).select(F.col("node").alias("entry"), F.col("component").alias("group"))

    rows = kept(signatures(documents, shingle_words), "signatures")
    entries = rows.where("n_shingles > 0").groupBy("entry").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    frequent = frequent_marks(entries)
    found = kept(first_candidates(_post(entries.withColumn("group", F.col("entry")), frequent)), "found")
    best = found.where("equal > 0").groupBy("a").agg(F.max(F.struct("equal", "b")).alias("best")).select(
        F.greatest("a", "best.b").alias("a"), F.least("a", "best.b").alias("b")).distinct()
    best = kept(best, "best")
    wanted = best.select(F.explode(F.array("a", "b")).alias("entry")).distinct().join(entries, "entry")
    links = kept(_confirmed(best, kept(_sets(wanted, documents, shingle_words), "sets"), percent), "links")
    groups = kept(grouped(links), "groups")

    known = entries.join(groups, "entry", "left").withColumn("group", F.coalesce("group", "entry"))
    again = found.where("equal < 0").select(F.col("again").alias("key")).distinct()
    further = kept(further_candidates(_post(known, frequent), again), "further")
    clusters = grouped(found.where("equal > 0").unionAll(further).select("a", F.col("least").alias("b")).distinct()).withColumnRenamed("group", "key")
    members = known.drop("signature").join(clusters, "entry")
    open_ones = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("x"), F.max("group").alias("y")).where("n > 2 and x < y")
    members = kept(members.join(open_ones.select("key"), "key", "left_semi"), "members")
    more = kept(_between_groups(members, kept(_sets(members, documents, shingle_words), "more_sets"), percent), "more")
    groups = grouped(links.unionAll(more))

    rows = rows.drop("signature").join(groups, "entry", "left").withColumn("group", F.coalesce("group", "entry"))
    least = rows.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"), "entry")


def distinct_documents(documents: DataFrame, **options) -> DataFrame:
    """One document of each group, the one with the smallest id; all without words stay."""
    kept = near_duplicates(documents, **options).where("doc_id <=> component_id").select(F.col("doc_id").alias("_id")).distinct()
    return documents.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on runs of three words, 85 of 100 shared."""
    found = near_duplicates(common.table(spark, tables_dir, "documents").select("doc_id", "text"), 3, 85)
    return found.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))
