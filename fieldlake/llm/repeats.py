"""Remove byte strings that occur more than once in a corpus, with sorted suffixes.

Every string of `LENGTH` bytes has a smallest hash among its `GRAM`-byte pieces, its
anchor, and equal strings have it at the same place.  So the starts of a text fall into
runs with one anchor each, and only runs whose anchor occurs again can repeat.  A run's
bytes after the anchor and, backwards, those before it are suffixes that deep-shallow
sorting puts in order: multikey quicksort on eight bytes at a time down to `SHALLOW`
bytes, then a blind trie for each group that is still equal.  Two starts are equal when
they agree far enough on both sides, which the common prefixes of neighbours tell.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm import common
from fieldlake.session import work_dir

LENGTH, GRAM, SHALLOW = 200, 80, 16
SPREAD = LENGTH - GRAM + 1
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_NEVER = np.uint64(2**64 - 1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


def runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of starts with one anchor: text number, first start, bytes before the anchor,
    length of all the run's strings, hash of the anchor, hash of these bytes."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    powers, inverses = np.full(len(data) + 1, _BASE), np.full(len(data) + 1, _INVERSE)
    powers[0] = inverses[0] = 1
    powers, inverses = np.multiply.accumulate(powers), np.multiply.accumulate(inverses)
    sums = np.concatenate(([np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])))
    grams = _mix((sums[GRAM:] - sums[:-GRAM]) * inverses[:len(sums) - GRAM])
    room = np.repeat(ends, [len(t) for t in texts]) - np.arange(len(data))
    order = grams >> np.uint64(28) << np.uint64(28) | np.arange(len(grams), dtype=np.uint64)
    order[room[:len(order)] < GRAM] = _NEVER
    step = 1
    while step * 2 <= SPREAD:
        order = np.minimum(order[:-step], order[step:])
        step *= 2
    order = np.minimum(order[:len(order) - (SPREAD - step)], order[SPREAD - step:])
    starts = np.flatnonzero(room[:len(order)] >= LENGTH)
    anchors = (order[starts] & np.uint64((1 << 28) - 1)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = anchors[1:] != anchors[:-1]
    first = np.flatnonzero(new)
    last = np.concatenate((first[1:], [len(starts)])) - 1 if len(first) else first
    a, end, anchor = starts[first], starts[last] + LENGTH, anchors[first]
    text = np.searchsorted(ends, a, side="right")
    begin = np.concatenate(([0], ends))[text]
    whole = _mix((sums[end] - sums[a]) * inverses[a] + (anchor - a).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    return text, a - begin, anchor - a, end - a, grams[anchor].view(np.int64), whole.view(np.int64)


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def blind_trie(texts: list[bytes], group: list[int]) -> tuple[list[int], list[int]]:
    """Order of the group's texts, and how many bytes each shares with the one before.

    An inner node is [depth, children by next byte]; a leaf is a list of equal texts'
    numbers.  An insertion follows next bytes without comparing, reaches some leaf, and
    compares with that one text only.
    """
    def key(text: bytes, depth: int) -> int:
        return text[depth] if depth < len(text) else -1

    root = (None, [group[0]])
    for number in group[1:]:
        text, node = texts[number], root
        while node[0] is not None:
            node = node[1].get(key(text, node[0])) or next(iter(node[1].values()))
        other = texts[node[1][0]]
        if text == other:
            node[1].append(number)
            continue
        shared = common_prefix(text, other)
        parent, node = None, root
        while node[0] is not None and node[0] < shared:
            parent, node = node, node[1][key(text, node[0])]
        leaf = (None, [number])
        if node[0] == shared:
            node[1][key(text, shared)] = leaf
            continue
        inner = (shared, {key(other, shared): node, key(text, shared): leaf})
        if parent:
            parent[1][key(text, parent[0])] = inner
        else:
            root = inner
    order, shared, stack = [], [], [(0, root)]
    while stack:
        before, (depth, rest) = stack.pop()
        if depth is None:
            order += rest
            shared += [before] + [len(texts[rest[0]])] * (len(rest) - 1)
        else:
            below = [rest[k] for k in sorted(rest)]
            stack += [(depth, n) for n in reversed(below[1:])] + [(before, below[0])]
    return order, shared


def deep_shallow_sort(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Order of all texts and the bytes that each shares with the one before it."""
    heads = np.array([t[:SHALLOW].ljust(SHALLOW, b"\0") for t in texts], f"S{SHALLOW}")
    words = np.frombuffer(heads.tobytes(), ">u8").reshape(len(texts), -1)
    order, group = np.arange(len(texts)), np.zeros(len(texts), np.int64)
    for column in words.T:
        deeper = np.lexsort((column[order], group))
        order, group = order[deeper], group[deeper]
        values = column[order]
        group = np.cumsum(np.concatenate(([0], (group[1:] != group[:-1]) | (values[1:] != values[:-1]))))
    shared = np.zeros(len(texts), np.int64)
    edges = np.concatenate(([0], np.flatnonzero(group[1:] != group[:-1]) + 1, [len(texts)]))
    for a, b in zip(edges, edges[1:], strict=False):
        if b - a > 1:
            order[a:b], shared[a:b] = blind_trie(texts, order[a:b].tolist())
    heads = heads.view(np.uint8).reshape(len(texts), -1)
    sizes = np.array([len(t) for t in texts])
    for at in range(0, len(edges) - 1, 1 << 16):
        here = edges[at:at + (1 << 16)]
        here = here[(here > 0) & (here < len(texts))]
        one, two = order[here - 1], order[here]
        shared[here] = np.minimum((heads[one] != heads[two]).argmax(1), np.minimum(sizes[one], sizes[two]))
    return order, shared


def repeated_starts(segments: list[bytes], before: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ranges of starts that occur again: segment number, first and last start within it.

    Each segment holds the strings around one anchor, `before` bytes into it, and stands
    for `copies` equal ones.
    """
    sides = []
    for texts in ([s[n:] for s, n in zip(segments, before, strict=True)], [s[:n][::-1] for s, n in zip(segments, before, strict=True)]):
        sides.append((*deep_shallow_sort(texts), np.array([len(t) for t in texts])))
    again = np.zeros((SPREAD + 2, len(segments)), bool)
    for back in range(SPREAD):
        names = []
        for (order, shared, _), depth in zip(sides, (LENGTH - back, back), strict=True):
            name = np.zeros(len(order), np.int64)
            if depth:
                name[order] = np.cumsum(shared < depth)
            names.append(name)
        here = np.flatnonzero((sides[0][2] >= LENGTH - back) & (before >= back))
        if len(here):
            _, name = np.unique(names[0][here] * (len(segments) + 1) + names[1][here], return_inverse=True)
            again[back + 1, here] = np.bincount(name, copies[here])[name] > 1
    change = np.diff(again.T.astype(np.int8), axis=1)
    number, nearest = np.nonzero(change == 1)
    _, farthest = np.nonzero(change == -1)
    return number, before[number] - farthest + 1, before[number] - nearest


def _find_runs(batches):
    for batch in batches:
        ids, keys, texts = batch.column(0), batch.column(1), batch.column(2).to_pylist()
        at = 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (end == at or size + len(texts[end]) <= 1 << 20):
                size += len(texts[end])
                end += 1
            text, start, before, length, anchor, whole = runs(texts[at:end])
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(text + at)), keys.take(pa.array(text + at)),
                 *(pa.array(x.astype(np.int32)) for x in (start, before, length)), pa.array(anchor), pa.array(whole)],
                names=["doc_id", "key", "start", "before", "length", "anchor", "whole"])
            at = end


def _compare(batches):
    """Sort the segments of as many whole anchors at a time as fit; input is ordered by anchor."""
    held: list[pa.RecordBatch] = []

    def found():
        rows = pa.Table.from_batches(held)
        number, first, last = repeated_starts(
            rows["segment"].to_pylist(), rows["before"].to_numpy().astype(np.int64), rows["copies"].to_numpy())
        return pa.RecordBatch.from_arrays(
            [rows["anchor"].combine_chunks().take(pa.array(number)), rows["whole"].combine_chunks().take(pa.array(number)),
             pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], names=["anchor", "whole", "first", "last"])

    for batch in batches:
        anchors = batch.column("anchor").to_numpy()
        if held and sum(b.num_rows for b in held) + batch.num_rows > 100_000:
            before = held[-1].column("anchor")[-1].as_py()
            rest = int(np.searchsorted(anchors != before, True))
            if rest < len(anchors):
                held.append(batch.slice(0, rest))
                yield found()
                held, batch = [], batch.slice(rest)
        held.append(batch)
    if held and sum(b.num_rows for b in held):
        yield found()


def _remove(batches):
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            merged: list[list[int]] = []
            for a, b in sorted((s["a"], s["b"]) for s in spans or ()):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], b)
                else:
                    merged.append([a, b])
            edges = [0, *(x for span in merged for x in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            out.append((len(text), len(text) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*out, strict=True)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Cut every byte covered by a string of `LENGTH` bytes that also starts anywhere else.

    Texts are UTF-8 bytes, null is empty; strings never cross texts and are judged on the
    input.  Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the kept bytes, a
    row for each document; equal rows count as copies of each other.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "repeats")
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), common.text_key("text").alias("key"),
                            F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    found = docs.mapInArrow(_find_runs, "doc_id long, key long, start int, before int, length int, anchor long, whole long")
    found.write.parquet(f"{folder}/runs")
    found = spark.read.parquet(f"{folder}/runs")
    strings = found.groupBy("anchor", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "key", "start", "before", "length")).alias("one"))
    anchors = strings.groupBy("anchor").agg(F.sum("copies").alias("runs")).where("runs > 1")
    strings.join(anchors, "anchor").write.parquet(f"{folder}/strings")
    strings = spark.read.parquet(f"{folder}/strings")

    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key"))
    one = strings.where("runs > copies").select("anchor", "whole", "copies", "one.*").withColumnsRenamed({"doc_id": "_id", "key": "_key"})
    segments = one.join(docs, same).select(
        "anchor", "whole", "before", "copies", F.substring("text", F.col("start") + 1, F.col("length")).alias("segment"))
    ranges = segments.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _compare, "anchor long, whole long, first int, last int")
    ranges = ranges.unionAll(strings.where("runs = copies").select(
        "anchor", "whole", F.lit(0).alias("first"), (F.col("one.length") - LENGTH).alias("last")))
    found = found.join(ranges, ["anchor", "whole"]).select(
        "doc_id", "key", (F.col("start") + F.col("first")).alias("a"), (F.col("start") + F.col("last") + LENGTH).alias("b"))
    spans = found.groupBy(F.col("doc_id").alias("_id"), F.col("key").alias("_key")).agg(
        F.collect_set(F.struct("a", "b")).alias("spans"))
    return docs.join(spans, same, "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once repeated strings are cut."""
    return remove_repeats(common.table(spark, tables_dir, "documents").select("doc_id", "text")).drop("kept")
