"""Score texts with a smoothed bigram model kept as an Elias-Fano trie.

The trie's first level lists words, its second the words seen after each.  Both are
monotone sequences in Elias-Fano form, as are the pointers from one to the other and
the running total of the words' counts.  A successor is looked for only among those of
its context.  The model is cut by the word's hash into files that any executor maps
into memory, so its size isn't bound by one machine's memory.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm import common
from fieldlake.session import work_dir

#: Bits of a successor's hash that the second level keeps beside its context.
SUCCESSOR_BITS = 40
DISCOUNT = 0.75
#: log10 probabilities of successors are kept in steps of 1/25 down to -10.2.
STEP = 0.04


class EliasFano:
    """A non-decreasing sequence: low bytes as they are, the bits above in unary.

    `high` has a one for each value and a zero after each group of values with equal high
    bits; `zeros` counts the zeros before every 512th bit.
    """

    def __init__(self, size: int, low: np.ndarray, high: np.ndarray, zeros: np.ndarray):
        self.size, self.low, self.high, self.zeros = size, low, high, zeros
        self.shift = np.uint64(8 * low.shape[1])

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        spread = (int(values[-1]) if len(values) else 0) // max(1, len(values))
        width = min(7, -(-spread.bit_length() // 8))
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].copy()
        groups = (values >> np.uint64(8 * width)).astype(np.int64)
        bits = np.zeros(-(-(len(values) + (int(groups[-1]) if len(values) else 0) + 2) // 512) * 512, bool)
        bits[np.arange(len(values)) + groups] = True
        high = np.packbits(bits, bitorder="little").view("<u8")
        zeros = np.concatenate(([0], np.cumsum(512 - np.bitwise_count(high).reshape(-1, 8).sum(1, dtype=np.int64))))
        return cls(len(values), low, high, zeros)

    def _starts(self, group: np.ndarray) -> np.ndarray:
        """Values before each group: the place of the zero that ends the group before, less the zeros there."""
        wanted = np.clip(group - 1, 0, int(self.zeros[-1]) - 1)
        block = np.searchsorted(self.zeros, wanted, side="right") - 1
        left = wanted - self.zeros[block]
        words = ~self.high.reshape(-1, 8)[block]
        total = np.cumsum(np.bitwise_count(words), axis=1, dtype=np.int64)
        at = (total <= left[:, None]).sum(1)
        rows = np.arange(len(at))
        left = left - np.where(at > 0, total[rows, np.maximum(at - 1, 0)], 0)
        word, place = words[rows, at], np.zeros(len(at), np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(word & np.uint64((1 << half) - 1)).astype(np.int64)
            up = left >= ones
            left, place = left - up * ones, place + up * half
            word = np.where(up, word >> np.uint64(half), word)
        ends = block * 512 + at * 64 + place - wanted
        return np.where(group <= 0, 0, np.minimum(ends, self.size))

    def _lows(self, at: np.ndarray) -> np.ndarray:
        full = np.zeros((len(at), 8), np.uint8)
        full[:, :self.low.shape[1]] = self.low[at]
        return full.view("<u8")[:, 0]

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of the first entry that is no smaller than each value."""
        group = (values >> self.shift).astype(np.int64)
        start, end = self._starts(group), self._starts(group + 1)
        low = values & ((np.uint64(1) << self.shift) - np.uint64(1))
        while (open_ := np.flatnonzero(start < end)).size:
            middle = (start[open_] + end[open_]) // 2
            less = self._lows(middle) < low[open_]
            start[open_] = np.where(less, middle + 1, start[open_])
            end[open_] = np.where(less, end[open_], middle)
        return start

    def has(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each value occurs, and the index of its first occurrence (else any)."""
        at = self.find(values)
        group = (values >> self.shift).astype(np.int64)
        inside = at < self._starts(group + 1)
        at = np.minimum(at, max(0, self.size - 1))
        low = values & ((np.uint64(1) << self.shift) - np.uint64(1))
        return (inside & (self._lows(at) == low) if self.size else np.zeros(len(values), bool)), at

    def all(self) -> np.ndarray:
        bits = np.flatnonzero(np.unpackbits(self.high.view(np.uint8), bitorder="little"))[:self.size]
        return (bits - np.arange(self.size)).astype(np.uint64) << self.shift | self._lows(np.arange(self.size))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """Values by index: the group is the last that starts no later."""
        first, last = np.zeros(len(at), np.int64), np.full(len(at), int(self.zeros[-1]), np.int64)
        while (open_ := np.flatnonzero(last - first > 1)).size:
            middle = (first[open_] + last[open_]) // 2
            below = self._starts(middle) <= at[open_]
            first[open_], last[open_] = np.where(below, middle, first[open_]), np.where(below, last[open_], middle)
        return first.astype(np.uint64) << self.shift | self._lows(at)

    def parts(self) -> list[np.ndarray]:
        return [self.low, self.high, self.zeros]


def _combined(counts: list[np.ndarray], *columns: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Add up the counts of equal rows; rows come back in order."""
    columns_, counts_ = [np.concatenate(c) for c in columns], np.concatenate(counts)
    order = np.lexsort(columns_[::-1])
    columns_ = [c[order] for c in columns_]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns_])
    starts = np.flatnonzero(new)
    return (*[c[starts] for c in columns_], np.add.reduceat(counts_[order], starts) if len(starts) else counts_)


def _shard_of(words: np.ndarray, shards: int) -> np.ndarray:
    return ((words >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def write_trie(path: str, words: np.ndarray, counts: np.ndarray, contexts: np.ndarray, followers: np.ndarray,
               pair_counts: np.ndarray) -> None:
    """Write one shard: sorted words with counts, and sorted (word, follower) pairs with theirs."""
    context = np.searchsorted(words, contexts)
    share = np.log10((pair_counts - DISCOUNT) / counts[context]) if len(context) else np.zeros(0)
    codes = np.clip(np.rint(-share / STEP), 0, 255).astype(np.uint8)
    keys = context.astype(np.uint64) << np.uint64(SUCCESSOR_BITS) | followers >> np.uint64(64 - SUCCESSOR_BITS)
    pointers = np.searchsorted(context, np.arange(len(words) + 1))
    levels = [words, np.concatenate(([0], np.cumsum(counts))), pointers, keys]
    parts = [p for level in levels for p in EliasFano.build(level).parts()] + [codes]
    head = json.dumps([[p.dtype.str, p.shape] for p in parts]).encode()
    with common.create(path) as out:
        out.write(len(head).to_bytes(8, "little") + head)
        for part in parts:
            out.write(part.tobytes())


class TrieShard:
    def __init__(self, path: str):
        data = common.read_mapped(path)
        size = int.from_bytes(data[:8].to_pybytes(), "little")
        at, parts = 8 + size, []
        for kind, shape in json.loads(data[8:8 + size].to_pybytes()):
            n = int(np.prod(shape))
            parts.append(np.frombuffer(data, kind, n, at).reshape(shape) if n else np.zeros(shape, kind))
            at += parts[-1].nbytes
        self.words, self.totals, self.pointers, self.followers = (
            EliasFano(len(parts[i]), *parts[i:i + 3]) for i in (0, 3, 6, 9))
        self.codes = parts[-1]

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index, count (0: unknown) and number of distinct followers of each word."""
        known, at = self.words.has(words)
        counts, kinds = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        i = at[known]
        counts[known] = (self.totals[i + 1] - self.totals[i]).astype(np.int64)
        kinds[known] = (self.pointers[i + 1] - self.pointers[i]).astype(np.int64)
        return at, counts, kinds

    def follow(self, context: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Discounted probability of each word after its context's index; 0 where not seen."""
        keys = context.astype(np.uint64) << np.uint64(SUCCESSOR_BITS) | words >> np.uint64(64 - SUCCESSOR_BITS)
        seen, at = self.followers.has(keys)
        return np.where(seen, 10 ** (-STEP * self.codes[at].astype(float)), 0.0) if len(self.codes) else np.zeros(len(keys))


_opened: dict[str, TrieShard] = {}


class LanguageModel:
    """Interpolated bigram model over the shards at `paths`, which may be empty."""

    def __init__(self, paths: dict[int, str], shards: int, tokens: int, words: int):
        self.paths, self.shards, self.tokens, self.words = paths, shards, tokens, words

    def _each_shard(self, sorted_words: np.ndarray):
        edges = np.searchsorted(_shard_of(sorted_words, self.shards), np.arange(self.shards + 1))
        for i, path in self.paths.items():
            if edges[i] < edges[i + 1]:
                if path not in _opened:
                    _opened[path] = TrieShard(path)
                yield _opened[path], slice(edges[i], edges[i + 1])

    def score(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and log10 probability of each token of texts that follow one another."""
        distinct, token = np.unique(values, return_inverse=True)
        at, counts, kinds = (np.zeros(len(distinct), np.int64) for _ in range(3))
        for shard, part in self._each_shard(distinct):
            at[part], counts[part], kinds[part] = shard.look_up(distinct[part])
        total = max(1, self.tokens)
        single = np.where(counts > 0, (counts - DISCOUNT) / total, max(DISCOUNT * self.words, 0.5) / total if self.tokens else 1.0)
        before = np.concatenate(([np.searchsorted(distinct, values[-1])], token[:-1])) if len(token) else token
        pairs, pair = np.unique(before * len(distinct) + token, return_inverse=True)
        v, w = pairs // max(1, len(distinct)), pairs % max(1, len(distinct))
        seen = np.zeros(len(pairs))
        for shard, part in self._each_shard(distinct[v]):
            known = counts[v[part]] > 0
            own = np.zeros(len(known))
            own[known] = shard.follow(at[v[part]][known], distinct[w[part]][known])
            seen[part] = own
        rest = np.where(counts[v] > 0, DISCOUNT * kinds[v] / np.maximum(1, counts[v]), 1.0)
        return counts[token], np.log10(seen + rest * single[w])[pair]


def train(documents: DataFrame, folder: str, shard_bytes: int = 32_000_000, chunk_tokens: int = 4_000_000) -> LanguageModel:
    """Count words and word pairs of all texts and write the model's shards to `folder`.

    Tasks add up their counts over `chunk_tokens` before the shuffle, so frequent words
    cost little; a shard gets about the pairs of `shard_bytes` of text.  The first word of
    a text follows an end.  Null texts are empty.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // shard_bytes + 1

    def packed(chunks):
        values = np.concatenate([c for c, _ in chunks])
        before = np.concatenate([b for _, b in chunks])
        words, counts = np.unique(values, return_counts=True)
        pairs = _combined([np.ones(len(values), np.int64)], [before], [values])
        of_word, of_pair = (np.searchsorted(_shard_of(x, shards), np.arange(shards + 1)) for x in (words, pairs[0]))
        rows = [(i, words[a:b].tobytes(), counts[a:b].astype("<u4").tobytes(), pairs[0][c:d].tobytes(),
                 pairs[1][c:d].tobytes(), pairs[2][c:d].astype("<u4").tobytes())
                for i, (a, b, c, d) in enumerate(zip(of_word, of_word[1:], of_pair, of_pair[1:], strict=False)) if b > a or d > c]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["shard", *"abcde"])

    def count(batches):
        chunks, size = [], 0
        for batch in batches:
            values = common.ragged(batch.column(0))[0].view(np.uint64)
            if len(values):
                chunks.append((values, np.concatenate((values[-1:], values[:-1]))))
                size += len(values)
            if size >= chunk_tokens:
                yield packed(chunks)
                chunks, size = [], 0
        if chunks:
            yield packed(chunks)

    def build(batches):
        parts: dict[int, list[tuple]] = {}
        for batch in batches:
            for shard, *row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                kinds = ("<u8", "<u4", "<u8", "<u8", "<u4")
                parts.setdefault(shard, []).append(tuple(np.frombuffer(x, k) for x, k in zip(row, kinds, strict=True)))
        for shard in list(parts):
            a, b, c, d, e = (list(x) for x in zip(*parts.pop(shard), strict=True))
            words, counts = _combined([x.astype(np.int64) for x in b], a)
            path = f"{folder}/{common.attempt_name()}-{shard}.trie"
            write_trie(path, words, counts, *_combined([x.astype(np.int64) for x in e], c, d))
            yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [path], "tokens": [int(counts.sum())], "words": [len(words)]})

    rows = documents.select(common.word_hashes(F.col("text"), end=True).alias("words"))
    rows = rows.mapInArrow(count, "shard long, a binary, b binary, c binary, d binary, e binary")
    found = rows.repartition(shards, "shard").mapInArrow(build, "shard long, path string, tokens long, words long").collect()
    return LanguageModel({r.shard: r.path for r in found}, shards, sum(r.tokens for r in found), sum(r.words for r in found))


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace `text` by n_tokens, n_known, base_score and score (log10) of the whole text."""
    names = [c for c in documents.columns if c not in ("text", "n_tokens", "n_known", "base_score", "score")]
    rows = documents.select(*names, common.word_hashes(F.col("text"), end=True).alias("_words"))

    def run(batches):
        for batch in batches:
            values, offsets = common.ragged(batch.column(len(names)))
            if not len(values):
                continue
            counts, chance = model.score(values.view(np.uint64))
            base = np.log10((counts + 1) / (model.tokens + model.words + 1))
            start = offsets[:-1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.diff(offsets).astype(np.int64)), pa.array(np.add.reduceat((counts > 0).astype(np.int64), start)),
                 pa.array(np.add.reduceat(base, start)), pa.array(np.add.reduceat(chance, start))],
                names=[*names, "n_tokens", "n_known", "base_score", "score"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*names).schema)
    return rows.mapInArrow(run, f"{kept}, n_tokens long, n_known long, base_score double, score double")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of those outside the held-out seventh."""
    held_out = common.id_remainder("doc_id", 7) == 2
    documents = common.table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("held_out", held_out)
    model = train(documents.where("not held_out"), work_dir(spark, "lm"))
    return score(documents, model).select("doc_id", "held_out", "n_tokens", "n_known",
                                          F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
