"""Token ids stored as one wavelet matrix per shard file.

A shard holds consecutive documents.  Its tokens are kept as bit planes, highest
bit first; each plane lists the tokens in the stable order that the planes above
leave, zeros before ones.  With the number of ones before every 512th bit stored
beside each plane, single tokens, counts of a token in a range and the place of
its n-th occurrence are read in one step per plane, without decoding the shard.

File: magic, then little-endian uint64 counts of documents, tokens and planes, the
documents' ids (int64), null flags (uint8) and end offsets (uint64), then the planes.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm import common
from fieldlake.session import work_dir

MAGIC = b"WAVETOK1"
BLOCK = 512


class WaveletMatrix:
    """Access, rank and select over a sequence of non-negative integers."""

    def __init__(self, size: int, planes: list[np.ndarray], ranks: list[np.ndarray]):
        self.size, self.planes, self.ranks = size, planes, ranks

    @classmethod
    def build(cls, values: np.ndarray, width: int) -> WaveletMatrix:
        planes, ranks = [], []
        values = values.astype(np.uint16 if width <= 16 else np.uint32)
        for bit in reversed(range(width)):
            ones = (values >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            full = np.zeros(-(-len(packed) // 64) * 64, np.uint8)
            full[:len(packed)] = packed
            blocks = np.bitwise_count(full.view(np.uint64)).reshape(-1, BLOCK // 64).sum(1, dtype=np.uint64)
            planes.append(full)
            ranks.append(np.concatenate(([0], np.cumsum(blocks))).astype("<u8"))
            values = np.concatenate((values[~ones], values[ones]))
        return cls(len(values), planes, ranks)

    def _ones(self, level: int, i: int) -> int:
        """Ones among the first i bits of a plane."""
        block = i // BLOCK
        part = self.planes[level][block * BLOCK // 8: -(-i // 8)]
        bits = int.from_bytes(part.tobytes(), "little") & ((1 << (i - block * BLOCK)) - 1)
        return int(self.ranks[level][block]) + bits.bit_count()

    def __getitem__(self, i: int) -> int:
        value = 0
        for level, plane in enumerate(self.planes):
            one = int(plane[i >> 3]) >> (i & 7) & 1
            ones = self._ones(level, i)
            i = self.size - int(self.ranks[level][-1]) + ones if one else i - ones
            value = value << 1 | one
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                zeros = self.size - int(self.ranks[level][-1])
                start, end = zeros + a, zeros + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of `value` in [start, end)."""
        if value >> len(self.planes):
            return 0
        a, b = self._range(value, start, self.size if end is None else end)
        return b - a

    def find(self, value: int, n: int) -> int:
        """Position of the n-th occurrence (from 0) of `value`, or -1."""
        if not 0 <= n < self.count(value):
            return -1
        at = self._range(value, 0, 0)[0] + n
        for level in reversed(range(len(self.planes))):
            zeros = self.size - int(self.ranks[level][-1])
            one = at >= zeros
            want = at - zeros if one else at
            low, high = 0, self.size  # smallest prefix with want + 1 such bits
            while low < high:
                mid = (low + high) // 2
                ones = self._ones(level, mid + 1)
                if (ones if one else mid + 1 - ones) > want:
                    high = mid
                else:
                    low = mid + 1
            at = low
        return at

    def decode(self) -> np.ndarray:
        """All values in order."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        values = np.zeros(self.size, kind)
        for bit, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            zeros = self.size - int(np.count_nonzero(ones))
            above = np.empty_like(values)
            above[~ones] = values[:zeros]
            above[ones] = values[zeros:] | kind(1 << bit)
            values = above
        return values


def write_shard(path: str, ids: list[int | None], ends: np.ndarray, tokens: np.ndarray, width: int) -> None:
    matrix = WaveletMatrix.build(tokens, width)
    with common.create(path) as out:
        out.write(MAGIC + np.array([len(ids), len(tokens), width], "<u8").tobytes())
        out.write(np.array([i or 0 for i in ids], "<i8").tobytes())
        out.write(ends.astype("<u8").tobytes())
        for plane, ranks in zip(matrix.planes, matrix.ranks, strict=True):
            out.write(plane.tobytes() + ranks.tobytes())
        out.write(np.array([i is None for i in ids], np.uint8).tobytes())


def open_shard(path: str) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """Document ids, end offsets and the wavelet matrix, mapped rather than read where possible."""
    data = common.read_mapped(path)
    if data[:8].to_pybytes() != MAGIC:
        raise ValueError(f"{path} is not a token shard")
    docs, size, width = (int(x) for x in np.frombuffer(data, "<u8", 3, 8))
    at = 32
    ids = np.frombuffer(data, "<i8", docs, at)
    ends = np.frombuffer(data, "<u8", docs, at := at + 8 * docs)
    at += 8 * docs
    blocks = -(-size // BLOCK)
    planes, ranks = [], []
    for _ in range(width):
        planes.append(np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at))
        ranks.append(np.frombuffer(data, "<u8", blocks + 1, at := at + blocks * BLOCK // 8))
        at += 8 * (blocks + 1)
    nulls = np.frombuffer(data, np.uint8, docs, at)
    return [None if n else int(i) for i, n in zip(ids, nulls, strict=True)], ends, WaveletMatrix(size, planes, ranks)


class WordEncoder(dict):
    """Ids of words, found with a tokenizer that never joins across spaces.

    Each distinct word goes through the tokenizer once; letters followed by punctuation
    count as two words, as the tokenizer splits there too.  The table is emptied when it
    holds `most` words, which changes speed only.
    """

    _TAIL = re.compile(r"([a-zà-öø-ÿ]+)([!-&(-/:-@\[-`{-~]+)")

    def __init__(self, tokenizer_file: str, most: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(tokenizer_file), most
        self.width = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())

    def __missing__(self, word: str) -> bytes:
        parts = self._TAIL.fullmatch(word)
        if parts:
            ids = self[parts[1]] + self[parts[2]]
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian uint32."""
        if len(self) > self.most:
            self.clear()
        if "<|" not in text and "Σ" not in text and unicodedata.is_normalized("NFC", text):
            text = text.lower()  # as the tokenizer does, but for marked-up tokens and final sigmas
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_encoders: dict[str, WordEncoder] = {}


def write_tokens(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1,
                 shard_tokens: int = 1 << 22) -> list[tuple[str, int]]:
    """Encode documents in ascending id order; return each shard's path and token count.

    `end_id` follows every document.  A shard closes after the document that brings it
    to `shard_tokens`.  Null texts are empty, null ids come first, repeated ids stay
    together in the order of their texts' hashes.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce(F.col("text"), F.lit("")).alias("text"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", common.text_key("text"))

    def write(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer_file not in _encoders:
            _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
        encoder = _encoders[tokenizer_file]
        name, end, shard = common.attempt_name(), np.array([end_id], "<u4").tobytes(), 0
        ids, parts, size, ends = [], [], 0, []

        def close():
            path = f"{folder}/{name}-{shard:05d}.tokens"
            write_shard(path, ids, np.array(ends), np.frombuffer(b"".join(parts), "<u4"), encoder.width)
            return pa.RecordBatch.from_pydict({"part": [name[:6]], "shard": [shard], "path": [path], "tokens": [size]})

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                data = encoder.encode(text) + end
                ids.append(doc_id)
                parts.append(data)
                size += len(data) // 4
                ends.append(size)
                if size >= shard_tokens:
                    yield close()
                    ids, parts, size, ends, shard = [], [], 0, [], shard + 1
        if ids:
            yield close()

    found = rows.mapInArrow(write, "part string, shard long, path string, tokens long").collect()
    return [(r.path, r.tokens) for r in sorted(found)]


def read_tokens(spark: SparkSession, shards: list[tuple[str, int]]) -> DataFrame:
    """Per document of the shards: id, position of its first token, length and ids' crc32."""
    starts = np.concatenate(([0], np.cumsum([n for _, n in shards]))).astype(int).tolist()

    def read(i):
        ids, ends, matrix = open_shard(shards[i][0])
        tokens, begins = matrix.decode(), np.concatenate(([0], ends[:-1])).astype(np.int64)
        data = memoryview(tokens.astype("<u4")).cast("B")
        sums = [zlib.crc32(data[4 * int(a):4 * int(b)]) for a, b in zip(begins, ends, strict=True)]
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array(ids, pa.int64()), "start": begins + starts[i],
            "n_tokens": ends.astype(np.int64) - begins, "ids_crc32": pa.array(sums, pa.int64())})

    return common.for_each_file(spark, len(shards), read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document to token shards and return what the shards hold of each."""
    return encode(common.table(spark, tables_dir, "documents"))


def encode(documents: DataFrame) -> DataFrame:
    spark = documents.sparkSession
    return read_tokens(spark, write_tokens(documents, work_dir(spark, "tokens"), default_tokenizer()))
