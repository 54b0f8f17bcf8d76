"""Byte-pair encoding by proposal and verification.

A word is first cut greedily into the longest vocabulary entries.  That cut is the exact
encoding if, for every two adjacent tokens, merging their joined characters by rank gives
these two tokens again.  All pairs of a batch of words are tested together on arrays; the
words of a failing pair, and no others, are merged step by step.  A word's ids are kept,
so that each distinct word is encoded once in a worker.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import itertools
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm import common

#: Later than any merge.
NEVER = np.int64(1) << 40
#: Words of more characters are merged one by one, in time that hardly grows faster than their length.
LONG = 100
#: Characters of text that are cut into pieces at a time.
STRETCH = 1 << 20
#: Stands for the end of a word within a vocabulary entry; one character, so that entries can be cut from words.
END = "\0"


class MergeTable:
    """Vocabulary and merges of a BPE model over single characters, the last one of a word marked."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        self.suffix = suffix
        plain = {self._marked(entry): i for entry, i in vocab.items()}
        size = max(plain.values(), default=-1) + 1
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.birth = np.full(size, np.int64(-1))  # rank of the merge that makes a token; -1: a character
        pairs = np.array([(plain[self._marked(a)], plain[self._marked(b)]) for a, b in merges], np.int64).reshape(-1, 2)
        made = np.array([plain[self._marked(a) + self._marked(b)] for a, b in merges], np.int64)
        if len(np.unique(made)) < len(made):
            raise ValueError("two merges make the same token")
        self.left[made], self.right[made], self.birth[made] = pairs[:, 0], pairs[:, 1], np.arange(len(made))
        if (self.birth[pairs].max(1, initial=-1) >= np.arange(len(made))).any():
            raise ValueError("a merge uses a token made later")
        self.size, self.made = size, made
        keys = pairs[:, 0] * size + pairs[:, 1]
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.rank = {(a, b): (i, t) for i, (a, b, t) in enumerate(zip(*pairs.T.tolist(), made.tolist(), strict=True))}
        # Some entries never result from merging their own characters; they are never proposed.
        whole = np.ones(size, bool)
        whole[made] = self.lasting(pairs[:, 0], pairs[:, 1], np.arange(len(made)))
        for token, (a, b) in zip(made.tolist(), pairs.tolist(), strict=True):
            whole[token] &= whole[a] and whole[b]
        self.entries = {entry: i for entry, i in plain.items() if whole[i]}
        self.reach: dict[str, int] = {}  # longest entry with the same first three characters
        for entry in self.entries:
            self.reach[entry[:3]] = max(len(entry), self.reach.get(entry[:3], 0))

    def _marked(self, entry: str) -> str:
        return entry[:-len(self.suffix)] + END if self.suffix and entry.endswith(self.suffix) else entry

    def met(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or NEVER."""
        if not len(self.keys):
            return np.full(len(left), NEVER)
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NEVER)

    def lasting(self, left: np.ndarray, right: np.ndarray, until=NEVER) -> np.ndarray:
        """Whether the characters of two tokens merge into just these two, looking at merges before `until`.

        Merging is traced backwards.  The two parts that touch at the border lived side by
        side from the later one's making until the next part was made; a merge of the two that
        ranks before that end would have joined them.  Equal ranks apply from the left.
        """
        left, right = left.copy(), right.copy()
        limit = np.broadcast_to(np.int64(until), left.shape).copy()
        good, live = np.ones(len(left), bool), np.arange(len(left))
        while len(live):
            x, y = left[live], right[live]
            joined = self.met(x, y) < limit[live]
            good[live[joined]] = False
            made_x, made_y = self.birth[x], self.birth[y]
            undo_y = made_y >= made_x
            limit[live] = np.where(undo_y, made_y + 1, made_x)
            left[live], right[live] = np.where(undo_y, x, self.right[x]), np.where(undo_y, self.left[y], y)
            live = live[~joined & (np.maximum(made_x, made_y) >= 0)]
        return good

    def propose(self, word: str) -> list[int]:
        """Longest entries from the start; the end mark stays with the last character."""
        entries, reach, tokens, at, size = self.entries, self.reach, [], 0, len(word)
        while at < size:
            for end in range(min(size, at + reach.get(word[at:at + 3], 2)), at, -1):
                token = entries.get(word[at:end])
                if token is not None and (end == size or word[end] != END):
                    break
            else:
                raise ValueError(f"no vocabulary entry for {word[at]!r}")
            tokens.append(token)
            at = end
        return tokens

    def _characters(self, word: str) -> list[int]:
        ends = len(word) - 1 if word.endswith(END) else len(word)
        return [*map(self.entries.__getitem__, word[:ends - 1]), self.entries[word[ends - 1:]]]

    def merge_short(self, words: list[str]) -> list[list[int]]:
        """Exact merging of many words at once: in each step every word joins its pair of lowest rank."""
        units = [self._characters(w) for w in words]
        tokens = np.fromiter(itertools.chain.from_iterable(units), np.int64)
        owner = np.repeat(np.arange(len(units)), [len(u) for u in units])
        ranks = np.full(len(tokens), NEVER)  # of each token and the next one

        def look_up(at):
            at = at[(at >= 0) & (at < len(tokens) - 1)]
            same = owner[at] == owner[at + 1]
            ranks[at[~same]] = NEVER
            ranks[at[same]] = self.met(tokens[at[same]], tokens[at[same] + 1])

        look_up(np.arange(len(tokens)))
        while len(tokens):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(tokens)))
            at = np.flatnonzero((ranks == lowest) & (ranks < NEVER))
            if not len(at):
                break
            place = np.arange(len(at))  # of equal pairs that overlap, every second one is joined
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, place, 0))
            at = at[(place - run) % 2 == 0]
            tokens[at] = self.made[ranks[at]]
            keep = np.ones(len(tokens), bool)
            keep[at + 1] = False
            tokens, owner, ranks = tokens[keep], owner[keep], ranks[keep]
            at -= np.arange(len(at))
            ranks[at] = NEVER
            look_up(np.concatenate((at, at - 1)))
        ends = np.searchsorted(owner, np.arange(len(units) + 1)).tolist()
        tokens = tokens.tolist()
        return [tokens[a:b] for a, b in itertools.pairwise(ends)]

    def merge(self, word: str) -> list[int]:
        """Exact merging of one word: always the pair of lowest rank, from the left."""
        tokens = self._characters(word)
        ends = len(tokens)
        after, before = list(range(1, ends + 1)), list(range(-1, ends - 1))
        heap = [(*self.rank[pair], i) for i, pair in enumerate(itertools.pairwise(tokens)) if pair in self.rank]
        heap = [(rank, i, token) for rank, token, i in heap]
        heapq.heapify(heap)
        while heap:
            rank, i, token = heapq.heappop(heap)
            j = after[i]
            if tokens[i] < 0 or j >= ends or self.rank.get((tokens[i], tokens[j]), (-1,))[0] != rank:
                continue  # one of the two has been merged since
            tokens[i], tokens[j], after[i] = token, -1, after[j]
            if after[i] < ends:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < ends and (tokens[a], tokens[b]) in self.rank:
                    rank, token = self.rank[tokens[a], tokens[b]]
                    heapq.heappush(heap, (rank, a, token))
        return [t for t in tokens if t >= 0]

    def encode(self, words: list[str]) -> list[list[int]]:
        """Exact ids of each word."""
        ended = [w + END for w in words] if self.suffix else words
        found = [self.propose(w) for w in ended]
        flat = np.fromiter(itertools.chain.from_iterable(found), np.int64)
        owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        failed = np.unique(owner[inner[~self.lasting(flat[inner], flat[inner + 1])]]).tolist()
        short = [i for i in failed if len(words[i]) <= LONG]
        for i, ids in zip(short, self.merge_short([ended[i] for i in short]), strict=True):
            found[i] = ids
        for i in failed:
            if len(words[i]) > LONG:
                found[i] = self.merge(ended[i])
        return found


class Codec:
    """Encodes and decodes as a tokenizer file says whose words never reach across white space.

    The file's own normaliser and word splitter are used.  Texts are cut at spaces and line
    ends; the ids of pieces and words are kept until there are `most`, which changes speed only.
    """

    _TAIL = re.compile(r"([a-zà-öø-ÿ]+)([!-&(-/:-@\[-`{-~]+)")

    def __init__(self, tokenizer_file: str, most: int = 700_000):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as source:
            config = json.load(source)
        model = config["model"]
        if model["type"] != "BPE" or config["decoder"] or model.get("unk_token") or model.get("continuing_subword_prefix"):
            raise ValueError(f"{tokenizer_file} is not a byte-level BPE model without a decoder")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.table = MergeTable(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.added = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        names = {i: t for t, i in (model["vocab"] | self.added).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.lowers = self.normalizer.normalize_str("A b") == "a b"
        self.pieces: dict[str, bytes] = {"": b""}
        self.words: dict[str, bytes] = {}
        self.most = most

    def _parts(self, piece: str) -> Iterator[int | str]:
        """Words of a piece as the vocabulary spells them, and ids of added tokens."""
        if piece.isascii() and piece.isalpha():
            yield piece.lower() if self.lowers and not piece.islower() else piece
            return
        tail = self._TAIL.fullmatch(piece)
        if tail:  # letters and punctuation are never one word
            yield from self._parts(tail[1])
            yield tail[2]
            return
        for part in self.marks.split(piece) if self.marks else [piece]:
            if part in self.added:
                yield self.added[part]
            elif part:
                yield from (w for w, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part)))

    def _learn(self, pieces: Iterable[str]) -> None:
        parts = {piece: list(self._parts(piece)) for piece in pieces}
        words = list({w for found in parts.values() for w in found if isinstance(w, str)}.difference(self.words))
        self.words.update((w, array("i", ids).tobytes()) for w, ids in zip(words, self.table.encode(words), strict=True))
        for piece, found in parts.items():
            ids = [array("i", [w]).tobytes() if isinstance(w, int) else self.words[w] for w in found]
            self.pieces[piece] = ids[0] if len(ids) == 1 else b"".join(ids)

    def _lowered(self, text: str) -> str:
        """The text in lower case where the normaliser would make it so, to meet fewer spellings."""
        if not self.lowers or "Σ" in text or not is_normalized("NFC", text):
            return text
        lowered = text.lower()  # which must not turn ordinary text into an added token
        return text if self.marks and self.marks.search(lowered) else lowered

    def _stretches(self, texts: list[str]) -> Iterator[tuple[int, str]]:
        """Numbered texts, long ones cut at spaces into about `STRETCH` characters."""
        for i, text in enumerate(texts):
            text, at = self._lowered(text), 0
            while at >= 0:
                end = text.find(" ", at + STRETCH)
                yield i, text[at:] if end < 0 else text[at:end]
                at = end

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        found: list[list[bytes]] = [[] for _ in texts]
        held, size = [], 0
        for i, stretch in itertools.chain(self._stretches(texts), [(-1, "")]):
            if held and (i < 0 or size + len(stretch) > STRETCH):
                if len(self.pieces) > self.most:
                    self.pieces, self.words = {"": b""}, {}
                self._learn(set().union(*(pieces for _, pieces in held)).difference(self.pieces))
                for j, pieces in held:
                    found[j].append(b"".join(map(self.pieces.__getitem__, pieces)))
                held, size = [], 0
            held.append((i, stretch.replace("\n", " ").split(" ")))
            size += len(stretch)
        return [np.frombuffer(b"".join(parts), "<i4") for parts in found]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' spellings joined by spaces, as for any tokenizer file without a decoder."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


@functools.lru_cache(2)
def codec(tokenizer_file: str) -> Codec:
    """One codec for each file in a worker."""
    return Codec(tokenizer_file)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _encoded(batches: Iterable[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    """doc_id and tokens of batches of doc_id and text."""
    for batch in batches:
        found = codec(tokenizer_file).encode(batch.column(1).to_pylist())
        ends = np.cumsum([0, *map(len, found)])
        if ends[-1] < 1 << 31:
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, np.zeros(0, "<i4")])))
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens], names=["doc_id", "tokens"])
        else:  # too many for one list column: a row at a time
            for i, ids in enumerate(found):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), pa.array([ids])], names=["doc_id", "tokens"])


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and tokens of every text.

    Null and empty texts have no tokens.  Every row gives one row, repeated ids too.
    """
    return _texts(documents).mapInArrow(lambda batches: _encoded(batches, tokenizer_file),
                                        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, tokens array<int>")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and text of encoded documents."""
    def run(batches):
        for batch in batches:
            tokens, ends = common.ragged(batch.column(1))
            texts = [codec(tokenizer_file).decode(tokens[a:b]) for a, b in itertools.pairwise(ends.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(
        run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def encoded_and_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and hash of every document's ids, and the hash of what they decode to."""
    tokenizer_file = default_tokenizer()

    def digest(ids: np.ndarray, spell) -> str:
        found = hashlib.sha256()
        for at in range(0, len(ids), STRETCH // 8):
            found.update(((" " if at else "") + spell(ids[at:at + STRETCH // 8])).encode())
        return found.hexdigest()

    def run(batches):
        numbers = list(map(str, range(len(codec(tokenizer_file).names))))
        for batch in _encoded(batches, tokenizer_file):
            tokens, ends = common.ragged(batch.column(1))
            lists = [tokens[a:b] for a, b in itertools.pairwise(ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends), pa.int64()),
                 pa.array([digest(ids, lambda x: " ".join(map(numbers.__getitem__, x.tolist()))) for ids in lists]),
                 pa.array([digest(ids, codec(tokenizer_file).decode) for ids in lists])],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(common.table(spark, tables_dir, "documents")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
