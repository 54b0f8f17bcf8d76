import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fieldlake.llm import bpe

TEXTS = ["Hello  world\n\nit's 2024!", None, "", "é ́a İ <|endoftext|>x <|startoftext|>", "ΟΔΟΣ Σ they'll'd 'S",
         "tab\tand\x1c\x85　space", "aaaa" * 3000 + " " + "abab" * 50, "日本語 🙂👩‍👩‍👧 ½²", "</w> a</w> \x00b <|ENDOFTEXT|>", "word, (word) " * 200_000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(bpe.default_tokenizer())


def test_words_equal_exact_merging(tokenizer):
    rng = random.Random(1)
    words = ["".join(rng.choice("abeinorst"[:rng.randint(1, 9)]) for _ in range(rng.randint(1, 130))) for _ in range(3000)]
    table = bpe.codec(bpe.default_tokenizer()).table
    want = [e.ids for e in tokenizer.encode_batch(words, add_special_tokens=False)]
    assert table.encode(words) == want
    ended = [w + bpe.END for w in words]
    assert table.merge_short(ended) == want and [table.merge(w) for w in ended] == want
    proposed = [table.propose(w) for w in ended]
    assert 0 < sum(a == b for a, b in zip(proposed, want, strict=True)) < len(words)
    for ids, right in zip(proposed, want, strict=True):  # a proposal passes the pair test exactly if it is right
        ids = np.array(ids)
        assert table.lasting(ids[:-1], ids[1:]).all() == (ids.tolist() == right)


def test_small_table_with_entries_that_never_result():
    # "ab" joins first, so the entry "abc" made from "a" and "bc" never results from "abc"
    table = bpe.MergeTable({t: i for i, t in enumerate(["a", "b", "c", "ab", "bc", "abc"])}, [("a", "b"), ("b", "c"), ("a", "bc")])
    assert table.encode(["abc", "bc", "aabcc"]) == [[3, 2], [4], [0, 3, 2, 2]]
    with pytest.raises(ValueError):
        table.encode(["abx"])


def test_documents_equal_the_library(spark, tokenizer):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(1, "again", None), (None, "no id", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    encoded = bpe.encode(documents, bpe.default_tokenizer())
    want = {(i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows}
    assert {(r.doc_id, tuple(r.tokens)) for r in encoded.collect()} == want
    decoded = {(r.doc_id, r.text) for r in bpe.decode(encoded, bpe.default_tokenizer()).collect()}
    assert decoded == {(i, tokenizer.decode(ids, skip_special_tokens=False)) for i, ids in want}
    assert bpe.encode(documents.limit(0), bpe.default_tokenizer()).count() == 0


def test_digests_of_a_table(spark, tokenizer, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in bpe.encoded_and_decoded(spark, str(tmp_path)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()
