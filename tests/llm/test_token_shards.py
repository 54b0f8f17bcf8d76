import zlib

import numpy as np
from tokenizers import Tokenizer

from fieldlake.llm import token_shards


def test_wavelet_matrix_against_plain_lists():
    values = np.random.default_rng(3).integers(0, 37, 3000).astype("<u4")
    matrix = token_shards.WaveletMatrix.build(values, 6)
    assert (matrix.decode() == values).all()
    for i in (0, 1, 511, 512, 513, 2999):
        assert matrix[i] == values[i]
    for v in (0, 5, 36, 63, 64):
        places = np.flatnonzero(values == v)
        assert matrix.count(v) == len(places)
        assert matrix.count(v, 100, 1500) == ((places >= 100) & (places < 1500)).sum()
        assert [matrix.find(v, n) for n in range(len(places))] == places.tolist()
        assert matrix.find(v, len(places)) == -1


def test_documents_round_trip(spark, tmp_path):
    rows = [(5, "Hello  world\n\nit's 2024!"), (2, None), (9, ""), (3, "é ́a İ <|endoftext|>x <|startoftext|>"),
            (None, "no id"), (4, "tab\tand\x1c\x85　space"), (4, "again"), (7, "word " * 30_000)]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, tokens int")
    shards = token_shards.write_tokens(documents, str(tmp_path), token_shards.default_tokenizer(), shard_tokens=20)
    assert len(shards) > 2
    got = sorted(token_shards.read_tokens(spark, shards).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(token_shards.default_tokenizer())
    at, ids = 0, []
    left = {(i, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])) for i, t in rows}
    for r in got:
        own = next(x for x in left if x[0] == r.doc_id and zlib.crc32(np.array(x[1], "<u4").tobytes()) == r.ids_crc32)
        assert (r.start, r.n_tokens) == (at, len(own[1]))
        at += r.n_tokens
        left.remove(own)
        ids.append(-1 if r.doc_id is None else r.doc_id)
    assert not left and ids == sorted(ids)


def test_no_documents(spark, tmp_path):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert token_shards.read_tokens(spark, token_shards.write_tokens(
        documents, str(tmp_path), token_shards.default_tokenizer())).count() == 0
