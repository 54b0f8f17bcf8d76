import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from fieldlake.llm import token_shards


def test_texts_without_any_language_label_stay(spark):
    texts = ["plain words", "\u00e9", "\u4e2d\u6587", "12 !?", "", None]
    documents = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, documents, "")
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2}


def test_whole_chain_gives_tokens_of_whole_texts(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(token_shards.default_tokenizer())
    got = corpus_pipeline.run(spark, sf0001).collect()
    assert len({r.doc_id for r in got}) > len(texts) / 2
    for r in got:
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
    assert [r.start for r in sorted(got, key=lambda r: r.start)][0] == 0
