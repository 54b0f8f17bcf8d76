import hashlib
import os
import random
from collections import Counter

from fieldlake.llm import repeats


def test_deep_shallow_sort_orders_texts_and_counts_shared_bytes():
    rng = random.Random(1)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.choice([0, 3, 16, 17, 40]))) for _ in range(300)]
    texts += [b"a" * 60 + t for t in texts] + texts[:20] + [b"a" * 200, b"\0", b"\0\0", b""]
    order, shared = repeats.deep_shallow_sort(texts)
    assert sorted(order.tolist()) == list(range(len(texts)))
    found = [texts[i] for i in order]
    assert [t.ljust(16, b"\0") for t in found] == sorted(t.ljust(16, b"\0") for t in texts)
    for a, b, n in zip(found, found[1:], shared[1:]):
        assert n == len(os.path.commonprefix([a, b]))


def expected(texts):
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    for t in texts:
        cut = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                cut[i:i + 200] = b"\1" * 200
        spans = sum(c and not (i and cut[i - 1]) for i, c in enumerate(cut))
        yield len(t), sum(cut), spans, hashlib.sha256(bytes(b for b, c in zip(t, cut) if not c)).hexdigest()


def test_cuts_equal_a_count_of_all_strings(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(1, 8)))
    text = lambda n: "".join(word() for _ in range(n))[:n]
    passages = [text(n) for n in (150, 199, 200, 201, 260, 700, 2000)]
    texts = [None, "", "x" * 199, "x" * 200, "y" * 201, "ab" * 400, "line of a list\n" * 60, text(60_000)]
    for _ in range(120):
        p = rng.choice(passages)
        cut = rng.randint(0, 40)
        texts.append(text(rng.randint(0, 300)) + p[cut:] + text(rng.randint(0, 300)) + rng.choice(["", p[:rng.randint(0, len(p))]]))
    texts += [texts[-1]] * 4
    rows = [(i if i % 9 else None, t, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = repeats.remove_repeats(documents).collect()
    want = [(r[0], *w) for r, w in zip(rows, expected([(t or "").encode() for t in texts]))]
    assert Counter(tuple(r)[:5] for r in got) == Counter(want)


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
