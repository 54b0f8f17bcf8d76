import random
import re

from fieldlake.llm import graph, minhash


def brute(texts, size, percent):
    sets = []
    for t in texts:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        n = min(size, len(w))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [(i, len(s), find(i)) for i, s in enumerate(sets)]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "one", "One", "one two", "two one", " \n"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([5, 40, 200]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 3, 9])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += texts[-3:] + [" ".join(rng.choice(words) for _ in range(30_000))]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, entry int")
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in minhash.near_duplicates(documents, 3, 85).collect())
    assert got == brute(texts, 3, 85)
    kept = minhash.distinct_documents(documents, shingle_words=3, percent=85)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, c in got if i == c]


def test_components_of_a_long_chain_and_an_empty_table(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(90, 80), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in graph.components(links).collect()}
    assert got == dict.fromkeys(range(61), 0) | {80: 80, 90: 80}
    assert graph.components(links.limit(0)).count() == 0


def test_no_documents(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_large_group_of_loosely_similar_texts_loses_no_link(spark):
    """Most pairs lie just below the threshold, so lists hold many candidates that fail."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(600):
        copy = list(texts[rng.randrange(i)].split() if i % 3 == 2 else base)
        for at in rng.sample(range(120), 2 if i % 3 == 2 else 5):
            copy[at] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = brute(texts, 3, 85)
    assert 50 < len({c for _, _, c in expected}) < 590
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in minhash.near_duplicates(documents, 3, 85).collect()) == expected
