from collections import defaultdict

import numpy as np
import pytest

from fieldlake.llm import negatives


def brute_force(rows, anchors, positives=5, most=10):
    """All rows against all anchors; rows: id -> (label, vector)."""
    found = set()
    for a in anchors:
        label, x = rows[a]
        scores = {i: sum(p * q for p, q in zip(x, y, strict=True)) for i, (_, y) in rows.items() if i != a and len(y) == len(x)}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if rows[i][0] == label][:positives]:
            fit = [i for i in ranked if rows[i][0] != label and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found |= {(a, p, n + 1, i, scores[p], scores[i]) for n, i in enumerate(fit[:most])}
    return found


def mixed_rows():
    rng = np.random.default_rng(6)
    x = (rng.standard_normal((900, 8)) * rng.choice([1, 3, 30], (900, 1)) * 20).astype(int)
    x[::9] = x[3]  # many ties
    x[5] = x[100] = 0
    rows = {i: (int(rng.choice([0, 0, 1, 2, 5])), v) for i, v in enumerate(x.tolist())}
    rows[2000] = (0, [1, 2])  # of another dimension
    rows[2001] = (77, x[3].tolist())  # alone with its label
    rows[2002] = (1, [])
    return rows


@pytest.mark.parametrize("sizes", [(16_384, 1_024, 1_024), (200, 7, 32)])
def test_equals_brute_force(spark, monkeypatch, sizes):
    for name, size in zip(("BLOCK", "ANCHORS", "BUCKET"), sizes, strict=True):
        monkeypatch.setattr(negatives, name, size)
    rows = mixed_rows()
    vectors = spark.createDataFrame([(i, *r, "x") for i, r in rows.items()] + [(4, *rows[4], "y")],
                                    "vec_id long, label long, vector array<bigint>, anchor_id string")
    asked = [*range(0, 900, 40), 3, 5, 9, 2000, 2001, 2002]
    anchors = spark.createDataFrame([(i,) for i in asked * 2], "vec_id long")
    got = negatives.hard_negatives(vectors, anchors).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute_force(rows, asked)


def test_pruning_skips_vectors_but_none_that_count():
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((20, 16)) * 100
    x = np.rint(centres[rng.integers(0, 20, 5000)] + rng.standard_normal((5000, 16)) * 5)
    block = negatives.Block(np.arange(5000), np.zeros(5000, int), x)
    scored = []
    feasible = negatives.Block._feasible
    for a in range(0, 5000, 250):
        negatives.Block._feasible = staticmethod(lambda *args: scored.append(feasible(*args)) or scored[-1])
        try:
            [(ids, scores)] = block.best(x[a], a, None, [(-np.inf, np.inf)], 5)
        finally:
            negatives.Block._feasible = staticmethod(feasible)
        exact = x @ x[a]
        exact[a] = -np.inf
        assert ids.tolist() == np.lexsort((np.arange(5000), -exact))[:5].tolist()
    assert sum(len(s) for s in scored if s is not None) < 20 * 5000 / 3


def test_large_numbers_stay_exact(spark):
    big = 1 << 29
    rows = {0: (1, [big, 1]), 1: (1, [big, 0]), 2: (2, [big // 2, 3]), 3: (2, [big // 2, 2])}
    vectors = spark.createDataFrame([(i, *r) for i, r in rows.items()], "vec_id long, label long, vector array<bigint>")
    got = negatives.hard_negatives(vectors, vectors.where("vec_id = 0"))
    assert {tuple(r) for r in got.collect()} == brute_force(rows, [0])


def test_table_with_unusable_rows(spark, tmp_path):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((400, 6)).astype("f4")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(i, v, i % 10) for i, v in enumerate(x.tolist())]
    odd = [(1000, x[0].tolist(), None), (1100, None, 1), (1200, [float("nan")] * 6, 1), (1300, [None] * 6, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    ints = np.floor(256 * x.astype(float)).astype(int).tolist()
    plain = {i: ((i % 10 + 1) % 10 if i % 7 == 0 else i % 10, v) for i, v in enumerate(ints)}
    got = negatives.mined_embeddings(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in got} == brute_force(plain, [0, 100, 200, 300])
    counts = defaultdict(int)
    for r in got:
        counts[r.anchor_id, r.positive_id] += 1
    assert max(counts.values()) == 10
    table.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert negatives.mined_embeddings(spark, f"{tmp_path}/none").count() == 0
