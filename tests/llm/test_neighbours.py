import numpy as np

from fieldlake.llm import neighbours


def test_links_equal_a_comparison_of_all_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((150, 32))
    x = [c + 0.12 * rng.standard_normal(32) for c in centres for _ in range(rng.integers(1, 6))]
    x += [centres[0] + 0.1 * rng.standard_normal(32) for _ in range(700)] + [centres[1] * s for s in (1, 2, 1e-20)] * 3
    x = np.array(x, np.float32)
    rows = [(i, [float(v) for v in r], "x") for i, r in enumerate(x)]
    odd = [None, [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] + [1.0] * 31]
    rows += [(10_000 + i, o, "x") for i, o in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, entry string")
    got = {r.vec_id: r for r in neighbours.link(vectors).collect()}
    assert len(got) == len(rows)
    unit = x.astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    component = np.arange(len(x))
    while True:
        low = np.minimum(component, np.where(linked, component, len(x)).min(1))
        if (low == component).all():
            break
        component = low
    want, have = linked.sum(), sum(got[i].n_links for i in range(len(x)))
    assert 0.98 * want <= have <= want
    assert sum(got[i].component_id == component[i] for i in range(len(x))) >= 0.98 * len(x)
    for i in range(len(odd)):
        assert (got[10_000 + i].n_links, got[10_000 + i].component_id) == (0, 10_000 + i)


def test_links_between_dense_groups_are_kept(spark):
    rng = np.random.default_rng(3)
    x = np.zeros((40, 48))
    x[:, 0], x[:20, 1], x[20:, 1] = 1, 0.14, -0.14
    x[:, 2:42] = 0.08 * np.eye(40)
    x = x[rng.permutation(40)]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T
    assert near.min() > 0.952 and ((near > 0.99).sum(1) == 20).all()
    got = neighbours.link(spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "vec_id long, embedding array<double>"))
    assert {(r.n_links, r.component_id) for r in got.collect()} == {(39, 0)}


def test_a_large_group_does_not_hide_missed_pairs(spark):
    rng = np.random.default_rng(4)
    group = rng.standard_normal(64) + 0.1 * rng.standard_normal((2000, 64))
    first = rng.standard_normal((1500, 64))
    other = rng.standard_normal((1500, 64))
    first /= np.linalg.norm(first, axis=1)[:, None]
    other -= (other * first).sum(1)[:, None] * first
    other /= np.linalg.norm(other, axis=1)[:, None]
    x = np.concatenate((group, first, 0.951 * first + np.sqrt(1 - 0.951 ** 2) * other))
    got = neighbours.link(spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "vec_id long, embedding array<double>"))
    found = {r.vec_id: r.component_id for r in got.collect()}
    assert sum(found[i + 1500] == i for i in range(2000, 3500)) >= 0.995 * 1500
    assert all(found[i] == 0 for i in range(2000))


def test_no_vectors(spark):
    assert neighbours.link(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
