import numpy as np

from fieldlake.llm import whitening


def fitted(spark, x, components=32):
    vectors = spark.createDataFrame([(i, r) for i, r in enumerate(x.tolist())], "vec_id long, vector array<double>")
    return whitening.fit(vectors.repartition(5), components)


def check(model, x, components):
    centred = x - x.mean(0)
    e, v = np.linalg.eigh(centred.T @ centred / len(x))
    e, v = e[::-1], v[:, ::-1]
    k = min(components, int((e > 1e-18 * e[0]).sum()))
    assert np.allclose(model.deviations[:k]**2, e[:k], rtol=1e-9)
    assert np.allclose(model.explained[:k], e[:k] / e.sum(), rtol=1e-9)
    assert model.identity_error() < 1e-6
    return centred, v[:, :k]


def test_components_equal_eigenvectors(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.standard_normal((3000, 24)) @ rng.standard_normal((24, 24)) * 50) + 1_000_000
    model = fitted(spark, x, 16)
    centred, v = check(model, x, 16)
    assert np.allclose(np.abs((model.directions * v).sum(0)), 1, atol=1e-12)
    rows = {r.vec_id: r for r in model.transform().collect()}
    for i in (0, 17, 2999):
        assert rows[i].vector == x[i].tolist()
        assert np.allclose(np.abs(rows[i].whitened), np.abs(centred[i] @ v) / model.deviations, atol=1e-7)


def test_equal_vanishing_and_repeated_deviations(spark):
    corners = np.vstack([np.eye(6), -np.eye(6)])  # every direction deviates alike
    check(fitted(spark, corners), corners, 32)
    flat = np.random.default_rng(2).standard_normal((200, 3)) @ np.random.default_rng(3).standard_normal((3, 8))
    model = fitted(spark, flat)
    assert len(model.deviations) == 3 and model.identity_error() < 1e-6
    same = fitted(spark, np.ones((20, 4)))
    assert len(same.deviations) == 0 and same.identity_error() == 0


def test_partial_results_are_added_in_tasks(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    x = np.random.default_rng(4).standard_normal((500, 5))
    check(fitted(spark, x), x, 32)


def test_table_with_unusable_rows(spark, tmp_path):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((300, 4)).astype("f4")
    rows = [(i, r, "n") for i, r in enumerate(x.tolist())]
    odd = [(900, None, "n"), (901, [1.0, None, 1.0, 1.0], "n"), (902, [1.0, float("nan"), 0.0, 0.0], "n"),
           (903, [float("-inf"), 0.0, 0.0, 0.0], "n"), (904, [], "n"), (7, x[7].tolist(), "n"), (None, x[8].tolist(), None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n string")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    used = np.vstack([x, x[7:9]]).astype(float)
    ints = np.floor(64 * used).astype(int) + 1_000_000
    assert len(got) == 4 * len(used) and {r.n for r in got} == {len(used)} and {r.component for r in got} == {1, 2, 3, 4}
    apart = ((len(used) * ints - ints.sum(0))**2).sum(1)
    assert {(r.vec_id, r.deviation) for r in got} == {(i, int(d)) for i, d in zip([*range(300), 7, None], apart, strict=True)}
    assert {r.identity_error < 1e-6 for r in got} == {True}
    table.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, f"{tmp_path}/none").count() == 0
