"""Change detection against the latest written batch, and first sightings."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fieldlake.operators import changes


def decide(spark, batches):
    """batches: list of (batch_id, day, set of fingerprints)."""
    meta = spark.createDataFrame([(b, "g", dt.date(2024, 1, d)) for b, d, _ in batches],
                                 "batch_id long, grp string, batch_date date")
    fps = spark.createDataFrame([(b, f) for b, _, s in batches for f in s], "batch_id long, fp string")
    out = changes.resolve_written(meta, fps, ["grp"], ["batch_date", "batch_id"])
    return {r["batch_id"]: r["written"] for r in out.collect()}


def brute_force(batches):
    written, last = {}, None
    for b, _, s in sorted(batches, key=lambda x: x[1]):
        ok = last is None or not s <= last
        written[b] = ok
        if ok:
            last = s
    return written


def test_cases(spark):
    cases = [
        [(1, 1, {"a", "b"}), (2, 2, {"b", "a"})],
        [(1, 1, {"a", "b"}), (2, 2, {"a"})],
        [(1, 1, {"a", "b"}), (2, 2, {"a", "c"})],
        # a skipped subset, then a batch equal to the first written one: skipped too
        [(1, 1, {"a", "b"}), (2, 2, {"a"}), (3, 3, {"a", "b"}), (4, 4, {"c"}), (5, 5, {"a"})],
        # a chain where the direct comparison decides twice in a row
        [(1, 1, {"a", "b", "c"}), (2, 2, {"a"}), (3, 3, {"b"}), (4, 4, {"c", "a"}), (5, 5, {"d"}), (6, 6, set())],
    ]
    for c in cases:
        assert decide(spark, c) == brute_force(c), c


def test_random_against_brute_force(spark):
    import random

    rnd = random.Random(7)
    for _ in range(5):
        batches = []
        for i in range(12):
            batches.append((i + 1, i + 1, {rnd.choice("abcd") for _ in range(rnd.randint(0, 3))}))
        assert decide(spark, batches) == brute_force(batches)


def test_new_rows_only(spark):
    rows = spark.createDataFrame(
        [("s", "u1", 1), ("s", "u2", 1), ("s", "u2", 2), ("s", "u3", 2), ("s", "u1", 3), ("s", "u4", 3),
         ("t", "u1", 3)], "slug string, url string, d int")
    out = changes.new_rows_only(rows, ["url"], ["slug"], "d")
    got = sorted((r["slug"], r["url"], r["d"]) for r in out.collect())
    assert got == [("s", "u1", 1), ("s", "u2", 1), ("s", "u3", 2), ("s", "u4", 3), ("t", "u1", 3)]


def test_documents_change_against_the_latest_written_one_of_an_earlier_date(spark):
    days = [dt.date(2025, 1, d) for d in (1, 2, 2, 3, 4, 5)]
    content = ["a", "b", "a", "b", "a", "a"]
    docs = spark.createDataFrame([(i, "x", d, i, c) for i, (d, c) in enumerate(zip(days, content))],
                                 "batch_id long, league string, batch_date date, fetched_at int, table string")
    got = sorted(r.batch_id for r in changes.changed_documents(docs, ["league"], "table").collect())
    assert got == [0, 1, 4]


def test_changed_documents_equal_a_fold_on_random_chains(spark):
    rng = random.Random(4)
    rows = []
    for group in [None, *range(60)]:
        for day in sorted(rng.choices(range(1, 25), k=rng.choice([1, 5, 30]))):
            rows.append((len(rows), group, dt.date(2024, 1, day), rng.randrange(3), rng.choice(["a", "b", "c", None][:rng.choice([2, 4])])))
    expected = []
    for group in [None, *range(60)]:
        last = base = today = None
        for batch, _, day, _, content in sorted((r for r in rows if r[1] == group), key=lambda r: (r[2], r[3], r[0])):
            if day != today:
                today, base = day, last
            if content != base:
                expected.append(batch)
                last = content
    docs = spark.createDataFrame(rows, "batch_id long, league int, batch_date date, fetched_at int, table string")
    decided = changes.changed_documents(docs, ["league"], "table")
    assert sorted(r.batch_id for r in decided.collect()) == sorted(expected)
    assert "collect_list" not in decided._jdf.queryExecution().toString()


def test_comparison_lists_fingerprints_without_broadcasting_them(spark):
    rng = random.Random(3)
    held = {b: {f for f in "abcd" if rng.random() < 0.6} for b in range(40)}
    fps = spark.createDataFrame([(b, f) for b, s in held.items() for f in s], "batch_id long, fp string")
    pairs = spark.createDataFrame([(b, b - 1) for b in held if b], "batch_id long, ref_id long")
    found = changes.compare_with(fps, pairs)
    assert "SortMergeJoin [holder" in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {
        (b, b - 1, held[b] <= held[b - 1], held[b] >= held[b - 1]) for b in held if b}


def test_fingerprints_are_compared_only_where_a_batch_can_be_contained(spark, monkeypatch):
    compared, compare = [], changes.compare_with

    def listed(fingerprints, pairs):
        compared.extend(r["batch_id"] for r in pairs.collect())
        return compare(fingerprints, pairs)

    monkeypatch.setattr(changes, "compare_with", listed)
    batches = [(1, 1, {"a", "b"}), (2, 2, {"a", "c"}), (3, 3, {"a", "b", "c"}), (4, 4, {"c", "b", "a"}), (5, 5, {"c"})]
    assert decide(spark, batches) == brute_force(batches)
    assert sorted(compared) == [4, 5]
