"""Type-2 history: the merge scenario, replays, and one pass against batch by batch."""

import dataclasses
import datetime as dt
import os
import tempfile

import pytest

from fieldlake.operators import history as H

SPEC = H.Scd2Spec("clubs", keys=("club",), tracked=("point",), carried=("league",),
                  columns=("club", "league", "point"))
D1, D2, D3 = dt.date(2025, 5, 1), dt.date(2025, 5, 5), dt.date(2025, 5, 9)
OPEN = dt.date(9999, 12, 31)
SCHEMA = "club string, league string, point int, load_date date"
BATCHES = {
    D1: [("A", "L1", 10), ("B", "L1", 7), ("C", "L1", None)],
    D2: [("A", "L1", 13), ("B", "L2", 7), ("C", "L1", 1), ("D", "L1", 0)],
    D3: [("A", "L1", 10), ("C", "L1", 1)],
}
EXPECTED = {
    ("A", 10, D1, D2, False), ("B", 7, D1, OPEN, True), ("C", None, D1, D2, False), ("A", 13, D2, D3, False),
    ("C", 1, D2, OPEN, True), ("D", 0, D2, OPEN, True), ("A", 10, D3, OPEN, True),
}


def rows(spark, dates):
    data = [(c, lg, p, d) for d in dates for c, lg, p in BATCHES[d]]
    return spark.createDataFrame(data, SCHEMA)


def summary(df):
    return {(r["club"], r["point"], r["valid_from"], r["valid_to"], r["is_current"]) for r in df.collect()}


def check_ids(df):
    got = sorted((r["valid_from"], r["id"]) for r in df.collect())
    assert [i for _, i in got] == list(range(1, len(got) + 1))


def test_one_pass(spark):
    h = H.full_history(rows(spark, [D1, D2, D3]), SPEC)
    assert summary(h) == EXPECTED
    check_ids(h)
    b = [r for r in h.collect() if r["club"] == "B"]
    assert b[0]["league"] == "L1"


def test_store_batch_by_batch_equals_one_pass(spark):
    store = H.Scd2Store(spark, tempfile.mkdtemp(prefix="scd2-"), SPEC)
    for d in (D1, D2, D3):
        store.merge(rows(spark, [d]))
    h = store.read()
    assert summary(h) == EXPECTED
    check_ids(h)
    version = store.state().version
    store.merge(rows(spark, [D3]))
    store.merge(spark.createDataFrame([], SCHEMA))
    assert store.state().version == version
    assert summary(store.read()) == EXPECTED


def test_repeats_collapse_and_conflicts_fail(spark):
    df = spark.createDataFrame([("A", "L1", 1, D1), ("A", "L1", 1, D1)], SCHEMA)
    assert H.full_history(df, SPEC).count() == 1
    bad = spark.createDataFrame([("A", "L1", 1, D1), ("A", "L1", 2, D1)], SCHEMA)
    with pytest.raises(H.ConflictingRowsError):
        H.full_history(bad, SPEC)


def test_conflicting_key_is_set_aside_beside_a_clean_one(spark):
    spec = dataclasses.replace(SPEC, set_aside=True)
    days = {D1: [("A", "L1", 1), ("B", "L1", 5)], D2: [("A", "L1", 2), ("A", "L1", 3), ("B", "L1", 6), ("N", "L1", 1), ("N", "L2", 1)],
            D3: [("A", "L1", 3), ("B", "L1", 6)]}
    frame = lambda dates: spark.createDataFrame([(*r, d) for d in dates for r in days[d]], SCHEMA)
    expected = {("A", 1, D1, D3, False), ("A", 3, D3, OPEN, True), ("B", 5, D1, D2, False), ("B", 6, D2, OPEN, True)}
    assert summary(H.full_history(frame(days), spec)) == expected
    set_aside = {(c, p, D2) for c, _, p in days[D2] if c != "B"}
    for order in ([D1, D2, D3], [D3, D1, D2]):  # in order, and with late dates
        store = H.Scd2Store(spark, tempfile.mkdtemp(prefix="scd2-"), spec)
        for d in order:
            store.merge(frame([d]))
        assert summary(store.read()) == expected
        check_ids(store.read())
        assert {(r["club"], r["point"], r["load_date"]) for r in store.quarantine().collect()} == set_aside


def test_conflict_that_arrives_in_two_parts(spark):
    store = H.Scd2Store(spark, tempfile.mkdtemp(prefix="scd2-"), dataclasses.replace(SPEC, set_aside=True))
    store.merge(rows(spark, [D1]))
    store.merge(spark.createDataFrame([("A", "L1", 99, D1)], SCHEMA))
    assert "A" not in {r["club"] for r in store.read().collect()}
    assert {r["point"] for r in store.quarantine().collect()} == {10, 99}


def test_merge_reads_only_load_dates_at_hand(spark):
    store = H.Scd2Store(spark, tempfile.mkdtemp(prefix="scd2-"), SPEC)
    for d in (D1, D2, D3):
        store.merge(rows(spark, [d]))
    again = store.applied(store.state(), D3)
    assert {r["load_date"] for r in again.collect()} == {D3}
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert "applied_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert again.count() == 2


def test_incomplete_version_is_invisible(spark):
    path = tempfile.mkdtemp(prefix="scd2-")
    store = H.Scd2Store(spark, path, SPEC)
    store.merge(rows(spark, [D1]))
    os.makedirs(os.path.join(path, "v=2", "current"))
    assert store.state().version == 1


def test_dense_ids_without_gaps(spark):
    df = spark.range(0, 500).selectExpr("cast(id % 7 as string) as k", "date_add(date'2024-01-01', cast(id % 5 as int)) as d",
                                        "id as x")
    out = H.assign_dense_ids(df, "d", ["k", "x"], "id2", offset=10, buckets=3).collect()
    ids = sorted(r["id2"] for r in out)
    assert ids == list(range(11, 511))
    by_date = sorted((r["d"], r["id2"]) for r in out)
    assert [i for _, i in by_date] == sorted(i for _, i in by_date)


def test_change_log_lists_changed_columns(spark):
    spec = H.Scd2Spec("t", keys=("k",), tracked=("a", "b"), columns=("k", "a", "b"))
    df = spark.createDataFrame([("x", 1, 1, D1), ("x", 2, 1, D2), ("x", 2, None, D3)],
                               "k string, a int, b int, load_date date")
    log = H.change_log(H.full_history(df, spec), spec).orderBy("valid_from").collect()
    assert [r["changed"] for r in log] == [["a"], ["b"]]


def test_late_load_date_takes_its_place(spark):
    store = H.Scd2Store(spark, tempfile.mkdtemp(prefix="scd2-"), SPEC)
    store.merge(rows(spark, [D1]))
    store.merge(rows(spark, [D3]))
    store.merge(rows(spark, [D2, D3]))
    assert summary(store.read()) == EXPECTED
    check_ids(store.read())
    version = store.state().version
    assert store.merge(rows(spark, [D1, D2, D3])).version == version


def test_rows_are_shuffled_once_for_conflicts_and_versions(spark):
    spec = H.Scd2Spec("t", keys=("k",), tracked=("v",), columns=("k", "v"), set_aside=True)
    rows = spark.createDataFrame([("a", 1, dt.date(2024, 1, 1))], "k string, v int, load_date date")
    versions = H.history_from_rows(H.split_conflicts(rows, spec)[0], spec)
    assert versions._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_cells_are_not_broadcast(spark):
    rows = spark.range(5).selectExpr("id AS k", "DATE'2024-01-01' AS d")
    assert "Broadcast" not in H.assign_dense_ids(rows, "d", ["k"])._jdf.queryExecution().executedPlan().toString()
