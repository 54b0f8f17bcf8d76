"""Blank filling, header rows, casts and club-count gates on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from fieldlake.operators import cleaning, quality


def test_fill_defaults(spark):
    df = spark.createDataFrame(
        [("", " ", None, None, None, None, None, None, ["", None])],
        "s string, w string, i int, d double, b boolean, l long, dt date, st struct<a: string>, arr array<string>")
    r = cleaning.fill_defaults(df).first()
    assert (r["s"], r["w"], r["i"], r["d"], r["b"], r["l"], r["dt"]) == ("0", " ", 0, 0.0, False, None, None)
    assert r["st"]["a"] == "0" and r["arr"] == ["", None]


def test_drop_header_rows(spark):
    df = spark.createDataFrame([("Player",), ("",), (None,), ("A. Example",)], "p string")
    assert [r[0] for r in cleaning.drop_header_rows(df, "p").collect()] == ["A. Example"]


def test_cast_columns(spark):
    df = spark.createDataFrame([("7",), ("FW",), ("1.5",)], "v string")
    assert [r[0] for r in cleaning.cast_columns(df, {"v": "int"}).collect()] == [7, None, None]


def verdicts(spark, batches, expected):
    rows = [(cid, dt.datetime(2024, 1, 1), lg, "24_25", t) for cid, lg, teams in batches for t in teams]
    df = spark.createDataFrame(rows, "crawl_id long, fetched_at timestamp, league_folder string, "
                                     "season_folder string, team string")
    exp = spark.createDataFrame(expected, "league_folder string, season_folder string, expected int")
    return {r["batch_id"]: (r["actual"], r["passed"]) for r in quality.batch_verdicts(df, "team", exp).collect()}


def test_distinct_club_gate(spark):
    v = verdicts(spark, [(1, "a", ["A", "B"]), (2, "a", ["A", "B", "C"]), (3, "a", ["A", "B", "C", "D"]),
                         (4, "a", ["A", "A", "B"]), (5, "a", ["A", "B", None]), (6, "x", ["A"])],
                 [("a", "24_25", 3)])
    assert v == {1: (2, False), 2: (3, True), 3: (4, False), 4: (2, False), 5: (3, True), 6: (1, True)}


def test_document_gate_counts_repeats(spark):
    row = "struct<position: bigint>"
    docs = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "a", {"season": "2024"},
          [{"type": "TOTAL", "table": [{"position": 1}, {"position": 1}, {"position": 2}]},
           {"type": "HOME", "table": [{"position": 1}]}]),
         (2, dt.datetime(2024, 1, 2), "a", {"season": "2024"}, None)],
        f"doc_id long, fetched_at timestamp, league_folder string, filters struct<season: string>, "
        f"standings array<struct<type: string, table: array<{row}>>>")
    exp = spark.createDataFrame([("a", "24_25", 3, "League", "2024-2025")],
                                "league_folder string, season_folder string, expected int, league_name string, "
                                "season_label string")
    v = quality.document_verdicts(docs, quality.expectations_by_season_year(exp))
    got = {r["batch_id"]: (r["actual"], r["passed"]) for r in v.collect()}
    assert got == {1: (3, True), 2: (0, False)}
