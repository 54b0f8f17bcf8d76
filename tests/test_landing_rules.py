"""Rules of the club table and the standings feed on small made-up rows."""

import datetime as dt
import os

from fieldlake.plans import landing as L

TABLE = "array<struct<stage:string,type:string,`group`:string,table:array<struct<position:long,team:struct<shortName:string>," \
        "playedGames:long,won:long,draw:long,lost:long,goalsFor:long,goalsAgainst:long,goalDifference:long>>>>"


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def standings(*clubs):
    return [("REGULAR", "TOTAL", None, [(i + 1, (c,), 1, 1, 0, 0, 2, 0, 2) for i, c in enumerate(clubs)])]


def prepare(spark, folder, sf0001):
    for name in ("competitions", "club_aliases"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(1).write.parquet(f"{folder}/{name}.parquet")
    league = spark.read.parquet(f"{folder}/competitions.parquet").first()
    at = lambda day: dt.datetime(2025, 1, day, 12)
    docs = [(i, at(i), league.landing_folder, (league.season_label[:4],), ("x",), ("n", "t"),
             (league.season_label[:4] + "-08-01", None, 3), standings(*clubs))
            for i, clubs in enumerate([("A", "B", "C"), ("A", "B", "B"), ("A", "B", "B")], 1)]
    write(spark, folder, "standings_docs", docs,
          "doc_id long, fetched_at timestamp, league_folder string, filters struct<season:string>, area struct<name:string>, "
          "competition struct<name:string,type:string>, season struct<startDate:string,endDate:string,currentMatchday:long>, "
          f"standings {TABLE}")
    rows = [(7, at(9), league.landing_folder, league.season_folder, *r, None)
            for r in [("A", "1", "10", ""), ("D", "2", "9", None), (None, "3", "1", "M")]]
    write(spark, folder, "team_rows", rows, "crawl_id long, fetched_at timestamp, league_folder string, season_folder string, "
          "team_name string, rank string, point string, manager string, season string")


def test_standings_are_compared_by_equality_and_only_null_text_is_filled(spark, sf0001, tmp_path, monkeypatch):
    folder = str(tmp_path)
    prepare(spark, folder, sf0001)
    monkeypatch.setattr(L.TB, "expectations", lambda s, d, f=L.TB.expectations: f(s, d).withColumn("expected", L.F.lit(None).cast("int")))
    found = L.prepare_standings(spark, folder)
    assert sorted(r.doc_id for r in found.written.collect()) == [1, 2]
    team = {r.club_name: r for r in L.prepare_team(spark, folder, found).refined.collect()}
    assert (team["A"].manager, team["D"].manager, team["0"].manager) == ("", "0", "M")
    assert (team["A"].playedGames, team["D"].playedGames, team["B"].manager, team["B"].won) == (1, None, None, 1)
