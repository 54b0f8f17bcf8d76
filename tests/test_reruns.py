"""Reruns change nothing: lake partitions are replaced, append-only tables add
only unseen keys, versioned tables ignore replayed load dates."""

import tempfile

from pyspark.sql import functions as F

from fieldlake.plans import jobs
from fieldlake.plans import landing as L
from fieldlake.plans import warehouse as WH


def test_lake_rerun_replaces_partitions(spark, sf0001):
    lake = tempfile.mkdtemp(prefix="lake-")
    first = L.run(L.prepare_payrolls(spark, sf0001), lake).count()
    raw = spark.read.json(f"{lake}/raw/payroll_rows").count()
    again = L.run(L.prepare_payrolls(spark, sf0001), lake).count()
    assert first == again > 0
    assert raw == spark.read.json(f"{lake}/raw/payroll_rows").count()
    verdicts = spark.read.parquet(f"{lake}/verdicts/payroll_rows")
    assert verdicts.where("passed").count() > 0


def test_league_loaded_once(spark, sf0001):
    lake = tempfile.mkdtemp(prefix="lake-")
    docs = L.prepare_standings(spark, sf0001)
    first = L.run_league(docs, lake).collect()
    second = L.run_league(docs, lake).collect()
    assert sorted(first) == sorted(second)
    assert len({(r["league_name"], r["season"]) for r in first}) == len(first)


def test_append_only_tables(spark, sf0001):
    core = tempfile.mkdtemp(prefix="core-")
    news = L.prepare_news(spark, sf0001)
    a = WH.load_news(spark, core, news)
    n = a.count()
    b = WH.load_news(spark, core, news)
    assert b.count() == n == b.select("url").distinct().count()
    ids = sorted(r[0] for r in b.select("id_news").collect())
    assert ids == list(range(1, n + 1))


def test_warehouse_refresh_twice(spark, sf0001):
    lake = tempfile.mkdtemp(prefix="lake-")
    WH.write_lake(spark, sf0001, lake)
    first = {r["table_name"]: r["rows"] for r in WH.refresh(spark, lake, f"{lake}/core").collect()}
    second = {r["table_name"]: r["rows"] for r in WH.refresh(spark, lake, f"{lake}/core").collect()}
    assert first == second and len(first) == 10
    assert first["club_info"] == jobs.core_club_info_scd2(spark, sf0001).count()
    assert first["player_info"] == jobs.core_player_info_scd2(spark, sf0001).count()
    assert first["leagues"] == jobs.core_leagues_load(spark, sf0001).count()
    assert first["news"] == jobs.core_news_load(spark, sf0001).count()
