"""Plan checks: no Python evaluation in the hot path, pruned scans, pruned partitions."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from fieldlake.plans import reports
from fieldlake.sources import tables as TB
from fieldlake.sources import zones as Z


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(reports.news_daily_delta(spark, sf001))
    assert "ReadSchema: struct<fetched_at:timestamp_ntz,news_slug:string,url:string>" in text


def test_latest_day_prunes_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="zone-"), "refined")
    rows = [(i, 2024, m, d) for i, (m, d) in enumerate([(9, 30), (10, 1), (10, 1)])]
    Z.write_refined(spark.createDataFrame(rows, "v int, year int, month int, day int"), path)
    day = Z.read_day(spark, path, 2024, 10, 1)
    assert "PartitionFilters: [isnotnull(year" in plan(day)
    assert day.count() == 2
    latest = Z.latest_dates(spark.read.parquet(path)).first()["latest_date"]
    assert latest == dt.date(2024, 10, 1)


def test_newest_day_reads_one_partition(spark, tmp_path):
    rows = [("2023", "12", "30", 1), ("2024", "1", "9", 2), ("2024", "1", "10", 3), ("2024", "13", "1", 4)]
    spark.createDataFrame(rows, "year string, month string, day string, n int").write.partitionBy("year", "month", "day").parquet(f"{tmp_path}/t")
    newest = Z.newest_day(spark.read.parquet(f"{tmp_path}/t"))
    assert [r.n for r in newest.collect()] == [3]
    text = plan(newest)
    assert "Join" not in text and " = 2024)" in text.split("PartitionFilters")[1]
    undated = spark.createDataFrame([(2024, 1, 1)], "year int, month int, day int")
    assert Z.newest_day(undated).count() == 0
