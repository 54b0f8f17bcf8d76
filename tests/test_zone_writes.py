"""Partitioned writes replace whole partitions or nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldlake.sources import zones as Z


def test_failed_write_leaves_stored_partitions(spark, tmp_path):
    path, rows = str(tmp_path / "zone"), spark.range(20).withColumn("part", F.col("id") % 4)
    Z.write_zone_json(rows, path, ["part"])
    broken = rows.select(F.when(F.col("id") == 19, F.raise_error(F.lit("stop"))).otherwise(F.col("id") + 100).cast("long").alias("id"), "part")
    with pytest.raises(Exception, match="stop"):
        Z.write_zone_json(broken, path, ["part"])
    assert sorted(r.id for r in spark.read.json(path).collect()) == list(range(20))


def test_new_zone_has_the_folders_and_rows_of_a_partitioned_write(spark, tmp_path):
    at = dt.datetime(2024, 5, 1, 3, 0, 0, 120)
    rows = spark.createDataFrame(
        [(1, "a", at, "l'été 1/2", 5), (2, None, at, "l'été 1/2", 5), (3, 'say "x"\n', None, "a=b: 100%", 6),
         (4, "d", at, None, 6), (5, "e", at, "", 6)], "id long, text string, at timestamp, league string, month int")
    Z.write_zone_json(rows, str(tmp_path / "zone"), ["league", "month"])
    rows.write.partitionBy("league", "month").json(str(tmp_path / "plain"))
    folders = [sorted(str(f.relative_to(tmp_path / name)) for f in (tmp_path / name).rglob("*=*/*=*")) for name in ("zone", "plain")]
    assert folders[0] == folders[1]
    read = [sorted(spark.read.json(str(tmp_path / name)).collect(), key=lambda r: r.id) for name in ("zone", "plain")]
    assert read[0] == read[1] and len(read[0]) == 5
    # Hadoop's writer would leave a checksum beside each file, at the price of several processes.
    assert not list((tmp_path / "zone").rglob("*.crc"))


def test_failed_first_write_leaves_no_zone(spark, tmp_path):
    rows = spark.range(20).select(F.when(F.col("id") == 19, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast("long").alias("id"),
                                  (F.col("id") % 4).alias("part"))
    with pytest.raises(Exception, match="stop"):
        Z.write_zone_json(rows, str(tmp_path / "zone"), ["part"])
    assert not (tmp_path / "zone").exists()


def test_dated_parquet_is_written_like_a_partitioned_write(spark, tmp_path):
    at = dt.datetime(2024, 5, 1, 3, 0, 0, 120)
    rows = spark.createDataFrame(
        [(1, "a", at, at, b"x", 1.5, at.date(), True), (2, None, None, None, None, None, None, None), (3, "", at, at, b"", 0.0, at.date(), False)],
        "id long, text string, at timestamp, local timestamp_ntz, raw binary, part double, date date, flag boolean").withColumn(
        "day", F.col("id").cast("int") % 2)
    new, plain = str(tmp_path / "new"), str(tmp_path / "plain")
    Z.write_refined(rows.where("day = 1"), new, ["day"])
    Z.write_refined(rows.where("day = 0"), new, ["day"])  # another day is added to the dataset
    rows.write.partitionBy("day").parquet(plain)
    assert spark.read.parquet(new).schema == spark.read.parquet(plain).schema
    assert sorted(spark.read.parquet(new).collect()) == sorted(spark.read.parquet(plain).collect())
    assert not list((tmp_path / "new").rglob("*.crc"))
    assert not [f for f in tmp_path.iterdir() if f.name.startswith(".")]
