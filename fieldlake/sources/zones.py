"""Lake zones: date-partitioned raw, trusted and refined datasets.

Raw and trusted zones hold JSON Lines partitioned by league, season and load
date; the refined zone holds Parquet partitioned by load date.  Writers replace
only the partitions present in the data (dynamic partition overwrite), so a
rerun of a day rewrites that day and nothing else.  The latest written date is
found by comparing real dates built from the partition values, never by
sorting folder names.
"""

from __future__ import annotations

import contextlib
import datetime
import os
import pathlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

DATE_PARTS = ["year", "month", "day"]
ZONE_PARTITIONS = ["league", "season", *DATE_PARTS]


def run_concurrently(*writes) -> None:
    """Run independent write jobs at the same time from driver threads.

    Each write is its own Spark job; the scheduler interleaves their tasks, and
    the per-partition file commits of one job no longer wait for another."""
    from concurrent.futures import ThreadPoolExecutor

    if len(writes) == 1:
        writes[0]()
        return
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for f in [pool.submit(w) for w in writes]:
            f.result()


def _overwrite_dynamic(df: DataFrame):
    """A writer that replaces the partitions present in the data.

    Files are staged beside the dataset until the whole job succeeds, so tasks can
    move their own files there (version 2) instead of leaving all of them to the driver."""
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option(
        "mapreduce.fileoutputcommitter.algorithm.version", "2")


def for_partitioned_write(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write, so each
    folder gets few files.  A rebalance (not a plain repartition) lets adaptive
    execution split a hot partition over several tasks and merge small ones."""
    return df.hint("rebalance", *partition_cols)


#: Characters that Spark writes as %XX in the name of a partition folder.
_ESCAPED = re.compile(r"[\x01-\x1f\x7f\"#%'*/:=?\\{\[\]^]")
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _write_folders(df: DataFrame, path: str, partition_cols: list[str], lines: bool) -> None:
    """Write the partition folders of a JSON Lines or Parquet dataset to a mounted path, a file per task and folder."""
    def write(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq
        from pyspark import TaskContext

        task, at, out, made = TaskContext.get(), None, None, None
        # A repeated task replaces the files of its earlier attempt.
        name = f"part-{task.partitionId():05d}.{'json' if lines else 'parquet'}"

        def close():
            if out:
                out.close()
                os.replace(made, os.path.join(os.path.dirname(made), name))

        for batch in batches:
            runs, start = pc.run_end_encode(batch.column(0)), 0
            rows = pa.RecordBatch.from_arrays(batch.columns[1:], names=batch.schema.names[1:])
            for folder, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
                if folder != at:
                    close()
                    values = [_ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", v) for v in folder.split("\0")]
                    inside = os.path.join(path, *[f"{c}={v}" for c, v in zip(partition_cols, values, strict=True)])
                    os.makedirs(inside, exist_ok=True)
                    at, made = folder, os.path.join(inside, f".unfinished-{task.taskAttemptId()}")
                    out = open(made, "wb") if lines else pq.ParquetWriter(made, rows.schema, store_schema=False)
                part = rows.slice(start, end - start)
                if lines:
                    whole = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column(0).cast(pa.string()))
                    out.write(pc.binary_join(whole, "\n")[0].as_buffer())
                    out.write(b"\n")
                else:
                    out.write_batch(part)
                start = end
        close()
        yield from ()

    values = [F.coalesce(F.nullif(F.col(c).cast("string"), F.lit("")), F.lit(_NO_VALUE)) for c in partition_cols]
    kept = [F.col(f"`{c}`") for c in df.columns if c not in partition_cols]
    kept = [F.to_json(F.struct(*kept)).alias("line")] if lines else kept
    rows = for_partitioned_write(df, partition_cols).select(F.concat_ws("\0", *values).alias("_folder"), *kept)
    rows.sortWithinPartitions("_folder").mapInArrow(write, "none int").write.format("noop").mode("overwrite").save()


def _put_in_place(staged: str, path: str, depth: int) -> bool:
    """Move partition folders into an existing dataset, unless it has one of them already."""
    folders = [str(f.relative_to(staged)) for f in pathlib.Path(staged).glob("/".join(["*=*"] * depth))]
    if any(os.path.exists(os.path.join(path, f)) for f in folders):
        return False
    for folder in folders:
        os.makedirs(os.path.dirname(os.path.join(path, folder)), exist_ok=True)
        os.rename(os.path.join(staged, folder), os.path.join(path, folder))
    return True


def _replace_partitions(df: DataFrame, path: str, partition_cols: list[str], lines: bool) -> None:
    """Replace the partitions of a dataset that are present in the data.

    Hadoop starts several processes for each file and folder that it makes on a mounted file
    system, which takes far longer than writing the rows.  There the tasks write new partitions
    themselves, and these appear once all tasks have ended.  Partitions that exist already, and
    other file systems, are left to Spark's writer."""
    jvm = df.sparkSession.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    if store.getScheme() == "file":
        staged = store.makeQualified(jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}-{uuid.uuid4().hex[:12]}"))
        store.mkdirs(staged)
        try:
            _write_folders(df, staged.toUri().getPath(), partition_cols, lines)
            if not store.exists(target):
                if not store.rename(staged, target):
                    raise OSError(f"{path} could not be put in place")
                return
            if _put_in_place(staged.toUri().getPath(), store.makeQualified(target).toUri().getPath(), len(partition_cols)):
                return
        finally:
            store.delete(staged, True)
    writer = _overwrite_dynamic(for_partitioned_write(df, partition_cols)).partitionBy(*partition_cols)
    writer.json(path) if lines else writer.parquet(path)


def write_zone_json(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace the written partitions of a JSON Lines zone."""
    _replace_partitions(df, path, partition_cols, lines=True)


def write_refined(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> None:
    """Replace each load date's partition of a refined Parquet dataset."""
    _replace_partitions(df, path, partition_cols or DATE_PARTS, lines=False)


def append_parquet(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> None:
    """Add files to a partitioned Parquet dataset."""
    if partition_cols:
        df = for_partitioned_write(df, partition_cols)
    w = df.write.mode("append")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(path)


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The schema's columns of a Parquet dataset, or an empty frame when none exists yet."""
    empty = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path).select(*empty.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty


def read_day(spark: SparkSession, path: str, year: int, month: int, day: int, fmt: str = "parquet") -> DataFrame:
    """One day of a date-partitioned dataset, pruned to that partition; the date
    parts are not returned as columns."""
    df = spark.read.format(fmt).load(path)
    return df.where((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day)).drop(*DATE_PARTS)


def partition_date():
    """The load date named by ``year``, ``month``, ``day`` partition values; NULL
    for a malformed folder such as ``month=13``."""
    text = F.concat_ws("-", F.col("year").cast("string"), F.col("month").cast("string"), F.col("day").cast("string"))
    return F.try_to_date(text, "y-M-d")


def latest_dates(df: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """The greatest load date per group among well-formed partition values."""
    group_cols = group_cols or []
    dated = df.select(*group_cols, partition_date().alias("load_date"))
    return dated.where(F.col("load_date").isNotNull()).groupBy(*group_cols).agg(F.max("load_date").alias("latest_date"))


def newest_day(df: DataFrame) -> DataFrame:
    """Rows of a dated dataset's latest well-formed partition, named by constants so
    that only its files are read.  The date comes from the file list that Spark already
    holds, not from the rows; without any dated file the result is empty."""
    days = set()
    for file in df.inputFiles():
        parts = dict(p.split("=", 1) for p in file.split("/") if "=" in p)
        with contextlib.suppress(KeyError, ValueError):
            days.add(datetime.date(*(int(parts[p]) for p in DATE_PARTS)))
    if not days:
        return df.where(F.lit(False))
    newest = max(days)
    return df.where((F.col("year") == newest.year) & (F.col("month") == newest.month) & (F.col("day") == newest.day))


def latest_partition(df: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Rows of the latest load date of each group (a semi-join on the latest dates)."""
    group_cols = group_cols or []
    latest = latest_dates(df, group_cols)
    dated = df.withColumn("_load_date", partition_date())
    cond = [dated[c].eqNullSafe(latest[c]) for c in group_cols] + [dated["_load_date"] == latest["latest_date"]]
    return dated.join(latest, cond, "left_semi").drop("_load_date")
