"""Type-2 history (slowly changing dimension) without MERGE.

A history row is one version of a key: its business columns plus ``id``,
``valid_from``, ``valid_to`` (open end 9999-12-31) and ``is_current``.

* ``history_from_rows`` builds the full history of a set of dated rows in one
  pass: within each key, ordered by load date, a row starts a version when it
  is the key's first or a tracked column differs null-safely from the row
  before (rows that do not start a version equal the current version on every
  tracked column, so comparing with the previous row is the same as comparing
  with the current version).  ``lead`` closes each version.
* ``assign_dense_ids`` numbers versions 1..N without gaps, larger for a later
  ``valid_from``, without a global sort in one task: versions are spread over
  ``(valid_from, hash bucket)`` cells (a date holding a large share of versions is
  split over the buckets), cell sizes give offsets, and numbering
  happens within each cell.
* ``Scd2Store`` keeps a table as numbered versions beside each other.  A merge
  reads the current rows of the latest complete version, applies the new load
  dates, and writes version N+1: the full current set plus only the rows closed
  by this merge.  Closed rows are never rewritten.  A marker file written last
  makes a version visible, so readers see only complete versions.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OPEN_END = dt.date(9999, 12, 31)
ID_BUCKETS = 256


@dataclass(frozen=True)
class Scd2Spec:
    """What a versioned table keys on, tracks and carries, and its column order."""

    name: str
    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    carried: tuple[str, ...] = ()
    columns: tuple[str, ...] = ()  # business columns in published order
    id_col: str = "id"
    set_aside: bool = False  # leave conflicting keys out of a load date instead of failing

    @property
    def value_cols(self) -> list[str]:
        return list(dict.fromkeys([*self.keys, *self.tracked, *self.carried]))

    def published(self) -> list[str]:
        return [self.id_col, *self.columns, "valid_from", "valid_to", "is_current"]


class ConflictingRowsError(ValueError):
    """Two different rows for one key on one load date."""


def _materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: a reliable checkpoint into the shared checkpoint folder."""
    from fieldlake.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint()


def collapse_repeats(rows: DataFrame, spec: Scd2Spec, date_col: str = "load_date") -> DataFrame:
    """The distinct rows of each load date, materialized once for all that follows."""
    return _materialize(rows.select(*spec.value_cols, date_col).distinct())


def split_conflicts(distinct: DataFrame, spec: Scd2Spec, date_col: str = "load_date") -> tuple[DataFrame, DataFrame]:
    """Rows that are alone with their key and load date, and the conflicting others.

    Fails on the others unless the table sets them aside."""
    per_key = Window.partitionBy(*spec.keys, date_col)
    # Dealt by key alone, the rows are also in place for the versions of each key.
    counted = distinct.repartition(*spec.keys).withColumn("_rows", F.count(F.lit(1)).over(per_key))
    conflicting = counted.where("_rows > 1").drop("_rows")
    if not spec.set_aside:
        bad = conflicting.limit(1).collect()
        if bad:
            raise ConflictingRowsError(f"{spec.name}: two different rows for one key on one load date: {bad[0]}")
    return counted.where("_rows = 1").drop("_rows"), conflicting


def _changed(spec: Scd2Spec, w: Window) -> Column:
    diff = F.lit(False)
    for c in spec.tracked:
        diff = diff | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    return diff


def history_from_rows(rows: DataFrame, spec: Scd2Spec, date_col: str = "load_date") -> DataFrame:
    """Full history of collapsed, dated rows (one row per key and load date), without ids."""
    w = Window.partitionBy(*spec.keys).orderBy(date_col)
    starts = rows.withColumn("_first", F.lag(date_col).over(w).isNull()).withColumn("_chg", _changed(spec, w)) \
        .where(F.col("_first") | F.col("_chg"))
    nxt = F.lead(date_col).over(w)
    return starts.select(
        *spec.value_cols,
        F.col(date_col).alias("valid_from"),
        F.coalesce(nxt, F.lit(OPEN_END)).alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def assign_dense_ids(df: DataFrame, order_col: str, tiebreak: list[str], id_col: str = "id",
                     offset: int = 0, buckets: int = ID_BUCKETS) -> DataFrame:
    """Ids offset+1 .. offset+N, ordered by ``order_col``; order within one value is by
    hash bucket and then ``tiebreak``.  No step sorts all rows in one task."""
    b = df.withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in tiebreak]), F.lit(buckets)))
    cells = b.groupBy(order_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(order_col, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)) + F.lit(offset)).drop("_n")
    within = Window.partitionBy(order_col, "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in tiebreak])
    # Sorted by cell, the rows are numbered where they were joined; the cells, many thousands, are never broadcast.
    return (
        b.join(offsets.hint("merge"), [order_col, "_bucket"])
        .withColumn(id_col, (F.col("_off") + F.row_number().over(within)).cast("long"))
        .drop("_bucket", "_off")
    )


def with_ids(clean: DataFrame, spec: Scd2Spec, date_col: str = "load_date") -> DataFrame:
    """History with ids of rows without conflicts, every load date applied in order."""
    versions = history_from_rows(clean, spec, date_col)
    return assign_dense_ids(versions, "valid_from", list(spec.keys), spec.id_col).select(*spec.published())


def full_history(rows: DataFrame, spec: Scd2Spec, date_col: str = "load_date") -> DataFrame:
    """History with ids from an empty start; conflicting keys fail or are left out of their load date."""
    return with_ids(split_conflicts(collapse_repeats(rows, spec, date_col), spec, date_col)[0], spec, date_col)


# --- versioned storage --------------------------------------------------------------

MARKER = "_COMMITTED"
META = "_meta.json"


@dataclass
class StoreState:
    version: int = 0
    max_id: int = 0
    watermark: str | None = None  # latest applied load date (ISO)
    segments: list[int] = field(default_factory=list)  # versions holding closed rows
    inputs: list[int] = field(default_factory=list)  # versions holding applied input rows
    quarantines: list[int] = field(default_factory=list)  # versions holding rows set aside


class Scd2Store:
    """A versioned type-2 table on a shared file system path."""

    def __init__(self, spark: SparkSession, path: str, spec: Scd2Spec):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec

    # The marker and the small metadata file are written through the Hadoop
    # file system so any cluster storage works.
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf), jvm

    def _write_text(self, rel: str, text: str) -> None:
        fs, jvm = self._fs()
        out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{rel}"), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def _read_text(self, rel: str) -> str | None:
        fs, jvm = self._fs()
        p = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{rel}")
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def state(self) -> StoreState:
        """State of the latest complete version (version 0 when none exists)."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        best = 0
        if fs.exists(root):
            for st in fs.listStatus(root):
                name = st.getPath().getName()
                if name.startswith("v=") and name[2:].isdigit():
                    n = int(name[2:])
                    if n > best and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}/{MARKER}")):
                        best = n
        if best == 0:
            return StoreState()
        meta = json.loads(self._read_text(f"v={best}/{META}") or "{}")
        return StoreState(best, meta.get("max_id", 0), meta.get("watermark"), meta.get("segments", []),
                          meta.get("inputs", []), meta.get("quarantines", []))

    def read(self) -> DataFrame | None:
        """All versions of the latest complete table version, or None before the first."""
        st = self.state()
        if st.version == 0:
            return None
        current = self.spark.read.parquet(f"{self.path}/v={st.version}/current")
        parts = [current]
        for seg in st.segments:
            parts.append(self.spark.read.parquet(f"{self.path}/v={seg}/closed"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*self.spec.published())

    def quarantine(self) -> DataFrame | None:
        """Rows set aside, with their load dates; None for a table that sets nothing aside or is new."""
        st = self.state()
        if not (self.spec.set_aside and st.quarantines):
            return None
        return self.spark.read.parquet(*[f"{self.path}/v={n}/quarantine" for n in st.quarantines])

    def applied(self, state: StoreState, since: dt.date | None = None) -> DataFrame:
        """Input rows of the complete versions, read only from `since` on."""
        rows = self.spark.read.parquet(f"{self.path}/applied").where(F.col("version").isin(state.inputs))
        return (rows if since is None else rows.where(F.col("applied_date") >= F.lit(since))).drop("version", "applied_date")

    def merge(self, rows: DataFrame, date_col: str = "load_date") -> StoreState:
        """Apply rows not applied before; a replayed or empty input leaves the table as it is.

        Applied rows are kept by load date, and only dates at hand are read again.  Load
        dates later than the latest applied one extend the current versions; an earlier one
        rebuilds the history from all applied rows, with new ids, as if every date had come in
        order.  Keys set aside on a date go to the quarantine and keep their history."""
        spec = self.spec
        st = self.state()
        batch = collapse_repeats(rows, spec, date_col)
        first, latest = batch.agg(F.min(date_col), F.max(date_col)).first()
        if latest is None:
            return st
        applied_until = dt.date.fromisoformat(st.watermark) if st.watermark else None
        late = applied_until is not None and first <= applied_until
        if late:
            batch = _materialize(batch.subtract(self.applied(st, first).select(*batch.columns)))
            first, latest = batch.agg(F.min(date_col), F.max(date_col)).first()
            if latest is None:
                return st
            late = first <= applied_until
        n = st.version + 1
        batch.withColumn("version", F.lit(n)).withColumn("applied_date", F.col(date_col)).hint(
            "rebalance", "applied_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "version", "applied_date").parquet(f"{self.path}/applied")
        if late:
            batch = self.applied(st).select(*batch.columns).unionByName(batch)
        batch, conflicting = split_conflicts(batch, spec, date_col)
        if spec.set_aside:
            conflicting.write.mode("overwrite").parquet(f"{self.path}/v={n}/quarantine")
        if late:
            everything = _materialize(with_ids(batch, spec, date_col))
            return self._publish(everything, StoreState(n, 0, max(latest, applied_until).isoformat(), [n], [*st.inputs, n], [n]))
        if st.version:
            cur = self.spark.read.parquet(f"{self.path}/v={st.version}/current")
            seeds = cur.select(*spec.value_cols, F.col("valid_from").alias(date_col), spec.id_col,
                               F.lit(True).alias("_seed"))
        else:
            seeds = None
        fresh = batch.withColumn(spec.id_col, F.lit(None).cast("long")).withColumn("_seed", F.lit(False))
        combined = fresh if seeds is None else seeds.unionByName(fresh)
        w = Window.partitionBy(*spec.keys).orderBy(date_col)
        starts = combined.withColumn("_first", F.lag(date_col).over(w).isNull()).withColumn(
            "_chg", _changed(spec, w)).where(F.col("_seed") | F.col("_first") | F.col("_chg"))
        nxt = F.lead(date_col).over(w)
        versions = starts.select(
            *spec.value_cols, spec.id_col, "_seed",
            F.col(date_col).alias("valid_from"),
            F.coalesce(nxt, F.lit(OPEN_END)).alias("valid_to"),
            nxt.isNull().alias("is_current"),
        )
        versions = _materialize(versions)
        new_ids = assign_dense_ids(versions.where(~F.col("_seed")).drop(spec.id_col), "valid_from",
                                   list(spec.keys), spec.id_col, offset=st.max_id)
        kept = versions.where(F.col("_seed"))
        allv = kept.drop("_seed").unionByName(new_ids.drop("_seed")).select(*spec.published())
        allv = _materialize(allv)
        return self._publish(allv, StoreState(n, st.max_id, latest.isoformat(), [*st.segments, n], [*st.inputs, n],
                                             [*st.quarantines, n]))

    def _publish(self, history: DataFrame, state: StoreState) -> StoreState:
        """Write a version's current and closed rows, then its metadata and the marker."""
        vdir = f"{self.path}/v={state.version}"
        history.where("is_current").write.mode("overwrite").parquet(f"{vdir}/current")
        history.where(~F.col("is_current")).write.mode("overwrite").parquet(f"{vdir}/closed")
        state.max_id = max(state.max_id, history.agg(F.max(self.spec.id_col)).first()[0] or 0)
        self._write_text(f"v={state.version}/{META}", json.dumps({
            "max_id": state.max_id, "watermark": state.watermark, "segments": state.segments, "inputs": state.inputs,
            "quarantines": state.quarantines,
        }))
        self._write_text(f"v={state.version}/{MARKER}", "")
        return state


def as_of(history: DataFrame, when: dt.date) -> DataFrame:
    """The version of each key that was valid on ``when``."""
    d = F.lit(when)
    return history.where((F.col("valid_from") <= d) & (d < F.col("valid_to")))


def change_log(history: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Each version that follows an earlier one of its key, with the tracked
    columns (in spec order) that differ null-safely from the previous version."""
    w = Window.partitionBy(*spec.keys).orderBy("valid_from")
    flagged = history
    for c in spec.tracked:
        flagged = flagged.withColumn(f"_prev_{c}", F.lag(c).over(w))
    flagged = flagged.withColumn("_has_prev", F.lag("valid_from").over(w).isNotNull())
    names = [F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in spec.tracked]
    return flagged.where("_has_prev").withColumn("changed", F.filter(F.array(*names), lambda x: x.isNotNull()))
