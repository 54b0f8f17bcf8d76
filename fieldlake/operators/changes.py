"""Change detection between dated snapshots.

``resolve_written`` decides which passing batches are written: a batch is
skipped as unchanged when every fingerprint it holds occurs in the latest
earlier batch that was written for its group.  Whether a batch is written
depends on earlier decisions, so the decision is a chain.  It is resolved
without pairing every batch with every other one:

1. Each batch is compared with its immediate predecessor only.  Larger batches, and
   equally large ones with another hash over all fingerprints, cannot be contained
   in it; fingerprints are compared only for the others.  A batch contained in its
   predecessor is always skipped, because the predecessor is either written or
   itself contained in the written batch before it.
2. A batch not contained in its predecessor is written when that predecessor
   was written.  The rare remaining case, a predecessor that was skipped, needs
   one comparison with the written batch before it; those comparisons run as
   a small extra round, repeated until no decision changes.

Only batch metadata is iterated; row data is touched by distributed joins.
``new_rows_only`` keeps rows whose key never appeared in an earlier batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.sources.tables import small_table


def subset_of(fingerprints: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each ``(batch_id, ref_id)`` pair: are all fingerprints of the batch
    also fingerprints of the other batch?  ``fingerprints`` holds distinct
    ``(batch_id, fp)`` rows."""
    return compare_with(fingerprints, pairs).drop("superset")


def compare_with(fingerprints: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each ``(batch_id, ref_id)`` pair: ``subset`` (every fingerprint of the
    batch is in the other) and ``superset`` (every fingerprint of the
    other is in the batch).

    Both batches' fingerprints are listed under the pair and grouped, so that no
    task or driver has to hold the fingerprints of all batches."""
    sides = pairs.select("batch_id", F.explode(F.array(
        F.struct(F.col("batch_id").alias("holder"), F.lit(True).alias("own")),
        F.struct(F.col("ref_id").alias("holder"), F.lit(False).alias("own")))).alias("side")).select("batch_id", "side.*")
    # Fingerprints compress well, so their stored size is no measure for a broadcast.
    held = fingerprints.select(F.col("batch_id").alias("holder"), "fp").hint("merge").join(sides, "holder")
    found = held.groupBy("batch_id", "fp").agg(F.bool_or("own").alias("own"), F.bool_or(~F.col("own")).alias("other"))
    found = found.groupBy("batch_id").agg(F.bool_and("other").alias("subset"), F.bool_and("own").alias("superset"))
    return pairs.join(found, "batch_id", "left").select(
        "batch_id", "ref_id", *[F.coalesce(F.col(c), F.lit(True)).alias(c) for c in ("subset", "superset")])


def resolve_written(batches: DataFrame, fingerprints: DataFrame, group_cols: list[str],
                    order_cols: list[str]) -> DataFrame:
    """Decide which batches are written.

    ``batches`` has one row per passing batch with ``batch_id``, the group
    columns and the ordering columns; ``fingerprints`` has distinct
    ``(batch_id, fp)`` rows.  Returns ``(batch_id, written, unchanged_vs)``
    where ``unchanged_vs`` names the written batch a skipped batch matched.
    """
    spark = batches.sparkSession
    from fieldlake.session import shared_dir

    shared_dir(spark)
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    keep = list(dict.fromkeys(["batch_id", *group_cols, *order_cols]))
    contents = fingerprints.groupBy("batch_id").agg(F.count("*").alias("_size"), F.bit_xor(F.xxhash64("fp")).alias("_hash"))
    meta = batches.select(*keep).join(contents, "batch_id", "left").na.fill(0, ["_size", "_hash"])
    meta = meta.withColumns({"seq": F.row_number().over(w), "prev_id": F.lag("batch_id").over(w)})
    smaller = F.col("_size") < F.lag("_size").over(w)
    alike = (F.col("_size") == F.lag("_size").over(w)) & (F.col("_hash") == F.lag("_hash").over(w))
    meta = meta.withColumn("_compare", smaller | alike).drop("_size", "_hash").checkpoint()
    pairs = meta.where("_compare").select("batch_id", F.col("prev_id").alias("ref_id"))
    involved = small_table(pairs.select(F.explode(F.array("batch_id", "ref_id")).alias("batch_id")).distinct())
    in_prev = compare_with(fingerprints.join(involved, "batch_id", "left_semi"), pairs).select(
        "batch_id", F.col("subset").alias("in_prev"), (F.col("subset") & F.col("superset")).alias("eq_prev"))
    meta = meta.drop("_compare").join(in_prev, "batch_id", "left").na.fill(False, ["in_prev", "eq_prev"]).withColumn(
        "written", F.col("prev_id").isNull() | ~F.col("in_prev")
    ).withColumn("match_id", F.when(~F.col("written"), F.col("prev_id")))
    meta = meta.checkpoint()

    while True:  # each round settles at least one more batch of every chain
        # The written batch before each batch, under the current decisions.
        ordered = Window.partitionBy(*group_cols).orderBy("seq")
        before = ordered.rowsBetween(Window.unboundedPreceding, -1)
        upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
        # Skipped batches that are a strict subset of their predecessor, counted so far.
        strict = F.sum((~F.col("written") & ~F.coalesce(F.col("eq_prev"), F.lit(False))).cast("int")).over(upto)
        with_anchor = meta.withColumn(
            "anchor_id", F.last(F.when(F.col("written"), F.col("batch_id")), ignorenulls=True).over(before)
        ).withColumn("prev_written", F.lag("written").over(ordered)).withColumn("_strict", strict)
        anchor_strict = with_anchor.select(F.col("batch_id").alias("anchor_id"),
                                           F.col("_strict").alias("_anchor_strict"))
        with_anchor = with_anchor.withColumn("_prev_strict", F.lag("_strict").over(ordered)).join(
            anchor_strict, "anchor_id", "left")
        # A batch not contained in a skipped predecessor needs one direct comparison
        # with the written batch before it, unless every skipped batch since then
        # equals its predecessor (then the written batch holds the same rows as
        # the predecessor, and the batch is not contained in it either).
        residual = with_anchor.where(
            F.col("prev_id").isNotNull() & ~F.col("in_prev") & ~F.col("prev_written")
            & (F.col("_prev_strict") > F.col("_anchor_strict"))
        ).select("batch_id", F.col("anchor_id").alias("ref_id"))
        if residual.isEmpty():
            break
        tested = subset_of(fingerprints, residual)
        updated = with_anchor.join(tested, "batch_id", "left").select(
            *keep, "seq", "prev_id", "in_prev", "eq_prev",
            F.when(F.col("ref_id").isNotNull(), ~F.col("subset")).otherwise(
                F.col("prev_id").isNull() | ~F.col("in_prev")).alias("written"),
            F.when(F.col("ref_id").isNotNull() & F.col("subset"), F.col("ref_id"))
            .when(F.col("ref_id").isNull() & F.col("prev_id").isNotNull() & F.col("in_prev"), F.col("prev_id"))
            .alias("match_id"),
        ).checkpoint()
        changed = updated.alias("n").join(meta.alias("o"), "batch_id").where(
            F.col("n.written") != F.col("o.written")
        ).limit(1).count()
        meta = updated
        if changed == 0:
            break
    return meta.select("batch_id", "written", F.col("match_id").alias("unchanged_vs"))


def changed_documents(documents: DataFrame, group_cols: list[str], content: str) -> DataFrame:
    """``batch_id`` of the documents whose content differs from that of the latest
    written document of an earlier date in their group.

    A day leaves one of two contents behind: its last one or, when the day began with
    that very content, the last one that differs from it.  Which of the two follows
    from the day before: the choice stays fixed, is passed on or is turned round, so it
    is read off the latest fixed day and the number of turns since.  Documents are
    reduced to their days first, and only days are put in order within a group.
    """
    day = [*group_cols, "batch_date"]
    contents = documents.groupBy(*day, F.col(content).alias("_content")).agg(
        F.max(F.struct("fetched_at", "batch_id")).alias("_at"))
    latest_first = Window.partitionBy(*day).orderBy(F.desc("_at"), F.desc("_content"))
    days = contents.select(
        *day, F.col("_content").alias("_last"), F.lead("_content").over(latest_first).alias("_other"),
        F.lead(F.lit(True), 1, False).over(latest_first).alias("_two"), F.row_number().over(latest_first).alias("_rank"),
    ).where("_rank = 1")

    in_order = Window.partitionBy(*group_cols).orderBy("batch_date")
    # Is the other content left behind, if the day before left its last one, or its other one?
    after_last = F.col("_two") & F.lag("_last").over(in_order).eqNullSafe(F.col("_last"))
    after_other = F.when(F.lag("_two", 1, False).over(in_order),
                         F.col("_two") & F.lag("_other").over(in_order).eqNullSafe(F.col("_last"))).otherwise(after_last)
    days = days.withColumns({"_after_last": after_last, "_after_other": after_other})
    days = days.withColumn("_turns", F.sum((F.col("_after_last") & ~F.col("_after_other")).cast("int")).over(in_order))
    fixed = F.last(F.when(F.col("_after_last") == F.col("_after_other"), F.struct("_after_last", "_turns")), True).over(in_order)
    days = days.withColumn("_fixed", fixed)
    odd = (F.col("_turns") - F.col("_fixed._turns")) % 2 == 1
    days = days.withColumn("_left", F.when(F.col("_fixed._after_last") != odd, F.col("_other")).otherwise(F.col("_last")))
    before = days.select(*[F.col(c).alias(f"_{c}") for c in day], F.lag("_left").over(in_order).alias("_before"))
    same_day = [documents[c].eqNullSafe(before[f"_{c}"]) for c in day]
    return documents.join(before, same_day).where(~F.col(content).eqNullSafe(F.col("_before"))).select("batch_id")


def new_rows_only(rows: DataFrame, key_cols: list[str], scope_cols: list[str], date_col: str) -> DataFrame:
    """Rows whose key never occurs in the same scope on an earlier date.

    Computed as the first date of each ``(scope, key)`` followed by a filter, so
    every row is handled by one aggregate and one join rather than by a
    comparison with the whole history.
    """
    first = rows.groupBy(*scope_cols, *key_cols).agg(F.min(date_col).alias("_first_date"))
    return rows.join(first, [*scope_cols, *key_cols]).where(F.col(date_col) == F.col("_first_date")).drop("_first_date")
