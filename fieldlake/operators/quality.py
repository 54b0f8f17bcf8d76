"""Completeness gates: a verdict per landing batch.

A gate accepts or rejects a whole batch (one crawl of one league and season).
Every gate returns a verdict table ``(batch, expected, actual, passed)``; rows
are admitted by a semi-join on the passing batches, so the decision never
travels through the driver.  All groups are gated in one aggregate with
map-side partial aggregation, so a very large batch costs one partial
aggregate per task rather than one hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_with_null(c: str) -> Column:
    """Distinct values of a column, NULL counted as one more value."""
    return (F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).cast("int")


def batch_verdicts(
    rows: DataFrame,
    club_col: str,
    expectations: DataFrame,
    batch_col: str = "crawl_id",
    required_columns: list[str] | None = None,
) -> DataFrame:
    """Club-count verdict per batch.

    ``actual`` is the number of distinct clubs (NULL counts as one); the batch
    passes when no club count is expected or the counts are equal, and, when
    ``required_columns`` is given, every one of them holds a value somewhere in
    the batch (an older file variant that lacks a field fails).
    """
    aggs = [
        F.min(F.struct("fetched_at", "league_folder", "season_folder")).alias("_first"),
        distinct_with_null(club_col).alias("actual"),
    ]
    if required_columns:
        present = [(F.sum(f"_has_{c}") > 0) for c in required_columns]
        all_present = present[0]
        for p in present[1:]:
            all_present = all_present & p
        aggs.append(all_present.alias("columns_present"))
        # Crawls are reduced to their clubs first: only counts are kept for each row.
        rows = rows.groupBy(batch_col, "fetched_at", "league_folder", "season_folder", club_col).agg(
            *[F.count(F.col(c)).alias(f"_has_{c}") for c in required_columns])
    else:
        rows = rows.select(batch_col, "fetched_at", "league_folder", "season_folder", club_col).distinct()
    # A batch is one crawl id's rows; its folders and date are those of its
    # earliest row, so a stray row under another folder stays in its batch.
    per_batch = rows.groupBy(batch_col).agg(*aggs).select(
        batch_col, "actual", *(["columns_present"] if required_columns else []),
        F.col("_first.fetched_at").alias("fetched_at"), F.col("_first.league_folder").alias("league_folder"),
        F.col("_first.season_folder").alias("season_folder"))
    joined = per_batch.join(
        expectations.select("league_folder", "season_folder", "expected"),
        ["league_folder", "season_folder"],
        "left",
    )
    passed = F.col("expected").isNull() | (F.col("expected") == F.col("actual"))
    if required_columns:
        passed = passed & F.col("columns_present")
    return joined.select(
        F.col(batch_col).alias("batch_id"),
        "league_folder",
        "season_folder",
        "fetched_at",
        F.to_date("fetched_at").alias("batch_date"),
        F.col("expected").cast("int").alias("expected"),
        F.col("actual").cast("int").alias("actual"),
        passed.alias("passed"),
    )


def total_rows(standings: Column) -> Column:
    """Rows of every ``TOTAL`` table of a standings array (repeats kept)."""
    totals = F.filter(F.coalesce(standings, F.array()), lambda s: s["type"] == "TOTAL")
    return F.flatten(F.transform(totals, lambda s: F.coalesce(s["table"], F.array())))


def document_verdicts(docs: DataFrame, expectations_by_year: DataFrame) -> DataFrame:
    """Club-count verdict per standings document: TOTAL table rows, repeats
    included, against the expected club count of its league and season year."""
    counted = docs.select(
        F.col("doc_id").alias("batch_id"),
        "league_folder",
        F.col("filters.season").alias("season_year"),
        "fetched_at",
        F.to_date("fetched_at").alias("batch_date"),
        F.size(total_rows(F.col("standings"))).cast("int").alias("actual"),
    )
    joined = counted.join(expectations_by_year, ["league_folder", "season_year"], "left")
    return joined.select(
        "batch_id",
        "league_folder",
        "season_year",
        "season_folder",
        "season_label",
        "league_name",
        "fetched_at",
        "batch_date",
        F.col("expected").cast("int").alias("expected"),
        "actual",
        (F.col("expected").isNull() | (F.col("expected") == F.col("actual"))).alias("passed"),
    )


def expectations_by_season_year(expectations: DataFrame) -> DataFrame:
    """Expectations keyed by the first year of the season (``"2024"`` for 2024-2025)."""
    return expectations.select(
        "league_folder",
        F.substring("season_label", 1, 4).alias("season_year"),
        "season_folder",
        "season_label",
        "league_name",
        "expected",
    ).dropDuplicates(["league_folder", "season_year"])
