"""Readers for the landing tables and the small configuration tables.

Landing tables are read with Parquet column pruning and predicate pushdown;
the configuration tables (competitions, club aliases) are tiny and are joined
by broadcast only after their size has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Landing tables with one row per scraped record; each carries its crawl context.
CRAWL_CONTEXT = ["crawl_id", "fetched_at", "league_folder", "season_folder"]

# Scraped columns per landing table, in file order (everything after the crawl context).
SCRAPED_COLUMNS = {
    "team_rows": ["team_name", "rank", "point", "manager", "season"],
    "player_overall_rows": ["team_name", "player_name", "match_played", "nationality", "minutes", "position",
                            "age", "goal", "assist", "xG", "xAG", "season"],
    "player_attacking_rows": ["team_name", "player_name", "SCA", "SCA90", "GCA", "GCA90", "passlive", "season"],
    "player_defending_rows": ["team_name", "player_name", "tkl", "tklWon", "tkl_pct", "interception", "blocks",
                              "errors", "season"],
    "payroll_rows": ["team", "league", "gross_w", "gross_y", "gross_keeper", "gross_defense", "gross_midfield",
                     "gross_forward", "season"],
    "transfer_rows": ["team", "league", "incomes", "expense", "balance", "season"],
    "salary_rows": ["player_name", "team", "league", "gross_w", "gross_y", "signed", "expiration",
                    "gross_remaining", "release_clause", "season"],
}

# Largest configuration table that is broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def small_table(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a configuration table for broadcast after checking its row count.

    Above the limit the table is returned unmarked, and the planner falls back
    to a shuffle join.
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def competitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League and season configuration: folders, names, expected club counts."""
    return read_table(spark, tables_dir, "competitions")


def expectations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(league_folder, season_folder) -> expected, league_name, season_label, currency``."""
    comp = competitions(spark, tables_dir)
    df = comp.select(
        F.col("landing_folder").alias("league_folder"),
        "season_folder",
        F.col("expected_clubs").alias("expected"),
        F.col("canonical_name").alias("league_name"),
        "season_label",
        "currency",
        "news_slug",
        "lake_folder",
    ).dropDuplicates(["league_folder", "season_folder"])
    return small_table(df)


def alias_lookup(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """``alias -> canonical`` for one feed, keeping only aliases with exactly one
    canonical name; ambiguous or unknown names keep their own spelling."""
    aliases = read_table(spark, tables_dir, "club_aliases").where(F.col("feed") == feed)
    resolved = (
        aliases.groupBy("alias")
        .agg(F.count_distinct("canonical_name").alias("n"), F.min("canonical_name").alias("canonical"))
        .where(F.col("n") == 1)
        .select("alias", "canonical")
    )
    return small_table(resolved)


def map_alias(df: DataFrame, column: str, lookup: DataFrame, out: str | None = None) -> DataFrame:
    """Replace ``column`` by its canonical name where the lookup resolves it."""
    out = out or column
    joined = df.join(lookup, df[column] == lookup["alias"], "left")
    return joined.withColumn(out, F.coalesce(F.col("canonical"), F.col(column))).drop("alias", "canonical")
