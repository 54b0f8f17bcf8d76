"""Warehouse: staging from the refined zone, append-only loads and versioned tables.

Seven tables keep type-2 history of the refined datasets; three (season,
leagues, news) append unseen keys only, with dense surrogate ids.  Each
function here builds on ``landing.prepare_*`` so the warehouse and the lake
agree on what was written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldlake.functions import values as V
from fieldlake.operators import history as H
from fieldlake.plans import landing as L
from fieldlake.sources import zones as Z

CLUB_INFO = H.Scd2Spec(
    "club_info",
    set_aside=True,
    keys=("club_name", "season"),
    tracked=("point", "position", "manager", "playedGames", "won", "draw", "lost", "goalDifference",
             "goalsFor", "goalsAgainst"),
    carried=("league",),
    columns=("club_name", "league", "manager", "season", "point", "position", "playedGames", "won", "draw",
             "lost", "goalDifference", "goalsFor", "goalsAgainst"),
)
CLUB_TRANSFER = H.Scd2Spec(
    "club_transfer",
    keys=("club_name", "season"),
    tracked=("income", "expense", "balance", "currency"),
    carried=("league",),
    columns=("club_name", "league", "season", "income", "expense", "balance", "currency"),
)
CLUB_EXPENSE = H.Scd2Spec(
    "club_expense",
    keys=("club_name", "season"),
    tracked=("gross_week", "gross_year", "keeper", "defense", "midfield", "forward", "currency"),
    carried=("league",),
    columns=("club_name", "league", "season", "gross_week", "gross_year", "keeper", "defense", "midfield",
             "forward", "currency"),
)
PLAYER_INFO = H.Scd2Spec(
    "player_info",
    set_aside=True,
    keys=("club_name", "player_name", "season"),
    tracked=("match_played", "minutes", "goal", "assist", "xG", "xAG"),
    carried=("age", "nationality", "position"),
    columns=("club_name", "player_name", "nationality", "position", "season", "match_played", "age", "minutes",
             "goal", "assist", "xG", "xAG"),
)
PLAYER_ATTACKING = H.Scd2Spec(
    "player_attacking_fact",
    keys=("club_name", "player_name", "season"),
    tracked=("sca", "sca90", "gca", "gca90", "passlive"),
    columns=("club_name", "player_name", "season", "sca", "sca90", "gca", "gca90", "passlive"),
)
PLAYER_DEFENDING = H.Scd2Spec(
    "player_defending_fact",
    keys=("club_name", "player_name", "season"),
    tracked=("tkl", "tklWon", "tkl_pct", "interception", "blocks", "errors"),
    columns=("club_name", "player_name", "season", "tkl", "tklWon", "tkl_pct", "interception", "blocks",
             "errors"),
)
PLAYER_SALARY = H.Scd2Spec(
    "player_salary",
    keys=("club_name", "player_name", "season"),
    tracked=("gross_week", "gross_year", "signed", "expiration", "gross_remaining", "release_clause", "currency"),
    carried=("league",),
    columns=("player_name", "club_name", "league", "season", "gross_week", "gross_year", "signed", "expiration",
             "gross_remaining", "release_clause", "currency"),
)

# Versioned table -> the refined feed it is loaded from.
VERSIONED = {
    "club_info": (CLUB_INFO, L.prepare_team),
    "club_transfer": (CLUB_TRANSFER, L.prepare_transfers),
    "club_expense": (CLUB_EXPENSE, L.prepare_payrolls),
    "player_info": (PLAYER_INFO, L.prepare_player_overall),
    "player_attacking_fact": (PLAYER_ATTACKING, L.prepare_player_attacking),
    "player_defending_fact": (PLAYER_DEFENDING, L.prepare_player_defending),
    "player_salary": (PLAYER_SALARY, L.prepare_salaries),
}


def dated(refined: DataFrame) -> DataFrame:
    """Refined rows with their load date as one column."""
    return refined.withColumn("load_date", V.date_from_parts())


def refined_rows(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The refined rows that feed a versioned table, with ``load_date``."""
    _, prep = VERSIONED[table]
    return dated(L.refined_frame(prep(spark, tables_dir)))


def history(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Full history of a versioned table from an empty start (nothing written)."""
    spec, _ = VERSIONED[table]
    return H.full_history(refined_rows(spark, tables_dir, table), spec)


def histories(spark: SparkSession, tables_dir: str, tables: list[str]) -> dict[str, DataFrame]:
    """Several full histories, built as concurrent jobs (each materializes its
    collapsed input once)."""
    out: dict[str, DataFrame] = {}

    def build(t: str) -> None:
        out[t] = history(spark, tables_dir, t)

    Z.run_concurrently(*[(lambda t=t: build(t)) for t in tables])
    return out


def merge_into_store(spark: SparkSession, store_path: str, table: str, rows: DataFrame) -> DataFrame:
    """Merge dated refined rows into a stored versioned table and read it back."""
    spec, _ = VERSIONED[table]
    store = H.Scd2Store(spark, f"{store_path}/{table}", spec)
    store.merge(rows)
    out = store.read()
    if out is None:
        return spark.createDataFrame([], _history_schema(spark, rows, spec))
    return out


def _history_schema(spark: SparkSession, rows: DataFrame, spec: H.Scd2Spec) -> T.StructType:
    types = {f.name: f.dataType for f in rows.schema.fields}
    fields = [T.StructField(spec.id_col, T.LongType())]
    fields += [T.StructField(c, types[c]) for c in spec.columns]
    fields += [T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType()),
               T.StructField("is_current", T.BooleanType())]
    return T.StructType(fields)


# --- append-only tables --------------------------------------------------------------


def append_unseen(spark: SparkSession, path: str, new_rows: DataFrame, keys: list[str], order_col: str,
                  id_col: str | None, columns: list[str], schema: T.StructType) -> DataFrame:
    """Append rows whose key the stored table lacks; new ids continue after the
    largest stored id, ordered by ``order_col``, which is stored as ``load_date``.
    Returns the stored table."""
    present = Z.read_parquet_or_empty(spark, path, schema)
    unseen = new_rows.join(present.select(*keys), keys, "left_anti")
    if id_col:
        max_id = present.agg(F.max(id_col)).first()[0] or 0
        unseen = H.assign_dense_ids(unseen, order_col, keys, id_col, offset=max_id)
    if not unseen.isEmpty():
        Z.append_parquet(unseen.select(*columns, F.col(order_col).alias("load_date")), path)
    return Z.read_parquet_or_empty(spark, path, schema).select(*columns)


SEASON_SCHEMA = T.StructType([
    T.StructField("season", T.StringType()), T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("end_date", T.TimestampNTZType()),
])
LEAGUE_SCHEMA = T.StructType([
    T.StructField("id_league", T.LongType()), T.StructField("area", T.StringType()),
    T.StructField("league_name", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("season", T.StringType()),
])
NEWS_SCHEMA = T.StructType([
    T.StructField("id_news", T.LongType()), T.StructField("headline", T.StringType()),
    T.StructField("categories", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("published", T.TimestampNTZType()),
])


def season_candidates(prepared: L.PreparedDocs) -> DataFrame:
    """One row per season label from the earliest load date that carries it."""
    b = L.season_bounds(prepared.docs)
    per_date = b.groupBy("season", "batch_date").agg(F.min("start").alias("s"), F.max("end").alias("e"))
    w = Window.partitionBy("season").orderBy("batch_date")
    first = per_date.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return first.select("season", V.midnight("s").alias("start_date"), V.midnight("e").alias("end_date"),
                        "batch_date")


def league_candidates(prepared: L.PreparedDocs) -> DataFrame:
    rows = L.league_rows(prepared)
    return rows.select(F.col("country").alias("area"), "league_name", "type", "season",
                       V.date_from_parts().alias("batch_date"))


def news_candidates(prepared: L.Prepared) -> DataFrame:
    """One row per URL from its earliest load date; among several rows the
    smallest headline (NULL last), then categories, then earliest publication."""
    r = dated(L.refined_frame(prepared))
    w = Window.partitionBy("url").orderBy(
        F.col("load_date"), F.col("headline").asc_nulls_last(), F.col("categories").asc_nulls_last(),
        F.col("published").asc_nulls_last())
    return r.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
        "headline", "categories", "url", "published", F.col("load_date").alias("batch_date"))


def load_season(spark: SparkSession, core: str, prepared: L.PreparedDocs) -> DataFrame:
    return append_unseen(spark, f"{core}/season", season_candidates(prepared), ["season"], "batch_date", None,
                         ["season", "start_date", "end_date"], SEASON_SCHEMA)


def load_leagues(spark: SparkSession, core: str, prepared: L.PreparedDocs) -> DataFrame:
    return append_unseen(spark, f"{core}/leagues", league_candidates(prepared), ["league_name", "season"],
                         "batch_date", "id_league", [f.name for f in LEAGUE_SCHEMA.fields], LEAGUE_SCHEMA)


def load_news(spark: SparkSession, core: str, prepared: L.Prepared) -> DataFrame:
    return append_unseen(spark, f"{core}/news", news_candidates(prepared), ["url"], "batch_date", "id_news",
                         [f.name for f in NEWS_SCHEMA.fields], NEWS_SCHEMA)


# --- staging and refresh ---------------------------------------------------------------

# Staging table -> (refined dataset path name, columns renamed to warehouse names).
STAGING = {
    "season": "season",
    "leagues": "league",
    "news": "news_rows",
    "club_info": "team_rows",
    "club_transfer": "transfer_rows",
    "club_expense": "payroll_rows",
    "player_info": "player_overall_rows",
    "player_attacking_fact": "player_attacking_rows",
    "player_defending_fact": "player_defending_rows",
    "player_salary": "salary_rows",
}
LEAGUE_RENAMES = {"country": "area"}


def write_lake(spark: SparkSession, tables_dir: str, lake: str) -> dict:
    """Run every landing feed into the lake; returns the prepared plans.

    Feeds are independent (the club table only needs the standings decisions),
    so each feed's preparation and writes run as concurrent jobs."""
    docs = L.prepare_standings(spark, tables_dir)
    makers = {
        "team_rows": lambda: L.prepare_team(spark, tables_dir, docs),
        "transfer_rows": lambda: L.prepare_transfers(spark, tables_dir),
        "payroll_rows": lambda: L.prepare_payrolls(spark, tables_dir),
        "salary_rows": lambda: L.prepare_salaries(spark, tables_dir),
        "player_overall_rows": lambda: L.prepare_player_overall(spark, tables_dir),
        "player_attacking_rows": lambda: L.prepare_player_attacking(spark, tables_dir),
        "player_defending_rows": lambda: L.prepare_player_defending(spark, tables_dir),
        "news_rows": lambda: L.prepare_news(spark, tables_dir),
    }
    preps: dict = {"standings": docs}

    def feed(name: str) -> None:
        p = makers[name]()
        L.write_zones(p, lake)
        preps[name] = p

    Z.run_concurrently(
        lambda: L.run_league(docs, lake),
        lambda: L.run_season(docs, lake),
        *[(lambda n=n: feed(n)) for n in makers],
    )
    return preps


def refined(spark: SparkSession, lake: str, table: str) -> DataFrame | None:
    """All refined rows of a warehouse table with their load date, or None before the first."""
    try:
        df = spark.read.parquet(f"{lake}/refined/{STAGING[table]}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if table == "leagues":
        df = df.withColumnsRenamed(LEAGUE_RENAMES)
    return df.withColumn("load_date", Z.partition_date())


def stage(spark: SparkSession, lake: str) -> dict[str, DataFrame | None]:
    """The latest refined partition of each dataset, renamed for the warehouse and
    registered as ``staging_<table>`` views.  A dataset with no partition is
    staged empty."""
    staged = {}
    for table in STAGING:
        df = refined(spark, lake, table)
        staged[table] = df if df is None else Z.newest_day(df)
        if df is not None:
            staged[table].createOrReplaceTempView(f"staging_{table}")
    return staged


def staging_summary(spark: SparkSession, staged: dict[str, DataFrame | None]) -> DataFrame:
    """One row per staging table: its row count and the staged load date."""
    parts = []
    for table, df in staged.items():
        if df is None:
            parts.append(spark.createDataFrame([(table, 0, None)], "table_name string, rows bigint, load_date date"))
        else:
            parts.append(df.groupBy().agg(F.count(F.lit(1)).alias("rows"), F.max("load_date").alias("load_date"))
                         .select(F.lit(table).alias("table_name"), "rows", "load_date"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh(spark: SparkSession, lake: str, core: str) -> DataFrame:
    """One warehouse refresh from the lake: append unseen seasons, leagues and news
    and merge the seven versioned tables, from every load date that a table has not
    applied yet, missed and late days included.  Tables without refined rows are
    skipped.  Returns a summary per table."""
    staged = {table: refined(spark, lake, table) for table in STAGING}
    summary = []
    s = staged.get("season")
    if s is not None and not s.isEmpty():
        w = Window.partitionBy("season").orderBy("load_date", "start_date", "end_date")
        cand = s.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
            "season", "start_date", "end_date", F.col("load_date").alias("batch_date"))
        out = append_unseen(spark, f"{core}/season", cand, ["season"], "batch_date", None,
                            ["season", "start_date", "end_date"], SEASON_SCHEMA)
        summary.append(("season", out.count()))
    lg = staged.get("leagues")
    if lg is not None and not lg.isEmpty():
        cand = lg.select("area", "league_name", "type", "season", F.col("load_date").alias("batch_date"))
        out = append_unseen(spark, f"{core}/leagues", cand, ["league_name", "season"], "batch_date", "id_league",
                            [f.name for f in LEAGUE_SCHEMA.fields], LEAGUE_SCHEMA)
        summary.append(("leagues", out.count()))
    nw = staged.get("news")
    if nw is not None and not nw.isEmpty():
        w = Window.partitionBy("url").orderBy("load_date", F.col("headline").asc_nulls_last(),
                                              F.col("categories").asc_nulls_last(), F.col("published"))
        cand = nw.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
            "headline", "categories", "url", "published", F.col("load_date").alias("batch_date"))
        out = append_unseen(spark, f"{core}/news", cand, ["url"], "batch_date", "id_news",
                            [f.name for f in NEWS_SCHEMA.fields], NEWS_SCHEMA)
        summary.append(("news", out.count()))
    for table, (spec, _) in VERSIONED.items():
        df = staged.get(table)
        if df is None or df.isEmpty():
            continue
        store = H.Scd2Store(spark, f"{core}/{table}", spec)
        store.merge(df)
        summary.append((table, store.read().count()))
    return spark.createDataFrame(summary, "table_name string, rows bigint")
