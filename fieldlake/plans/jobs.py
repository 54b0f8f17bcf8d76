"""Runnable jobs: each takes a session and the folder of input tables and
returns the job's result as a DataFrame.

Jobs that write (lake zones, warehouse tables) write into a fresh folder under
the session's shared checkpoint folder and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.operators import history as H
from fieldlake.plans import landing as L
from fieldlake.plans import warehouse as WH
from fieldlake.session import work_dir

AS_OF = dt.date(2024, 3, 1)


# --- landing to refined ---------------------------------------------------------------


def payrolls_landing_to_refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate monthly payroll crawls on their club count and write the typed payroll dataset."""
    return L.run(L.prepare_payrolls(spark, tables_dir), work_dir(spark, "payrolls"))


def transfers_landing_to_refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate monthly transfer crawls and write the typed transfer-balance dataset."""
    return L.run(L.prepare_transfers(spark, tables_dir), work_dir(spark, "transfers"))


def salaries_landing_to_refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate monthly salary crawls and write the typed contract dataset."""
    return L.run(L.prepare_salaries(spark, tables_dir), work_dir(spark, "salaries"))


def player_overall_landing_to_refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate, change-detect, clean and type player appearance and goal statistics."""
    return L.run(L.prepare_player_overall(spark, tables_dir), work_dir(spark, "player_overall"))


def player_attacking_landing_to_refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate, change-detect, clean and type shot- and goal-creation statistics."""
    return L.run(L.prepare_player_attacking(spark, tables_dir), work_dir(spark, "player_attacking"))


def player_defending_landing_to_refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate, change-detect, clean and type defensive statistics."""
    return L.run(L.prepare_player_defending(spark, tables_dir), work_dir(spark, "player_defending"))


def team_landing_to_refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the statistics site's league table with the standings feed."""
    return L.run(L.prepare_team(spark, tables_dir), work_dir(spark, "team"))


def news_landing_to_refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep articles never seen before in their feed and write them typed."""
    return L.run(L.prepare_news(spark, tables_dir), work_dir(spark, "news"))


def league_landing_to_refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record each league and season once from changed, complete standings documents."""
    return L.run_league(L.prepare_standings(spark, tables_dir), work_dir(spark, "league"))


def season_landing_to_refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season labels and bounds from the written standings documents."""
    return L.run_season(L.prepare_standings(spark, tables_dir), work_dir(spark, "season"))


# --- warehouse ----------------------------------------------------------------------------


def _versioned(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    rows = WH.refined_rows(spark, tables_dir, table)
    return WH.merge_into_store(spark, work_dir(spark, "core"), table, rows)


def core_club_info_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of each club's league record."""
    return _versioned(spark, tables_dir, "club_info")


def core_club_transfer_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of each club's transfer balance."""
    return _versioned(spark, tables_dir, "club_transfer")


def core_club_expense_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of each club's wage bill."""
    return _versioned(spark, tables_dir, "club_expense")


def core_player_info_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of each player's season statistics."""
    return _versioned(spark, tables_dir, "player_info")


def core_player_attacking_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of each player's chance-creation statistics."""
    return _versioned(spark, tables_dir, "player_attacking_fact")


def core_player_defending_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of each player's defensive statistics."""
    return _versioned(spark, tables_dir, "player_defending_fact")


def core_player_salary_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of each player's contract."""
    return _versioned(spark, tables_dir, "player_salary")


def core_season_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each season label once, with the bounds known when it first appears."""
    return WH.load_season(spark, work_dir(spark, "core"), L.prepare_standings(spark, tables_dir))


def core_leagues_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each league and season once, with a surrogate id."""
    return WH.load_leagues(spark, work_dir(spark, "core"), L.prepare_standings(spark, tables_dir))


def core_news_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each article once, keyed by URL, with a surrogate id."""
    return WH.load_news(spark, work_dir(spark, "core"), L.prepare_news(spark, tables_dir))


def staging_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lake, then stage the latest refined partition of each dataset."""
    lake = work_dir(spark, "lake")
    WH.write_lake(spark, tables_dir, lake)
    return WH.staging_summary(spark, WH.stage(spark, lake))


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lake, then bring an empty warehouse up to date with all of it."""
    lake = work_dir(spark, "lake")
    WH.write_lake(spark, tables_dir, lake)
    return WH.refresh(spark, lake, f"{lake}/core")


# --- history views ------------------------------------------------------------------------


def club_history_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every club's league record as it stood on the reporting date."""
    h = WH.history(spark, tables_dir, "club_info")
    return H.as_of(h, AS_OF).select("club_name", "season", "league", "point", "position", "manager",
                                    "playedGames", "valid_from")


def player_history_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player's cumulative statistics as they stood on the reporting date."""
    h = WH.history(spark, tables_dir, "player_info")
    return H.as_of(h, AS_OF).select("club_name", "player_name", "season", "match_played", "minutes", "goal",
                                    "assist", "xG", "xAG", "valid_from")


def club_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of a club's tracked record with the columns that changed."""
    h = WH.history(spark, tables_dir, "club_info")
    log = H.change_log(h, WH.CLUB_INFO)
    return log.select("club_name", "season", F.col("valid_from").alias("change_date"), "changed",
                      F.col("_prev_point").alias("old_point"), F.col("point").alias("new_point"))


def player_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of a player's tracked statistics with the columns that changed."""
    h = WH.history(spark, tables_dir, "player_info")
    log = H.change_log(h, WH.PLAYER_INFO)
    return log.select("club_name", "player_name", "season", F.col("valid_from").alias("change_date"), "changed",
                      (F.col("goal") - F.col("_prev_goal")).cast("int").alias("goal_delta"))


def players_current_at_two_clubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player names current at more than one club in the same season."""
    h = WH.history(spark, tables_dir, "player_info").where("is_current")
    g = h.groupBy("player_name", "season").agg(F.array_sort(F.collect_set("club_name")).alias("clubs"))
    return g.withColumn("club_count", F.size("clubs").cast("int")).where(F.col("club_count") >= 2)


def _finance_names(spark: SparkSession, tables_dir: str, df: DataFrame) -> DataFrame:
    from fieldlake.sources import tables as TB

    return TB.map_alias(df, "club_name", TB.alias_lookup(spark, tables_dir, "finance"))


def club_season_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per club and season: standing, transfer balance and wage bill."""
    h = WH.histories(spark, tables_dir, ["club_info", "club_transfer", "club_expense"])
    info = h["club_info"].where("is_current").select(
        "club_name", "season", F.col("league").alias("l1"), "point", "position", "manager")
    tr = _finance_names(spark, tables_dir, h["club_transfer"].where("is_current")).select(
        "club_name", "season", F.col("league").alias("l2"), "income", "expense", "balance")
    ex = _finance_names(spark, tables_dir, h["club_expense"].where("is_current")).select(
        "club_name", "season", F.col("league").alias("l3"), "gross_year", "currency")
    j = info.join(tr, ["club_name", "season"], "full").join(ex, ["club_name", "season"], "full")
    return j.select("club_name", "season", F.coalesce("l1", "l2", "l3").alias("league"), "point", "position",
                    "manager", "income", "expense", "balance", "gross_year", "currency")


def player_season_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per current player version with attacking, defending and salary figures."""
    keys = ["club_name", "player_name", "season"]
    h = WH.histories(spark, tables_dir, ["player_info", "player_attacking_fact", "player_defending_fact",
                                         "player_salary"])
    info = h["player_info"].where("is_current").select(*keys, "match_played", "minutes", "goal", "xG")
    att = h["player_attacking_fact"].where("is_current").select(*keys, "sca", "gca")
    dfn = h["player_defending_fact"].where("is_current").select(*keys, "tkl", "interception")
    sal = _finance_names(spark, tables_dir, h["player_salary"].where("is_current")).select(*keys, "gross_year")
    j = info.join(att, keys, "left").join(dfn, keys, "left").join(sal, keys, "left")
    return j.select(*keys, "match_played", "minutes", "goal", "xG", "sca", "gca", "tkl", "interception",
                    "gross_year")


def history_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History laws per versioned table: one current version per key, no
    overlapping versions, dense unique ids."""
    from pyspark.sql import Window

    names = {
        "club_info": "core_club_info_scd2", "club_transfer": "core_club_transfer_scd2",
        "club_expense": "core_club_expense_scd2", "player_info": "core_player_info_scd2",
        "player_attacking_fact": "core_player_attacking_scd2",
        "player_defending_fact": "core_player_defending_scd2", "player_salary": "core_player_salary_scd2",
    }
    rows = []
    built = WH.histories(spark, tables_dir, list(WH.VERSIONED))
    for table, (spec, _) in WH.VERSIONED.items():
        h = built[table]
        keys = list(spec.keys)
        per_key = h.groupBy(*keys).agg(F.sum(F.col("is_current").cast("int")).alias("cur"))
        # Versions of a key sorted by start overlap exactly when one starts before
        # the previous one ends; counting those neighbours counts overlapping pairs
        # for well-formed histories without pairing every version with every other.
        w = Window.partitionBy(*keys).orderBy("valid_from", "valid_to")
        ov = h.withColumn("_max_prev_end", F.max("valid_to").over(w.rowsBetween(Window.unboundedPreceding, -1))) \
            .where(F.col("_max_prev_end") > F.col("valid_from"))
        stats = h.agg(F.count(F.lit(1)).alias("versions"), F.count_distinct(spec.id_col).alias("ids"),
                      F.max(spec.id_col).alias("max_id")).first()
        kstats = per_key.agg(F.count(F.lit(1)).alias("keys"),
                             F.sum((F.col("cur") != 1).cast("long")).alias("bad_current")).first()
        overlaps = ov.count()
        versions = stats["versions"]
        id_problems = versions - stats["ids"] + (1 if (stats["max_id"] or 0) != versions else 0)
        row = (names[table], versions, kstats["keys"], kstats["bad_current"] or 0, overlaps, id_problems)
        rows.append(row)
    return spark.createDataFrame(rows, "table_name string, versions bigint, keys bigint, bad_current bigint, "
                                       "overlaps bigint, id_problems bigint")
