"""Questions about clubs and players answered from the warehouse's version histories.

Each question is a function of history rows, so it also runs on a stored warehouse
table, and a job of ``(spark, tables_dir)`` that builds the histories it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlake.plans import landing as L
from fieldlake.plans import warehouse as WH
from fieldlake.sources import tables as TB
from fieldlake.sources import zones as Z

PLAYER = ["player_name", "nationality", "season"]
PLAYER_AT_CLUB = ["club_name", "player_name", "season"]
COUNTS = ["match_played", "minutes", "goal", "assist"]
EXPECTED = ["xG", "xAG"]
NO_MANAGER = ["", "0", "Unknown"]


def moves(versions: DataFrame) -> DataFrame:
    """Changes of club within a season, a row for each date on which the club differs.

    A player's club on a date is the one joined last among those with a version that
    starts then, so the old club's final update does not hide a move; ties go to the
    greatest name.
    """
    joined = F.min("valid_from").over(Window.partitionBy(*PLAYER, "club_name"))
    clubs = versions.select(*PLAYER, "club_name", "valid_from", joined.alias("joined")).groupBy(*PLAYER, "valid_from").agg(
        F.max(F.struct("joined", "club_name"))["club_name"].alias("to_club"))
    seen = Window.partitionBy(*PLAYER).orderBy("valid_from")
    return clubs.select(
        *PLAYER, F.lag("to_club").over(seen).alias("from_club"), "to_club",
        F.lag("valid_from").over(seen).alias("last_seen"), F.col("valid_from").alias("first_seen"),
    ).where(F.col("last_seen").isNotNull() & ~F.col("from_club").eqNullSafe(F.col("to_club")))


def monthly_output(versions: DataFrame) -> DataFrame:
    """What each player added per club and calendar month to the season's running totals.

    A missing total counts as the last known one.  Corrections can make a month negative;
    the months of a season add up to its latest known totals.
    """
    so_far = Window.partitionBy(*PLAYER_AT_CLUB).orderBy("valid_from")
    known = versions.select(*PLAYER_AT_CLUB, "valid_from", *[
        F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.lit(0)).alias(c) for c in COUNTS + EXPECTED])
    gains = known.select(*PLAYER_AT_CLUB, F.trunc("valid_from", "month").alias("month"), *[
        (F.col(c) - F.lag(c, 1, 0).over(so_far)).alias(c) for c in COUNTS + EXPECTED])
    return gains.groupBy(*PLAYER_AT_CLUB, "month").agg(
        *[F.sum(c).cast("long").alias(c) for c in COUNTS], *[F.round(F.sum(c), 2).alias(c) for c in EXPECTED])


def spells(versions: DataFrame) -> DataFrame:
    """Unbroken spells of each club's managers, with the matches and points each one brought.

    Versions that name nobody are left out and do not end a spell.  Results between two
    crawls count for the later manager.
    """
    club = ["club_name", "season"]
    by_date = Window.partitionBy(*club).orderBy("valid_from")
    named = versions.where(F.col("manager").isNotNull() & ~F.col("manager").isin(NO_MANAGER))
    starts = F.when(F.col("manager").eqNullSafe(F.lag("manager").over(by_date)), 0).otherwise(1)
    numbered = named.select(*club, "manager", "valid_from", "playedGames", "point", starts.alias("start")).withColumn(
        "spell", F.sum("start").over(by_date))
    found = numbered.groupBy(*club, "spell", "manager").agg(
        F.min("valid_from").alias("first_seen"), F.max("valid_from").alias("last_seen"),
        F.max_by(F.struct("playedGames", "point"), "valid_from").alias("end"))
    in_order = Window.partitionBy(*club).orderBy("spell")
    found = found.select(
        *club, "manager", "first_seen", "last_seen",
        (F.col("end.playedGames") - F.lag("end.playedGames", 1, 0).over(in_order)).alias("matches"),
        (F.col("end.point") - F.lag("end.point", 1, 0).over(in_order)).alias("points"))
    return found.withColumn("points_per_match", F.when(F.col("matches") >= 1, F.col("points") / F.col("matches")))


def wage_efficiency(clubs: DataFrame, wages: DataFrame) -> DataFrame:
    """Points per million of yearly wage bill beside the median of the league and season.

    Takes current club and wage bill versions under the same club names.
    """
    bills = wages.select("club_name", "season", "gross_year", "currency")
    rows = clubs.select("club_name", "season", "league", "point").join(bills, ["club_name", "season"], "left")
    rows = rows.withColumn("points_per_million", F.when(
        F.col("gross_year") > 0, F.col("point") / (F.col("gross_year") / 1_000_000)))
    median = F.median("points_per_million").over(Window.partitionBy("league", "season"))
    return rows.withColumn("league_median", median)


def expiring(contracts: DataFrame, players: DataFrame) -> DataFrame:
    """Contracts that end within a year of the latest load date, with the player's season so far.

    `contracts` holds one load date of each league, `players` current versions, both
    under the same club names.
    """
    as_of = F.lit(contracts.agg(F.max("load_date")).first()[0]).cast("date")
    ending = contracts.where(F.col("expiration").between(as_of, F.add_months(as_of, 12)))
    output = players.select(*PLAYER_AT_CLUB, "minutes", "goal", "assist")
    return ending.join(output, PLAYER_AT_CLUB, "left").select(
        "player_name", "club_name", "season", "expiration", F.date_diff("expiration", as_of).alias("days_left"),
        "gross_year", "release_clause", "currency", "minutes", "goal", "assist")


def _canonical(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    """Finance rows under the statistics feed's club names."""
    return TB.map_alias(rows, "club_name", TB.alias_lookup(spark, tables_dir, "finance"))


def player_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose club changed between two statistics crawls of one season."""
    return moves(WH.history(spark, tables_dir, "player_info"))


def player_monthly_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches, minutes, goals and assists that each player added per month."""
    return monthly_output(WH.history(spark, tables_dir, "player_info"))


def manager_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each manager's spells with the matches and points they brought."""
    return spells(WH.history(spark, tables_dir, "club_info"))


def club_wage_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points that each club won per million of its yearly wage bill."""
    found = WH.histories(spark, tables_dir, ["club_info", "club_expense"])
    wages = _canonical(spark, tables_dir, found["club_expense"].where("is_current"))
    return wage_efficiency(found["club_info"].where("is_current"), wages)


def expiring_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose contracts end within a year: a shortlist for recruitment."""
    salaries = Z.latest_partition(L.refined_frame(L.prepare_salaries(spark, tables_dir)), ["league"]).distinct()
    players = WH.history(spark, tables_dir, "player_info").where("is_current")
    return expiring(_canonical(spark, tables_dir, WH.dated(salaries)), players)


def season_comparison(current: DataFrame) -> DataFrame:
    """Each club's record beside its previous season's in the same league.

    Both seasons must have rows in the league; seasons not written like ``2023-2024`` are
    left out, and clubs without a league count as one league."""
    record = ["position", "point"]
    rows = current.where(F.col("season").rlike(r"^[0-9]{4}-[0-9]{4}$")).select("league", "season", "club_name", *record)
    years = F.transform(F.split("season", "-"), lambda y: F.lpad((y.cast("int") + 1).cast("string"), 4, "0"))
    # Every season is listed twice: as itself, and as the one before the next.
    listed = rows.withColumn("now", F.lit(True)).unionAll(
        rows.withColumn("season", F.array_join(years, "-")).withColumn("now", F.lit(False)))
    value = lambda c, now: F.max(F.when(F.col("now") == now, F.col(c)))
    clubs = listed.groupBy("league", "season", "club_name").agg(
        F.max("now").alias("later"), F.max(~F.col("now")).alias("earlier"), *[value(c, True).alias(c) for c in record],
        *[value(c, False).alias(f"previous_{c}") for c in record])
    league = Window.partitionBy("league", "season")
    both = clubs.withColumn("_both", F.max("later").over(league) & F.max("earlier").over(league)).where("_both")
    status = F.when(~F.col("earlier"), "new").when(~F.col("later"), "left").otherwise("stayed")
    return both.select("league", "season", "club_name", status.alias("status"), "position", "previous_position", "point",
                       "previous_point", (F.col("point") - F.col("previous_point")).alias("point_change"))


def club_season_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who rose, fell, joined or left against the previous season, for every league."""
    return season_comparison(WH.history(spark, tables_dir, "club_info").where("is_current"))


RESULTS = {"playedGames": "matches", "won": "won", "draw": "draw", "lost": "lost", "goalsFor": "goals_for",
           "goalsAgainst": "goals_against"}


def results(documents: DataFrame) -> DataFrame:
    """What changed in each club's home and away table rows from one standings document to the next.

    A missing value counts as the last known one, or 0.  A document that lists a club twice
    with different values is passed over for that club.  Corrections can make a change
    negative; a club's changes add up to its latest values."""
    series = ["league_folder", "season", "venue", "club_id"]
    tables = documents.select("doc_id", "fetched_at", "league_folder", F.col("filters.season").alias("season"), F.explode("standings").alias("s"))
    rows = tables.where(F.col("s.type").isin("HOME", "AWAY")).select(
        "doc_id", "fetched_at", "league_folder", "season", F.col("s.type").alias("venue"), F.explode("s.table").alias("r"),
    ).where(F.col("r.team.id").isNotNull())
    values = F.struct(*[F.col(f"r.{c}").alias(n) for c, n in RESULTS.items()])
    listed = rows.select("doc_id", "fetched_at", *series[:3], F.col("r.team.id").alias("club_id"), F.col("r.team.name").alias("club_name"),
                         values.alias("v")).groupBy("doc_id", "fetched_at", *series).agg(
        F.min("club_name").alias("club_name"), F.min("v").alias("v"), F.max("v").alias("_other"))
    listed = listed.where(F.col("v").eqNullSafe(F.col("_other")))
    order = Window.partitionBy(*series).orderBy("fetched_at", "doc_id")
    known = listed.select("*", F.lag("fetched_at").over(order).alias("before"), *[
        F.coalesce(F.last(f"v.{n}", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias(f"_{n}")
        for n in RESULTS.values()])
    changes = known.select("doc_id", *series, "club_name", F.to_date("before").alias("previous_date"), F.to_date("fetched_at").alias("fetch_date"),
                           *[(F.col(f"_{n}") - F.coalesce(F.lag(f"_{n}").over(order), F.lit(0))).alias(n) for n in RESULTS.values()])
    return changes.where(F.exists(F.array(*RESULTS.values()), lambda x: x != 0))


def club_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home and away results of every club, read from the changes between standings documents."""
    return results(TB.read_table(spark, tables_dir, "standings_docs"))
