"""Landing to refined: gate, detect change, clean and type each feed's batches.

A batch is one crawl of one league and season (one ``crawl_id``), dated by the
day it was fetched.  Every feed follows the same plan:

    landing rows -> verdict per batch (club-count gate)
                 -> change detection against the latest written batch (statistics feeds)
                 -> rows of written batches -> clean, fill, type
                 -> raw zone (JSON Lines) / trusted zone (JSON Lines) / refined zone (Parquet)

``prepare_*`` functions build the plan as lazy DataFrames (nothing is written),
so downstream jobs can reuse the refined rows; ``run_*`` functions write the
three zones and the verdicts and return the refined dataset as stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlake.functions import values as V
from fieldlake.operators import changes, cleaning, quality
from fieldlake.session import materialize
from fieldlake.sources import tables as TB
from fieldlake.sources import zones as Z


class EarlierBatches(Protocol):
    """What a run for chosen dates knows of the lake before them."""

    def rows(self, landing: DataFrame) -> DataFrame:
        """Landing rows that can belong to batches of the chosen dates."""

    def chosen(self, verdicts: DataFrame) -> DataFrame:
        """The batches that were fetched on the chosen dates."""

    def last_written(self, passing: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The latest batch written before the chosen dates in each league and season of
        `passing`, and its fingerprints."""

    def seen_articles(self) -> DataFrame:
        """``(news_slug, url_hash)`` of every article written before the chosen dates."""

    def last_documents(self) -> DataFrame:
        """The latest standings document of each league, season and group written before."""


@dataclass
class Prepared:
    """A feed's plan: batch verdicts, the written batches and the refined rows."""

    name: str
    verdicts: DataFrame  # one row per batch: batch_id, folders, batch_date, expected, actual, passed
    written: DataFrame  # one row per written batch: batch_id, folders, batch_date, fetched_at
    raw: DataFrame  # landing rows of written batches, with year, month, day
    refined: DataFrame  # refined rows with year, month, day
    partition_cols: tuple[str, ...] = ("league_folder", "season_folder", "year", "month", "day")
    fingerprints: DataFrame | None = None  # (batch_id, fp) of passing batches, where changes are detected


def _with_date_parts(df: DataFrame, date_col: str = "batch_date") -> DataFrame:
    return df.withColumns(V.date_parts(F.col(date_col)))


def _fill_text(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit("0")).otherwise(c)


def _fill_blank(c: Column) -> Column:
    """As `_fill_text`, and text of white space only counts as empty too."""
    return F.when(c.isNull() | c.rlike(r"^[\s\u00A0]*$"), F.lit("0")).otherwise(c)


def _batch_meta(verdicts: DataFrame, expectations: DataFrame) -> DataFrame:
    """Batch context joined with the league's canonical name and season label."""
    return verdicts.join(
        expectations.select("league_folder", "season_folder", "league_name", "season_label"),
        ["league_folder", "season_folder"],
        "left",
    ).withColumn("season_label", F.coalesce(F.col("season_label"), V.label_from_folder("season_folder")))


def _accepted_rows(rows: DataFrame, written: DataFrame) -> DataFrame:
    """Landing rows of written batches, with the batch context attached.

    The batches are broadcast, never the rows: these can be few bytes on disk and many in memory."""
    meta = TB.small_table(written.select(
        F.col("batch_id").alias("crawl_id"), "league_folder", "season_folder", "batch_date", "league_name",
        "season_label",
    ))
    return rows.drop("league_folder", "season_folder").join(meta, "crawl_id")


def _fingerprints(rows: DataFrame, verdicts: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct row fingerprints of each passing batch."""
    passing = verdicts.where("passed").select(F.col("batch_id").alias("crawl_id"))
    return rows.join(passing, "crawl_id", "left_semi").select(
        F.col("crawl_id").alias("batch_id"), V.row_fingerprint(*columns).alias("fp")).distinct()


def _change_detected(verdicts: DataFrame, fingerprints: DataFrame,
                     earlier: EarlierBatches | None = None) -> DataFrame:
    """Passing batches that differ from the latest written batch of their league and season."""
    passing = verdicts.where("passed")
    group, order = ["league_folder", "season_folder"], ["batch_date", "fetched_at", "batch_id"]
    batches, fps = passing.select(*group, *order), fingerprints
    if earlier:
        last, last_fps = earlier.last_written(passing)
        batches, fps = batches.unionByName(last.select(*group, *order)), fps.unionByName(last_fps.select("batch_id", "fp"))
    fps = fps.persist()
    decided = changes.resolve_written(batches, fps, group, order)
    fps.unpersist()  # the decisions are checkpointed and no longer read the fingerprints
    return passing.join(decided.where("written").select("batch_id"), "batch_id", "left_semi")


def _prepare_rows(spark, tables_dir, table, club_col, change_cols, required, clean,
                  earlier: EarlierBatches | None = None) -> Prepared:
    rows = TB.read_table(spark, tables_dir, table)
    if earlier:
        rows = earlier.rows(rows)
    exp = TB.expectations(spark, tables_dir)
    verdicts = quality.batch_verdicts(
        rows, club_col, exp, required_columns=TB.SCRAPED_COLUMNS[table] if required else None)
    verdicts = materialize(earlier.chosen(verdicts) if earlier else verdicts)
    fps = _fingerprints(rows, verdicts, change_cols) if change_cols else None
    written = _change_detected(verdicts, fps, earlier) if change_cols else verdicts.where("passed")
    written = materialize(_batch_meta(written, exp))
    accepted = _accepted_rows(rows, written)
    raw = _with_date_parts(accepted).drop("batch_date", "league_name", "season_label")
    refined = _with_date_parts(clean(accepted))
    return Prepared(table, verdicts, written, raw, refined, fingerprints=fps)


# --- finance feeds -------------------------------------------------------------


def _clean_payrolls(a: DataFrame) -> DataFrame:
    m = V.money_or_zero_when_blank
    return a.select(
        "crawl_id", "league_folder", "season_folder", "batch_date",
        _fill_text(F.col("team")).alias("club_name"),
        F.col("league_name").alias("league"),
        F.coalesce(F.col("season"), F.col("season_label")).alias("season"),
        m("gross_w").alias("gross_week"),
        m("gross_y").alias("gross_year"),
        m("gross_keeper").alias("keeper"),
        m("gross_defense").alias("defense"),
        m("gross_midfield").alias("midfield"),
        m("gross_forward").alias("forward"),
        V.currency_of("gross_y").alias("currency"),
    )


def _clean_transfers(a: DataFrame) -> DataFrame:
    m = V.money_or_zero_when_blank
    return a.select(
        "crawl_id", "league_folder", "season_folder", "batch_date",
        F.col("team").alias("club_name"),
        F.col("league_name").alias("league"),
        F.coalesce(F.col("season"), F.col("season_label")).alias("season"),
        m("incomes").alias("income"),
        m("expense").alias("expense"),
        m("balance").alias("balance"),
        V.currency_of("balance").alias("currency"),
    )


def _clean_salaries(a: DataFrame) -> DataFrame:
    m = V.money_or_zero
    return a.select(
        "crawl_id", "league_folder", "season_folder", "batch_date",
        _fill_blank(F.col("player_name")).alias("player_name"),
        _fill_blank(F.col("team")).alias("club_name"),
        F.col("league_name").alias("league"),
        F.coalesce(F.col("season"), F.col("season_label")).alias("season"),
        m("gross_w").alias("gross_week"),
        m("gross_y").alias("gross_year"),
        V.contract_date("signed").alias("signed"),
        V.contract_date("expiration").alias("expiration"),
        m("gross_remaining").alias("gross_remaining"),
        m("release_clause").alias("release_clause"),
        V.currency_of("gross_y").alias("currency"),
    )


def prepare_payrolls(spark: SparkSession, tables_dir: str, earlier: EarlierBatches | None = None) -> Prepared:
    return _prepare_rows(spark, tables_dir, "payroll_rows", "team", None, False, _clean_payrolls, earlier)


def prepare_transfers(spark: SparkSession, tables_dir: str, earlier: EarlierBatches | None = None) -> Prepared:
    return _prepare_rows(spark, tables_dir, "transfer_rows", "team", None, False, _clean_transfers, earlier)


def prepare_salaries(spark: SparkSession, tables_dir: str, earlier: EarlierBatches | None = None) -> Prepared:
    return _prepare_rows(spark, tables_dir, "salary_rows", "team", None, False, _clean_salaries, earlier)


# --- statistics feeds ------------------------------------------------------------


def _int(c: Column) -> Column:
    return _fill_text(c).try_cast("int")


def _double(c: Column) -> Column:
    return _fill_text(c).try_cast("double")


def _clean_player_overall(a: DataFrame) -> DataFrame:
    a = cleaning.drop_header_rows(a, "player_name")
    return a.select(
        "crawl_id", "league_folder", "season_folder", "batch_date",
        _fill_text(F.col("team_name")).alias("club_name"),
        F.col("player_name"),
        _fill_text(V.nationality_code("nationality")).alias("nationality"),
        _fill_text(F.col("position")).alias("position"),
        _fill_text(F.col("season")).alias("season"),
        _int(F.col("match_played")).alias("match_played"),
        _int(V.age_years_text("age")).alias("age"),
        _int(V.grouped_int_text("minutes")).alias("minutes"),
        _int(F.col("goal")).alias("goal"),
        _int(F.col("assist")).alias("assist"),
        _double(F.col("xG")).alias("xG"),
        _double(F.col("xAG")).alias("xAG"),
    )


def _clean_player_attacking(a: DataFrame) -> DataFrame:
    a = cleaning.drop_header_rows(a, "player_name")
    return a.select(
        "crawl_id", "league_folder", "season_folder", "batch_date",
        _fill_text(F.col("team_name")).alias("club_name"),
        F.col("player_name"),
        _fill_text(F.col("season")).alias("season"),
        _double(F.col("SCA")).alias("sca"),
        _double(F.col("SCA90")).alias("sca90"),
        _double(F.col("GCA")).alias("gca"),
        _double(F.col("GCA90")).alias("gca90"),
        _int(F.col("passlive")).alias("passlive"),
    )


def _clean_player_defending(a: DataFrame) -> DataFrame:
    a = cleaning.drop_header_rows(a, "player_name")
    return a.select(
        "crawl_id", "league_folder", "season_folder", "batch_date",
        _fill_text(F.col("team_name")).alias("club_name"),
        F.col("player_name"),
        _fill_text(F.col("season")).alias("season"),
        _int(F.col("tkl")).alias("tkl"),
        _int(F.col("tklWon")).alias("tklWon"),
        _double(F.col("tkl_pct")).alias("tkl_pct"),
        _int(F.col("interception")).alias("interception"),
        _int(F.col("blocks")).alias("blocks"),
        _int(F.col("errors")).alias("errors"),
    )


def _player_change_cols(table: str, exclude: tuple[str, ...] = ()) -> list[str]:
    return [c for c in TB.SCRAPED_COLUMNS[table] if c not in exclude]


def prepare_player_overall(spark: SparkSession, tables_dir: str, earlier: EarlierBatches | None = None) -> Prepared:
    cols = _player_change_cols("player_overall_rows", exclude=("age",))
    return _prepare_rows(spark, tables_dir, "player_overall_rows", "team_name", cols, True, _clean_player_overall, earlier)


def prepare_player_attacking(spark: SparkSession, tables_dir: str, earlier: EarlierBatches | None = None) -> Prepared:
    cols = _player_change_cols("player_attacking_rows")
    return _prepare_rows(spark, tables_dir, "player_attacking_rows", "team_name", cols, True, _clean_player_attacking, earlier)


def prepare_player_defending(spark: SparkSession, tables_dir: str, earlier: EarlierBatches | None = None) -> Prepared:
    cols = _player_change_cols("player_defending_rows")
    return _prepare_rows(spark, tables_dir, "player_defending_rows", "team_name", cols, True, _clean_player_defending, earlier)


# --- news ----------------------------------------------------------------------


def prepare_news(spark: SparkSession, tables_dir: str, earlier: EarlierBatches | None = None) -> Prepared:
    """Articles never seen before in their feed, typed."""
    raw_rows = TB.read_table(spark, tables_dir, "news_rows")
    if earlier:
        raw_rows = earlier.rows(raw_rows)
    batches = raw_rows.groupBy(F.col("crawl_id").alias("batch_id")).agg(
        F.min(F.struct("fetched_at", "news_slug")).alias("_first")
    ).select("batch_id", F.col("_first.fetched_at").alias("fetched_at"), F.col("_first.news_slug").alias("news_slug"),
             F.to_date(F.col("_first.fetched_at")).alias("batch_date"))
    if earlier:
        batches = earlier.chosen(batches)
    rows = raw_rows.drop("news_slug").join(
        batches.select(F.col("batch_id").alias("crawl_id"), "news_slug", "batch_date"), "crawl_id")
    fresh = changes.new_rows_only(rows, ["url"], ["news_slug"], "batch_date")
    if earlier:
        fresh = fresh.withColumn("url_hash", V.key_hash("url")).join(
            earlier.seen_articles(), ["news_slug", "url_hash"], "left_anti").drop("url_hash")
    verdicts = batches.select(
        "batch_id", F.col("news_slug").alias("league_folder"), F.lit(None).cast("string").alias("season_folder"),
        "fetched_at", "batch_date", F.lit(None).cast("int").alias("expected"),
        F.lit(None).cast("int").alias("actual"), F.lit(True).alias("passed"),
    )
    written = verdicts.join(fresh.select(F.col("crawl_id").alias("batch_id")), "batch_id", "left_semi")
    raw = _with_date_parts(fresh).drop("batch_date")
    refined = _with_date_parts(fresh.select(
        "crawl_id", "news_slug", "batch_date",
        _fill_text(F.col("headline")).alias("headline"),
        V.published_midnight("published").alias("published"),
        "url",
        V.join_categories("categories").alias("categories"),
    ))
    return Prepared("news_rows", verdicts, written, raw, refined, ("news_slug", "year", "month", "day"))


# --- standings -------------------------------------------------------------------


@dataclass
class PreparedDocs:
    verdicts: DataFrame  # per document: batch_id, league_folder, season_year, ..., passed
    written: DataFrame  # written documents: doc_id, league_folder, season_year, season_folder, group_name, batch_date
    docs: DataFrame  # written documents' full rows with batch columns


def doc_group(standings: Column) -> Column:
    """The group of a document's first TOTAL entry, NULL if it has none."""
    totals = F.filter(F.coalesce(standings, F.array()), lambda s: s["type"] == "TOTAL")
    return F.get(totals, 0)["group"]


def prepare_standings(spark: SparkSession, tables_dir: str, earlier: EarlierBatches | None = None) -> PreparedDocs:
    """Standings documents that pass the club-count gate and changed since the
    latest written document of their league, season and group."""
    docs = TB.read_table(spark, tables_dir, "standings_docs")
    if earlier:
        docs = earlier.rows(docs)
    exp = quality.expectations_by_season_year(TB.expectations(spark, tables_dir))
    verdicts = quality.document_verdicts(docs, exp)
    verdicts = materialize(earlier.chosen(verdicts) if earlier else verdicts)
    rows = F.array_sort(F.transform(quality.total_rows(F.col("standings")), lambda r: F.to_json(r)))
    table = F.sha2(F.to_json(F.struct(F.col("season.currentMatchday").alias("matchday"), rows.alias("rows"))), 256)
    passing = verdicts.where("passed").join(
        docs.select(F.col("doc_id").alias("batch_id"), doc_group(F.col("standings")).alias("group_name"), table.alias("table")).hint("merge"),
        "batch_id",
    )
    group = ["league_folder", "season_year", "group_name"]
    compared = passing.select(*group, "batch_date", "fetched_at", "batch_id", "table")
    if earlier:
        compared = compared.unionByName(earlier.last_documents().select(
            *group, "batch_date", "fetched_at", F.col("doc_id").alias("batch_id"), "table"))
    decided = changes.changed_documents(compared, group, "table")
    written = materialize(passing.join(decided, "batch_id", "left_semi").select(
        F.col("batch_id").alias("doc_id"), "league_folder", "season_year", "season_folder", "season_label",
        "league_name", "group_name", "batch_date", "fetched_at", "table",
    ))
    # Documents are many times larger in memory than on disk: never broadcast them.
    written_docs = docs.drop("league_folder", "fetched_at").hint("merge").join(written, "doc_id")
    return PreparedDocs(verdicts, written, written_docs)


def league_rows(prepared: PreparedDocs) -> DataFrame:
    """One row per (league name, season) from its earliest written document."""
    d = prepared.docs.select(
        _fill_text(F.col("area.name")).alias("country"),
        _fill_text(F.col("competition.name")).alias("league_name"),
        _fill_text(F.col("competition.type")).alias("type"),
        _fill_text(F.coalesce(F.col("season_label"), F.col("season_year"))).alias("season"),
        "batch_date", "fetched_at", "doc_id",
    )
    w = Window.partitionBy("league_name", "season").orderBy("batch_date", "fetched_at", "doc_id")
    first = d.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return _with_date_parts(first).select("country", "league_name", "type", "season", "year", "month", "day", "doc_id")


def season_bounds(docs: DataFrame, *also: str) -> DataFrame:
    """Label and readable bounds of each written document."""
    return docs.select(
        *also,
        V.season_label("season.startDate", "season.endDate").alias("season"),
        V.iso_date("season.startDate").alias("start"),
        V.iso_date("season.endDate").alias("end"),
        "batch_date",
    )


def season_rows(bounds: DataFrame) -> DataFrame:
    """One row per season label: earliest start and latest end, at midnight."""
    return bounds.groupBy("season").agg(
        V.midnight(F.min("start")).alias("start_date"), V.midnight(F.max("end")).alias("end_date")
    )


# --- reconciled club table -----------------------------------------------------------


def _clean_team(a: DataFrame) -> DataFrame:
    return a.select(
        "crawl_id", "league_folder", "season_folder", "batch_date", "league_name", "season_label",
        F.coalesce("team_name", F.lit("0")).alias("team_name"),
        F.coalesce("manager", F.lit("0")).alias("manager"),
        _int(F.col("point")).alias("point"),
        _int(F.col("rank")).alias("position"),
    )


STANDING_MEASURES = ["playedGames", "won", "draw", "lost", "goalsFor", "goalsAgainst", "goalDifference"]


def _with_earlier_documents(spark: SparkSession, tables_dir: str, standings: PreparedDocs,
                            earlier: EarlierBatches) -> PreparedDocs:
    """The chosen dates' documents and, for each group, the latest one before them."""
    last = materialize(earlier.last_documents())
    since = last.agg(F.min("fetched_at")).first()[0]
    content = TB.read_table(spark, tables_dir, "standings_docs").where(F.col("fetched_at") >= F.lit(since)).join(
        last.select("doc_id"), "doc_id", "left_semi").select("doc_id", "standings")
    columns = ["doc_id", "league_folder", "season_folder", "group_name", "batch_date", "fetched_at"]
    return PreparedDocs(standings.verdicts, standings.written.select(*columns).unionByName(last.select(*columns)),
                        standings.docs.select("doc_id", "standings").unionByName(content))


def prepare_team(spark: SparkSession, tables_dir: str, standings: PreparedDocs | None = None,
                 earlier: EarlierBatches | None = None) -> Prepared:
    """The statistics site's league table reconciled with the standings feed.

    Each written team batch is fully outer joined, on club name, with the TOTAL
    rows of every group's latest written standings document of its league and
    season up to the batch date, for groups naming one of the batch's clubs.
    The as-of lookup is a union of batch and document events ordered by date
    with ``last(..., ignorenulls)``, so no batch is paired with every document.
    """
    standings = standings or prepare_standings(spark, tables_dir, earlier)
    rows = TB.read_table(spark, tables_dir, "team_rows")
    if earlier:
        standings, rows = _with_earlier_documents(spark, tables_dir, standings, earlier), earlier.rows(rows)
    exp = TB.expectations(spark, tables_dir)
    verdicts = quality.batch_verdicts(rows, "team_name", exp)
    verdicts = materialize(earlier.chosen(verdicts) if earlier else verdicts)
    fps = _fingerprints(rows, verdicts, ["team_name", "rank", "point"])
    written = materialize(_batch_meta(_change_detected(verdicts, fps, earlier), exp))
    accepted = _accepted_rows(rows, written)
    team = _clean_team(accepted)

    docs = standings.written.select("doc_id", "league_folder", "season_folder", "group_name", "batch_date", "fetched_at")
    groups = docs.select("league_folder", "season_folder", "group_name").distinct()
    batch_events = written.select(
        F.col("batch_id").alias("crawl_id"), "league_folder", "season_folder", "batch_date"
    ).join(groups, ["league_folder", "season_folder"]).select(
        "league_folder", "season_folder", "group_name", "batch_date",
        F.lit(None).cast(docs.schema["fetched_at"].dataType).alias("fetched_at"), F.lit(1).alias("kind"), "crawl_id",
        F.lit(None).cast("long").alias("doc_id"),
    )
    doc_events = docs.select(
        "league_folder", "season_folder", "group_name", "batch_date", "fetched_at",
        F.lit(0).alias("kind"), F.lit(None).cast("long").alias("crawl_id"), "doc_id",
    )
    w = Window.partitionBy("league_folder", "season_folder", "group_name").orderBy("batch_date", "kind", "fetched_at", "doc_id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    asof = batch_events.unionByName(doc_events).withColumn(
        "latest_doc", F.last("doc_id", ignorenulls=True).over(w)
    ).where((F.col("kind") == 1) & F.col("latest_doc").isNotNull()).select("crawl_id", F.col("latest_doc").alias("doc_id"))
    asof = materialize(asof)

    lookup = TB.alias_lookup(spark, tables_dir, "standings")
    doc_rows = standings.docs.select(
        "doc_id", F.explode(quality.total_rows(F.col("standings"))).alias("r")
    ).select(
        "doc_id", F.col("r.team.shortName").alias("short_name"),
        *[F.col(f"r.{m}").try_cast("int").alias(m) for m in STANDING_MEASURES],
    )
    doc_rows = TB.map_alias(doc_rows, "short_name", lookup, "club_name").drop("short_name")
    per_batch = asof.join(doc_rows, "doc_id")
    names = team.select("crawl_id", F.col("team_name").alias("club_name"))
    naming = per_batch.join(names, ["crawl_id", "club_name"], "left_semi").select("crawl_id", "doc_id").distinct()
    standing_side = materialize(per_batch.join(naming, ["crawl_id", "doc_id"], "left_semi").drop("doc_id"))

    t = team.withColumnRenamed("team_name", "club_name")
    ctx = TB.small_table(written.select(F.col("batch_id").alias("crawl_id"), "league_folder", "season_folder", "batch_date",
                                        "league_name", "season_label"))
    joined = t.drop("league_folder", "season_folder", "batch_date", "league_name", "season_label").join(
        standing_side, ["crawl_id", "club_name"], "full"
    ).join(ctx, "crawl_id")
    refined = _with_date_parts(joined.select(
        "crawl_id", "league_folder", "season_folder", "batch_date",
        "club_name",
        F.col("league_name").alias("league"),
        F.col("season_label").alias("season"),
        "manager", "point", "position", *STANDING_MEASURES,
    ))
    raw = _with_date_parts(accepted).drop("batch_date", "league_name", "season_label")
    return Prepared("team_rows", verdicts, written, raw, refined, fingerprints=fps)


# --- writing -------------------------------------------------------------------------

REFINED_COLUMNS = {
    "payroll_rows": ["club_name", "league", "season", "gross_week", "gross_year", "keeper", "defense",
                     "midfield", "forward", "currency"],
    "transfer_rows": ["club_name", "league", "season", "income", "expense", "balance", "currency"],
    "salary_rows": ["player_name", "club_name", "league", "season", "gross_week", "gross_year", "signed",
                    "expiration", "gross_remaining", "release_clause", "currency"],
    "player_overall_rows": ["club_name", "player_name", "nationality", "position", "season", "match_played",
                            "age", "minutes", "goal", "assist", "xG", "xAG"],
    "player_attacking_rows": ["club_name", "player_name", "season", "sca", "sca90", "gca", "gca90", "passlive"],
    "player_defending_rows": ["club_name", "player_name", "season", "tkl", "tklWon", "tkl_pct",
                              "interception", "blocks", "errors"],
    "team_rows": ["club_name", "league", "season", "manager", "point", "position", *STANDING_MEASURES],
    "news_rows": ["headline", "published", "url", "categories"],
}


def refined_frame(p: Prepared) -> DataFrame:
    """The refined rows in their published column order, with date parts."""
    return p.refined.select(*REFINED_COLUMNS[p.name], *Z.DATE_PARTS)


def write_verdicts(verdicts: DataFrame, path: str) -> None:
    """Verdicts per batch, replacing only the batch dates being written."""
    Z.write_refined(verdicts, path, ["batch_date"])


def write_zones(p: Prepared, lake: str) -> str:
    """Write raw, trusted and refined zones plus the verdicts; returns the refined path."""
    parts = list(p.partition_cols)
    trusted = p.refined.select(*[c for c in parts if c not in Z.DATE_PARTS], *REFINED_COLUMNS[p.name], *Z.DATE_PARTS)
    refined_path = f"{lake}/refined/{p.name}"
    Z.run_concurrently(
        lambda: Z.write_zone_json(p.raw, f"{lake}/raw/{p.name}", parts),
        lambda: Z.write_zone_json(trusted, f"{lake}/trusted/{p.name}", parts),
        lambda: Z.write_refined(refined_frame(p), refined_path),
        lambda: write_verdicts(p.verdicts, f"{lake}/verdicts/{p.name}"),
    )
    return refined_path


def run(p: Prepared, lake: str) -> DataFrame:
    """Write a prepared feed and return its refined dataset as stored."""
    path = write_zones(p, lake)
    return Z.read_parquet_or_empty(p.refined.sparkSession, path, refined_frame(p).schema)


def write_documents(prepared: PreparedDocs, lake: str) -> None:
    """Write accepted documents to the raw and trusted zones, and the verdicts."""
    raw = _with_date_parts(prepared.docs).drop("season_label", "league_name", "batch_date", "group_name",
                                               "season_year", "season_folder", "table")
    raw_write = lambda: Z.write_zone_json(raw, f"{lake}/raw/standings_docs", ["league_folder", *Z.DATE_PARTS])
    trusted = _with_date_parts(prepared.docs.select(
        "doc_id", "league_folder", "group_name", "season_year", "batch_date",
        F.col("area.name").alias("country"), F.col("competition.name").alias("league_name"),
        F.col("competition.type").alias("type"), F.col("season.startDate").alias("start_date"),
        F.col("season.endDate").alias("end_date"), F.col("season.currentMatchday").alias("current_matchday"),
    ))
    Z.run_concurrently(
        raw_write,
        lambda: Z.write_zone_json(trusted.drop("batch_date"), f"{lake}/trusted/standings_docs",
                                  ["league_folder", *Z.DATE_PARTS]),
        lambda: write_verdicts(prepared.verdicts, f"{lake}/verdicts/standings_docs"),
    )


def run_league(prepared: PreparedDocs, lake: str) -> DataFrame:
    """Write accepted documents to raw and trusted zones, and each league and season
    to the refined zone only when it has no partition there yet."""
    spark = prepared.docs.sparkSession
    write_documents(prepared, lake)
    path = f"{lake}/refined/league"
    rows = league_rows(prepared).drop("doc_id")
    present = Z.read_parquet_or_empty(spark, path, rows.schema)
    new = rows.join(present.select("league_name", "season"), ["league_name", "season"], "left_anti")
    Z.append_parquet(new, path, Z.DATE_PARTS)
    return Z.read_parquet_or_empty(spark, path, rows.schema)


def dated_season_rows(prepared: PreparedDocs) -> DataFrame:
    """The season rows under the date of the run: the latest written document's date."""
    run_date = prepared.written.agg(F.max("batch_date")).first()[0]
    return season_rows(season_bounds(prepared.docs)).withColumns(V.date_parts(F.lit(run_date).cast("date")))


def run_season(prepared: PreparedDocs, lake: str) -> DataFrame:
    """Replace the run date's refined season partition."""
    rows = dated_season_rows(prepared)
    path = f"{lake}/refined/season"
    Z.write_refined(rows, path)
    return Z.read_parquet_or_empty(rows.sparkSession, path, rows.schema).select("season", "start_date", "end_date")


# --- SQL stating the expected result (DuckDB, tables registered as views by name) ------


def _money_sql(c: str, blank_is_zero: bool, unreadable_is_zero: bool) -> str:
    text = f"trim(regexp_replace(\"{c}\", '[€£,]', '', 'g'))"
    readable = f"regexp_full_match({text}, '-?[0-9]+(\\.[0-9]+)?')"
    other = "0.0" if unreadable_is_zero else "NULL"
    blank = f"WHEN \"{c}\" IS NULL OR trim(\"{c}\") = '' THEN 0.0 " if blank_is_zero else ""
    return f"CASE {blank}WHEN {readable} THEN CAST({text} AS DOUBLE) ELSE {other} END"


def _gated_sql(table: str) -> str:
    return f"""WITH b0 AS (
  SELECT crawl_id, min({{'t': fetched_at, 'l': league_folder, 's': season_folder}}) AS f,
         count(DISTINCT team) + max(CASE WHEN team IS NULL THEN 1 ELSE 0 END) AS actual
  FROM {table} GROUP BY crawl_id),
b AS (SELECT crawl_id, f.l AS league_folder, f.s AS season_folder, CAST(f.t AS DATE) AS d, actual FROM b0),
ok AS (
  SELECT b.*, c.canonical_name,
         coalesce(c.season_label, '20' || substr(b.season_folder, 1, 2) || '-20' || substr(b.season_folder, 4, 2)) AS label
  FROM b LEFT JOIN competitions c ON c.landing_folder = b.league_folder AND c.season_folder = b.season_folder
  WHERE c.expected_clubs IS NULL OR c.expected_clubs = b.actual)"""


def _currency_sql(c: str) -> str:
    return f"CASE WHEN contains(\"{c}\", '€') THEN '€' WHEN contains(\"{c}\", '£') THEN '£' END"


_DATE_PARTS_SQL = "CAST(year(ok.d) AS INTEGER) AS year, CAST(month(ok.d) AS INTEGER) AS month, CAST(day(ok.d) AS INTEGER) AS day"

PAYROLLS_LANDING_TO_REFINED_SQL = _gated_sql("payroll_rows") + f"""
SELECT CASE WHEN p.team IS NULL OR p.team = '' THEN '0' ELSE p.team END AS club_name, ok.canonical_name AS league,
       coalesce(p.season, ok.label) AS season,
       {_money_sql('gross_w', True, False)} AS gross_week, {_money_sql('gross_y', True, False)} AS gross_year,
       {_money_sql('gross_keeper', True, False)} AS keeper, {_money_sql('gross_defense', True, False)} AS defense,
       {_money_sql('gross_midfield', True, False)} AS midfield, {_money_sql('gross_forward', True, False)} AS forward,
       {_currency_sql('gross_y')} AS currency, {_DATE_PARTS_SQL}
FROM payroll_rows p JOIN ok USING (crawl_id)
"""

TRANSFERS_LANDING_TO_REFINED_SQL = _gated_sql("transfer_rows") + f"""
SELECT p.team AS club_name, ok.canonical_name AS league, coalesce(p.season, ok.label) AS season,
       {_money_sql('incomes', True, False)} AS income, {_money_sql('expense', True, False)} AS expense,
       {_money_sql('balance', True, False)} AS balance, {_currency_sql('balance')} AS currency, {_DATE_PARTS_SQL}
FROM transfer_rows p JOIN ok USING (crawl_id)
"""


def _contract_date_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(\"{c}\", '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{{1,2}}, [0-9]{{4}}') "
            f"THEN CAST(try_strptime(\"{c}\", '%b %d, %Y') AS DATE) END")


SALARIES_LANDING_TO_REFINED_SQL = _gated_sql("salary_rows") + f"""
SELECT CASE WHEN p.player_name IS NULL OR regexp_full_match(p.player_name, '[\\s\u00A0]*') THEN '0' ELSE p.player_name END AS player_name,
       CASE WHEN p.team IS NULL OR regexp_full_match(p.team, '[\\s\u00A0]*') THEN '0' ELSE p.team END AS club_name,
       ok.canonical_name AS league, coalesce(p.season, ok.label) AS season,
       {_money_sql('gross_w', False, True)} AS gross_week, {_money_sql('gross_y', False, True)} AS gross_year,
       {_contract_date_sql('signed')} AS signed, {_contract_date_sql('expiration')} AS expiration,
       {_money_sql('gross_remaining', False, True)} AS gross_remaining,
       {_money_sql('release_clause', False, True)} AS release_clause,
       {_currency_sql('gross_y')} AS currency, {_DATE_PARTS_SQL}
FROM salary_rows p JOIN ok USING (crawl_id)
"""

NEWS_LANDING_TO_REFINED_SQL = """
WITH b AS (SELECT crawl_id, min({'t': fetched_at, 's': news_slug}) AS f FROM news_rows GROUP BY crawl_id),
r AS (SELECT n.* EXCLUDE (news_slug), b.f.s AS news_slug, CAST(b.f.t AS DATE) AS d
      FROM news_rows n JOIN b USING (crawl_id)),
f AS (SELECT news_slug, url, min(d) AS fd FROM r GROUP BY ALL),
ok AS (SELECT r.* FROM r JOIN f USING (news_slug, url) WHERE r.d = f.fd)
SELECT CASE WHEN headline IS NULL OR headline = '' THEN '0' ELSE headline END AS headline,
       CASE WHEN regexp_full_match(substr(published, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(CAST(try_strptime(substr(published, 1, 10), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS published,
       url, array_to_string(list_filter(categories, lambda x: x IS NOT NULL), ',') AS categories,
       CAST(year(ok.d) AS INTEGER) AS year, CAST(month(ok.d) AS INTEGER) AS month, CAST(day(ok.d) AS INTEGER) AS day
FROM ok
"""
