"""Reports over the landing tables, the lake and the warehouse.

Each report is one declarative plan: scans pruned to the columns it needs,
aggregates with partial (map-side) aggregation, and joins against small
configuration tables by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlake.functions import values as V
from fieldlake.operators import quality
from fieldlake.plans import landing as L
from fieldlake.sources import tables as TB

LANDING_ROW_TABLES = ["team_rows", "player_overall_rows", "player_attacking_rows", "player_defending_rows",
                      "payroll_rows", "transfer_rows", "salary_rows"]


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing table and season folder: the columns that never carry a value."""
    out = None
    for table in LANDING_ROW_TABLES:
        df = TB.read_table(spark, tables_dir, table)
        cols = df.columns
        agg = df.groupBy("season_folder").agg(
            F.count(F.lit(1)).alias("rows"), *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(cols)]
        )
        empty = F.filter(
            F.array(*[F.when(F.col(f"_n{i}") == 0, F.lit(c)) for i, c in enumerate(cols)]), lambda x: x.isNotNull()
        )
        part = agg.select(F.lit(table).alias("table_name"), "season_folder", F.col("rows").cast("long"),
                          empty.alias("empty_columns"))
        out = part if out is None else out.unionByName(part)
    return out


MONEY_COLUMNS = {
    "payroll_rows": ["gross_w", "gross_y", "gross_keeper", "gross_defense", "gross_midfield", "gross_forward"],
    "transfer_rows": ["incomes", "expense", "balance"],
    "salary_rows": ["gross_w", "gross_y", "gross_remaining", "release_clause"],
}


def money_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every money text that does not read as a number, with its outcome and count."""
    out = None
    for table, cols in MONEY_COLUMNS.items():
        df = TB.read_table(spark, tables_dir, table).select(*cols)
        cells = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols
        ])).alias("cell")).select("cell.column_name", "cell.value")
        bad = cells.withColumn("outcome", V.money_outcome("value")).where(F.col("outcome").isNotNull())
        part = bad.groupBy("column_name", "value", "outcome").agg(F.count(F.lit(1)).alias("occurrences")) \
            .select(F.lit(table).alias("dataset"), "column_name", "value", "outcome", "occurrences")
        out = part if out is None else out.unionByName(part)
    return out


def news_daily_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per news feed and crawl date: rows, distinct articles, and articles new to the feed."""
    rows = TB.read_table(spark, tables_dir, "news_rows").select(
        "news_slug", "url", F.to_date("fetched_at").alias("crawl_date"))
    first = rows.groupBy("news_slug", "url").agg(F.min("crawl_date").alias("first_date"))
    j = rows.join(first, ["news_slug", "url"])
    return j.groupBy("news_slug", "crawl_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("url").alias("urls"),
        F.count_distinct(F.when(F.col("crawl_date") == F.col("first_date"), F.col("url"))).alias("new_urls"),
    )


def news_per_club(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct articles tagging each club, by canonical name or standings alias."""
    aliases = TB.read_table(spark, tables_dir, "club_aliases")
    names = aliases.select(F.col("canonical_name").alias("name"), "canonical_name").unionByName(
        aliases.where(F.col("feed") == "standings").select(F.col("alias").alias("name"), "canonical_name")
    ).distinct()
    names = TB.small_table(names)
    news = TB.read_table(spark, tables_dir, "news_rows").select(
        "url", "fetched_at", F.explode(F.array_distinct("categories")).alias("name"))
    matched = news.join(names, "name")
    return matched.groupBy("canonical_name").agg(
        F.count_distinct("url").alias("articles"), F.min("fetched_at").alias("first_seen"))


def standings_names(docs: DataFrame) -> DataFrame:
    """``shortName`` of every TOTAL table row of every document."""
    return docs.select(F.explode(quality.total_rows(F.col("standings"))).alias("r")).select(
        F.col("r.team.shortName").alias("name"))


def alias_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Club spellings of the standings and finance feeds the alias dictionary does
    not resolve to exactly one club."""
    docs = TB.read_table(spark, tables_dir, "standings_docs")
    occ = standings_names(docs).withColumn("feed", F.lit("standings"))
    for t in ("payroll_rows", "transfer_rows", "salary_rows"):
        occ = occ.unionByName(TB.read_table(spark, tables_dir, t).select(F.col("team").alias("name"))
                              .withColumn("feed", F.lit("finance")))
    counts = occ.where(F.col("name").isNotNull()).groupBy("feed", "name").agg(
        F.count(F.lit(1)).alias("occurrences"))
    aliases = TB.read_table(spark, tables_dir, "club_aliases").groupBy("feed", F.col("alias").alias("name")).agg(
        F.count_distinct("canonical_name").alias("canonical_count"))
    j = counts.join(aliases, ["feed", "name"], "left").withColumn(
        "canonical_count", F.coalesce(F.col("canonical_count"), F.lit(0)).cast("int"))
    return j.where(F.col("canonical_count") != 1).select("feed", "name", "canonical_count", "occurrences")


def standings_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per club of every overall standings table: position over time."""
    docs = TB.read_table(spark, tables_dir, "standings_docs")
    entries = docs.select(
        "doc_id", F.to_date("fetched_at").alias("fetch_date"), "league_folder",
        V.iso_date("season.startDate").alias("season_start"),
        F.col("season.currentMatchday").alias("current_matchday"),
        F.explode(F.filter(F.coalesce(F.col("standings"), F.array()), lambda s: s["type"] == "TOTAL")).alias("s"),
    )
    rows = entries.select("*", F.explode(F.coalesce(F.col("s.table"), F.array())).alias("r"))
    return rows.select(
        "doc_id", "fetch_date", "league_folder", F.col("s.group").alias("group_name"), "season_start",
        "current_matchday", F.col("r.position").alias("position"), F.col("r.team.id").alias("team_id"),
        F.col("r.team.name").alias("team_name"), F.col("r.team.shortName").alias("short_name"),
        *[F.col(f"r.{c}").alias(c) for c in ["playedGames", "won", "draw", "lost", "points", "goalDifference"]],
    )


def standings_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document's matchday or overall table changed since the previous
    document of its league and group (tables compared as multisets)."""
    docs = TB.read_table(spark, tables_dir, "standings_docs")
    d = docs.select(
        "doc_id", "league_folder", "fetched_at", L.doc_group(F.col("standings")).alias("group_name"),
        F.col("season.currentMatchday").alias("md"),
        F.array_sort(quality.total_rows(F.col("standings"))).alias("tbl"),
    )
    w = Window.partitionBy("league_folder", "group_name").orderBy("fetched_at", "doc_id")
    has_prev = F.lag("doc_id").over(w).isNotNull()
    same = F.col("md").eqNullSafe(F.lag("md").over(w)) & F.col("tbl").eqNullSafe(F.lag("tbl").over(w))
    return d.select("doc_id", "league_folder", "group_name", F.to_date("fetched_at").alias("fetch_date"),
                    (has_prev & same).alias("unchanged"))


def snapshot_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player statistics crawl: rows new against the league's previous crawl."""
    rows = TB.read_table(spark, tables_dir, "player_overall_rows")
    scraped = TB.SCRAPED_COLUMNS["player_overall_rows"]
    fp = rows.select("crawl_id", V.row_fingerprint(*scraped).alias("fp"))
    batches = rows.groupBy("crawl_id").agg(
        F.min(F.struct("fetched_at", "league_folder", "season_folder")).alias("_first"),
        F.count(F.lit(1)).alias("rows"),
    ).select("crawl_id", "rows", "_first.fetched_at", "_first.league_folder", "_first.season_folder")
    g = ["league_folder", "season_folder"]
    ranked = batches.withColumn("_r", F.dense_rank().over(Window.partitionBy(*g).orderBy("fetched_at")))
    prev = ranked.groupBy(*g, "_r").agg(F.max("crawl_id").alias("prev_id")) \
        .withColumn("_r", F.col("_r") + 1)
    b = ranked.join(prev, [*g, "_r"], "left")
    prev_fps = fp.select(F.col("crawl_id").alias("prev_id"), "fp").distinct()
    own = fp.join(b.where(F.col("prev_id").isNotNull()).select("crawl_id", "prev_id"), "crawl_id")
    new = own.join(prev_fps, ["prev_id", "fp"], "left_anti").groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("new_rows"))
    out = b.join(new, "crawl_id", "left")
    new_rows = F.when(F.col("prev_id").isNull(), F.col("rows")).otherwise(F.coalesce(F.col("new_rows"), F.lit(0)))
    return out.select(
        "crawl_id", "league_folder", "season_folder", F.to_date("fetched_at").alias("batch_date"),
        F.col("rows").cast("long"), new_rows.cast("long").alias("new_rows"),
        (F.col("prev_id").isNotNull() & (new_rows == 0)).alias("unchanged"),
    )


def batch_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The club-count verdict of every landing batch of the gated feeds."""
    exp = TB.expectations(spark, tables_dir)
    specs = [("team_rows", "team_name", False), ("player_overall_rows", "team_name", True),
             ("payroll_rows", "team", False), ("transfer_rows", "team", False), ("salary_rows", "team", False)]
    out = None
    for table, club, required in specs:
        rows = TB.read_table(spark, tables_dir, table)
        v = quality.batch_verdicts(rows, club, exp,
                                   required_columns=TB.SCRAPED_COLUMNS[table] if required else None)
        part = v.select(F.lit(table).alias("dataset"), "batch_id", "league_folder", "batch_date", "expected",
                        "actual", "passed")
        out = part if out is None else out.unionByName(part)
    docs = TB.read_table(spark, tables_dir, "standings_docs")
    dv = quality.document_verdicts(docs, quality.expectations_by_season_year(exp))
    return out.unionByName(dv.select(F.lit("standings_docs").alias("dataset"), "batch_id", "league_folder",
                                     "batch_date", "expected", "actual", "passed"))


def latest_partition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset, league and season: the newest load date holding written data."""
    preps = {
        "team": lambda: L.prepare_team(spark, tables_dir),
        "player_overall": lambda: L.prepare_player_overall(spark, tables_dir),
        "player_attacking": lambda: L.prepare_player_attacking(spark, tables_dir),
        "player_defending": lambda: L.prepare_player_defending(spark, tables_dir),
        "payrolls": lambda: L.prepare_payrolls(spark, tables_dir),
        "transfers": lambda: L.prepare_transfers(spark, tables_dir),
        "salaries": lambda: L.prepare_salaries(spark, tables_dir),
        "news": lambda: L.prepare_news(spark, tables_dir),
    }
    out = None
    for name, make in preps.items():
        w = make().written
        part = w.groupBy("league_folder", "season_folder").agg(
            F.max("batch_date").alias("latest_date"), F.count(F.lit(1)).alias("batches")
        ).select(F.lit(name).alias("dataset"), "league_folder", "season_folder", "latest_date", "batches")
        out = part if out is None else out.unionByName(part)
    return out


# --- SQL stating the expected result (DuckDB, tables registered as views by name) ------

NEWS_DAILY_DELTA_SQL = """
WITH r AS (SELECT news_slug, url, CAST(fetched_at AS DATE) AS crawl_date FROM news_rows),
f AS (SELECT news_slug, url, min(crawl_date) AS first_date FROM r GROUP BY ALL)
SELECT r.news_slug, r.crawl_date, count(*) AS rows, count(DISTINCT r.url) AS urls,
       count(DISTINCT CASE WHEN r.crawl_date = f.first_date THEN r.url END) AS new_urls
FROM r JOIN f USING (news_slug, url) GROUP BY ALL
"""


def _drift_sql(table: str, columns: list[str]) -> str:
    flags = ", ".join(f"CASE WHEN count(\"{c}\") = 0 THEN '{c}' END" for c in columns)
    return (f"SELECT '{table}' AS table_name, season_folder, count(*) AS rows, "
            f"list_filter([{flags}], lambda x: x IS NOT NULL) AS empty_columns FROM {table} GROUP BY season_folder")


SCHEMA_DRIFT_REPORT_SQL = "\nUNION ALL\n".join(
    _drift_sql(t, [*TB.CRAWL_CONTEXT, *TB.SCRAPED_COLUMNS[t]]) for t in LANDING_ROW_TABLES
)

MONEY_PARSE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS dataset, '{c}' AS column_name, "{c}" AS value,
       CASE WHEN "{c}" IS NULL THEN 'null' WHEN trim("{c}") = '' THEN 'blank' ELSE 'unreadable' END AS outcome,
       count(*) AS occurrences
FROM {t}
WHERE "{c}" IS NULL OR NOT regexp_full_match(trim(regexp_replace("{c}", '[€£,]', '', 'g')), '-?[0-9]+(\\.[0-9]+)?')
GROUP BY ALL"""
    for t, cols in MONEY_COLUMNS.items() for c in cols
)

ALIAS_COVERAGE_REPORT_SQL = """
WITH names AS (
  SELECT 'standings' AS feed, r.team.shortName AS name
  FROM (SELECT unnest(s."table") AS r FROM (SELECT unnest(standings) AS s FROM standings_docs) WHERE s.type = 'TOTAL')
  UNION ALL SELECT 'finance', team FROM payroll_rows
  UNION ALL SELECT 'finance', team FROM transfer_rows
  UNION ALL SELECT 'finance', team FROM salary_rows
), occ AS (SELECT feed, name, count(*) AS occurrences FROM names WHERE name IS NOT NULL GROUP BY ALL),
al AS (SELECT feed, alias AS name, count(DISTINCT canonical_name) AS n FROM club_aliases GROUP BY ALL)
SELECT occ.feed, occ.name, CAST(coalesce(al.n, 0) AS INTEGER) AS canonical_count, occ.occurrences
FROM occ LEFT JOIN al USING (feed, name) WHERE coalesce(al.n, 0) <> 1
"""

STANDINGS_TIMELINE_SQL = """
WITH e AS (
  SELECT doc_id, CAST(fetched_at AS DATE) AS fetch_date, league_folder,
         try_strptime(substr(season.startDate, 1, 10), '%Y-%m-%d')::DATE AS season_start,
         season.currentMatchday AS current_matchday, unnest(standings) AS s
  FROM standings_docs),
t AS (SELECT *, unnest(s."table") AS r FROM e WHERE s.type = 'TOTAL')
SELECT doc_id, fetch_date, league_folder, s."group" AS group_name, season_start, current_matchday,
       r.position AS position, r.team.id AS team_id, r.team.name AS team_name, r.team.shortName AS short_name,
       r.playedGames AS playedGames, r.won AS won, r.draw AS draw, r.lost AS lost, r.points AS points,
       r.goalDifference AS goalDifference
FROM t
"""

NEWS_PER_CLUB_SQL = """
WITH names AS (
  SELECT DISTINCT canonical_name AS name, canonical_name FROM club_aliases
  UNION SELECT alias, canonical_name FROM club_aliases WHERE feed = 'standings'),
cats AS (SELECT url, fetched_at, unnest(categories) AS name FROM news_rows)
SELECT n.canonical_name, count(DISTINCT c.url) AS articles, min(c.fetched_at) AS first_seen
FROM cats c JOIN names n ON c.name = n.name GROUP BY ALL
"""


def _verdict_sql(table: str, club: str, required: list[str] | None) -> str:
    present = " AND ".join(f'count("{c}") > 0' for c in required) if required else "TRUE"
    return f"""SELECT '{table}' AS dataset, b.crawl_id AS batch_id, b.league_folder, b.batch_date,
       c.expected_clubs AS expected, b.actual,
       (c.expected_clubs IS NULL OR c.expected_clubs = b.actual) AND b.present AS passed
FROM (SELECT crawl_id, f.l AS league_folder, f.s AS season_folder, CAST(f.t AS DATE) AS batch_date, actual, present
      FROM (SELECT crawl_id, min({{'t': fetched_at, 'l': league_folder, 's': season_folder}}) AS f,
                   CAST(count(DISTINCT "{club}") + max(CASE WHEN "{club}" IS NULL THEN 1 ELSE 0 END) AS INTEGER)
                     AS actual,
                   {present} AS present
            FROM {table} GROUP BY crawl_id)) b
LEFT JOIN competitions c ON c.landing_folder = b.league_folder AND c.season_folder = b.season_folder"""


BATCH_QUALITY_REPORT_SQL = "\nUNION ALL\n".join([
    _verdict_sql("team_rows", "team_name", None),
    _verdict_sql("player_overall_rows", "team_name", TB.SCRAPED_COLUMNS["player_overall_rows"]),
    _verdict_sql("payroll_rows", "team", None),
    _verdict_sql("transfer_rows", "team", None),
    _verdict_sql("salary_rows", "team", None),
    """SELECT 'standings_docs', d.doc_id, d.league_folder, CAST(d.fetched_at AS DATE),
       c.expected_clubs, d.actual, c.expected_clubs IS NULL OR c.expected_clubs = d.actual
FROM (SELECT doc_id, league_folder, fetched_at, filters.season AS season_year,
             CAST(coalesce((SELECT sum(len(coalesce(s."table", []))) FROM (SELECT unnest(coalesce(standings, [])) AS s)
                            WHERE s.type = 'TOTAL'), 0) AS INTEGER) AS actual
      FROM standings_docs) d
LEFT JOIN competitions c ON c.landing_folder = d.league_folder AND substr(c.season_label, 1, 4) = d.season_year""",
])

SNAPSHOT_CHANGE_REPORT_SQL = """
WITH b0 AS (
  SELECT crawl_id, min({'t': fetched_at, 'l': league_folder, 's': season_folder}) AS f, count(*) AS rows
  FROM player_overall_rows GROUP BY crawl_id),
b AS (SELECT crawl_id, f.l AS league_folder, f.s AS season_folder, f.t AS fetched_at, rows FROM b0),
r AS (SELECT *, dense_rank() OVER (PARTITION BY league_folder, season_folder ORDER BY fetched_at) AS rk FROM b),
p AS (SELECT league_folder, season_folder, rk + 1 AS rk, max(crawl_id) AS prev_id FROM r GROUP BY ALL),
bp AS (SELECT r.*, p.prev_id FROM r LEFT JOIN p USING (league_folder, season_folder, rk)),
fp AS (SELECT crawl_id, row(team_name, player_name, match_played, nationality, minutes, position, age, goal,
                           assist, xG, xAG, season) AS f FROM player_overall_rows),
nw AS (
  SELECT bp.crawl_id, count(*) AS new_rows
  FROM bp JOIN fp ON fp.crawl_id = bp.crawl_id
  WHERE bp.prev_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM fp q WHERE q.crawl_id = bp.prev_id AND q.f IS NOT DISTINCT FROM fp.f)
  GROUP BY ALL)
SELECT bp.crawl_id, bp.league_folder, bp.season_folder, CAST(bp.fetched_at AS DATE) AS batch_date, bp.rows,
       CASE WHEN bp.prev_id IS NULL THEN bp.rows ELSE coalesce(nw.new_rows, 0) END AS new_rows,
       bp.prev_id IS NOT NULL AND coalesce(nw.new_rows, 0) = 0 AS unchanged
FROM bp LEFT JOIN nw USING (crawl_id)
"""

STANDINGS_CHANGE_REPORT_SQL = """
WITH d AS (
  SELECT doc_id, league_folder, fetched_at, season.currentMatchday AS md,
         list_filter(coalesce(standings, []), lambda s: s.type = 'TOTAL')[1]."group" AS group_name,
         list_sort(flatten(list_transform(list_filter(coalesce(standings, []), lambda s: s.type = 'TOTAL'),
                                          lambda s: coalesce(s."table", [])))) AS tbl
  FROM standings_docs)
SELECT doc_id, league_folder, group_name, CAST(fetched_at AS DATE) AS fetch_date,
       (lag(doc_id) OVER w) IS NOT NULL AND md IS NOT DISTINCT FROM (lag(md) OVER w)
         AND tbl IS NOT DISTINCT FROM (lag(tbl) OVER w) AS unchanged
FROM d WINDOW w AS (PARTITION BY league_folder, group_name ORDER BY fetched_at, doc_id)
"""
