"""Streaming jobs over the landing tables, each run to completion.

Every job lands its input table as files in a fresh landing folder, runs the
stream until no input is left, runs it once more (nothing new: nothing
changes), and returns the stream's output as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldlake.operators import history as H
from fieldlake.operators import quality
from fieldlake.plans import landing as L
from fieldlake.plans import warehouse as WH
from fieldlake.session import work_dir
from fieldlake.sources import tables as TB
from fieldlake.sources import zones as Z


def _raw_schema(rows: DataFrame):
    from pyspark.sql import types as T

    fields = [f for f in rows.schema.fields if f.name not in ("league_folder", "season_folder")]
    fields += [T.StructField("league_folder", T.StringType()), T.StructField("season_folder", T.StringType()),
               T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
               T.StructField("day", T.IntegerType())]
    return T.StructType(fields)


# --- SQL stating the expected result (DuckDB, tables registered as views by name) ------

NEWS_STREAM_UNSEEN_SQL = """
SELECT news_slug, url, fetched_at AS first_seen, headline, published FROM (
  SELECT *, row_number() OVER (PARTITION BY news_slug, url
                               ORDER BY fetched_at, headline IS NULL, headline, published) AS rn
  FROM news_rows) WHERE rn = 1
"""

STANDINGS_STREAM_GATE_SQL = """
WITH d AS (
  SELECT doc_id, league_folder, filters.season AS season_year, standings,
         CAST(coalesce((SELECT sum(len(coalesce(s."table", []))) FROM (SELECT unnest(coalesce(standings, [])) AS s)
                        WHERE s.type = 'TOTAL'), 0) AS INTEGER) AS actual
  FROM standings_docs),
ok AS (
  SELECT d.* FROM d LEFT JOIN competitions c
    ON c.landing_folder = d.league_folder AND substr(c.season_label, 1, 4) = d.season_year
  WHERE c.expected_clubs IS NULL OR c.expected_clubs = d.actual),
e AS (SELECT doc_id, league_folder, unnest(standings) AS s FROM ok),
t AS (SELECT doc_id, league_folder, s."group" AS group_name, unnest(s."table") AS r FROM e WHERE s.type = 'TOTAL')
SELECT doc_id, league_folder, group_name, r.position AS position, r.team.name AS team_name,
       r.team.shortName AS short_name, r.points AS points, r.playedGames AS playedGames
FROM t
"""

LANDING_STREAM_QUARANTINE_SQL = """
WITH b AS (
  SELECT crawl_id, min({'t': fetched_at, 'l': league_folder, 's': season_folder}) AS f,
         CAST(count(DISTINCT team_name) + max(CASE WHEN team_name IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS actual
  FROM team_rows GROUP BY crawl_id),
v AS (
  SELECT b.crawl_id, c.expected_clubs AS expected, b.actual FROM b LEFT JOIN competitions c
    ON c.landing_folder = b.f.l AND c.season_folder = b.f.s
  WHERE NOT (c.expected_clubs IS NULL OR c.expected_clubs = b.actual))
SELECT r.crawl_id, r.league_folder, r.season_folder, r.team_name, r.rank, r.point, v.expected, v.actual
FROM team_rows r JOIN v USING (crawl_id)
"""
