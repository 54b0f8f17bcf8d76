"""Jobs on feeds without rows return empty results with their usual columns."""

import os

import pytest

from fieldlake.plans import jobs


@pytest.fixture(scope="module")
def empty(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in os.listdir(sf0001):
        rows = spark.read.parquet(f"{sf0001}/{name}")
        (rows if name in ("competitions.parquet", "club_aliases.parquet") else rows.limit(0)).write.parquet(f"{folder}/{name}")
    return folder


@pytest.mark.parametrize("job", [
    jobs.payrolls_landing_to_refined, jobs.news_landing_to_refined, jobs.league_landing_to_refined,
    jobs.season_landing_to_refined, jobs.team_landing_to_refined, jobs.core_news_load, jobs.core_leagues_load,
    jobs.core_club_info_scd2])
def test_empty_feeds(spark, empty, sf0001, job):
    assert job(spark, empty).count() == 0
    assert job(spark, empty).columns == job(spark, sf0001).columns
