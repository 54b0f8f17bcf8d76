"""Landing rows and documents grow with the input and must not be sent whole to every task."""

from fieldlake.plans import landing as L


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_documents_are_joined_by_merge(spark, sf0001):
    docs = L.prepare_standings(spark, sf0001).docs
    assert "SortMergeJoin [doc_id" in plan(docs)


def test_batches_are_broadcast_and_not_their_rows(spark, sf0001):
    written = L.prepare_team(spark, sf0001).written
    rows = spark.range(1).selectExpr("id AS crawl_id", "'a' AS league_folder", "'b' AS season_folder")  # smaller than the batches
    accepted = plan(L._accepted_rows(rows, written))
    assert "Inner, BuildRight" in accepted and "Inner, BuildLeft" not in accepted
