"""Questions about clubs and players on small made-up histories, expected values by hand."""

import datetime as dt

from fieldlake.plans import insights as I

VERSION = "club_name string, player_name string, nationality string, season string, valid_from date, " \
          "match_played int, minutes int, goal int, assist int, xG double, xAG double"


def day(month, number):
    return dt.date(2024, month, number)


def versions(spark, *rows):
    full = [(club, name, country, season, at, *(stats or (1, 90, 0, 0, 0.0, 0.0))) for club, name, country, season, at, stats in rows]
    return spark.createDataFrame(full, VERSION)


def test_moves_follow_the_club_joined_last(spark):
    found = I.moves(versions(
        spark,
        ("A", "P", "ENG", "s1", day(1, 1), None), ("A", "P", "ENG", "s1", day(2, 1), None),
        ("B", "P", "ENG", "s1", day(2, 1), None),   # the old club's last update comes the same day
        ("A", "P", "ENG", "s1", day(3, 1), None),   # and back again
        ("C", "P", "WAL", "s1", day(2, 1), None),   # a namesake
        ("D", "P", "ENG", "s2", day(9, 1), None),   # another season
    )).collect()
    assert sorted((r.from_club, r.to_club, r.last_seen, r.first_seen) for r in found) == [
        ("A", "B", day(1, 1), day(2, 1)), ("B", "A", day(2, 1), day(3, 1))]


def test_monthly_output_adds_up_to_the_latest_known_totals(spark):
    rows = [("A", "P", "ENG", "s1", at, stats) for at, stats in [
        (day(1, 5), (2, 180, 1, None, 0.5, 0.1)), (day(1, 20), (3, 270, None, 1, 0.9, 0.1)),
        (day(2, 3), (5, 400, 3, 1, 0.8, 0.1))]]
    found = {r.month: r for r in I.monthly_output(versions(spark, *rows)).collect()}
    first, second = found[day(1, 1)], found[day(2, 1)]
    assert (first.match_played, first.minutes, first.goal, first.assist, first.xG) == (3, 270, 1, 1, 0.9)
    assert (second.match_played, second.minutes, second.goal, second.assist, second.xG) == (2, 130, 2, 0, -0.1)


def test_spells_of_managers(spark):
    rows = [("A", "s1", manager, day(month, 1), games, points) for month, manager, games, points in [
        (1, "X", 3, 6), (2, "Unknown", 4, 7), (3, "X", 5, 9), (4, "Y", 5, 9), (5, None, 6, 9), (6, "X", 9, None)]]
    found = I.spells(spark.createDataFrame(
        rows, "club_name string, season string, manager string, valid_from date, playedGames int, point int"))
    assert sorted((r.first_seen, r.last_seen, r.manager, r.matches, r.points, r.points_per_match) for r in found.collect()) == [
        (day(1, 1), day(3, 1), "X", 5, 9, 1.8), (day(4, 1), day(4, 1), "Y", 0, 0, None), (day(6, 1), day(6, 1), "X", 4, None, None)]


def test_wage_efficiency_against_the_median(spark):
    clubs = spark.createDataFrame([("A", "s", "L", 30), ("B", "s", "L", 10), ("C", "s", "L", 5), ("D", "s", None, 8)],
                                  "club_name string, season string, league string, point int")
    wages = spark.createDataFrame([("A", "s", 10e6, "€"), ("B", "s", 10e6, "€"), ("C", "s", 0.0, "€"), ("D", "s", 4e6, "£")],
                                  "club_name string, season string, gross_year double, currency string")
    found = {r.club_name: (r.points_per_million, r.league_median) for r in I.wage_efficiency(clubs, wages).collect()}
    assert found == {"A": (3.0, 2.0), "B": (1.0, 2.0), "C": (None, 2.0), "D": (2.0, 2.0)}


def test_contracts_that_end_within_a_year(spark):
    at = day(6, 1)
    ends = [("on", at), ("year", dt.date(2025, 6, 1)), ("late", dt.date(2025, 6, 2)), ("past", day(5, 31)), ("open", None)]
    contracts = spark.createDataFrame(
        [("A", name, "s", end, 1e6, 0.0, "€", at) for name, end in ends],
        "club_name string, player_name string, season string, expiration date, gross_year double, release_clause double, "
        "currency string, load_date date")
    players = spark.createDataFrame([("A", "on", "s", 90, 1, 2)], "club_name string, player_name string, season string, "
                                                                  "minutes int, goal int, assist int")
    found = sorted((r.player_name, r.days_left, r.goal) for r in I.expiring(contracts, players).collect())
    assert found == [("on", 0, 1), ("year", 365, None)]


def test_clubs_beside_their_previous_season(spark):
    rows = [("L", "2022-2023", "A", 1, 80), ("L", "2022-2023", "B", 2, 70), ("L", "2023-2024", "A", 3, 60), ("L", "2023-2024", "C", 1, None),
            ("L", "2025-2026", "A", 1, 5),  # after a gap
            ("M", "2023-2024", "B", 1, 9), ("L", "0", "A", 1, 1),
            (None, "1999-2000", "N", 4, 1), (None, "2000-2001", "N", 2, 3)]
    found = I.season_comparison(spark.createDataFrame(rows, "league string, season string, club_name string, position int, point int"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("L", "2023-2024", "A", "stayed", 3, 1, 60, 80, -20), ("L", "2023-2024", "B", "left", None, 2, None, 70, None),
        ("L", "2023-2024", "C", "new", 1, None, None, None, None), (None, "2000-2001", "N", "stayed", 2, 4, 3, 1, 2)], key=str)


def test_results_from_changes_between_documents(spark):
    def table(kind, *rows):
        return (kind, [((club, f"club {club}") if club else None, *values) for club, *values in rows])

    documents = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 1), "L", ("2023",), [table("HOME", (7, 1, 1, 0, 0, 2, 0), (None, 9, 9, 9, 9, 9, 9)), table("TOTAL", (7, 5, 5, 5, 5, 5, 5))]),
        (2, dt.datetime(2024, 1, 2), "L", ("2023",), [table("HOME", (7, 1, 1, 0, 0, 2, 0), (7, 1, 1, 0, 0, 2, 0)), table("AWAY", (7, 0, 0, 0, 0, 0, 0))]),
        (3, dt.datetime(2024, 1, 3), "L", ("2023",), [table("HOME", (7, 2, 1, 0, 1, 2, 3), (7, 3, 1, 0, 1, 2, 3))]),  # contradicts itself
        (4, dt.datetime(2024, 1, 4), "L", ("2023",), [table("HOME", (7, 2, None, 1, 0, 1, 1)), table("AWAY", (7, 1, 0, 0, 1, 0, 4))]),
        (5, dt.datetime(2024, 1, 5), "L", ("2023",), None),
    ], "doc_id long, fetched_at timestamp, league_folder string, filters struct<season string>, standings array<struct<type string, "
       "table array<struct<team struct<id long, name string>, playedGames long, won long, draw long, lost long, goalsFor long, goalsAgainst long>>>>")
    found = sorted((r.doc_id, r.venue, r.club_name, r.previous_date, r.matches, r.won, r.draw, r.lost, r.goals_for, r.goals_against)
                   for r in I.results(documents).collect())
    assert found == [(1, "HOME", "club 7", None, 1, 1, 0, 0, 2, 0), (4, "AWAY", "club 7", day(1, 2), 1, 0, 0, 1, 0, 4),
                     (4, "HOME", "club 7", day(1, 2), 1, 0, 1, 0, -1, 1)]
