"""Small operators on rows made up for the tests, with the expected rows written out."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from courtline import config
from courtline.operators import cleaning, matchups, ratings, roster, teams
from courtline.plans.features import team_features

DAY = date(2026, 1, 5)
GAME = {"league_id": 1, "team": "AAA", "opponent": "BBB", "game_date": DAY, "is_home": 1, "win": 1, "pts": None, "opp_pts": None,
        "fg_pct": None, "fg3_pct": None, "reb": None, "ast": None, "tov": None, "stl": None, "blk": None}
GAME_TYPES = ("league_id long, team string, opponent string, game_date date, is_home int, win int, pts double, opp_pts double, "
              "fg_pct double, fg3_pct double, reb double, ast double, tov double, stl double, blk double")


@pytest.fixture(scope="module")
def games(spark):
    def build(*rows, extra="", **common):
        types = GAME_TYPES + extra
        names = [t.split()[0] for t in types.split(", ")]
        return spark.createDataFrame([tuple({**GAME, **common, **r}.get(n) for n in names) for r in rows], types)
    return build


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.createDataFrame([("AAA", "AAA", "code"), ("Ann Arbor", "AAA", "full_name"), ("BBB", "BBB", "code"),
                                  ("Bay City", "BBB", "full_name"), ("BB", "BBB", "code_alias"), ("Bay", "BBB", "name_alias")],
                                 "alias string, code string, kind string")


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_sources_are_cleaned_and_merged(spark, games, aliases):
    log = spark.createDataFrame(
        [("g1", 1, " BB ", "JAN 05, 2026", "BB @ AAA", "L", 80.0, 1), ("g1", 1, "BBB", "2026-01-05", "BBB @ AAA", "W", 90.0, 2),
         ("g2", 1, "AAA", "TBD", "AAA vs. BBB", "W", 70.0, 1), ("g3", 1, "AAA", "01/06/2026 00:00:00", "AAA vs. Bay", None, 70.0, 1)],
        "GAME_ID string, league_id long, Team string, GAME_DATE string, MATCHUP string, WL string, PTS double, day int")
    log = log.withColumn("fetched_at", F.make_timestamp(F.lit(2026), F.lit(1), F.col("day") + 6, F.lit(0), F.lit(0), F.lit(0))).drop("day")
    for c in ("FG_PCT", "FG3_PCT", "REB", "AST", "TOV", "STL", "BLK"):
        log = log.withColumn(c, F.lit(None).cast("double"))
    api = cleaning.clean_api_games(log.withColumn("TEAM_ABBREVIATION", F.lit(None).cast("string")), aliases)
    assert rows(api, "team", "opponent", "game_date", "is_home", "win", "pts") == [
        ("AAA", "BBB", date(2026, 1, 6), 1, 0, 70.0), ("BBB", "AAA", DAY, 0, 0, 80.0), ("BBB", "AAA", DAY, 0, 1, 90.0)]

    text = "ingest_seq long, league_id long, Season int, Team string, Date string, HomeAway string, Opp string, Tm string, Opp_1 string"
    archive = spark.createDataFrame(
        [(7, 1, 2026, "AAA", "Mon, Jan 5, 2026", "", "BB", "99", "98"), (5, 1, 2025, "AAA", "Sat, Jan 4, 2025", "@", "Bay", "81", "--"),
         (6, 1, 2025, "AAA", "Sat, Jan 4, 2025", "@", "Bay", "1", "2"), (8, 1, 2025, "AAA", "Feb 30, 2025", "", "BBB", "1", "0"),
         (9, 2, 2026, "AAA", "Mon, Jan 5, 2026", "N", "BBB", "99", "98")], text)
    for c in ("FGPct", "FG3Pct", "FTPct", "TRB", "AST", "STL", "BLK", "TOV"):
        archive = archive.withColumn(c, F.lit(".5"))
    assert rows(cleaning.dedupe_archive(archive), "ingest_seq") == [(5,), (7,), (8,), (9,)]
    old = cleaning.clean_archive_games(archive, aliases)
    assert rows(old, "ingest_seq", "opponent", "is_home", "win", "pts", "opp_pts", "reb") == [
        (5, "BBB", 0, 0, 81.0, None, 0.5), (6, "BBB", 0, 0, 1.0, 2.0, 0.5), (7, "BBB", 1, 1, 99.0, 98.0, 0.5), (9, "BBB", 1, 1, 99.0, 98.0, 0.5)]
    assert rows(cleaning.archive_anti_join(old, api), "ingest_seq") == [(5,), (6,), (9,)]
    assert rows(cleaning.merge_sources(api, old), "league_id", "team", "game_date", "pts", "source") == [
        (1, "AAA", date(2025, 1, 4), 81.0, "archive"), (1, "AAA", date(2026, 1, 6), 70.0, "api"), (1, "BBB", DAY, 90.0, "api"),
        (2, "AAA", DAY, 99.0, "archive")]


def test_opponents_are_looked_up_on_the_same_day(games):
    table = games({"pts": 90.0, "win": None}, {"team": "BBB", "opponent": "AAA", "pts": 80.0, "opp_pts": 7.0},
                  {"team": "CCC", "opponent": "BBB", "pts": 60.0},  # BBB names another opponent
                  {"team": "DDD", "opponent": "DDD", "pts": 50.0}, {"team": "EEE", "opponent": "Eel", "pts": 40.0},
                  {"team": "FFF", "opponent": None}, {"league_id": 2, "team": "BBB", "opponent": "AAA", "pts": 1.0})
    assert rows(cleaning.backfill_opponent_points(table), "league_id", "team", "opp_pts", "win") == [
        (1, "AAA", 80.0, 1), (1, "BBB", 7.0, 1), (1, "CCC", 80.0, 1), (1, "DDD", 50.0, 1), (1, "EEE", None, 1), (1, "FFF", None, 1),
        (2, "BBB", None, 1)]
    assert rows(cleaning.known_opponents(table), "league_id", "team") == [(1, "AAA"), (1, "BBB"), (1, "CCC"), (1, "DDD")]
    assert rows(cleaning.unresolved_opponents(table.filter("opponent is not null"))) == [(1, "Eel", 1), (2, "AAA", 1)]


def test_matchups_subtract_the_opponents_state(spark, games):
    types = "".join(f", {c} double" for c in config.STATE_COLUMNS)
    state = lambda x: dict.fromkeys(config.STATE_COLUMNS, x)
    table = games(state(5.0), {"team": "BBB", "opponent": "AAA", **state(3.0), "form": None}, {"team": "CCC", "opponent": "Eel", **state(1.0)},
                  extra=types)
    assert rows(matchups.drop_warmup_rows(table), "team") == [("AAA",), ("CCC",)]
    found = matchups.matchup_differentials(table)
    assert rows(found, "team", "diff_pts", "diff_elo", "diff_form") == [("AAA", 2.0, 2.0, None), ("BBB", -2.0, -2.0, None)]
    ratios = spark.createDataFrame([(1, "AAA", 0.5)], "league_id long, team string, availability_ratio double")
    both = matchups.roster_differential(found, ratios)
    assert rows(both, "team", "diff_roster") == [("AAA", -0.5), ("BBB", 0.5)]
    ready = both.withColumn("diff_form", F.when(F.col("team") == "AAA", 0.1)).withColumn("diff_stl", F.lit(None).cast("double")).withColumn("is_b2b", F.lit(0))
    assert rows(matchups.finalize_features(ready), "team", "diff_form", "diff_stl") == [("AAA", 0.1, 0.0)]


def test_reports_and_leaders(spark, aliases):
    injured = spark.createDataFrame(
        [(1, "Ann", "AAA", "out", "knee", 30.0, 0.0, False), (1, "Bo", "AAA", "active", "", 10.0, 1.0, True), (1, "Cy", "BBB", "out", "", 40.0, 0.0, False),
         (2, "Di", "AAA", "out", "", 0.0, 0.0, False)],
        "league_id long, player_name string, team string, status string, injury_type string, player_value double, "
        "availability_factor double, is_available boolean")
    players = spark.createDataFrame([(1, 1, "Ann", 9.0, 1.0, 2.0), (2, 2, "Di", 10.0, 10.0, 3.0), (3, 2, "Di", 99.0, 0.0, 0.0)],
                                    "player_id long, league_id long, player_name string, pts double, reb double, ast double")
    assert rows(roster.injury_report(injured, players), "league_id", "player_name", "player_value", "pts") == [
        (1, "Ann", 30.0, 9.0), (1, "Cy", 40.0, None), (2, "Di", 20.0, 10.0)]
    assert rows(roster.injury_report(injured, players, team="bbb"), "player_name") == [("Cy",)]
    assert rows(roster.injury_only_availability(injured), "league_id", "team", "availability_ratio") == [
        (1, "AAA", 0.25), (1, "BBB", 0.0), (2, "AAA", 1.0)]
    ratios = spark.createDataFrame([(1, t, r) for t, r in zip("FEDCBA", (0.5, 0.5, 0.9, None, 0.1, 0.2))],
                                   "league_id long, team string, availability_ratio double")
    assert rows(roster.availability_leaders(ratios, 3), "rank", "team") == [(1, "D"), (2, "E"), (3, "F")]
    assert rows(teams.team_directory(aliases)) == [(1, "AAA", "Ann Arbor"), (2, "BBB", "Bay City")]


def test_ratings_go_on_from_known_ones(games):
    table = games({"game_date": date(2026, 1, 1)}, {"team": "BBB", "opponent": "AAA", "game_date": date(2026, 1, 2), "win": None, "is_home": 0})
    first = 1500 + 20 * (1 - 1 / (1 + 10 ** (-100 / 400)))
    second = 1500 + 20 * (0.5 - 1 / (1 + 10 ** ((first - 1500 + 100) / 400)))
    assert rows(ratings.elo_rating(table), "team", F.round("elo_post", 9)) == [("AAA", round(first, 9)), ("BBB", round(second, 9))]
    known = table.withColumn("elo_post", F.when(F.col("team") == "AAA", 1700.0))
    assert rows(ratings.elo_rating(known), F.round("elo_post", 6))[0] == (round(1500 + 20 * (0.5 - 1 / (1 + 10 ** (300 / 400))), 6),)


def test_team_state_is_shuffled_once(games):
    plan = team_features(games({}))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 2  # by league for the ratings, by team for all the rest
