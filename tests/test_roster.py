"""Player values, injury availability and roster strength on small rows built here.

Player names, teams and injury feed documents below are made up for the tests. The rows include
namesakes, null statistics, unknown statuses with stray spaces and case, a league without a
feed payload and a payload that is not valid JSON.
"""

import json
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.operators.roster import (
    attach_player_values,
    coerce_injury_types,
    games_played_availability,
    injuries_with_fallback,
    player_value,
    repair_player_values,
    roster_strength,
    status_availability,
    team_availability,
)
from courtline.sources.injury_feed import injury_json_flatten

VALUES = T.StructType([
    T.StructField("player_id", T.LongType()), T.StructField("league_id", T.LongType()),
    T.StructField("player_name", T.StringType()), T.StructField("team", T.StringType()),
    T.StructField("gp", T.IntegerType()),
    *[T.StructField(c, T.DoubleType()) for c in ["pts", "reb", "ast", "stl", "blk", "tov"]],
])

PLAYERS = [
    (1, 1, "Ann Alpha", "AAA", 40, 20.0, 10.0, 5.0, 1.0, 1.0, 3.0),
    (2, 1, "Ben Beta", "AAA", 10, 8.0, None, 2.0, None, 0.0, 1.0),
    (3, 1, "Cal Gamma", "BBB", 38, 15.0, 4.0, 7.0, 2.0, 0.5, 2.0),
    (4, 1, "Cal Gamma", "CCC", 0, 2.0, 1.0, 0.0, 0.0, 0.0, 4.0),
    (5, 1, "Dee Delta", "BBB", None, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    (6, 2, "Eve Eps", "XXX", 20, 12.0, 3.0, 3.0, 1.0, 1.0, 1.0),
    (7, 2, "Fay Zeta", "XXX", 30, 9.0, 9.0, 1.0, 0.0, 0.0, 2.0),
]


def _value(p):
    pts, reb, ast, stl, blk, tov = [0.0 if v is None else v for v in p[5:]]
    return pts + 0.7 * reb + ast + 1.5 * stl + 1.2 * blk - tov


@pytest.fixture(scope="module")
def values(spark):
    return player_value(spark.createDataFrame(PLAYERS, VALUES))


def test_player_value_formula_with_null_statistics(values):
    got = {r["player_id"]: r["value"] for r in values.collect()}
    for p in PLAYERS:
        assert math.isclose(got[p[0]], _value(p))
    assert got[4] < 0


def test_status_factor_trims_and_ignores_case(spark):
    rows = [(" OUT ",), ("Questionable",), ("day-to-day",), ("probable",), ("Game Time Decision",),
            ("mystery",), ("",), ("Doubtful",)]
    got = [(r["availability_factor"], r["is_available"])
           for r in status_availability(spark.createDataFrame(rows, "status string")).collect()]
    assert got == [(0.0, False), (0.5, False), (0.75, True), (0.9, True), (0.6, True), (1.0, True),
                   (1.0, True), (0.1, False)]


def test_games_played_fallback_uses_league_maximum(values):
    got = {(r["league_id"], r["player_name"], r["team"]): r for r in games_played_availability(values).collect()}
    ann = got[(1, "Ann Alpha", "AAA")]
    assert ann["availability_factor"] == 1.0 and ann["is_available"] and ann["status"] == "Active"
    ben = got[(1, "Ben Beta", "AAA")]
    assert ben["availability_factor"] == 0.25 and not ben["is_available"] and ben["status"] == "Out"
    dee = got[(1, "Dee Delta", "BBB")]
    assert dee["availability_factor"] is None and not dee["is_available"]
    assert math.isclose(got[(2, "Eve Eps", "XXX")]["availability_factor"], 20 / 30)


def test_roster_strength_and_team_availability(spark, values):
    fallback = games_played_availability(values)
    got = {(r["league_id"], r["team"]): r for r in roster_strength(fallback).collect()}
    aaa = got[(1, "AAA")]
    v1, v2 = _value(PLAYERS[0]), _value(PLAYERS[1])
    assert math.isclose(aaa["roster_strength"], v1 + v2)
    assert math.isclose(aaa["available_strength"], v1)
    assert math.isclose(aaa["availability_ratio"], min(1.0, v1 / (v1 + v2)))
    injuries = spark.createDataFrame(
        [(1, "Ann Alpha", "AAA", 0.5, False, v1), (1, "Cal Gamma", "BBB", 1.7, True, 99.0),
         (1, "Nobody", "ZZZ", 0.0, False, 5.0)],
        "league_id long, player_name string, team string, availability_factor double, "
        "is_available boolean, player_value double")
    avail = {(r["league_id"], r["team"]): r for r in team_availability(values, injuries).collect()}
    assert math.isclose(avail[(1, "AAA")]["lost_value"], v1 * 0.5)
    assert math.isclose(avail[(1, "AAA")]["available_strength"], v1 + v2 - v1 * 0.5)
    assert avail[(1, "BBB")]["lost_value"] == 0.0
    assert (1, "ZZZ") not in avail
    assert avail[(2, "XXX")]["availability_ratio"] == 1.0


def test_attach_values_by_name_multiplies_namesakes(spark, values):
    injuries = spark.createDataFrame([(1, "Cal Gamma", "BBB"), (1, "Unknown Person", "AAA")],
                                     "league_id long, player_name string, team string")
    got = sorted(r["player_value"] for r in attach_player_values(injuries, values).collect())
    assert got == sorted([_value(PLAYERS[2]), _value(PLAYERS[3]), 0.0])


def test_repair_only_touches_all_zero_leagues(spark, values):
    injuries = spark.createDataFrame(
        [(1, "Cal Gamma", "CCC", 0.0), (1, "Ann Alpha", "AAA", None), (2, "Eve Eps", "XXX", 4.0),
         (2, "Fay Zeta", "XXX", 0.0)],
        "league_id long, player_name string, team string, player_value double")
    got = {(r["league_id"], r["player_name"]): r["player_value"]
           for r in repair_player_values(injuries, values).collect()}
    assert math.isclose(got[(1, "Cal Gamma")], _value(PLAYERS[3]))
    assert math.isclose(got[(1, "Ann Alpha")], _value(PLAYERS[0]))
    assert got[(2, "Eve Eps")] == 4.0 and got[(2, "Fay Zeta")] == 0.0


def test_coerce_injury_types_repairs_text(spark):
    rows = [(" TRUE ", "0.5", "3.25"), ("yes", "oops", ""), (None, None, "NaN"), ("false", " 0 ", "-1")]
    got = coerce_injury_types(spark.createDataFrame(
        rows, "is_available string, availability_factor string, player_value string")).collect()
    assert [(r["is_available"], r["availability_factor"], r["player_value"]) for r in got] == [
        (True, 0.5, 3.25), (False, 1.0, 0.0), (False, 1.0, 0.0), (False, 0.0, -1.0)]


def _doc(entries):
    # A made-up feed document in the shape the feed publishes.
    return json.dumps({"timestamp": "2026-02-01T00:00:00Z", "injuries": entries})


def _payloads(spark):
    league1_old = _doc([{"displayName": "Alpha Town", "injuries": [
        {"status": "Out", "athlete": {"displayName": "Ben Beta", "team": {"abbreviation": "AAA"}}}]}])
    league1_new = _doc([
        {"displayName": "Alpha Town", "injuries": [
            {"status": " Questionable ", "shortComment": "ankle",
             "athlete": {"displayName": "Ann Alpha", "team": {"abbreviation": "AAA"}},
             "details": {"type": "Ankle", "detail": "sprain"}},
            {"status": "Day-To-Day", "athlete": {"displayName": "Cal Gamma", "team": {"abbreviation": "BBB"}},
             "details": {"detail": "rest"}, "type": {"abbreviation": "DTD"}}]},
        {"displayName": "Empty Block", "injuries": []}])
    rows = [(10, 1, "2026-01-01 00:00:00", league1_old), (11, 1, "2026-02-01 00:00:00", league1_new),
            (12, 2, "2026-02-01 00:00:00", "{not json")]
    return (spark.createDataFrame(rows, "payload_id long, league_id long, fetched_at string, body string")
            .withColumn("fetched_at", F.to_timestamp("fetched_at")))


def test_feed_flatten_takes_fallback_text_fields(spark):
    got = injury_json_flatten(_payloads(spark)).filter("payload_id = 11").orderBy("player_name").collect()
    assert [(r["player_name"], r["team_abbr"], r["injury_type"], r["comment"], r["team_name"]) for r in got] == [
        ("Ann Alpha", "AAA", "Ankle", "ankle", ""), ("Cal Gamma", "BBB", "DTD", "rest", "")]


def test_latest_payload_wins_and_unparsed_league_falls_back(spark, values):
    aliases = spark.createDataFrame([("AAA", "AAA", "code"), ("BBB", "BBB", "code"), ("CCC", "CCC", "code"),
                                     ("XXX", "XXX", "code")], "alias string, code string, kind string")
    got = injuries_with_fallback(_payloads(spark), values, aliases).collect()
    feed = sorted((r["player_name"], r["team"], r["availability_factor"], r["is_available"])
                  for r in got if r["league_id"] == 1)
    assert feed == [("Ann Alpha", "AAA", 0.5, False), ("Cal Gamma", "BBB", 0.75, True),
                    ("Cal Gamma", "BBB", 0.75, True)]
    assert {r["source"] for r in got if r["league_id"] == 1} == {"feed"}
    assert sorted(r["player_name"] for r in got if r["league_id"] == 2) == ["Eve Eps", "Fay Zeta"]
    assert {r["source"] for r in got if r["league_id"] == 2} == {"games_played"}
