"""Names and statuses keep their spaces; unknown factors cost nothing. All players are made up for the tests."""

from pyspark.sql import functions as F

from courtline.operators.roster import attach_player_values, player_value, team_availability
from courtline.sources.api import api_gamelog_ingest, api_snapshot_ingest
from courtline.sources.html import table_rows

ALIASES = "alias string, code string, kind string"


def test_a_padded_name_is_another_name(spark):
    players = spark.createDataFrame([(1, 1, "Ann Lee ", "AAA", 10, 20.0, 0.0, 0.0, 0.0, 0.0, 0.0)],
                                    "PLAYER_ID long, league_id long, PLAYER_NAME string, TEAM_ABBREVIATION string, GP int, "
                                    "PTS double, REB double, AST double, STL double, BLK double, TOV double")
    aliases = spark.createDataFrame([("AAA", "AAA", "code")], ALIASES)
    values = player_value(api_snapshot_ingest(players, aliases, trim_names=False))
    assert [r.player_name for r in values.collect()] == ["Ann Lee "]
    assert [r.player_name for r in api_snapshot_ingest(players, aliases).collect()] == ["Ann Lee"]
    injured = spark.createDataFrame([(1, "Ann Lee", "AAA", 0.0), (1, "Ann Lee ", "AAA", 0.0)],
                                    "league_id long, player_name string, team string, player_value double")
    found = {r.player_name: r.player_value for r in attach_player_values(injured, values).collect()}
    assert found == {"Ann Lee": 0.0, "Ann Lee ": 20.0}


def test_an_unknown_factor_loses_nothing(spark):
    values = spark.createDataFrame([(1, "AAA", 10.0)], "league_id long, team string, value double")
    injured = spark.createDataFrame([(1, "AAA", 4.0, None), (1, "AAA", 2.0, 0.5)],
                                    "league_id long, team string, player_value double, availability_factor double")
    assert team_availability(values, injured).first().lost_value == 1.0


def test_the_fetched_team_is_kept(spark):
    games = spark.createDataFrame([(1, " BBX ", "BBX", "2026-01-02")],
                                  "league_id long, Team string, TEAM_ABBREVIATION string, GAME_DATE string")
    row = api_gamelog_ingest(games, spark.createDataFrame([("BBX", "BBB", "code_alias")], ALIASES)).first()
    assert (row.raw_team, row.team) == (" BBX ", "BBB")


def test_rows_with_a_header_cell_are_rows(spark):
    html = ("<table><thead><tr><th>Date</th><th>Home</th></tr></thead><tr><TH scope='row'>one</TH><td>A</td></tr>"
            "<tr><th>Date</th><th>Home</th></tr><tr><td>two</td><td>B</td></tr></table>")
    rows = table_rows(spark.createDataFrame([(1, html)], "page_id long, html string"), "Date")
    assert [r.d for r in rows.orderBy("row_pos").select(F.col("cells")["Date"].alias("d")).collect()] == ["one", "two"]
