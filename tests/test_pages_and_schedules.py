"""HTML page extraction and schedule operators on small inputs built here.

The pages and team names below are made up for the tests; they mimic the layout of team-season
game-log pages (two header rows, a header row repeated inside the body, a commented-out table).
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtline import config
from courtline.sources.api import api_schedule_ingest
from courtline.sources.html import cell_text, html_gamelog_extract, html_schedule_extract

HEAD = ["Rk", "G", "Date", "", "Opp", "W/L", "Tm", "Opp", "FG", "FG%", "3P%", "FT%", "TRB", "AST", "STL", "BLK",
        "TOV"]


def _row(cells, tag="td"):
    return "<tr>" + "".join(f"<{tag}>{c}</{tag}>" for c in cells) + "</tr>"


def _page(body_rows):
    head = "<thead><tr><th colspan=3>Team</th><th colspan=3>Opponent</th></tr>" + _row(HEAD, "th") + "</thead>"
    return ("<html><!-- <table><tr><th>Date</th></tr><tr><td>Mon, Jan 1, 2024</td></tr></table> -->"
            "<table><tr><th>Season</th></tr><tr><td>2024</td></tr></table>"
            f"<table>{head}<tbody>{''.join(body_rows)}</tbody></table></html>")


GAME_1 = ["1", "1", "Tue, Oct 24, 2023", "@", "Zed &amp; Co", "W", "110", "101", "40", ".455", ".350", ".800",
          "44", "25", "7", "5", "12"]
GAME_2 = ["2", "2", "<a href='x'>Thu, Oct 26, 2023</a>", "", "Why", "L", "99", "104", "37", ".420", ".300",
          ".750", "41", "20", "6", "3", "15"]
BAD_DATE = ["3", "3", "Feb 30, 2024", "", "Why", "L", "1", "2", "1", "1", "1", "1", "1", "1", "1", "1", "1"]
SHORT = ["4", "4", "Sat, Oct 28, 2023"]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(1, 7, "AAA", 2024, _page([_row(GAME_1), _row(HEAD, "th"), _row(BAD_DATE), _row(GAME_2), _row(SHORT)])),
            (2, 7, "BBB", 2024, "<html><p>Service unavailable</p></html>"),
            (3, 7, "CCC", 2024, _page([_row(GAME_1)])[:-40])]
    return spark.createDataFrame(rows, "page_id long, league_id long, team string, season int, html string")


def test_gamelog_pages_give_named_text_columns(pages):
    got = html_gamelog_extract(pages).orderBy("page_id", "row_pos").collect()
    assert [(r["page_id"], r["Team"], r["Season"], r["Date"]) for r in got] == [
        (1, "AAA", 2024, "Tue, Oct 24, 2023"), (1, "AAA", 2024, "Thu, Oct 26, 2023")]
    first = got[0]
    assert (first["HomeAway"], first["Opp"], first["Tm"], first["Opp_1"]) == ("@", "Zed & Co", "110", "101")
    assert (first["FGPct"], first["FG3Pct"], first["FTPct"], first["TOV"]) == (".455", ".350", ".800", "12")
    assert got[1]["HomeAway"] == ""


def test_schedule_pages_keep_fixtures_from_the_reference_day(spark):
    head = _row(["Date", "Start (ET)", "Visitor/Neutral", "PTS", "Home/Neutral", "PTS"], "th")
    body = [_row(["Sat, Feb 14, 2026", "7:00p", "Alpha Town Ants", "", "Beta City Bees", ""]),
            _row(["Sun, Feb 15, 2026", "7:00p", "Alpha Town Ants", "", "Beta City Bees", ""]),
            _row(["Mon, Feb 16, 2026", "7:00p", "Unknown Club", "", "Alpha Town Ants", ""]),
            _row(["Mon, Feb 16, 2026", "7:00p", "Alpha Town Ants", "", "", ""]),
            _row(["Playoffs", "", "", "", "", ""])]
    html = f"<table><thead>{head}</thead><tbody>{''.join(body)}</tbody></table>"
    pages = spark.createDataFrame([(1, 7, html)], "page_id long, league_id long, html string")
    aliases = spark.createDataFrame([("Alpha Town Ants", "AAA", "full_name"), ("Beta City Bees", "BBB", "full_name")],
                                    "alias string, code string, kind string")
    got = sorted((r["game_date"], r["home"], r["away"])
                 for r in html_schedule_extract(pages, aliases, "2026-02-15").collect())
    assert got == [(dt.date(2026, 2, 15), "BBB", "AAA"), (dt.date(2026, 2, 16), "AAA", "Unknown Club")]


def test_feed_schedule_window_and_spellings(spark):
    aliases = spark.createDataFrame([("Alpha Ants", "AAA", "full_name"), ("Alpha Town Ants", "AAA", "name_alias"),
                                     ("Beta Bees", "BBB", "full_name")], "alias string, code string, kind string")
    feed = spark.createDataFrame([
        (1, 7, "2026-02-15T01:00:00Z", "Alpha", "Ants", "Beta", "Bees"),
        (2, 7, "2026-02-15T03:00:00Z", "Alpha Town", "Ants", "Beta", "Bees"),
        (3, 7, "2026-03-08T00:00:00Z", "Alpha", "Ants", "Beta", "Bees"),
        (4, 7, "2026-03-09T00:00:00Z", "Alpha", "Ants", "Beta", "Bees"),
        (5, 7, "2026-02-14T23:00:00Z", "Alpha", "Ants", "Beta", "Bees"),
        (6, 7, "2026-02-20T00:00:00Z", None, None, "Beta", "Bees"),
    ], "feed_row_id long, league_id long, gameDate string, homeTeam_teamCity string, homeTeam_teamName string, "
       "awayTeam_teamCity string, awayTeam_teamName string")
    got = sorted((r["game_date"], r["home"], r["away"]) for r in api_schedule_ingest(feed, aliases).collect())
    assert got == [(dt.date(2026, 2, 15), "AAA", "BBB"), (dt.date(2026, 3, 8), "AAA", "BBB")]


FIXTURES = "league_id long, game_date date, home string, away string"


def test_entities_become_text(spark):
    cells = {"Jos&#233; &amp; Andr&eacute;": "José & André", "1&ndash;2": "1–2", "&#x1F3C0;&#xe9;": "🏀é", "a&nbsp;&#160; b": "a b",
             "&amp;lt;b&amp;gt;": "&lt;b&gt;", "R&D; &unknown; & &#0; &#99999999;": "R&D; &unknown; & &#0; &#99999999;",
             "&lt;i&gt; &quot;&apos;": "<i> \"'", "5&#150;6": "5–6", "": ""}
    table = spark.createDataFrame([(k,) for k in cells], "c string").select("c", cell_text(F.col("c")).alias("t"))
    assert {r.c: r.t for r in table.collect()} == cells
