"""Injury spells, stored CSV logs and the season backtest on rows built here; all names and texts are made up."""

import datetime as dt
import json

import numpy as np

from courtline import config
from courtline.operators.injury_history import injury_history
from courtline.sources.readers import csv_scan

ALIASES = [("AAA", "AAA", "code")]


def _report(payload_id, day, *entries, league=1):
    """A feed document fetched on a day of January."""
    listed = [{"status": s, "athlete": {"displayName": p, "team": {"abbreviation": "AAA"}}} for p, s in entries]
    body = json.dumps({"injuries": [{"displayName": "A", "injuries": listed}]})
    return payload_id, league, dt.datetime(2026, 1, day), body


def test_spells_join_successive_reports_with_one_status(spark):
    payloads = spark.createDataFrame([
        _report(1, 1, ("Ann", "Out"), ("Bo", "Out")), _report(2, 2, ("Ann", " out ")),
        _report(3, 3),  # no entries: not a report
        _report(4, 4, ("Ann", "Probable"), ("Ann", "Doubtful"), ("Bo", "Out")),
        _report(5, 5, ("Cy", "Out")), _report(6, 5, ("Ann", "Doubtful")),  # the later payload of one time counts
        _report(7, 9, ("Ann", "Out"), league=2),
    ], "payload_id long, league_id long, fetched_at timestamp, body string")
    found = injury_history(payloads, spark.createDataFrame(ALIASES, "alias string, code string, kind string"))
    got = {(r.league_id, r.player_name, r.status, r.valid_from.day, r.valid_to and r.valid_to.day, r.reports)
           for r in found.collect()}
    assert got == {(1, "Ann", "out", 1, 4, 2), (1, "Ann", "doubtful", 4, None, 2), (1, "Bo", "out", 1, 2, 1),
                   (1, "Bo", "out", 4, 5, 1), (2, "Ann", "out", 9, None, 1)}


def test_csv_text_survives_and_absent_files_are_empty(spark, tmp_path):
    texts = [' a, "b"\n c ', "é007", "", None, "\\", 'x"']
    rows = [(i, "Sat, Oct 21, 2023" if i else "Date", t) for i, t in enumerate(texts)]
    (spark.createDataFrame(rows, "n long, Date string, t string").write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / "log")))
    columns = {"t": "string", "Date": "date", "n": "bigint", "absent": "double"}
    got = csv_scan(spark, str(tmp_path / "log"), columns)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == [
        (t or None, dt.date(2023, 10, 21) if i else None, i, None) for i, t in enumerate(texts)]
    empty = csv_scan(spark, str(tmp_path / "none"), columns)
    assert empty.count() == 0 and empty.dtypes == got.dtypes
