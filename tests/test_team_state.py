"""Pre-game team state (windows and the Elo fold) against a plain-Python replay of the same rules.

The rows are built here and include odd cases: null results, null statistics, a team's first
games, two leagues sharing team codes, a team seen only as an opponent and gaps of many days.
"""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import types as T

from courtline import config
from courtline.operators.ratings import elo_leaders, elo_rating
from courtline.operators.windows import window_state

STATS = config.ROLLING_STATS
SCHEMA = T.StructType([
    T.StructField("league_id", T.LongType()),
    T.StructField("team", T.StringType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("opponent", T.StringType()),
    T.StructField("is_home", T.IntegerType()),
    T.StructField("win", T.IntegerType()),
    *[T.StructField(s, T.DoubleType()) for s in STATS],
])


def _games():
    rnd = random.Random(7)
    rows = []
    for league in (1, 2):
        teams = ["AAA", "BBB", "CCC", "DDD"]
        day = dt.date(2024, 10, 1)
        for g in range(40):
            day += dt.timedelta(days=rnd.choice([1, 1, 2, 3, 9]))
            a, b = rnd.sample(teams, 2)
            win_a = rnd.choice([0, 1, 1, None]) if g % 7 == 3 else rnd.choice([0, 1])
            for team, opp, home, win in ((a, b, 1, win_a), (b, a, 0, None if win_a is None else 1 - win_a)):
                stats = [None if rnd.random() < 0.15 else float(rnd.randint(0, 120)) for _ in STATS]
                rows.append((league, team, day, opp, home, win, *stats))
        # A game against a team that never has a row of its own.
        rows.append((league, "AAA", day + dt.timedelta(days=2), "GHOST", 1, 1, *[1.0] * len(STATS)))
    return rows


def _by_team(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        out.setdefault((r[0], r[1]), []).append(r)
    return out


def _prior_mean(values, i, size, min_periods):
    window = [v for v in values[max(0, i - size):i] if v is not None]
    return sum(window) / len(window) if len(window) >= min_periods else None


def _expected_windows(rows):
    want = {}
    for key, games in _by_team(rows).items():
        wins = [g[5] for g in games]
        run = 0
        for i, g in enumerate(games):
            rolls = [_prior_mean([x[6 + j] for x in games], i, 10, 3) for j in range(len(STATS))]
            form = _prior_mean([None if w is None else float(w) for w in wins], i, 5, 2)
            rest = 3 if i == 0 else (g[2] - games[i - 1][2]).days
            want[(key[0], key[1], g[2])] = (*rolls, form, rest, run)
            won = wins[i] == 1
            run = (run + 1 if run > 0 else 1) if won else (run - 1 if run < 0 else -1)
    return want


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_window_state_matches_replay(spark):
    rows = _games()
    got = window_state(spark.createDataFrame(rows, SCHEMA)).collect()
    want = _expected_windows(rows)
    assert len(got) == len(want)
    for r in got:
        exp = want[(r["league_id"], r["team"], r["game_date"])]
        vals = (*[r[f"roll_{s}"] for s in STATS], r["form"], r["rest_days"], r["streak"])
        assert all(_close(x, y) for x, y in zip(vals, exp)), (r, exp)
        assert r["is_b2b"] == (1 if r["rest_days"] <= 1 else 0)


def _expected_elo(rows):
    want, ratings = {}, {}
    for r in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        lg = ratings.setdefault(r[0], {})
        me, opp = lg.get(r[1], 1500.0), lg.get(r[3], 1500.0)
        h = 100.0 if r[4] == 1 else -100.0
        w = 0.5 if r[5] is None else float(r[5])
        e = 1.0 / (1.0 + 10.0 ** ((opp - me - h) / 400.0))
        lg[r[1]] = me + 20.0 * (w - e)
        want[(r[0], r[1], r[2])] = (me, lg[r[1]])
    return want


@pytest.mark.parametrize("partitions", [1, 5])
def test_elo_fold_matches_replay_for_any_input_partitioning(spark, partitions):
    rows = _games()
    df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    got = elo_rating(df).collect()
    want = _expected_elo(rows)
    assert len(got) == len(want)
    for r in got:
        pre, post = want[(r["league_id"], r["team"], r["game_date"])]
        assert _close(r["elo"], pre) and _close(r["elo_post"], post)


def test_elo_leaders_rank_by_rating_after_last_game(spark):
    rows = _games()
    want = _expected_elo(rows)
    last = {}
    for (lg, team, day), (_, post) in want.items():
        if (lg, team) not in last or day > last[(lg, team)][0]:
            last[(lg, team)] = (day, post)
    got = elo_leaders(elo_rating(spark.createDataFrame(rows, SCHEMA)), k=3).collect()
    for lg in (1, 2):
        ranked = sorted(((-p, t) for (l, t), (_, p) in last.items() if l == lg))[:3]
        mine = sorted((r["rank"], r["team"], r["elo"]) for r in got if r["league_id"] == lg)
        assert [t for _, t in ranked] == [t for _, t, _ in mine]
        assert all(_close(-p, e) for (p, _), (_, _, e) in zip(ranked, mine))
