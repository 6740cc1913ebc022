"""The season's forecast against every possible way it can end; all teams and games are made up."""

from datetime import date
from itertools import product

from courtline.operators.outlook import open_fixtures, remaining_season, season_outlook

AS_OF, LAST_DAY = "2026-02-15", "2026-04-12"


def _exact(record, fixtures, places):
    """Chances of first place and of the top places over all combinations of results."""
    first, top = dict.fromkeys(record, 0.0), dict.fromkeys(record, 0.0)
    total = {t: g + sum(t in f[:2] for f in fixtures) for t, (g, _) in record.items()}
    for results in product((True, False), repeat=len(fixtures)):
        wins, weight = {t: w for t, (_, w) in record.items()}, 1.0
        for (home, away, chance), home_won in zip(fixtures, results):
            wins[home if home_won else away] += 1
            weight *= chance if home_won else 1 - chance
        for t in record:
            higher = sum(wins[o] * total[t] > wins[t] * total[o] for o in record)
            first[t] += weight * (higher == 0)
            top[t] += weight * (higher < places)
    return first, top


def test_outlook_equals_all_ways_to_end(spark):
    rating = {"A": 1650.0, "B": 1500.0, "C": 1480.0, "D": 1400.0, "E": 1700.0}
    results = [("A", "B", 1), ("B", "A", 0), ("A", "C", 1), ("C", "A", 0), ("B", "C", 1), ("C", "B", 0), ("D", "A", None)]
    games = [(lg, a, date(2026, 1, 1 + i), win) for lg in (1, 2) for i, (a, _, win) in enumerate(results)]
    games += [(lg, "E", date(2025, 3, 1), 1) for lg in (1, 2)]        # no game this season
    games += [(lg, "F", date(2025, 3, 2), 1) for lg in (1, 2)]        # neither game nor fixture this season
    games += [(1, "A", date(2026, 2, 15), 1)]                         # has played its fixture of the day
    elo = [(lg, t, day, rating.get(t, 1500.0) if day != date(2026, 1, 1) else 9.0) for lg, t, day, _ in games]
    pairs = [("A", "B"), ("C", "B"), ("E", "C"), ("D", "A"), ("E", "D"), ("B", "E"), ("C", "A"), ("D", "B")]
    listed = [(1, date(2026, 3, 1 + i), *p) for i, p in enumerate(pairs)]
    left_out = [(1, date(2026, 2, 15), "B", "A"), (1, date(2026, 2, 14), "B", "C"), (1, date(2026, 4, 13), "B", "C"),
                (1, date(2026, 3, 20), "B", "unknown"), (1, date(2026, 3, 21), "B", "B")]
    games = spark.createDataFrame(games, "league_id long, team string, game_date date, win int")
    elo = spark.createDataFrame(elo, "league_id long, team string, game_date date, elo_post double")
    schedule = spark.createDataFrame(listed + left_out, "league_id long, game_date date, home string, away string")
    fixtures = open_fixtures(schedule, games, AS_OF, LAST_DAY)
    assert sorted(map(tuple, fixtures.collect())) == sorted(listed)

    record = {"A": (3, 3), "B": (2, 1), "C": (2, 0), "D": (1, 0), "E": (0, 0)}
    ahead = [(h, a, 1 / (1 + 10 ** ((rating[a] - rating[h] - 100) / 400))) for h, a in pairs]
    first, top = _exact(record, ahead, 2)
    rest = remaining_season(fixtures, games, elo, AS_OF).persist()
    for block_teams in (500, 2):  # a league in one block and in several
        rows = {(r.league_id, r.team): r for r in season_outlook(rest, 2, block_teams=block_teams).collect()}
        assert set(rows) == {(1, t) for t in "ABCDE"} | {(2, t) for t in "ABCD"}
        for t, (played, won) in record.items():
            r = rows[1, t]
            assert (r.games, r.wins, r.remaining) == (played, won, sum(t in p for p in pairs))
            assert abs(r.expected_wins - won - sum(c if t == h else 1 - c for h, a, c in ahead if t in (h, a))) < 1e-9
            assert abs(r.p_first - first[t]) < 0.02 and abs(r.p_top - top[t]) < 0.02
        assert [(rows[2, t].p_first, rows[2, t].p_top) for t in "ABCD"] == [(1, 1), (0, 1), (0, 0), (0, 0)]  # nothing left to play
