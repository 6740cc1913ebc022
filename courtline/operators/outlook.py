"""How a season ends: expected wins of every team and its chances of a place at the top.

The rest of the season is played out many times. Every fixture draws its results from a seed of its own, so
blocks of teams can be played apart and still agree on each game. A team is among the first `places` when its
share of wins reaches the one in that place, so blocks only have to exchange their best shares of each play-out,
never whole tables; a very large league is many blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline import config
from courtline.functions.dates import season_of

#: Seasons played out. Chances then have a standard error of at most 0.0032.
PLAYED_OUT = 25_000
#: Teams of a league that one task plays out.
BLOCK_TEAMS = 500


def open_fixtures(schedule: DataFrame, games: DataFrame, as_of: str, last_day: str) -> DataFrame:
    """Fixtures from `as_of` to `last_day` between two different teams with games, neither of which has played that day."""
    out = schedule.filter(F.col("game_date").between(F.lit(as_of).cast("date"), F.lit(last_day).cast("date")) & (F.col("home") != F.col("away")))
    for side in ("home", "away"):
        teams = games.select("league_id", F.col("team").alias(side), "game_date")
        out = out.join(teams.select("league_id", side).distinct(), ["league_id", side], "left_semi")
        out = out.join(teams.filter(F.col("game_date") >= F.lit(as_of).cast("date")), ["league_id", side, "game_date"], "left_anti")
    return out.select("league_id", "game_date", "home", "away")


def remaining_season(fixtures: DataFrame, games: DataFrame, elo: DataFrame, as_of: str,
                     home_advantage: float = config.ELO_HOME_ADVANTAGE, scale: float = config.ELO_SCALE) -> DataFrame:
    """One row per team with a game or a fixture this season: its record, and its fixtures as parallel arrays.

    `chances` holds the home side's chance by the ratings after each team's last game, `seeds` what a fixture's
    results are drawn from, `at_home` whether the team is the home side.
    """
    last = elo.groupBy("league_id", "team").agg(F.max_by("elo_post", "game_date").alias("rating"))
    rated = fixtures
    for side in ("home", "away"):
        rated = rated.join(last.select("league_id", F.col("team").alias(side), F.col("rating").alias(f"{side}_rating")), ["league_id", side])
    gap = F.col("away_rating") - F.col("home_rating") - home_advantage
    rated = rated.select("league_id", "home", "away", (1 / (1 + F.pow(F.lit(10.0), gap / scale))).alias("chance"),
                         F.xxhash64("league_id", "game_date", "home", "away").alias("seed"))
    sides = rated.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("at_home"))
    ahead = (sides.groupBy("league_id", F.when(F.col("at_home"), F.col("home")).otherwise(F.col("away")).alias("team"))
             .agg(F.sort_array(F.collect_list(F.struct("seed", "chance", "at_home"))).alias("ahead")))
    played = (games.filter(season_of("game_date") == season_of(F.lit(as_of).cast("date"))).groupBy("league_id", "team")
              .agg(F.count("*").alias("games"), F.count_if(F.col("win") == 1).alias("wins")))
    return played.join(ahead, ["league_id", "team"], "full").select(
        "league_id", "team", F.coalesce("games", F.lit(0)).alias("games"), F.coalesce("wins", F.lit(0)).alias("wins"),
        *[F.coalesce(F.col(f"ahead.{one}"), F.array().cast(f"array<{kind}>")).alias(many)
          for one, many, kind in (("seed", "seeds", "long"), ("chance", "chances", "double"), ("at_home", "at_home", "boolean"))])


def _final_share(team, played_out: int) -> np.ndarray:
    """The team's share of wins at the end of every play-out."""
    wins = np.full(played_out, team.wins, np.float32)
    for seed, chance, at_home in zip(team.seeds, team.chances, team.at_home):
        home_won = np.random.default_rng(int(seed) % 2**64).random(played_out, np.float32) < chance
        wins += home_won == at_home
    return wins / np.float32(team.games + len(team.seeds))


def _keep_best(best: np.ndarray, share: np.ndarray) -> None:
    """Put one more share for each play-out into `best`, whose rows fall from the highest share on."""
    for row in best:
        share, row[:] = np.minimum(row, share), np.maximum(row, share)


def season_outlook(teams: DataFrame, places: int = 8, played_out: int = PLAYED_OUT, block_teams: int = BLOCK_TEAMS) -> DataFrame:
    """Expected wins and the chances of rank 1 (`p_first`) and of rank `places` or better (`p_top`) per team.

    Takes the stored rows of `remaining_season`. Teams rank by their share of final wins in final games, and equal
    teams share a rank. Where a league has fewer teams than places, all are at the top.
    """
    size = F.count("*").over(Window.partitionBy("league_id"))
    blocks = teams.withColumn("block", F.pmod(F.xxhash64("team"), F.ceil(size / block_teams)))

    def best_of_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        best = np.full((places, played_out), -1, np.float32)
        for team in block.itertuples():
            _keep_best(best, _final_share(team, played_out))
        return pd.DataFrame({"league_id": [key[0]], "best": [best.tobytes()]})

    def bars_of_league(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        best = np.full((places, played_out), -1, np.float32)
        for part in parts["best"]:
            for share in np.frombuffer(part, np.float32).reshape(places, played_out):
                _keep_best(best, share)
        return pd.DataFrame({"league_id": [key[0]], "bars": [best[[0, -1]].tobytes()]})

    def chances(key: tuple, block: pd.DataFrame, bars: pd.DataFrame) -> pd.DataFrame:
        first, last = np.frombuffer(bars["bars"][0], np.float32).reshape(2, played_out)
        shares = (_final_share(team, played_out) for team in block.itertuples())
        found = [((share >= first).mean(), (share >= last).mean()) for share in shares]
        return block[["league_id", "team"]].assign(p_first=[f for f, _ in found], p_top=[t for _, t in found])

    bars = (blocks.groupBy("league_id", "block").applyInPandas(best_of_block, "league_id long, best binary")
            .groupBy("league_id").applyInPandas(bars_of_league, "league_id long, bars binary"))
    of_block = (blocks.select("league_id", "block").distinct().join(bars, "league_id")
                .select(F.col("league_id").alias("of_league"), F.col("block").alias("of_block"), "bars"))
    odds = (blocks.groupBy("league_id", "block").cogroup(of_block.groupBy("of_league", "of_block"))
            .applyInPandas(chances, "league_id long, team string, p_first double, p_top double"))
    own = F.transform(F.arrays_zip("chances", "at_home"), lambda f: F.when(f["at_home"], f["chances"]).otherwise(1 - f["chances"]))
    expected = F.col("wins") + F.aggregate(own, F.lit(0.0), lambda total, chance: total + chance)
    return (teams.select("league_id", "team", "games", "wins", F.size("seeds").cast("long").alias("remaining"), expected.alias("expected_wins"))
            .join(odds, ["league_id", "team"]))
