"""Games to pre-game team state and to the model-ready matchup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline import config
from courtline.functions.dates import season_of
from courtline.operators.cleaning import GAMES_COLUMNS
from courtline.operators.matchups import (drop_warmup_rows, finalize_features, matchup_differentials,
                                          roster_differential)
from courtline.operators.ratings import with_elo
from courtline.operators.windows import team_window, window_state

TEAM_FEATURE_COLUMNS = (["league_id", "team", "game_date", "opponent", "is_home", "win"]
                        + [f"roll_{s}" for s in config.ROLLING_STATS]
                        + ["form", "streak", "rest_days", "is_b2b", "elo"])


def team_features(games: DataFrame) -> DataFrame:
    """Rolling means, form, streak, rest and Elo per team-game, each from earlier games only.

    Elo is folded per league on six narrow columns. The ratings and all window columns share one exchange on
    (league_id, team).
    """
    return window_state(with_elo(games)).select(*TEAM_FEATURE_COLUMNS)


# What a league carries from one season to the next: its teams' last games, rated.
CARRIED_COLUMNS = [*GAMES_COLUMNS, "streak", "elo_post"]


def continued_features(games: DataFrame, carried: DataFrame) -> DataFrame:
    """The state of `games` as `team_features` finds it, where earlier games are known by `carried` alone.

    `carried` (`CARRIED_COLUMNS`) holds at least the last ten earlier games of each team; without any, a
    team starts anew. Returns the columns of the games, of `team_features`, and `elo_post`.
    """
    new = games.select(*GAMES_COLUMNS, F.lit(None).cast("int").alias("_streak"), F.lit(None).cast("double").alias("elo_post"))
    rows = carried.select(*GAMES_COLUMNS, F.col("streak").alias("_streak"), "elo_post").unionByName(new)
    w = team_window()
    before, first = F.row_number().over(w) - 1, F.first("_streak").over(w)
    # A run that reaches back to the first carried game began before it.
    unbroken = (F.abs("streak") == before) & (F.signum("streak") == F.signum(first))
    state = window_state(with_elo(rows)).withColumn("_longer", F.when(unbroken, first).otherwise(0))
    state = state.withColumn("streak", (F.col("streak") + F.coalesce("_longer", F.lit(0))).cast("int"))
    return state.filter(F.col("_streak").isNull()).select(
        *GAMES_COLUMNS, *[c for c in TEAM_FEATURE_COLUMNS if c not in GAMES_COLUMNS], "elo_post")


def carried_games(known: DataFrame, until: int, games: int = config.ROLLING_WINDOW) -> DataFrame:
    """For every later season up to `until`, the last games of each team before it (`CARRIED_COLUMNS`)."""
    own = season_of("game_date")
    rows = known.filter(own < until).withColumn("season", F.explode(F.sequence(own + 1, F.lit(until))))
    last = F.row_number().over(Window.partitionBy("league_id", "team", "season").orderBy(F.desc("game_date")))
    return rows.withColumn("_last", last).filter(F.col("_last") <= games).drop("_last")


def matchup_rows(team_state: DataFrame, ratios: DataFrame) -> DataFrame:
    """Warm-up rows dropped, mirror differentials, and the roster differential."""
    return roster_differential(matchup_differentials(drop_warmup_rows(team_state)), ratios)


def feature_dataset(team_state: DataFrame, ratios: DataFrame) -> DataFrame:
    """Sixteen own-minus-opponent features and the result per kept team-game."""
    return finalize_features(matchup_rows(team_state, ratios))
