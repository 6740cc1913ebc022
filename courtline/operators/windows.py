"""Pre-game team state from ordered windows over each team's games.

All columns share one window specification, partitioned by (league_id, team) and ordered by
date, so Spark plans a single exchange and a single sort for the lot. Values describe the team
before the game: frames end one row before the current one. Nothing resets between seasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline import config

TEAM_KEYS = ["league_id", "team"]


def team_window():
    return Window.partitionBy(*TEAM_KEYS).orderBy("game_date")


def _prior_mean(c: str, size: int, min_periods: int) -> Column:
    frame = team_window().rowsBetween(-size, -1)
    return F.when(F.count(F.col(c)).over(frame) >= min_periods, F.avg(F.col(c)).over(frame))


def rolling_columns(stats=config.ROLLING_STATS, size=config.ROLLING_WINDOW,
                    min_periods=config.ROLLING_MIN_PERIODS) -> dict[str, Column]:
    """roll_X: mean of non-null X over the previous `size` games; null with fewer than `min_periods`.

    A game with a null X still takes one of the slots.
    """
    return {f"roll_{s}": _prior_mean(s, size, min_periods) for s in stats}


def form_column(size=config.FORM_WINDOW, min_periods=config.FORM_MIN_PERIODS) -> Column:
    """Win share over the previous `size` games; null with fewer than `min_periods` results."""
    return _prior_mean("win", size, min_periods).cast("double")


def rest_days_column(first=config.FIRST_GAME_REST_DAYS) -> Column:
    """Days since the team's previous game, `first` for its first game; uncapped."""
    return F.coalesce(F.datediff(F.col("game_date"), F.lag("game_date").over(team_window())),
                      F.lit(first)).cast("int")


def _with_streak(df: DataFrame) -> DataFrame:
    # The streak needs the run start, itself a window value; compute it in two projections that
    # reuse the same window specification (no extra exchange).
    w = team_window()
    won = F.coalesce(F.col("win") == 1, F.lit(False))
    df = df.withColumn("_won", won).withColumn("_rn", F.row_number().over(w))
    df = df.withColumn("_chg", F.coalesce(F.col("_won") != F.lag("_won").over(w), F.lit(True)))
    df = df.withColumn("_start", F.max(F.when(F.col("_chg"), F.col("_rn"))).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    length = F.col("_rn") - F.col("_start") + 1
    df = df.withColumn("_signed", F.when(F.col("_won"), length).otherwise(-length))
    df = df.withColumn("streak", F.coalesce(F.lag("_signed").over(w), F.lit(0)).cast("int"))
    return df.drop("_won", "_rn", "_chg", "_start", "_signed")


def rolling_stats(games: DataFrame) -> DataFrame:
    return games.select(*TEAM_KEYS, "game_date", *[c.alias(n) for n, c in rolling_columns().items()])


def recent_form(games: DataFrame) -> DataFrame:
    return games.select(*TEAM_KEYS, "game_date", form_column().alias("form"))


def win_streak(games: DataFrame) -> DataFrame:
    return _with_streak(games.select(*TEAM_KEYS, "game_date", "win")).select(*TEAM_KEYS, "game_date", "streak")


def rest_days(games: DataFrame) -> DataFrame:
    rest = rest_days_column()
    return (games.select(*TEAM_KEYS, "game_date", rest.alias("rest_days"))
            .withColumn("is_b2b", F.when(F.col("rest_days") <= 1, 1).otherwise(0)))


def window_state(games: DataFrame) -> DataFrame:
    """All window-based state columns (W1 to W4) added to the games rows in one pass."""
    out = games.select(*games.columns, *[c.alias(n) for n, c in rolling_columns().items()],
                       form_column().alias("form"), rest_days_column().alias("rest_days"))
    out = out.withColumn("is_b2b", F.when(F.col("rest_days") <= 1, 1).otherwise(0))
    return _with_streak(out)
