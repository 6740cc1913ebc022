"""Matchup rows: each team-game joined to its opponent's row of the same game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline import config
from courtline.operators.cleaning import with_opponent_row


def drop_warmup_rows(features: DataFrame) -> DataFrame:
    """Keep team-games with enough history for both rolling points and form."""
    return features.filter(F.col("roll_pts").isNotNull() & F.col("form").isNotNull())


def matchup_differentials(state: DataFrame) -> DataFrame:
    """Own minus opponent value of each pre-game state column, from the opponent's row.

    The mirror row has the same league and date and its team is this row's opponent; rows without one are
    dropped. A difference is null when either side is null. Mirror rows get opposite values. One shuffle
    brings a league's day together, and the opponent is looked up there.
    """
    by_day = state.repartition("league_id", "game_date")
    found = with_opponent_row(by_day, config.STATE_COLUMNS, "_mirror").filter(F.col("_mirror").isNotNull())
    diffs = [(F.col(s) - F.col(f"_mirror.{s}")).cast("double").alias(d) for s, d in config.STATE_TO_DIFF]
    keep = [c for c in state.columns if c not in config.STATE_COLUMNS]
    return found.select(*keep, *diffs)


def roster_differential(matchups: DataFrame, ratios: DataFrame) -> DataFrame:
    """diff_roster = availability ratio of the team minus that of the opponent, each 1 if absent.

    With no roster rows at all every difference is 0.
    """
    r = ratios.select("league_id", "team", F.col("availability_ratio").alias("_own"))
    o = ratios.select("league_id", F.col("team").alias("opponent"), F.col("availability_ratio").alias("_opp"))
    out = matchups.join(r, on=["league_id", "team"], how="left").join(o, on=["league_id", "opponent"], how="left")
    diff = F.coalesce(F.col("_own"), F.lit(1.0)) - F.coalesce(F.col("_opp"), F.lit(1.0))
    return out.withColumn("diff_roster", diff).drop("_own", "_opp")


FEATURE_TABLE_COLUMNS = ["league_id", "team", "opponent", "game_date", "win"] + [
    f for f in config.FEATURES if f not in ("is_home", "is_b2b")] + ["is_home", "is_b2b"]


def finalize_features(rows: DataFrame) -> DataFrame:
    """Zero-fill the optional features, drop rows missing a required one, project the table."""
    required = [f for f in config.FEATURES if f not in config.ZERO_FILLED_FEATURES]
    out = rows.fillna(0.0, subset=config.ZERO_FILLED_FEATURES).dropna(subset=required)
    return out.select(*[F.col(c) for c in FEATURE_TABLE_COLUMNS])
