"""Team dimension: canonical codes, spellings found in sources, and display names.

The dimension is a few rows per team. Lookups are plain equi-joins; Spark broadcasts the
dimension when its measured size is under `spark.sql.autoBroadcastJoinThreshold` and falls back
to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline import config


def code_lookup(aliases: DataFrame) -> DataFrame:
    """alias -> code over code, code-alias, full-name and name-alias spellings.

    Aliases are unique, so a spelling maps to one code; code spellings are listed before names
    only to state the precedence should a spelling ever be both.
    """
    kinds = list(config.CODE_KINDS) + list(config.NAME_KINDS)
    prio = F.when(F.col("kind").isin(*config.CODE_KINDS), 0).otherwise(1)
    return (aliases.filter(F.col("kind").isin(*kinds))
            .groupBy("alias").agg(F.min_by("code", F.struct(prio, F.col("code"))).alias("code")))


def name_lookup(aliases: DataFrame) -> DataFrame:
    """Full-name and name-alias spellings -> code."""
    return (aliases.filter(F.col("kind").isin(*config.NAME_KINDS))
            .groupBy("alias").agg(F.min("code").alias("code")))


def feed_lookup(aliases: DataFrame) -> DataFrame:
    """Injury-feed abbreviations -> code."""
    return (aliases.filter(F.col("kind") == config.FEED_KIND)
            .groupBy("alias").agg(F.min("code").alias("code")))


def display_names(aliases: DataFrame) -> DataFrame:
    """code -> display name (the full-name spelling)."""
    return (aliases.filter(F.col("kind") == config.DISPLAY_KIND)
            .groupBy("code").agg(F.min("alias").alias("name")))


def resolve(df: DataFrame, text: Column, lookup: DataFrame, out: str, default: Column | None = None) -> DataFrame:
    """Add column `out` = lookup[text], else `default` (the text itself when not given)."""
    key = f"__{out}_key"
    lk = lookup.select(F.col("alias").alias(key), F.col("code").alias(f"__{out}_code"))
    joined = df.withColumn(key, text).join(lk, on=key, how="left")
    fallback = F.col(key) if default is None else default
    return joined.withColumn(out, F.coalesce(F.col(f"__{out}_code"), fallback)).drop(key, f"__{out}_code")


def normalize_team(df: DataFrame, column: str, aliases: DataFrame, out: str | None = None) -> DataFrame:
    """Trim, then map a code or name spelling to its canonical code; unknown text stays as trimmed.

    Matching is case-sensitive and inner white space is significant. Idempotent.
    """
    return resolve(df, F.trim(F.col(column)), code_lookup(aliases), out or column)


def normalize_team_mapping(api_games: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per distinct raw Team value of the current-season log with its canonical code."""
    raw = api_games.select(F.col("Team").alias("raw")).distinct()
    return normalize_team(raw, "raw", aliases, out="code").select("raw", "code")


def team_directory(aliases: DataFrame) -> DataFrame:
    """Every code with a display name, ordered by name, with a 1-based position.

    The dimension holds a bounded number of teams, so the single ordered window is small.
    """
    from pyspark.sql import Window
    d = display_names(aliases)
    return d.select(F.row_number().over(Window.orderBy("name", "code")).alias("position"), "code", "name")
