"""Current-season API feeds: game logs, player snapshot and the upcoming-games schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline import config
from courtline.functions.dates import parse_game_date, utc_date
from courtline.functions.numeric import nan_to_null
from courtline.operators.teams import code_lookup, name_lookup, resolve

API_STATS = ["PTS", "FG_PCT", "FG3_PCT", "FT_PCT", "REB", "AST", "STL", "BLK", "TOV", "PLUS_MINUS"]


def api_gamelog_ingest(api_games: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per fetched row (repeats kept) with a resolved team and a parsed game date.

    team is the normalised `Team`, or the normalised `TEAM_ABBREVIATION` when `Team` is blank;
    the date comes from the first accepted format; NaN statistics become null.
    """
    team_text = F.when(F.trim(F.col("Team")) != "", F.trim(F.col("Team"))).otherwise(
        F.trim(F.col("TEAM_ABBREVIATION")))
    # Column names ignore case, so the resolved team would hide the fetched one.
    out = resolve(api_games.withColumn("raw_team", F.col("Team")), team_text, code_lookup(aliases), "team")
    stats = [nan_to_null(c).alias(c) for c in API_STATS if c in api_games.columns]
    keep = [c for c in api_games.columns if c not in API_STATS + ["Team", "GAME_DATE"]]
    return out.select(*keep, "raw_team", "team",
                      parse_game_date("GAME_DATE").alias("game_date"), *stats)


def api_snapshot_ingest(players: DataFrame, aliases: DataFrame, trim_names: bool = True) -> DataFrame:
    """Player statistics snapshot with snake_case columns and canonical teams.

    Names are trimmed unless `trim_names` is false: values are matched by the name as it was fetched.
    """
    out = resolve(players, F.trim(F.col("TEAM_ABBREVIATION")), code_lookup(aliases), "team")
    return out.select(
        F.col("PLAYER_ID").alias("player_id"), "league_id",
        (F.trim("PLAYER_NAME") if trim_names else F.col("PLAYER_NAME")).alias("player_name"), "team",
        F.col("GP").alias("gp"),
        *[nan_to_null(c).alias(c.lower()) for c in ["PTS", "REB", "AST", "STL", "BLK", "TOV"]],
    )


def _side_name(city: str, nick: str):
    return F.trim(F.concat(F.coalesce(F.col(city), F.lit("")), F.lit(" "), F.coalesce(F.col(nick), F.lit(""))))


def api_schedule_ingest(feed: DataFrame, aliases: DataFrame, as_of: str = config.DEFAULT_AS_OF,
                        days_ahead: int | None = config.DEFAULT_DAYS_AHEAD) -> DataFrame:
    """Distinct fixtures dated in [as_of, as_of + days_ahead] (no upper bound when None).

    Side names ("City Nickname") resolve to codes through full names and name aliases before
    deduplication, so two spellings of one team give one fixture.
    """
    d = utc_date("gameDate")
    start = F.to_date(F.lit(as_of))
    cond = d >= start
    if days_ahead is not None:
        cond = cond & (d <= F.date_add(start, days_ahead))
    base = (feed.select("league_id", d.alias("game_date"),
                        _side_name("homeTeam_teamCity", "homeTeam_teamName").alias("home_name"),
                        _side_name("awayTeam_teamCity", "awayTeam_teamName").alias("away_name"))
            .filter(cond & (F.col("home_name") != "") & (F.col("away_name") != "")))
    names = name_lookup(aliases)
    out = resolve(base, F.col("home_name"), names, "home")
    out = resolve(out, F.col("away_name"), names, "away")
    return out.select("league_id", "game_date", "home", "away").distinct()
