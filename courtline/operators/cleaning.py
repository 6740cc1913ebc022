"""Cleaning and reconciling the two game-log sources into one team-game table.

Every key includes `league_id`. Deduplication keeps an explicit winner (latest fetch for the API,
first append for the archive) instead of an arbitrary duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.dates import parse_archive_date
from courtline.functions.numeric import text_to_double
from courtline.operators.teams import code_lookup, normalize_team, resolve
from courtline.sources.api import api_gamelog_ingest

GAME_STATS = ["pts", "fg_pct", "fg3_pct", "reb", "ast", "tov", "stl", "blk"]
GAMES_COLUMNS = ["league_id", "team", "opponent", "game_date", "is_home", "win", "pts", "opp_pts",
                 "fg_pct", "fg3_pct", "reb", "ast", "tov", "stl", "blk"]


def clean_api_games(api_games: DataFrame, aliases: DataFrame) -> DataFrame:
    """Current-season rows in the games shape; rows without a date or team are dropped.

    Home when MATCHUP contains the literal "vs."; the opponent is the text after "vs." or "@";
    win only for WL = "W" (a null result counts as a loss); opp_pts is not in this source.
    """
    g = api_gamelog_ingest(api_games, aliases).filter(
        F.col("game_date").isNotNull() & F.col("team").isNotNull() & (F.col("team") != ""))
    m = F.col("MATCHUP")
    is_home = F.when(m.contains("vs."), 1).otherwise(0)
    opp_text = F.trim(F.when(m.contains("vs."), F.substring_index(m, "vs.", -1))
                      .when(m.contains("@"), F.substring_index(m, "@", -1)))
    g = resolve(g, opp_text, code_lookup(aliases), "opponent")
    return g.select(
        "league_id", "team", "game_date", "opponent", is_home.alias("is_home"),
        F.when(F.col("WL") == "W", 1).otherwise(0).alias("win"),
        F.col("PTS").alias("pts"), F.lit(None).cast("double").alias("opp_pts"),
        F.col("FG_PCT").alias("fg_pct"), F.col("FG3_PCT").alias("fg3_pct"), F.col("REB").alias("reb"),
        F.col("AST").alias("ast"), F.col("TOV").alias("tov"), F.col("STL").alias("stl"),
        F.col("BLK").alias("blk"), "fetched_at", "GAME_ID", "raw_team",
    )


def clean_archive_games(archive: DataFrame, aliases: DataFrame) -> DataFrame:
    """Archived rows in the games shape with typed numbers; rows without a valid date are dropped.

    Only "@" means away (neutral counts as home); win = pts > opp_pts, a loss when either is null.
    """
    a = archive.withColumn("game_date", parse_archive_date("Date")).filter(F.col("game_date").isNotNull())
    a = normalize_team(a, "Opp", aliases, out="opponent")
    pts, opp = text_to_double("Tm"), text_to_double("Opp_1")
    return a.select(
        "ingest_seq", "league_id", F.col("Season").alias("season"), F.col("Team").alias("team"),
        "game_date", "opponent",
        F.when(F.col("HomeAway") == "@", 0).otherwise(1).alias("is_home"),
        F.when(pts > opp, 1).otherwise(0).alias("win"),
        pts.alias("pts"), opp.alias("opp_pts"),
        text_to_double("FGPct").alias("fg_pct"), text_to_double("FG3Pct").alias("fg3_pct"),
        text_to_double("TRB").alias("reb"), text_to_double("AST").alias("ast"),
        text_to_double("TOV").alias("tov"), text_to_double("STL").alias("stl"),
        text_to_double("BLK").alias("blk"),
    )


def dedupe_archive(archive: DataFrame) -> DataFrame:
    """First stored row (smallest ingest_seq) per (league_id, Team, Season, Date as exact text).

    A grouped min-by keeps map-side partial aggregation, so a re-appended batch collapses before
    the shuffle. Idempotent.
    """
    keys = ["league_id", "Team", "Season", "Date"]
    rest = [c for c in archive.columns if c not in keys]
    first = F.min_by(F.struct(*rest), F.col("ingest_seq")).alias("r")
    return archive.groupBy(*keys).agg(first).select(*keys, "r.*").select(*archive.columns)


def latest_api_rows(api_clean: DataFrame) -> DataFrame:
    """One API row per (league_id, team, game_date): the latest fetch wins.

    Ties on fetched_at go to the smallest raw_team, then GAME_ID, then the highest pts (nulls
    last), then opponent, then the remaining columns, so the result does not depend on
    partitioning. The winner is the minimum of one ordering struct per key: a grouped aggregate
    whose partial step collapses repeated fetches inside each map task, so even a team-game
    fetched millions of times reaches the shuffle as one row per task.
    """
    keys = ["league_id", "team", "game_date"]
    rest = [c for c in api_clean.columns if c not in keys]
    order = [F.col("fetched_at").isNull().alias("_o1"), (-F.unix_micros("fetched_at")).alias("_o2"),
             F.col("raw_team").alias("_o3"), F.col("GAME_ID").alias("_o4"), F.col("pts").isNull().alias("_o5"),
             (-F.col("pts")).alias("_o6"), F.col("opponent").alias("_o7")]
    best = F.min(F.struct(*order, *[F.col(c) for c in rest])).alias("_w")
    return api_clean.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in rest]).select(
        *api_clean.columns)


def first_archive_rows(archive_clean: DataFrame, keys=("league_id", "team", "game_date")) -> DataFrame:
    """One archive row per key: the smallest ingest_seq."""
    keys = list(keys)
    rest = [c for c in archive_clean.columns if c not in keys]
    return (archive_clean.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.col("ingest_seq")).alias("r"))
            .select(*keys, "r.*").select(*archive_clean.columns))


def archive_anti_join(archive_clean: DataFrame, api_clean: DataFrame,
                      keys=("league_id", "game_date")) -> DataFrame:
    """Archive rows whose (league_id, game_date) appears nowhere among current-season rows.

    One API row on a date removes every archive row of that league and date, whatever the team.
    """
    keys = list(keys)
    return archive_clean.join(api_clean.select(*keys).distinct(), on=keys, how="left_anti")


def merge_sources(api_clean: DataFrame, archive_clean: DataFrame) -> DataFrame:
    """Union of current-season rows and the archive rows they do not cover, one row per team-game.

    An API row beats an archive row; among API rows the latest fetch, among archive rows the first
    append. On days that the API covers for a league, archive rows drop out, whatever their team. Both
    sides are deduplicated on their own, then share one shuffle by league and day, which later steps that
    look at a league's day can use as well.
    """
    cols = GAMES_COLUMNS + ["source"]
    api = latest_api_rows(api_clean).withColumn("source", F.lit("api"))
    arch = first_archive_rows(archive_clean).withColumn("source", F.lit("archive"))
    covered = F.min("source").over(Window.partitionBy("league_id", "game_date"))  # "api" sorts first
    return api.select(*cols).unionByName(arch.select(*cols)).withColumn("_best", covered).filter("source = _best").drop("_best")


def with_opponent_row(rows: DataFrame, columns: list[str], out: str) -> DataFrame:
    """`rows` and a struct `out` of `columns` from the opponent's row of that league and day, null without one.

    Every row is looked up under its team's name and asks under its opponent's, all within the league's
    day, so no second copy of `rows` is computed. Rows that are already dealt out by league and day aren't
    shuffled again. Team-games are unique.
    """
    sides = F.array(F.struct(F.lit(True).alias("asks"), F.col("opponent").alias("name")),
                    F.struct(F.lit(False).alias("asks"), F.col("team").alias("name")))
    both = rows.withColumn("_side", F.explode(sides)).withColumn("_name", F.col("_side.name"))
    answer = F.max(F.when(~F.col("_side.asks"), F.struct(*columns)))
    named = Window.partitionBy("league_id", "game_date", "_name")
    return both.withColumn(out, answer.over(named)).filter("_side.asks").drop("_side", "_name")


def backfill_opponent_points(games: DataFrame) -> DataFrame:
    """Fill a null opp_pts from the mirror row's pts, then a null win from both scores.

    The mirror of a row has the same league and date and its team is this row's opponent.
    Existing values are kept. One row per input row (keys are unique per team-game).
    """
    opp = F.coalesce(F.col("opp_pts"), F.col("_mirror.pts"))
    win = F.when(F.col("win").isNull() & F.col("pts").isNotNull() & opp.isNotNull(),
                 F.when(F.col("pts") > opp, 1).otherwise(0)).otherwise(F.col("win"))
    return with_opponent_row(games, ["pts"], "_mirror").withColumns({"opp_pts": opp, "win": win}).select(*games.columns)


def league_teams(games: DataFrame) -> DataFrame:
    return games.select("league_id", "team").distinct()


def known_opponents(games: DataFrame) -> DataFrame:
    """Rows whose opponent also occurs as a team of the same league (a semi join: never multiplies)."""
    teams = league_teams(games).withColumnRenamed("team", "opponent")
    return games.join(teams, on=["league_id", "opponent"], how="left_semi").select(*games.columns)


def unresolved_opponents(games: DataFrame, k: int | None = 10) -> DataFrame:
    """Opponent spellings that never occur as a team of their league, with their row counts.

    Per league only the first k in text order are reported (a bounded data-quality sample).
    """
    teams = league_teams(games).withColumnRenamed("team", "opponent")
    bad = (games.join(teams, on=["league_id", "opponent"], how="left_anti")
           .groupBy("league_id", "opponent").agg(F.count(F.lit(1)).alias("rows")))
    if k is None:
        return bad
    w = Window.partitionBy("league_id").orderBy("opponent")
    return bad.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")
