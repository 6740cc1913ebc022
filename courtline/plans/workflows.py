"""End-to-end workflows over stored stage tables: cold builds, refreshes, archive loads, retraining.

Each workflow reads the raw input folder, writes every stage it produces to a workspace on shared
storage (whole-table overwrites that readers never see half-written, season-partitioned appends
for the archive, league-partitioned overwrites for per-league rebuilds) and returns the stage a
caller looks at. Later stages always read the written table of the stage before, which cuts
lineage and lets a lost executor recompute from stored files rather than from the raw inputs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline import config
from courtline.operators import models
from courtline.operators.corrections import chosen_rows, corrections, versions
from courtline.operators.incremental import (archive_additions, changed_pages, failed_pages, incremental_merge,
                                             missing_partitions, retrain_decision, with_ingest_seq)
from courtline.operators.schedule import merge_schedules
from courtline.plans.context import Run
from courtline.plans.features import feature_dataset, team_features
from courtline.plans.games import clean_games
from courtline.plans.predict import predict_upcoming
from courtline.plans.training import train_and_compare
from courtline.sources.api import api_schedule_ingest
from courtline.sources.html import html_gamelog_extract, html_schedule_extract
from courtline.sources.readers import RawInputs
from courtline.sources.schemas import RAW_TABLES
from courtline.sources.sinks import Workspace

log = logging.getLogger(__name__)

PREDICTION_COLUMNS = ["league_id", "date", "home_team", "away_team", "home_prob", "away_prob",
                      "predicted_winner", "is_fallback"]
GAME_RESULT_COLUMNS = ["league_id", "team", "game_date", "opponent", "win", "pts", "opp_pts"]
COMPARISON_COLUMNS = ["model", "accuracy", "roc_auc", "f1", "log_loss", "cv_auc_mean", "cv_auc_std", "is_best"]
API_LOG_COLUMNS = ["GAME_ID", "league_id", "Team", "GAME_DATE", "MATCHUP", "WL", "PTS", "fetched_at"]
ARCHIVE_TEXT_COLUMNS = ["league_id", "Season", "Team", "Date", "HomeAway", "Opp", "Tm", "Opp_1"]


# ----- the stored current-season log ----------------------------------------------------------

def split_by_fetch(api_log: DataFrame, cutoff: str = config.DEFAULT_INCREMENTAL_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """The log as stored before `cutoff` (fetched earlier) and the batch fetched since."""
    t = F.to_timestamp(F.lit(cutoff))
    return api_log.filter(F.col("fetched_at") < t), api_log.filter(F.col("fetched_at") >= t)


def merge_new_games(ws: Workspace, stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a fetched batch to the stored log and rewrite the stored log (`api_gamelogs`)."""
    return ws.overwrite("api_gamelogs", incremental_merge(stored, batch))


# ----- the archive: the given table plus season-partitioned appends of loaded pages ------------

ARCHIVE_APPENDS = "archive_appends"


def archive_of(ws: Workspace, base: DataFrame) -> DataFrame:
    """The archive as stored: the base table plus every batch appended to this workspace."""
    if not ws.exists(ARCHIVE_APPENDS):
        return base
    appended = ws.spark.read.schema(RAW_TABLES["archive_gamelogs"]).parquet(ws.path(ARCHIVE_APPENDS) + "/data")
    return base.unionByName(appended.select(*base.columns))


def archive_page_load(ws: Workspace, base_archive: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse game-log pages and append their new rows to the archive, partitioned by season.

    Pages that this workspace has loaded before are not parsed again unless their text has changed.
    Returns the rows added (as stored) and the pages that yielded no row (also written, as
    `failed_pages`). Loading the same pages again adds no rows.
    """
    existing = archive_of(ws, base_archive)
    fresh = ws.overwrite("pages_to_load", changed_pages(pages, ws.read("loaded_pages") if ws.exists("loaded_pages") else None))
    parsed = ws.overwrite("parsed_pages", html_gamelog_extract(fresh.drop("digest")))
    added = with_ingest_seq(archive_additions(existing, parsed), existing)
    added = ws.overwrite("archive_batch", added.select(*base_archive.columns))
    ws.append(ARCHIVE_APPENDS, added, partition_by=["Season"])
    failed = failed_pages(fresh, parsed)
    if ws.exists("failed_pages"):
        failed = failed.unionByName(ws.read("failed_pages").join(fresh, "page_id", "left_anti"))
    failed = ws.overwrite("failed_pages", failed)
    ws.append("loaded_pages", fresh.select("page_id", "digest"))
    return added, failed


def write_archive_by_season(ws: Workspace, archive: DataFrame, name: str = "archive_by_season") -> DataFrame:
    """Append the archive one season batch at a time (latest season first) and read it back.

    The season list is a handful of values; each append is one distributed write of that season's
    partition, committed as a unit.
    """
    seasons = sorted((r["Season"] for r in archive.select("Season").distinct().collect()), reverse=True)
    for s in seasons:
        ws.append(name, archive.filter(F.col("Season") == s), partition_by=["Season"])
    back = ws.spark.read.schema(archive.schema).parquet(ws.path(name) + "/data")
    return back.select(*archive.columns)


# ----- model bookkeeping -----------------------------------------------------------------------

def _train_and_save(r: Run, features: DataFrame, forest_candidates: list[dict] | None) -> DataFrame:
    table, _ = train_and_compare(r.spark, features, r.ws.path("best_model"), forest_candidates=forest_candidates)
    return r.ws.overwrite("model_comparison", table)


def _predict(r: Run, team_state: DataFrame, availability: DataFrame) -> DataFrame:
    model, _ = models.load_model(r.ws.path("best_model"))
    fixtures = r.ws.overwrite("schedule", api_schedule_ingest(r.raw.schedule_feed, r.aliases))
    return r.ws.overwrite("predictions", predict_upcoming(model, fixtures, team_state, availability, r.aliases))


def _has_model(ws: Workspace) -> bool:
    return models.newest_model(ws.path("best_model"), ws.spark) is not None


def save_baseline_model(r: Run, features: DataFrame) -> None:
    """Fit the default logistic regression on the time-ordered training rows and save it as the
    best model: the state a refresh expects when no comparison has run in this workspace yet."""
    from courtline.operators.splits import temporal_split
    train = temporal_split(features).filter(F.col("split") == "train")
    models.save_model(models.fit_logistic(train), config.MODEL_NAMES[0], r.ws.path("best_model"))


# ----- workflows ---------------------------------------------------------------------------------

def full_build(spark: SparkSession, base_dir: str, ws: Workspace | None = None,
               forest_candidates: list[dict] | None = None) -> DataFrame:
    """Cold build: games, features, injuries and availability, model comparison, predictions."""
    r = Run(spark, base_dir, "full_build", workspace=ws)
    features = r.features
    r.injuries
    availability = r.availability
    _train_and_save(r, features, forest_candidates)
    return _predict(r, r.ws.read("team_features"), availability).select(*PREDICTION_COLUMNS)


def smart_update(spark: SparkSession, base_dir: str, stored_log: DataFrame, batch: DataFrame,
                 ws: Workspace) -> DataFrame:
    """Add games newer than the stored mark, rebuild games, features and predictions; never retrain.

    Predictions are rewritten with the model already saved in `ws`; without one they are left
    as they are (a cold build must run first).
    """
    merged = merge_new_games(ws, stored_log, batch)
    r = Run(spark, base_dir, "smart_update", workspace=ws, api_log=merged)
    r.ws.overwrite("players", r.players)
    games = r.games
    r.features
    r.injuries
    availability = r.availability
    if _has_model(ws):
        _predict(r, r.ws.read("team_features"), availability)
    return games.select(*GAME_RESULT_COLUMNS)


def quick_update(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Replace the current season wholesale, reuse the stored archive, rebuild games and features."""
    ws = ws or Workspace.fresh(spark, "quick_update")
    archive = archive_of(ws, RawInputs(spark, base_dir).archive_gamelogs)
    r = Run(spark, base_dir, "quick_update", workspace=ws, archive=archive)
    games = r.games
    r.features
    return games.select(*GAME_RESULT_COLUMNS)


def train_only(spark: SparkSession, base_dir: str, ws: Workspace | None = None,
               forest_candidates: list[dict] | None = None) -> DataFrame:
    """Retrain and compare models from the stored features table, then rescore fixtures.

    Stages that the workspace does not hold yet (features, team state, availability) are built
    and stored first, exactly as the feature build writes them.
    """
    r = Run(spark, base_dir, "train_only", workspace=ws)
    features = r.ws.read("features") if r.ws.exists("features") else r.features
    team_state = r.ws.read("team_features") if r.ws.exists("team_features") else r.team_state
    availability = r.ws.read("availability") if r.ws.exists("availability") else r.availability
    table = _train_and_save(r, features, forest_candidates)
    _predict(r, team_state, availability)
    return table.select(*COMPARISON_COLUMNS)


def league_cold_backfill(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Load archive pages for missing team-seasons, then rebuild games of the touched leagues only.

    Every page that is new or changed is parsed, but only rows whose (team, season, date) is not stored yet
    are appended, so pages of complete team-seasons add nothing. Games are replaced per league (a new
    version of each touched league's partition), so other leagues' rows are never rewritten.
    Returns the team-seasons still missing afterwards.
    """
    r = Run(spark, base_dir, "league_cold_backfill", workspace=ws)
    added, _ = archive_page_load(r.ws, r.raw.archive_gamelogs, r.raw.gamelog_pages)
    extended = archive_of(r.ws, r.raw.archive_gamelogs)
    touched = added.select("league_id").distinct()
    games = clean_games(r.raw.api_gamelogs.join(touched, "league_id", "left_semi"),
                        extended.join(touched, "league_id", "left_semi"), r.aliases)
    r.ws.overwrite_partitions("games_by_league", games, ["league_id"])
    return missing_partitions(extended)


def correction_refresh(ws: Workspace, stored: DataFrame, fetched: DataFrame, archive: DataFrame, aliases: DataFrame,
                       ratios: DataFrame) -> DataFrame:
    """Put the latest fetched version of every team-game in the stored log and list what that changed.

    `fetched` holds all rows fetched so far. Rewrites the log (`api_gamelogs`), then games and features of
    the leagues that corrections touch, and no others. Run again on the rewritten log, it finds nothing.
    """
    found = ws.overwrite("game_versions", versions(stored.unionByName(fetched), aliases))
    changed = ws.overwrite("corrections", corrections(found))
    log = ws.overwrite("api_gamelogs", chosen_rows(stored.unionByName(fetched), found, "last"))
    touched = changed.select("league_id").distinct()
    games = clean_games(log.join(touched, "league_id", "left_semi"), archive.join(touched, "league_id", "left_semi"), aliases)
    games = ws.overwrite("corrected_games", games)
    ws.overwrite_partitions("games_by_league", games, ["league_id"])
    ws.overwrite_partitions("features_by_league", feature_dataset(team_features(games), ratios), ["league_id"])
    return changed


def schedule_refresh(spark: SparkSession, base_dir: str, ws: Workspace | None = None,
                     as_of: str = config.DEFAULT_AS_OF) -> DataFrame:
    """Replace the stored schedule by the distinct fixtures of the schedule pages and the feed.

    A league with no fixture in either keeps its old schedule: the one this workspace holds, else
    the `stored_schedule` table. Such leagues are stored as `leagues_on_old_schedule`, and a
    warning says how many there are.
    """
    r = Run(spark, base_dir, "schedule_refresh", workspace=ws)
    previous = r.ws.read("schedule") if r.ws.exists("schedule") else r.raw.stored_schedule
    fresh = r.ws.overwrite("fetched_schedule", merge_schedules([
        html_schedule_extract(r.raw.schedule_pages, r.aliases, as_of), api_schedule_ingest(r.raw.schedule_feed, r.aliases)]))
    old = previous.select("league_id").distinct().join(fresh, "league_id", "left_anti")
    left = r.ws.overwrite("leagues_on_old_schedule", old).count()
    if left:
        log.warning("%d leagues keep their old schedule: no page or feed lists a fixture of theirs", left)
    return r.ws.overwrite("schedule", merge_schedules([fresh], previous))


def retrain_check(ws: Workspace, before: DataFrame, after: DataFrame,
                  min_new_games: int = config.RETRAIN_MIN_NEW_GAMES) -> DataFrame:
    """retrain_decision with `has_model` read from the workspace."""
    return retrain_decision(before, after, min_new_games, has_model=_has_model(ws))
