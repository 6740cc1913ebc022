"""Runnable jobs: each takes a SparkSession and the folder of raw input tables and returns a DataFrame.

These are the entry points a scheduler (or a notebook) calls; each builds its stages from the raw
tables in that folder and writes stage tables to a fresh workspace on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline import config
from courtline.operators import cleaning, matchups, ratings, windows
from courtline.plans.context import Run


def clean_games_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw current-season and archived logs to the games table (written, then read back)."""
    return Run(spark, base_dir, "clean_games").games


def rolling_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.rolling_stats(Run(spark, base_dir, "rolling_stats").games)


def recent_form_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.recent_form(Run(spark, base_dir, "recent_form").games)


def win_streak_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.win_streak(Run(spark, base_dir, "win_streak").games)


def rest_days_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.rest_days(Run(spark, base_dir, "rest_days").games)


def elo_rating_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings.elo_rating(Run(spark, base_dir, "elo_rating").games)


def elo_leaders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings.elo_leaders(ratings.elo_rating(Run(spark, base_dir, "elo_leaders").games))


def team_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return Run(spark, base_dir, "team_features").team_state


def drop_warmup_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return matchups.drop_warmup_rows(Run(spark, base_dir, "drop_warmup_rows").team_state).select(
        "league_id", "team", "game_date", "roll_pts", "form")


def matchup_differentials_job(spark: SparkSession, base_dir: str) -> DataFrame:
    r = Run(spark, base_dir, "matchup_differentials")
    out = r.ws.overwrite("matchups", matchups.matchup_differentials(matchups.drop_warmup_rows(r.team_state)))
    if out.isEmpty():
        raise ValueError("the matchup join produced no rows: no team-game has its opponent's row")
    return out


def feature_dataset_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-ready matchup table; also records opponents that never occur as a team."""
    r = Run(spark, base_dir, "feature_dataset")
    out = r.features
    r.ws.overwrite("unresolved_opponents", cleaning.unresolved_opponents(r.games, k=None))
    return out


# ----- ingest and cleaning -------------------------------------------------------------------

def api_gamelog_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.sources.api import api_gamelog_ingest
    r = Run(spark, base_dir, "api_gamelog_ingest")
    return api_gamelog_ingest(r.raw.api_gamelogs, r.aliases)


def api_snapshot_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player snapshot with a fixed schema; replaces the stored players table."""
    from courtline.sources.api import api_snapshot_ingest
    r = Run(spark, base_dir, "api_snapshot_ingest")
    return r.ws.overwrite("players", api_snapshot_ingest(r.raw.players, r.aliases))


def api_schedule_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.sources.api import api_schedule_ingest
    r = Run(spark, base_dir, "api_schedule_ingest")
    return api_schedule_ingest(r.raw.schedule_feed, r.aliases)


def injury_json_flatten_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.sources.injury_feed import injury_json_flatten
    return injury_json_flatten(Run(spark, base_dir, "injury_json_flatten").raw.injury_payloads).drop("fetched_at")


def normalize_team_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.teams import normalize_team_mapping
    r = Run(spark, base_dir, "normalize_team")
    return normalize_team_mapping(r.raw.api_gamelogs, r.aliases)


def normalize_feed_team_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.roster import normalize_feed_team
    from courtline.sources.injury_feed import injury_json_flatten
    r = Run(spark, base_dir, "normalize_feed_team")
    out = normalize_feed_team(injury_json_flatten(r.raw.injury_payloads), r.aliases)
    return out.select("payload_id", "league_id", "player_name", "team_abbr", "team")


def clean_api_games_job(spark: SparkSession, base_dir: str) -> DataFrame:
    r = Run(spark, base_dir, "clean_api_games")
    return cleaning.clean_api_games(r.raw.api_gamelogs, r.aliases).drop("GAME_ID", "raw_team")


def clean_archive_games_job(spark: SparkSession, base_dir: str) -> DataFrame:
    r = Run(spark, base_dir, "clean_archive_games")
    return cleaning.clean_archive_games(r.raw.archive_gamelogs, r.aliases)


def dedupe_archive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.dedupe_archive(Run(spark, base_dir, "dedupe_archive").raw.archive_gamelogs)


def archive_anti_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    r = Run(spark, base_dir, "archive_anti_join")
    arch = cleaning.clean_archive_games(r.raw.archive_gamelogs, r.aliases)
    api = cleaning.clean_api_games(r.raw.api_gamelogs, r.aliases)
    return cleaning.archive_anti_join(arch, api)


def merge_sources_job(spark: SparkSession, base_dir: str) -> DataFrame:
    r = Run(spark, base_dir, "merge_sources")
    api = cleaning.clean_api_games(r.raw.api_gamelogs, r.aliases)
    arch = cleaning.clean_archive_games(r.raw.archive_gamelogs, r.aliases)
    return cleaning.merge_sources(api, arch)


def backfill_opponent_points_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return Run(spark, base_dir, "backfill_opponent_points").games


def known_opponents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.known_opponents(Run(spark, base_dir, "known_opponents").games)


def unresolved_opponents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.unresolved_opponents(Run(spark, base_dir, "unresolved_opponents").games)


def missing_partitions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.incremental import missing_partitions
    return missing_partitions(Run(spark, base_dir, "missing_partitions").raw.archive_gamelogs)


def high_water_mark_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.incremental import high_water_mark
    return high_water_mark(Run(spark, base_dir, "high_water_mark").raw.api_gamelogs)


def html_gamelog_extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.sources.html import html_gamelog_extract
    return html_gamelog_extract(Run(spark, base_dir, "html_gamelog_extract").raw.gamelog_pages).drop("row_pos")


def team_directory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.teams import team_directory
    return team_directory(Run(spark, base_dir, "team_directory").aliases)


# ----- players, injuries and availability ----------------------------------------------------

def player_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return Run(spark, base_dir, "player_value").values.select("player_id", "league_id", "player_name", "team", "value")


def status_availability_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.roster import status_availability
    from courtline.sources.injury_feed import injury_json_flatten
    r = Run(spark, base_dir, "status_availability")
    out = status_availability(injury_json_flatten(r.raw.injury_payloads))
    return out.select("payload_id", "league_id", "player_name", "status", "availability_factor", "is_available")


def games_played_availability_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.roster import games_played_availability
    return games_played_availability(Run(spark, base_dir, "games_played_availability").values)


def roster_strength_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return Run(spark, base_dir, "roster_strength").roster_ratios


def availability_leaders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.roster import availability_leaders
    return availability_leaders(Run(spark, base_dir, "availability_leaders").roster_ratios)


def attach_player_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.roster import attach_player_values, normalize_feed_team, status_availability
    from courtline.sources.injury_feed import injury_json_flatten
    r = Run(spark, base_dir, "attach_player_values")
    entries = status_availability(normalize_feed_team(injury_json_flatten(r.raw.injury_payloads), r.aliases))
    out = attach_player_values(entries, r.values)
    return out.select("payload_id", "league_id", "player_name", "team", "player_value")


def injuries_with_fallback_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current injury report per league; replaces the stored injuries table."""
    return Run(spark, base_dir, "injuries_with_fallback").injuries


def team_availability_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return Run(spark, base_dir, "team_availability").availability


def injury_only_availability_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Availability from the injury list alone, as read back from its text (CSV) copy."""
    from courtline.operators.roster import coerce_injury_types, injury_only_availability
    r = Run(spark, base_dir, "injury_only_availability")
    text = r.ws.path("injuries_text")
    (r.injuries.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(text))
    back = spark.read.option("header", True).option("inferSchema", False).csv(text)
    back = back.withColumn("league_id", F.col("league_id").cast("long"))
    return injury_only_availability(coerce_injury_types(back))


def repair_player_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.roster import repair_player_values
    r = Run(spark, base_dir, "repair_player_values")
    return repair_player_values(r.injuries, r.values).select("league_id", "player_name", "team", "player_value")


def injury_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.roster import injury_report
    r = Run(spark, base_dir, "injury_report")
    return injury_report(r.injuries, r.values)


def roster_differential_job(spark: SparkSession, base_dir: str) -> DataFrame:
    r = Run(spark, base_dir, "roster_differential")
    m = matchups.matchup_differentials(matchups.drop_warmup_rows(r.team_state))
    return matchups.roster_differential(m, r.roster_ratios).select("league_id", "team", "game_date", "diff_roster")


def finalize_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return Run(spark, base_dir, "finalize_features").features


# ----- schedule and fixtures --------------------------------------------------------------------

def upcoming_fixtures_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.schedule import upcoming_fixtures
    from courtline.sources.api import api_schedule_ingest
    r = Run(spark, base_dir, "upcoming_fixtures")
    return upcoming_fixtures(api_schedule_ingest(r.raw.schedule_feed, r.aliases, days_ahead=None))


def schedule_back_to_back_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.schedule import schedule_back_to_back
    from courtline.sources.api import api_schedule_ingest
    r = Run(spark, base_dir, "schedule_back_to_back")
    return schedule_back_to_back(api_schedule_ingest(r.raw.schedule_feed, r.aliases))


def latest_team_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.schedule import latest_team_state
    return latest_team_state(Run(spark, base_dir, "latest_team_state").team_state)


def _fixture_rows(r: Run) -> DataFrame:
    from courtline.operators.schedule import fixture_features, latest_team_state, schedule_back_to_back
    from courtline.sources.api import api_schedule_ingest
    fixtures = api_schedule_ingest(r.raw.schedule_feed, r.aliases)
    return fixture_features(fixtures, latest_team_state(r.team_state), schedule_back_to_back(fixtures),
                            r.availability)


def fixture_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _fixture_rows(Run(spark, base_dir, "fixture_features"))


def format_predictions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display rows for upcoming fixtures scored with the fixed Elo-difference score."""
    from courtline.operators.schedule import elo_score, format_predictions
    r = Run(spark, base_dir, "format_predictions")
    return format_predictions(elo_score(_fixture_rows(r)), r.aliases, r.availability)


# ----- exploration ----------------------------------------------------------------------------

def home_advantage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.explore import home_advantage
    return home_advantage(Run(spark, base_dir, "home_advantage").games)


def feature_correlation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.explore import feature_correlation
    return feature_correlation(Run(spark, base_dir, "feature_correlation").features)


def feature_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.explore import feature_histogram
    return feature_histogram(Run(spark, base_dir, "feature_histogram").features)


# ----- splits, metrics and models ---------------------------------------------------------------

SPLIT_KEYS = ["league_id", "team", "game_date"]


def _split(r: Run) -> DataFrame:
    from courtline.operators.splits import temporal_split
    return temporal_split(r.features)


def _elo_scored_test(r: Run) -> DataFrame:
    from courtline.functions.numeric import logistic_elo_probability
    return (_split(r).filter(F.col("split") == "test")
            .withColumn("p", logistic_elo_probability("diff_elo")))


def temporal_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _split(Run(spark, base_dir, "temporal_split")).select(*SPLIT_KEYS, "split")


def stratified_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.splits import stratified_split
    return stratified_split(Run(spark, base_dir, "stratified_split").features).select(*SPLIT_KEYS, "win", "split")


def dataset_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.explore import dataset_profile
    r = Run(spark, base_dir, "dataset_profile")
    return dataset_profile(r.games, _split(r))


def classification_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.metrics import classification_metrics
    return classification_metrics(_elo_scored_test(Run(spark, base_dir, "classification_metrics")))


def roc_auc_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.metrics import roc_auc
    return roc_auc(_elo_scored_test(Run(spark, base_dir, "roc_auc")))


def confusion_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.metrics import confusion_matrix
    return confusion_matrix(_elo_scored_test(Run(spark, base_dir, "confusion_matrix")))


def _train(r: Run) -> DataFrame:
    from courtline.plans.training import split_rows
    return split_rows(r.features)[0]


def standardize_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline import config
    from courtline.operators.models import feature_moments, standardize_features
    r = Run(spark, base_dir, "standardize_features")
    s = _split(r)
    z = standardize_features(s, feature_moments(s.filter(F.col("split") == "train")))
    return z.select(*SPLIT_KEYS, "split", *[f"z_{f}" for f in config.FEATURES])


def logistic_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.models import fit_logistic, logistic_coefficients
    r = Run(spark, base_dir, "logistic_fit")
    model = fit_logistic(_split(r).filter(F.col("split") == "train"))
    return spark.createDataFrame(logistic_coefficients(model), "feature string, coefficient double")


def logistic_grid_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.models import logistic_grid_search
    r = Run(spark, base_dir, "logistic_grid_search")
    train = _train(r)
    rows, _ = logistic_grid_search(train)
    train.unpersist()
    return spark.createDataFrame([(x["c"], x["cv_auc_mean"], x["cv_auc_std"], x["chosen"]) for x in rows],
                                 "c double, cv_auc_mean double, cv_auc_std double, chosen boolean")


def cross_validated_auc_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold AUCs of the default logistic regression (C = 1) on the training rows."""
    from courtline.operators.models import cross_validated_auc
    r = Run(spark, base_dir, "cross_validated_auc")
    train = _train(r)
    rows = cross_validated_auc(train)
    train.unpersist()
    return spark.createDataFrame([(x["fold"], x["n"], x["auc"]) for x in rows], "fold int, n bigint, auc double")


def forest_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.models import fit_forest, score_rows
    r = Run(spark, base_dir, "forest_fit")
    s = _split(r).persist()
    model = fit_forest(s.filter(F.col("split") == "train"))
    out = score_rows(model, s.filter(F.col("split") == "test"), keep=SPLIT_KEYS).drop("prediction")
    return r.ws.overwrite("forest_scores", out)


def forest_random_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.models import forest_candidates, forest_random_search
    r = Run(spark, base_dir, "forest_random_search")
    train = _train(r)
    rows, _ = forest_random_search(train, forest_candidates())
    train.unpersist()
    return spark.createDataFrame([(x["candidate"], x["params"], x["cv_auc_mean"], x["cv_auc_std"], x["chosen"])
                                  for x in rows],
                                 "candidate int, params string, cv_auc_mean double, cv_auc_std double, chosen boolean")


def feature_importance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from pyspark.sql import Window
    from courtline.operators.models import fit_forest, fit_logistic, forest_importances, logistic_coefficients
    r = Run(spark, base_dir, "feature_importance")
    train = _split(r).filter(F.col("split") == "train").persist()
    lr = [(f, c) for f, c in logistic_coefficients(fit_logistic(train)) if f != "(intercept)"]
    rf = forest_importances(fit_forest(train))
    rows = [("Logistic Regression", f, v, abs(v)) for f, v in lr] + [("Random Forest", f, v, abs(v)) for f, v in rf]
    df = spark.createDataFrame(rows, "model string, feature string, importance double, abs_importance double")
    w = Window.partitionBy("model").orderBy(F.col("abs_importance").desc(), "feature")
    return df.withColumn("rank", F.row_number().over(w))


def score_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature row scored by the logistic model fitted on the training split."""
    from courtline.operators.models import fit_logistic, score_rows
    r = Run(spark, base_dir, "score_rows")
    model = fit_logistic(_split(r).filter(F.col("split") == "train"))
    return score_rows(model, r.features, keep=[*SPLIT_KEYS, "win"])


def _compare(r: Run):
    from courtline.plans.training import train_and_compare
    table, model = train_and_compare(r.spark, r.features, r.ws.path("best_model"))
    return r.ws.overwrite("model_comparison", table), model


def train_and_compare_job(spark: SparkSession, base_dir: str) -> DataFrame:
    table, _ = _compare(Run(spark, base_dir, "train_and_compare"))
    return table.drop("position")


def model_leaderboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    table, _ = _compare(Run(spark, base_dir, "model_leaderboard"))
    return table.select("position", "model", "roc_auc", "accuracy", "f1", "log_loss", "cv_auc_mean",
                        "cv_auc_std", "is_best")


def model_save_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of the best model when it was saved and after a new session loaded it."""
    from courtline.operators.models import load_model, score_rows
    from courtline.sources.sinks import Workspace
    r = Run(spark, base_dir, "model_save_load")
    _, model = _compare(r)
    saved = r.ws.overwrite("scores_saved", score_rows(model, r.features, keep=SPLIT_KEYS))
    later = Workspace(spark.newSession(), r.ws.root)
    loaded, name = load_model(later.path("best_model"), later.spark)
    later.overwrite("scores_loaded", score_rows(loaded, later.read("features"), keep=SPLIT_KEYS))
    return (saved.withColumnRenamed("probability", "probability_saved")
            .join(r.ws.read("scores_loaded").withColumnRenamed("probability", "probability_loaded"), on=SPLIT_KEYS)
            .select(*SPLIT_KEYS, F.lit(name).alias("model_name"), "probability_saved", "probability_loaded"))


def predict_upcoming_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and save the best model, reload it, and score the upcoming fixtures."""
    from courtline.operators.models import load_model
    from courtline.plans.predict import predict_upcoming
    from courtline.sources.api import api_schedule_ingest
    r = Run(spark, base_dir, "predict_upcoming")
    _compare(r)
    model, _ = load_model(r.ws.path("best_model"))
    fixtures = api_schedule_ingest(r.raw.schedule_feed, r.aliases)
    out = predict_upcoming(model, fixtures, r.team_state, r.availability, r.aliases)
    return r.ws.overwrite("predictions", out)


# ----- incremental loads, archive pages and end-to-end workflows -------------------------------

def incremental_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows fetched since the cutoff applied to the log stored before it; the rewritten log."""
    from courtline.plans.workflows import API_LOG_COLUMNS, merge_new_games, split_by_fetch
    r = Run(spark, base_dir, "incremental_merge")
    stored, batch = split_by_fetch(r.raw.api_gamelogs)
    return merge_new_games(r.ws, r.ws.overwrite("api_gamelogs_before", stored), batch).select(*API_LOG_COLUMNS)


def retrain_decision_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per league, whether the games added by the incremental merge call for retraining."""
    from courtline.operators.incremental import retrain_decision
    from courtline.plans.workflows import merge_new_games, split_by_fetch
    r = Run(spark, base_dir, "retrain_decision")
    stored, batch = split_by_fetch(r.raw.api_gamelogs)
    before = r.ws.overwrite("api_gamelogs_before", stored)
    return retrain_decision(before, merge_new_games(r.ws, before, batch))


def merge_schedules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly pages, playoff pages and the feed in one schedule, with the stored one as fallback."""
    from courtline.operators.schedule import merge_schedules
    from courtline.sources.api import api_schedule_ingest
    from courtline.sources.html import html_schedule_extract
    r = Run(spark, base_dir, "merge_schedules")
    pages = r.raw.schedule_pages
    playoffs = F.col("month") == "playoffs"
    sources = [html_schedule_extract(pages.filter(kind), r.aliases, config.DEFAULT_AS_OF) for kind in (~playoffs, playoffs)]
    merged = r.ws.overwrite("fetched_schedule", merge_schedules([*sources, api_schedule_ingest(r.raw.schedule_feed, r.aliases)]))
    return merge_schedules([merged], r.raw.stored_schedule)


def schedule_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.plans.workflows import schedule_refresh
    return schedule_refresh(spark, base_dir)


def html_schedule_extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixtures from the reference day on that the raw schedule pages list."""
    from courtline.sources.html import html_schedule_extract
    r = Run(spark, base_dir, "html_schedule_extract")
    return html_schedule_extract(r.raw.schedule_pages, r.aliases, config.DEFAULT_AS_OF)


def season_standings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.operators.standings import season_standings
    return season_standings(Run(spark, base_dir, "season_standings").games)


def archive_page_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the raw game-log pages newly appended to the archive."""
    from courtline.plans.workflows import ARCHIVE_TEXT_COLUMNS, archive_page_load
    r = Run(spark, base_dir, "archive_page_load")
    added, _ = archive_page_load(r.ws, r.raw.archive_gamelogs, r.raw.gamelog_pages)
    return added.select(*ARCHIVE_TEXT_COLUMNS)


def table_overwrite_append_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive appended season by season and read back: rows per season."""
    from courtline.plans.workflows import write_archive_by_season
    r = Run(spark, base_dir, "table_overwrite_append")
    back = write_archive_by_season(r.ws, r.raw.archive_gamelogs)
    return back.groupBy("Season").agg(F.count(F.lit(1)).alias("rows"))


def full_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.plans.workflows import full_build
    return full_build(spark, base_dir)


def smart_update_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log stored before the cutoff was built and a model saved; the batch since is applied."""
    from courtline.plans.workflows import save_baseline_model, smart_update, split_by_fetch
    first = Run(spark, base_dir, "smart_update")
    stored, batch = split_by_fetch(first.raw.api_gamelogs)
    stored = first.ws.overwrite("api_gamelogs", stored)
    previous = Run(spark, base_dir, workspace=first.ws, api_log=stored)
    save_baseline_model(previous, previous.features)
    return smart_update(spark, base_dir, stored, batch, first.ws)


def quick_update_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.plans.workflows import quick_update
    return quick_update(spark, base_dir)


def train_only_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.plans.workflows import train_only
    return train_only(spark, base_dir)


def league_cold_backfill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from courtline.plans.workflows import league_cold_backfill
    return league_cold_backfill(spark, base_dir)


def injury_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """From when to when each player had which injury status, over all fetched reports."""
    from courtline.operators.injury_history import injury_history
    r = Run(spark, base_dir, "injury_history")
    return injury_history(r.raw.injury_payloads, r.aliases)


def season_backtest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well a model of all earlier seasons predicts each season."""
    from courtline.plans.training import season_backtest
    return season_backtest(Run(spark, base_dir, "season_backtest").features)


def game_day_availability_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both sides' roster availability before every game, by the injury report known that day."""
    from courtline.operators.game_day import game_day_availability
    r = Run(spark, base_dir, "game_day_availability")
    return game_day_availability(r.games, r.raw.injury_payloads, r.values, r.aliases)


def correction_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What later fetches corrected in a log that stored each team-game as it first arrived."""
    from courtline.operators.corrections import chosen_rows, versions
    from courtline.plans.workflows import correction_refresh
    r = Run(spark, base_dir, "correction_refresh")
    fetched = r.raw.api_gamelogs
    stored = r.ws.overwrite("api_gamelogs_before", chosen_rows(fetched, versions(fetched, r.aliases), "first"))
    return correction_refresh(r.ws, stored, fetched, r.archive, r.aliases, r.roster_ratios)


def power_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every team of every season rated in points, adjusted for the strength of its opponents."""
    from courtline.operators.power import meetings, power_ratings
    r = Run(spark, base_dir, "power_ratings")
    return power_ratings(r.ws.overwrite("meetings", meetings(r.games)))


def season_outlook_job(spark: SparkSession, base_dir: str, as_of: str = config.DEFAULT_AS_OF,
                       last_day: str = config.SEASON_LAST_DAY, places: int = 8) -> DataFrame:
    """How the current season ends: each team's expected wins and chances of finishing first and near the top."""
    from courtline.operators.outlook import open_fixtures, remaining_season, season_outlook
    from courtline.plans.workflows import schedule_refresh
    r = Run(spark, base_dir, "season_outlook")
    fixtures = open_fixtures(schedule_refresh(spark, base_dir, r.ws, as_of), r.games, as_of, last_day)
    rest = remaining_season(fixtures, r.games, ratings.elo_rating(r.games), as_of)
    return season_outlook(r.ws.overwrite("remaining_season", rest), places)
