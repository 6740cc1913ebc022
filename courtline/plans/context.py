"""Shared inputs and derived stages of one job run over one input folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from courtline.operators.roster import injuries_with_fallback, player_value, roster_strength, \
    games_played_availability, team_availability
from courtline.plans.features import feature_dataset, team_features
from courtline.plans.games import clean_games
from courtline.sources.api import api_snapshot_ingest
from courtline.sources.readers import RawInputs
from courtline.sources.sinks import Workspace


class Run:
    """Raw inputs of `base_dir`, a fresh workspace for stage tables, and memoised stages.

    Stages that several later steps read (games, team state, features) are written to the
    workspace and read back, which cuts lineage and avoids recomputing them per consumer.
    """

    def __init__(self, spark: SparkSession, base_dir: str, label: str = "run", workspace: Workspace | None = None,
                 api_log: DataFrame | None = None, archive: DataFrame | None = None):
        self.spark = spark
        self.raw = RawInputs(spark, base_dir)
        self.ws = workspace or Workspace.fresh(spark, label)
        self._api_log = api_log
        self._archive = archive

    @property
    def api_log(self) -> DataFrame:
        """The current-season game log: the raw table unless the run was given a stored one."""
        return self._api_log if self._api_log is not None else self.raw.api_gamelogs

    @property
    def archive(self) -> DataFrame:
        return self._archive if self._archive is not None else self.raw.archive_gamelogs

    @cached_property
    def aliases(self) -> DataFrame:
        return self.raw.team_aliases

    @cached_property
    def players(self) -> DataFrame:
        return api_snapshot_ingest(self.raw.players, self.aliases, trim_names=False)

    @cached_property
    def values(self) -> DataFrame:
        return player_value(self.players)

    @cached_property
    def games(self) -> DataFrame:
        out = self.ws.overwrite("games", clean_games(self.api_log, self.archive, self.aliases))
        if out.isEmpty():
            raise ValueError("neither the current-season log nor the archive has a valid game")
        return out

    @cached_property
    def team_state(self) -> DataFrame:
        return self.ws.overwrite("team_features", team_features(self.games))

    @cached_property
    def roster_ratios(self) -> DataFrame:
        return roster_strength(games_played_availability(self.values))

    @cached_property
    def features(self) -> DataFrame:
        out = self.ws.overwrite("features", feature_dataset(self.team_state, self.roster_ratios))
        if out.isEmpty():
            raise ValueError("the matchup join produced no rows: no team-game has its opponent's row")
        return out

    @cached_property
    def injuries(self) -> DataFrame:
        return self.ws.overwrite("injuries", injuries_with_fallback(self.raw.injury_payloads, self.values,
                                                                     self.aliases))

    @cached_property
    def availability(self) -> DataFrame:
        return self.ws.overwrite("availability", team_availability(self.values, self.injuries))
