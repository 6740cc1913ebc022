"""Raw game logs to the clean `games` table (one row per team per game)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtline.operators.cleaning import (GAMES_COLUMNS, backfill_opponent_points, clean_api_games,
                                          clean_archive_games, merge_sources)


def clean_games(api_games: DataFrame, archive: DataFrame, aliases: DataFrame) -> DataFrame:
    """Clean both sources, keep the archive only on dates the API does not cover, merge, and fill
    opponent points from the mirror row.

    Plan: each source is read and cleaned once. The API side is deduplicated with a grouped minimum of one
    ordering struct per (league, team, date) and the archive side with a grouped min-by, so both collapse
    repeated rows in the partial aggregate before the shuffle. One more shuffle brings the rows of each
    league's day together: archive rows of covered days drop out there, and opponents' points are looked up.
    """
    api = clean_api_games(api_games, aliases)
    arch = clean_archive_games(archive, aliases)
    merged = merge_sources(api, arch)
    return backfill_opponent_points(merged.select(*GAMES_COLUMNS))
