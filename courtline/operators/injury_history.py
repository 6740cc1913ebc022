"""Successive injury reports as spells: from when to when a player had which status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.roster import normalize_feed_team, status_availability
from courtline.sources.injury_feed import injury_json_flatten

PLAYER = ["league_id", "team", "player_name"]


def injury_history(payloads: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per longest run of a league's successive reports that list a player with one status.

    A report is a payload with at least one entry; of those fetched at the same time the highest
    `payload_id` counts. `valid_to` is the time of the league's next report after the run, null if
    there is none. If a report lists a player repeatedly, the lowest availability counts, then the
    alphabetically first status. Only the reports are ordered per league, never their entries.
    """
    entries = status_availability(normalize_feed_team(injury_json_flatten(payloads), aliases)).select(
        "league_id", "fetched_at", "payload_id", "team", F.trim("player_name").alias("player_name"),
        F.lower(F.trim("status")).alias("status"), "availability_factor", "is_available")
    in_league = Window.partitionBy("league_id").orderBy("fetched_at")
    reports = (entries.groupBy("league_id", "fetched_at").agg(F.max("payload_id").alias("payload_id"))
               .withColumn("number", F.row_number().over(in_league))
               .withColumn("next_at", F.lead("fetched_at").over(in_league)))
    listed = (entries.join(reports, ["league_id", "fetched_at", "payload_id"])
              .groupBy(*PLAYER, "number", "fetched_at", "next_at")
              .agg(F.min(F.struct("availability_factor", "status", "is_available")).alias("entry"))
              .select(*PLAYER, "number", "fetched_at", "next_at", "entry.*"))
    same_status = Window.partitionBy(*PLAYER, "status").orderBy("number")
    return (listed.withColumn("run", F.col("number") - F.row_number().over(same_status))
            .groupBy(*PLAYER, "status", "availability_factor", "is_available", "run")
            .agg(F.min("fetched_at").alias("valid_from"), F.max_by("next_at", "number").alias("valid_to"),
                 F.count(F.lit(1)).alias("reports"))
            .drop("run"))
