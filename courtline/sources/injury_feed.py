"""Injury feed documents flattened into one row per listed player injury."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.sources.schemas import INJURY_DOCUMENT


def txt(c):
    """Missing text becomes the empty string."""
    return F.coalesce(c, F.lit(""))


def injury_json_flatten(payloads: DataFrame) -> DataFrame:
    """One row per element of injuries[].injuries[]; a document that does not parse gives no rows.

    The injury type is details.type, else type.abbreviation; the comment is shortComment, else
    details.detail; missing text is "". Values are neither trimmed nor re-cased here.
    """
    doc = F.from_json(F.col("body"), INJURY_DOCUMENT, {"mode": "PERMISSIVE"})
    blocks = payloads.select("payload_id", "league_id", "fetched_at", F.explode(doc["injuries"]).alias("b"))
    entries = blocks.select("payload_id", "league_id", "fetched_at", F.col("b.displayName").alias("block_name"),
                            F.explode(F.col("b.injuries")).alias("e"))
    return entries.select(
        "payload_id", "league_id", "fetched_at",
        txt(F.col("e.athlete.displayName")).alias("player_name"),
        txt(F.col("block_name")).alias("block_name"),
        txt(F.col("e.athlete.team.abbreviation")).alias("team_abbr"),
        txt(F.col("e.athlete.team.displayName")).alias("team_name"),
        txt(F.col("e.status")).alias("status"),
        txt(F.coalesce(F.col("e.details.type"), F.col("e.type.abbreviation"))).alias("injury_type"),
        txt(F.coalesce(F.col("e.shortComment"), F.col("e.details.detail"))).alias("comment"),
    )
