"""Player values, injury availability and team roster strength."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline import config
from courtline.functions.numeric import clip, ratio_or_one, weighted_sum
from courtline.operators.ratings import top_per_league
from courtline.operators.teams import code_lookup, feed_lookup, name_lookup, resolve

INJURY_COLUMNS = ["league_id", "player_name", "team", "status", "injury_type", "comment",
                  "availability_factor", "is_available", "player_value"]


def player_value(players: DataFrame) -> DataFrame:
    """value = PTS + 0.7 REB + AST + 1.5 STL + 1.2 BLK - TOV with null statistics as 0.

    Takes the ingested snapshot (snake_case columns, canonical team).
    """
    return players.withColumn("value", weighted_sum(config.PLAYER_VALUE_WEIGHTS))


def status_factor(status_col: str = "status") -> F.Column:
    """Trimmed, lower-cased status to availability factor; unknown text (and "") gives 1."""
    pairs = []
    for k, v in config.STATUS_FACTORS.items():
        pairs += [F.lit(k), F.lit(float(v))]
    m = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(m, F.lower(F.trim(F.col(status_col)))), F.lit(1.0))


def status_availability(entries: DataFrame) -> DataFrame:
    """Add availability_factor and is_available (factor above 0.5) to flattened feed entries."""
    f = status_factor("status")
    return (entries.withColumn("availability_factor", f)
            .withColumn("is_available", F.col("availability_factor") > F.lit(config.FEED_AVAILABLE_ABOVE)))


def normalize_feed_team(entries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Team of each feed entry as a canonical code.

    A non-empty abbreviation maps through feed aliases, else through code and name spellings (its
    trimmed text when unknown). Without one, the athlete's team name, else the block name, maps
    through full names and name aliases; an unknown name gives "".
    """
    abbr = F.trim(F.coalesce(F.col("team_abbr"), F.lit("")))
    has_abbr = abbr != ""
    name = F.when(F.coalesce(F.col("team_name"), F.lit("")) != "", F.col("team_name")).otherwise(
        F.coalesce(F.col("block_name"), F.lit("")))
    out = resolve(entries, F.when(has_abbr, abbr), feed_lookup(aliases), "_feed", default=F.lit(None))
    out = resolve(out, F.when(has_abbr, abbr), code_lookup(aliases), "_code")
    out = resolve(out, F.when(~has_abbr, name), name_lookup(aliases), "_name", default=F.lit(""))
    team = F.when(has_abbr, F.coalesce(F.col("_feed"), F.col("_code"))).otherwise(F.col("_name"))
    return out.withColumn("team", team).drop("_feed", "_code", "_name")


def attach_player_values(injuries: DataFrame, values: DataFrame) -> DataFrame:
    """Value of each injured player from players of the same league with exactly the same name.

    Team is ignored, so namesakes multiply rows; an unmatched entry keeps one row with value 0.
    """
    v = values.select("league_id", "player_name", F.col("value").alias("_value"))
    out = injuries.drop("player_value").join(v, on=["league_id", "player_name"], how="left")
    return out.withColumn("player_value", F.coalesce(F.col("_value"), F.lit(0.0))).drop("_value")


def games_played_availability(values: DataFrame) -> DataFrame:
    """Fallback availability for every player: factor = clip(GP / league max GP, 0, 1).

    Available above 0.7 (status "Active", else "Out"); null GP or a zero maximum gives a null
    factor and an unavailable player. The league maximum is a grouped aggregate joined back, so a
    large league is reduced map-side instead of landing in one window partition.
    """
    m = values.groupBy("league_id").agg(F.max("gp").alias("_max_gp"))
    out = values.join(m, on="league_id", how="left")  # one row per league
    factor = F.when(F.col("gp").isNotNull() & (F.col("_max_gp") != 0),
                    clip(F.col("gp") / F.col("_max_gp"), 0.0, 1.0))
    avail = F.coalesce(factor > F.lit(config.GAMES_PLAYED_AVAILABLE_ABOVE), F.lit(False))
    return out.select(
        "league_id", "player_name", "team",
        F.when(avail, "Active").otherwise("Out").alias("status"),
        F.lit("").alias("injury_type"), F.lit("").alias("comment"),
        factor.cast("double").alias("availability_factor"), avail.alias("is_available"),
        F.col("value").alias("player_value"))


def roster_strength(rows: DataFrame) -> DataFrame:
    """Per team: total value, value of available players weighted by factor, and their ratio.

    Null values count as 0; the ratio is clipped to [0, 1] and is 1 for a zero total. One grouped
    aggregate with partial aggregation.
    """
    v = F.coalesce(F.col("player_value"), F.lit(0.0))
    f = F.coalesce(F.col("availability_factor"), F.lit(0.0))
    out = rows.groupBy("league_id", "team").agg(
        F.sum(v).alias("roster_strength"),
        F.sum(F.when(F.col("is_available"), v * f).otherwise(0.0)).alias("available_strength"))
    return out.withColumn("availability_ratio", ratio_or_one("available_strength", "roster_strength"))


def team_availability(values: DataFrame, injuries: DataFrame) -> DataFrame:
    """Roster strength minus the value lost to injuries, and the share that remains.

    lost = sum of value x (1 - clip(factor, 0, 1)) over the team's injury rows, whatever the flag;
    an unknown factor loses nothing.
    Teams without players are dropped; teams without injuries lose 0.
    """
    strength = values.groupBy("league_id", "team").agg(
        F.sum(F.coalesce(F.col("value"), F.lit(0.0))).alias("roster_strength"))
    loss = F.coalesce(F.col("player_value"), F.lit(0.0)) * (
        F.lit(1.0) - F.coalesce(clip("availability_factor", 0.0, 1.0), F.lit(1.0)))
    lost = injuries.groupBy("league_id", "team").agg(F.sum(F.coalesce(loss, F.lit(0.0))).alias("lost_value"))
    out = strength.join(lost, on=["league_id", "team"], how="left").fillna(0.0, subset=["lost_value"])
    out = out.withColumn("available_strength", F.greatest(F.col("roster_strength") - F.col("lost_value"), F.lit(0.0)))
    out = out.withColumn("availability_ratio", ratio_or_one("available_strength", "roster_strength"))
    return out.select("league_id", "team", "roster_strength", "lost_value", "available_strength",
                      "availability_ratio")


def injury_only_availability(injuries: DataFrame) -> DataFrame:
    """Roster strength from the injury list alone (no player table): same formula as roster_strength."""
    return roster_strength(injuries)


def coerce_injury_types(text_rows: DataFrame) -> DataFrame:
    """Repair an injury report read back as text.

    is_available is true only for "true" in any case after trimming; a factor that does not parse
    becomes 1 and a value 0. Other columns pass unchanged.
    """
    flag = F.coalesce(F.lower(F.trim(F.col("is_available"))) == "true", F.lit(False))
    factor = F.coalesce(F.nanvl(F.trim(F.col("availability_factor")).try_cast("double"), F.lit(None).cast("double")),
                        F.lit(1.0))
    value = F.coalesce(F.nanvl(F.trim(F.col("player_value")).try_cast("double"), F.lit(None).cast("double")),
                       F.lit(0.0))
    return (text_rows.withColumn("is_available", flag).withColumn("availability_factor", factor)
            .withColumn("player_value", value))


def _first_player_by(values: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """One player per key: the smallest player_id (namesakes do not multiply rows)."""
    return (values.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.col("player_id")).alias("_p"))
            .select(*keys, *[F.col(f"_p.{c}").alias(c) for c in cols]))


def _all_zero_leagues(rows: DataFrame, value_col: str) -> DataFrame:
    """Leagues in which every value is 0 or null (a grouped boolean aggregate).

    One row per league at most, so callers broadcast it: a join on the league alone would otherwise
    send a large league's rows to one task.
    """
    zero = F.coalesce(F.col(value_col), F.lit(0.0)) == 0
    return rows.groupBy("league_id").agg(F.bool_and(zero).alias("_all_zero")).filter("_all_zero").select("league_id")


def repair_player_values(injuries: DataFrame, values: DataFrame) -> DataFrame:
    """Where a league's injury values are all 0 or null, look each up by (name, team).

    Leagues with any non-zero value are unchanged; a missing player gives 0.
    """
    zero = _all_zero_leagues(injuries, "player_value").withColumn("_repair", F.lit(True))
    lk = _first_player_by(values, ["league_id", "player_name", "team"], ["value"])
    out = injuries.join(zero, on="league_id", how="left").join(lk, on=["league_id", "player_name", "team"], how="left")
    pv = F.when(F.col("_repair"), F.coalesce(F.col("value"), F.lit(0.0))).otherwise(F.col("player_value"))
    return out.withColumn("player_value", pv).drop("_repair", "value").select(*injuries.columns)


def injury_report(injuries: DataFrame, values: DataFrame, team: str | None = None, k: int = 100) -> DataFrame:
    """Most valuable currently unavailable players, per league, optionally for one team.

    pts, reb and ast come from the first player (by id) of the same name; when every value of a
    league is 0 or null the value is recomputed as pts + 0.7 reb + ast. Top k by value.
    """
    stats = _first_player_by(values, ["league_id", "player_name"], ["pts", "reb", "ast"])
    rows = injuries.join(stats, on=["league_id", "player_name"], how="left")
    zero = _all_zero_leagues(injuries, "player_value").withColumn("_recompute", F.lit(True))
    rows = rows.join(zero, on="league_id", how="left")
    pv = F.when(F.col("_recompute"), weighted_sum(config.REPORT_VALUE_WEIGHTS)).otherwise(F.col("player_value"))
    rows = rows.withColumn("player_value", pv).filter(~F.coalesce(F.col("is_available"), F.lit(False)))
    if team:
        rows = rows.filter(F.upper(F.col("team")) == team.upper())
    w = Window.partitionBy("league_id").orderBy(F.col("player_value").desc_nulls_last(), "player_name", "team")
    return (rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
            .select("league_id", "player_name", "team", "status", "injury_type", "player_value", "pts", "reb", "ast"))


def availability_leaders(ratios: DataFrame, k: int = 5) -> DataFrame:
    return top_per_league(ratios, "availability_ratio", k, ["team", "availability_ratio"])


def injuries_with_fallback(payloads: DataFrame, values: DataFrame, aliases: DataFrame) -> DataFrame:
    """Current injury report per league, from the league's latest feed payload.

    Entries get a canonical team, a status factor and a player value by name. A league whose
    latest payload yields no rows (an empty list or a document that does not parse), or that has
    no payload, gets games-played availability for all its players instead. `source` tells which.
    """
    from courtline.sources.injury_feed import injury_json_flatten

    latest = (payloads.groupBy("league_id")
              .agg(F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id")))
    current = payloads.join(latest, on=["league_id", "payload_id"], how="left_semi")
    feed = normalize_feed_team(injury_json_flatten(current), aliases)
    feed = status_availability(feed)
    feed = attach_player_values(feed.withColumn("player_value", F.lit(0.0)), values)
    feed = feed.select(*INJURY_COLUMNS).withColumn("source", F.lit("feed"))
    feed_leagues = feed.select("league_id").distinct()
    fallback = games_played_availability(values).join(feed_leagues, on="league_id", how="left_anti")
    return feed.unionByName(fallback.select(*INJURY_COLUMNS).withColumn("source", F.lit("games_played")))
