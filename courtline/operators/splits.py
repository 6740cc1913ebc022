"""Positions in a global order without a single-partition window over the facts.

Rows are counted per outer key (a date, or the top bits of a hash) and per inner key within it (a
league). Offsets run over the outer keys, then over the inner keys of each outer key, and each row's
rank within both is added. Only the counts per outer key are ordered globally: the calendar (or 4,096
hash buckets) bounds them, however many leagues there are. A league-day holds at most one row per team.
Splits and folds need no positions but where one part ends, so they order only the rows of those outer keys.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable
from functools import reduce
from math import floor
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline import config

SPLIT_ORDER = ["game_date", "league_id", "team"]


def ordered_positions(df: DataFrame, outer: Column, inner: Column, order: list[Column | str],
                      by: list[str] | None = None, out: str = "position", total: str | None = None) -> DataFrame:
    """Add the 1-based position of each row in the order (outer, inner, *order), per `by` group.

    `outer` must have few distinct values at any size. `total` names an optional column holding
    the group's row count.
    """
    by = by or []
    d = df.withColumn("_outer", outer).withColumn("_inner", inner)
    counts = d.groupBy(*by, "_outer", "_inner").agg(F.count(F.lit(1)).alias("_cnt"))
    outers = counts.groupBy(*by, "_outer").agg(F.sum("_cnt").alias("_cnt"))
    outers = outers.select(*by, "_outer", _sum_before(by, "_outer").alias("_base"),
                           F.sum("_cnt").over(Window.partitionBy(*by)).alias(total or "_total"))
    counts = counts.select(*by, "_outer", "_inner", _sum_before([*by, "_outer"], "_inner").alias("_offset"))
    within = Window.partitionBy(*by, "_outer", "_inner").orderBy(*order)
    d = (d.withColumn("_rank", F.row_number().over(within))
         .join(counts, on=[*by, "_outer", "_inner"]).join(outers, on=[*by, "_outer"]))
    return (d.withColumn(out, (F.col("_base") + F.col("_offset") + F.col("_rank")).cast("long"))
            .drop("_outer", "_inner", "_base", "_offset", "_rank", "_total"))


def _sum_before(by: list[str], order: str) -> Column:
    before = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("_cnt").over(before), F.lit(0))


def ordered_parts(df: DataFrame, outer: Column, inner: Column, order: list[Column | str],
                  ends: Callable[[int], list[int]], by: str | None = None, out: str = "part") -> DataFrame:
    """Cut the order (outer, inner, *order) into parts, per `by` group, and add each row's part, counted from 0.

    `ends` gives the last position of every part but the last for a group of so many rows. Rows are counted per
    outer key at once, which tells the part of nearly every row: only the few outer keys that an end falls into
    have their rows put in order, so the table isn't shuffled. `outer` must have few distinct values at any size.
    Rows without a `by`, outer or inner key count but are left out.
    """
    d = df.withColumns({"_by": F.col(by) if by else F.lit(0), "_outer": outer, "_inner": inner})
    sizes = defaultdict(dict)
    for group, key, n in d.groupBy("_by", "_outer").count().collect():
        sizes[group][key] = n
    ranges, cut = {}, []
    for group, counts in sizes.items():
        last, before = ends(sum(counts.values())), 0
        for key in sorted(counts, key=lambda k: (k is not None, k)):
            first, until = (bisect_left(last, p) for p in (before + 1, before + counts[key]))
            if None not in (group, key):
                if first == until:
                    ranges[group, first] = (ranges.get((group, first), (key,))[0], key)
                else:
                    cut.append((group, key, [e - before for e in last]))
            before += counts[key]
    part, inside = F.lit(None).cast("int"), F.lit(None).cast("int")
    for (group, number), (low, high) in ranges.items():
        part = F.when((F.col("_by") == F.lit(group)) & F.col("_outer").between(low, high), number).otherwise(part)
    whole = d.withColumn(out, part)
    if cut:
        rank = F.row_number().over(Window.partitionBy("_by", "_outer").orderBy("_inner", *order))
        for group, key, last in cut:
            number = sum((F.col("_rank") > e).cast("int") for e in last)
            inside = F.when((F.col("_by") == F.lit(group)) & (F.col("_outer") == F.lit(key)), number).otherwise(inside)
        at = reduce(or_, ((F.col("_by") == F.lit(group)) & (F.col("_outer") == F.lit(key)) for group, key, _ in cut))
        whole = whole.unionByName(d.filter(at).withColumn("_rank", rank).withColumn(out, inside).drop("_rank"))
    return whole.filter(F.col(out).isNotNull() & F.col("_inner").isNotNull()).drop("_by", "_outer", "_inner")


def temporal_split(features: DataFrame, train_fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Rows ordered by (game_date, league_id, team): the first floor(f n) train, the rest test.

    The two rows of one game may fall on different sides.
    """
    parts = ordered_parts(features, F.col("game_date"), F.col("league_id"), ["team"], lambda n: [floor(n * train_fraction)],
                          out="_part")
    return parts.withColumn("split", F.when(F.col("_part") == 0, "train").otherwise("test")).drop("_part")


def cv_folds(train: DataFrame, folds: int = config.CV_FOLDS, label: str = config.TARGET) -> DataFrame:
    """Stratified, unshuffled folds: within each class of size m, the row of class rank k (in split
    order) goes to fold floor(folds (k - 1) / m)."""
    return ordered_parts(train, F.col("game_date"), F.col("league_id"), ["team"],
                         lambda m: [-(-f * m // folds) for f in range(1, folds)], by=label, out="fold")


def stratified_split(features: DataFrame, seed: int = config.RANDOM_STATE,
                     train_fraction: float = config.TRAIN_FRACTION, label: str = config.TARGET,
                     keys=("league_id", "team", "game_date")) -> DataFrame:
    """Seeded split ignoring dates: within each class of size m exactly floor(f m) rows train.

    Rows are ranked within their class by a seeded hash of their key, which is repeatable and
    independent of partitioning.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    d = features.withColumn("_h", h)
    parts = ordered_parts(d, F.shiftright(F.col("_h"), 52), F.lit(0), ["_h", *keys], lambda m: [floor(m * train_fraction)],
                          by=label, out="_part")
    return parts.withColumn("split", F.when(F.col("_part") == 0, "train").otherwise("test")).drop("_h", "_part")
