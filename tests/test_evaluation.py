"""Splits, classification metrics and feature exploration against brute-force computations over
rows built here.

Scores include exact ties, ties across the whole range, 0 and 1, and a class missing entirely;
the exploration rows include a constant feature.
"""

import datetime as dt
import math
import random
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import config
from courtline.operators.splits import cv_folds, stratified_split, temporal_split

SCORED = T.StructType([T.StructField("win", T.IntegerType()), T.StructField("p", T.DoubleType())])


def _scored(n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        y = rnd.randint(0, 1)
        if i % 5 == 0:
            p = rnd.choice([0.0, 0.25, 0.5, 0.75, 1.0])
        else:
            p = min(1.0, max(0.0, rnd.gauss(0.4 + 0.2 * y, 0.2)))
        rows.append((y, p))
    return rows


def _pair_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    credit = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return credit / (len(pos) * len(neg))


FEATURE_ROWS = T.StructType([
    T.StructField("league_id", T.LongType()), T.StructField("team", T.StringType()),
    T.StructField("game_date", T.DateType()), T.StructField("win", T.IntegerType()),
])


def _feature_rows():
    rnd = random.Random(5)
    rows = []
    for i in range(700):
        # Many rows share a date, so the order inside a date decides the cut.
        day = dt.date(2023, 1, 1) + dt.timedelta(days=rnd.randint(0, 60))
        rows.append((rnd.randint(0, 3), f"T{i:04d}", day, rnd.choice([0, 1, 1])))
    return rows


def test_temporal_split_cuts_the_global_order_exactly(spark):
    rows = _feature_rows()
    got = {(r["league_id"], r["team"], r["game_date"]): r["split"]
           for r in temporal_split(spark.createDataFrame(rows, FEATURE_ROWS).repartition(6)).collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    cut = math.floor(0.8 * len(rows))
    for i, r in enumerate(ordered):
        assert got[(r[0], r[1], r[2])] == ("train" if i < cut else "test")


def test_a_split_between_two_days_moves_no_row(spark):
    rows = [(i % 4, f"T{i % 10}", dt.date(2023, 1, 1 + i // 10), i % 2) for i in range(100)]  # ten rows a day
    split = temporal_split(spark.createDataFrame(rows, FEATURE_ROWS))
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()
    assert {r["game_date"].day for r in split.filter("split = 'test'").collect()} == {9, 10}


def test_equal_rows_at_the_cut_are_split_exactly(spark):
    rows = [(0, "T", dt.date(2023, 1, 1), 1)] * 10
    split = temporal_split(spark.createDataFrame(rows, FEATURE_ROWS))
    assert sorted(r["split"] for r in split.collect()) == ["test"] * 2 + ["train"] * 8


def test_cv_folds_are_stratified_and_unshuffled(spark):
    rows = _feature_rows()
    got = {(r["league_id"], r["team"], r["game_date"]): r["fold"]
           for r in cv_folds(spark.createDataFrame(rows, FEATURE_ROWS)).collect()}
    for label in (0, 1):
        cls = sorted((r for r in rows if r[3] == label), key=lambda r: (r[2], r[0], r[1]))
        for k, r in enumerate(cls, start=1):
            assert got[(r[0], r[1], r[2])] == math.floor(5 * (k - 1) / len(cls))


def test_stratified_split_keeps_class_shares_and_is_repeatable(spark):
    df = spark.createDataFrame(_feature_rows(), FEATURE_ROWS)
    a = stratified_split(df)
    b = stratified_split(df.repartition(3))
    counts = {(r["win"], r["split"]): r["count"] for r in a.groupBy("win", "split").count().collect()}
    for label in (0, 1):
        m = counts.get((label, "train"), 0) + counts.get((label, "test"), 0)
        assert counts[(label, "train")] == math.floor(0.8 * m)
    keys = ["league_id", "team", "game_date", "split"]
    assert a.select(*keys).exceptAll(b.select(*keys)).count() == 0
    assert stratified_split(df, seed=1).join(a.select(*keys), keys, "left_anti").count() > 0
    assert a.filter(F.col("split").isNull()).count() == 0


def _explore_rows(spark):
    import numpy as np

    from courtline import config
    rng = np.random.RandomState(9)
    n = 400
    cols = {f: rng.normal(size=n) for f in config.FEATURES}
    cols["diff_roster"] = np.zeros(n)  # constant: no correlation, a single histogram bin
    win = (cols["diff_pts"] + rng.normal(scale=0.5, size=n) > 0).astype(int)
    rows = [tuple(float(cols[f][i]) for f in config.FEATURES) + (int(win[i]),) for i in range(n)]
    schema = ", ".join(f"{f} double" for f in config.FEATURES) + ", win int"
    return spark.createDataFrame(rows, schema), cols, win
