"""Cross-validated logistic regressions against separate fits of every fold."""

import math

import numpy as np
from pyspark.sql import functions as F

from courtline import config
from courtline.operators import models
from tests.test_models import _frame, _rows


def _folded(spark, n, seed):
    x, y = _rows(n, seed)
    return _frame(spark, x, y).withColumn("fold", F.pmod(F.xxhash64("diff_pts"), F.lit(3)).cast("int")).persist()


def test_a_search_starts_no_more_jobs_for_more_penalties(spark):
    folded = _folded(spark, 300, seed=7)
    tracker = spark.sparkContext.statusTracker()

    def jobs(grid, group):
        spark.sparkContext.setJobGroup(group, group)
        rows, _ = models.logistic_grid_search(folded, grid, folds=3)
        assert [r["c"] for r in rows] == grid and sum(r["chosen"] for r in rows) == 1
        return len(tracker.getJobIdsForGroup(group))

    few, many = jobs([1.0], "few"), jobs([0.01, 0.1, 1.0, 2.0, 5.0, 10.0], "many")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert many < 2 * few


def test_a_fold_without_both_classes_has_no_auc(spark):
    x, y = _rows(60, seed=8)
    y[:20] = 0
    rows = [tuple(map(float, r)) + (int(t), i // 20) for i, (r, t) in enumerate(zip(x, y))]
    folded = spark.createDataFrame(rows, [*config.FEATURES, config.TARGET, "fold"])
    aucs = {r["fold"]: r["auc"] for r in models.cross_validated_auc(folded, folds=3)}
    assert aucs[0] is None and all(np.isfinite(aucs[f]) for f in (1, 2))
