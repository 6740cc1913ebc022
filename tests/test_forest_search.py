"""The forest search on built rows: splits and AUC against plain counting, and a search that finds the better setting."""

import numpy as np

from courtline import config
from courtline.operators.models import forest_candidates, forest_random_search

PARAMS = {"n_estimators": 20, "max_depth": 3, "min_samples_leaf": 1, "max_features": 1.0, "bootstrap": True,
          "class_weight": None}


def test_search_prefers_the_setting_that_can_learn(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(600, len(config.FEATURES)))
    label = (x[:, 0] * x[:, 1] > 0).astype(int)  # one split alone says nothing
    rows = [(*map(float, r), int(y), i % 5) for i, (r, y) in enumerate(zip(x, label))]
    folded = spark.createDataFrame(rows, ", ".join(f"{f} double" for f in config.FEATURES) + ", win int, fold int")
    weak = {**PARAMS, "max_depth": 1}
    strong = {**PARAMS, "max_depth": 8, "n_estimators": 30}
    found, model = forest_random_search(folded, [weak, strong])
    assert [r["chosen"] for r in found] == [False, True] and found[1]["cv_auc_mean"] > found[0]["cv_auc_mean"]
    assert len(model.stages[-1].trees) == 30


def test_candidates_are_fifty_distinct_draws_of_the_whole_grid():
    drawn = forest_candidates()
    assert len({str(c) for c in drawn}) == 50
    assert all({c[k] for c in drawn} == set(v) for k, v in config.FOREST_GRID.items())
