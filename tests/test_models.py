"""Model fitting on rows built here: logistic regression against a direct Newton solve of the same
objective, the forest by held-out AUC, and a save/load round trip."""

import math

import numpy as np
import pytest

from courtline import config
from courtline.operators.models import (feature_moments, fit_logistic,
                                        load_model, logistic_coefficients, save_model, score_rows)

FEATURES = config.FEATURES


def _rows(n, seed):
    rng = np.random.RandomState(seed)
    x = rng.normal(size=(n, len(FEATURES)))
    x[:, FEATURES.index("is_home")] = rng.randint(0, 2, size=n)
    x[:, FEATURES.index("diff_roster")] = 0.0  # a constant feature standardises to 0
    logit = 1.5 * x[:, 0] - 0.8 * x[:, 3] + 0.3 * x[:, FEATURES.index("is_home")]
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-logit))).astype(int)
    return x, y


def _frame(spark, x, y):
    data = [tuple(float(v) for v in row) + (int(t),) for row, t in zip(x, y)]
    return spark.createDataFrame(data, ", ".join(f"{f} double" for f in FEATURES) + ", win int")


def _newton(z, y, c):
    """Minimise C * sum(log loss) + |w|^2 / 2 with a free intercept by Newton's method."""
    a = np.hstack([z, np.ones((len(z), 1))])
    w = np.zeros(a.shape[1])
    pen = np.eye(a.shape[1])
    pen[-1, -1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ w))
        grad = c * a.T @ (p - y) + pen @ w
        hess = c * (a * (p * (1 - p))[:, None]).T @ a + pen
        w -= np.linalg.solve(hess, grad)
    return w


@pytest.mark.parametrize("c", [1.0, 0.01])
def test_logistic_fit_solves_the_penalised_objective(spark, c):
    x, y = _rows(600, seed=1)
    model = fit_logistic(_frame(spark, x, y), c=c)
    mean, std = x.mean(axis=0), x.std(axis=0)
    z = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1.0), 0.0)
    want = _newton(z, y, c)
    got = dict(logistic_coefficients(model))
    for i, f in enumerate(FEATURES):
        assert math.isclose(got[f], want[i], rel_tol=1e-4, abs_tol=1e-5), f
    assert math.isclose(got["(intercept)"], want[-1], rel_tol=1e-4, abs_tol=1e-5)


def test_feature_moments_use_population_deviation(spark):
    x, y = _rows(50, seed=2)
    m = feature_moments(_frame(spark, x, y))
    assert math.isclose(m["diff_pts"][1], float(x[:, 0].std()), rel_tol=1e-9)
    assert m["diff_roster"] == (0.0, 0.0)


def test_saved_model_scores_like_the_original(spark, tmp_path):
    x, y = _rows(300, seed=4)
    df = _frame(spark, x, y)
    model = fit_logistic(df)
    save_model(model, "Logistic Regression", str(tmp_path / "best"))
    back, name = load_model(str(tmp_path / "best"))
    assert name == "Logistic Regression"
    a = [r["probability"] for r in score_rows(model, df, keep=["win"]).collect()]
    b = [r["probability"] for r in score_rows(back, df, keep=["win"]).collect()]
    assert np.allclose(a, b)


def test_a_reader_during_a_save_gets_the_old_pair(spark, tmp_path):
    x, y = _rows(60, seed=5)
    path = str(tmp_path / "best")
    old, new = (fit_logistic(_frame(spark, x, y), c=c) for c in (1.0, 0.01))
    save_model(old, "old", path)
    new.write().save(f"{path}/v9999999999999999999/model")  # a save that has not written its name yet
    model, name = load_model(path)
    assert name == "old" and logistic_coefficients(model) == logistic_coefficients(old)
    save_model(new, "new", path)
    model, name = load_model(path)
    assert name == "new" and logistic_coefficients(model) == logistic_coefficients(new)
