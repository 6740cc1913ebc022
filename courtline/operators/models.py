"""MLlib models of the match result: logistic regression on z-scores and random forests.

Every fitted model is a `PipelineModel` that starts from the raw feature columns, so scoring a
new table (or a reloaded model) needs nothing else. Standardisation uses the training rows'
mean and population deviation, baked into a SQL stage of the pipeline.
"""

from __future__ import annotations

import json
import time
from contextlib import contextmanager

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline import config
from courtline.operators.fold_fits import FoldFits
from courtline.operators.forest_search import search_aucs
from courtline.sources.sinks import Files

FEATURES = config.FEATURES
LABEL = config.TARGET


def feature_moments(train: DataFrame, columns=FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per feature over the training rows (one aggregate, 2 x 16 values)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    return {c: (row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0) for c in columns}


def zscore_sql(moments: dict[str, tuple[float, float]]) -> str:
    """SQL stage adding z_<feature> = (x - mean) / deviation, 0 for a constant training feature."""
    parts = []
    for c, (m, s) in moments.items():
        z = "0.0D" if s == 0 else f"(CAST({c} AS DOUBLE) - ({m!r}D)) / ({s!r}D)"
        parts.append(f"{z} AS z_{c}")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def standardize_features(rows: DataFrame, moments: dict[str, tuple[float, float]]) -> DataFrame:
    return SQLTransformer(statement=zscore_sql(moments)).transform(rows)


# Convergence tolerance of fits (coefficients to about 1e-5 relative).
FIT_TOL = 1e-10


def logistic_pipeline(moments, c: float, n: int, max_iter: int = config.LOGISTIC_MAX_ITER,
                      tol: float = FIT_TOL) -> Pipeline:
    """L2 logistic regression minimising C * sum(log loss) + |w|^2 / 2 with a free intercept.

    MLlib minimises mean(log loss) + regParam |w|^2 / 2, so regParam = 1 / (C n) for n rows.
    """
    z = [f"z_{f}" for f in moments]
    return Pipeline(stages=[
        SQLTransformer(statement=zscore_sql(moments)),
        VectorAssembler(inputCols=z, outputCol="features_vec", handleInvalid="keep"),
        LogisticRegression(featuresCol="features_vec", labelCol=LABEL, regParam=1.0 / (c * n), elasticNetParam=0.0,
                           standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol),
    ])


FOREST_DEFAULTS = {"n_estimators": 200, "max_depth": 8, "min_samples_leaf": 1, "max_features": "sqrt",
                   "bootstrap": True, "class_weight": None}


def _subset_strategy(v) -> str:
    """MLlib takes the feature-subset rule as text: "sqrt", "log2" or a fraction such as "0.3"."""
    return str(v)


def forest_pipeline(params: dict | None = None, seed: int = config.RANDOM_STATE) -> Pipeline:
    """Random forest on the raw features. `max_depth` None means unlimited (MLlib's maximum, 30);
    `min_samples_split` has no MLlib counterpart and is ignored; balanced class weights use a
    weight column added at fit time."""
    p = {**FOREST_DEFAULTS, **(params or {})}
    rf = RandomForestClassifier(
        featuresCol="features_vec", labelCol=LABEL, seed=seed, numTrees=int(p["n_estimators"]),
        maxDepth=30 if p["max_depth"] is None else int(p["max_depth"]),
        minInstancesPerNode=int(p["min_samples_leaf"]), featureSubsetStrategy=_subset_strategy(p["max_features"]),
        bootstrap=bool(p["bootstrap"]), maxBins=64, maxMemoryInMB=512)
    if p.get("class_weight") == "balanced":
        rf = rf.setWeightCol("class_weight")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features_vec", handleInvalid="keep"),
                            rf])


def with_class_weights(train: DataFrame) -> DataFrame:
    """weight = n / (2 * class size), the balanced weighting; a two-row aggregate joined back."""
    sizes = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_size"))
    n = F.sum("_size").over(Window.partitionBy())  # two rows, one per class
    sizes = sizes.withColumn("class_weight", n / (2.0 * F.col("_size"))).drop("_size")
    return train.join(sizes, on=LABEL, how="left")


@contextmanager
def _persisted(rows: DataFrame, cache: bool = True):
    """`rows` persisted for the duration of a fit unless the caller already persisted them.

    A fit reads its rows several times (moments, count, then every solver pass), and the rows are
    usually the end of a plan with joins and windows; persisting once avoids recomputing it.
    `cache=False` is for rows that are a cheap filter of a persisted table (cross-validation folds).
    """
    if rows.is_cached or not cache:
        yield rows
        return
    kept = rows.persist()
    try:
        yield kept
    finally:
        kept.unpersist()


def fit_logistic(train: DataFrame, c: float = config.LOGISTIC_C, moments=None, n: int | None = None,
                 tol: float = FIT_TOL, cache: bool = True) -> PipelineModel:
    with _persisted(train, cache) as rows:
        moments = moments or feature_moments(rows)
        n = n if n is not None else rows.count()
        return logistic_pipeline(moments, c, n, tol=tol).fit(rows.withColumn(LABEL, F.col(LABEL).cast("double")))


def dealt_for_forest(train: DataFrame) -> DataFrame:
    """What a forest learns from, in one partition per core unless that makes them too large.

    Each partition sends the histograms of every open node of every tree, level by level, however few rows
    it has. Rows are placed by their values, so equal input gives the same bootstrap draws.
    """
    rows = train.select(*FEATURES, LABEL)
    parts = max(train.sparkSession.sparkContext.defaultParallelism, train.count() // config.FOREST_PARTITION_ROWS + 1)
    return rows.repartition(parts, *rows.columns).sortWithinPartitions(*rows.columns)


def fit_forest(train: DataFrame, params: dict | None = None, seed: int = config.RANDOM_STATE,
               cache: bool = True) -> PipelineModel:
    p = {**FOREST_DEFAULTS, **(params or {})}
    with _persisted(dealt_for_forest(train), cache) as rows:
        t = rows.withColumn(LABEL, F.col(LABEL).cast("double"))
        if p.get("class_weight") == "balanced":
            t = with_class_weights(t)
        return forest_pipeline(p, seed).fit(t)


def score_rows(model: PipelineModel, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """probability = the model's probability of a win; prediction = probability > 0.5."""
    out = model.transform(rows)
    p = vector_to_array(F.col("probability")).getItem(1)
    cols = keep or [c for c in rows.columns]
    return out.select(*cols, p.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0))


def cross_validated_auc(folded: DataFrame, c: float = config.LOGISTIC_C, folds: int = config.CV_FOLDS) -> list[dict]:
    """AUC on each held-out fold of the logistic regression fitted on the others. `folded` carries a `fold` column."""
    return FoldFits(folded, [c], folds).aucs()


def logistic_grid_search(folded: DataFrame, grid=config.LOGISTIC_C_GRID,
                         folds: int = config.CV_FOLDS) -> tuple[list[dict], PipelineModel]:
    """Mean and population deviation of fold AUC per C; the best mean (smaller C on a tie) is refitted.

    Each fold fit standardises with its own training rows.
    """
    results = FoldFits(folded, list(grid), folds).aucs()
    rows = []
    for c in grid:
        aucs = np.array([r["auc"] for r in results if r["c"] == c], dtype=float)
        rows.append({"c": float(c), "cv_auc_mean": float(np.mean(aucs)), "cv_auc_std": float(np.std(aucs))})
    best = max(rows, key=lambda r: (r["cv_auc_mean"], -r["c"]))
    for r in rows:
        r["chosen"] = r is best
    model = fit_logistic(folded, best["c"])
    return rows, model


def forest_candidates(n_draws: int = config.FOREST_SEARCH_DRAWS, seed: int = config.RANDOM_STATE,
                      grid: dict = config.FOREST_GRID) -> list[dict]:
    """`n_draws` distinct seeded draws from the full parameter grid."""
    keys = list(grid)
    sizes = [len(grid[k]) for k in keys]
    total = int(np.prod(sizes))
    rng = np.random.RandomState(seed)
    picks = rng.choice(total, size=min(n_draws, total), replace=False)
    out = []
    for idx in picks:
        combo, rem = {}, int(idx)
        for k, s in zip(reversed(keys), reversed(sizes)):
            combo[k] = grid[k][rem % s]
            rem //= s
        out.append({k: combo[k] for k in keys})
    return out


def sample_rows(rows: DataFrame, most: int) -> DataFrame:
    """All of `rows`, or `most` of them picked by a hash of their values: the same ones on every run."""
    return rows.orderBy(F.xxhash64(*rows.columns)).limit(most)


def forest_random_search(folded: DataFrame, candidates: list[dict], folds: int = config.CV_FOLDS,
                         search_rows: int = config.FOREST_SEARCH_ROWS,
                         fit_rows: int = config.FOREST_FIT_ROWS) -> tuple[list[dict], PipelineModel]:
    """Fold AUC per candidate; the best mean (earliest candidate on a tie) is refitted.

    Forests of up to 1,000 deep trees cost far more than they gain from further rows, so candidates are
    compared on at most `search_rows` labelled rows and the best is refitted on at most `fit_rows`.
    """
    aucs = search_aucs(sample_rows(folded, search_rows), candidates, folds)
    rows = [{"candidate": i, "params": json.dumps(c), "cv_auc_mean": float(np.mean(aucs[i])),
             "cv_auc_std": float(np.std(aucs[i]))} for i, c in enumerate(candidates)]
    best = max(rows, key=lambda r: (r["cv_auc_mean"], -r["candidate"]))
    for r in rows:
        r["chosen"] = r is best
    return rows, fit_forest(sample_rows(folded, fit_rows), candidates[best["candidate"]])


def logistic_coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    names = [c[2:] for c in model.stages[1].getInputCols()]
    return list(zip(names, [float(x) for x in lr.coefficients])) + [("(intercept)", float(lr.intercept))]


def forest_importances(model: PipelineModel) -> list[tuple[str, float]]:
    rf = model.stages[-1]
    names = model.stages[0].getInputCols()
    return list(zip(names, [float(x) for x in rf.featureImportances.toArray()]))


def save_model(model: PipelineModel, name: str, path: str) -> None:
    """Publish the model and its name together as the newest version under `path`.

    The name is written last and completes the version, so readers get the old pair or the new one. Older
    versions stay.
    """
    spark = SparkSession.getActiveSession()
    version = f"{path}/v{time.time_ns()}"
    model.write().save(f"{version}/model")
    spark.createDataFrame([(name,)], "model_name string").write.parquet(f"{version}/name")


def newest_model(path: str, spark: SparkSession) -> str | None:
    """Folder of the newest complete version under `path`, if there is one."""
    complete = Files(spark).matching(f"{path}/v*/name/_SUCCESS")
    return max(complete).removesuffix("/name/_SUCCESS") if complete else None


def load_model(path: str, spark: SparkSession | None = None) -> tuple[PipelineModel, str]:
    """The newest stored model and its name, loaded by `spark` or else the active session."""
    spark = spark or SparkSession.getActiveSession()
    version = newest_model(path, spark)
    if version is None:
        raise FileNotFoundError(f"no model is stored under {path}")
    name = spark.read.parquet(f"{version}/name").first()["model_name"]
    return PipelineModel.read().session(spark).load(f"{version}/model"), name
