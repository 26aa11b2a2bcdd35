"""Fitting and scoring the risk classifiers.

Training rows stay in DataFrames: MLlib grows the trees and Newton steps run as
Spark jobs over the partitioned training set, and only model parameters and
summary figures reach the driver. The training set is read from shared
storage and pinned to a fixed partitioning, so a refit with the same seed
gives the same model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import GBTClassifier, OneVsRest, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.functions.columns import RISK_CLASSES
from gridsight.plans.explain import forest_nodes
from gridsight.plans.features import FEATURES
from gridsight.plans.metrics import model_agreement
from gridsight.plans.softmax import SoftmaxModel, fit_softmax
from gridsight.plans.subforests import predict_smaller
from gridsight.plans.validation import balanced_weights, with_weights

# Forest settings: trees, depth, rows per leaf, features per split.
FOREST_PARAMS = {"n_estimators": 900, "max_depth": 6, "min_samples_leaf": 5, "max_features": "sqrt"}
CV_FOREST_PARAMS = {"n_estimators": 600, "max_depth": 8, "min_samples_leaf": 5, "max_features": "sqrt"}
BOOSTED_PARAMS = {"rounds": 800, "max_depth": 5, "learning_rate": 0.05, "subsample": 0.9, "colsample": 0.9}
LOGISTIC_PARAMS = {"max_iter": 2000, "C": 1.0}
SEED = 42
TRAIN_PARTITIONS = 8
# The grid fits many forests side by side, each on one partition of a fold's few hundred days.
GRID_PARTITIONS = 1
# Boosting runs one short Spark job per round, so fewer partitions of the
# (bounded) training set keep the per-round scheduling cost down.
BOOSTED_PARTITIONS = 2
PROBABILITY_COLUMNS = ["p_baixo", "p_medio", "p_alto"]


def features_per_split(strategy: str | int, n_features: int) -> str:
    """Candidate features per split, rounding down as for ``sqrt`` and ``log2`` of the feature count."""
    if strategy == "sqrt":
        return str(max(1, int(math.sqrt(n_features))))
    if strategy == "log2":
        return str(max(1, int(math.log2(n_features))))
    return str(strategy)


def as_vectors(df: DataFrame, column: str = "features") -> DataFrame:
    """Array of doubles to an MLlib vector column named ``features_vec``."""
    return df.withColumn("features_vec", array_to_vector(column))


def pin(df: DataFrame, partitions: int = TRAIN_PARTITIONS) -> DataFrame:
    """A fixed range partitioning by time, so repeated fits see the same partitions."""
    return df.repartitionByRange(partitions, "time_index").sortWithinPartitions("time_index")


def forest(params: dict, n_features: int = len(FEATURES), seed: int = SEED, weighted: bool = True) -> RandomForestClassifier:
    rf = RandomForestClassifier(
        featuresCol="features_vec",
        labelCol="label_d",
        numTrees=int(params["n_estimators"]),
        maxDepth=int(params["max_depth"]),
        minInstancesPerNode=int(params["min_samples_leaf"]),
        featureSubsetStrategy=features_per_split(params["max_features"], n_features),
        seed=seed,
    )
    if weighted:
        rf.setWeightCol("weight")
    return rf


def boosted(params: dict = BOOSTED_PARAMS, seed: int = SEED) -> OneVsRest:
    """One-vs-rest boosted trees; MLlib's boosted trees are binary.

    Class probabilities are a softmax of the three margins (uncalibrated).
    MLlib has no L2 leaf penalty; column sampling is per split.
    """
    gbt = GBTClassifier(
        featuresCol="features_vec",
        maxIter=int(params["rounds"]),
        maxDepth=int(params["max_depth"]),
        stepSize=float(params["learning_rate"]),
        subsamplingRate=float(params["subsample"]),
        featureSubsetStrategy=str(params["colsample"]),
        checkpointInterval=10,
        seed=seed,
    )
    return OneVsRest(classifier=gbt, featuresCol="features_vec", labelCol="label_d", parallelism=3)


def prepare(train: DataFrame, weighted: bool = True, partitions: int = TRAIN_PARTITIONS) -> DataFrame:
    """Vectors, a double label and, when ``weighted``, balanced class weights."""
    df = as_vectors(train).withColumn("label_d", F.col("label").cast("double"))
    if weighted:
        df = with_weights(df, balanced_weights(train))
    return pin(df, partitions)


def probabilities(scored: DataFrame, softmax_raw: bool = False) -> Column:
    """The class-probability array of a scored frame (softmax of margins for one-vs-rest)."""
    if not softmax_raw:
        return vector_to_array("probability")
    raw = vector_to_array("rawPrediction")
    top = F.array_max(raw)
    exps = F.transform(raw, lambda v: F.exp(v - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(exps, lambda v: v / total)


def argmax3(p0: Column, p1: Column, p2: Column) -> Column:
    """Index of the largest of three probabilities, ties to the lower index."""
    return F.when((p0 >= p1) & (p0 >= p2), 0).when(p1 >= p2, 1).otherwise(2)


def score_rows(model, rows: DataFrame, softmax_raw: bool = False) -> DataFrame:
    """Predictions for rows with a ``features`` array: class, three probabilities."""
    scored = model.transform(as_vectors(rows))
    prob = probabilities(scored, softmax_raw)
    out = scored.withColumn("_p", prob)
    p0, p1, p2 = F.col("_p")[0], F.col("_p")[1], F.col("_p")[2]
    return out.select(
        *[c for c in rows.columns if c != "features"],
        argmax3(p0, p1, p2).alias("prediction"),
        p0.alias("p_baixo"), p1.alias("p_medio"), p2.alias("p_alto"),
    )


def test_output(scored: DataFrame) -> DataFrame:
    return scored.select(
        "time_index", "data_referencia", F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"), *PROBABILITY_COLUMNS,
    )


def fit_forest(train: DataFrame, params: dict = FOREST_PARAMS, seed: int = SEED):
    return forest(params, seed=seed).fit(prepare(train))


def fit_boosted(train: DataFrame, params: dict = BOOSTED_PARAMS, seed: int = SEED):
    # Every task of the thousands of short jobs loads the plan behind its rows; a checkpoint leaves the rows alone.
    prepared = prepare(train, weighted=False, partitions=BOOSTED_PARTITIONS).checkpoint()
    return boosted(params, seed).fit(prepared)


def fit_logistic(train: DataFrame, params: dict = LOGISTIC_PARAMS) -> SoftmaxModel:
    """Multinomial logistic regression on unscaled inputs with balanced weights and an L2 penalty of ``1 / (2C)``."""
    prepared = prepare(train).cache()
    model = fit_softmax(prepared, len(RISK_CLASSES), float(params["C"]), int(params["max_iter"]))
    prepared.unpersist()
    return model


def logistic_converged(model: SoftmaxModel) -> bool:
    """Whether the solver met its stopping rule before the iteration limit."""
    return model.getOrDefault("converged")


def backtest(training: DataFrame, folds: DataFrame, fit: Callable[[DataFrame], Model]) -> DataFrame:
    """Replay of the past: each fold's test rows scored by a model of that fold's earlier training rows alone.

    The folds' models do not depend on each other and are fitted side by side.
    """
    numbers = sorted(r["fold"] for r in folds.select("fold").distinct().collect())

    def replay(fold: int) -> DataFrame:
        train, test = split(training, folds, fold)
        return test_output(score_rows(fit(train), test)).select(F.lit(fold).alias("fold"), "*")

    with ThreadPoolExecutor(max_workers=len(numbers)) as pool:
        return reduce(DataFrame.unionAll, pool.map(replay, numbers))


def agreement_of(scored: DataFrame) -> tuple[float | None, float | None]:
    row = model_agreement(scored.select(F.col("label").alias("y"), F.col("prediction").alias("p"))).first()
    return row["qwk"], row["accuracy"]


# ------------------------------------------------------------------ cross-validation and tuning

def split(training: DataFrame, folds: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    mine = folds.filter(F.col("fold") == fold).select("time_index", "role")
    part = training.join(mine, ["time_index"])
    return part.filter(F.col("role") == "train").drop("role"), part.filter(F.col("role") == "test").drop("role")


def cache_folds(
    spark: SparkSession, training: DataFrame, folds: DataFrame, partitions: int = TRAIN_PARTITIONS
) -> dict[int, tuple[DataFrame, DataFrame]]:
    """Each fold's training and test rows, computed once and cached."""
    fold_ids = sorted(r["fold"] for r in folds.select("fold").distinct().collect())
    out = {}
    for f in fold_ids:
        tr, te = split(training, folds, f)
        out[f] = (prepare(tr, partitions=partitions).cache(), te.cache())
    return out


def evaluate_forest(params: dict, fold_sets: dict, seed: int = SEED) -> list[tuple[int, int, int, float, float]]:
    """Fit one forest per fold; (fold, train rows, test rows, qwk, accuracy) per fold."""
    rows = []
    for f, (tr, te) in fold_sets.items():
        model = forest(params, seed=seed).fit(tr)
        qwk, acc = agreement_of(score_rows(model, te))
        rows.append((f, tr.count(), te.count(), qwk, acc))
    return rows


def _mean_std(values: Sequence[float]) -> tuple[float, float]:
    vals = [v for v in values if v is not None]
    if not vals:
        return None, None
    m = sum(vals) / len(vals)
    return m, math.sqrt(sum((v - m) ** 2 for v in vals) / len(vals))


def cross_validate_forest(
    spark: SparkSession, training: DataFrame, folds: DataFrame, params: dict = CV_FOREST_PARAMS
) -> DataFrame:
    """Per fold: sizes, kappa and accuracy; with the mean and population deviation over folds."""
    fold_sets = cache_folds(spark, training, folds)
    rows = evaluate_forest(params, fold_sets)
    mq, sq = _mean_std([r[3] for r in rows])
    ma, sa = _mean_std([r[4] for r in rows])
    out = [(f, trn, ten, q, a, mq, sq, ma, sa) for f, trn, ten, q, a in rows]
    return spark.createDataFrame(
        out,
        "fold int, train_rows bigint, test_rows bigint, qwk double, accuracy double, mean_qwk double, "
        "std_qwk double, mean_acc double, std_acc double",
    )


# Grid of forest settings, keys in alphabetical order with the last varying fastest.
FOREST_GRID = {
    "max_depth": [6, 8, 10],
    "max_features": ["sqrt", "log2"],
    "min_samples_leaf": [5, 20, 50],
    "n_estimators": [300, 600, 900],
}


def grid_settings(grid: dict = FOREST_GRID) -> list[dict]:
    keys = sorted(grid)
    settings = [{}]
    for k in keys:
        settings = [{**s, k: v} for s in settings for v in grid[k]]
    return settings


def tune_forest(
    spark: SparkSession,
    training: DataFrame,
    folds: DataFrame,
    grid: dict = FOREST_GRID,
    parallelism: int | None = None,
) -> tuple[DataFrame, dict]:
    """Grid search over forest settings on temporal folds.

    For each fold and each pair of leaf size and features per split (``sqrt`` and ``log2`` both give 5 of
    34 features), one forest of the greatest depth and most trees is fitted. The grid's other depths and
    sizes are scored as parts of it, so their trees stem from the same draws. ``parallelism`` forests
    (default: one for each core) are fitted at a time on folds cached once. Returns the ranked table and
    the best setting.
    """
    fold_sets = cache_folds(spark, training, folds, GRID_PARTITIONS)
    settings = grid_settings(grid)
    depths, sizes = grid["max_depth"], grid["n_estimators"]

    def family(s: dict) -> tuple[int, str]:
        return s["min_samples_leaf"], features_per_split(s["max_features"], len(FEATURES))

    def evaluate(fit: tuple[tuple[int, str], int]) -> dict[tuple[int, int], tuple[float | None, float | None]]:
        (leaf, features), fold = fit
        train, test = fold_sets[fold]
        largest = {"n_estimators": max(sizes), "max_depth": max(depths), "min_samples_leaf": leaf, "max_features": features}
        nodes = forest_nodes(spark, forest(largest).fit(train)).toPandas()
        scores = model_agreement(predict_smaller(nodes, test, depths, sizes), by=("max_depth", "n_estimators"))
        return {(r["max_depth"], r["n_estimators"]): (r["qwk"], r["accuracy"]) for r in scores.collect()}

    fits = [(f, fold) for f in dict.fromkeys(map(family, settings)) for fold in fold_sets]
    with ThreadPoolExecutor(max_workers=parallelism or spark.sparkContext.defaultParallelism) as pool:
        results = dict(zip(fits, pool.map(evaluate, fits)))
    table = []
    for order, s in enumerate(settings):
        scores = [results[family(s), fold].get((s["max_depth"], s["n_estimators"]), (None, None)) for fold in fold_sets]
        mq, sq = _mean_std([q for q, _ in scores])
        ma, sa = _mean_std([a for _, a in scores])
        table.append((s, mq, sq, ma, sa, order))
    ranked = sorted(table, key=lambda t: (-(t[1] if t[1] is not None else float("-inf")), t[5]))
    out = [
        (s["n_estimators"], s["max_depth"], s["min_samples_leaf"], s["max_features"], mq, sq, ma, sa, rank + 1,
         rank == 0)
        for rank, (s, mq, sq, ma, sa, _) in enumerate(ranked)
    ]
    df = spark.createDataFrame(
        out,
        "n_estimators int, max_depth int, min_samples_leaf int, max_features string, mean_qwk double, "
        "std_qwk double, mean_acc double, std_acc double, rank int, is_best boolean",
    )
    for _, (tr, te) in fold_sets.items():
        tr.unpersist()
        te.unpersist()
    return df, ranked[0][0]


# ------------------------------------------------------------------ bundles

def save_bundle(spark: SparkSession, model, features: Sequence[str], path: str) -> None:
    """Store a fitted model and its ordered feature manifest together, overwriting."""
    PipelineModel(stages=[model]).write().overwrite().save(f"{path}/model")
    manifest = spark.createDataFrame(list(enumerate(features)), "position int, feature string")
    manifest.coalesce(1).write.mode("overwrite").json(f"{path}/manifest")


def load_bundle(spark: SparkSession, path: str):
    """Reload a bundle: the model and its ordered feature list."""
    model = PipelineModel.load(f"{path}/model")
    manifest = spark.read.schema("position int, feature string").json(f"{path}/manifest")
    features = [r["feature"] for r in manifest.orderBy("position").collect()]
    if not features:
        raise ValueError(f"bundle at {path} has an empty feature manifest")
    return model, features


def is_one_vs_rest(model) -> bool:
    stage = model.stages[0] if isinstance(model, PipelineModel) else model
    return type(stage).__name__ == "OneVsRestModel"
