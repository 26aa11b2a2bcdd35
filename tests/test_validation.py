"""Folds, weights and agreement metrics on small hand-made inputs."""

import math

from gridsight.plans import metrics, validation
from pyspark.sql import functions as F


def _indexed(spark, n):
    return spark.range(n).select(F.col("id").alias("time_index"), F.lit(None).cast("date").alias("data_referencia"))


def test_time_folds_default_sizes(spark):
    folds = validation.time_folds(_indexed(spark, 600))
    stats = {r["fold"]: r for r in folds.groupBy("fold").agg(
        F.min(F.when(F.col("role") == "test", F.col("time_index"))).alias("start"),
        F.count_if(F.col("role") == "train").alias("train"),
        F.max(F.when(F.col("role") == "train", F.col("time_index"))).alias("last_train"),
    ).collect()}
    assert [stats[i]["start"] for i in range(4)] == [80, 210, 340, 470]
    assert [stats[i]["train"] for i in range(4)] == [73, 203, 333, 463]
    assert all(stats[i]["last_train"] < stats[i]["start"] - 6 for i in range(4))


def test_time_folds_reject_too_few_rows(spark):
    import pytest
    with pytest.raises(ValueError):
        validation.time_folds(_indexed(spark, 520))


def test_fitted_fold_sizes():
    assert validation.fitted_fold_sizes(463) == (3, 130)
    assert validation.fitted_fold_sizes(40) == (1, 32)
    assert validation.fitted_fold_sizes(100, test=None) == (4, 18)


def test_balanced_weights(spark):
    labels = spark.createDataFrame([(0,)] * 5 + [(1,)] * 3 + [(2,)] * 2, "label int")
    w = {r["label"]: r["weight"] for r in validation.balanced_weights(labels).collect()}
    assert math.isclose(w[0], 2 / 3) and math.isclose(w[1], 10 / 9) and math.isclose(w[2], 5 / 3)


def test_agreement_example(spark):
    pairs = spark.createDataFrame(list(zip([0, 0, 1, 1, 2, 2], [0, 1, 1, 1, 2, 0])), "y int, p int")
    r = metrics.model_agreement(pairs).first()
    assert r["n"] == 6 and math.isclose(r["accuracy"], 2 / 3) and math.isclose(r["qwk"], 2 / 7)
    same = spark.createDataFrame([(1, 1), (1, 1)], "y int, p int")
    assert metrics.model_agreement(same).first()["qwk"] is None


def test_confusion_and_report_cover_truth_classes_only(spark):
    pairs = spark.createDataFrame([(0, 0), (0, 2), (1, 1), (1, 0)], "y int, p int")
    cm = {(r["true_class"], r["predicted_class"]): (r["rows"], r["share"]) for r in metrics.confusion_matrix(pairs).collect()}
    assert set(cm) == {("Baixo", "Baixo"), ("Baixo", "Medio"), ("Medio", "Baixo"), ("Medio", "Medio")}
    assert cm[("Baixo", "Baixo")] == (1, 0.5) and cm[("Baixo", "Medio")] == (0, 0.0)
    rep = {r["class"]: r for r in metrics.class_report(pairs).collect()}
    assert set(rep) == {"Baixo", "Medio", "macro avg", "weighted avg"}
    assert rep["Baixo"]["precision"] == 0.5 and rep["Medio"]["recall"] == 0.5 and rep["Medio"]["precision"] == 1.0
    assert rep["macro avg"]["support"] == 4
