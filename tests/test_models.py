"""Fitting, storing and scoring the risk models on a small separable set."""

import datetime as dt
from types import SimpleNamespace

import numpy as np
import pytest

from gridsight.plans import training

NAMES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(90, 3))
    return x, np.digitize(x[:, 0], [-0.4, 0.4])


@pytest.fixture(scope="module")
def train(spark, points):
    rows = [(i, v.tolist(), int(y)) for i, (v, y) in enumerate(zip(*points))]
    return spark.createDataFrame(rows, "time_index long, features array<double>, label int").cache()


@pytest.fixture(scope="module")
def forest(train):
    return training.fit_forest(train, {"n_estimators": 10, "max_depth": 3, "min_samples_leaf": 2, "max_features": 3})


@pytest.fixture(scope="module")
def regions(spark):
    rows = [(dt.date(2024, 8, 1), "N", -2.0, 0.0, 0.0), (dt.date(2024, 9, 1), "N", 2.0, 0.0, 0.0), (dt.date(2024, 7, 1), "S", 2.0, 0.0, 0.0)]
    return spark.createDataFrame(rows, "DATA_REFERENCIA date, NOM_SUBSISTEMA string, a double, b double, c double")


def test_boosted_probabilities_sum_to_one(train):
    model = training.fit_boosted(train, {**training.BOOSTED_PARAMS, "rounds": 3})
    rows = training.score_rows(model, train, softmax_raw=True).collect()
    assert all(r["p_baixo"] + r["p_medio"] + r["p_alto"] == pytest.approx(1, abs=1e-9) for r in rows)
    assert np.mean([r["prediction"] == r["label"] for r in rows]) > 0.9


def test_boosting_leaves_the_plan_of_its_rows_behind(train, monkeypatch, capsys):
    fitted = []
    monkeypatch.setattr(training, "boosted", lambda params, seed: SimpleNamespace(fit=fitted.append))
    training.fit_boosted(train)
    fitted[0].explain()
    assert "Exchange" not in capsys.readouterr().out
    assert fitted[0].count() == train.count()


def test_logistic_fit_reaches_the_minimum(train, points):
    """At the minimum, the gradient of the weighted loss plus half the squared norm is zero."""
    model = training.fit_logistic(train)
    assert training.logistic_converged(model)
    x, y = points
    w = model.coefficientMatrix.toArray()
    z = x @ w.T + model.interceptVector.toArray()
    p = np.exp(z - z.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    weight = len(y) / (3 * np.bincount(y))[y]
    gradient = (weight[:, None] * (p - np.eye(3)[y])).T @ x + w
    assert np.abs(gradient).max() < 1e-2
