"""Steps that do not need each other run at the same time."""

import datetime as dt
from threading import Barrier, Event

from gridsight import jobs
from gridsight.plans import training
from gridsight.plans.marts import GridMarts
from gridsight.sources.warehouse import Warehouse

WAIT = 60


def test_facts_are_built_side_by_side(spark, tmp_path, monkeypatch):
    both = Barrier(2, timeout=WAIT)
    started = []

    def relation(self, name):
        started.append(name)
        both.wait()
        return name

    monkeypatch.setattr(GridMarts, "input_signature", tuple)
    monkeypatch.setattr(GridMarts, "relation", relation)
    marts = GridMarts(spark, str(tmp_path), Warehouse(spark, str(tmp_path)))
    assert marts.relations(["daily_balance", "daily_weather"]) == ["daily_balance", "daily_weather"]
    assert sorted(started) == ["daily_balance", "daily_weather"]


def test_folds_are_fitted_side_by_side(spark):
    day = dt.date(2024, 1, 1)
    rows = [(i, day + dt.timedelta(i), i % 3, [float(i % 3)]) for i in range(30)]
    days = spark.createDataFrame(rows, "time_index long, data_referencia date, label int, features array<double>")
    roles = [(f, i, "train" if i < 15 + 6 * f else "test") for f in (0, 1) for i in range(21 + 6 * f)]
    folds = spark.createDataFrame(roles, "fold int, time_index long, role string")
    both = Barrier(2, timeout=WAIT)

    def fit(train):
        both.wait()
        return training.fit_forest(train, {"n_estimators": 3, "max_depth": 2, "min_samples_leaf": 1, "max_features": 1})

    out = training.backtest(days, folds, fit).collect()
    assert sorted((r["fold"], r["time_index"]) for r in out) == [(0, i) for i in range(15, 21)] + [(1, i) for i in range(21, 27)]


def test_grid_search_runs_beside_the_boosted_trees(spark, data_dir, monkeypatch):
    small = {"n_estimators": 3, "max_depth": 2, "min_samples_leaf": 5, "max_features": "sqrt"}
    grid = {"max_depth": [2], "max_features": ["sqrt"], "min_samples_leaf": [5], "n_estimators": [2, 3]}
    forest, boosted, validate, tune = (
        training.fit_forest, training.fit_boosted, training.cross_validate_forest, training.tune_forest)
    boosting, tuning, early, seen = Event(), Event(), [], []

    def cross_validate_forest(*args):
        early.append(boosting.wait(WAIT))
        return validate(*args, small)

    def fit_boosted(train):
        boosting.set()
        seen.append(tuning.wait(WAIT))
        return boosted(train, {**training.BOOSTED_PARAMS, "rounds": 2})

    def tune_forest(*args, **options):
        tuning.set()
        return tune(*args, grid=grid, **options)

    monkeypatch.setattr(jobs.RiskModels, "_fitted", {})
    monkeypatch.setattr(training, "fit_forest", lambda train, params=None: forest(train, small))
    monkeypatch.setattr(training, "fit_boosted", fit_boosted)
    monkeypatch.setattr(training, "cross_validate_forest", cross_validate_forest)
    monkeypatch.setattr(training, "tune_forest", tune_forest)
    rows = jobs.run_train_risk_models(spark, f"{data_dir}/sf0.001").collect()
    assert early == [True]
    assert seen == [True]
    assert {r["model"] for r in rows} == {"RandomForest", "Boosted", "Logistic", "RandomForestTuned"}
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4] and len({r["test_rows"] for r in rows}) == 1
