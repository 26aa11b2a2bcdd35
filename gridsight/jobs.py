"""Runnable jobs: each takes a Spark session and the folder of raw feeds.

Every job reads the raw feeds under ``raw_root`` (``<feed>.parquet``), builds
what it needs (staged relations as views; dimensions and facts stored below
the shared folder named by ``spark.checkpoint.dir``) and returns its result as
a DataFrame, leaving actions to the caller.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.plans import cleaning, facts, features, gaps, metrics, quality, reports, validation
from gridsight.plans.marts import RISK_INPUTS, GridMarts, build_marts, risk_all_regions
from gridsight.sources.raw import read_raw
from gridsight.sources.warehouse import Warehouse


def marts(spark: SparkSession, raw_root: str, region: str = "SE") -> GridMarts:
    """The relations of one raw folder; tables already stored in this process from the same
    raw files are reused rather than rebuilt."""
    # One warehouse per raw folder, so tables built from different inputs never overwrite each other.
    return GridMarts(spark, raw_root, Warehouse.shared(spark, f"warehouse-{_scope(raw_root)}"), region, reuse=True)


# ------------------------------------------------------------------ staging

def run_stage_balance(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).relation("stage_balance")


def run_stage_storage(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).relation("stage_storage")


def run_stage_inflow(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).relation("stage_inflow")


def run_stage_availability(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).relation("stage_availability")


def run_stage_weather(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).relation("stage_weather")


def run_stage_thermal(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).relation("stage_thermal")


def run_stage_capacity(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).relation("stage_capacity")


def run_stage_curtailment(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).relation("stage_curtailment")


# ------------------------------------------------------------------ dimensions

def run_dim_calendar(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).relation("dim_calendar")


def run_dim_regions(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).relation("dim_regions")


def run_dim_plants(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).relation("dim_plants")


def run_dim_fuels(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).relation("dim_fuels")


def run_dim_stations(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).relation("dim_stations")


# ------------------------------------------------------------------ facts

def run_daily_balance(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).relation("daily_balance")


def run_daily_reservoir(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).relation("daily_reservoir")


def run_daily_availability(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).relation("daily_availability")


def run_daily_weather(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).relation("daily_weather")


def run_daily_thermal(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).relation("daily_thermal")


def run_daily_capacity(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).relation("daily_capacity")


def run_daily_curtailment(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).relation("daily_curtailment")


def run_daily_risk(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).rebuilt("daily_risk")


def run_daily_risk_all_regions(spark: SparkSession, raw_root: str) -> DataFrame:
    return risk_all_regions(marts(spark, raw_root))


def run_interchange_quantiles(spark: SparkSession, raw_root: str) -> DataFrame:
    return facts.interchange_quantiles(marts(spark, raw_root).relation("daily_balance"))


def run_availability_by_region(spark: SparkSession, raw_root: str) -> DataFrame:
    return facts.availability_by_region(marts(spark, raw_root).relation("daily_availability"))


def run_national_daily_weather(spark: SparkSession, raw_root: str) -> DataFrame:
    return facts.national_daily_weather(marts(spark, raw_root).relation("daily_weather"))


def run_regional_capacity_mean(spark: SparkSession, raw_root: str) -> DataFrame:
    return facts.regional_capacity_mean(marts(spark, raw_root).relation("daily_capacity"))


def run_build_marts(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts(spark, raw_root).build_all(rebuild=True)


# ------------------------------------------------------------------ data rules

def staged_for_rules(m: GridMarts) -> dict[str, DataFrame]:
    return {name: m.relation(name) for name in quality.CHECKED_MODELS}


def run_quality_checks(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.run_rules(spark, staged_for_rules(marts(spark, raw_root)))


def run_composite_key_check(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.composite_key_check(marts(spark, raw_root).relation("stage_balance"))


# ------------------------------------------------------------------ feed care and reports

def raw_feeds(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, raw_root, name) for name in cleaning.REQUIRED_FIELDS}


def run_clean_feeds(spark: SparkSession, raw_root: str) -> DataFrame:
    """Store every feed's clean rows and its quarantine; one row of counts per feed."""
    return cleaning.clean_feeds(spark, raw_feeds(spark, raw_root), marts(spark, raw_root).warehouse)


def run_feed_gaps(spark: SparkSession, raw_root: str) -> DataFrame:
    return gaps.feed_gaps(raw_feeds(spark, raw_root))


def run_risk_episodes(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.risk_episodes(run_daily_risk_all_regions(spark, raw_root))


def run_monthly_operations(spark: SparkSession, raw_root: str) -> DataFrame:
    """One row per month and region, from the stored facts; curtailment is taken for every region."""
    m = marts(spark, raw_root)
    curtailment = facts.daily_curtailment(m.relation("stage_curtailment"), region=None)
    return reports.monthly_operations(
        m.relation("daily_balance"), m.relation("daily_reservoir"), m.relation("daily_thermal"), curtailment,
        risk_all_regions(m))


def clean_feed(spark: SparkSession, raw_root: str, feed: str) -> DataFrame:
    return cleaning.clean_rows(read_raw(spark, raw_root, feed), feed)


def run_reconcile_generation(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.reconcile_generation(
        *[clean_feed(spark, raw_root, feed) for feed in ("energy_balance", "thermal_dispatch", "capacity_factor")])


def run_curtailment_events(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.curtailment_events(clean_feed(spark, raw_root, "solar_curtailment"))


def run_peer_performance(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.peer_performance(marts(spark, raw_root).relation("stage_capacity"))


# ------------------------------------------------------------------ features

class RiskSeries:
    """The chain from stored facts to the model-ready training set, each step built once."""

    def __init__(self, spark: SparkSession, raw_root: str, region: str = "SE"):
        self.spark = spark
        self.raw_root = raw_root
        self.marts = marts(spark, raw_root, region)
        self._cache: dict[str, DataFrame] = {}

    _shared: dict[tuple, tuple[tuple, DataFrame]] = {}

    def _once(self, key, build):
        if key not in self._cache:
            stored = ("pooled", "features", "training")
            if key in stored:
                session = self.spark.sparkContext.applicationId
                skey = (session, self.marts.warehouse.root, self.raw_root, self.marts.region, key)
                signature = self.marts.input_signature()
                hit = RiskSeries._shared.get(skey)
                if hit is not None and hit[0] == signature:
                    self._cache[key] = hit[1]
                else:
                    self._cache[key] = build()
                    RiskSeries._shared[skey] = (signature, self._cache[key])
            else:
                self._cache[key] = build()
        return self._cache[key]

    def holidays(self) -> DataFrame:
        return read_raw(self.spark, self.raw_root, "holiday_calendar")

    def extract(self) -> DataFrame:
        return self._once("extract", self._extract)

    def _extract(self) -> DataFrame:
        # The largest feed starts first.
        capacity, balance, reservoir, *_ = self.marts.relations(["daily_capacity", *RISK_INPUTS])
        return features.training_extract(self.marts.relation("daily_risk"), balance, reservoir, capacity)

    def pooled(self) -> DataFrame:
        # Stored: a full pass over the hourly station feed that several steps reuse.
        return self._once("pooled", lambda: self.marts.warehouse.write_table(
            features.pooled_weather(read_raw(self.spark, self.raw_root, "station_weather")), "pooled_weather"))

    def features(self) -> DataFrame:
        """Feature rows with the internal series position, stored once."""
        return self._once("features", self._features)

    def _features(self) -> DataFrame:
        self.marts.input_signature()
        # The weather is pooled while the facts are built; neither reads the other.
        with ThreadPoolExecutor(max_workers=1) as beside:
            pooled = beside.submit(self.pooled)
            extract = self.extract()
            built = features.build_features(extract, pooled.result(), self.holidays())
        return self.marts.warehouse.write_table(built, "risk_features")

    def labelled(self) -> DataFrame:
        return self._once("labelled", lambda: features.quantile_labels(self.features()))

    def matrix(self, keep=()) -> DataFrame:
        return features.feature_matrix(self.labelled(), keep=keep)

    def training(self) -> DataFrame:
        """The training set, written once to shared storage for repeated fits."""
        return self._once("training", lambda: self.marts.warehouse.write_table(
            features.training_set(self.matrix()), "risk_training_set"))


def run_training_extract(spark: SparkSession, raw_root: str) -> DataFrame:
    return RiskSeries(spark, raw_root).extract()


def run_earliest_days(spark: SparkSession, raw_root: str) -> DataFrame:
    return features.earliest_days(RiskSeries(spark, raw_root).extract())


def run_pooled_weather(spark: SparkSession, raw_root: str) -> DataFrame:
    return RiskSeries(spark, raw_root).pooled()


def run_holiday_flags(spark: SparkSession, raw_root: str) -> DataFrame:
    s = RiskSeries(spark, raw_root)
    return features.holiday_flags(s.marts.relation("daily_balance"), s.holidays())


def run_build_features(spark: SparkSession, raw_root: str) -> DataFrame:
    return RiskSeries(spark, raw_root).features().select(*features.FEATURE_COLUMNS)


def run_quantile_labels(spark: SparkSession, raw_root: str) -> DataFrame:
    return RiskSeries(spark, raw_root).labelled().select(
        "DATA_REFERENCIA", "NOM_SUBSISTEMA", "INTERCAMBIO_MW_MEDIO_DIA", "NIVEL_RISCO_CATEGORIA2"
    )


def run_label_shares(spark: SparkSession, raw_root: str) -> DataFrame:
    return features.label_shares(RiskSeries(spark, raw_root).labelled())


def run_feature_matrix(spark: SparkSession, raw_root: str) -> DataFrame:
    return RiskSeries(spark, raw_root).matrix().select("DATA_REFERENCIA", "label", *features.FEATURES)


def run_align_features(spark: SparkSession, raw_root: str) -> DataFrame:
    return features.align_features(RiskSeries(spark, raw_root).features())


def run_hold_out_split(spark: SparkSession, raw_root: str) -> DataFrame:
    return features.hold_out_split(RiskSeries(spark, raw_root).matrix())


def run_risk_training_set(spark: SparkSession, raw_root: str) -> DataFrame:
    return RiskSeries(spark, raw_root).training()


def run_latest_days_context(spark: SparkSession, raw_root: str) -> DataFrame:
    return features.latest_days_context(RiskSeries(spark, raw_root).matrix())


def run_latest_day_per_region(spark: SparkSession, raw_root: str) -> DataFrame:
    return features.latest_day_per_region(RiskSeries(spark, raw_root).matrix(keep=["NOM_SUBSISTEMA"]))


# ------------------------------------------------------------------ validation and metrics

def run_time_folds(spark: SparkSession, raw_root: str) -> DataFrame:
    return validation.time_folds(RiskSeries(spark, raw_root).training())


def chosen_fold(training: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Folds of the training set, the chosen fold's summary row and its number."""
    folds = validation.time_folds(training)
    choice = validation.choose_holdout_fold(folds, training)
    return folds, choice, int(choice.first()["fold"])


def fold_part(training: DataFrame, folds: DataFrame, fold: int, role: str) -> DataFrame:
    part = folds.filter((F.col("fold") == fold) & (F.col("role") == role)).select("time_index")
    return training.join(part, ["time_index"])


def run_choose_holdout_fold(spark: SparkSession, raw_root: str) -> DataFrame:
    training = RiskSeries(spark, raw_root).training()
    return validation.choose_holdout_fold(validation.time_folds(training), training)


def run_fitted_time_folds(spark: SparkSession, raw_root: str) -> DataFrame:
    training = RiskSeries(spark, raw_root).training()
    folds, _, fold = chosen_fold(training)
    return validation.fitted_time_folds(fold_part(training, folds, fold, "train"))


def run_balanced_weights(spark: SparkSession, raw_root: str) -> DataFrame:
    training = RiskSeries(spark, raw_root).training()
    folds, _, fold = chosen_fold(training)
    return validation.balanced_weights(fold_part(training, folds, fold, "train"))


def label_vs_risk(spark: SparkSession, raw_root: str) -> DataFrame:
    """(y, p): the training label against the daily risk fact's label, for every labelled row."""
    return metrics.label_pairs(RiskSeries(spark, raw_root).labelled(), "NIVEL_RISCO_CATEGORIA2",
                               "NIVEL_RISCO_CATEGORIA")


def run_model_agreement(spark: SparkSession, raw_root: str) -> DataFrame:
    return metrics.model_agreement(label_vs_risk(spark, raw_root))


def run_class_report(spark: SparkSession, raw_root: str) -> DataFrame:
    return metrics.class_report(label_vs_risk(spark, raw_root))


def run_confusion_matrix(spark: SparkSession, raw_root: str) -> DataFrame:
    return metrics.confusion_matrix(label_vs_risk(spark, raw_root))


# ------------------------------------------------------------------ models

class RiskModels:
    """Fits on the chosen fold of the training set, each model fitted once per series.

    Bundles (model plus ordered feature manifest) are saved below the shared
    folder, one per model.
    """

    _fitted: dict[tuple, object] = {}

    def __init__(self, spark: SparkSession, raw_root: str):
        from gridsight.plans import training as T

        self.T = T
        self.spark = spark
        self.raw_root = raw_root
        self.series = RiskSeries(spark, raw_root)
        self.training = self.series.training()
        self.folds, self.choice, self.fold = chosen_fold(self.training)
        self.train, self.test = T.split(self.training, self.folds, self.fold)

    def bundle_path(self, name: str) -> str:
        return f"{self.series.marts.warehouse.root}/models/{name}"

    def key(self, name: str) -> tuple:
        """A model belongs to the raw files it was fitted on and the warehouse that stores it."""
        marts = self.series.marts
        return self.spark.sparkContext.applicationId, marts.warehouse.root, marts.input_signature(), name

    def model(self, name: str):
        key = self.key(name)
        if key not in RiskModels._fitted:
            T = self.T
            fit = {"forest": T.fit_forest, "boosted": T.fit_boosted, "logistic": T.fit_logistic}[name]
            model = fit(self.train)
            T.save_bundle(self.spark, model, features.FEATURES, self.bundle_path(name))
            if name == "logistic":
                outcome = T.logistic_converged(model), model.getOrDefault("iterations")
                report = self.spark.createDataFrame([outcome], "converged boolean, iterations int")
                report.write.mode("overwrite").json(f"{self.bundle_path(name)}/report")
            RiskModels._fitted[key] = model
        return RiskModels._fitted[key]

    def scored_test(self, name: str) -> DataFrame:
        return self.T.test_output(self.T.score_rows(self.model(name), self.test, softmax_raw=name == "boosted"))

    def background(self) -> DataFrame:
        from gridsight.plans.explain import seeded_sample

        return seeded_sample(self.train, "time_index", 500)


def run_fit_forest(spark: SparkSession, raw_root: str) -> DataFrame:
    return RiskModels(spark, raw_root).scored_test("forest")


def run_fit_boosted(spark: SparkSession, raw_root: str) -> DataFrame:
    return RiskModels(spark, raw_root).scored_test("boosted")


def run_fit_logistic(spark: SparkSession, raw_root: str) -> DataFrame:
    m = RiskModels(spark, raw_root)
    return m.scored_test("logistic")


def run_backtest_recommendations(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each fold's test days scored by a forest of earlier days, with the action it would have recommended."""
    from gridsight.plans.scoring import with_action

    m = RiskModels(spark, raw_root)
    return with_action(m.T.backtest(m.training, m.folds, m.T.fit_forest))


def run_cross_validate_forest(spark: SparkSession, raw_root: str) -> DataFrame:
    from gridsight.plans import training as T

    training = RiskSeries(spark, raw_root).training()
    return T.cross_validate_forest(spark, training, validation.time_folds(training))


def tuned_forest(spark: SparkSession, raw_root: str, parallelism: int | None = None):
    """Grid results, the tuned model and its holdout kappa and accuracy change against the default forest.

    ``parallelism`` forests of the grid are fitted at a time (default: one for each core).
    """
    m = RiskModels(spark, raw_root)
    key = m.key("forest_tuned")
    if key in RiskModels._fitted:
        return RiskModels._fitted[key]
    T = m.T
    inner = validation.fitted_time_folds(m.train)
    reindexed = validation.reindex(m.train)
    grid, best = T.tune_forest(spark, reindexed, inner, parallelism=parallelism)
    tuned = T.fit_forest(m.train, best)
    T.save_bundle(spark, tuned, features.FEATURES, m.bundle_path("forest_tuned"))
    q_new, a_new = T.agreement_of(T.score_rows(tuned, m.test))
    q_old, a_old = T.agreement_of(T.score_rows(m.model("forest"), m.test))
    change = {"qwk": (q_new or 0.0) - (q_old or 0.0), "accuracy": (a_new or 0.0) - (a_old or 0.0)}
    report = spark.createDataFrame([(change["qwk"], change["accuracy"])], "qwk_change double, accuracy_change double")
    report.write.mode("overwrite").json(f"{m.bundle_path('forest_tuned')}/report")
    grid = m.series.marts.warehouse.write_table(grid, "forest_grid")
    RiskModels._fitted[key] = (grid, tuned, change)
    return grid, tuned, change


def run_tune_forest(spark: SparkSession, raw_root: str) -> DataFrame:
    grid, _, _ = tuned_forest(spark, raw_root)
    return grid


def run_explain_tree_shap(spark: SparkSession, raw_root: str) -> DataFrame:
    from gridsight.plans.explain import tree_attributions

    m = RiskModels(spark, raw_root)
    return tree_attributions(spark, m.model("forest"), m.test, "time_index", features.FEATURES, m.background())


def run_explain_permutation(spark: SparkSession, raw_root: str) -> DataFrame:
    from gridsight.plans.explain import permutation_attributions

    m = RiskModels(spark, raw_root)
    return permutation_attributions(
        m.model("forest"), m.test, "time_index", m.background(), len(features.FEATURES), features.FEATURES)


def run_feature_importance(spark: SparkSession, raw_root: str) -> DataFrame:
    from gridsight.plans.explain import feature_importance

    return feature_importance(run_explain_tree_shap(spark, raw_root), features.FEATURES, cls=2)


def run_save_load_bundle(spark: SparkSession, raw_root: str) -> DataFrame:
    """Save the forest bundle, reload it, and fail unless the reloaded model predicts identically."""
    m = RiskModels(spark, raw_root)
    T = m.T
    model = m.model("forest")
    path = m.bundle_path("forest")
    T.save_bundle(spark, model, features.FEATURES, path)
    reloaded, manifest = T.load_bundle(spark, path)
    before = T.score_rows(model, m.training).select("time_index", "prediction", *T.PROBABILITY_COLUMNS)
    after = T.score_rows(reloaded, m.training).select("time_index", "prediction", *T.PROBABILITY_COLUMNS)
    if before.exceptAll(after).count() or after.exceptAll(before).count():
        raise AssertionError("the reloaded model predicts differently")
    return spark.read.schema("position int, feature string").json(f"{path}/manifest").orderBy("position")


def scoring_rows(spark: SparkSession, raw_root: str) -> DataFrame:
    """Feature rows with the cyclical terms, the input of batch scoring."""
    from gridsight.plans.scoring import with_cyclical

    return with_cyclical(RiskSeries(spark, raw_root).features().drop(features.POS))


def forest_bundle(spark: SparkSession, raw_root: str):
    """The saved forest and its feature manifest, loaded once for all scoring jobs of a session."""
    m = RiskModels(spark, raw_root)
    key = m.key("forest_bundle")
    if key not in RiskModels._fitted:
        m.model("forest")
        RiskModels._fitted[key] = m.T.load_bundle(spark, m.bundle_path("forest"))
    return RiskModels._fitted[key]


def run_score_risk(spark: SparkSession, raw_root: str) -> DataFrame:
    from gridsight.plans.scoring import score

    model, manifest = forest_bundle(spark, raw_root)
    return score(model, manifest, scoring_rows(spark, raw_root))


def run_recommend_action(spark: SparkSession, raw_root: str) -> DataFrame:
    from gridsight.plans.scoring import recommend

    return recommend(run_score_risk(spark, raw_root))


def run_score_latest_day(spark: SparkSession, raw_root: str) -> DataFrame:
    from gridsight.plans.scoring import score_latest_day

    model, manifest = forest_bundle(spark, raw_root)
    return score_latest_day(spark, model, manifest, scoring_rows(spark, raw_root))


def run_train_risk_models(spark: SparkSession, raw_root: str) -> DataFrame:
    """End to end: features, folds, cross-validation, three models, attributions and tuning.

    Cross-validation, grid and attribution results are stored next to the models. The boosted trees take
    longest and grow in thousands of short jobs that leave most cores idle, so they start first and all
    other steps run beside them.
    """
    from gridsight.plans import training as T
    from gridsight.plans.explain import feature_importance, tree_attributions

    m = RiskModels(spark, raw_root)
    wh = m.series.marts.warehouse
    with ThreadPoolExecutor(max_workers=1) as beside:
        boosted = beside.submit(m.model, "boosted")
        wh.write_table(T.cross_validate_forest(spark, m.training, m.folds), "cross_validation")
        forest = m.model("forest")
        logistic = m.model("logistic")
        shap = wh.write_table(
            tree_attributions(spark, forest, m.test, "time_index", features.FEATURES, m.background()),
            "forest_attributions",
        )
        wh.write_table(feature_importance(shap, features.FEATURES, cls=2), "forest_importance")
        # Two cores stay free for the boosted trees' short tasks, which would else queue behind long ones.
        _, tuned, _ = tuned_forest(spark, raw_root, max(1, spark.sparkContext.defaultParallelism - 2))
        models = {"RandomForest": forest, "Boosted": boosted.result(), "Logistic": logistic, "RandomForestTuned": tuned}
    scores = [(name, *T.agreement_of(T.score_rows(model, m.test, softmax_raw=name == "Boosted")))
              for name, model in models.items()]
    n_test = m.test.count()
    order = {name: i for i, name in enumerate(models)}
    ranked = sorted(scores, key=lambda s: (-(s[1] if s[1] is not None else float("-inf")), order[s[0]]))
    rows = [(name, q, a, n_test, i + 1) for i, (name, q, a) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, qwk double, accuracy double, test_rows bigint, rank int")


# ------------------------------------------------------------------ streams and scheduled refresh

def _scope(path: str) -> str:
    """A short stable tag of an input folder, so state built from different inputs never mixes."""
    import hashlib

    return hashlib.md5(path.encode("utf-8")).hexdigest()[:12]


def stream_root(spark: SparkSession, name: str, landing: str) -> str:
    from gridsight.session import shared_dir

    return f"{shared_dir(spark)}/streams/{name}-{_scope(landing)}"


def run_stream_daily_balance(spark: SparkSession, raw_root: str) -> DataFrame:
    from gridsight.streaming.incremental import stream_daily_balance

    return stream_daily_balance(spark, raw_root, stream_root(spark, "daily_balance", raw_root))


def run_stream_daily_thermal(spark: SparkSession, raw_root: str) -> DataFrame:
    from gridsight.streaming.incremental import stream_daily_thermal

    return stream_daily_thermal(spark, raw_root, stream_root(spark, "daily_thermal", raw_root))


def run_ingest_raw_stream(spark: SparkSession, raw_root: str) -> DataFrame:
    from gridsight.streaming.ingest import ingest_raw

    base = stream_root(spark, "raw", raw_root)
    return ingest_raw(spark, raw_root, f"{base}/tables", f"{base}/checkpoints")


def refresh_and_rebuild(spark: SparkSession, landing: str, base: str) -> DataFrame:
    """Ingest newly landed files, rebuild every relation in full, then run and store the data rules.

    Each step starts only if the previous one succeeded; the output is the
    rebuild's row count per relation.
    """
    from gridsight.streaming.ingest import ingest_raw

    ingest_raw(spark, landing, f"{base}/tables", f"{base}/checkpoints")
    # The holiday calendar is reference data, read where it lands rather than ingested.
    m = GridMarts(spark, f"{base}/tables", Warehouse(spark, f"{base}/warehouse"),
                  feed_roots={"holiday_calendar": landing})
    built = m.build_all()
    built = m.warehouse.write_table(built, "build_report")
    m.warehouse.write_table(quality.run_rules(spark, staged_for_rules(m)), "quality_results")
    return built


def run_refresh_and_rebuild(spark: SparkSession, raw_root: str) -> DataFrame:
    return refresh_and_rebuild(spark, raw_root, stream_root(spark, "scheduled", raw_root))
