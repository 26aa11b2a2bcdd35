"""Temporal validation: expanding folds with a gap, fold choice and class weights.

Folds are rows of (fold, time_index, role), generated by expanding each
training row into the few folds it belongs to (at most ``k`` per row), so no
join or cross product is needed. Only scalar facts (row counts, the chosen
fold) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fold_rows(indexed: DataFrame, n: int, k: int, test: int, gap: int) -> DataFrame:
    """Fold membership of rows indexed 0..n-1 by ``time_index``.

    Fold i (0..k-1) with s = n - (k - i) * test tests [s, s + test) and trains on
    [0, s - gap); rows in the gap belong to neither.
    """
    t = F.col("time_index")
    fold = F.col("fold")
    start = F.lit(n) - (F.lit(k) - fold) * F.lit(test)
    role = F.when((t >= start) & (t < start + F.lit(test)), "test").when(t < start - F.lit(gap), "train")
    expanded = indexed.select("time_index", "data_referencia", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    return (
        expanded.select(fold.cast("int").alias("fold"), t.cast("long").alias("time_index"), role.alias("role"),
                        "data_referencia")
        .filter(F.col("role").isNotNull())
    )


def time_folds(training: DataFrame, k: int = 4, test: int = 130, gap: int = 7) -> DataFrame:
    """Expanding-window folds over a training set indexed 0..n-1 by ``time_index``."""
    n = training.count()
    if n - gap - k * test <= 0:
        raise ValueError(f"{n} rows are too few for {k} folds of {test} rows with a gap of {gap}")
    return fold_rows(training, n, k, test, gap)


def fitted_fold_sizes(n: int, k: int = 4, test: int | None = 130, gap: int = 7) -> tuple[int, int]:
    """Shrink the fold count and test size until the folds fit ``n`` rows; one fold is allowed."""
    e = n - gap
    if e <= 2:
        raise ValueError(f"{n} rows leave no room for folds with a gap of {gap}")
    if test is None:
        test = max(2, e // (k + 1))
    k_used = min(k, max(1, (e - 1) // test))
    test_used = min(test, max(2, (e - 1) // k_used))
    return k_used, test_used


def reindex(rows: DataFrame) -> DataFrame:
    """Re-index rows 0..n-1 by their time order (the rows form one bounded daily series)."""
    return rows.withColumn("time_index", (F.row_number().over(Window.orderBy("time_index")) - 1).cast("long"))


def fitted_time_folds(rows: DataFrame, k: int = 4, test: int | None = 130, gap: int = 7) -> DataFrame:
    """Folds over ``rows`` re-indexed by time, with the fold count and size shrunk to fit."""
    indexed = reindex(rows)
    n = indexed.count()
    k_used, test_used = fitted_fold_sizes(n, k, test, gap)
    return fold_rows(indexed, n, k_used, test_used, gap).select(
        "*", F.lit(k_used).alias("k_used"), F.lit(test_used).alias("test_used")
    )


def fold_summary(folds: DataFrame, training: DataFrame) -> DataFrame:
    """Per fold: training and test row counts and the distinct labels among test rows."""
    labelled = folds.join(training.select("time_index", "label"), ["time_index"])
    return labelled.groupBy("fold").agg(
        F.count_if(F.col("role") == "train").alias("train_rows"),
        F.count_if(F.col("role") == "test").alias("test_rows"),
        F.count_distinct(F.when(F.col("role") == "test", F.col("label"))).cast("int").alias("test_classes"),
    )


def choose_holdout_fold(folds: DataFrame, training: DataFrame) -> DataFrame:
    """The last fold whose test rows hold every label of the training set, else the last fold."""
    n_classes = training.agg(F.count_distinct("label").alias("c")).first()["c"]
    summary = fold_summary(folds, training)
    # Test labels are a subset of all labels, so equal counts mean every label is present.
    ranked = summary.select("*", (F.col("test_classes") == F.lit(n_classes)).alias("complete"))
    chosen = ranked.agg(
        F.coalesce(F.max(F.when(F.col("complete"), F.col("fold"))), F.max("fold")).alias("fold")
    )
    return summary.join(chosen, ["fold"]).select("fold", "train_rows", "test_rows", "test_classes")


def balanced_weights(labels: DataFrame, label: str = "label") -> DataFrame:
    """``n / (classes present x class count)`` per present label."""
    counts = labels.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()  # the grouped table has one row per class
    n = F.sum("rows").over(everything)
    m = F.count(F.lit(1)).over(everything)
    return counts.select(F.col(label).alias("label"), "rows", (n / (m * F.col("rows"))).alias("weight"))


def with_weights(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Attach each row's class weight (a table of at most a few classes, broadcast)."""
    return rows.join(F.broadcast(weights.select("label", "weight")), ["label"], "left")
