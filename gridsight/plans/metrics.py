"""Agreement between true and predicted risk classes.

Every metric is one aggregation over (y, p) pairs, or over the at most 9 cells
of the confusion counts, so it runs distributed and only the final figures are
small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsight.functions.columns import RISK_CLASSES, decode_label, encode_label


def model_agreement(pairs: DataFrame, y: str = "y", p: str = "p", by: Sequence[str] = ()) -> DataFrame:
    """Accuracy and quadratic weighted kappa, for each value of the columns ``by`` if given.

    qwk = 1 - sum (y - p)^2 / (sum y^2 + sum p^2 - 2 (sum y)(sum p) / n), NULL
    when the denominator is 0.
    """
    yc, pc = F.col(y).cast("double"), F.col(p).cast("double")
    sums = pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((yc == pc).cast("double")).alias("accuracy"),
        F.sum((yc - pc) * (yc - pc)).alias("_num"),
        F.sum(yc * yc).alias("_yy"),
        F.sum(pc * pc).alias("_pp"),
        F.sum(yc).alias("_y"),
        F.sum(pc).alias("_p"),
    )
    denom = F.col("_yy") + F.col("_pp") - F.lit(2.0) * F.col("_y") * F.col("_p") / F.col("n")
    qwk = F.when(denom != 0, F.lit(1.0) - F.col("_num") / denom)
    return sums.select(*by, "n", "accuracy", qwk.alias("qwk"))


def confusion_counts(pairs: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """(true class, predicted class, rows) over classes present among the truths, zero cells included."""
    counts = pairs.groupBy(F.col(y).alias("y"), F.col(p).alias("p")).agg(F.count(F.lit(1)).alias("rows"))
    classes = pairs.agg(F.sort_array(F.collect_set(y)).alias("classes"))  # at most three values
    grid = classes.select(F.explode("classes").alias("y"), "classes").select(
        "y", F.explode("classes").alias("p")
    )
    return grid.join(counts, ["y", "p"], "left").select("y", "p", F.coalesce("rows", F.lit(0)).alias("rows"))


def confusion_matrix(pairs: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Confusion counts and each cell's share of all pairs with that true class."""
    cells = confusion_counts(pairs, y, p)
    truths = pairs.groupBy(F.col(y).alias("y")).agg(F.count(F.lit(1)).alias("_truths"))
    return cells.join(truths, ["y"]).select(
        decode_label("y").alias("true_class"),
        decode_label("p").alias("predicted_class"),
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") / F.col("_truths")).alias("share"),
    )


def class_report(pairs: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Per-class precision, recall, F1 and support, then macro and weighted averages (3 decimals)."""
    counts = pairs.groupBy(F.col(y).alias("y"), F.col(p).alias("p")).agg(F.count(F.lit(1)).alias("rows"))
    truth = counts.groupBy(F.col("y").alias("c")).agg(F.sum("rows").alias("support"))
    predicted = counts.groupBy(F.col("p").alias("c")).agg(F.sum("rows").alias("predicted"))
    correct = counts.filter(F.col("y") == F.col("p")).select(F.col("y").alias("c"), F.col("rows").alias("tp"))
    per = (
        truth.join(predicted, ["c"], "left").join(correct, ["c"], "left")
        .select("c", "support", F.coalesce("predicted", F.lit(0)).alias("pred"), F.coalesce("tp", F.lit(0)).alias("tp"))
    )
    prec = F.when(F.col("pred") > 0, F.col("tp") / F.col("pred")).otherwise(F.lit(0.0))
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    per = per.select("c", "support", prec.alias("precision"), rec.alias("recall"))
    f1 = F.when(
        F.col("precision") + F.col("recall") > 0,
        F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    per = per.withColumn("f1", f1)
    total = F.sum("support")
    macro = per.agg(
        F.lit("macro avg").alias("class"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"), total.alias("support"), F.lit(len(RISK_CLASSES)).alias("_order"),
    )
    weighted = per.agg(
        F.lit("weighted avg").alias("class"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("f1"),
        total.alias("support"), F.lit(len(RISK_CLASSES) + 1).alias("_order"),
    )
    classes = per.select(
        decode_label("c").alias("class"), "precision", "recall", "f1", "support", F.col("c").alias("_order")
    )
    report = classes.unionByName(macro).unionByName(weighted)
    return report.select(
        "class",
        F.round("precision", 3).alias("precision"),
        F.round("recall", 3).alias("recall"),
        F.round("f1", 3).alias("f1"),
        F.col("support").cast("long").alias("support"),
        "_order",
    ).orderBy("_order").drop("_order")


def label_pairs(labelled: DataFrame, truth: str, predicted: str) -> DataFrame:
    """Encode two label-name columns to (y, p) class indices."""
    return labelled.select(encode_label(truth).alias("y"), encode_label(predicted).alias("p"))


__all__ = ["model_agreement", "confusion_counts", "confusion_matrix", "class_report", "label_pairs"]
