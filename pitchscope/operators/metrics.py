"""Binary classification metrics computed as Spark aggregates.

Predictions are rows ``(split, label, predicted)``; a null prediction counts
as wrong.  Every metric is an aggregate per split, so no prediction reaches
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Display names of the two classes of the transfer label.
CLASS_NAMES = {0: "No Transfer", 1: "Transfer"}


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def split_counts(pred: DataFrame, group: str = "split") -> DataFrame:
    """Per split: rows, correct, and TP/FP/FN/TN of label 1."""
    p, y = F.col("predicted"), F.col("label")
    return pred.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p.isNotNull() & (p == y)).alias("correct"),
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
        F.count_if(y == 1).alias("pos"),
        F.count_if(y == 0).alias("neg"),
        F.count_if(p == 1).alias("pred_pos"),
        F.count_if(p == 0).alias("pred_neg"))


def accuracy_f1(pred: DataFrame, group: str = "split") -> DataFrame:
    """Per split: rows, accuracy and F1 of label 1 (0 when undefined)."""
    c = split_counts(pred, group)
    f1 = _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
    return c.select(group, "rows", _ratio(F.col("correct"), F.col("rows")).alias("accuracy"),
                    f1.alias("f1"))


def confusion_matrix(pred: DataFrame, splits=("validation", "test"), labels=(0, 1)) -> DataFrame:
    """Counts of true by predicted label per split, zeros included."""
    spark = pred.sparkSession
    cells = spark.createDataFrame(
        [(s, a, b) for s in splits for a in labels for b in labels],
        "split string, label int, predicted int")
    counts = pred.groupBy("split", "label", "predicted").agg(F.count(F.lit(1)).alias("rows"))
    return (cells.join(counts, ["split", "label", "predicted"], "left")
            .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("bigint")))


def class_rows(c: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support of both classes from per-split counts."""
    out = None
    for label, name in CLASS_NAMES.items():
        if label == 1:
            tp, fp, fn, support = F.col("tp"), F.col("fp"), F.col("fn"), F.col("pos")
        else:
            tp, fp, fn, support = F.col("tn"), F.col("fn"), F.col("fp"), F.col("neg")
        prec = _ratio(tp, tp + fp)
        rec = _ratio(tp, tp + fn)
        f1 = _ratio(2 * tp, 2 * tp + fp + fn)
        rows = c.select("split", F.lit(name).alias("name"), prec.alias("precision"),
                        rec.alias("recall"), f1.alias("f1"), support.cast("bigint").alias("support"),
                        F.col("rows"))
        out = rows if out is None else out.unionByName(rows)
    return out


def classification_report(pred: DataFrame) -> DataFrame:
    """Per split: both classes, accuracy, macro and weighted averages."""
    c = split_counts(pred).cache()
    classes = class_rows(c).cache()
    acc = c.select("split", F.lit("accuracy").alias("name"),
                   F.lit(None).cast("double").alias("precision"),
                   F.lit(None).cast("double").alias("recall"),
                   _ratio(F.col("correct"), F.col("rows")).alias("f1"),
                   F.col("rows").cast("bigint").alias("support"))
    macro = classes.groupBy("split").agg(
        F.lit("macro avg").alias("name"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
        F.first("rows").cast("bigint").alias("support"))
    weighted = classes.groupBy("split").agg(
        F.lit("weighted avg").alias("name"),
        _ratio(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("precision"),
        _ratio(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("recall"),
        _ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("f1"),
        F.first("rows").cast("bigint").alias("support"))
    return (classes.drop("rows").unionByName(acc).unionByName(macro).unionByName(weighted))
