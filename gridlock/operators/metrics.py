"""Model quality metrics as aggregations over (group, label, score) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlock.operators.ordering import add_prefix, grouped_exact_quantiles, tag_in_order


def exact_auc(df: DataFrame, group: str, positive: str, score: str) -> DataFrame:
    """Exact ROC AUC per group: P(score of a positive > score of a negative), ties count 1/2.

    Rows are first reduced to counts per (group, distinct score); the number
    of negatives below each score is a prefix sum over those counts, which is
    range-sorted so a group with many distinct scores spans several tasks.
    """
    per_score = df.groupBy(group, score).agg(
        F.count_if(F.col(positive)).alias("_pos"), F.count_if(~F.col(positive)).alias("_neg")
    )
    tagged = tag_in_order(per_score, [group, score])
    withneg = add_prefix(tagged, group, "_neg", "_neg_below", "sum", include_self=False)
    agg = withneg.groupBy(group).agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * 0.5)).alias("_wins"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_wins") / (F.col("positives") * F.col("negatives")))
    return agg.select(group, auc.cast("double").alias("auc"), F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"))


def confusion(df: DataFrame, group: str, actual: str, predicted: str) -> DataFrame:
    return df.groupBy(group, actual, predicted).agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def _safe_div(a, b):
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def class_report(df: DataFrame, group: str, actual: str, predicted: str) -> DataFrame:
    """Per-class precision, recall, F1 and support plus accuracy, macro and weighted rows.

    Works on the confusion counts, whose size is bounded by groups x classes^2.
    """
    cm = confusion(df, group, actual, predicted)
    by_actual = cm.groupBy(group, F.col(actual).alias("label")).agg(F.sum("count").alias("support"))
    by_pred = cm.groupBy(group, F.col(predicted).alias("label")).agg(F.sum("count").alias("predicted"))
    tp = cm.where(F.col(actual) == F.col(predicted)).select(group, F.col(actual).alias("label"), F.col("count").alias("tp"))
    per = (
        by_actual.join(by_pred, [group, "label"], "full")
        .join(tp, [group, "label"], "left")
        .select(
            group,
            "label",
            F.coalesce("tp", F.lit(0)).alias("tp"),
            F.coalesce("support", F.lit(0)).alias("support"),
            F.coalesce("predicted", F.lit(0)).alias("predicted"),
        )
    )
    p = _safe_div(F.col("tp"), F.col("predicted"))
    r = _safe_div(F.col("tp"), F.col("support"))
    per = per.withColumns({"precision": p, "recall": r}).withColumn(
        "f1", _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )
    totals = per.groupBy(group).agg(
        F.sum("tp").alias("_tp"),
        F.sum("support").alias("_n"),
        F.avg("precision").alias("_mp"),
        F.avg("recall").alias("_mr"),
        F.avg("f1").alias("_mf"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"),
    )
    acc = _safe_div(F.col("_tp"), F.col("_n"))
    extra = totals.select(
        group,
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1")),
                F.struct(F.lit("macro avg").alias("label"), F.col("_mp").alias("precision"), F.col("_mr").alias("recall"), F.col("_mf").alias("f1")),
                F.struct(
                    F.lit("weighted avg").alias("label"),
                    _safe_div(F.col("_wp"), F.col("_n")).alias("precision"),
                    _safe_div(F.col("_wr"), F.col("_n")).alias("recall"),
                    _safe_div(F.col("_wf"), F.col("_n")).alias("f1"),
                ),
            )
        ).alias("x"),
        F.col("_n").alias("support"),
    ).select(group, "x.*", "support")
    cols = [group, "label", F.col("precision").cast("double"), F.col("recall").cast("double"), F.col("f1").cast("double"), F.col("support").cast("bigint")]
    return per.select(*cols).unionByName(extra.select(*cols))


def regression_errors(df: DataFrame, group: str, actual: str, predicted: str, digits: int = 2) -> DataFrame:
    """n, MAE, RMSE and exact median absolute error per group, rounded half-to-even."""
    e = df.select(group, (F.col(predicted) - F.col(actual)).alias("_e")).withColumn("_ae", F.abs("_e"))
    agg = e.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("_ae").alias("mae"), F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse")
    )
    med = grouped_exact_quantiles(e, group, "_ae", {"median_ae": 0.5})
    return agg.join(med, group, "left").select(
        group,
        "n",
        F.bround("mae", digits).alias("mae"),
        F.bround("rmse", digits).alias("rmse"),
        F.bround("median_ae", digits).alias("median_ae"),
    )


def calibration_bins(df: DataFrame, group: str, positive: str, score: str, bins: int = 10) -> DataFrame:
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    return df.withColumn("bin", b).groupBy(group, "bin").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(score).alias("mean_probability"),
        F.avg(F.col(positive).cast("double")).alias("positive_rate"),
    )
