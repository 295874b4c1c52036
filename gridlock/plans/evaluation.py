"""Quality reports over stored model predictions (the model_scores table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlock.operators import metrics
from gridlock.session import prepare
from gridlock.sources.tables import read_table

# Positive class of each classifier.
POSITIVE_CLASS = {"priority": "Low", "closure": "1"}
CLASSIFIERS = tuple(POSITIVE_CLASS)


def _scores(spark: SparkSession, source: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, source, "model_scores")


def _models(model: str | None) -> tuple:
    return CLASSIFIERS if model in (None, "", "all") else (model,)


def _positive():
    expr = None
    for m, pos in POSITIVE_CLASS.items():
        cond = (F.col("model") == m) & (F.col("actual") == pos)
        expr = cond if expr is None else expr | cond
    return F.coalesce(expr, F.lit(False))


def roc_auc(spark: SparkSession, source: str, model: str = "priority") -> DataFrame:
    """Exact AUC of stored positive-class probabilities per scoring run of one classifier."""
    df = _scores(spark, source).where(
        (F.col("model") == model) & F.col("actual").isNotNull() & F.col("probability").isNotNull()
    ).withColumn("_is_pos", _positive())
    return metrics.exact_auc(df, "run_tag", "_is_pos", "probability")


def confusion_matrix(spark: SparkSession, source: str, model: str | None = None) -> DataFrame:
    """Counts by (model, actual, predicted) for the classifier(s)."""
    df = _scores(spark, source).where(
        F.col("model").isin(*_models(model)) & F.col("actual").isNotNull() & F.col("predicted").isNotNull()
    )
    return metrics.confusion(df, "model", "actual", "predicted")


def classification_report(spark: SparkSession, source: str, model: str | None = None) -> DataFrame:
    """Per-class precision, recall, F1, support and the summary rows, per classifier."""
    df = _scores(spark, source).where(
        F.col("model").isin(*_models(model)) & F.col("actual").isNotNull() & F.col("predicted").isNotNull()
    )
    return metrics.class_report(df, "model", "actual", "predicted")


def regression_metrics(spark: SparkSession, source: str) -> DataFrame:
    """MAE, RMSE and median absolute error in minutes per run of the clearance model."""
    df = _scores(spark, source).where(
        (F.col("model") == "clearance") & F.col("actual_minutes").isNotNull() & F.col("predicted_minutes").isNotNull()
    )
    return metrics.regression_errors(df, "run_tag", "actual_minutes", "predicted_minutes")


def score_calibration(spark: SparkSession, source: str, model: str | None = None) -> DataFrame:
    """Predicted against observed positive rate in ten probability bins."""
    df = _scores(spark, source).where(
        F.col("model").isin(*_models(model)) & F.col("actual").isNotNull() & F.col("probability").isNotNull()
    ).withColumn("_is_pos", _positive())
    return metrics.calibration_bins(df, "model", "_is_pos", "probability")


_POS_SQL = "((model = 'priority' AND actual = 'Low') OR (model = 'closure' AND actual = '1'))"

# Exact AUC by pairwise comparison of positives with negatives.
ROC_AUC_SQL = f"""
WITH s AS (SELECT run_tag, probability AS p, {_POS_SQL} AS pos FROM model_scores
           WHERE model = 'priority' AND actual IS NOT NULL AND probability IS NOT NULL)
, c AS (SELECT run_tag, count(*) FILTER (WHERE pos) AS positives, count(*) FILTER (WHERE NOT pos) AS negatives FROM s GROUP BY 1)
, w AS (SELECT a.run_tag, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS wins
        FROM s a JOIN s b ON a.run_tag = b.run_tag AND a.pos AND NOT b.pos GROUP BY 1)
SELECT c.run_tag, CASE WHEN positives > 0 AND negatives > 0 THEN w.wins / (positives * negatives) END AS auc, positives, negatives
FROM c LEFT JOIN w USING (run_tag)
"""

CONFUSION_MATRIX_SQL = """
SELECT model, actual, predicted, count(*) AS count FROM model_scores
WHERE model IN ('priority', 'closure') AND actual IS NOT NULL AND predicted IS NOT NULL GROUP BY ALL
"""

REGRESSION_METRICS_SQL = """
SELECT run_tag, count(*) AS n, round_even(avg(abs(predicted_minutes - actual_minutes)), 2) AS mae,
  round_even(sqrt(avg((predicted_minutes - actual_minutes) ^ 2)), 2) AS rmse,
  round_even(median(abs(predicted_minutes - actual_minutes)), 2) AS median_ae
FROM model_scores WHERE model = 'clearance' AND actual_minutes IS NOT NULL AND predicted_minutes IS NOT NULL GROUP BY run_tag
"""

SCORE_CALIBRATION_SQL = f"""
SELECT model, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin, count(*) AS n,
  avg(probability) AS mean_probability, avg(CASE WHEN {_POS_SQL} THEN 1.0 ELSE 0.0 END) AS positive_rate
FROM model_scores WHERE model IN ('priority', 'closure') AND actual IS NOT NULL AND probability IS NOT NULL GROUP BY ALL
"""

CLASSIFICATION_REPORT_SQL = """
WITH s AS (SELECT model, actual, predicted FROM model_scores
           WHERE model IN ('priority', 'closure') AND actual IS NOT NULL AND predicted IS NOT NULL)
, labels AS (SELECT DISTINCT model, actual AS label FROM s UNION SELECT DISTINCT model, predicted FROM s)
, per AS (SELECT l.model, l.label,
    (SELECT count(*) FROM s WHERE s.model = l.model AND actual = l.label AND predicted = l.label) AS tp,
    (SELECT count(*) FROM s WHERE s.model = l.model AND predicted = l.label) AS np,
    (SELECT count(*) FROM s WHERE s.model = l.model AND actual = l.label) AS support FROM labels l)
, pr AS (SELECT model, label, support, CASE WHEN np = 0 THEN 0.0 ELSE tp / np END AS precision,
                CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM per)
, f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pr)
, tot AS (SELECT model, count(*) AS n, avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END) AS acc FROM s GROUP BY model)
SELECT model, label, precision, recall, f1, support FROM f
UNION ALL SELECT model, 'accuracy', acc, acc, acc, n FROM tot
UNION ALL SELECT f.model, 'macro avg', avg(precision), avg(recall), avg(f1), any_value(tot.n) FROM f JOIN tot USING (model) GROUP BY f.model
UNION ALL SELECT f.model, 'weighted avg', sum(precision * support) / any_value(tot.n), sum(recall * support) / any_value(tot.n),
  sum(f1 * support) / any_value(tot.n), any_value(tot.n) FROM f JOIN tot USING (model) GROUP BY f.model
"""
