"""Label preparation for the models: class indices, class weights, target encoding and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlock.functions import categories as cat
from gridlock.functions.nulls import missing_to, present
from gridlock.operators.encoding import smoothed_target_means, stratified_split
from gridlock.session import prepare
from gridlock.sources.tables import read_incidents

# Categorical columns replaced by smoothed target means before tree fitting.
ENCODED_COLUMNS = ("event_type", "event_cause", "corridor", "zone", "junction", "police_station", "veh_type")
PRIORITY_CLASSES = ("High", "Low")


def _incidents(spark: SparkSession, source: str) -> DataFrame:
    prepare(spark)
    return read_incidents(spark, source)


def labelled(df: DataFrame, target: str) -> DataFrame:
    """(id, label) of the rows a classifier learns from: priority High/Low, or closure 0/1 for all rows."""
    if target == "priority":
        return df.where(F.col("priority").isin(*PRIORITY_CLASSES)).select("id", F.col("priority").alias("label"))
    if target == "closure":
        return df.select("id", cat.closure_flag("requires_road_closure").cast("int").cast("string").alias("label"))
    raise ValueError(f"unknown target {target!r}")


def label_encoding(spark: SparkSession, source: str) -> DataFrame:
    """Alphabetical (binary order) class index of the priority label with incident counts."""
    df = _incidents(spark, source).where(present("priority"))
    counts = df.groupBy(F.col("priority").alias("label")).agg(F.count(F.lit(1)).cast("bigint").alias("incidents"))
    # One row per class: the ordering window is small.
    w = Window.orderBy(F.col("label").cast("binary"))
    return counts.select("label", (F.row_number().over(w) - 1).cast("int").alias("class_index"), "incidents")


def class_weights(spark: SparkSession, source: str) -> DataFrame:
    """Positive-class weight = negatives / positives (an absent class counts 1) per classifier."""
    df = _incidents(spark, source)
    pri = df.where(F.col("priority").isin(*PRIORITY_CLASSES)).agg(
        F.lit("priority").alias("target"),
        F.count_if(F.col("priority") == "High").alias("negatives"),
        F.count_if(F.col("priority") == "Low").alias("positives"),
    )
    clo = df.agg(
        F.lit("closure").alias("target"),
        F.count_if(~cat.closure_flag("requires_road_closure")).alias("negatives"),
        F.count_if(cat.closure_flag("requires_road_closure")).alias("positives"),
    )
    both = pri.unionByName(clo)
    neg = F.greatest(F.col("negatives"), F.lit(1)).cast("bigint")
    pos = F.greatest(F.col("positives"), F.lit(1)).cast("bigint")
    return both.select("target", neg.alias("negatives"), pos.alias("positives"), (neg / pos).cast("double").alias("positive_weight"))


def target_encoding(spark: SparkSession, source: str, columns=ENCODED_COLUMNS) -> DataFrame:
    """Smoothed mean closure rate per value of each categorical column."""
    df = _incidents(spark, source)
    prepared = df.select(
        cat.closure_flag("requires_road_closure").cast("int").alias("_y"),
        *[missing_to(c, cat.MISSING_CATEGORY).alias(c) for c in columns],
    )
    return smoothed_target_means(prepared, list(columns), "_y").drop("_prior")


def holdout_split(spark: SparkSession, source: str, target: str = "priority", seed: int = 42) -> DataFrame:
    """train / validation / test of every labelled incident, stratified by class."""
    return stratified_split(labelled(_incidents(spark, source), target), "label", seed=seed).select("id", "label", "split")


def kfold_assignment(spark: SparkSession, source: str, target: str = "priority", seed: int = 42, folds: int = 5) -> DataFrame:
    """Five shuffled, stratified folds over the training part of the holdout split."""
    s = stratified_split(labelled(_incidents(spark, source), target), "label", seed=seed, folds=folds)
    return s.where(F.col("split") == "train").select("id", "label", "fold")


def _sql(body: str) -> str:
    from gridlock.functions import sqltext as sq

    return "WITH " + sq.INC_CTE + ", e AS (SELECT *, " + sq.CLOSURE + " AS closure FROM inc) " + body


LABEL_ENCODING_SQL = _sql(
    "SELECT priority AS label, CAST(row_number() OVER (ORDER BY CAST(priority AS BLOB)) - 1 AS INTEGER) AS class_index, count(*) AS incidents"
    " FROM e WHERE priority IS NOT NULL AND NOT regexp_matches(priority, '^\\s*$') GROUP BY priority"
)

CLASS_WEIGHTS_SQL = _sql(
    ", c AS (SELECT 'priority' AS target, count(*) FILTER (WHERE priority = 'High') AS n, count(*) FILTER (WHERE priority = 'Low') AS p FROM e"
    " UNION ALL SELECT 'closure', count(*) FILTER (WHERE NOT closure), count(*) FILTER (WHERE closure) FROM e)"
    " SELECT target, greatest(n, 1) AS negatives, greatest(p, 1) AS positives, greatest(n, 1) / greatest(p, 1) AS positive_weight FROM c"
)


def _target_encoding_sql() -> str:
    from gridlock.functions import sqltext as sq

    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CASE WHEN {sq.missing(c)} THEN '__MISSING__' ELSE {c} END AS value, CAST(closure AS INTEGER) AS y FROM e"
        for c in ENCODED_COLUMNS
    )
    return _sql(
        f", u AS ({parts}), prior AS (SELECT avg(CAST(closure AS INTEGER)) AS p FROM e)"
        " SELECT column_name, value, count(*) AS n,"
        " any_value(prior.p) + (avg(y) - any_value(prior.p)) / (1 + exp(-(count(*) - 20) / 12.0)) AS encoded FROM u, prior GROUP BY column_name, value"
    )


TARGET_ENCODING_SQL = _target_encoding_sql()
