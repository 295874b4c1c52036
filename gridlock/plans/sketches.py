"""Approximate summaries for very large histories (bounded-memory sketches)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlock.functions import categories as cat
from gridlock.functions.geo import grid_cell
from gridlock.functions.nulls import present
from gridlock.plans.targets import clearance_minutes
from gridlock.plans.cleaning import with_times
from gridlock.session import prepare
from gridlock.sources.tables import read_incidents

# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_clearance_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Per cause: exact count and sketch-based p50, p90 and p95 of uncapped clearance minutes."""
    prepare(spark)
    df = clearance_minutes(with_times(read_incidents(spark, source)))
    df = df.where(F.col("clearance_minutes").isNotNull() & present("event_cause")).withColumn(
        "event_cause", cat.collapse_cause("event_cause")
    )
    q = F.percentile_approx("clearance_minutes", [0.5, 0.9, 0.95], QUANTILE_ACCURACY)
    return df.groupBy("event_cause").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")).select(
        "event_cause", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p95")
    )


def approx_distinct_cells_by_zone(spark: SparkSession, source: str, cell_size: float = 0.001) -> DataFrame:
    """Per zone: exact incidents, approximate distinct fine grid cells and stations."""
    prepare(spark)
    df = read_incidents(spark, source).select(
        cat.clean_zone("zone").alias("zone"),
        F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), grid_cell("latitude", "longitude", cell_size)).alias("cell"),
        "police_station",
    )
    return df.groupBy("zone").agg(
        F.count(F.lit(1)).cast("bigint").alias("incidents"),
        F.approx_count_distinct("cell", DISTINCT_RSD).cast("bigint").alias("cells"),
        F.approx_count_distinct("police_station", DISTINCT_RSD).cast("bigint").alias("stations"),
    )
