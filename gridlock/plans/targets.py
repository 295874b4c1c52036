"""Model targets and their summaries: priority, road closure and clearance time.

Clearance time is the fractional minutes from start to close (else resolve)
for incidents whose status is exactly ``closed`` or ``resolved``; a missing
end or a non-positive duration gives NULL. Minutes are capped at their 95th
percentile over all incidents (winsorised) and also given as log(1 + capped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlock.functions.categories import closure_flag
from gridlock.functions.nulls import is_missing
from gridlock.functions.times import minutes_between
from gridlock.operators.ordering import exact_quantiles, grouped_exact_quantiles
from gridlock.plans.cleaning import with_times
from gridlock.session import cut_lineage, prepare
from gridlock.sources.store import store_table
from gridlock.sources.tables import read_incidents

FINISHED_STATUSES = ("closed", "resolved")
CAP_QUANTILE = 0.95
FEATURE_COUNT = 44


def clearance_minutes(df: DataFrame) -> DataFrame:
    """Add `clearance_minutes` from status, start_ts, closed_ts and resolved_ts."""
    end = F.coalesce("closed_ts", "resolved_ts")
    minutes = minutes_between("start_ts", end)
    value = F.when(F.col("status").isin(*FINISHED_STATUSES) & end.isNotNull() & (minutes > 0), minutes)
    return df.withColumn("clearance_minutes", value)


def cap_clearance(df: DataFrame, quantile: float = CAP_QUANTILE) -> DataFrame:
    """Add `clearance_cap`, `clearance_capped` and `clearance_log` (nulls stay null).

    The cap is one value per table; it is computed once as a one-row frame and
    broadcast to every row.
    """
    cap = exact_quantiles(df, "clearance_minutes", {"clearance_cap": quantile})
    capped = F.when(F.col("clearance_minutes") > F.col("clearance_cap"), F.col("clearance_cap")).otherwise(
        F.col("clearance_minutes")
    )
    return (
        df.crossJoin(F.broadcast(cap))
        .withColumn("clearance_capped", capped)
        .withColumn("clearance_log", F.log1p("clearance_capped"))
    )


def target_frame(incidents: DataFrame) -> DataFrame:
    """Distinct incidents with parsed times and all targets."""
    df = with_times(incidents)
    df = df.withColumns(
        {
            "priority_target": F.when(is_missing("priority"), F.lit(None).cast("string")).otherwise(F.col("priority")),
            "closure_target": closure_flag("requires_road_closure").cast("int"),
        }
    )
    return cap_clearance(clearance_minutes(df))


def assert_no_censored_targets(df: DataFrame) -> DataFrame:
    """Stop the job if an active incident carries a clearance target."""
    bad = (F.col("status") == "active") & F.col("clearance_capped").isNotNull()
    return df.withColumn(
        "clearance_capped",
        F.when(bad, F.raise_error(F.concat(F.lit("active incident has a clearance target: "), F.col("id").cast("string")))).otherwise(
            F.col("clearance_capped")
        ),
    )


def clearance_targets(spark: SparkSession, source: str) -> DataFrame:
    """Per incident: priority class, closure flag, clearance minutes, capped and log.

    Also stores the clearance subset (incidents with a target) in a fresh run folder.
    """
    prepare(spark)
    df = assert_no_censored_targets(target_frame(read_incidents(spark, source)))
    out = df.select(
        "id",
        "priority_target",
        "closure_target",
        "clearance_minutes",
        "clearance_capped",
        "clearance_log",
    )
    store_table(out.where(F.col("clearance_capped").isNotNull()), "clearance_subset", source)
    return out


def describe_clearance(spark: SparkSession, source: str) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max of capped minutes and their log.

    Both measures are stacked into (measure, value) rows so one ranked pass
    gives the quartiles of both.
    """
    prepare(spark)
    df = target_frame(read_incidents(spark, source))
    stacked = df.select(
        F.explode(
            F.array(
                F.struct(F.lit("minutes").alias("measure"), F.col("clearance_capped").alias("v")),
                F.struct(F.lit("log_minutes").alias("measure"), F.col("clearance_log").alias("v")),
            )
        ).alias("m")
    ).select("m.*")
    stacked = cut_lineage(stacked)
    stats = stacked.groupBy("measure").agg(
        F.count("v").cast("bigint").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    q = grouped_exact_quantiles(stacked, "measure", "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    measures = spark.createDataFrame([("minutes",), ("log_minutes",)], "measure string")
    return measures.join(stats, "measure", "left").join(q, "measure", "left").select(
        "measure",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "mean",
        F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"),
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def feature_build_stats(spark: SparkSession, source: str) -> DataFrame:
    """One record of feature-build totals, with the p95 of the already capped minutes."""
    prepare(spark)
    df = target_frame(read_incidents(spark, source))
    totals = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("status") == "active").alias("active_rows"),
        F.count("priority_target").alias("priority_labelled"),
        F.count("clearance_minutes").alias("clearance_labelled"),
    )
    p95 = exact_quantiles(df, "clearance_capped", {"clearance_p95": 0.95})
    return totals.crossJoin(p95).select(
        F.col("total_rows").cast("bigint"),
        F.col("active_rows").cast("bigint"),
        F.col("priority_labelled").cast("bigint"),
        F.col("clearance_labelled").cast("bigint"),
        F.lit(FEATURE_COUNT).cast("int").alias("feature_count"),
        "clearance_p95",
    )


def late_recorded_incidents(spark: SparkSession, source: str) -> DataFrame:
    """Per start month: incidents, recorded over 1 and 7 days late, and the largest lag in hours."""
    from gridlock.functions.times import parse_utc

    prepare(spark)
    df = read_incidents(spark, source).select(
        parse_utc("start_datetime").alias("start_ts"), parse_utc("created_date").alias("created_ts")
    )
    lag_h = (F.unix_micros("created_ts") - F.unix_micros("start_ts")) / 3.6e9
    return (
        df.withColumn("lag_h", lag_h)
        .groupBy(F.date_format("start_ts", "yyyy-MM").alias("start_month"))
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_if(F.col("lag_h") > 24).alias("late_1d"),
            F.count_if(F.col("lag_h") > 24 * 7).alias("late_7d"),
            F.max("lag_h").alias("max_lag_hours"),
        )
        .select("start_month", F.col("incidents").cast("bigint"), F.col("late_1d").cast("bigint"), F.col("late_7d").cast("bigint"), "max_lag_hours")
    )


def _sql(body: str) -> str:
    from gridlock.functions import sqltext as sq

    return "WITH " + sq.TARGETS_CTE + " " + body


CLEARANCE_TARGETS_SQL = _sql(
    "SELECT id, CASE WHEN priority IS NULL OR regexp_matches(priority, '^\\s*$') THEN NULL ELSE priority END AS priority_target,"
    " CAST(coalesce(requires_road_closure IN ('TRUE', 'True', 'true', '1'), false) AS INTEGER) AS closure_target,"
    " clearance_minutes, clearance_capped, ln(1 + clearance_capped) AS clearance_log FROM tg"
)

DESCRIBE_CLEARANCE_SQL = _sql(
    ", v AS (SELECT clearance_capped AS minutes, ln(1 + clearance_capped) AS log_minutes FROM tg WHERE clearance_capped IS NOT NULL)"
    " SELECT 'minutes' AS measure, count(*) AS n, avg(minutes) AS mean, CASE WHEN count(*) >= 2 THEN stddev_samp(minutes) END AS stddev,"
    " min(minutes) AS min, quantile_cont(minutes, 0.25) AS p25, quantile_cont(minutes, 0.5) AS p50, quantile_cont(minutes, 0.75) AS p75, max(minutes) AS max FROM v"
    " UNION ALL SELECT 'log_minutes', count(*), avg(log_minutes), CASE WHEN count(*) >= 2 THEN stddev_samp(log_minutes) END,"
    " min(log_minutes), quantile_cont(log_minutes, 0.25), quantile_cont(log_minutes, 0.5), quantile_cont(log_minutes, 0.75), max(log_minutes) FROM v"
)

FEATURE_BUILD_STATS_SQL = _sql(
    "SELECT count(*) AS total_rows, count(*) FILTER (WHERE status = 'active') AS active_rows,"
    " count(*) FILTER (WHERE NOT (priority IS NULL OR regexp_matches(priority, '^\\s*$'))) AS priority_labelled,"
    " count(clearance_minutes) AS clearance_labelled, 44 AS feature_count, quantile_cont(clearance_capped, 0.95) AS clearance_p95 FROM tg"
)


def _late_sql() -> str:
    from gridlock.functions import sqltext as sq

    return (
        "WITH "
        + sq.INC_CTE
        + ", l AS (SELECT start_ts, (epoch_us("
        + sq.utc("created_date")
        + ") - epoch_us(start_ts)) / 3600000000.0 AS lag_h FROM inc)"
        " SELECT strftime(start_ts, '%Y-%m') AS start_month, count(*) AS incidents, count(*) FILTER (WHERE lag_h > 24) AS late_1d,"
        " count(*) FILTER (WHERE lag_h > 168) AS late_7d, max(lag_h) AS max_lag_hours FROM l GROUP BY 1"
    )


LATE_RECORDED_INCIDENTS_SQL = _late_sql()
