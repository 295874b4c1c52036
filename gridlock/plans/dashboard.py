"""Dashboard reports: headline figures, distributions, workloads, trends and map bins.

All reports run over distinct incidents. Grouped counts use partial (map-side)
aggregation, so a hot value such as ``Non-corridor`` never lands whole in one
task; sorted reports sort only the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlock.functions import categories as cat
from gridlock.functions.nulls import present
from gridlock.functions.times import parse_utc
from gridlock.plans.targets import target_frame
from gridlock.session import prepare
from gridlock.sources.tables import read_incidents

ZOOM_LEVELS = tuple(range(8, 15))
# Marker size classes of the map: more than 100 markers is large, more than 30 medium.
LARGE_MARKERS = 100
MEDIUM_MARKERS = 30


def _incidents(spark: SparkSession, source: str, keep=None) -> DataFrame:
    prepare(spark)
    return read_incidents(spark, source, keep).withColumn("start_ts", parse_utc("start_datetime"))


def event_summary(spark: SparkSession, source: str) -> DataFrame:
    """Number of incidents and the first and last start time."""
    return _incidents(spark, source).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_events"),
        F.min("start_ts").alias("first_start"),
        F.max("start_ts").alias("last_start"),
    )


def value_distributions(spark: SparkSession, source: str) -> DataFrame:
    """Incidents per value of event type, priority, status, cause and corridor."""
    df = _incidents(spark, source).withColumn("event_cause", cat.collapse_cause("event_cause"))
    dims = ("event_type", "priority", "status", "event_cause", "corridor")
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])).alias("kv")
    ).select("kv.*")
    return (
        stacked.where(present("value"))
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    )


def _parse_bound(value):
    if value is None or value == "":
        return None
    return parse_utc(F.lit(value))


def workload(df: DataFrame) -> DataFrame:
    return (
        df.where(present("police_station"))
        .groupBy("police_station")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_events"),
            F.count_if(F.col("priority") == "High").cast("bigint").alias("high_priority"),
            F.count_if(F.col("priority") == "Low").cast("bigint").alias("low_priority"),
            F.count_if(cat.closure_flag("requires_road_closure")).cast("bigint").alias("road_closures"),
        )
    )


def station_workload(spark: SparkSession, source: str, start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Per police station: totals, High and Low priority, closures; busiest first.

    Bounds are inclusive on the UTC start; a bare date means midnight UTC, so an
    end date leaves out most of that day. The bounds are pushed to the scan-side filter.
    """
    lo, hi = _parse_bound(start_date), _parse_bound(end_date)

    def keep(rows):
        start = parse_utc("start_datetime")
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (start >= lo)
        if hi is not None:
            cond = cond & (start <= hi)
        return cond

    df = _incidents(spark, source, keep if (lo is not None or hi is not None) else None)
    return workload(df).orderBy(F.desc("total_events"), F.asc("police_station"))


def top_stations(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """The k busiest stations with their rank (ties by name)."""
    w = Window.orderBy(F.desc("total_events"), F.asc("police_station"))
    top = workload(_incidents(spark, source)).orderBy(F.desc("total_events"), F.asc("police_station")).limit(k)
    # `top` holds at most k rows, so the unpartitioned rank window is bounded.
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "police_station",
        "total_events",
        "high_priority",
        "low_priority",
        "road_closures",
    )


def _filtered(spark: SparkSession, source: str, event_cause=None, corridor=None, zone=None) -> DataFrame:
    """Distinct incidents with cleaned cause, corridor and zone, filtered before de-duplication."""
    cleaners = {"event_cause": cat.collapse_cause, "corridor": cat.clean_corridor, "zone": cat.clean_zone}
    wanted = {k: v for k, v in (("event_cause", event_cause), ("corridor", corridor), ("zone", zone)) if v not in (None, "", "all")}

    def keep(rows):
        cond = F.lit(True)
        for name, value in wanted.items():
            cond = cond & (cleaners[name](name) == F.lit(value))
        return cond

    df = _incidents(spark, source, keep if wanted else None)
    return df.withColumns({name: fn(name) for name, fn in cleaners.items()})


def monthly_trend(spark: SparkSession, source: str, event_cause=None, corridor=None, zone=None) -> DataFrame:
    """Incidents per UTC month (yyyy-MM) under optional cause, corridor and zone filters."""
    df = _filtered(spark, source, event_cause, corridor, zone)
    return (
        df.groupBy(F.date_format("start_ts", "yyyy-MM").alias("year_month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        .orderBy("year_month")
    )


def hourly_trend(spark: SparkSession, source: str, event_cause=None, corridor=None, zone=None) -> DataFrame:
    """Incidents per UTC hour of day under optional filters."""
    df = _filtered(spark, source, event_cause, corridor, zone)
    return (
        df.groupBy(F.hour("start_ts").cast("int").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        .orderBy("hour_of_day")
    )


def weekday_trend(spark: SparkSession, source: str, event_cause=None, corridor=None, zone=None) -> DataFrame:
    """Incidents per UTC day of week (Monday 0) under optional filters."""
    df = _filtered(spark, source, event_cause, corridor, zone)
    return (
        df.groupBy(F.weekday("start_ts").cast("int").alias("day_of_week"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        .orderBy("day_of_week")
    )


def filter_options(spark: SparkSession, source: str) -> DataFrame:
    """Sorted distinct values for the dashboard filters, with their 1-based position."""
    df = _incidents(spark, source).select(
        cat.collapse_cause("event_cause").alias("event_cause"),
        cat.clean_corridor("corridor").alias("corridor"),
        cat.clean_zone("zone").alias("zone"),
        F.when(present("police_station"), F.col("police_station")).alias("police_station"),
        cat.clean_vehicle("veh_type").alias("veh_type"),
    )
    dims = ("event_cause", "corridor", "zone", "police_station", "veh_type")
    values = (
        df.select(F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])).alias("kv"))
        .select("kv.*")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("dimension").orderBy(F.col("value").cast("binary"))
    # After `distinct` each dimension holds only its distinct values, so the ranking window is small.
    return values.select("dimension", "value", F.row_number().over(w).cast("int").alias("position"))


def headline_counts(spark: SparkSession, source: str) -> DataFrame:
    """Total, High, Low and road closures at known stations."""
    df = _incidents(spark, source)
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(F.col("priority") == "High").cast("bigint").alias("high"),
        F.count_if(F.col("priority") == "Low").cast("bigint").alias("low"),
        F.count_if(cat.closure_flag("requires_road_closure") & present("police_station")).cast("bigint").alias("closures"),
    )


def cause_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Causes by incident count with their share and rank (ties by cause)."""
    df = _incidents(spark, source).select(cat.collapse_cause("event_cause").alias("event_cause")).where(present("event_cause"))
    counts = df.groupBy("event_cause").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    # One row per cause: the unpartitioned windows below run over that small result.
    return counts.select(
        "event_cause",
        "count",
        (F.col("count") / F.sum("count").over(Window.partitionBy())).alias("share"),
        F.row_number().over(Window.orderBy(F.desc("count"), F.asc("event_cause"))).cast("int").alias("rank"),
    )


def map_density_bins(spark: SparkSession, source: str, zooms=ZOOM_LEVELS) -> DataFrame:
    """Marker counts per map grid cell (side 180 / 2^zoom degrees) and zoom level."""
    df = _incidents(spark, source).select("latitude", "longitude")
    located = df.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & (F.col("latitude") != 0) & (F.col("longitude") != 0)
    )
    z = located.select("latitude", "longitude", F.explode(F.array(*[F.lit(int(v)) for v in zooms])).alias("zoom"))
    side = F.lit(180.0) / F.pow(F.lit(2.0), F.col("zoom"))
    binned = z.select(
        F.col("zoom").cast("int"),
        F.floor(F.col("longitude") / side).cast("bigint").alias("cell_x"),
        F.floor(F.col("latitude") / side).cast("bigint").alias("cell_y"),
    )
    counts = binned.groupBy("zoom", "cell_x", "cell_y").agg(F.count(F.lit(1)).cast("bigint").alias("markers"))
    size = (
        F.when(F.col("markers") > LARGE_MARKERS, F.lit("large"))
        .when(F.col("markers") > MEDIUM_MARKERS, F.lit("medium"))
        .otherwise(F.lit("small"))
    )
    return counts.withColumn("size_class", size)


def _text_or_na(c) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit("N/A"))


def list_events(spark: SparkSession, source: str) -> DataFrame:
    """Display listing: sixteen columns as text, missing values as N/A."""
    prepare(spark)
    df = target_frame(read_incidents(spark, source))
    return df.select(
        "id",
        _text_or_na(F.col("latitude")).alias("latitude"),
        _text_or_na(F.col("longitude")).alias("longitude"),
        _text_or_na(F.col("event_type")).alias("event_type"),
        _text_or_na(cat.collapse_cause("event_cause")).alias("event_cause"),
        cat.clean_corridor("corridor").alias("corridor"),
        _text_or_na(F.col("police_station")).alias("police_station"),
        cat.clean_zone("zone").alias("zone"),
        _text_or_na(F.col("priority_target")).alias("priority_target"),
        _text_or_na(F.col("status")).alias("status"),
        F.col("closure_target").cast("int"),
        F.hour("start_ts").cast("int").alias("hour_of_day"),
        F.weekday("start_ts").cast("int").alias("day_of_week"),
        F.month("start_ts").cast("int").alias("month"),
        F.date_format("start_ts", "yyyy-MM-dd HH:mm:ss").alias("start_datetime"),
        _text_or_na(F.col("clearance_capped")).alias("clearance_time_minutes"),
        cat.clean_vehicle("veh_type").alias("veh_type"),
    )


def _sql(body: str) -> str:
    from gridlock.functions import sqltext as sq

    return (
        "WITH "
        + sq.TARGETS_CTE
        + ", d AS (SELECT *, "
        + sq.CAUSE
        + " AS cause, "
        + sq.CORRIDOR
        + " AS corr, "
        + sq.ZONE
        + " AS zn, "
        + sq.VEHICLE
        + " AS veh, "
        + sq.CLOSURE
        + " AS closure, NOT "
        + sq.missing("police_station")
        + " AS has_station FROM tg) "
        + body
    )


EVENT_SUMMARY_SQL = _sql("SELECT count(*) AS total_events, min(start_ts) AS first_start, max(start_ts) AS last_start FROM d")

VALUE_DISTRIBUTIONS_SQL = _sql(
    ", u AS (SELECT 'event_type' AS dimension, event_type AS value FROM d UNION ALL SELECT 'priority', priority FROM d"
    " UNION ALL SELECT 'status', status FROM d UNION ALL SELECT 'event_cause', cause FROM d UNION ALL SELECT 'corridor', corridor FROM d)"
    " SELECT dimension, value, count(*) AS count FROM u WHERE value IS NOT NULL AND NOT regexp_matches(value, '^\\s*$') GROUP BY ALL"
)

_WORKLOAD = (
    "SELECT police_station, count(*) AS total_events, count(*) FILTER (WHERE priority = 'High') AS high_priority,"
    " count(*) FILTER (WHERE priority = 'Low') AS low_priority, count(*) FILTER (WHERE closure) AS road_closures FROM d WHERE has_station GROUP BY police_station"
)

STATION_WORKLOAD_SQL = _sql(_WORKLOAD)

TOP_STATIONS_SQL = _sql(
    f", w AS ({_WORKLOAD}) SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY total_events DESC, police_station) AS INTEGER) AS rank, * FROM w) WHERE rank <= 20"
)

MONTHLY_TREND_SQL = _sql("SELECT strftime(start_ts, '%Y-%m') AS year_month, count(*) AS count FROM d GROUP BY 1")
HOURLY_TREND_SQL = _sql("SELECT hour(start_ts) AS hour_of_day, count(*) AS count FROM d GROUP BY 1")
WEEKDAY_TREND_SQL = _sql("SELECT isodow(start_ts) - 1 AS day_of_week, count(*) AS count FROM d GROUP BY 1")

FILTER_OPTIONS_SQL = _sql(
    ", u AS (SELECT DISTINCT 'event_cause' AS dimension, cause AS value FROM d UNION SELECT 'corridor', corr FROM d"
    " UNION SELECT 'zone', zn FROM d UNION SELECT 'police_station', police_station FROM d WHERE has_station UNION SELECT 'veh_type', veh FROM d)"
    " SELECT dimension, value, row_number() OVER (PARTITION BY dimension ORDER BY CAST(value AS BLOB)) AS position FROM u WHERE value IS NOT NULL"
)

HEADLINE_COUNTS_SQL = _sql(
    "SELECT count(*) AS total, count(*) FILTER (WHERE priority = 'High') AS high, count(*) FILTER (WHERE priority = 'Low') AS low,"
    " count(*) FILTER (WHERE closure AND has_station) AS closures FROM d"
)

CAUSE_RANKING_SQL = _sql(
    ", c AS (SELECT cause AS event_cause, count(*) AS count FROM d WHERE cause IS NOT NULL AND NOT regexp_matches(cause, '^\\s*$') GROUP BY 1)"
    " SELECT event_cause, count, count / sum(count) OVER () AS share, row_number() OVER (ORDER BY count DESC, event_cause) AS rank FROM c"
)

MAP_DENSITY_BINS_SQL = _sql(
    ", z AS (SELECT latitude, longitude, zoom, 180.0 / pow(2, zoom) AS side FROM d, range(8, 15) t(zoom)"
    " WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0)"
    " SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor(longitude / side) AS BIGINT) AS cell_x, CAST(floor(latitude / side) AS BIGINT) AS cell_y, count(*) AS markers,"
    " CASE WHEN count(*) > 100 THEN 'large' WHEN count(*) > 30 THEN 'medium' ELSE 'small' END AS size_class FROM z GROUP BY ALL"
)

LIST_EVENTS_SQL = _sql(
    "SELECT id, coalesce(CAST(latitude AS VARCHAR), 'N/A') AS latitude, coalesce(CAST(longitude AS VARCHAR), 'N/A') AS longitude,"
    " coalesce(event_type, 'N/A') AS event_type, coalesce(cause, 'N/A') AS event_cause, corr AS corridor,"
    " coalesce(police_station, 'N/A') AS police_station, zn AS zone,"
    " coalesce(CASE WHEN priority IS NULL OR regexp_matches(priority, '^\\s*$') THEN NULL ELSE priority END, 'N/A') AS priority_target,"
    " coalesce(status, 'N/A') AS status, CAST(closure AS INTEGER) AS closure_target, hour(start_ts) AS hour_of_day,"
    " isodow(start_ts) - 1 AS day_of_week, month(start_ts) AS month, strftime(start_ts, '%Y-%m-%d %H:%M:%S') AS start_datetime,"
    " coalesce(CAST(clearance_capped AS VARCHAR), 'N/A') AS clearance_time_minutes, veh AS veh_type FROM d"
)
