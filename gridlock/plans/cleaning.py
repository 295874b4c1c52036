"""Cleaning of the raw incident export into one clean row per incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlock.functions import categories as cat
from gridlock.functions.nulls import is_missing, present
from gridlock.functions.times import parse_required, parse_utc
from gridlock.session import prepare
from gridlock.sources.tables import read_incidents
from gridlock.sources.store import store_report, store_table

CLEAN_COLUMNS = (
    "id",
    "event_type",
    "latitude",
    "longitude",
    "address",
    "event_cause",
    "road_closure",
    "start_ts",
    "closed_ts",
    "resolved_ts",
    "status",
    "description",
    "veh_type",
    "corridor",
    "priority",
    "police_station",
    "zone",
    "junction",
    "zone_known",
    "junction_known",
)


#: Junctions that keep their name in the clean table; the rest are bucketed.
TOP_JUNCTIONS = 15


def with_times(df: DataFrame, strict_start: bool = False) -> DataFrame:
    """Add start_ts, closed_ts and resolved_ts parsed as UTC; rows that have them are left as they are."""
    if {"start_ts", "closed_ts", "resolved_ts"} <= set(df.columns):
        return df
    start = parse_required("start_datetime", "start_datetime") if strict_start else parse_utc("start_datetime")
    return df.withColumns(
        {"start_ts": start, "closed_ts": parse_utc("closed_datetime"), "resolved_ts": parse_utc("resolved_datetime")}
    )


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """The k commonest non-missing values of `column` (count ties by value); at most k rows."""
    counts = df.where(present(column)).groupBy(column).count()
    return counts.orderBy(F.desc("count"), F.asc(column)).limit(k).select(F.col(column).alias("_top_value"))


def bucket_rare(df: DataFrame, column: str, k: int, other: str, unknown: str, common_in: DataFrame | None = None) -> DataFrame:
    """Keep the k commonest known values (of `common_in`, if given); other known values become `other`, missing `unknown`.

    The top list has at most k rows, so it is broadcast.
    """
    top = top_values(df if common_in is None else common_in, column, k)
    joined = df.join(F.broadcast(top), df[column] == top["_top_value"], "left")
    value = (
        F.when(is_missing(df[column]), F.lit(unknown))
        .when(F.col("_top_value").isNotNull(), df[column])
        .otherwise(F.lit(other))
    )
    return joined.withColumn(column, value).drop("_top_value")


def clean_incidents(incidents: DataFrame, top_junctions: int = TOP_JUNCTIONS, strict_start: bool = False) -> DataFrame:
    """Distinct incidents to the clean table (see CLEAN_COLUMNS)."""
    df = with_times(incidents, strict_start=strict_start)
    df = df.select(
        "id",
        "event_type",
        "latitude",
        "longitude",
        "address",
        cat.collapse_cause("event_cause").alias("event_cause"),
        cat.closure_flag("requires_road_closure").alias("road_closure"),
        "start_ts",
        "closed_ts",
        "resolved_ts",
        "status",
        "description",
        cat.clean_vehicle("veh_type").alias("veh_type"),
        cat.clean_corridor("corridor").alias("corridor"),
        "priority",
        "police_station",
        "zone",
        "junction",
        present("zone").alias("zone_known"),
        present("junction").alias("junction_known"),
    )
    df = df.withColumn("zone", cat.clean_zone("zone"))
    df = bucket_rare(df, "junction", top_junctions, cat.OTHER_JUNCTION, cat.UNKNOWN_JUNCTION)
    return df.select(*CLEAN_COLUMNS)


def ingest_incidents(spark: SparkSession, source: str, top_junctions: int = TOP_JUNCTIONS, expected_rows: int = 8173) -> DataFrame:
    """Validate, clean and store the incident export; returns the stored clean table.

    The shape and distribution checks are stored as a run report next to the
    table. A start time that cannot be parsed stops the job. The table is
    written to a fresh run folder partitioned by start month, so a restarted
    run never mixes with a partial earlier one and every id appears once.
    """
    from gridlock.plans.quality import validate_distributions, validate_shape

    prepare(spark)
    shape = validate_shape(spark, source, expected_rows=expected_rows).first().asDict()
    dist = [r.asDict() for r in validate_distributions(spark, source).collect()]
    store_report(spark, {"shape": shape, "distributions": dist}, "ingest_report", source)
    clean = clean_incidents(read_incidents(spark, source), top_junctions=top_junctions, strict_start=True)
    clean = clean.withColumn("start_month", F.date_format("start_ts", "yyyy-MM"))
    stored = store_table(clean, "clean_incidents", source, partition_by=["start_month"])
    return stored.select(*CLEAN_COLUMNS)


def _ingest_sql(top_junctions: int = TOP_JUNCTIONS, bucket_junctions: bool = True) -> str:
    from gridlock.functions import sqltext as sq

    junction = (
        f"CASE WHEN {sq.missing('junction')} THEN 'Junction_Unknown' WHEN junction IN (SELECT junction FROM top) THEN junction ELSE 'Other_Junction' END"
        if bucket_junctions
        else sq.JUNCTION
    )
    return (
        "WITH "
        + sq.INC_CTE
        + f", top AS (SELECT junction FROM inc WHERE NOT {sq.missing('junction')} GROUP BY junction ORDER BY count(*) DESC, junction LIMIT {top_junctions})"
        " SELECT id, event_type, latitude, longitude, address, "
        + sq.CAUSE
        + " AS event_cause, "
        + sq.CLOSURE
        + " AS road_closure, start_ts, closed_ts, resolved_ts, status, description, "
        + sq.VEHICLE
        + " AS veh_type, "
        + sq.CORRIDOR
        + " AS corridor, priority, police_station, "
        + sq.ZONE
        + f" AS zone, {junction} AS junction, NOT {sq.missing('zone')} AS zone_known, NOT {sq.missing('junction')} AS junction_known FROM inc"
    )


INGEST_INCIDENTS_SQL = _ingest_sql()
