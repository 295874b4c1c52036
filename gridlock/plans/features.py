"""Per-incident features: calendar, holiday, grid cell, keywords and crosses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlock.functions import categories as cat
from gridlock.functions.geo import grid_cell
from gridlock.functions.nulls import present
from gridlock.functions.times import calendar_columns, hour_bin, local_time, parse_utc
from gridlock.session import prepare
from gridlock.sources.tables import read_incidents, read_table

# Words whose presence in the lower-cased description sets a desc_has_<word> flag (substring match).
KEYWORDS = ("accident", "tree", "fire", "vip", "protest")
CELL_SIZE = 0.02


def with_calendar(df: DataFrame, ts: str = "start_ts", tz: str = "UTC") -> DataFrame:
    return df.withColumns(calendar_columns(ts, tz))


def holiday_dates(spark: SparkSession, source: str) -> DataFrame:
    """Distinct holiday dates; the calendar has one row per holiday, so it is small and fixed."""
    return read_table(spark, source, "holidays").select(F.col("holiday_date").cast("date").alias("_hday")).distinct()


def with_holiday(df: DataFrame, holidays: DataFrame, ts: str = "start_ts", tz: str = "UTC", out: str = "is_public_holiday") -> DataFrame:
    """1 when the local date of `ts` is a holiday, else 0 (left join to the broadcast calendar)."""
    day = F.to_date(local_time(ts, tz))
    joined = df.withColumn("_day", day).join(F.broadcast(holidays), F.col("_day") == F.col("_hday"), "left")
    return joined.withColumn(out, F.when(F.col("_hday").isNotNull(), F.lit(1)).otherwise(F.lit(0))).drop("_day", "_hday")


def keyword_flags(description: str = "description") -> dict:
    text = F.lower(F.coalesce(F.col(description), F.lit("")))
    return {f"desc_has_{w}": F.when(text.contains(w), F.lit(1)).otherwise(F.lit(0)) for w in KEYWORDS}


def _cross(a, b):
    """Join two values with an underscore; NULL if either is NULL."""
    return F.concat(a.cast("string"), F.lit("_"), b.cast("string"))


def cross_features(df: DataFrame) -> DataFrame:
    """Needs event_cause, corridor (clean), hour_bin, is_weekend and event_type."""
    return df.withColumns(
        {
            "cause_x_corridor": _cross(F.col("event_cause"), F.col("corridor")),
            "cause_x_hour_bin": _cross(F.col("event_cause"), F.col("hour_bin")),
            "weekend_x_hour_bin": _cross(F.col("is_weekend"), F.col("hour_bin")),
            "type_x_cause": _cross(F.col("event_type"), F.col("event_cause")),
        }
    )


def time_features(spark: SparkSession, source: str, tz: str = "UTC") -> DataFrame:
    """Calendar, cyclical, rush-hour and holiday features of each incident's start."""
    prepare(spark)
    df = read_incidents(spark, source).select("id", parse_utc("start_datetime").alias("start_ts"))
    df = with_holiday(with_calendar(df, tz=tz), holiday_dates(spark, source), tz=tz)
    return df.select(
        "id",
        "hour_of_day",
        "day_of_week",
        "month",
        "is_weekend",
        "is_public_holiday",
        "hour_sin",
        "hour_cos",
        "dow_sin",
        "dow_cos",
        "month_sin",
        "month_cos",
        "hour_bin",
    )


def spatial_cells(spark: SparkSession, source: str, cell_size: float = CELL_SIZE) -> DataFrame:
    """Square grid cell of each incident, ``floor(lat/s)_floor(lon/s)`` or ``unknown``."""
    prepare(spark)
    return read_incidents(spark, source).select("id", grid_cell("latitude", "longitude", cell_size).alias("h3_cell"))


def text_and_cross_features(spark: SparkSession, source: str) -> DataFrame:
    """Keyword flags of the description and four categorical crosses."""
    prepare(spark)
    df = read_incidents(spark, source).select(
        "id",
        "event_type",
        cat.collapse_cause("event_cause").alias("event_cause"),
        cat.clean_corridor("corridor").alias("corridor"),
        "description",
        parse_utc("start_datetime").alias("start_ts"),
    )
    hour = F.hour("start_ts")
    df = df.withColumns(
        {"hour_bin": hour_bin(hour), "is_weekend": F.when(F.weekday("start_ts") >= 5, F.lit(1)).otherwise(F.lit(0))}
    )
    df = cross_features(df).withColumns(keyword_flags())
    return df.select(
        "id",
        "cause_x_corridor",
        "cause_x_hour_bin",
        "weekend_x_hour_bin",
        "type_x_cause",
        *[f"desc_has_{w}" for w in KEYWORDS],
    )


def feature_coverage(spark: SparkSession, source: str, cell_size: float = CELL_SIZE) -> DataFrame:
    """One record of coverage figures that show how well each feature is populated."""
    prepare(spark)
    df = read_incidents(spark, source).select(
        "id",
        "zone",
        "junction",
        "description",
        "latitude",
        "longitude",
        parse_utc("start_datetime").alias("start_ts"),
    )
    df = with_holiday(df, holiday_dates(spark, source)).withColumns(keyword_flags())
    df = df.withColumn("_cell", grid_cell("latitude", "longitude", cell_size))
    aggs = [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(present("zone")).alias("zone_known"),
        F.count_if(present("junction")).alias("junction_known"),
        F.sum("is_public_holiday").alias("holiday_rows"),
    ]
    aggs += [F.sum(f"desc_has_{w}").alias(f"keyword_{w}") for w in KEYWORDS]
    aggs.append(F.count_distinct("_cell").alias("distinct_cells"))
    return df.agg(*aggs).select(*[F.col(c).cast("bigint") for c in [a for a in ["total_rows", "zone_known", "junction_known", "holiday_rows"] + [f"keyword_{w}" for w in KEYWORDS] + ["distinct_cells"]]])


def _sql(body: str) -> str:
    from gridlock.functions import sqltext as sq

    return (
        "WITH "
        + sq.INC_CTE
        + ", f AS (SELECT *, hour(start_ts) AS h, isodow(start_ts) - 1 AS dw, month(start_ts) AS mo,"
        " CASE WHEN hour(start_ts) <= 5 THEN 'night' WHEN hour(start_ts) <= 9 THEN 'morning_rush' WHEN hour(start_ts) <= 15 THEN 'midday'"
        " WHEN hour(start_ts) <= 19 THEN 'evening_rush' ELSE 'late_night' END AS hb,"
        " CAST(start_ts AS DATE) IN (SELECT holiday_date FROM holidays) AS hol,"
        " CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'unknown' ELSE CAST(floor(latitude / 0.02) AS BIGINT) || '_' || CAST(floor(longitude / 0.02) AS BIGINT) END AS cell,"
        " lower(coalesce(description, '')) AS dl, "
        + sq.CAUSE
        + " AS cause, "
        + sq.CORRIDOR
        + " AS corr FROM inc) "
        + body
    )


TIME_FEATURES_SQL = _sql(
    "SELECT id, h AS hour_of_day, dw AS day_of_week, mo AS month, CASE WHEN dw >= 5 THEN 1 ELSE 0 END AS is_weekend,"
    " CASE WHEN hol THEN 1 ELSE 0 END AS is_public_holiday, sin(h * 2 * pi() / 24) AS hour_sin, cos(h * 2 * pi() / 24) AS hour_cos,"
    " sin(dw * 2 * pi() / 7) AS dow_sin, cos(dw * 2 * pi() / 7) AS dow_cos, sin(mo * 2 * pi() / 12) AS month_sin, cos(mo * 2 * pi() / 12) AS month_cos,"
    " hb AS hour_bin FROM f"
)

SPATIAL_CELLS_SQL = _sql("SELECT id, cell AS h3_cell FROM f")

TEXT_AND_CROSS_FEATURES_SQL = _sql(
    "SELECT id, cause || '_' || corr AS cause_x_corridor, cause || '_' || hb AS cause_x_hour_bin,"
    " CAST(CASE WHEN dw >= 5 THEN 1 ELSE 0 END AS VARCHAR) || '_' || hb AS weekend_x_hour_bin, event_type || '_' || cause AS type_x_cause,"
    " CAST(contains(dl, 'accident') AS INTEGER) AS desc_has_accident, CAST(contains(dl, 'tree') AS INTEGER) AS desc_has_tree,"
    " CAST(contains(dl, 'fire') AS INTEGER) AS desc_has_fire, CAST(contains(dl, 'vip') AS INTEGER) AS desc_has_vip,"
    " CAST(contains(dl, 'protest') AS INTEGER) AS desc_has_protest FROM f"
)


def _coverage_sql() -> str:
    from gridlock.functions import sqltext as sq

    return _sql(
        f"SELECT count(*) AS total_rows, count(*) FILTER (WHERE NOT {sq.missing('zone')}) AS zone_known,"
        f" count(*) FILTER (WHERE NOT {sq.missing('junction')}) AS junction_known, count(*) FILTER (WHERE hol) AS holiday_rows,"
        " count(*) FILTER (WHERE contains(dl, 'accident')) AS keyword_accident, count(*) FILTER (WHERE contains(dl, 'tree')) AS keyword_tree,"
        " count(*) FILTER (WHERE contains(dl, 'fire')) AS keyword_fire, count(*) FILTER (WHERE contains(dl, 'vip')) AS keyword_vip,"
        " count(*) FILTER (WHERE contains(dl, 'protest')) AS keyword_protest, count(DISTINCT cell) AS distinct_cells FROM f"
    )


FEATURE_COVERAGE_SQL = _coverage_sql()
