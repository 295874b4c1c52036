"""Feature table, model matrix, and the three models: priority, road closure, clearance time.

The feature table holds, per incident, the 44 model features (calendar,
location, point-in-time history, text flags and crosses), the targets and a
few display columns, ordered by (start, id). Models are MLlib pipelines fitted
on it: categorical features are replaced by smoothed target means fitted on
the training rows only, then boosted trees are fitted (class-weighted for the
classifiers; absolute loss on log minutes for clearance time).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlock.functions import categories as cat
from gridlock.functions.geo import grid_cell
from gridlock.plans.cleaning import clean_incidents, with_times
from gridlock.plans.features import cross_features, holiday_dates, keyword_flags, with_calendar, with_holiday
from gridlock.plans.history import CELL_SIZE, history_base, history_counts, radius_counts
from gridlock.plans.targets import assert_no_censored_targets, cap_clearance, clearance_minutes
from gridlock.session import cut_lineage, prepare
from gridlock.sources.store import store_table
from gridlock.sources.tables import read_incidents

# The 44 model features in contract order.
FEATURES = (
    "event_type",
    "event_cause",
    "corridor",
    "zone",
    "junction",
    "police_station",
    "veh_type",
    "h3_cell",
    "latitude",
    "longitude",
    "events_within_1km",
    "events_within_3km",
    "events_within_5km",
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
    "corridor_rolling_7d",
    "corridor_rolling_30d",
    "zone_rolling_7d",
    "zone_rolling_30d",
    "police_station_rolling_30d",
    "police_station_rolling_7d",
    "zone_known",
    "junction_known",
    "police_station_freq",
    "h3_cell_freq",
    "corridor_freq",
    "cause_x_corridor",
    "cause_x_hour_bin",
    "weekend_x_hour_bin",
    "type_x_cause",
    "desc_has_accident",
    "desc_has_tree",
    "desc_has_fire",
    "desc_has_vip",
    "desc_has_protest",
)
CATEGORICAL = (
    "event_type",
    "event_cause",
    "corridor",
    "zone",
    "junction",
    "police_station",
    "veh_type",
    "h3_cell",
    "cause_x_corridor",
    "cause_x_hour_bin",
    "weekend_x_hour_bin",
    "type_x_cause",
)
BOOLEAN = ("zone_known", "junction_known")
NUMERIC = tuple(f for f in FEATURES if f not in CATEGORICAL)
OTHER_COLUMNS = (
    "address",
    "requires_road_closure",
    "status",
    "priority",
    "start_datetime",
    "closed_datetime",
    "resolved_datetime",
    "hour_bin",
    "priority_target",
    "closure_target",
    "clearance_time_minutes",
    "clearance_time_log",
)


SOURCE_COLUMNS = (
    "id",
    "event_type",
    "latitude",
    "longitude",
    "address",
    "event_cause",
    "requires_road_closure",
    "start_datetime",
    "closed_datetime",
    "resolved_datetime",
    "status",
    "description",
    "veh_type",
    "corridor",
    "priority",
    "police_station",
    "zone",
    "junction",
)


def feature_frame(spark: SparkSession, source: str, top_junctions: int = 15) -> DataFrame:
    """id, the 44 features, display columns and targets of every incident (not stored)."""
    prepare(spark)
    # Several branches read the distinct incidents; de-duplicate and parse times once and materialise the needed columns.
    inc = cut_lineage(with_times(read_incidents(spark, source).select(*SOURCE_COLUMNS), strict_start=True))
    clean = clean_incidents(inc, top_junctions=top_junctions, strict_start=True).withColumn(
        "h3_cell", grid_cell("latitude", "longitude", CELL_SIZE)
    )
    # The cap is a quantile over all incidents, so it is found before they meet their history.
    clean = cap_clearance(clearance_minutes(clean))
    base = history_base(inc)
    hist = history_counts(base)
    radius = radius_counts(base)
    df = clean.join(hist, "id").join(radius, "id")
    df = with_holiday(with_calendar(df), holiday_dates(spark, source))
    df = cross_features(df).withColumns(keyword_flags())
    df = df.withColumns(
        {
            "requires_road_closure": F.col("road_closure"),
            "start_datetime": F.col("start_ts"),
            "closed_datetime": F.col("closed_ts"),
            "resolved_datetime": F.col("resolved_ts"),
            "priority_target": F.when(F.col("priority").isNull() | F.col("priority").rlike(r"^\s*$"), F.lit(None).cast("string")).otherwise(F.col("priority")),
            "closure_target": F.col("road_closure").cast("int"),
        }
    )
    df = assert_no_censored_targets(df).withColumns(
        {"clearance_time_minutes": F.col("clearance_capped"), "clearance_time_log": F.col("clearance_log")}
    )
    return df.select("id", "position", *FEATURES, *OTHER_COLUMNS)


def build_feature_table(spark: SparkSession, source: str) -> DataFrame:
    """Build and store the time-ordered feature table and the clearance subset; returns the table."""
    ft = feature_frame(spark, source).orderBy("position").drop("position")
    stored = store_table(ft, "feature_table", source)
    store_table(stored.where(F.col("clearance_time_minutes").isNotNull()), "clearance_subset", source)
    return stored


def to_model_matrix(df: DataFrame) -> DataFrame:
    """Features in contract order: booleans as ints, missing categories as __MISSING__, bad numbers as 0."""
    cols = []
    for f in FEATURES:
        if f in CATEGORICAL:
            cols.append(F.coalesce(F.col(f).cast("string"), F.lit(cat.MISSING_CATEGORY)).alias(f))
        elif f in BOOLEAN:
            cols.append(F.coalesce(F.col(f).cast("int"), F.lit(0)).cast("double").alias(f))
        else:
            v = F.col(f).try_cast("double")
            cols.append(F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v).alias(f))
    extra = [c for c in df.columns if c not in FEATURES]
    return df.select(*extra, *cols)


def model_matrix(spark: SparkSession, source: str) -> DataFrame:
    """id and the 44 features, ready for training or scoring."""
    return to_model_matrix(feature_frame(spark, source).select("id", *FEATURES))


def feature_config() -> str:
    """The feature contract as JSON (same list for classification and regression)."""
    return json.dumps({"classification_features": list(FEATURES), "regression_features": list(FEATURES)})
