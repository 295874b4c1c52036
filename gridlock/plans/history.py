"""Point-in-time history features of each incident.

Incidents are ordered by (start, id). Every feature looks only at incidents
earlier in that order, so adding later incidents never changes an earlier
incident's features. The counts are computed over one range-sorted pass (see
`gridlock.operators.ordering`), never by a window over the whole table or a
whole hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlock.functions import categories as cat
from gridlock.functions import sqltext as sq
from gridlock.functions.geo import grid_cell
from gridlock.functions.times import MICROS_PER_DAY, parse_utc
from gridlock.operators.ordering import add_positions, counts_before, tag_in_order
from gridlock.operators.proximity import earlier_neighbour_counts
from gridlock.session import prepare
from gridlock.sources.tables import read_incidents

ROLLING_DAYS = (7, 30)
ROLLING_KEYS = ("corridor", "zone", "police_station")
FREQUENCY_KEYS = ("police_station", "h3_cell", "corridor")
RADII_KM = {"events_within_1km": 1.0, "events_within_3km": 3.0, "events_within_5km": 5.0}
CELL_SIZE = 0.02


def history_base(incidents: DataFrame, cell_size: float = CELL_SIZE) -> DataFrame:
    """id, start_us and the cleaned keys the history features group by; `start_ts` is used where it is known already."""
    start = F.col("start_ts") if "start_ts" in incidents.columns else parse_utc("start_datetime")
    return incidents.select(
        "id",
        F.unix_micros(start).alias("start_us"),
        cat.clean_corridor("corridor").alias("corridor"),
        cat.clean_zone("zone").alias("zone"),
        F.col("police_station"),
        grid_cell("latitude", "longitude", cell_size).alias("h3_cell"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
    )


def history_counts(base: DataFrame, rolling_keys=ROLLING_KEYS, frequency_keys=FREQUENCY_KEYS, days=ROLLING_DAYS) -> DataFrame:
    """Rolling-window counts and expanding frequencies per incident.

    Each incident contributes one real row and, per window d, a probe row at
    start - d that sorts before any real row at the same instant. Over the
    union ordered by (time, kind, id), the number of same-key real rows before
    an incident minus the number before its probe is the count of same-key
    incidents earlier in the order with start >= start - d (bound included).
    The expanding frequency is the same-key count before the incident divided
    by its position.
    """
    keys = list(dict.fromkeys(list(rolling_keys) + list(frequency_keys)))
    real = base.select("id", "start_us", F.lit(1).alias("_kind"), F.lit(0).alias("_days"), F.lit(1).alias("_w"), *keys)
    parts = [real]
    if rolling_keys:
        for d in days:
            parts.append(
                base.select(
                    "id",
                    (F.col("start_us") - F.lit(d * MICROS_PER_DAY)).alias("start_us"),
                    F.lit(0).alias("_kind"),
                    F.lit(d).alias("_days"),
                    F.lit(0).alias("_w"),
                    *keys,
                )
            )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    tagged = tag_in_order(union, ["start_us", "_kind", "id", "_days"])
    counted = counts_before(tagged, {"_pos": None} | {f"_before_{k}": k for k in keys}, "_w")
    real_row = F.col("_kind") == 1
    aggs = [F.max(F.when(real_row, F.col("_pos"))).alias("position")]
    for k in keys:
        aggs.append(F.max(F.when(real_row, F.col(f"_before_{k}"))).alias(f"_all_{k}"))
        aggs.append(F.max(F.when(real_row, F.col(k).isNull())).alias(f"_null_{k}"))
    if rolling_keys:
        for k in rolling_keys:
            for d in days:
                aggs.append(F.max(F.when(F.col("_days") == d, F.col(f"_before_{k}"))).alias(f"_p{d}_{k}"))
    per_id = counted.groupBy("id").agg(*aggs)
    out = [F.col("id"), F.col("position")]
    for k in rolling_keys:
        for d in days:
            value = F.col(f"_all_{k}") - F.col(f"_p{d}_{k}")
            if k == "police_station":
                value = F.when(F.col(f"_null_{k}"), F.lit(0)).otherwise(value)
            out.append(value.cast("long").alias(f"{k}_rolling_{d}d"))
    for k in frequency_keys:
        freq = F.when(F.col("position") == 0, F.lit(0.0)).otherwise(F.col(f"_all_{k}") / F.col("position"))
        out.append(freq.cast("double").alias(f"{k}_freq"))
    return per_id.select(*out)


def _incidents(spark: SparkSession, source: str) -> DataFrame:
    prepare(spark)
    return read_incidents(spark, source)


def chronological_index(spark: SparkSession, source: str) -> DataFrame:
    """0-based position of every incident in (start, id) order."""
    base = _incidents(spark, source).select("id", F.unix_micros(parse_utc("start_datetime")).alias("start_us"))
    return add_positions(tag_in_order(base, ["start_us", "id"]), "position").select("id", "position")


def rolling_counts(spark: SparkSession, source: str) -> DataFrame:
    """Earlier same-corridor, zone and station incidents within the last 7 and 30 days."""
    base = history_base(_incidents(spark, source))
    out = history_counts(base, frequency_keys=())
    return out.select("id", *[F.col(f"{k}_rolling_{d}d").cast("bigint") for k in ROLLING_KEYS for d in ROLLING_DAYS])


def expanding_frequency(spark: SparkSession, source: str) -> DataFrame:
    """Share of all earlier incidents with the same station, grid cell or corridor."""
    base = history_base(_incidents(spark, source))
    out = history_counts(base, rolling_keys=())
    return out.select("id", *[f"{k}_freq" for k in FREQUENCY_KEYS])


def radius_counts(base: DataFrame, radii_km=RADII_KM) -> DataFrame:
    """events_within_* for every incident of `base` (0 when unlocated or no neighbour)."""
    located = base.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "id", F.col("start_us").alias("t"), "lat", "lon"
    )
    counts = earlier_neighbour_counts(located, radii_km)
    return base.select("id").join(counts, "id", "left").select(
        "id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in radii_km]
    )


def prior_events_within_radius(spark: SparkSession, source: str) -> DataFrame:
    """Earlier incidents of any age within 1, 3 and 5 km (planar degrees)."""
    return radius_counts(history_base(_incidents(spark, source)))


_KEYS_CTE = (
    "WITH "
    + sq.INC_CTE
    + ", b AS (SELECT id, start_ts, "
    + sq.CORRIDOR
    + " AS corridor, "
    + sq.ZONE
    + " AS zone, police_station, latitude, longitude, "
    + "CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'unknown' ELSE "
    + "CAST(floor(latitude / 0.02) AS BIGINT) || '_' || CAST(floor(longitude / 0.02) AS BIGINT) END AS h3_cell FROM inc)"
)

# Position of each incident in (start, id) order.
CHRONOLOGICAL_INDEX_SQL = _KEYS_CTE + " SELECT id, row_number() OVER (ORDER BY start_ts, id) - 1 AS position FROM b"

# Rolling counts as a plain inequality self-join.
ROLLING_COUNTS_SQL = (
    _KEYS_CTE
    + """
SELECT a.id,
  count(x.id) FILTER (WHERE x.corridor = a.corridor AND x.start_ts >= a.start_ts - INTERVAL 7 DAY) AS corridor_rolling_7d,
  count(x.id) FILTER (WHERE x.corridor = a.corridor) AS corridor_rolling_30d,
  count(x.id) FILTER (WHERE x.zone = a.zone AND x.start_ts >= a.start_ts - INTERVAL 7 DAY) AS zone_rolling_7d,
  count(x.id) FILTER (WHERE x.zone = a.zone) AS zone_rolling_30d,
  count(x.id) FILTER (WHERE x.police_station = a.police_station AND x.start_ts >= a.start_ts - INTERVAL 7 DAY) AS police_station_rolling_7d,
  count(x.id) FILTER (WHERE x.police_station = a.police_station) AS police_station_rolling_30d
FROM b a LEFT JOIN b x
  ON (x.start_ts < a.start_ts OR (x.start_ts = a.start_ts AND x.id < a.id))
 AND x.start_ts >= a.start_ts - INTERVAL 30 DAY
GROUP BY a.id
"""
)

# Expanding same-key shares with per-key row numbers.
EXPANDING_FREQUENCY_SQL = (
    _KEYS_CTE
    + """
, r AS (SELECT id,
  row_number() OVER (ORDER BY start_ts, id) - 1 AS p,
  row_number() OVER (PARTITION BY police_station ORDER BY start_ts, id) - 1 AS s,
  row_number() OVER (PARTITION BY h3_cell ORDER BY start_ts, id) - 1 AS c,
  row_number() OVER (PARTITION BY corridor ORDER BY start_ts, id) - 1 AS k
FROM b)
SELECT id,
  CASE WHEN p = 0 THEN 0.0 ELSE s / p END AS police_station_freq,
  CASE WHEN p = 0 THEN 0.0 ELSE c / p END AS h3_cell_freq,
  CASE WHEN p = 0 THEN 0.0 ELSE k / p END AS corridor_freq
FROM r
"""
)

# Earlier neighbours within 1, 3 and 5 km as a plain distance self-join.
PRIOR_EVENTS_WITHIN_RADIUS_SQL = (
    _KEYS_CTE
    + """
, d AS (SELECT a.id, sqrt((a.latitude - x.latitude) * (a.latitude - x.latitude)
                       + (a.longitude - x.longitude) * (a.longitude - x.longitude)) AS dist
  FROM b a JOIN b x ON (x.start_ts < a.start_ts OR (x.start_ts = a.start_ts AND x.id < a.id)))
SELECT b.id,
  count(d.dist) FILTER (WHERE d.dist <= 1.0 / 111.0) AS events_within_1km,
  count(d.dist) FILTER (WHERE d.dist <= 3.0 / 111.0) AS events_within_3km,
  count(d.dist) FILTER (WHERE d.dist <= 5.0 / 111.0) AS events_within_5km
FROM b LEFT JOIN d ON b.id = d.id GROUP BY b.id
"""
)
