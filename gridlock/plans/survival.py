"""How long incidents take to clear when those still open count as well.

Figures from closed incidents alone are too short, as long ones are still open
when the export is made. The Kaplan-Meier estimate uses each open incident for
as long as it has lasted so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlock.functions import categories as cat
from gridlock.functions import sqltext as sq
from gridlock.functions.times import minutes_between, parse_utc
from gridlock.operators.ordering import add_keyed_counts, add_prefix, tag_in_order
from gridlock.plans.cleaning import with_times
from gridlock.plans.targets import clearance_minutes
from gridlock.session import prepare
from gridlock.sources.tables import read_incidents

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
TOLERANCE = 1e-9


def survival_curve(rows: DataFrame, key: str, minutes: str, ended: str) -> DataFrame:
    """(key, minutes, `done`): the share estimated to have ended within each time at which something ended.

    Rows are counted per distinct time first and then sorted across tasks, so a key may hold most rows.
    `key` has no nulls; `ended` tells rows that ended from those still under way.
    """
    times = rows.groupBy(key, minutes).agg(F.count("*").alias("_n"), F.count_if(ended).alias("_ended"))
    before = add_keyed_counts(tag_in_order(times, [key, minutes]), key, "_before", weight="_n")
    total = rows.groupBy(key).agg(F.count("*").alias("_total"))
    left = 1 - F.col("_ended") / (F.col("_total") - F.col("_before"))
    steps = before.join(total, key).withColumn("_log", F.when(left > 0, F.log(left)).otherwise(F.lit(float("-inf"))))
    summed = add_prefix(steps, key, "_log", "_sum", include_self=True)
    return summed.where("_ended > 0").select(key, minutes, (1 - F.exp("_sum")).alias("done"))


def clearance_survival(spark: SparkSession, source: str, as_of: str | None = None) -> DataFrame:
    """Per cause: incidents, those still open, and the minutes within which a quarter, half and three quarters clear.

    `as_of` (UTC text) is the time of the count, by default the latest start. A share that is never reached gives null.
    """
    prepare(spark)
    timed = clearance_minutes(with_times(read_incidents(spark, source))).withColumn("event_cause", cat.collapse_cause("event_cause"))
    last = timed.agg(F.unix_micros(F.max("start_ts") if as_of is None else F.max(parse_utc(F.lit(as_of))))).first()[0]
    now = F.timestamp_micros(F.lit(last).cast("long"))
    cleared = F.col("clearance_minutes").isNotNull() & (F.coalesce("closed_ts", "resolved_ts") <= now)
    seen = timed.where((F.col("start_ts") <= now) & (F.col("clearance_minutes").isNotNull() | (F.col("status") == "active")))
    rows = seen.select(
        "event_cause", F.coalesce(F.concat(F.lit("="), "event_cause"), F.lit("")).alias("_key"), cleared.alias("_cleared"),
        F.when(cleared, F.col("clearance_minutes")).otherwise(minutes_between("start_ts", now)).alias("_minutes"),
    )
    curve = survival_curve(rows, "_key", "_minutes", "_cleared")
    reached = [F.min(F.when(F.col("done") >= share - TOLERANCE, F.col("_minutes"))).alias(name) for name, share in QUARTILES.items()]
    counts = rows.groupBy("_key").agg(F.first("event_cause").alias("event_cause"), F.count("*").alias("incidents"), F.count_if(~F.col("_cleared")).alias("still_open"))
    return counts.join(curve.groupBy("_key").agg(*reached), "_key", "left").select("event_cause", "incidents", "still_open", *QUARTILES)


# The estimate by its definition: for each distinct clearance time, those who cleared then over those still under way.
CLEARANCE_SURVIVAL_SQL = (
    "WITH " + sq.INC_CTE + ", m AS (SELECT *, " + sq.FINISHED_MINUTES + " AS minutes, " + sq.CAUSE + " AS cause FROM inc)" + """
, now AS (SELECT max(start_ts) AS t FROM m)
, rows AS (SELECT cause, coalesce(minutes IS NOT NULL AND coalesce(closed_ts, resolved_ts) <= t, false) AS cleared,
    CASE WHEN minutes IS NOT NULL AND coalesce(closed_ts, resolved_ts) <= t THEN minutes ELSE (epoch_us(t) - epoch_us(start_ts)) / 60000000.0 END AS v
  FROM m, now WHERE start_ts <= t AND (minutes IS NOT NULL OR status = 'active'))
, u AS (SELECT DISTINCT cause, v FROM rows WHERE cleared)
, f AS (SELECT u.cause, u.v, 1 - count(*) FILTER (WHERE r.cleared AND r.v = u.v) / count(*) AS f
  FROM u JOIN rows r ON r.cause IS NOT DISTINCT FROM u.cause AND r.v >= u.v GROUP BY ALL)
, s AS (SELECT a.cause, a.v, 1 - product(b.f) AS done FROM f a JOIN f b ON a.cause IS NOT DISTINCT FROM b.cause AND b.v <= a.v GROUP BY ALL)
, c AS (SELECT cause, count(*) AS incidents, count(*) FILTER (WHERE NOT cleared) AS still_open FROM rows GROUP BY cause)
SELECT c.cause AS event_cause, incidents, still_open, min(v) FILTER (WHERE done >= 0.25 - 1e-9) AS p25,
  min(v) FILTER (WHERE done >= 0.5 - 1e-9) AS p50, min(v) FILTER (WHERE done >= 0.75 - 1e-9) AS p75
FROM c LEFT JOIN s ON s.cause IS NOT DISTINCT FROM c.cause GROUP BY ALL
"""
)
