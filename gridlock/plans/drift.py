"""How far scoring requests have moved away from the incidents that the models learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlock.functions import categories as cat
from gridlock.functions import sqltext as sq
from gridlock.functions.times import day_of_week, parse_utc
from gridlock.plans.requests import NORMALIZED_CTE, valid_requests
from gridlock.session import prepare
from gridlock.sources.tables import read_incidents, read_table

FEATURES = ("event_cause", "event_type", "veh_type", "hour_of_day", "day_of_week")


def _values(time: Column, *texts: Column) -> Column:
    """One (feature, value) per feature, all values as text."""
    values = (*texts, F.hour(time).cast("string"), day_of_week(time).cast("string"))
    return F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), value.alias("value")) for name, value in zip(FEATURES, values)]))


def request_drift(spark: SparkSession, source: str) -> DataFrame:
    """Per month of receipt and feature: valid requests, distance from the history, and requests with values never seen there.

    The distance is half the sum of the differences between the shares of each
    value: 0 where both are alike, 1 where they have no value in common. Only counts per value are joined.
    """
    prepare(spark)
    received = read_table(spark, source, "score_requests").select("request_id", F.date_format("received_at", "yyyy-MM").alias("month"))
    asked = valid_requests(spark, source).join(received, "request_id")
    asked = asked.select("month", _values(F.col("request_ts"), F.col("event_cause"), F.col("event_type"), F.col("veh_type")).alias("v")).groupBy("month", "v.feature", "v.value").agg(F.count("*").alias("n"))
    known = read_incidents(spark, source).select(_values(parse_utc("start_datetime"), cat.collapse_cause("event_cause"), F.col("event_type"), cat.clean_vehicle("veh_type")).alias("v"))
    known = known.groupBy("v.feature", "v.value").agg(F.count("*").alias("known"))
    known = known.join(known.groupBy("feature").agg(F.sum("known").alias("all")), "feature").select("feature", "value", (F.col("known") / F.col("all")).alias("known"))
    totals = asked.groupBy("month", "feature").agg(F.sum("n").alias("requests"))
    same = (F.col("a.feature") == F.col("k.feature")) & F.col("a.value").eqNullSafe(F.col("k.value"))
    rows = asked.alias("a").join(known.alias("k"), same, "left").select("a.month", "a.feature", "n", "known").join(totals, ["month", "feature"])
    # Values that no request has differ by their whole share: together what the shares met here leave of 1.
    share = F.coalesce("known", F.lit(0.0))
    distance = (F.sum(F.abs(F.col("n") / F.col("requests") - share) - share) + 1) / 2
    return rows.groupBy("month", "feature", "requests").agg(distance.alias("distance"), F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).alias("unseen"))


_PAIRS = ", ".join(f"{{'feature': '{name}', 'value': {name}}}" for name in FEATURES)
# Shares of every value on either side, joined in full.
REQUEST_DRIFT_SQL = NORMALIZED_CTE + """
, raw AS (SELECT DISTINCT ON (id) * FROM incidents ORDER BY id)
, known AS (SELECT """ + sq.CAUSE.replace("event_cause", "c") + """ AS event_cause, e AS event_type, """ + sq.VEHICLE.replace("veh_type", "v") + """ AS veh_type,
    CAST(hour(t) AS VARCHAR) AS hour_of_day, CAST(isodow(t) - 1 AS VARCHAR) AS day_of_week
  FROM (SELECT """ + f"{sq.na_null('event_cause')} AS c, {sq.na_null('event_type')} AS e, {sq.na_null('veh_type')} AS v, {sq.utc('start_datetime')}" + """ AS t FROM raw))
, asked AS (SELECT strftime(s.received_at, '%Y-%m') AS month, event_cause, event_type, veh_type, CAST(hour(request_ts) AS VARCHAR) AS hour_of_day,
    CAST(isodow(request_ts) - 1 AS VARCHAR) AS day_of_week FROM req JOIN score_requests s USING (request_id) WHERE error IS NULL)
, k AS (SELECT f.feature, f.value, count(*) / (SELECT count(*) FROM known) AS share
  FROM (SELECT unnest([""" + _PAIRS + """]) AS f FROM known) GROUP BY ALL)
, a AS (SELECT month, f.feature, f.value, count(*) AS n FROM (SELECT month, unnest([""" + _PAIRS + """]) AS f FROM asked) GROUP BY ALL)
, t AS (SELECT month, feature, sum(n)::BIGINT AS requests FROM a GROUP BY ALL)
, every AS (SELECT month, feature, value FROM a UNION SELECT month, k.feature, k.value FROM k, (SELECT DISTINCT month FROM a))
SELECT e.month, e.feature, requests, sum(abs(coalesce(n, 0) / requests - coalesce(share, 0))) / 2 AS distance,
  coalesce(sum(n) FILTER (WHERE share IS NULL), 0)::BIGINT AS unseen
FROM every e JOIN t USING (month, feature)
LEFT JOIN a ON a.month = e.month AND a.feature = e.feature AND a.value IS NOT DISTINCT FROM e.value
LEFT JOIN k ON k.feature = e.feature AND k.value IS NOT DISTINCT FROM e.value
GROUP BY ALL
"""
