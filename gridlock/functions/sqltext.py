"""Shared SQL text for the reference queries that state what a job returns.

The reference queries are plain SQL over the raw tables (DuckDB dialect) and
share no code with the Spark plans: they use naive joins and windows so that
they are an independent statement of each result.
"""

from __future__ import annotations

from gridlock.functions.nulls import NA_TOKENS
from gridlock.sources.tables import TEXT_COLUMNS, RAW_COLUMN_NAMES

NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def na_null(col: str) -> str:
    return f"CASE WHEN {col} IN ({NA_LIST}) THEN NULL ELSE {col} END"


def missing(col: str) -> str:
    """SQL predicate: null, NA token or blank."""
    return f"({col} IS NULL OR {col} IN ({NA_LIST}) OR regexp_matches({col}, '^\\s*$'))"


def utc(col: str) -> str:
    """Text time to a naive UTC TIMESTAMP; text without an offset is UTC."""
    return (
        f"(CASE WHEN regexp_matches({col}, '^\\s*\\d{{4}}-\\d{{2}}-\\d{{2}}\\s*$') "
        f"THEN try_cast(trim({col}) || ' 00:00:00+00:00' AS TIMESTAMPTZ) "
        f"WHEN regexp_matches({col}, '(Z|[+-]\\d{{2}}:?\\d{{2}})\\s*$') THEN try_cast({col} AS TIMESTAMPTZ) "
        f"ELSE try_cast({col} || '+00:00' AS TIMESTAMPTZ) END) AT TIME ZONE 'UTC'"
    )


def _select_list() -> str:
    return ", ".join(na_null(c) + f" AS {c}" if c in TEXT_COLUMNS else c for c in RAW_COLUMN_NAMES)


# All columns of the export, with NA tokens nulled.
INCIDENT_COLUMNS = _select_list()
# Distinct incidents with NA tokens nulled and the three times parsed as UTC.
INC_CTE = (
    "inc AS (SELECT *, "
    + utc("start_datetime")
    + " AS start_ts, "
    + utc("closed_datetime")
    + " AS closed_ts, "
    + utc("resolved_datetime")
    + " AS resolved_ts FROM (SELECT DISTINCT ON (id) "
    + INCIDENT_COLUMNS
    + " FROM incidents ORDER BY id))"
)

CAUSE = "CASE WHEN event_cause IN ('Debris', 'debris', 'test_demo', 'Fog / Low Visibility') THEN 'Other_Cause' ELSE event_cause END"
CORRIDOR = f"CASE WHEN {missing('corridor')} THEN 'Non-corridor' ELSE corridor END"
ZONE = f"CASE WHEN {missing('zone')} THEN 'Zone_Unknown' ELSE zone END"
CLOSURE = "coalesce(requires_road_closure IN ('TRUE', 'True', 'true', '1'), false)"

VEHICLE = f"CASE WHEN {missing('veh_type')} OR veh_type = 'NULL' THEN 'Unknown_VehType' ELSE veh_type END"
JUNCTION = f"CASE WHEN {missing('junction')} THEN 'Junction_Unknown' ELSE junction END"
FINISHED_MINUTES = (
    "CASE WHEN status IN ('closed', 'resolved') AND coalesce(closed_ts, resolved_ts) IS NOT NULL "
    "AND epoch_us(coalesce(closed_ts, resolved_ts)) - epoch_us(start_ts) > 0 "
    "THEN (epoch_us(coalesce(closed_ts, resolved_ts)) - epoch_us(start_ts)) / 60000000.0 END"
)
# Targets per incident, with the clearance cap at the 95th percentile.
TARGETS_CTE = (
    INC_CTE
    + ", m AS (SELECT *, "
    + FINISHED_MINUTES
    + " AS clearance_minutes FROM inc)"
    + ", srt AS (SELECT clearance_minutes AS v, row_number() OVER (ORDER BY clearance_minutes) - 1 AS r, count(*) OVER () AS n"
    " FROM m WHERE clearance_minutes IS NOT NULL)"
    ", h AS (SELECT *, (CAST(n AS DOUBLE) - 1.0) * CAST(0.95 AS DOUBLE) AS hh FROM srt)"
    ", ab AS (SELECT max(v) FILTER (WHERE r = floor(hh)) AS a, max(v) FILTER (WHERE r = ceil(hh)) AS b,"
    " any_value(hh) - floor(any_value(hh)) AS t FROM h)"
    ", cap AS (SELECT CASE WHEN t >= 0.5 THEN b - (b - a) * (1 - t) ELSE a + (b - a) * t END AS c FROM ab)"
    + ", tg AS (SELECT m.*, CASE WHEN clearance_minutes > cap.c THEN cap.c ELSE clearance_minutes END AS clearance_capped FROM m, cap)"
)
