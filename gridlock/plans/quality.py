"""Validation and profiling of the raw incident export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gridlock.functions.nulls import NA_TOKENS, BLANK_PATTERN
from gridlock.session import prepare
from gridlock.sources.tables import RAW_COLUMN_NAMES, TEXT_COLUMNS, read_raw_incidents, read_table

# Published value counts of the export the checks compare against: (column, value, expected rows).
EXPECTED_DISTRIBUTIONS = (
    ("event_type", "unplanned", 7706),
    ("event_type", "planned", 467),
    ("status", "closed", 7095),
    ("status", "active", 1007),
    ("status", "resolved", 71),
)


def validate_shape(spark: SparkSession, source: str, expected_rows: int = 8173) -> DataFrame:
    """Expected against actual row and column counts; never fails.

    Reads the table as stored (no declared schema) so that missing and extra
    columns show. Every row counts, repeats included.
    """
    prepare(spark)
    stored = read_table(spark, source, "incidents")
    present_cols = list(stored.columns)
    expected = list(RAW_COLUMN_NAMES)
    missing = sorted(set(expected) - set(present_cols))
    extra = sorted(set(present_cols) - set(expected))

    def arr(xs):
        return F.array(*[F.lit(x) for x in xs]).cast("array<string>")

    return stored.agg(F.count(F.lit(1)).alias("actual_rows")).select(
        F.lit(expected_rows).cast("bigint").alias("expected_rows"),
        F.col("actual_rows").cast("bigint"),
        (F.col("actual_rows") == F.lit(expected_rows)).alias("rows_match"),
        F.lit(len(expected)).cast("int").alias("expected_columns"),
        F.lit(len(present_cols)).cast("int").alias("actual_columns"),
        arr(missing).alias("missing_columns"),
        arr(extra).alias("extra_columns"),
    )


def validate_distributions(spark: SparkSession, source: str, expectations=EXPECTED_DISTRIBUTIONS) -> DataFrame:
    """Actual counts (lower-cased, untrimmed, repeats included) against expectations."""
    prepare(spark)
    raw = read_raw_incidents(spark, source)
    columns = sorted({c for c, _, _ in expectations})
    stacked = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.lower(F.col(c)).alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.*")
    wanted = F.broadcast(
        spark.createDataFrame(list(expectations), "column_name string, value string, expected bigint")
    )
    actual = stacked.join(wanted.select("column_name", "value"), ["column_name", "value"], "left_semi").groupBy(
        "column_name", "value"
    ).agg(F.count(F.lit(1)).alias("actual"))
    return wanted.join(actual, ["column_name", "value"], "left").select(
        "column_name", "value", "expected", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual")
    )


def column_quality_profile(spark: SparkSession, source: str) -> DataFrame:
    """Per raw column over distinct ids: missing rows (null, NA token or blank) and distinct values."""
    prepare(spark)
    raw = read_raw_incidents(spark, source).dropDuplicates(["id"])
    text_cols = {f.name for f in raw.schema.fields if isinstance(f.dataType, StringType)}

    def value_text(c: str):
        v = F.col(c)
        if c in text_cols:
            return F.when(v.isin(*NA_TOKENS) | v.rlike(BLANK_PATTERN), F.lit(None)).otherwise(v)
        return F.when(F.isnan(v), F.lit(None)).otherwise(v).cast("string")

    cells = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), value_text(c).alias("value")) for c in raw.columns])).alias(
            "kv"
        )
    ).select("kv.*")
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(F.lit(0))).alias("missing_rows"),
        F.count("value").alias("distinct_values"),
    )
    return per_column.select(
        "column_name",
        F.col("total_rows").cast("bigint"),
        F.col("missing_rows").cast("bigint"),
        (F.col("missing_rows") / F.col("total_rows")).alias("missing_share"),
        F.col("distinct_values").cast("bigint"),
    )


def duplicate_incident_report(spark: SparkSession, source: str) -> DataFrame:
    """Ids exported more than once, with their copy count and whether the copies are identical."""
    prepare(spark)
    raw = read_raw_incidents(spark, source)
    # Two rows are identical when their full-row structs are equal (NULL equals NULL in a struct).
    return (
        raw.select("id", F.struct(*[F.col(c) for c in raw.columns if c != "id"]).alias("row"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("row").alias("versions"))
        .where(F.col("copies") > 1)
        .select("id", F.col("copies").cast("bigint"), (F.col("versions") == 1).alias("identical"))
    )


def _column_profile_sql() -> str:
    from gridlock.functions import sqltext as sq

    parts = []
    for c in RAW_COLUMN_NAMES:
        v = f"CASE WHEN {sq.missing(c)} THEN NULL ELSE {c} END" if c in TEXT_COLUMNS else f"CASE WHEN isnan({c}) THEN NULL ELSE CAST({c} AS VARCHAR) END"
        parts.append(f"SELECT '{c}' AS column_name, {v} AS value FROM d")
    return (
        "WITH d AS (SELECT DISTINCT ON (id) * FROM incidents ORDER BY id), u AS ("
        + " UNION ALL ".join(parts)
        + ") SELECT column_name, count(*) AS total_rows, count(*) FILTER (WHERE value IS NULL) AS missing_rows,"
        " count(*) FILTER (WHERE value IS NULL) / count(*) AS missing_share, count(DISTINCT value) AS distinct_values FROM u GROUP BY column_name"
    )


COLUMN_QUALITY_PROFILE_SQL = _column_profile_sql()

VALIDATE_DISTRIBUTIONS_SQL = """
WITH e(column_name, value, expected) AS (VALUES ('event_type', 'unplanned', 7706), ('event_type', 'planned', 467),
  ('status', 'closed', 7095), ('status', 'active', 1007), ('status', 'resolved', 71))
SELECT e.column_name, e.value, e.expected,
  CASE e.column_name WHEN 'event_type' THEN (SELECT count(*) FROM incidents WHERE lower(event_type) = e.value)
                     ELSE (SELECT count(*) FROM incidents WHERE lower(status) = e.value) END AS actual
FROM e
"""

DUPLICATE_INCIDENT_REPORT_SQL = (
    "SELECT id, count(*) AS copies, count(DISTINCT ("
    + ", ".join(c for c in RAW_COLUMN_NAMES if c != "id")
    + ")) = 1 AS identical FROM incidents GROUP BY id HAVING count(*) > 1"
)
