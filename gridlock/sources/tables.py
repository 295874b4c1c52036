"""Readers for the incident export and its companion tables.

Tables are Parquet files named ``<table>.parquet`` under one folder. The raw
incident export is read under a declared 46-column schema; "distinct
incidents" means one row per id (repeated export lines are identical copies)
with every NA token in a text column turned into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from gridlock.functions.nulls import na_to_null

_D, _S, _L = DoubleType(), StringType(), LongType()

# The 46 columns of the raw incident export, in export order.
RAW_INCIDENT_COLUMNS = (
    ("id", _L),
    ("event_type", _S),
    ("latitude", _D),
    ("longitude", _D),
    ("endlatitude", _D),
    ("endlongitude", _D),
    ("address", _S),
    ("end_address", _S),
    ("event_cause", _S),
    ("requires_road_closure", _S),
    ("start_datetime", _S),
    ("end_datetime", _S),
    ("status", _S),
    ("authenticated", _S),
    ("modified_datetime", _S),
    ("map_file", _S),
    ("direction", _S),
    ("description", _S),
    ("veh_type", _S),
    ("veh_no", _S),
    ("corridor", _S),
    ("priority", _S),
    ("cargo_material", _S),
    ("reason_breakdown", _S),
    ("age_of_truck", _S),
    ("created_date", _S),
    ("route_path", _S),
    ("client_id", _S),
    ("created_by_id", _S),
    ("last_modified_by_id", _S),
    ("assigned_to_police_id", _S),
    ("citizen_accident_id", _S),
    ("comment", _S),
    ("police_station", _S),
    ("meta_data", _S),
    ("kgid", _S),
    ("resolved_at_address", _S),
    ("resolved_at_latitude", _D),
    ("resolved_at_longitude", _D),
    ("closed_by_id", _S),
    ("closed_datetime", _S),
    ("resolved_by_id", _S),
    ("resolved_datetime", _S),
    ("gba_identifier", _S),
    ("zone", _S),
    ("junction", _S),
)
RAW_INCIDENT_SCHEMA = StructType([StructField(n, t, True) for n, t in RAW_INCIDENT_COLUMNS])
RAW_COLUMN_NAMES = tuple(n for n, _ in RAW_INCIDENT_COLUMNS)
TEXT_COLUMNS = tuple(n for n, t in RAW_INCIDENT_COLUMNS if isinstance(t, StringType))


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_raw_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Every exported row under the declared schema; repeats and NA tokens kept."""
    return spark.read.schema(RAW_INCIDENT_SCHEMA).parquet(table_path(base, "incidents"))


def null_na_tokens(df: DataFrame) -> DataFrame:
    """Turn NA tokens into NULL in every text column of the export."""
    return df.select(*[na_to_null(c).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in df.columns])


def distinct_incidents(raw: DataFrame, keep=None) -> DataFrame:
    """One row per id with NA tokens nulled (copies of an id are identical rows).

    `keep` is an optional function from the NA-nulled rows to a row
    predicate. Because copies are identical, a row predicate keeps or drops
    all copies of an id alike, so it is applied before the de-duplication
    shuffle and shrinks it.
    """
    rows = null_na_tokens(raw)
    if keep is not None:
        rows = rows.where(keep(rows))
    return rows.dropDuplicates(["id"])


def read_incidents(spark: SparkSession, base: str, keep=None) -> DataFrame:
    return distinct_incidents(read_raw_incidents(spark, base), keep)


def read_incident_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a headed CSV export as text, then cast to the declared schema by name.

    Every NA token becomes NULL; columns absent from the file come back NULL and
    numeric text that cannot be cast becomes NULL rather than failing the scan.
    """
    text = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .csv(path)
    )
    present = set(text.columns)
    cols = []
    for name, dtype in RAW_INCIDENT_COLUMNS:
        if name in present:
            v = na_to_null(F.col(f"`{name}`"))
            cols.append((v if isinstance(dtype, StringType) else v.try_cast(dtype)).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return text.select(*cols)
