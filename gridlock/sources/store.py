"""Writers for stored results: each run writes a fresh folder, then reads it back."""

from __future__ import annotations

import json

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlock.session import new_run_path, stable_path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def store_table(df: DataFrame, table: str, source: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` to a new run folder of `table` and return the stored rows."""
    spark = df.sparkSession
    path = new_run_path(spark, table, source)
    write_parquet(df, path, partition_by)
    return spark.read.parquet(path)


def store_json(df: DataFrame, table: str, source: str) -> DataFrame:
    """Write nested records as JSON lines and read them back under the same schema."""
    spark = df.sparkSession
    path = new_run_path(spark, table, source)
    df.write.mode("errorifexists").json(path)
    return spark.read.schema(df.schema).json(path)


def store_report(spark: SparkSession, report: dict, table: str, source: str) -> str:
    """Store a small run report (a handful of figures) as one JSON document."""
    path = new_run_path(spark, table, source)
    spark.createDataFrame([(json.dumps(report, sort_keys=True, default=str),)], "report string").coalesce(1).write.mode(
        "errorifexists"
    ).text(path)
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("report"))


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, or an empty one if nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


NOTES = "at long, path string, version long"


def note_stored(spark: SparkSession, what: str, source: str, path: str, version: int | None = None) -> None:
    """Remember where the latest output of a kind lies, once it is complete; `version` says which input it was made from."""
    row = spark.createDataFrame([(time.time_ns(), path, version)], NOTES)
    row.coalesce(1).write.mode("append").parquet(stable_path(spark, "latest", what, source))


def last_stored(spark: SparkSession, what: str, source: str, version: int | None = None) -> str | None:
    """The folder of the latest output of a kind (made from this input, if a `version` is given), or None."""
    notes = read_if_there(spark, stable_path(spark, "latest", what, source), NOTES)
    return notes.where("true" if version is None else F.col("version") == version).agg(F.max_by("path", "at")).first()[0]


def input_version(spark: SparkSession, path: str) -> int:
    """A number that changes when files of a stored table do; reads no content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0] or 0
