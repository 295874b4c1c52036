"""Tables that are kept up to date by key, where a run writes only the parts that change.

Rows lie in buckets by a hash of their id. A run writes the buckets that changed to a folder of its
own and then notes them in a log; a reader takes each bucket from the last run
in the log. So earlier runs stay readable, a failed run leaves no trace in
the table, and a run without changes writes nothing. One job at a time may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlock.session import cut_lineage
from gridlock.sources.store import read_if_there

ROWS_PER_BUCKET = 1_000_000
LOG = "number long, run string, buckets long, bucket long"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per run and bucket that it wrote; empty for a table without runs."""
    return read_if_there(spark, f"{path}/log", LOG)


def read_current(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of the table as of its last run; `schema` names its columns."""
    last = read_log(spark, path).groupBy("bucket").agg(F.max_by("run", "number").alias("run")).collect()  # one row per bucket
    if not last:
        return spark.createDataFrame([], schema)
    folders = sorted(f"{path}/rows/run={row.run}/bucket={row.bucket}" for row in last)
    return spark.read.schema(schema).parquet(*folders)


def upsert(changes: DataFrame, path: str, keys: list[str]) -> int:
    """Put rows into the table at `path`; rows of equal `keys` take the place of older ones. Returns the number of buckets written.

    The first key says in which bucket a row lies. Rows that the table holds already change nothing.
    """
    spark, schema = changes.sparkSession, changes.schema
    log = read_log(spark, path)
    before = log.agg(F.max("number"), F.max("buckets")).first()
    stored = read_current(spark, path, schema)
    fresh = cut_lineage(changes.subtract(stored))
    buckets = before[1] or max(16, 1 << (fresh.count() // ROWS_PER_BUCKET).bit_length())
    bucket = F.pmod(F.xxhash64(keys[0]), F.lit(buckets)).alias("bucket")
    written = [row.bucket for row in fresh.select(bucket).distinct().collect()]  # one row per bucket at most
    if not written:
        return 0
    kept = stored.where(bucket.isin(written)).join(fresh.select(*keys), keys, "left_anti").select(*schema.names)
    run = uuid.uuid4().hex
    fresh.unionByName(kept).withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{path}/rows/run={run}")
    entries = spark.createDataFrame([((before[0] or 0) + 1, run, buckets, b) for b in written], LOG)
    entries.coalesce(1).write.mode("append").parquet(f"{path}/log")
    return len(written)
