"""Session settings and storage locations used by the jobs.

Jobs never assume a local folder. Durable outputs go under the folder named by
the session setting ``gridlock.output.dir`` or, when that is unset, under the
session's SQL warehouse folder. Lineage is cut with reliable checkpoints in the
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "gridlock.output.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC so calendar functions report UTC wall-clock values."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/gridlock"
    return root.rstrip("/")


def source_tag(source: str) -> str:
    """Short stable tag of an input location, so outputs of different inputs never mix."""
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]


def new_run_path(spark: SparkSession, table: str, source: str) -> str:
    """A fresh folder for one run's copy of `table`; earlier runs are never touched."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{table}/{source_tag(source)}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def stable_path(spark: SparkSession, kind: str, name: str, source: str) -> str:
    """A folder that stays the same across restarts of the same job on the same input."""
    return f"{output_root(spark)}/{kind}/{name}/{source_tag(source)}"


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or (output_root(spark) + "/_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder (survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_read(df: DataFrame) -> DataFrame:
    """Like `cut_lineage`, for loops of many rounds: files have a known size, whereas size estimates of joins multiply from round to round."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
