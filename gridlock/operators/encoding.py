"""Label and target encodings, class weights and reproducible stratified splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlock.operators.ordering import add_keyed_counts, tag_in_order

# Smoothing of the target encoder: weight w = 1 / (1 + exp(-(n - MIN_SAMPLES_LEAF) / SMOOTHING)).
MIN_SAMPLES_LEAF = 20
SMOOTHING = 12.0


def smoothed_target_means(df: DataFrame, columns: list[str], target: str, min_samples_leaf: int = MIN_SAMPLES_LEAF, smoothing: float = SMOOTHING) -> DataFrame:
    """(column_name, value, n, encoded) for every value of every column.

    One pass: the columns are unpivoted into (column_name, value) pairs and
    aggregated with partial aggregation; the prior is a one-row global mean.
    """
    stacked = df.select(
        F.col(target).cast("double").alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("kv"),
    ).select("kv.*", "_y")
    stats = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("_mean"))
    prior = df.agg(F.avg(F.col(target).cast("double")).alias("_prior"))
    w = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("n") - F.lit(min_samples_leaf)) / F.lit(smoothing)))
    return stats.crossJoin(F.broadcast(prior)).select(
        "column_name",
        "value",
        F.col("n").cast("bigint"),
        (F.col("_prior") + (F.col("_mean") - F.col("_prior")) * w).alias("encoded"),
        "_prior",
    )


def largest_remainder(counts: DataFrame, total: Column, label: str = "label", n: str = "n", out: str = "quota") -> DataFrame:
    """Share `total` among classes in proportion to `n`, rounding by largest remainders.

    `counts` has one row per class, so the ordering windows below run over a
    handful of rows. Remainder ties go to the smaller label.
    """
    all_n = F.sum(n).over(Window.partitionBy())
    exact = total * F.col(n) / all_n
    df = counts.withColumns({"_exact": exact, "_total": total}).withColumn("_floor", F.floor("_exact").cast("long"))
    df = df.withColumn("_left", F.col("_total") - F.sum("_floor").over(Window.partitionBy()))
    rank = F.row_number().over(Window.orderBy(F.desc(F.col("_exact") - F.col("_floor")), F.asc(label)))
    return df.withColumn(out, F.col("_floor") + F.when(rank <= F.col("_left"), F.lit(1)).otherwise(F.lit(0))).drop(
        "_exact", "_total", "_floor", "_left"
    )


def stratified_split(df: DataFrame, label: str, seed: int = 42, test_share: float = 0.2, valid_share: float = 0.15, folds: int = 5) -> DataFrame:
    """Assign each (id, label) row to test, validation or train, and train rows to folds.

    Test gets ceil(test_share * n) rows and validation ceil(valid_share * rest),
    each shared among classes by largest remainder. Inside a class, rows are
    ordered by a seeded hash of the id (then the id), so the assignment depends
    only on seed and id. The rank inside a class is computed over range-sorted
    rows with cross-partition offsets: a dominant class never sits in one task.
    """
    rows = df.select("id", F.col(label).alias("label")).withColumn("_h", F.xxhash64(F.lit(seed), F.col("id")))
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    n_all = F.sum("n").over(Window.partitionBy())
    test = largest_remainder(counts, F.ceil(n_all * F.lit(test_share)), out="n_test")
    rest = test.withColumn("n_rest", F.col("n") - F.col("n_test"))
    valid = largest_remainder(rest, F.ceil(F.sum("n_rest").over(Window.partitionBy()) * F.lit(valid_share)), n="n_rest", out="n_valid")
    quotas = valid.select("label", "n_test", "n_valid")
    tagged = tag_in_order(rows, ["label", "_h", "id"])
    ranked = add_keyed_counts(tagged, "label", "_r")
    # `quotas` has one row per class.
    joined = ranked.join(F.broadcast(quotas), "label")
    split = (
        F.when(F.col("_r") < F.col("n_test"), F.lit("test"))
        .when(F.col("_r") < F.col("n_test") + F.col("n_valid"), F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    fold = F.when(split == "train", F.pmod(F.col("_r") - F.col("n_test") - F.col("n_valid"), F.lit(folds)))
    return joined.select("id", "label", split.alias("split"), fold.cast("int").alias("fold"))
