"""The operators applied to whole stored tables: functions of (spark, source folder).

Long results (texts, ids, payloads) are returned as digests, so that a run can
be compared with another without moving the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlock.llm import alignment, bytepairs, decontamination, neardup, packing, repeats, suffixes, toxicity, vectors, webarchive, whitening
from gridlock.session import new_run_path


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def fold(column: str, folds: int) -> Column:
    """A stable fold (from 0) for each id, by the CRC-32 of its text form."""
    return F.crc32(F.col(column).cast("string")) % folds


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of each document; a third of the ids is held out from training, so that accuracy can be measured on it."""
    docs, held_out = table(spark, source, "documents"), fold("doc_id", 3) == 1
    weights = toxicity.fit(docs, table(spark, source, "labels").where(~held_out))
    scored = toxicity.score(docs, weights).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "offending")


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Words that each document keeps once passages of 50 words found in earlier documents are cut."""
    kept = repeats.remove_repeated_passages(table(spark, source, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """The near-duplicate group of each document, and whether it is the one to keep."""
    return neardup.near_duplicate_groups(table(spark, source, "documents")).withColumnRenamed("id", "doc_id")


def token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Each document encoded to token ids and decoded again."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = bytepairs.decode_ids(bytepairs.encode_texts(table(spark, source, "documents"), ranks), ranks)
    tokens = (F.octet_length("ids") / 4).cast("long")
    return decoded.select(F.col("id").alias("doc_id"), tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 2,048 tokens."""
    pieces = packing.token_pieces(table(spark, source, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    digests = pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(digests)


def duplicate_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The near-duplicate group of each embedding, and whether it is the one to keep."""
    return vectors.duplicate_vector_groups(table(spark, source, "embeddings")).withColumnRenamed("id", "vec_id")


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by inner product in steps of 1/256."""
    whole = vectors.usable(table(spark, source, "embeddings"), "vec_id", "embedding")  # floor() would turn NaN into a number
    rows = whole.select(F.col("id").alias("vec_id"), F.transform("vector", lambda x: F.floor(x * 256)).alias("embedding"))
    found = vectors.nearest(rows.where(F.col("vec_id") % 50 == 0), rows, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Store all web pages in new WARC archives, and read from these what each record holds."""
    path = new_run_path(spark, "web-archives", source)
    webarchive.write_archives(table(spark, source, "pages"), path)
    return webarchive.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def shared_passages(spark: SparkSession, source: str) -> DataFrame:
    """Passages of 50 words or more of each document that an earlier document holds as well."""
    return suffixes.repeated_spans(table(spark, source, "documents")).withColumnRenamed("id", "doc_id")


def whitened_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Up to eight uncorrelated components of each embedding, in steps of 1/1024, with the quality of the fit.

    `deviation` is exact; it is null where it outgrows a long, which takes many millions of vectors.
    """
    whole = vectors.usable(table(spark, source, "embeddings"), "vec_id", "embedding")  # floor() would turn NaN into a number
    steps = F.transform("vector", lambda x: F.try_add(F.floor(x * 1024), F.lit(100_000)))  # tried, as filters may run in any order
    rows = whole.select(F.col("id").alias("vec_id"), steps.alias("embedding"))
    model = whitening.fit(rows)
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<long>")
    away = F.zip_with(F.col("vector").cast("array<long>"), sums, lambda x, s: (x * model.count - s).cast("decimal(19,0)"))
    deviation = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda total, x: (total + x * x).cast("decimal(38,0)"))
    out = whitening.apply(rows, model).select("id", deviation.try_cast("long").alias("deviation"), "whitened")
    out = out.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))  # apart, so that each deviation is found once
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    return out.select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
        "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(model.error).alias("identity_error"),
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Words of each document that repeat ten words in a row of a benchmark item, and the items they come from."""
    found = decontamination.remove_test_items(table(spark, source, "documents"), table(spark, source, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def aligned_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Each document under a byte-pair and a sentencepiece tokenizer, with how their tokens match."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        found = alignment.align_tokens(table(spark, source, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), file.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select(
        F.col("id").alias("doc_id"), F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256")
    )
