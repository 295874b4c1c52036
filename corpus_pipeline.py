"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that are left and the folder of
the source tables. `run` writes what a stage returns as Parquet and reads it
again for the next one, so that a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlock.llm import neardup, packing, repeats, toxicity
from gridlock.llm.queries import table, tokenizer_file
from gridlock.session import cut_lineage, new_run_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the model learned from all labels finds toxic.

    Each row is judged by its own text, also if its id is missing or repeated.
    """
    weights = toxicity.fit(docs, table(spark, sf_dir, "labels"))
    row = F.xxhash64(docs["doc_id"], docs["text"])
    toxic = toxicity.score(docs.select(row.alias("doc_id"), docs["text"]), weights).where("predicted = 1")
    return docs.join(toxic, row == toxic["id"], "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, linked from a similarity of 80 % on.

    Rows that repeat an id stay or go together; rows without id stay.
    """
    others = neardup.near_duplicate_groups(docs, percent=80).where("not kept").select(F.col("id").alias("doc_id"))
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words that earlier documents hold; texts without any stay as they are, and emptied documents go.

    Equal rows are cut alike, and rows without id stay as they are. An id must not stand for different texts.
    """
    cut = repeats.remove_repeated_passages(docs).where("n_removed > 0").select("id", "kept_text").distinct()
    kept = cut["kept_text"]
    joined = docs.join(cut, docs["doc_id"] == cut["id"], "left").where(kept.isNull() | (kept != ""))
    fresh = {"text": F.coalesce(kept, docs["text"])}
    if "n_chars" in docs.columns:
        fresh["n_chars"] = F.when(kept.isNull(), docs["n_chars"]).otherwise(F.length(kept)).cast(docs.schema["n_chars"].dataType)
    return joined.select([fresh.get(c, docs[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign their pieces to sequences of 2,048 tokens.

    Each row holds the token `ids` of a piece (little-endian, two bytes each) and
    their place: `offset` tokens from the start of the sequence `sequence_id`. Places are
    found without the ids, which join them at the end.
    """
    tokens = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"), width=2).withColumnRenamed("id", "doc_id")
    pieces = cut_lineage(tokens.withColumn("piece", F.monotonically_increasing_id()))  # document ids may repeat or be missing
    return packing.pack(pieces.drop("ids")).join(pieces.select("piece", "ids"), "piece").drop("piece")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_run_path(spark, f"corpus-{name.replace(' ', '-')}", sf_dir)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
