"""Score documents for toxicity and point at the offending sentences.

Only whole documents are labelled, so the model learns by multiple instances:
each sentence gets a probability from a linear model of its words and word
beginnings, and a document is toxic if at least one sentence is (noisy-or).
The gradient of the document's label flows to its sentences, which separates
the offending ones from their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlock.llm import textblocks as tb

#: Words and word beginnings are hashed to this many weights.
WEIGHTS = 1 << 18
#: Labelled documents the model is fitted on, half from each class if there are enough.
FIT_ROWS = 4000
PREFIXES = (4, 5)
BIAS = -8.0

_LETTER = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


class Sentences(NamedTuple):
    features: np.ndarray  # hashed features of all texts in a row
    sentence: np.ndarray  # for each feature its sentence
    owner: np.ndarray  # for each sentence its text
    start: np.ndarray  # for each sentence the byte in its text at which its first word starts
    end: np.ndarray  # and the byte after its last word


def sentences_of(column: pa.Array) -> Sentences:
    """Hash the words (runs of letters and digits, in lower case) of each sentence."""
    data, offsets = tb.text_bytes(column)
    letter = _LETTER[data]
    begins, ends = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1]
    ends[:-1] &= ~letter[1:]
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[inner] |= letter[inner]
    ends[inner - 1] |= letter[inner - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(starts):
        empty = np.empty(0, np.int64)
        return Sentences(empty, empty, empty, empty, empty)
    text = np.searchsorted(offsets, starts, side="right") - 1
    breaks = np.cumsum(_ENDS[data])[starts] + text
    first = np.append(True, breaks[1:] != breaks[:-1])
    sentence = np.cumsum(first) - 1
    lowered = _LOWER[data]
    sums = np.add.reduceat(np.where(letter, tb.mix(lowered), 0) * tb.powers(31, len(data)), starts)
    codes = [tb.mix(sums * tb.powers(pow(31, -1, 1 << 64), len(data))[starts])]
    padded = np.append(lowered, np.zeros(8, np.uint64))
    for size in PREFIXES:
        code = np.full(len(starts), size, np.uint64)
        for k in range(size):
            code = code * np.uint64(257) + np.where(starts + k < stops, padded[starts + k], 0)
        codes.append(tb.mix(code))
    features = (np.stack(codes, axis=1).ravel() % np.uint64(WEIGHTS)).astype(np.int64)
    last = np.append(np.flatnonzero(first)[1:], len(starts)) - 1
    return Sentences(features, np.repeat(sentence, len(codes)), text[first], starts[first] - offsets[text[first]], stops[last] - offsets[text[last]])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tb.slices(batch, "text"):
            found = sentences_of(part.column("text"))
            pairs = np.unique(found.sentence << 18 | found.features)  # each feature once a sentence
            owner = found.owner[pairs >> 18] if len(pairs) else pairs
            cuts = np.searchsorted(owner, np.arange(part.num_rows + 1))
            packed = pa.array([pairs[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("label"), packed], names=["label", "packed"])


def fit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = FIT_ROWS, steps: int = 60) -> np.ndarray:
    """Learn the weights from `labels` (id and 0/1 label; others are left out) and the texts they belong to.

    At most `rows` labelled documents are used, chosen by a hash of the id and
    half from either class where both have enough. Equal texts count once.
    """
    known = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    halves = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(rows // 2) for k in (0, 1)]
    texts = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text")).where("text is not null")
    chosen = texts.join(F.broadcast(halves[0].union(halves[1])), "id")  # `rows` small rows at most
    found = chosen.select("label", "text").mapInArrow(_features, "label int, packed binary").distinct().toPandas()
    weights = np.zeros(WEIGHTS, np.float32)
    if found.label.nunique() < 2:
        return weights
    target = found.label.to_numpy()
    documents = [np.frombuffer(p, np.int64) for p in found.packed]
    # Only features that toxic documents hold clearly more often than others can mark a sentence.
    counts = np.zeros((2, WEIGHTS))
    for kind, pairs in zip(target, documents):
        counts[kind, np.unique(pairs & (WEIGHTS - 1))] += 1 / (target == kind).sum()
    least = 2 / (target == 1).sum()
    telling = (counts[1] >= least) & (counts[1] > 4 * counts[0] + least / 2)
    documents = [pairs[telling[pairs & (WEIGHTS - 1)]] for pairs in documents]
    pairs, owner = np.concatenate(documents), np.repeat(np.arange(len(target)), [len(p) for p in documents])
    features = pairs & (WEIGHTS - 1)
    _, sentence = np.unique(owner << 32 | (pairs >> 18), return_inverse=True)
    texts = np.zeros(sentence.max(initial=-1) + 1, np.int64)
    texts[sentence] = owner
    squares = np.full(WEIGHTS, 1e-6, np.float32)
    weights[telling] = 1.0
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-(BIAS + np.bincount(sentence, weights[features], minlength=len(texts)))))
        clean = np.bincount(texts, np.log1p(-np.minimum(chance, 1 - 1e-9)), minlength=len(target))
        toxic = np.maximum(-np.expm1(clean), 1e-6)
        pull = np.where(target == 1, (1 - toxic) / toxic, -1.0)[texts] * chance  # d log-likelihood / d sentence score
        slope = np.bincount(features, pull[sentence], minlength=WEIGHTS) - 0.02 * weights
        squares += slope**2
        weights += telling * 0.7 * slope / np.sqrt(squares)
    return np.maximum(weights, 0).astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray, id: str = "doc_id", text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Score each whole text with learned weights.

    Returns one row per input row: `id`, `score` (chance that at least one
    sentence is toxic), `predicted` (1 from `threshold` on) and `offending`, the
    sentences with a chance of one half or more as byte ranges of the text. Null
    and empty texts score 0. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tb.slices(batch, "text"):
                found = sentences_of(part.column("text"))
                pairs = np.unique(found.sentence << 18 | found.features)
                total = np.bincount(pairs >> 18, shared.value[pairs & (WEIGHTS - 1)], minlength=len(found.owner))
                chance = np.where(total > 0, 1 / (1 + np.exp(-(BIAS + total))), 0)
                clean = np.bincount(found.owner, np.log1p(-np.minimum(chance, 1 - 1e-12)), minlength=part.num_rows)
                marked = np.flatnonzero(chance >= 0.5)
                spans = pa.StructArray.from_arrays([pa.array(found.start[marked]), pa.array(found.end[marked]), pa.array(chance[marked])], fields=list(kind))
                cuts = pa.array(np.searchsorted(found.owner[marked], np.arange(part.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.abs(np.expm1(clean))), pa.ListArray.from_arrays(cuts, spans)], names=["id", "score", "offending"])

    texts = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    scored = texts.mapInArrow(run, f"id {docs.schema[id].dataType.simpleString()}, score double, offending array<struct<start:long,end:long,score:double>>")
    return scored.select("id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "offending")
