"""Group near-duplicate documents by the overlap of their word shingles.

1. Each text becomes its set of distinct 5-word shingles and a MinHash
   signature of `COORDINATES` values. Texts with equal sets form a class, and
   only one of a class goes on.
2. Inverted join: documents are posted under each (coordinate, value) pair.
   Pairs that only one document has are dropped. Two documents that agree in
   enough coordinates (`least_matches`) must share one of each other's rarest pairs, so only
   this prefix is posted, and very common values drop out.
3. Within a posting list the collisions of signatures are counted, skipping
   documents already merged with the one at hand; only a spanning forest of the
   candidates comes out, never all pairs.
4. Candidates that hang together form a family. The full shingle sets of a
   family decide which documents are linked; again only a spanning forest comes
   out, and its components are the result.

Long posting lists and large families are cut into chunks, and every two
chunks meet in some task, so no list is collected whole and none is cut off.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlock.llm import textblocks as tb
from gridlock.llm.meeting import blocks_of, forest, meet
from gridlock.operators.components import connected_components
from gridlock.session import cut_lineage

SHINGLE = 5
COORDINATES = 48
#: The share of pairs just similar enough whose signatures may agree in too few coordinates.
MISS_RATE = 1 / 30_000
LIST_CHUNK = 4096
POSTS_PER_BUCKET = 20_000
SHINGLES_PER_CHUNK = 1 << 20

_SEEDS = tb.mix(np.arange(7, 7 + COORDINATES, dtype=np.uint64)) | np.uint64(1)
_PLACES = tb.mix(np.arange(1007, 1007 + COORDINATES, dtype=np.uint64))


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """Link documents whose shingle sets overlap by at least `percent` % of their union, and group linked ones.

    A-Z count as a-z. A document's set holds its distinct runs of five words;
    shorter texts are one shingle. Returns one row per input row: `id`,
    `n_shingles`, `component_id` (smallest id reachable by links) and `kept`
    (whether that is the row's own id).

    Null, empty and blank texts have no shingles and are linked with nothing.
    A row without id is linked with nothing, has no component and is kept. Rows
    that repeat an id get the same answer. Other columns are not read.
    """
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    marked = cut_lineage(texts.mapInArrow(_signatures, "id long, n_shingles long, digest binary, keys array<long>"))
    filled = marked.where("n_shingles > 0 and id is not null")
    classes = cut_lineage(filled.groupBy("digest").agg(F.min("id").alias("rep"), F.any_value("keys").alias("keys"), F.any_value("n_shingles").alias("n_shingles")))

    candidates = _candidate_pairs(classes, least_matches(percent))
    links = _confirmed_links(texts, classes, candidates, percent)
    groups = connected_components(_ends(links), links)

    joined = classes.join(groups, F.col("rep") == F.col("node"), "left").select("digest", F.coalesce("component", "rep").alias("component"))
    out = marked.select("id", "n_shingles", "digest").join(joined, "digest", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return out.select("id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def least_matches(percent: int) -> int:
    """In how many coordinates signatures must agree, so that at most `MISS_RATE` of the pairs with a similarity of `percent` % fall short.

    It is 1 at least: pairs of very low similarity may agree nowhere.
    """
    p, missed = percent / 100, 0.0
    for k in range(COORDINATES):
        missed += math.comb(COORDINATES, k) * p**k * (1 - p) ** (COORDINATES - k)
        if missed > MISS_RATE:
            return max(1, k)
    return COORDINATES


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("src", "dst")).alias("node"))


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = tb.words_of(column, lower=True)
    hashes, at = tb.windows_of(words, SHINGLE)
    cuts = np.searchsorted(at, words.first)
    for k, n in enumerate(np.diff(words.first)):
        if n >= SHINGLE:
            yield np.unique(hashes[cuts[k] : cuts[k + 1]])
        elif n:
            short = words.hashes[words.first[k] : words.first[k + 1]]
            yield tb.mix(tb.mix(short * np.arange(1, 2 * n, 2, dtype=np.uint64)).sum(keepdims=True) + np.uint64(n))
        else:
            yield np.empty(0, np.uint64)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """For each coordinate the least value of its own permutation of the shingles, made distinct between coordinates."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[a : a + 2048, None] * _SEEDS).min(axis=0), out=least)
    return tb.mix(least ^ _PLACES)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tb.slices(batch, "text"):
            sizes, digests, keys = [], [], []
            for shingles in shingle_sets(part.column("text")):
                sizes.append(len(shingles))
                digests.append(hashlib.sha1(shingles.tobytes()).digest() if len(shingles) else None)
                keys.append(_signature(shingles).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], names=["id", "n_shingles", "digest", "keys"])


def _candidate_pairs(classes: DataFrame, matches: int) -> DataFrame:
    """A spanning forest (src, dst) of the documents whose signatures agree in `matches` coordinates."""
    posts = classes.select("rep", F.explode("keys").alias("key"))
    shared = posts.groupBy("key").agg(F.count("*").alias("df")).where("df > 1")
    own = posts.join(shared, "key").groupBy("rep").agg(F.sort_array(F.collect_list(F.struct("df", "key"))).alias("shared"))
    # A document's unshared pairs come first in its order of rarity, so they use up the start of its prefix.
    prefix = own.where(F.size("shared") >= matches).select("rep", F.expr(f"slice(shared, 1, size(shared) - {matches} + 1)").alias("prefix"))
    lists = cut_lineage(prefix.join(classes.select("rep", "keys"), "rep").select("rep", "keys", F.explode("prefix").alias("post")).select("rep", "keys", "post.df", "post.key"))
    met = meet(lists, F.col("key"), F.ceil(F.col("df") / LIST_CHUNK), lists.count() / POSTS_PER_BUCKET)
    schema = "src long, dst long"
    return cut_lineage(met.groupBy("bucket").applyInArrow(_count_collisions(matches), schema).distinct())


def _pairs(reps: np.ndarray, edges: list[tuple[int, int]]) -> pa.Table:
    ends = reps[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table([pa.array(ends.min(axis=1)), pa.array(ends.max(axis=1))], names=["src", "dst"])


def _count_collisions(matches: int):
    def run(table: pa.Table) -> pa.Table:
        reps, blocks = blocks_of(table)
        keys = table.column("keys").combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
        edges = []
        for rows in blocks:
            own = keys[rows]
            edges += [(rows[i], rows[j]) for i, j in forest(len(rows), lambda i, rest: (own[rest] == own[i]).sum(axis=1) >= matches)]
        return _pairs(reps, edges)

    return run


def _confirmed_links(texts: DataFrame, classes: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """A spanning forest (src, dst) of the documents whose full sets overlap enough."""
    families = connected_components(_ends(candidates), candidates)
    members = families.join(classes.select("rep", "n_shingles"), F.col("node") == F.col("rep")).select("rep", "component", "n_shingles")
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    members = cut_lineage(members.join(sizes, "component").select("rep", "component", "total", "n_shingles"))
    weight = members.agg(F.sum("n_shingles")).first()[0] or 0
    chosen = texts.join(members.select("rep", "component", "total"), F.col("id") == F.col("rep")).dropDuplicates(["rep"])
    sets = chosen.select("rep", "component", "total", "text").mapInArrow(_sets, "rep long, component long, total long, shingles binary")
    met = meet(sets, F.col("component"), F.ceil(F.col("total") / SHINGLES_PER_CHUNK), weight / SHINGLES_PER_CHUNK)
    return cut_lineage(met.groupBy("bucket").applyInArrow(_compare_sets(percent), "src long, dst long").distinct())


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tb.slices(batch, "text"):
            packed = pa.array([s.tobytes() for s in shingle_sets(part.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("rep", "component", "total")), packed], names=["rep", "component", "total", "shingles"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets with one another."""
    n, owner = len(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order, runs = tb.equal_runs(np.concatenate(sets))
    lengths = np.diff(np.append(runs, len(order)))
    shared = np.repeat(lengths > 1, lengths)
    owner, value = owner[order][shared], np.repeat(np.cumsum(lengths > 1) - 1, lengths)[shared]
    out = np.zeros((n, n), np.float32)
    for a in range(0, int(value[-1]) + 1 if len(value) else 0, 4096):
        inside = slice(*np.searchsorted(value, [a, a + 4096]))
        tile = np.zeros((n, 4096), np.float32)
        tile[owner[inside], value[inside] - a] = 1
        out += tile @ tile.T
    return out


def _compare_sets(percent: int):
    def run(table: pa.Table) -> pa.Table:
        reps, blocks = blocks_of(table)
        packed, edges = table.column("shingles").combine_chunks(), []
        for rows in blocks:
            sets = [np.frombuffer(packed[int(r)].as_buffer(), np.uint64) for r in rows]
            sizes, both = np.array([len(s) for s in sets]), overlaps(sets).astype(np.int64)
            linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
            edges += [(rows[i], rows[j]) for i, j in forest(len(rows), lambda i, rest: linked[i, rest])]
        return _pairs(reps, edges)

    return run
