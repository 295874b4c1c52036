"""Near-duplicate vectors and exact nearest vectors by inner product."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlock.llm import textblocks as tb
from gridlock.llm.meeting import blocks_of, forest, meet
from gridlock.operators.components import connected_components
from gridlock.session import cut_lineage

#: Vectors that share a sign pattern by chance, on average.
PER_CELL = 24
#: Chance to miss a pair right at the threshold in all tables.
MISS = 0.002
CELL_CHUNK = 2048
ROWS_PER_BUCKET = 20_000


def usable(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """`id` and `vector` (doubles) of the rows whose components are all finite numbers."""
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def duplicate_vector_groups(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least `cosine`, and group linked ones.

    In each of several tables a vector falls into the cell given by its signs
    against random hyperplanes; vectors that share a cell are compared exactly. The
    number of planes follows the number of vectors, the number of tables
    follows from the chance to miss a pair.

    Returns one row per input row: `id`, `n_links` (other rows linked directly),
    `component_id` (smallest id reachable by links) and `kept` (whether that is
    the row's own id). Vectors that are null, empty, zero or hold a component
    that is null or not finite are linked with nothing, as are vectors of
    different lengths and rows without id (these have no component and are
    kept). Other columns are not read.
    """
    good = usable(vectors, id, vector).where(F.exists("vector", lambda x: x != 0))
    classes = good.groupBy("vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    classes = cut_lineage(classes.withColumn("size", F.size("vector")))
    total = classes.count()
    planes = min(30, max(4, round(math.log2(max(total, 2) / PER_CELL))))
    agree = (1 - math.acos(cosine) / math.pi) ** planes
    tables = math.ceil(math.log(MISS) / math.log(1 - agree))

    marked = cut_lineage(classes.repartition("rep").mapInArrow(_signs(planes, tables), "rep long, copies long, size int, vector array<double>, codes array<int>"))
    posts = marked.select("rep", "size", F.posexplode("codes").alias("number", "code"))
    key = ["size", "number", "code"]
    cells = posts.join(posts.groupBy(*key).agg(F.count("*").alias("df")).where("df > 1"), key)
    rows = cells.join(marked.select("rep", "copies", "vector", "codes"), "rep").withColumn("chunks", F.ceil(F.col("df") / CELL_CHUNK))
    met = meet(rows.drop("df"), F.struct(*key), F.col("chunks"), total * tables / ROWS_PER_BUCKET)
    found = cut_lineage(met.groupBy("bucket").applyInArrow(_compare(cosine), "src long, dst long, links long"))

    links = found.where("dst is null").groupBy("src").agg(F.sum("links").alias("links"))
    edges = found.where("dst is not null").select("src", "dst")
    groups = connected_components(edges.select(F.explode(F.array("src", "dst")).alias("node")), edges)
    answer = classes.join(links, F.col("rep") == F.col("src"), "left").join(groups, F.col("rep") == F.col("node"), "left")
    answer = answer.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    members = good.join(answer, "vector").select("id", "n_links", "component_id").distinct()
    out = vectors.select(F.col(id).cast("long").alias("id")).join(members, "id", "left")
    component = F.coalesce("component_id", "id")
    return out.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _signs(planes: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                normals = np.random.default_rng(int(size)).standard_normal((int(size), planes * tables))
                signs = (matrix(part.column("vector")) @ normals > 0).reshape(-1, tables, planes)
                codes = (signs @ (1 << np.arange(planes))).astype(np.int32)
                cuts = pa.array(np.arange(len(codes) + 1) * tables, pa.int32())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("rep", "copies", "size", "vector")), pa.ListArray.from_arrays(cuts, pa.array(codes.ravel()))], names=["rep", "copies", "size", "vector", "codes"])

    return run


def _compare(cosine: float):
    def run(table: pa.Table) -> pa.Table:
        reps, blocks = blocks_of(table)
        copies, number, own, pair, chunks = (table.column(c).to_numpy() for c in ("copies", "number", "own", "pair", "chunks"))
        vectors, codes = table.column("vector").combine_chunks(), matrix(table.column("codes"))
        src, dst, links = [], [], []
        for rows in blocks:
            units = matrix(vectors.take(pa.array(rows)))
            units = units / np.abs(units).max(axis=1, keepdims=True)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            near = units @ units.T >= cosine
            np.fill_diagonal(near, False)
            edges = forest(len(rows), lambda i, rest: near[i, rest])
            src += [reps[rows[i]] for i, _ in edges]
            dst += [reps[rows[j]] for _, j in edges]
            links += [None] * len(edges)
            # Each pair counts once: in the first table in which it shares a cell, and in one block of that cell.
            i, j = np.nonzero(near)
            mine, a, b = own[rows], own[rows[i]], own[rows[j]]
            low, high, n = pair[rows[0]] // chunks[rows[0]], pair[rows[0]] % chunks[rows[0]], chunks[rows[0]]
            home = [c for c in (low, high) if {c, (c + 1) % n} == {low, high}]
            once = (a != b) | np.isin(a, home) if n > 1 else np.ones(len(i), bool)
            once &= ~(codes[rows[i], : number[rows[0]]] == codes[rows[j], : number[rows[0]]]).any(axis=1)
            sums = np.bincount(i[once], copies[rows[j[once]]], minlength=len(mine)).astype(np.int64)
            for k in np.flatnonzero(sums):
                src.append(reps[rows[k]])
                dst.append(None)
                links.append(sums[k])
        return pa.table([pa.array(c, pa.int64()) for c in (src, dst, links)], names=["src", "dst", "links"])

    return run


# Exact search

CANDIDATES_PER_BLOCK = 32_768
QUERIES_PER_BLOCK = 4096
#: Points of a node that are compared at once; one matrix product for many is faster than finer nodes.
LEAF = 4096
FANOUT = 16


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 5, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The `k` candidates with the greatest inner product for each query, a candidate with the query's id aside.

    Both sides are dealt into blocks, and every block of queries meets every block
    of candidates in some task. There a cover tree indexes either side, and the
    two are searched together: a pair of nodes is skipped when the radii around
    their centres rule out a score as good as the worst k-th best of the queries.

    Returns `query_id`, `rank` (from 1; ties go to the smaller id), `id` and
    `score`. Vectors that are null, empty or hold a component that is null or not
    finite take no part, nor do rows without id; vectors of different lengths do
    not meet. Queries that repeat an id must hold the same vector.
    """
    asked, rows = usable(queries, id, vector).dropDuplicates(["id"]), usable(candidates, id, vector)
    n, cores = rows.count(), candidates.sparkSession.sparkContext.defaultParallelism
    blocks = max(math.ceil(n / CANDIDATES_PER_BLOCK), min(math.ceil(n / 1024), 4 * cores), 1)
    groups = max(1, math.ceil(asked.count() / QUERIES_PER_BLOCK))
    one = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts))
    each = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    left = asked.withColumn("query_block", one(groups)).withColumn("block", each(blocks))
    right = rows.withColumn("block", one(blocks)).withColumn("query_block", each(groups))
    key = ["block", "query_block", F.size("vector")]
    best = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(_search(k), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


class Node:
    """Points around a centre, none farther from it than `radius`.

    Unlike in a textbook cover tree, the centre is the mean of the points and each
    node has its own radius, which is smaller than the fixed radius of a level.
    """

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        own = points[rows]
        self.rows, self.centre = rows, own.mean(axis=0)
        away = np.linalg.norm(own - self.centre, axis=1)
        self.radius, self.norm = float(away.max()) * (1 + 1e-9), float(np.linalg.norm(self.centre))
        self.children: list[Node] = []
        if len(rows) <= LEAF or self.radius == 0:
            return
        # Centres far apart from one another cover the points; each point goes to its nearest.
        nearest, place, start = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64), int(away.argmax())
        for number in range(FANOUT):
            gap = np.linalg.norm(own - own[start], axis=1)
            closer = gap < nearest
            nearest[closer], place[closer] = gap[closer], number
            start = int(nearest.argmax())
            if nearest[start] <= self.radius / 2:
                break
        parts = [rows[place == number] for number in range(FANOUT)]
        self.children = [Node(points, part) for part in parts if len(part)] if sum(map(bool, map(len, parts))) > 1 else []

    def bound(self, other: Node) -> float:
        """No inner product between points of the two nodes is greater."""
        return float(self.centre @ other.centre) + self.norm * other.radius + other.norm * self.radius + self.radius * other.radius


def top_scores(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the k best (score, id) by inner product; unused places score -inf."""
    scores, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
    norms = np.linalg.norm(queries, axis=1) * (1 + 1e-9)
    pairs = [(Node(queries, np.arange(len(queries))), Node(points, np.arange(len(points))))]
    while pairs:
        asked, node = pairs.pop()
        limit = asked.bound(node)
        if limit + 1e-9 * abs(limit) < scores[asked.rows, -1].min():
            continue
        if asked.children and (not node.children or asked.radius > node.radius):
            pairs += [(child, node) for child in asked.children]
        elif node.children:
            pairs += sorted(((asked, child) for child in node.children), key=lambda p: p[0].bound(p[1]))
        else:
            # One more bound for each query alone, then a single product for those left.
            centre = queries[asked.rows] @ node.centre
            rows = asked.rows[centre + norms[asked.rows] * node.radius + 1e-9 * np.abs(centre) >= scores[asked.rows, -1]]
            new = queries[rows] @ points[node.rows].T
            new[query_ids[rows][:, None] == ids[node.rows]] = -np.inf
            i, j = np.nonzero((new >= scores[rows, -1:]) & np.isfinite(new))
            for i, j in _best_of_each(i, j, new, ids[node.rows], k):
                row = rows[i]
                both, names = np.append(scores[row], new[i, j]), np.append(found[row], ids[node.rows[j]])
                order = np.lexsort((names, -both))[:k]
                scores[row], found[row] = both[order], names[order]
    return scores, found


def _best_of_each(i: np.ndarray, j: np.ndarray, new: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """Split hits (row i, column j), which are in order of i, into rows with their k best columns at most."""
    for hits in np.split(np.arange(len(i)), np.flatnonzero(np.diff(i)) + 1) if len(i) else []:
        row, columns = int(i[hits[0]]), j[hits]
        if len(columns) > k:
            columns = columns[np.lexsort((ids[columns], -new[row, columns]))[:k]]
        yield row, columns


def _search(k: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names=["query_id", "id", "score"])
        asked = left.column("id").to_numpy()
        scores, found = top_scores(matrix(left.column("vector")), asked, matrix(right.column("vector")), right.column("id").to_numpy(), k)
        used = np.isfinite(scores)
        return pa.table([pa.array(np.repeat(asked, used.sum(axis=1))), pa.array(found[used]), pa.array(scores[used])], names=["query_id", "id", "score"])

    return run
