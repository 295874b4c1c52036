"""Count earlier points within some radii of others, without comparing all pairs.

Points are bucketed into square cells whose side is the largest radius, so
every neighbour within it lies in the same or an adjacent cell. The points of a cell, and
those in and around it, are cut into bounded chunks, and each pair of chunks is counted by a kernel:

* The candidates lie in time order and are cut into runs. Those of the run a query falls
  into are compared with it one by one; the earlier runs count whole.
* For these, candidates are held in small cells with their number by run. Cells wholly inside
  the circle are added up, those wholly outside are skipped, and only points of cells on the edge are tested
  one by one. Queries near each other share this search, and many points at one place are tested once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlock.functions.geo import KM_PER_DEGREE
from gridlock.operators.blocks import NEIGHBOURS
from gridlock.session import cut_lineage

CHUNK = 524_288
#: The least number of candidates in a run, and the greatest number of runs.
RUN = 512
RUNS = 128
#: So many candidates or more are held in cells, which does not pay off for fewer.
GRID = 2048
PER_CELL = 2
#: Numbers that a table of cells and runs may hold.
TABLE = 1 << 24
#: Queries that share one search, on average.
TOGETHER = 64
#: A place with more points than this is tested once for all of them.
CROWD = 32
#: Cell sides by which a cell must clear the circle to be counted as one.
MARGIN = 1e-6
#: Distances computed in one step; few enough to stay in a core's cache.
PAIRS_AT_ONCE = 30_000


class Cells:
    """Points in small square cells, row by row, and how many points of each run (by default there is one) lie in them."""

    def __init__(self, lat: np.ndarray, lon: np.ndarray, run: int | None = None):
        n = len(lat)
        self.run = run or n
        runs = -(-n // self.run)
        self.south, self.west = lat.min(), lon.min()
        self.north, self.east = lat.max(), lon.max()
        self.side = max(np.ptp(lat), np.ptp(lon), 1e-9) * max(PER_CELL / n, runs / TABLE) ** 0.5
        row, col = self._cell(lat, lon)
        self.rows, self.columns = int(row.max()) + 1, int(col.max()) + 1
        cell = row * self.columns + col
        order = np.lexsort((lon, lat, cell))  # keeps the order in time at each place
        lat, lon = lat[order], lon[order]
        place = np.flatnonzero(np.append(True, (lat[1:] != lat[:-1]) | (lon[1:] != lon[:-1])))
        size = np.diff(np.append(place, n))
        new = np.flatnonzero(np.repeat(size <= CROWD, size) | np.isin(np.arange(n), place))
        self.lat, self.lon, self.rank, self.start = lat[new], lon[new], order[new], new
        self.crowded = np.diff(np.append(new, n)) > 1
        self.ranks = np.repeat(np.arange(len(new)), np.diff(np.append(new, n))) * (n + 1) + order
        cells = self.rows * self.columns
        self.first = np.searchsorted(cell[order[new]], np.arange(cells + 1))
        self.before = np.zeros((cells + 1, runs + 1), np.int32)
        self.before[1:, 1:] = np.bincount(cell * runs + np.arange(n) // self.run, minlength=cells * runs).reshape(cells, runs)
        for axis in (0, 1):
            np.cumsum(self.before, axis=axis, out=self.before)

    def _cell(self, lat: np.ndarray, lon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.floor((lat - self.south) / self.side).astype(np.int64), np.floor((lon - self.west) / self.side).astype(np.int64)

    def count(self, lat: np.ndarray, lon: np.ndarray, radius: float, runs: np.ndarray | None = None) -> np.ndarray:
        """Points of the first `runs` runs (by default of all) within `radius` of each query.

        For all queries of one square of cells, some cells of each row are wholly inside the circle and
        added up; only points of the few cells on the edge are tested one by one.
        """
        runs = np.full(len(lat), self.before.shape[1] - 1) if runs is None else runs
        up, right = (np.stack([low - at, at - high]) for at, low, high in ((lat, self.south, self.north), (lon, self.west, self.east)))
        near = np.hypot(up.max(axis=0).clip(0), right.max(axis=0).clip(0)) <= radius * (1 + 1e-9)
        whole = np.hypot(up.min(axis=0), right.min(axis=0)) < radius * (1 - 1e-9)
        out = np.where(whole, self.before[-1, runs], 0).astype(np.int64)
        order = np.flatnonzero(near & ~whole & (runs > 0))
        if not len(order):
            return out
        row, col = self._cell(lat, lon)
        area = (np.ptp(row[order]) + 1) * (np.ptp(col[order]) + 1)
        width = max(1, round((area * TOGETHER / len(order)) ** 0.5))
        row, col = row // width * width, col // width * width
        order = order[np.lexsort((runs[order], col[order], row[order]))]
        cuts = np.flatnonzero((np.diff(row[order]) != 0) | (np.diff(col[order]) != 0)) + 1
        apart, steps = _ring(radius / self.side, width)
        limit = _greatest_square(radius)
        for some in np.split(order, cuts):
            i, j = row[some[0]], col[some[0]]
            rows = slice(*np.searchsorted(apart, (-i, self.rows - i)))
            at = np.clip(j + steps[:, rows], 0, self.columns) + (apart[rows] + i) * self.columns
            out[some] = (self.before[at[2][:, None], runs[some]] - self.before[at[1][:, None], runs[some]]).sum(axis=0)
            ends = self.first[at]
            start, size = np.concatenate((ends[0], ends[2])), np.concatenate((ends[1] - ends[0], ends[3] - ends[2]))
            edge = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            crowded = self.crowded[edge]
            self._test(out, some, lat, lon, runs, edge[~crowded], limit)
            if crowded.any():
                self._test_crowded(out, some, lat, lon, runs, edge[crowded], limit)
        return out

    def _test(self, out: np.ndarray, some: np.ndarray, lat: np.ndarray, lon: np.ndarray, runs: np.ndarray, edge: np.ndarray, limit: float) -> None:
        """Add the points of `edge` near each query; both are taken in the order of time, so that later points are left out."""
        rank, edge = np.divmod(np.sort(self.rank[edge] * len(self.lat) + edge), len(self.lat))
        c_lat, c_lon = self.lat[edge], self.lon[edge]
        before = runs[some] * self.run
        ends = np.searchsorted(rank, before)
        a = 0
        while a < len(some):
            b = a + max(1, PAIRS_AT_ONCE // (ends[min(a + 8, len(some)) - 1] + 1))
            part, end = some[a:b], ends[a:b][-1]
            near = _away(lat[part][:, None], lon[part][:, None], c_lat[:end], c_lon[:end]) <= limit
            if ends[a] < end:
                near &= rank[:end] < before[a:b, None]
            out[part] += np.count_nonzero(near, axis=1)
            a = b

    def _test_crowded(self, out: np.ndarray, some: np.ndarray, lat: np.ndarray, lon: np.ndarray, runs: np.ndarray, edge: np.ndarray, limit: float) -> None:
        """The same for places with many points each."""
        step = max(1, PAIRS_AT_ONCE // len(edge))
        for part in (some[a : a + step] for a in range(0, len(some), step)):
            query, place = np.nonzero(_away(lat[part][:, None], lon[part][:, None], self.lat[edge], self.lon[edge]) <= limit)
            earlier = np.searchsorted(self.ranks, edge[place] * (self.before[-1, -1] + 1) + np.minimum(runs[part][query] * self.run, self.before[-1, -1])) - self.start[edge[place]]
            out[part] += np.bincount(query, earlier, minlength=len(part)).astype(np.int64)


def _ring(reach: float, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The cells that the edges of circles may cross, for circles of `reach` cell sides around all points of a square of `width` cells.

    Returns the rows, counted from the square's first, and for each row four columns: cells from the
    first to the second and from the third to the fourth may be on an edge; those between are inside every circle.
    """
    most = int(reach) + 2
    apart = np.arange(-most, width + most)
    # Closer calls than the margin are left to the points.
    inner = np.sqrt(np.maximum(max(reach - MARGIN, 0) ** 2 - np.maximum(apart + 1, width - apart) ** 2, 0))
    outer = np.sqrt(np.maximum((reach + MARGIN) ** 2 - np.maximum(0, np.maximum(apart - width, -apart - 1)) ** 2, 0))
    first, last = np.ceil(-outer - 1 - MARGIN), np.floor(outer + width + MARGIN) + 1
    begin, end = np.ceil(width - inner), np.floor(inner)
    inside = begin < end
    return apart, np.stack([first, np.where(inside, begin, first), np.where(inside, end, first), last]).astype(np.int64)


def _greatest_square(radius: float) -> float:
    """The greatest number whose square root is at most `radius`, so that squares can be compared with the same result."""
    square = radius * radius
    while np.sqrt(square) <= radius:
        square = np.nextafter(square, np.inf)
    while np.sqrt(square) > radius:
        square = np.nextafter(square, 0)
    return square


def _away(lat_a: np.ndarray, lon_a: np.ndarray, lat_b: np.ndarray, lon_b: np.ndarray) -> np.ndarray:
    """Squared distances."""
    up, right = lat_a - lat_b, lon_a - lon_b
    up *= up
    right *= right
    up += right
    return up


def count_before(lat: np.ndarray, lon: np.ndarray, first: np.ndarray, c_lat: np.ndarray, c_lon: np.ndarray, radii: list[float], tree: int = GRID) -> np.ndarray:
    """For each query, how many of the first `first` candidates lie within each radius (degrees)."""
    out = np.zeros((len(lat), len(radii)), np.int64)
    squares = [_greatest_square(radius) for radius in radii]
    held = len(c_lat) >= tree
    run = max(RUN, -(-len(c_lat) // RUNS))
    if held:
        cells = Cells(c_lat, c_lon, run)
        for k, radius in enumerate(radii):
            out[:, k] = cells.count(lat, lon, radius, first // run)
    order = np.argsort(first, kind="stable")
    number = first[order] // run
    for queries in np.split(order, np.flatnonzero(np.diff(number)) + 1):
        lo = int(first[queries[0]]) // run * run if held else 0
        queries = queries[first[queries] > lo]
        at = 0
        while at < len(queries):
            some = queries[at : at + max(1, PAIRS_AT_ONCE // (int(first[queries[-1]]) - lo))]
            hi = int(first[some[-1]])
            away = _away(lat[some][:, None], lon[some][:, None], c_lat[lo:hi], c_lon[lo:hi])
            if first[some[0]] < hi:
                away[np.arange(lo, hi) >= first[some][:, None]] = np.inf
            for k, square in enumerate(squares):
                out[some, k] += np.count_nonzero(away <= square, axis=1)
            at += len(some)
    return out


def _count_kernel(radii: list[float]):
    """Sort both sides by (t, tie); a candidate counts for a query when it comes strictly before it."""
    names = [f"n{i}" for i in range(len(radii))]

    def kernel(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or others.empty:
            return pd.DataFrame({name: pd.Series([], dtype="int64") for name in ["id", *names]})
        t, tie = (np.concatenate([queries[c].to_numpy(), others[c].to_numpy()]) for c in ("t", "tie"))
        is_other = np.arange(len(t)) >= len(queries)
        order = np.lexsort((is_other, tie, t))
        first = np.empty(len(t), np.int64)
        first[order] = np.cumsum(is_other[order])
        others = others.iloc[order[is_other[order]] - len(queries)]
        counts = count_before(queries["lat"].to_numpy(), queries["lon"].to_numpy(), first[: len(queries)], others["lat"].to_numpy(), others["lon"].to_numpy(), radii)
        return pd.DataFrame({"id": queries["id"].to_numpy()} | dict(zip(names, counts.T)))

    return kernel


def _counts(queries: DataFrame, others: DataFrame, radii_km: dict[str, float]) -> DataFrame:
    """(id, <name>...) summed over the chunks around each cell; both sides hold id, t, tie, lat, lon."""
    radii = [r / KM_PER_DEGREE for r in radii_km.values()]
    columns = ["id", "t", "tie", "lat", "lon"]
    cell = lambda c: F.floor(F.col(c) / F.lit(max(radii))).cast("long")
    in_cells = lambda df: cut_lineage(df.select(*columns)).withColumns({"_x": cell("lat"), "_y": cell("lon")})
    left = in_cells(queries)
    right = left if others is queries else in_cells(others)
    # Either side may be the one that goes to all adjacent cells. A table on its own is searched once for each
    # query; apart from that, the history is the larger side and goes to one place only.
    alone = lambda df: df
    spread_left, spread_right = (alone, _around) if others is queries else (_around, alone)

    def chunks(rows: DataFrame, spread, name: str) -> DataFrame:
        """One row for each cell: into how many chunks the points that go there are cut."""
        sizes = spread(rows.groupBy("_x", "_y").agg(F.count("*").alias("_n"))).groupBy("_x", "_y").agg(F.sum("_n").alias("_n"))
        return sizes.select("_x", "_y", F.ceil(F.col("_n") / F.lit(CHUNK)).cast("int").alias(name))

    cut = cut_lineage(chunks(left, spread_left, "_queries").join(chunks(right, spread_right, "_others"), ["_x", "_y"]))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    key = ["_x", "_y", "_q", "_o"]
    renamed = lambda names: [F.col(n).alias(n) for n in names]  # both sides may be the same rows
    asking = spread_left(left).join(cut, ["_x", "_y"]).withColumn("_q", own("_queries")).withColumn("_o", every("_others")).select(*renamed(key + columns))
    around = spread_right(right).join(cut, ["_x", "_y"]).withColumn("_o", own("_others")).withColumn("_q", every("_queries")).select(*renamed(key + columns[1:]))
    names = [f"n{i}" for i in range(len(radii))]
    found = asking.groupBy(*key).cogroup(around.groupBy(*key)).applyInPandas(_count_kernel(radii), "id long, " + ", ".join(f"{n} long" for n in names))
    return found.groupBy("id").agg(*[F.sum(n).cast("long").alias(name) for n, name in zip(names, radii_km)])


def _around(rows: DataFrame) -> DataFrame:
    """Each row once for its own cell and once for each adjacent one."""
    steps = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in NEIGHBOURS])
    return rows.withColumn("_step", F.explode(steps)).withColumns({"_x": F.col("_x") + F.col("_step.x"), "_y": F.col("_y") + F.col("_step.y")}).drop("_step")


def earlier_neighbour_counts(points: DataFrame, radii_km: dict[str, float]) -> DataFrame:
    """For each point, the number of points earlier in (t, id) order within each radius.

    `points` has columns id, t (long), lat, lon, all non-null. Distance is
    planar in degrees; within r km means distance <= r / 111. Returns (id, <name>...) for every point.
    """
    rows = points.select("id", "t", F.col("id").alias("tie"), "lat", "lon")
    return _counts(rows, rows, radii_km)


def neighbour_counts_before(probes: DataFrame, history: DataFrame, radii_km: dict[str, float]) -> DataFrame:
    """For each probe (pid, t, lat, lon), history points (t, lat, lon) strictly before t within each radius.

    Returns (pid, <name>...); probes without history near them may be absent.
    """
    rows = lambda df, id: df.select(id.alias("id"), F.unix_micros("t").alias("t"), F.lit(0).cast("long").alias("tie"), "lat", "lon")
    return _counts(rows(probes, F.col("pid")), rows(history, F.monotonically_increasing_id()), radii_km).withColumnRenamed("id", "pid")
