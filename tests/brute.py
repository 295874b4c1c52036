"""Small brute-force implementations used to check the distributed jobs."""

from __future__ import annotations

import numpy as np

EARTH_RADIUS_M = 6_371_008.8


def haversine_matrix(lat_a, lon_a, lat_b, lon_b):
    p1, p2 = np.radians(lat_a)[:, None], np.radians(lat_b)[None, :]
    dphi = p2 - p1
    dl = np.radians(lon_b)[None, :] - np.radians(lon_a)[:, None]
    a = np.sin(dphi / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1.0, np.sqrt(a)))


def dbscan_labels(ids, lat, lon, eps_m, min_samples):
    """Labels = least core id per cluster; border takes the least neighbouring label; noise -1."""
    ids = np.asarray(ids)
    n = len(ids)
    neigh = []
    for i in range(0, n, 512):
        d = haversine_matrix(lat[i : i + 512], lon[i : i + 512], lat, lon)
        neigh.extend([np.nonzero(row <= eps_m)[0] for row in d])
    core = np.array([len(x) >= min_samples for x in neigh])
    comp = -np.ones(n, dtype=np.int64)
    for s in range(n):
        if not core[s] or comp[s] >= 0:
            continue
        stack, members = [s], []
        comp[s] = s
        while stack:
            u = stack.pop()
            members.append(u)
            for v in neigh[u]:
                if core[v] and comp[v] < 0:
                    comp[v] = s
                    stack.append(v)
    label_of_comp = {}
    for i in range(n):
        if core[i]:
            label_of_comp[comp[i]] = min(label_of_comp.get(comp[i], ids[i]), ids[i])
    out = np.full(n, -1, dtype=np.int64)
    for i in range(n):
        if core[i]:
            out[i] = label_of_comp[comp[i]]
        else:
            labs = [label_of_comp[comp[j]] for j in neigh[i] if core[j]]
            if labs:
                out[i] = min(labs)
    return out


def hdbscan_labels(ids, lat, lon, min_cluster_size, min_samples):
    """Variable-density clusters by their definition: cut the full distance matrix at each distance, from the longest down."""
    ids, n = np.asarray(ids), len(ids)
    away = haversine_matrix(lat, lon, lat, lon)
    away[np.equal.outer(lat, lat) & np.equal.outer(lon, lon)] = 0.0
    if n < min_samples:
        return np.full(n, -1)
    core = np.sort(away, axis=1)[:, min_samples - 1]
    reach = np.maximum(np.maximum(away, core[:, None]), core)

    def parts(rows, limit):
        """Groups of rows linked by distances below `limit`."""
        rest, out = set(rows), []
        while rest:
            stack = [rest.pop()]
            group = list(stack)
            while stack:
                near = [j for j in rest if reach[stack[-1], j] < limit]
                stack.pop()
                stack += near
                group += near
                rest -= set(near)
            out.append(sorted(group))
        return out

    def longest(rows):
        """The longest edge of the group's spanning tree: the distance at which it first falls apart."""
        best, seen = reach[rows[0]][rows].copy(), np.zeros(len(rows), bool)
        seen[0], top = True, 0.0
        for _ in range(len(rows) - 1):
            best[seen] = np.inf
            k = int(best.argmin())
            top = max(top, best[k])
            seen[k] = True
            best = np.minimum(best, reach[rows[k]][rows])
        return top

    def solve(rows, birth, root=False):
        """The most stability in this cluster, and the clusters that reach it; the root is none itself."""
        born, stability, left = 1 / birth if birth else np.inf, 0.0, rows
        while True:
            limit = longest(left)
            density = 1 / limit if limit else np.inf
            large = [p for p in parts(left, limit) if len(p) >= min_cluster_size] if limit else []
            if len(large) != 1:
                stability += len(left) * (density - born) if born < np.inf else 0.0
                inner = [solve(p, limit) for p in large]
                total = sum(value for value, _ in inner)
                if stability >= total and not root:
                    return stability, [rows]
                return total, [c for _, clusters in inner for c in clusters]
            stability += (len(left) - len(large[0])) * (density - born)
            left = large[0]

    labels = np.full(n, -1)
    for rows in solve(list(range(n)), np.inf, root=True)[1] if n >= min_cluster_size else []:
        labels[rows] = ids[rows].min()
    return labels
