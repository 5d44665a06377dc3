"""Small builders and brute-force references shared by the tests."""

from __future__ import annotations

import itertools


def lines_frame(spark, graphs: dict[str, list[str]]):
    """``line_id, path, line_no, value`` rows for named edge lists."""
    rows = []
    for path, lines in graphs.items():
        for no, value in enumerate(lines, start=1):
            rows.append((len(rows), path, no, value))
    return spark.createDataFrame(rows, "line_id bigint, path string, line_no bigint, value string")


def edges_frame(spark, pairs, by_value=None):
    """``[graph_id,] src, dst`` rows."""
    if by_value is None:
        return spark.createDataFrame(list(pairs), "src string, dst string")
    return spark.createDataFrame([(by_value, s, d) for s, d in pairs], "graph_id string, src string, dst string")


def clean(pairs):
    """Clean edge set of raw (src, dst) pairs."""
    return {(min(s, d), max(s, d)) for s, d in pairs if s is not None and d is not None and s != d}


def brute_triangles(edges):
    """All triangles a < b < c of a clean edge set, by checking every triple."""
    es = set(edges)
    verts = sorted({v for e in es for v in e})
    return {
        (a, b, c)
        for a, b, c in itertools.combinations(verts, 3)
        if (a, b) in es and (a, c) in es and (b, c) in es
    }


def brute_truss(edges):
    """Truss number of every edge by repeated peeling over Python sets."""
    alive = set(edges)
    result = {}
    k = 3
    while alive:
        tri = brute_triangles(alive)
        support = {e: 0 for e in alive}
        for a, b, c in tri:
            for e in ((a, b), (a, c), (b, c)):
                support[e] += 1
        weak = {e for e, s in support.items() if s < k - 2}
        if not weak:
            k += 1
            continue
        for e in weak:
            result[e] = k - 1
        alive -= weak
    return result


def brute_components(tri):
    """Smallest triangle of each triangle's edge-sharing community."""
    tri = sorted(tri)
    parent = {t: t for t in tri}

    def find(t):
        while parent[t] != t:
            parent[t] = parent[parent[t]]
            t = parent[t]
        return t

    by_edge = {}
    for t in tri:
        a, b, c = t
        for e in ((a, b), (a, c), (b, c)):
            by_edge.setdefault(e, []).append(t)
    for ts in by_edge.values():
        for t in ts[1:]:
            ra, rb = find(ts[0]), find(t)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {t: find(t) for t in tri}
