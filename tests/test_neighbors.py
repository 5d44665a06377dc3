"""Common-neighbour pairs and link suggestions against brute force, hubs included."""

import itertools
import random
import re

import pytest

from trianglekit.operators.edges import clean_edges
from trianglekit.plans.closure import wedge_features
from trianglekit.plans.feed import link_suggestions

from helpers import clean


def hub_graph_rows(seed):
    """Two graphs: random edges plus two hubs sharing most spokes, a fan and odd rows."""
    rng = random.Random(seed)
    rows = []
    for g in ("g1", "g2"):
        labels = [str(i) for i in range(30)] + ["10", "9", "a", "A", " a", ""]
        for _ in range(60):
            rows.append((g, rng.choice(labels), rng.choice(labels)))
        for spoke in range(40):
            rows.append((g, "H1", f"s{spoke}"))
            if spoke % 3:
                rows.append((g, f"s{spoke}", "H2"))
            rows.append((g, f"s{spoke}", f"s{spoke + 1}"))
        rows.append((g, "H1", "H1"))
        rows.append((g, None, "H2"))
        rows.append((g, "s3", "H1"))
    return rows


def brute_common(edges):
    """``{(x, y): n}`` for unconnected pairs x < y with at least one common neighbour."""
    adj = {}
    for u, v in edges:
        adj.setdefault(u, set()).add(v)
        adj.setdefault(v, set()).add(u)
    out = {}
    for x, y in itertools.combinations(sorted(adj), 2):
        if y in adj[x]:
            continue
        n = len(adj[x] & adj[y])
        if n:
            out[(x, y)] = n
    return out


@pytest.fixture(scope="module", params=[3, 4])
def hub_graph(request, spark):
    rows = hub_graph_rows(request.param)
    raw = spark.createDataFrame(rows, "graph_id string, src string, dst string")
    expected = {g: brute_common(clean((s, d) for gg, s, d in rows if gg == g)) for g in ("g1", "g2")}
    return clean_edges(raw, ["graph_id"]), expected


def _as_dict(df):
    return {(r.graph_id, r.x, r.y): r.n_common for r in df.collect()}


def test_link_suggestions_match_brute_force(hub_graph):
    edges, expected = hub_graph
    got = {(r.graph_id, r.x, r.rank): (r.y, r.n_common)
           for r in link_suggestions(edges, ["graph_id"], k=10).collect()}
    want = {}
    for g, pairs in expected.items():
        per_vertex = {}
        for (x, y), n in pairs.items():
            per_vertex.setdefault(x, []).append((y, n))
            per_vertex.setdefault(y, []).append((x, n))
        for x, cands in per_vertex.items():
            for rank, (y, n) in enumerate(sorted(cands, key=lambda c: (-c[1], c[0]))[:10], start=1):
                want[(g, x, rank)] = (y, n)
    assert got == want


def test_pairs_are_counted_where_their_end_is(hub_graph):
    edges, _ = hub_graph
    for found in (link_suggestions(edges, ["graph_id"]), wedge_features(edges, ["graph_id"])):
        plan = found._jdf.queryExecution().executedPlan().toString()
        dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
        assert dealt and not [keys for keys in dealt if re.search(r"\bx#.*\by#", keys)]
