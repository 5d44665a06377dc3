"""Cleaning raw edges into simple undirected graphs.

Clean edges drop rows with a null endpoint and self-loops, put the smaller label
first (labels compare as strings by code point, so ``"10" < "9"``) and keep each
``(u, v)`` once per graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_endpoints(raw: DataFrame) -> DataFrame:
    """Drop edges with a null ``src`` or ``dst``."""
    return raw.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def drop_self_loops(raw: DataFrame) -> DataFrame:
    """Drop edges from a vertex to itself (rows with a null endpoint go too)."""
    return raw.where(F.col("src") != F.col("dst"))


def orient_edges(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, u, v`` with ``u`` the smaller and ``v`` the larger label.

    Null endpoints must be removed first: ``least`` and ``greatest`` skip nulls.
    """
    return raw.select(
        *by,
        F.least("src", "dst").alias("u"),
        F.greatest("src", "dst").alias("v"),
    )


def distinct_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each ``(u, v)`` once per graph (a partial-then-final aggregate)."""
    return edges.select(*by, "u", "v").distinct()


def clean_edges(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Raw ``src, dst`` edges to the clean edges ``*by, u, v`` of a simple graph."""
    for col in by:
        if col not in raw.columns:
            raise ValueError(f"scope column {col!r} is not a column of the edges")
    return distinct_edges(orient_edges(drop_self_loops(drop_null_endpoints(raw)), by), by)


def symmetric_edges(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct edges in both directions; a self-loop ``x,x`` gives ``(x, x)`` once."""
    both = F.array(
        F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return (
        drop_null_endpoints(raw)
        .select(*by, F.inline(both))
        .distinct()
    )


def union_graphs(frames: Sequence[DataFrame], by: Sequence[str] = ("graph_id",)) -> DataFrame:
    """Set union of tagged clean edge tables: one row per graph and edge."""
    if not frames:
        raise ValueError("union_graphs needs at least one edge table")
    cols = [*by, "u", "v"]
    out = frames[0].select(*cols)
    for frame in frames[1:]:
        out = out.unionByName(frame.select(*cols))
    return out.distinct()


def vertices(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, vertex``: each endpoint of a clean edge once."""
    ends = edges.select(*by, F.col("u").alias("vertex")).unionByName(
        edges.select(*by, F.col("v").alias("vertex"))
    )
    return ends.distinct()
