"""Connected components, and communities of triangles that share edges.

Components are found by contraction, after Bögeholz, Brand and Todor, *In-database connected
component analysis* (ICDE 2020).  In every round each node joins the first of its neighbours and
itself, in an order that is shuffled anew, and links within a merged node vanish.  At least a quarter
of the nodes goes each time on average, so all rounds together cost a few times the first one, also
for a chain of millions of triangles.  The last few links are joined at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trianglekit.operators import spread
from trianglekit.operators.spread import spread_join
from trianglekit.operators.triangles import materialize, triangle_edge_rows

#: So few links are left to one task, when rounds over all tasks have merged the rest.
FEW = 200_000


def _merged_nodes(links: DataFrame, turn: int) -> DataFrame:
    """``node, into, n``: what each node of ``links`` joins, and how many links it has."""
    both = links.select("x", "y").unionByName(links.select(F.col("y").alias("x"), F.col("x").alias("y")))
    place = lambda node: F.struct(F.xxhash64(F.lit(turn), node).alias("place"), F.col(node).alias("node"))
    first = both.groupBy("x").agg(F.min(place("y")).alias("first"), F.count(F.lit(1)).alias("n"))
    return first.select(F.col("x").alias("node"), F.least("first", place("x"))["node"].alias("into"), "n")


def _contracted(links: DataFrame, merged: DataFrame) -> DataFrame:
    for end in "xy":
        ends = merged.select(F.col("node").alias(end), F.col("into").alias(f"_{end}"), F.col("n").alias(f"_n{end}"))
        links = spread_join(links, ends, [end], F.col(f"_n{end}") > spread.MANY).drop(end, f"_n{end}")
    return links.where(F.col("_x") != F.col("_y")).select(F.least("_x", "_y").alias("x"), F.greatest("_x", "_y").alias("y")).distinct()


def _joined_at_once(links: DataFrame) -> DataFrame:
    """``node, into`` for the nodes of at most ``FEW`` links, each with one node of its component."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        above = {}

        def top(node):
            while (up := above.setdefault(node, node)) != node:
                above[node] = above[up]
                node = up
            return node

        for batch in batches:
            for x, y in zip(batch["x"], batch["y"]):
                above[top(x)] = top(y)
        nodes = list(above)
        yield type(batch)({"node": nodes, "into": [top(node) for node in nodes]})

    kind = links.schema["x"].dataType.simpleString()
    return links.coalesce(1).mapInPandas(run, f"node {kind}, into {kind}")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: for every node on a link, the smallest node id of its component.

    ``links`` has columns ``x, y`` of comparable node ids.
    """
    links = materialize(links.where(F.col("x") != F.col("y")).select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct())
    rounds, left = [], FEW + 1
    while left > FEW or not rounds:
        rounds.append(materialize(_merged_nodes(links, len(rounds))))
        links = materialize(_contracted(links, rounds[-1]))
        left = links.count()
    found = _joined_at_once(links) if left else None
    while rounds:
        merged = rounds.pop().select("node", "into")
        if found is not None:
            # A node that lost its last link in a round is in no later one.
            ends = merged.groupBy("into").agg(F.count(F.lit(1)).alias("_n")).join(
                found.select(F.col("node").alias("into"), F.col("into").alias("_end")), "into", "left")
            merged = spread_join(merged, ends, ["into"], F.col("_n") > spread.MANY).select(
                "node", F.coalesce("_end", "into").alias("into"))
        found = materialize(merged)
    smallest = found.groupBy("into").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("_n"))
    return spread_join(found, smallest, ["into"], F.col("_n") > spread.MANY).select("node", "component")


def triangle_components(tri: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, a, b, c, comp_a, comp_b, comp_c``: each triangle with the smallest
    triangle of its community (triangles linked through shared edges).

    The nodes are the triangles' edges, numbered once; each triangle links its
    three edges, and components of edges are components of triangles.
    """
    tri = materialize(tri.select(*by, "a", "b", "c"))
    sides = triangle_edge_rows(tri, by)
    ids = materialize(sides.select(*by, "u", "v").distinct().withColumn("_id", F.monotonically_increasing_id()))
    tagged = sides.join(ids, [*by, "u", "v"])
    first = tagged.groupBy(*by, "a", "b", "c").agg(F.min("_id").alias("x"))
    links = tagged.join(first, [*by, "a", "b", "c"]).select("x", F.col("_id").alias("y"))
    comp = connected_components(links)
    tri_comp = first.join(comp, first["x"] == comp["node"]).select(*by, "a", "b", "c", "component")
    smallest = tri_comp.groupBy("component").agg(
        F.min(F.struct("a", "b", "c")).alias("_s")
    )
    return tri_comp.join(smallest, "component").select(
        *by, "a", "b", "c",
        F.col("_s.a").alias("comp_a"), F.col("_s.b").alias("comp_b"), F.col("_s.c").alias("comp_c"),
    )
