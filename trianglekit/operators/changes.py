"""What changed edges do to the triangles of a graph.

An edge has a value before and after a change, null where it isn't in the graph.  Every
triangle that appears, goes or changes has a changed edge, so only the neighbours of changed
edges are looked at: for each such edge those of its end with fewer neighbours, which are
then looked up among the neighbours of the other end.  The rest of the graph isn't joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trianglekit.operators.triangles import sorted_triple, materialize


def changed_triangles(changed: DataFrame, edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, a, b, c, before, after``: the triangles with a changed edge that existed before or exist now.

    ``changed`` and ``edges`` have ``*by, u, v, before, after``; the edges include the changed ones and all
    others at their ends.  A triangle has the largest value of its edges, or null if one is missing.
    """
    both = lambda frame: frame.select(*by, F.inline(F.array(
        F.struct(F.col("u").alias("x"), F.col("v").alias("y")), F.struct(F.col("v").alias("x"), F.col("u").alias("y")))), "before", "after")
    ends = both(changed).select(*by, "x").distinct()
    near = materialize(both(edges).join(ends, [*by, "x"], "left_semi"))
    degrees = near.groupBy(*by, "x").agg(F.count(F.lit(1)).alias("degree"))
    at_end = lambda name: degrees.select(*by, F.col("x").alias(name), F.col("degree").alias(f"_{name}"))
    fewer = F.col("_u") <= F.col("_v")
    sides = changed.join(at_end("u"), [*by, "u"]).join(at_end("v"), [*by, "v"]).select(
        *by, F.when(fewer, F.col("u")).otherwise(F.col("v")).alias("x"), F.when(fewer, F.col("v")).otherwise(F.col("u")).alias("z"),
        F.struct("before", "after").alias("_xz"))
    third = near.select(*by, "x", "y", F.struct("before", "after").alias("_xy"))
    paths = sides.join(third, [*by, "x"]).where(F.col("y") != F.col("z"))
    closed = paths.join(near.select(*by, F.col("x").alias("z"), "y", F.struct("before", "after").alias("_yz")), [*by, "z", "y"])

    def value(when: str):
        parts = [F.col(f"{edge}.{when}") for edge in ("_xz", "_xy", "_yz")]
        present = parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull()
        return F.when(present, F.greatest(*parts)).alias(when)

    found = closed.select(*by, *sorted_triple("x", "y", "z"), value("before"), value("after"))
    # A triangle with several changed edges is met from each of them.
    return found.where("before is not null or after is not null").dropDuplicates([*by, "a", "b", "c"])
