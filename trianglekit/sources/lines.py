"""Preparation of edge-list lines before parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trianglekit.functions.text import BOM, drop_leading_bom


def remove_first_line_bom(lines: DataFrame) -> DataFrame:
    """Remove a U+FEFF that opens the first line (lowest ``line_no``) of a path.

    Only lines that start with U+FEFF need to know whether they are first, so the
    bulk of the lines passes through untouched and only those few are joined with
    the per-path first line number (a small partial aggregate).
    """
    starts = F.col("value").startswith(BOM)
    plain = lines.where(~starts)
    marked = lines.where(starts)
    firsts = lines.groupBy("path").agg(F.min("line_no").alias("_first_no"))
    fixed = (
        marked.join(firsts, "path", "left")
        .withColumn(
            "value",
            F.when(F.col("line_no") == F.col("_first_no"), drop_leading_bom("value"))
            .otherwise(F.col("value")),
        )
        .drop("_first_no")
    )
    return plain.unionByName(fixed.select(*lines.columns))
