"""Edge-list lines to raw edges.

A line is stripped at both ends, then split on commas: field 1 is ``src``,
field 2 is ``dst``, exactly as written.  A stripped line without a comma (a blank
line included) is malformed.  Headers and comments are data like any other line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trianglekit.functions.text import split_line, strip_line

ON_MALFORMED = ("error", "drop")


def _parts() -> Column:
    return split_line(strip_line(F.col("value")))


def _location(lines: DataFrame) -> Column:
    cols = set(lines.columns)
    where = []
    if "path" in cols:
        where.append(F.coalesce(F.col("path"), F.lit("?")))
    if "line_no" in cols:
        where.append(F.coalesce(F.col("line_no").cast("string"), F.lit("?")))
    return F.concat_ws(": ", F.concat_ws(":", *where), F.col("value")) if where else F.col("value")


def parse_edges(lines: DataFrame, on_malformed: str = "error") -> DataFrame:
    """Turn lines (a ``value`` column) into raw edges ``src, dst``.

    All other columns of ``lines`` are kept and ``value`` is dropped.  With
    ``on_malformed="error"`` the first malformed line met fails the job, naming
    its path and line number and quoting it; with ``"drop"`` malformed lines are skipped.  The
    check lives inside ``src`` itself, so column pruning cannot remove it.

    Commas are never stripped, so a line is well formed exactly when its raw
    value contains a comma.  The split line is produced by a one-row ``inline``
    (a generator, which the optimizer does not inline into later expressions),
    so stripping and splitting run once per line however many later filters
    and projections read ``src`` and ``dst``.
    """
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}, not {on_malformed!r}")
    well_formed = F.col("value").contains(",")
    keep = [c for c in lines.columns if c != "value"]
    if on_malformed == "drop":
        lines = lines.where(well_formed)
    split = lines.select(*keep, "value", F.inline(F.array(F.struct(_parts().alias("_parts")))))
    if on_malformed == "drop":
        src = F.get("_parts", 0)
    else:
        message = F.concat(F.lit("malformed edge-list line (no comma) at "), _location(lines))
        src = F.when(well_formed, F.get("_parts", 0)).otherwise(F.raise_error(message))
    return split.select(*keep, src.alias("src"), F.get("_parts", 1).alias("dst"))


def malformed_reason(value: Column | str = "value") -> Column:
    """``'blank'`` or ``'no_comma'`` for a malformed line, null for a well-formed one."""
    col = F.col(value) if isinstance(value, str) else value
    return (
        F.when(col.contains(","), F.lit(None).cast("string"))
        .when(strip_line(col) == "", F.lit("blank"))
        .otherwise(F.lit("no_comma"))
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The malformed lines of ``lines`` with a ``reason`` column."""
    return lines.withColumn("reason", malformed_reason("value")).where(F.col("reason").isNotNull())
