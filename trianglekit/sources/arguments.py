"""Resolution of job arguments against the file listing.

A job argument is a file path or, when it ends in ``/``, a directory whose files
(at any depth) it names.  Arguments keep their identity as typed: two spellings
of one file, or a directory and a file inside it, are different arguments.

Resolution is an equi-join: every listed path is expanded into the keys that name
it (the path itself and each of its ``/``-terminated prefixes), so arguments match
paths without a non-equi join, and the expansion grows with the listing only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trianglekit.operators import spread
from trianglekit.operators.spread import spread_join


def path_keys(files: DataFrame) -> DataFrame:
    """``path, key``: every argument string that names ``path``.

    Keys are the path itself and every prefix of it that ends in ``/``.
    """
    parts = F.split(F.col("path"), "/", -1)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
    )
    dirs = F.when(F.size(parts) > 1, prefixes).otherwise(F.array().cast("array<string>"))
    keys = F.array_union(F.array(F.col("path")), dirs)
    return files.select("path", F.explode(keys).alias("key"))


def resolve(args: DataFrame, files: DataFrame, arg_col: str = "arg") -> DataFrame:
    """Pair each argument row with every listed path it names.

    Returns the columns of ``args`` plus ``path``.  Arguments that name nothing
    have no row (see :func:`missing`).
    """
    keys = path_keys(files.select("path"))
    return args.join(keys, args[arg_col] == keys["key"], "inner").drop("key")


def missing(args: DataFrame, files: DataFrame, arg_col: str = "arg") -> DataFrame:
    """The rows of ``args`` whose argument names no listed file or directory."""
    keys = path_keys(files.select("path")).select(F.col("key").alias(arg_col)).distinct()
    return args.join(keys, arg_col, "left_anti")


def argument_lines(args: DataFrame, files: DataFrame, lines: DataFrame,
                   arg_col: str = "arg") -> DataFrame:
    """The lines each argument names, with the columns of ``args`` attached.

    A line appears once per argument row naming it; callers deduplicate edges.
    The lines of a large file are spread over many tasks.
    """
    sizes = lines.groupBy("path").agg(F.count(F.lit(1)).alias("_n"))
    named = resolve(args, files, arg_col).join(sizes, "path")
    return spread_join(lines, named, ["path"], F.col("_n") > spread.MANY).drop("_n")
