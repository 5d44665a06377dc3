"""Reading edge-list text files.

Lines are read with ``spark.read.text``: gzip is decompressed, a UTF-8
byte-order mark is dropped, and LF, CRLF and CR all end a line.  A file is
split across tasks when its codec allows.

A graph is identified by the argument as typed: a file, a directory (all
files under it, at any depth) or a glob.  For many plain files a single scan reads them all,
and each line is tagged by joining its file's URI (``_metadata.file_path``)
to a small table of (URI, argument) pairs; Spark broadcasts that table when
it is small enough and shuffles otherwise.  Directories and globs keep one scan
each, tagged with a literal.  Arguments are deduplicated, so a path given twice
is read once.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GLOB_CHARS = set("*?[{")


def _check(paths: Sequence[str] | str) -> list[str]:
    if isinstance(paths, str):
        raise TypeError("pass a list of paths; a single string is not split on commas")
    unique = list(dict.fromkeys(paths))
    if not unique:
        raise ValueError("no edge-list paths given")
    for p in unique:
        name = posixpath.basename(p.rstrip("/"))
        if name.startswith(("_", ".")):
            # Hadoop input formats skip such names silently; refuse instead of reading nothing.
            raise ValueError(f"edge-list path {p!r} names a hidden file (leading '_' or '.')")
    return unique


def _lines(spark: SparkSession, paths: str | list[str], recursive: bool = False) -> DataFrame:
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    return reader.text(paths).select(F.col("_metadata.file_path").alias("path"), "value")


def scan_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """``path, value``: the lines of one edge-list file, directory or glob."""
    arg = _check([path])[0]
    return _lines(spark, arg, recursive=not GLOB_CHARS & set(arg))


def scan_edge_lists_merged(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``path, value``: the lines of many inputs as one bag, in one scan.

    Directories are read recursively; globs are read in a scan of their own.
    """
    args = _check(paths)
    plain = [a for a in args if not GLOB_CHARS & set(a)]
    scans = [_lines(spark, plain, recursive=True)] if plain else []
    scans += [_lines(spark, a) for a in args if GLOB_CHARS & set(a)]
    result = scans[0]
    for more in scans[1:]:
        result = result.unionByName(more)
    return result


def _qualified(spark: SparkSession, path: str) -> tuple[str, str, bool]:
    """The qualified path to read, the URI Spark reports for it, and whether it is a plain file."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    qualified = fs.makeQualified(hadoop_path)
    if not fs.exists(qualified):
        return qualified.toString(), qualified.toString(), False
    status = fs.getFileStatus(qualified)
    if not status.isFile():
        return qualified.toString(), qualified.toString(), False
    # Scans report a URI without an empty authority: file:/x, not file:///x.
    uri = re.sub(r"^([A-Za-z][A-Za-z0-9+.-]*):///", r"\1:/", status.getPath().toUri().toString())
    return qualified.toString(), uri, True


def scan_edge_lists_tagged(spark: SparkSession, paths: Sequence[str], tag: str = "graph_id") -> DataFrame:
    """``graph_id, path, value``: the lines of every input, tagged with the argument naming them.

    Two spellings of one file are two graphs; a directory and a file inside it
    are two graphs that share lines.
    """
    args = _check(paths)
    plain: list[tuple[str, str, str]] = []
    scans: list[DataFrame] = []
    for arg in args:
        if GLOB_CHARS & set(arg):
            scans.append(_lines(spark, arg).select(F.lit(arg).alias(tag), "path", "value"))
            continue
        location, uri, is_file = _qualified(spark, arg)
        if is_file:
            plain.append((location, uri, arg))
        else:
            scans.append(_lines(spark, arg, recursive=True).select(F.lit(arg).alias(tag), "path", "value"))
    if plain:
        names = spark.createDataFrame([(uri, arg) for _, uri, arg in plain], f"path string, {tag} string")
        files = list(dict.fromkeys(location for location, _, _ in plain))
        scans.append(_lines(spark, files).join(names, "path").select(tag, "path", "value"))
    result = scans[0]
    for more in scans[1:]:
        result = result.unionByName(more)
    return result
