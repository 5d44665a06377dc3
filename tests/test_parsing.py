"""Turning edge-list lines into edges: stripping, splitting, malformed lines."""

import pytest
from pyspark.errors import PySparkException

from trianglekit.functions.text import STRIP_CHAR_LIST
from trianglekit.operators.edges import clean_edges, symmetric_edges
from trianglekit.operators.parse import malformed_lines, parse_edges
from trianglekit.sources.lines import remove_first_line_bom

from helpers import lines_frame

CASES = [
    ("9,10", ("10", "9")),
    ("a,A", ("A", "a")),
    ("\tA,B \r", ("A", "B")),
    ("A, B", (" B", "A")),
    ("A,B,7", ("A", "B")),
    ("A,", ("", "A")),
    ("src,dst", ("dst", "src")),
    ("　x,y ", ("x", "y")),
    ("\x1cp,q\x1f", ("p", "q")),
    ("01,1", ("01", "1")),
]


def test_line_edges_clean_as_strings(spark):
    lines = lines_frame(spark, {"f": [v for v, _ in CASES]})
    raw = parse_edges(lines, "drop")
    got = {(r["u"], r["v"]) for r in clean_edges(raw.select("src", "dst")).collect()}
    assert got == {e for _, e in CASES}


def test_inner_spaces_and_empty_fields_are_kept(spark):
    lines = lines_frame(spark, {"f": [" A , B ", ",", ",B"]})
    got = sorted((r["src"], r["dst"]) for r in parse_edges(lines, "drop").collect())
    assert got == [("", ""), ("", "B"), ("A ", " B")]


def test_strip_set_is_exactly_python_whitespace():
    assert sorted(STRIP_CHAR_LIST) == sorted(chr(i) for i in range(0x110000) if chr(i).isspace())


def test_malformed_lines_fail_naming_the_line(spark):
    lines = lines_frame(spark, {"edges/x.txt": ["A,B", "no comma here", "B,C"]})
    with pytest.raises(PySparkException, match="edges/x.txt:2"):
        parse_edges(lines, "error").collect()


def test_malformed_lines_are_dropped_or_quarantined(spark):
    lines = lines_frame(spark, {"f": ["A,B", "", "   ", "word", ",", "B,C"]})
    assert parse_edges(lines, "drop").count() == 3
    reasons = sorted((r["line_no"], r["reason"]) for r in malformed_lines(lines).collect())
    assert reasons == [(2, "blank"), (3, "blank"), (4, "no_comma")]


def test_bom_is_removed_from_the_first_line_only(spark):
    lines = lines_frame(spark, {"f": ["﻿A,B", "﻿C,D"]})
    values = [r["value"] for r in remove_first_line_bom(lines).orderBy("line_no").collect()]
    assert values == ["A,B", "﻿C,D"]


def test_null_endpoints_are_dropped_before_orienting(spark):
    raw = spark.createDataFrame([("A", None), (None, "B"), ("A", "C")], "src string, dst string")
    assert [tuple(r) for r in clean_edges(raw).collect()] == [("A", "C")]


def test_symmetric_edges_keep_a_loop_once(spark):
    raw = spark.createDataFrame([("A", "A"), ("A", "B"), ("B", "A")], "src string, dst string")
    got = sorted(tuple(r) for r in symmetric_edges(raw).collect())
    assert got == [("A", "A"), ("A", "B"), ("B", "A")]
