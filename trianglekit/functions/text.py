"""Column expressions for edge-list text.

A line names an edge when, after stripping, it contains a comma: the first field
is the source label and the second the destination label, both kept exactly as
they are (inner spaces kept, empty labels allowed, further fields ignored).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Characters stripped from both ends of a line: the Unicode White_Space set
# (U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000) plus the separators U+001C-U+001F.  Written as a regex
# class in the \x{...} syntax that both Java and RE2 accept.
STRIP_CHARS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters as a list, for the cheap first/last-character test.
STRIP_CHAR_LIST = (
    [chr(c) for c in range(0x09, 0x0E)] + [chr(c) for c in range(0x1C, 0x21)]
    + ["\x85", "\xa0", "\u1680"] + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)

# Byte-order mark that may open the first line of a file.
BOM = "\ufeff"


def strip_line(value: Column | str) -> Column:
    """Remove stripped characters from both ends of ``value`` (never from inside).

    The regex only runs on values that start or end with such a character; most
    lines do neither and pass through untouched.
    """
    col = F.col(value) if isinstance(value, str) else value
    padded = F.substring(col, 1, 1).isin(STRIP_CHAR_LIST) | F.substring(col, -1, 1).isin(STRIP_CHAR_LIST)
    stripped = F.regexp_replace(col, rf"\A{STRIP_CHARS}+|{STRIP_CHARS}+\z", "")
    return F.when(padded, stripped).otherwise(col)


def drop_leading_bom(value: Column | str) -> Column:
    """Remove one leading U+FEFF from ``value``."""
    col = F.col(value) if isinstance(value, str) else value
    return F.when(col.startswith(BOM), F.substring(col, 2, 1 << 30)).otherwise(col)


def split_line(stripped: Column | str) -> Column:
    """Split a stripped line on every comma, keeping empty fields."""
    return F.split(stripped, ",", -1)


def _look(label: str | None) -> str | None:
    if label is None:
        return None
    folded = unicodedata.normalize("NFC", label).casefold()
    return folded.strip()


@pandas_udf(StringType())
def _look_udf(labels: pd.Series) -> pd.Series:
    return labels.map(_look)


def label_look(label: Column | str) -> Column:
    """How a label looks to a reader: NFC-normalized, case-folded, stripped.

    Spark has no Unicode normalization or full case folding, so this one small
    helper runs as an Arrow-batched pandas UDF.  ``str.strip`` removes exactly the
    characters of :data:`STRIP_CHARS`.
    """
    return _look_udf(label)
