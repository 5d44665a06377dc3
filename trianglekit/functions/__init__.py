"""Column expressions shared by the readers and operators."""

from trianglekit.functions.text import (
    STRIP_CHARS,
    drop_leading_bom,
    label_look,
    split_line,
    strip_line,
)

__all__ = ["STRIP_CHARS", "drop_leading_bom", "label_look", "split_line", "strip_line"]
