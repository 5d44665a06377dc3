"""Steps shared by the text operators: words as bytes, and Arrow batches in small slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

# Words are runs of anything but space and \t \n \v \f \r, which is how bytes.split() cuts UTF-8.


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8, with A-Z lower-cased; none for a null text."""
    return (text or "").encode("utf-8", "replace").lower().split()


def slices_by_size(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Start and number of rows of slices with up to ``most_bytes`` of text, or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        stop = max(int(np.searchsorted(ends, before + most_bytes, "right")), at + 1)
        yield at, stop - at
        at = stop


def map_text_slices(
    docs: DataFrame,
    schema: str,
    start: Callable[[], Callable[[list[str | None]], list[pa.Array]]],
    slice_rows: int = 256,
) -> DataFrame:
    """Replace the last column of ``docs``, a text, by the columns that a function makes of it.

    ``start()`` runs once in each task and returns the function, which gets the
    texts of a slice and returns one Arrow array per new column.  The other
    columns of ``docs`` pass through.  ``schema`` names all columns of the
    result.  Slices keep a worker's memory small when results are longer than
    the texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                part = batch.slice(at, slice_rows)
                made = work(part.column(part.num_columns - 1).to_pylist())
                columns = [*part.columns[:-1], *made]
                yield pa.RecordBatch.from_arrays(columns, names=[f"c{i}" for i in range(len(columns))])

    names = docs.sparkSession.createDataFrame([], schema).schema
    plain = docs.mapInArrow(run, ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(names)))
    return plain.toDF(*names.names)


def send_to_tasks(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Sends an object to the executors once; tasks call the result to get theirs.

    Of an object of this package its attributes are sent, and each task puts its class around them
    without another copy.
    """
    own = type(value).__module__.startswith(__package__)
    sent, kind = spark.sparkContext.broadcast(vars(value) if own else value), type(value)

    def receive() -> Any:
        if not own:
            return sent.value
        made = kind.__new__(kind)
        vars(made).update(sent.value)
        return made

    return receive
