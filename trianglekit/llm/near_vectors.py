"""Near-duplicate vectors: every pair whose cosine reaches a limit, found by an exact metric join.

Pivots partition the unit sphere: a vector lives in the cell of its nearest pivot.  A pair
across the boundary of two cells is looked for in one of them, which the other's vectors
visit if they may lie near enough.  The angle between unit vectors is a metric, so the
triangle inequality says which may: a vector that is further from the boundary than the
limit has no partner behind it.  Cells then join by themselves, one task each, and crowded
cells are cut into slices that meet pairwise.

Most pivots are random vectors.  Where many vectors crowd, a pivot stands in their middle.
Vectors within half of the limit of their pivot are all linked with each other by the same
inequality, so they are counted and never compared, however many copies a group has.

A task returns one row for each linked vector and never a list of pairs.  Where vectors lie
evenly in many dimensions, boundaries are near everything and about half of all pairs of
vectors are compared; that is the known price of exact answers there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trianglekit.operators.components import connected_components
from trianglekit.sources.tables import read_table

SAMPLE = 2048
MOST_CELLS = 512
#: Visitors of a cell that one task takes, as a multiple of the rows that live there.
VISITORS = 4
#: Bounds are kept this far from the limit, so that rounding never decides for them.
MARGIN = 1e-9
ROWS_AT_ONCE = 2048


def unit_vectors(column: pa.ListArray, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of usable vectors, and these vectors at length one in double precision."""
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    at = np.flatnonzero(lengths == dimension)
    numbers = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)
    vectors = numbers.astype(float).reshape(len(at), dimension)
    largest = np.abs(vectors).max(1, initial=0)
    good = np.isfinite(largest) & (largest > 0)
    vectors = vectors[good] / largest[good, None]
    return at[good], vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def choose_pivots(sample: np.ndarray, cells: int, least_cosine: float) -> np.ndarray:
    """Up to ``cells`` unit vectors: first the middles of crowds, then vectors of the sample as they come."""
    half = np.cos(np.arccos(least_cosine) / 2)
    near, left = sample @ sample.T >= half, np.ones(len(sample), bool)
    pivots: list[np.ndarray] = []
    while len(pivots) < cells:
        crowd = (near[:, left].sum(1) * left)
        densest = int(crowd.argmax())
        if crowd[densest] < max(4, len(sample) // 100):
            break
        members = near[densest] & left
        middle = sample[members].sum(0)
        pivots.append(middle / np.sqrt(middle @ middle))
        left &= ~members
    return np.array([*pivots, *sample[left][:cells - len(pivots)]])


class Cells:
    """Assigns unit vectors to the cells of their nearest pivots and to the cells that they visit."""

    def __init__(self, pivots: np.ndarray, least_cosine: float):
        self.pivots, self.least = pivots, least_cosine
        number = np.arange(len(pivots))
        # Of two cells the later one looks for their pairs if their numbers add up to an even number, else the other.
        even = (number[:, None] + number) % 2 == 0
        self.goes = np.where(even, number > number[:, None], number < number[:, None])
        self.apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's cell, whether it is in the cell's core, and as a matrix the cells that it visits."""
        cosines = vectors @ self.pivots.T
        home = cosines.argmax(1)
        own = cosines[np.arange(len(home)), home]
        core = own >= np.cos(np.arccos(self.least) / 2) + MARGIN
        # The sine of a vector's angle to the boundary with another cell is the quotient of these two.
        reach = np.sqrt(1 - self.least**2) + MARGIN
        return home, core, (own[:, None] - cosines <= reach * self.apart[home]) & self.goes[home]


def _linked_groups(hits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows and columns of each connected part of a matrix of links."""
    left = hits.any(1)
    while left.any():
        rows = np.zeros(len(hits), bool)
        columns = np.zeros(hits.shape[1], bool)
        fresh = np.array([left.argmax()])
        while fresh.size:
            rows[fresh] = True
            reached = hits[fresh].any(0) & ~columns
            columns |= reached
            fresh = np.flatnonzero(hits[:, reached].any(1) & ~rows)
        left &= ~rows
        yield np.flatnonzero(rows), np.flatnonzero(columns)


def links_between(home: np.ndarray, core: np.ndarray, other: np.ndarray | None, least_cosine: float
                  ) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Links of ``home`` vectors with ``other`` ones, or among themselves without those in the core.

    Returns the number of links of each vector on both sides, and the connected groups.
    """
    itself = other is None
    other = home if itself else other
    counts, others, groups = np.zeros(len(home), np.int64), np.zeros(len(other), np.int64), []
    for a in range(0, len(home), ROWS_AT_ONCE):
        for b in range(0, len(other), ROWS_AT_ONCE):
            hits = home[a:a + ROWS_AT_ONCE] @ other[b:b + ROWS_AT_ONCE].T >= least_cosine
            if itself:
                hits &= ~(core[a:a + ROWS_AT_ONCE, None] & core[b:b + ROWS_AT_ONCE])
                if a == b:
                    np.fill_diagonal(hits, False)
            rows, columns = np.flatnonzero(hits.any(1)), np.flatnonzero(hits.any(0))
            if rows.size:
                hits = hits[np.ix_(rows, columns)]
                counts[a + rows] += hits.sum(1)
                others[b + columns] += hits.sum(0)
                groups += [(a + rows[r], b + columns[c]) for r, c in _linked_groups(hits)]
    return counts, others, groups


def _join_slot(slot: pa.Table, dimension: int, least_cosine: float) -> pa.Table:
    """The links of one slot: the rows of one side with the other, and with each other if the slot asks for it."""
    slot = slot.combine_chunks()
    numbers, core, side, inner = (slot[c].to_numpy() for c in ("row", "core", "side", "inner"))
    _, vectors = unit_vectors(slot["embedding"].combine_chunks(), dimension)
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    counts = np.zeros(len(numbers), np.int64)
    links = []
    if inner.any():
        counts[left], _, groups = links_between(vectors[left], core[left], None, least_cosine)
        links += [np.concatenate([left[r], left[c]]) for r, c in groups]
    if right.size and left.size:
        found, others, groups = links_between(vectors[left], core[left], vectors[right], least_cosine)
        counts[left] += found
        counts[right] += others
        links += [np.concatenate([left[r], right[c]]) for r, c in groups]
    linked = np.flatnonzero(counts)
    pairs = np.unique(np.concatenate([
        np.column_stack([numbers[group], np.full(len(group), numbers[group].min())]) for group in links
    ]), axis=0) if links else np.empty((0, 2), np.int64)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    return pa.table({
        "row": np.concatenate([numbers[linked], pairs[:, 0]]),
        "n": np.concatenate([counts[linked], np.zeros(len(pairs), np.int64)]),
        "to": pa.array(np.concatenate([np.zeros(len(linked), np.int64), pairs[:, 1]]),
                       mask=np.arange(len(linked) + len(pairs)) < len(linked)),
    })


def _slots(placed: DataFrame, rows_per_cell: int) -> DataFrame:
    """A row for each slot in which a vector is compared.

    The vectors of a cell are cut into slices of about ``rows_per_cell``, and a cell that fits
    one slice has its core and the others together.  Slices meet each other, core slices only
    those of other kinds, and all meet the slices of visitors.
    """
    homes = placed.groupBy(F.col("home").alias("cell")).agg(
        F.count(F.when(F.col("core"), 1)).alias("n_core"), F.count(F.when(~F.col("core"), 1)).alias("n_shell"))
    guests = placed.select(F.explode("visits").alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("n_guests"))
    part = lambda n, size: F.ceil(F.col(n) / size).cast("int")
    together = F.col("n_core") + F.col("n_shell") <= rows_per_cell
    sizes = homes.join(guests, "cell", "left").na.fill(0).select(
        "cell", F.when(together, 0).otherwise(part("n_core", rows_per_cell)).alias("cores"),
        F.when(together, 1).otherwise(part("n_shell", rows_per_cell)).alias("shells"),
        part("n_guests", rows_per_cell * VISITORS).alias("guests"))

    slot = lambda a, b, side, inner: F.struct(a.alias("a"), b.alias("b"), side.alias("side"), inner.alias("inner"))
    up_to = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    dealt = F.pmod(F.xxhash64("row"), F.greatest(F.col("n"), F.lit(1))).cast("int")
    in_core = F.col("core") & (F.col("cores") > 0)
    # Slices are numbered with the core first; visitors' slices have the numbers -1, -2 and so on.
    lived = placed.join(F.broadcast(sizes), placed["home"] == sizes["cell"]).withColumn(
        "n", F.when(in_core, F.col("cores")).otherwise(F.col("shells"))
    ).withColumn("own", dealt + F.when(in_core, 0).otherwise(F.col("cores")))
    others = F.filter(up_to(F.col("cores") + F.col("shells")),
                      lambda i: (i != F.col("own")) & ~(in_core & (i < F.col("cores"))))
    meets = F.transform(others, lambda i: slot(F.least(F.col("own"), i), F.greatest(F.col("own"), i),
                                               (i < F.col("own")).cast("int"), F.lit(False)))
    hosts = F.transform(up_to(F.greatest(F.col("guests"), F.lit(1))),
                        lambda g: slot(F.col("own"), -1 - g, F.lit(0), (g == 0) & ~in_core))
    lives = lived.select("row", "embedding", "core", "cell", F.inline(F.concat(meets, hosts)))
    came = placed.withColumn("cell", F.explode("visits")).join(F.broadcast(sizes), "cell").withColumn("n", F.col("guests"))
    hosts = F.transform(up_to(F.col("cores") + F.col("shells")), lambda i: slot(i, -1 - dealt, F.lit(1), F.lit(False)))
    return lives.unionByName(came.select("row", "embedding", "core", "cell", F.inline(hosts)))


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.95, rows_per_cell: int = 8192) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: each vector's partners with a cosine of ``least_cosine`` or more.

    ``vectors`` has ``vec_id, embedding``; other columns are not read.  A component is what links
    reach, named by its smallest id, and the vectors with that id are kept.  Vectors link with nothing
    if they are null, zero, of another length than most, or hold a null or a number that isn't finite.
    Repeated rows link like any other two vectors and stay.  A row without an id counts, too, but never
    names a component that has another id and is never kept.
    """
    if not 0 < least_cosine < 1:
        raise ValueError("least_cosine must lie between 0 and 1")
    spark = vectors.sparkSession
    element = vectors.schema["embedding"].dataType.elementType.simpleString()
    numbers = F.col("embedding") if element in ("float", "double") else F.col("embedding").cast("array<double>")
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("embedding"))
    common = given.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("d")).count().orderBy(
        F.desc("count"), "d").first()
    dimension, count = (common["d"], common["count"]) if common else (1, 0)
    sample = given.where(F.size("embedding") == dimension).orderBy(F.xxhash64("embedding"), "vec_id").limit(SAMPLE)
    _, known = unit_vectors(sample.select("embedding").toArrow()["embedding"].combine_chunks(), dimension)
    cells = min(MOST_CELLS, count // rows_per_cell + 1)
    map_of_cells = spark.sparkContext.broadcast(
        Cells(choose_pivots(known, cells, least_cosine) if len(known) else np.eye(1, dimension), least_cosine))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                at, unit = unit_vectors(part.column(2), dimension)
                homes, in_core, visits = map_of_cells.value.place(unit)
                home, core, n_visits = np.full(len(part), -1, np.int32), np.zeros(len(part), bool), np.zeros(len(part), np.int32)
                home[at], core[at], n_visits[at] = homes, in_core, visits.sum(1)
                ends = pa.array(np.append(0, np.cumsum(n_visits)), pa.int32())
                goes = pa.ListArray.from_arrays(ends, pa.array(visits.nonzero()[1], pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(home), pa.array(core), goes],
                                                 names=["row", "vec_id", "embedding", "home", "core", "visits"])

    schema = f"row long, vec_id long, embedding {given.schema['embedding'].dataType.simpleString()}"
    placed = given.select(F.monotonically_increasing_id().alias("row"), "vec_id", "embedding").mapInArrow(
        place, f"{schema}, home int, core boolean, visits array<int>").checkpoint()

    def join(slot: pa.Table) -> pa.Table:
        return _join_slot(slot, dimension, least_cosine)

    usable = placed.where(F.col("home") >= 0)
    found = _slots(usable, rows_per_cell).groupBy("cell", "a", "b").applyInArrow(join, "row long, n long, to long").checkpoint()
    cores = usable.where("core").groupBy("home").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("to"))
    core = usable.where("core").select("row", "home").join(F.broadcast(cores), "home").select("row", F.col("n") - 1, "to")
    every = found.union(core)
    links = every.where(F.col("to").isNotNull()).select(F.col("row").alias("x"), F.col("to").alias("y"))
    reached = connected_components(links).withColumnRenamed("node", "row")
    counts = every.groupBy("row").agg(F.sum("n").alias("n_links"))
    joined = placed.select("row", "vec_id").join(counts, "row", "left").join(reached, "row", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "row").alias("root"))
    names = joined.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return joined.join(names, "root").select(
        "vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its near copies by cosine, and the one of each component that stays."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
