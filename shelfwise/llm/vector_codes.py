"""Compression of vectors to short codes: one codebook entry for each part of a vector.

Codebooks are learned by rounds of assigning every part to its nearest entry and moving each entry to
the mean of its parts. All of it is integer arithmetic, so results do not depend on how rows are dealt out.

The nearest entry is found through a grid. All parts in one cell of it share the entries that can be nearest
anywhere in the cell's box: those whose least distance to the box is not above the smallest greatest
distance of any entry. They are worked out once per cell, remembered, and only they are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.groups import limit_batches

SCALE = 1024
LARGEST = 1 << 27
ROWS_PER_CELL = 8
CELLS = 1 << 14
ODD = np.random.default_rng(23).integers(0, 1 << 62, 4096) * 2 + 1


def usable(vector: str, size: int | None = None) -> F.Column:
    """Whether a vector has numbers only, and as many as ``size``."""
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return value.isNotNull() & finite & (F.lit(True) if size is None else F.size(value) == size)


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """The vectors' components times 1024, rounded down, as rows."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1)


class Grid:
    """Finds the nearest entry of one codebook, remembering what each cell of a grid leaves to compare."""

    def __init__(self, entries: np.ndarray):
        self.entries, self.step = entries, None
        self.memo: dict[int, np.ndarray] = {}

    def cells(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct cells of some parts: their keys, one row of each, and the cell of every part."""
        keys = ((x - self.corner(np.zeros(1, np.int64)) >> self.step) * ODD[:x.shape[1]]).sum(axis=1)
        return np.unique(keys, return_index=True, return_inverse=True)

    def corner(self, x: np.ndarray) -> np.ndarray:
        """Where the cell of a part begins. Zero lies in the middle of its cell, as values gather around it."""
        half = 1 << self.step - 1
        return (x + half >> self.step << self.step) - half

    def choose_step(self, x: np.ndarray) -> None:
        """The finest grid that still puts several parts in a cell on average, so that remembering pays."""
        for self.step in range(2, 32):
            if len(self.cells(x)[0]) * ROWS_PER_CELL <= len(x):
                break

    def contenders(self, corner: np.ndarray) -> np.ndarray:
        """The entries that are nearest somewhere in the box that begins at ``corner``, and perhaps a few more."""
        low, high = corner - self.entries, corner + (1 << self.step) - 1 - self.entries
        outside = np.maximum(np.maximum(low, -high), 0).astype(np.float64)
        least = (outside ** 2).sum(axis=1)
        most = (np.maximum(abs(low), abs(high)).astype(np.float64) ** 2).sum(axis=1)
        return np.flatnonzero(least <= most.min() * (1 + 1e-9))

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every row, the first of equally near ones, and its squared distance."""
        if self.step is None:
            self.choose_step(x)
        keys, rows, cell = self.cells(x)
        if len(self.memo) > CELLS:
            self.memo.clear()
        order, entry, error = np.argsort(cell, kind="stable"), np.empty(len(x), np.int64), np.empty(len(x), np.int64)
        ends = np.append(0, np.cumsum(np.bincount(cell, minlength=len(keys)))).tolist()
        # Sums of squares below 2^53 are exact as doubles, which multiply much faster.
        small = max(abs(x).max(initial=0), abs(self.entries).max(initial=0)) ** 2 * x.shape[1] * 4 < 1 << 53
        kind = np.float64 if small else np.int64
        x, known = x.astype(kind), self.entries.astype(kind)
        norms = (known ** 2).sum(axis=1)
        for k, key in enumerate(keys.tolist()):
            own = order[ends[k]:ends[k + 1]]
            if key not in self.memo:
                self.memo[key] = self.contenders(self.corner(x[rows[k]].astype(np.int64)))
            left = self.memo[key]
            part = x[own]
            distance = norms[left] - 2 * (part @ known[left].T)
            best = distance.argmin(axis=1)
            entry[own] = left[best]
            error[own] = distance[np.arange(len(own)), best] + (part ** 2).sum(axis=1)
        return entry, error


def coded(vectors: pa.Array, grids: list[Grid]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position: the parts, their entries and their squared distances."""
    x = whole_numbers(vectors)
    for grid, part in zip(grids, np.split(x, len(grids), axis=1)):
        yield part, *grid.nearest(part)


def sums_by_entry(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Component sums and counts of the parts assigned to each entry, added up within tasks first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids, total, count = [Grid(b) for b in books], np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for b in batches:
            for p, (part, entry, _) in enumerate(coded(b[0], grids) if b.num_rows else ()):
                np.add.at(total[p], entry, part)
                count[p] += np.bincount(entry, minlength=len(count[p]))
        p, e = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(p), pa.array(e), pa.array(count[p, e]), pa.array(list(total[p, e]), pa.list_(pa.int64()))],
                                         ["part", "entry", "n", "sums"])

    partial = vectors.select("vector").mapInArrow(run, "part long, entry long, n long, sums array<long>")
    return (partial.select("part", "entry", "n", F.posexplode("sums").alias("at", "x"))
            .groupBy("part", "entry", "at").agg(F.sum("x").alias("total"), F.sum("n").alias("n")))


def learn_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks as an array of part, entry and component, from ``vectors`` (vec_id, vector)."""
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    if not len(first):
        return np.zeros((parts, 0, 0), np.int64)
    books = np.stack(np.split(whole_numbers(first), parts, axis=1))
    for _ in range(rounds):
        found = sums_by_entry(vectors, books).toArrow()
        part, entry, at, total, n = (found[c].to_numpy() for c in ("part", "entry", "at", "total", "n"))
        books = books.copy()
        books[part, entry, at] = total // n
    return books


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[np.ndarray, DataFrame]:
    """Codebooks, and the code and squared error of every vector of ``vectors`` (vec_id, embedding).

    Components count as whole numbers: 1024 times their value, rounded down (beyond 2^27 they count as 2^27). A vector is cut
    into ``parts`` equal parts, each with a codebook that starts as the parts of the ``entries`` first vectors
    by vec_id. The rows come back with all their columns and ``code``, the entries by part, and ``error``
    (replacing columns of those names). Null vectors, those that hold a null or a number that is not finite, and those
    whose length is not that of the first vector by vec_id are left out. Repeated rows count each time. An entry
    that no part chose stays as it was.
    """
    spark = vectors.sparkSession
    limit_batches(spark)
    good = vectors.where(usable("embedding"))
    first = good.orderBy("vec_id", F.col("embedding").cast("array<double>")).select(F.size("embedding").alias("n")).first()
    if first and (first.n == 0 or first.n % parts):
        raise ValueError(f"vectors of {first.n} components cannot be cut into {parts} equal parts")
    good = vectors.where(usable("embedding", first.n if first else 0))
    books = learn_codebooks(good.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")), parts, entries, rounds)
    result = "struct<code:array<int>,error:long>"

    @F.arrow_udf(result)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grids = [Grid(b) for b in books]
        for b in batches:
            found = list(coded(b, grids)) if len(b) else []
            codes = np.stack([e for _, e, _ in found], axis=1).astype(np.int32) if found else np.zeros((0, parts), np.int32)
            yield pa.StructArray.from_arrays(
                [pa.array(list(codes), pa.list_(pa.int32())), pa.array(sum(d for _, _, d in found) if found else [], pa.int64())],
                ["code", "error"])

    rest = [c for c in vectors.columns if c not in ("code", "error")]
    return books, (good.withColumn("_coded", encode(F.col("embedding").cast("array<double>")))
                   .select(*rest, F.col("_coded.code").alias("code"), F.col("_coded.error").alias("error")))
