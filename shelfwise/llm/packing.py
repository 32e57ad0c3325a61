"""Packing of tokenised documents into training sequences of balanced cost.

Each task packs the documents it reads, a few hundred sequences at a time, so nothing is shuffled.
Documents go in descending length to the sequence of lowest estimated cost that still has room;
cost is linear plus quadratic in a document's length, as attention runs within documents. What fits
nowhere is cut to fill the gaps that are left, so sequences end up full.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.bpe import load
from shelfwise.llm.groups import limit_batches

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def power_parts(n: int) -> list[int]:
    """``n`` as a sum of distinct powers of two, largest first."""
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


def fill(lengths: list[int], rooms: list[int], cost: Callable[[int], float]) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill sequences of the given sizes.

    The sizes may sum to less than the lengths; what is left over then has no piece.
    """
    room, load = np.array(rooms, np.int64), np.zeros(len(rooms))
    size, out, left = room.copy(), [], []
    for d in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
        n = lengths[d]
        k = int(np.argmin(np.where(room >= n, load, np.inf)))
        if room[k] < n:
            left.append((d, 0, n))
            continue
        out.append((d, 0, n, k, int(size[k] - room[k])))
        room[k] -= n
        load[k] += cost(n)
    for k in np.argsort(load, kind="stable").tolist():
        while room[k] and left:
            d, start, n = left.pop()
            take = min(n, int(room[k]))
            out.append((d, start, take, k, int(size[k] - room[k])))
            room[k] -= take
            if take < n:
                left.append((d, start + take, n - take))
    return out


class Packer:
    """Collects documents and gives back the pieces of finished sequences."""

    def __init__(self, part: int, length: int, window: int, width: int):
        self.length, self.window = length, window * length
        self.cost = lambda n: n + n * n / (6 * width)
        self.next_id = part << 32
        self.waiting: list[tuple[int, int, int, np.ndarray]] = []
        self.tokens = 0

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        n = len(ids)
        whole = n - n % self.length
        for start in range(0, whole, self.length):
            yield self.piece(doc_id, start, ids[start:start + self.length], n, self.next_id, 0)
            self.next_id += 1
        if whole < n:
            self.waiting.append((doc_id, whole, n, ids[whole:].copy()))
            self.tokens += n - whole
        if self.tokens >= self.window:
            yield from self.pack([self.length] * (self.tokens // self.length))

    def finish(self) -> Iterator[tuple]:
        """The rest: full sequences, then shorter ones whose lengths are powers of two."""
        yield from self.pack([self.length] * (self.tokens // self.length) + power_parts(self.tokens % self.length))

    def pack(self, rooms: list[int]) -> Iterator[tuple]:
        if not rooms:
            return
        docs, used = self.waiting, {}
        for d, start, n, k, offset in fill([len(x[3]) for x in docs], rooms, self.cost):
            doc_id, base, total, ids = docs[d]
            used[d] = max(used.get(d, 0), start + n)
            yield self.piece(doc_id, base + start, ids[start:start + n], total, self.next_id + k, offset)
        self.next_id += len(rooms)
        self.waiting = [(i, base + used.get(d, 0), total, ids[used.get(d, 0):])
                        for d, (i, base, total, ids) in enumerate(docs) if used.get(d, 0) < len(ids)]
        self.tokens = sum(len(x[3]) for x in self.waiting)

    @staticmethod
    def piece(doc_id: int, start: int, ids: np.ndarray, total: int, sequence: int, offset: int) -> tuple:
        return doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, sequence, offset


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 2, length: int = 4096,
                   window: int = 512, width: int = 1024) -> DataFrame:
    """Pack all texts of ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    A document's tokens are its text's ids under the tokenizer file ``vocabulary`` and then
    ``end_id``; a null or empty text has only the latter. Returns one row per piece, the columns of
    ``PIECES``; other columns of ``docs`` are ignored. ``length`` is a power of two, and so is the
    length of every sequence. ``window`` sequences are packed together; ``width`` is the model width
    that weighs attention against the rest of a layer. Rows with equal ids are packed separately.
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")
    spark: SparkSession = docs.sparkSession
    limit_batches(spark)
    with open(vocabulary, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = load(shared.value).encode, np.array([end_id], "<i4")
        packer = Packer(TaskContext.get().partitionId(), length, window, width)
        names = [c.split()[0] for c in PIECES.split(", ")]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

        for b in batches:
            rows = [p for doc_id, ids in zip(b[0].to_pylist(), encode(b[1]))
                    for p in packer.add(doc_id, np.append(ids.values.to_numpy(), end))]
            if rows:
                yield batch(rows)
        if rows := list(packer.finish()):
            yield batch(rows)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
