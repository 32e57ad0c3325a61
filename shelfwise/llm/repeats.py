"""Removal of byte strings that occur more than once anywhere in a corpus.

Strings of the minimum length are dealt out by an anchor: the piece inside them with the smallest hash.
Equal strings have equal anchors, so they meet in one group. The strings around one anchor overlap and
form one stretch of text; stretches that are equal as a whole are only counted. The others are cut into
blocks of neighbouring strings. What all strings of a block have in common becomes a single symbol, and
blocks without a partner for that symbol are unique. Around an anchor with very many different stretches
the strings are counted one by one instead, so that no task holds them all. Over the rest a Burrows-Wheeler transform is built,
and breadth-first backward extension from its shortest common prefixes finds longer ones step by step. It
stops at the minimum length: what has no value by then shares a string of that length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from shelfwise.llm.groups import limit_batches, sorted_groups
from shelfwise.session import new_workspace

ANCHOR = 32
SLICE_BYTES = 1 << 20
BLOCK = 32
CROWD = 20_000
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
VALUES = np.random.default_rng(5).integers(0, 1 << 63, (2, 256), np.uint64) * np.uint64(2) + np.uint64(1)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The powers of ``base`` from 0 to ``n``."""
    return np.cumprod(np.append(np.uint64(1), np.full(n, base)), dtype=np.uint64)


class StringHashes:
    """64-bit hashes of all substrings of some bytes, from sums of their values times powers of a base.

    The powers for ``SHORT`` bytes are kept; those for more are made for one use, so that a long text leaves nothing behind.
    """

    SHORT = 1 << 18
    short_powers, short_inverses = powers(BASE, SHORT), powers(BASE_INVERSE, SHORT)

    def __init__(self, data: np.ndarray, values: np.ndarray):
        short = len(data) <= self.SHORT
        factors = self.short_powers if short else powers(BASE, len(data))
        self.inverses = self.short_inverses if short else powers(BASE_INVERSE, len(data))
        self.sums = np.append(np.uint64(0), np.cumsum(values[data] * factors[:len(data)], dtype=np.uint64))

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        h = (self.sums[start + length] - self.sums[start]) * self.inverses[start]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(29))


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from minima that run forwards and backwards in blocks."""
    n = len(x) - width + 1
    blocks = np.append(x, np.full(-len(x) % width, np.iinfo(x.dtype).max, x.dtype)).reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1:width - 1 + n])


def stretches(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Where strings share an anchor: text, first start, number of starts, the anchor's place from there on,
    its hash, and the stretch's hash."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    data, n, width = np.frombuffer(b"".join(texts), np.uint8), int(ends[-1]), length - ANCHOR + 1
    first = StringHashes(data, VALUES[0])
    order = first.of(np.arange(n - ANCHOR + 1), ANCHOR)
    low = sliding_minimum((order & ~np.uint64(0xFFFFFF)) | np.arange(len(order), dtype=np.uint64), width)
    anchor = (low & np.uint64(0xFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)[:len(anchor)]
    whole = np.arange(len(anchor)) + length <= ends[text]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))
    start = np.flatnonzero(new & whole)
    last = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True))
    count = last - start + 1
    return [text[start], start - (ends - sizes)[text[start]], count, anchor[start] - start, order[anchor[start]].view(np.int64),
            StringHashes(data, VALUES[1]).of(start, count + length - 1).view(np.int64)]


def find_stretches(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, held, size = [], [], 0
            rows = [(i, t) for i, t in zip(b[0].to_pylist(), b[1].to_pylist()) if t is not None]
            for k, (i, t) in enumerate(rows):
                t = t.encode()
                if len(t) >= length:
                    ids.append(i)
                    held.append(t)
                    size += len(t)
                if held and (size >= SLICE_BYTES or k == len(rows) - 1):
                    # A text above 16 MB is cut into parts that overlap, so that no string is lost.
                    text, start, count, at, anchor, stretch = stretches_of_long(held, length)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.array(ids)[text]), pa.array(start), pa.array(count.astype(np.int32)),
                         pa.array(at.astype(np.int32)), pa.array(anchor), pa.array(stretch)],
                        ["doc_id", "start", "n", "at", "anchor", "stretch"])
                    ids, held, size = [], [], 0

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, n int, at int, anchor long, stretch long")


def stretches_of_long(texts: list[bytes], length: int) -> list[np.ndarray]:
    most = 8 << 20
    if sum(map(len, texts)) <= most:
        return stretches(texts, length)
    found = []
    for k, t in enumerate(texts):
        for i in range(0, len(t) - length + 1, most - length + 1):
            _, start, *rest = stretches([t[i:i + most]], length)
            found.append([np.full(len(start), k), start + i, *rest])
    return [np.concatenate(c) for c in zip(*found)]


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes' ranks and their sorted order, by prefix doubling; the symbols at the ends are unique."""
    n, size = len(text), 3
    pad = np.append(text + 1, [0, 0]).astype(np.int64)
    key = (pad[:n] << 42) | (pad[1:n + 1] << 21) | pad[2:n + 2]
    while True:
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(0, ranked[1:] != ranked[:-1]))
        if rank[order[-1]] == n - 1 or size >= n:
            return rank, order
        key = rank * (n + 1) + np.append(rank[size:] + 1, np.zeros(size, np.int64))
        size *= 2


def repeated_starts(pieces: list[bytes], length: int, marks: np.ndarray | None = None,
                    symbols: np.ndarray | None = None) -> list[np.ndarray]:
    """For each piece, which of its strings of ``length`` symbols occur twice or more in all pieces.

    The byte at a piece's ``marks`` stands for the symbol of that number instead. Each boundary between
    neighbours in sorted order has the length of their common prefix. Those of length 0 are known;
    extending all known ones of one length backwards by each symbol gives all of the next.
    """
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes + 1)
    text = np.zeros(ends[-1], np.int64)
    inside = np.ones(len(text), bool)
    inside[ends - 1] = False
    text[inside] = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64) + len(pieces)
    text[ends - 1] = np.arange(len(pieces))
    if marks is not None:
        text[ends - 1 - sizes + marks] = len(pieces) + 256 + symbols
    rank, order = suffix_order(text)
    n, head = len(text), text[order]
    follow = np.append(rank[1:], 0)[order]
    # The transform: rows of one symbol keep the order of what follows them.
    known = np.append(True, head[1:] != head[:-1])
    open_rows, new = np.flatnonzero(~known), np.flatnonzero(known)
    present = np.unique(head[open_rows])
    blocks = [(int(i), follow[i:j]) for i, j in zip(np.searchsorted(head, present), np.searchsorted(head, present, "right"))]
    for _ in range(length - 1):
        if not len(new) or not len(open_rows):
            break
        if len(new) * len(blocks) * 8 > len(open_rows) + n // 4:
            seen = np.zeros(n + 1, np.int32)
            seen[new + 1] = 1
            seen = np.cumsum(seen, dtype=np.int32)
            hit = seen[follow[open_rows] + 1] > seen[follow[open_rows - 1] + 1]
            new, open_rows = open_rows[hit], open_rows[~hit]
            known[new] = True
        else:
            reached = [i + at[(at > 0) & (at < len(rows))] for i, rows in blocks for at in (np.searchsorted(rows, new),)]
            new = np.unique(np.concatenate(reached))
            new = new[~known[new]]
            known[new] = True
            if len(new) > len(open_rows) // 50:
                open_rows = open_rows[~known[open_rows]]
    shared = ~known | np.append(~known[1:], False)
    by_place = shared[rank]
    return [by_place[e - s - 1:e - length] for s, e in zip(sizes.tolist(), ends.tolist())]


def spans(flags: np.ndarray) -> list[tuple[int, int]]:
    edge = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return list(zip(edge[::2].tolist(), edge[1::2].tolist()))


FOUND = "anchor long, stretch long, spans array<struct<first:int,last:int>>"
BLOCKS = "core long, anchor long, stretch long, first int, mark int, piece binary"
CUT = (StructType().add("kept", BinaryType()).add("n_bytes", LongType()).add("n_removed", LongType())
       .add("n_spans", LongType()))
SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def blocks_of(text: bytes, cut: dict, length: int) -> Iterator[tuple]:
    """A stretch's blocks: the hash of what their strings share, the stretch, the first string, and the bytes
    around the shared part, which one byte stands for. Blocks are counted from the anchor, so equal strings
    lie in blocks that share the same part."""
    import xxhash

    start, last, anchor = cut["start"], cut["start"] + cut["n"] - 1, cut["start"] + cut["at"]
    for low in range(anchor - (anchor - last) // BLOCK * BLOCK - BLOCK + 1, start - BLOCK, -BLOCK):
        i, j, core = max(low, start), min(low + BLOCK - 1, last), low + BLOCK - 1
        yield (xxhash.xxh3_64_intdigest(text[core:low + length], anchor - low) - (1 << 63), cut["anchor"], cut["stretch"],
               i - start, core - i, text[i:core] + b" " + text[low + length:j + length])


def compare_stretches(docs: DataFrame, differing: DataFrame, length: int) -> DataFrame:
    """The repeated starts in stretches (anchor, stretch, doc_id, start, n, at) that differ around one anchor."""
    wanted = differing.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "stretch", "start", "n", "at")).alias("cuts"))
    names = [c.split()[0] for c in BLOCKS.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [r for t, cuts in zip(b[0].to_pylist(), b[1].to_pylist())
                    for data in (t.encode(),) for c in cuts for r in blocks_of(data, c, length)]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 6, kinds)], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in sorted_groups(batches, 20_000):
            size = np.diff(starts)
            table = table.filter(pa.array(np.repeat(size > 1, size)))
            if not len(table):
                continue
            symbol = np.repeat(np.arange(int((size > 1).sum())), size[size > 1])
            found = repeated_starts(table.column("piece").to_pylist(), BLOCK, table.column("mark").to_numpy(), symbol)
            rows = [(a, s, [{"first": first + i, "last": first + j} for i, j in spans(f)]) for a, s, first, f in
                    zip(*(table.column(c).to_pylist() for c in ("anchor", "stretch", "first")), found) if f.any()]
            a, s, f = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(s, pa.int64()), pa.array(f, SPANS)],
                                             ["anchor", "stretch", "spans"])

    blocks = (docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("text", "cuts")
              .mapInArrow(cut, BLOCKS))
    return blocks.repartition("core").sortWithinPartitions("core").mapInArrow(compare, FOUND)


def count_strings(docs: DataFrame, crowded: DataFrame, length: int) -> DataFrame:
    """The same as ``compare_stretches``, from counts of the single strings' hashes: one row per repeated string.
    Equal strings are counted before they meet, so a string that very many stretches hold is one row."""
    wanted = crowded.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "stretch", "start", "n")).alias("cuts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [(c["anchor"], c["stretch"], StringHashes(part, VALUES[0]).of(np.arange(c["n"]), length).view(np.int64))
                    for t, cuts in zip(b[0].to_pylist(), b[1].to_pylist()) for data in (np.frombuffer(t.encode(), np.uint8),)
                    for c in cuts for part in (data[c["start"]:c["start"] + c["n"] + length - 1],)]
            a, s, h = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(s, pa.int64()), pa.array(h, pa.list_(pa.int64()))],
                                             ["anchor", "stretch", "strings"])

    strings = (docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("text", "cuts")
               .mapInArrow(run, "anchor long, stretch long, strings array<long>")
               .select("anchor", "stretch", F.posexplode("strings").alias("first", "string")))
    repeated = strings.groupBy("anchor", "string").agg(F.count("*").alias("copies")).where("copies > 1")
    span = F.struct("first", (F.col("first") + 1).alias("last"))
    return strings.join(repeated, ["anchor", "string"]).select("anchor", "stretch", F.array(span).alias("spans"))


@F.arrow_udf(CUT)
def without_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
    out = []
    for text, cuts in zip(texts.to_pylist(), runs.to_pylist()):
        data, kept, at, n = (text or "").encode(), [], 0, 0
        for first, last in sorted((c["first"], c["last"]) for c in cuts or []):
            if first > at or not n:
                kept.append(data[at:first])
                n += 1
            at = max(at, last)
        kept = b"".join([*kept, data[at:]])
        out.append({"kept": kept, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": n})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                    ("n_spans", pa.int64())]))


def drop_repeats(docs: DataFrame, length: int = 200, crowd: int = CROWD) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere in the corpus.

    Texts count as UTF-8 bytes, nulls as empty. All copies are removed, overlapping ones and those in the same
    document included, judged on the texts as given. Returns per row of ``docs`` (doc_id, text): doc_id, ``kept``
    (the remaining bytes), n_bytes, n_removed and n_spans (maximal removed runs). Other columns are
    ignored. Rows with one doc_id share their removed spans. At most ``crowd`` stretches around one anchor are
    compared in one task.
    """
    limit_batches(docs.sparkSession)
    folder = new_workspace(docs.sparkSession, "stretches")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return rows.sparkSession.read.parquet(f"{folder}/{name}")

    every = stored(find_stretches(docs, length), "every")
    twice = every.groupBy("anchor").agg(F.count("*").alias("total")).where("total > 1").select("anchor")
    shared = stored(every.join(twice, "anchor"), "shared")
    classes = stored(shared.groupBy("anchor", "stretch").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "n", "at")).alias("first")), "classes")
    kinds = stored(classes.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "kinds")

    def around(anchors: DataFrame) -> DataFrame:
        return classes.join(anchors, "anchor").select("anchor", "stretch", "first.*")

    found, crowded = compare_stretches(docs, around(kinds.where(F.col("kinds") <= crowd)), length), kinds.where(F.col("kinds") > crowd)
    if not crowded.isEmpty():
        found = found.union(count_strings(docs, around(crowded), length))

    whole = classes.where("copies > 1").select("anchor", "stretch", F.lit(None).cast("array<struct<first:int,last:int>>").alias("spans"))
    single = found.join(classes.where("copies = 1").select("anchor", "stretch"), ["anchor", "stretch"])
    starts = F.coalesce("spans", F.array(F.struct(F.lit(0).alias("first"), F.col("n").alias("last"))))
    runs = (shared.join(whole.union(single), ["anchor", "stretch"])
            .select("doc_id", F.transform(starts, lambda s: F.struct(
                (F.col("start") + s["first"]).alias("first"), (F.col("start") + s["last"] + length - 1).alias("last"))).alias("runs"))
            .groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs")))
    return (docs.select(F.col("doc_id").cast("long"), "text").join(runs, "doc_id", "left")
            .select("doc_id", without_repeats("text", "runs").alias("cut")).select("doc_id", "cut.*"))
