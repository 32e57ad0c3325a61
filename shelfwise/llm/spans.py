"""Removal of passages that an earlier document has word for word.

The texts form a De Bruijn graph: every window of a fixed number of words is an edge from its first words to its last
ones. Only edges that may occur twice enter it. To find them, every window is assigned to an anchor, the words within it
whose hash is smallest. Equal windows have equal anchors, so windows around an anchor that is alone are alone.

The windows around one anchor are a short path. Equal paths are one from the start. Where paths around an anchor
differ, the graph branches, and they are split into single edges to find the first document of each. All other
paths are joined to longer ones, as long as the places where one ends are exactly those where the next begins. So a
repeated passage becomes one path with a source, the first document that has it, and the place there.

Documents with the same text are settled by a hash of it. Only the first of them enters the graph, and texts are compressed
before they move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from shelfwise.llm.groups import limit_batches
from shelfwise.llm.repeats import sliding_minimum
from shelfwise.llm.words import numbered_words, packed, slices, unpacked
from shelfwise.session import new_workspace

ANCHOR = 4
ODD = [np.uint64(x) for x in (np.random.default_rng(29).integers(0, 1 << 63, 32, np.uint64) * np.uint64(2) + np.uint64(1)).tolist()]
CUT = StructType().add("kept", StringType()).add("n_words", LongType()).add("n_removed", LongType())


def word_hashes(known: np.ndarray, word: np.ndarray) -> np.ndarray:
    import xxhash

    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in known), np.uint64, len(known))[word]


def window_hashes(h: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` neighbours."""
    out = np.full(max(0, len(h) - width + 1), width, np.uint64)
    for k in range(width):
        out = (out ^ h[k:len(out) + k]) * ODD[k % 32]
        out ^= out >> np.uint64(32)
    return out


def paths(texts: pa.Array, width: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The windows of each text as paths around an anchor, and a hash of each window.

    The former are text, first window, number of windows, anchor, and the first window's place among the
    hashes. A path ends where the anchor changes, and after ``width`` windows at the latest.
    """
    known, word, begins = numbered_words(texts)
    h = word_hashes(known, word)
    edges = window_hashes(h, width)
    if not len(edges):
        return [np.zeros(0, np.int64)] * 5, edges
    text = np.repeat(np.arange(len(texts)), np.diff(begins))
    anchor = sliding_minimum(window_hashes(h, ANCHOR), width - ANCHOR + 1)
    whole, text = text[:len(anchor)] == text[width - 1:], text[:len(anchor)]
    new = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]) | (text[1:] != text[:-1])
    stretch = np.append(0, np.flatnonzero(new) + 1)
    pieces = -(-np.diff(np.append(stretch, len(anchor))) // width)
    start = np.repeat(stretch - width * (np.cumsum(pieces) - pieces), pieces) + width * np.arange(int(pieces.sum()))
    n = np.diff(np.append(start, len(anchor)))
    start, n = start[whole[start]], n[whole[start]]
    return [text[start], start - begins[text[start]], n, anchor[start].view(np.int64), start], edges


def anchors(docs: DataFrame, width: int) -> DataFrame:
    """The anchors of every text, with the text's hash ``mark``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for rows, texts in slices(b, b[1]):
                (text, _, _, anchor, _), _ = paths(texts, width)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), rows[0].take(pa.array(text))], ["anchor", "mark"])

    return docs.select("mark", "text").mapInArrow(run, "anchor long, mark long")


def find_paths(docs: DataFrame, firsts: DataFrame, width: int) -> DataFrame:
    """All paths around anchors that different texts share, with a hash of the path and of each of its windows.

    Of documents with one text, only the one in ``firsts`` (mark, size, first) is searched.
    """
    of_anchor = Window.partitionBy("anchor")
    shared = anchors(docs, width).withColumn("least", F.min("mark").over(of_anchor)).withColumn("most", F.max("mark").over(of_anchor))
    wanted = (shared.where("least < most").groupBy("mark").agg(F.collect_set("anchor").alias("anchors"))
              .join(firsts, "mark").select(F.col("first").alias("doc_id"), "mark", "anchors"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for rows, sizes in slices(b, b[2]):
                texts = unpacked(rows[4], sizes)
                (text, first, n, anchor, at), edges = paths(texts, width)
                own = np.split(anchor, np.searchsorted(text, np.arange(1, len(texts))))
                shared = rows[3]
                kept = np.concatenate([np.isin(a, shared[k].values.to_numpy()) for k, a in enumerate(own)])
                text, first, n, anchor, at = (x[kept] for x in (text, first, n, anchor, at))
                # A path has at most as many windows as a window has words, so the first and the last hold all its words.
                whole = (edges[at] * ODD[0] ^ edges[at + n - 1]) * ODD[1] + n.astype(np.uint64)
                ends = np.append(0, np.cumsum(n))
                windows = edges[np.repeat(at - ends[:-1], n) + np.arange(ends[-1])].view(np.int64)
                text = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [rows[0].take(text), pa.array(rows[1].take(text).to_numpy() + first), pa.array(n, pa.int32()), pa.array(anchor),
                     pa.array(whole.view(np.int64)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(windows))],
                    ["doc_id", "place", "n", "anchor", "path", "edges"])

    return (compressed(docs).join(wanted, ["doc_id", "mark"]).select("doc_id", "begin", "size", "anchors", "data")
            .mapInArrow(run, "doc_id long, place long, n int, anchor long, path long, edges array<long>"))


def compressed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "mark", "begin", "size", packed("text").alias("data"))


def places(place: F.Column) -> F.Column:
    """One number for all places of a path; a sum, so that rows which are stored twice do not cancel out. It is
    null if there are too many to add up, and such paths stay single."""
    return F.try_sum(F.shiftright(F.xxhash64("doc_id", place), 20))


def compact(classes: DataFrame) -> DataFrame:
    """Join paths to longer ones: the first path of each, the number of windows of the whole, and its source.

    A path continues another if the places where it begins are those where the other ends. Their first
    places are neighbours too, so all paths of a passage lie side by side in its source.
    """
    source = Window.partitionBy("source.doc_id").orderBy("source.place")
    follows = (F.lag("ends").over(source) == F.col("begins")) & (F.lag("copies").over(source) == F.col("copies"))
    chains = classes.withColumn("chain", F.sum(F.when(follows, 0).otherwise(1)).over(source))
    first = F.min(F.struct("source.place", "anchor", "path")).alias("first")
    return (chains.groupBy("source.doc_id", "chain").agg(first, F.sum("n").alias("n"))
            .select("first.anchor", "first.path", F.array(F.struct(F.lit(0).alias("at"), "n", "doc_id")).alias("parts")))


def split_branches(classes: DataFrame) -> DataFrame:
    """Split paths into single edges and find the first document of each. Dealt by anchor, all edges that may be equal are together."""
    edges = classes.repartition("anchor").select("anchor", "path", F.col("source.doc_id").alias("doc_id"), F.posexplode("edges").alias("at", "edge"))
    firsts = edges.withColumn("first", F.min("doc_id").over(Window.partitionBy("anchor", "edge")))
    part = F.struct("at", F.lit(1).cast("long").alias("n"), F.col("first").alias("doc_id"))
    return firsts.groupBy("anchor", "path").agg(F.collect_list(part).alias("parts"))


@F.arrow_udf(CUT)
def without_spans(data: pa.Array, sizes: pa.Array, windows: pa.Array, width: pa.Array) -> pa.Array:
    """The words of each packed text that no window of some ranges covers, joined by single spaces.

    A range may go on beyond the text's last window."""
    out, done = [], 0
    for part, size in slices(windows, sizes):
        known, word, begins = numbered_words(unpacked(data.slice(done, len(part)), size))
        done += len(part)
        kept, span = np.ones(len(word), bool), width[0].as_py()
        for k, ranges in enumerate(part.to_pylist()):
            for r in ranges or ():
                end = min(begins[k] + r["last"] + span, begins[k + 1])
                if end - begins[k] - r["first"] >= span:
                    kept[begins[k] + r["first"]:end] = False
        words, ends = known[word[kept]], np.append(0, np.cumsum(kept))[begins].tolist()
        out += [{"kept": " ".join(words[i:j]), "n_words": n, "n_removed": n - j + i}
                for i, j, n in zip(ends, ends[1:], np.diff(begins).tolist())]
    return pa.array(out, pa.struct([("kept", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))


def drop_copied_spans(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove every word that lies in a window of ``width`` words which a document with a smaller doc_id also has.

    Words are what stands between ASCII white space. Windows are judged on the texts as given. Returns per row of
    ``docs`` (doc_id, text): doc_id, ``kept`` (the other words, joined by single spaces), n_words and n_removed.
    A null text has no words. A row without doc_id is returned whole, and no copy of its text is removed
    for its sake. Rows with one doc_id are one document and not copies of each other. Other columns are ignored.
    """
    if width <= ANCHOR:
        raise ValueError(f"windows need more than {ANCHOR} words")
    spark = docs.sparkSession
    limit_batches(spark)
    folder = new_workspace(spark, "spans")
    # A place is a word's number in its text; the checksum above it tells texts with one doc_id apart.
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).select(
        "*", F.xxhash64("text").alias("mark"), F.octet_length("text").alias("size"))
    docs = docs.withColumn("begin", F.shiftleft(F.pmod("mark", F.lit(1 << 30)), 32))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    known_docs = docs.where("doc_id is not null")
    firsts = stored(known_docs.groupBy("mark", "size").agg(F.min("doc_id").alias("first")), "firsts")
    found = stored(find_paths(known_docs, firsts, width), "paths")
    classes = found.repartition("anchor").groupBy("anchor", "path").agg(
        F.min(F.struct("doc_id", "place")).alias("source"), F.max("doc_id").alias("last"), F.count("*").alias("copies"), F.first("n").alias("n"),
        places(F.col("place")).alias("begins"), places(F.col("place") + F.col("n")).alias("ends"), F.first("edges").alias("edges"))
    of_anchor = Window.partitionBy("anchor")
    classes = classes.withColumn("branched", F.min("path").over(of_anchor) < F.max("path").over(of_anchor))
    # Only branches are split, so only they keep the hashes of their windows.
    classes = stored(classes.where("branched or last > source.doc_id").withColumn("edges", F.when(F.col("branched"), F.col("edges"))), "classes")
    known = compact(classes.where("not branched")).union(split_branches(classes.where("branched")))
    earlier = F.filter("parts", lambda p: p["doc_id"] < F.col("doc_id"))
    first = F.col("place") % (1 << 32)
    ranges = F.transform(earlier, lambda p: F.struct((first + p["at"]).alias("first"), (first + p["at"] + p["n"] - 1).alias("last")))
    windows = (found.select("anchor", "path", "doc_id", "place").join(known, ["anchor", "path"])
               .select("doc_id", (F.col("place") - first).alias("begin"), ranges.alias("windows")).where("size(windows) > 0")
               .groupBy("doc_id", "begin").agg(F.flatten(F.collect_list("windows")).alias("windows")))
    # All windows of a copy are in the first document with its text.
    everything = F.array(F.struct(F.lit(0).cast("long").alias("first"), F.lit(1 << 32).alias("last")))
    copies = (known_docs.select("doc_id", "begin", "mark", "size").join(firsts, ["mark", "size"]).where("first < doc_id")
              .select("doc_id", "begin").distinct().withColumn("windows", everything))
    return (compressed(docs).join(windows.unionByName(copies), ["doc_id", "begin"], "left")
            .select("doc_id", without_spans("data", "size", "windows", F.lit(width)).alias("cut")).select("doc_id", "cut.*"))
