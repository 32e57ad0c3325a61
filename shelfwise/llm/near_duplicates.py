"""Near-duplicate documents by a chosen-path join of their sets of word shingles.

Documents with equal sets are one set from the start. Each of several independent trees branches the sets
by chosen minwise tokens until nodes are small, and nodes are compared by sketches of the sets. What may
be similar is gathered once into groups, and there every link is confirmed on the full sets. The number
of trees follows from the recall wanted at the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.groups import connected_components, limit_batches, sorted_groups
from shelfwise.session import cut_lineage

TOKENS = 64
DEPTH = 3
NODE_ROWS = 20_000
BLOCK_ROWS = 4_000
ODD = np.random.default_rng(11).integers(0, 1 << 63, TOKENS, np.uint64) * np.uint64(2) + np.uint64(1)


def word_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles of ``words`` words.

    Words are what stands between ASCII white space, with A-Z in lower case. A text with fewer words has
    all of them as its one shingle, and one without words has none.
    """
    import xxhash

    cut = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = cut.flatten().dictionary_encode()
    known = flat.dictionary.to_pylist()
    at = flat.indices.to_numpy()
    real = np.array([bool(w) for w in known], bool)[at] if known else np.zeros(0, bool)
    ends = np.append(0, np.cumsum(real))[cut.offsets.to_numpy()]
    h = np.array([xxhash.xxh3_64_intdigest(w) for w in known], np.uint64)[at[real]] if known else np.zeros(0, np.uint64)

    def joined(parts: list[np.ndarray]) -> np.ndarray:
        out = np.full(len(parts[0]), len(parts), np.uint64)
        for p in parts:
            out = (out ^ p) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(31)
        return out

    every = joined([h[k:len(h) - words + 1 + k] for k in range(words)]) if len(h) >= words else h[:0]
    return [np.unique(every[i:j - words + 1]) if j - i >= words
            else joined([h[k:k + 1] for k in range(i, j)]) if j > i else h[:0]
            for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())]


def minwise(s: np.ndarray) -> np.ndarray:
    """The set's minwise token under each of ``TOKENS`` hash functions, as 32 bits."""
    low = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(s), 4096):
        mixed = s[k:k + 4096, None] * ODD
        low = np.minimum(low, (mixed ^ (mixed >> np.uint64(33))).min(axis=0))
    return (low * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(32)).astype(np.uint32)


def describe(docs: DataFrame, words: int) -> DataFrame:
    """Per document: the size of its set, a 128-bit key that equal sets share, and its minwise tokens."""
    import xxhash

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = word_sets(b[1], words)
            yield pa.RecordBatch.from_arrays(
                [b[0], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([minwise(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "set_key", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, tokens binary")


def paths(depth: int, trees: int, seed: int):
    """Adds to each row one path per tree: a hash of ``depth`` minwise tokens that the path itself chooses."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            tokens = np.frombuffer(b"".join(b[1].to_pylist()), np.uint32).reshape(-1, TOKENS)
            rows, out = np.arange(len(tokens)), []
            for t in range(trees):
                path = np.full(len(tokens), (seed * 1000 + t + 1) * 0x9E3779B97F4A7C15 % (1 << 64), np.uint64)
                for _ in range(depth):
                    token = tokens[rows, (path >> np.uint64(40)) % np.uint64(TOKENS)]
                    path = (path ^ token) * np.uint64(0xD6E8FEB86659FD93)
                    path ^= path >> np.uint64(32)
                out.append(path.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*out, np.empty(0, np.int64)])),
                                              pa.array(np.tile(b[0].to_numpy(), trees))], ["path", "doc_id"])
    return run


def similar_in_node(tokens: np.ndarray, least: float) -> np.ndarray:
    """For each row the first row of its group; groups are linked by sketches that agree in a share of
    at least ``least``. Rows already reached are not compared with each other."""
    group, left = np.full(len(tokens), -1), np.arange(len(tokens))
    while len(left):
        first, left = left[0], left[1:]
        group[first], queue = first, [first]
        while queue and len(left):
            near = (tokens[left] == tokens[queue.pop()]).mean(axis=1) >= least
            group[left[near]] = first
            queue += left[near].tolist()
            left = left[~near]
    return group


def candidates(sets: DataFrame, least: float, trees: int) -> DataFrame:
    """Links (a, b) that connect all sets which meet in a node of some tree and may be similar.

    A node with more than ``NODE_ROWS`` sets is branched further, by more tokens along more trees; its sets
    are also compared with its first one, so that a crowd of near copies stays connected.
    """
    found, depth, seed, work = None, DEPTH, 0, sets.select("doc_id", "tokens")
    tokens = sets.select("doc_id", "tokens")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in sorted_groups(batches, 4096):
            ids = table.column("doc_id").to_numpy()
            rows = np.frombuffer(b"".join(table.column("tokens").to_pylist()), np.uint32).reshape(-1, TOKENS)
            a, b = [], []
            for i, j in zip(starts[:-1].tolist(), starts[1:].tolist()):
                group = similar_in_node(rows[i:j], least)
                linked = np.flatnonzero(group != np.arange(j - i))
                a.append(ids[i + linked])
                b.append(ids[i + group[linked]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    while True:
        member = cut_lineage(work.mapInArrow(paths(depth, trees, seed), "path long, doc_id long"))
        nodes = member.groupBy("path").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1")
        nodes = cut_lineage(nodes)
        small = member.join(nodes.where(F.col("n") <= NODE_ROWS).select("path"), "path").join(tokens, "doc_id")
        pairs = (small.select("path", "doc_id", "tokens").repartition("path").sortWithinPartitions("path", "doc_id")
                 .mapInArrow(compare, "a long, b long").distinct())
        found = pairs if found is None else found.union(pairs)
        large = nodes.where(F.col("n") > NODE_ROWS)
        if large.isEmpty() or depth >= 24:
            return found
        crowd = cut_lineage(member.join(large.select("path", "first"), "path").select("doc_id", "first").distinct())
        found = found.union(crowd.where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
        work = tokens.join(crowd.select("doc_id").distinct(), "doc_id", "left_semi")
        depth, seed = depth * 2, seed + 1


def links_between(sets: list[np.ndarray], tokens: np.ndarray, percent: int, least: float) -> list[tuple[int, int]]:
    """Links that connect all pairs with 100 * intersection >= percent * union. Pairs that are connected
    already, or whose sizes or sketches rule them out, are not compared."""
    size, group, links = np.array([len(s) for s in sets]), np.arange(len(sets)), []
    for i in range(1, len(sets)):
        low, high = np.minimum(size[:i], size[i]), np.maximum(size[:i], size[i])
        fits = np.flatnonzero((100 * low >= percent * high) & (group[:i] != group[i]))
        fits = fits[(tokens[fits] == tokens[i]).mean(axis=1) >= least] if len(fits) else fits
        for j in fits.tolist():
            if group[j] == group[i]:
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (size[i] + size[j] - both):
                links.append((i, j))
                group[group == group[i]] = group[j]
    return links


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, recall: float = 0.9999) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` % or more.

    Returns per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id (the smallest doc_id that
    links lead to, its own included) and kept (whether it is that one). ``recall`` is the chance to find a
    single pair right at the threshold. Null texts and texts without words are linked with nothing.
    Rows with one doc_id count as one document. Other columns are ignored.
    """
    limit_batches(docs.sparkSession)
    threshold = percent / 100
    least = threshold - 4 * math.sqrt(threshold * (1 - threshold) / TOKENS)
    trees = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** DEPTH))

    described = cut_lineage(describe(docs, words))
    leaders = cut_lineage(described.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("leader")))
    distinct = cut_lineage(described.join(leaders.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi")
                           .select("doc_id", "tokens").dropDuplicates(["doc_id"]))
    rough = connected_components(candidates(distinct, least, trees))

    # A large group is a triangle of cells, each with two of its blocks, so no task holds all of it.
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    sized = rough.join(rough.groupBy("component").agg(F.count("*").alias("n")), "component")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cell = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                       lambda k: F.xxhash64("component", F.least("own", k), F.greatest("own", k)))
    placed = (sized.withColumn("blocks", blocks).withColumn("own", own)
              .select(F.col("node").alias("doc_id"), cell.alias("cells")))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(placed, "doc_id").select(
        F.explode("cells").alias("cell"), "doc_id", "text")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in sorted_groups(batches, 256):
            ids, sets = table.column("doc_id").to_pylist(), word_sets(table.column("text").combine_chunks(), words)
            tokens = np.stack([minwise(s) for s in sets])
            found = [(ids[i + x], ids[i + y]) for i, j in zip(starts[:-1].tolist(), starts[1:].tolist())
                     for x, y in links_between(sets[i:j], tokens[i:j], percent, least)]
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    links = texts.repartition("cell").sortWithinPartitions("cell").mapInArrow(confirm, "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "leader")
    whole = leaders.join(groups, "leader", "left").select("set_key", F.coalesce("component", "leader").alias("component_id"))
    return (described.select("doc_id", "n_shingles", "set_key").join(whole, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
