"""Toxic passages by maximum-scoring segments.

Each hashed word has a log-odds score between toxic and clean documents, smoothed by a Dirichlet
prior. Less a constant drift, the scores of a clean text sum downwards, and passages whose sum rises
stand out: a linear scan finds all maximal ones. Their sums are calibrated by the extreme-value law of
such maxima, so that long texts do not score higher by chance, and a logistic curve fitted on
the labelled documents turns the result into a probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage

BUCKETS = 1 << 19


@dataclass(frozen=True)
class ToxicityModel:
    """``scores`` by word bucket; ``decay`` and ``offset`` calibrate a segment's sum by the text's length."""

    scores: np.ndarray
    decay: float
    offset: float


def buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word of every text, and where each text's begin (and the last one's end)."""
    cut = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\s+")
    flat = cut.flatten().dictionary_encode()
    known = np.array([zlib.crc32(w.strip(".,;:!?\"'()[]{}*#%&$|-").encode()) % BUCKETS
                      for w in flat.dictionary.to_pylist()], np.int32)
    return known[flat.indices.to_numpy()], cut.offsets.to_numpy().astype(np.int64)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, sum) of a sequence, in one pass over its rising runs.

    A candidate joins an earlier one when the sum before that one is lower and its own end is higher;
    the candidates that remain are the maximal segments.
    """
    total = np.append(0.0, np.cumsum(scores, dtype=np.float64))
    up = np.flatnonzero(np.diff(np.concatenate([[False], scores > 0, [False]]).astype(np.int8)))
    found: list[tuple[int, int, float, float]] = []
    for i, j in zip(up[::2].tolist(), up[1::2].tolist()):
        low, high = total[i], total[j]
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k -= 1
            if k < 0 or found[k][3] >= high:
                found.append((i, j, low, high))
                break
            i, low = found[k][0], found[k][2]
            del found[k:]
    return [(i, j, float(high - low)) for i, j, low, high in found]


def count_words(labelled: DataFrame) -> DataFrame:
    """In how many toxic and clean documents each bucket occurs; ``labelled`` has text and toxic."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, BUCKETS + 1), np.int64)
        for b in batches:
            ids, ends = buckets(b[0])
            doc = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
            once = np.unique(doc * BUCKETS + ids)
            toxic = b[1].to_numpy(zero_copy_only=False)
            for c in (0, 1):
                held[c][:BUCKETS] += np.bincount(once[toxic[once // BUCKETS] == c] % BUCKETS, minlength=BUCKETS)
                held[c][BUCKETS] += int((toxic == c).sum())
        seen = np.flatnonzero(held.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(held[0][seen]), pa.array(held[1][seen])],
                                         ["bucket", "clean", "toxic"])

    return (labelled.select("text", F.col("toxic").cast("int")).mapInArrow(run, "bucket long, clean long, toxic long")
            .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def train(labelled: DataFrame, prior: float = 10.0, drift: float = 0.7) -> ToxicityModel:
    """Learn word scores from documents with ``text`` and ``toxic`` (0 or 1; rows without it are left out).

    ``prior`` is the weight, in documents, of a Dirichlet prior that expects every word as often in
    toxic as in clean documents. The counts sent to Spark's driver are bounded by ``BUCKETS``.
    """
    counts = count_words(labelled.where("toxic in (0, 1)")).toPandas()
    clean, toxic = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    clean[counts.bucket], toxic[counts.bucket] = counts.clean, counts.toxic
    n_clean, n_toxic = clean[BUCKETS] + 1, toxic[BUCKETS] + 1
    share = n_toxic / (n_toxic + n_clean)
    odds = (np.log((toxic + prior * share) / (n_toxic + prior * share))
            - np.log((clean + prior * (1 - share)) / (n_clean + prior * (1 - share))))[:BUCKETS]
    scores = odds - drift
    # The decay solves sum(p * exp(decay * score)) = 1 over the words of clean documents.
    p = clean[:BUCKETS] / max(clean[:BUCKETS].sum(), 1)
    low, high = 1e-3, 20.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if (p * np.exp(np.minimum(mid * scores, 500))).sum() < 1 else (low, mid)
    return ToxicityModel(scores.astype(np.float32), low, float(np.log(0.1)))


def find_segments(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: ``evidence``, the calibrated sum over its significant passages, and the passages
    themselves as ``spans`` (start and end in words, calibrated score).

    A passage is significant when fewer than one such sum is expected in a clean text of that length.
    A null or empty text has no passages and no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for b in batches:
            ids, ends = buckets(b[1])
            scores, evidence, spans = m.scores[ids], [], []
            for i, j in zip(ends[:-1].tolist(), ends[1:].tolist()):
                chance = np.log(max(j - i, 1)) + m.offset
                found = [(s, e, m.decay * x - chance) for s, e, x in segments(scores[i:j])]
                found = [x for x in found if x[2] > 0]
                evidence.append(sum(x[2] for x in found))
                spans.append([{"start": s, "end": e, "score": x} for s, e, x in found])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([b[0], pa.array(evidence, pa.float64()), pa.array(spans, kind)],
                                             ["doc_id", "evidence", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, evidence double, spans array<struct<start:long,end:long,score:double>>")


def calibrate(evidence: DataFrame) -> tuple[float, float]:
    """Slope and offset of the logistic curve from ``evidence`` to ``toxic``.

    Fitted on counts in steps of a quarter up to 50, so what reaches Spark's driver is bounded.
    """
    step = F.least(F.floor(F.col("evidence") * 4), F.lit(200)).alias("step")
    rows = evidence.where("toxic in (0, 1)").groupBy(step).agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()
    if not rows:
        return 1.0, -2.0
    x = np.array([[r.step / 4, 1.0] for r in rows])
    y, n, w = (np.array(v, float) for v in ([r.toxic for r in rows], [r.n for r in rows], [1.0, 0.0]))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - n * p) - 1e-2 * w
        w = w + np.clip(np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope), -2, 2)
    return float(w[0]), float(w[1])


def score_documents(docs: DataFrame, labels: DataFrame, most_labels: int = 200_000) -> DataFrame:
    """Score every document of ``docs`` (doc_id, text) with a model learnt from ``labels`` (doc_id, toxic).

    Returns doc_id, ``score`` from 0 to 1 and ``spans`` with the toxic passages. Only the documents
    named in ``labels`` are learnt from. The words' odds come from at most ``most_labels`` of them, drawn by a hash of the id;
    these labels go to every executor, so that no text is moved. Other columns are ignored; rows with a null id are scored too.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = known.where("doc_id is not null and toxic in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
    model = train(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))
    found = cut_lineage(find_segments(docs, model))
    slope, offset = calibrate(found.select("doc_id", "evidence").join(known, "doc_id"))
    return found.select("doc_id", (1 / (1 + F.exp(-(F.col("evidence") * slope + offset)))).alias("score"), "spans")
