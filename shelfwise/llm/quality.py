"""A quality classifier trained without hand labels.

Simple heuristics vote on every document: good, bad or no opinion. Expectation-maximisation over the
vote patterns of all documents estimates how accurate each heuristic is, and with it the probability
that a document is good. Those probabilities train a linear scorer on hashed character trigrams,
which also judges documents on which the heuristics are silent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.groups import limit_batches

FEATURES = 1 << 12


def votes(text: Column) -> list[Column]:
    """The heuristics' votes: 1 good, -1 bad, 0 no opinion. They overlap, so that each can be judged by the others."""
    text = F.coalesce(text, F.lit(""))
    n = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, " ")

    def share(characters: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, characters, ""))) / n

    def judge(value: Column, good: float, bad: float) -> Column:
        return F.when(value > bad, -1).when(value < good, 1).otherwise(0)

    symbols = share("!|<>[]{}\\#$%&*@~^=+_")
    odd_ends = F.regexp_count(text, F.lit(r"[^\p{L}\p{N}.,;:) ] ")) / F.size(words)
    repeats = F.regexp_count(text, F.lit(r"(?<!\S)(\S+) (?=\1(?!\S))")) / F.size(words)
    variety = F.size(F.array_distinct(words)) / F.pow(F.size(words), F.lit(0.65))
    return [judge(symbols, 0.01, 0.04), judge(odd_ends, 0.03, 0.15), judge(repeats, 0.02, 0.15),
            F.when(variety < 0.6, -1).when(variety > 1, 1).otherwise(0),
            F.when(share("ABCDEFGHIJKLMNOPQRSTUVWXYZ") > 0.3, -1).otherwise(0),
            F.when(share(".") > 0, 0).when(n > 200, -1).otherwise(0)]


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that a document with each vote pattern is good.

    Votes are taken as independent given the class, and a missing one says nothing. The rounds
    re-estimate how often each labeller errs on either class and the share of good documents. They
    start from the view that one bad vote makes a bad document.
    """
    good = np.where((patterns < 0).any(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        logs = []
        for weight in (good * counts, (1 - good) * counts):
            bad = (weight @ (patterns < 0) + 1) / (weight @ (patterns != 0) + 2)
            logs.append((patterns < 0) @ np.log(bad) + (patterns > 0) @ np.log(1 - bad) + np.log(weight.sum() + 1))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return good


def features(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed character trigrams, so that length does not matter, and a
    last feature for the variety of words."""
    text = text or ""
    words = text.split(" ")
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    if len(data) < 3:
        data = np.append(data, np.zeros(3 - len(data), np.uint32))
    code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(20)
    shares = np.sqrt(np.bincount(code, minlength=FEATURES) / len(code))
    return np.append(shares, min(1.0, len(set(words)) / len(words) ** 0.65)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    offset: float

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(features(text) @ self.weights + self.offset, -30, 30))))


def reordered(x: np.ndarray, order: np.ndarray) -> np.ndarray:
    """``x`` with its rows in the given order. It is changed in place, a few columns at a time."""
    for k in range(0, x.shape[1], 64):
        x[:, k:k + 64] = x[order, k:k + 64]
    return x


def fit_scorer(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Logistic regression by gradient descent with momentum. Overwrites ``x``."""
    centre = x.mean(axis=0)
    x -= centre
    w, speed, b = np.zeros(FEATURES + 1, np.float32), np.zeros(FEATURES + 1, np.float32), 0.0
    rate = 2 / max(float(np.einsum("ij,ij->i", x, x).max()), 1e-3)
    for _ in range(400):
        gap = y - 1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30)))
        speed = 0.95 * speed + rate * (x.T @ gap / len(y) - 1e-5 * w)
        w += speed
        b += float(gap.mean())
    b -= float(centre @ w)
    return QualityModel(w, float(b))


def train(docs: DataFrame, sample: int = 6000) -> QualityModel:
    """Learn from the texts alone. Vote patterns are counted over all documents; the scorer is fitted on
    about ``sample`` documents, drawn by a hash of the id, with the labels that the patterns give.

    One task fits the scorer, on at most twice ``sample`` rows of 16 kB; the driver receives only the weights.
    """
    limit_batches(docs.sparkSession)
    ballot = docs.select("doc_id", "text", F.concat_ws(",", *(v.cast("string") for v in votes(F.col("text")))).alias("votes"))
    seen = ballot.groupBy("votes").count().collect()
    untrained = QualityModel(np.zeros(FEATURES + 1, np.float32), 1.0)
    if not seen:
        return untrained
    patterns, counts = np.array([[int(x) for x in r.votes.split(",")] for r in seen]), np.array([r["count"] for r in seen])
    good = dict(zip((r.votes for r in seen), fit_labellers(patterns, counts).tolist()))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 500):
                draw, texts, ballots = (c.slice(at, 500) for c in b.columns)
                yield pa.RecordBatch.from_arrays(
                    [draw, pa.array([features(t).tobytes() for t in texts.to_pylist()], pa.binary()),
                     pa.array([good[v] for v in ballots.to_pylist()], pa.float32())], ["draw", "x", "y"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Everything is copied out of the batches, so that each is freed, and the features are held only once.
        draws, x, y = [], bytearray(), []
        for b in batches:
            draws.append(b[0].to_numpy().copy())
            for row in b[1]:
                x += row.as_buffer()
            y.append(b[2].to_numpy().copy())
        if x:
            order = np.argsort(np.concatenate(draws), kind="stable")  # rows arrive in any order
            model = fit_scorer(reordered(np.frombuffer(x, np.float32).reshape(len(order), -1), order), np.concatenate(y)[order])
            yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.offset])],
                                             ["weights", "offset"])

    total = int(counts.sum())
    draw = F.xxhash64("doc_id")
    drawn = F.pmod(draw, F.lit(1 << 20)) < max(1, min(1 << 20, (sample << 20) // total))
    fitted = (ballot.where(drawn).select(draw.alias("draw"), "text", "votes")
              .mapInArrow(describe, "draw long, x binary, y float").limit(2 * sample)
              .mapInArrow(fit, "weights binary, offset double").collect())
    return QualityModel(np.frombuffer(fitted[0].weights, np.float32), fitted[0].offset) if fitted else untrained


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All rows and columns of ``docs`` and ``quality_score`` from 0 to 1 (replacing a column of that name).

    Whole texts are scored; a null or empty text has nothing to learn from and scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t) if t else 0.0 for t in texts.to_pylist()], pa.float64())

    return docs.withColumn("quality_score", score("text"))
