"""Removal of repeated runs of lines across a corpus.

A suffix array over the documents' sequences of lines is built round by round: classes of equal single
lines get ranks in sorted order, pairs of neighbours' ranks rank runs of two lines, and so on up to the
shortest run that counts whatever its words. Shorter runs count if they have many words, so every length
has its round. Runs that are alone drop out in each round. Equal runs form an interval of
the array; the first copy in it stays and the later ones are deleted. Longer repeated runs are unions
of these, so their later copies go whole.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from shelfwise.session import cut_lineage

CUT = StructType().add("text", StringType()).add("n_lines", IntegerType()).add("n_removed", IntegerType())
PLACE = ["doc_id", "text_key", "at"]


def sequences(docs: DataFrame) -> DataFrame:
    """One row per line that is not blank: its place among them, its number in the text, its identity."""
    numbered = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), x.alias("words")))
    filled = F.filter(numbered, lambda x: F.trim(x["words"]) != "")
    return (docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(filled).alias("at", "x"))
            .select(*PLACE, F.col("x.line").alias("first_line"), F.col("x.line").alias("last_line"),
                    F.size(F.split(F.trim("x.words"), r"\s+")).alias("n_words"),
                    F.xxhash64("x.words").alias("a"), F.xxhash64(F.lit(1), "x.words").alias("b")))


def ranked(runs: DataFrame) -> DataFrame:
    """Give runs with equal ``a`` and ``b`` the same rank, in sorted order, and drop those without a copy.

    Classes are counted before they are sorted and joined back, so a run that fills a third of the corpus
    is one row here. ``leader`` is the first place of each class.
    """
    classes = (runs.groupBy("a", "b").agg(F.count("*").alias("n"), F.min(F.struct(*PLACE)).alias("leader"))
               .where("n > 1").orderBy("a", "b")
               .select("a", "b", "leader", F.monotonically_increasing_id().alias("rank")))
    return runs.join(cut_lineage(classes), ["a", "b"]).drop("a", "b")


def repeated_runs(docs: DataFrame, min_lines: int, many_words: int) -> DataFrame:
    """Every run that has copies and ``min_lines`` lines, or fewer with more than ``many_words`` words: its
    place, its lines and its leader."""
    runs = cut_lineage(ranked(sequences(docs).withColumn("last_words", F.col("n_words"))))
    columns, later = [*PLACE, "first_line", "last_line", "leader"], Window.partitionBy("doc_id", "text_key").orderBy("at")
    wordy = []
    for _ in range(min_lines - 1):
        wordy.append(runs.where(F.col("n_words") > many_words).select(*columns))
        following = F.first(F.struct("rank", "last_line", "last_words")).over(later.rangeBetween(1, 1))
        joined = runs.select(*PLACE, "first_line", "n_words", following.alias("next"), F.col("rank").alias("a"))
        runs = cut_lineage(ranked(joined.where("next is not null").select(
            *PLACE, "first_line", F.col("next.last_line").alias("last_line"), "a", F.col("next.rank").alias("b"),
            (F.col("n_words") + F.col("next.last_words")).alias("n_words"), F.col("next.last_words").alias("last_words"))))
    return reduce(DataFrame.union, wordy, runs.select(*columns))


@F.arrow_udf(CUT)
def without_lines(texts: pa.Array, runs: pa.Array) -> pa.Array:
    out = []
    for text, cuts in zip(texts.to_pylist(), runs.to_pylist()):
        if text is None:
            out.append({"text": None, "n_lines": 0, "n_removed": 0})
            continue
        if not cuts:
            out.append({"text": text, "n_lines": text.count("\n") + 1, "n_removed": 0})
            continue
        lines, kept, at = text.split("\n"), [], 0
        for cut in sorted(cuts, key=lambda c: c["first_line"]):
            kept += lines[at:cut["first_line"]]
            at = max(at, cut["last_line"] + 1)
        kept += lines[at:]
        out.append({"text": "\n".join(kept), "n_lines": len(lines), "n_removed": len(lines) - len(kept)})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int32()), ("n_removed", pa.int32())]))


def drop_repeated_lines(docs: DataFrame, min_lines: int = 3, many_words: int = 50) -> DataFrame:
    """Delete later copies of runs of at least ``min_lines`` lines, or of more than ``many_words`` words on
    fewer lines, anywhere in the corpus.

    All rows and columns of ``docs`` (doc_id, text) come back with the shortened ``text``, and n_lines and
    n_removed (replacing columns of those names). The copy with the smallest doc_id, and there the first, is
    kept; of a run that repeats itself one period is left. Blank lines do not count and go only between
    deleted lines. Rows with the same doc_id and text are one document and keep the same lines. A null
    text stays null.
    """
    later = (repeated_runs(docs, min_lines, many_words).where(F.struct(*PLACE) != F.col("leader"))
             .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first_line", "last_line")).alias("runs")))
    extra = [c for c in docs.columns if c not in ("doc_id", "text", "n_lines", "n_removed")]
    rows = docs.select("doc_id", "text", F.struct(*extra).alias("extra") if extra else F.lit(None).alias("extra"),
                       F.xxhash64("text").alias("text_key"))
    cut = (rows.join(later, ["doc_id", "text_key"], "left")
           .select("doc_id", "extra", without_lines("text", "runs").alias("cut")))
    kept = {"doc_id": F.col("doc_id"), "text": F.col("cut.text"), **{c: F.col("extra")[c] for c in extra}}
    order = [c for c in docs.columns if c in kept]
    return cut.select(*(kept[c].alias(c) for c in order), F.col("cut.n_lines").alias("n_lines"),
                      F.col("cut.n_removed").alias("n_removed"))
