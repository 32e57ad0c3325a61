"""Corpus jobs over a folder of Parquet tables: each takes the session and the folder, and returns its result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import quality
from shelfwise.llm.bpe import bpe_columns
from shelfwise.llm.lines import drop_repeated_lines
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.nearest import nearest
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.periodic import periodic_runs
from shelfwise.llm.repeats import drop_repeats
from shelfwise.llm.spans import drop_copied_spans
from shelfwise.llm.toxicity import score_documents
from shelfwise.llm.url_filter import judge_urls
from shelfwise.llm.vector_codes import compress_vectors
from shelfwise.session import cut_lineage

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests that show any difference."""
    encode, decode = bpe_columns(spark, vocabulary("byte_bpe_50k.json", tokenizers))
    ids = table(spark, folder, "documents").select("doc_id", encode("text").alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2(decode("ids"), 256).alias("decoded_sha256"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    cut = drop_repeats(table(spark, folder, "documents"), 200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of runs of three or more lines, or of over 50 words on fewer lines."""
    return drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; ``held_out`` marks the other fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_documents(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "spans")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, by their urls."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from a classifier that needs no labels; ``kept`` from one half on."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return (quality.score_quality(docs, quality.train(docs))
            .select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept")))


def pack_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of up to 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json", tokenizers))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), words=3, percent=85)


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, its longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    text = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(text, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as four bytes, with the error of its code and of all codes under its label."""
    books, coded = compress_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    coded = cut_lineage(coded.drop("embedding"))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def remove_copied_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 13 or more words that an earlier document has."""
    cut = drop_copied_spans(table(spark, folder, "documents"), 13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
