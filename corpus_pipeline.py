"""A training corpus from raw documents: filter, remove repeats, and pack into sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables.
``run`` writes every stage's result to the cluster's shared folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm import quality
from shelfwise.llm.lines import drop_repeated_lines
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.queries import table, vocabulary
from shelfwise.llm.repeats import drop_repeats
from shelfwise.session import new_workspace


def with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Documents with a new text, without those that have none left; ``n_chars`` follows the text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.where("text != ''").select(*columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good."""
    scored = quality.score_quality(docs, quality.train(docs))
    return scored.where("quality_score >= 0.5").select(*docs.columns)


def drop_line_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of runs of lines."""
    return with_text(drop_repeated_lines(docs), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each document: the one with the longest
    text. The next stage would take a second row for a repeat and remove both."""
    copies = near_duplicates(docs, words=5, percent=80).where("not kept").select("doc_id")
    rows = Window.partitionBy("doc_id").orderBy(F.length("text").desc(), "text")
    return (docs.join(copies, "doc_id", "left_anti").withColumn("row_of_document", F.row_number().over(rows))
            .where("row_of_document = 1").select(*docs.columns))


def drop_string_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the 200-byte strings that occur more than once. A character of which only some
    bytes are left goes too."""
    whole = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    kept = drop_repeats(docs, 200).where("n_removed > 0").select("doc_id", whole.alias("rest"))
    cut = docs.join(kept, "doc_id", "left").withColumn("text", F.coalesce("rest", "text"))
    return with_text(cut, docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the training sequences."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_line_copies),
    ("near duplicates", keep_one_of_each_group),
    ("repeated strings", drop_string_copies),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one made."""
    folder, docs = new_workspace(spark, "corpus"), table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
