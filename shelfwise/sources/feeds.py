"""Delivered feed tables: one row per line of a delivery file, every business value as text.

A delivered table may hold a file twice (a repeated delivery); a line is one distinct
(source_file, line_number). Extraction turns the missing-value tokens into NULL and
keeps every other value exactly as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.contracts import ALL_FEEDS, FeedContract
from shelfwise.functions.expressions import delivery_date, missing_to_null

LINE_KEY = ["source_file", "line_number"]


def feed_path(data_dir: str, contract: FeedContract) -> str:
    return f"{data_dir.rstrip('/')}/{contract.table}.parquet"


def read_feed_table(spark: SparkSession, data_dir: str, contract: FeedContract) -> DataFrame:
    """The delivered table as stored: business columns as text plus source_file, line_number."""
    return spark.read.parquet(feed_path(data_dir, contract))


def extract_lines(delivered: DataFrame, contract: FeedContract, distinct: bool = True) -> DataFrame:
    """Extracted lines: feed, source_file, line_number, delivery_date and business columns.

    Missing-value tokens become NULL. Columns of the contract that the delivery lacks are
    left out, so a later check can fail the file for a missing required column.
    """
    present = [c for c in contract.column_names if c in delivered.columns]
    key = contract.unique_key if contract.unique_key in present else None
    df = delivered.select("source_file", F.col("line_number").cast("bigint").alias("line_number"),
                          *[(missing_to_null(c) if c == key else F.col(c).cast("string")).alias(c) for c in present])
    if distinct:
        # Rows sharing (source_file, line_number) are copies of one delivered line, so a
        # plain distinct keeps one of each; it aggregates by hash, where dropping duplicates
        # on a subset of columns would sort to pick a first row. Lines are dealt by file and key,
        # as the search for repeated keys needs them, so whole lines are shuffled once for both.
        # Other per-value expressions come after it, to leave only hashing on the scan side.
        if key:
            df = df.repartition("source_file", key)
        df = df.distinct()
    return df.select(
        F.lit(contract.feed).alias("feed"),
        F.col("source_file"),
        F.col("line_number"),
        delivery_date("source_file").alias("delivery_date"),
        *[F.col(c) if c == key else missing_to_null(c).alias(c) for c in present],
    )


def feed_lines(spark: SparkSession, data_dir: str, contract: FeedContract,
               distinct: bool = True) -> DataFrame:
    """Extracted, de-duplicated lines of one feed read from its delivered table."""
    return extract_lines(read_feed_table(spark, data_dir, contract), contract, distinct)


def all_feed_lines(spark: SparkSession, data_dir: str,
                   feeds: tuple[FeedContract, ...] = ALL_FEEDS) -> dict[str, DataFrame]:
    return {c.feed: feed_lines(spark, data_dir, c) for c in feeds}
