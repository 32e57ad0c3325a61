"""Helpers for grouped work: groups from sorted Arrow batches, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage


def limit_batches(spark: SparkSession) -> None:
    """Have Spark hand rows to Python 4 MB at a time (or one longer row). Its default of 64 MB fills buffers
    in both processes of every running task."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def sorted_groups(batches: Iterator[pa.RecordBatch], rows: int = 1) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups of a partition sorted by its first column, at least ``rows`` rows at a time.

    Yields a table and where each of its groups begins, with the number of rows at the end. A group is
    never cut, whatever the size of the batches.
    """
    held: list[pa.RecordBatch] = []

    def cut(last: bool) -> tuple[pa.Table, np.ndarray, pa.Table]:
        table = pa.Table.from_batches(held).combine_chunks()
        key = table.column(0).to_numpy()
        starts = np.append(0, np.flatnonzero(key[1:] != key[:-1]) + 1)
        end = len(key) if last else int(starts[-1])
        return table.slice(0, end), np.append(starts[starts < end], end), table.slice(end)

    count = 0
    for b in batches:
        if not b.num_rows:
            continue
        held.append(b)
        count += b.num_rows
        if count >= rows and (len(held) == 1 or b[0][-1] != held[0][0][0]):
            table, starts, rest = cut(False)
            if len(starts) > 1:
                yield table, starts
            held, count = rest.to_batches(), len(rest)
    if held:
        table, starts, _ = cut(True)
        yield table, starts


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b): columns ``node`` and ``component``, its smallest node.

    Nodes hang under ever smaller neighbours until every component is a star. All steps are joins and
    aggregates with partial sums, so a node with very many links is no single task's burden.
    """
    now = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        now = cut_lineage(small.select("u", F.col("m").alias("v"))
                          .union(small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct())
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
