"""Exact counts of strictly smaller values, without sorting the whole table in one task.

``count_below(df, value)`` adds, to every row, how many rows of ``df`` have a strictly
smaller value. Equal values are first collapsed with a grouped count (partial aggregation,
so a value shared by a third of the rows costs one row). The distinct values are then split
into ranges at approximate quantiles; each range is ranked in its own task, and a running
total over the handful of range totals gives each range's offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_below(df: DataFrame, value: str, out: str, ranges: int = 64) -> DataFrame:
    """``df`` with ``out``: the number of rows whose ``value`` is strictly smaller (NULLs ignored)."""
    v = F.col(value)
    counts = df.filter(v.isNotNull()).groupBy(v.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    fractions = [i / ranges for i in range(1, ranges)]
    bounds = counts.agg(F.percentile_approx(F.col("_v"), fractions, 1000).alias("_bounds"))
    # One row holding ``ranges - 1`` boundaries: a fixed, small size, safe to broadcast.
    ranged = (counts.crossJoin(F.broadcast(bounds))
              .withColumn("_range", F.size(F.filter("_bounds", lambda b: b < F.col("_v"))))
              .drop("_bounds"))
    per_range = ranged.groupBy("_range").agg(F.sum("_n").alias("_range_n"))
    # At most ``ranges`` rows: one window over them is cheap.
    offsets = per_range.withColumn(
        "_offset", F.coalesce(F.sum("_range_n").over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy("_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    below = (ranged.join(F.broadcast(offsets.select("_range", "_offset")), "_range")
             .withColumn(out, (F.col("_offset") + F.coalesce(F.sum("_n").over(within), F.lit(0)))
                         .cast("bigint"))
             .select(F.col("_v"), F.col(out)))
    return df.join(below, v.eqNullSafe(F.col("_v")), "left").drop("_v")
