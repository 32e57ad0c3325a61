"""Stock reports over one snapshot per day, store and product."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["store_id", "product_id"]


def below_reorder_daily_counts(daily: DataFrame) -> DataFrame:
    flag = F.col("is_below_reorder_point")
    return (daily.groupBy("snapshot_date", "store_id")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count_if(flag).alias("below"),
                 F.count_if(flag.isNull()).alias("unknown"))
            .withColumn("below_share", F.col("below") / F.col("pairs")))


def stockout_streaks(daily: DataFrame) -> DataFrame:
    """Longest run of consecutive stock-out days per store and product (gaps and islands)."""
    out = daily.filter(F.col("quantity_on_hand") <= 0).select(*PAIR, "snapshot_date")
    w = Window.partitionBy(*PAIR).orderBy("snapshot_date")
    islands = out.withColumn("_island", F.date_sub(F.col("snapshot_date"),
                                                   F.row_number().over(w).cast("int")))
    runs = (islands.groupBy(*PAIR, "_island")
            .agg(F.count(F.lit(1)).alias("_len"), F.min("snapshot_date").alias("_start")))
    return (runs.groupBy(*PAIR)
            .agg(F.sum("_len").cast("bigint").alias("stockout_days"),
                 F.max("_len").cast("int").alias("longest_streak"),
                 F.min_by("_start", F.struct(-F.col("_len"), F.col("_start"))).alias("streak_start")))


def inventory_gap_fill(daily: DataFrame) -> DataFrame:
    """Each store-product series completed to one row per day, missing days carrying the
    latest earlier snapshot (its NULLs included)."""
    spans = (daily.groupBy(*PAIR)
             .agg(F.min("snapshot_date").alias("_first"), F.max("snapshot_date").alias("_last")))
    days = spans.select(*PAIR, F.explode(F.sequence("_first", "_last")).alias("snapshot_date"))
    snaps = daily.select(*PAIR, "snapshot_date",
                         F.struct("quantity_on_hand", "quantity_reserved", "reorder_point")
                         .alias("_snap"))
    w = (Window.partitionBy(*PAIR).orderBy("snapshot_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = (days.join(snaps, PAIR + ["snapshot_date"], "left")
              .withColumn("_carried", F.last("_snap", ignorenulls=True).over(w)))
    return filled.select("snapshot_date", *PAIR,
                         F.col("_carried.quantity_on_hand").alias("quantity_on_hand"),
                         F.col("_carried.quantity_reserved").alias("quantity_reserved"),
                         F.col("_carried.reorder_point").alias("reorder_point"),
                         F.col("_snap").isNull().alias("is_filled"))


def latest_with_units(daily: DataFrame, enriched: DataFrame, fields: list[str], period_end: _dt.date,
                      window_days: int) -> DataFrame:
    """Per store and product the ``fields`` of its latest snapshot by period end (in ``_s``) and the units sold
    in the last ``window_days`` days (``units``, 0 without sales)."""
    start = period_end - _dt.timedelta(days=window_days - 1)
    latest = (daily.filter(F.col("snapshot_date") <= F.lit(period_end))
              .groupBy(*PAIR).agg(F.max_by(F.struct("snapshot_date", *fields), "snapshot_date").alias("_s")))
    sold = (enriched.filter((F.col("quantity") > 0)
                            & F.to_date("order_date").between(F.lit(start), F.lit(period_end)))
            .groupBy(*PAIR).agg(F.sum("quantity").alias("_units")))
    return latest.join(sold, PAIR, "left").withColumn(
        "units", F.coalesce(F.col("_units"), F.lit(0)).cast("decimal(38,0)"))


def replenishment_plan(daily: DataFrame, enriched: DataFrame, dim_product: DataFrame,
                       period_end: _dt.date = _dt.date(2026, 8, 31), window_days: int = 28) -> DataFrame:
    """What to order for each store and product that is below its reorder point: enough to sell on for
    ``window_days`` at the recent pace and still hold the reorder point. An unknown product or cost gives a
    NULL cost."""
    stock = latest_with_units(daily, enriched, ["quantity_available", "reorder_point", "is_below_reorder_point"],
                              period_end, window_days)
    quantity = (F.col("_s.reorder_point") + F.col("units") - F.col("_s.quantity_available")).cast("decimal(38,0)")
    return (stock.filter("_s.is_below_reorder_point")
            .join(dim_product.select("product_id", "unit_cost"), "product_id", "left")
            .select(*PAIR, F.col("_s.snapshot_date").alias("as_of"), "_s.quantity_available", "_s.reorder_point",
                    F.col("units").alias("units_28d"), quantity.alias("order_quantity"),
                    (quantity * F.col("unit_cost")).cast("decimal(38,2)").alias("order_cost")))


def stock_movement_reconciliation(daily: DataFrame, enriched: DataFrame) -> DataFrame:
    """Each snapshot's stock change since the one before, against the units sold meanwhile.

    What sales do not explain is positive when goods came in and negative when stock was lost. Sales are
    summed per day and then run along with the snapshots as one total, so that no sale is matched with
    a range of dates. Lines of cancelled orders do not count.
    """
    cancelled = F.coalesce(F.trim("order_status") == "CANCELLED", F.lit(False))
    sold = (enriched.filter(~cancelled).dropna(subset=[*PAIR, "order_date"])
            .groupBy(*PAIR, F.to_date("order_date").alias("day")).agg(F.sum("quantity").alias("sold")))
    events = (daily.select(*PAIR, F.col("snapshot_date").alias("day"), "quantity_on_hand", F.lit(1).alias("is_snapshot"))
              .unionByName(sold.withColumn("is_snapshot", F.lit(0)), allowMissingColumns=True))
    upto = (Window.partitionBy(*PAIR).orderBy("day", "is_snapshot")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_order = Window.partitionBy(*PAIR).orderBy("day")
    snaps = (events.withColumn("total", F.coalesce(F.sum("sold").over(upto), F.lit(0))).filter("is_snapshot = 1")
             .withColumn("before", F.lag(F.struct("day", "quantity_on_hand", "total")).over(in_order))
             .filter("before is not null"))
    change = F.col("quantity_on_hand") - F.col("before.quantity_on_hand")
    units = F.col("total") - F.col("before.total")
    return snaps.select(*PAIR, F.col("day").alias("snapshot_date"), F.col("before.day").alias("previous_date"),
                        change.cast("decimal(11,0)").alias("stock_change"), units.cast("decimal(38,0)").alias("units_sold"),
                        (change + units).cast("decimal(38,0)").alias("unexplained"))


def days_of_supply(daily: DataFrame, enriched: DataFrame,
                   period_end: _dt.date = _dt.date(2026, 8, 31), window_days: int = 28) -> DataFrame:
    """Days of stock left at period end from on-hand stock and the last weeks' unit sales."""
    joined = latest_with_units(daily, enriched, ["quantity_on_hand"], period_end, window_days)
    units = F.col("units")
    avg = units.cast("double") / F.lit(float(window_days))
    on_hand = F.col("_s.quantity_on_hand")
    return joined.select(
        *PAIR, F.col("_s.snapshot_date").alias("as_of"), on_hand.alias("on_hand"),
        units.alias("units_28d"), avg.alias("avg_daily_units"),
        F.when((units == 0) | on_hand.isNull(), F.lit(None).cast("double"))
        .otherwise(on_hand.cast("double") / avg).alias("days_of_supply"))
