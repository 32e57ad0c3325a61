"""Order delivery reports over the raw orders and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.contracts import ORDER_ITEMS
from shelfwise.functions.expressions import delivery_date
from shelfwise.operators.latest import latest_per_key
from shelfwise.operators.loading import typed_value


def late_arriving_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders first delivered at least a day after they were placed."""
    rows = (raw_orders.filter(F.col("order_date").isNotNull())
            .select("order_id", delivery_date("_source_file").alias("_day"), "order_date"))
    first = (rows.groupBy("order_id")
             .agg(F.min(F.struct("_day", "order_date")).alias("_first")))
    out = first.select("order_id", F.col("_first.order_date").alias("order_date"),
                       F.col("_first._day").alias("first_delivery_date"))
    lag = F.datediff("first_delivery_date", F.to_date("order_date"))
    return out.withColumn("lag_days", lag.cast("int")).filter(F.col("lag_days") >= 1)


def order_status_history(raw_orders: DataFrame) -> DataFrame:
    """For orders seen with two or more statuses: when each status was first seen."""
    status = F.upper(F.trim(F.col("order_status")))
    per = (raw_orders.filter(status.isNotNull())
           .groupBy("order_id", status.alias("status"))
           .agg(F.min("updated_at").alias("first_updated_at"),
                F.min(delivery_date("_source_file")).alias("first_delivery_date")))
    statuses = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    return per.withColumn("_k", statuses).filter(F.col("_k") >= 2).drop("_k")


def orphan_order_lines(raw_items: DataFrame, raw_orders: DataFrame,
                       raw_products: DataFrame) -> DataFrame:
    """Raw order lines whose order never arrived ('order') or whose product is unknown ('product')."""
    items = raw_items.select("_source_file", "order_item_id", "order_id", "product_id")
    orders = raw_orders.select(F.col("order_id").alias("_oid")).distinct()
    products = raw_products.select(F.col("product_id").alias("_pid")).distinct()
    no_order = (items.join(orders, F.col("order_id") == F.col("_oid"), "left_anti")
                .withColumn("issue", F.lit("order")))
    no_product = (items.join(products, F.col("product_id") == F.col("_pid"), "left_anti")
                  .withColumn("issue", F.lit("product")))
    return no_order.unionByName(no_product)


def reconciliation_bridge(checked_items: DataFrame, failed_files: DataFrame, stg_items_lineage: DataFrame,
                          raw_orders: DataFrame) -> DataFrame:
    """(delivery_date, outcome, lines, revenue): where every delivered order line ends on its way to the sales fact.

    ``checked_items`` are all delivered lines with their validation, ``failed_files`` (source_file) those that loaded
    nothing. A line is rejected, lies in a failed file, is superseded by another version of itself, has no order,
    or is in the fact. Each line is looked up by its own id and its order's id, so the counts add up.
    """
    kept = latest_per_key(stg_items_lineage.filter(F.col("order_item_id").isNotNull()), ["order_item_id"]).select(
        F.col("order_item_id").alias("_kept_id"), F.col("_source_file").alias("_kept_file"))
    orders = raw_orders.filter(F.col("order_id").isNotNull()).select(F.col("order_id").alias("_order")).distinct()
    failed = failed_files.select(F.col("source_file").alias("_failed")).distinct()
    amount = next(c for c in ORDER_ITEMS.columns if c.name == "line_total")
    lines = (checked_items.select("source_file", "delivery_date", "validation_error", "order_item_id", "order_id", typed_value(amount)[0].alias("_amount"))
             .join(failed, F.col("source_file") == F.col("_failed"), "left")
             .join(kept, F.col("order_item_id") == F.col("_kept_id"), "left")
             .join(orders, F.col("order_id") == F.col("_order"), "left"))
    outcome = (F.when(F.col("validation_error").isNotNull(), "rejected").when(F.col("_failed").isNotNull(), "file_failed")
               .when(~F.col("_kept_file").eqNullSafe(F.col("source_file")), "superseded")
               .when(F.col("_order").isNull(), "no_order").otherwise("in_fact"))
    return (lines.groupBy("delivery_date", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue")))
