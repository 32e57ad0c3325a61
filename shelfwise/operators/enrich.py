"""Intermediate models: current order lines and orders, margin per line, stock availability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.latest import latest_per_key
from shelfwise.operators.staging import drop_lineage

ENRICHED_COLUMNS = ["order_item_id", "order_id", "product_id", "customer_id", "store_id",
                    "order_date", "order_status", "payment_method", "quantity", "unit_price",
                    "discount_amount", "line_total", "unit_cost", "gross_margin_amount",
                    "gross_margin_pct"]
INVENTORY_ENRICHED_COLUMNS = ["snapshot_date", "store_id", "product_id", "quantity_on_hand",
                              "quantity_reserved", "quantity_available", "reorder_point",
                              "is_below_reorder_point"]


def latest_order_state(stg_orders_lineage: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """One row per order_id: its latest delivered state (greatest updated_at, then later delivery)."""
    latest = latest_per_key(stg_orders_lineage.filter(F.col("order_id").isNotNull()), ["order_id"])
    return latest if keep_lineage else drop_lineage(latest)


def current_order_lines(stg_items_lineage: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """One row per order_item_id: its latest delivered version."""
    latest = latest_per_key(stg_items_lineage.filter(F.col("order_item_id").isNotNull()),
                            ["order_item_id"])
    return latest if keep_lineage else drop_lineage(latest)


def gross_margin_amount(line_total: F.Column, unit_cost: F.Column, quantity: F.Column) -> F.Column:
    return (line_total - unit_cost * quantity).cast("decimal(24,2)")


def gross_margin_pct(margin: F.Column, line_total: F.Column) -> F.Column:
    """Margin over line total, NULL when the total is 0 or NULL."""
    return F.when((line_total == 0) | line_total.isNull(), F.lit(None).cast("double")).otherwise(
        (margin / line_total).cast("double"))


def enrich_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Join current lines to their order (inner) and product (left) and derive the margin.

    ``products`` needs product_id and unit_cost, one row per product_id.
    """
    o = orders.select("order_id", "customer_id", "store_id", "order_date", "order_status",
                      "payment_method")
    p = products.select("product_id", "unit_cost")
    li = lines.select("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                      "discount_amount", "line_total")
    joined = li.join(o, "order_id").join(p, "product_id", "left")
    margin = gross_margin_amount(F.col("line_total"), F.col("unit_cost"), F.col("quantity"))
    return (joined.withColumn("gross_margin_amount", margin)
            .withColumn("gross_margin_pct", gross_margin_pct(F.col("gross_margin_amount"),
                                                             F.col("line_total")))
            .select(*ENRICHED_COLUMNS))


def int_order_items_enriched(stg_items_lineage: DataFrame, stg_orders_lineage: DataFrame,
                             dim_prod: DataFrame) -> DataFrame:
    return enrich_lines(current_order_lines(stg_items_lineage),
                        latest_order_state(stg_orders_lineage), dim_prod)


def int_inventory_enriched(stg_inventory: DataFrame) -> DataFrame:
    """Available stock (on hand minus reserved, may be negative) and the below-reorder flag."""
    available = (F.col("quantity_on_hand") - F.col("quantity_reserved")).cast("decimal(11,0)")
    extra = [c for c in ("_source_file", "_delivery_date", "updated_at") if c in stg_inventory.columns]
    return stg_inventory.select(
        "snapshot_date", "store_id", "product_id", "quantity_on_hand", "quantity_reserved",
        available.alias("quantity_available"), "reorder_point",
        (available < F.col("reorder_point")).alias("is_below_reorder_point"),
        *extra)


def daily_inventory(inv_enriched_lineage: DataFrame) -> DataFrame:
    """One snapshot per (snapshot_date, store_id, product_id): the latest delivered one."""
    latest = latest_per_key(inv_enriched_lineage, ["snapshot_date", "store_id", "product_id"])
    return latest.select(*INVENTORY_ENRICHED_COLUMNS)
