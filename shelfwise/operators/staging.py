"""Staging: the raw tables cleaned and typed row for row, with no filter and no de-duplication.

Each function takes the raw table and returns its staging view. ``lineage=True`` keeps
``_source_file`` (and the delivery day derived from it) for the models that pick the latest
row per key, where ties go to the later delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import delivery_date, trim_spaces


def _finish(raw: DataFrame, cols: list[Column], lineage: bool) -> DataFrame:
    if lineage:
        cols = cols + [F.col("_source_file"), delivery_date("_source_file").alias("_delivery_date")]
    return raw.select(*cols)


def stg_customers(raw: DataFrame, lineage: bool = False) -> DataFrame:
    return _finish(raw, [
        F.col("customer_id"),
        trim_spaces("first_name").alias("first_name"),
        trim_spaces("last_name").alias("last_name"),
        F.lower(trim_spaces("email")).alias("email"),
        F.col("phone"), F.col("address_line1"), F.col("city"), F.col("state"),
        F.col("postal_code"), F.col("country"),
        F.upper("loyalty_tier").alias("loyalty_tier"),
        F.col("signup_date").cast("date").alias("signup_date"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
    ], lineage)


def active_flag(c: str | Column) -> Column:
    """True exactly when the text upper-cased is TRUE; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(c) == F.lit("TRUE")


def stg_products(raw: DataFrame, lineage: bool = False) -> DataFrame:
    return _finish(raw, [
        F.col("product_id"), F.col("sku"),
        trim_spaces("product_name").alias("product_name"),
        F.col("category"), F.col("subcategory"), F.col("brand"),
        F.col("unit_cost").cast("decimal(12,2)").alias("unit_cost"),
        F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        active_flag("is_active").alias("is_active"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
    ], lineage)


def stg_stores(raw: DataFrame, lineage: bool = False) -> DataFrame:
    return _finish(raw, [
        F.col("store_id"),
        trim_spaces("store_name").alias("store_name"),
        F.upper("store_type").alias("store_type"),
        F.col("region"), F.col("city"), F.col("state"), F.col("country"),
        F.col("open_date").cast("date").alias("open_date"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
    ], lineage)


def stg_orders(raw: DataFrame, lineage: bool = False) -> DataFrame:
    return _finish(raw, [
        F.col("order_id"), F.col("customer_id"), F.col("store_id"),
        F.col("order_date").cast("timestamp_ntz").alias("order_date"),
        F.upper("order_status").alias("order_status"),
        F.upper("payment_method").alias("payment_method"),
        F.upper("currency").alias("currency"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
    ], lineage)


def stg_order_items(raw: DataFrame, lineage: bool = False) -> DataFrame:
    return _finish(raw, [
        F.col("order_item_id"), F.col("order_id"), F.col("product_id"),
        F.col("quantity").cast("decimal(10,0)").alias("quantity"),
        F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        F.col("discount_amount").cast("decimal(12,2)").alias("discount_amount"),
        F.col("line_total").cast("decimal(12,2)").alias("line_total"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
    ], lineage)


def stg_inventory_snapshots(raw: DataFrame, lineage: bool = False) -> DataFrame:
    return _finish(raw, [
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
        F.col("store_id"), F.col("product_id"),
        F.col("quantity_on_hand").cast("decimal(10,0)").alias("quantity_on_hand"),
        F.col("quantity_reserved").cast("decimal(10,0)").alias("quantity_reserved"),
        F.col("reorder_point").cast("decimal(10,0)").alias("reorder_point"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
    ], lineage)


STAGING = {
    "customers": stg_customers,
    "products": stg_products,
    "stores": stg_stores,
    "orders": stg_orders,
    "order_items": stg_order_items,
    "inventory_snapshots": stg_inventory_snapshots,
}


def drop_lineage(df: DataFrame) -> DataFrame:
    return df.drop("_source_file", "_delivery_date")
