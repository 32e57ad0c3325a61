"""Fact tables: sales per order line and inventory per day, store and product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import date_key, md5_key

FCT_SALES_COLUMNS = ["sales_key", "order_item_id", "order_id", "date_key", "customer_key",
                     "product_key", "store_key", "order_status", "payment_method", "quantity",
                     "unit_price", "discount_amount", "line_total", "unit_cost",
                     "gross_margin_amount", "gross_margin_pct"]
FCT_INVENTORY_COLUMNS = ["inventory_key", "date_key", "store_key", "product_key",
                         "quantity_on_hand", "quantity_reserved", "quantity_available",
                         "reorder_point", "is_below_reorder_point"]


def fct_sales(enriched: DataFrame, current_customers: DataFrame | None, dim_prod: DataFrame,
              dim_st: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Sales fact rows from enriched lines.

    ``current_customers`` holds one (customer_id, customer_key) per customer: the version
    current when the fact is built. A miss on any dimension gives a NULL key; without
    ``current_customers`` every customer_key is NULL.
    """
    prod = dim_prod.select("product_id", "product_key")
    store = dim_st.select("store_id", "store_key")
    if current_customers is None:
        keyed = enriched.withColumn("customer_key", F.lit(None).cast("string"))
    else:
        keyed = enriched.join(current_customers.select("customer_id", "customer_key"), "customer_id", "left")
    joined = (keyed.join(prod, "product_id", "left")
              .join(store, "store_id", "left"))
    return joined.select(
        md5_key("order_item_id").alias("sales_key"), "order_item_id", "order_id",
        date_key("order_date").alias("date_key"),
        "customer_key", "product_key", "store_key", "order_status", "payment_method",
        "quantity", "unit_price", "discount_amount", "line_total", "unit_cost",
        "gross_margin_amount", "gross_margin_pct", *(extra or []))


def inventory_key(snapshot_date: str = "snapshot_date", store_id: str = "store_id",
                  product_id: str = "product_id") -> F.Column:
    return md5_key(F.date_format(F.col(snapshot_date), "yyyy-MM-dd"), F.col(store_id),
                   F.col(product_id))


def fct_inventory_daily(daily: DataFrame, dim_prod: DataFrame, dim_st: DataFrame) -> DataFrame:
    """Inventory fact from one enriched snapshot per day, store and product."""
    prod = dim_prod.select("product_id", "product_key")
    store = dim_st.select("store_id", "store_key")
    joined = daily.join(store, "store_id", "left").join(prod, "product_id", "left")
    return joined.select(
        inventory_key().alias("inventory_key"),
        date_key("snapshot_date").alias("date_key"),
        "store_key", "product_key", "quantity_on_hand", "quantity_reserved",
        "quantity_available", "reorder_point", "is_below_reorder_point")


def order_month(date_key_col: str = "date_key") -> F.Column:
    """yyyyMM partition value of a yyyyMMdd date key."""
    return (F.col(date_key_col) / 100).cast("int")
