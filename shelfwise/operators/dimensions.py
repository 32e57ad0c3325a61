"""Dimensions of the star schema: date, product, store and customer."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.expressions import date_key, md5_key, timestamp_text
from shelfwise.operators.latest import latest_per_key

# Calendar range of the date dimension: first day and the exclusive end day.
DATE_SPINE_START = _dt.date(2024, 1, 1)
DATE_SPINE_END = _dt.date(2027, 12, 31)


def date_spine(spark: SparkSession, start: _dt.date = DATE_SPINE_START,
               end: _dt.date = DATE_SPINE_END) -> DataFrame:
    """One row per day from ``start`` up to ``end`` exclusive."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(start), F.date_sub(F.lit(end), 1), F.expr("interval 1 day"))).alias("calendar_date"))


def dim_date(spark: SparkSession, start: _dt.date = DATE_SPINE_START,
             end: _dt.date = DATE_SPINE_END) -> DataFrame:
    d = F.col("calendar_date")
    return date_spine(spark, start, end).select(
        date_key(d).alias("date_key"),
        d.alias("calendar_date"),
        F.date_format(d, "EEE").alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.concat(F.lit("FY"), F.year(d).cast("string"), F.lit("-Q"),
                 F.quarter(d).cast("string")).alias("fiscal_period"),
    )


DIM_PRODUCT_COLUMNS = ["product_key", "product_id", "sku", "product_name", "category",
                       "subcategory", "brand", "unit_cost", "unit_price", "is_active"]
DIM_STORE_COLUMNS = ["store_key", "store_id", "store_name", "store_type", "region", "city",
                     "state", "country", "open_date"]
DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "first_name", "last_name", "email",
                        "phone", "city", "state", "country", "loyalty_tier", "signup_date",
                        "valid_from", "valid_to", "is_current"]


def dim_product(stg_products_lineage: DataFrame) -> DataFrame:
    """Current row of every product (inactive ones included), keyed by MD5 of product_id.

    Input is stg_products with lineage, so that ties on updated_at go to the later delivery.
    """
    current = latest_per_key(stg_products_lineage.filter(F.col("product_id").isNotNull()),
                             ["product_id"])
    return current.select(md5_key("product_id").alias("product_key"), *DIM_PRODUCT_COLUMNS[1:])


def dim_store(stg_stores_lineage: DataFrame) -> DataFrame:
    current = latest_per_key(stg_stores_lineage.filter(F.col("store_id").isNotNull()),
                             ["store_id"])
    return current.select(md5_key("store_id").alias("store_key"), *DIM_STORE_COLUMNS[1:])


def customer_key(customer_id: str = "customer_id", valid_from: str = "valid_from") -> F.Column:
    return md5_key(F.col(customer_id), timestamp_text(F.col(valid_from)))


def dim_customer(snapshot: DataFrame) -> DataFrame:
    """Every customer history version with a key, its validity interval and a current flag."""
    return snapshot.select(
        customer_key("customer_id", "scd_valid_from").alias("customer_key"),
        "customer_id", "first_name", "last_name", "email", "phone", "city", "state",
        "country", "loyalty_tier", "signup_date",
        F.col("scd_valid_from").alias("valid_from"),
        F.col("scd_valid_to").alias("valid_to"),
        F.col("scd_valid_to").isNull().alias("is_current"),
    )


def current_customer_keys(dim_cust: DataFrame) -> DataFrame:
    """(customer_id, customer_key) of each customer's current version, one per customer."""
    current = dim_cust.filter(F.col("is_current"))
    return (current.groupBy("customer_id")
            .agg(F.max_by("customer_key", "valid_from").alias("customer_key")))
