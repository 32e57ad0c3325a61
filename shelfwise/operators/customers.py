"""Customer analytics: cohorts, RFM scores, tier at order time and attribute change log."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import month_text
from shelfwise.operators.ranking import count_below
from shelfwise.session import cut_lineage


def _month_index(c: F.Column) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def customer_monthly_cohorts(latest_orders: DataFrame) -> DataFrame:
    """Customers active in each month after the month of their first order, per cohort."""
    o = latest_orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    active = o.select("customer_id", _month_index(F.col("order_date")).alias("_m")).distinct()
    first = active.groupBy("customer_id").agg(F.min("_m").alias("_c"))
    joined = active.join(first, "customer_id")
    cohort_month = F.format_string("%04d-%02d", ((F.col("_c") - 1) / 12).cast("int"),
                                   ((F.col("_c") - 1) % 12 + 1).cast("int"))
    per = (joined.groupBy("_c", (F.col("_m") - F.col("_c")).cast("int").alias("months_since"))
           .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = first.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (per.join(sizes, "_c")
            .select(cohort_month.alias("cohort_month"), "months_since", "active_customers",
                    "cohort_size",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def customer_rfm_scores(enriched: DataFrame, as_of: _dt.date = _dt.date(2026, 8, 31)) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1 to 5 by rank.

    A score is 1 + floor(5 * b / n), b counting customers strictly worse; ties share a score.
    """
    e = enriched.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per = (e.groupBy("customer_id")
           .agg(F.datediff(F.lit(as_of), F.max(F.to_date("order_date"))).alias("recency_days"),
                F.count_distinct("order_id").alias("frequency"),
                F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(38,2)").alias("monetary")))
    per = cut_lineage(per.withColumn("_neg_recency", -F.col("recency_days")))
    per = count_below(per, "_neg_recency", "_b_r")
    per = count_below(per, "frequency", "_b_f")
    per = count_below(per, "monetary", "_b_m")
    n = per.agg(F.count(F.lit(1)).alias("_n"))
    scored = per.crossJoin(n)

    def score(b: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(b) / F.col("_n"))).cast("int")

    return scored.select("customer_id", F.col("recency_days").cast("int"), "frequency", "monetary",
                         score("_b_r").alias("r_score"), score("_b_f").alias("f_score"),
                         score("_b_m").alias("m_score"))


def sales_by_tier_at_order_time(enriched: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Revenue by the tier the customer held when ordering (its history version then)."""
    lines = (enriched.filter(F.col("order_date").isNotNull())
             .select("order_item_id", "customer_id", "order_date", "line_total"))
    versions = dim_cust.select(F.col("customer_id").alias("_cid"), "loyalty_tier", "valid_from",
                               "valid_to")
    cond = ((F.col("customer_id") == F.col("_cid")) & (F.col("valid_from") <= F.col("order_date"))
            & (F.col("valid_to").isNull() | (F.col("order_date") < F.col("valid_to"))))
    matched = lines.join(versions, cond, "left")
    per_line = (matched.groupBy("order_item_id")
                .agg(F.first("customer_id").alias("customer_id"),
                     F.first("order_date").alias("order_date"),
                     F.first("line_total").alias("line_total"),
                     F.max_by("loyalty_tier", "valid_from").alias("tier")))
    return (per_line.groupBy(month_text("order_date").alias("month"), "tier")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("line_total").cast("decimal(38,2)").alias("revenue"),
                 F.count_distinct("customer_id").alias("customers")))


TRACKED_ATTRIBUTES = ["first_name", "last_name", "email", "phone", "address_line1", "city",
                      "state", "postal_code", "country", "loyalty_tier"]


def customer_attribute_changes(snapshot: DataFrame) -> DataFrame:
    """One row per attribute that differs between consecutive history versions of a customer."""
    w = Window.partitionBy("customer_id").orderBy(F.col("scd_valid_from").asc(),
                                                  F.col("scd_valid_to").asc_nulls_last())
    cols = [F.struct(F.lag(a).over(w).alias("old"), F.col(a).alias("new")).alias(a)
            for a in TRACKED_ATTRIBUTES]
    paired = snapshot.select("customer_id", F.col("scd_valid_from").alias("changed_at"),
                             F.row_number().over(w).alias("_seq"), *cols)
    pairs = ", ".join(f"'{a}', `{a}`" for a in TRACKED_ATTRIBUTES)
    long = paired.filter(F.col("_seq") > 1).select(
        "customer_id", "changed_at",
        F.expr(f"stack({len(TRACKED_ATTRIBUTES)}, {pairs}) AS (attribute, _pair)"))
    return (long.filter(~F.col("_pair.old").eqNullSafe(F.col("_pair.new")))
            .select("customer_id", "changed_at", "attribute",
                    F.col("_pair.old").alias("old_value"), F.col("_pair.new").alias("new_value")))
