"""Sketches, sampling, basket affinity and anomaly detection."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import month_text


def approx_distinct_customers_store_month(latest_orders: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per store and month."""
    o = latest_orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return (o.groupBy("store_id", month_text("order_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_est")))


def approx_line_total_quantiles(enriched: DataFrame, dim_prod: DataFrame,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line totals per category (rank error
    about 1/accuracy), with the exact line count."""
    e = (enriched.filter(F.col("line_total").isNotNull())
         .join(dim_prod.select("product_id", "category"), "product_id", "left"))
    q = F.percentile_approx(F.col("line_total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = e.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def heavy_hitter_products(raw_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all order lines.

    Counting per product is a grouped count with map-side combine, so its shuffle carries
    one row per product and partition; the counts are exact, which meets any error bound.
    """
    items = raw_items.filter(F.col("product_id").isNotNull())
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_c"))
    total = items.agg(F.count(F.lit(1)).alias("_n"))
    return (counts.crossJoin(total)
            .filter(F.col("_c") >= F.lit(share) * F.col("_n"))
            .select("product_id", F.col("_c").cast("double").alias("lines_est")))


def sampled_revenue_by_region(fct: DataFrame, dim_st: DataFrame, fraction: float = 0.01,
                              seed: int = 20260831) -> DataFrame:
    """Revenue per region estimated from a Bernoulli sample of fact lines, with its standard
    error. Regions present in the fact but without sampled lines report 0 and 0."""
    f = (fct.filter(F.col("line_total").isNotNull())
         .join(dim_st.select("store_key", "region"), "store_key", "left")
         .withColumn("_in", F.rand(seed) < F.lit(fraction)))
    amount = F.col("line_total").cast("double")
    agg = (f.groupBy("region")
           .agg(F.count_if("_in").alias("sampled_lines"),
                F.coalesce(F.sum(F.when(F.col("_in"), amount)), F.lit(0.0)).alias("_s"),
                F.coalesce(F.sum(F.when(F.col("_in"), amount * amount)), F.lit(0.0)).alias("_s2")))
    return agg.select("region", "sampled_lines",
                      (F.col("_s") / F.lit(fraction)).alias("revenue_est"),
                      (F.sqrt(F.col("_s2") * F.lit(1 - fraction)) / F.lit(fraction)).alias("std_error"))


def product_pair_affinity(enriched: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Product pairs bought together in at least max(2, ceil(min_share * N)) of N baskets,
    with support count, confidence both ways and lift, mined with FP-growth."""
    from pyspark.ml.fpm import FPGrowth
    baskets = (enriched.filter(F.col("product_id").isNotNull())
               .groupBy("order_id").agg(F.collect_set("product_id").alias("items")))
    n_baskets = enriched.select("order_id").distinct().count()
    if n_baskets == 0:
        return enriched.sparkSession.createDataFrame(
            [], "product_a string, product_b string, together bigint, confidence_ab double, "
                "confidence_ba double, lift double")
    threshold = max(2, math.ceil(min_share * n_baskets))
    # FP-growth keeps itemsets with freq >= ceil(minSupport * N); half a basket below the
    # threshold makes that ceiling exactly the threshold despite rounding.
    fp = FPGrowth(itemsCol="items", minSupport=(threshold - 0.5) / n_baskets, minConfidence=1.0)
    itemsets = fp.fit(baskets).freqItemsets
    pairs = (itemsets.filter(F.size("items") == 2)
             .select(F.array_min("items").alias("product_a"), F.array_max("items").alias("product_b"),
                     F.col("freq").alias("together")))
    singles = (enriched.filter(F.col("product_id").isNotNull())
               .select("order_id", "product_id").distinct()
               .groupBy("product_id").agg(F.count(F.lit(1)).alias("_cnt")))
    a = singles.select(F.col("product_id").alias("product_a"), F.col("_cnt").alias("_ca"))
    b = singles.select(F.col("product_id").alias("product_b"), F.col("_cnt").alias("_cb"))
    return (pairs.join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", F.col("together").cast("bigint"),
                    (F.col("together") / F.col("_ca")).alias("confidence_ab"),
                    (F.col("together") / F.col("_cb")).alias("confidence_ba"),
                    (F.col("together") * F.lit(float(n_baskets)) / (F.col("_ca") * F.col("_cb")))
                    .alias("lift")))


def revenue_anomaly_days(enriched: DataFrame, window_days: int = 28, z_limit: float = 3.0) -> DataFrame:
    """Store days whose revenue is more than ``z_limit`` population standard deviations away
    from the mean of the previous ``window_days`` days (days without sales count as 0)."""
    e = enriched.filter(F.col("order_date").isNotNull() & F.col("store_id").isNotNull())
    daily = (e.groupBy("store_id", F.to_date("order_date").alias("sales_date"))
             .agg(F.sum("line_total").alias("_rev")))
    spans = daily.groupBy("store_id").agg(F.min("sales_date").alias("_a"), F.max("sales_date").alias("_b"))
    days = spans.select("store_id", F.explode(F.sequence("_a", "_b")).alias("sales_date"))
    series = (days.join(daily, ["store_id", "sales_date"], "left")
              .withColumn("revenue", F.coalesce(F.col("_rev"), F.lit(0)).cast("double")))
    w = Window.partitionBy("store_id").orderBy("sales_date").rowsBetween(-window_days, -1)
    stats = (series.withColumn("_k", F.count(F.lit(1)).over(w))
             .withColumn("mean_28d", F.avg("revenue").over(w))
             .withColumn("std_28d", F.stddev_pop("revenue").over(w)))
    z = (F.col("revenue") - F.col("mean_28d")) / F.col("std_28d")
    return (stats.filter((F.col("_k") == window_days) & (F.col("std_28d") > 0))
            .withColumn("z", z)
            .filter(F.abs(F.col("z")) > z_limit)
            .select("store_id", "sales_date", "revenue", "mean_28d", "std_28d", "z"))
