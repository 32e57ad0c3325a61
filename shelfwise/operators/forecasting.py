"""Demand forecasting and stock-out risk scoring per store and product.

Both work on one snapshot per day, store and product and on daily unit sales per store and
product; features come from windows over each pair's own days, so every pair is processed
where its rows are and nothing is collected.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["store_id", "product_id"]


def daily_units(enriched: DataFrame, until: _dt.date | None = None) -> DataFrame:
    """Units sold per store, product and day (positive quantities only)."""
    e = enriched.filter((F.col("quantity") > 0) & F.col("order_date").isNotNull()
                        & F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    e = e.withColumn("day", F.to_date("order_date"))
    if until is not None:
        e = e.filter(F.col("day") <= F.lit(until))
    return e.groupBy(*PAIR, "day").agg(F.sum("quantity").cast("double").alias("units"))


def _day_index(c: F.Column) -> F.Column:
    return F.unix_date(c).cast("long")


def stock_features(daily: DataFrame, units: DataFrame, until: _dt.date) -> DataFrame:
    """Per snapshot on or before ``until``: stock measures, recent sales and stock trend."""
    s = (daily.filter(F.col("snapshot_date") <= F.lit(until))
         .join(units.withColumnRenamed("day", "snapshot_date"), PAIR + ["snapshot_date"], "left")
         .withColumn("units", F.coalesce(F.col("units"), F.lit(0.0))))
    w = Window.partitionBy(*PAIR).orderBy(_day_index(F.col("snapshot_date")))
    last7 = w.rangeBetween(-6, 0)
    last28 = w.rangeBetween(-27, 0)
    week_ago = w.rangeBetween(-7, -7)
    avail = F.col("quantity_available").cast("double")
    point = F.col("reorder_point").cast("double")
    return s.select(
        *PAIR, "snapshot_date",
        F.coalesce(avail, F.lit(0.0)).alias("f_available"),
        F.coalesce(point, F.lit(25.0)).alias("f_reorder_point"),
        F.coalesce(avail - point, F.lit(0.0)).alias("f_headroom"),
        F.coalesce(F.col("is_below_reorder_point").cast("double"), F.lit(0.5)).alias("f_below_now"),
        F.sum("units").over(last7).alias("f_units_7d"),
        F.sum("units").over(last28).alias("f_units_28d"),
        F.coalesce(avail - F.first(avail).over(week_ago), F.lit(0.0)).alias("f_trend_7d"),
    )


FEATURES = ["f_available", "f_reorder_point", "f_headroom", "f_below_now", "f_units_7d",
            "f_units_28d", "f_trend_7d"]


def stockout_risk(daily: DataFrame, enriched: DataFrame,
                  as_of: _dt.date = _dt.date(2026, 8, 24), horizon_days: int = 7) -> DataFrame:
    """Probability that each pair with a snapshot on ``as_of`` is below its reorder point
    ``horizon_days`` later. Trained with logistic regression on earlier snapshots, labelled
    by the flag ``horizon_days`` after each of them; nothing after ``as_of`` is read."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    units = daily_units(enriched, until=as_of)
    feats = stock_features(daily, units, as_of)
    labels = (daily.filter(F.col("snapshot_date") <= F.lit(as_of))
              .filter(F.col("is_below_reorder_point").isNotNull())
              .select(*PAIR, F.date_sub("snapshot_date", horizon_days).alias("snapshot_date"),
                      F.col("is_below_reorder_point").cast("double").alias("label")))
    train = feats.join(labels, PAIR + ["snapshot_date"])
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    model = Pipeline(stages=[assembler, scaler, LogisticRegression(maxIter=50, regParam=0.01)])
    fitted = model.fit(train)
    scoring = feats.filter(F.col("snapshot_date") == F.lit(as_of))
    scored = fitted.transform(scoring)
    from pyspark.ml.functions import vector_to_array
    return scored.select(*PAIR, vector_to_array("probability")[1].alias("risk"))


def demand_forecast(enriched: DataFrame, daily: DataFrame | None = None,
                    as_of: _dt.date = _dt.date(2026, 8, 31), horizon_days: int = 28,
                    level_days: int = 28, season_weeks: int = 12) -> DataFrame:
    """Daily unit demand per store and product for ``horizon_days`` after ``as_of``.

    The forecast is the pair's mean daily units over the last ``level_days`` days, scaled by
    its day-of-week profile over the last ``season_weeks`` weeks (days without sales count
    as zero). When stock snapshots are given, ``projected_on_hand`` subtracts the cumulative
    forecast from the latest on-hand stock, and ``stockout_day`` flags the first day it
    would reach zero.
    """
    units = daily_units(enriched, until=as_of)
    season_start = as_of - _dt.timedelta(days=7 * season_weeks - 1)
    level_start = as_of - _dt.timedelta(days=level_days - 1)
    recent = units.filter(F.col("day") >= F.lit(season_start))
    level = (recent.filter(F.col("day") >= F.lit(level_start))
             .groupBy(*PAIR).agg((F.sum("units") / F.lit(float(level_days))).alias("level")))
    by_dow = (recent.groupBy(*PAIR, F.dayofweek("day").alias("dow"))
              .agg((F.sum("units") / F.lit(float(season_weeks))).alias("dow_mean")))
    overall = (recent.groupBy(*PAIR)
               .agg((F.sum("units") / F.lit(float(7 * season_weeks))).alias("day_mean")))
    pairs = level.join(overall, PAIR, "full")
    future = pairs.select(*PAIR, "level", "day_mean", F.explode(F.sequence(
        F.lit(as_of + _dt.timedelta(days=1)), F.lit(as_of + _dt.timedelta(days=horizon_days))))
        .alias("forecast_date"))
    future = future.withColumn("dow", F.dayofweek("forecast_date"))
    f = future.join(by_dow, PAIR + ["dow"], "left")
    factor = F.when(F.col("day_mean") > 0, F.coalesce(F.col("dow_mean"), F.lit(0.0)) / F.col("day_mean"))
    forecast = F.coalesce(F.col("level"), F.lit(0.0)) * F.coalesce(factor, F.lit(1.0))
    out = f.select(*PAIR, "forecast_date", forecast.alias("forecast_units"))
    if daily is None:
        return out
    stock = (daily.filter(F.col("snapshot_date") <= F.lit(as_of))
             .groupBy(*PAIR)
             .agg(F.max_by("quantity_on_hand", "snapshot_date").cast("double").alias("_on_hand")))
    w = (Window.partitionBy(*PAIR).orderBy("forecast_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    projected = F.col("_on_hand") - F.sum("forecast_units").over(w)
    return (out.join(stock, PAIR, "left")
            .withColumn("projected_on_hand", projected)
            .withColumn("stockout_day", F.col("projected_on_hand") <= 0)
            .drop("_on_hand"))
