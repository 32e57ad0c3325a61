import datetime as dt

from pyspark.sql import functions as F

from shelfwise.operators.forecasting import daily_units, demand_forecast
from shelfwise.plans import queries


def test_forecast_beats_a_zero_forecast_on_held_out_days(spark, data_root):
    wh = queries.warehouse(spark, f"{data_root}/sf0.01", "forecast-test")
    enriched = wh.enriched().cache()
    cut = dt.date(2026, 8, 3)
    forecast = demand_forecast(enriched, as_of=cut, horizon_days=28)
    actual = (daily_units(enriched).filter(F.col("day") > F.lit(cut))
              .withColumnRenamed("day", "forecast_date"))
    keys = ["store_id", "product_id", "forecast_date"]
    scored = (forecast.join(actual, keys, "left")
              .withColumn("units", F.coalesce("units", F.lit(0.0))))
    # The forecast estimates mean demand, so it is scored by squared error on each pair's
    # 28-day total (the quantity that drives replenishment) against a forecast of no demand.
    totals = scored.groupBy("store_id", "product_id").agg(F.sum("forecast_units").alias("f"),
                                                          F.sum("units").alias("u"))
    errors = totals.agg(F.avg((F.col("f") - F.col("u")) ** 2).alias("model"),
                        F.avg(F.col("u") ** 2).alias("zero")).first()
    assert forecast.count() == forecast.select("store_id", "product_id").distinct().count() * 28
    assert errors.model < errors.zero
    enriched.unpersist()
