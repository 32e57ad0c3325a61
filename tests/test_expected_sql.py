import duckdb
import pandas as pd
import pytest

from shelfwise.contracts import ALL_FEEDS
from shelfwise.operators.sql import expected_sql
from shelfwise.plans import queries


def duck(folder):
    con = duckdb.connect()
    for c in ALL_FEEDS:
        con.execute(f"CREATE VIEW {c.table} AS SELECT * FROM read_parquet('{folder}/{c.table}.parquet')")
    return con


def as_number(v):
    if v is None or v != v:
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return v


def frame(df, keys):
    return df.sort_values(keys, na_position="first").reset_index(drop=True)


def test_distinct_customer_estimates_stay_within_five_percent(spark, data_root):
    path = f"{data_root}/sf0.01"
    exact = duck(path).execute(f"""
        SELECT store_id, strftime(order_date, '%Y-%m') AS month, count(DISTINCT customer_id) AS n
        FROM ({expected_sql("latest_order_state")}) latest
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY 1, 2""").df()
    got = queries.approx_distinct_customers_store_month(spark, path).toPandas()
    merged = exact.merge(got, on=["store_id", "month"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()  # exactly the groups of the exact answer
    assert ((merged["customers_est"] - merged["n"]).abs() <= 0.05 * merged["n"]).all()
