import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shelfwise.operators.inventory import replenishment_plan, stock_movement_reconciliation


def day(text):
    return dt.date.fromisoformat(text)


@pytest.fixture()
def stock(spark):
    # Made-up snapshots of two products; the second never falls below its reorder point.
    rows = [(day("2026-08-01"), "S1", "P1", 50, 50, 20, False), (day("2026-08-04"), "S1", "P1", 30, 30, 20, False),
            (day("2026-08-05"), "S1", "P1", None, None, 20, None), (day("2026-08-09"), "S1", "P1", 12, -2, 20, True),
            (day("2026-08-09"), "S1", "P2", 90, 90, 20, False), (day("2026-09-09"), "S1", "P2", 1, 1, 20, True)]
    return spark.createDataFrame(rows, "snapshot_date date, store_id string, product_id string, quantity_on_hand int, "
                                       "quantity_available int, reorder_point int, is_below_reorder_point boolean")


@pytest.fixture()
def sales(spark):
    rows = [("2026-08-01 23:59:59", 7, "COMPLETED"), ("2026-08-02 00:00:00", 5, None), ("2026-08-04 12:00:00", 4, "COMPLETED"),
            ("2026-08-03 12:00:00", 90, " CANCELLED "), ("2026-08-04 13:00:00", -1, "REFUNDED"), (None, 8, "COMPLETED"),
            ("2026-08-07 01:00:00", None, "COMPLETED")]
    return spark.createDataFrame([("S1", "P1", t, n, s) for t, n, s in rows], "store_id string, product_id string, t string, n int, order_status string").select(
        "store_id", "product_id", F.col("t").cast("timestamp_ntz").alias("order_date"), F.col("n").cast("decimal(10,0)").alias("quantity"), "order_status")


def test_stock_changes_are_set_against_units_sold_in_between(stock, sales):
    got = {(r.product_id, str(r.snapshot_date)): r[3:] for r in stock_movement_reconciliation(stock, sales).collect()}
    assert got == {("P1", "2026-08-04"): (day("2026-08-01"), -20, 8, -12), ("P1", "2026-08-05"): (day("2026-08-04"), None, 0, None),
                   ("P1", "2026-08-09"): (day("2026-08-05"), None, 0, None), ("P2", "2026-09-09"): (day("2026-08-09"), -89, 0, -89)}


def test_only_pairs_below_their_reorder_point_are_ordered(spark, stock, sales):
    products = spark.createDataFrame([("P1", Decimal("1.50"))], "product_id string, unit_cost decimal(12,2)")
    [row] = replenishment_plan(stock, sales, products).collect()
    assert tuple(row) == ("S1", "P1", day("2026-08-09"), -2, 20, 4, 26, Decimal("39.00"))
