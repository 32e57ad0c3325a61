import datetime as dt
from decimal import Decimal

from shelfwise.operators import customers, inventory

D = dt.date


def daily_frame(spark, rows):
    return spark.createDataFrame(
        [(d, s, p, None if q is None else Decimal(q), Decimal(0), Decimal(0) if q is not None else None,
          Decimal(25), None if q is None else q < 25) for d, s, p, q in rows],
        "snapshot_date date, store_id string, product_id string, quantity_on_hand decimal(10,0), "
        "quantity_reserved decimal(10,0), quantity_available decimal(11,0), reorder_point decimal(10,0), "
        "is_below_reorder_point boolean")


def test_stockout_streaks_against_a_loop(spark):
    days = [D(2026, 5, 1) + dt.timedelta(days=i) for i in range(12)]
    levels = [0, 0, 5, 0, 0, None, 0, 0, 0, 3, -1, 0]  # day 5 missing below, day 6 NULL
    rows = [(d, "S1", "P1", q) for i, (d, q) in enumerate(zip(days, levels)) if i != 4]
    rows.append((D(2026, 5, 1), "S2", "P1", 10))
    got = {(r.store_id, r.product_id): (r.stockout_days, r.longest_streak, r.streak_start)
           for r in inventory.stockout_streaks(daily_frame(spark, rows)).collect()}
    out = {d for d, s, p, q in rows if s == "S1" and q is not None and q <= 0}
    best, start, run, run_start = 0, None, 0, None
    for d in days:
        if d in out:
            run, run_start = (run + 1, run_start if run else d)
            if run > best:
                best, start = run, run_start
        else:
            run = 0
    assert got == {("S1", "P1"): (len(out), best, start)}


def test_gap_fill_carries_the_last_snapshot(spark):
    rows = [(D(2026, 5, 1), "S1", "P1", 10), (D(2026, 5, 2), "S1", "P1", None), (D(2026, 5, 5), "S1", "P1", 7)]
    got = {r.snapshot_date: (r.quantity_on_hand, r.is_filled)
           for r in inventory.inventory_gap_fill(daily_frame(spark, rows)).collect()}
    assert got == {D(2026, 5, 1): (Decimal(10), False), D(2026, 5, 2): (None, False),
                   D(2026, 5, 3): (None, True), D(2026, 5, 4): (None, True), D(2026, 5, 5): (Decimal(7), False)}


def test_monthly_cohorts(spark):
    orders = spark.createDataFrame(
        [("O1", "C1", dt.datetime(2025, 11, 5)), ("O2", "C1", dt.datetime(2026, 1, 2)),
         ("O3", "C2", dt.datetime(2025, 11, 30)), ("O4", "C3", dt.datetime(2025, 12, 1)),
         ("O5", "C3", dt.datetime(2025, 12, 9)), ("O6", None, dt.datetime(2025, 12, 9)),
         ("O7", "C2", None)],
        "order_id string, customer_id string, order_date timestamp_ntz")
    got = {(r.cohort_month, r.months_since): (r.active_customers, r.cohort_size, r.retention)
           for r in customers.customer_monthly_cohorts(orders).collect()}
    assert got == {("2025-11", 0): (2, 2, 1.0), ("2025-11", 2): (1, 2, 0.5), ("2025-12", 0): (1, 1, 1.0)}
