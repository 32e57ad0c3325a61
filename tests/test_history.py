import datetime as dt

from pyspark.sql import functions as F

from shelfwise.operators import history

ATTRS = history.ATTRIBUTES


def source(spark, rows, day):
    out = []
    for cid, tier, updated in rows:
        values = {a: None for a in ATTRS}
        values.update(customer_id=cid, loyalty_tier=tier,
                      updated_at=dt.datetime.fromisoformat(updated) if updated else None)
        out.append(tuple(values[a] for a in ATTRS) + (f"customers_{day}_s000.csv",))
    schema = ", ".join(f"{a} {'date' if a == 'signup_date' else 'timestamp_ntz' if a == 'updated_at' else 'string'}"
                       for a in ATTRS) + ", _source_file string"
    return spark.createDataFrame(out, schema)


def run(spark, snap, rows, day):
    systems = spark.createDataFrame([("s000",)], "_system string")
    return history.snapshot_run(snap, source(spark, rows, day), systems, dt.date.fromisoformat(day))


def versions(snap):
    rows = [(r.customer_id, r.loyalty_tier, r.scd_valid_from.strftime("%m-%d"),
             r.scd_valid_to.strftime("%m-%d") if r.scd_valid_to else None)
            for r in snap.collect()]
    return sorted(rows, key=lambda v: tuple(x or "" for x in v))


def test_timestamp_snapshot_with_hard_deletes(spark):
    snap = history.empty_snapshot(spark)
    snap = run(spark, snap, [("C1", "BRONZE", "2026-01-01"), ("C2", "BRONZE", "2026-01-01"),
                             ("C3", "BRONZE", "2026-01-01")], "2026-01-01").checkpoint()
    second = [("C1", "GOLD", "2026-02-01"), ("C2", "SILVER", "2026-01-01"), ("C4", "BRONZE", "2026-02-15")]
    snap = run(spark, snap, second, "2026-03-01").checkpoint()
    expected = [("C1", "BRONZE", "01-01", "02-01"), ("C1", "GOLD", "02-01", None),
                ("C2", "BRONZE", "01-01", None), ("C3", "BRONZE", "01-01", "03-01"),
                ("C4", "BRONZE", "02-15", None)]
    assert versions(snap) == expected
    again = run(spark, snap, second, "2026-03-01")
    assert versions(again) == expected
    assert again.select("scd_id").distinct().count() == 5


def test_missing_from_other_system_is_not_deleted_and_returning_customer_reopens(spark):
    snap = run(spark, history.empty_snapshot(spark), [("C1", "BRONZE", "2026-01-01")], "2026-01-01").checkpoint()
    other = spark.createDataFrame([("s001",)], "_system string")
    kept = history.snapshot_run(snap, source(spark, [], "2026-02-01").limit(0), other, dt.date(2026, 2, 1))
    assert versions(kept) == [("C1", "BRONZE", "01-01", None)]
    gone = run(spark, snap, [], "2026-03-01").checkpoint()
    assert versions(gone) == [("C1", "BRONZE", "01-01", "03-01")]
    back = run(spark, gone, [("C1", "BRONZE", "2026-01-01")], "2026-06-01")
    assert versions(back) == [("C1", "BRONZE", "01-01", None), ("C1", "BRONZE", "01-01", "03-01")]
    assert back.filter(F.col("scd_valid_to").isNull()).count() == 1


def test_null_updated_at_counts_as_present(spark):
    snap = run(spark, history.empty_snapshot(spark), [("C1", "BRONZE", "2026-01-01")], "2026-01-01").checkpoint()
    later = run(spark, snap, [("C1", "GOLD", None)], "2026-03-01")
    assert versions(later) == [("C1", "BRONZE", "01-01", None)]
