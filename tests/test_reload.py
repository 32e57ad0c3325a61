import pytest
from pyspark.sql import functions as F

from shelfwise.contracts import ORDERS, STORES
from shelfwise.operators.loading import LoadRun
from shelfwise.plans.ingest import Ingestion, StopRequested
from shelfwise.sources.feeds import extract_lines


def order_lines(spark):
    """Made-up deliveries: an unfit date and a long payment method, a file in order, and one rejected line."""
    def line(file, number, order, date="2026-01-05 10:00:00", payment="CARD", customer="C1"):
        return (order, customer, "S1", date, "COMPLETED", payment, "USD", "2026-01-05 11:00:00", f"orders_{file}_s000.csv", number)
    rows = [line("2026-01-05", 2, "O1"), line("2026-01-05", 3, "O2", date="2026-13-45 10:00:00"), line("2026-01-05", 4, "O2"),
            line("2026-01-05", 5, "O3", date="soon", payment="x" * 40), line("2026-01-05", 6, "O4", customer=" "), line("2026-01-05", 7, "O5"),
            line("2026-01-06", 2, "O6"), line("2026-01-06", 3, None), line("2026-01-07", 2, "O7", date="never")]
    names = list(ORDERS.column_names) + ["source_file", "line_number"]
    types = [f"{n} string" for n in names[:-1]] + ["line_number long"]
    return extract_lines(spark.createDataFrame(rows, ", ".join(types)), ORDERS)


def contents(ing):
    raw = sorted((r._source_file, r.order_id) for r in ing.read_raw(ORDERS).collect())
    quarantine = sorted((r.source_file, r.line_number, r.validation_error) for r in ing.read_quarantine().collect())
    log = sorted((r.source_file, r.status, r.rows_read, r.rows_loaded, r.rows_rejected) for r in ing.read_run_log().collect())
    return raw, quarantine, log


@pytest.mark.parametrize("stops", [(), ("raw", "quarantine")])
def test_reload_appends_the_rest_of_failed_files_once(spark, workdir, stops):
    lines, ing = order_lines(spark), Ingestion(spark, workdir, LoadRun("first"))
    ing.ingest_feed(lines, ORDERS)
    assert [o for _, o in contents(ing)[0]] == ["O6"]
    for stop in stops:
        with pytest.raises(StopRequested):
            Ingestion(spark, workdir, LoadRun(stop)).reload_failed_files(lines, ORDERS, stop)
    Ingestion(spark, workdir, LoadRun("reload")).reload_failed_files(lines, ORDERS)
    bad, good, none = (f"orders_2026-01-0{d}_s000.csv" for d in (5, 6, 7))
    raw, quarantine, log = contents(ing)
    # The second line of O2 is fit, but its key was taken by the unfit one.
    assert raw == [(bad, "O1"), (bad, "O5"), (good, "O6")]
    assert quarantine == [
        (bad, 3, "order_date does not fit its type; "), (bad, 4, "duplicate order_id within file; "),
        (bad, 5, "order_date does not fit its type; payment_method is too long; "), (bad, 6, "customer_id is null/blank; "),
        (good, 3, "order_id is null/blank; "), (none, 2, "order_date does not fit its type; ")]
    assert log == [(bad, "FAILED", 6, 0, 2), (bad, "PARTIAL", 6, 2, 4), (good, "PARTIAL", 2, 1, 1), (none, "FAILED", 1, 0, 0), (none, "PARTIAL", 1, 0, 1)]
    Ingestion(spark, workdir, LoadRun("again")).reload_failed_files(lines, ORDERS)
    assert contents(ing) == (raw, quarantine, log)


def test_one_failing_feed_stops_no_other(spark, workdir):
    names = list(STORES.column_names) + ["source_file"]
    store = spark.createDataFrame([("S1",) * len(STORES.column_names) + ("stores_2026-01-05_s000.csv",)], ", ".join(f"{n} string" for n in names))
    store.withColumn("line_number", F.lit(2).cast("long")).write.parquet(f"{workdir}/data/store_feed.parquet")
    # What lies where the orders should be is text, not a table.
    store.select("store_id").write.text(f"{workdir}/data/order_feed.parquet")
    ing = Ingestion(spark, f"{workdir}/tables", LoadRun("r"))
    with pytest.raises(ExceptionGroup, match="1 of 2 feeds failed"):
        ing.ingest_all(f"{workdir}/data", (ORDERS, STORES))
    assert [r.target_table for r in ing.read_run_log().collect()] == [STORES.target_table]
