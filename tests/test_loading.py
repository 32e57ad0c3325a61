import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.contracts import ORDERS, ORDER_ITEMS, PRODUCTS
from shelfwise.operators import loading
from shelfwise.sources.feeds import extract_lines

RUN = loading.LoadRun("test-run")


def delivered(spark, contract, rows):
    cols = contract.column_names
    schema = ", ".join(f"`{c}` string" for c in cols) + ", source_file string, line_number bigint"
    return spark.createDataFrame(rows, schema)


def order_row(order_id, order_date, file, line, payment="CARD"):
    return (order_id, "CUST1", "STORE0001", order_date, "COMPLETED", payment, "USD",
            "2026-01-01 10:00:00", file, line)


def test_order_dates_and_failed_files(spark):
    rows = [
        order_row("O1", "2026-01-02 10:00:00", "orders_2026-01-02_s000.csv", 2),
        order_row("O2", "2026-01-02T11:30:00", "orders_2026-01-02_s000.csv", 3),
        order_row("O3", " 2026-01-02 12:00:00 ", "orders_2026-01-02_s000.csv", 4),
        order_row("O4", "2026-02-30 10:15:00", "orders_2026-01-03_s000.csv", 2),  # impossible date
        order_row("O5", "2026-01-03 09:00:00", "orders_2026-01-04_s000.csv", 2,
                  payment="X" * 31),  # longer than the 30-character limit
        order_row("O6", "NA", "orders_2026-01-05_s000.csv", 2),  # missing, so rejected
    ]
    lines = extract_lines(delivered(spark, ORDERS, rows), ORDERS)
    checked = loading.check_lines(lines, ORDERS)
    outcomes = {r.source_file: r for r in loading.file_outcomes(checked, RUN).collect()}
    assert outcomes["orders_2026-01-02_s000.csv"].status == "SUCCESS"
    assert outcomes["orders_2026-01-03_s000.csv"].status == "FAILED"
    assert outcomes["orders_2026-01-03_s000.csv"].rows_loaded == 0
    assert outcomes["orders_2026-01-04_s000.csv"].status == "FAILED"
    assert outcomes["orders_2026-01-05_s000.csv"].status == "PARTIAL"
    assert outcomes["orders_2026-01-05_s000.csv"].rows_rejected == 1
    raw = {r.order_id: r for r in loading.raw_rows(checked, loading.file_outcomes(checked, RUN),
                                                   ORDERS, RUN).collect()}
    assert set(raw) == {"O1", "O2", "O3"}
    assert raw["O2"].order_date == dt.datetime(2026, 1, 2, 11, 30)
    assert raw["O3"].order_date == dt.datetime(2026, 1, 2, 12, 0)
    assert raw["O1"]._batch_id.startswith("batch_") and len(raw["O1"]._batch_id) == 18


def test_decimals_round_half_up_and_bad_numbers_fail(spark):
    base = ("OI1", "O1", "P1")
    rows = [
        (*base, "2", "10.005", "0", " 20.01 ", "", "order_items_2026-01-02_s000.csv", 2),
        ("OI2", "O1", "P1", "two", "1", "0", "1", "", "order_items_2026-01-03_s000.csv", 2),
        ("OI3", "O1", "P1", "1", "12,50", "0", "1", "", "order_items_2026-01-04_s000.csv", 2),
    ]
    lines = extract_lines(delivered(spark, ORDER_ITEMS, rows), ORDER_ITEMS)
    checked = loading.check_lines(lines, ORDER_ITEMS)
    outcomes = {r.source_file: r.status for r in loading.file_outcomes(checked, RUN).collect()}
    assert outcomes == {"order_items_2026-01-02_s000.csv": "SUCCESS",
                        "order_items_2026-01-03_s000.csv": "FAILED",
                        "order_items_2026-01-04_s000.csv": "FAILED"}
    raw = loading.raw_rows(checked, loading.file_outcomes(checked, RUN), ORDER_ITEMS, RUN).collect()
    assert raw[0].unit_price == Decimal("10.01")
    assert raw[0].line_total == Decimal("20.01")
    assert raw[0].quantity == Decimal("2")
    assert raw[0].updated_at is None


def test_white_space_around_a_value_does_not_count(spark):
    """Made-up quantities. A fit line builds no list of errors, and its values are typed along with its check."""
    quantities = ["2", " 2 ", "2\n", "2\u0085", "\u30002", "2 2", "2\x01"]
    rows = [("OI" + str(n), "O1", "P1", value, "1", "0", "1", "2026-01-02T10:00:00\n", "order_items_2026-01-02_s000.csv", n)
            for n, value in enumerate(quantities)]
    checked = loading.check_lines(extract_lines(delivered(spark, ORDER_ITEMS, rows), ORDER_ITEMS), ORDER_ITEMS)
    found = {r.line_number: r for r in checked.collect()}
    assert [found[n]._typed_quantity for n in range(7)] == [Decimal(2)] * 5 + [None] * 2
    assert [[e.column_name for e in found[n]._type_errors] for n in range(7)] == [[]] * 5 + [["quantity"]] * 2
    assert found[0]._typed_updated_at == dt.datetime(2026, 1, 2, 10)


def test_missing_tokens_are_null_and_values_are_kept(spark):
    rows = [("PROD000001", "SKU-1", "  Tote  ", "Bags", None, "NULL", "1.00", "2.00", "yes",
             "n/a", "2025-01-01 00:00:00", "products_2025-09-01_s000.csv", 2),
            ("007", "SKU-2", 'a"b', "c,d", "Ünï", "", "1", "2", "TRUE", None, None,
             "products_2025-09-01_s000.csv", 3)]
    lines = extract_lines(delivered(spark, PRODUCTS, rows), PRODUCTS)
    got = {r.line_number: r for r in lines.collect()}
    assert got[2].brand is None and got[2].created_at is None and got[2].product_name == "  Tote  "
    assert got[3].product_id == "007" and got[3].product_name == 'a"b' and got[3].brand is None
    assert got[3].subcategory == "Ünï"


def test_repeated_delivery_counts_once(spark):
    row = order_row("O1", "2026-01-02 10:00:00", "orders_2026-01-02_s000.csv", 2)
    lines = extract_lines(delivered(spark, ORDERS, [row, row]), ORDERS)
    assert lines.count() == 1
    assert lines.select(F.col("delivery_date")).first()[0] == dt.date(2026, 1, 2)


def test_lines_are_shuffled_whole_once(spark, capsys):
    file = "orders_2026-01-31_s000.csv"
    rows = [order_row(key, "2026-01-31 10:00:00", file, n) for n, key in enumerate(["O1", "O2", "O1", None, "NA", "O2"], 1)]
    lines = extract_lines(delivered(spark, ORDERS, rows + rows[:1]), ORDERS)
    loading.loaded_raw(lines, ORDERS, RUN).explain()
    # Once for the lines, and for the outcomes of their files the same lines and then one row per file.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3
    repeated = {r.line_number: "duplicate" in (r.validation_error or "") for r in loading.check_lines(lines, ORDERS).collect()}
    assert repeated == {1: False, 2: False, 3: True, 4: False, 5: True, 6: True}


def test_lines_of_a_table_are_dealt_out_once(spark, tmp_path):
    """Made-up orders, one line there twice: the counts, rows and errors are those of single lines, and the latest state of
    each order needs no further shuffle of the lines."""
    from shelfwise.operators.enrich import latest_order_state
    from shelfwise.operators.staging import stg_orders
    from shelfwise.plans.layers import FeedRawLayer
    names = [*ORDERS.column_names, "source_file", "line_number"]
    file = "orders_2026-01-05_s000.csv"
    rows = [("O1", "C1", "S1", "2026-01-05 10:00:00", "placed", "card", "USD", "2026-01-05 10:00:00", file, 2),
            ("O1", "C1", "S1", "2026-01-05 10:00:00", "paid", "card", "USD", "2026-01-05 11:00:00", file, 3),
            (" ", "C2", "S1", "2026-01-05 10:00:00", "placed", "card", "USD", None, file, 4),
            ("O2", "C2", "S1", " 2026-01-05 12:00:00 ", "placed", "card", "USD", None, file, 5)]
    schema = ", ".join(f"{n} {'bigint' if n == 'line_number' else 'string'}" for n in names)
    spark.createDataFrame(rows + rows[:1] * 2, schema).write.parquet(f"{tmp_path}/order_feed.parquet")
    layer = FeedRawLayer(spark, str(tmp_path))
    found = {r.line_number: r.validation_error for r in layer.checked("orders").collect()}
    assert found == {2: None, 3: "duplicate order_id within file; ", 4: "order_id is null/blank; ", 5: None}
    outcome = layer.outcomes("orders").first()
    assert (outcome.rows_read, outcome.rows_loaded, outcome.rows_rejected) == (4, 2, 2)
    latest = latest_order_state(stg_orders(layer.raw("orders"), lineage=True))
    assert {(r.order_id, r.order_status, r.order_date.hour) for r in latest.collect()} == {("O1", "PLACED", 10), ("O2", "PLACED", 12)}
    plan = latest._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    # Once for the rows, and twice (by order, by file) for the counts that tell which files load.
    assert plan.count("Exchange hashpartitioning") == 3
