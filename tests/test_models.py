import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.functions.expressions import md5_key
from shelfwise.operators import dimensions, enrich, facts, staging


def test_active_flag(spark):
    df = spark.createDataFrame([("true",), ("1",), (" TRUE",), (None,), ("TRUE",), ("yes",)], "is_active string")
    got = [r[0] for r in df.select(staging.active_flag("is_active")).collect()]
    assert got == [True, False, False, None, True, False]


def test_margin_and_zero_total(spark):
    lines = spark.createDataFrame(
        [("OI1", "O1", "P1", Decimal("1"), Decimal("240.76"), Decimal("0"), Decimal("240.76")),
         ("OI2", "O1", "P2", Decimal("1"), Decimal("0"), Decimal("0"), Decimal("0.00")),
         ("OI3", "O1", "P9", Decimal("1"), Decimal("5"), Decimal("0"), Decimal("5.00")),
         ("OI4", "O404", "P1", Decimal("1"), Decimal("5"), Decimal("0"), Decimal("5.00"))],
        "order_item_id string, order_id string, product_id string, quantity decimal(10,0), "
        "unit_price decimal(12,2), discount_amount decimal(12,2), line_total decimal(12,2)")
    orders = spark.createDataFrame(
        [("O1", "C1", "S1", dt.datetime(2026, 1, 1, 9), "COMPLETED", "CARD")],
        "order_id string, customer_id string, store_id string, order_date timestamp_ntz, "
        "order_status string, payment_method string")
    products = spark.createDataFrame([("P1", Decimal("127.29")), ("P2", Decimal("5.00"))],
                                     "product_id string, unit_cost decimal(12,2)")
    got = {r.order_item_id: r for r in enrich.enrich_lines(lines, orders, products).collect()}
    assert set(got) == {"OI1", "OI2", "OI3"}  # a line without an order is dropped
    assert got["OI1"].gross_margin_amount == Decimal("113.47")
    assert round(got["OI1"].gross_margin_pct, 6) == 0.471299
    assert got["OI2"].gross_margin_amount == Decimal("-5.00") and got["OI2"].gross_margin_pct is None
    assert got["OI3"].unit_cost is None and got["OI3"].gross_margin_amount is None


def test_reorder_flag(spark):
    df = spark.createDataFrame([(30, 5, 25), (30, 6, 25), (3, 5, 25), (None, 5, 25)],
                               "quantity_on_hand int, quantity_reserved int, reorder_point int")
    df = df.select(F.lit(dt.date(2026, 1, 1)).alias("snapshot_date"),
                   F.lit("S").alias("store_id"), F.lit("P").alias("product_id"),
                   *[F.col(c).cast("decimal(10,0)").alias(c) for c in df.columns])
    got = [(r.quantity_available, r.is_below_reorder_point)
           for r in enrich.int_inventory_enriched(df).collect()]
    assert got == [(Decimal(25), False), (Decimal(24), True), (Decimal(-2), True), (None, None)]


def test_calendar(spark):
    d = dimensions.dim_date(spark)
    assert d.count() == 1460
    assert d.filter("is_weekend").count() == 416
    row = d.filter("calendar_date = date'2024-01-06'").first()
    assert (row.date_key, row.day_of_week, row.month_name, row.is_weekend, row.fiscal_period) == (
        20240106, "Sat", "Jan", True, "FY2024-Q1")


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("PROD000001", dt.date(2026, 8, 13), "STORE0002")],
                               "product_id string, snapshot_date date, store_id string")
    row = df.select(md5_key("product_id").alias("k"), facts.inventory_key().alias("ik")).first()
    assert row.k == "8c13cab2c94976db3b393423dd97a672"
    assert row.ik == "58dbc048d85aba12a96521589d831182"


def test_dim_product_takes_latest_version(spark):
    rows = [("P1", "old", dt.datetime(2025, 1, 1), "products_2025-09-01_s000.csv"),
            ("P1", "new", dt.datetime(2026, 1, 1), "products_2026-04-01_s000.csv"),
            ("P2", "undated", None, "products_2026-04-01_s000.csv"),
            ("P2", "dated", dt.datetime(2024, 1, 1), "products_2025-09-01_s000.csv")]
    df = spark.createDataFrame(rows, "product_id string, product_name string, updated_at timestamp_ntz, _source_file string")
    for c, t in [("sku", "string"), ("category", "string"), ("subcategory", "string"), ("brand", "string"),
                 ("unit_cost", "decimal(12,2)"), ("unit_price", "decimal(12,2)"), ("is_active", "string"),
                 ("created_at", "timestamp_ntz")]:
        df = df.withColumn(c, F.lit(None).cast(t))
    dim = {r.product_id: r.product_name for r in dimensions.dim_product(staging.stg_products(df, lineage=True)).collect()}
    assert dim == {"P1": "new", "P2": "dated"}
