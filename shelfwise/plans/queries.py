"""Named jobs over a folder of delivered feed tables.

Every function takes ``(spark, data_dir)``: ``data_dir`` holds one Parquet table per feed
(``customer_feed``, ``product_feed``, ``store_feed``, ``order_feed``, ``order_item_feed``,
``inventory_feed``) with business columns as delivered text plus ``source_file`` and
``line_number``. Jobs that write tables write them under a fresh folder in the session's
shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import dimensions, enrich, quality
from shelfwise.operators.staging import drop_lineage
from shelfwise.plans.layers import FeedRawLayer
from shelfwise.plans.warehouse import Warehouse
from shelfwise.session import apply_job_conf, new_workspace
from shelfwise.tables import TableStore


def warehouse(spark: SparkSession, data_dir: str, label: str = "warehouse") -> Warehouse:
    """A warehouse over the feeds of ``data_dir``, writing its history under a fresh folder."""
    apply_job_conf(spark)
    store = TableStore(spark, new_workspace(spark, label))
    return Warehouse(FeedRawLayer(spark, data_dir), store)


# star schema ----------------------------------------------------------------------------


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).stg("customers")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).stg("products")


def stg_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).stg("stores")


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).stg("orders")


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).stg("order_items")


def stg_inventory_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).stg("inventory_snapshots")


def latest_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).latest_orders()


def int_order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).enriched()


def int_inventory_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).inventory_enriched().select(*enrich.INVENTORY_ENRICHED_COLUMNS)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_product()


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_store()


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_date()


def customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.history import public_snapshot
    return public_snapshot(warehouse(spark, data_dir, "customer-snapshot").customer_snapshot())


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir, "dim-customer").dim_customer()


def fct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact, written partitioned by order month and read back."""
    wh = warehouse(spark, data_dir, "fct-sales").materialize(["fct_sales"], include_raw=False)
    return wh.fct_sales()


def fct_inventory_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily inventory fact, written partitioned by snapshot month and read back."""
    wh = warehouse(spark, data_dir, "fct-inventory").materialize(["fct_inventory_daily"],
                                                                   include_raw=False)
    return wh.fct_inventory_daily()


# reports --------------------------------------------------------------------------------


# data quality ----------------------------------------------------------------------------

def _checked(spark: SparkSession, data_dir: str) -> Warehouse:
    return warehouse(spark, data_dir, "checks").materialize(
        ["dim_date", "dim_product", "dim_store", "customer_snapshot", "dim_customer", "fct_sales"])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unique_report(_checked(spark, data_dir).checked_models())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.not_null_report(_checked(spark, data_dir).checked_models())


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    models = {"stg_customers": wh.stg("customers"), "stg_stores": wh.stg("stores"),
              "stg_orders": wh.stg("orders")}
    return quality.accepted_values_report(models)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.relationships_report(_checked(spark, data_dir).checked_models())


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    models = {"stg_products": wh.stg("products"), "stg_order_items": wh.stg("order_items")}
    return quality.accepted_range_report(models)


def check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir, "checks")
    return quality.between_report({"fct_sales": wh.sales_measures()})


def reconcile_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir, "checks")
    return quality.reconcile_row_count(wh.raw.raw("order_items"), wh.sales_measures())


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir, "checks")
    return quality.reconcile_revenue(wh.raw.raw("order_items"), wh.sales_measures())


def check_one_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_one_current_version(warehouse(spark, data_dir, "checks").dim_customer())


def check_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where versions of one customer overlap or leave gaps."""
    return quality.check_history_intervals(warehouse(spark, data_dir, "checks").dim_customer())


def data_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every declared check over a full build and keep the results as the table ``check_results`` beside it."""
    wh = warehouse(spark, data_dir, "checks").materialize()
    return wh.store.write("check_results", quality.run_suite(wh.checked_models(), wh.raw.raw("order_items")))


# ingestion --------------------------------------------------------------------------------

def _ingestion(spark: SparkSession, label: str, run_id: str | None = None):
    import uuid
    from shelfwise.operators.loading import LoadRun
    from shelfwise.plans.ingest import Ingestion
    apply_job_conf(spark)
    return Ingestion(spark, new_workspace(spark, label), LoadRun(run_id or uuid.uuid4().hex))


def _ingest_one(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    from shelfwise.contracts import BY_FEED
    from shelfwise.sources.feeds import feed_lines
    contract = BY_FEED[feed]
    ing = _ingestion(spark, f"ingest-{feed}")
    ing.ingest_feed(feed_lines(spark, data_dir, contract), contract)
    return ing.read_raw(contract)


def ingest_customer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_one(spark, data_dir, "customers")


def ingest_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_one(spark, data_dir, "products")


def ingest_store_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_one(spark, data_dir, "stores")


def ingest_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_one(spark, data_dir, "orders")


def ingest_order_item_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_one(spark, data_dir, "order_items")


def ingest_inventory_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_one(spark, data_dir, "inventory_snapshots")


def ingestion_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    ing = _ingestion(spark, "ingest-all")
    ing.ingest_all(data_dir)
    return ing.read_run_log()


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    ing = _ingestion(spark, "ingest-all")
    ing.ingest_all(data_dir)
    return ing.read_quarantine()


def ingest_daily_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.plans.ingest import batch_report
    ing = _ingestion(spark, "ingest-daily")
    ing.ingest_all(data_dir)
    return batch_report(ing.read_run_log()).select(
        "delivery_date", "batch_id", "files", "files_failed", "rows_read", "rows_loaded",
        "rows_rejected", "batch_ok")


def ingest_feeds(spark: SparkSession, data_dir: str, feed_names: list[str]) -> DataFrame:
    """Ingest only the named feeds; a name without a contract fails every batch of the run."""
    from shelfwise.plans.ingest import batch_report, resolve_feeds
    feeds, unknown = resolve_feeds(feed_names)
    ing = _ingestion(spark, "ingest-selected")
    ing.ingest_all(data_dir, feeds)
    return batch_report(ing.read_run_log(), unknown_feeds=bool(unknown)).select(
        "delivery_date", "files", "files_failed", "rows_loaded", "batch_ok")


def ingest_selected_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_feeds(spark, data_dir, ["orders", "order_items"])


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop every day's batch between two of its writes (after the raw write for some feeds,
    after the quarantine write for others), rerun it to completion under the same batch ids,
    and report each table's final row count."""
    import uuid
    from shelfwise.contracts import ALL_FEEDS
    from shelfwise.plans.ingest import StopRequested
    from shelfwise.sources.feeds import feed_lines
    ing = _ingestion(spark, "ingest-restart", uuid.uuid4().hex)
    for i, contract in enumerate(ALL_FEEDS):
        try:
            ing.ingest_feed(feed_lines(spark, data_dir, contract), contract,
                            stop_after="raw" if i % 2 == 0 else "quarantine")
        except StopRequested:
            pass
    for contract in ALL_FEEDS:
        ing.ingest_feed(feed_lines(spark, data_dir, contract), contract)
    counts = [(c.target_table, ing.read_raw(c).count()) for c in ALL_FEEDS]
    counts.append(("QUARANTINE", ing.read_quarantine().count()))
    counts.append(("RUN_LOG", ing.read_run_log().count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def reload_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all feeds, then recover the files that loaded nothing because of single unfit values."""
    from shelfwise.contracts import ALL_FEEDS
    from shelfwise.operators.loading import STATUS_FAILED
    from shelfwise.sources.feeds import feed_lines
    ing = _ingestion(spark, "reload")
    ing.ingest_all(data_dir)
    for contract in ALL_FEEDS:
        ing.reload_failed_files(feed_lines(spark, data_dir, contract), contract)
    log, status = ing.read_run_log(), F.col("status") == STATUS_FAILED
    failed = log.filter(status).select("source_file")
    return (log.filter(~status).join(failed, "source_file", "left_semi")
            .select("source_file", "target_table", "rows_read", "rows_loaded", "rows_rejected"))


def _checked_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.contracts import ALL_FEEDS
    raw = FeedRawLayer(spark, data_dir)
    parts = [raw.checked(c.feed).select("feed", "source_file", "line_number", "validation_error",
                                        "_type_errors") for c in ALL_FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.validation import validation_summary as summary
    return summary(_checked_feeds(spark, data_dir)).select(
        "source_file", "feed", "rows_read", "rows_valid", "rows_rejected", "message")


def feed_csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every delivery file as CSV, read the files back as text, one row per line."""
    from pyspark.sql import functions as F
    from shelfwise.contracts import ALL_FEEDS
    from shelfwise.functions.expressions import missing_to_null
    from shelfwise.sources.csv_files import read_feed_csv, write_feed_csv
    from shelfwise.sources.feeds import read_feed_table
    apply_job_conf(spark)
    out_dir = new_workspace(spark, "feed-csv")
    parts = []
    for c in ALL_FEEDS:
        path = write_feed_csv(read_feed_table(spark, data_dir, c), c, out_dir)
        back = read_feed_csv(spark, path, c)
        record = F.create_map(*[x for col in c.column_names if col in back.columns
                                for x in (F.lit(col), missing_to_null(col))])
        parts.append(back.select(F.lit(c.feed).alias("feed"), "source_file", "line_number",
                                 record.alias("record")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# customers, orders, inventory and estimates ------------------------------------------------

def customer_monthly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.customers import customer_monthly_cohorts as cohorts
    return cohorts(warehouse(spark, data_dir).latest_orders())


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.customers import customer_rfm_scores as rfm
    return rfm(warehouse(spark, data_dir).enriched())


def sales_by_tier_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.customers import sales_by_tier_at_order_time as by_tier
    wh = warehouse(spark, data_dir, "tier-at-order")
    return by_tier(wh.enriched(), wh.dim_customer())


def customer_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.customers import customer_attribute_changes as changes
    return changes(warehouse(spark, data_dir, "attribute-changes").customer_snapshot())


def late_arriving_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.orders import late_arriving_orders as late
    return late(FeedRawLayer(spark, data_dir).raw("orders"))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.orders import order_status_history as history
    return history(FeedRawLayer(spark, data_dir).raw("orders"))


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.orders import orphan_order_lines as orphans
    raw = FeedRawLayer(spark, data_dir)
    return orphans(raw.raw("order_items"), raw.raw("orders"), raw.raw("products"))


def sales_reconciliation_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered order line by what became of it between its file and the sales fact."""
    from shelfwise.operators.loading import STATUS_FAILED
    from shelfwise.operators.orders import reconciliation_bridge as bridge
    wh = warehouse(spark, data_dir)
    failed = wh.raw.outcomes("order_items").filter(F.col("status") == STATUS_FAILED)
    return bridge(wh.raw.checked("order_items"), failed, wh.stg("order_items", lineage=True), wh.raw.raw("orders"))


def below_reorder_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.inventory import below_reorder_daily_counts as below
    return below(warehouse(spark, data_dir).daily_inventory())


def stockout_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.inventory import stockout_streaks as streaks
    return streaks(warehouse(spark, data_dir).daily_inventory())


def inventory_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.inventory import inventory_gap_fill as gap_fill
    return gap_fill(warehouse(spark, data_dir).daily_inventory())


def days_of_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.inventory import days_of_supply as supply
    wh = warehouse(spark, data_dir)
    return supply(wh.daily_inventory(), wh.enriched())


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to order, and at what cost, for each store and product below its reorder point."""
    from shelfwise.operators.inventory import replenishment_plan as plan
    wh = warehouse(spark, data_dir)
    return plan(wh.daily_inventory(), wh.enriched(), wh.dim_product())


def stock_movement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock changes between snapshots against units sold: goods received and unexplained losses."""
    from shelfwise.operators.inventory import stock_movement_reconciliation as reconcile
    wh = warehouse(spark, data_dir)
    return reconcile(wh.daily_inventory(), wh.enriched())


def approx_distinct_customers_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.estimates import approx_distinct_customers_store_month as approx
    return approx(warehouse(spark, data_dir).latest_orders())


def approx_line_total_quantiles_category(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.estimates import approx_line_total_quantiles as quantiles
    wh = warehouse(spark, data_dir)
    return quantiles(wh.enriched(), wh.dim_product())


def approx_heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.estimates import heavy_hitter_products
    return heavy_hitter_products(FeedRawLayer(spark, data_dir).raw("order_items"))


def sampled_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.estimates import sampled_revenue_by_region as sampled
    wh = warehouse(spark, data_dir, "sampled-revenue")
    sales = wh.sales_measures()
    return sampled(sales, wh.dim_store())


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.estimates import product_pair_affinity as affinity
    wh = warehouse(spark, data_dir, "pair-affinity").materialize(
        ["dim_product", "latest_orders", "int_order_items_enriched"])
    return affinity(wh.enriched())


def revenue_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.estimates import revenue_anomaly_days as anomalies
    return anomalies(warehouse(spark, data_dir).enriched())


# incremental facts ------------------------------------------------------------------------

SALES_FEEDS = ("customers", "products", "stores", "orders", "order_items")


def _run_days(wh: Warehouse, feeds=SALES_FEEDS + ("inventory_snapshots",)) -> DataFrame:
    """Every day with a delivery, also if none of its files could be loaded."""
    parts = [wh.raw.outcomes(f).select(F.col("delivery_date").alias("day")) for f in feeds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("day").isNotNull()).distinct()


# streams ----------------------------------------------------------------------------------


# forecasting ------------------------------------------------------------------------------

def stockout_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.forecasting import stockout_risk
    wh = warehouse(spark, data_dir, "stockout-risk").materialize(
        ["dim_product", "latest_orders", "int_order_items_enriched", "int_inventory_enriched",
         "daily_inventory"])
    return stockout_risk(wh.daily_inventory(), wh.enriched())


def demand_forecast_store_product(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.forecasting import demand_forecast
    wh = warehouse(spark, data_dir, "demand-forecast")
    return demand_forecast(wh.enriched(), wh.daily_inventory())
