"""SQL (DuckDB dialect) stating what some jobs return, used to test them."""

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


EXPECTED_QUERIES = ("validation_summary",
                    "latest_order_state",
                    "int_order_items_enriched",
                    
                    
                    "orphan_order_lines", "late_arriving_orders",
                    "order_status_history", "stg_orders", "stg_order_items", "stg_products",
                    "check_accepted_range", "customer_rfm_scores",
                    "customer_monthly_cohorts", "approx_heavy_hitter_products",
                    "stg_inventory_snapshots", "int_inventory_enriched", "below_reorder_daily_counts",
                    "stockout_streaks", "inventory_gap_fill", "dim_product", "dim_store",
                    "days_of_supply", "revenue_anomaly_days", "ingest_order_feed",
                    "ingest_order_item_feed", "ingest_product_feed", "ingest_store_feed",
                    "ingest_inventory_feed", "fct_inventory_daily", "stg_stores",
                    "product_pair_affinity", "stg_customers", "check_accepted_values",
                    "sales_reconciliation_bridge")
