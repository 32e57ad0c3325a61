"""The star schema built over a raw layer, model by model, in dependency order.

Models are lazy DataFrames memoised per warehouse, so one query plan shares them. The
customer snapshot is the exception: it is history, so each run is written to the table
store and read back, which also cuts the plan's lineage between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import source_system
from shelfwise.operators import dimensions, enrich, facts, history, staging
from shelfwise.tables import TableStore


class Warehouse:
    def __init__(self, raw, store: TableStore | None = None, continue_history: bool = False):
        """With ``continue_history`` the stored customer history is taken further instead of built anew."""
        self.raw = raw
        self.continue_history = continue_history
        self.spark = raw.spark
        self.store = store
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    # staging -------------------------------------------------------------------------
    def stg(self, feed: str, lineage: bool = False) -> DataFrame:
        fn = staging.STAGING[feed]
        return self._get(f"stg:{feed}:{lineage}", lambda: fn(self.raw.raw(feed), lineage=lineage))

    # current state ---------------------------------------------------------------------
    def latest_orders(self, keep_lineage: bool = False) -> DataFrame:
        return self._get(f"latest_orders:{keep_lineage}", lambda: enrich.latest_order_state(
            self.stg("orders", lineage=True), keep_lineage))

    def current_lines(self) -> DataFrame:
        return self._get("current_lines", lambda: enrich.current_order_lines(
            self.stg("order_items", lineage=True)))

    # dimensions ------------------------------------------------------------------------
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: dimensions.dim_date(self.spark))

    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: dimensions.dim_product(
            self.stg("products", lineage=True)))

    def dim_store(self) -> DataFrame:
        return self._get("dim_store", lambda: dimensions.dim_store(self.stg("stores", lineage=True)))

    def customer_snapshot(self) -> DataFrame:
        """The snapshot after one run per customer extract delivery day, with internal columns."""
        return self._get("customer_snapshot", self._run_snapshots)

    def _run_snapshots(self) -> DataFrame:
        store = self._require_store()
        # The runs read the same extract rows: write them once rather than re-deriving
        # them from the delivered feed in every run.
        source = store.write("snapshot_source", self.stg("customers", lineage=True))
        files = store.write("snapshot_files", self.raw.loaded_files("customers"))
        # Run days are calendar days with a loaded extract: a short, bounded list.
        days = sorted(r["delivery_date"] for r in
                      files.select("delivery_date").distinct().collect()
                      if r["delivery_date"] is not None)
        snap = history.empty_snapshot(self.spark)
        if self.continue_history and store.exists("customer_snapshot"):
            # Runs after the last one that changed anything are repeated; they change nothing again.
            snap = store.read("customer_snapshot")
            last = snap.agg(F.max(F.greatest("_opened_run", "_closed_run")).alias("day")).first()["day"]
            days = [d for d in days if last is None or d > last]
        for day in days:
            src = source.filter(F.col("_delivery_date") == F.lit(day))
            systems = (files.filter(F.col("delivery_date") == F.lit(day))
                       .select(source_system("source_file").alias("_system")))
            snap = store.write("customer_snapshot", history.snapshot_run(snap, src, systems, day))
        return snap

    def dim_customer(self) -> DataFrame:
        return self._get("dim_customer", lambda: dimensions.dim_customer(self.customer_snapshot()))

    def current_customers(self) -> DataFrame:
        return self._get("current_customers", lambda: dimensions.current_customer_keys(
            self.dim_customer()))

    # intermediates ---------------------------------------------------------------------
    def enriched(self) -> DataFrame:
        return self._get("enriched", lambda: enrich.enrich_lines(
            self.current_lines(), self.latest_orders(), self.dim_product()))

    def inventory_enriched(self, lineage: bool = False) -> DataFrame:
        return self._get(f"inv_enriched:{lineage}", lambda: enrich.int_inventory_enriched(
            self.stg("inventory_snapshots", lineage=lineage)))

    def daily_inventory(self) -> DataFrame:
        return self._get("daily_inventory", lambda: enrich.daily_inventory(
            self.inventory_enriched(lineage=True)))

    # facts -----------------------------------------------------------------------------
    def fct_sales(self) -> DataFrame:
        return self._get("fct_sales", lambda: facts.fct_sales(
            self.enriched(), self.current_customers(), self.dim_product(), self.dim_store()))

    def sales_measures(self) -> DataFrame:
        """The sales fact without customer keys, for reports that need no customer history.

        The products and stores are written first: the planner then sees their real size and
        broadcasts them where they are small, so the fact is not shuffled on their hot keys."""
        self.materialize(["dim_product", "dim_store"], include_raw=False)
        return facts.fct_sales(self.enriched(), None, self.dim_product(), self.dim_store())

    def fct_inventory_daily(self) -> DataFrame:
        return self._get("fct_inventory_daily", lambda: facts.fct_inventory_daily(
            self.daily_inventory(), self.dim_product(), self.dim_store()))

    # materialisation -----------------------------------------------------------------
    # Models in dependency order, each with the memo key its builder uses.
    BUILD_ORDER = (
        ("dim_date", "dim_date"), ("dim_product", "dim_product"), ("dim_store", "dim_store"),
        ("customer_snapshot", "customer_snapshot"), ("dim_customer", "dim_customer"),
        ("current_customers", "current_customers"), ("latest_orders", "latest_orders:False"),
        ("int_order_items_enriched", "enriched"),
        ("int_inventory_enriched", "inv_enriched:True"), ("daily_inventory", "daily_inventory"),
        ("fct_sales", "fct_sales"), ("fct_inventory_daily", "fct_inventory_daily"),
    )
    MONTH_PARTITIONED = ("fct_sales", "fct_inventory_daily")
    _BUILDERS = {
        "dim_date": "dim_date", "dim_product": "dim_product", "dim_store": "dim_store",
        "customer_snapshot": "customer_snapshot", "dim_customer": "dim_customer",
        "current_customers": "current_customers", "latest_orders": "latest_orders",
        "int_order_items_enriched": "enriched", "daily_inventory": "daily_inventory",
        "fct_sales": "fct_sales", "fct_inventory_daily": "fct_inventory_daily",
    }

    def materialize(self, models: list[str] | None = None, include_raw: bool = True) -> "Warehouse":
        """Write the listed models (and, unless ``include_raw`` is false, the raw layer) as
        tables and read them from then on.

        Later plans start from the written tables, so they stay shallow and a lost executor
        recomputes from those files instead of from the delivered feeds.
        """
        from shelfwise.plans.layers import MaterializedRawLayer, StoredRawLayer
        store = self._require_store()
        if include_raw and not isinstance(self.raw, (MaterializedRawLayer, StoredRawLayer)):
            self.raw = MaterializedRawLayer(self.raw, store)
            self._memo = {}
        wanted = set(models) if models is not None else {m for m, _ in self.BUILD_ORDER}
        for model, key in self.BUILD_ORDER:
            if model not in wanted:
                continue
            if model == "customer_snapshot":
                self.customer_snapshot()
                continue
            if model == "int_inventory_enriched":
                df = self.inventory_enriched(lineage=True)
            else:
                df = getattr(self, self._BUILDERS[model])()
            if model in self.MONTH_PARTITIONED:
                # Facts are laid out by month so later reads and merges prune whole months.
                written = store.write(model, df.withColumn("month", facts.order_month("date_key")),
                                      partition_by=["month"])
                self._memo[key] = written.select(*df.columns)
            else:
                self._memo[key] = store.write(model, df)
        return self

    def checked_models(self) -> dict[str, DataFrame]:
        """The models the declared data-quality checks run over."""
        return {
            "stg_customers": self.stg("customers"),
            "stg_products": self.stg("products"),
            "stg_stores": self.stg("stores"),
            "stg_orders": self.stg("orders"),
            "stg_order_items": self.stg("order_items"),
            "stg_inventory_snapshots": self.stg("inventory_snapshots"),
            "dim_date": self.dim_date(),
            "dim_customer": self.dim_customer(),
            "dim_product": self.dim_product(),
            "dim_store": self.dim_store(),
            "fct_sales": self.fct_sales(),
        }

    def _require_store(self) -> TableStore:
        if self.store is None:
            raise RuntimeError("this model writes history and needs a table store")
        return self.store
