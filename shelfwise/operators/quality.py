"""Data-quality and reconciliation checks.

A check returns its offending rows; none means it passes. The generic checks work on any
DataFrame; ``DECLARED`` lists the checks the star schema declares, and ``run_suite`` runs all
of them and reduces each to one (model, check_name, column_name, failures, passed) row.
Row-level counts of one model come from a single aggregate pass; uniqueness of all of a
model's unique columns from one grouped shuffle over (column, value) pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import q

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"
ACCEPTED_RANGE = "accepted_range"
BETWEEN = "between"


@dataclass(frozen=True)
class Check:
    model: str
    check: str
    column: str | None = None
    values: tuple[str, ...] = ()
    parent: str | None = None          # parent model of a relationship
    parent_column: str | None = None
    low: float | None = None
    high: float | None = None


def _stack_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) rows: each listed column's value as text, one row per column."""
    pairs = ", ".join(f"'{c}', CAST({q(c)} AS STRING)" for c in columns)
    return df.select(F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, value)"))


def check_unique(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, occurrences) for non-NULL values seen more than once."""
    return (_stack_columns(df, columns).filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, null_rows) for every listed column, zero counts included, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', {q(c)}" for c in columns)
    return counts.select(F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, null_rows)"))


def check_accepted_values(df: DataFrame, column: str, values: tuple[str, ...]) -> DataFrame:
    """(value, occurrences) of non-NULL values outside the accepted list (exact text)."""
    c = F.col(column)
    return (df.filter(c.isNotNull() & ~c.isin(*values))
            .groupBy(c.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("occurrences")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame,
                        parent_column: str) -> DataFrame:
    """(value, occurrences) of non-NULL child keys with no equal parent key."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).distinct()
    c = F.col(column)
    orphans = child.filter(c.isNotNull()).join(keys, c == F.col("_parent_key"), "left_anti")
    return (orphans.groupBy(c.cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def check_accepted_range(df: DataFrame, column: str, low: float = 0) -> DataFrame:
    """(value, occurrences) of values not strictly greater than ``low``; NULL passes."""
    c = F.col(column)
    return (df.filter(c.isNotNull() & ~(c > F.lit(low)))
            .groupBy(c.cast("decimal(12,2)").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def check_between(df: DataFrame, column: str, low: float, high: float,
                  id_column: str = "order_item_id") -> DataFrame:
    """(id, column_name, value) of rows whose value lies outside [low, high]; NULL passes."""
    c = F.col(column)
    return (df.filter(c.isNotNull() & ~c.between(F.lit(low), F.lit(high)))
            .select(id_column, F.lit(column).alias("column_name"), c.cast("double").alias("value")))


def reconcile_row_count(raw_items: DataFrame, fact: DataFrame) -> DataFrame:
    """One (raw_rows, fact_rows) row when the counts differ."""
    r = raw_items.agg(F.count(F.lit(1)).alias("raw_rows"))
    f = fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    return r.crossJoin(f).filter(F.col("raw_rows") != F.col("fact_rows"))


def reconcile_revenue(raw_items: DataFrame, fact: DataFrame) -> DataFrame:
    """One (raw_revenue, fact_revenue) row when the totals differ by more than a cent."""
    r = raw_items.agg(F.sum(F.col("line_total").cast("decimal(12,2)")).cast("decimal(38,2)")
                      .alias("raw_revenue"))
    f = fact.agg(F.sum("line_total").cast("decimal(38,2)").alias("fact_revenue"))
    return (r.crossJoin(f)
            .filter(F.abs(F.col("raw_revenue") - F.col("fact_revenue")) > F.lit(0.01)))


def check_one_current_version(dim_cust: DataFrame) -> DataFrame:
    """(customer_id, current_row_count) for customers with several current versions."""
    return (dim_cust.filter(F.col("is_current")).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("current_row_count"))
            .filter(F.col("current_row_count") > 1))


def check_history_intervals(dim_cust: DataFrame) -> DataFrame:
    """Stretches of time in which several versions of a customer are valid (overlap), or none is (gap).

    (customer_id, issue, from_time, to_time, versions), ``versions`` being the most that are valid at once. A sweep
    over the times at which versions begin and end keeps count of the valid ones; stretches with the same finding that
    touch are one. A version that ends before it begins is never valid. The times of one customer are few: a history
    run adds at most two.
    """
    begins, ends = F.col("valid_from"), F.col("valid_to")
    valid = dim_cust.filter(begins.isNotNull() & (ends.isNull() | (ends > begins)))
    step = F.explode(F.array(F.struct(begins.alias("from_time"), F.lit(1).alias("step")), F.struct(ends.alias("from_time"), F.lit(-1).alias("step"))))
    times = (valid.select("customer_id", step.alias("t")).filter(F.col("t.from_time").isNotNull())
             .groupBy("customer_id", "t.from_time").agg(F.sum("t.step").alias("step")))
    in_order = Window.partitionBy("customer_id").orderBy("from_time")
    swept = (times.withColumn("versions", F.sum("step").over(in_order)).withColumn("to_time", F.lead("from_time").over(in_order))
             .withColumn("issue", F.when(F.col("versions") > 1, "overlap")
                         .when((F.col("versions") == 0) & F.col("to_time").isNotNull(), "gap").otherwise("none")))
    turns = F.when(F.col("issue") != F.lag("issue", 1, "").over(in_order), 1).otherwise(0)
    return (swept.withColumn("turns", turns).withColumn("stretch", F.sum("turns").over(in_order)).filter(F.col("issue") != "none")
            .groupBy("customer_id", "issue", "stretch")
            .agg(F.min("from_time").alias("from_time"), F.max_by("to_time", "from_time").alias("to_time"), F.max("versions").alias("versions"))
            .select("customer_id", "issue", "from_time", "to_time", "versions"))


# Accepted value lists declared for the staging models.
LOYALTY_TIERS = ("BRONZE", "SILVER", "GOLD", "PLATINUM")
STORE_TYPES = ("ONLINE", "PHYSICAL")
ORDER_STATUSES = ("COMPLETED", "CANCELLED", "REFUNDED", "PENDING")

DECLARED: tuple[Check, ...] = (
    Check("stg_customers", UNIQUE, "customer_id"),
    Check("stg_customers", NOT_NULL, "customer_id"),
    Check("stg_customers", NOT_NULL, "email"),
    Check("stg_customers", ACCEPTED_VALUES, "loyalty_tier", LOYALTY_TIERS),
    Check("stg_products", UNIQUE, "product_id"),
    Check("stg_products", NOT_NULL, "product_id"),
    Check("stg_products", ACCEPTED_RANGE, "unit_price", low=0),
    Check("stg_stores", UNIQUE, "store_id"),
    Check("stg_stores", NOT_NULL, "store_id"),
    Check("stg_stores", ACCEPTED_VALUES, "store_type", STORE_TYPES),
    Check("stg_orders", UNIQUE, "order_id"),
    Check("stg_orders", NOT_NULL, "order_id"),
    Check("stg_orders", NOT_NULL, "customer_id"),
    Check("stg_orders", RELATIONSHIPS, "customer_id", parent="stg_customers", parent_column="customer_id"),
    Check("stg_orders", ACCEPTED_VALUES, "order_status", ORDER_STATUSES),
    Check("stg_order_items", UNIQUE, "order_item_id"),
    Check("stg_order_items", NOT_NULL, "order_item_id"),
    Check("stg_order_items", NOT_NULL, "order_id"),
    Check("stg_order_items", RELATIONSHIPS, "order_id", parent="stg_orders", parent_column="order_id"),
    Check("stg_order_items", NOT_NULL, "product_id"),
    Check("stg_order_items", RELATIONSHIPS, "product_id", parent="stg_products", parent_column="product_id"),
    Check("stg_order_items", ACCEPTED_RANGE, "quantity", low=0),
    Check("stg_inventory_snapshots", RELATIONSHIPS, "store_id", parent="stg_stores", parent_column="store_id"),
    Check("stg_inventory_snapshots", RELATIONSHIPS, "product_id", parent="stg_products", parent_column="product_id"),
    Check("dim_date", UNIQUE, "date_key"),
    Check("dim_date", NOT_NULL, "date_key"),
    Check("dim_customer", UNIQUE, "customer_key"),
    Check("dim_customer", NOT_NULL, "customer_key"),
    Check("dim_customer", NOT_NULL, "customer_id"),
    Check("dim_product", UNIQUE, "product_key"),
    Check("dim_product", NOT_NULL, "product_key"),
    Check("dim_product", UNIQUE, "product_id"),
    Check("dim_product", NOT_NULL, "product_id"),
    Check("dim_store", UNIQUE, "store_key"),
    Check("dim_store", NOT_NULL, "store_key"),
    Check("dim_store", UNIQUE, "store_id"),
    Check("dim_store", NOT_NULL, "store_id"),
    Check("fct_sales", UNIQUE, "sales_key"),
    Check("fct_sales", NOT_NULL, "sales_key"),
    Check("fct_sales", UNIQUE, "order_item_id"),
    Check("fct_sales", NOT_NULL, "order_item_id"),
    Check("fct_sales", NOT_NULL, "date_key"),
    Check("fct_sales", RELATIONSHIPS, "date_key", parent="dim_date", parent_column="date_key"),
    Check("fct_sales", RELATIONSHIPS, "customer_key", parent="dim_customer", parent_column="customer_key"),
    Check("fct_sales", RELATIONSHIPS, "product_key", parent="dim_product", parent_column="product_key"),
    Check("fct_sales", RELATIONSHIPS, "store_key", parent="dim_store", parent_column="store_key"),
    Check("fct_sales", BETWEEN, "quantity", low=1, high=100),
    Check("fct_sales", BETWEEN, "line_total", low=0, high=100000),
    Check("fct_sales", BETWEEN, "gross_margin_pct", low=0, high=1),
    Check("fct_sales", "reconcile_row_count"),
    Check("fct_sales", "reconcile_revenue"),
    Check("dim_customer", "check_one_current_version"),
)

SUITE_COLUMNS = ["model", "check_name", "column_name", "failures", "passed"]


def declared(kind: str) -> list[Check]:
    return [c for c in DECLARED if c.check == kind]


def _by_model(checks: list[Check]) -> dict[str, list[Check]]:
    out: dict[str, list[Check]] = {}
    for c in checks:
        out.setdefault(c.model, []).append(c)
    return out


def unique_report(models: dict[str, DataFrame]) -> DataFrame:
    """check_unique over every declared unique column: (model, column_name, value, occurrences)."""
    parts = []
    for model, checks in _by_model(declared(UNIQUE)).items():
        found = check_unique(models[model], [c.column for c in checks])
        parts.append(found.select(F.lit(model).alias("model"), "column_name", "value", "occurrences"))
    return _union(parts)


def not_null_report(models: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for model, checks in _by_model(declared(NOT_NULL)).items():
        found = check_not_null(models[model], [c.column for c in checks])
        parts.append(found.select(F.lit(model).alias("model"), "column_name",
                                  F.col("null_rows").cast("bigint").alias("null_rows")))
    return _union(parts)


def accepted_values_report(models: dict[str, DataFrame]) -> DataFrame:
    parts = [check_accepted_values(models[c.model], c.column, c.values)
             .select(F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
                     "value", "occurrences")
             for c in declared(ACCEPTED_VALUES)]
    return _union(parts)


def relationships_report(models: dict[str, DataFrame]) -> DataFrame:
    parts = [check_relationships(models[c.model], c.column, models[c.parent], c.parent_column)
             .select(F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
                     "value", "occurrences")
             for c in declared(RELATIONSHIPS)]
    return _union(parts)


def accepted_range_report(models: dict[str, DataFrame]) -> DataFrame:
    parts = [check_accepted_range(models[c.model], c.column, c.low)
             .select(F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
                     "value", "occurrences")
             for c in declared(ACCEPTED_RANGE)]
    return _union(parts)


def between_report(models: dict[str, DataFrame]) -> DataFrame:
    """Rows of the sales fact outside their bounds, all three columns from one scan."""
    checks = declared(BETWEEN)
    fact = models["fct_sales"]
    entries = ", ".join(
        f"CASE WHEN {q(c.column)} IS NOT NULL AND NOT ({q(c.column)} BETWEEN {c.low} AND {c.high}) "
        f"THEN named_struct('column_name', '{c.column}', 'value', CAST({q(c.column)} AS DOUBLE)) END"
        for c in checks)
    return (fact.select("order_item_id", F.expr(f"inline(filter(array({entries}), e -> e IS NOT NULL))")))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_level_counts(model: str, df: DataFrame, raw_items: DataFrame | None = None) -> DataFrame:
    """(model, check_name, column_name, failures) of all checks of a model that look at one row at a time.

    One aggregate counts them all, so the model is read once. Lists and ranges count distinct unfit values, the
    other checks count rows. With ``raw_items`` the same pass gives the totals to reconcile with them.
    """
    counts, rows = [], []
    for c in (c for c in DECLARED if c.model == model):
        value = F.col(c.column) if c.column else None
        if c.check == NOT_NULL:
            failures = F.count_if(value.isNull())
        elif c.check == BETWEEN:
            failures = F.count_if(~value.between(F.lit(c.low), F.lit(c.high)))
        elif c.check == ACCEPTED_VALUES:
            failures = F.count_distinct(F.when(~value.isin(*c.values), value.cast("string")))
        elif c.check == ACCEPTED_RANGE:
            failures = F.count_distinct(F.when(~(value > F.lit(c.low)), value.cast("decimal(12,2)")))
        else:
            continue
        counts.append(failures.alias(f"n{len(counts)}"))
        rows.append((c.check, c.column, F.col(f"n{len(rows)}")))
    if raw_items is not None:
        raw = raw_items.agg(F.count(F.lit(1)).alias("raw_rows"),
                            F.sum(F.col("line_total").cast("decimal(12,2)")).cast("decimal(38,2)").alias("raw_revenue"))
        totals = df.agg(*counts, F.count(F.lit(1)).alias("fact_rows"), F.sum("line_total").cast("decimal(38,2)").alias("fact_revenue"))
        totals = totals.crossJoin(raw)  # one row each
        rows += [("reconcile_row_count", None, (F.col("raw_rows") != F.col("fact_rows")).cast("bigint")),
                 ("reconcile_revenue", None,
                  F.coalesce(F.abs(F.col("raw_revenue") - F.col("fact_revenue")) > F.lit(0.01), F.lit(False)).cast("bigint"))]
    else:
        totals = df.agg(*counts)
    found = F.array(*(F.struct(F.lit(check).alias("check_name"), F.lit(column).cast("string").alias("column_name"),
                               failures.alias("failures")) for check, column, failures in rows))
    return totals.select(F.lit(model).alias("model"), F.inline(found))


def run_suite(models: dict[str, DataFrame], raw_items: DataFrame) -> DataFrame:
    """All declared checks reduced to (model, check_name, column_name, failures, passed)."""
    spark = raw_items.sparkSession
    declared_rows = [(c.model, c.check, c.column) for c in DECLARED]
    frame = spark.createDataFrame(declared_rows, "model string, check_name string, column_name string")

    def counted(df: DataFrame, kind: str) -> DataFrame:
        return (df.groupBy("model", "column_name").agg(F.count(F.lit(1)).alias("failures"))
                .withColumn("check_name", F.lit(kind)))

    row_level = (NOT_NULL, BETWEEN, ACCEPTED_VALUES, ACCEPTED_RANGE)
    found = [row_level_counts(model, models[model], raw_items if model == "fct_sales" else None)
             for model in _by_model([c for c in DECLARED if c.check in row_level])]
    found += [
        counted(unique_report(models), UNIQUE),
        counted(relationships_report(models), RELATIONSHIPS),
        check_one_current_version(models["dim_customer"]).agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit("dim_customer").alias("model"), F.lit(None).cast("string").alias("column_name"),
                "failures", F.lit("check_one_current_version").alias("check_name")),
    ]
    failures = _union([f.select("model", "check_name", "column_name", "failures") for f in found])
    cond = ((frame["model"] == failures["model"]) & (frame["check_name"] == failures["check_name"])
            & frame["column_name"].eqNullSafe(failures["column_name"]))
    joined = frame.join(failures, cond, "left").select(
        frame["model"], frame["check_name"], frame["column_name"],
        F.coalesce(failures["failures"], F.lit(0)).cast("bigint").alias("failures"))
    return joined.withColumn("passed", F.col("failures") == 0)
