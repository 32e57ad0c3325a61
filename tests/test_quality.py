import random
from decimal import Decimal

from shelfwise.operators import quality


def test_unique_and_not_null_report_offenders(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", None), (None, 4), (None, 5)], "k string, v int")
    dup = quality.check_unique(df, ["k"]).collect()
    assert [(r.value, r.occurrences) for r in dup] == [("a", 2)]
    nulls = {r.column_name: r.null_rows for r in quality.check_not_null(df, ["k", "v"]).collect()}
    assert nulls == {"k": 2, "v": 1}


def test_accepted_values_exact_and_null_passes(spark):
    df = spark.createDataFrame([("GOLD",), ("GOLD ",), (None,), ("DIAMOND",), ("DIAMOND",)], "t string")
    got = {r.value: r.occurrences for r in quality.check_accepted_values(df, "t", ("GOLD",)).collect()}
    assert got == {"GOLD ": 1, "DIAMOND": 2}


def test_relationships_and_ranges(spark):
    child = spark.createDataFrame([("x",), ("y",), ("y",), (None,)], "fk string")
    parent = spark.createDataFrame([("x",)], "pk string")
    got = {r.value: r.occurrences for r in quality.check_relationships(child, "fk", parent, "pk").collect()}
    assert got == {"y": 2}
    nums = spark.createDataFrame([(Decimal("0"),), (Decimal("-1"),), (Decimal("2"),), (None,)], "q decimal(10,0)")
    bad = {r.value for r in quality.check_accepted_range(nums, "q").collect()}
    assert bad == {Decimal("0.00"), Decimal("-1.00")}
    fact = spark.createDataFrame([("a", 0.0), ("b", 1.0), ("c", 1.5), ("d", None)], "order_item_id string, r double")
    assert [r.order_item_id for r in quality.check_between(fact, "r", 0, 1).collect()] == ["c"]


def test_revenue_tolerance(spark):
    def differ(raw, fact):
        r = spark.createDataFrame([(Decimal(v),) for v in raw], "line_total decimal(12,2)")
        f = spark.createDataFrame([(Decimal(v),) for v in fact], "line_total decimal(12,2)")
        return quality.reconcile_revenue(r, f).count()
    assert differ(["10.00"], ["10.01"]) == 0
    assert differ(["10.00"], ["10.02"]) == 1
    assert differ(["10.00"], []) == 0
    r = spark.createDataFrame([(1,)], "line_total int")
    f = spark.createDataFrame([], "line_total int")
    assert quality.reconcile_row_count(r, f).collect()[0].asDict() == {"raw_rows": 1, "fact_rows": 0}


def test_one_current_version(spark):
    dim = spark.createDataFrame([("C1", True), ("C1", True), ("C2", True), ("C3", False)],
                                "customer_id string, is_current boolean")
    got = [(r.customer_id, r.current_row_count) for r in quality.check_one_current_version(dim).collect()]
    assert got == [("C1", 2)]


def test_declared_suite_has_52_checks():
    assert len(quality.DECLARED) == 52
    kinds = [c.check for c in quality.DECLARED]
    assert kinds.count("unique") == 13 and kinds.count("not_null") == 19
    assert kinds.count("relationships") == 9 and kinds.count("accepted_values") == 3
    assert kinds.count("accepted_range") == 2 and kinds.count("between") == 3


def test_suite_equals_the_single_checks(spark):
    """Made-up rows for every model, with NULLs, repeated keys and unfit values in each checked column."""
    rng, columns = random.Random(5), {}
    for c in quality.DECLARED:
        own = columns.setdefault(c.model, {})
        if c.column:
            own[c.column] = "decimal(12,2)" if c.low is not None else own.get(c.column, "string")
        if c.parent:
            columns.setdefault(c.parent, {}).setdefault(c.parent_column, "string")
    columns["dim_customer"]["is_current"] = "boolean"

    def value(kind):
        return {"string": rng.choice([None, "GOLD", "ONLINE", "PENDING", *"abcdefgh"]), "boolean": rng.random() < 0.7,
                "decimal(12,2)": rng.choice([None, Decimal("0.00"), Decimal("-3.00"), Decimal("0.50"), Decimal("101.00")])}[kind]

    models = {m: spark.createDataFrame([tuple(map(value, own.values())) for _ in range(30)], ", ".join(f"{c} {t}" for c, t in own.items()))
              for m, own in columns.items()}
    raw = spark.createDataFrame([("7.00",)], "line_total string")
    got = {(r.model, r.check_name, r.column_name): r.failures for r in quality.run_suite(models, raw).collect()}

    expected = {}
    for c in quality.DECLARED:
        df = models[c.model]
        if c.check == quality.UNIQUE:
            n = quality.check_unique(df, [c.column]).count()
        elif c.check == quality.NOT_NULL:
            n = quality.check_not_null(df, [c.column]).first().null_rows
        elif c.check == quality.ACCEPTED_VALUES:
            n = quality.check_accepted_values(df, c.column, c.values).count()
        elif c.check == quality.RELATIONSHIPS:
            n = quality.check_relationships(df, c.column, models[c.parent], c.parent_column).count()
        elif c.check == quality.ACCEPTED_RANGE:
            n = quality.check_accepted_range(df, c.column, c.low).count()
        elif c.check == quality.BETWEEN:
            n = quality.check_between(df, c.column, c.low, c.high, id_column="sales_key").count()
        elif c.check == "check_one_current_version":
            n = quality.check_one_current_version(df).count()
        else:
            n = getattr(quality, c.check)(raw, df).count()
        expected[c.model, c.check, c.column] = n
    assert len(got) == 52 and got == expected and sum(n > 0 for n in got.values()) > 40
