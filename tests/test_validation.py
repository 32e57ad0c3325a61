from pyspark.sql import functions as F

import pytest

from shelfwise.operators import validation


def annotate(spark, rows, required, key="customer_id"):
    cols = ["customer_id", "email", "signup_date"][: len(rows[0]) - 1]
    schema = ", ".join(f"{c} string" for c in cols) + ", line_number bigint"
    df = spark.createDataFrame(rows, schema).withColumn("source_file", F.lit("customers_2026-01-01_s000.csv"))
    out = validation.annotate(df, required, key)
    return {r["line_number"]: r["validation_error"] for r in out.collect()}


def test_clean_rows_all_pass(spark):
    errs = annotate(spark, [("C1", "a@x.com", "2024-01-01", 2), ("C2", "b@x.com", "2024-01-02", 3)],
                    ["customer_id", "email", "signup_date"])
    assert errs == {2: None, 3: None}


def test_missing_required_column_raises_and_names_it(spark):
    df = spark.createDataFrame([("C1", 2)], "customer_id string, line_number bigint")
    with pytest.raises(validation.MissingColumnsError) as err:
        validation.annotate(df.withColumn("source_file", F.lit("f")), ["customer_id", "email"], "customer_id")
    assert "email" in str(err.value)


def test_null_is_rejected_with_reason_and_counted(spark):
    df = spark.createDataFrame([("C1", "a@x.com", 2), ("C2", None, 3)],
                               "customer_id string, email string, line_number bigint")
    df = df.withColumn("source_file", F.lit("f")).withColumn("feed", F.lit("customers"))
    out = validation.annotate(df, ["customer_id", "email"], "customer_id")
    summary = validation.validation_summary(out).collect()[0]
    assert (summary.rows_read, summary.rows_valid, summary.rows_rejected) == (2, 1, 1)
    assert summary.message == "1 row(s) failed validation"
    reasons = [r.validation_error for r in out.collect() if r.validation_error]
    assert reasons == ["email is null/blank; "]


def test_first_of_two_duplicates_is_kept(spark):
    errs = annotate(spark, [("C1", "a@x.com", 2), ("C1", "b@x.com", 3)], ["customer_id", "email"])
    assert errs == {2: None, 3: "duplicate customer_id within file; "}


def test_whitespace_counts_as_null(spark):
    errs = annotate(spark, [("C1", "a@x.com", 2), ("C2", "   ", 3), ("C3", "\t", 4), ("C4", " ", 5)],
                    ["customer_id", "email"])
    assert errs[2] is None
    assert errs[3] == errs[4] == errs[5] == "email is null/blank; "


def test_rejected_first_duplicate_still_counts(spark):
    errs = annotate(spark, [("C1", None, 2), ("C1", "b@x.com", 3)], ["customer_id", "email"])
    assert errs == {2: "email is null/blank; ", 3: "duplicate customer_id within file; "}


def test_null_keys_duplicate_each_other(spark):
    errs = annotate(spark, [(None, "a", 2), (None, "b", 3)], ["customer_id", "email"])
    assert errs[2] == "customer_id is null/blank; "
    assert errs[3] == "customer_id is null/blank; duplicate customer_id within file; "


def test_duplicates_are_per_file_and_case_sensitive(spark):
    df = spark.createDataFrame(
        [("C1", "a", 2, "f1"), ("C1", "b", 2, "f2"), ("c1", "c", 3, "f2"), ("C1 ", "d", 4, "f2")],
        "customer_id string, email string, line_number bigint, source_file string")
    out = validation.annotate(df, ["customer_id", "email"], "customer_id")
    assert all(r.validation_error is None for r in out.collect())
