"""Type-2 customer history with the timestamp strategy and hard deletes.

One run takes the customers delivered in that day's loaded extract files. For each customer:

* no open version: a new version opens, valid from the source ``updated_at``;
* an open version that started strictly before the source ``updated_at``: it closes at that
  time and a new version opens from it (attributes are not compared, so an equal or older
  ``updated_at`` changes nothing);
* an open customer missing from a loaded file of its own source system that day closes at
  the run time; if it returns later it opens a new version.

Rows without ``updated_at`` never open or close a version but still count as present.
Besides the public columns the table keeps ``_system`` (the customer's source system) and
``_opened_run`` / ``_closed_run`` (the run days that opened and closed each version), which
let a later job ask which version was current on a given day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.expressions import md5_key, source_system, timestamp_text, ts_lit
from shelfwise.operators.latest import latest_per_key

ATTRIBUTES = ["customer_id", "first_name", "last_name", "email", "phone", "address_line1", "city",
              "state", "postal_code", "country", "loyalty_tier", "signup_date", "updated_at"]
SCD_COLUMNS = ["scd_id", "scd_updated_at", "scd_valid_from", "scd_valid_to"]
INTERNAL_COLUMNS = ["_system", "_opened_run", "_closed_run"]
SNAPSHOT_COLUMNS = ATTRIBUTES + SCD_COLUMNS

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ATTRIBUTES[:11]]
    + [T.StructField("signup_date", T.DateType()), T.StructField("updated_at", T.TimestampNTZType()),
       T.StructField("scd_id", T.StringType()), T.StructField("scd_updated_at", T.TimestampNTZType()),
       T.StructField("scd_valid_from", T.TimestampNTZType()),
       T.StructField("scd_valid_to", T.TimestampNTZType()),
       T.StructField("_system", T.StringType()), T.StructField("_opened_run", T.DateType()),
       T.StructField("_closed_run", T.DateType())])


def empty_snapshot(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SNAPSHOT_SCHEMA)


def snapshot_run(previous: DataFrame, source: DataFrame, loaded_systems: DataFrame,
                 run_date: _dt.date) -> DataFrame:
    """The snapshot after one run.

    ``source``: stg_customers rows (with ``_source_file``) of the run day's loaded files.
    ``loaded_systems``: one column ``_system``, the source systems with a loaded file that day.
    """
    run_ts = ts_lit(_dt.datetime.combine(run_date, _dt.time()))
    run_day = F.lit(run_date)
    src = (latest_per_key(source, ["customer_id"])
           .withColumn("_system", source_system("_source_file"))
           .select(*ATTRIBUTES, "_system"))
    closed = previous.filter(F.col("scd_valid_to").isNotNull())
    systems = loaded_systems.select("_system").distinct().withColumn("_sys_loaded", F.lit(True))
    open_ = (previous.filter(F.col("scd_valid_to").isNull())
             .join(systems, "_system", "left"))

    o = open_.select(*[F.col(c).alias(f"o_{c}") for c in open_.columns])
    s = src.select(*[F.col(c).alias(f"s_{c}") for c in src.columns])
    j = o.join(s, F.col("o_customer_id") == F.col("s_customer_id"), "full")
    has_o = F.col("o_customer_id").isNotNull()
    has_s = F.col("s_customer_id").isNotNull()
    s_time = F.col("s_updated_at")
    newer = has_o & has_s & s_time.isNotNull() & (s_time > F.col("o_scd_valid_from"))
    deleted = has_o & ~has_s & F.coalesce(F.col("o__sys_loaded"), F.lit(False))

    old_versions = j.filter(has_o).select(
        *[F.col(f"o_{c}").alias(c) for c in ATTRIBUTES],
        F.col("o_scd_id").alias("scd_id"),
        F.col("o_scd_updated_at").alias("scd_updated_at"),
        F.col("o_scd_valid_from").alias("scd_valid_from"),
        F.when(newer, s_time).when(deleted, run_ts).otherwise(F.col("o_scd_valid_to"))
        .alias("scd_valid_to"),
        F.col("o__system").alias("_system"),
        F.col("o__opened_run").alias("_opened_run"),
        F.when(newer | deleted, run_day).otherwise(F.col("o__closed_run")).alias("_closed_run"),
    )
    opens = has_s & s_time.isNotNull() & (~has_o | newer)
    new_versions = j.filter(opens).select(
        *[F.col(f"s_{c}").alias(c) for c in ATTRIBUTES],
        md5_key(F.col("s_customer_id"), timestamp_text(s_time), run_day).alias("scd_id"),
        s_time.alias("scd_updated_at"),
        s_time.alias("scd_valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("scd_valid_to"),
        F.col("s__system").alias("_system"),
        run_day.alias("_opened_run"),
        F.lit(None).cast("date").alias("_closed_run"),
    )
    cols = SNAPSHOT_COLUMNS + INTERNAL_COLUMNS
    return closed.select(*cols).unionByName(old_versions.select(*cols)).unionByName(
        new_versions.select(*cols))


def public_snapshot(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(*SNAPSHOT_COLUMNS)


def versions_current_on(snapshot: DataFrame, day_col: F.Column) -> F.Column:
    """Condition: the version existed and was open after the run of ``day_col``."""
    return ((F.col("_opened_run") <= day_col)
            & (F.col("_closed_run").isNull() | (F.col("_closed_run") > day_col)))
