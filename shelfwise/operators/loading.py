"""Typing valid lines for the raw tables, and the per-file load outcome.

A valid line is typed column by column. Date, timestamp and decimal columns treat NULL or
white-space-only text as NULL; any other text must be a valid literal once trimmed, else
it is a type error. Text keeps its extracted value and must fit its length limit. A file
loads all of its valid lines, or none when any of them holds a value unfit for its type.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.contracts import DATE, MONEY, QUANTITY, TEXT, TIMESTAMP, FeedColumn, FeedContract
from shelfwise.functions.expressions import delivery_date, q, sql_is_blank, sql_strip_ws, ts_lit
from shelfwise.operators import validation

DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
NUMBER_FORM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

STATUS_SUCCESS = "SUCCESS"
STATUS_PARTIAL = "PARTIAL"
STATUS_FAILED = "FAILED"


@dataclass(frozen=True)
class LoadRun:
    """Identity of one ingestion run: batch ids derive from ``run_id`` and the delivery day,
    so a rerun with the same ``run_id`` reuses them."""

    run_id: str
    started_at: _dt.datetime = field(default_factory=lambda: _dt.datetime.now(_dt.timezone.utc)
                                     .replace(tzinfo=None))

    def batch_id(self, delivery_date: Column, source_file: Column) -> Column:
        day = F.coalesce(delivery_date.cast("string"), source_file)
        digest = F.sha2(F.concat_ws("/", F.lit(self.run_id), day), 256)
        return F.concat(F.lit("batch_"), F.substring(digest, 1, 12))


_SQL_TYPES = {DATE: "DATE", TIMESTAMP: "TIMESTAMP_NTZ", MONEY: "DECIMAL(12,2)",
              QUANTITY: "DECIMAL(10,0)"}
_FORMS = {DATE: DATE_FORM, TIMESTAMP: TIMESTAMP_FORM, MONEY: NUMBER_FORM, QUANTITY: NUMBER_FORM}


def typed_value_sql(c: FeedColumn) -> tuple[str, str]:
    """(typed value, error reason or NULL) of one raw column, as SQL expressions."""
    v = q(c.name)
    if c.kind == TEXT:
        err = f"CASE WHEN length({v}) > {c.limit} THEN 'length' END" if c.limit else "CAST(NULL AS STRING)"
        return v, err
    s = sql_strip_ws(c.name)
    if c.kind not in _FORMS:
        raise ValueError(f"unknown column kind {c.kind}")
    form, sql_type = _FORMS[c.kind], _SQL_TYPES[c.kind]
    # Most values have the right form as they are; only the others are searched for white space at their ends.
    text = f"CASE WHEN {v} RLIKE r'{form}' THEN {v} WHEN {s} RLIKE r'{form}' THEN {s} END"
    if c.kind == TIMESTAMP:
        text = f"replace({text}, 'T', ' ')"
    parsed = f"TRY_CAST({text} AS {sql_type})"
    blank = sql_is_blank(c.name)
    typed = f"CASE WHEN {blank} THEN CAST(NULL AS {sql_type}) ELSE {parsed} END"
    err = f"CASE WHEN NOT {blank} AND {parsed} IS NULL THEN 'type' END"
    return typed, err


def typed_value(c: FeedColumn) -> tuple[Column, Column]:
    typed, err = typed_value_sql(c)
    return F.expr(typed), F.expr(err)


_ERROR_TYPE = "array<struct<column_name:string,value:string,reason:string>>"


def type_errors(contract: FeedContract, columns: list[str]) -> Column:
    """Array of (column_name, value, reason) for every column of a line that cannot be typed."""
    entries, errors = [], []
    for c in contract.columns:
        if c.name not in columns:
            continue
        if f"_typed_{c.name}" in columns:  # typed already: only blank text may have become NULL
            err = f"CASE WHEN {q(f'_typed_{c.name}')} IS NULL AND NOT {sql_is_blank(c.name)} THEN 'type' END"
        else:
            _, err = typed_value_sql(c)
        errors.append(f"({err}) IS NOT NULL")
        entries.append(f"CASE WHEN {errors[-1]} THEN named_struct('column_name', '{c.name}', "
                       f"'value', {q(c.name)}, 'reason', {err}) END")
    if not entries:
        return F.expr(f"CAST(array() AS {_ERROR_TYPE})")
    # Nearly every line is fit, and plain comparisons tell so. Only for the others an array is built and filtered.
    return F.expr(f"CASE WHEN {' OR '.join(errors)} THEN filter(array({', '.join(entries)}), e -> e IS NOT NULL) "
                  f"ELSE CAST(array() AS {_ERROR_TYPE}) END")


def typed_once(contract: FeedContract, columns: list[str]) -> list[Column]:
    """The typed value of every column that is not text, as ``_typed_<name>``, for all later steps to read."""
    return [F.expr(typed_value_sql(c)[0]).alias(f"_typed_{c.name}") for c in contract.columns if c.name in columns and c.kind != TEXT]


def typed_columns(contract: FeedContract, columns: list[str]) -> list[Column]:
    out = []
    for c in contract.columns:
        if f"_typed_{c.name}" in columns:
            out.append(F.col(f"_typed_{c.name}").alias(c.name))
        elif c.name in columns:
            out.append(F.expr(typed_value_sql(c)[0]).alias(c.name))
        else:
            out.append(F.lit(None).cast(c.spark_type).alias(c.name))
    return out


def check_lines(lines: DataFrame, contract: FeedContract) -> DataFrame:
    """Annotated lines with their typed values, and ``_type_errors`` filled for valid lines (empty for rejected ones).

    Lines that were checked before are returned as they are."""
    if "_type_errors" in lines.columns:
        return lines
    annotated = validation.annotate_feed(lines, contract).select("*", *typed_once(contract, lines.columns))
    errs = type_errors(contract, annotated.columns)
    empty = F.expr(f"CAST(array() AS {_ERROR_TYPE})")
    return annotated.withColumn(
        "_type_errors", F.when(F.col("validation_error").isNull(), errs).otherwise(empty))


def check_copied_lines(lines: DataFrame, contract: FeedContract) -> DataFrame:
    """``check_lines`` of extracted lines that may be there more than once; one copy of each is kept.

    Values are typed and checked before the lines are dealt out, so a reader moves only what it asks for: counts per file
    move no values, and the raw table moves typed values in place of text. Lines are dealt and sorted by their unique key.
    That one shuffle serves the search for copies and repeated keys, and each later step that takes the latest row per key.
    """
    key = contract.unique_key if contract.unique_key in lines.columns else None
    marked = lines.select("*", *typed_once(contract, lines.columns))
    marked = marked.select("*", validation.blank_reasons(contract.required).alias("_blanks"),
                           type_errors(contract, marked.columns).alias("_unfit"))
    if key:
        position = Window.partitionBy(key, "source_file").orderBy("line_number")
        marked = (marked.repartition(key)
                  .withColumn("_copy", F.lag("line_number").over(position).eqNullSafe(F.col("line_number")))
                  .withColumn("_dup", validation.repeats_key(key)).filter(~F.col("_copy")).drop("_copy"))
        reasons = F.concat("_blanks", validation.repeat_reason(key, F.col("_dup")))
    else:
        marked, reasons = marked.distinct(), F.col("_blanks")
    empty = F.expr(f"CAST(array() AS {_ERROR_TYPE})")
    return (marked.withColumn("validation_error", F.nullif(reasons, F.lit("")))
            .withColumn("_type_errors", F.when(F.col("validation_error").isNull(), F.col("_unfit")).otherwise(empty))
            .drop("_blanks", "_unfit", "_dup"))


def file_outcomes(checked: DataFrame, run: LoadRun) -> DataFrame:
    """One row per file: counts, status and error message of its load."""
    agg = (checked.groupBy("feed", "source_file", "delivery_date")
           .agg(F.count(F.lit(1)).alias("rows_read"),
                F.count_if(F.col("validation_error").isNotNull()).alias("rows_rejected"),
                F.sum(F.size("_type_errors")).alias("type_errors"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set(
                    F.col("_type_errors.column_name"))))).alias("bad_columns")))
    failed = F.col("type_errors") > 0
    status = (F.when(failed, F.lit(STATUS_FAILED))
              .when(F.col("rows_rejected") > 0, F.lit(STATUS_PARTIAL))
              .otherwise(F.lit(STATUS_SUCCESS)))
    message = F.when(failed, F.concat(
        F.lit("load failed: "), F.col("type_errors").cast("string"),
        F.lit(" value(s) do not fit the raw types of column(s) "),
        F.array_join(F.col("bad_columns"), ", ")))
    return agg.select(
        "feed", "source_file", "delivery_date",
        run.batch_id(F.col("delivery_date"), F.col("source_file")).alias("batch_id"),
        status.alias("status"),
        F.col("rows_read"),
        F.when(failed, F.lit(0)).otherwise(F.col("rows_read") - F.col("rows_rejected"))
        .cast("bigint").alias("rows_loaded"),
        F.col("rows_rejected"),
        message.alias("error_message"),
    )


def unfit_lines(checked: DataFrame) -> DataFrame:
    """The valid lines with values that cannot be typed, with these as their ``validation_error``."""
    reasons = F.transform("_type_errors", lambda e: F.concat(
        e["column_name"], F.when(e["reason"] == "length", F.lit(" is too long; ")).otherwise(F.lit(" does not fit its type; "))))
    return checked.filter(F.size("_type_errors") > 0).withColumn("validation_error", F.array_join(reasons, ""))


def reload_outcomes(checked: DataFrame, failed: DataFrame) -> DataFrame:
    """One row per file of ``failed`` (source_file, failed_batch) that only unfit values kept from loading:
    the outcome of loading it without the lines that hold them."""
    unfit = F.size("_type_errors") > 0
    counts = (checked.groupBy("source_file")
              .agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(unfit).alias("_unfit"),
                   F.count_if(F.col("validation_error").isNotNull() | unfit).alias("rows_rejected"))
              .filter(F.col("_unfit") > 0))
    batch = F.concat(F.lit("batch_"), F.substring(F.sha2(F.concat_ws("/", "failed_batch", F.lit("reload")), 256), 1, 12))
    return counts.join(failed, "source_file").select(
        "source_file", batch.alias("batch_id"), F.lit(STATUS_PARTIAL).alias("status"), "rows_read",
        (F.col("rows_read") - F.col("rows_rejected")).alias("rows_loaded"), "rows_rejected",
        F.concat(F.lit("reloaded without "), F.col("_unfit").cast("string"), F.lit(" line(s) with unfit values")).alias("error_message"))


def missing_column_outcomes(lines: DataFrame, missing: list[str], run: LoadRun) -> DataFrame:
    """Every file of a delivery that lacks required columns fails whole, nothing quarantined."""
    message = F.concat(F.col("feed"), F.lit(" file "), F.col("source_file"),
                       F.lit(f" lacks the required column(s) {', '.join(missing)}"))
    return (lines.groupBy("feed", "source_file", "delivery_date")
            .agg(F.count(F.lit(1)).alias("rows_read"))
            .select("feed", "source_file", "delivery_date",
                    run.batch_id(F.col("delivery_date"), F.col("source_file")).alias("batch_id"),
                    F.lit(STATUS_FAILED).alias("status"), "rows_read",
                    F.lit(0).cast("bigint").alias("rows_loaded"),
                    F.col("rows_read").alias("rows_rejected"),
                    message.alias("error_message")))


def whole_file_outcomes(files: DataFrame, run: LoadRun) -> DataFrame:
    """The outcomes that are settled before any line is validated.

    ``files`` has one row per expected or delivered file: ``lines`` (NULL if it was not delivered),
    ``lacking`` and ``surplus``. A file that is absent or has a line longer than its header cannot be read, so
    no line of it counts; one that lacks required columns is read and rejected whole. A file without
    lines loads, with nothing in it. Files that only need validation are left out.
    """
    unreadable = F.col("lines").isNull() | F.col("surplus")
    error = (F.when(F.col("lines").isNull(), F.lit(" was expected but not delivered"))
             .when(F.col("surplus"), F.lit(" has a line with more values than its header has columns"))
             .when(F.col("lacking").isNotNull(), F.concat(F.lit(" lacks the required column(s) "), F.col("lacking"))))
    lines = F.when(unreadable, F.lit(0)).otherwise(F.col("lines")).cast("bigint")
    return (files.filter(error.isNotNull() | (F.col("lines") == 0))
            .select("source_file", run.batch_id(delivery_date("source_file"), F.col("source_file")).alias("batch_id"),
                    F.when(error.isNull(), F.lit(STATUS_SUCCESS)).otherwise(F.lit(STATUS_FAILED)).alias("status"),
                    lines.alias("rows_read"), F.lit(0).cast("bigint").alias("rows_loaded"),
                    lines.alias("rows_rejected"), F.concat(F.col("source_file"), error).alias("error_message")))


def raw_rows(checked: DataFrame, outcomes: DataFrame, contract: FeedContract,
             run: LoadRun) -> DataFrame:
    """Typed valid lines of files that load, with lineage columns, in raw table order."""
    loading = outcomes.filter(F.col("status") != STATUS_FAILED).select("source_file", "batch_id")
    valid = checked.filter(F.col("validation_error").isNull())
    # One row per delivery file: sent to the lines, which would else be shuffled whole.
    return (valid.join(F.broadcast(loading), "source_file")
            .select(*typed_columns(contract, checked.columns),
                    ts_lit(run.started_at).alias("_ingested_at"),
                    F.col("source_file").alias("_source_file"),
                    F.col("batch_id").alias("_batch_id")))


def quarantine_rows(checked: DataFrame, contract: FeedContract, run: LoadRun, batch: Column | None = None) -> DataFrame:
    """One quarantine row per rejected line, its business columns kept as JSON. ``batch`` is the id of
    the rows' batch if it is not that of their delivery day."""
    present = [c for c in contract.column_names if c in checked.columns]
    record = F.to_json(F.struct(*[F.col(c) for c in present]), {"ignoreNullFields": "false"})
    if batch is None:
        batch = run.batch_id(F.col("delivery_date"), F.col("source_file"))
    return (checked.filter(F.col("validation_error").isNotNull())
            .select(F.xxhash64(F.lit(run.run_id), "source_file", "line_number").alias("rejected_id"),
                    batch.alias("batch_id"),
                    "source_file", "line_number",
                    F.lit(contract.target_table).alias("target_table"),
                    record.alias("raw_record"),
                    "validation_error",
                    F.localtimestamp().alias("rejected_at")))


def run_log_rows(outcomes: DataFrame, contract: FeedContract, run: LoadRun) -> DataFrame:
    """One audit row per file, stamped when the row is written."""
    return outcomes.select(
        F.xxhash64("batch_id", "source_file").alias("run_log_id"),
        "batch_id", "source_file",
        F.lit(contract.target_table).alias("target_table"),
        ts_lit(run.started_at).alias("started_at"),
        F.greatest(F.localtimestamp(), ts_lit(run.started_at)).alias("finished_at"),
        "status", "rows_read", "rows_loaded", "rows_rejected", "error_message")


def loaded_raw(lines: DataFrame, contract: FeedContract, run: LoadRun | None = None) -> DataFrame:
    """The raw table these lines, checked or not, produce, as one lazy plan (nothing written)."""
    run = run or LoadRun("preview")
    missing = validation.missing_required_columns(lines.columns, contract.required)
    if missing:
        return lines.sparkSession.createDataFrame([], contract.raw_schema)
    checked = check_lines(lines, contract)
    return raw_rows(checked, file_outcomes(checked, run), contract, run)
