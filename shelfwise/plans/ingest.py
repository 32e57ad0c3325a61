"""Ingestion: validate delivered files, append valid lines to the raw tables, quarantine the
rejected lines and log one audit row per file.

All files of a feed are processed by one set-based Spark job; each file keeps its own
outcome, and all files of one delivery day share that day's batch id. Writes go in the
order raw, quarantine, run log. Every table is partitioned by batch and delivery file, and a
write replaces only the partitions it carries, so rerunning a stopped batch under the same
batch id (or replaying a stream's micro-batch) leaves each table as one clean run would.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.contracts import ALL_FEEDS, FeedContract, contract_for
from shelfwise.operators import loading, validation
from shelfwise.operators.loading import LoadRun
from shelfwise.session import read_if_written
from shelfwise.sources.csv_files import file_checks, read_named_lines
from shelfwise.sources.feeds import extract_lines, feed_lines

QUARANTINE_COLUMNS = ["rejected_id", "batch_id", "source_file", "line_number", "target_table",
                      "raw_record", "validation_error", "rejected_at"]
RUN_LOG_COLUMNS = ["run_log_id", "batch_id", "source_file", "target_table", "started_at",
                   "finished_at", "status", "rows_read", "rows_loaded", "rows_rejected",
                   "error_message"]
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("rejected_id", T.LongType()), T.StructField("batch_id", T.StringType()),
    T.StructField("source_file", T.StringType()), T.StructField("line_number", T.LongType()),
    T.StructField("target_table", T.StringType()), T.StructField("raw_record", T.StringType()),
    T.StructField("validation_error", T.StringType()),
    T.StructField("rejected_at", T.TimestampNTZType())])
RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_log_id", T.LongType()), T.StructField("batch_id", T.StringType()),
    T.StructField("source_file", T.StringType()), T.StructField("target_table", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()), T.StructField("status", T.StringType()),
    T.StructField("rows_read", T.LongType()), T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_rejected", T.LongType()), T.StructField("error_message", T.StringType())])

WRITE_STEPS = ("raw", "quarantine", "run_log")


def clustered(df: DataFrame, batch_col: str, file_col: str) -> DataFrame:
    """Deal rows out by batch and file before a partitioned write.

    Each task then holds whole files, so a write makes about one file per delivery file instead
    of one per task and file. Rebalancing splits what is too much for one task, so a very large
    delivery file still spreads over several, and it needs no pass over the rows to find ranges.
    """
    return df.hint("rebalance", batch_col, file_col)


class StopRequested(RuntimeError):
    """Raised on purpose between two writes, to exercise a restart."""


class Ingestion:
    """Raw, quarantine and run-log tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, run: LoadRun | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run = run or LoadRun(uuid.uuid4().hex)

    def raw_path(self, contract: FeedContract) -> str:
        return f"{self.root}/raw/{contract.raw_name}"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/audit/rejected_records"

    @property
    def run_log_path(self) -> str:
        return f"{self.root}/audit/ingestion_run_log"

    # writing -----------------------------------------------------------------------------
    def ingest_feed(self, lines: DataFrame, contract: FeedContract,
                    stop_after: str | None = None, on_checked: Callable[[DataFrame], None] | None = None) -> None:
        """Validate, load, quarantine and log every file in ``lines`` (extracted lines).

        ``on_checked`` is called at the end with the checked lines, which are still cached then."""
        missing = validation.missing_required_columns(lines.columns, contract.required)
        if missing:
            outcomes = loading.missing_column_outcomes(lines, missing, self.run)
            self._write_run_log(outcomes, contract)
            return
        checked = loading.check_lines(lines, contract).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            outcomes = loading.file_outcomes(checked, self.run).persist(StorageLevel.MEMORY_AND_DISK)
            raw = loading.raw_rows(checked, outcomes, contract, self.run)
            self._write_raw(raw, contract)
            self._maybe_stop("raw", stop_after)
            rejected = loading.quarantine_rows(checked, contract, self.run)
            self._write_quarantine(rejected)
            self._maybe_stop("quarantine", stop_after)
            self._write_run_log(outcomes, contract)
            outcomes.unpersist()
            if on_checked is not None:
                on_checked(checked)
        finally:
            checked.unpersist()

    def reload_failed_files(self, lines: DataFrame, contract: FeedContract, stop_after: str | None = None) -> None:
        """Load the rest of the files in ``lines`` that single unfit values kept out of the raw table.

        Lines with such a value go to the quarantine, with column and reason; the other valid lines are appended to the
        raw table, and each file gets a further row in the run log. Files that loaded before, or failed as a whole, are
        left alone. A reload has a batch id of its own that follows from the failed batch's, so a second run, also after
        a stop, replaces what the first one wrote and repeats no row.
        """
        log = self.read_run_log().filter(F.col("target_table") == contract.target_table)
        settled = log.filter(F.col("status") != loading.STATUS_FAILED).select("source_file")
        failed = (log.filter(F.col("status") == loading.STATUS_FAILED).join(settled, "source_file", "left_anti")
                  .groupBy("source_file").agg(F.min("batch_id").alias("failed_batch")))
        if validation.missing_required_columns(lines.columns, contract.required):
            return
        checked = loading.check_lines(lines.join(failed, "source_file", "left_semi"), contract).persist(StorageLevel.MEMORY_AND_DISK)
        outcomes = loading.reload_outcomes(checked, failed).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if outcomes.isEmpty():
                return
            fit = checked.filter(F.size("_type_errors") == 0)
            self._write_raw(loading.raw_rows(fit, outcomes, contract, self.run), contract)
            self._maybe_stop("raw", stop_after)
            unfit = loading.unfit_lines(checked).join(outcomes.select("source_file", "batch_id"), "source_file")
            self._write_quarantine(loading.quarantine_rows(unfit, contract, self.run, F.col("batch_id")))
            self._maybe_stop("quarantine", stop_after)
            self._write_run_log(outcomes, contract)
        finally:
            outcomes.unpersist()
            checked.unpersist()

    def ingest_files(self, rows: DataFrame, contract: FeedContract, expected: DataFrame | None = None,
                     on_checked: Callable[[DataFrame], None] | None = None) -> None:
        """Ingest CSV files, given as ``named_lines``, of which each may fail on its own.

        A file that cannot be read as a whole gets a FAILED row in the run log and nothing else; all others
        are ingested as usual. ``expected`` (source_file) lists files that must be there: an absent one
        is logged as FAILED. ``on_checked`` is called with the checked lines of the readable files.
        """
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        files = file_checks(rows)
        if expected is not None:
            files = files.join(expected.select("source_file").distinct(), "source_file", "full")
        settled = loading.whole_file_outcomes(files, self.run).persist(StorageLevel.MEMORY_AND_DISK)
        delivered = rows.filter(F.col("line_number") > 1).join(settled.select("source_file"), "source_file", "left_anti")
        try:
            self._write_run_log(settled, contract)
            self.ingest_feed(extract_lines(delivered, contract), contract, on_checked=on_checked)
        finally:
            settled.unpersist()
            rows.unpersist()

    def ingest_folder(self, folder: str, expected: dict[str, DataFrame] | None = None,
                      feeds: tuple[FeedContract, ...] = ALL_FEEDS) -> None:
        """Ingest a folder that holds the CSV files of each feed in a folder named after it.

        ``expected`` maps a feed to the files (source_file) that must be there."""
        for contract in feeds:
            self.ingest_files(read_named_lines(self.spark, f"{folder.rstrip('/')}/{contract.feed}", contract), contract,
                              (expected or {}).get(contract.feed))

    def _write_raw(self, rows: DataFrame, contract: FeedContract) -> None:
        (clustered(rows, "_batch_id", "_source_file")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_batch_id", "_source_file").parquet(self.raw_path(contract)))

    def _write_quarantine(self, rows: DataFrame) -> None:
        (clustered(rows, "batch_id", "source_file")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "source_file").parquet(self.quarantine_path))

    def _write_run_log(self, outcomes: DataFrame, contract: FeedContract) -> None:
        rows = loading.run_log_rows(outcomes, contract, self.run)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "source_file").parquet(self.run_log_path))

    @staticmethod
    def _maybe_stop(step: str, stop_after: str | None) -> None:
        if stop_after == step:
            raise StopRequested(f"stopped after the {step} write")

    def ingest_all(self, data_dir: str, feeds: tuple[FeedContract, ...] = ALL_FEEDS,
                   stop_after: str | None = None) -> None:
        """Ingest the delivered tables of all ``feeds``. A feed that fails stops no other; the failures are
        raised together at the end."""
        failures = []
        for contract in feeds:
            try:
                self.ingest_feed(feed_lines(self.spark, data_dir, contract), contract, stop_after)
            except StopRequested:
                raise
            except Exception as e:
                e.add_note(f"while ingesting {contract.feed}")
                failures.append(e)
        if failures:
            raise ExceptionGroup(f"{len(failures)} of {len(feeds)} feeds failed", failures)

    # reading -----------------------------------------------------------------------------
    def read_raw(self, contract: FeedContract) -> DataFrame:
        df = read_if_written(self.spark, self.raw_path(contract))
        if df is None:
            return self.spark.createDataFrame([], contract.raw_schema)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in contract.raw_schema.fields])

    def read_quarantine(self) -> DataFrame:
        df = read_if_written(self.spark, self.quarantine_path)
        if df is None:
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA)
        return df.select(*QUARANTINE_COLUMNS)

    def read_run_log(self) -> DataFrame:
        df = read_if_written(self.spark, self.run_log_path)
        if df is None:
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        return df.select(*RUN_LOG_COLUMNS)


def batch_report(run_log: DataFrame, unknown_feeds: bool = False) -> DataFrame:
    """One row per delivery day from the run log: files, failures, row counts, batch outcome."""
    from shelfwise.functions.expressions import delivery_date
    failed = F.col("status") == loading.STATUS_FAILED
    agg = (run_log.groupBy(delivery_date("source_file").alias("delivery_date"), "batch_id")
           .agg(F.count_distinct("source_file").alias("files"),
                F.count_if(failed).alias("files_failed"),
                F.sum("rows_read").cast("bigint").alias("rows_read"),
                F.sum("rows_loaded").cast("bigint").alias("rows_loaded"),
                F.sum("rows_rejected").cast("bigint").alias("rows_rejected")))
    ok = (F.col("files_failed") == 0) & F.lit(not unknown_feeds)
    return agg.withColumn("batch_ok", ok)


def resolve_feeds(names: list[str]) -> tuple[tuple[FeedContract, ...], list[str]]:
    """The contracts of the named feeds, and the names that have no contract."""
    known, unknown = [], []
    for n in names:
        c = contract_for(n)
        (known.append(c) if c else unknown.append(n))
    return tuple(known), unknown
