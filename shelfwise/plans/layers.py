"""The raw layer: what ingestion loads from the delivered feeds.

``FeedRawLayer`` derives it lazily from the delivered tables (one plan per feed: extract,
validate, type, drop the files that fail). ``StoredRawLayer`` reads the tables an ingestion
run wrote. Both offer the same methods, so every model can be built over either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.contracts import ALL_FEEDS, BY_FEED, FeedContract
from shelfwise.functions.expressions import delivery_date
from shelfwise.operators import loading, validation
from shelfwise.operators.loading import LoadRun
from shelfwise.sources.feeds import feed_lines


class FeedRawLayer:
    def __init__(self, spark: SparkSession, data_dir: str, run: LoadRun | None = None,
                 feeds: tuple[FeedContract, ...] = ALL_FEEDS):
        self.spark = spark
        self.data_dir = data_dir
        self.run = run or LoadRun("raw-layer")
        self.feeds = feeds
        self._memo: dict[tuple[str, str], DataFrame] = {}

    def _get(self, kind: str, feed: str, build):
        key = (kind, feed)
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def contract(self, feed: str) -> FeedContract:
        return BY_FEED[feed]

    def lines(self, feed: str) -> DataFrame:
        return self._get("lines", feed, lambda: feed_lines(self.spark, self.data_dir,
                                                           self.contract(feed)))

    def missing_columns(self, feed: str) -> list[str]:
        c = self.contract(feed)
        return validation.missing_required_columns(self.lines(feed).columns, c.required)

    def checked(self, feed: str) -> DataFrame:
        c = self.contract(feed)
        return self._get("checked", feed, lambda: loading.check_copied_lines(
            feed_lines(self.spark, self.data_dir, c, distinct=False), c))

    def outcomes(self, feed: str) -> DataFrame:
        def build():
            missing = self.missing_columns(feed)
            if missing:
                return loading.missing_column_outcomes(self.lines(feed), missing, self.run)
            return loading.file_outcomes(self.checked(feed), self.run)
        return self._get("outcomes", feed, build)

    def raw(self, feed: str) -> DataFrame:
        def build():
            c = self.contract(feed)
            if self.missing_columns(feed):
                return self.spark.createDataFrame([], c.raw_schema)
            return loading.raw_rows(self.checked(feed), self.outcomes(feed), c, self.run)
        return self._get("raw", feed, build)

    def loaded_files(self, feed: str) -> DataFrame:
        """(source_file, delivery_date) of the files whose lines were loaded."""
        return (self.outcomes(feed).filter(F.col("status") != loading.STATUS_FAILED)
                .select("source_file", "delivery_date"))


class StoredRawLayer:
    """Raw tables and run log written by an ingestion run (see plans.ingest)."""

    def __init__(self, spark: SparkSession, ingestion) -> None:
        self.spark = spark
        self.ingestion = ingestion

    def contract(self, feed: str) -> FeedContract:
        return BY_FEED[feed]

    def raw(self, feed: str) -> DataFrame:
        return self.ingestion.read_raw(self.contract(feed))

    def outcomes(self, feed: str) -> DataFrame:
        c = self.contract(feed)
        log = self.ingestion.read_run_log().filter(F.col("target_table") == c.target_table)
        return log.withColumn("delivery_date", delivery_date("source_file"))

    def loaded_files(self, feed: str) -> DataFrame:
        return (self.outcomes(feed).filter(F.col("status") != loading.STATUS_FAILED)
                .select("source_file", "delivery_date"))


class MaterializedRawLayer:
    """Another raw layer's tables and file outcomes, written once to a table store."""

    def __init__(self, source, store, feeds: tuple[FeedContract, ...] = ALL_FEEDS):
        self.spark = source.spark
        self.source = source
        self.store = store
        self._raw: dict[str, DataFrame] = {}
        self._outcomes: dict[str, DataFrame] = {}
        for c in feeds:
            self._outcomes[c.feed] = store.write(f"file_outcomes_{c.raw_name}",
                                                 source.outcomes(c.feed))
            self._raw[c.feed] = store.write(f"raw_{c.raw_name}", source.raw(c.feed))

    def contract(self, feed: str) -> FeedContract:
        return BY_FEED[feed]

    def raw(self, feed: str) -> DataFrame:
        return self._raw[feed]

    def outcomes(self, feed: str) -> DataFrame:
        return self._outcomes[feed]

    def loaded_files(self, feed: str) -> DataFrame:
        return (self.outcomes(feed).filter(F.col("status") != loading.STATUS_FAILED)
                .select("source_file", "delivery_date"))
