"""Named tables under one root folder.

A rebuilt table is written to a new version folder and only then committed, by appending a
row to a small commit log; readers take the latest committed version. A table is therefore
never overwritten while a plan reads it, and a failed rebuild leaves the previous version
current.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import read_if_written

COMMIT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
])


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current: dict[str, str] = {}
        self._seq = 0

    @property
    def commit_log(self) -> str:
        return f"{self.root}/_commits"

    def path_of(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new version of ``name``, commit it, and return it read back."""
        path = f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._seq += 1
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        commit = self.spark.createDataFrame([(name, path, now, self._seq)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(self.commit_log)
        self._current[name] = path
        return self.read(name)

    def current_path(self, name: str) -> str | None:
        if name in self._current:
            return self._current[name]
        log = read_if_written(self.spark, self.commit_log)
        if log is None:
            return None
        row = (log.filter(F.col("name") == name)
               .orderBy(F.col("committed_at").desc(), F.col("seq").desc())
               .select("path").first())
        if row is None:
            return None
        self._current[name] = row["path"]
        return row["path"]

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise KeyError(f"table {name} has no committed version under {self.root}")
        df = self.spark.read.parquet(path)
        return df.select(*columns) if columns else df
