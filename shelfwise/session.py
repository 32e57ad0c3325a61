"""Spark session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The JVM compiles no method of more bytecode than this. Steps with many expressions, such as typing the values of a line, would
# else run as one longer method that stays interpreted.
LONGEST_METHOD = "8000"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.codegen.hugeMethodLimit": LONGEST_METHOD,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "shelfwise",
                  shuffle_partitions: int = 8, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, dynamic partition overwrite)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Settings every job relies on, applied to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", LONGEST_METHOD)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir``). Only a local
    session without one gets a fresh temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one job run's tables."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where a plan would otherwise reference the same deep input several times.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``cut_lineage`` for tables that grow with the data: rows are kept as compressed columns, of which later steps
    read those they need. A checkpoint keeps whole rows uncompressed."""
    path = new_workspace(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_written(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet.

    Any other failure to read it is raised: a storage error must not pass for an empty table.
    With ``merge_schema`` the table has the columns of all its files.
    """
    try:
        return spark.read.option("mergeSchema", merge_schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
