"""Delivery files as headered CSV: write each delivery file, read a folder of them back.

Writing puts every delivery file's lines, in line order, under a header of the feed's
business columns, in one CSV file per delivery file (folder ``source_file=<name>``).
Reading takes every value as text, by the names in each file's own header, and recovers
each line's number from its position in the file (the header is line 1).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.contracts import FeedContract

# Writer options that keep values exactly: no trimming, quotes only where needed,
# an empty string written as "" so that it stays distinct from a missing field.
WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
}
READ_OPTIONS = {
    "header": "false",  # each file's own first line names its columns
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def write_feed_csv(delivered: DataFrame, contract: FeedContract, out_dir: str,
                   mode: str = "errorifexists") -> str:
    """Write one CSV file per delivery file; a file delivered twice is written once.

    The folder must not exist yet, unless ``mode="append"`` adds files to a landing folder
    that a stream reads."""
    path = f"{out_dir.rstrip('/')}/{contract.feed}"
    cols = [c for c in contract.column_names if c in delivered.columns]
    # Copies of a line lie in one file, so they are dropped after the files are dealt out, without a shuffle of their own.
    lines = delivered.select("source_file", "line_number", *cols).repartition("source_file").distinct()
    (lines.sortWithinPartitions("source_file", "line_number")
     .drop("line_number")
     .write.mode(mode).options(**WRITE_OPTIONS)
     .partitionBy("source_file").csv(path))
    return path


def field_schema(contract: FeedContract, spare: int = 16) -> T.StructType:
    """Fields by position, with room for columns that a file has beyond the contract's."""
    return T.StructType([T.StructField(f"_f{k}", T.StringType())
                         for k in range(len(contract.column_names) + spare)])


def spare_columns(spark: SparkSession, path: str, contract: FeedContract, least: int = 16) -> int:
    """How many fields beyond the contract's columns the widest line of some CSV files may have.

    Separators inside quotes count too, so the number may be too high, which only adds empty fields."""
    widest = spark.read.text(path).agg(F.max(F.size(F.split("value", ",")))).first()[0] or 0
    return max(least, widest - len(contract.column_names))


def width(values: str) -> F.Column:
    """The place of the last field that has a value."""
    return F.array_max(F.transform(values, lambda v, i: F.when(v.isNotNull(), i + 1).otherwise(0)))


def named_lines(fields: DataFrame, contract: FeedContract) -> DataFrame:
    """Lines with the contract's columns, found by name in the header of the file they came from.

    ``fields`` has the fields by position and the file's ``_path``. A column that a file lacks is NULL
    there. Lines are numbered per file as it lies in storage, so two deliveries of one file stay apart.
    The header is line 1 and stays in, so that a file without further lines is seen. ``lacking`` names the
    required columns that the header lacks; ``surplus`` marks a line with a value beyond the header's last
    column. Each file must be read by one task.
    """
    position = [c for c in fields.columns if c.startswith("_f")]
    w = Window.partitionBy("_path").orderBy("_pos")
    rows = (fields.withColumn("_pos", F.monotonically_increasing_id())
            .select("_path", F.array(*position).alias("_values"),
                    F.row_number().over(w).cast("bigint").alias("line_number"),
                    F.first(F.array(*position)).over(w).alias("_names")))
    value = {c: F.try_element_at("_values", F.nullif(F.array_position("_names", F.lit(c)), F.lit(0)).cast("int"))
             for c in contract.column_names}
    lacking = F.concat_ws(", ", *(F.when(~F.array_contains(F.array_compact("_names"), c), F.lit(c))
                                  for c in contract.required))
    return rows.select("_path", source_file_of(F.col("_path")).alias("source_file"), "line_number",
                       *(v.alias(c) for c, v in value.items()),
                       F.nullif(lacking, F.lit("")).alias("lacking"), (width("_values") > width("_names")).alias("surplus"))


def file_checks(rows: DataFrame) -> DataFrame:
    """Per delivery file of ``named_lines``: its lines below the header, ``lacking`` and ``surplus``.

    Of a file delivered more than once, the worst copy counts."""
    per_copy = rows.groupBy("_path", "source_file").agg(
        (F.count("*") - 1).alias("lines"), F.max("lacking").alias("lacking"), F.max("surplus").alias("surplus"))
    return per_copy.groupBy("source_file").agg(*(F.max(c).alias(c) for c in ("lines", "lacking", "surplus")))


def read_named_lines(spark: SparkSession, path: str, contract: FeedContract) -> DataFrame:
    """``named_lines`` of a folder of delivery CSV files; none if there is no such folder."""
    try:
        schema = field_schema(contract, spare_columns(spark, path, contract))
        fields = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return named_lines(spark.createDataFrame([], field_schema(contract)).withColumn("_path", F.lit("")), contract)
    return named_lines(fields.withColumn("_path", F.col("_metadata.file_path")), contract)


def read_feed_csv(spark: SparkSession, path: str, contract: FeedContract) -> DataFrame:
    """A folder of delivery CSV files as (source_file, line_number, columns as text)."""
    return (read_named_lines(spark, path, contract).filter(F.col("line_number") > 1)
            .select("source_file", "line_number", *contract.column_names))


def source_file_of(path_col) -> "F.Column":
    """The delivery file name of a CSV written by ``write_feed_csv``, from its folder name."""
    return F.regexp_extract(path_col, r"source_file=([^/]+)/[^/]*$", 1)
