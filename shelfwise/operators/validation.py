"""Row validation of delivered lines against their feed contract.

Each line gets ``validation_error``: for every required column, in contract order, that is
NULL or only white space, ``'{col} is null/blank; '``; then, if the line's unique key
already occurred on an earlier line of the same file, ``'duplicate {key} within file; '``.
Keys compare as exact text and NULL keys equal each other. A line without reasons has a
NULL ``validation_error``. Values are never altered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.contracts import FeedContract
from shelfwise.functions.expressions import sql_is_blank


class MissingColumnsError(ValueError):
    """A delivery lacks required columns; the whole file fails."""

    def __init__(self, missing: list[str]):
        super().__init__(f"the delivery lacks the required column(s) {', '.join(missing)}")
        self.missing = missing


def missing_required_columns(columns: list[str], required: tuple[str, ...] | list[str]) -> list[str]:
    return [c for c in required if c not in columns]


def validate_required_columns(df: DataFrame, required: tuple[str, ...] | list[str]) -> None:
    """Raise naming every required column absent from ``df`` (case-sensitive)."""
    missing = missing_required_columns(df.columns, required)
    if missing:
        raise MissingColumnsError(missing)


def repeats_key(key: str, file_col: str = "source_file", position_col: str = "line_number") -> Column:
    """True for a line whose key an earlier line of its file has.

    The window only looks back, so the lines of a frequent key (NULL, say) stream through it.
    """
    so_far = Window.partitionBy(key, file_col).orderBy(position_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.col(position_col) > F.min(position_col).over(so_far)


def blank_reasons(required: tuple[str, ...] | list[str]) -> Column:
    """The reasons for the required columns that are blank, joined; empty text if none is."""
    reasons = [F.expr(f"CASE WHEN {sql_is_blank(c)} THEN '{c} is null/blank; ' ELSE '' END") for c in required]
    return F.concat(*reasons) if reasons else F.lit("")


def repeat_reason(key: str, repeated: Column) -> Column:
    return F.when(repeated, F.lit(f"duplicate {key} within file; ")).otherwise(F.lit(""))


def annotate(lines: DataFrame, required: tuple[str, ...] | list[str], unique_key: str | None,
             file_col: str = "source_file", position_col: str = "line_number") -> DataFrame:
    """Add ``validation_error`` to every line (NULL when the line is valid)."""
    validate_required_columns(lines, required)
    text = blank_reasons(required)
    df = lines
    if unique_key and unique_key in lines.columns:
        df = df.withColumn("_dup", repeats_key(unique_key, file_col, position_col))
        text = F.concat(text, repeat_reason(unique_key, F.col("_dup")))
    df = df.withColumn("validation_error", F.nullif(text, F.lit("")))
    return df.drop("_dup") if "_dup" in df.columns else df


def annotate_feed(lines: DataFrame, contract: FeedContract) -> DataFrame:
    return annotate(lines, contract.required, contract.unique_key)


def split(annotated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid lines without the error column, rejected lines with it)."""
    valid = annotated.filter(F.col("validation_error").isNull()).drop("validation_error")
    rejected = annotated.filter(F.col("validation_error").isNotNull())
    return valid, rejected


def summary_message(rows_rejected: F.Column) -> F.Column:
    """The rejection message of a file, NULL when nothing was rejected."""
    return F.when(rows_rejected > 0,
                  F.concat(rows_rejected.cast("string"), F.lit(" row(s) failed validation")))


def validation_summary(annotated: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per file: rows_read, rows_valid, rows_rejected and the rejection message."""
    by = by or ["source_file", "feed"]
    return (annotated.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("rows_read"),
                 F.count_if(F.col("validation_error").isNull()).alias("rows_valid"),
                 F.count_if(F.col("validation_error").isNotNull()).alias("rows_rejected"))
            .withColumn("message", summary_message(F.col("rows_rejected"))))
