"""Reusable column expressions: all JVM-side built-ins, usable inside whole-stage codegen."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that a delivered CSV field uses to say "missing". They are read as NULL,
# matching pandas' default NA tokens; comparison is exact and case-sensitive.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Written in place of NULL inside hashed surrogate keys.
NULL_KEY_SENTINEL = "_dbt_utils_surrogate_key_null_"

# Java regex: Unicode white space (\s under UNICODE_CHARACTER_CLASS).
_BLANK = r"(?U)^\s*$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def q(name: str) -> str:
    """Quote a column name for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


_TOKENS_SQL = ", ".join("'" + t + "'" for t in MISSING_TOKENS)


def sql_missing_to_null(name: str) -> str:
    return f"CASE WHEN {q(name)} IN ({_TOKENS_SQL}) THEN NULL ELSE CAST({q(name)} AS STRING) END"


# The Unicode White_Space characters, as SQL string escapes: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark, en quad
# through hair space, line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
_WHITE_SPACE_SQL = ("\\t\\n\\u000B\\f\\r \\u0085\\u00A0\\u1680"
                    + "".join(f"\\u{c:04X}" for c in range(0x2000, 0x200B))
                    + "\\u2028\\u2029\\u202F\\u205F\\u3000")


def _starts_printed(text: str) -> str:
    """True only for text that starts with a printed ASCII character: two byte comparisons."""
    return f"{text} BETWEEN '!' AND '~'"


def sql_strip_ws(name: str) -> str:
    """Leading and trailing Unicode white space removed (a character-set trim, no regex).

    The trim is slow, so text that begins and ends with printed ASCII characters is taken as it is."""
    c = q(name)
    return (f"CASE WHEN {_starts_printed(c)} AND {_starts_printed(f'substring({c}, -1, 1)')} THEN {c} "
            f"ELSE trim(BOTH '{_WHITE_SPACE_SQL}' FROM {c}) END")


def sql_is_blank(name: str) -> str:
    c = q(name)
    return f"({c} IS NULL OR (NOT {_starts_printed(c)} AND trim(BOTH '{_WHITE_SPACE_SQL}' FROM {c}) = ''))"


def missing_to_null(c: str) -> Column:
    """NULL where the delivered text is one of the missing-value tokens."""
    return F.expr(sql_missing_to_null(c))


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL or consists only of Unicode white space."""
    if isinstance(c, str):
        return F.expr(sql_is_blank(c))
    return c.isNull() | c.rlike(_BLANK)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    if isinstance(c, str):
        return F.expr(sql_strip_ws(c))
    return F.regexp_replace(c, _EDGE_SPACE, "")


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing ASCII spaces only (tabs and no-break spaces stay)."""
    return F.trim(col_of(c))


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """NULL when the denominator is 0 or NULL, else the quotient."""
    n, d = col_of(numerator), col_of(denominator)
    return F.when((d == 0) | d.isNull(), F.lit(None)).otherwise(n / d)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """safe_divide evaluated in double precision."""
    return safe_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))


def date_key(c: str | Column) -> Column:
    """Date or timestamp to the integer yyyyMMdd."""
    return F.date_format(col_of(c), "yyyyMMdd").cast("int")


def md5_key(*cols: str | Column) -> Column:
    """Lowercase MD5 hex of the values as text joined by '-', NULL written as a sentinel."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit(NULL_KEY_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def timestamp_text(c: str | Column) -> Column:
    """Timestamp as text with milliseconds, the form hashed into history keys."""
    return F.date_format(col_of(c), "yyyy-MM-dd HH:mm:ss.SSS")


def delivery_date(source_file: str | Column = "source_file") -> Column:
    """The delivery day written in a delivery file name such as orders_2026-01-31_s000.csv."""
    text = F.regexp_extract(col_of(source_file), r"_(\d{4}-\d{2}-\d{2})_s\d+\.csv$", 1)
    return F.to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def source_system(source_file: str | Column = "source_file") -> Column:
    """The sending source system written in a delivery file name (the sNNN part)."""
    return F.regexp_extract(col_of(source_file), r"_(s\d+)\.csv$", 1)


def month_text(c: str | Column) -> Column:
    """yyyy-MM of a date or timestamp."""
    return F.date_format(col_of(c), "yyyy-MM")


def date_lit(d: str | _dt.date) -> Column:
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def ts_lit(ts: str | _dt.datetime) -> Column:
    """A timestamp_ntz literal, independent of the session time zone."""
    if isinstance(ts, _dt.datetime):
        ts = ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(ts).cast("timestamp_ntz")


def latest_first(*order_cols: Column) -> list[Column]:
    """Order columns so the greatest value comes first and NULL comes last."""
    return [c.desc_nulls_last() for c in order_cols]
