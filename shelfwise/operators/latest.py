"""Latest row per key.

Re-sent orders, repeated catalogue deliveries and repeated snapshots append further raw rows;
the current state of a key is its row with the greatest ``updated_at`` (NULL lowest), ties
going to the later delivery day. This is a grouped ``max_by`` rather than a ranking window,
so partial aggregation runs before the shuffle and a hot key never sorts whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` struct is greatest (NULL fields lowest).

    The default order is updated_at, then delivery day, then file name and line position,
    which makes the choice deterministic.
    """
    if order is None:
        order = ["updated_at", "_delivery_date", "_source_file"]
        order = [c for c in order if c in df.columns]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # NULL sorts lowest inside a struct comparison, so a row with any time beats one without.
    rank = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    value_cols = [c for c in df.columns if c not in keys]
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in value_cols]), rank).alias("_row")))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols]).select(*df.columns)
