"""Make a table unique on a key by an explicit order.

Both operators are aggregations (``min_by`` / ``max_by`` over a struct of
the non-key columns), not ``row_number`` windows: an aggregation combines
partially on the map side, so a key that holds a third of all rows is reduced
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    keep_columns: Sequence[str] | None,
    largest: bool,
) -> DataFrame:
    cols = list(keep_columns) if keep_columns is not None else list(df.columns)
    payload = [c for c in cols if c not in keys]
    agg = F.max_by if largest else F.min_by
    picked = df.groupBy(*keys).agg(agg(F.struct(*payload), order).alias("_row"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in payload]).select(
        *cols
    )


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str | Sequence[str] = "row_no",
    keep_columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the smallest ``order_by`` (file order).

    Later rows are dropped, not merged.  ``order_by`` must be a total order
    within a key up to exact copies.
    """
    order_cols = [order_by] if isinstance(order_by, str) else list(order_by)
    order = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    return _pick(df, keys, order, keep_columns, largest=False)


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("loaded_at", "row_no"),
    keep_columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the largest ``order_by`` tuple (latest arrival)."""
    order = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    return _pick(df, keys, order, keep_columns, largest=True)


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def require_unique(df: DataFrame, keys: Sequence[str], what: str = "table") -> None:
    """Raise when ``df`` repeats a key (the many-to-one join requirement)."""
    dup = repeated_keys(df, keys).limit(5).collect()
    if dup:
        sample = ", ".join(str(tuple(r[k] for k in keys)) for r in dup)
        raise ValueError(f"{what} is not unique on {list(keys)}; e.g. {sample}")
