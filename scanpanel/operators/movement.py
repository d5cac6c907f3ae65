"""Cleaning and quality checks of the weekly movement feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanpanel.functions.flags import to_flag, trim_ws
from scanpanel.functions.upc import pad_upc, upc_digits, upc_norm

MOVEMENT_COLUMNS = [
    "upc",
    "store",
    "week",
    "move",
    "price",
    "qty",
    "profit",
    "sale",
    "ok",
    "loaded_at",
    "row_no",
]

# Promotion codes of the feed (buy-one-get-one, simple price reduction, coupon).
PROMO_CODES = ("B", "S", "C")


def is_valid_sale(ok: str = "ok", move: str = "move", price: str = "price") -> Column:
    """The reliability, units and price tests applied before merging."""
    return (F.col(ok) == 1) & (F.col(move) > 0) & (F.col(price) > 0)


def normalize_sale(sale: Column | str) -> Column:
    """Promotion code trimmed and upper-cased; blank becomes null."""
    code = F.upper(trim_ws(F.col(sale) if isinstance(sale, str) else sale))
    return F.when(code == "", F.lit(None)).otherwise(code)


def failed_test(
    ok: str = "ok", move: str = "move", price: str = "price", qty: str = "qty"
) -> Column:
    """The first failed ingest test in the order ok, move, price, qty; null if none."""
    return (
        F.when(~F.coalesce(F.col(ok) == 1, F.lit(False)), F.lit("ok"))
        .when(~F.coalesce(F.col(move) > 0, F.lit(False)), F.lit("move"))
        .when(~F.coalesce(F.col(price) > 0, F.lit(False)), F.lit("price"))
        .when(F.col(qty).isNull(), F.lit("qty"))
    )


def split_ingest(movement: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalise UPC and promotion codes and split rows into clean and quarantined.

    Every input row lands in exactly one output; quarantined rows carry
    ``reason``, the first failed test.
    """
    tagged = movement.select(
        pad_upc("upc").alias("upc"),
        *[c for c in MOVEMENT_COLUMNS[1:] if c != "sale"],
        normalize_sale("sale").alias("sale"),
        failed_test().alias("reason"),
    )
    clean = tagged.filter(F.col("reason").isNull()).select(*MOVEMENT_COLUMNS)
    quarantine = tagged.filter(F.col("reason").isNotNull()).select(*MOVEMENT_COLUMNS, "reason")
    return clean, quarantine


def current_movement(movement: DataFrame) -> DataFrame:
    """One current row per (padded UPC, store, week): latest ``loaded_at``, then largest ``row_no``.

    Re-sent copies collapse and restatements replace earlier versions.
    """
    from scanpanel.operators.dedupe import keep_latest

    padded = movement.withColumn("upc", pad_upc("upc"))
    return keep_latest(padded, ["upc", "store", "week"], ("loaded_at", "row_no"), MOVEMENT_COLUMNS)


def weekly_validity(movement: DataFrame, week_dates: DataFrame, late_after_days: int = 28) -> DataFrame:
    """Per week: rows failing each pre-merge test, valid rows and late arrivals.

    A row is late when it arrives more than ``late_after_days`` after the
    start of the day following the week's last day (UTC).  The calendar is one
    row per retail week, so it is broadcast.
    """
    cal = F.broadcast(week_dates.select("week", F.unix_date("end_date").alias("_end_day")))
    rows = movement.select("week", "ok", "move", "price", "loaded_at").join(cal, "week", "left")
    limit_us = (F.col("_end_day") + F.lit(1 + late_after_days)).cast("long") * F.lit(86_400_000_000)
    late = F.coalesce(F.unix_micros("loaded_at") > limit_us, F.lit(False))
    not_ok = ~F.coalesce(F.col("ok") == 1, F.lit(False))
    bad_move = ~F.coalesce(F.col("move") > 0, F.lit(False))
    bad_price = ~F.coalesce(F.col("price") > 0, F.lit(False))
    return rows.groupBy("week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(not_ok).alias("not_ok"),
        F.count_if(bad_move).alias("bad_move"),
        F.count_if(bad_price).alias("bad_price"),
        F.count_if(~(not_ok | bad_move | bad_price)).alias("valid_rows"),
        F.count_if(late).alias("late_rows"),
    )


def sale_flags(movement: DataFrame) -> DataFrame:
    """Each distinct promotion code (null included), its 0/1 flag and row count."""
    return (
        movement.groupBy("sale")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("sale", to_flag("sale").alias("flag"), "rows")
    )


def upc_codes(*raw_upc_columns: DataFrame) -> DataFrame:
    """Every distinct non-null raw UPC text with its padded, digits-only and normalised codes."""
    raw = None
    for frame in raw_upc_columns:
        part = frame.select(F.col("upc").alias("raw_upc")).filter(F.col("raw_upc").isNotNull()).distinct()
        raw = part if raw is None else raw.unionByName(part)
    return raw.distinct().select(
        "raw_upc",
        pad_upc("raw_upc").alias("upc_padded"),
        upc_digits("raw_upc").alias("upc_digits"),
        upc_norm("raw_upc").alias("upc_norm"),
    )
