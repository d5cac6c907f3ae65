"""Aggregate merged weekly sales into a store x period x product panel with shares.

Plan shape: one partial+final aggregation on (store, month, product) turns
weekly rows into panel rows; market sizes come from two small aggregations of
the weekly rows (store totals, then the largest store per period), which hold
one row per period and are broadcast back.  No window spans a period, so
parallelism is never capped by the number of periods.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanpanel.functions.calendar import retail_month_columns
from scanpanel.functions.flags import flag0
from scanpanel.functions.text import normalize_text, packs_per_item
from scanpanel.functions.upc import strip_zeros

MARKET = ["store", "month_idx"]

# Catalogue attributes carried onto panel rows from the product's first catalogue record.
CARRIED_FLAGS = ("premium", "value", "flavored", "generic_hardcoded", "generic_automated", "cigarettes")

PANEL_COLUMNS = [
    "store",
    "month_idx",
    "prod_id",
    "year52",
    "m4",
    "total_packs",
    "total_rev",
    "avg_pack_price",
    "packs_per_item_wavg",
    "market_size_month",
    "prod_mkt_share",
]


def carton_word(descrip: Column) -> Column:
    """1 when the description holds the whole word CARTON or CARTONS."""
    return F.when(normalize_text(descrip).rlike(r"(?U)\bCARTONS?\b"), F.lit(1)).otherwise(F.lit(0))


def keep_cigarette_rows(sales: DataFrame) -> DataFrame:
    """UPC mode: curated cigarettes or hard-coded generics, with a positive bundle size."""
    return sales.filter(((F.col("cigarettes") > 0) | (F.col("generic_hardcoded") > 0)) & (F.col("qty") > 0))


def weekly_pack_sales(sales: DataFrame) -> DataFrame:
    """Adds ``packs_per_item`` if missing, ``pack_sales = move * packs_per_item`` and ``row_revenue``."""
    if "packs_per_item" not in sales.columns:
        ppi = packs_per_item(carton_word(F.col("descrip")), F.col("size_carton_pack"))
        sales = sales.withColumn("packs_per_item", ppi)
    return sales.withColumns(
        {
            "pack_sales": F.col("move") * F.col("packs_per_item"),
            "row_revenue": F.col("price") * F.col("move") / F.col("qty"),
        }
    )


def aggregate_panel(
    weekly: DataFrame,
    product_keys: Sequence[str] = ("prod_id",),
    carry_first: Sequence[str] = (),
    order_col: str = "catalog_row_no",
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Sum packs and revenue per store, period and product; weighted pack size.

    ``carry_first`` columns are taken from the row with the smallest
    ``order_col`` in each group (the product's first catalogue record).
    ``extra`` names further aggregates of the same groups.
    """
    keys = ["store", "month_idx", "year52", "m4", *product_keys]
    aggs = [
        F.sum("pack_sales").alias("total_packs"),
        F.sum("row_revenue").alias("total_rev"),
        F.sum(F.col("packs_per_item") * F.col("pack_sales")).alias("_ppi_w"),
        *[value.alias(name) for name, value in (extra or {}).items()],
    ]
    aggs += [F.min_by(c, order_col).alias(c) for c in carry_first]
    out = weekly.groupBy(*keys).agg(*aggs)
    return out.withColumns(
        {
            "avg_pack_price": F.try_divide(F.col("total_rev"), F.col("total_packs")),
            "packs_per_item_wavg": F.when(
                F.col("total_packs") > 0, F.col("_ppi_w") / F.col("total_packs")
            ),
        }
    ).drop("_ppi_w")


def with_market_shares(panel: DataFrame, weekly: DataFrame | None = None, multiplier: float = 1.5) -> DataFrame:
    """Market size is ``multiplier`` x the largest store total in the period; share = packs / size.

    Given the ``weekly`` rows behind the panel, store totals come from them, so that the panel is built once.
    The per-period table has one row per period (bounded by the calendar) and
    is broadcast.
    """
    rows, packs = (panel, "total_packs") if weekly is None else (weekly, "pack_sales")
    store_totals = rows.groupBy(*MARKET).agg(F.sum(packs).alias("_store_total"))
    period_size = store_totals.groupBy("month_idx").agg(
        (F.lit(multiplier) * F.max("_store_total")).alias("market_size_month")
    )
    out = panel.join(F.broadcast(period_size), "month_idx", "left")
    return out.withColumn(
        "prod_mkt_share", F.try_divide(F.col("total_packs"), F.col("market_size_month"))
    )


def build_upc_panel(sales: DataFrame, carry: Sequence[str] = CARRIED_FLAGS) -> DataFrame:
    """UPC-mode panel: every cigarette UPC is a product; four-week retail months.

    ``sales`` is the merged table with ``catalog_row_no``.  Carried catalogue
    flags keep their nulls; callers apply ``flag0`` where null means 0.
    """
    rows = keep_cigarette_rows(sales)
    if "prod_id" not in rows.columns:
        rows = rows.withColumn("prod_id", strip_zeros(F.col("upc")))
    first_week = rows.select(F.min("week")).scalar()
    rows = rows.withColumns(
        {k: v for k, v in retail_month_columns(F.col("week"), first_week).items() if k != "month_label"}
    )
    weekly = weekly_pack_sales(rows)
    panel = with_market_shares(aggregate_panel(weekly, ["prod_id"], carry), weekly)
    return panel.select(*PANEL_COLUMNS, *carry)


def drop_thin_markets(panel: DataFrame, min_products: int = 3) -> DataFrame:
    """Keep rows of markets with at least ``min_products`` rows; adds ``n_products``.

    Market sizes and shares are not recomputed.  The count is an aggregate
    joined back on the market key, not a window, so a very large market is
    counted with a partial aggregation.
    """
    counts = panel.groupBy(*MARKET).agg(F.count(F.lit(1)).alias("n_products"))
    return panel.join(counts.filter(F.col("n_products") >= min_products), MARKET, "inner")
