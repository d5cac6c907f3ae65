"""Descriptive reports over merged sales and the panel.

Totals that every row is divided by are scalar subqueries (one-row
aggregates), not cross joins.  Exact quantiles come from
``scanpanel.operators.quantiles``: a sketch brackets each target rank and
only the bracket's distinct values are gathered, never a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanpanel.functions.flags import flag0
from scanpanel.operators.panel import MARKET
from scanpanel.operators.quantiles import exact_percentiles


def panel_diagnostics(panel: DataFrame, share: str = "prod_mkt_share") -> DataFrame:
    """Rows, markets, products-per-market distribution and inside shares."""
    per_market = panel.groupBy(*MARKET).agg(F.count(F.lit(1)).alias("n"), F.sum(share).alias("inside"))
    per_market = per_market.withColumn("_all", F.lit(1))
    q = exact_percentiles(per_market, ["_all"], "n", [0.25, 0.5, 0.75])
    moments = per_market.groupBy("_all").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_markets"),
        F.avg("n").alias("ppm_mean"),
        F.stddev_samp("n").alias("ppm_std"),
        F.min("n").alias("ppm_min"),
        F.max("n").alias("ppm_max"),
        F.avg("inside").alias("mean_inside"),
        F.max("inside").alias("max_inside"),
    )
    out = moments.join(q, "_all", "left")
    return out.select(
        "n_rows",
        "n_markets",
        "ppm_mean",
        "ppm_std",
        "ppm_min",
        F.col("p25").alias("ppm_p25"),
        F.col("p50").alias("ppm_p50"),
        F.col("p75").alias("ppm_p75"),
        "ppm_max",
        "mean_inside",
        "max_inside",
    )


def summary_statistics(df: DataFrame, variables: Sequence[str], percentiles=(0.25, 0.5, 0.75)) -> DataFrame:
    """Per variable over its non-null values: n, mean, sample std, min, quantiles, max.

    Variables without any non-null value are left out.  The table is
    unpivoted to (variable, value) so one grouped aggregation serves all
    variables.
    """
    long = df.select(*[F.col(v).cast("double").alias(v) for v in variables]).unpivot(
        [], list(variables), "variable", "value"
    )
    long = long.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    names = [f"p{int(round(p * 100))}" for p in percentiles]
    moments = long.groupBy("variable").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_percentiles(long, ["variable"], "value", list(percentiles))
    out = moments.join(q, "variable", "left")
    return out.select("variable", "n", "mean", "std", "min", *names, "max")


def brand_summary(panel: DataFrame, brand: str = "brand") -> DataFrame:
    """Per brand: rows, packs, revenue, their shares of the totals, revenue per pack, generic flag."""
    per = panel.groupBy(brand).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_packs").alias("packs"),
        F.sum("total_rev").alias("revenue"),
        F.min(flag0("generic_hardcoded")).alias("generic"),
    )
    return per.select(
        brand,
        "rows",
        "packs",
        "revenue",
        F.try_divide(F.col("rows"), per.select(F.sum("rows")).scalar()).alias("row_share"),
        F.try_divide(F.col("packs"), per.select(F.sum("packs")).scalar()).alias("pack_share"),
        F.try_divide(F.col("revenue"), per.select(F.sum("revenue")).scalar()).alias("revenue_share"),
        F.when(F.col("packs") != 0, F.col("revenue") / F.col("packs")).alias("price_per_pack"),
        F.col("generic").cast("int").alias("generic"),
    )


def attribute_coverage(panel: DataFrame, brand: str = "brand", flag: str = "flavored") -> DataFrame:
    """Per brand: rows, distinct markets, mean flag (null as 0), mean share."""
    return panel.groupBy(brand).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*MARKET).alias("markets"),
        F.avg(F.coalesce(F.col(flag).cast("double"), F.lit(0.0))).alias(f"{flag}_mean"),
        F.avg("prod_mkt_share").alias("share_mean"),
    )


def attribute_variation(panel: DataFrame, flag: str = "flavored") -> DataFrame:
    """Share of markets holding both flagged and unflagged products."""
    f = F.coalesce(F.col(flag), F.lit(0))
    per = panel.groupBy(*MARKET).agg(F.max(f).alias("_hi"), F.min(f).alias("_lo"))
    varying = (F.col("_hi") == 1) & (F.col("_lo") == 0)
    return per.agg(
        F.count(F.lit(1)).alias("n_markets"),
        F.count_if(varying).alias("varying_markets"),
    ).withColumn("share_varying", F.try_divide(F.col("varying_markets"), F.col("n_markets")))


def brand_frequency(sales: DataFrame, brand: str = "brand") -> DataFrame:
    """Rows per brand, percentage (2 decimals, half to even), rank, top-three share, brand count.

    The rank is a global ordering of the per-brand aggregate; brands are
    5-digit manufacturer prefixes or catalogue brands, so that aggregate holds
    at most a few hundred thousand rows.
    """
    per = sales.groupBy(brand).agg(F.count(F.lit(1)).alias("rows"))
    total = sales.select(F.count(F.lit(1))).scalar()
    ranked = per.withColumns(
        {
            "pct": F.bround(F.lit(100.0) * F.col("rows") / total, 2),
            "rank": F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col(brand).asc())),
        }
    )
    top3 = ranked.filter(F.col("rank") <= 3).select(F.sum("pct")).scalar()
    n_brands = per.select(F.count(F.lit(1))).scalar()
    return ranked.select(
        brand, "rows", "pct", F.col("rank").cast("int"), top3.alias("top_three_pct"), n_brands.alias("n_brands")
    )


def label_coverage(sales: DataFrame) -> DataFrame:
    """Rows carrying a product label and non-cigarette rows, as counts and fractions."""
    non_cig = (F.col("cigar") > 0) | (F.col("snuff") > 0) | (F.col("loose_tobacco") > 0)
    labelled = (F.col("generic_hardcoded") > 0) | non_cig
    out = sales.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.coalesce(labelled, F.lit(False))).alias("labelled_rows"),
        F.count_if(F.coalesce(non_cig, F.lit(False))).alias("non_cig_rows"),
    )
    return out.select(
        "total_rows",
        "labelled_rows",
        F.try_divide(F.col("labelled_rows"), F.col("total_rows")).cast("double").alias("labelled_share"),
        "non_cig_rows",
        F.try_divide(F.col("non_cig_rows"), F.col("total_rows")).cast("double").alias("non_cig_share"),
    )


def price_dispersion(panel: DataFrame, price: str = "avg_pack_price") -> DataFrame:
    """Cross-store spread of each product's price per period (products in two or more stores)."""
    rows = panel.filter(F.col(price).isNotNull())
    out = rows.groupBy("prod_id", "month_idx").agg(
        F.count(F.lit(1)).alias("n_stores"),
        F.avg(price).alias("mean_price"),
        F.stddev_samp(price).alias("std_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )
    out = out.filter(F.col("n_stores") >= 2)
    return out.select(
        "prod_id",
        "month_idx",
        "n_stores",
        "mean_price",
        "std_price",
        F.try_divide(F.col("std_price"), F.col("mean_price")).alias("cv"),
        "min_price",
        "max_price",
    )


def store_price_index(panel: DataFrame, price: str = "avg_pack_price") -> DataFrame:
    """Pack-weighted store price relative to the chain's mean price of the same products."""
    from scanpanel.operators.grouped import with_group_stats

    rows = panel.filter(F.col(price).isNotNull())
    rows = with_group_stats(rows, ["prod_id", "month_idx"], {"chain_price": F.avg(price)})
    return rows.groupBy(*MARKET).agg(
        F.try_divide(
            F.sum(F.col(price) * F.col("total_packs")), F.sum(F.col("chain_price") * F.col("total_packs"))
        ).alias("price_index"),
        F.count(F.lit(1)).alias("n_products"),
    )
