"""What a ban of flavoured products does to prices, buyers and sellers, and the tax that would cut sales as much."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanpanel.models.pricing import ban_equilibrium
from scanpanel.operators.merge import first_demo_record
from scanpanel.operators.panel import MARKET
from scanpanel.operators.shares import clipped_delta, policy_shares
from scanpanel.plans.common import cut_lineage
from scanpanel.plans.panel import DEFAULT_ALPHA, KEYS, estimation_rows
from scanpanel.sources import tables as t


def repriced_rows(spark: SparkSession, data_dir: str, alpha: float) -> DataFrame:
    rows = policy_shares(estimation_rows(spark, data_dir), 0.0).withColumns({"delta": clipped_delta(), "banned": F.col("f") == 1})
    return ban_equilibrium(rows.select(*KEYS, "firm", "price", "share", "delta", "banned", "market_size_month"), alpha)


def flavor_ban_repricing(spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Markup and cost of each product, and its price and share after a ban of flavoured products."""
    rows = repriced_rows(spark, data_dir, alpha)
    return rows.select(*KEYS, "firm", "price", "share", "markup", "cost", "price_ban", "share_ban")


def flavor_ban_welfare(spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Change in consumer surplus, packs and profit per store under the ban, beside its area's income and poverty.

    Surplus is the log-sum measure in money: what the better or worse choice is
    worth to all potential buyers of a store-month.
    """
    rows = repriced_rows(spark, data_dir, alpha)
    margin = F.coalesce(F.col("share_ban") * (F.col("price_ban") - F.col("cost")), F.lit(0.0)) - F.col("share") * F.col("markup")
    markets = rows.groupBy(*MARKET).agg(
        F.first("market_size_month").alias("size"),
        (1 - F.sum("share")).alias("s0"),
        (1 - F.sum("share_ban")).alias("s0_ban"),
        F.sum(margin).alias("margin"),
    )
    size = F.col("size")
    stores = markets.groupBy("store").agg(
        F.count("*").alias("n_months"),
        F.sum(size * F.log(F.col("s0") / F.col("s0_ban")) / -alpha).alias("surplus_change"),
        F.sum(size * (F.col("s0") - F.col("s0_ban"))).alias("packs_change"),
        F.sum(size * F.col("margin")).alias("profit_change"),
    )
    return stores.join(first_demo_record(t.read_demo(spark, data_dir)).select("store", "income", "poverty"), "store", "left")


def tax_equal_to_ban(spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """The tax per pack that cuts sales as much as the ban, and what either costs each store's customers.

    Prices before tax stay as they are. Surpluses are changes; a loss is negative. Where the ban
    leaves nothing to sell, no tax equals it, and the columns of the tax are null.
    """
    rows = estimation_rows(spark, data_dir).withColumn("weight", F.exp(clipped_delta()))
    return tax_per_store(rows.select(*MARKET, "weight", (F.col("f") == 1).alias("banned"), "market_size_month"), alpha)


def tax_per_store(rows: DataFrame, alpha: float) -> DataFrame:
    """``tax_equal_to_ban`` for product rows with ``weight`` (exp of mean utility), ``banned`` and their market's size."""
    markets = rows.groupBy(*MARKET).agg(
        F.first("market_size_month").alias("size"),
        F.sum("weight").alias("all"),
        F.coalesce(F.sum(F.when(~F.col("banned"), F.col("weight"))), F.lit(0.0)).alias("left"),
    )
    markets = cut_lineage(markets)
    shift = equal_sales_shift(markets)
    taxed = F.col("all") * F.lit(None if shift is None else math.exp(shift)).cast("double")
    tax = F.lit(None if shift is None else shift / alpha).cast("double")

    def packs(weight):
        return F.sum(F.col("size") * weight / (1 + weight))

    def surplus(weight):
        return F.sum(F.col("size") * (F.log1p(weight) - F.log1p("all")) / -alpha)

    stores = markets.groupBy("store").agg(
        packs(F.col("all")).alias("packs"),
        packs(F.col("left")).alias("packs_ban"),
        packs(taxed).alias("packs_tax"),
        surplus(F.col("left")).alias("surplus_ban"),
        surplus(taxed).alias("surplus_tax"),
    )
    return stores.select("store", tax.alias("tax"), *stores.columns[1:], (tax * F.col("packs_tax")).alias("revenue"))


def equal_sales_shift(markets: DataFrame, steps: int = 100) -> float | None:
    """The common change of all utilities at which total sales equal those of the ban; None if the ban ends all sales.

    Newton steps, each one aggregate over the markets; a step that leaves the known bounds is
    replaced by halving them.
    """
    size, weight = F.col("size"), F.col("all")
    start = markets.agg(F.sum(size * F.col("left") / (1 + F.col("left"))).alias("target"), F.sum(size * weight).alias("most")).first()
    if not start["target"]:
        return None
    low, high = min(0.0, math.log(start["target"] / start["most"])), 0.0
    shift = 0.0
    for _ in range(steps):
        share = weight * math.exp(shift) / (1 + weight * math.exp(shift))
        now = markets.agg(F.sum(size * share).alias("sales"), F.sum(size * share * (1 - share)).alias("slope")).first()
        over = now["sales"] - start["target"]
        if abs(over) <= 1e-14 * start["target"]:
            break
        low, high = (low, shift) if over > 0 else (shift, high)
        step = shift - over / now["slope"]
        after = step if low <= step <= high else (low + high) / 2
        if abs(after - shift) <= 1e-15:
            break
        shift = after
    return shift
