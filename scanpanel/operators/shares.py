"""Share inversion, nest shares and logit counterfactual shares per market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanpanel.functions.flags import flag0
from scanpanel.operators.grouped import with_group_stats
from scanpanel.operators.panel import MARKET

S0_FLOOR = 1e-12
DELTA_BOUND = 700.0


def logit_inversion(panel: DataFrame, share: str = "prod_mkt_share") -> DataFrame:
    """Mean utilities of the simple logit: ``log_s = ln s - ln s0``.

    The inside share is summed over all rows of the market before any row is
    dropped; rows with ``s > 0`` in markets with inside share below 1 are kept.
    ``s0`` is clipped to ``[1e-12, 1 - 1e-12]``.
    """
    rows = with_group_stats(panel.withColumn("s", F.col(share)), MARKET, {"_inside": F.sum("s")})
    rows = rows.filter((F.col("s") > 0) & (F.col("_inside") < 1))
    s0 = F.least(F.greatest(F.lit(1.0) - F.col("_inside"), F.lit(S0_FLOOR)), F.lit(1.0 - S0_FLOOR))
    return rows.withColumn("s0", s0).withColumn("log_s", F.log(F.col("s")) - F.log(F.col("s0"))).drop(
        "_inside"
    )


def nest_of(generic_flag: str = "generic_hardcoded"):
    """Nest label: ``generic`` for hard-coded generics, else ``branded``."""
    return F.when(flag0(generic_flag) == 1, F.lit("generic")).otherwise(F.lit("branded"))


def within_nest_share(rows: DataFrame, nest: str = "nest") -> DataFrame:
    """``nest_share`` = market-and-nest sum of ``s``; ``ln_s_within = ln s - ln nest_share``."""
    out = with_group_stats(rows, [*MARKET, nest], {"nest_share": F.sum("s")})
    return out.withColumn(
        "ln_s_within",
        F.when(F.col("nest_share") > 0, F.log(F.col("s")) - F.log(F.col("nest_share"))),
    )


def clipped_delta(log_s: str = "log_s"):
    return F.least(F.greatest(F.col(log_s), F.lit(-DELTA_BOUND)), F.lit(DELTA_BOUND))


def policy_shares(rows: DataFrame, beta_f: float, flag: str = "f") -> DataFrame:
    """Baseline, flavour-removal (A) and ban (B) logit shares of each kept row.

    ``rows`` needs ``log_s`` and a 0/1 ``flag``.  All three denominators come
    from one aggregation per market.
    """
    d = clipped_delta()
    e_base = F.exp(d)
    e_a = F.exp(d - F.lit(float(beta_f)) * F.col(flag))
    e_b = F.when(F.col(flag) == 1, F.lit(0.0)).otherwise(F.exp(d))
    rows = rows.withColumns({"_e0": e_base, "_ea": e_a, "_eb": e_b})
    rows = with_group_stats(
        rows, MARKET, {"_e0_sum": F.sum("_e0"), "_ea_sum": F.sum("_ea"), "_eb_sum": F.sum("_eb")}
    )
    return rows.withColumns(
        {
            "share": F.col("_e0") / (1 + F.col("_e0_sum")),
            "share_a": F.col("_ea") / (1 + F.col("_ea_sum")),
            "share_b": F.col("_eb") / (1 + F.col("_eb_sum")),
        }
    ).drop("_e0", "_ea", "_eb", "_e0_sum", "_ea_sum", "_eb_sum")
