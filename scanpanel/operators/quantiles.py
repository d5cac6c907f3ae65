"""Exact quantiles (linear interpolation between order statistics) at scale.

Two passes instead of holding a whole group:

1. one aggregation per group: the count and, from a mergeable quantile
   sketch (rank error at most ``n / accuracy``), a value bracket around each
   target rank;
2. one pass keeping only rows inside a bracket, reduced to distinct values
   with counts, plus the count of rows below the bracket; the exact order
   statistics are read off the sorted bracket with a running count.

A bracket holds about ``4 n / accuracy`` rows' worth of distinct values, not
the group.  Each bracket is verified (it must contain both needed order
statistics); groups that fail are recomputed over their full distinct-value
histogram, so the result is always exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 100_000


def _names(probs: Sequence[float]) -> list[str]:
    return [f"p{int(round(p * 100))}" for p in probs]


def _order_stats(sorted_counts: Column, below: Column, k: Column) -> tuple[Column, Column]:
    """Values at 0-based ranks ``k`` and ``k + 1`` of a sorted (value, cnt) array starting at rank ``below``."""
    init = F.struct(
        below.cast("long").alias("c"), F.lit(None).cast("double").alias("vk"), F.lit(None).cast("double").alias("vk1")
    )

    def step(acc, x):
        c = acc["c"] + x["cnt"]
        return F.struct(
            c.alias("c"),
            F.when(acc["vk"].isNull() & (c > k), x["value"]).otherwise(acc["vk"]).alias("vk"),
            F.when(acc["vk1"].isNull() & (c > k + 1), x["value"]).otherwise(acc["vk1"]).alias("vk1"),
        )

    res = F.aggregate(sorted_counts, init, step)
    return res["vk"], res["vk1"]


def _interpolate(vk: Column, vk1: Column, h: Column, k: Column) -> Column:
    return F.when(vk1.isNull(), vk).otherwise(vk + (h - k) * (vk1 - vk))


def exact_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per group, the exact ``probs`` quantiles of non-null ``value`` (columns ``p25``, ...)."""
    groups = list(groups)
    names = _names(probs)
    rows = df.select(*groups, F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    eps = 2.0 / accuracy
    n_probs = len(probs)
    stats = rows.groupBy(*groups).agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", [max(0.0, p - 2 * eps) for p in probs], accuracy).alias("_lo"),
        F.percentile_approx("_v", [min(1.0, p + 2 * eps) for p in probs], accuracy).alias("_hi"),
    )
    tagged = rows.join(stats, groups, "inner")
    below = tagged.groupBy(*groups).agg(
        F.array(*[F.count_if(F.col("_v") < F.col("_lo")[i]) for i in range(n_probs)]).alias("_below")
    )
    in_bracket = F.filter(
        F.sequence(F.lit(0), F.lit(n_probs - 1)),
        lambda i: (F.col("_v") >= F.element_at("_lo", i + 1)) & (F.col("_v") <= F.element_at("_hi", i + 1)),
    )
    exploded = tagged.select(*groups, "_v", F.explode(in_bracket).alias("_qi"))
    counts = exploded.groupBy(*groups, "_qi", "_v").agg(F.count(F.lit(1)).alias("cnt"))
    bracket = counts.groupBy(*groups, "_qi").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_v").alias("value"), "cnt"))).alias("_arr"),
        F.sum("cnt").alias("_inside"),
    )
    targets = stats.join(below, groups, "left").select(
        *groups, "_n", "_below", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_qi", "_p")
    )
    targets = targets.withColumns(
        {
            "_h": F.col("_p") * (F.col("_n") - 1),
            "_b": F.element_at("_below", F.col("_qi") + 1),
            "_q": F.element_at(F.array(*[F.lit(nm) for nm in names]), F.col("_qi") + 1),
        }
    ).withColumn("_k", F.floor("_h").cast("long"))
    res = targets.join(bracket, [*groups, "_qi"], "left")
    vk, vk1 = _order_stats(F.col("_arr"), F.col("_b"), F.col("_k"))
    ok = (F.col("_b") <= F.col("_k")) & (
        F.col("_b") + F.coalesce(F.col("_inside"), F.lit(0)) >= F.least(F.col("_k") + 2, F.col("_n"))
    )
    out = res.select(
        *groups,
        "_q",
        F.when(ok, _interpolate(vk, vk1, F.col("_h"), F.col("_k"))).alias("_val"),
        ok.alias("_ok"),
        "_h",
        "_k",
    )
    out = _repair_failed(rows, groups, out)
    return out.groupBy(*groups).pivot("_q", names).agg(F.first("_val"))


def _repair_failed(rows: DataFrame, groups: list[str], out: DataFrame) -> DataFrame:
    """Recompute quantiles whose bracket missed an order statistic, over the whole group."""
    bad = out.filter(~F.col("_ok")).select(*groups, "_q", "_h", "_k")
    good = out.filter(F.col("_ok")).select(*groups, "_q", "_val")
    counts = rows.join(bad.select(*groups).distinct(), groups, "left_semi").groupBy(*groups, "_v").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    hist = counts.groupBy(*groups).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_v").alias("value"), "cnt"))).alias("_arr")
    )
    fixed = bad.join(hist, groups, "left")
    vk, vk1 = _order_stats(F.col("_arr"), F.lit(0), F.col("_k"))
    fixed = fixed.select(*groups, "_q", _interpolate(vk, vk1, F.col("_h"), F.col("_k")).alias("_val"))
    return good.unionByName(fixed)
