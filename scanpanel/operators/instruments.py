"""Price instruments for demand estimation, and fixed-effect absorption.

"Other stores" means are computed as total minus own, from aggregates at the
group and group-and-store level joined back to the rows; products are never
self-joined.  Every aggregate is partial on the map side, so a brand or nest
that covers a third of all rows is combined before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanpanel.operators.grouped import GroupSpec, with_group_stats_many, with_small_group_stats
from scanpanel.operators.panel import MARKET


def leave_store_out_specs(group: Sequence[str], value: str, name: str) -> list[GroupSpec]:
    """Aggregates for the mean of ``value`` over the same ``group`` in other stores."""
    g = list(group)
    gs = [*g, "store"] if "store" not in g else g
    return [
        (g, {f"_{name}_s": F.sum(value), f"_{name}_n": F.count(value)}),
        (gs, {f"_{name}_ss": F.sum(value), f"_{name}_sn": F.count(value)}),
    ]


def leave_store_out_column(name: str) -> Column:
    """``(group sum - group-and-store sum) / (group count - group-and-store count)``; null when no other store."""
    n = F.col(f"_{name}_n") - F.col(f"_{name}_sn")
    return F.when(n > 0, (F.col(f"_{name}_s") - F.col(f"_{name}_ss")) / n)


def leave_one_out_specs(group: Sequence[str], value: str, name: str) -> list[GroupSpec]:
    return [(list(group), {f"_{name}_s": F.sum(value), f"_{name}_n": F.count(value)})]


def leave_one_out_column(name: str, value: str) -> Column:
    """``(sum - own) / (n - 1)`` over the group; null when ``n = 1``."""
    n = F.col(f"_{name}_n") - 1
    return F.when(n > 0, (F.col(f"_{name}_s") - F.col(value)) / n)


def _helper_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("_") and c.endswith(("_s", "_n", "_ss", "_sn"))]


def leave_one_out_mean(df: DataFrame, group: Sequence[str], value: str = "price", name: str = "z") -> DataFrame:
    """``(sum - own) / (n - 1)`` over rows of the same ``group``; null when ``n = 1``."""
    out = with_group_stats_many(df, leave_one_out_specs(group, value, name))
    return out.withColumn(name, leave_one_out_column(name, value)).drop(*_helper_columns(out))


def _first_level(levels: Sequence[str]) -> tuple[Column, Column]:
    z = F.coalesce(*[F.col(c) for c in levels])
    level = None
    for i, c in enumerate(levels, start=1):
        level = F.when(F.col(c).isNotNull(), F.lit(i)) if level is None else level.when(F.col(c).isNotNull(), F.lit(i))
    return z, level.cast("int")


def hausman_by_brand(sample: DataFrame, brand: str = "brand", value: str = "price") -> DataFrame:
    """``z1`` same product and period elsewhere; ``z2`` same product, any period, other stores;
    ``z3`` same brand and period, other stores.  ``z_haus`` is the first non-null."""
    specs = [
        *leave_one_out_specs(["prod_id", "month_idx"], value, "z1"),
        *leave_store_out_specs(["prod_id"], value, "z2"),
        *leave_store_out_specs([brand, "month_idx"], value, "z3"),
    ]
    out = with_group_stats_many(sample, specs)
    out = out.withColumns(
        {
            "z1": leave_one_out_column("z1", value),
            "z2": leave_store_out_column("z2"),
            "z3": leave_store_out_column("z3"),
        }
    ).drop(*_helper_columns(out))
    z, level = _first_level(["z1", "z2", "z3"])
    return out.withColumn("z_haus", z).withColumn("level", level)


def hausman_by_firm(sample: DataFrame, firm: str = "firm", nest: str = "nest", value: str = "price") -> DataFrame:
    """Other-store mean price by product-period, firm-period, product, then nest-period."""
    groups = {
        "l1": ["prod_id", "month_idx"],
        "l2": [firm, "month_idx"],
        "l3": ["prod_id"],
        "l4": [nest, "month_idx"],
    }
    specs = [spec for name, g in groups.items() for spec in leave_store_out_specs(g, value, name)]
    out = with_group_stats_many(sample, specs)
    out = out.withColumns({name: leave_store_out_column(name) for name in groups}).drop(*_helper_columns(out))
    z, level = _first_level(list(groups))
    return out.withColumn("z_haus", z).withColumn("level", level)


def rival_sums(
    sample: DataFrame, chars: Sequence[str], owner: str, own_prefix: str = "own_sum_", rival_prefix: str = "riv_sum_"
) -> DataFrame:
    """Per characteristic: market sum minus owner sum, and owner sum minus own value; plus counts."""
    market_aggs = {f"_m_{c}": F.sum(c) for c in chars}
    market_aggs["_m_n"] = F.count(F.lit(1))
    owner_aggs = {f"_o_{c}": F.sum(c) for c in chars}
    owner_aggs["_o_n"] = F.count(F.lit(1))
    out = with_small_group_stats(sample, [(MARKET, market_aggs), ([*MARKET, owner], owner_aggs)])
    cols = {}
    for c in chars:
        cols[f"{rival_prefix}{c}"] = F.col(f"_m_{c}") - F.col(f"_o_{c}")
        cols[f"{own_prefix}{c}"] = F.col(f"_o_{c}") - F.col(c)
    out = out.withColumns(cols).withColumns({"_market_rows": F.col("_m_n"), "_owner_rows": F.col("_o_n")})
    return out.drop(*market_aggs.keys(), *owner_aggs.keys())


def nest_sums(sample: DataFrame, chars: Sequence[str], nest: str = "nest") -> DataFrame:
    """Per characteristic: same-nest sum minus own, and market sum minus same-nest sum; plus counts."""
    market_aggs = {f"_m_{c}": F.sum(c) for c in chars}
    market_aggs["_m_n"] = F.count(F.lit(1))
    nest_aggs = {f"_g_{c}": F.sum(c) for c in chars}
    nest_aggs["_g_n"] = F.count(F.lit(1))
    out = with_small_group_stats(sample, [(MARKET, market_aggs), ([*MARKET, nest], nest_aggs)])
    cols = {}
    for c in chars:
        cols[f"nest_sum_{c}"] = F.col(f"_g_{c}") - F.col(c)
        cols[f"other_nest_sum_{c}"] = F.col(f"_m_{c}") - F.col(f"_g_{c}")
    cols["n_nest_other"] = F.col("_g_n") - 1
    cols["n_other_nest"] = F.col("_m_n") - F.col("_g_n")
    return out.withColumns(cols).drop(*market_aggs.keys(), *nest_aggs.keys())


def demean(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = MARKET, suffix: str = "_dm") -> DataFrame:
    """Subtract each column's null-skipping group mean (absorbs group fixed effects).

    Null values stay null. Groups must be small, as the rows of one store and period are.
    """
    out = with_small_group_stats(df, [(keys, {f"_mean_{c}": F.avg(c) for c in cols})])
    return out.withColumns({f"{c}{suffix}": F.col(c) - F.col(f"_mean_{c}") for c in cols}).drop(
        *[f"_mean_{c}" for c in cols]
    )
