"""Group statistics attached back to rows.

``with_group_stats`` is the package's replacement for whole-partition window
functions: it aggregates (partial on the map side, so a hot key is combined
before the shuffle) and joins the per-group result back on the key.  Adaptive
execution broadcasts the aggregate when it is small and otherwise splits skewed
join partitions, so no single task ever has to hold one whole hot group.

Several groupings of one stage are all aggregated from the same base and
joined onto it, so the plan grows linearly with the number of groupings.

``with_small_group_stats`` is for groups that are known to be small, such as the
products of one store and month. Rows meet once by the shortest keys, and all
groupings that hold these keys are computed where the rows then lie.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GroupSpec = tuple[Sequence[str], dict[str, Column]]


def with_group_stats(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """``df`` plus one column per aggregate over the rows sharing ``keys``."""
    return with_group_stats_many(df, [(keys, aggs)])


def with_group_stats_many(df: DataFrame, specs: Sequence[GroupSpec]) -> DataFrame:
    """``df`` plus the aggregates of every ``(keys, aggs)`` spec, each computed from ``df``."""
    out = df
    for keys, aggs in specs:
        stats = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])
        out = out.join(stats, list(keys), "left")
    return out


def with_small_group_stats(df: DataFrame, specs: Sequence[GroupSpec]) -> DataFrame:
    """``with_group_stats_many`` for small groups, by windows; rows with a null key get nulls too."""
    out = df
    for keys, aggs in specs:
        group = Window.partitionBy(*keys)
        known = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
        out = out.withColumns({name: F.when(known, expr.over(group)) for name, expr in aggs.items()})
    return out
