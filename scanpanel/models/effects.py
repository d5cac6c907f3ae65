"""Absorb two crossed sets of effects, such as markets and products, from columns of a large table.

Market means are taken out exactly. The product effects left are a linear system
with one unknown per product, solved by conjugate gradients. Each step needs one
mean per market and one sum per product, both plain aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanpanel.plans.common import cut_lineage

TOLERANCE = 1e-22  # of the squared residual, against its first value
MAX_STEPS = 500


def _centred_sums(rows: DataFrame, group: Sequence[str], unit: str, values: dict[str, Column]) -> DataFrame:
    """Per ``unit``, the sums of values less their group means, and the number of rows."""
    rows = rows.select(*group, unit, *[v.alias(c) for c, v in values.items()])
    means = rows.groupBy(*group).agg(*[F.avg(c).alias(f"mean_{c}") for c in values])
    sums = [F.sum(F.col(c) - F.col(f"mean_{c}")).alias(c) for c in values]
    return rows.join(means, list(group)).groupBy(unit).agg(F.count("*").alias("n"), *sums)


def absorb_effects(rows: DataFrame, columns: Sequence[str], group: Sequence[str], unit: str) -> DataFrame:
    """What is left of ``columns`` after a least-squares fit on one intercept per group and one per unit.

    Returns ``rows`` with a column ``<name>_rest`` for each. ``rows`` is read once
    per step and should be a stored table; values must not be null.
    """
    effects = _centred_sums(rows, group, unit, {f"r_{c}": F.col(c) for c in columns})
    effects = effects.select("*", *[e for c in columns for e in (F.lit(0.0).alias(f"g_{c}"), (F.col(f"r_{c}") / F.col("n")).alias(f"d_{c}"))])
    effects = cut_lineage(effects)

    def totals(values: dict[str, Column]) -> dict[str, float]:
        found = effects.agg(*[F.sum(v).alias(c) for c, v in values.items()]).first()
        return {c: found[c] or 0.0 for c in values}

    size = {c: F.col(f"r_{c}") * F.col(f"r_{c}") / F.col("n") for c in columns}
    begun = left = totals(size)
    for _ in range(MAX_STEPS):
        active = [c for c in columns if left[c] > TOLERANCE * begun[c]]
        if not active:
            break
        directions = rows.select(*group, unit).join(effects.select(unit, *[f"d_{c}" for c in active]), unit)
        moved = _centred_sums(directions, group, unit, {f"q_{c}": F.col(f"d_{c}") for c in active}).drop("n")
        effects = cut_lineage(effects.join(moved, unit))
        along = totals({c: F.col(f"d_{c}") * F.col(f"q_{c}") for c in active})
        step = {c: left[c] / along[c] if along[c] > 0 else 0.0 for c in active}
        effects = effects.withColumns(
            {f"g_{c}": F.col(f"g_{c}") + step[c] * F.col(f"d_{c}") for c in active}
            | {f"r_{c}": F.col(f"r_{c}") - step[c] * F.col(f"q_{c}") for c in active}
        )
        before, left = left, left | totals({c: size[c] for c in active})
        turn = {c: F.col(f"r_{c}") / F.col("n") + left[c] / before[c] * F.col(f"d_{c}") for c in active}
        effects = effects.withColumns({f"d_{c}": d for c, d in turn.items()}).drop(*[f"q_{c}" for c in active])
        left |= {c: 0.0 for c in active if not step[c]}
    else:
        raise RuntimeError(f"effects did not settle in {MAX_STEPS} steps")
    fitted = rows.join(effects.select(unit, *[f"g_{c}" for c in columns]), unit)
    fitted = fitted.withColumns({f"g_{c}": F.col(c) - F.col(f"g_{c}") for c in columns})
    means = fitted.groupBy(*group).agg(*[F.avg(f"g_{c}").alias(f"mean_{c}") for c in columns])
    rest = [(F.col(f"g_{c}") - F.col(f"mean_{c}")).alias(f"{c}_rest") for c in columns]
    return fitted.join(means, list(group)).select(*rows.columns, *rest)
