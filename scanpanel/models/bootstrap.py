"""Store-cluster bootstrap of the just-identified 2SLS price coefficient.

Resampling stores with replacement only reweights each store's rows, and the
estimator depends on the data only through sums, so one Spark aggregation
produces per-store sufficient statistics (``z'x`` and ``z'y``) and every
replication is a weighted sum over stores on the driver.  Markets are
store-months, so market demeaning is unchanged by the resampling.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def store_sums(design: DataFrame, y: str, x: str, z: str, cluster: str = "store") -> tuple[np.ndarray, np.ndarray]:
    """Per-cluster ``sum z*x`` and ``sum z*y`` (G rows, collected: one row per store)."""
    per = design.groupBy(cluster).agg(
        F.sum(F.col(z) * F.col(x)).alias("zx"), F.sum(F.col(z) * F.col(y)).alias("zy")
    ).collect()
    zx = np.array([r["zx"] for r in per], dtype=float)
    zy = np.array([r["zy"] for r in per], dtype=float)
    return zx, zy


def bootstrap_coefficients(zx: np.ndarray, zy: np.ndarray, replications: int = 999, seed: int = 20240101) -> np.ndarray:
    """Coefficients ``sum w zy / sum w zx`` with multinomial store weights."""
    rng = np.random.default_rng(seed)
    g = len(zx)
    weights = rng.multinomial(g, np.full(g, 1.0 / g), size=replications)
    den = weights @ zx
    num = weights @ zy
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(den != 0, num / den, np.nan)
