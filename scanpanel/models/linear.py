"""Linear estimators with store-clustered errors, as Spark jobs.

Rows never leave the executors.  A fit is a fixed handful of actions:

1. one pass over all cross-products of ``[y, X, Z]`` (K <= ~30), a matrix per
   partition added up in Spark, giving the coefficients on the driver;
2. one grouped aggregation of the per-cluster scores ``sum_i v_i e_i`` with
   the residual computed from the coefficients as literals, then one more
   aggregation of their outer products, giving the clustered covariance.

Rank checks use a tall-skinny QR: each partition reduces its rows to a
K x K ``R`` factor with NumPy, and further tasks stack those factors and factor
them again until one is left. Singular values so come from the data, not from
the squared-condition cross-product matrix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanpanel.functions.flags import finite

Z_975 = 1.959963984540054
MERGE_TASKS = 32  # tasks that merge the partitions' factors before the last one


def normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0)) if np.isfinite(z) else float("nan")


def chi2_sf(x: float, dof: int) -> float:
    """Upper tail of the chi-square distribution (series for the regularised gamma)."""
    if not np.isfinite(x):
        return float("nan")
    if x <= 0:
        return 1.0
    a = dof / 2.0
    t = x / 2.0
    if t < a + 1:
        term = 1.0 / a
        total = term
        k = a
        for _ in range(1000):
            k += 1
            term *= t / k
            total += term
            if term < total * 1e-16:
                break
        lower = total * math.exp(-t + a * math.log(t) - math.lgamma(a))
        return max(0.0, 1.0 - lower)
    # continued fraction for the upper tail
    b = t + 1 - a
    c = 1e300
    d = 1 / b
    h = d
    for i in range(1, 1000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(-t + a * math.log(t) - math.lgamma(a)) * h


def _partition_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``A'A`` of one partition's rows, one output row per cell."""
    total = None
    for batch in batches:
        block = np.column_stack([pc.fill_null(c, 0.0).to_numpy(zero_copy_only=False) for c in batch.columns])
        total = block.T @ block if total is None else total + block.T @ block
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])


def cross_products(df: DataFrame, cols: Sequence[str], with_count: bool = False):
    """``M = A'A`` for the columns ``A = df[cols]`` in one pass (and the row count); nulls count as 0.

    Each partition gives one matrix, and Spark adds them up cell by cell.
    """
    cols = list(cols)
    rows = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)], F.lit(1.0).alias("one"))
    cells = rows.mapInArrow(_partition_products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    m = np.zeros((len(cols) + 1) ** 2)
    for row in cells.collect():
        m[row["cell"]] = row["value"]
    m = m.reshape(len(cols) + 1, -1)
    return (m[:-1, :-1], round(m[-1, -1])) if with_count else m[:-1, :-1]


def cluster_meat(df: DataFrame, vcols: Sequence[str], resid, cluster: str) -> tuple[np.ndarray, int]:
    """``sum_g w_g w_g'`` with ``w_g = sum_{i in g} v_i e_i``, and the number of clusters."""
    names = [f"w{i}" for i in range(len(vcols))]
    per = df.groupBy(cluster).agg(*[F.sum(F.col(c) * resid).alias(w) for c, w in zip(vcols, names, strict=True)])
    return cross_products(per, names, with_count=True)


@dataclass
class LinearFit:
    """Coefficients and clustered covariance of a linear model."""

    variables: list[str]
    coef: np.ndarray
    cov: np.ndarray
    n_obs: int
    n_clusters: int
    extra: dict = field(default_factory=dict)

    @property
    def std_err(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.cov), 0.0, None))

    @property
    def wald(self) -> float:
        """Clustered chi-square statistic of all coefficients being 0."""
        se = np.where(self.std_err > 0, self.std_err, np.inf)
        z = self.coef / se
        return float(z @ np.linalg.pinv(self.cov / np.outer(se, se)) @ z)

    @property
    def r2(self) -> float:
        """``1 - e'e / y'y``; NaN when the response is all 0."""
        m, x, y = self.extra["cross"], self.extra["x"], self.extra["y"]
        left = m[y, y] - 2 * self.coef @ m[x, y] + self.coef @ m[np.ix_(x, x)] @ self.coef
        return float(1.0 - left / m[y, y]) if m[y, y] > 0 else float("nan")

    def table(self, spark: SparkSession, model: str | None = None) -> DataFrame:
        rows = []
        for name, b, se in zip(self.variables, self.coef, self.std_err):
            z = b / se if se > 0 else float("nan")
            rec = {
                "variable": name,
                "coef": float(b),
                "std_err": float(se),
                "z_stat": float(z),
                "p_value": normal_two_sided_p(z),
                "ci_low": float(b - Z_975 * se),
                "ci_high": float(b + Z_975 * se),
                "n_obs": int(self.n_obs),
                "n_clusters": int(self.n_clusters),
            }
            if model is not None:
                rec = {"model": model, **rec}
            rows.append(rec)
        schema = COEF_SCHEMA if model is None else T.StructType([T.StructField("model", T.StringType()), *COEF_SCHEMA])
        return spark.createDataFrame(rows, schema=schema)


COEF_SCHEMA = T.StructType(
    [
        T.StructField("variable", T.StringType()),
        T.StructField("coef", T.DoubleType()),
        T.StructField("std_err", T.DoubleType()),
        T.StructField("z_stat", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("ci_low", T.DoubleType()),
        T.StructField("ci_high", T.DoubleType()),
        T.StructField("n_obs", T.LongType()),
        T.StructField("n_clusters", T.LongType()),
    ]
)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose listed columns are all non-null and finite."""
    cond = None
    for c in cols:
        cond = finite(c) if cond is None else cond & finite(c)
    return df.filter(cond)


def fit_2sls(
    df: DataFrame,
    y: str,
    exog: Sequence[str],
    endog: Sequence[str],
    instruments: Sequence[str],
    cluster: str = "store",
    small_sample: bool = False,
    products: tuple[list[str], np.ndarray, int] | None = None,
) -> LinearFit:
    """2SLS (OLS when ``endog`` and ``instruments`` are empty), no intercept, clustered errors.

    ``X = [exog, endog]``, ``V = [exog, instruments]``,
    ``b = (X'P_V X)^-1 X'P_V y`` and the covariance is the cluster sandwich
    ``B^-1 (sum_g u_g u_g') B^-1`` with ``u_g = Pi' sum_g v_i e_i``.
    With ``small_sample`` the factor ``G/(G-1) (N-1)/(N-K)`` is applied.
    ``products`` (columns, their cross-products, rows) saves the first pass.
    """
    xcols = [*exog, *endog]
    vcols = [*exog, *instruments] if endog else list(exog)
    allcols = list(dict.fromkeys([y, *xcols, *vcols]))
    allcols, m, n_obs = products or (allcols, *cross_products(df, allcols, with_count=True))
    idx = {c: i for i, c in enumerate(allcols)}
    xi = [idx[c] for c in xcols]
    vi = [idx[c] for c in vcols]
    yi = idx[y]
    vv = m[np.ix_(vi, vi)]
    vx = m[np.ix_(vi, xi)]
    vy = m[vi, yi]
    vv_inv = np.linalg.pinv(vv)
    pi = vv_inv @ vx  # V -> X projection coefficients
    bread = vx.T @ pi  # X'P_V X
    rhs = vx.T @ (vv_inv @ vy)
    bread_inv = np.linalg.pinv(bread)
    coef = bread_inv @ rhs
    resid = F.col(y)
    for c, b in zip(xcols, coef):
        resid = resid - F.lit(float(b)) * F.col(c)
    meat_v, g = cluster_meat(df, vcols, resid, cluster)
    meat = pi.T @ meat_v @ pi
    cov = bread_inv @ meat @ bread_inv
    if small_sample and g > 1 and n_obs > len(xcols):
        cov = cov * (g / (g - 1)) * ((n_obs - 1) / (n_obs - len(xcols)))
    return LinearFit(list(xcols), coef, cov, n_obs, g, {"cross": m, "index": idx, "x": xi, "y": yi})


def fit_ols(df: DataFrame, y: str, x: Sequence[str], cluster: str = "store", products=None) -> LinearFit:
    """No-intercept OLS with the small-sample clustered covariance."""
    return fit_2sls(df, y, list(x), [], [], cluster, small_sample=True, products=products)


def first_stage(
    df: DataFrame, endog: str, exog: Sequence[str], instruments: Sequence[str], cluster: str = "store"
) -> dict:
    """First stage of one endogenous column: coefficients, R2, partial R2 and a cluster-robust Wald test.

    The Wald statistic tests that the excluded instruments' coefficients are
    jointly zero, with the small-sample cluster factor.
    """
    v = [*exog, *instruments]
    fit = fit_2sls(df, endog, v, [], [], cluster, small_sample=True)
    m = fit.extra["cross"]
    idx = fit.extra["index"]
    vi = [idx[c] for c in v]
    yi = idx[endog]
    sse = m[yi, yi] - 2 * fit.coef @ m[vi, yi] + fit.coef @ m[np.ix_(vi, vi)] @ fit.coef
    rsq = 1.0 - sse / m[yi, yi] if m[yi, yi] > 0 else float("nan")
    partial = float("nan")
    if exog:
        ei = [idx[c] for c in exog]
        ee = m[np.ix_(ei, ei)]
        be = np.linalg.pinv(ee) @ m[ei, yi]
        sse_r = m[yi, yi] - 2 * be @ m[ei, yi] + be @ ee @ be
        partial = 1.0 - sse / sse_r if sse_r > 0 else float("nan")
    else:
        partial = rsq
    k = len(instruments)
    sel = list(range(len(exog), len(v)))
    b = fit.coef[sel]
    cov = fit.cov[np.ix_(sel, sel)]
    wald = float(b @ np.linalg.pinv(cov) @ b) if k else float("nan")
    return {
        "coef": dict(zip(v, fit.coef)),
        "std_err": dict(zip(v, fit.std_err)),
        "rsquared": float(rsq),
        "partial_rsquared": float(partial),
        "wald": wald,
        "wald_dof": k,
        "wald_p": chi2_sf(wald, k) if k else float("nan"),
        "n_obs": fit.n_obs,
        "n_clusters": fit.n_clusters,
    }


# ---------------------------------------------------------------------------
# Column conditioning: constant columns, scaling, rank pruning
# ---------------------------------------------------------------------------


def _merged_moments(parts: np.ndarray) -> np.ndarray:
    """Count, mean and squares about the mean of rows that come in parts (parts x 3 x ...)."""
    n, mean, squares = parts[:, 0], parts[:, 1], parts[:, 2]
    total = n.sum(axis=0)
    centre = (n * mean).sum(axis=0) / np.maximum(total, 1)
    return np.stack([total, centre, (squares + n * (mean - centre) ** 2).sum(axis=0)])


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_merged_moments`` of each column of one partition, one output row per column."""
    total = None
    for batch in batches:
        found = []
        for column in batch.columns:
            values = column.drop_null().to_numpy(zero_copy_only=False)
            mean = values.mean() if len(values) else 0.0
            found.append((len(values), mean, ((values - mean) ** 2).sum()))
        block = np.array(found, dtype=float).T
        total = block if total is None else _merged_moments(np.stack([total, block]))
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.shape[1])), *map(pa.array, total)], ["cell", "n", "mean", "squares"])


def column_moments(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Count, mean and sum of squares about the mean of each column's non-null values (3 x columns), in one pass."""
    schema = "cell long, n double, mean double, squares double"

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        merged = _merged_moments(parts[["n", "mean", "squares"]].to_numpy())
        return pd.DataFrame([[parts["cell"].iloc[0], *merged]], columns=["cell", "n", "mean", "squares"])

    rows = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    out = np.zeros((3, len(cols)))
    if cols:
        for row in rows.mapInArrow(_partition_moments, schema).groupBy("cell").applyInPandas(merge, schema).collect():
            out[:, row["cell"]] = row["n"], row["mean"], row["squares"]
    return out


def constant_columns(df: DataFrame, demeaned: Sequence[str], raw: Sequence[str], rel_tol: float = 1e-9) -> list[str]:
    """Demeaned columns whose spread is negligible against the raw column's scale.

    A column is constant when ``stddev_pop(demeaned) <= rel_tol * rms(raw)``
    (or the raw column is all zero).
    """
    n, mean, squares = column_moments(df, [*demeaned, *raw])
    variance = squares / np.maximum(n, 1)
    k = len(demeaned)
    sd, rms = np.sqrt(variance[:k]), np.sqrt(mean[k:] ** 2 + variance[k:])
    constant = (n[:k] == 0) | (n[k:] == 0) | (rms == 0) | (sd <= rel_tol * rms)
    return [c for c, is_constant in zip(demeaned, constant) if is_constant]


def scale_factors(df: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """Sample standard deviation of each column (only finite, positive ones)."""
    n, _, squares = column_moments(df, cols)
    sds = np.sqrt(squares / np.maximum(n - 1, 1))
    return {c: float(sd) for c, sd, rows in zip(cols, sds, n) if rows > 1 and np.isfinite(sd) and sd > 0}


def scale_columns(df: DataFrame, cols: Sequence[str], suffix: str = "") -> DataFrame:
    """Divide each column by its sample std when that is finite and positive (no centring)."""
    sds = scale_factors(df, cols)
    return df.withColumns({f"{c}{suffix}": (F.col(c) / F.lit(sds[c])) if c in sds else F.col(c) for c in cols})


def _partition_r(cols: list[str]):
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = None
        for batch in batches:
            block = batch[cols].to_numpy(dtype=float)
            stacked = block if r is None else np.vstack([r, block])
            r = np.linalg.qr(stacked, mode="r")
        if r is not None:
            k = len(cols)
            if r.shape[0] < k:
                r = np.vstack([r, np.zeros((k - r.shape[0], k))])
            yield pd.DataFrame(r, columns=cols)

    return reduce


def tsqr_r(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """The ``R`` factor of the tall matrix ``df[cols]`` by a tall-skinny QR."""
    cols = list(cols)
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in cols])
    factors = df.select(*[F.col(c).cast("double") for c in cols]).mapInPandas(_partition_r(cols), schema=schema)
    for tasks in (MERGE_TASKS, 1):
        factors = factors.repartition(tasks).mapInPandas(_partition_r(cols), schema=schema)
    found = np.array(factors.collect(), dtype=float).reshape(-1, len(cols))
    return found if found.size else np.zeros((len(cols), len(cols)))


def _rank(r: np.ndarray, idx: list[int], floor: float) -> int:
    if not idx:
        return 0
    s = np.linalg.svd(r[:, idx], compute_uv=False)
    return int((s > floor).sum())


def independent_instruments(
    df: DataFrame, exog: Sequence[str], instruments: Sequence[str], rel_tol: float = 1e-10
) -> list[str]:
    """Left to right, keep an instrument only if it raises the rank of exog plus kept instruments."""
    return raising_rank(tsqr_r(df, [*exog, *instruments]), exog, instruments, rel_tol)


def raising_rank(r: np.ndarray, exog: Sequence[str], instruments: Sequence[str], rel_tol: float = 1e-10) -> list[str]:
    """``independent_instruments`` from the ``R`` factor of ``[exog, instruments]``.

    Singular values are compared with ``rel_tol`` times the largest singular
    value of the whole block.
    """
    smax = np.linalg.svd(r, compute_uv=False).max() if r.size else 0.0
    floor = max(rel_tol * smax, 1e-300)
    kept_idx = list(range(len(exog)))
    base = _rank(r, kept_idx, floor)
    kept = []
    for j, z in enumerate(instruments):
        trial = [*kept_idx, len(exog) + j]
        rank = _rank(r, trial, floor)
        if rank > base:
            kept_idx = trial
            base = rank
            kept.append(z)
    return kept


def _unexplained(m: np.ndarray, k: int, end: int) -> np.ndarray:
    """Cross-products of the first ``k`` columns after regression on the columns from ``k`` up to ``end``."""
    across = m[k:end, :k]
    return m[:k, :k] - across.T @ np.linalg.pinv(m[k:end, k:end]) @ across


def instrument_strength(df: DataFrame, exog: Sequence[str], endog: Sequence[str], instruments: Sequence[str]) -> list[dict]:
    """How well the instruments move each endogenous regressor, alone and apart from the others.

    ``partial_r2`` looks at one regressor alone. ``shea_r2`` and ``cond_f`` take off what the
    instruments say about the other endogenous regressors first, so that they are small when one
    source of variation has to serve two regressors. ``exog`` and ``instruments`` together must be
    independent columns. Statistics that the instruments are too few for are None.
    """
    k, n_z = len(endog), len(instruments)
    m, n_obs = cross_products(df, [*endog, *exog, *instruments], with_count=True)
    total = _unexplained(m, k, k + len(exog))
    left = _unexplained(m, k, len(m))
    moved = total - left
    free = n_obs - len(exog) - n_z
    out = []
    for j, name in enumerate(endog):
        others = [i for i in range(k) if i != j]
        by_others = np.linalg.pinv(moved[np.ix_(others, others)]) @ moved[others, j]
        apart = moved[j, j] - moved[j, others] @ by_others
        own = total[j, j] - total[j, others] @ np.linalg.pinv(total[np.ix_(others, others)]) @ total[others, j]
        r = np.eye(k)[j]
        r[others] = -by_others
        noise = r @ left @ r
        enough = n_z >= k and free > 0 and noise > 0
        out.append(
            {
                "variable": name,
                "partial_r2": float(1 - left[j, j] / total[j, j]) if total[j, j] > 0 else None,
                "shea_r2": float(apart / own) if own > 0 and n_z >= k else None,
                "cond_f": float(r @ moved @ r / (n_z - k + 1) / (noise / free)) if enough else None,
                "n_instruments": n_z,
                "n_obs": n_obs,
            }
        )
    return out
