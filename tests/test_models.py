"""Estimators against dense NumPy, conditioning steps on planted columns, mixed-logit laws."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from scanpanel.models.linear import (
    chi2_sf,
    column_moments,
    constant_columns,
    first_stage,
    fit_2sls,
    fit_ols,
    independent_instruments,
)
from scanpanel.operators import layout
from tests.conftest import data_root


@pytest.fixture(scope="module")
def linear_data(spark):
    rng = np.random.default_rng(7)
    n, g = 3000, 40
    store = rng.integers(0, g, n)
    z = rng.normal(size=n)
    u = rng.normal(size=n) + 0.5 * rng.normal(size=g)[store]
    x = 0.8 * z + 0.6 * u + rng.normal(size=n)
    y = -1.5 * x + u
    pdf = pd.DataFrame({"store": store, "x": x, "z": z, "y": y})
    return pdf, spark.createDataFrame(pdf)


def _cluster_meat(scores, store):
    groups = pd.DataFrame(scores).groupby(store).sum().to_numpy()
    return groups.T @ groups


def test_ols_matches_numpy(linear_data):
    pdf, df = linear_data
    x, y, store = pdf[["x"]].to_numpy(), pdf["y"].to_numpy(), pdf["store"].to_numpy()
    b = np.linalg.solve(x.T @ x, x.T @ y)
    e = y - x @ b
    g = len(np.unique(store))
    bread = np.linalg.inv(x.T @ x)
    cov = g / (g - 1) * bread @ _cluster_meat(x * e[:, None], store) @ bread
    fit = fit_ols(df, "y", ["x"])
    assert np.allclose(fit.coef, b, rtol=1e-10)
    assert np.allclose(fit.std_err, np.sqrt(np.diag(cov)), rtol=1e-8)
    assert fit.n_clusters == g


def test_tsls_matches_numpy_and_recovers(linear_data):
    pdf, df = linear_data
    x, z, y, store = pdf[["x"]].to_numpy(), pdf[["z"]].to_numpy(), pdf["y"].to_numpy(), pdf["store"].to_numpy()
    xhat = z @ np.linalg.solve(z.T @ z, z.T @ x)
    b = np.linalg.solve(xhat.T @ xhat, xhat.T @ y)
    e = y - x @ b
    bread = np.linalg.inv(xhat.T @ xhat)
    cov = bread @ _cluster_meat(xhat * e[:, None], store) @ bread
    fit = fit_2sls(df, "y", [], ["x"], ["z"])
    assert np.allclose(fit.coef, b, rtol=1e-10)
    assert np.allclose(fit.std_err, np.sqrt(np.diag(cov)), rtol=1e-8)
    assert abs(fit.coef[0] + 1.5) < 4 * fit.std_err[0]
    ols = fit_ols(df, "y", ["x"])
    same = fit_2sls(df, "y", [], ["x"], ["x"])
    assert np.allclose(same.coef, ols.coef, rtol=1e-10)


def test_first_stage_wald(linear_data):
    pdf, df = linear_data
    fs = first_stage(df, "x", [], ["z"])
    x, z = pdf["x"].to_numpy(), pdf["z"].to_numpy()
    pi = (z @ x) / (z @ z)
    assert math.isclose(fs["coef"]["z"], pi, rel_tol=1e-10)
    assert math.isclose(fs["rsquared"], 1 - ((x - pi * z) ** 2).sum() / (x @ x), rel_tol=1e-9)
    assert fs["wald"] > 100 and fs["wald_p"] < 1e-10


def test_chi2_tail():
    assert math.isclose(chi2_sf(3.841458820694124, 1), 0.05, rel_tol=1e-6)
    assert math.isclose(chi2_sf(18.307038053275146, 10), 0.05, rel_tol=1e-6)


def test_conditioning_drops_planted_columns(spark):
    rng = np.random.default_rng(3)
    n = 500
    a = rng.normal(size=n)
    z1 = rng.normal(size=n)
    z3 = rng.normal(size=n)
    pdf = pd.DataFrame(
        {"a": a, "z1": z1, "z2": 2 * z1 - a, "z3": z3, "c_dm": np.full(n, 1e-18), "c": np.full(n, 4.0)}
    )
    df = spark.createDataFrame(pdf)
    assert independent_instruments(df, ["a"], ["z1", "z2", "z3"]) == ["z1", "z3"]
    assert constant_columns(df, ["c_dm", "z1"], ["c", "z1"]) == ["c_dm"]


def test_row_assembly_matches_reading_down_each_page(spark):
    """Spark line assembly against a pass down every page in pandas, on real word tables."""
    for folder in ("sf0.01", "odd", "sf0.1"):
        path = os.path.join(data_root(), folder, "report_words.parquet")
        words = pd.read_parquet(path).assign(y=lambda w: (w.top + w.bottom) / 2)
        sdf = spark.read.parquet(path)
        cuts = layout.header_cuts(sdf, layout.table_pages(sdf)).toPandas()
        want = {}
        for c in cuts.itertuples(index=False):
            page = words[(words.doc_id == c.doc_id) & (words.page == c.page) & (words.y > c.header_bottom + 1)]
            line, above = 0, -math.inf
            for w in page.sort_values("y").itertuples(index=False):
                line += w.y - above > 4
                above = w.y
                ends = (c.brand_end, c.desc_end, c.tar_end, c.nic_end)
                cell = sum((w.x0 + w.x1) / 2 >= e for e in ends)
                want.setdefault((c.doc_id, c.page, line), [[] for _ in range(5)])[cell].append((w.x0, w.text))
        got = layout.assemble_rows(sdf.orderBy("text"), spark.createDataFrame(cuts)).collect()
        lines = {k: tuple(" ".join(t for _, t in sorted(cell)) for cell in v) for k, v in want.items()}
        assert {(r["doc_id"], r["page"], r["line"]): tuple(r)[3:] for r in got} == lines and len(got) == len(lines), folder


def test_printed_lines_give_whole_brands(spark):
    from scanpanel.plans import lab

    folder = os.path.join(data_root(), "sf0.01")
    brands = {r["brand"] for r in lab.lab_brand_repair(spark, folder).select("brand").distinct().collect()}
    known = {r["brand"] for r in lab.lab_report_extract(spark, folder).select("brand").distinct().collect()}
    assert brands and "NF" not in brands and brands <= known


def test_column_moments_of_uneven_parts(spark):
    """A large mean hides no small spread, and nulls count in no column."""
    values = np.r_[np.full(50, 1e6), np.full(7, 1e6 + 1e-3)]
    rows = [(float(v), None if i % 2 else float(i), None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(5)
    n, mean, squares = column_moments(df, ["a", "b", "c"])
    assert n.tolist() == [57, 29, 0]
    assert np.allclose(mean, [values.mean(), 28, 0])
    assert np.allclose(squares, [((values - values.mean()) ** 2).sum(), 4 * sum((i - 14) ** 2 for i in range(29)), 0], rtol=1e-3)
