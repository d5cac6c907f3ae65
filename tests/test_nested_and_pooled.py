"""Nested and pooled demand fits against dense least squares, and the tax that equals a flavour ban."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from scanpanel.plans import ban, estimation, lab, nested, panel, study
from tests.conftest import data_root

KEYS = ["store", "month_idx", "prod_id"]


@pytest.fixture(scope="module")
def firm_rows(spark):
    """The nested fit's rows without market means, put together in pandas from the jobs of its parts."""
    folder = os.path.join(data_root(), "sf0.01")
    rows = panel.estimation_rows(spark, folder).select(*KEYS, "log_s", "price", *panel.CHARS).toPandas()
    parts = [panel.within_nest_share, panel.hausman_instrument_firm, panel.rival_instruments_firm, panel.nest_instruments]
    for job in parts:
        rows = rows.merge(job(spark, folder).drop("nest", "nest_share", "level").toPandas(), on=KEYS, validate="1:1")
    codes = pd.read_parquet(os.path.join(folder, "upc_catalog.parquet"), columns=["row_no", "upc"])
    words = lab.catalog_text_features(spark, folder).toPandas().merge(codes, on="row_no").sort_values("row_no")
    words["prod_id"] = words["upc"].str.extract("([0-9]+)", expand=False).str.lstrip("0")
    words = words.drop_duplicates("prod_id")[["prod_id", *nested.TEXT_FLAGS]]
    rows = rows.merge(words, on="prod_id", how="left").fillna(dict.fromkeys(nested.TEXT_FLAGS, 0))
    values = rows.drop(columns=KEYS).astype(float)
    values -= values.groupby([rows["store"], rows["month_idx"]]).transform("mean")
    return folder, values.assign(store=rows["store"]).dropna()


def project(onto: np.ndarray, v: np.ndarray) -> np.ndarray:
    return onto @ np.linalg.lstsq(onto, v, rcond=1e-10)[0]


def independent(rows: pd.DataFrame, names: list[str]) -> list[str]:
    kept: list[str] = []
    for c in names:
        if np.linalg.matrix_rank(rows[[*kept, c]].to_numpy(), tol=1e-6) > len(kept):
            kept.append(c)
    return kept


def test_nested_fit_with_firm_instruments(spark, firm_rows):
    folder, rows = firm_rows
    flags = independent(rows, estimation.MODEL_FLAGS)
    x = rows[[*nested.ENDOGENOUS, *flags]].to_numpy()
    y = rows["log_s"].to_numpy()
    xhat = project(rows[[*flags, *nested.INSTRUMENTS]].to_numpy(), x)
    coef = np.linalg.solve(xhat.T @ x, xhat.T @ y)
    e = y - x @ coef
    scores = pd.DataFrame(xhat * e[:, None]).groupby(rows["store"].to_numpy()).sum().to_numpy()
    bread = np.linalg.inv(xhat.T @ xhat)
    cov = bread @ scores.T @ scores @ bread
    got = nested.nested_firm_fit(spark, folder).toPandas().set_index("variable")
    assert list(got.index) == [*nested.ENDOGENOUS, *estimation.MODEL_FLAGS]
    fitted = got.loc[[*nested.ENDOGENOUS, *flags]]
    assert np.allclose(fitted["coef"], coef, rtol=1e-6, atol=1e-9)
    assert np.allclose(fitted["std_err"], np.sqrt(np.diag(cov)), rtol=1e-5)
    assert np.allclose(got["r2"], 1 - e @ e / (y @ y), rtol=1e-7)
    assert np.allclose(got["wald"], coef @ np.linalg.solve(cov, coef), rtol=1e-4)
    assert (got["n_obs"] == len(rows)).all() and (got["n_clusters"] == rows["store"].nunique()).all()
    assert got.drop(index=fitted.index)["coef"].isna().all()


def test_strength_of_firm_instruments(spark, firm_rows):
    folder, rows = firm_rows
    flags = independent(rows, estimation.MODEL_FLAGS)
    f = rows[flags].to_numpy()
    both = rows[[*flags, *nested.INSTRUMENTS]].to_numpy()
    q = len(independent(rows, [*flags, *nested.INSTRUMENTS]))
    got = nested.nested_instrument_strength(spark, folder).toPandas().set_index("variable")
    x = rows[[*nested.ENDOGENOUS, *flags]].to_numpy()
    fitted = project(both, x)
    for j, name in enumerate(nested.ENDOGENOUS):
        v, w = x[:, j], x[:, 1 - j]

        def rss(v, onto):
            return ((v - project(onto, v)) ** 2).sum()

        second = np.column_stack([w, f])
        second_hat = project(both, second)
        r = v - w * np.linalg.solve(second_hat.T @ second, second_hat.T @ v)[0]
        free = q - len(flags)
        row = got.loc[name]
        assert row["n_instruments"] == free and row["n_obs"] == len(rows)
        assert np.isclose(row["partial_r2"], 1 - rss(v, both) / rss(v, f), rtol=1e-6)
        shea = np.linalg.inv(x.T @ x)[j, j] / np.linalg.inv(fitted.T @ fitted)[j, j]
        assert np.isclose(row["shea_r2"], shea, rtol=1e-6)
        cond = (rss(r, f) - rss(r, both)) / (free - 1) / (rss(r, both) / (len(rows) - q))
        assert np.isclose(row["cond_f"], cond, rtol=1e-5)


def test_too_few_instruments_give_nulls(spark):
    rng = np.random.default_rng(5)
    rows = pd.DataFrame(rng.normal(size=(60, 4)), columns=["log_s", "price", "ln_s_within", "z"])
    rows["store"] = np.arange(60) % 6
    got = nested.fit_table(spark, spark.createDataFrame(rows), [], ["z"], ["value"]).toPandas()
    assert got["coef"].isna().all() and (got["n_obs"] == 60).all()


def planted_nests(price: float, nesting: float) -> pd.DataFrame:
    """Made-up markets in which the nested logit holds with given coefficients, prices reacting to demand."""
    rng = np.random.default_rng(3)
    cost = rng.normal(2, 0.6, (30, 12))
    out = []
    for store in range(30):
        for month in range(12):
            n = int(rng.integers(4, 12))
            prods = rng.choice(30, n, replace=False)
            flag = (prods % 4 == 0).astype(float)
            shock = rng.normal(0, 0.3, n)
            p = cost[prods, month] + 0.3 * shock + rng.normal(0, 0.05, n)
            generic = prods % 3 == 0
            v = np.exp((price * p + 0.5 * flag + shock) / (1 - nesting))
            inclusive = {g: v[generic == g].sum() for g in (False, True)}
            total = 1 + sum(d ** (1 - nesting) for d in inclusive.values() if d)
            s = [vi / inclusive[g] ** nesting / total for vi, g in zip(v, generic)]
            for k in range(n):
                out.append((store, month, f"p{prods[k]}", p[k], f"b{prods[k] % 7}", "generic" if generic[k] else "branded", s[k], np.log(s[k] * total), flag[k]))
    return pd.DataFrame(out, columns=[*KEYS, "price", "brand", "nest", "s", "log_s", "flavored"])


def test_pooled_fits_find_planted_coefficients(spark):
    rows = spark.createDataFrame(planted_nests(-1.5, 0.4))
    got = study.fit_both_logits(rows, ["flavored"]).toPandas().set_index(["model", "rival_instruments"])
    assert len(got) == 4 and got["n_obs"].nunique() == 1
    for rivals in (False, True):
        fit = got.loc[("nested", rivals)]
        assert abs(fit["price_coef"] + 1.5) < 0.15 and abs(fit["nesting_coef"] - 0.4) < 0.08
        assert np.isnan(got.loc[("simple", rivals), "nesting_coef"])
    assert got.loc[("simple", False), "n_instruments"] == 1
    assert got.loc[("simple", True), "n_instruments"] > 1


def test_pooled_fit_runs_on_tables(spark):
    got = study.pooled_demand_fit(spark, os.path.join(data_root(), "sf0.01")).toPandas()
    assert len(got) == 4 and got["price_coef"].notna().all() and (got["n_obs"] > 0).all()


def test_wide_elasticities_are_written(spark, monkeypatch):
    written = {}
    keep = panel.write_table
    monkeypatch.setattr(panel, "write_table", lambda df, path, fmt: (written.update({os.path.basename(path): path}), keep(df, path, fmt)))
    lists = panel.elasticity_matrix(spark, os.path.join(data_root(), "sf0.001")).toPandas()
    for value in ("price_elasticity_pct", "flavored_semi_delta"):
        wide = spark.read.option("header", True).csv(written[value]).toPandas().set_index("affected_brand")
        assert list(wide.columns) == list(lists["shocked_brands"].iloc[0])
        row = lists.iloc[0]
        assert np.allclose(wide.loc[row["affected_brand"]].astype(float), np.array(row[value], dtype=float), equal_nan=True)


def market_rows(banned_share: float) -> pd.DataFrame:
    rng = np.random.default_rng(4)
    rows = pd.DataFrame({"store": np.repeat(np.arange(8), 30), "month_idx": np.tile(np.repeat(np.arange(5), 6), 8)})
    rows["weight"] = np.exp(rng.normal(-1, 2, len(rows)))
    rows["banned"] = rng.random(len(rows)) < banned_share
    rows["market_size_month"] = 100.0 * (1 + rows["month_idx"])
    return rows


def test_tax_cuts_sales_as_much_as_the_ban(spark):
    rows = market_rows(0.4)
    got = ban.tax_per_store(spark.createDataFrame(rows), -2.0).toPandas().set_index("store").sort_index()
    assert got["tax"].nunique() == 1 and got["tax"].iloc[0] > 0
    assert np.isclose(got["packs_tax"].sum(), got["packs_ban"].sum(), rtol=1e-12)
    rows["taxed"] = rows["weight"] * np.exp(-2.0 * got["tax"].iloc[0])
    rows["left"] = rows["weight"].where(~rows["banned"], 0)
    m = rows.groupby(["store", "month_idx"]).agg(size=("market_size_month", "first"), w=("weight", "sum"), t=("taxed", "sum"), left=("left", "sum"))
    for name, after in (("tax", m["t"]), ("ban", m["left"])):
        assert np.allclose(got[f"packs_{name}"], (m["size"] * after / (1 + after)).groupby("store").sum())
        assert np.allclose(got[f"surplus_{name}"], (m["size"] * np.log((1 + after) / (1 + m["w"])) / 2).groupby("store").sum())
    assert np.allclose(got["revenue"], got["tax"] * got["packs_tax"])


def test_tax_without_and_with_only_banned_products(spark):
    free = ban.tax_per_store(spark.createDataFrame(market_rows(-1.0)), -2.0).toPandas()
    assert (free["tax"] == 0).all() and np.allclose(free["surplus_tax"], 0)
    none_left = ban.tax_per_store(spark.createDataFrame(market_rows(2.0)), -2.0).toPandas()
    assert none_left[["tax", "packs_tax", "surplus_tax", "revenue"]].isna().all(axis=None)
    assert (none_left["packs_ban"] == 0).all() and (none_left["surplus_ban"] < 0).all()
