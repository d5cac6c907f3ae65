"""Jobs without a SQL statement, checked by brute force in pandas or by their laws."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from scanpanel.plans import estimation, lab, panel, study
from scanpanel.sources.tables import CATALOG_FLAGS
from tests.conftest import data_root


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.01")


def _first_catalog(data_dir: str) -> pd.DataFrame:
    cat = pd.read_parquet(os.path.join(data_dir, "upc_catalog.parquet"))
    digits = cat["upc"].astype("string").str.extract(r"([0-9]+)", expand=False).fillna("")
    cat["upc"] = digits.str.zfill(11)
    return cat.sort_values("row_no").drop_duplicates("upc", keep="first")


def test_product_owner_and_nest_keys(spark, data_dir):
    first = _first_catalog(data_dir)
    brands = lab.branded_catalog(spark, data_dir).select("upc", "brand").toPandas()
    df = first.merge(brands, on="upc", how="left")

    def flag(c):
        return df[c].fillna(0) > 0

    blank = df["brand"].fillna("").str.strip() == ""
    ptype = np.where(flag("cigar"), "cigar", np.where(flag("snuff"), "snuff", np.where(flag("loose_tobacco"), "loose_tobacco", "cigarette")))
    norm = df["upc"].str.lstrip("0")
    pid = np.where(
        (ptype == "cigarette") & ~blank, norm,
        np.where((ptype == "cigarette") & blank & flag("generic_hardcoded"), "generic",
                 np.where(ptype != "cigarette", ptype, "unbranded")),
    )
    want_keys = pd.DataFrame({"upc": df["upc"], "prod_type": ptype, "prod_id": pid})
    got_keys = lab.product_keys_pooled(spark, data_dir).toPandas()
    merged = got_keys.merge(want_keys, on="upc", suffixes=("", "_w"))
    assert len(merged) == len(got_keys)
    assert (merged["prod_type"] == merged["prod_type_w"]).all()
    assert (merged["prod_id"] == merged["prod_id_w"]).all()
    assert (merged["prod_key"] == merged["prod_type"] + "|" + merged["prod_id"]).all()

    generic = blank | flag("generic_hardcoded") | flag("generic_automated") | flag("value")
    firm = np.where(~generic, df["brand"].fillna("").str.strip().str.lower(), np.where(norm.str.len() >= 5, norm.str[:5], "unk"))
    got_firm = lab.firm_ids(spark, data_dir).toPandas().merge(pd.DataFrame({"upc": df["upc"], "w": firm}), on="upc")
    assert (got_firm["firm_id"] == got_firm["w"]).all()

    key = df["brand"].fillna("").str.strip().str.lower()
    key = np.where((key == "") | flag("generic_hardcoded"), "generic", key)
    got_nest = lab.brand_nest_keys(spark, data_dir).toPandas().merge(pd.DataFrame({"upc": df["upc"], "w": key}), on="upc")
    assert (got_nest["brand_key"] == got_nest["w"]).all()
    assert ((got_nest["nest"] == "generic") == (got_nest["brand_key"] == "generic")).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_review_list(spark, folder):
    data_dir = os.path.join(data_root(), folder)

    def padded(codes: pd.Series) -> pd.Series:
        return codes.astype("string").str.extract(r"([0-9]+)", expand=False).fillna("").str.zfill(11)

    sales = pd.read_parquet(os.path.join(data_dir, "movement.parquet"))
    sales = sales[(sales["ok"] == 1) & (sales["move"] > 0) & (sales["price"] > 0)]
    revenue = (sales["price"] * sales["move"] / sales["qty"].replace(0, 1).fillna(1)).groupby(padded(sales["upc"])).sum()
    every = pd.read_parquet(os.path.join(data_dir, "upc_catalog.parquet"))
    every["upc"] = padded(every["upc"])
    kinds = every[["upc", "descrip", *CATALOG_FLAGS]].drop_duplicates().groupby("upc").size()
    brand = lab.branded_catalog(spark, data_dir).select("upc", "brand").toPandas().set_index("upc")["brand"]
    first = every.sort_values("row_no").drop_duplicates("upc").set_index("upc")
    want = {}
    for upc in revenue.index:
        if upc not in first.index:
            want[upc] = ["no_record"]
            continue
        r = first.loc[upc]
        typed = any(r[c] > 0 for c in ("generic_hardcoded", "cigar", "snuff", "loose_tobacco") if pd.notna(r[c]))
        menthol = "MENTHOL" in (r["descrip"] or "").upper()
        found = ["no_label"] * (not brand[upc] and not typed)
        found += ["flavor"] * bool(pd.isna(r["flavored"]) or (r["flavored"] == 0 and menthol))
        found += ["conflict"] * bool(kinds[upc] > 1)
        if found:
            want[upc] = found
    got = lab.catalog_review_list(spark, data_dir).toPandas().set_index("upc")
    assert {u: list(p) for u, p in got["problems"].items()} == want
    assert np.allclose(got["revenue"], revenue[got.index])


def test_match_audit_from_enriched(spark, data_dir):
    enriched = lab.catalog_enrich(spark, data_dir).toPandas()
    audit = lab.catalog_match_audit(spark, data_dir).toPandas().iloc[0]
    clear = ~enriched["brand"].fillna("").str.strip().str.upper().isin(["", "NA", "N/A", "UNK", "UNKNOWN"])
    d = enriched["descrip"].fillna("").str.strip()
    u = enriched["upc"].fillna("").str.strip()
    assert audit["n_rows"] == len(enriched)
    assert audit["n_descriptions"] == d.nunique()
    assert audit["n_upcs"] == u.nunique()
    assert audit["rows_with_brand"] == clear.sum()
    assert np.isclose(audit["descrip_share"], clear.groupby(d).any().mean())
    assert np.isclose(audit["upc_share"], clear.groupby(u).any().mean())
    assert audit["matched_rows"] == (enriched["tnco_key_level"] != "none").sum()


def test_demeaned_fits_match_numpy(spark, data_dir):
    design = panel.estimation_design(spark, data_dir).select("store", "log_s_dm", "price_dm", "z_haus_dm").toPandas()
    y, x, z, g = (design[c].to_numpy() for c in ("log_s_dm", "price_dm", "z_haus_dm", "store"))
    n_clusters = len(np.unique(g))
    b_ols = (x @ y) / (x @ x)
    e = y - b_ols * x
    u = pd.Series(x * e).groupby(g).sum().to_numpy()
    se_ols = np.sqrt(n_clusters / (n_clusters - 1) * (u @ u) / (x @ x) ** 2)
    ols = estimation.ols_clustered(spark, data_dir).toPandas().iloc[0]
    assert np.isclose(ols["coef"], b_ols, rtol=1e-9) and np.isclose(ols["std_err"], se_ols, rtol=1e-7)
    xhat = z * (z @ x) / (z @ z)
    b_iv = (xhat @ y) / (xhat @ xhat)
    u = pd.Series(xhat * (y - b_iv * x)).groupby(g).sum().to_numpy()
    se_iv = np.sqrt((u @ u) / (xhat @ xhat) ** 2)
    iv = estimation.tsls_clustered(spark, data_dir).toPandas().iloc[0]
    assert np.isclose(iv["coef"], b_iv, rtol=1e-9) and np.isclose(iv["std_err"], se_iv, rtol=1e-7)
    assert iv["n_obs"] == len(design) and iv["n_clusters"] == n_clusters
    pi = (z @ x) / (z @ z)
    v = x - pi * z
    w = pd.Series(z * v).groupby(g).sum().to_numpy()
    var = n_clusters / (n_clusters - 1) * (w @ w) / (z @ z) ** 2
    fs = estimation.first_stage_diagnostics(spark, data_dir).toPandas().iloc[0]
    assert np.isclose(fs["pi"], pi, rtol=1e-9)
    assert np.isclose(fs["rsquared"], 1 - (v @ v) / (x @ x), rtol=1e-9)
    assert np.isclose(fs["wald"], pi**2 / var, rtol=1e-7)


def test_pooled_panel_laws(spark, data_dir):
    pooled = study.panel_build_pooled(spark, data_dir).toPandas()
    per_market = pooled.groupby(["store", "month_idx"])
    assert (per_market.size() >= 3).all()
    assert (per_market.size() == per_market["n_products"].first()).all()
    assert per_market["prod_mkt_share"].sum().max() <= 2 / 3 + 1e-12
    assert not pooled.duplicated(["store", "month_idx", "prod_key"]).any()
    generic = pooled[pooled["prod_id"] == "generic"]
    assert (generic["prod_type"] == "cigarette").all()


def test_bootstrap_and_study_report(spark, data_dir):
    boot = study.elasticity_bootstrap(spark, data_dir, replications=199).toPandas()
    coef = boot[boot["quantity"] == "price_coefficient"].iloc[0]
    assert coef["ci_low"] <= coef["estimate"] <= coef["ci_high"]
    pairs = boot[boot["quantity"] == "price_elasticity"]
    assert (pairs["ci_low"] <= pairs["ci_high"]).all()
    report = study.demand_study_end_to_end(spark, data_dir).toPandas().set_index("stage")
    for stage in ["lab_table", "catalog_enriched", "sales", "panel", "logit_fit", "brand_elasticities", "flavor_policy"]:
        assert report.loc[stage, "rows"] > 0
    written = spark.read.parquet(report.loc["panel", "output"])
    assert written.count() == report.loc["panel", "rows"]
