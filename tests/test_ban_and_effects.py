"""Equilibrium prices against their conditions, and absorbed effects against dense least squares, on made-up panels."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from scanpanel.models.effects import absorb_effects
from scanpanel.models.pricing import ban_equilibrium
from scanpanel.plans import ban
from scanpanel.plans.estimation import fit_with_product_effects
from tests.conftest import data_root

ALPHA = -1.7


def made_up_markets(seed: int = 1) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    rows = []
    for market in range(60):
        n = int(rng.integers(1, 12))
        weight = np.exp(rng.normal(0, 2, n) + (6 if market % 10 == 0 else 0))  # some with hardly any outside share
        share = weight / (1 + weight.sum())
        for k in range(n):
            banned = bool(market % 3 and rng.random() < 0.4) or market == 1
            rows.append((market // 5, market % 5, f"p{k}", f"f{k % 4}" if k % 5 else None, rng.uniform(1, 4), share[k], np.log(weight[k]), banned))
    return pd.DataFrame(rows, columns=["store", "month_idx", "prod_id", "firm", "price", "share", "delta", "banned"])


def check_equilibrium(got: pd.DataFrame, alpha: float) -> None:
    for _, m in got.groupby(["store", "month_idx"]):
        firm = m["firm"].fillna("")
        owned, owned_ban = (m[c].groupby(firm).transform("sum") for c in ("share", "share_ban"))
        assert np.allclose(m["markup"], 1 / (-alpha * (1 - owned)), rtol=1e-9)
        assert np.allclose(m["cost"], m["price"] - m["markup"], rtol=1e-9, atol=1e-9)
        stays = ~m["banned"]
        assert (m.loc[~stays, "share_ban"] == 0).all() and m.loc[~stays, "price_ban"].isna().all()
        e = np.exp(m["delta"] + alpha * (m["price_ban"] - m["price"]))[stays]
        assert np.allclose(m.loc[stays, "share_ban"], e / (1 + e.sum()), rtol=1e-9, atol=1e-12)
        assert np.allclose(m.loc[stays, "price_ban"], (m["cost"] + 1 / (-alpha * (1 - owned_ban)))[stays], rtol=0, atol=1e-9)
        if stays.all():
            assert np.allclose(m["price_ban"], m["price"], atol=1e-9) and np.allclose(m["share_ban"], m["share"], atol=1e-9)


def test_prices_meet_the_conditions_of_every_market(spark):
    rows = made_up_markets()
    got = ban_equilibrium(spark.createDataFrame(rows), ALPHA).toPandas()
    assert len(got) == len(rows)
    check_equilibrium(got, ALPHA)


def test_flavour_ban_on_the_panel(spark):
    folder = os.path.join(data_root(), "sf0.001")
    rows = ban.repriced_rows(spark, folder, -2.0).toPandas()
    check_equilibrium(rows, -2.0)
    assert len(ban.flavor_ban_repricing(spark, folder).columns) == 10
    stores = ban.flavor_ban_welfare(spark, folder).toPandas().set_index("store")
    assert set(stores.index) == set(rows["store"]) and stores["n_months"].sum() == len(rows[["store", "month_idx"]].drop_duplicates())
    changes = stores[["surplus_change", "packs_change", "profit_change"]]
    flavoured = rows.groupby("store")["banned"].any().reindex(changes.index)
    assert (changes[flavoured]["surplus_change"] < 0).all()
    assert np.allclose(changes[~flavoured], 0, atol=1e-4)


def two_way_panel() -> pd.DataFrame:
    rng = np.random.default_rng(2)
    cells = [(s, m, p) for s in range(5) for m in range(4) for p in range(15) if rng.random() < 0.4] + [(9, 9, 77)]
    rows = pd.DataFrame(cells, columns=["store", "month_idx", "prod_id"])
    rows["price"] = rng.normal(3, 1, len(rows)) + rows["prod_id"] % 3
    rows["log_s"] = -1.3 * rows["price"] + rows["prod_id"] * 0.2 + rows["store"] + rng.normal(0, 0.3, len(rows))
    return rows.astype({"prod_id": str})


def test_effects_match_dense_least_squares(spark):
    rows = two_way_panel()
    got = absorb_effects(spark.createDataFrame(rows), ["log_s", "price"], ["store", "month_idx"], "prod_id").toPandas()
    got = got.sort_values(["store", "month_idx", "prod_id"], ignore_index=True)
    market = got["store"].astype(str) + "/" + got["month_idx"].astype(str)
    dummies = np.hstack([pd.get_dummies(market).to_numpy(float), pd.get_dummies(got["prod_id"]).to_numpy(float)])
    for c in ("log_s", "price"):
        rest = got[c] - dummies @ np.linalg.lstsq(dummies, got[c], rcond=None)[0]
        assert np.allclose(got[f"{c}_rest"], rest, atol=1e-9)


def test_fit_ignores_constants_of_markets_and_products(spark):
    rows = two_way_panel()
    fit = fit_with_product_effects(spark.createDataFrame(rows)).first()
    shifted = rows.assign(price=rows["price"] + 5.0 * (rows["prod_id"] == "3") + rows["store"], log_s=rows["log_s"] - 2.0 * rows["month_idx"] * rows["store"])
    again = fit_with_product_effects(spark.createDataFrame(shifted)).first()
    assert abs(fit["coef"] + 1.3) < 0.15 and np.allclose([fit["coef"], fit["std_err"]], [again["coef"], again["std_err"]], rtol=1e-7)
    assert (fit["n_obs"], fit["n_clusters"], fit["n_products"]) == (len(rows), rows["store"].nunique(), rows["prod_id"].nunique())
    flat = rows.assign(price=rows["prod_id"].astype(float) + rows["store"])
    none = fit_with_product_effects(spark.createDataFrame(flat)).first()
    assert none["coef"] is None and none["p_value"] is None and none["n_obs"] == len(rows)
