"""Panel, instrument, share and report jobs against an independent SQL statement."""

from __future__ import annotations

import os

import pytest

from scanpanel.operators.panel import CARRIED_FLAGS, build_upc_panel
from scanpanel.plans import panel as p
from tests.compare import assert_same_rows, duck_frame, spark_frame
from tests.conftest import data_root

K = ["store", "month_idx", "prod_id"]

CASES = [
    ("sales_merge", p.sales_merge, p.SALES_MERGE_SQL, None),
    ("panel_build_upc", p.panel_build_upc, p.PANEL_BUILD_UPC_SQL, K),
    ("thin_market_filter", p.thin_market_filter, p.THIN_MARKET_FILTER_SQL, K),
    ("logit_inversion", p.logit_inversion, p.LOGIT_INVERSION_SQL, K),
    ("within_nest_share", p.within_nest_share, p.WITHIN_NEST_SHARE_SQL, K),
    ("hausman_instrument_brand", p.hausman_instrument_brand, p.HAUSMAN_INSTRUMENT_BRAND_SQL, K),
    ("hausman_instrument_firm", p.hausman_instrument_firm, p.HAUSMAN_INSTRUMENT_FIRM_SQL, K),
    ("rival_instruments_brand", p.rival_instruments_brand, p.RIVAL_INSTRUMENTS_BRAND_SQL, K),
    ("rival_instruments_firm", p.rival_instruments_firm, p.RIVAL_INSTRUMENTS_FIRM_SQL, K),
    ("nest_instruments", p.nest_instruments, p.NEST_INSTRUMENTS_SQL, K),
    ("market_demean", p.market_demean, p.MARKET_DEMEAN_SQL, K),
    ("nested_diagnostic", p.nested_diagnostic, p.NESTED_DIAGNOSTIC_SQL, None),
    ("logit_counterfactual_shares", p.logit_counterfactual_shares, p.LOGIT_COUNTERFACTUAL_SHARES_SQL, K),
    ("attribute_removal_shares", p.attribute_removal_shares, p.ATTRIBUTE_REMOVAL_SHARES_SQL, K),
    ("product_ban_shares", p.product_ban_shares, p.PRODUCT_BAN_SHARES_SQL, K),
    ("outside_share_summary", p.outside_share_summary, p.OUTSIDE_SHARE_SUMMARY_SQL, None),
    ("panel_diagnostics", p.panel_diagnostics, p.PANEL_DIAGNOSTICS_SQL, None),
    ("summary_statistics", p.summary_statistics, p.SUMMARY_STATISTICS_SQL, ["variable"]),
    ("brand_summary", p.brand_summary, p.BRAND_SUMMARY_SQL, ["brand"]),
    ("attribute_coverage", p.attribute_coverage, p.ATTRIBUTE_COVERAGE_SQL, ["brand"]),
    ("attribute_variation", p.attribute_variation, p.ATTRIBUTE_VARIATION_SQL, None),
    ("brand_frequency", p.brand_frequency, p.BRAND_FREQUENCY_SQL, ["brand"]),
    ("label_coverage", p.label_coverage, p.LABEL_COVERAGE_SQL, None),
    ("price_dispersion", p.price_dispersion, p.PRICE_DISPERSION_SQL, ["prod_id", "month_idx"]),
    ("store_price_index", p.store_price_index, p.STORE_PRICE_INDEX_SQL, ["store", "month_idx"]),
    ("traffic_conversion", p.traffic_conversion, p.TRAFFIC_CONVERSION_SQL, ["store", "week"]),
    ("brand_elasticities", p.brand_elasticities, p.BRAND_ELASTICITIES_SQL, ["affected_brand", "shocked_brand"]),
    ("flavor_policy_scenarios", p.flavor_policy_scenarios, p.FLAVOR_POLICY_SCENARIOS_SQL, ["brand"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, folder, name, job, sql, keys):
    data_dir = os.path.join(data_root(), folder)
    got = spark_frame(job(spark, data_dir))
    want = duck_frame(data_dir, sql)
    assert_same_rows(got, want, keys=keys, rel=1e-7, abs_=1e-9)


def test_panel_is_built_in_one_hash_aggregation(spark, capsys):
    columns = "upc string, store int, week int, move double, price double, qty double, descrip string, size_carton_pack string"
    flags = ", ".join(f"{c} int" for c in CARRIED_FLAGS)
    rows = [
        ("00000000012", 1, 1, 3.0, 2.0, 1.0, "A", "PACK", None, 1, 0, 0, 0, 1, 7),
        ("000000000012", 1, 2, 1.0, 20.0, 1.0, "A CARTON", "PACK", 1, 0, 0, 0, 0, 1, 9),
        ("00000000034", 2, 2, 4.0, 2.0, 1.0, "B", None, 0, 0, 1, 0, 0, 1, 8),
    ]
    built = build_upc_panel(spark.createDataFrame(rows, f"{columns}, {flags}, catalog_row_no long"))
    built.explain()
    assert "SortAggregate" not in capsys.readouterr().out
    found = built.select("prod_id", "total_packs", "market_size_month", "premium", "value").collect()
    assert sorted(map(tuple, found)) == [("12", 13.0, 19.5, None, 1), ("34", 4.0, 19.5, 0, 0)]
