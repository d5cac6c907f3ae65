"""Movement reports against an independent SQL statement; the price sketch against exact ranks."""

from __future__ import annotations

import os

import numpy as np
import pytest

from scanpanel.plans import retail
from tests.compare import assert_same_rows, duck_frame, spark_frame
from tests.conftest import data_root

CASES = [
    ("approx_distinct_upcs", retail.approx_distinct_upcs, retail.APPROX_DISTINCT_UPCS_SQL, ["store", "month_idx"]),
    ("top_upcs_by_store", retail.top_upcs_by_store, retail.TOP_UPCS_BY_STORE_SQL, ["store", "rank"]),
    ("promo_lift", retail.promo_lift, retail.PROMO_LIFT_SQL, ["upc"]),
    ("price_cut_spells", retail.price_cut_spells, retail.PRICE_CUT_SPELLS_SQL, ["upc", "store", "first_week"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, folder, name, job, sql, keys):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(spark_frame(job(spark, data_dir)), duck_frame(data_dir, sql), keys=keys)


def test_price_quantiles_within_rank_error(spark):
    data_dir = os.path.join(data_root(), "odd")
    got = spark_frame(retail.approx_price_quantiles(spark, data_dir))
    pad = "lpad(coalesce(regexp_extract(upc, '([0-9]+)', 1), ''), CAST(greatest(length(coalesce(regexp_extract(upc, '([0-9]+)', 1), '')), 11) AS INTEGER), '0')"
    sql = f"""
    WITH v AS (SELECT {pad} AS upc, week, CASE WHEN qty > 0 THEN price / qty ELSE price END AS up
               FROM movement WHERE ok = 1 AND move > 0 AND price > 0),
    b AS (SELECT min(week) AS w0 FROM v)
    SELECT substr(upc, 1, 5) AS manufacturer, (week - w0) // 4 + 1 AS month_idx, list(up) AS prices
    FROM v, b GROUP BY 1, 2
    """
    exact = duck_frame(data_dir, sql).set_index(["manufacturer", "month_idx"])
    assert len(exact) == len(got)
    for rec in got.itertuples(index=False):
        prices = np.sort(np.asarray(exact.loc[(rec.manufacturer, rec.month_idx), "prices"], dtype=float))
        n = len(prices)
        for value, p in ((rec.p50, 0.5), (rec.p90, 0.9)):
            lo = np.searchsorted(prices, value, side="left") + 1
            hi = np.searchsorted(prices, value, side="right")
            assert value in prices
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1
