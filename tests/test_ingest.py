"""Ingest jobs against an independent SQL statement, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from scanpanel.plans import ingest
from tests.compare import assert_same_rows, duck_frame, spark_frame
from tests.conftest import data_root

CASES = [
    ("movement_ingest", ingest.movement_ingest, ingest.MOVEMENT_INGEST_SQL, ["row_no", "loaded_at"]),
    ("movement_dedupe", ingest.movement_dedupe, ingest.MOVEMENT_DEDUPE_SQL, ["upc", "store", "week"]),
    ("catalog_keep_first", ingest.catalog_keep_first, ingest.CATALOG_KEEP_FIRST_SQL, ["upc"]),
    ("traffic_keep_first", ingest.traffic_keep_first, ingest.TRAFFIC_KEEP_FIRST_SQL, ["store", "week"]),
    ("demo_keep_first", ingest.demo_keep_first, ingest.DEMO_KEEP_FIRST_SQL, ["store"]),
    ("join_key_check", ingest.join_key_check, ingest.JOIN_KEY_CHECK_SQL, ["source", "key"]),
    ("upc_normalize", ingest.upc_normalize, ingest.UPC_NORMALIZE_SQL, ["raw_upc"]),
    ("movement_validity", ingest.movement_validity, ingest.MOVEMENT_VALIDITY_SQL, ["week"]),
    ("upc_pack_size", ingest.upc_pack_size, ingest.UPC_PACK_SIZE_SQL, ["upc"]),
    ("retail_month_index", ingest.retail_month_index, ingest.RETAIL_MONTH_INDEX_SQL, ["week"]),
    ("calendar_month_index", ingest.calendar_month_index, ingest.CALENDAR_MONTH_INDEX_SQL, ["week"]),
    ("sale_flag", ingest.sale_flag, ingest.SALE_FLAG_SQL, ["sale"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, folder, name, job, sql, keys):
    data_dir = os.path.join(data_root(), folder)
    got = spark_frame(job(spark, data_dir))
    want = duck_frame(data_dir, sql)
    assert_same_rows(got, want, keys=keys)
