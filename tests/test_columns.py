"""Column names, coercion and small report helpers, on frames built here."""

from __future__ import annotations

import os
import tempfile

import pytest
from scanpanel.operators import policy
from scanpanel.operators.catalog import write_catalogs
from scanpanel.sources.files import read_csv_table
from scanpanel.sources.tables import STORE_TRAFFIC


def test_csv_ingest_with_sentinels(spark):
    folder = tempfile.mkdtemp(prefix="scanpanel-csv-")
    path = os.path.join(folder, "traffic.csv")
    with open(path, "w", encoding="latin-1") as fh:
        fh.write("store,week,custcoun,row_no\n1,2,NA,0\n1,3,\"1,200\",1\nx,4,5,2\n")
    df = read_csv_table(spark, path, STORE_TRAFFIC, encoding="ISO-8859-1")
    got = [(r["store"], r["week"], r["custcoun"]) for r in df.orderBy("row_no").collect()]
    assert got == [(1, 2, None), (1, 3, 1200.0), (None, 4, 5.0)]


def test_wide_elasticities_and_two_catalog_outputs(spark):
    long = spark.createDataFrame(
        [("A", "A", -1.0), ("A", "B", 2.0), ("B", "B", -3.0)],
        "affected_brand string, shocked_brand string, price_elasticity_pct double",
    )
    wide = policy.elasticity_table(long).collect()
    assert wide[1]["A"] is None and wide[0]["B"] == 2.0
    enriched = spark.createDataFrame(
        [("1", "Alpha", "brand", 1.0, 2.0, 3.0)],
        "upc string, brand string, tnco_key_level string, tar_mean double, nic_mean double, co_mean double",
    )
    folder = tempfile.mkdtemp(prefix="scanpanel-cat-")
    write_catalogs(enriched, os.path.join(folder, "clean"), os.path.join(folder, "enriched"), fmt="parquet")
    assert spark.read.parquet(os.path.join(folder, "clean")).columns == ["upc", "brand"]
    assert spark.read.parquet(os.path.join(folder, "enriched")).count() == 1
