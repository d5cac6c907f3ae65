"""Streaming movement: arrival order, batch boundaries and restarts do not change the results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from scanpanel.plans import ingest, panel, streams
from scanpanel.sources import tables as t
from scanpanel.streaming.movement import keyed_table, store_week_sales
from tests.compare import assert_same_rows, duck_frame
from tests.conftest import data_root

STORE_WEEKS = (
    "WITH c AS (" + ingest.MOVEMENT_DEDUPE_SQL + ") SELECT store, week, sum(move) AS units, "
    "sum(price * move / CASE WHEN qty > 0 THEN qty ELSE 1 END) AS revenue FROM c "
    "WHERE ok = 1 AND move > 0 AND price > 0 GROUP BY 1, 2"
)


def write_feed(spark, data_dir: str, folder: str, part: int, parts: int, backwards: bool) -> None:
    """Add one time slice of the feed, by arrival, to the source folder."""
    rows = t.read_movement(spark, data_dir)
    low, high = rows.select(F.min("loaded_at").cast("double"), F.max("loaded_at").cast("double")).first()
    place = F.floor((F.col("loaded_at").cast("double") - low) / (high - low + 1) * parts)
    part = parts - 1 - part if backwards else part
    rows.where(place == part).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("data,backwards", [("odd", False), ("sf0.001", True)])
def test_results_after_restarts(spark, tmp_path, data, backwards):
    data_dir = os.path.join(data_root(), data)
    source, folder = str(tmp_path / "feed"), str(tmp_path / "tables")
    for part in range(4):
        write_feed(spark, data_dir, source, part, 4, backwards)
        if part % 2:  # a new query goes on from the progress of the one before
            log = streams.run_arrivals(spark, f"{source}/*.parquet", folder, max_files=1)
            sales = streams.run_sales_changes(spark, f"{source}/*.parquet", folder, max_files=1)
    streams.run_sales_changes(spark, f"{source}/*.parquet", folder)
    current = duck_frame(data_dir, ingest.MOVEMENT_DEDUPE_SQL)
    assert_same_rows(keyed_table(spark, log).toPandas(), current, keys=["upc", "store", "week"])
    assert_same_rows(store_week_sales(spark, sales).toPandas(), duck_frame(data_dir, STORE_WEEKS), keys=["store", "week"])

    once = str(tmp_path / "once")
    os.makedirs(once)
    ingest.movement_dedupe(spark, data_dir).write.parquet(f"{once}/movement.parquet")
    t.read_catalog(spark, data_dir).write.parquet(f"{once}/upc_catalog.parquet")
    for name in ("store_traffic", "store_demo"):
        os.symlink(os.path.join(data_dir, f"{name}.parquet"), f"{once}/{name}.parquet")
    live = streams.live_panel(spark, sales, t.read_catalog(spark, data_dir))
    assert_same_rows(live.toPandas(), panel.panel_build_upc(spark, once).toPandas(), keys=["store", "month_idx", "prod_id"])


def test_registered_jobs_agree_with_sql(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    assert_same_rows(streams.movement_upsert(spark, data_dir).toPandas(), duck_frame(data_dir, ingest.MOVEMENT_DEDUPE_SQL), keys=["upc", "store", "week"])
    assert_same_rows(streams.stream_store_week_sales(spark, data_dir).toPandas(), duck_frame(data_dir, STORE_WEEKS), keys=["store", "week"])
    assert streams.panel_live_refresh(spark, data_dir).count() > 0
