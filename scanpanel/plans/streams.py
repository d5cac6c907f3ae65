"""Streaming jobs over the movement feed, run to completion on the files present."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanpanel.operators.merge import merge_sales
from scanpanel.operators.panel import PANEL_COLUMNS, build_upc_panel
from scanpanel.plans.common import cut_lineage, run_folder
from scanpanel.sources import tables as t
from scanpanel.streaming import movement


def run_arrivals(spark: SparkSession, source_glob: str, folder: str, max_files: int | None = None) -> str:
    """Log every available movement row, then stop; a later run goes on from there. Returns the log."""
    rows = movement.arrivals(movement.movement_stream(spark, source_glob, max_files))
    movement.append_available(rows, f"{folder}/arrivals", f"{folder}/arrivals_progress").awaitTermination()
    return f"{folder}/arrivals"


def run_sales_changes(spark: SparkSession, source_glob: str, folder: str, max_files: int | None = None) -> str:
    """Apply every available movement row to weekly sales, then stop; a later run goes on from there."""
    changes = movement.sales_changes(movement.movement_stream(spark, source_glob, max_files))
    movement.append_available(changes, f"{folder}/sales", f"{folder}/sales_progress").awaitTermination()
    return f"{folder}/sales"


def feed(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/movement*.parquet"


def movement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed weekly movement table kept current by a stream (latest version wins)."""
    return movement.keyed_table(spark, run_arrivals(spark, feed(data_dir), run_folder(spark, "movement_upsert")))


def stream_store_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running weekly units and revenue per store with restatements retracted."""
    return movement.store_week_sales(spark, run_sales_changes(spark, feed(data_dir), run_folder(spark, "stream_store_week_sales")))


def live_panel(spark: SparkSession, sales: str, catalog: DataFrame) -> DataFrame:
    """The store x month x product panel from weekly sales as they stand.

    Months count from the first week with sales and market sizes from the final
    totals, so both are worked out on reading.
    """
    current = movement.current_sales(spark, sales).where("bundled")
    rows = current.select(
        "upc",
        "store",
        "week",
        F.col("units").alias("move"),
        (F.col("revenue") / F.col("units")).alias("price"),
        F.lit(1.0).alias("qty"),
        F.lit(None).cast("double").alias("profit"),
        F.lit(None).cast("string").alias("sale"),
        F.lit(1).cast("long").alias("ok"),
    )
    return build_upc_panel(cut_lineage(merge_sales(rows, catalog, keep_catalog_row_no=True)), carry=()).select(*PANEL_COLUMNS)


def panel_live_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel with market shares kept current from the movement stream; restated rows correct it."""
    sales = run_sales_changes(spark, feed(data_dir), run_folder(spark, "panel_live_refresh"))
    return live_panel(spark, sales, t.read_catalog(spark, data_dir))
