"""Movement files as they arrive: a log of all rows, and weekly sales that restatements correct.

Both are appended to by Structured Streaming's own file sink, which counts every
arriving row once through stops and restarts. What is current follows on
reading: the latest row per key of the log, and the sum of all changes of weekly
sales. Late rows are applied whenever they come.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from scanpanel.functions.upc import pad_upc
from scanpanel.operators.dedupe import keep_latest
from scanpanel.operators.movement import MOVEMENT_COLUMNS, is_valid_sale
from scanpanel.sources.tables import MOVEMENT

KEY = ["upc", "store", "week"]
WEEKS_TOGETHER = 13  # weeks of a store whose current rows are kept in one state

# n is 1 for a valid sale and 0 for another row; bundled is false where qty gives no bundle size.
SALE = "upc string, week long, arrived long, row_no long, bundled boolean, units double, revenue double, n long"
HELD = "upc array<string>, week array<long>, arrived array<long>, row_no array<long>, bundled array<boolean>, units array<double>, revenue array<double>, n array<long>"
HELD_COLUMNS = [c.split()[0] for c in SALE.split(", ")]
CHANGE = "store long, week long, upc string, bundled boolean, units double, revenue double, n long"


def movement_stream(spark: SparkSession, source_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Movement files matching ``source_glob`` as a stream under the declared schema."""
    reader = spark.readStream.schema(MOVEMENT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_glob)


def append_available(rows: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Append all rows that a stream has now to Parquet files, each once; ``checkpoint`` holds the progress."""
    writer = rows.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def arrivals(stream: DataFrame) -> DataFrame:
    """Movement rows with padded UPC, as the log keeps them."""
    return stream.withColumn("upc", pad_upc("upc")).select(*MOVEMENT_COLUMNS)


def keyed_table(spark: SparkSession, target: str) -> DataFrame:
    """The current row of every UPC, store and week of the log."""
    return keep_latest(spark.read.schema(MOVEMENT).parquet(target), KEY, ("loaded_at", "row_no"), MOVEMENT_COLUMNS)


def replace_current(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Hold the current row per UPC and week of a store; give sales that became current and, negated, those replaced."""
    kinds = {"upc": object, "week": int, "arrived": int, "row_no": int, "bundled": bool, "units": float, "revenue": float, "n": int}
    values = state.get if state.exists else [[]] * len(HELD_COLUMNS)
    held = pd.DataFrame(dict(zip(HELD_COLUMNS, values, strict=True))).astype(kinds)
    for batch in batches:
        rows = pd.concat([held.assign(new=False), batch[HELD_COLUMNS].assign(new=True)], ignore_index=True)
        rows = rows.sort_values(["arrived", "row_no", "new"], ascending=[True, True, False])  # a copy leaves the held row
        current = ~rows.duplicated(["upc", "week"], keep="last")
        came, went = rows[current & rows["new"]], rows[~current & ~rows["new"]]
        went = went.assign(units=-went["units"], revenue=-went["revenue"], n=-went["n"])
        changes = pd.concat([came, went])
        yield changes[changes["n"] != 0].assign(store=key[0])[[c.split()[0] for c in CHANGE.split(", ")]]
        held = rows.loc[current, HELD_COLUMNS]
    state.update(tuple(held[c].tolist() for c in HELD_COLUMNS))


def sales_changes(stream: DataFrame) -> DataFrame:
    """Changes of valid weekly sales per store, week and UPC caused by arriving movement rows."""
    valid = F.coalesce(is_valid_sale(), F.lit(False))
    bundle = F.when(F.col("qty") > 0, F.col("qty")).otherwise(1.0)
    rows = stream.select(
        "store",
        F.floor(F.col("week") / WEEKS_TOGETHER).alias("weeks"),
        pad_upc("upc").alias("upc"),
        "week",
        F.unix_micros("loaded_at").alias("arrived"),
        "row_no",
        F.coalesce(F.col("qty") >= 0, F.lit(False)).alias("bundled"),
        F.when(valid, F.col("move")).otherwise(0.0).alias("units"),
        F.when(valid, F.col("price") * F.col("move") / bundle).otherwise(0.0).alias("revenue"),
        valid.cast("long").alias("n"),
    )
    return rows.groupBy("store", "weeks").applyInPandasWithState(replace_current, CHANGE, HELD, "append", "NoTimeout")


def current_sales(spark: SparkSession, target: str) -> DataFrame:
    """Units and revenue of the current valid row of each store, week and UPC."""
    changes = spark.read.schema(CHANGE).parquet(target)
    totals = changes.groupBy("store", "week", "upc", "bundled").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"), F.sum("n").alias("n"))
    return totals.where("n > 0").drop("n")


def store_week_sales(spark: SparkSession, target: str) -> DataFrame:
    """Units and revenue per store and week over current valid rows."""
    return current_sales(spark, target).groupBy("store", "week").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
