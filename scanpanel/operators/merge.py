"""Join valid weekly movement to the UPC catalogue, store traffic and demographics.

Plan shape: the three right-hand tables are made unique on their join keys by
``keep_first`` (a partial aggregation), then joined to the filtered movement
scan.  The dimension tables are small compared with movement; the joins carry
no hints, so adaptive execution broadcasts a side only when its measured size
is under the broadcast threshold and otherwise keeps a sort-merge join, with
skewed partitions (a flagship store, a best-selling UPC) split by the skew-join
rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanpanel.functions.text import packs_per_item
from scanpanel.functions.upc import pad_upc, strip_zeros
from scanpanel.operators.dedupe import keep_first, repeated_keys
from scanpanel.operators.movement import is_valid_sale
from scanpanel.operators.panel import carton_word
from scanpanel.sources.tables import CATALOG_FLAGS, DEMO_MEASURES

CATALOG_COLUMNS = [
    "upc",
    "com_code",
    "nitem",
    "descrip",
    "size_carton_pack",
    "case",
    *CATALOG_FLAGS,
    "implied_discount",
]

SALES_COLUMNS = [
    "upc",
    "store",
    "week",
    "move",
    "price",
    "qty",
    "profit",
    "sale",
    "ok",
    "quantity",
    "unit_price",
    *CATALOG_COLUMNS[1:],
    "custcount",
    *DEMO_MEASURES,
    "zone",
]


def first_catalog_record(catalog: DataFrame) -> DataFrame:
    """One catalogue record per padded UPC: the earliest in file order (``row_no`` kept)."""
    padded = catalog.withColumn("upc", pad_upc("upc"))
    return keep_first(padded, ["upc"], "row_no", [*CATALOG_COLUMNS, "row_no"])


def first_traffic_record(traffic: DataFrame) -> DataFrame:
    """One traffic count per (store, week): the earliest record, renamed ``custcount``."""
    first = keep_first(traffic, ["store", "week"], "row_no", ["store", "week", "custcoun", "row_no"])
    return first.select("store", "week", F.col("custcoun").alias("custcount"))


def first_demo_record(demo: DataFrame) -> DataFrame:
    """One demographics row per store: the earliest record's zone and measures."""
    return keep_first(demo, ["store"], "row_no", ["store", "zone", *DEMO_MEASURES, "row_no"]).select(
        "store", "zone", *DEMO_MEASURES
    )


def bundle_columns(df: DataFrame) -> DataFrame:
    """``qty`` 0 becomes 1 (null stays null); ``quantity = move``; ``unit_price`` per unit."""
    qty = F.when(F.col("qty") == 0, F.lit(1.0)).otherwise(F.col("qty"))
    return df.withColumns(
        {
            "qty": qty,
            "quantity": F.col("move"),
            "unit_price": F.when(qty > 0, F.col("price") / qty).otherwise(F.col("price")),
        }
    )


def merge_sales(
    movement: DataFrame,
    catalog: DataFrame,
    traffic: DataFrame | None = None,
    demo: DataFrame | None = None,
    keep_catalog_row_no: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Valid movement rows with their catalogue record, traffic count and demographics.

    One output row per surviving movement row; repeated valid rows all stay.
    ``traffic`` and ``demo`` are optional because left joins on unique keys
    never change the row set: jobs that do not read those columns skip them.
    With ``keep_catalog_row_no`` the rows also carry what panels need of their
    catalogue record, read from its texts once per record: ``prod_id`` and ``packs_per_item``.
    Right-hand tables are made unique by keeping their first record; with
    ``strict`` the merge instead refuses to run when any of them repeats a key.
    """
    if strict:
        if traffic is None or demo is None:
            raise ValueError("a strict merge checks all three right-hand tables")
        check_join_keys(catalog, traffic, demo)
    sales = movement.filter(is_valid_sale()).select(
        pad_upc("upc").alias("upc"), "store", "week", "move", "price", "qty", "profit", "sale", "ok"
    )
    cat = first_catalog_record(catalog).withColumnRenamed("row_no", "catalog_row_no")
    if keep_catalog_row_no:
        packs = packs_per_item(carton_word(F.col("descrip")), F.col("size_carton_pack"))
        cat = cat.withColumns({"prod_id": strip_zeros("upc"), "packs_per_item": packs})
    merged = bundle_columns(sales).join(cat, "upc", "inner")
    if traffic is not None:
        merged = merged.join(first_traffic_record(traffic), ["store", "week"], "left")
    if demo is not None:
        merged = merged.join(first_demo_record(demo), "store", "left")
    cols = [c for c in SALES_COLUMNS if c in merged.columns]
    if keep_catalog_row_no:
        cols += ["catalog_row_no", "prod_id", "packs_per_item"]
    return merged.select(*cols)


def join_key_report(catalog: DataFrame, traffic: DataFrame, demo: DataFrame) -> DataFrame:
    """Every repeated join key of the three right-hand tables, with its row count.

    An empty result means each table is unique on its key and the merge may
    proceed.
    """
    cat = repeated_keys(catalog.select(pad_upc("upc").alias("key")), ["key"]).select(
        F.lit("upc_catalog").alias("source"), "key", "rows"
    )
    trf = repeated_keys(traffic, ["store", "week"]).select(
        F.lit("store_traffic").alias("source"),
        F.concat_ws("|", F.col("store").cast("string"), F.col("week").cast("string")).alias("key"),
        "rows",
    )
    dem = repeated_keys(demo, ["store"]).select(
        F.lit("store_demo").alias("source"), F.col("store").cast("string").alias("key"), "rows"
    )
    return cat.unionByName(trf).unionByName(dem)


def check_join_keys(catalog: DataFrame, traffic: DataFrame, demo: DataFrame) -> None:
    """Fail when any right-hand table repeats a join key."""
    bad = join_key_report(catalog, traffic, demo).limit(10).collect()
    if bad:
        listed = "; ".join(f"{r['source']} {r['key']} x{r['rows']}" for r in bad)
        raise ValueError(f"merge refused, repeated join keys: {listed}")
