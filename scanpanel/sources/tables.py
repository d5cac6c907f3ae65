"""Declared schemas and readers for the scanner-data tables.

Every table is read under a declared ``StructType`` (never inferred), so a
producer that changes a type fails the read instead of silently changing the
plan, and Parquet column pruning and filter pushdown see exact types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVEMENT = T.StructType(
    [
        T.StructField("upc", T.StringType()),
        T.StructField("store", T.LongType()),
        T.StructField("week", T.LongType()),
        T.StructField("move", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("sale", T.StringType()),
        T.StructField("ok", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("row_no", T.LongType()),
    ]
)

CATALOG_FLAGS = [
    "cigarettes",
    "generic_hardcoded",
    "generic_automated",
    "value",
    "premium",
    "flavored",
    "cigar",
    "snuff",
    "loose_tobacco",
]

UPC_CATALOG = T.StructType(
    [
        T.StructField("upc", T.StringType()),
        T.StructField("com_code", T.StringType()),
        T.StructField("nitem", T.StringType()),
        T.StructField("descrip", T.StringType()),
        T.StructField("size_carton_pack", T.StringType()),
        T.StructField("case", T.StringType()),
        *[T.StructField(name, T.LongType()) for name in CATALOG_FLAGS],
        T.StructField("implied_discount", T.DoubleType()),
        T.StructField("row_no", T.LongType()),
    ]
)

STORE_TRAFFIC = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("week", T.LongType()),
        T.StructField("custcoun", T.DoubleType()),
        T.StructField("row_no", T.LongType()),
    ]
)

DEMO_MEASURES = ["income", "educ", "hsizeavg", "age9", "age60", "ethnic", "nocar", "poverty"]

STORE_DEMO = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zone", T.LongType()),
        T.StructField("income", T.DoubleType()),
        T.StructField("educ", T.DoubleType()),
        T.StructField("hsizeavg", T.DoubleType()),
        T.StructField("age9", T.DoubleType()),
        T.StructField("age60", T.DoubleType()),
        T.StructField("ethnic", T.DoubleType()),
        T.StructField("nocar", T.DoubleType()),
        T.StructField("poverty", T.DoubleType()),
        T.StructField("row_no", T.LongType()),
    ]
)

REPORT_WORDS = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("x0", T.DoubleType()),
        T.StructField("x1", T.DoubleType()),
        T.StructField("top", T.DoubleType()),
        T.StructField("bottom", T.DoubleType()),
    ]
)

WEEK_DATES = T.StructType(
    [
        T.StructField("week", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("holiday", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "movement": MOVEMENT,
    "upc_catalog": UPC_CATALOG,
    "store_traffic": STORE_TRAFFIC,
    "store_demo": STORE_DEMO,
    "report_words": REPORT_WORDS,
    "week_dates": WEEK_DATES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder as Parquet under its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movement")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upc_catalog")


def read_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_traffic")


def read_demo(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_demo")


def read_report_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_words")


def read_week_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "week_dates")
