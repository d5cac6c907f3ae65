"""Delimited-text ingest and table writers.

Raw deliveries arrive as headered CSV, sometimes Latin-1.  Text is read under a declared schema; sentinel strings such as ``NA``
become SQL nulls at ingest so later steps see one kind of missing value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanpanel.functions.flags import lenient_double

# Text values that mean "missing" in the delivered CSV files.
NULL_SENTINELS = ["", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "#N/A"]


def normalize_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names; refuse names that would collide."""
    names = [c.strip().lower() for c in df.columns]
    if len(set(names)) != len(names):
        seen: dict[str, int] = {}
        for n in names:
            seen[n] = seen.get(n, 0) + 1
        dup = sorted(n for n, k in seen.items() if k > 1)
        raise ValueError(f"column names collide after normalising: {dup}")
    return df.toDF(*names)


def null_sentinels(col: Column, sentinels: Iterable[str] = NULL_SENTINELS) -> Column:
    """Turn a trimmed sentinel text into null."""
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(trimmed.isin(list(sentinels)), F.lit(None)).otherwise(col)


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    encoding: str = "UTF-8",
    sentinels: Iterable[str] = NULL_SENTINELS,
) -> DataFrame:
    """Headered CSV under a declared all-string read, then typed with ``try_cast``.

    Reading every column as text first lets sentinels and junk become nulls
    instead of failing the job; the declared types are applied afterwards.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .schema(text_schema)
        .csv(path)
    )
    cols = []
    for field in schema.fields:
        cleaned = null_sentinels(F.col(field.name), sentinels)
        if isinstance(field.dataType, T.StringType):
            cols.append(cleaned.alias(field.name))
        elif isinstance(field.dataType, (T.LongType, T.IntegerType)):
            cols.append(F.floor(lenient_double(cleaned)).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(lenient_double(cleaned).cast(field.dataType).alias(field.name))
        else:
            cols.append(cleaned.try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write a result table; CSV gets a header, Parquet is the stage format.

    By default an existing path is an error, so no earlier output is replaced.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("encoding", "UTF-8").csv(path)
    else:
        writer.format(fmt).save(path)
