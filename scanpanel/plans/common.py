"""Shared helpers for the end-to-end jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from scanpanel.session import ensure_checkpoint_dir, scratch_path
from scanpanel.sources.files import write_table

# SQL fragment: the padded join code of a raw UPC (first digit run, zero-padded to >= 11).
PAD_UPC_SQL = (
    "lpad(coalesce(regexp_extract({c}, '([0-9]+)', 1), ''), "
    "CAST(greatest(length(coalesce(regexp_extract({c}, '([0-9]+)', 1), '')), 11) AS INTEGER), '0')"
)


def pad_upc_sql(column: str) -> str:
    return PAD_UPC_SQL.format(c=column)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's outputs under the shared checkpoint folder."""
    return scratch_path(spark, f"{job}/run-{uuid.uuid4().hex[:12]}")


def materialize(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back.

    Reading the written table back cuts the lineage: downstream stages and
    retries after a lost executor restart from the files, not from the raw
    scans.
    """
    write_table(df, path, partition_by=partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the session's checkpoint folder and continue from it.

    Used between stages whose plans would otherwise repeat the whole upstream
    (the panel feeds several self-joined aggregates); a lost executor then
    recomputes from the checkpoint, not from the raw scans.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
