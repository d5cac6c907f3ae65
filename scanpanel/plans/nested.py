"""Nested logit with instruments from firms' other products and prices, and the strength of those instruments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanpanel.functions.upc import strip_zeros
from scanpanel.models.linear import (
    COEF_SCHEMA,
    complete_rows,
    constant_columns,
    fit_2sls,
    independent_instruments,
    instrument_strength,
    scale_columns,
)
from scanpanel.operators.catalog import text_features
from scanpanel.operators.dedupe import keep_first
from scanpanel.operators.instruments import demean, hausman_by_firm, nest_sums, rival_sums
from scanpanel.operators.merge import first_catalog_record
from scanpanel.operators.shares import within_nest_share
from scanpanel.plans.common import cut_lineage
from scanpanel.plans.estimation import MODEL_FLAGS
from scanpanel.plans.panel import CHARS, KEYS, inverted_rows
from scanpanel.sources import tables as t

ENDOGENOUS = ["price", "ln_s_within"]
TEXT_FLAGS = [c for c in MODEL_FLAGS if c not in CHARS]
INSTRUMENTS = [
    "z_haus",
    *[f"{kind}_{c}" for kind in ("riv_sum", "own_sum", "nest_sum", "other_nest_sum") for c in CHARS],
    *["n_other", "n_rival", "n_nest_other", "n_other_nest"],
]


def with_firm_instruments(rows: DataFrame) -> DataFrame:
    """Adds other stores' prices, and sums and counts over firms and nests, to rows with ``firm`` and ``nest``."""
    priced = hausman_by_firm(rows)
    sums = nest_sums(rival_sums(priced, CHARS, "firm"), CHARS)
    return sums.withColumns({"n_other": F.col("_market_rows") - 1, "n_rival": F.col("_market_rows") - F.col("_owner_rows")})


def nested_firm_design(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str], list[str]]:
    """Rows without market means, and the flags and instruments among them that are independent columns.

    Instruments are scaled to a standard deviation of 1, which leaves every fit as it is.
    """
    described = text_features(first_catalog_record(t.read_catalog(spark, data_dir))).withColumn("prod_id", strip_zeros("upc"))
    flags = keep_first(described, ["prod_id"], "row_no", ["prod_id", *TEXT_FLAGS])
    rows = within_nest_share(inverted_rows(spark, data_dir)).filter(F.col("price").isNotNull() & F.col("ln_s_within").isNotNull())
    rows = rows.select(*KEYS, "firm", "nest", "log_s", *ENDOGENOUS, *CHARS).join(flags, "prod_id", "left").fillna(0, TEXT_FLAGS)
    return independent_design(with_firm_instruments(cut_lineage(rows)), MODEL_FLAGS, INSTRUMENTS)


def independent_design(rows: DataFrame, flags: list[str], instruments: list[str]) -> tuple[DataFrame, list[str], list[str]]:
    columns = ["log_s", *ENDOGENOUS, *flags, *instruments]
    rows = complete_rows(demean(rows, columns), [f"{c}_dm" for c in columns])
    rows = cut_lineage(rows.select("store", *[F.col(c).cast("double") for c in columns], *[f"{c}_dm" for c in columns]))
    constant = constant_columns(rows, [f"{c}_dm" for c in [*flags, *instruments]], [*flags, *instruments])
    varied = [c for c in [*flags, *instruments] if f"{c}_dm" not in constant]
    rows = scale_columns(rows, [f"{c}_dm" for c in varied if c in instruments])
    rows = rows.select("store", *[F.col(f"{c}_dm").alias(c) for c in ["log_s", *ENDOGENOUS, *varied]])
    kept = independent_instruments(rows, [], varied)
    return rows, [c for c in kept if c in flags], [c for c in kept if c in instruments]


FIT_SCHEMA = T.StructType(
    [*COEF_SCHEMA.fields[:-2], T.StructField("r2", T.DoubleType()), T.StructField("wald", T.DoubleType()), *COEF_SCHEMA.fields[-2:]]
)


def nested_firm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested logit by 2SLS with firm instruments: a row per regressor, with the fit's R-squared and joint test.

    The coefficient of ``ln_s_within`` is the nesting parameter. Flags that say nothing new within
    markets have null coefficients; so has every regressor when there are fewer instruments than
    endogenous regressors.
    """
    return fit_table(spark, *nested_firm_design(spark, data_dir), MODEL_FLAGS)


def fit_table(spark: SparkSession, rows: DataFrame, flags: list[str], instruments: list[str], listed: list[str]) -> DataFrame:
    fit = fit_2sls(rows, "log_s", flags, ENDOGENOUS, instruments)
    identified = len(instruments) >= len(ENDOGENOUS)
    whole = {"r2": fit.r2, "wald": fit.wald} if identified else {}
    found = {r["variable"]: r.asDict() for r in fit.table(spark).collect()} if identified else {}
    same = {**whole, "n_obs": fit.n_obs, "n_clusters": fit.n_clusters}
    out = [{**dict.fromkeys(FIT_SCHEMA.names), "variable": v, **found.get(v, {}), **same} for v in [*ENDOGENOUS, *listed]]
    return spark.createDataFrame(out, FIT_SCHEMA)


STRENGTH_SCHEMA = "variable string, partial_r2 double, shea_r2 double, cond_f double, n_instruments bigint, n_obs bigint"


def nested_instrument_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the firm instruments tell price and within-nest share apart: a row for each of the two.

    A high ``partial_r2`` beside a low ``cond_f`` means that the instruments move both regressors
    in the same way, and that the nested fit should not be trusted.
    """
    rows, flags, instruments = nested_firm_design(spark, data_dir)
    return spark.createDataFrame(instrument_strength(rows, flags, ENDOGENOUS, instruments), STRENGTH_SCHEMA)
