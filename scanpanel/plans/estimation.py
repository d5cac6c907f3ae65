"""Estimation jobs: the demeaned design, clustered OLS / 2SLS, and the logit fits.

Step order matters and follows the study design: market sizes, share
inversion and nest shares on the panel; complete cases on the model columns;
instruments on those rows; market demeaning; a second complete-case filter;
then constant-column removal, instrument scaling and rank pruning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanpanel.functions.flags import finite
from scanpanel.models.effects import absorb_effects
from scanpanel.models.linear import (
    chi2_sf,
    complete_rows,
    constant_columns,
    cross_products,
    first_stage,
    fit_2sls,
    fit_ols,
    independent_instruments,
    scale_columns,
)
from scanpanel.operators.dedupe import keep_first
from scanpanel.operators.instruments import demean, hausman_by_brand, nest_sums, rival_sums
from scanpanel.operators.merge import first_catalog_record
from scanpanel.operators.panel import MARKET
from scanpanel.operators.shares import within_nest_share
from scanpanel.functions.upc import strip_zeros
from scanpanel.operators import catalog as cat
from scanpanel.plans.common import cut_lineage
from scanpanel.plans.lab import lab_table
from scanpanel.operators.shares import logit_inversion as invert_shares
from scanpanel.plans.panel import (
    KEYS,
    MARKET_DEMEAN_SQL_CTE,
    estimation_design,
    estimation_rows,
    inverted_rows,
    with_product_keys,
)
from scanpanel.sources import tables as t

INSTRUMENT_CHARS = ["premium", "value", "flavored"]
SCALED = ["z_haus_dm", *[f"{p}_sum_{c}_dm" for c in INSTRUMENT_CHARS for p in ("riv", "own")]]

# Product characteristics of the demand models: catalogue keyword flags,
# curated value / premium / flavoured flags, and lab tar, nicotine and CO means.
MODEL_FLAGS = ["dlx", "supslim", "slim", "value", "premium", "flavored", "carton"]
MODEL_MEASURES = ["tar_mean", "nic_mean", "co_mean"]


NO_VARIATION = 1e-16  # of a column's squares, left by rounding where effects explain it fully


def _one_row(spark: SparkSession, rec: dict, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([rec], schema=schema)


# ---------------------------------------------------------------------------
# One-regressor fits on the demeaned design
# ---------------------------------------------------------------------------


def ols_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-intercept OLS of demeaned log share on demeaned price, store-clustered errors."""
    design = cut_lineage(estimation_design(spark, data_dir))
    fit = fit_ols(design, "log_s_dm", ["price_dm"])
    fit.variables = ["price"]
    return fit.table(spark)


def tsls_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Just-identified 2SLS of demeaned log share on price, instrumented by the Hausman price."""
    design = cut_lineage(estimation_design(spark, data_dir))
    fit = fit_2sls(design, "log_s_dm", [], ["price_dm"], ["z_haus_dm"])
    fit.variables = ["price"]
    return fit.table(spark)


def product_effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price coefficient with market and product effects both absorbed, so that no product characteristics are needed.

    Without any variation of price beyond the effects the coefficient is null.
    """
    return fit_with_product_effects(estimation_rows(spark, data_dir).select(*KEYS, "log_s", "price"))


def fit_with_product_effects(rows: DataFrame) -> DataFrame:
    """OLS of log_s on price within markets and products, store-clustered errors."""
    rest = cut_lineage(absorb_effects(cut_lineage(rows), ["log_s", "price"], MARKET, "prod_id"))
    counts = rest.agg(
        F.count_distinct(*MARKET).alias("n_markets"),
        F.count_distinct("prod_id").alias("n_products"),
        (F.sum(F.col("price_rest") ** 2) > NO_VARIATION * F.sum(F.col("price") ** 2)).alias("varies"),
    ).first()
    fit = fit_ols(rest, "log_s_rest", ["price_rest"])
    fit.variables = ["price"]
    table = fit.table(rest.sparkSession)
    if not counts["varies"]:
        table = table.withColumns({c: F.lit(None).cast("double") for c in ("coef", "std_err", "z_stat", "p_value", "ci_low", "ci_high")})
    return table.withColumns({c: F.lit(counts[c]).cast("long") for c in ("n_markets", "n_products")})


FIRST_STAGE_SCHEMA = T.StructType(
    [
        T.StructField("pi", T.DoubleType()),
        T.StructField("rsquared", T.DoubleType()),
        T.StructField("wald", T.DoubleType()),
        T.StructField("wald_p", T.DoubleType()),
        T.StructField("n_obs", T.LongType()),
    ]
)


def first_stage_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """First stage of demeaned price on the demeaned Hausman instrument."""
    design = cut_lineage(estimation_design(spark, data_dir))
    fs = first_stage(design, "price_dm", [], ["z_haus_dm"])
    rec = {
        "pi": float(fs["coef"]["z_haus_dm"]),
        "rsquared": fs["rsquared"],
        "wald": fs["wald"],
        "wald_p": fs["wald_p"],
        "n_obs": int(fs["n_obs"]),
    }
    return _one_row(spark, rec, FIRST_STAGE_SCHEMA)


# ---------------------------------------------------------------------------
# Instrument conditioning on the Hausman + rival design
# ---------------------------------------------------------------------------


def _instrument_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample with Hausman and brand-rival instruments, all demeaned by market, finite rows only."""
    rows = estimation_rows(spark, data_dir).select(*KEYS, "brand", "log_s", "price", *INSTRUMENT_CHARS)
    with_z = cut_lineage(hausman_by_brand(rows))
    riv = rival_sums(with_z, INSTRUMENT_CHARS, "brand")
    inst = [f"{p}_sum_{c}" for c in INSTRUMENT_CHARS for p in ("riv", "own")]
    dm = demean(riv, ["log_s", "price", "z_haus", *inst])
    return dm.filter(finite("log_s_dm") & finite("price_dm") & finite("z_haus_dm"))


def instrument_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments divided by their sample standard deviation over the estimation rows."""
    rows = cut_lineage(_instrument_rows(spark, data_dir).select(*KEYS, *SCALED))
    scaled = scale_columns(rows, SCALED, suffix="_sc_tmp")
    names = {f"{c}_sc_tmp": c.replace("_dm", "") + "_sc" if c != "z_haus_dm" else "z_haus_dm_sc" for c in SCALED}
    return scaled.select(*KEYS, *[F.col(k).alias(v) for k, v in names.items()])


def _scaling_sql() -> str:
    inst = [f"{p}_sum_{c}" for c in INSTRUMENT_CHARS for p in ("riv", "own")]
    rival = []
    for c in INSTRUMENT_CHARS:
        rival.append(
            f"sum(c{c}) OVER (PARTITION BY store, month_idx) - sum(c{c}) OVER (PARTITION BY store, month_idx, brand)"
            f" AS riv_sum_{c}"
        )
        rival.append(f"sum(c{c}) OVER (PARTITION BY store, month_idx, brand) - c{c} AS own_sum_{c}")
    dm = [f"{i} - avg({i}) OVER (PARTITION BY store, month_idx) AS {i}_dm" for i in inst]
    sds = [f"stddev_samp({c}) OVER () AS sd_{c}" for c in SCALED]
    outs = []
    for c in SCALED:
        name = "z_haus_dm_sc" if c == "z_haus_dm" else c.replace("_dm", "") + "_sc"
        outs.append(f"CASE WHEN sd_{c} > 0 AND isfinite(sd_{c}) THEN {c} / sd_{c} ELSE {c} END AS {name}")
    return (
        "WITH "
        + MARKET_DEMEAN_SQL_CTE
        + f""",
rv AS (SELECT dm.*, {', '.join(rival)} FROM dm),
rd AS (SELECT rv.*, {', '.join(dm)} FROM rv),
fin AS (SELECT * FROM rd WHERE isfinite(log_s_dm) AND isfinite(price_dm) AND isfinite(z_haus_dm)),
sd AS (SELECT fin.*, {', '.join(sds)} FROM fin)
SELECT store, month_idx, prod_id, {', '.join(outs)} FROM sd
"""
    )


INSTRUMENT_SCALING_SQL = _scaling_sql()


# ---------------------------------------------------------------------------
# Full logit designs with catalogue characteristics
# ---------------------------------------------------------------------------


def product_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product id: catalogue keyword flags and lab tar, nicotine and CO means."""
    first = first_catalog_record(t.read_catalog(spark, data_dir))
    enriched = cat.enrich_catalog(first, lab_table(spark, data_dir))
    keyed = enriched.withColumn("prod_id", strip_zeros("upc"))
    cols = ["dlx", "supslim", "slim", "carton", *MODEL_MEASURES]
    return keep_first(keyed, ["prod_id"], "row_no", ["prod_id", *cols, "row_no"]).drop("row_no")


def model_rows(
    spark: SparkSession,
    data_dir: str,
    nested: bool = False,
    panel: DataFrame | None = None,
    characteristics: DataFrame | None = None,
) -> DataFrame:
    """Inversion rows with price and every model characteristic present (complete cases).

    ``panel`` and ``characteristics`` may be passed when they are already
    materialised; otherwise they are built from the tables in ``data_dir``.
    """
    chars = characteristics if characteristics is not None else cut_lineage(product_characteristics(spark, data_dir))
    rows = with_product_keys(invert_shares(panel)) if panel is not None else inverted_rows(spark, data_dir)
    if nested:
        rows = within_nest_share(rows)
    rows = rows.join(chars, "prod_id", "left").withColumns(
        {c: F.col(c).cast("double") for c in ["dlx", "supslim", "slim", "carton"]}
    )
    need = ["log_s", "price", *MODEL_FLAGS, *MODEL_MEASURES] + (["ln_s_within"] if nested else [])
    return complete_rows(rows, need).select(*KEYS, "brand", "nest", *need)


def demeaned_design(rows: DataFrame, chars: Sequence[str], nested: bool) -> tuple[DataFrame, list[str], list[str]]:
    """Instruments and demeaning: returns (demeaned rows, regressor columns, instrument columns)."""
    with_z = cut_lineage(hausman_by_brand(rows))
    riv = rival_sums(with_z, chars, "brand").withColumn(
        "rival_count", (F.col("_market_rows") - F.col("_owner_rows")).cast("double")
    )
    inst = ["z_haus", *[f"{p}_sum_{c}" for c in chars for p in ("riv", "own")], "rival_count"]
    if nested:
        riv = nest_sums(riv, chars, "nest").withColumns(
            {"n_nest_other": F.col("n_nest_other").cast("double"), "n_other_nest": F.col("n_other_nest").cast("double")}
        )
        inst += [*[f"{p}_{c}" for c in chars for p in ("nest_sum", "other_nest_sum")], "n_nest_other", "n_other_nest"]
    cols = ["log_s", "price", *chars, *inst] + (["ln_s_within"] if nested else [])
    dm = demean(riv, cols)
    dm_cols = [f"{c}_dm" for c in cols]
    dm = complete_rows(dm, dm_cols)
    return dm, [f"{c}_dm" for c in chars], [f"{c}_dm" for c in inst]


def condition_design(
    dm: DataFrame, exog: list[str], instruments: list[str], raw: dict[str, str]
) -> tuple[DataFrame, list[str], list[str], dict]:
    """Drop constant columns, scale instruments, prune dependent instruments.

    The design is stored first, as each of these steps reads all of it.
    """
    dm = cut_lineage(dm)
    dropped = constant_columns(dm, [*exog, *instruments], [raw[c] for c in [*exog, *instruments]])
    exog = [c for c in exog if c not in dropped]
    instruments = [c for c in instruments if c not in dropped]
    dm = scale_columns(dm, instruments)
    kept = independent_instruments(dm, exog, instruments)
    return dm, exog, kept, {"dropped": dropped, "pruned": [z for z in instruments if z not in kept]}


def _fit_tables(spark, dm, exog, endog, instruments, y="log_s_dm") -> DataFrame:
    columns = [y, *exog, *endog, *instruments]
    products = (columns, *cross_products(dm, columns, with_count=True))
    ols = fit_ols(dm, y, [*endog, *exog], products=products).table(spark, model="ols")
    iv = fit_2sls(dm, y, exog, endog, instruments, products=products).table(spark, model="2sls")
    return ols.unionByName(iv)


def _names(df: DataFrame) -> DataFrame:
    return df.withColumn("variable", F.regexp_replace("variable", "_dm$", ""))


def logit_design(
    spark: SparkSession,
    data_dir: str,
    nested: bool = False,
    panel: DataFrame | None = None,
    characteristics: DataFrame | None = None,
):
    """The conditioned logit design: (rows, kept regressors, kept instruments, conditioning report)."""
    chars = [*MODEL_FLAGS, *MODEL_MEASURES]
    rows = cut_lineage(model_rows(spark, data_dir, nested, panel, characteristics))
    dm, exog, inst = demeaned_design(rows, chars, nested)
    raw = {f"{c}_dm": c for c in [*chars, *[i[:-3] for i in inst]]}
    return condition_design(dm, exog, inst, raw)


def logit_demand_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple logit by OLS and 2SLS (Hausman + rival instruments), market effects absorbed."""
    dm, exog, inst, _ = logit_design(spark, data_dir)
    return _names(_fit_tables(spark, dm, exog, ["price_dm"], inst))


def nested_logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-nest nested logit by 2SLS; the coefficient on ``ln_s_within`` is the nesting parameter."""
    dm, exog, inst, _ = logit_design(spark, data_dir, nested=True)
    iv = fit_2sls(dm, "log_s_dm", exog, ["price_dm", "ln_s_within_dm"], inst).table(spark, model="2sls")
    return _names(iv)


CONDITIONING_SCHEMA = T.StructType(
    [
        T.StructField("column", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)


def _conditioning_report(spark, nested: bool, data_dir: str) -> DataFrame:
    chars = [*MODEL_FLAGS, *MODEL_MEASURES]
    rows = cut_lineage(model_rows(spark, data_dir, nested))
    dm, exog, inst = demeaned_design(rows, chars, nested)
    raw = {f"{c}_dm": c for c in [*chars, *[i[:-3] for i in inst]]}
    _, kept_exog, kept_inst, info = condition_design(dm, exog, inst, raw)
    recs = []
    for i, c in enumerate(exog):
        recs.append((c[:-3], "regressor", i + 1, "dropped_constant" if c in info["dropped"] else "kept"))
    for i, c in enumerate(inst):
        status = "dropped_constant" if c in info["dropped"] else ("kept" if c in kept_inst else "pruned_rank")
        recs.append((c[:-3], "instrument", i + 1, status))
    return spark.createDataFrame(recs, schema=CONDITIONING_SCHEMA)


def constant_column_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regressors and instruments of the logit design, and which have no variance after demeaning."""
    return _conditioning_report(spark, False, data_dir).withColumn(
        "dropped", F.col("status") == "dropped_constant"
    ).select("column", "role", "position", "dropped")


def instrument_rank_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments of the logit design in order, with whether each raised the rank and was kept."""
    rep = _conditioning_report(spark, False, data_dir).filter(F.col("role") == "instrument")
    return rep.select("column", "position", "status", (F.col("status") == "kept").alias("kept"))


def estimation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conditioned logit design: response, regressors, kept scaled instruments and the store cluster."""
    dm, exog, inst, _ = logit_design(spark, data_dir)
    return dm.select(*KEYS, F.col("log_s_dm").alias("y"), "price_dm", *exog, *inst)


__all__ = [
    "ols_clustered",
    "tsls_clustered",
    "first_stage_diagnostics",
    "instrument_scaling",
    "constant_column_drop",
    "instrument_rank_prune",
    "estimation_sample",
    "logit_demand_fit",
    "nested_logit_fit",
    "chi2_sf",
]
