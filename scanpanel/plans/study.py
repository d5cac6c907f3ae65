"""Study-level jobs: pooled panel, bootstrap bands, and the whole study from raw files."""

from __future__ import annotations

import time
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanpanel.functions.calendar import retail_month_columns
from scanpanel.functions.flags import flag0, trim_ws
from scanpanel.models.bootstrap import bootstrap_coefficients, store_sums
from scanpanel.models.linear import (
    complete_rows,
    constant_columns,
    cross_products,
    fit_2sls,
    raising_rank,
    scale_columns,
    tsqr_r,
)
from scanpanel.operators import catalog as cat
from scanpanel.operators import layout, policy
from scanpanel.operators.columns import first_non_null
from scanpanel.operators.dedupe import keep_first
from scanpanel.operators.merge import first_catalog_record, merge_sales
from scanpanel.operators.panel import (
    MARKET,
    PANEL_COLUMNS,
    aggregate_panel,
    build_upc_panel,
    drop_thin_markets,
    weekly_pack_sales,
    with_market_shares,
)
from scanpanel.operators.shares import logit_inversion, policy_shares, within_nest_share
from scanpanel.plans import estimation
from scanpanel.plans.common import cut_lineage, materialize, run_folder
from scanpanel.plans.lab import brand_nest_columns, pooled_product_keys
from scanpanel.plans.panel import (
    estimation_design,
    invert_all_rows,
    with_product_keys,
)
from scanpanel.sources import tables as t

# ---------------------------------------------------------------------------
# Pooled panel
# ---------------------------------------------------------------------------

POOLED_CARRY = ("brand", "premium", "value", "generic_hardcoded", "cigarettes")
KEYWORD_FLAGS = ("dlx", "supslim", "slim", "carton")
POOLED_TRAITS = ("flavored", *KEYWORD_FLAGS, *estimation.MODEL_MEASURES)


def build_pooled_panel(
    sales: DataFrame, catalog: DataFrame, exclude_brands: Sequence[str] = (), min_products: int = 3
) -> DataFrame:
    """Pooled panel: brandless generics one product, each non-cigarette type one product.

    ``sales`` is the merged table with ``catalog_row_no``; ``catalog`` gives
    each padded UPC its matched brand, keyword flags and lab means.  Rows need a brand or a generic, cigar, snuff
    or loose-tobacco flag; excluded brands are dropped (null brands stay);
    generics count as cigarettes.  A pooled product has a flag if any of its UPCs
    sold there has, and the lab means of the first UPC that has any.  Markets with fewer than ``min_products`` products are dropped
    after market sizes are fixed.
    """
    rows = sales.join(catalog, "upc", "left")
    has_brand = F.coalesce(trim_ws("brand"), F.lit("")) != ""
    labelled = has_brand | (flag0("generic_hardcoded") == 1) | (flag0("cigar") == 1) | (flag0("snuff") == 1) | (
        flag0("loose_tobacco") == 1
    )
    rows = rows.filter(labelled)
    if exclude_brands:
        names = [b.strip().upper() for b in exclude_brands]
        rows = rows.filter(~F.coalesce(F.upper(trim_ws("brand")).isin(names), F.lit(False)))
    rows = rows.withColumn(
        "cigarettes", F.when(flag0("generic_hardcoded") == 1, F.lit(1)).otherwise(F.col("cigarettes"))
    )
    rows = pooled_product_keys(rows).filter(F.col("qty") > 0)
    first_week = rows.select(F.min("week")).scalar()
    months = retail_month_columns(F.col("week"), first_week)
    rows = rows.withColumns({k: v for k, v in months.items() if k != "month_label"})
    weekly = weekly_pack_sales(rows)
    traits = {c: F.max(flag0(c)) for c in ("flavored", *KEYWORD_FLAGS)}
    traits |= {c: first_non_null(c, "catalog_row_no") for c in estimation.MODEL_MEASURES}
    panel = aggregate_panel(weekly, ["prod_type", "prod_id", "prod_key"], POOLED_CARRY, extra=traits)
    panel = with_market_shares(panel, weekly)
    return drop_thin_markets(panel, min_products)


def pooled_panel(spark: SparkSession, data_dir: str, exclude_brands: Sequence[str] = ()) -> DataFrame:
    sales = merge_sales(
        t.read_movement(spark, data_dir), t.read_catalog(spark, data_dir), keep_catalog_row_no=True
    )
    lab = layout.extract_lab_table(t.read_report_words(spark, data_dir))
    catalog = cat.enrich_catalog(first_catalog_record(t.read_catalog(spark, data_dir)), cut_lineage(lab))
    traits = cut_lineage(catalog.select("upc", "brand", *KEYWORD_FLAGS, *estimation.MODEL_MEASURES))
    return build_pooled_panel(sales, traits, exclude_brands)


def panel_build_pooled(spark: SparkSession, data_dir: str, exclude_brands: Sequence[str] = ()) -> DataFrame:
    """Pooled store x month x product panel with product characteristics and thin markets dropped."""
    cols = ["store", "month_idx", "prod_key", "prod_type", "prod_id", *PANEL_COLUMNS[3:], "n_products"]
    return pooled_panel(spark, data_dir, exclude_brands).select(*cols, "brand", "premium", "value", *POOLED_TRAITS)


POOLED_FIT_SCHEMA = """model string, rival_instruments boolean, price_coef double, price_std_err double, nesting_coef double,
    r2 double, wald double, n_instruments bigint, n_obs bigint, n_clusters bigint"""


def pooled_demand_fit(
    spark: SparkSession, data_dir: str, exclude_brands: Sequence[str] = (), measures: Sequence[str] = ()
) -> DataFrame:
    """Price coefficients of the simple and the nested logit on the pooled panel, with and without rival instruments.

    All four fits use the same rows. ``measures`` adds lab means to the characteristics, which leaves
    only products with lab values, and so no generics.
    """
    panel = logit_inversion(pooled_panel(spark, data_dir, exclude_brands))
    brand = brand_nest_columns()
    rows = panel.select(
        *MARKET,
        F.col("prod_key").alias("prod_id"),
        F.col("avg_pack_price").alias("price"),
        brand.alias("brand"),
        F.when(brand == "generic", F.lit("generic")).otherwise(F.lit("branded")).alias("nest"),
        *["s", "log_s"],
        *[(flag0(c) if c in estimation.MODEL_FLAGS else F.col(c)).cast("double").alias(c) for c in (*estimation.MODEL_FLAGS, *measures)],
    )
    return fit_both_logits(rows, [*estimation.MODEL_FLAGS, *measures])


def fit_both_logits(rows: DataFrame, chars: Sequence[str]) -> DataFrame:
    """The four fits of ``pooled_demand_fit`` on rows with market, product, brand, nest, price, shares and characteristics.

    One factor of all columns settles which instruments each fit can use, and one pass over their
    products gives all coefficients. Coefficients are null where too few instruments are left.
    """
    spark = rows.sparkSession
    rows = complete_rows(within_nest_share(rows), ["log_s", "price", "ln_s_within", *chars])
    used = [*MARKET, "prod_id", "brand", "nest", "log_s", "price", "ln_s_within", *chars]
    rows, exog, instruments = estimation.demeaned_design(cut_lineage(rows.select(*used)), chars, nested=True)
    raw = {c: c.removesuffix("_dm") for c in [*exog, *instruments]}
    rows = cut_lineage(rows)
    constant = constant_columns(rows, [*exog, *instruments], [raw[c] for c in [*exog, *instruments]])
    exog, instruments = ([c for c in cols if c not in constant] for cols in (exog, instruments))
    rows = scale_columns(rows, instruments)
    columns = [*exog, *instruments]
    factor = tsqr_r(rows, columns)
    exog = raising_rank(factor[:, : len(exog)], [], exog)
    every = ["log_s_dm", "price_dm", "ln_s_within_dm", *columns]
    products = (every, *cross_products(rows, every, with_count=True))
    out = []
    for model, endog in (("simple", ["price_dm"]), ("nested", ["price_dm", "ln_s_within_dm"])):
        for rivals in (False, True):
            wanted = [c for c in instruments if usable(c, model == "nested", rivals)]
            tried = [*exog, *wanted]
            kept = raising_rank(factor[:, [columns.index(c) for c in tried]], exog, wanted)
            rec = {"model": model, "rival_instruments": rivals, "n_instruments": len(kept), "n_obs": products[2]}
            if len(kept) >= len(endog):
                fit = fit_2sls(rows, "log_s_dm", exog, endog, kept, products=products)
                coef = dict(zip(fit.variables, zip(fit.coef.tolist(), fit.std_err.tolist())))
                rec["price_coef"], rec["price_std_err"] = coef["price_dm"]
                rec["nesting_coef"] = coef.get("ln_s_within_dm", (None,))[0]
                rec |= {"r2": fit.r2, "wald": fit.wald, "n_clusters": fit.n_clusters}
            out.append(rec)
    return spark.createDataFrame(out, POOLED_FIT_SCHEMA)


def usable(instrument: str, nested: bool, rivals: bool) -> bool:
    """Other stores' prices serve every fit, sums over nests the nested ones, and sums over brands those with rivals."""
    if instrument == "z_haus_dm":
        return True
    return nested if "nest" in instrument else rivals


# ---------------------------------------------------------------------------
# Bootstrap
# ---------------------------------------------------------------------------

BOOT_SCHEMA = T.StructType(
    [
        T.StructField("quantity", T.StringType()),
        T.StructField("affected_brand", T.StringType()),
        T.StructField("shocked_brand", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("boot_std", T.DoubleType()),
        T.StructField("ci_low", T.DoubleType()),
        T.StructField("ci_high", T.DoubleType()),
        T.StructField("replications", T.LongType()),
    ]
)


def elasticity_bootstrap(spark: SparkSession, data_dir: str, replications: int = 999, level: float = 0.95) -> DataFrame:
    """Store-cluster bootstrap bands for the 2SLS price coefficient and brand price elasticities.

    Brand elasticities are linear in the price coefficient, so each pair's
    band is its elasticity per unit coefficient times the coefficient's
    bootstrap percentiles.
    """
    from scanpanel.plans.panel import _policy_panel_rows

    design = cut_lineage(estimation_design(spark, data_dir))
    alpha = float(fit_2sls(design, "log_s_dm", [], ["price_dm"], ["z_haus_dm"]).coef[0])
    zx, zy = store_sums(design, "log_s_dm", "price_dm", "z_haus_dm")
    draws = bootstrap_coefficients(zx, zy, replications)
    draws = draws[np.isfinite(draws)]
    lo_q, hi_q = (1 - level) / 2, 1 - (1 - level) / 2
    a_lo, a_hi = np.quantile(draws, [lo_q, hi_q])
    sd = float(np.std(draws, ddof=1))
    recs = [("price_coefficient", None, None, alpha, sd, float(a_lo), float(a_hi), len(draws))]
    unit = policy.brand_elasticities(_policy_panel_rows(spark, data_dir), 1.0, 0.0)
    coef = spark.createDataFrame(recs, schema=BOOT_SCHEMA)
    lo = F.least(F.col("price_elasticity") * F.lit(float(a_lo)), F.col("price_elasticity") * F.lit(float(a_hi)))
    hi = F.greatest(F.col("price_elasticity") * F.lit(float(a_lo)), F.col("price_elasticity") * F.lit(float(a_hi)))
    pairs = unit.select(
        F.lit("price_elasticity").alias("quantity"),
        "affected_brand",
        "shocked_brand",
        (F.col("price_elasticity") * F.lit(alpha)).alias("estimate"),
        (F.abs(F.col("price_elasticity")) * F.lit(sd)).alias("boot_std"),
        lo.alias("ci_low"),
        hi.alias("ci_high"),
        F.lit(len(draws)).cast("long").alias("replications"),
    )
    return coef.unionByName(pairs)


# ---------------------------------------------------------------------------
# Whole study
# ---------------------------------------------------------------------------

STAGE_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("output", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)


def demand_study_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study from raw tables, writing every stage table, and report each stage.

    Stages: lab extraction, catalogue enrichment, merge, panel (partitioned by
    period), logit and nested-logit fits, brand elasticities and flavour
    policies at the fitted coefficients.  Each stage reads the written output
    of the previous ones.
    """
    folder = run_folder(spark, "demand_study")
    stages = []

    def stage(name: str, df: DataFrame, partition_by=None) -> DataFrame:
        start = time.perf_counter()
        out = materialize(spark, df, f"{folder}/{name}", partition_by)
        stages.append((name, f"{folder}/{name}", out.count(), round(time.perf_counter() - start, 3)))
        return out

    lab = stage("lab_table", layout.extract_lab_table(t.read_report_words(spark, data_dir)))
    catalog = t.read_catalog(spark, data_dir)
    enriched = stage("catalog_enriched", cat.enrich_catalog(first_catalog_record(catalog), lab))
    sales = stage(
        "sales",
        merge_sales(
            t.read_movement(spark, data_dir),
            catalog,
            t.read_traffic(spark, data_dir),
            t.read_demo(spark, data_dir),
            keep_catalog_row_no=True,
        ),
    )
    panel = stage("panel", build_upc_panel(sales), ["month_idx"])
    keyed = enriched.withColumn("prod_id", F.regexp_replace("upc", "^0+", ""))
    chars = keep_first(
        keyed, ["prod_id"], "row_no", ["prod_id", "dlx", "supslim", "slim", "carton", *estimation.MODEL_MEASURES, "row_no"]
    ).drop("row_no")

    dm, exog, inst, _ = estimation.logit_design(spark, data_dir, False, panel, chars)
    logit = estimation._names(estimation._fit_tables(spark, dm, exog, ["price_dm"], inst))
    logit = stage("logit_fit", logit)
    dmn, exog_n, inst_n, _ = estimation.logit_design(spark, data_dir, True, panel, chars)
    nested = fit_2sls(dmn, "log_s_dm", exog_n, ["price_dm", "ln_s_within_dm"], inst_n).table(spark, model="2sls")
    stage("nested_logit_fit", estimation._names(nested))

    coefs = {(r["model"], r["variable"]): r["coef"] for r in logit.collect()}
    alpha = coefs["2sls", "price"]
    beta_f = coefs.get(("2sls", "flavored"), 0.0)  # absent if the data don't identify it
    rows = with_product_keys(panel.filter(F.col("avg_pack_price").isNotNull() & (F.col("prod_mkt_share") > 0)))
    stage("brand_elasticities", policy.brand_elasticities(rows.withColumn("s", F.col("prod_mkt_share")), alpha, beta_f))
    pol = with_product_keys(invert_all_rows(panel).filter(F.col("avg_pack_price").isNotNull() & (F.col("s") > 0)))
    stage("flavor_policy", policy.brand_policy_means(policy_shares(pol, beta_f, "f")))
    stages.append(("total", folder, None, round(sum(s[3] for s in stages), 3)))
    return spark.createDataFrame(stages, schema=STAGE_SCHEMA)
