"""Jobs from merged sales to the panel, instruments, shares, policies and reports.

Every job reads the raw tables of a data folder and rebuilds what it needs
lazily; in a production run the merged sales and the panel are written once
(``sales_merge``, ``panel_build_upc``) and later stages read those tables.
The ``*_SQL`` constants restate each result in SQL over the raw tables for
independent checking in DuckDB.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanpanel.functions.flags import finite
from scanpanel.functions.text import normalize_text, packs_per_item
from scanpanel.functions.upc import manufacturer_prefix
from scanpanel.operators import policy, reports
from scanpanel.operators.instruments import (
    demean,
    hausman_by_brand,
    hausman_by_firm,
    nest_sums,
    rival_sums,
)
from scanpanel.operators.merge import merge_sales
from scanpanel.operators.panel import PANEL_COLUMNS, build_upc_panel, drop_thin_markets
from scanpanel.operators.shares import logit_inversion as invert_shares
from scanpanel.operators.shares import nest_of, policy_shares, within_nest_share as nest_shares
from scanpanel.plans.common import cut_lineage, materialize, pad_upc_sql, run_folder
from scanpanel.sources import tables as t
from scanpanel.sources.files import write_table

# Parameters of the counterfactual jobs when none are given: price coefficient,
# flavour coefficient and nesting parameter.
DEFAULT_ALPHA = -2.0
DEFAULT_BETA_F = math.log(2.0)
DEFAULT_RHO = 0.5

KEYS = ["store", "month_idx", "prod_id"]
CHARS = ["premium", "value", "flavored"]


# ---------------------------------------------------------------------------
# Shared lazy inputs
# ---------------------------------------------------------------------------


def sales_table(spark: SparkSession, data_dir: str, dims: bool = True, keep_catalog_row_no: bool = False):
    return merge_sales(
        t.read_movement(spark, data_dir),
        t.read_catalog(spark, data_dir),
        t.read_traffic(spark, data_dir) if dims else None,
        t.read_demo(spark, data_dir) if dims else None,
        keep_catalog_row_no=keep_catalog_row_no,
    )


def panel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UPC-mode panel with the first catalogue record's flags carried (checkpointed)."""
    return cut_lineage(build_upc_panel(sales_table(spark, data_dir, dims=False, keep_catalog_row_no=True)))


def brand_prefix(prod_id: str = "prod_id"):
    """Stand-in brand: the manufacturer prefix, first five digits of the 11-digit code."""
    padded = F.lpad(F.col(prod_id), F.greatest(F.length(prod_id), F.lit(11)), "0")
    return manufacturer_prefix(padded, 5)


def with_product_keys(df: DataFrame) -> DataFrame:
    """Adds stand-in ``brand`` and ``firm``, ``nest``, ``price`` and 0/1 characteristics."""
    return df.withColumns(
        {
            "price": F.col("avg_pack_price"),
            "brand": brand_prefix(),
            "firm": manufacturer_prefix("prod_id", 5),
            "nest": nest_of("generic_hardcoded"),
            **{c: F.coalesce(F.col(c), F.lit(0)).cast("double") for c in CHARS},
            "f": F.coalesce(F.col("flavored"), F.lit(0)).cast("double"),
        }
    )


def inverted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit-inversion rows of the panel with product keys."""
    return with_product_keys(invert_shares(panel_table(spark, data_dir)))


def estimation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inversion rows with a price: the sample of instruments and fits."""
    return inverted_rows(spark, data_dir).filter(F.col("price").isNotNull())


# ---------------------------------------------------------------------------
# SQL building blocks (DuckDB)
# ---------------------------------------------------------------------------

_PAD = pad_upc_sql("upc")

PANEL_SQL_CTE = f"""
valid AS (SELECT {_PAD} AS upc, store, week, move, price,
                 CASE WHEN qty = 0 THEN 1.0 ELSE qty END AS qty
          FROM movement WHERE ok = 1 AND move > 0 AND price > 0),
cat AS (SELECT * FROM (SELECT *, {_PAD} AS pupc,
                              row_number() OVER (PARTITION BY {_PAD} ORDER BY row_no) AS rn
                       FROM upc_catalog) WHERE rn = 1),
srows AS (SELECT v.*, c.descrip, c.size_carton_pack, c.cigarettes, c.generic_hardcoded,
                 c.premium, c.value, c.flavored, c.row_no AS cat_row,
                 regexp_replace(v.upc, '^0+', '') AS prod_id
          FROM valid v JOIN cat c ON v.upc = c.pupc
          WHERE (c.cigarettes > 0 OR c.generic_hardcoded > 0) AND v.qty > 0),
prows AS (SELECT *, CASE WHEN regexp_matches(trim(regexp_replace(upper(coalesce(descrip, '')),
                                  '[^\\pL\\pN\\pM_&]+', ' ', 'g')), '\\bCARTONS?\\b')
                          OR coalesce(regexp_matches(trim(regexp_replace(upper(size_carton_pack), '\\s+', ' ', 'g')),
                                  '\\b10\\s*CT\\b|\\b10\\s*PK\\b|\\bCARTON\\b'), false)
                     THEN 10.0 ELSE 1.0 END AS ppi
          FROM srows),
wb AS (SELECT min(week) AS w0 FROM prows),
agg AS (SELECT store, (week - w0) // 4 + 1 AS month_idx, prod_id,
               (week - w0) // 52 + 1 AS year52, ((week - w0) % 52) // 4 + 1 AS m4,
               sum(move * ppi) AS total_packs, sum(price * move / qty) AS total_rev,
               sum(ppi * move * ppi) AS ppi_w,
               first(premium ORDER BY cat_row) AS premium, first(value ORDER BY cat_row) AS value,
               first(flavored ORDER BY cat_row) AS flavored,
               first(generic_hardcoded ORDER BY cat_row) AS generic_hardcoded
        FROM prows, wb GROUP BY ALL),
msize AS (SELECT month_idx, 1.5 * max(st) AS market_size_month
          FROM (SELECT store, month_idx, sum(total_packs) AS st FROM agg GROUP BY 1, 2) GROUP BY 1),
panel AS (SELECT a.store, a.month_idx, a.prod_id, a.year52, a.m4, a.total_packs, a.total_rev,
                 a.total_rev / a.total_packs AS avg_pack_price,
                 CASE WHEN a.total_packs > 0 THEN a.ppi_w / a.total_packs END AS packs_per_item_wavg,
                 m.market_size_month, a.total_packs / m.market_size_month AS prod_mkt_share,
                 a.premium, a.value, a.flavored, a.generic_hardcoded
          FROM agg a JOIN msize m USING (month_idx))
"""

INVERSION_SQL_CTE = (
    PANEL_SQL_CTE
    + """,
inside AS (SELECT *, prod_mkt_share AS s, sum(prod_mkt_share) OVER (PARTITION BY store, month_idx) AS ins
           FROM panel),
inv AS (SELECT *, least(greatest(1 - ins, 1e-12), 1 - 1e-12) AS s0 FROM inside WHERE s > 0 AND ins < 1),
li AS (SELECT *, ln(s) - ln(s0) AS log_s, avg_pack_price AS price,
              substr(lpad(prod_id, 11, '0'), 1, 5) AS brand, substr(prod_id, 1, 5) AS firm,
              CASE WHEN generic_hardcoded > 0 THEN 'generic' ELSE 'branded' END AS nest,
              CAST(coalesce(premium, 0) AS DOUBLE) AS cpremium, CAST(coalesce(value, 0) AS DOUBLE) AS cvalue,
              CAST(coalesce(flavored, 0) AS DOUBLE) AS cflavored
       FROM inv),
samp AS (SELECT * FROM li WHERE price IS NOT NULL)
"""
)


# ---------------------------------------------------------------------------
# Merge and panel
# ---------------------------------------------------------------------------


def sales_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged weekly sales: valid movement x first catalogue record, traffic and demographics.

    The merged table is written and returned as read back.
    """
    merged = sales_table(spark, data_dir)
    return materialize(spark, merged, f"{run_folder(spark, 'sales_merge')}/sales")


SALES_MERGE_SQL = f"""
WITH valid AS (SELECT {_PAD} AS upc, store, week, move, price,
                      CASE WHEN qty = 0 THEN 1.0 ELSE qty END AS qty, profit, sale, ok
               FROM movement WHERE ok = 1 AND move > 0 AND price > 0),
cat AS (SELECT * FROM (SELECT *, {_PAD} AS pupc,
                              row_number() OVER (PARTITION BY {_PAD} ORDER BY row_no) AS rn
                       FROM upc_catalog) WHERE rn = 1),
trf AS (SELECT store, week, custcoun FROM (SELECT *, row_number() OVER (PARTITION BY store, week
        ORDER BY row_no) AS rn FROM store_traffic) WHERE rn = 1),
dem AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store ORDER BY row_no) AS rn
        FROM store_demo) WHERE rn = 1)
SELECT v.upc, v.store, v.week, v.move, v.price, v.qty, v.profit, v.sale, v.ok, v.move AS quantity,
       CASE WHEN v.qty > 0 THEN v.price / v.qty ELSE v.price END AS unit_price,
       c.com_code, c.nitem, c.descrip, c.size_carton_pack, c."case", c.cigarettes, c.generic_hardcoded,
       c.generic_automated, c.value, c.premium, c.flavored, c.cigar, c.snuff, c.loose_tobacco,
       c.implied_discount, t.custcoun AS custcount, d.income, d.educ, d.hsizeavg, d.age9, d.age60,
       d.ethnic, d.nocar, d.poverty, d.zone
FROM valid v JOIN cat c ON v.upc = c.pupc
LEFT JOIN trf t ON v.store = t.store AND v.week = t.week
LEFT JOIN dem d ON v.store = d.store
"""


def panel_build_upc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store x four-week-month x UPC panel with packs, revenue, pack price and market shares.

    The panel is written partitioned by period and returned as read back.
    """
    sales = sales_table(spark, data_dir, dims=False, keep_catalog_row_no=True)
    panel = build_upc_panel(sales).select(*PANEL_COLUMNS)
    path = f"{run_folder(spark, 'panel_build_upc')}/panel"
    return materialize(spark, panel, path, partition_by=["month_idx"])


PANEL_BUILD_UPC_SQL = (
    "WITH "
    + PANEL_SQL_CTE
    + """
SELECT store, month_idx, prod_id, year52, m4, total_packs, total_rev, avg_pack_price, packs_per_item_wavg,
       market_size_month, prod_mkt_share FROM panel
"""
)


def thin_market_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows of markets with at least three products."""
    return drop_thin_markets(panel_table(spark, data_dir), 3).select(*KEYS, "n_products", "prod_mkt_share")


THIN_MARKET_FILTER_SQL = (
    "WITH "
    + PANEL_SQL_CTE
    + """
SELECT store, month_idx, prod_id, n_products, prod_mkt_share FROM (
  SELECT *, count(*) OVER (PARTITION BY store, month_idx) AS n_products FROM panel) WHERE n_products > 2
"""
)


# ---------------------------------------------------------------------------
# Shares and instruments
# ---------------------------------------------------------------------------


def logit_inversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple-logit mean utilities: log own share minus log outside share."""
    return invert_shares(panel_table(spark, data_dir)).select(*KEYS, "s", "s0", "log_s")


LOGIT_INVERSION_SQL = "WITH " + INVERSION_SQL_CTE + "SELECT store, month_idx, prod_id, s, s0, log_s FROM li"


def within_nest_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log share within the generic or branded nest of each store-month."""
    rows = nest_shares(inverted_rows(spark, data_dir))
    return rows.select(*KEYS, "nest", "nest_share", "ln_s_within")


WITHIN_NEST_SHARE_SQL = (
    "WITH "
    + INVERSION_SQL_CTE
    + """
SELECT store, month_idx, prod_id, nest, nest_share,
       CASE WHEN nest_share > 0 THEN ln(s) - ln(nest_share) END AS ln_s_within
FROM (SELECT *, sum(s) OVER (PARTITION BY store, month_idx, nest) AS nest_share FROM li)
"""
)


def hausman_instrument_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other-store mean price of the product, then of other periods, then of its brand."""
    out = hausman_by_brand(estimation_rows(spark, data_dir))
    return out.select(*KEYS, "z1", "z2", "z3", "z_haus", "level")


HAUSMAN_INSTRUMENT_BRAND_SQL = (
    "WITH "
    + INVERSION_SQL_CTE
    + """,
h AS (SELECT *,
  CASE WHEN count(price) OVER (PARTITION BY prod_id, month_idx) > 1 THEN
    (sum(price) OVER (PARTITION BY prod_id, month_idx) - price)
    / (count(price) OVER (PARTITION BY prod_id, month_idx) - 1) END AS z1,
  CASE WHEN count(price) OVER (PARTITION BY prod_id) - count(price) OVER (PARTITION BY prod_id, store) > 0 THEN
    (sum(price) OVER (PARTITION BY prod_id) - sum(price) OVER (PARTITION BY prod_id, store))
    / (count(price) OVER (PARTITION BY prod_id) - count(price) OVER (PARTITION BY prod_id, store)) END AS z2,
  CASE WHEN count(price) OVER (PARTITION BY brand, month_idx)
            - count(price) OVER (PARTITION BY brand, month_idx, store) > 0 THEN
    (sum(price) OVER (PARTITION BY brand, month_idx) - sum(price) OVER (PARTITION BY brand, month_idx, store))
    / (count(price) OVER (PARTITION BY brand, month_idx)
       - count(price) OVER (PARTITION BY brand, month_idx, store)) END AS z3
  FROM samp)
SELECT store, month_idx, prod_id, z1, z2, z3, coalesce(z1, z2, z3) AS z_haus,
       CAST(CASE WHEN z1 IS NOT NULL THEN 1 WHEN z2 IS NOT NULL THEN 2 WHEN z3 IS NOT NULL THEN 3 END AS INTEGER)
         AS level
FROM h
"""
)


def hausman_instrument_firm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other-store mean price by product-period, firm-period, product, then nest-period."""
    return hausman_by_firm(estimation_rows(spark, data_dir)).select(*KEYS, "z_haus", "level")


def _other_store_sql(group: str) -> str:
    return (
        f"CASE WHEN count(price) OVER (PARTITION BY {group}) - count(price) OVER (PARTITION BY {group}, store) > 0 "
        f"THEN (sum(price) OVER (PARTITION BY {group}) - sum(price) OVER (PARTITION BY {group}, store)) / "
        f"(count(price) OVER (PARTITION BY {group}) - count(price) OVER (PARTITION BY {group}, store)) END"
    )


HAUSMAN_INSTRUMENT_FIRM_SQL = (
    "WITH "
    + INVERSION_SQL_CTE
    + f""",
h AS (SELECT *, {_other_store_sql('prod_id, month_idx')} AS l1, {_other_store_sql('firm, month_idx')} AS l2,
              {_other_store_sql('prod_id')} AS l3, {_other_store_sql('nest, month_idx')} AS l4
      FROM samp)
SELECT store, month_idx, prod_id, coalesce(l1, l2, l3, l4) AS z_haus,
       CAST(CASE WHEN l1 IS NOT NULL THEN 1 WHEN l2 IS NOT NULL THEN 2 WHEN l3 IS NOT NULL THEN 3
                 WHEN l4 IS NOT NULL THEN 4 END AS INTEGER) AS level
FROM h
"""
)


def rival_instruments_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characteristic sums over rival brands and the own brand per store-month; rival count."""
    out = rival_sums(estimation_rows(spark, data_dir), CHARS, "brand")
    out = out.withColumn("rival_count", F.col("_market_rows") - F.col("_owner_rows"))
    cols = [x for c in CHARS for x in (f"riv_sum_{c}", f"own_sum_{c}")]
    return out.select(*KEYS, *cols, "rival_count")


def _rival_sql(owner: str) -> str:
    parts = []
    for c in CHARS:
        parts.append(
            f"sum(c{c}) OVER (PARTITION BY store, month_idx) - sum(c{c}) OVER (PARTITION BY store, month_idx, {owner})"
            f" AS riv_sum_{c}"
        )
        parts.append(f"sum(c{c}) OVER (PARTITION BY store, month_idx, {owner}) - c{c} AS own_sum_{c}")
    return ",\n       ".join(parts)


RIVAL_INSTRUMENTS_BRAND_SQL = (
    "WITH "
    + INVERSION_SQL_CTE
    + f"""
SELECT store, month_idx, prod_id,
       {_rival_sql('brand')},
       count(*) OVER (PARTITION BY store, month_idx) - count(*) OVER (PARTITION BY store, month_idx, brand)
         AS rival_count
FROM samp
"""
)


def rival_instruments_firm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characteristic sums over rival firms and the own firm per store-month; two counts."""
    out = rival_sums(estimation_rows(spark, data_dir), CHARS, "firm")
    out = out.withColumns(
        {"n_other": F.col("_market_rows") - 1, "n_rival": F.col("_market_rows") - F.col("_owner_rows")}
    )
    cols = [x for c in CHARS for x in (f"riv_sum_{c}", f"own_sum_{c}")]
    return out.select(*KEYS, *cols, "n_other", "n_rival")


RIVAL_INSTRUMENTS_FIRM_SQL = (
    "WITH "
    + INVERSION_SQL_CTE
    + f"""
SELECT store, month_idx, prod_id,
       {_rival_sql('firm')},
       count(*) OVER (PARTITION BY store, month_idx) - 1 AS n_other,
       count(*) OVER (PARTITION BY store, month_idx) - count(*) OVER (PARTITION BY store, month_idx, firm)
         AS n_rival
FROM samp
"""
)


def nest_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-nest and other-nest characteristic sums per store-month, plus counts."""
    out = nest_sums(estimation_rows(spark, data_dir), CHARS, "nest")
    cols = [x for c in CHARS for x in (f"nest_sum_{c}", f"other_nest_sum_{c}")]
    return out.select(*KEYS, *cols, "n_nest_other", "n_other_nest")


def _nest_sql() -> str:
    parts = []
    for c in CHARS:
        parts.append(f"sum(c{c}) OVER (PARTITION BY store, month_idx, nest) - c{c} AS nest_sum_{c}")
        parts.append(
            f"sum(c{c}) OVER (PARTITION BY store, month_idx) - sum(c{c}) OVER (PARTITION BY store, month_idx, nest)"
            f" AS other_nest_sum_{c}"
        )
    return ",\n       ".join(parts)


NEST_INSTRUMENTS_SQL = (
    "WITH "
    + INVERSION_SQL_CTE
    + f"""
SELECT store, month_idx, prod_id,
       {_nest_sql()},
       count(*) OVER (PARTITION BY store, month_idx, nest) - 1 AS n_nest_other,
       count(*) OVER (PARTITION BY store, month_idx) - count(*) OVER (PARTITION BY store, month_idx, nest)
         AS n_other_nest
FROM samp
"""
)


def demeaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample rows with ``log_s``, ``price`` and ``z_haus`` demeaned by market."""
    with_z = cut_lineage(hausman_by_brand(estimation_rows(spark, data_dir)))
    return demean(with_z, ["log_s", "price", "z_haus"])


def market_demean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log share, price and Hausman instrument minus their store-month means."""
    return demeaned_rows(spark, data_dir).select(*KEYS, "log_s_dm", "price_dm", "z_haus_dm")


MARKET_DEMEAN_SQL_CTE = (
    INVERSION_SQL_CTE
    + f""",
hz AS (SELECT *, coalesce(
  CASE WHEN count(price) OVER (PARTITION BY prod_id, month_idx) > 1 THEN
    (sum(price) OVER (PARTITION BY prod_id, month_idx) - price)
    / (count(price) OVER (PARTITION BY prod_id, month_idx) - 1) END,
  {_other_store_sql('prod_id')}, {_other_store_sql('brand, month_idx')}) AS z_haus
  FROM samp),
dm AS (SELECT *, log_s - avg(log_s) OVER (PARTITION BY store, month_idx) AS log_s_dm,
              price - avg(price) OVER (PARTITION BY store, month_idx) AS price_dm,
              z_haus - avg(z_haus) OVER (PARTITION BY store, month_idx) AS z_haus_dm
       FROM hz)
"""
)

MARKET_DEMEAN_SQL = "WITH " + MARKET_DEMEAN_SQL_CTE + "SELECT store, month_idx, prod_id, log_s_dm, price_dm, z_haus_dm FROM dm"


def nested_diagnostic(
    spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA, rho: float = DEFAULT_RHO
) -> DataFrame:
    """The nested-logit price diagnostic ``-alpha * p * (1 - rho * (1 - s_g) - s)`` from sample means."""
    rows = nest_shares(inverted_rows(spark, data_dir))
    rows = rows.filter(F.col("price").isNotNull() & F.col("ln_s_within").isNotNull())
    means = rows.agg(
        F.avg("price").alias("mean_price"),
        F.avg("s").alias("mean_share"),
        F.avg(F.col("s") / F.col("nest_share")).alias("mean_within_share"),
    )
    value = (
        F.lit(-float(alpha))
        * F.col("mean_price")
        * (F.lit(1.0) - F.lit(float(rho)) * (F.lit(1.0) - F.col("mean_within_share")) - F.col("mean_share"))
    )
    return means.withColumn("value", value)


NESTED_DIAGNOSTIC_SQL = (
    "WITH "
    + INVERSION_SQL_CTE
    + f""",
ns AS (SELECT *, sum(s) OVER (PARTITION BY store, month_idx, nest) AS nest_share FROM li),
r AS (SELECT * FROM ns WHERE price IS NOT NULL AND nest_share > 0),
m AS (SELECT avg(price) AS mean_price, avg(s) AS mean_share, avg(s / nest_share) AS mean_within_share FROM r)
SELECT mean_price, mean_share, mean_within_share,
       -({DEFAULT_ALPHA!r}) * mean_price * (1 - {DEFAULT_RHO!r} * (1 - mean_within_share) - mean_share) AS value
FROM m
"""
)


def _policy_rows(spark: SparkSession, data_dir: str, beta_f: float) -> DataFrame:
    return policy_shares(estimation_rows(spark, data_dir), beta_f, "f")


def logit_counterfactual_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit shares implied by the inverted mean utilities over each market's kept rows."""
    return _policy_rows(spark, data_dir, 0.0).select(*KEYS, "share")


_POLICY_SQL_CTE = (
    INVERSION_SQL_CTE
    + f""",
pd0 AS (SELECT *, least(greatest(log_s, -700), 700) AS delta FROM samp),
pe AS (SELECT *, exp(delta) AS e0, exp(delta - {DEFAULT_BETA_F!r} * cflavored) AS ea,
              CASE WHEN cflavored = 1 THEN 0 ELSE exp(delta) END AS eb FROM pd0),
ps AS (SELECT *, e0 / (1 + sum(e0) OVER (PARTITION BY store, month_idx)) AS share,
              ea / (1 + sum(ea) OVER (PARTITION BY store, month_idx)) AS share_a,
              eb / (1 + sum(eb) OVER (PARTITION BY store, month_idx)) AS share_b FROM pe)
"""
)

LOGIT_COUNTERFACTUAL_SHARES_SQL = "WITH " + _POLICY_SQL_CTE + "SELECT store, month_idx, prod_id, share FROM ps"


def attribute_removal_shares(spark: SparkSession, data_dir: str, beta_f: float = DEFAULT_BETA_F) -> DataFrame:
    """Policy A: logit shares when flavour loses its utility ``beta_f``."""
    return _policy_rows(spark, data_dir, beta_f).select(*KEYS, "share_a")


ATTRIBUTE_REMOVAL_SHARES_SQL = "WITH " + _POLICY_SQL_CTE + "SELECT store, month_idx, prod_id, share_a FROM ps"


def product_ban_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy B: flavoured products banned (share 0, kept as rows); the rest renormalise."""
    return _policy_rows(spark, data_dir, 0.0).select(*KEYS, "share_b")


PRODUCT_BAN_SHARES_SQL = "WITH " + _POLICY_SQL_CTE + "SELECT store, month_idx, prod_id, share_b FROM ps"


def outside_share_summary(spark: SparkSession, data_dir: str, beta_f: float = DEFAULT_BETA_F) -> DataFrame:
    """Mean outside share over store-months: observed, baseline, policy A, policy B."""
    return policy.outside_shares(_policy_rows(spark, data_dir, beta_f))


OUTSIDE_SHARE_SUMMARY_SQL = (
    "WITH "
    + _POLICY_SQL_CTE
    + """
SELECT avg(o) AS outside_observed, avg(b0) AS outside_baseline, avg(a) AS outside_policy_a,
       avg(b) AS outside_policy_b
FROM (SELECT 1 - sum(s) AS o, 1 - sum(share) AS b0, 1 - sum(share_a) AS a, 1 - sum(share_b) AS b
      FROM ps GROUP BY store, month_idx)
"""
)


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------


def panel_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel size, products per market and inside shares."""
    return reports.panel_diagnostics(panel_table(spark, data_dir))


PANEL_DIAGNOSTICS_SQL = (
    "WITH "
    + PANEL_SQL_CTE
    + """,
pm AS (SELECT count(*) AS n, sum(prod_mkt_share) AS inside FROM panel GROUP BY store, month_idx)
SELECT CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_markets, avg(n) AS ppm_mean, stddev_samp(n) AS ppm_std,
       min(n) AS ppm_min, quantile_cont(n, 0.25) AS ppm_p25, quantile_cont(n, 0.5) AS ppm_p50,
       quantile_cont(n, 0.75) AS ppm_p75, max(n) AS ppm_max, avg(inside) AS mean_inside, max(inside) AS max_inside
FROM pm
"""
)

SUMMARY_VARIABLES = ["price", "s", "total_packs", "packs_per_item_wavg", "premium", "value", "flavored"]


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the main panel variables."""
    panel = panel_table(spark, data_dir).withColumns(
        {"price": F.col("avg_pack_price"), "s": F.col("prod_mkt_share")}
    )
    return reports.summary_statistics(panel, SUMMARY_VARIABLES)


SUMMARY_STATISTICS_SQL = (
    "WITH "
    + PANEL_SQL_CTE
    + """,
lng AS (UNPIVOT (SELECT CAST(avg_pack_price AS DOUBLE) AS price, CAST(prod_mkt_share AS DOUBLE) AS s,
                        CAST(total_packs AS DOUBLE) AS total_packs,
                        CAST(packs_per_item_wavg AS DOUBLE) AS packs_per_item_wavg,
                        CAST(premium AS DOUBLE) AS premium, CAST(value AS DOUBLE) AS value,
                        CAST(flavored AS DOUBLE) AS flavored FROM panel)
        ON price, s, total_packs, packs_per_item_wavg, premium, value, flavored
        INTO NAME variable VALUE v)
SELECT variable, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM lng WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY variable
"""
)


def brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: rows, packs, revenue, their shares, revenue per pack, generic flag."""
    panel = panel_table(spark, data_dir).withColumn("brand", brand_prefix())
    return reports.brand_summary(panel)


BRAND_SUMMARY_SQL = (
    "WITH "
    + PANEL_SQL_CTE
    + """,
b AS (SELECT substr(lpad(prod_id, 11, '0'), 1, 5) AS brand, count(*) AS rows, sum(total_packs) AS packs,
             sum(total_rev) AS revenue, min(CASE WHEN generic_hardcoded > 0 THEN 1 ELSE 0 END) AS generic
      FROM panel GROUP BY 1)
SELECT brand, rows, packs, revenue, rows / sum(rows) OVER () AS row_share, packs / sum(packs) OVER () AS pack_share,
       revenue / sum(revenue) OVER () AS revenue_share,
       CASE WHEN packs <> 0 THEN revenue / packs END AS price_per_pack, CAST(generic AS INTEGER) AS generic
FROM b
"""
)


def attribute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: panel rows, store-months covered, mean flavoured flag, mean share."""
    panel = panel_table(spark, data_dir).withColumn("brand", brand_prefix())
    return reports.attribute_coverage(panel)


ATTRIBUTE_COVERAGE_SQL = (
    "WITH "
    + PANEL_SQL_CTE
    + """
SELECT substr(lpad(prod_id, 11, '0'), 1, 5) AS brand, count(*) AS rows,
       count(DISTINCT (store, month_idx)) AS markets, avg(CAST(coalesce(flavored, 0) AS DOUBLE)) AS flavored_mean,
       avg(prod_mkt_share) AS share_mean
FROM panel GROUP BY 1
"""
)


def attribute_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of store-months selling both flavoured and unflavoured products."""
    return reports.attribute_variation(panel_table(spark, data_dir))


ATTRIBUTE_VARIATION_SQL = (
    "WITH "
    + PANEL_SQL_CTE
    + """,
m AS (SELECT max(coalesce(flavored, 0)) AS hi, min(coalesce(flavored, 0)) AS lo FROM panel GROUP BY store, month_idx)
SELECT count(*) AS n_markets, count(*) FILTER (WHERE hi = 1 AND lo = 0) AS varying_markets,
       (count(*) FILTER (WHERE hi = 1 AND lo = 0)) / count(*) AS share_varying
FROM m
"""
)


def brand_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged sales rows per manufacturer prefix, with percentages and the top-three share."""
    sales = sales_table(spark, data_dir, dims=False).withColumn("brand", manufacturer_prefix("upc", 5))
    return reports.brand_frequency(sales)


BRAND_FREQUENCY_SQL = f"""
WITH valid AS (SELECT {_PAD} AS upc FROM movement WHERE ok = 1 AND move > 0 AND price > 0),
cat AS (SELECT DISTINCT {_PAD} AS pupc FROM upc_catalog),
s AS (SELECT substr(v.upc, 1, 5) AS brand FROM valid v JOIN cat c ON v.upc = c.pupc),
b AS (SELECT brand, count(*) AS rows FROM s GROUP BY brand),
r AS (SELECT brand, rows, round_even(100.0 * rows / (SELECT count(*) FROM s), 2) AS pct,
             CAST(row_number() OVER (ORDER BY rows DESC, brand ASC) AS INTEGER) AS rank FROM b)
SELECT brand, rows, pct, rank, (SELECT sum(pct) FROM r WHERE rank <= 3) AS top_three_pct,
       (SELECT count(*) FROM b) AS n_brands
FROM r
"""


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many merged sales rows carry a product label, and how many are not cigarettes."""
    return reports.label_coverage(sales_table(spark, data_dir, dims=False))


LABEL_COVERAGE_SQL = f"""
WITH valid AS (SELECT {_PAD} AS upc FROM movement WHERE ok = 1 AND move > 0 AND price > 0),
cat AS (SELECT * FROM (SELECT *, {_PAD} AS pupc,
                              row_number() OVER (PARTITION BY {_PAD} ORDER BY row_no) AS rn
                       FROM upc_catalog) WHERE rn = 1),
s AS (SELECT c.* FROM valid v JOIN cat c ON v.upc = c.pupc)
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE generic_hardcoded > 0 OR cigar > 0 OR snuff > 0 OR loose_tobacco > 0) AS labelled_rows,
       CAST(count(*) FILTER (WHERE generic_hardcoded > 0 OR cigar > 0 OR snuff > 0 OR loose_tobacco > 0) AS DOUBLE)
         / nullif(count(*), 0) AS labelled_share,
       count(*) FILTER (WHERE cigar > 0 OR snuff > 0 OR loose_tobacco > 0) AS non_cig_rows,
       CAST(count(*) FILTER (WHERE cigar > 0 OR snuff > 0 OR loose_tobacco > 0) AS DOUBLE) / nullif(count(*), 0)
         AS non_cig_share
FROM s
"""


def price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-store price spread of each product and period."""
    return reports.price_dispersion(panel_table(spark, data_dir))


PRICE_DISPERSION_SQL = (
    "WITH "
    + PANEL_SQL_CTE
    + """,
g AS (SELECT prod_id, month_idx, count(*) AS n_stores, avg(avg_pack_price) AS mean_price,
             stddev_samp(avg_pack_price) AS std_price, min(avg_pack_price) AS min_price,
             max(avg_pack_price) AS max_price
      FROM panel WHERE avg_pack_price IS NOT NULL GROUP BY 1, 2)
SELECT prod_id, month_idx, n_stores, mean_price, std_price, std_price / mean_price AS cv, min_price, max_price
FROM g WHERE n_stores >= 2
"""
)


def store_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's pack-weighted price relative to the chain mean for the same products."""
    return reports.store_price_index(panel_table(spark, data_dir))


STORE_PRICE_INDEX_SQL = (
    "WITH "
    + PANEL_SQL_CTE
    + """,
c AS (SELECT *, avg(avg_pack_price) OVER (PARTITION BY prod_id, month_idx) AS chain_price
      FROM panel WHERE avg_pack_price IS NOT NULL)
SELECT store, month_idx, sum(avg_pack_price * total_packs) / sum(chain_price * total_packs) AS price_index,
       count(*) AS n_products
FROM c GROUP BY 1, 2
"""
)


def traffic_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs sold per thousand customers per store and week."""
    sales = sales_table(spark, data_dir)
    carton = F.when(normalize_text("descrip").rlike(r"(?U)\bCARTONS?\b"), F.lit(1)).otherwise(F.lit(0))
    sales = sales.withColumn("packs", F.col("move") * packs_per_item(carton, F.col("size_carton_pack")))
    out = sales.groupBy("store", "week").agg(F.sum("packs").alias("packs"), F.max("custcount").alias("custcount"))
    per = F.when(F.col("custcount") != 0, F.lit(1000.0) * F.col("packs") / F.col("custcount"))
    return out.withColumn("per_1000", per)


TRAFFIC_CONVERSION_SQL = f"""
WITH valid AS (SELECT {_PAD} AS upc, store, week, move FROM movement WHERE ok = 1 AND move > 0 AND price > 0),
cat AS (SELECT * FROM (SELECT *, {_PAD} AS pupc,
                              row_number() OVER (PARTITION BY {_PAD} ORDER BY row_no) AS rn
                       FROM upc_catalog) WHERE rn = 1),
trf AS (SELECT store, week, custcoun FROM (SELECT *, row_number() OVER (PARTITION BY store, week
        ORDER BY row_no) AS rn FROM store_traffic) WHERE rn = 1),
s AS (SELECT v.store, v.week, v.move * CASE WHEN
          regexp_matches(trim(regexp_replace(upper(coalesce(c.descrip, '')), '[^\\pL\\pN\\pM_&]+', ' ', 'g')),
                         '\\bCARTONS?\\b')
          OR coalesce(regexp_matches(trim(regexp_replace(upper(c.size_carton_pack), '\\s+', ' ', 'g')),
                         '\\b10\\s*CT\\b|\\b10\\s*PK\\b|\\bCARTON\\b'), false) THEN 10.0 ELSE 1.0 END AS packs
      FROM valid v JOIN cat c ON v.upc = c.pupc),
g AS (SELECT store, week, sum(packs) AS packs FROM s GROUP BY 1, 2)
SELECT g.store, g.week, g.packs, t.custcoun AS custcount,
       CASE WHEN t.custcoun <> 0 THEN 1000.0 * g.packs / t.custcoun END AS per_1000
FROM g LEFT JOIN trf t ON g.store = t.store AND g.week = t.week
"""


# ---------------------------------------------------------------------------
# Elasticities and policy tables
# ---------------------------------------------------------------------------


def _policy_panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with a price and a positive share, with brand and flavour flag."""
    panel = panel_table(spark, data_dir)
    rows = panel.filter(F.col("avg_pack_price").isNotNull() & (F.col("prod_mkt_share") > 0))
    return with_product_keys(rows).withColumn("s", F.col("prod_mkt_share"))


def brand_elasticities(
    spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA, beta_f: float = DEFAULT_BETA_F
) -> DataFrame:
    """Brand x brand logit price elasticities and flavour-removal effects."""
    return policy.brand_elasticities(_policy_panel_rows(spark, data_dir), alpha, beta_f)


def elasticity_matrix(
    spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA, beta_f: float = DEFAULT_BETA_F
) -> DataFrame:
    """Brand elasticities as a matrix: a row per affected brand, list entries per shocked brand.

    Both measures are also written as wide tables for spreadsheets, ``price_elasticity_pct`` and
    ``flavored_semi_delta`` in this run's folder, with a column per shocked brand.
    """
    pairs = cut_lineage(brand_elasticities(spark, data_dir, alpha, beta_f))
    folder = run_folder(spark, "elasticity_matrix")
    for value in ("price_elasticity_pct", "flavored_semi_delta"):
        write_table(policy.elasticity_table(pairs, value), f"{folder}/{value}", "csv")
    return policy.elasticity_matrix(pairs)


BRAND_ELASTICITIES_SQL = (
    "WITH "
    + PANEL_SQL_CTE
    + f""",
r AS (SELECT *, substr(lpad(prod_id, 11, '0'), 1, 5) AS brand, CAST(coalesce(flavored, 0) AS DOUBLE) AS f,
             count(*) OVER (PARTITION BY store, month_idx) AS n
      FROM panel WHERE avg_pack_price IS NOT NULL AND prod_mkt_share > 0),
mb AS (SELECT store, month_idx, brand, sum(prod_mkt_share) AS S, sum(prod_mkt_share * avg_pack_price) AS R,
              sum(prod_mkt_share * f) AS F FROM r WHERE n >= 2 GROUP BY 1, 2, 3),
pr AS (SELECT b.brand AS affected_brand, c.brand AS shocked_brand,
              {DEFAULT_ALPHA!r} * (CASE WHEN b.brand = c.brand THEN b.R / b.S ELSE 0 END - c.R) AS e,
              -{DEFAULT_BETA_F!r} * (CASE WHEN b.brand = c.brand THEN b.F ELSE 0 END - b.S * c.F) AS a
       FROM mb b JOIN mb c ON b.store = c.store AND b.month_idx = c.month_idx)
SELECT affected_brand, shocked_brand, avg(e) AS price_elasticity, 100 * avg(e) AS price_elasticity_pct,
       avg(a) AS flavored_semi_delta
FROM pr GROUP BY 1, 2
"""
)


def flavor_policy_scenarios(spark: SparkSession, data_dir: str, beta_f: float = DEFAULT_BETA_F) -> DataFrame:
    """Brand shares observed, at baseline, without flavour utility (A) and with a flavour ban (B)."""
    panel = panel_table(spark, data_dir)
    rows = invert_all_rows(panel)
    rows = with_product_keys(rows.filter(F.col("avg_pack_price").isNotNull() & (F.col("s") > 0)))
    return policy.brand_policy_means(policy_shares(rows, beta_f, "f"))


def invert_all_rows(panel: DataFrame) -> DataFrame:
    """``s``, ``s0`` (from all panel rows of the market, clipped) and ``log_s`` for every row."""
    from scanpanel.operators.grouped import with_group_stats
    from scanpanel.operators.panel import MARKET
    from scanpanel.operators.shares import S0_FLOOR

    rows = with_group_stats(panel.withColumn("s", F.col("prod_mkt_share")), MARKET, {"_inside": F.sum("s")})
    s0 = F.least(F.greatest(F.lit(1.0) - F.col("_inside"), F.lit(S0_FLOOR)), F.lit(1.0 - S0_FLOOR))
    return rows.withColumn("s0", s0).withColumn(
        "log_s", F.when(F.col("s") > 0, F.log(F.col("s")) - F.log(F.col("s0")))
    )


FLAVOR_POLICY_SCENARIOS_SQL = (
    "WITH "
    + PANEL_SQL_CTE
    + f""",
a AS (SELECT *, prod_mkt_share AS s, least(greatest(1 - sum(prod_mkt_share) OVER (PARTITION BY store, month_idx),
             1e-12), 1 - 1e-12) AS s0 FROM panel),
k AS (SELECT *, substr(lpad(prod_id, 11, '0'), 1, 5) AS brand, CAST(coalesce(flavored, 0) AS DOUBLE) AS f,
             least(greatest(ln(s) - ln(s0), -700), 700) AS delta
      FROM a WHERE avg_pack_price IS NOT NULL AND s > 0),
e AS (SELECT *, exp(delta) AS e0, exp(delta - {DEFAULT_BETA_F!r} * f) AS ea,
             CASE WHEN f = 1 THEN 0 ELSE exp(delta) END AS eb FROM k),
sh AS (SELECT *, e0 / (1 + sum(e0) OVER (PARTITION BY store, month_idx)) AS share,
              ea / (1 + sum(ea) OVER (PARTITION BY store, month_idx)) AS share_a,
              eb / (1 + sum(eb) OVER (PARTITION BY store, month_idx)) AS share_b FROM e),
mb AS (SELECT brand, sum(s) AS o, sum(share) AS b0, sum(share_a) AS pa, sum(share_b) AS pb
       FROM sh GROUP BY store, month_idx, brand)
SELECT brand, avg(o) AS share_observed, avg(b0) AS share_baseline, avg(pa) AS share_policy_a,
       avg(pb) AS share_policy_b, avg(pa) - avg(o) AS diff_a, avg(pb) - avg(o) AS diff_b
FROM mb GROUP BY brand
"""
)


def estimation_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demeaned rows whose response, price and instrument are all finite."""
    rows = demeaned_rows(spark, data_dir)
    return rows.filter(finite("log_s_dm") & finite("price_dm") & finite("z_haus_dm"))
