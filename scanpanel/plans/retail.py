"""Assortment, price and promotion reports straight from the movement feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanpanel.functions.calendar import retail_month_columns
from scanpanel.functions.flags import flag0
from scanpanel.functions.upc import manufacturer_prefix, pad_upc
from scanpanel.operators.movement import PROMO_CODES, current_movement, is_valid_sale, normalize_sale
from scanpanel.operators.merge import first_catalog_record
from scanpanel.plans.common import pad_upc_sql
from scanpanel.sources import tables as t

_PAD = pad_upc_sql("upc")


def _valid_with_months(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    valid = t.read_movement(spark, data_dir).filter(is_valid_sale())
    first_week = valid.select(F.min("week")).scalar()
    month = retail_month_columns(F.col("week"), first_week)["month_idx"]
    return valid.select(pad_upc("upc").alias("upc"), "store", month.alias("month_idx"), *cols)


def approx_distinct_upcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct UPCs sold per store and four-week month.

    Computed exactly by a two-level aggregation (distinct store-month-UPC
    keys, then a count), which combines on the map side; it meets any stated
    error bound and is exact for small assortments, where sketches are not.
    """
    rows = _valid_with_months(spark, data_dir)
    keys = rows.groupBy("store", "month_idx", "upc").agg(F.count(F.lit(1)).alias("_n"))
    return keys.groupBy("store", "month_idx").agg(F.count(F.lit(1)).alias("n_upcs"))


APPROX_DISTINCT_UPCS_SQL = f"""
WITH v AS (SELECT {_PAD} AS upc, store, week FROM movement WHERE ok = 1 AND move > 0 AND price > 0),
b AS (SELECT min(week) AS w0 FROM v)
SELECT store, (week - w0) // 4 + 1 AS month_idx, count(DISTINCT upc) AS n_upcs FROM v, b GROUP BY 1, 2
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile unit price per manufacturer and month by a quantile sketch.

    ``percentile_approx`` keeps a mergeable sketch per group with rank error
    at most ``n / accuracy``, combined partially on the map side.
    """
    rows = _valid_with_months(spark, data_dir, "price", "qty")
    unit = F.when(F.col("qty") > 0, F.col("price") / F.col("qty")).otherwise(F.col("price"))
    rows = rows.select(manufacturer_prefix("upc", 5).alias("manufacturer"), "month_idx", unit.alias("unit_price"))
    q = rows.groupBy("manufacturer", "month_idx").agg(
        F.percentile_approx("unit_price", [0.5, 0.9], accuracy).alias("_q")
    )
    return q.select("manufacturer", "month_idx", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def top_upcs_by_store(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each store's ``k`` best-selling UPCs by units over the whole period.

    Units are summed per store and UPC first; the ranking window then runs
    over one row per UPC of a store, not over weekly rows.
    """
    valid = t.read_movement(spark, data_dir).filter(is_valid_sale())
    per = valid.groupBy("store", pad_upc("upc").alias("upc")).agg(F.sum("move").alias("units"))
    w = Window.partitionBy("store").orderBy(F.col("units").desc(), F.col("upc").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("store", F.col("rank").cast("int"), "upc", "units")


TOP_UPCS_BY_STORE_SQL = f"""
WITH u AS (SELECT store, {_PAD} AS upc, sum(move) AS units FROM movement WHERE ok = 1 AND move > 0 AND price > 0
           GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY store ORDER BY units DESC, upc ASC) AS rank FROM u)
SELECT store, CAST(rank AS INTEGER) AS rank, upc, units FROM r WHERE rank <= 10
"""


def promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly units of each UPC in promotion rows against regular rows."""
    valid = t.read_movement(spark, data_dir).filter(is_valid_sale())
    code = normalize_sale("sale")
    promo = code.isin(*PROMO_CODES)
    regular = code.isNull()
    rows = valid.select(pad_upc("upc").alias("upc"), "move", promo.alias("_p"), regular.alias("_r"))
    per = rows.groupBy("upc").agg(
        F.count_if("_p").alias("promo_rows"),
        F.count_if("_r").alias("regular_rows"),
        F.avg(F.when(F.col("_p"), F.col("move"))).alias("promo_units"),
        F.avg(F.when(F.col("_r"), F.col("move"))).alias("regular_units"),
    )
    per = per.filter((F.col("promo_rows") > 0) & (F.col("regular_rows") > 0))
    return per.withColumn("lift", F.try_divide(F.col("promo_units"), F.col("regular_units")))


PROMO_LIFT_SQL = f"""
WITH v AS (SELECT {_PAD} AS upc, move,
                  CASE WHEN upper(trim(sale)) = '' THEN NULL ELSE upper(trim(sale)) END AS code
           FROM movement WHERE ok = 1 AND move > 0 AND price > 0),
g AS (SELECT upc, count(*) FILTER (WHERE code IN ('B', 'S', 'C')) AS promo_rows,
             count(*) FILTER (WHERE code IS NULL) AS regular_rows,
             avg(move) FILTER (WHERE code IN ('B', 'S', 'C')) AS promo_units,
             avg(move) FILTER (WHERE code IS NULL) AS regular_units
      FROM v GROUP BY upc)
SELECT upc, promo_rows, regular_rows, promo_units, regular_units, promo_units / regular_units AS lift
FROM g WHERE promo_rows > 0 AND regular_rows > 0
"""


def sales_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, units and revenue of every movement row per week, by what became of it on its way into the panel."""
    known = first_catalog_record(t.read_catalog(spark, data_dir))
    cigarette = (flag0("cigarettes") > 0) | (flag0("generic_hardcoded") > 0)
    known = known.select("upc", cigarette.alias("cigarette"))
    rows = t.read_movement(spark, data_dir).withColumn("upc", pad_upc("upc")).join(known, "upc", "left")
    ok, move, price, qty = (F.col(c) for c in ("ok", "move", "price", "qty"))
    outcome = (
        F.when(~ok.eqNullSafe(F.lit(1)), "not_ok")
        .when(move.isNull() | (move <= 0), "bad_move")
        .when(price.isNull() | (price <= 0), "bad_price")
        .when(F.col("cigarette").isNull(), "no_catalogue")
        .when(~F.col("cigarette"), "not_cigarette")
        .when(qty.isNull() | (qty < 0), "bad_qty")
        .otherwise("used")
    )
    bundle = F.when(qty.isNull() | (qty == 0), 1.0).otherwise(qty)
    revenue = F.coalesce(price * move / bundle, F.lit(0.0))
    return rows.groupBy("week", outcome.alias("outcome")).agg(
        F.count("*").alias("rows"), F.sum(F.coalesce(move, F.lit(0.0))).alias("units"), F.sum(revenue).alias("revenue")
    )


CUT_DEPTH = 0.08  # how far below its usual price a product must be
WEEKS_AROUND = 6  # weeks before and after that make the usual price


def price_cut_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temporary price cuts, found from the prices: a row per run of cut weeks of a product in a store.

    The usual price is the median over the weeks around. ``coded_weeks`` counts weeks with a
    promotion code, so that missing codes show.
    """
    rows = current_movement(t.read_movement(spark, data_dir))
    rows = rows.filter((F.col("ok") == 1) & (F.col("move") > 0) & (F.col("price") > 0) & (F.col("qty") > 0))
    series = Window.partitionBy("upc", "store").orderBy("week")
    around = F.sort_array(F.collect_list("unit_price").over(series.rangeBetween(-WEEKS_AROUND, WEEKS_AROUND)))
    rows = rows.withColumn("unit_price", F.col("price") / F.col("qty")).withColumn("around", around)
    last = F.size("around") - 1
    usual = (F.get("around", F.floor(last / 2).cast("int")) + F.get("around", F.ceil(last / 2).cast("int"))) / 2
    cut = rows.withColumn("depth", 1 - F.col("unit_price") / usual).filter(F.col("depth") > CUT_DEPTH + 1e-9)
    spells = cut.withColumn("spell", F.col("week") - F.row_number().over(series)).groupBy("upc", "store", "spell")
    return spells.agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.sum("move").alias("units"),
        F.avg("depth").alias("depth"),
        F.count_if(normalize_sale("sale").isin(list(PROMO_CODES))).alias("coded_weeks"),
    ).drop("spell")


PRICE_CUT_SPELLS_SQL = f"""
WITH d AS (
  SELECT {_PAD} AS upc, store, week, move, price / qty AS u, sale, ok, price, qty,
         row_number() OVER (PARTITION BY {_PAD}, store, week ORDER BY loaded_at DESC, row_no DESC) AS rn
  FROM movement),
m AS (
  SELECT *, 1 - u / median(u) OVER (PARTITION BY upc, store ORDER BY week RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING) AS depth
  FROM d WHERE rn = 1 AND ok = 1 AND move > 0 AND price > 0 AND qty > 0),
c AS (SELECT *, week - row_number() OVER (PARTITION BY upc, store ORDER BY week) AS spell FROM m WHERE depth > 0.08 + 1e-9)
SELECT upc, store, min(week) AS first_week, max(week) AS last_week, sum(move) AS units, avg(depth) AS depth,
       count(*) FILTER (upper(trim(sale)) IN ('B', 'S', 'C')) AS coded_weeks
FROM c GROUP BY upc, store, spell
"""
