"""Ingest and keyed-cleaning jobs over the raw delivery tables.

Each job takes a Spark session and the folder holding the tables and returns
its result as a DataFrame.  The ``*_SQL`` constants state the same result in
plain SQL over views named after the tables; the test suite runs them in
DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanpanel.functions.calendar import calendar_month_columns, retail_month_columns
from scanpanel.functions.text import normalize_text, packs_per_item
from scanpanel.operators.merge import (
    CATALOG_COLUMNS,
    first_catalog_record,
    first_demo_record,
    first_traffic_record,
    join_key_report,
)
from scanpanel.operators.movement import (
    current_movement,
    is_valid_sale,
    sale_flags,
    split_ingest,
    upc_codes,
    weekly_validity,
)
from scanpanel.plans.common import materialize, pad_upc_sql, run_folder
from scanpanel.sources import tables as t

_PAD = pad_upc_sql("upc")


def movement_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean movement rows; rejected rows are written to a quarantine table with a reason."""
    clean, quarantine = split_ingest(t.read_movement(spark, data_dir))
    folder = run_folder(spark, "movement_ingest")
    quarantine.write.parquet(f"{folder}/quarantine")
    return materialize(spark, clean, f"{folder}/clean")


MOVEMENT_INGEST_SQL = f"""
SELECT {_PAD} AS upc, store, week, move, price, qty, profit,
       CASE WHEN upper(trim(sale)) = '' THEN NULL ELSE upper(trim(sale)) END AS sale,
       ok, loaded_at, row_no
FROM movement
WHERE ok = 1 AND move > 0 AND price > 0 AND qty IS NOT NULL
"""


def movement_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current movement row per (padded UPC, store, week): latest arrival wins."""
    return current_movement(t.read_movement(spark, data_dir))


MOVEMENT_DEDUPE_SQL = f"""
SELECT upc, store, week, move, price, qty, profit, sale, ok, loaded_at, row_no FROM (
  SELECT {_PAD} AS upc, store, week, move, price, qty, profit, sale, ok, loaded_at, row_no,
         row_number() OVER (PARTITION BY {_PAD}, store, week ORDER BY loaded_at DESC, row_no DESC) AS rn
  FROM movement) WHERE rn = 1
"""


def catalog_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalogue record per padded UPC, the first in file order."""
    return first_catalog_record(t.read_catalog(spark, data_dir)).select(*CATALOG_COLUMNS, "row_no")


CATALOG_KEEP_FIRST_SQL = f"""
SELECT upc, com_code, nitem, descrip, size_carton_pack, "case", cigarettes, generic_hardcoded,
       generic_automated, value, premium, flavored, cigar, snuff, loose_tobacco, implied_discount, row_no
FROM (SELECT * REPLACE ({_PAD} AS upc),
             row_number() OVER (PARTITION BY {_PAD} ORDER BY row_no) AS rn
      FROM upc_catalog) WHERE rn = 1
"""


def traffic_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One customer count per store and week, the first record in file order."""
    return first_traffic_record(t.read_traffic(spark, data_dir))


TRAFFIC_KEEP_FIRST_SQL = """
SELECT store, week, custcoun AS custcount FROM (
  SELECT *, row_number() OVER (PARTITION BY store, week ORDER BY row_no) AS rn FROM store_traffic)
WHERE rn = 1
"""


def demo_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One demographics row per store, the first record in file order."""
    return first_demo_record(t.read_demo(spark, data_dir))


DEMO_KEEP_FIRST_SQL = """
SELECT store, zone, income, educ, hsizeavg, age9, age60, ethnic, nocar, poverty FROM (
  SELECT *, row_number() OVER (PARTITION BY store ORDER BY row_no) AS rn FROM store_demo)
WHERE rn = 1
"""


def join_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated join keys of the catalogue, traffic and demographics tables."""
    return join_key_report(
        t.read_catalog(spark, data_dir), t.read_traffic(spark, data_dir), t.read_demo(spark, data_dir)
    )


JOIN_KEY_CHECK_SQL = f"""
SELECT 'upc_catalog' AS source, {_PAD} AS key, count(*) AS rows FROM upc_catalog
GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'store_traffic', CAST(store AS VARCHAR) || '|' || CAST(week AS VARCHAR), count(*) FROM store_traffic
GROUP BY store, week HAVING count(*) > 1
UNION ALL
SELECT 'store_demo', CAST(store AS VARCHAR), count(*) FROM store_demo GROUP BY store HAVING count(*) > 1
"""


def upc_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw UPC text of movement and catalogue with its padded, digit and product codes."""
    return upc_codes(t.read_movement(spark, data_dir), t.read_catalog(spark, data_dir))


UPC_NORMALIZE_SQL = """
WITH raw AS (SELECT upc FROM movement WHERE upc IS NOT NULL
             UNION SELECT upc FROM upc_catalog WHERE upc IS NOT NULL),
p AS (SELECT upc AS raw_upc,
             lpad(coalesce(regexp_extract(upc, '([0-9]+)', 1), ''),
                  CAST(greatest(length(coalesce(regexp_extract(upc, '([0-9]+)', 1), '')), 11) AS INTEGER),
                  '0') AS upc_padded,
             regexp_replace(upc, '[^0-9]', '', 'g') AS upc_digits
      FROM raw)
SELECT raw_upc, upc_padded, upc_digits, regexp_replace(upc_padded, '^0+', '') AS upc_norm FROM p
"""


def movement_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts of rows failing the pre-merge tests, valid rows and late arrivals."""
    return weekly_validity(t.read_movement(spark, data_dir), t.read_week_dates(spark, data_dir))


MOVEMENT_VALIDITY_SQL = """
SELECT m.week, count(*) AS rows,
       count(*) FILTER (WHERE ok IS NULL OR ok <> 1) AS not_ok,
       count(*) FILTER (WHERE move IS NULL OR move <= 0) AS bad_move,
       count(*) FILTER (WHERE price IS NULL OR price <= 0) AS bad_price,
       count(*) FILTER (WHERE ok = 1 AND move > 0 AND price > 0) AS valid_rows,
       count(*) FILTER (WHERE d.end_date IS NOT NULL AND
            epoch_us(m.loaded_at) > (CAST(d.end_date - DATE '1970-01-01' AS BIGINT) + 29) * 86400000000)
            AS late_rows
FROM movement m LEFT JOIN week_dates d ON m.week = d.week
GROUP BY m.week
"""


def upc_pack_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs per sold unit of each catalogue UPC: 10 for cartons and ten-packs, else 1."""
    first = first_catalog_record(t.read_catalog(spark, data_dir))
    carton = F.when(normalize_text("descrip").rlike(r"(?U)\bCARTONS?\b"), F.lit(1)).otherwise(F.lit(0))
    return first.select(
        "upc",
        carton.cast("int").alias("carton"),
        packs_per_item(carton, F.col("size_carton_pack")).alias("packs_per_item"),
    )


UPC_PACK_SIZE_SQL = f"""
WITH f AS (SELECT * FROM (SELECT {_PAD} AS upc, descrip, size_carton_pack,
                           row_number() OVER (PARTITION BY {_PAD} ORDER BY row_no) AS rn FROM upc_catalog)
           WHERE rn = 1),
n AS (SELECT upc, trim(regexp_replace(upper(coalesce(descrip, '')), '[^\\pL\\pN\\pM_&]+', ' ', 'g')) AS t,
             trim(regexp_replace(upper(size_carton_pack), '\\s+', ' ', 'g')) AS s FROM f)
SELECT upc,
       CAST(CASE WHEN regexp_matches(t, '\\bCARTONS?\\b') THEN 1 ELSE 0 END AS INTEGER) AS carton,
       CASE WHEN regexp_matches(t, '\\bCARTONS?\\b')
              OR coalesce(regexp_matches(s, '\\b10\\s*CT\\b|\\b10\\s*PK\\b|\\bCARTON\\b'), false)
            THEN 10.0 ELSE 1.0 END AS packs_per_item
FROM n
"""


def _valid_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return t.read_movement(spark, data_dir).filter(is_valid_sale()).select("week").distinct()


def retail_month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-week retail month, 52-week year and label of each week of valid movement."""
    weeks = _valid_weeks(spark, data_dir)
    cols = retail_month_columns(F.col("week"), weeks.select(F.min("week")).scalar())
    return weeks.select("week", *[cols[k].alias(k) for k in ("year52", "m4", "month_idx", "month_label")])


RETAIL_MONTH_INDEX_SQL = """
WITH w AS (SELECT DISTINCT week FROM movement WHERE ok = 1 AND move > 0 AND price > 0),
b AS (SELECT min(week) AS w0 FROM w)
SELECT week, (week - w0) // 52 + 1 AS year52, ((week - w0) % 52) // 4 + 1 AS m4,
       (week - w0) // 4 + 1 AS month_idx,
       'Y' || CAST((week - w0) // 52 + 1 AS VARCHAR) || '-M' || CAST(((week - w0) % 52) // 4 + 1 AS VARCHAR)
         AS month_label
FROM w, b
"""


def calendar_month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar month of each valid week's start date, indexed from the earliest month."""
    weeks = _valid_weeks(spark, data_dir).join(
        F.broadcast(t.read_week_dates(spark, data_dir).select("week", "start_date")), "week", "inner"
    )
    first_ym = weeks.select(F.min(F.year("start_date") * 12 + F.month("start_date") - 1)).scalar()
    cols = calendar_month_columns(F.col("start_date"), first_ym)
    return weeks.select("week", *[cols[k].alias(k) for k in ("cal_year", "cal_month", "month_label", "month_idx")])


CALENDAR_MONTH_INDEX_SQL = """
WITH w AS (SELECT DISTINCT m.week, d.start_date FROM movement m JOIN week_dates d ON m.week = d.week
           WHERE ok = 1 AND move > 0 AND price > 0),
b AS (SELECT min(year(start_date) * 12 + month(start_date) - 1) AS ym0 FROM w)
SELECT week, CAST(year(start_date) AS INTEGER) AS cal_year, CAST(month(start_date) AS INTEGER) AS cal_month,
       strftime(start_date, '%Y-%m') AS month_label,
       CAST(year(start_date) * 12 + month(start_date) - 1 - ym0 + 1 AS BIGINT) AS month_idx
FROM w, b
"""


def sale_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct promotion code, its yes/no flag and how many rows carry it."""
    return sale_flags(t.read_movement(spark, data_dir))


SALE_FLAG_SQL = """
SELECT sale,
       CAST(CASE WHEN try_cast(trim(sale) AS DOUBLE) > 0 THEN 1
                 WHEN upper(trim(sale)) IN ('Y', 'YES', 'T', 'TRUE') THEN 1 ELSE 0 END AS INTEGER) AS flag,
       count(*) AS rows
FROM movement GROUP BY sale
"""
