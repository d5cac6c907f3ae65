"""Jobs from laboratory word boxes and the UPC catalogue to an enriched catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanpanel.functions.flags import flag0, trim_ws
from scanpanel.functions.upc import manufacturer_prefix, strip_zeros
from scanpanel.operators import catalog as cat
from scanpanel.operators import layout
from scanpanel.operators.merge import CATALOG_COLUMNS, first_catalog_record
from scanpanel.functions.upc import pad_upc
from scanpanel.operators.movement import is_valid_sale
from scanpanel.plans.common import cut_lineage
from scanpanel.sources import tables as t

# ---------------------------------------------------------------------------
# Lab report extraction
# ---------------------------------------------------------------------------


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    return t.read_report_words(spark, data_dir)


def lab_page_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pages 10-45 that carry a variety-table header line."""
    return layout.table_pages(_words(spark, data_dir))


_LINES_CTE = """
l AS (SELECT doc_id, page, string_agg(text, ' ' ORDER BY x0, text) AS t
      FROM report_words WHERE page BETWEEN 10 AND 45
      GROUP BY doc_id, page, round_even(top / 3, 0)),
pg AS (SELECT DISTINCT doc_id, page FROM l
       WHERE regexp_matches(t, '(?i)\\bbrand\\s+name\\b.*\\bdescription\\b.*\\btar\\b.*\\bnic\\b.*\\bco\\b'))
"""

LAB_PAGE_SELECT_SQL = "WITH " + _LINES_CTE + "SELECT doc_id, page FROM pg"


def _cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    words = _words(spark, data_dir)
    return layout.header_cuts(words, layout.table_pages(words))


def lab_header_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column boundaries and header bottom of each table page."""
    return _cuts(spark, data_dir)


_CUTS_CTE = (
    _LINES_CTE
    + """,
h AS (SELECT w.*, lower(text) AS lab, round_even(top / 3, 0) AS band FROM report_words w
      JOIN pg USING (doc_id, page) WHERE lower(text) IN ('brand', 'name', 'description', 'tar', 'nic', 'co')),
t0 AS (SELECT doc_id, page, arg_min(band, top) AS band FROM h GROUP BY 1, 2),
b AS (SELECT h.* FROM h JOIN t0 USING (doc_id, page, band)),
x AS (SELECT doc_id, page, min(x0) FILTER (WHERE lab = 'brand') AS xb, min(x0) FILTER (WHERE lab = 'name') AS xn,
             min(x0) FILTER (WHERE lab = 'description') AS xd, min(x0) FILTER (WHERE lab = 'tar') AS xt,
             min(x0) FILTER (WHERE lab = 'nic') AS xi, min(x0) FILTER (WHERE lab = 'co') AS xc,
             max(bottom) AS header_bottom FROM b GROUP BY 1, 2),
cuts AS (SELECT doc_id, page, least(xb, xn) AS brand_start, (xd + least(xb, xn)) / 2 AS brand_end,
                (xt + xd) / 2 AS desc_end, (xi + xt) / 2 AS tar_end, (xc + xi) / 2 AS nic_end, header_bottom
         FROM x WHERE xb IS NOT NULL AND xn IS NOT NULL AND xd IS NOT NULL AND xt IS NOT NULL
           AND xi IS NOT NULL AND xc IS NOT NULL)
"""
)

LAB_HEADER_CUTS_SQL = "WITH " + _CUTS_CTE + "SELECT * FROM cuts"


def _assembled(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.assemble_rows(_words(spark, data_dir), _cuts(spark, data_dir))


def lab_row_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table lines below the header split into brand, description and measure cells."""
    return _assembled(spark, data_dir)


def _salvaged(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.salvage_measures(_assembled(spark, data_dir))


def lab_measure_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled lines with three valid measures, recovered from misplaced cells where needed."""
    return _salvaged(spark, data_dir)


def _repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.repair_brand(_salvaged(spark, data_dir))


def lab_brand_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands with spilled description words moved back, and tested / value-brand flags."""
    return _repaired(spark, data_dir).select(*layout.LINE, "brand", "descr", "manufacturer_tested", "value_brand")


def lab_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size class and thirteen flags of each lab variety description."""
    return layout.lab_features(_repaired(spark, data_dir)).select(*layout.LINE, "size", *layout.LAB_FLAG_COLUMNS)


def censored_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Censoring operator and numeric value of each lab measure."""
    return layout.censored_measures(_salvaged(spark, data_dir)).select(
        *layout.LINE, "tar_op", "tar_value", "nic_op", "nic_value", "co_op", "co_value"
    )


def lab_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extracted lab table, checkpointed: lexicon, level means and lookups all reuse it."""
    return cut_lineage(layout.extract_lab_table(_words(spark, data_dir)))


def lab_report_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lab table of tested varieties with tar, nicotine and CO from every report."""
    return lab_table(spark, data_dir)


def lab_table_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repaired brand: varieties, manufacturer-tested share and censored or missing measures."""
    lab = lab_table(spark, data_dir)
    return lab.groupBy("brand").agg(
        F.count(F.lit(1)).alias("varieties"),
        F.avg("manufacturer_tested").alias("tested_share"),
        F.count_if(F.col("tar_op") == "<").alias("censored_tar"),
        F.count_if(F.col("nic_op") == "<").alias("censored_nic"),
        F.count_if(F.col("co_op") == "<").alias("censored_co"),
        F.count_if(F.col("tar_value").isNull() | F.col("nic_value").isNull() | F.col("co_value").isNull()).alias(
            "missing_measures"
        ),
    )


# ---------------------------------------------------------------------------
# Catalogue enrichment
# ---------------------------------------------------------------------------


def catalog_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size class, pack class and keyword flags of each catalogue description."""
    feats = cat.text_features(t.read_catalog(spark, data_dir))
    return feats.select(
        "row_no", "size", "pack", "menthol", "dlx", "special", "supslim", "slim", "generic", "carton", "single", "pack_kw"
    )


def _lexicon(spark: SparkSession, data_dir: str, brands: Sequence[str] | None = None) -> DataFrame:
    """Match patterns of the given brand names, by default of the repaired brands and the aliases."""
    if brands is not None:
        return cat.brand_lexicon(spark.createDataFrame([(b,) for b in brands], "brand string"), aliases=())
    return cat.brand_lexicon(cut_lineage(_repaired(spark, data_dir)))


def brand_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand list and whole-word patterns for catalogue matching: lab brands plus aliases."""
    return cat.brand_lexicon(lab_table(spark, data_dir)).select("brand", "from_lab", "pattern", "key", "n_chars")


def brand_match(spark: SparkSession, data_dir: str, brands: Sequence[str] | None = None) -> DataFrame:
    """The longest listed brand found as whole words in each catalogue description."""
    return cat.match_brand(t.read_catalog(spark, data_dir), _lexicon(spark, data_dir, brands))


def tnco_level_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab tar, nicotine and CO means per brand-size-pack, brand-size and brand."""
    return cat.level_means(lab_table(spark, data_dir)).select(
        "level", "brand", "size", "pack", "tar_mean", "nic_mean", "co_mean", "n_rows"
    )


def enriched_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.enrich_catalog(t.read_catalog(spark, data_dir), lab_table(spark, data_dir))


def tnco_fallback_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab means attached to each catalogue UPC from the most specific existing level."""
    first = first_catalog_record(t.read_catalog(spark, data_dir))
    enriched = cat.enrich_catalog(first, lab_table(spark, data_dir))
    return enriched.select("upc", "brand", "size", "pack", "tnco_key_level", "tar_mean", "nic_mean", "co_mean")


ENRICHED_COLUMNS = [
    *CATALOG_COLUMNS,
    "row_no",
    "brand",
    "size",
    "pack",
    "menthol",
    "dlx",
    "special",
    "supslim",
    "slim",
    "generic",
    "carton",
    "single",
    "pack_kw",
    "tnco_key_level",
    "tar_mean",
    "nic_mean",
    "co_mean",
]


def catalog_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue record with matched brand, text features and lab means with their level."""
    return enriched_catalog(spark, data_dir).select(*ENRICHED_COLUMNS)


def catalog_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the catalogue gets a clear brand and lab means."""
    return cat.match_audit(enriched_catalog(spark, data_dir))


# ---------------------------------------------------------------------------
# Product, owner and nest keys
# ---------------------------------------------------------------------------


def branded_catalog(spark: SparkSession, data_dir: str, brands: Sequence[str] | None = None) -> DataFrame:
    """First catalogue record per padded UPC with its matched brand."""
    first = first_catalog_record(t.read_catalog(spark, data_dir))
    matched = cat.match_brand(first, _lexicon(spark, data_dir, brands), id_col="upc")
    return first.join(matched, "upc", "left")


def pooled_product_keys(df: DataFrame) -> DataFrame:
    """Pooled product type and id: non-cigarette types and brandless generics pool into one product."""
    blank = F.coalesce(trim_ws("brand"), F.lit("")) == ""
    ptype = (
        F.when(flag0("cigar") == 1, F.lit("cigar"))
        .when(flag0("snuff") == 1, F.lit("snuff"))
        .when(flag0("loose_tobacco") == 1, F.lit("loose_tobacco"))
        .otherwise(F.lit("cigarette"))
    )
    df = df.withColumn("prod_type", ptype)
    pid = (
        F.when((F.col("prod_type") == "cigarette") & ~blank, strip_zeros("upc"))
        .when((F.col("prod_type") == "cigarette") & blank & (flag0("generic_hardcoded") == 1), F.lit("generic"))
        .when(F.col("prod_type") != "cigarette", F.col("prod_type"))
        .otherwise(F.lit("unbranded"))
    )
    return df.withColumn("prod_id", pid).withColumn("prod_key", F.concat_ws("|", "prod_type", "prod_id"))


def product_keys_pooled(spark: SparkSession, data_dir: str, brands: Sequence[str] | None = None) -> DataFrame:
    """Pooled product type, id and key of every UPC that occurs in the merged sales."""
    sold = t.read_movement(spark, data_dir).filter(is_valid_sale()).select(pad_upc("upc").alias("upc")).distinct()
    keyed = pooled_product_keys(branded_catalog(spark, data_dir, brands).join(sold, "upc", "left_semi"))
    return keyed.select("upc", "prod_type", "prod_id", "prod_key")


def firm_id_column(digits: int = 5):
    generic = (
        (F.coalesce(trim_ws("brand"), F.lit("")) == "")
        | (flag0("generic_hardcoded") == 1)
        | (flag0("generic_automated") == 1)
        | (flag0("value") == 1)
    )
    norm = strip_zeros("upc")
    return (
        F.when(~generic, F.lower(trim_ws("brand")))
        .when(F.length(norm) >= digits, manufacturer_prefix(norm, digits))
        .otherwise(F.lit("unk"))
    )


def firm_ids(spark: SparkSession, data_dir: str, digits: int = 5, brands: Sequence[str] | None = None) -> DataFrame:
    """Owner id of each UPC: its brand if branded, else a manufacturer prefix, else ``unk``."""
    return branded_catalog(spark, data_dir, brands).select("upc", firm_id_column(digits).alias("firm_id"))


def brand_nest_columns():
    key = F.lower(trim_ws("brand"))
    key = F.when(F.coalesce(key, F.lit("")) == "", F.lit("generic")).when(
        flag0("generic_hardcoded") == 1, F.lit("generic")
    ).otherwise(key)
    return key


def brand_nest_keys(spark: SparkSession, data_dir: str, brands: Sequence[str] | None = None) -> DataFrame:
    """Lower-cased brand key and nest (generic or branded) of each UPC."""
    out = branded_catalog(spark, data_dir, brands).withColumn("brand_key", brand_nest_columns())
    nest = F.when(F.col("brand_key") == "generic", F.lit("generic")).otherwise(F.lit("branded"))
    return out.select("upc", "brand_key", nest.alias("nest"))


def catalog_review_list(spark: SparkSession, data_dir: str, brands: Sequence[str] | None = None) -> DataFrame:
    """Sold products whose catalogue record needs a look before a study, with the revenue that depends on each.

    ``problems`` names what is wrong: no record at all, neither a brand nor a type that needs none,
    a flavour that is unknown or contradicted by the description, or records that contradict each other.
    """
    sold = t.read_movement(spark, data_dir).filter(is_valid_sale())
    per_item = F.when(F.col("qty") == 0, F.lit(1.0)).otherwise(F.coalesce("qty", F.lit(1.0)))
    revenue = sold.groupBy(pad_upc("upc").alias("upc")).agg(F.sum(F.col("price") * F.col("move") / per_item).alias("revenue"))

    stated = F.struct("descrip", *t.CATALOG_FLAGS)
    every = t.read_catalog(spark, data_dir).groupBy(pad_upc("upc").alias("upc"))
    clash = every.agg((F.min(stated) != F.max(stated)).alias("clash"))
    records = cat.text_features(branded_catalog(spark, data_dir, brands)).join(clash, "upc")

    needs_none = [flag0(c) == 1 for c in ("generic_hardcoded", "cigar", "snuff", "loose_tobacco")]
    unlabelled = F.coalesce(trim_ws("brand"), F.lit("")) == ""
    for exempt in needs_none:
        unlabelled = unlabelled & ~exempt
    tests = {
        "no_label": unlabelled,
        "flavor": F.col("flavored").isNull() | ((F.col("flavored") == 0) & (F.col("menthol") == 1)),
        "conflict": F.col("clash"),
    }
    found = F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in tests.items()]))
    problems = records.select("upc", "descrip", found.alias("problems"))
    out = revenue.join(problems, "upc", "left").withColumn("problems", F.coalesce("problems", F.array(F.lit("no_record"))))
    return out.filter(F.size("problems") > 0).select("upc", "descrip", "problems", "revenue")
