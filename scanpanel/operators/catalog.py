"""Catalogue enrichment: text features, brand matching and lab measure lookup.

A brand matches when its normalised words occur in the description as whole
words, with optional white space between them.  Such a match covers whole
tokens, so every run of consecutive tokens, written without spaces, is joined
to the brands' space-free keys; the regular expression verifies the few rows
that meet.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanpanel.functions.flags import trim_ws
from scanpanel.functions.text import (
    BRAND_ALIASES,
    catalog_flags,
    normalize_text,
    pack_class,
    size_class,
)

LEVELS = ("brand+size+pack", "brand+size", "brand")


def text_features(catalog: DataFrame, text: str = "descrip") -> DataFrame:
    """Size class, pack class and keyword flags of each catalogue description."""
    t = normalize_text(text)
    return catalog.withColumns({"size": size_class(t), "pack": pack_class(t), **catalog_flags(t)})


def brand_lexicon(lab: DataFrame, aliases: Iterable[str] = BRAND_ALIASES) -> DataFrame:
    """Distinct non-empty repaired lab brands plus aliases, with their match patterns.

    ``from_lab`` marks brands spelled as in the lab table (they win ties);
    ``pattern`` is the normalised words joined by optional white space inside
    word boundaries; ``key`` is the space-free normalised text.
    """
    spark = lab.sparkSession
    from_lab = lab.select(trim_ws("brand").alias("brand")).filter(F.col("brand") != "").distinct()
    from_lab = from_lab.withColumn("from_lab", F.lit(1))
    alias = spark.createDataFrame([(a, 0) for a in aliases], "brand string, from_lab int")
    both = from_lab.unionByName(alias).groupBy("brand").agg(F.max("from_lab").alias("from_lab"))
    norm = normalize_text("brand")
    words = F.filter(F.split(norm, " "), lambda w: w != "")
    pattern = F.concat(F.lit("(?U)\\b"), F.array_join(words, "\\s*"), F.lit("\\b"))
    out = both.select(
        "brand",
        F.col("from_lab").cast("int").alias("from_lab"),
        pattern.alias("pattern"),
        F.regexp_replace(norm, " ", "").alias("key"),
        F.length("brand").alias("n_chars"),
    )
    return out.filter(F.col("key") != "")


def tokens(norm_text: str | F.Column) -> F.Column:
    """Runs of word characters and runs of ``&`` of a normalised text, in order."""
    return F.regexp_extract_all(norm_text, F.lit(r"(?U)(\w+|&+)"), F.lit(1))


def match_brand(catalog: DataFrame, lexicon: DataFrame, text: str = "descrip", id_col: str = "row_no") -> DataFrame:
    """The longest matching lexicon brand of each catalogue row (null when none).

    Ties: brands from the lab first, then alphabetical order.
    """
    desc = catalog.select(id_col, normalize_text(text).alias("_t")).withColumn("_w", tokens("_t"))
    longest = lexicon.agg(F.max(F.size(tokens(normalize_text("brand"))))).first()[0] or 0
    runs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size("_w")),
            lambda i: F.transform(
                F.sequence(F.lit(1), F.least(F.lit(max(longest, 1)), F.size("_w") - i + 1)),
                lambda n: F.array_join(F.slice("_w", i, n), ""),
            ),
        )
    )
    keyed = desc.filter(F.size("_w") > 0).select(id_col, "_t", F.explode(F.array_distinct(runs)).alias("key"))
    cand = keyed.join(lexicon, "key", "inner")
    cand = cand.filter(F.expr("_t rlike pattern"))
    best = cand.groupBy(id_col).agg(
        F.min_by("brand", F.struct(-F.col("n_chars"), -F.col("from_lab"), F.col("brand"))).alias("brand")
    )
    return catalog.select(id_col).join(best, id_col, "left")


def level_means(lab: DataFrame) -> DataFrame:
    """Mean tar, nicotine and CO per (brand, size, pack), (brand, size) and brand.

    Blank brands are skipped, a missing size is ``Reg``, the pack is HP, else
    SP, else UNK.  A key exists only if some measure of it is non-null; each
    mean skips nulls.  One rollup produces all three levels.
    """
    rows = lab.select(
        trim_ws("brand").alias("brand"),
        F.coalesce(trim_ws("size"), F.lit("Reg")).alias("size"),
        F.when(F.col("hp") == 1, F.lit("HP")).when(F.col("sp") == 1, F.lit("SP")).otherwise(F.lit("UNK")).alias("pack"),
        F.col("tar_value").alias("tar"),
        F.col("nic_value").alias("nic"),
        F.col("co_value").alias("co"),
    ).filter((F.col("brand") != "") & F.coalesce("tar", "nic", "co").isNotNull())
    rolled = rows.rollup("brand", "size", "pack").agg(
        F.grouping_id().alias("_g"),
        F.avg("tar").alias("tar_mean"),
        F.avg("nic").alias("nic_mean"),
        F.avg("co").alias("co_mean"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    level = F.when(F.col("_g") == 0, F.lit(LEVELS[0])).when(F.col("_g") == 1, F.lit(LEVELS[1])).when(
        F.col("_g") == 3, F.lit(LEVELS[2])
    )
    return rolled.withColumn("level", level).filter(F.col("level").isNotNull()).drop("_g")


def fallback_lookup(df: DataFrame, means: DataFrame, digits: int = 3) -> DataFrame:
    """Attach the means of the most specific level whose key exists.

    Full key only for packs HP or SP, then brand+size, then brand; all three
    measures come from that level, rounded half-to-even to ``digits``.
    """

    def level(name: str, keys: list[str], tag: str) -> DataFrame:
        m = means.filter(F.col("level") == name)
        return m.select(
            *[F.col(k).alias(f"_{tag}_{k}") for k in keys],
            F.struct(
                F.lit(name).alias("level"),
                F.col("tar_mean").alias("tar"),
                F.col("nic_mean").alias("nic"),
                F.col("co_mean").alias("co"),
            ).alias(f"_{tag}"),
        )

    full = level(LEVELS[0], ["brand", "size", "pack"], "l1")
    bs = level(LEVELS[1], ["brand", "size"], "l2")
    b = level(LEVELS[2], ["brand"], "l3")
    out = df.join(
        full,
        (df["brand"] == full["_l1_brand"]) & (df["size"] == full["_l1_size"]) & (df["pack"] == full["_l1_pack"])
        & df["pack"].isin("HP", "SP"),
        "left",
    )
    out = out.join(bs, (out["brand"] == bs["_l2_brand"]) & (out["size"] == bs["_l2_size"]), "left")
    out = out.join(b, out["brand"] == b["_l3_brand"], "left")
    hit = F.coalesce("_l1", "_l2", "_l3")
    out = out.withColumns(
        {
            "tnco_key_level": F.coalesce(hit["level"], F.lit("none")),
            "tar_mean": F.bround(hit["tar"], digits),
            "nic_mean": F.bround(hit["nic"], digits),
            "co_mean": F.bround(hit["co"], digits),
        }
    )
    return out.drop(*[c for c in out.columns if c.startswith("_l")])


def enrich_catalog(catalog: DataFrame, lab: DataFrame, id_col: str = "row_no") -> DataFrame:
    """One output row per catalogue row: matched brand, text features and lab means."""
    lex = brand_lexicon(lab)
    brands = match_brand(catalog, lex, id_col=id_col)
    feats = text_features(catalog.join(brands, id_col, "left"))
    return fallback_lookup(feats, level_means(lab))


def clear_brand(brand) -> F.Column:
    """A brand that is not blank, NA, N/A, UNK or UNKNOWN."""
    b = F.upper(trim_ws(F.coalesce(brand, F.lit(""))))
    return ~b.isin("", "NA", "N/A", "UNK", "UNKNOWN")


def match_audit(enriched: DataFrame) -> DataFrame:
    """Rows, distinct descriptions and UPCs, the share of each with a clear brand, rows with lab means."""
    d = F.coalesce(trim_ws("descrip"), F.lit(""))
    u = F.coalesce(trim_ws("upc"), F.lit(""))
    rows = enriched.select(d.alias("_d"), u.alias("_u"), clear_brand(F.col("brand")).alias("_b"), "tnco_key_level")
    per_d = rows.groupBy("_d").agg(F.max(F.col("_b").cast("int")).alias("b"))
    per_u = rows.groupBy("_u").agg(F.max(F.col("_b").cast("int")).alias("b"))
    totals = rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("_b").alias("rows_with_brand"),
        F.count_if(F.col("tnco_key_level") != "none").alias("matched_rows"),
    )
    n_d = per_d.select(F.count(F.lit(1))).scalar()
    b_d = per_d.select(F.sum("b")).scalar()
    n_u = per_u.select(F.count(F.lit(1))).scalar()
    b_u = per_u.select(F.sum("b")).scalar()
    return totals.select(
        "n_rows",
        n_d.alias("n_descriptions"),
        n_u.alias("n_upcs"),
        "rows_with_brand",
        F.coalesce(F.try_divide(F.col("rows_with_brand"), F.col("n_rows")), F.lit(0.0)).cast("double").alias("row_share"),
        F.coalesce(F.try_divide(b_d, n_d), F.lit(0.0)).cast("double").alias("descrip_share"),
        F.coalesce(F.try_divide(b_u, n_u), F.lit(0.0)).cast("double").alias("upc_share"),
        "matched_rows",
    )


CLEAN_OUTPUT_DROP = ("tnco_key_level", "tar_mean", "nic_mean", "co_mean")


def write_catalogs(enriched: DataFrame, clean_path: str, enriched_path: str, fmt: str = "csv") -> None:
    """Two outputs from one pass: features only, and features plus lab means.

    The enriched frame is persisted so both writes reuse one computation.
    """
    from scanpanel.sources.files import write_table

    cached = enriched.persist()
    try:
        write_table(cached.drop(*CLEAN_OUTPUT_DROP), clean_path, fmt)
        write_table(cached, enriched_path, fmt)
    finally:
        cached.unpersist()
