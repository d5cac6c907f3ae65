"""Logit elasticities between brands and flavour policy scenarios.

Closed forms replace the dense per-market Jacobians.  With per-market brand
sums ``S_b = sum s``, ``R_b = sum s*p`` and ``F_b = sum s*flavored``:

    price elasticity(b, c) =  alpha  * (1[b = c] * R_b / S_b - R_c)
    attribute effect(b, c) = -beta_f * (1[b = c] * F_b - S_b * F_c)

each averaged without weights over the markets that hold both brands.

The cross terms (b != c) need, for every brand pair, sums over the markets
where both occur -- a sparse matrix product over markets.  Markets are hashed
into chunks; each chunk multiplies dense (markets x brands) blocks with NumPy
and emits one pre-summed row per brand pair, and a final aggregation adds the
chunks.  No per-market pair rows are materialised or shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanpanel.operators.panel import MARKET

_PAIR_SCHEMA = T.StructType(
    [
        T.StructField("affected_brand", T.StringType()),
        T.StructField("shocked_brand", T.StringType()),
        T.StructField("n_markets", T.LongType()),
        T.StructField("sum_r_shocked", T.DoubleType()),
        T.StructField("sum_s_f", T.DoubleType()),
    ]
)

MARKETS_PER_BLOCK = 2048


def _pair_sums(chunk: pd.DataFrame) -> pd.DataFrame:
    """Co-occurrence sums of every brand pair (b != c) over the chunk's markets."""
    if chunk.empty:
        return pd.DataFrame(columns=[f.name for f in _PAIR_SCHEMA.fields])
    market_codes, _ = pd.factorize(pd.MultiIndex.from_arrays([chunk["store"], chunk["month_idx"]]))
    brand_codes, brands = pd.factorize(chunk["brand"])
    n_brands = len(brands)
    den = np.zeros((n_brands, n_brands))
    num_r = np.zeros((n_brands, n_brands))
    num_sf = np.zeros((n_brands, n_brands))
    n_markets = int(market_codes.max()) + 1
    s = chunk["S"].to_numpy(float)
    r = chunk["R"].to_numpy(float)
    f = chunk["F"].to_numpy(float)
    for lo in range(0, n_markets, MARKETS_PER_BLOCK):
        sel = (market_codes >= lo) & (market_codes < lo + MARKETS_PER_BLOCK)
        rows = market_codes[sel] - lo
        cols = brand_codes[sel]
        shape = (min(MARKETS_PER_BLOCK, n_markets - lo), n_brands)
        ind = np.zeros(shape)
        rm = np.zeros(shape)
        sm = np.zeros(shape)
        fm = np.zeros(shape)
        ind[rows, cols] = 1.0
        rm[rows, cols] = r[sel]
        sm[rows, cols] = s[sel]
        fm[rows, cols] = f[sel]
        den += ind.T @ ind
        num_r += ind.T @ rm
        num_sf += sm.T @ fm
    np.fill_diagonal(den, 0.0)
    b_idx, c_idx = np.nonzero(den)
    return pd.DataFrame(
        {
            "affected_brand": brands[b_idx].astype(str),
            "shocked_brand": brands[c_idx].astype(str),
            "n_markets": den[b_idx, c_idx].astype("int64"),
            "sum_r_shocked": num_r[b_idx, c_idx],
            "sum_s_f": num_sf[b_idx, c_idx],
        }
    )


def market_brand_sums(rows: DataFrame, brand: str = "brand", price: str = "price", flag: str = "f") -> DataFrame:
    """``S``, ``R`` and ``F`` per market and brand."""
    return rows.groupBy(*MARKET, F.col(brand).alias("brand")).agg(
        F.sum("s").alias("S"),
        F.sum(F.col("s") * F.col(price)).alias("R"),
        F.sum(F.col("s") * F.col(flag)).alias("F"),
    )


def brand_elasticities(
    rows: DataFrame,
    alpha: float,
    beta_f: float,
    brand: str = "brand",
    min_products: int = 2,
    chunks: int | None = None,
) -> DataFrame:
    """Brand x brand logit price elasticities and flavour-removal effects.

    ``rows`` has ``store, month_idx, s, price, f`` and ``brand``.  Markets with
    fewer than ``min_products`` rows are skipped.  Pairs that never meet are
    absent.
    """
    counts = rows.groupBy(*MARKET).agg(F.count(F.lit(1)).alias("_n"))
    kept = rows.join(counts.filter(F.col("_n") >= min_products), MARKET, "left_semi")
    sums = market_brand_sums(kept, brand)

    own = sums.groupBy(F.col("brand").alias("affected_brand")).agg(
        F.avg(F.col("R") / F.col("S") - F.col("R")).alias("_e"),
        F.avg(F.col("F") - F.col("S") * F.col("F")).alias("_a"),
    )
    own = own.select(
        "affected_brand",
        F.col("affected_brand").alias("shocked_brand"),
        (F.lit(float(alpha)) * F.col("_e")).alias("price_elasticity"),
        (F.lit(-float(beta_f)) * F.col("_a")).alias("flavored_semi_delta"),
    )

    n_chunks = chunks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunked = sums.withColumn("_chunk", F.pmod(F.xxhash64(*MARKET), F.lit(n_chunks)))
    pairs = chunked.groupBy("_chunk").applyInPandas(
        lambda pdf: _pair_sums(pdf), schema=_PAIR_SCHEMA
    )
    cross = pairs.groupBy("affected_brand", "shocked_brand").agg(
        F.sum("n_markets").alias("_n"), F.sum("sum_r_shocked").alias("_r"), F.sum("sum_s_f").alias("_sf")
    )
    cross = cross.select(
        "affected_brand",
        "shocked_brand",
        (F.lit(-float(alpha)) * F.col("_r") / F.col("_n")).alias("price_elasticity"),
        (F.lit(float(beta_f)) * F.col("_sf") / F.col("_n")).alias("flavored_semi_delta"),
    )
    out = own.unionByName(cross)
    return out.select(
        "affected_brand",
        "shocked_brand",
        "price_elasticity",
        (F.lit(100.0) * F.col("price_elasticity")).alias("price_elasticity_pct"),
        "flavored_semi_delta",
    )


def brand_policy_means(rows: DataFrame, brand: str = "brand") -> DataFrame:
    """Per brand, the mean over its markets of the market-brand sums of each scenario's share."""
    per = rows.groupBy(*MARKET, brand).agg(
        F.sum("s").alias("o"), F.sum("share").alias("b0"), F.sum("share_a").alias("a"), F.sum("share_b").alias("b")
    )
    out = per.groupBy(brand).agg(
        F.avg("o").alias("share_observed"),
        F.avg("b0").alias("share_baseline"),
        F.avg("a").alias("share_policy_a"),
        F.avg("b").alias("share_policy_b"),
    )
    return out.withColumns(
        {
            "diff_a": F.col("share_policy_a") - F.col("share_observed"),
            "diff_b": F.col("share_policy_b") - F.col("share_observed"),
        }
    )


def outside_shares(rows: DataFrame) -> DataFrame:
    """Mean over markets of the outside share: observed, baseline, policy A and policy B."""
    per = rows.groupBy(*MARKET).agg(
        (1 - F.sum("s")).alias("o"),
        (1 - F.sum("share")).alias("b0"),
        (1 - F.sum("share_a")).alias("a"),
        (1 - F.sum("share_b")).alias("b"),
    )
    return per.agg(
        F.avg("o").alias("outside_observed"),
        F.avg("b0").alias("outside_baseline"),
        F.avg("a").alias("outside_policy_a"),
        F.avg("b").alias("outside_policy_b"),
    )


def elasticity_table(elasticities: DataFrame, value: str = "price_elasticity_pct") -> DataFrame:
    """Wide brand x brand table: one row per affected brand, one column per shocked brand.

    Pairs that never meet are null.  The pivot columns are the distinct
    shocked brands, a set bounded by the number of brands.
    """
    return elasticities.groupBy("affected_brand").pivot("shocked_brand").agg(F.first(value)).orderBy("affected_brand")


def elasticity_matrix(elasticities: DataFrame) -> DataFrame:
    """One row per affected brand with lists over all shocked brands, which each row names in order.

    Entries of brands that never meet are null. The lists are as long as there are brands.
    """
    brands = elasticities.agg(F.array_sort(F.collect_set("shocked_brand")).alias("shocked_brands"))
    values = ["price_elasticity_pct", "flavored_semi_delta"]
    by_brand = elasticities.groupBy("affected_brand").agg(
        F.map_from_entries(F.collect_list(F.struct("shocked_brand", F.struct(*values)))).alias("_by")
    )
    met = F.transform("shocked_brands", lambda b: F.try_element_at("_by", b))
    cells = [met[v].alias(v) for v in values]
    return by_brand.crossJoin(F.broadcast(brands)).select("affected_brand", "shocked_brands", *cells)
