"""Prices at which firms settle in a logit market, before and after products leave it.

Each firm sets one markup for all its products in a market, 1 / (-alpha (1 - S))
with S the sum of their shares. Observed prices thereby give costs. Once products
leave, the markups of a market hang together through one number only: the log of
its inclusive sum H = 1 + sum of exp(utility). For a given H each firm's share
follows by itself, and the shares and 1/H add up to 1 at exactly one H.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanpanel.operators.panel import MARKET

SOLVED = ("markup", "cost", "price_ban", "share_ban")
HALVINGS = 64


def share_odds(pull: np.ndarray) -> np.ndarray:
    """Log odds y of the share S that solves ln S + 1 / (1 - S) = pull.

    The left side is convex and increasing in y, so Newton steps that begin
    above the solution come down to it without overshooting.
    """
    y = np.minimum(pull - 1, np.log(np.maximum(pull, 1)))
    for _ in range(60):
        odds = np.exp(y)
        step = (1 + odds - np.log1p(np.exp(-y)) - pull) / (odds + 1 / (1 + odds))
        y = y - step
        if np.all(np.abs(step) <= 1e-15 * np.maximum(np.abs(y), 1)):
            break
    return y


def log_sums(values: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    """Log of the sum of exp(values) of each of ``n`` groups; minus infinity for empty ones."""
    top = np.full(n, -np.inf)
    np.maximum.at(top, group, values)
    with np.errstate(divide="ignore"):
        return np.where(np.isfinite(top), top, 0) + np.log(np.bincount(group, np.exp(values - top[group]), n))


def settle(pull: np.ndarray, market: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of each firm's share and log H of each of ``n`` markets.

    ``pull`` is, for each firm, the log of its products' summed exp(utility) if
    sold at cost, and ``market`` its market.
    """
    low, high = np.zeros(n), np.logaddexp(0, log_sums(pull - 1, market, n))
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        shares = 1 / (1 + np.exp(-share_odds(pull - middle[market])))
        over = np.exp(-middle) + np.bincount(market, shares, n) > 1
        low, high = np.where(over, middle, low), np.where(over, high, middle)
    return share_odds(pull - high[market]), high


def solver(alpha: float) -> Callable:
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("rows")
            rows, n = lists.flatten(), batch.num_rows
            market = np.repeat(np.arange(n), pc.list_value_length(lists).to_numpy())
            names = pc.fill_null(rows.field("firm"), "").dictionary_encode()
            keys = market * max(len(names.dictionary), 1) + names.indices.to_numpy()
            firms, firm = np.unique(keys, return_inverse=True)
            price, share, delta, banned = (rows.field(c).to_numpy(zero_copy_only=False) for c in ("price", "share", "delta", "banned"))
            turnover = 1 / (1 - np.bincount(firm, share, len(firms)))[firm]  # markup times -alpha
            markup = turnover / -alpha
            stays = ~banned.astype(bool)
            kept, owner = np.unique(firm[stays], return_inverse=True)
            at_cost = (delta + turnover)[stays]
            odds, log_h = settle(log_sums(at_cost, owner, len(kept)), firms[kept] // max(len(names.dictionary), 1), n)
            new = 1 + np.exp(odds[owner])
            price_ban, share_ban = np.full(len(price), np.nan), np.zeros(len(price))
            price_ban[stays] = (price - markup)[stays] + new / -alpha
            share_ban[stays] = np.exp(at_cost - new - log_h[market[stays]])
            columns = [batch.column(c).take(pa.array(market)) for c in MARKET] + rows.flatten()
            columns += [pa.array(markup), pa.array(price - markup), pa.array(price_ban, mask=~stays), pa.array(share_ban)]
            yield pa.RecordBatch.from_arrays(columns, [*MARKET, *(f.name for f in rows.type), *SOLVED])

    return solve


def ban_equilibrium(rows: DataFrame, alpha: float) -> DataFrame:
    """Markups and costs behind observed prices, and prices and shares once banned products are gone.

    ``rows`` has a row per market (``MARKET``) and product with firm, price, share,
    delta (mean utility) and banned (boolean); other columns stay. Adds ``SOLVED``.
    Banned products get share 0 and no price. A market's products, bounded by a
    store's assortment, are solved together, many markets at once.
    """
    others = [c for c in rows.columns if c not in MARKET]
    markets = rows.groupBy(*MARKET).agg(F.collect_list(F.struct(*others)).alias("rows"))
    fields = [rows.schema[c] for c in [*MARKET, *others]] + [T.StructField(c, T.DoubleType()) for c in SOLVED]
    return markets.mapInArrow(solver(alpha), T.StructType(fields))
