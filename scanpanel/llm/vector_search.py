"""Exact top-k search by inner product over vector-approximation files.

Vectors are cut into blocks. In a block every component is also kept as a
coarse cell number. A query first scans the cells, which bound its score with
each vector, then reads exact vectors in order of that bound until no unread
one can reach its k-th best.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 64  # cells per component
READ = 64  # exact vectors read at a time
AT_ONCE = 128  # queries whose bounds are held at a time
FOUND = "query_id long, vec_id long, score long"


def _best(rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def _search(bound: np.ndarray, exact: Callable[[np.ndarray], np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with the ``k`` highest exact scores, reading rows by falling upper bound."""
    first = np.argpartition(-bound, READ)[:READ] if len(bound) > READ else np.arange(len(bound))
    rows, scores = _best(first, exact(first), k)
    least = scores[-1] if len(rows) == k else -np.inf
    unread = bound >= least
    unread[first] = False
    rest = np.flatnonzero(unread)
    rest = rest[np.argsort(-bound[rest], kind="stable")]
    for at in range(0, len(rest), 4 * READ):
        if len(rows) == k and bound[rest[at]] < scores[-1]:
            break
        more = rest[at : at + 4 * READ]
        rows, scores = _best(np.concatenate([rows, more]), np.concatenate([scores, exact(more)]), k)
    return rows, scores


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """Best ``k`` vectors of one block for each query; ``ids`` ascend, so ties go to the smaller id."""
    low = vectors.min(axis=0)
    width = (vectors.max(axis=0) - low) // CELLS + 1
    cells = ((vectors - low) // width).astype(np.uint8)
    found = []
    for at in range(0, len(queries), AT_ONCE):
        some = queries[at : at + AT_ONCE]
        # A component lies between its cell's lower edge and width - 1 above it.
        scaled = (some * width).astype(np.float64) @ cells.T.astype(np.float64)
        bounds = scaled + (some @ low + np.maximum(some, 0) @ (width - 1))[:, None]
        for query, query_id, bound in zip(some, query_ids[at : at + AT_ONCE], bounds, strict=True):
            others = np.flatnonzero(ids != query_id)
            rows, scores = _search(bound[others], lambda r, q=query, o=others: vectors[o[r]] @ q, k)
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[others[rows]], "score": scores}))
    return pd.concat(found).astype("int64")


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 256,
    block_components: int = 1 << 20,
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query row, the row itself left out.

    Components x become floor(scale * x), so scores are whole numbers and exact.
    ``is_query`` marks the query rows. Vectors and queries are dealt into blocks
    of at most about ``block_components`` components; every pair of blocks is one
    group, and the best of all blocks are merged.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id.
    A query with fewer than ``k`` partners gets them all. Rows with a null id and
    vectors that are null, empty or hold a null or non-finite component take no
    part. Rows that share an id count as one, with the smallest of their vectors.
    Vectors of different lengths are never compared. Other columns are ignored.
    """
    fit = F.forall(F.col(vector_column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = (
        vectors.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & fit)
        .select(
            F.col(id_column).cast("long").alias("id"),
            is_query.alias("is_query"),
            F.transform(vector_column, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")).alias("v"),
        )
        .groupBy("id")
        .agg(F.min("v").alias("v"), F.max("is_query").alias("is_query"))
        .withColumn("dim", F.size("v"))
    )
    total = rows.agg(F.sum("dim"), F.sum(F.when(F.col("is_query"), F.col("dim")))).first()
    blocks, query_blocks = (max(1, -(-(n or 0) // block_components)) for n in total)
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    own_query = F.pmod(F.xxhash64("id"), F.lit(query_blocks)).alias("query_block")
    each = F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block")
    each_query = F.explode(F.expr(f"sequence(0L, {query_blocks - 1}L)")).alias("query_block")
    keys = ["dim", "block", "query_block"]

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        block = block.sort_values("id")
        return search_block(np.stack(queries["v"]), queries["id"].to_numpy(), np.stack(block["v"]), block["id"].to_numpy(), k)

    found = (
        rows.where("is_query")
        .select("id", "v", "dim", own_query, each)
        .groupBy(*keys)
        .cogroup(rows.select("id", "v", "dim", own, each_query).groupBy(*keys))
        .applyInPandas(search, FOUND)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
