"""Helpers for operators that compare pairs of texts: text lookup and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanpanel.plans.common import cut_lineage, materialize, run_folder

BROADCAST_ROWS = 1 << 20
BROADCAST_BYTES = 16 << 20


def sized(rows: DataFrame) -> DataFrame:
    """Mark a stored table of a few narrow columns for broadcast if a count shows that it is small."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def distinct_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """id, node and text of each row; equal texts share a node, a 64-bit hash. Null counts as empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("node"), text.alias("text"))


def node_texts(nodes: DataFrame, texts: DataFrame, owners: DataFrame) -> DataFrame:
    """Stored text of each of some nodes.

    ``owners`` names for each node the one row id whose text is read, so that a
    text with many copies is moved once.
    """
    wanted = cut_lineage(owners.join(nodes, "node", "left_semi").select("node", "id"))
    same = (F.col("t.node") == F.col("w.node")) & F.col("t.id").eqNullSafe(F.col("w.id"))
    found = texts.alias("t").join(sized(wanted).alias("w"), same, "left_semi")
    found = found.groupBy("node").agg(F.min("text").alias("text"))
    return materialize(texts.sparkSession, found, run_folder(texts.sparkSession, "compared_texts"))


def with_texts(pairs: DataFrame, texts: DataFrame, owners: DataFrame) -> DataFrame:
    """Add text_a and text_b to stored pairs (a, b) of nodes.

    If the texts are few, as measured, they go to the pairs instead of being
    shuffled once per pair.
    """
    found = node_texts(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), texts, owners)
    held = found.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if held <= BROADCAST_BYTES:
        found, pairs = F.broadcast(found), pairs.repartition(pairs.sparkSession.sparkContext.defaultParallelism)
    side_a, side_b = (found.select(F.col("node").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    return pairs.join(side_b, "b").join(side_a, "a")


def components(links: DataFrame) -> DataFrame:
    """Smallest node of the connected component of every linked node: (node, root).

    Alternates two steps until nothing changes: each node's larger neighbours
    are linked to its smallest neighbour, then its smaller ones are. The number
    of rounds grows with the logarithm of the longest chain. While there are few
    links, the tables of smallest neighbours are broadcast instead of shuffled.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct())
    state = None
    while True:
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            )
        state = new
        small = F.broadcast if new[0] <= BROADCAST_ROWS // 2 else lambda rows: rows
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("least")).select("node", F.least("node", "least").alias("least"))
        edges = cut_lineage(both.where("next > node").join(small(least), "node").select(F.col("next").alias("high"), F.col("least").alias("low")))
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        pairs = F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))
        edges = cut_lineage(edges.join(small(least), "high").select(F.inline(pairs)).where("high > low").distinct())
