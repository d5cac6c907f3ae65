"""Find test questions and answers inside training documents.

All word windows of the benchmark form one Aho-Corasick automaton. Each text is
normalised and scanned once; hits are mapped back to positions in the original.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanpanel.llm.words import WORD_BYTES

SPACED = bytes(int(b) or 32 for b in WORD_BYTES)  # bytes outside words become spaces
RANGES = "array<struct<first:int,last:int,start:int,end:int>>"


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(SPACED).split()


@lru_cache(maxsize=1)
def _automaton(items: Broadcast, window: int) -> ahocorasick.Automaton:
    """Automaton over the windows of all items; each window knows its word count and its items."""
    owners: dict[str, tuple[int, list[str]]] = {}
    for item, text in items.value:
        words = text_words(text)
        size = min(window, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            key = b" ".join([b"", *words[k : k + size], b""]).decode("latin-1")
            found = owners.setdefault(key, (size, []))[1]
            if not found or found[-1] != item:
                found.append(item)
    automaton = ahocorasick.Automaton()
    for key, value in owners.items():
        automaton.add_word(key, value)
    automaton.make_automaton()
    return automaton


def _scan_text(text: str, words: list[bytes], automaton: ahocorasick.Automaton) -> tuple[list[dict], set[str]]:
    """Runs of hit words (word numbers, and code points in ``text``) and the items found."""
    flat = b" ".join([b"", *words, b""])
    ends, sizes, items = [], [], set()
    for end, (size, owners) in automaton.iter(flat.decode("latin-1")):
        ends.append(end)
        sizes.append(size)
        items.update(owners)
    if not ends:
        return [], items
    last = np.searchsorted(np.flatnonzero(np.frombuffer(flat, np.uint8) == 32), ends) - 1
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, last - np.array(sizes) + 1, 1)
    np.add.at(edges, last + 1, -1)
    hit = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
    first, stop = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:])
    data = np.frombuffer(text.encode(), np.uint8)
    inside = np.concatenate([[False], WORD_BYTES[data] > 0, [False]])
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
    starts = points[np.flatnonzero(inside[1:] & ~inside[:-1])]
    stops = points[np.flatnonzero(inside[:-1] & ~inside[1:])]
    return [
        {"first": int(a), "last": int(b - 1), "start": int(starts[a]), "end": int(stops[b - 1])}
        for a, b in zip(first, stop, strict=True)
    ], items


def scanner(items: Broadcast, window: int, keep_text: bool) -> Callable:
    """Arrow function that adds one automaton's hits to those found before."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(items, window)
        for batch in batches:
            counts, ranges, found = [], [], []
            for text, hits, owners in zip(*(batch.column(c) for c in ("text", "ranges", "items")), strict=True):
                text = text.as_py() or ""
                words = text_words(text)
                more, names = _scan_text(text, words, automaton) if len(automaton) and words else ([], set())
                counts.append(len(words))
                ranges.append(hits.as_py() + more)
                found.append(owners.as_py() + sorted(names))
            text = batch.column("text") if keep_text else pa.nulls(batch.num_rows, batch.column("text").type)
            columns = [batch.column("id"), text]
            for name, values in (("n_words", counts), ("ranges", ranges), ("items", found)):
                columns.append(pa.array(values, batch.column(name).type))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return scan


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 13,
    share: float = 0.05,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """For each document row, the words that lie in a benchmark window.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window. ``contaminated`` is true if at least ``share`` of the words are hit.
    A benchmark of more than ``block_bytes`` is scanned for in several
    automata, one after another, so that none outgrows a worker.

    Returns the id, n_words, n_hit, items (ids as strings, sorted), spans (hit
    passages as code points of the text) and contaminated. Null and empty texts
    have no words and are clean; so is every text if the benchmark is empty.
    Items without words and without an id are passed over, rows of one item id
    count as one item, repeated documents each get their row, and other columns
    of either input are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")
    ).where("item IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    out = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr(f"cast(array() as {RANGES})").alias("ranges"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).sort("item", "text")
        found = spark.sparkContext.broadcast([tuple(r) for r in block.collect()])
        out = out.mapInArrow(scanner(found, window, keep_text=k + 1 < blocks), out.schema)
    hit = F.size(F.array_distinct(F.flatten(F.transform("ranges", lambda r: F.sequence(r["first"], r["last"])))))
    n_hit = F.when(F.size("ranges") == 0, 0).otherwise(hit).cast("long")
    return out.select(
        F.col("id").alias(id_column),
        "n_words",
        n_hit.alias("n_hit"),
        F.array_sort(F.array_distinct("items")).alias("items"),
        F.transform("ranges", lambda r: F.struct(r["start"], r["end"])).alias("spans"),
        ((n_hit > 0) & (n_hit >= F.lit(share) * F.col("n_words"))).alias("contaminated"),
    )
