"""Near-duplicate documents by weighted MinHash over TF-IDF shingles.

Every text becomes a set of five-word shingles weighted by TF-IDF. Improved
consistent weighted sampling draws a fixed number of shingles so that two texts
agree on a draw with a probability near their weighted Jaccard similarity. Draws
are banded; texts that share a band are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanpanel.llm.links import components, distinct_texts, sized, with_texts
from scanpanel.llm.words import Words, mix, shingles, split_words, text_slices, uniform
from scanpanel.plans.common import cut_lineage, materialize, run_folder

SHINGLE = 5
BANDS, ROWS = 16, 4
DRAWS = BANDS * ROWS
RARITY = 0.25
FREQUENCY_BITS = 17  # words are counted in this many hash buckets
ROW = "_row"
ALL_PAIRS = 16  # texts of one band that are all compared with each other
CENTRES = 4  # first centres of a larger part of a band
SIZE_STEP = 1.03  # width of the size classes in which texts look for partners
ORDER_BITS = 18  # shingles are ordered by their counts in this many hash buckets
NEXT_BANDS = (1, 3, 5, 7)  # distances to the other bands by which a large band is split
# For each draw, the order in which it borrows from others when no shingle falls to it.
BORROW = np.stack([np.random.default_rng(7 + k).permutation(DRAWS) for k in range(DRAWS)], axis=1)


def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold each bucket of words, for one partition."""
    counts = np.zeros(1 << FREQUENCY_BITS, np.int64)
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(part.column("text"))
            bucket = (words.hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)
            seen = np.unique((words.rows << FREQUENCY_BITS) | bucket)
            counts += np.bincount(seen & ((1 << FREQUENCY_BITS) - 1), minlength=len(counts))
    full = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(counts[full])], ["bucket", "n"])


def inverse_frequency(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of each word bucket, from 1 (in every text) to 1 + RARITY (in one).

    The narrow range keeps an edit from outweighing what thousands of near
    copies share, so that the similarity stays close to that of plain sets.
    """
    counted = texts.select("text").mapInArrow(count_documents, "bucket long, n long")
    rows = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = max(texts.count(), 2)
    out = np.full(1 << FREQUENCY_BITS, 1 + RARITY, np.float32)
    out[rows["bucket"]] = 1 + RARITY * (1 - np.log(np.maximum(rows["n"], 1)) / math.log(total))
    return out


def weighted_shingles(words: Words, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and weight of each different shingle of each text.

    The weight is the count in the text times the inverse frequency of the
    shingle's rarest word, which bounds that of the shingle; a table of all
    shingles would outgrow memory with the corpus.
    """
    hashes, at = shingles(words, SHINGLE)
    if not len(at):
        return np.empty(0, np.int64), hashes, np.empty(0)
    rows = words.rows[at]
    last = np.cumsum(words.counts)[rows] - 1
    own = frequency[(words.hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]
    rarest = np.maximum.reduce([own[np.minimum(at + k, last)] for k in range(SHINGLE)])
    _, first, count = np.unique(mix(hashes + rows.astype(np.uint64), 9), return_index=True, return_counts=True)
    return rows[first], hashes[first], count * rarest[first].astype(np.float64)


def draw_shingles(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """Consistent weighted samples of ``n`` texts: n x DRAWS hashes, 0 for texts without shingles.

    Each shingle competes for one draw, picked by its hash, so a text costs one
    evaluation per shingle. A draw without shingles borrows from another one in
    an order that is the same for all texts.
    """
    noise = [mix(hashes, seed) for seed in range(1, 7)]
    r = -np.log(uniform(noise[0]) * uniform(noise[1]))
    c = -np.log(uniform(noise[2]) * uniform(noise[3]))
    beta = uniform(noise[4])
    step = np.floor(np.log(weights) / r + beta)
    rank = np.log(c) - r * (step - beta) - r
    draw = rows * DRAWS + (noise[5] % np.uint64(DRAWS)).astype(np.int64)
    least = np.full(n * DRAWS, np.inf)
    np.minimum.at(least, draw, rank)
    won = rank == least[draw]
    out = np.zeros(n * DRAWS, np.uint64)
    out[draw[won]] = mix(hashes[won] + step[won].astype(np.int64).astype(np.uint64)) | np.uint64(1)
    own = out.reshape(n, DRAWS)
    out = own.copy()
    thin = np.flatnonzero((own == 0).any(axis=1) & own.any(axis=1))
    for source in BORROW:
        if not len(thin):
            break
        part = out[thin]
        out[thin] = np.where(part == 0, own[thin][:, source], part)
        thin = thin[(out[thin] == 0).any(axis=1)]
    return out


def band_texts(frequency: np.ndarray) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = split_words(part.column("text"))
                drawn = draw_shingles(*weighted_shingles(words, frequency), part.num_rows)
                bands = np.zeros((part.num_rows, BANDS), np.uint64)
                for k in range(ROWS):
                    bands = mix(bands + drawn[:, k::ROWS])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                full = words.counts > 0
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32), bands[full].ravel())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("node"), lists], ["id", "node", "bands"])

    return sign


def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold each bucket of shingles, for one partition."""
    counts = np.zeros(1 << ORDER_BITS, np.int64)
    for batch in batches:
        for part in text_slices(batch, "text"):
            counts += np.bincount((shingles(split_words(part.column("text")), SHINGLE)[0] >> np.uint64(64 - ORDER_BITS)).astype(np.int64), minlength=len(counts))
    full = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(counts[full])], ["bucket", "n"])


def rare_shingles(frequency: np.ndarray, order: np.ndarray, similarity: float) -> Callable:
    """Arrow function from texts to keys of which two texts share one if they are alike enough.

    Two texts of total weights x and y are alike only if they share a weight of
    s / (1 + s) * (x + y). With shingles in one order for all texts, rare ones
    first, the first shingles that outweigh what may differ must then have one in
    common. How many those are depends on the partner's size, so there is a key for
    each size class of partners. Texts with ``outside`` also get keys with
    ``asks``, which match those of partners.
    """
    reach = math.ceil(-math.log(similarity) / math.log(SIZE_STEP))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                nodes, outside = (part.column(c).to_numpy(zero_copy_only=False) for c in ("node", "outside"))
                rows, hashes, weights = weighted_shingles(split_words(part.column("text")), frequency)
                turn = np.lexsort((hashes, order[(hashes >> np.uint64(64 - ORDER_BITS)).astype(np.int64)], rows))
                rows, hashes, weights = rows[turn], hashes[turn], weights[turn]
                total = np.bincount(rows, weights, part.num_rows)
                before = np.cumsum(weights) - weights
                before -= (np.cumsum(total) - total)[rows]
                own = np.floor(np.log(np.maximum(total, 1)) / math.log(SIZE_STEP)).astype(np.int64)
                for partner in range(-reach - 1, reach + 2):
                    least = SIZE_STEP ** (own + partner).astype(np.float64)
                    shared = similarity / (1 + similarity) * (total + least)
                    spare = np.where(shared <= np.minimum(total, least * SIZE_STEP) + 1e-6, total - shared + 1e-6, -1.0)
                    first = np.flatnonzero(before <= spare[rows])
                    sizes = own[rows[first]].astype(np.uint64), (own[rows[first]] + partner).astype(np.uint64)
                    asking = outside[rows[first]]
                    for asks, (one, two), chosen in ((False, sizes[::-1], slice(None)), (True, sizes, asking)):
                        key = mix(mix(hashes[first] + one, 31) + two, 32)[chosen].view(np.int64)
                        columns = [pa.array(key), pa.array(nodes[rows[first]][chosen]), pa.array(np.full(len(key), asks))]
                        yield pa.RecordBatch.from_arrays(columns, ["key", "node", "asks"])

    return keys


def compare_texts(frequency: np.ndarray) -> Callable:
    """Arrow function that gives the weighted Jaccard similarity of text_a and text_b."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text_b", 1 << 19):
                sides = [weighted_shingles(split_words(part.column(c)), frequency) for c in ("text_a", "text_b")]
                rows = np.concatenate([s[0] for s in sides])
                keys = mix(np.concatenate([s[1] for s in sides]) + rows.astype(np.uint64), 9)
                weights = np.concatenate([s[2] for s in sides])
                order = np.argsort(keys)
                keys, rows, weights = keys[order], rows[order], weights[order]
                twin = np.flatnonzero(keys[1:] == keys[:-1])
                shared = np.bincount(rows[twin], np.minimum(weights[twin], weights[twin + 1]), part.num_rows)
                union = np.bincount(rows, weights, part.num_rows) - shared
                similarity = np.divide(shared, union, out=np.zeros(part.num_rows), where=union > 0)
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(similarity)], ["a", "b", "similarity"])

    return compare


def partners(unsettled: DataFrame, texts: DataFrame, frequency: np.ndarray, similarity: float) -> DataFrame:
    """Pairs (a, b) of texts in different classes, one of them outside its band's main class, that may be alike.

    No pair that is alike enough is left out, and texts that only share what a
    whole group has in common are not paired. ``unsettled`` has node, id, root and
    outside.
    """
    spark = texts.sparkSession
    wanted = unsettled.select(F.col("node").alias("of"), F.col("id").alias("owner"), "outside")
    found = texts.join(sized(wanted), (F.col("node") == F.col("of")) & F.col("id").eqNullSafe(F.col("owner")))
    found = materialize(spark, found.select("node", "text", "outside").dropDuplicates(["node"]), run_folder(spark, "unsettled_texts"))
    counted = found.select("text").mapInArrow(count_shingles, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    order = np.zeros(1 << ORDER_BITS, np.int64)
    order[counted["bucket"]] = counted["n"]
    keys = found.mapInArrow(rare_shingles(frequency, order, similarity), "key long, node long, asks boolean")
    keys = materialize(spark, keys, run_folder(spark, "rare_shingles"))
    roots = unsettled.select("node", "root")
    asking = keys.where("asks").join(sized(roots), "node").select("key", F.col("node").alias("a"), F.col("root").alias("root_a"))
    answers = keys.where("NOT asks").join(asking.select("key").distinct(), "key", "left_semi")
    answers = answers.join(sized(roots), "node").select("key", F.col("node").alias("b"), "root")
    return asking.join(answers, "key").where("root <> root_a").select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = 0.8) -> DataFrame:
    """Class of near-duplicate documents that each row belongs to.

    Texts whose weighted Jaccard similarity over five-word TF-IDF shingles is at
    least ``similarity`` are linked, and linked texts form a class. Equal texts
    are compared once. In each band all texts are first compared with one
    centre. Texts still apart are then compared with each other. A band of more
    than ``ALL_PAIRS`` texts is first split by texts that share a second band
    too; parts still as large are compared with a few centres. Last, texts outside
    the largest class of a large band are compared with all others of such bands
    that share one of their rarest shingles, which any two texts alike enough do.
    So any two texts that share a band end in one class or are not alike.

    Returns the id, text_hash, class_id (smallest id of the class, null before
    all others), class_size (rows) and is_first, true for the row with that id
    (of several, with the smallest text hash). A document without near duplicates
    is its own class. Texts without words, null ones included, are never
    duplicates. Rows with equal text share a class, whatever their ids. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    texts = distinct_texts(docs, id_column, text_column)
    frequency = inverse_frequency(texts)
    schema = texts.select("id", "node", F.array().cast("array<long>").alias("bands")).schema
    signed = materialize(spark, texts.mapInArrow(band_texts(frequency), schema), run_folder(spark, "near_duplicates"))
    full = signed.where(F.size("bands") > 0)
    owners = cut_lineage(full.groupBy("node").agg(F.min("id").alias("id"), F.first("bands").alias("bands")))
    entries = owners.select("node", F.explode("bands").alias("band"))
    sizes = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    entries = cut_lineage(entries.join(sizes, "band"))
    common = cut_lineage(entries.groupBy("node").agg(F.sum("n").alias("common")))
    entries = cut_lineage(entries.join(sized(common), "node"))

    def centred(rows: DataFrame, order: Column, part: Column) -> DataFrame:
        """Each text with the first text of each part of its band, unless they are in one class."""
        first = F.min(F.struct(order.alias("order"), "node", "root"))
        centres = rows.groupBy("band", part.alias("part")).agg(first.alias("c"))
        centres = centres.select("band", F.col("c.node").alias("a"), F.col("c.root").alias("root_a"))
        return rows.join(centres, "band").where("root <> root_a").select("a", F.col("node").alias("b"))

    def apart(rows: DataFrame) -> DataFrame:
        """The rows of bands whose texts are in different classes, with the number of texts."""
        groups = rows.groupBy("band").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
        return cut_lineage(rows.join(groups.where("low < high").select("band", "n"), "band"))

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = cut_lineage(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        both = with_texts(pairs, texts, owners).select("a", "b", "text_a", "text_b")
        return cut_lineage(both.mapInArrow(compare_texts(frequency), "a long, b long, similarity double").where(F.col("similarity") >= similarity))

    # Edited copies are nearer to the original than to each other, and the original shares most bands.
    links = verified(centred(entries.withColumn("root", F.col("node")), -F.col("common"), F.lit(0)))
    roots = cut_lineage(components(links))
    rooted = entries.select("node", "band").join(sized(roots), "node", "left").withColumn("root", F.coalesce("root", "node"))
    rooted = apart(rooted)
    place = F.array_position("bands", F.col("band")) - 1
    parts = [F.xxhash64("band", F.get("bands", (place + k) % BANDS)) for k in NEXT_BANDS]
    large = rooted.where(F.col("n") > ALL_PAIRS).drop("n").join(owners.select("node", "bands"), "node")
    large = apart(large.select("node", "root", F.explode(F.array(*parts)).alias("band")))
    few = rooted.unionByName(large).where(F.col("n") <= ALL_PAIRS)
    other = few.select("band", F.col("node").alias("b"), F.col("root").alias("root_b"))
    pairs = few.join(other, "band").where("root <> root_b AND node < b").select(F.col("node").alias("a"), "b")
    order = F.xxhash64("node", "band")
    pairs = pairs.unionByName(centred(large.where(F.col("n") > ALL_PAIRS), order, F.pmod(order, F.lit(CENTRES))))
    links = links.unionByName(verified(pairs))
    roots = cut_lineage(components(links))
    large = rooted.where(F.col("n") > ALL_PAIRS).select("node", "band").join(sized(roots), "node", "left")
    large = apart(large.withColumn("root", F.coalesce("root", "node"))).drop("n")
    if large.head(1):
        main = large.groupBy("band", "root").agg(F.count("*").alias("n")).groupBy("band").agg(F.max_by("root", F.struct("n", "root")).alias("main"))
        unsettled = large.join(main, "band").groupBy("node", "root").agg(F.max(F.col("root") != F.col("main")).alias("outside"))
        unsettled = cut_lineage(unsettled.join(owners.select("node", "id"), "node"))
        links = links.unionByName(verified(partners(unsettled, texts, frequency, similarity)))
        roots = cut_lineage(components(links))
    classes = full.select("id", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = cut_lineage(classes)
    first = F.min(F.struct("id", "node"))
    groups = classes.groupBy("root").agg(first.alias("first"), F.count("*").alias("class_size"))
    grouped = classes.join(groups, "root").select("id", "node", F.col("first.id").alias("class_id"), "class_size", (F.struct("id", "node") == F.col("first")).alias("is_first"))
    alone = signed.where(F.size("bands") == 0)
    alone = alone.select("id", "node", F.col("id").alias("class_id"), F.lit(1).cast("long").alias("class_size"), F.lit(True).alias("is_first"))
    return grouped.unionByName(alone).withColumnsRenamed({"id": id_column, "node": "text_hash"})


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = 0.8) -> DataFrame:
    """The documents with one row kept of each near-duplicate class: that with the smallest id, then text hash.

    Rows without words all stay. Of rows that repeat both id and text one stays.
    """
    classes = cut_lineage(near_duplicates(docs, id_column, text_column, similarity).select(F.col(id_column).alias("id"), "text_hash", "class_size", "is_first"))
    rows = distinct_texts(docs.withColumn(ROW, F.struct(*docs.columns)), ROW, text_column).select(F.col("id").alias(ROW), "node")
    rows = rows.withColumn("id", F.col(ROW)[id_column])

    def same(some: DataFrame) -> Column:
        return rows["id"].eqNullSafe(some["id"]) & (rows["node"] == some["text_hash"])

    later = cut_lineage(classes.where("NOT is_first").select("id", "text_hash").distinct())
    kept = classes.where("is_first AND class_size > 1").groupBy("id", "text_hash").agg(F.count("*").alias("n"))
    repeated = cut_lineage(kept.where("n > 1").select("id", "text_hash"))
    gone = later.unionByName(repeated)
    result = rows.join(sized(gone), same(gone), "left_anti")
    if repeated.head(1):
        once = rows.join(sized(repeated), same(repeated), "left_semi").groupBy("id", "node").agg(F.first(ROW).alias(ROW))
        result = result.select(ROW).unionByName(once.select(ROW))
    return result.select(f"{ROW}.*")
