"""Toxicity scores from subword embeddings.

A passage is the average of the embeddings of its character n-grams, put into a
linear softmax; embeddings and softmax are trained together. Misspelt and
inflected insults share n-grams with known ones and so their vectors. A text is
as toxic as its worst passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanpanel.llm.words import WORD_BYTES, text_bytes, text_slices

GRAMS = (3, 4, 5, 6)  # bytes, the edges of words included
BUCKET_BITS = 18
DIMENSIONS = 8
PASSAGE = 32  # words
SHRINK = 50  # n-grams without meaning added to each passage, so that a few words decide little


def passage_grams(texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Byte at which each passage starts (and the end), n-grams as (places, buckets), text of each passage."""
    texts = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), *(pa.scalar(x, pa.large_string()) for x in (" ", "")))
    data, offsets = text_bytes(texts)
    code = np.concatenate([[0], WORD_BYTES[data], np.zeros(max(GRAMS), np.uint8)]).astype(np.uint64)
    inside = code > 0
    n = len(data)
    begins = np.flatnonzero(inside[1 : n + 1] & ~inside[:n])  # first byte of each word; the edge before it has this place in code
    rows = np.searchsorted(offsets, begins, side="right") - 1
    counts = np.bincount(rows, minlength=len(texts))
    number = np.arange(len(begins)) - (np.cumsum(counts) - counts)[rows]
    first = number % PASSAGE == 0
    packed = code[:n] | (code[1 : n + 1] << np.uint64(8))
    good = np.ones(n, bool)
    grams = []
    for size in range(3, max(GRAMS) + 1):
        good &= inside[size - 2 : size - 2 + n]  # all bytes but the first and last are of one word
        packed = packed | (code[size - 1 : size - 1 + n] << np.uint64(8 * (size - 1)))
        places = np.flatnonzero(good)
        bucket = ((packed[places] + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)
        grams.append((places, bucket.astype(np.int64)))
    return np.append(begins[first], n), grams, rows[first]


@dataclass
class ToxicityModel:
    """``weights`` is each n-gram's embedding folded into the softmax; slope and offset calibrate the score."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def passages(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean n-gram weight of each passage, and its text."""
        edges, grams, rows = passage_grams(texts)
        total, count = np.zeros(edges[-1] + 1), np.zeros(edges[-1] + 1)
        for places, buckets in grams:
            total[1:][places] += self.weights[buckets]
            count[1:][places] += 1
        total, count = np.cumsum(total), np.cumsum(count)
        return np.diff(total[edges]) / (np.diff(count[edges]) + SHRINK), rows

    def score(self, texts: pa.Array) -> np.ndarray:
        means, rows = self.passages(texts)
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, rows, means)
        worst[np.isinf(worst)] = 0.0
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -500, 500)))


def _train_epoch(picked: list[np.ndarray], labels: np.ndarray, state: dict, rng: np.random.Generator, rate: float, batch: int = 32) -> None:
    """One pass of Adagrad over passages given as n-gram lists, through both layers."""
    vectors, softmax, bias = state["vectors"], state["softmax"], state["bias"]
    order = rng.permutation(len(picked))
    for at in range(0, len(order), batch):
        some = [k for k in order[at : at + batch] if len(picked[k])]
        if not some:
            continue
        ids, sizes = np.concatenate([picked[k] for k in some]), np.array([len(picked[k]) for k in some])
        starts = np.cumsum(sizes) - sizes
        mean = np.add.reduceat(vectors[ids], starts) / (sizes + SHRINK)[:, None]
        logits = mean @ softmax + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        chance[np.arange(len(some)), labels[some]] -= 1
        back = (chance @ softmax.T / (sizes + SHRINK)[:, None]).repeat(sizes, axis=0)
        different, place = np.unique(ids, return_inverse=True)
        slope = np.stack([np.bincount(place, column, len(different)) for column in back.T], axis=1)
        state["seen"][different] += (slope**2).mean(axis=1)
        vectors[different] -= rate * slope / np.sqrt(state["seen"][different] + 1e-12)[:, None]
        softmax -= 0.02 * mean.T @ chance
        bias -= 0.02 * chance.mean(axis=0)


def sample_slices(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The texts in runs of bounded size, with the numbers of their rows."""
    batch = pa.RecordBatch.from_arrays([texts, pa.array(np.arange(len(texts)))], ["text", "row"])
    for part in text_slices(batch, "text", 1 << 18):
        yield part.column("text"), part.column("row").to_numpy()


def log_odds(texts: pa.Array, labels: np.ndarray, doubt: float = 5.0) -> np.ndarray:
    """How much more often toxic texts hold each n-gram than others, near 0 for rare n-grams."""
    counts = np.zeros((2, 1 << BUCKET_BITS))
    for part, numbers in sample_slices(texts):
        _, grams, _ = passage_grams(part)
        offsets = np.cumsum([0, *(pc.fill_null(pc.binary_length(part), 0).to_numpy(zero_copy_only=False) + 1)])
        for places, buckets in grams:
            rows = np.searchsorted(offsets, places, side="right") - 1
            seen = np.unique((rows << BUCKET_BITS) | buckets)
            label = labels[numbers[seen >> BUCKET_BITS]]
            for k in (0, 1):
                counts[k] += np.bincount(seen[label == k] & ((1 << BUCKET_BITS) - 1), minlength=1 << BUCKET_BITS)
    share = labels.mean()
    odds = np.log((counts[1] + doubt * share) / (counts[0] + doubt * (1 - share))) - np.log(share / (1 - share))
    odds[counts.sum(axis=0) < 3] = 0
    return odds


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 4, rate: float = 0.02, kept: int = 4, seed: int = 3) -> ToxicityModel:
    """Fit on labelled texts (labels 0 or 1).

    One insult makes a long text toxic, so each epoch takes the passage of each
    text that scores highest so far. The first dimension of the embeddings
    starts at the log odds of the n-gram; of each text only the ``kept``
    passages that stand out by them are trained on.
    """
    share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3))
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    start = ToxicityModel(log_odds(texts, labels))
    state = {
        "vectors": rng.normal(0, 0.01, (1 << BUCKET_BITS, DIMENSIONS)),
        "softmax": rng.normal(0, 0.1, (DIMENSIONS, 2)),
        "bias": np.log([1 - share, share]),
        "seen": np.full(1 << BUCKET_BITS, 1e-6),
    }
    state["vectors"][:, 0] = start.weights
    state["softmax"][0] = -10, 10
    passages, owners = [], []
    for part, numbers in sample_slices(texts):
        means, rows = start.passages(part)
        edges, grams, _ = passage_grams(part)
        places, ids = (np.concatenate(x) for x in zip(*grams, strict=True))
        order = np.argsort(places, kind="stable")
        ids, cuts = ids[order].astype(np.int32), np.searchsorted(places[order], edges)
        best = np.lexsort((-means, rows))
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)  # rows ascend, so places restart at each text
        for k in best[place < kept]:
            passages.append(ids[cuts[k] : cuts[k + 1]].copy())
            owners.append(numbers[rows[k]])
    owners = np.array(owners)
    for epoch in range(epochs + 1):
        weights = (state["vectors"] @ (state["softmax"][:, 1] - state["softmax"][:, 0])).astype(np.float32)
        means = np.array([weights[p].sum() / (len(p) + SHRINK) for p in passages])
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, owners, means)
        if epoch < epochs:
            chosen = np.flatnonzero(means == worst[owners])
            _train_epoch([passages[k] for k in chosen], labels[owners[chosen]], state, rng, rate)
    worst[np.isinf(worst)] = 0.0
    return ToxicityModel(weights, *calibrate(worst, labels))


def calibrate(values: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns values into chances of label 1 (Newton steps)."""
    scale = max(float(values.std()), 1e-9)
    x = np.column_stack([values / scale, np.ones(len(values))])
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (p - labels) + 0.1 * w)
    return float(w[0] / scale), float(w[1])


def _train_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on all rows of one partition; yields the model as a row."""
    parts = list(batches)
    if sum(part.num_rows for part in parts):
        table = pa.Table.from_batches(parts).sort_by("id").combine_chunks()
        model = train(table.column("text").combine_chunks(), table.column("label").to_numpy().astype(np.int64))
        arrays = [pa.array([model.weights.tolist()], pa.list_(pa.float32())), pa.array([model.slope]), pa.array([model.offset])]
        yield pa.RecordBatch.from_arrays(arrays, ["weights", "slope", "offset"])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", train_rows: int = 6000
) -> ToxicityModel:
    """Train on at most ``train_rows`` labelled documents, taken by the hash of their id, in one Spark task.

    Rows without a label of 0 or 1 are left out. If none remain, every text scores near 0.
    """
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id"))
    known = known.agg(F.max(label_column).alias("label")).orderBy(F.xxhash64("id"), "id").limit(train_rows)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(known), "id")
    fitted = rows.repartition(1).mapInArrow(_train_sample, "weights array<float>, slope double, offset double").head()
    if fitted is None:
        return train(pa.array([], pa.string()), np.zeros(0, np.int64))
    return ToxicityModel(np.array(fitted["weights"], np.float32), fitted["slope"], fitted["offset"])


def scorer(model: ToxicityModel) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                keep = [c for c in part.schema.names if c != "text"]
                columns = [*(part.column(c) for c in keep), pa.array(model.score(part.column("text")))]
                yield pa.RecordBatch.from_arrays(columns, [*keep, "score"])

    return score


def toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.3) -> DataFrame:
    """Score (0 to 1) and predicted label (1 from ``threshold`` on) of each document row.

    Only the text is scored, and all of it. Null and empty texts score as a text
    without any sign of toxicity. Repeated rows each get their row; other
    columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    scored = rows.mapInArrow(scorer(model), rows.select("id", F.lit(0.0).alias("score")).schema)
    return scored.select(F.col("id").alias(id_column), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
