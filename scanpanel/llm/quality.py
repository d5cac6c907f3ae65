"""Document quality by co-training two views.

One classifier sees the words of a text, the other its metadata: length, layout,
source and language. Each round, each labels the unlabelled documents it is
surest of for the other to learn from. Both are then calibrated and their
chances combined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scanpanel.llm.toxicity import calibrate
from scanpanel.llm.words import mix, split_words, text_bytes, text_slices

WORD_BUCKETS = 1 << 11
NAME_BUCKETS = 64  # for the values of one metadata column
LAYOUT = 8


def text_view(texts: pa.Array) -> np.ndarray:
    """Share of each word bucket in each text, square-rooted so that rare words count."""
    words = split_words(texts)
    bucket = (mix(words.hashes, 31) % np.uint64(WORD_BUCKETS)).astype(np.int64)
    counts = np.bincount(words.rows * WORD_BUCKETS + bucket, minlength=len(texts) * WORD_BUCKETS).reshape(-1, WORD_BUCKETS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32)


def metadata_view(part: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    """Layout numbers of each text and the hashed values of the metadata columns; null is a value of its own."""
    data, offsets = text_bytes(part.column("text"))
    words = split_words(part.column("text"))
    size = np.maximum(np.diff(offsets), 1)

    def share(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return (total[offsets[1:]] - total[offsets[:-1]]) / size

    length, lines = np.log1p(np.diff(offsets)), share(data == 10)
    columns = [length / 10, (length / 10) ** 2, np.log1p(lines * size) / 5, np.sqrt(lines), np.log1p(words.counts) / 10]
    columns += [share(words.code == 0), share((data >= 48) & (data < 58)), share((data >= 65) & (data < 91))]
    out = np.zeros((part.num_rows, LAYOUT + NAME_BUCKETS * len(names)), np.float32)
    out[:, :LAYOUT] = np.column_stack(columns)
    for k, name in enumerate(names):
        values = [xxh64_intdigest(str(v)) % NAME_BUCKETS for v in part.column(name).to_pylist()]
        out[np.arange(part.num_rows), LAYOUT + k * NAME_BUCKETS + np.array(values, np.int64)] = 1
    return out


def fit_linear(x: np.ndarray, y: np.ndarray, steps: int = 150, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, intercept last, by accelerated gradient steps on centred columns."""
    x, y = np.column_stack([x, np.ones(len(x), np.float32)]), y.astype(np.float32)
    scale = np.sqrt(np.einsum("ij,ij->j", x, x) / len(x)) + 1e-3
    x /= scale
    rate = 4.0 / np.einsum("ij,ij->i", x, x).mean()
    w = back = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        ahead = w + step / (step + 3) * (w - back)
        chance = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        back, w = w, (ahead - rate * (x.T @ (chance - y) / len(y) + ridge * ahead)).astype(np.float32)
    return w / scale


def apply_linear(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


@dataclass
class QualityModel:
    """Weights and calibration (slope, offset) of each view."""

    weights: tuple[np.ndarray, np.ndarray]
    curves: tuple[tuple[float, float], tuple[float, float]]

    def chances(self, views: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        """Calibrated chance of good quality from each view, and from both: the mean of their log odds."""
        odds = [a * apply_linear(x, w) + b for x, w, (a, b) in zip(views, self.weights, self.curves, strict=True)]
        return [1 / (1 + np.exp(-np.clip(o, -30, 30))) for o in [*odds, (odds[0] + odds[1]) / 2]]


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, rounds: int = 5, share: float = 0.1) -> QualityModel:
    """Train on rows with label 0 or 1; rows with -1 are the unlabelled pool.

    Each round each view hands over the ``share`` of the pool it is surest of,
    in the proportions of the known labels. A quarter of the labelled rows is
    kept for calibration.
    """
    known = np.flatnonzero(labels >= 0)
    held, own = known[::4], np.setdiff1d(known, known[::4])
    if len(set(labels[own])) < 2:
        flat = tuple(np.zeros(v.shape[1] + 1, np.float32) for v in views)
        chance = np.clip(labels[known].mean() if len(known) else 1.0, 0.01, 0.99)
        return QualityModel(flat, ((0.0, float(np.log(chance / (1 - chance)))),) * 2)
    taught = [labels.copy(), labels.copy()]
    for side in taught:
        side[held] = -1
    good = labels[own].mean()
    for _ in range(rounds):
        fitted = [fit_linear(v[t >= 0], t[t >= 0]) for v, t in zip(views, taught, strict=True)]
        for me, other in ((0, 1), (1, 0)):
            pool = np.setdiff1d(np.flatnonzero(taught[other] < 0), held)
            order = pool[np.argsort(apply_linear(views[me][pool], fitted[me]), kind="stable")]
            few = int(len(order) * share)
            low, high = int(few * (1 - good)), int(few * good)
            taught[other][order[:low]] = 0
            taught[other][order[len(order) - high :]] = 1
    weights = tuple(fit_linear(v[t >= 0], t[t >= 0]) for v, t in zip(views, taught, strict=True))
    curves = tuple(calibrate(apply_linear(v[held], w), labels[held]) for v, w in zip(views, weights, strict=True))
    return QualityModel(weights, curves)


def sample_trainer(metadata: Sequence[str]) -> Callable:
    """Arrow function that co-trains on all rows of one partition and yields the model as a row."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts).sort_by("id").combine_chunks()
        parts = [p for batch in table.to_batches() for p in text_slices(batch, "text")]
        views = np.concatenate([text_view(p.column("text")) for p in parts]), np.concatenate([metadata_view(p, metadata) for p in parts])
        model = co_train(views, table.column("label").fill_null(-1).to_numpy().astype(np.int64))
        arrays = [pa.array([w.tolist()], pa.list_(pa.float32())) for w in model.weights]
        yield pa.RecordBatch.from_arrays([*arrays, pa.array([[x for c in model.curves for x in c]])], ["text", "metadata", "curves"])

    return fit


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    metadata: Sequence[str] = ("source", "lang"),
    train_rows: int = 3000,
) -> QualityModel:
    """Co-train on about ``train_rows`` labelled and as many unlabelled documents at most, taken by the hash of their id, in one Spark task."""
    known = labels.where(F.col(label_column).isin(0, 1)).groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).alias("label"))
    order = F.pmod(F.xxhash64(id_column), F.lit(1 << 20))
    n_known, n_docs = max(known.count(), 1), max(docs.count(), 1)
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(min(1.0, train_rows / n_known) * (1 << 20)))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *metadata, order.alias("order"))
    sample = rows.join(F.broadcast(known), "id", "left").where(F.col("label").isNotNull() | (F.col("order") < int(min(1.0, train_rows / n_docs) * (1 << 20))))
    fitted = sample.drop("order").repartition(1).mapInArrow(sample_trainer(metadata), "text array<float>, metadata array<float>, curves array<double>").head()
    if fitted is None:
        sizes = WORD_BUCKETS, LAYOUT + NAME_BUCKETS * len(metadata)
        return co_train(tuple(np.zeros((0, n), np.float32) for n in sizes), np.zeros(0))
    weights = tuple(np.array(fitted[v], np.float32) for v in ("text", "metadata"))
    return QualityModel(weights, (tuple(fitted["curves"][:2]), tuple(fitted["curves"][2:])))


def scorer(model: QualityModel, metadata: Sequence[str]) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                chances = model.chances((text_view(part.column("text")), metadata_view(part, metadata)))
                yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(c.astype(np.float64)) for c in chances)], ["id", "text_score", "metadata_score", "score"])

    return score


def quality(
    docs: DataFrame,
    model: QualityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    metadata: Sequence[str] = ("source", "lang"),
    threshold: float = 0.5,
) -> DataFrame:
    """Chance (0 to 1) that each document row is of good quality: text_score, metadata_score, both as score, and keep.

    Null and empty texts are scored by their metadata and an empty bag of words.
    Repeated rows each get their row; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *metadata)
    names = ("text_score", "metadata_score", "score")
    scored = rows.mapInArrow(scorer(model, metadata), rows.select("id", *[F.lit(0.0).alias(n) for n in names]).schema)
    return scored.select(F.col("id").alias(id_column), *names, (F.col("score") >= threshold).alias("keep"))
