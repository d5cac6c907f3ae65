"""Stretches of words that go round in circles: the same few words, in the same order, at least four times.

Words too rare within a segment to go round in it cannot be part of a run, so
they split the segment. Its parts are counted anew and split again until every
word left is frequent where it stands. Only those segments are compared with
themselves at each lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanpanel.llm.words import text_slices

TURNS = 4  # times that a run goes round at least
MIN_WORDS = 6
PROBES = np.linspace(0, 2, 9)  # places compared before a stretch is followed, in periods
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS = "array<struct<start:long,length:long,period:long>>"


def frequent_segments(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Segments, as start and end, in which every word occurs at least ``TURNS`` times."""
    parts = [(0, len(words))]
    while parts:
        start, end = parts.pop()
        _, word, count = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(count[word] < TURNS)
        if not len(rare):
            yield start, end
            continue
        edges = np.concatenate([[-1], rare, [end - start]]) + start
        long = np.flatnonzero(np.diff(edges) > MIN_WORDS)
        parts += zip((edges[long] + 1).tolist(), edges[long + 1].tolist(), strict=True)


def equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words of two stretches of one length are equal before the first that differ."""
    done, size = 0, 64
    while done < len(a):
        differ = a[done : done + size] != b[done : done + size]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + size, 2 * size
    return len(a)


def scan_lags(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Start, length and period of each run of a segment, by period.

    A run holds three multiples of its period in a row at which words one period
    apart are equal, so each lag looks at one place per period. Places deep inside
    a run of a smaller period are passed over: longer periods there only repeat it.
    """
    n = len(words)
    reach = np.zeros(n, np.int64)  # where the longest run over each place ends
    for lag in range(1, n // TURNS + 1):
        places = np.arange(0, n - 3 * lag, lag)
        places = places[(words[places] == words[places + lag]) & (reach[places] <= places + 3 * lag)]
        if len(places):
            probes = places[:, None] + (PROBES * lag).astype(np.int64)
            places = places[(words[probes] == words[probes + lag]).all(axis=1)]
        done = 0
        for place in places.tolist():
            if place < done:
                continue
            done = place + equal_words(words[place : n - lag], words[place + lag :])
            start = place - equal_words(words[:place][::-1], words[lag : place + lag][::-1])
            length = done + lag - start
            if length >= max(MIN_WORDS, TURNS * lag):
                reach[start : start + length] = np.maximum(reach[start : start + length], start + length)
                yield start, length, lag


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs in a sequence of word numbers, by start and period."""
    found = ((start + s, length, lag) for start, end in frequent_segments(words) for s, length, lag in scan_lags(words[start:end]))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            runs, texts = [], []
            for text in part.column("text"):
                words = (text.as_py() or "").encode().split()  # bytes split at ASCII white space alone
                numbers: dict[bytes, int] = {}
                found = find_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
                if found:
                    kept = np.ones(len(words), bool)
                    for start, length, period in found:
                        kept[start + period : start + length] = False
                    words = [words[k] for k in np.flatnonzero(kept)]
                runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
                texts.append(b" ".join(words).decode())
            columns = [part.column("id"), pa.array(runs, pa.list_(RUN)), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "runs", "collapsed"])


def word_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Runs of repeating words in each document row, and the text with each run said once.

    A run is a stretch of at least six words that goes round at least four times
    and that no neighbouring word continues; its period is the smallest. Words
    are separated by ASCII white space. Returns the id, runs, an array of
    struct<start, length, period> in words by start and period, and collapsed:
    the words outside runs and those of each run's first turn, joined by spaces.

    Null and empty texts have no runs and collapse to an empty text. Texts of any
    length are searched whole. Repeated rows each get their row; other columns
    are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = rows.select("id", F.array().cast(RUNS).alias("runs"), F.lit("").alias("collapsed")).schema
    return rows.mapInArrow(_collapse, schema).withColumnRenamed("id", id_column)


def strongest_run(runs: Column) -> Column:
    """The run that goes round most often, the first of equals; null if there is none."""
    return F.aggregate(
        runs,
        F.get(runs, F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
