"""Runs of repeating words on sequences made up here, against a search of every lag at every place."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanpanel.llm.word_runs import find_runs, strongest_run, word_runs


def runs_by_trying(words: list) -> list[tuple[int, int, int]]:
    found = []
    for lag in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - lag:
            end = start
            while end < len(words) - lag and words[end] == words[end + lag]:
                end += 1
            run = words[start : end + lag]
            if len(run) >= max(6, 4 * lag) and all(run[d:] != run[:-d] for d in range(1, lag)):
                found.append((start, len(run), lag))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(4))
def test_runs_match_trying_every_lag(seed):
    rng = np.random.default_rng(seed)
    for _ in range(300):
        words: list[int] = []
        for _ in range(rng.integers(0, 5)):
            turn = rng.integers(0, rng.integers(2, 7), rng.integers(1, 7))
            words += np.tile(turn, rng.integers(1, 7)).tolist()[: rng.integers(1, 40)]
        assert find_runs(np.array(words, np.int64)) == runs_by_trying(words)


def test_long_texts():
    assert find_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]
    assert find_runs(np.tile(np.arange(50_000), 4)) == [(0, 200_000, 50_000)]


def test_documents(spark):
    texts = {
        1: "so it goes so it goes\tso it\n goes so it goes so on",
        2: "na na na na na na hey hey hey la la la la la la la",
        3: None,
        4: " \r\n ",
        5: "na na na na na",
    }
    rows = [(k, t, "x") for k, t in texts.items()] + [(2, texts[2], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = word_runs(docs).withColumn("best", strongest_run(F.col("runs")))
    got = sorted((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"], r["best"] and tuple(r["best"])) for r in found.collect())
    second = (2, [(0, 6, 1), (8, 7, 1)], "na hey hey hey la", (8, 7, 1))
    assert got == [
        (1, [(0, 13, 3)], "so it goes on", (0, 13, 3)),
        second,
        second,
        (3, [], "", None),
        (4, [], "", None),
        (5, [], "na na na na na", None),
    ]
    assert word_runs(docs.limit(0)).count() == 0
