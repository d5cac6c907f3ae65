"""The audit of filters over files that arrive in several batches, against applying every order row by row."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import pytest

from scanpanel.llm.filter_audit import filter_audit

SCHEMA = "doc_id long, text string, source string, id string, part int"  # the last two clash with inner names
LONG = " ".join(f"word{k}" for k in range(250))


def documents() -> list[tuple]:
    """Rows of which later ones hold smaller ids of texts that came before."""
    rows = []
    for k in range(60, 0, -1):
        text = [LONG, LONG.upper(), f"{LONG} #{k % 7}", "few words", "again " * 300, None, "", f"own {k} {LONG}"][k % 8]
        rows.append((k, text, ["a", "b", None, ""][k % 4]))
    return rows + [rows[0], (None, LONG, "a"), (99, "x" * 100_000, "c")]


def row_by_row(rows: list[tuple], quality: dict, toxic: dict) -> dict:
    order_of = lambda r: (r[0] is None, r[0] or 0, r[2] or "")
    seen, failed = set(), []
    for doc_id, text, part in sorted(rows, key=order_of):
        text, words = text or "", (text or "").split()
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum(c.isupper() for c in text) > 2 * len(text),
            "D": "#" in text,
            "E": text in seen,
        }
        seen.add(text)
        failed.append((part or "", {f for f, fails in tests.items() if fails}, quality.get(doc_id) == 1, toxic.get(doc_id) == 1))
    found = {}
    for order in permutations("ABCDE"):
        for part in {f[0] for f in failed}:
            left = [f for f in failed if f[0] == part]
            for step, name in enumerate(order):
                gone = [f for f in left if name in f[1]]
                fails = [f for f in failed if f[0] == part and name in f[1]]
                left = [f for f in left if name not in f[1]]
                only = sum(f[1] == {name} for f in fails)
                found[part, "".join(order), step + 1] = [len(left), len(gone), len(fails) - len(gone), only, sum(f[2] for f in gone), sum(f[3] for f in gone)]
    shapley = Counter()
    for (part, order, step), counts in found.items():
        shapley[part, order[step - 1]] += counts[1]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


@pytest.mark.parametrize("files_at_once", [1, 100])
def test_audit_matches_row_by_row(spark, tmp_path, files_at_once):
    rows = documents()
    for k in range(0, len(rows), 16):
        part = [(*r, "x", 0) for r in rows[k : k + 16]]
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
    quality, toxic = {k: k % 2 for k in range(40)}, {k: int(k % 5 == 0) for k in range(40)}
    labels = spark.createDataFrame([(k, quality[k], toxic[k]) for k in quality] + [(3, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", files_at_once).parquet(str(tmp_path / "docs"))
    got = filter_audit(stream, labels, n_shards=3)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == row_by_row(rows, quality, toxic)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "docs"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    stream = spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "docs"))
    assert filter_audit(stream, labels, n_shards=1).count() == 0
