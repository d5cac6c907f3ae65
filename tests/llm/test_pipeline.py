"""The whole corpus pipeline over a small folder made up here, with columns that clash with inner names."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_pipeline_on_a_small_folder(spark, tmp_path):
    rng = np.random.default_rng(3)
    item = " ".join(f"question{k}" for k in range(20))

    def text(k: int) -> str:
        words = [f"w{x}" for x in rng.integers(0, 3000, 80)]
        return " ".join([*words, "grobnaks grobnak grobnaking"] if k % 5 == 0 else words)  # an invented insult

    texts = {k: text(k) for k in range(300)}
    texts |= {1001: texts[1], 1002: texts[2] + " more", 1003: item, 1004: f"{texts[3][:200]} write to someone@example.org now", 1005: None, 1006: ""}
    rows = [(k, t, "en", f"s{k % 3}", len(t or ""), k, "x") for k, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, id long, node string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, int(k % 10 > 0), int(k % 5 == 0)) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*schema.replace(" long", "").replace(" string", "").split(", "), "rate"]
    kept = {r["doc_id"]: r for r in result.collect()}
    toxic = [k for k in range(300) if k % 5 == 0]
    assert np.mean([k in kept for k in toxic]) < 0.1
    assert np.mean([k in kept for k in range(300) if k % 5]) > 0.95
    assert not {1001, 1002, 1003} & set(kept)
    assert "<email>" in kept[1004]["text"] and kept[1004]["n_chars"] == len(kept[1004]["text"])
    assert kept[7]["id"] == 7 and kept[7]["text"] == texts[7]
