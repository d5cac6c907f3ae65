"""Exact quantiles against NumPy's linear interpolation, including heavy ties and tiny groups."""

from __future__ import annotations

import numpy as np
import pandas as pd

from scanpanel.operators.quantiles import exact_percentiles


def test_matches_numpy(spark):
    rng = np.random.default_rng(5)
    frames = [
        pd.DataFrame({"g": "cont", "v": rng.normal(size=20000)}),
        pd.DataFrame({"g": "ties", "v": rng.integers(0, 2, 5000).astype(float)}),
        pd.DataFrame({"g": "one", "v": [3.0]}),
        pd.DataFrame({"g": "two", "v": [1.0, 4.0]}),
        pd.DataFrame({"g": "nulls", "v": [np.nan, 2.0, None, 8.0, 5.0]}),
    ]
    pdf = pd.concat(frames, ignore_index=True)
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    got = exact_percentiles(spark.createDataFrame(pdf), ["g"], "v", probs, accuracy=500).toPandas().set_index("g")
    for g, part in pdf.groupby("g"):
        vals = part["v"].dropna().to_numpy()
        want = np.quantile(vals, probs)
        for p, w in zip(probs, want):
            assert np.isclose(got.loc[g, f"p{int(round(p * 100))}"], w, rtol=1e-12, atol=1e-12), (g, p)
