"""Exact quantiles equal NumPy's, however often the bracket has to narrow."""

from __future__ import annotations

import numpy as np
import pytest

from modelyard.functions import stats


@pytest.mark.parametrize("bracket_rows", [200_000, 50])
def test_quantiles_equal_numpy(spark, monkeypatch, bracket_rows):
    monkeypatch.setattr(stats, "BRACKET_ROWS", bracket_rows)
    rng = np.random.default_rng(5)
    columns = {"a": rng.normal(size=20_000), "b": np.where(rng.random(20_000) < 0.7, 3.0, rng.integers(0, 9, 20_000)),
               "c": rng.lognormal(0, 4, 20_000)}
    rows = [tuple(float(v) for v in r) for r in zip(*columns.values())]
    df = spark.createDataFrame([*rows, (None, None, float("nan"))], "a double, b double, c double").repartition(5)
    specs = [(c, q) for c in columns for q in (0.0, 0.5, 0.8, 1.0)]
    for (c, q), got in stats.exact_quantiles(df, specs).items():
        assert got == pytest.approx(np.quantile(columns[c], q), rel=1e-12)
    assert stats.exact_quantiles(df.where("a > 1e9"), [("a", 0.5)]) == {("a", 0.5): None}
