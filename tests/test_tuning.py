"""The choice of the classifier's tree depth by cross-validation."""

from __future__ import annotations

from collections import Counter

import pytest
from modelyard.plans import tuning


def test_folds_are_even_in_each_class_and_stay_the_same(spark):
    rows = spark.createDataFrame([(k, int(k % 7 == 0)) for k in range(200)], "sample_id long, target int")
    folds = {r.sample_id: (r.target, r.fold) for r in tuning.with_folds(rows, ["sample_id"], "target").collect()}
    again = {r.sample_id: (r.target, r.fold) for r in tuning.with_folds(rows.repartition(7), ["sample_id"], "target").collect()}
    assert folds == again and len(folds) == 200
    sizes = Counter(folds.values())
    for target in (0, 1):
        own = [sizes[target, fold] for fold in range(3)]
        assert max(own) - min(own) <= 1
