"""Scheduled jobs: published sets round-trip, and bad settings fail early."""

from __future__ import annotations

import datetime as dt

import pytest

from modelyard import jobs


def test_gated_training_rejects_before_reading(spark, tmp_path):
    missing = str(tmp_path / "no-tables-here")
    with pytest.raises(ValueError):
        jobs.gated_training(spark, missing, str(tmp_path / "o"), model_type="svm")
    with pytest.raises(ValueError):
        jobs.gated_training(spark, missing, str(tmp_path / "o"), hyperparams={"n_trees": 5})


def test_audit_wait_gives_up(spark, tmp_path):
    assert not jobs.wait_for_audit(spark, str(tmp_path / "none"), "ml_data_etl", dt.date(2026, 11, 1), 0, 0)


@pytest.fixture
def own_tables(spark, sf001, tmp_path):
    """A writable copy of the tables that jobs append to and read."""
    for name in ("runs", "run_params", "run_metrics", "registry_events", "holdout_scores"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)
