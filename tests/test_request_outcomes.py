"""Calls and concurrent requests from the attempts in a request log."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from modelyard.sources.tables import read_table
from modelyard.streaming.request_outcomes import fold_attempts

START = dt.datetime(2026, 10, 31, 23, 50, tzinfo=dt.timezone.utc)
ATTEMPTS = "model_name string, request_id long, received_at timestamp, latency_ms double, status int"


def _calls(df) -> dict:
    return {(r.model_name, r.request_id, r.started_at): (r.attempts, r.final_status, round(r.wait_ms, 6), r.timed_out)
            for r in df.collect()}


def test_attempts_in_any_order_join_the_same_calls(spark, sf001, tmp_path):
    requests = read_table(spark, sf001, "inference_requests")
    requests.write.parquet(str(tmp_path / "whole"))
    whole = fold_attempts(spark.readStream.schema(requests.schema).parquet(str(tmp_path / "whole")), str(tmp_path / "a"))
    folder = str(tmp_path / "log")
    for part in (2, 0, 1):
        requests.where(f"pmod(unix_micros(received_at), 3) = {part}").write.mode("append").parquet(folder)
        found = fold_attempts(spark.readStream.schema(requests.schema).parquet(folder), str(tmp_path / "b"))
    assert _calls(found) == _calls(whole)
    assert sum(c[0] for c in _calls(found).values()) == requests.count()


def test_a_pause_of_a_minute_starts_a_new_call(spark, tmp_path):
    rows = [("m", 1, START + dt.timedelta(seconds=s), latency, status) for s, latency, status in
            [(0, 5.0, 500), (59.999999, 1.0, 503), (59.999999, 70_000.0, 200), (119.999999, float("nan"), 200)]]
    folder = str(tmp_path / "log")
    spark.createDataFrame(rows, ATTEMPTS).write.parquet(folder)
    found = _calls(fold_attempts(spark.readStream.schema(ATTEMPTS).parquet(folder), str(tmp_path / "work")))
    assert sorted(found.values()) == [(1, 200, 0.0, False), (3, 200, pytest.approx(129_999.999), True)]
