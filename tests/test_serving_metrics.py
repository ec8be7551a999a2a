"""The counter stream counts every attempt once, whatever the batches."""

from __future__ import annotations

from modelyard.sources.tables import read_table
from modelyard.streaming.serving_metrics import counter_increments, counter_samples, run_counters


def test_a_restarted_stream_counts_new_attempts_only(spark, sf001, tmp_path):
    requests = read_table(spark, sf001, "inference_requests")
    folder, work = str(tmp_path / "log"), str(tmp_path / "work")
    for part in ("request_id % 2 = 1", "request_id % 2 = 0"):
        requests.where(part).write.mode("append").parquet(folder)
        run_counters(spark.readStream.schema(requests.schema).parquet(folder), work)
    got = read_table(spark, work, "metric_samples").select("metric", "labels", "ts", "value").collect()
    want = counter_samples(counter_increments(requests)).collect()
    assert {(r.metric, r.labels, r.ts): round(r.value, 6) for r in got} == {
        (r.metric, r.labels, r.ts): round(r.value, 6) for r in want}
