"""Streams equal their batch counterparts, across a stop and restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from modelyard.operators import timeseries as ts
from modelyard.plans import monitoring as mon
from modelyard.sources.tables import read_table
from modelyard.streaming import monitoring as sm


def _key(df):
    return df.select("metric", F.to_json("labels").alias("l"), "t", F.round("rate", 9).alias("r"))


def test_rate_and_alert_streams_resume_and_match_batch(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "metric_samples")
    src = str(tmp_path / "src")
    # replay the samples in arrival order as three files
    bounds = raw.select(F.percentile_approx(F.unix_micros("ingested_at"), [1 / 3, 2 / 3]).alias("b")).first()["b"]
    us = F.unix_micros("ingested_at")
    parts = [raw.where(us <= bounds[0]), raw.where((us > bounds[0]) & (us <= bounds[1])), raw.where(us > bounds[1])]
    os.makedirs(src)
    work, ck = str(tmp_path / "work"), str(tmp_path / "ck")
    written = []
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(tmp_path / f"tmp{i}"))
        name = [f for f in os.listdir(tmp_path / f"tmp{i}") if f.endswith(".parquet")][0]
        os.replace(tmp_path / f"tmp{i}" / name, os.path.join(src, f"samples-{i}.parquet"))
        if i >= 1:  # run after the second and third file arrive: a restart from the checkpoint
            q1, q2 = sm.start_windows(sm.sample_stream(spark, src, pattern="samples-*.parquet",
                                                       max_files_per_trigger=1), work, ck)
            q1.awaitTermination()
            q2.awaitTermination()
            written.append(sm.rates_from(spark, work).count())
    accepted = ts.parse_samples(sm.batch_equivalent_samples(raw))
    want = ts.rate(accepted, mon.DASHBOARD_GRID).select("metric", "labels", "t", "rate")
    sm.tick(spark, work, sm.AFTER_ALL)
    for q in sm.start_windows(sm.sample_stream(spark, src, pattern="samples-*.parquet"), work, ck):
        q.awaitTermination()
    got = sm.rates_from(spark, work)
    # windows close as time goes on, not at the end
    assert 0 < written[0] < written[1] < got.count()
    assert _key(got).exceptAll(_key(want)).count() == 0
    assert _key(want).exceptAll(_key(got)).count() == 0
    late = raw.where(F.col("ingested_at") > F.col("ts") + F.expr("INTERVAL 10 MINUTES")).count()
    assert sm.late_count(spark, work) == late

    sm.start_alerts(spark, work, ck).awaitTermination()
    got_alerts = sm.read_alerts(spark, work)
    want_alerts = ts.alert_states(mon.alert_series(ts.SampleVectors(accepted, mon.DASHBOARD_GRID)),
                                  mon.ALERT_RULES, mon.DASHBOARD_GRID)

    def k(d):
        return d.select("alert", F.to_json("labels").alias("l"), "t", "state", "active_since",
                        F.round("value", 9).alias("v"))

    assert k(got_alerts).exceptAll(k(want_alerts)).count() == 0
    assert k(want_alerts).exceptAll(k(got_alerts)).count() == 0
