"""Streaming monitoring: counter rates over sliding windows and alert state.

Stage one keeps the recent samples of each series as its state. When the
watermark passes a step of the evaluation grid, a timer of the series sums up
the step's window and lets go of samples that no later step sees. Every window
is therefore written once, and all series close a step in the same micro-batch,
so rates and the ratios that alert rules are made of need nothing but that
batch. A micro-batch that runs again after a failure replaces what it wrote.

Samples that arrived more than ``lateness`` after their time are dropped and
counted. The watermark stays behind by that much and a margin, so no accepted
sample can come after its windows have closed. The clock, a second input
without samples of its own, closes what is left when the input has ended.

Stage two reads the alert rule values as a stream and carries each rule and
series's (active_since, last step) state across micro-batches and restarts
with ``applyInPandasWithState``; a series silent for longer than its rule's
duration plus five minutes is forgotten through an event-time timeout.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from modelyard.functions.columns import label_key
from modelyard.operators import timeseries as ts
from modelyard.plans import monitoring as mon
from modelyard.session import scratch_dir
from modelyard.sources.tables import SCHEMAS, if_written, stream_table

LATENESS_S = 600
MARGIN_S = 60
CLOCK_METRIC = "clock"
AFTER_ALL = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)
LABEL_ENTRIES = "array<struct<key:string,value:string>>"
CLOSED_SCHEMA = ts.WINDOW_SCHEMA.replace(f"lkey {LABEL_ENTRIES}", "series string")
VALUE_SCHEMA = "alert string, labels map<string,string>, t timestamp, value double"
ALERT_SCHEMA = ("alert string, labels map<string,string>, t timestamp, state string, active_since timestamp, "
                "value double, severity string")


def sample_stream(spark: SparkSession, folder: str, table: str = "metric_samples",
                  max_files_per_trigger: int | None = None, pattern: str | None = None) -> DataFrame:
    """The samples as a stream with their declared schema: the stored table, or
    the files of the folder that match ``pattern``."""
    if pattern is None:
        return stream_table(spark, folder, table, max_files_per_trigger)
    r = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def _accepted(raw: DataFrame, lateness_s: int) -> tuple:
    on_time = F.col("ingested_at") <= F.col("ts") + F.make_dt_interval(secs=F.lit(lateness_s))
    return raw.where(on_time), raw.where(~on_time)


def _closing(grid: ts.Grid):
    """State function of one series: keep its samples and close its windows."""
    step_us, window_us = grid.step_s * ts.MICROS, grid.window_s * ts.MICROS

    def close(us: np.ndarray, value: np.ndarray, steps: range) -> Iterator[tuple]:
        lost = np.cumsum(np.where(value[1:] < value[:-1], value[:-1], 0.0))
        lost = np.concatenate([[0.0], lost])
        for k in steps:
            t = grid.start_us + k * step_us
            a, b = np.searchsorted(us, t - window_us), np.searchsorted(us, t, "right") - 1
            if b >= a:
                before = (us[b - 1], value[b - 1]) if b else (None, None)
                yield (t, b - a + 1, us[a], value[a], us[b], value[b], lost[b] - lost[a], *before)

    def work(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        us, value, following = state.get if state.exists else ([], [], 0)
        found = [(np.array(us, np.int64), np.array(value, float))]
        if not state.hasTimedOut:
            found += [(f["us"].to_numpy(), f["value"].to_numpy()) for f in frames]
        us, value = (np.concatenate(part) for part in zip(*found))
        order = np.lexsort((value, us))
        us, value = us[order], value[order]
        new = np.append(True, (np.diff(us) != 0) | (np.diff(value) != 0))[: len(us)]
        us, value, passed_ms = us[new], value[new], state.getCurrentWatermarkMs()

        # Steps before the watermark are over; those after the last sample's reach have nothing to sum up.
        over = min((passed_ms * 1000 - 1 - grid.start_us) // step_us, grid.n_steps)
        last = min(over, (int(us[-1]) + window_us - grid.start_us) // step_us) if len(us) else over
        closed = list(close(us, value, range(following, last + 1)))
        following = max(following, over + 1)
        seen = us >= grid.start_us + following * step_us - window_us
        if seen.any() and following <= grid.n_steps and key[0] != CLOCK_METRIC:
            state.update((us[seen].tolist(), value[seen].tolist(), following))
            state.setTimeoutTimestamp(max((grid.start_us + following * step_us) // 1000, passed_ms + 1))
        elif state.exists:
            state.remove()
        if closed and key[0] != CLOCK_METRIC:
            out = pd.DataFrame(closed, columns=["t_us", "n", "first_us", "first_value", "last_us", "last_value",
                                                "resets", "prev_us", "prev_value"])
            out.insert(0, "series", key[1])
            out.insert(0, "metric", key[0])
            yield out.astype({"prev_us": "Int64"})

    return work


def closed_windows(raw: DataFrame, clock: DataFrame, grid: ts.Grid, lateness_s: int = LATENESS_S) -> DataFrame:
    """Stream of the windows of accepted samples, each once, when it is over."""
    accepted, _ = _accepted(raw, lateness_s)
    samples = ts.within_reach(ts.parse_samples(accepted), grid).select("metric", F.to_json("lkey").alias("series"), "ts", "value")
    rows = samples.union(clock.select("metric", F.lit("").alias("series"), "ts", "value"))
    return (rows.withWatermark("ts", f"{lateness_s + MARGIN_S} seconds").withColumn("us", F.unix_micros("ts"))
            .groupBy("metric", "series").applyInPandasWithState(
                _closing(grid), CLOSED_SCHEMA, "us array<long>, value array<double>, following long", "append",
                GroupStateTimeout.EventTimeTimeout)
            .withColumn("series", F.from_json("series", LABEL_ENTRIES)).withColumnRenamed("series", "lkey"))


def tick(spark: SparkSession, out: str, at: dt.datetime | None = None) -> None:
    """Set the clock of a stream: windows that end well before ``at`` can close
    though no series reports. Without a time, only create it."""
    rows = [(CLOCK_METRIC, "{}", at, 0.0, at)] if at else []
    spark.createDataFrame(rows, SCHEMAS["metric_samples"]).write.mode("append").parquet(f"{out}/clock")


def start_windows(raw: DataFrame, out: str, checkpoint: str, grid: ts.Grid = mon.DASHBOARD_GRID,
                  lateness_s: int = LATENESS_S, evaluate_alerts: bool = True, available_now: bool = True):
    """Start stage one; returns the (windows, late-count) queries."""
    spark = raw.sparkSession
    if if_written(lambda: spark.read.parquet(f"{out}/clock")) is None:
        tick(spark, out)
    clock = spark.readStream.schema(SCHEMAS["metric_samples"]).parquet(f"{out}/clock")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        vectors = ts.WindowVectors(batch, grid.window_s)
        vectors.rate(F.lit(True)).select("metric", "labels", "t", "rate").write.mode("overwrite").parquet(
            f"{out}/rates/part=b{batch_id}")
        if evaluate_alerts:
            mon.alert_series(vectors).write.mode("overwrite").parquet(f"{out}/values/part=b{batch_id}")
        batch.unpersist()

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="15 seconds")

    q1 = trig(closed_windows(raw, clock, grid, lateness_s).writeStream.outputMode("append")
              .foreachBatch(write_batch).option("checkpointLocation", f"{checkpoint}/windows")).start()
    _, late = _accepted(raw, lateness_s)
    q2 = trig(late.select("metric", "labels", "ts", "ingested_at").writeStream.format("parquet")
              .option("path", f"{out}/late").option("checkpointLocation", f"{checkpoint}/late")).start()
    return q1, q2


def rates_from(spark: SparkSession, out: str) -> DataFrame:
    """The rates of all closed windows, as written when they closed."""
    return spark.read.schema("metric string, labels map<string,string>, t timestamp, rate double").parquet(
        f"{out}/rates").select("metric", "labels", "t", "rate")


def late_count(spark: SparkSession, out: str) -> int:
    """How many samples came too late; 0 before any batch was written."""
    late = if_written(lambda: spark.read.parquet(f"{out}/late"))
    return late.count() if late is not None else 0


# ---------------------------------------------------------------- alert state

def _carry_state(rules: dict):
    def fn(key, pdfs, state):
        alert = key[0]
        duration_us, severity = rules[alert]
        if state.hasTimedOut:
            state.remove()
            return
        since, last_k = (state.get if state.exists else (None, None))
        rows = []
        for pdf in pdfs:
            rows.append(pdf)
        if not rows:
            return
        pdf = pd.concat(rows).sort_values("t_us")
        out = []
        for r in pdf.itertuples(index=False):
            if not r.holds:
                since, last_k = None, None
                continue
            if last_k is None or r.k != last_k + 1:
                since = r.t_us
            last_k = r.k
            firing = r.t_us - since >= duration_us
            out.append((alert, r.labels, pd.Timestamp(r.t_us, unit="us", tz="UTC"),
                        "firing" if firing else "pending", pd.Timestamp(since, unit="us", tz="UTC"),
                        r.value, severity))
        state.update((since, last_k))
        last_t = int(pdf["t_us"].max())
        state.setTimeoutTimestamp(last_t // 1000 + duration_us // 1000 + 300_000)
        if out:
            yield pd.DataFrame(out, columns=["alert", "labels", "t", "state", "active_since", "value", "severity"])
    return fn


def alert_updates(values: DataFrame, rules: list[ts.AlertRule] = mon.ALERT_RULES,
                  grid: ts.Grid = mon.DASHBOARD_GRID) -> DataFrame:
    """Streaming pending/firing rows from a stream of rule values."""
    table = {r.alert: (r.for_seconds * ts.MICROS, r.severity) for r in rules}
    ops = {r.alert: (r.op, r.threshold) for r in rules}
    holds = F.lit(False)
    for name, (op, th) in ops.items():
        v = F.col("value")
        cmp = {">": v > th, "<": v < th, ">=": v >= th, "<=": v <= th, "==": v == th, "!=": v != th}[op]
        holds = F.when(F.col("alert") == name, F.coalesce(cmp, F.lit(False))).otherwise(holds)
    k = ((F.unix_micros("t") - F.lit(grid.start_us)) / F.lit(grid.step_s * ts.MICROS)).cast("bigint")
    prepared = values.withColumns({"holds": holds, "k": k, "t_us": F.unix_micros("t"), "lkey": label_key("labels")})
    return (prepared.withWatermark("t", "30 minutes")
            .groupBy("alert", "lkey")
            .applyInPandasWithState(_carry_state(table), ALERT_SCHEMA,
                                    "active_since_us long, last_k long", "append",
                                    GroupStateTimeout.EventTimeTimeout))


def start_alerts(spark: SparkSession, out: str, checkpoint: str, available_now: bool = True):
    values = spark.readStream.schema(VALUE_SCHEMA).parquet(f"{out}/values")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}")
        ts.alert_messages(batch).write.mode("overwrite").parquet(f"{out}/messages/batch={batch_id}")
        batch.unpersist()

    w = alert_updates(values).writeStream.foreachBatch(write_batch).option("checkpointLocation",
                                                                            f"{checkpoint}/alerts")
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="15 seconds")).start()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts").select(
        "alert", "labels", "t", "state", "active_since", "value", "severity")


# ---------------------------------------------------------------- jobs

def run_windows(spark: SparkSession, folder: str, work: str, evaluate_alerts: bool) -> None:
    """Stream all stored samples through stage one, then close every window left."""
    for last in (False, True):
        if last:
            tick(spark, work, AFTER_ALL)
        for query in start_windows(sample_stream(spark, folder), work, f"{work}/checkpoint", evaluate_alerts=evaluate_alerts):
            query.awaitTermination()


def rate_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the stored samples through stage one and return the window rates."""
    work = work or scratch_dir(spark, "rate-stream")
    run_windows(spark, root, work, evaluate_alerts=False)
    return rates_from(spark, work)


def alert_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the stored samples through both stages and return the alert rows."""
    work = work or scratch_dir(spark, "alert-stream")
    run_windows(spark, root, work, evaluate_alerts=True)
    start_alerts(spark, work, f"{work}/checkpoint").awaitTermination()
    return read_alerts(spark, work)


def batch_equivalent_samples(raw: DataFrame, lateness_s: int = LATENESS_S) -> DataFrame:
    """The samples a stream accepts, for comparing stream and batch results."""
    accepted, _ = _accepted(raw, lateness_s)
    return accepted
