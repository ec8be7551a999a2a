"""Prediction counters from the serving request log, as a stream.

Every micro-batch writes what it adds to each model's counters at each scrape
time, under its batch id, so that a batch replayed after a failure replaces its
own rows. Running totals are taken over these additions, which makes the order
in which attempts arrive irrelevant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions.columns import json_string_map
from modelyard.session import scratch_dir
from modelyard.sources.tables import if_written, read_table, table_path
from modelyard.streaming.requests import request_source

SCRAPE_S = 15
INCREMENTS = "model_name string, ts timestamp, attempts bigint, errors bigint, seconds double, batch bigint"


def counter_increments(requests: DataFrame) -> DataFrame:
    """Attempts, server errors and seconds of each model by the first scrape time
    at or after the attempt."""
    step = SCRAPE_S * 1_000_000
    us = F.unix_micros("received_at")
    scrape = F.timestamp_micros(us + F.pmod(-us, F.lit(step)))
    return requests.groupBy("model_name", scrape.alias("ts")).agg(
        F.count("*").alias("attempts"), F.count_if(F.col("status") >= 500).alias("errors"),
        F.coalesce(F.sum(F.col("latency_ms") / 1000), F.lit(0.0)).alias("seconds"))


def counter_samples(increments: DataFrame) -> DataFrame:
    """The increments as monitoring samples of four counters that never fall."""
    added = increments.groupBy("model_name", "ts").agg(*[F.sum(c).alias(c) for c in ("attempts", "errors", "seconds")])
    so_far = Window.partitionBy("model_name").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    totals = {c: F.sum(c).over(so_far).cast("double") for c in ("attempts", "errors", "seconds")}
    counters = {"model_prediction_requests_total": "attempts", "model_prediction_duration_seconds_count": "attempts",
                "model_prediction_errors_total": "errors", "model_prediction_duration_seconds_sum": "seconds"}
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).alias("value")) for m, c in counters.items()])
    service = F.create_map(F.lit("service"), F.concat("model_name", F.lit("-predictor")))
    return added.select("model_name", "ts", *[t.alias(c) for c, t in totals.items()]).select(
        F.to_json(service).alias("labels"), "ts", F.inline(rows)).select(
        "metric", "labels", "ts", "value", F.col("ts").alias("ingested_at"))


def run_counters(requests: DataFrame, work: str) -> None:
    """Count the stream's new attempts, then write the samples anew as the
    ``metric_samples`` table of the work folder. Run again on the same folder, it
    goes on after the last attempt counted."""
    spark = requests.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counter_increments(batch).write.mode("overwrite").parquet(f"{work}/increments/batch={batch_id}")

    (requests.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{work}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    counted = if_written(lambda: spark.read.schema(INCREMENTS).parquet(f"{work}/increments"))
    counter_samples(counted if counted is not None else spark.createDataFrame([], INCREMENTS)).write.mode("overwrite").parquet(table_path(work, "metric_samples"))


def serving_metrics_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The prediction counters of the stored request log, read as a stream."""
    work = work or scratch_dir(spark, "serving-metrics")
    run_counters(request_source(spark, root), work)
    return read_table(spark, work, "metric_samples").select("metric", json_string_map("labels").alias("labels"), "ts", "value")


# Reference SQL (DuckDB) stating what the query returns.
SERVING_METRICS_STREAM_SQL = """
WITH a AS (
  SELECT model_name, CAST(ceil(epoch_us(received_at) / 15000000.0) AS BIGINT) * 15 AS s, count(*) AS attempts,
         count(*) FILTER (WHERE status >= 500) AS errors, sum(latency_ms) / 1000 AS seconds
  FROM inference_requests GROUP BY 1, 2),
t AS (SELECT model_name, s, sum(attempts) OVER w AS attempts, sum(errors) OVER w AS errors, sum(seconds) OVER w AS seconds
      FROM a WINDOW w AS (PARTITION BY model_name ORDER BY s)),
m AS (SELECT *, unnest(['model_prediction_requests_total', 'model_prediction_duration_seconds_count',
                        'model_prediction_errors_total', 'model_prediction_duration_seconds_sum']) AS metric FROM t)
SELECT metric, MAP {'service': model_name || '-predictor'} AS labels, to_timestamp(s) AS ts,
       CAST(CASE WHEN metric LIKE '%errors%' THEN errors WHEN metric LIKE '%sum' THEN seconds ELSE attempts END
            AS DOUBLE) AS value
FROM m
"""
