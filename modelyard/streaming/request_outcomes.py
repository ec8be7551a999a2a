"""Calls of the model servers from the attempts in their request log, as a stream.

Every micro-batch folds its own attempts into parts of calls and writes them
under its batch id, so that a batch replayed after a failure replaces its own
rows. Parts join wherever they lie close enough in time, which makes the order in
which attempts arrive irrelevant and leaves none out as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.session import scratch_dir
from modelyard.sources.tables import if_written
from modelyard.streaming.requests import request_source

CALLER = ["model_name", "request_id"]
PAUSE_S = 60
TIMEOUT_MS = 60_000.0
PARTS = ("model_name string, request_id bigint, first timestamp, last timestamp, attempts bigint, status int, "
         "wait_ms double, batch bigint")


def attempt_parts(requests: DataFrame) -> DataFrame:
    """Each attempt as a part of a call that starts and ends with it."""
    return requests.select(*CALLER, F.col("received_at").alias("first"), F.col("received_at").alias("last"),
                           F.lit(1).cast("long").alias("attempts"), F.col("status").cast("int").alias("status"),
                           F.nanvl(F.coalesce("latency_ms", F.lit(0.0)), F.lit(0.0)).alias("wait_ms"))


def join_parts(parts: DataFrame) -> DataFrame:
    """Join the parts of a caller that start less than PAUSE_S seconds after the
    last attempt before them. ``status`` is that of the last attempt, the lowest of
    several at the same time; ``wait_ms`` runs from the first attempt to the latest
    answer."""
    first, last = F.unix_micros("first"), F.unix_micros("last")
    order = Window.partitionBy(*CALLER).orderBy("first", "last")
    before = F.max(last).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(before.isNull() | (first - before >= PAUSE_S * 1_000_000), F.col("first"))
    placed = parts.withColumn("opens", opens).withColumn("started", F.last("opens", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, 0)))
    later = (first - F.unix_micros("started")) / 1000
    return placed.groupBy(*CALLER, "started").agg(
        F.max("last").alias("last"), F.sum("attempts").alias("attempts"),
        F.max_by("status", F.struct("last", -F.col("status"))).alias("status"),
        F.max(later + F.col("wait_ms")).alias("wait_ms")).withColumnRenamed("started", "first")


def fold_attempts(requests: DataFrame, work: str) -> DataFrame:
    """Take in the stream's new attempts and return all calls so far. Run again on
    the same folder, it goes on after the last attempt taken in."""
    spark = requests.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        join_parts(attempt_parts(batch)).write.mode("overwrite").parquet(f"{work}/parts/batch={batch_id}")

    (requests.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{work}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    parts = if_written(lambda: spark.read.schema(PARTS).parquet(f"{work}/parts"))
    return join_parts(parts if parts is not None else spark.createDataFrame([], PARTS)).select(
        *CALLER, F.col("first").alias("started_at"), "attempts", F.col("status").alias("final_status"), "wait_ms",
        (F.col("wait_ms") > TIMEOUT_MS).alias("timed_out"))


def request_outcome_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """How each call in the stored request log ended and how long its caller
    waited, retries included."""
    return fold_attempts(request_source(spark, root), work or scratch_dir(spark, "request-outcomes"))


# Reference SQL (DuckDB) stating what the query returns.
REQUEST_OUTCOME_STREAM_SQL = """
WITH a AS (
  SELECT *, CASE WHEN isnan(latency_ms) THEN 0 ELSE latency_ms END AS took,
         coalesce(received_at - lag(received_at) OVER w >= INTERVAL 60 SECOND, true) AS opens
  FROM inference_requests WINDOW w AS (PARTITION BY model_name, request_id ORDER BY received_at)),
c AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY model_name, request_id ORDER BY received_at
                                                    ROWS UNBOUNDED PRECEDING) AS call FROM a),
s AS (SELECT *, min(received_at) OVER (PARTITION BY model_name, request_id, call) AS started_at FROM c),
r AS (
  SELECT model_name, request_id, started_at, count(*) AS attempts,
         CAST(arg_min(status, ROW(-epoch_us(received_at), status)) AS INTEGER) AS final_status,
         max((epoch_us(received_at) - epoch_us(started_at)) / 1000 + took) AS wait_ms
  FROM s GROUP BY ALL)
SELECT *, wait_ms > 60000 AS timed_out FROM r
"""
