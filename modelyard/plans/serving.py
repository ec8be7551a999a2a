"""Jobs over the serving request log: canary routing, latency summaries and
capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.serving import canary_routes, concurrent_requests, latency_summary
from modelyard.sources.tables import read_table


def canary_routing(spark: SparkSession, root: str) -> DataFrame:
    """Route of every request attempt: canary header or a stable 90/10 hash split."""
    return canary_routes(read_table(spark, root, "inference_requests"))


def request_latency_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, outcomes, data rows and latency per served model."""
    return latency_summary(read_table(spark, root, "inference_requests"))


def serving_replica_demand(spark: SparkSession, root: str, most: int = 3) -> DataFrame:
    """How long each model had how many requests in flight, and the replicas that
    autoscaling gives for that: one a request, but at least 1 and at most ``most``."""
    return concurrent_requests(read_table(spark, root, "inference_requests")).select(
        "*", F.greatest(F.lit(1), F.least("in_flight", F.lit(most))).cast("int").alias("replicas"),
        (F.col("in_flight") > most).alias("overloaded"))


SERVING_REPLICA_DEMAND_SQL = """
WITH a AS (
  SELECT model_name, epoch_us(received_at) AS s, round(latency_ms * 1000) AS lasts FROM inference_requests
  WHERE isfinite(latency_ms) AND round(latency_ms * 1000) > 0),
c AS (
  SELECT model_name, us, sum(change) AS change
  FROM (SELECT model_name, s AS us, 1 AS change FROM a UNION ALL
        SELECT model_name, s + CAST(lasts AS BIGINT), -1 FROM a) GROUP BY ALL),
f AS (
  SELECT model_name, CAST(sum(change) OVER w AS BIGINT) AS in_flight, lead(us) OVER w - us AS micros
  FROM c WINDOW w AS (PARTITION BY model_name ORDER BY us))
SELECT model_name, in_flight, sum(micros) / 1e6 AS seconds,
       CAST(greatest(1, least(in_flight, 3)) AS INTEGER) AS replicas, in_flight > 3 AS overloaded
FROM f WHERE micros IS NOT NULL GROUP BY model_name, in_flight
"""


REQUEST_LATENCY_BY_MODEL_SQL = """
WITH r AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
                 THEN json_array_length(body, '$.data') END AS n_rows
  FROM inference_requests),
k AS (SELECT *, status = 200 AND n_rows > 0 AS counted FROM r)
SELECT model_name, count(*) AS attempts, count(DISTINCT request_id) AS requests,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status >= 500) AS errors,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS bad_requests,
       CAST(coalesce(sum(n_rows) FILTER (WHERE counted), 0) AS BIGINT) AS data_rows,
       CASE WHEN coalesce(sum(n_rows) FILTER (WHERE counted), 0) > 0
            THEN sum(latency_ms) FILTER (WHERE counted) / sum(n_rows) FILTER (WHERE counted) END AS ms_per_row,
       avg(latency_ms) AS mean_latency_ms
FROM k GROUP BY model_name
"""
