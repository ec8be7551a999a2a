"""Incidents: alerts that fired, from their start to their end, with the
prediction requests that failed meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import label_key
from modelyard.operators.timeseries import MICROS, Grid
from modelyard.plans import monitoring
from modelyard.sources.tables import read_table

# Alerts that fire on low values; their worst value is the lowest.
LOW_ALERTS = ["GPUUtilizationLow"]


def attempts_by_step(requests: DataFrame, grid: Grid) -> DataFrame:
    """(service, t, attempts, failed): requests from each grid step to the next,
    for every service and, with a null service, for all. The last step takes all
    that come later, as an alert still active then has no end."""
    since = F.unix_micros("received_at") - F.lit(grid.start_us)
    step = F.least(F.floor(since / (grid.step_s * MICROS)), F.lit(grid.n_steps)).cast("long")
    found = requests.where(since >= 0).groupBy(F.concat("model_name", F.lit("-predictor")).alias("service"), step.alias("k")).agg(
        F.count("*").alias("attempts"), F.count_if(F.col("status") >= 500).alias("failed"))
    total = found.groupBy("k").agg(F.sum("attempts").alias("attempts"), F.sum("failed").alias("failed"))
    both = found.unionByName(total.withColumn("service", F.lit(None).cast("string")))
    return both.select("service", grid.t_of(F.col("k")).alias("t"), "attempts", "failed")


def incidents(states: DataFrame, requests: DataFrame, grid: Grid) -> DataFrame:
    """One row for every unbroken run of alert steps that reached 'firing'.

    A run has a row for each of its steps, so the requests made during it are
    those of its steps: an equal join on the time, whatever the run's length.
    """
    service = F.try_element_at("labels", F.lit("service"))
    steps = states.withColumns({"for_service": service, "lkey": label_key("labels")}).alias("a").join(
        attempts_by_step(requests, grid).alias("r"),
        (F.col("a.t") == F.col("r.t")) & F.col("for_service").eqNullSafe(F.col("service")), "left")
    last = F.max("a.t")
    runs = steps.groupBy("alert", "lkey", "severity", F.col("active_since").alias("started_at")).agg(
        F.min(F.when(F.col("state") == "firing", F.col("a.t"))).alias("fired_at"),
        F.when(last < grid.t_of(F.lit(grid.n_steps).cast("long")), last + F.make_dt_interval(secs=F.lit(grid.step_s))).alias("ended_at"),
        F.max("value").alias("highest"), F.min("value").alias("lowest"),
        F.coalesce(F.sum("attempts"), F.lit(0)).alias("attempts"), F.coalesce(F.sum("failed"), F.lit(0)).alias("failed_attempts"))
    worst = F.when(F.col("alert").isin(LOW_ALERTS), F.col("lowest")).otherwise(F.col("highest"))
    return runs.where("fired_at is not null").select(
        "alert", F.map_from_entries("lkey").alias("labels"), "severity", "started_at", "fired_at", "ended_at",
        worst.alias("worst_value"), "attempts", "failed_attempts")


def incident_report(spark: SparkSession, root: str, grid: Grid = monitoring.DASHBOARD_GRID) -> DataFrame:
    """Every alert of the evaluated hours that fired, for the on-call review."""
    return incidents(monitoring.alert_evaluation(spark, root, grid), read_table(spark, root, "inference_requests"), grid)


# Reference SQL (DuckDB) stating what the query returns.
INCIDENT_REPORT_SQL = f"""
WITH e AS ({monitoring.ALERT_EVALUATION_SQL}),
i AS (
  SELECT alert, labels, severity, active_since AS started_at, min(t) FILTER (WHERE state = 'firing') AS fired_at,
         CASE WHEN max(t) < TIMESTAMPTZ '2026-11-01 00:00:00+00' THEN max(t) + INTERVAL 15 SECOND END AS ended_at,
         CASE WHEN alert = 'GPUUtilizationLow' THEN min(value) ELSE max(value) END AS worst_value
  FROM e GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER (WHERE state = 'firing') > 0)
SELECT i.*, count(r.request_id) AS attempts, count(r.request_id) FILTER (WHERE r.status >= 500) AS failed_attempts
FROM i LEFT JOIN inference_requests r
  ON r.received_at >= i.started_at AND (i.ended_at IS NULL OR r.received_at < i.ended_at)
 AND (len(map_extract(i.labels, 'service')) = 0 OR r.model_name || '-predictor' = map_extract(i.labels, 'service')[1])
GROUP BY ALL
"""
