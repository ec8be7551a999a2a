"""The experiment tracker as tables: runs, parameters, metrics and tags
appended to Parquet folders under one root.

Logging is an append of rows built from DataFrames, so any number of runs is
recorded in one job; reading back uses the same table schemas as the stored
tracker tables.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.sources.tables import SCHEMAS

TAGS_SCHEMA = "run_id string, key string, value string"


def tag_map(defaults: dict[str, str], overrides: Column | None = None) -> Column:
    """Default tags with the caller's tags taking precedence for equal keys."""
    base = F.create_map(*[x for k, v in sorted(defaults.items()) for x in (F.lit(k), F.lit(v))]) \
        if defaults else F.create_map().cast("map<string,string>")
    if overrides is None:
        return base
    return F.map_zip_with(base, overrides, lambda k, d, o: F.coalesce(o, d))


def log_runs(runs: DataFrame, root: str, at: dt.datetime, default_tags: dict[str, str] | None = None) -> None:
    """Record runs given as rows of (run_id, experiment_id, run_name, params
    map<string,?>, metrics map<string,double>, tags map<string,string>).

    Parameters are stored as text; caller tags override the defaults.
    """
    ms = int(at.timestamp() * 1000)
    tags = tag_map(default_tags or {}, F.col("tags"))
    (runs.select("run_id", "experiment_id", "run_name", F.lit(ms).alias("start_time"), F.lit(ms).alias("end_time"),
                 F.lit("FINISHED").alias("status"), F.lit("active").alias("lifecycle_stage"),
                 F.to_json(tags).alias("tags"))
     .write.mode("append").parquet(f"{root}/runs"))
    (runs.select("run_id", F.explode(F.col("params")).alias("key", "value"))
     .select("run_id", "key", F.col("value").cast("string").alias("value"))
     .write.mode("append").parquet(f"{root}/run_params"))
    metrics = runs.select("run_id", F.explode(F.col("metrics")).alias("key", "value"),
                          F.lit(0).cast("bigint").alias("step"))
    log_metrics(metrics, root, at)
    (runs.select("run_id", F.explode(tags).alias("key", "value"))
     .write.mode("append").parquet(f"{root}/run_tags"))


def metric_rows(metrics: DataFrame, at: dt.datetime, prefix: str | None = None) -> DataFrame:
    """(run_id, key, value, step) rows with the logging time; an optional prefix
    (such as 'eval_') marks evaluation metrics."""
    key = F.concat(F.lit(prefix), F.col("key")) if prefix else F.col("key")
    return metrics.select("run_id", key.alias("key"), F.col("value").cast("double"), F.col("step").cast("bigint"),
                          F.lit(at).alias("ts"))


def log_metrics(metrics: DataFrame, root: str, at: dt.datetime, prefix: str | None = None) -> None:
    """Append metric rows to the tracker."""
    metric_rows(metrics, at, prefix).write.mode("append").parquet(f"{root}/run_metrics")


def log_tags(tags: DataFrame, root: str) -> None:
    tags.select("run_id", "key", "value").write.mode("append").parquet(f"{root}/run_tags")


def read_tracker(spark: SparkSession, root: str, table: str) -> DataFrame:
    schema = TAGS_SCHEMA if table == "run_tags" else SCHEMAS[table]
    return spark.read.schema(schema).parquet(f"{root}/{table}")


def run_row(spark: SparkSession, run_id: str, experiment_id: str, run_name: str, params: dict,
            metrics: dict, tags: dict) -> DataFrame:
    """One run as a DataFrame row ready for :func:`log_runs`."""
    return spark.createDataFrame(
        [(run_id, experiment_id, run_name, {k: json.dumps(v) if not isinstance(v, str) else v for k, v in params.items()},
          {k: float(v) for k, v in metrics.items() if v is not None}, dict(tags))],
        "run_id string, experiment_id string, run_name string, params map<string,string>, "
        "metrics map<string,double>, tags map<string,string>")
