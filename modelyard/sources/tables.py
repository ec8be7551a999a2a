"""Explicit schemas of the stored tables and a reader that applies them.

Reading with a declared schema (rather than trusting whatever the files say)
keeps column types stable across days and lets the parquet scan prune columns
and push filters down.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "sales_data": (
        "sale_id bigint, customer_id bigint, product_id bigint, purchase_date timestamp, "
        "amount double, discount double, age double, gender string, location string, "
        "category string, is_returned int"
    ),
    "customer_demographics": (
        "customer_id bigint, signup_date date, income double, segment string, loyalty_points int"
    ),
    "product_features": (
        "product_id bigint, list_price double, weight_kg double, brand string, "
        "launch_date date, rating double"
    ),
    "training_samples": (
        "sample_id bigint, " + ", ".join(f"f{i:02d} double" for i in range(1, 13)) + ", target int"
    ),
    "image_files": "path string, modification_time timestamp, length bigint, content binary",
    "runs": (
        "run_id string, experiment_id string, run_name string, start_time bigint, end_time bigint, "
        "status string, lifecycle_stage string, tags string"
    ),
    "run_params": "run_id string, key string, value string",
    "run_metrics": "run_id string, key string, value double, step bigint, ts timestamp",
    "registry_events": (
        "seq bigint, event_time timestamp, name string, action string, version int, run_id string, "
        "stage string, archive_existing boolean, description string, tags string"
    ),
    "holdout_scores": "run_id string, row_id string, label int, score double, prediction int",
    "inference_requests": (
        "request_id bigint, received_at timestamp, model_name string, headers string, body string, "
        "status int, latency_ms double"
    ),
    "metric_samples": (
        "metric string, labels string, ts timestamp, value double, ingested_at timestamp"
    ),
}

FEATURE_COLUMNS = [f"f{i:02d}" for i in range(1, 13)]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One stored table, a single file or a folder of files, as a stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a single file only where the path is a pattern.
    return reader.parquet(f"{table_path(root, name)[:-1]}[{table_path(root, name)[-1]}]")


def append_table(df: DataFrame, root: str, name: str) -> None:
    """Append rows to a stored table, which must be a folder of Parquet files."""
    columns = StructType.fromDDL(SCHEMAS[name]).fieldNames()
    df.select(*columns).write.mode("append").parquet(table_path(root, name))


def if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None where nothing has been written yet. Any
    other error is raised."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL, so that missing values have one representation."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def with_nan_as_null(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in cols})


def read_csv_table(spark: SparkSession, uri: str, name: str, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """A header CSV of a known table, read in place with its declared schema.

    The URI may name any file system Spark reads (local, HDFS, object stores);
    nothing is downloaded first. Empty fields are NULL.
    """
    return (spark.read.schema(SCHEMAS[name]).option("header", True).option("dateFormat", date_format)
            .option("mode", "FAILFAST").csv(uri))
