"""Writers: published tables, split sets, predictions, reports and the audit log.

Everything is written with the DataFrame writer, so output is produced by the
executors in parallel; nothing is gathered on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AUDIT_SCHEMA = "pipeline_name string, execution_date timestamp, status string"


def write_table(df: DataFrame, uri: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write a table, replacing what is at ``uri`` (CSV gets a header row)."""
    w = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        w = w.option("header", True)
    w.save(uri)


def write_splits(df: DataFrame, root: str, label: str, key: list[str], split_col: str = "split",
                 separate_xy: bool = True, fmt: str = "parquet") -> None:
    """Train/test folders partitioned by split, so readers prune to one split.

    With ``separate_xy`` features (``X``) and labels (``y``) go to separate
    tables, both carrying the key so they join back without relying on order.
    """
    if separate_xy:
        features = [c for c in df.columns if c not in (label, split_col)]
        df.select(*features, split_col).write.mode("overwrite").partitionBy(split_col).format(fmt).save(f"{root}/X")
        df.select(*key, label, split_col).write.mode("overwrite").partitionBy(split_col).format(fmt).save(f"{root}/y")
    else:
        df.write.mode("overwrite").partitionBy(split_col).format(fmt).save(root)


def read_splits(spark: SparkSession, root: str, key: list[str], split: str | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Reload split sets written by :func:`write_splits`; a split filter prunes partitions."""
    x = spark.read.format(fmt).load(f"{root}/X")
    y = spark.read.format(fmt).load(f"{root}/y")
    if split is not None:
        x, y = x.where(F.col("split") == split), y.where(F.col("split") == split)
    return x.join(y, [*key, "split"])


def append_audit(spark: SparkSession, target: str, pipeline: str, at: dt.datetime, status: str = "completed") -> None:
    """Append one completion row to the audit table."""
    row = spark.createDataFrame([(pipeline, at, status)], AUDIT_SCHEMA)
    row.write.mode("append").parquet(target)


def write_json_records(df: DataFrame, uri: str) -> None:
    """Prediction records as JSON lines; a key column replaces row order."""
    df.write.mode("overwrite").json(uri)


def write_reports(frames: dict[str, DataFrame], uri: str, fmt: str = "csv") -> None:
    """Evaluation tables (importances, thresholds, curves, class report, class
    map) written side by side under ``uri``, one folder per table."""
    for name, df in frames.items():
        write_table(df, f"{uri}/{name}", fmt)


def read_database(spark: SparkSession, url: str, table: str, columns: list[str], partition_column: str | None = None,
                  lower: int | None = None, upper: int | None = None, partitions: int = 1,
                  properties: dict | None = None) -> DataFrame:
    """Project columns of a database table over JDBC.

    With a numeric ``partition_column`` and bounds, the read is split into
    ``partitions`` parallel range queries; filters applied to the result are
    pushed into the database's WHERE clause by Spark.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load().select(*columns)
