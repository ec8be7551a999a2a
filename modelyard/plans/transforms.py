"""Caller-supplied sample transforms applied before training or scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.features import map_samples
from modelyard.sources.tables import FEATURE_COLUMNS, read_table


def signed_log1p(features: Column) -> Column:
    """sign(x) * log(1 + |x|) per element: tames heavy tails, keeps sign and order."""
    return F.transform(features, lambda x: (F.signum(x) * F.log1p(F.abs(x))).cast("float"))


def sample_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Training samples as (sample_id, float feature array, label)."""
    t = read_table(spark, root, "training_samples")
    return t.select("sample_id", F.array(*[F.col(c).cast("float") for c in FEATURE_COLUMNS]).alias("features"),
                    F.col("target").alias("label"))


def sample_transform(spark: SparkSession, root: str, fn=signed_log1p, schema: str | None = None) -> DataFrame:
    """Every sample with the transform applied to its feature array."""
    return map_samples(sample_arrays(spark, root), fn, schema)


_ELEMS = ", ".join(f"CAST(sign(CAST({c} AS FLOAT)::DOUBLE) * ln(1 + abs(CAST({c} AS FLOAT)::DOUBLE)) AS FLOAT)"
                   for c in FEATURE_COLUMNS)
SAMPLE_TRANSFORM_SQL = f"SELECT sample_id, [{_ELEMS}] AS features, target AS label FROM training_samples"
