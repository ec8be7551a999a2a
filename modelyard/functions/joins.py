"""Join helpers. None forces a broadcast: the planner picks one from the measured size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def left_join(fact: DataFrame, dim: DataFrame, on: str | list[str]) -> DataFrame:
    """Left equi-join of a fact table to a dimension; NULL keys match nothing."""
    return fact.join(dim, on=on, how="left")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys where NULL equals NULL (right-hand key columns dropped)."""
    renamed = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond: Column | None = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])
