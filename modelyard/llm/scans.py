"""Running totals and digests along groups of any size: no group has to fit in
one task's memory, and running totals do not even send a group to one task."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from modelyard.llm.shared import stored


def dealt(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The rows cut into parts along (key, order), with the number of the part.
    A large group lies in several consecutive parts."""
    return stored(rows.repartitionByRange(*key, *order).withColumn("part", F.spark_partition_id()), "dealt")


def running(rows: DataFrame, key: list[str], order: list[str], **sums: Column) -> DataFrame:
    """Add running sums along ``order`` within each key, the row's own value
    included, and the sum of the whole key as ``<name>_all``. Keys are not null.

    ``rows`` come from ``dealt`` with the same key and order. Each part is summed
    on its own and starts from what the parts before it add up to.
    """
    inside = Window.partitionBy("part", *key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    parts = rows.groupBy("part", *key).agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    earlier = Window.partitionBy(*key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "part", *key, *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in sums],
        *[F.sum(n).over(Window.partitionBy(*key)).alias(f"{n}_all") for n in sums])
    found = rows.withColumns({n: F.sum(c).over(inside) for n, c in sums.items()}).join(offsets, ["part", *key])
    return found.withColumns({n: F.col(n) + F.col(f"{n}_before") for n in sums}).drop(*[f"{n}_before" for n in sums])


def digests(rows: DataFrame, key: list[str], order: list[str], texts: list[str], between: str = "") -> DataFrame:
    """Replace the texts of each key, joined along ``order``, by the lower-case
    hex SHA-256 of their UTF-8 bytes. Texts are not null.

    A digest needs its bytes in order, so one task reads all texts of a key, but
    as a stream that keeps nothing.
    """
    schema = rows.select(*key, *texts).schema
    out, gap = to_arrow_schema(schema), between.encode()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sums = None, []
        for batch in batches:
            done = []
            for n, own in enumerate(zip(*[batch[k].to_pylist() for k in key])):
                if own != now:
                    done += [(*now, *[s.hexdigest() for s in sums])] if now else []
                    now, sums = own, [hashlib.sha256() for _ in texts]
                elif gap:
                    for s in sums:
                        s.update(gap)
                for s, name in zip(sums, texts):
                    s.update(batch[name][n].as_py().encode())
            yield pa.RecordBatch.from_pylist([dict(zip(out.names, row)) for row in done], out)
        if now:
            yield pa.RecordBatch.from_pylist([dict(zip(out.names, (*now, *[s.hexdigest() for s in sums])))], out)

    return (rows.select(*key, *order, *texts).repartition(*key).sortWithinPartitions(*key, *order)
            .mapInArrow(read, schema))
