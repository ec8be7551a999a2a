"""Small helpers that the corpus operators share."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.session import scratch_dir

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 8 << 20


def fold(doc_id: Column, parts: int) -> Column:
    """A stable number from 0 to parts - 1 for cross-validation splits."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it again, so
    that later steps neither recompute it nor depend on one executor."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_blocks(docs: DataFrame) -> DataFrame:
    """(block, doc_id, text) with documents dealt by a hash of the id into
    blocks of about BLOCK_BYTES of text, so that one block fits in a task at
    any table size."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    dealt = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"), "doc_id", "text")
    return dealt.repartition("block")
