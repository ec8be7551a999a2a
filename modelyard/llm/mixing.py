"""Mixing document sources to target weights by weighted fair queueing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.shared import WORD, stored

EPOCHS = 2
BUCKET_ROWS = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in code point order, null last, take the weights in turn. Together
    they get ``share`` of all words. A source gets at most EPOCHS times its own
    words; what it cannot take goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    limit = EPOCHS * F.col("source_size")
    by_need = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    up_to, everywhere = by_need.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (share * F.sum("source_size").over(everywhere) - F.coalesce(F.sum(limit).over(up_to), F.lit(0))) / (
        F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(up_to), F.lit(0.0)))
    # The first source whose limit exceeds its part sets the level for itself
    # and for all that need more.
    return (totals.withColumn("weight", weight).withColumn("level", level)
            .withColumn("level", F.min(F.when(limit > F.col("level") * F.col("weight"), F.struct(
                (limit / F.col("weight")).alias("need"), F.col("level").alias("level")))).over(everywhere)["level"])
            .select("source", "source_size",
                    F.least(limit.cast("double"), F.coalesce(F.col("level") * F.col("weight"), limit.cast("double"))).alias("target")))


def _running(rows: DataFrame, group: list[str], bucket: str, order: list[Column]) -> DataFrame:
    """Add ``before``: the words of all rows of the group that come earlier in
    bucket, then in order. Buckets are summed first, so a large group is spread
    over as many tasks as it has buckets."""
    totals = rows.groupBy(*group, bucket).agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(c).alias(f"own_{c}") for c in [*group, bucket]],
                            F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("offset"))
    same = F.lit(True)
    for c in [*group, bucket]:
        same = same & F.col(c).eqNullSafe(F.col(f"own_{c}"))
    inside = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(offsets, same).withColumn("before", F.col("offset") + F.col("inside"))
            .drop("inside", "offset", *[f"own_{c}" for c in [*group, bucket]]))


def mix_sources(docs: DataFrame, weights: list[float] = (5, 2, 1), share: float = 1.5,
                row_id: str | None = None) -> DataFrame:
    """(row, doc_id, size, source_size, target, copies, finishes): how often every
    row of ``docs`` (doc_id, text, source) enters the mix, and the virtual time
    at which each copy does.

    Each source queues its documents in an order drawn from a hash of id and
    text, once per epoch. A copy's virtual finish time is the running sum of its
    source's words divided by the source's target. All copies are ordered by
    finish time, and the mix ends where the words before a copy reach the sum of
    the targets. Every source so comes within one document of its target, and a
    rerun makes the same mix.

    Null and empty texts have no words and take no part (copies 0). Rows without
    a source form one of their own. Rows that repeat a doc_id are documents of
    their own; ``row_id`` names a column that tells them apart, returned as row.
    """
    draw = F.xxhash64("doc_id", "text")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw.alias("draw"),
                               (F.col(row_id) if row_id else F.monotonically_increasing_id()).alias("row")), "sizes")
    buckets = max(1, math.ceil(sized.count() / BUCKET_ROWS))
    targets = stored(source_targets(sized, list(weights), share), "targets")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    told = sized.join(targets.withColumnRenamed("source", "from"), F.col("source").eqNullSafe(F.col("from"))).drop("from")

    order = F.xxhash64("draw", "epoch")
    queued = (told.where("size > 0").withColumn("epoch", F.explode(F.array(*map(F.lit, range(EPOCHS)))))
              .withColumn("order", order)
              .withColumn("bucket", F.col("epoch") * buckets + F.pmod(F.shiftrightunsigned("order", 20), F.lit(buckets))))
    finish = (F.col("before") + F.col("size")) / F.col("target")
    timed = _running(queued, ["source"], "bucket", [F.col("order"), F.col("row")]).withColumn("finish", finish)
    timed = timed.withColumn("slot", F.floor(F.least(F.col("finish"), F.lit(1e6)) * buckets))
    merged = _running(timed.select("row", "size", "finish", "slot"), [], "slot", [F.col("finish"), F.col("row")])
    taken = merged.where(F.col("before") + F.col("size") / 2 <= budget).groupBy("row").agg(
        F.count("*").alias("copies"), F.sort_array(F.collect_list("finish")).alias("finishes"))
    return told.join(taken, "row", "left").select(
        "row", "doc_id", "size", "source_size", "target", F.coalesce("copies", F.lit(0)).alias("copies"),
        F.coalesce("finishes", F.array().cast("array<double>")).alias("finishes"))
