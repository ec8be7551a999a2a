"""Request body validation, canary routing, and split invariance."""

from __future__ import annotations

from pyspark.sql import functions as F

from modelyard.operators import splits as sp


def test_split_membership_ignores_partitioning(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("k"), (F.col("id") % 3 == 0).cast("int").alias("y"))
    a = sp.stratified_split(df, "y", ["k"])
    b = sp.stratified_split(df.repartition(13).orderBy(F.rand(1)), "y", ["k"])
    assert a.exceptAll(b).count() == 0
    counts = {(r.y, r.split): r["count"] for r in a.groupBy("y", "split").count().collect()}
    quotas = sp.stratified_quotas({0: 3333, 1: 1667}, 0.2)
    assert counts[(0, "test")] == quotas[0] and counts[(1, "test")] == quotas[1]


def test_copies_are_split_without_losing_rows(spark):
    # one row repeated many times, in which the quota of its class ends, plus distinct rows
    hot = spark.range(0, 30000).select(F.lit(7).alias("k"), F.lit(1).alias("y"))
    rest = spark.range(0, 3000).select(F.col("id").alias("k"), (F.col("id") % 2).cast("int").alias("y"))
    df = hot.unionByName(rest)
    out = sp.stratified_split(df, "y", ["k"])
    assert out.count() == 33000
    counts = {(r.y, r.split): r["count"] for r in out.groupBy("y", "split").count().collect()}
    quotas = sp.stratified_quotas({0: 1500, 1: 31500}, 0.2)
    assert counts[(0, "test")] == quotas[0] and counts[(1, "test")] == quotas[1]


def test_splits_find_their_cuts_without_ranking(spark, monkeypatch):
    from modelyard.functions import stats

    monkeypatch.setattr(stats, "BRACKET_ROWS", 300)
    df = spark.range(0, 20000).select(F.col("id").alias("k"), (F.col("id") % 5).cast("int").alias("y"))
    out = sp.stratified_split(df, "y", ["k"])
    assert "Window" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert {r["count"] for r in out.where("split = 'test'").groupBy("y").count().collect()} == {800}
    copies = spark.range(0, 1000).select((F.col("id") * 0).alias("k"))
    for rows, n in ((df.select("k"), 20000), (copies, 1000)):
        sizes = {r.split: r["count"] for r in sp.three_way_split(rows, ["k"]).groupBy("split").count().collect()}
        assert sizes == {"val": n // 5, "test": n // 10, "train": n - n // 5 - n // 10}


def test_batches_have_fixed_size(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "sample_id")
    b = sp.assign_batches(df, ["sample_id"], 32, [0, 1])
    sizes = sorted(r["count"] for r in b.where(F.col("epoch") == 0).groupBy("batch").count().collect())
    assert sizes == [8] + [32] * 31
    e0 = {r.sample_id: r.batch for r in b.where(F.col("epoch") == 0).collect()}
    e1 = {r.sample_id: r.batch for r in b.where(F.col("epoch") == 1).collect()}
    assert e0 != e1
