"""Test items that stand inside documents, found by MinHash sketches of the items
with built-in SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = r"[^\p{L}\p{N}]+"
LEAST_HITS = 4


def _words() -> Column:
    """The lower-case words of the text, words being letters and digits."""
    return F.array_remove(F.split(F.lower("text"), SEPARATOR), "")


def _with_shingles(rows: DataFrame, length: int, name: str) -> DataFrame:
    """Put all runs of ``length`` words in place of the text; rows with fewer
    words are left out."""
    rest = [c for c in rows.columns if c != "text"]
    words = rows.select(*rest, _words().alias("words"))
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1))),
                       lambda at: F.array_join(F.slice("words", at, length), " "))
    return words.where(F.size("words") >= length).select(*rest, runs.alias(name))


def contained_items(docs: DataFrame, items: DataFrame, shingle: int = 5, containment: float = 0.8) -> DataFrame:
    """(doc_id, item_id, shared, item_shingles, containment) for every document
    that holds at least ``containment`` of a test item's distinct shingles.

    Items are partitioned by size, doubling from one partition to the next, and an
    item's sketch is its smallest shingle hashes, as many as its partition needs.
    An item of n shingles of which a document holds enough lacks at most
    floor((1 - containment) * n) of them there, however much longer the document
    is. So documents that hold all hashes of its sketch but that many are compared
    with it on the exact shingles, and none is missed.

    An item with fewer than ``shingle`` words is one shingle of its own length, so
    a single common word is found wherever it stands. Items and documents without
    words, null ones included, match nothing. Rows that repeat an item_id are
    judged one by one and reported once, with the largest containment; so are
    repeated doc_ids. A null id matches nothing.
    """
    length = F.least(F.size(_words()), F.lit(shingle))
    lengths = sorted(r[0] for r in items.select(length.alias("n")).where("n > 0").distinct().collect())
    found = _contained(docs, items.where(length == shingle), shingle, containment)
    for n in lengths:
        if n < shingle:
            found = found.union(_contained(docs, items.where(length == n), n, containment))
    if lengths in ([], [shingle]):
        return found
    best = F.max_by(F.struct("shared", "item_shingles", "containment"), "containment").alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def _contained(docs: DataFrame, items: DataFrame, shingle: int, containment: float) -> DataFrame:
    """``contained_items`` for items of at least ``shingle`` words."""
    asked = _with_shingles(items.where("item_id is not null and text is not null").select("item_id", "text"), shingle,
                           "item").select("item_id", F.array_distinct("item").alias("item"))
    def missing(size: Column) -> Column:
        return F.floor(F.round(size * (1 - containment), 6)).cast("int")

    partition = F.pow(F.lit(2), F.ceil(F.log2(F.size("item"))))
    hashes = F.array_sort(F.array_distinct(F.transform("item", lambda s: F.xxhash64(s))))
    sketches = asked.select("item_id", missing(F.size("item")).alias("missing"),
                            F.slice(hashes, F.lit(1), missing(partition) + LEAST_HITS).alias("sketch"))
    sketches = sketches.select("item_id", (F.size("sketch") - F.col("missing")).alias("needed"), F.explode("sketch").alias("key"))
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    # The outer form keeps Spark from building every run twice to test for none.
    runs = _with_shingles(texts, shingle, "runs").select("doc_id", F.explode_outer("runs").alias("run"))
    met = (runs.select("doc_id", F.xxhash64("run").alias("key")).join(sketches, "key").groupBy("doc_id", "item_id")
           .agg(F.count_distinct("key").alias("hits"), F.min("needed").alias("needed"))
           .where("hits >= needed").select("doc_id", "item_id"))
    both = (_with_shingles(texts.join(met, "doc_id"), shingle, "runs").join(asked, "item_id")
            .withColumn("shared", F.size(F.array_intersect("item", "runs"))))
    share = F.col("shared") / F.size("item")
    return (both.where(F.round(share, 9) >= containment)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct(
                share.alias("containment"), F.col("shared"), F.size("item").alias("item_shingles"))).alias("best"))
            .select("doc_id", "item_id", "best.shared", "best.item_shingles", "best.containment"))
