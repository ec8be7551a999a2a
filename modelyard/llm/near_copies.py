"""Groups of near-copies: documents linked by the similarity of their shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.components import components
from modelyard.llm.minhash import bands_for, shingle_sets, sketch
from modelyard.llm.shared import stored
from modelyard.llm.words import chunks

GROUP_SHINGLES = 1 << 20


def _sketches(docs: DataFrame, shingle: int, bands: int) -> DataFrame:
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sketch(pa.chunked_array([batch["text"]]), shingle, bands)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], **found})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        of_batches, "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>")


def _spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the same sets as all pairs whose intersection is at
    least ``percent`` of their union, without redundant ones."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum([0, *sizes[:-1]])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    group, links = np.arange(len(sets)), []
    inside = np.zeros(ids.max() + 1, np.int32)
    for k in range(len(sets) - 1):
        if (group[k:] == group[k]).all():
            continue
        own = ids[starts[k]: starts[k] + sizes[k]]
        inside[own] = 1
        both = np.add.reduceat(inside[ids[starts[k + 1]:]], starts[k + 1:] - starts[k + 1])
        inside[own] = 0
        for other in np.flatnonzero(100 * both >= percent * (sizes[k] + sizes[k + 1:] - both)) + k + 1:
            if group[other] != group[k]:
                group[group == group[other]] = group[k]
                links.append((k, int(other)))
    return links


def near_copies(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Texts are folded A-Z to a-z and cut at ASCII white space. A document's set
    holds its distinct runs of ``shingle`` words, or its whole word sequence if
    it has fewer. Two documents are linked when their sets' intersection is at
    least ``similarity`` (in whole percent) of the union; component_id is the
    smallest doc_id that links lead to, and kept marks the document that bears it.

    Equal sets are one class from the start. Classes that meet in a band of
    their circulant MinHash signatures are compared on their full sets inside
    the band's group; groups with the same members are compared once, and a
    large group is cut into parts that meet pairwise, so no task holds more
    than about two parts and no pair is written out. A pair just at the
    threshold is missed with a chance of one in a million.

    Null and empty texts, and texts of white space only, have an empty set,
    form their own component and stay. Rows that repeat a doc_id with the same
    text share its component. A null doc_id gives a null component_id and stays.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    percent = round(100 * similarity)
    sketches = stored(_sketches(docs, shingle, bands_for(similarity)), "sketches")
    of_set = ["n_shingles", "print_a", "print_b"]
    full = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = full.groupBy(*of_set).agg(F.min("doc_id").alias("first_id"))
    firsts = full.join(classes, of_set).where("doc_id = first_id").dropDuplicates(["doc_id"])

    members = firsts.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    groups = (members.groupBy("band")
              .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"),
                   F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("who"), F.min("doc_id").alias("least"))
              .where("n > 1")
              .groupBy("n", "shingles", "who", "least").agg(F.min("band").alias("band"))
              .select("band", F.ceil(F.col("shingles") / GROUP_SHINGLES).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("doc_id", "band"), F.col("parts")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda p: F.struct(F.least(p, "part").alias("low"), F.greatest(p, "part").alias("high")))
    placed = (members.select("doc_id", "band").join(groups, "band").withColumn("part", part)
              .select("doc_id", "band", F.explode(meets).alias("cell")))
    texts = placed.join(docs, "doc_id")

    def links_of(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        sets = [s for words in chunks(group["text"], fold=True) for s in shingle_sets(words, shingle)]
        found = _spanning_links(sets, percent) if len(sets) > 1 else []
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[ends[:, 0]], "b": ids[ends[:, 1]]})

    links = texts.groupBy("band", "cell").applyInArrow(links_of, "a long, b long")
    joined = components(links).withColumnRenamed("node", "first_id")
    named = classes.join(joined, "first_id", "left").select(
        *of_set, F.coalesce("component", "first_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (sketches.select("doc_id", *of_set).join(named, of_set, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
