"""From raw documents to token files: name the language, keep one of each group
of near-copies, take out documents that hold benchmark items, mix the sources
to their weights, and encode the mix."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.decontamination import contained_items
from modelyard.llm.language import UNDETERMINED, identify_language, train_language_model
from modelyard.llm.mixing import mix_sources
from modelyard.llm.near_copies import near_copies
from modelyard.llm.shared import stored
from modelyard.llm.tokens import read_token_shards, write_token_shards
from modelyard.session import scratch_dir

LEAST_CONFIDENCE = 0.35


def _without(docs: DataFrame, dropped: DataFrame, key: Column) -> DataFrame:
    """The rows of ``docs`` whose key is not a doc_id among the dropped ones."""
    gone = dropped.select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.join(gone, key == gone["gone_id"], "left_anti")


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts under their row_id, as a doc_id may repeat or be null."""
    return docs.select(F.col("row_id").alias("doc_id"), "text")


def language_id(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those in no language that the model
    knows, which it names with little confidence. If no row has a language to
    learn from, all documents with a letter stay. What stays gets a row_id, by which later
    stages tell rows apart."""
    key, model = F.xxhash64("doc_id", "text"), train_language_model(docs)
    if model.languages:
        found = stored(identify_language(docs.select(key.alias("doc_id"), "text"), model), "languages")
        dropped = found.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < LEAST_CONFIDENCE))
        docs = _without(docs, dropped, key)
    else:
        docs = docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.withColumn("row_id", F.monotonically_increasing_id())


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every group of near-copies, one with the smallest doc_id."""
    ids = docs.select("row_id", F.col("doc_id").alias("own_id"))
    found = stored(near_copies(_by_row(docs)).join(ids, F.col("doc_id") == F.col("row_id")).select(
        "doc_id", "component_id", "own_id"), "copies")
    first = found.groupBy("component_id").agg(
        F.min(F.struct(F.col("own_id").isNull().alias("unnamed"), "own_id", "doc_id")).alias("first"))
    return _without(docs, found.join(first.select("first.doc_id"), "doc_id", "left_anti"), docs["row_id"])


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, contained_items(_by_row(docs), items), docs["row_id"])


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights,
    and say with mixed_at where in the mix each copy stands."""
    taken = mix_sources(docs, row_id="row_id").where("copies > 0").select(
        F.col("row").alias("mixed_row"), F.explode("finishes").alias("mixed_at"))
    return docs.join(taken, docs["row_id"] == taken["mixed_row"]).drop("mixed_row")


def token_output(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files in the order of the mix and return where each
    document lies in them."""
    path = scratch_dir(spark, "tokens")
    write_token_shards(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path,
                       order=("mixed_at", "row_id"))
    return read_token_shards(spark, path)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, each to what the one before it
    kept; every stage's result is written to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
