"""Corpus jobs over a folder of stored tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.alignment import align_tokenizers
from modelyard.llm.archive import archived_pages, read_archive, write_archive
from modelyard.llm.decontamination import contained_items
from modelyard.llm.language import identify_language, train_language_model
from modelyard.llm.mixing import mix_sources
from modelyard.llm.near_copies import near_copies
from modelyard.llm.nearest import top_inner_products
from modelyard.llm.ngrams import score_texts, train_ngrams
from modelyard.llm.repeats import without_repeats
from modelyard.llm.shared import fold
from modelyard.llm.tokens import read_token_shards, write_token_shards
from modelyard.llm.toxicity import score_toxicity, train_toxicity
from modelyard.session import local_path, scratch_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings by inner product of every fiftieth one, on
    components turned into integers."""
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, folder, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mix = mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of them is held out of training."""
    docs, held = _table(spark, folder, "documents"), fold(F.col("doc_id"), 4) == 2
    model = train_toxicity(docs.where(~held), _table(spark, folder, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def archived_web_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a web archive and describe what reading it gives."""
    path = scratch_dir(spark, "archive")
    write_archive(_table(spark, folder, "pages"), path)
    return archived_pages(read_archive(spark, path))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a trigram model of the corpus; a
    seventh of the documents is held out of training."""
    docs, held = _table(spark, folder, "documents"), fold(F.col("doc_id"), 7) == 2
    model = local_path(scratch_dir(spark, "ngrams"))
    train_ngrams(docs.where(~held), model, order=3)
    return score_texts(docs, model).withColumn("held_out", held)


def leaked_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into token files and describe what reading them gives."""
    path = scratch_dir(spark, "tokens")
    write_token_shards(_table(spark, folder, "documents"), tokenizer_file(), path)
    return read_token_shards(spark, path)


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenizer_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    return align_tokenizers(_table(spark, folder, "documents"), tokenizer_file(),
                            os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an
    earlier document has."""
    return without_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of them is held out of training."""
    docs, held = _table(spark, folder, "documents"), fold(F.col("doc_id"), 3) == 1
    model = train_language_model(docs.where(~held))
    return identify_language(docs, model).select("doc_id", held.alias("held_out"), "lang_pred", "score")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_copies(_table(spark, folder, "documents"), shingle=3, similarity=0.85)
