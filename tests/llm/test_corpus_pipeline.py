"""The stages from documents to token files, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from modelyard.llm.shared import stored

DOCS = "doc_id long, text string, lang string, source string"


def _text(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def numbered(spark):
    """Stored rows, some of which repeat a doc_id with the same or another text."""
    rows = [(1, _text(1), "en", "a")] * 4 + [(2, _text(2), "en", "a"), (2, _text(3), "en", "b"), (3, _text(3), "en", "b"),
                                             (4, _text(2), "en", "a"), (None, _text(1), "en", "b"), (None, _text(4), "en", "b")]
    return stored(spark.createDataFrame(rows, DOCS).withColumn("row_id", F.monotonically_increasing_id()), "numbered")


def test_one_row_of_each_group_of_copies_stays(spark, numbered):
    kept = corpus_pipeline.near_dedup(spark, numbered, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == {
        (1, _text(1)): 1, (2, _text(2)): 1, (2, _text(3)): 1, (None, _text(4)): 1}


def test_repeated_rows_enter_the_mix_at_most_twice_each(spark, numbered):
    mixed = corpus_pipeline.source_mixing(spark, numbered, "")
    assert max(Counter(r.row_id for r in mixed.collect()).values()) <= 2
    assert mixed.count() <= 1.5 * numbered.count() + 2


def test_documents_with_a_letter_stay_when_no_language_is_known(spark):
    rows = [(1, "some words", None, "a"), (2, "12 + 3", None, "a"), (3, None, None, "a"), (4, "漢字", None, "a")]
    kept = corpus_pipeline.language_id(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_token_files_keep_the_order_of_the_mix(spark, numbered):
    mixed = stored(corpus_pipeline.source_mixing(spark, numbered, ""), "mixed")
    written = corpus_pipeline.token_output(spark, mixed, "").orderBy("start").collect()
    assert [r.doc_id for r in written] == [r.doc_id for r in mixed.orderBy("mixed_at", "row_id").collect()]
