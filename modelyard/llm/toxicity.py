"""Toxicity scores learned from confirmed toxic texts and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.shared import stored
from modelyard.llm.words import Words, chunks

FEATURE_BITS = 20
CLASSIFIERS = 3
SAMPLE_PER_CLASSIFIER = 3000
STEPS = 200
PENALTY = 3e-3
# Every ASCII byte that is neither a letter nor a digit separates words here.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words of every text, and where each text's begin."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds)).astype(np.uint64)
    keys = np.sort(text << np.uint64(FEATURE_BITS) | words.hashes >> np.uint64(64 - FEATURE_BITS))
    keys = keys[np.flatnonzero(np.diff(keys, prepend=~keys[:1]))]
    bounds = np.searchsorted(keys, np.arange(len(words.bounds), dtype=np.uint64) << np.uint64(FEATURE_BITS))
    return (keys & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64), bounds


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between neighbouring bounds, 0 where there are none."""
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def fit_positive_unlabelled(features: list[np.ndarray], positive: np.ndarray, prior: float,
                            rate: float = 0.05) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights of a logistic classifier by non-negative positive-unlabelled
    learning: (feature, weight, bias).

    The loss of treating unlabelled texts as negative is lowered by what the
    positives among them, a share of ``prior``, contribute to it. Where that
    difference falls below zero the classifier has begun to overfit, and the
    step goes the other way. The fewer confirmed examples there are, the
    stronger weights are pulled to zero.
    """
    penalty = PENALTY / np.sqrt(positive.sum())
    used, columns = np.unique(np.concatenate(features), return_inverse=True)
    bounds = np.cumsum([0, *map(len, features)])
    rows = np.repeat(np.arange(len(features)), np.diff(bounds))
    weights, bias = np.zeros(len(used)), float(np.log(prior / (1 - prior)))
    slope, spread = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    known, open_ = positive / positive.sum(), ~positive / max((~positive).sum(), 1)
    for step in range(1, STEPS + 1):
        margin = _sums(weights[columns], bounds) + bias
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_negative = np.logaddexp(0, margin)
        gain = known * prior * (chance - 1)
        rest = open_ * chance - known * prior * chance
        pull = gain + rest if open_ @ as_negative >= prior * (known @ as_negative) else -rest
        gradient = np.append(np.bincount(columns, pull[rows], len(used)), pull.sum())
        slope = 0.9 * slope + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        moves = rate / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-4)
        change = moves * slope / (1 - 0.9 ** step)
        weights -= change[:-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - penalty * moves[:-1], 0)
        bias -= change[-1]
    kept = np.flatnonzero(weights)
    return used[kept], weights[kept], bias


def train_toxicity(docs: DataFrame, labels: DataFrame) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Train CLASSIFIERS classifiers from ``docs`` (doc_id, text) and ``labels``
    (doc_id, toxic).

    Rows labelled toxic are the confirmed examples; all other texts, those
    without a label included, are unlabelled text. The prior, the toxic share of
    that text, is estimated from the labelled rows. Each classifier fits a sample of about
    SAMPLE_PER_CLASSIFIER whole texts of each kind, or all there are, drawn by a
    hash of id and text, in a task of its own. Repeated rows count once. Without a
    toxic row there is no classifier.
    """
    marked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.where("text is not null").select("doc_id", "text", F.xxhash64("doc_id", "text").alias("draw"))
    known = stored(texts.select("doc_id", "draw").distinct().join(marked, "doc_id", "left").select("draw", "toxic"), "known")
    toxic, labelled, rows = known.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("toxic"), F.count("*")).first()
    if not toxic:
        return []
    prior = min(max(toxic / labelled * (rows - labelled) / max(rows - toxic, 1), 0.01), 0.95)
    confirmed = F.coalesce(F.col("toxic") == 1, F.lit(False))
    chance = F.when(confirmed, SAMPLE_PER_CLASSIFIER / toxic).otherwise(SAMPLE_PER_CLASSIFIER / max(rows - toxic, 1))
    parts = F.filter(F.array(*map(F.lit, range(CLASSIFIERS))),
                     lambda part: F.pmod(F.xxhash64("draw", part), F.lit(1 << 40)) / float(1 << 40) < chance)
    # Only ids are joined to labels; the sample's size is bounded, so its ids go
    # to the texts and no other text is moved.
    chosen = known.select("draw", confirmed.alias("positive"), F.explode(parts).alias("part"))
    sample = texts.drop("doc_id").join(F.broadcast(chosen), "draw").dropDuplicates(["part", "draw"])

    def fit(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        features = []
        for words in chunks(group["text"], SEPARATORS, fold=True):
            found, bounds = _features(words)
            features += [found[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        positive = group["positive"].to_numpy()
        if not positive.any():
            return pa.table({"part": pa.array([], pa.int32()), "feature": pa.array([], pa.int64()),
                             "weight": pa.array([], pa.float64())})
        at, weights, bias = fit_positive_unlabelled(features, positive, prior)
        return pa.table({"part": pa.array(np.full(len(at) + 1, group["part"][0].as_py(), np.int32)),
                         "feature": np.append(at, -1), "weight": np.append(weights, bias)})

    fitted: dict[int, list] = {}
    for part, feature, weight in sorted(sample.groupBy("part").applyInArrow(
            fit, "part int, feature long, weight double").collect()):
        fitted.setdefault(part, []).append((feature, weight))
    return [(np.array([f for f, _ in own[1:]], np.int64), np.array([w for _, w in own[1:]]), own[0][1])
            for own in fitted.values()]


def score_toxicity(docs: DataFrame, classifiers: list[tuple[np.ndarray, np.ndarray, float]]) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text): the mean
    probability of being toxic over the classifiers, 0 without any. A null or
    empty text gets the score of a text without known words."""
    held = docs.sparkSession.sparkContext.broadcast(classifiers)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = []
        for at, weights, bias in held.value:
            tables.append((np.zeros(1 << FEATURE_BITS, np.float32), bias))
            tables[-1][0][at] = weights
        for batch in batches:
            scores = np.zeros(len(batch))
            for words in chunks(batch["text"], SEPARATORS, fold=True) if tables else ():
                found, bounds = _features(words)
                for weights, bias in tables:
                    scores[words.rows] += 1 / (1 + np.exp(-np.clip(_sums(weights[found], bounds) + bias, -30, 30)))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": scores / max(len(tables), 1)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
