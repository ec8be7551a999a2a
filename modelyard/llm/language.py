"""Language identification by logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 16
LONGEST = 3
SAMPLE_PER_LANGUAGE = 1000
PASSES = 4
UNDETERMINED = "und"
SCALE = 100.0
ROWS_AT_ONCE = 256


def _few_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, as texts take several times their size as
    Python strings."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed n-grams of lower-cased texts for n = 1 to LONGEST, with the first
    and the last position (exclusive) of each text that has any."""
    lowered = [f" {t.lower()} " for t in texts]
    ends = np.cumsum([len(t) for t in lowered])
    starts = np.concatenate([[0], ends[:-1]])
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    sums = np.zeros(len(points), np.uint32)
    for n in range(1, LONGEST + 1):
        sums = sums[: len(points) - n + 1] * np.uint32(0x01000193) + points[n - 1:] + np.uint32(n)
        mixed = sums * np.uint32(0x9E3779B1)
        yield (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x85EBCA77) >> np.uint32(32 - FEATURE_BITS), starts, ends - n + 1


def _groups(texts: list[str | None]) -> Iterator[slice]:
    """Consecutive texts of together about 256,000 characters."""
    start, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size > 1 << 18 or k == len(texts) - 1:
            yield slice(start, k + 1)
            start, size = k + 1, 0


def _distinct(text: str) -> np.ndarray:
    """Distinct features of one text."""
    found = np.sort(np.concatenate([grams for grams, _, _ in _grams([text])]))
    return found[np.flatnonzero(np.diff(found, prepend=~found[:1]))]


def _counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of one text and their share of all its n-grams."""
    found = np.concatenate([grams for grams, _, _ in _grams([text])])
    counts = np.bincount(found, minlength=1 << FEATURE_BITS)
    features = np.flatnonzero(counts)
    return features, counts[features] / len(found)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each feature stands; the last entry counts the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << FEATURE_BITS) + 1, np.int64)
        for batch in _few_at_once(batches):
            for text in batch["text"].to_pylist():
                total[_distinct(text)] += 1
            total[-1] += len(batch)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"feature": at, "texts": total[at]})

    counted = docs.select("text").mapInArrow(count, "feature long, texts long").groupBy("feature").agg(F.sum("texts"))
    out = np.zeros((1 << FEATURE_BITS) + 1)
    for feature, texts in counted.collect():
        out[feature] = texts
    return out


@dataclass
class LanguageModel:
    """``weights`` has a row per feature, already multiplied by the feature's
    inverse document frequency, and a column per language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for part in _groups(texts):
            rows = [k for k in range(part.start, part.stop) if self.languages and _has_letter(texts[k])]
            if not rows:
                continue
            sums, sizes = np.zeros((len(rows), len(self.languages))), np.zeros(len(rows))
            for grams, starts, ends in _grams([texts[k] for k in rows]):
                sizes += ends - starts
                edges = np.stack([starts, np.minimum(ends, len(grams) - 1)], 1).ravel()
                for column in range(len(self.languages)):
                    sums[:, column] += np.add.reduceat(self.weights[column][grams], edges)[::2]
            logits = SCALE * sums / sizes[:, None] + self.bias
            share = np.exp((logits - logits.max(1, keepdims=True)) / self.temperature)
            share /= share.sum(1, keepdims=True)
            scores[rows] = share.max(1)
            for k, best in zip(rows, share.argmax(1)):
                names[k] = self.languages[best]
        return names, scores


def _follow_leader(samples: list[tuple], classes: int, l1: float = 1e-3, l2: float = 1.0,
                   rate: float = 0.5) -> tuple[np.ndarray, np.ndarray]:
    """Softmax regression by the follow-the-regularised-leader rule with an
    elastic-net penalty, one document per step."""
    size = (1 << FEATURE_BITS) + 1
    lean, energy = np.zeros((size, classes)), np.zeros((size, classes))

    def weights_at(at: np.ndarray) -> np.ndarray:
        z = lean[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((1.0 + np.sqrt(energy[at])) / rate + l2)

    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for k in order.permutation(len(samples)):
            label, at, values = samples[k]
            w = weights_at(at)
            logits = values @ w
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            step = values[:, None] * error
            more = energy[at] + step ** 2
            lean[at] += step - (np.sqrt(more) - np.sqrt(energy[at])) / rate * w
            energy[at] = more
    w = weights_at(np.arange(size))
    return w[:-1], w[-1]


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back documents are likeliest."""
    def loss(t: float) -> float:
        z = logits / t
        z = z - z.max(1, keepdims=True)
        return float(np.mean(np.log(np.exp(z).sum(1)) - z[np.arange(len(z)), labels]))

    return min(np.geomspace(0.1, 10, 81), key=loss) if len(logits) else 1.0


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from the rows of ``docs`` (doc_id, text, lang) with a language and
    a letter in the text.

    Document frequencies cover all these rows. The weights are fitted on a
    sample of about SAMPLE_PER_LANGUAGE whole documents per language, chosen by
    a hash of the id; a fifth of it is held back to set the temperature. Without
    any usable row the model names no language.
    """
    usable = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    frequencies = document_frequencies(usable)
    idf = np.log1p(frequencies[-1]) - np.log1p(frequencies[:-1]) + 1.0
    rows = usable.groupBy("lang").count().withColumn(
        "limit", F.lit(2.0 ** 31) * F.least(F.lit(1.0), F.lit(SAMPLE_PER_LANGUAGE) / F.col("count")))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31))
    # One short row for each language; the model takes half a megabyte for each.
    sample = usable.join(F.broadcast(rows), "lang").where(draw < F.col("limit"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_at_once(batches):
            kept = [(lang, draw, *_counted(text)) for lang, draw, text in
                    zip(batch["lang"].to_pylist(), batch["draw"].to_pylist(), batch["text"].to_pylist())
                    if _has_letter(text)]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([r[0] for r in kept], pa.string()), "draw": pa.array([r[1] for r in kept], pa.int64()),
                "features": pa.array([r[2].astype(np.int32).tobytes() for r in kept], pa.binary()),
                "shares": pa.array([r[3].astype(np.float32).tobytes() for r in kept], pa.binary())})

    found = sorted(sample.select("lang", draw.alias("draw"), "text").mapInArrow(
        features, "lang string, draw long, features binary, shares binary").collect())
    languages = sorted({r.lang for r in found})
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << FEATURE_BITS)), np.zeros(0))
    samples = []
    for row in found:
        at = np.frombuffer(row.features, np.int32)
        values = SCALE * np.frombuffer(row.shares, np.float32) * idf[at]
        samples.append((languages.index(row.lang), np.append(at, 1 << FEATURE_BITS), np.append(values, 1.0)))
    held = [s for k, s in enumerate(samples) if found[k].draw % 5 == 0]
    weights, bias = _follow_leader([s for k, s in enumerate(samples) if found[k].draw % 5], len(languages))
    both = np.vstack([weights, bias])
    logits = np.array([values @ both[at] for _, at, values in held]).reshape(-1, len(languages))
    temperature = _temperature(logits, np.array([s[0] for s in held], int))
    return LanguageModel(languages, np.ascontiguousarray((weights * idf[:, None]).T), bias, temperature)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).

    The score is the calibrated probability of the named language. A text that
    is null or has no letter is ``und`` with score 0. Repeated rows are scored
    alike; the id is passed through, null included.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_at_once(batches):
            names, scores = held.value.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
