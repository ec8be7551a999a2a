"""An interpolated modified Kneser-Ney model of the word n-grams of a corpus.

Spark counts the words, then the n-grams of each length up to the model's order;
they are stored as sorted arrays that scoring tasks map into memory. No count is
pruned, so the model grows with the text it learns from. Words are cut at ASCII
white space after folding A-Z to a-z, and every text closes with an end token.

An n-gram's key joins the position of its context, the n-gram without the last
word, among those one word shorter and the position of its last word. Before the
first word of a text stands a context of its own, one past the last position.
A shard's sorted keys are stored as their lower halves, with where each value of
their upper bits starts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.words import Words, chunks, mix

END = np.uint64(0x454E44)
SHARD_BYTES = 32 << 20
FLUSH_TOKENS = 1 << 22
# Larger pieces of text repeat more of their n-grams, which are looked up once.
LOOKUP_BYTES = 1 << 20
KEYS_PER_START = 16
COUNTS = "shard long, keys binary, counts binary"


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array file in one step, so that a repeated task does no harm."""
    part = os.path.join(folder, f".{name}.{os.getpid()}")
    with open(part, "wb") as out:
        np.save(out, values)
    os.replace(part, os.path.join(folder, f"{name}.npy"))


def _load(folder: str, name: str) -> np.ndarray:
    return np.asarray(np.load(os.path.join(folder, f"{name}.npy"), mmap_mode="r"))


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sum of their counts."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.diff(np.append(first, len(keys))) if counts is None else np.add.reduceat(counts, first)


def _save_coded(folder: str, name: str, rows: np.ndarray) -> None:
    """Write rows of whole numbers as small codes into their distinct rows."""
    prints = (rows.astype(np.uint64) * (mix(np.arange(1, rows.shape[1] + 1, dtype=np.uint64)) | np.uint64(1))).sum(1)
    _, first, codes = np.unique(prints, return_index=True, return_inverse=True)
    _save(folder, f"{name}-rows", rows[first])
    _save(folder, name, codes.astype(np.min_scalar_type(len(first))))


def _load_coded(folder: str, name: str) -> tuple[np.ndarray, np.ndarray]:
    return _load(folder, name), _load(folder, f"{name}-rows")


def _by_shard(shards: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row per shard from ascending keys. Steps between keys are written byte
    plane by byte plane: the high planes are zeros that a shuffle compresses."""
    first = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]]) if len(shards) else np.zeros(0, int)
    last = np.append(first[1:], len(shards))
    steps = [np.diff(keys[a:b].astype(np.uint64), prepend=np.uint64(0)) for a, b in zip(first, last)]
    return pa.RecordBatch.from_pydict({
        "shard": pa.array(shards[first].astype(np.int64)),
        "keys": pa.array([step.view(np.uint8).reshape(-1, 8).T.tobytes() for step in steps], pa.binary()),
        "counts": pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in zip(first, last)], pa.binary())})


def _merged(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    planes = [np.frombuffer(k.as_buffer(), np.uint8).reshape(8, -1) for k in group["keys"]]
    keys = np.concatenate([np.cumsum(np.ascontiguousarray(p.T).view(np.uint64).ravel(), dtype=np.uint64) for p in planes])
    counts = np.concatenate([np.frombuffer(c.as_buffer(), np.uint32) for c in group["counts"]])
    return _summed(keys, counts.astype(np.int64))


def _tokens(words: Words) -> np.ndarray:
    """The words of all texts, each text followed by the end token."""
    return np.insert(words.hashes, words.bounds[1:], END)


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts of counts 0 to 3 and above, from how many entries are counted
    once, twice, three and four times."""
    once, twice, three, four = np.maximum(counts.astype(float), 1e-9)
    share = once / (once + 2 * twice)
    free = [1 - 2 * share * twice / once, 2 - 3 * share * three / twice, 3 - 4 * share * four / three]
    return np.array([0.0, *(min(max(d, 0.05), k + 0.95) for k, d in enumerate(free))])


def _runs(shards: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each shard among ascending ones and where it stands."""
    first = np.flatnonzero(np.diff(shards, prepend=-1))
    for a, b in zip(first, np.append(first[1:], len(shards))):
        yield int(shards[a]), slice(a, b)


class _Sorted:
    """Sorted key files, one per shard, that together hold ascending keys."""

    def __init__(self, folder: str, length: int):
        self.folder, self.length = folder, length
        self.sizes = _load(folder, f"sizes-{length}")[:, 0]
        self.before = np.concatenate([[0], np.cumsum(self.sizes)])
        self.size = int(self.before[-1])
        self.keys = self._files("keys", _load)

    def _files(self, name: str, load) -> list:
        return [load(self.folder, f"{name}-{self.length}-{k}") if n else None for k, n in enumerate(self.sizes)]

    def open_counts(self) -> None:
        self.counts = self._files("counts", _load_coded)
        self.tally = _load(self.folder, f"tally-{self.length}").sum(0)
        self.discounts = _discounts(self.tally[1:5])

    def place(self, shard: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where keys stand in a shard that has keys, and which do."""
        place = np.minimum(np.searchsorted(self.keys[shard], keys), self.sizes[shard] - 1)
        return place, self.keys[shard][place] == keys

    def shard_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.before, positions, "right") - 1


class _Vocabulary(_Sorted):
    """The words by fingerprint, dealt into shards by its first bits."""

    def __init__(self, folder: str):
        super().__init__(folder, 1)
        self.total = int(_load(folder, "sizes-1")[:, 1].sum())
        self.shift = 64 - (len(self.sizes).bit_length() - 1)
        self.uses = self._files("uses", _load)

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's position, or -1, and how often the corpus has it."""
        keys, back = np.unique(tokens, return_inverse=True)
        at, uses = np.full(len(keys), -1), np.zeros(len(keys), np.int64)
        for k, own in _runs(_hash_shards(keys, self.shift)):
            if self.sizes[k]:
                place, held = self.place(k, keys[own])
                at[own], uses[own] = np.where(held, place + self.before[k], -1), np.where(held, self.uses[k][place], 0)
        return at[back], uses[back]

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """The share of distinct pairs that end in each word; unknown words have
        the uniform part of the smoothing."""
        at, back = np.unique(ids, return_inverse=True)
        held = np.zeros(len(at), np.int64)
        for k, own in _runs(self.shard_at(at[at >= 0])):
            own = slice(own.start + (at < 0).sum(), own.stop + (at < 0).sum())
            codes, rows = self.counts[k]
            held[own] = rows[codes[at[own] - self.before[k]], 0]
        distinct, once, twice, *_, total = self.tally
        left = self.discounts[1:] @ [once, twice, distinct - once - twice]
        return ((np.maximum(held - self.discounts[np.minimum(held, 3)], 0) + left / (self.size + 1)) / max(total, 1))[back]


class _Grams(_Sorted):
    """The n-grams of one length above one, dealt into shards by context."""

    def __init__(self, folder: str, length: int, shorter: int, types: int):
        super().__init__(folder, length)
        self.contexts, self.types, self.bits = shorter + 1, types, types.bit_length()
        self.starts, self.shifts = self._files("starts", _load), _load(folder, f"sizes-{length}")[:, 1].astype(np.uint64)

    def least_key(self, shard: int) -> int:
        return _first_context(shard, len(self.sizes), self.contexts) << self.bits

    def whole_keys(self, shard: int) -> np.ndarray:
        """The keys of a shard as they were saved."""
        upper = np.repeat(np.arange(len(self.starts[shard]) - 1, dtype=np.uint64), np.diff(self.starts[shard]))
        upper = upper << self.shifts[shard] >> np.uint64(32) << np.uint64(32)
        return (upper | self.keys[shard]) + np.uint64(self.least_key(shard))

    def place(self, shard: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lower, starts, last = self.keys[shard], self.starts[shard], self.sizes[shard] - 1
        keys = keys - np.uint64(self.least_key(shard))
        upper, wanted = keys >> self.shifts[shard], keys.astype(np.uint32)
        inside = np.minimum(upper, np.uint64(len(starts) - 2))
        low, end = starts[inside].astype(np.int64), starts[inside + np.uint64(1)].astype(np.int64)
        steps = int((end - low).max(initial=0)).bit_length()
        high = end
        for _ in range(steps):
            middle = (low + high) >> 1
            less = (lower[np.minimum(middle, last)] < wanted) & (middle < high)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        at = np.minimum(low, last)
        return at, (low < end) & (lower[at] == wanted) & (upper == inside)

    def open_counts(self) -> None:
        super().open_counts()
        self.stats = self._files("contexts", _load_coded)

    def find(self, before: np.ndarray, ids: np.ndarray, counted: bool = False) -> tuple[np.ndarray, ...]:
        """Position, or -1, of the n-gram of each context and word; if counted,
        also its count and its context's sum of counts and number of n-grams
        counted once, twice and more often."""
        known = before >= 0
        keys = np.where(known, before << self.bits | np.where(ids < 0, self.types, ids), 0).astype(np.uint64)
        keys, back = np.unique(keys, return_inverse=True)
        context = (keys >> np.uint64(self.bits)).astype(np.int64)
        at, counts, stats = np.full(len(keys), -1), np.zeros(len(keys), np.int64), np.zeros((len(keys), 4), np.int64)
        for k, own in _runs(_context_shards(context, len(self.sizes), self.contexts)):
            if self.sizes[k]:
                place, held = self.place(k, keys[own])
                at[own] = np.where(held, place + self.before[k], -1)
                if counted:
                    codes, rows = self.counts[k]
                    counts[own] = np.where(held, rows[codes[place], 0], 0)
                    codes, rows = self.stats[k]
                    stats[own] = rows[codes[context[own] - _first_context(k, len(self.sizes), self.contexts)]]
        at = np.where(known, at[back], -1)
        return (at, np.where(known, counts[back], 0), np.where(known[:, None], stats[back], 0)) if counted else (at,)

    def probability(self, before: np.ndarray, ids: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(word | context) from that of the context without its first word,
        which alone speaks after an unknown context; and the n-gram's position."""
        at, counts, stats = self.find(before, ids, counted=True)
        total, left = stats[:, 0], stats[:, 1:] @ self.discounts[1:]
        high = (np.maximum(counts - self.discounts[np.minimum(counts, 3)], 0) + left * low) / np.maximum(total, 1)
        return np.where(total > 0, high, low), at

    def endings(self, positions: np.ndarray) -> np.ndarray:
        """Positions, among the n-grams one word shorter, of what ascending
        n-grams are without their first word."""
        out = np.full(len(positions), self.contexts - 1)
        inside = positions[: np.searchsorted(positions, self.size)]
        for k, own in _runs(self.shard_at(inside)):
            place = inside[own] - self.before[k]
            out[own] = (self.keys[k][place] & np.uint32((1 << self.bits) - 1) if self.length == 2
                        else _load(self.folder, f"endings-{self.length}-{k}")[place])
        return out


def _hash_shards(keys: np.ndarray, shift: int) -> np.ndarray:
    return (keys >> np.uint64(shift)).astype(np.int64) if shift < 64 else np.zeros(len(keys), np.int64)


def _context_shards(context: np.ndarray, shards: int, contexts: int) -> np.ndarray:
    return context * shards // contexts


def _first_context(shard: int, shards: int, contexts: int) -> int:
    return -(-shard * contexts // shards)


class NgramModel:
    """The mapped arrays of one model folder, with n-grams up to ``length``."""

    def __init__(self, folder: str, length: int):
        self.words = _Vocabulary(folder)
        self.grams: list[_Grams] = []
        for n in range(2, length + 1):
            self.grams.append(_Grams(folder, n, (self.grams or [self.words])[-1].size, self.words.size))

    @classmethod
    def open(cls, folder: str) -> NgramModel:
        """A whole model, ready to score."""
        model = cls(folder, int(_load(folder, "order")))
        for part in [model.words, *model.grams]:
            part.open_counts()
        return model

    @staticmethod
    def previous(positions: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        """The context of every token from the n-gram that ends at each."""
        before = np.roll(positions, 1)
        before[starts] = size
        return before

    def keys(self, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Keys of the n-grams one word longer than the longest in the model."""
        ids, _ = self.words.find(tokens)
        before = self.previous(ids, starts, self.words.size)
        for grams in self.grams:
            before = self.previous(grams.find(before, ids)[0], starts, grams.size)
        return (before << self.words.size.bit_length() | ids).astype(np.uint64)

    def probability(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """P(token | the words before it in its text)."""
        chance, before = self.words.probability(ids), self.previous(ids, starts, self.words.size)
        for grams in self.grams:
            chance, at = grams.probability(before, ids, chance)
            before = self.previous(at, starts, grams.size)
        return chance


def _save_counts(folder: str, length: int, shard: int, counts: np.ndarray, keys: np.ndarray | None = None,
                 bits: int = 0, contexts: tuple[int, int] = (0, 0)) -> None:
    """Write the counts of a shard's n-grams and what their contexts sum to."""
    _save_coded(folder, f"counts-{length}-{shard}", counts[:, None])
    _save(folder, f"tally-{length}-{shard}",
          np.array([len(counts), *((counts == k).sum() for k in range(1, 5)), counts.sum()]))
    if keys is not None:
        before = (keys >> np.uint64(bits)).astype(np.int64) - contexts[0]
        own = [np.bincount(before, weights, contexts[1] - contexts[0]) for weights in
               (counts, counts == 1, counts == 2, counts > 2)]
        _save_coded(folder, f"contexts-{length}-{shard}", np.stack(own, 1).astype(np.int64))


def _collect(folder: str, name: str, shards: int, columns: int) -> None:
    """Join the small rows that tasks left for each shard."""
    out = np.zeros((shards, columns), np.int64)
    for k in range(shards):
        if os.path.exists(os.path.join(folder, f"{name}-{k}.npy")):
            out[k] = _load(folder, f"{name}-{k}")
    _save(folder, name, out)


def train_ngrams(docs: DataFrame, folder: str, order: int = 3) -> None:
    """Count the n-grams of up to ``order`` words, at least two, of every text of
    ``docs`` (text) and write the model to ``folder``, a path mounted on the
    driver and all workers.

    The longest n-grams count their occurrences, shorter ones the distinct words
    before them. Null and empty texts count as texts without words. An empty
    table gives a model that finds every token equally unlikely. There may be 2**32
    distinct words; the bits of their number and of that of distinct n-grams below
    the order may sum to 63.
    """
    if order < 2:
        raise ValueError("the order of an n-gram model is at least 2")
    if "://" in folder:
        raise ValueError(f"an n-gram model needs a folder that is mounted on all machines, not {folder}")
    os.makedirs(folder)
    _save(folder, "order", np.array(order))
    texts = docs.select("text")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards = 1 << max(0, (size // SHARD_BYTES).bit_length())
    shift = 64 - (shards.bit_length() - 1)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in _gathered(batches, _tokens):
            keys, counts = _summed(keys)
            yield _by_shard(_hash_shards(keys, shift), keys, counts)

    def merge_words(key: tuple, group: pa.Table) -> pa.Table:
        keys, counts = _merged(group)
        _save(folder, f"keys-1-{key[0]}", keys)
        _save(folder, f"uses-1-{key[0]}", counts)
        _save(folder, f"sizes-1-{key[0]}", np.array([len(keys), counts.sum()]))
        return pa.table({"shard": [key[0].as_py()]})

    found = texts.mapInArrow(count_words, COUNTS).groupBy("shard").applyInArrow(merge_words, "shard long").collect()
    if not all(os.path.exists(os.path.join(folder, f"sizes-1-{r.shard}.npy")) for r in found):
        raise FileNotFoundError(f"the driver does not see what workers wrote to {folder}")
    _collect(folder, "sizes-1", shards, 2)
    for length in range(2, order + 1):
        _count_grams(texts, folder, length, order, shards)


def _count_grams(texts: DataFrame, folder: str, length: int, order: int, shards: int) -> None:
    """Add the n-grams of one length to a model that has all shorter ones, and
    the counts of those one word shorter."""
    model = NgramModel(folder, length - 1)
    types = model.words.size
    bits, contexts = types.bit_length(), (model.grams or [model.words])[-1].size + 1
    del model

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = NgramModel(folder, length - 1)
        for keys in _gathered(batches, lambda words: model.keys(_tokens(words), _starts(words))):
            keys, counts = _summed(keys)
            yield _by_shard(_context_shards((keys >> np.uint64(bits)).astype(np.int64), shards, contexts), keys, counts)

    def merge(key: tuple, group: pa.Table) -> pa.Table:
        shard, model = key[0].as_py(), NgramModel(folder, length - 1)
        keys, counts = _merged(group)
        inside = keys - np.uint64(_first_context(shard, shards, contexts) << bits)
        most = int(inside[-1])
        shift = np.uint64(min(32, max(0, most.bit_length() - (len(keys) // KEYS_PER_START).bit_length())))
        starts = np.searchsorted(inside >> shift, np.arange((most >> int(shift)) + 2, dtype=np.uint64))
        _save(folder, f"starts-{length}-{shard}", starts.astype(np.uint32))
        _save(folder, f"keys-{length}-{shard}", inside.astype(np.uint32))
        _save(folder, f"sizes-{length}-{shard}", np.array([len(keys), shift], np.int64))
        if length == order:
            _save_counts(folder, length, shard, counts, keys, bits,
                         (_first_context(shard, shards, contexts), _first_context(shard + 1, shards, contexts)))
        endings = (keys & np.uint64((1 << bits) - 1)).astype(np.int64)
        if model.grams:
            shorter = model.grams[-1]
            endings, = shorter.find(shorter.endings((keys >> np.uint64(bits)).astype(np.int64)), endings)
            if length < order:
                _save(folder, f"endings-{length}-{shard}", endings)
        ids, spread = _summed(endings)
        return pa.Table.from_batches([_by_shard((model.grams or [model.words])[-1].shard_at(ids), ids, spread)])

    def merge_shorter(key: tuple, group: pa.Table) -> pa.Table:
        shard, (_, spread) = key[0].as_py(), _merged(group)
        if length == 2:
            _save_counts(folder, 1, shard, spread)
        else:
            shorter = NgramModel(folder, length - 1).grams[-1]
            _save_counts(folder, length - 1, shard, spread, shorter.whole_keys(shard), bits, (
                _first_context(shard, shards, shorter.contexts), _first_context(shard + 1, shards, shorter.contexts)))
        return pa.table({"shard": [shard]})

    (texts.mapInArrow(count, COUNTS).groupBy("shard").applyInArrow(merge, COUNTS)
     .groupBy("shard").applyInArrow(merge_shorter, "shard long").collect())
    _collect(folder, f"sizes-{length}", shards, 2)
    _collect(folder, f"tally-{length - 1}", shards, 6)
    if length == order:
        _collect(folder, f"tally-{length}", shards, 6)


def _starts(words: Words) -> np.ndarray:
    """Where each text starts among the tokens."""
    return words.bounds[:-1] + np.arange(len(words.bounds) - 1)


def _gathered(batches: Iterator[pa.RecordBatch], keys_of) -> Iterator[np.ndarray]:
    """The keys of many texts together, about FLUSH_TOKENS at a time."""
    keys, size = [], 0
    for batch in batches:
        for words in chunks(batch["text"], fold=True, size=LOOKUP_BYTES):
            keys.append(keys_of(words))
            size += len(keys[-1])
            if size >= FLUSH_TOKENS:
                yield np.concatenate(keys)
                keys, size = [], 0
    if keys:
        yield np.concatenate(keys)


def score_texts(docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row
    of ``docs`` (doc_id, text).

    score is the base-10 log probability that the model in ``folder`` gives the
    whole text with its end token; 10 ** (-score / n_tokens) is its perplexity.
    base_score is that of add-one smoothed word counts, n_known how many tokens
    the training texts hold. A null text is scored as an empty one.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = NgramModel.open(folder)
        for batch in batches:
            rows = [np.zeros((5, 0))]
            for words in chunks(batch["text"], fold=True, size=LOOKUP_BYTES):
                ids, counts = model.words.find(_tokens(words))
                starts = _starts(words)
                chance = model.probability(ids, starts)
                base = np.log10((counts + 1) / (model.words.total + model.words.size + 1))
                rows.append(np.stack([np.diff(words.bounds) + 1, np.add.reduceat(counts > 0, starts, dtype=np.int64),
                                      np.full(len(starts), model.words.total), np.add.reduceat(base, starts),
                                      np.add.reduceat(np.log10(chance), starts)]))
            n_tokens, n_known, total, base, own = np.concatenate(rows, 1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_tokens": n_tokens.astype(np.int64), "n_known": n_known.astype(np.int64),
                "train_tokens": total.astype(np.int64), "base_score": base, "score": own})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
