"""Passages that repeat across documents, found through difference-cover anchors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.shared import in_blocks
from modelyard.llm.words import Words, chunks

# Perfect difference sets by period: every distance modulo the period is the
# difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}


def cover_for(window: int) -> tuple[int, np.ndarray]:
    """The longest period that leaves anchors of at least a third of the
    window, and which positions modulo that period are anchored."""
    period = max(p for p in COVERS if p == 1 or p <= 2 * window // 3)
    anchored = np.zeros(period, bool)
    anchored[list(COVERS[period])] = True
    return period, anchored


def _places(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each word's text and its place in that text."""
    counts = np.diff(words.bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    return text, np.arange(len(text)) - words.bounds[:-1][text]


def _by_key(keys: list[np.ndarray], ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with the smallest and the largest id that holds each."""
    key, owner = np.concatenate(keys or [np.zeros(0, np.uint64)]), np.concatenate(ids or [np.zeros(0, np.int64)])
    if not len(key):
        return key.view(np.int64), owner, owner
    order = np.argsort(key)
    key, owner = key[order], owner[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    return key[first].view(np.int64), np.minimum.reduceat(owner, first), np.maximum.reduceat(owner, first)


def _held(keys: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are in the sorted array, and where."""
    at = np.minimum(np.searchsorted(among, keys), max(len(among) - 1, 0))
    return (among[at] == keys if len(among) else np.zeros(len(keys), bool)), at


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, text, n_words, n_removed): every document without the passages
    that an earlier document has.

    A window is ``window`` consecutive words of one document, words being cut
    at ASCII white space and otherwise unchanged. Each word covered by a window
    that also stands in a document with a smaller doc_id is removed; windows
    are judged on the texts as given. The kept words are joined by one space.

    Shorter runs of words are hashed at the positions of a difference cover
    only. Two equal windows always share an anchor at the same offset, so an
    anchor found in one document alone rules out all windows around it. The
    windows around shared anchors are then extended to full length and
    compared. Keys are made distinct within each block of documents before
    they are shuffled, so a passage that millions of documents repeat costs one
    row per block. Fingerprints have 64 bits.

    Null, empty and short texts lose nothing; null gives an empty text. Of
    rows that repeat a doc_id none counts as earlier than the other. Rows with a
    null doc_id neither lose words nor make others lose any.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = in_blocks(docs)
    period, anchored = cover_for(window)
    short = window - period + 1

    def ids_of(table: pa.Table) -> np.ndarray:
        return table["doc_id"].fill_null(-(1 << 63)).to_numpy()

    # Null ids are left out inside the tasks: a filter before them would make
    # Spark shuffle the texts once more instead of reading the same blocks.
    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        table = table.filter(table["doc_id"].is_valid())
        ids, keys, owners = ids_of(table), [], []
        for words in chunks(table["text"]):
            sums, inside = words.runs(short)
            text, place = _places(words)
            at = np.flatnonzero(inside & anchored[place[: len(sums)] % period])
            keys.append(sums[at])
            owners.append(ids[words.rows][text[at]])
        found, least, most = _by_key(keys, owners)
        return pa.table({"key": found, "block": pa.array(np.full(len(found), key[0].as_py(), np.int32)),
                         "spread": least != most})

    def windows(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        table = table.filter(table["doc_id"].is_valid())
        among = np.sort(shared["key"].to_numpy().view(np.uint64))
        ids, keys, owners = ids_of(table), [], []
        for words in chunks(table["text"]) if len(among) else ():
            sums, inside = words.runs(short)
            text, place = _places(words)
            at = np.flatnonzero(inside & anchored[place[: len(sums)] % period])
            at = at[_held(sums[at], among)[0]]
            near = np.zeros(len(text) + 1, np.int32)
            np.add.at(near, at - np.minimum(place[at], period - 1), 1)
            np.add.at(near, at + 1, -1)
            sums, inside = words.runs(window)
            at = np.flatnonzero((np.cumsum(near)[: len(sums)] > 0) & inside)
            keys.append(sums[at])
            owners.append(ids[words.rows][text[at]])
        found, least, most = _by_key(keys, owners)
        return pa.table({"key": found, "block": pa.array(np.full(len(found), key[0].as_py(), np.int32)),
                         "least": least, "most": most})

    def strip(key: tuple, table: pa.Table, repeated: pa.Table) -> pa.Table:
        among = repeated["key"].to_numpy().view(np.uint64)
        order = np.argsort(among)
        among, first = among[order], repeated["first"].to_numpy()[order]
        ids, kept, total, removed = ids_of(table), [], [], []
        for words in chunks(table["text"]):
            text, _ = _places(words)
            sums, inside = words.runs(window)
            at = np.flatnonzero(inside)
            held, where = _held(sums[at], among)
            at, where = at[held], where[held]
            at = at[first[where] < ids[words.rows][text[at]]] if len(at) else at
            edge = np.zeros(len(text) + 1, np.int32)
            np.add.at(edge, at, 1)
            np.add.at(edge, at + window, -1)
            stays = np.cumsum(edge)[:-1] == 0
            raw, starts, stops = words.data.tobytes(), words.first.tolist(), words.last.tolist()
            for low, high in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
                own = np.flatnonzero(stays[low:high]) + low
                kept.append(b" ".join([raw[starts[w]: stops[w]] for w in own.tolist()]))
                total.append(high - low)
                removed.append(high - low - len(own))
        return pa.table({"doc_id": table["doc_id"], "text": pa.array(kept, pa.binary()).cast(pa.string()),
                         "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    same_key = Window.partitionBy("key")
    shared = (blocks.groupBy("block").applyInArrow(anchors, "key long, block int, spread boolean")
              .withColumn("spread", (F.count("*").over(same_key) > 1) | F.max("spread").over(same_key))
              .where("spread").select("key", "block"))
    found = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        windows, "key long, block int, least long, most long")
    repeated = (found.withColumn("first", F.min("least").over(same_key)).where("first < most")
                .select("key", "block", "first"))
    return blocks.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(
        strip, "doc_id long, text string, n_words long, n_removed long")
