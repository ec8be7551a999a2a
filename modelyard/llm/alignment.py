"""How the tokens of two tokenizers line up, and which pairs of them do so in
which documents, kept as bitmaps for every pair."""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.llm.shared import stored

BLOCK_CHARS, BLOCK_DOCS = 8 << 20, 1 << 16
KNOWN_WORDS, KNOWN_CHARS = 1 << 19, 48
# No token of either kind goes on over a space behind a visible character. A text's last spaces stay with its last word.
_CUT = re.compile(r"(?<=[^\s\u180e\u200b]) (?! *\Z)")

DOCUMENT = "doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups array<string>"
INDEX = f"block long, {DOCUMENT}, pairs array<long>, planes array<int>, ones array<int>, bits array<binary>"


class Aligner:
    """Token groups of whole texts, working out every distinct word once."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
        self.a.encode_special_tokens = True
        # Byte-level vocabularies write a printable byte as itself and the others, in order, as the characters from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
        self.a_bytes = {i: bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
                        for token, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = {i: bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)}
        self.sizes = [np.array([len(kind.get(i, b"")) for i in range(max(kind) + 1)]) for kind in (self.a_bytes, self.b_bytes)]
        # What stands for each id in the text of the groups: "7," or, for the last id of a kind in a group, "7|" or "7;".
        self.ids = max(map(len, self.sizes))
        written = [f"{i}{mark}".encode() for mark in ",|,;" for i in range(self.ids)]
        self.written_size = np.array(list(map(len, written)))
        self.written = np.array(written).view(np.uint8).reshape(len(written), -1)
        self._forget()

    def _forget(self) -> None:
        """Drop all known words: for each, its numbers of tokens of either kind and
        of groups (-1 for a word without tokens), written ids and linked pairs."""
        self.known: dict[str, int] = {}
        self.counts, self.marks, self.pairs = array("q"), array("i"), array("q")

    def _tokens(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer the ids of all words and how many each word has."""
        found = ([e.ids for e in self.a.encode_batch_fast([f" {w}" for w in words], add_special_tokens=False)],
                 self.b.encode(words, num_threads=1))
        sizes = [np.fromiter(map(len, ids), np.int64, len(ids)) for ids in found]
        return [(np.fromiter(chain.from_iterable(ids), np.int64, n.sum()), n) for ids, n in zip(found, sizes)]

    def _learn(self, words: list[str]) -> None:
        """Add new words, each with the space before it, to the known ones. A word
        that a tokenizer doesn't give back byte by byte has no tokens."""
        if not words:
            return
        (a, n_a), (b, n_b) = self._tokens(words)
        whole = b"".join([f" {w}".encode() for w in words])
        if any(b"".join(map(kind.__getitem__, ids.tolist())) != whole
               for kind, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            if len(words) > 1:
                self._learn(words[: len(words) // 2])
                self._learn(words[len(words) // 2:])
            else:
                self.known[words[0]] = len(self.counts) // 3
                self.counts.extend((-1, 0, 0))
            return
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, both), np.searchsorted(ends_b, both)
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        closes_a, closes_b = ends_a == both[group_a], ends_b == both[group_b]
        marks = np.zeros(len(a) + len(b), np.int32)
        marks[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = a + self.ids * closes_a
        marks[np.arange(len(b)) + last_a[group_b] + 1] = b + self.ids * (2 + closes_b)
        groups = np.diff(group_a[np.cumsum(n_a) - 1] + 1, prepend=0)
        self.known.update(zip(words, range(len(self.counts) // 3, len(self.counts) // 3 + len(words))))
        self.counts.frombytes(np.stack([n_a, n_b, groups], 1).tobytes())
        self.marks.frombytes(marks.tobytes())
        self.pairs.frombytes((a[last_a] << 32 | b[last_b]).tobytes())

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per text (tokens of one kind, of the other, groups) and a digest of its
        groups; and for every link its text's number and its pair of ids."""
        if len(self.known) > KNOWN_WORDS or len(self.marks) > 16 * KNOWN_WORDS:
            self._forget()
        words = [_CUT.split(text) if text else [] for text in texts]
        self._learn(list({w for own in words for w in own if w not in self.known}))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        text_of = np.repeat(np.arange(len(words)), sizes)
        known = np.frombuffer(self.counts, np.int64).reshape(-1, 3)
        whole = np.bincount(text_of, known[flat, 0] < 0, len(words)) == 0
        flat, text_of = flat[whole[text_of]], text_of[whole[text_of]]
        counts = np.stack([np.bincount(text_of, known[flat, k], len(words)) for k in range(3)], 1).astype(np.int64)

        n_marks = np.maximum(known[:, 0], 0) + known[:, 1]
        marks = np.frombuffer(self.marks, np.int32)[_stretches(np.cumsum(n_marks) - n_marks, n_marks, flat)]
        lengths = self.written_size[marks]
        written = self.written[marks][np.arange(self.written.shape[1]) < lengths[:, None]].tobytes()
        ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts[:, 0] + counts[:, 1]))]
        digests = [hashlib.sha256(written[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]

        pairs = np.frombuffer(self.pairs, np.int64)[_stretches(np.cumsum(known[:, 2]) - known[:, 2], known[:, 2], flat)]
        text_of = np.repeat(text_of, known[flat, 2])
        for word in [w for own in words for w in own if len(w) > KNOWN_CHARS]:
            self.known.pop(word, None)
        return counts, digests, text_of, pairs


def _stretches(first: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Positions of the stretches ``which``, one after the other."""
    own = sizes[which]
    return np.repeat(first[which] - np.cumsum(own) + own, own) + np.arange(own.sum())


def bitmaps(pairs: np.ndarray, docs: np.ndarray, n_docs: int) -> dict[str, pa.Array]:
    """Bitmaps over the documents for every pair among some links.

    Plane 0 has the documents that hold the pair at all. Planes 1, 2, 3... have
    the binary digits, from the lowest, of how many links more than one each has.
    A bitmap is the list of its 16-bit document numbers, or a bit for every
    document where that is no longer.
    """
    distinct, pair_of = np.unique(pairs, return_inverse=True)
    keys, links = np.unique(pair_of.astype(np.int64) * n_docs + docs, return_counts=True)
    pair_of, docs, more = keys // n_docs, keys % n_docs, links - 1
    width = (n_docs + 7) // 8
    found: dict[str, list] = {"pairs": [], "planes": [], "ones": [], "bits": []}
    for plane in range(int(more.max(initial=0)).bit_length() + 1):
        held = np.ones(len(more), bool) if plane == 0 else (more >> (plane - 1)) & 1 > 0
        own, sizes = np.unique(pair_of[held], return_counts=True)
        numbers, ends = docs[held].astype("<u2"), np.cumsum(sizes)
        for first, last in zip((ends - sizes).tolist(), ends.tolist()):
            bits = numbers[first:last]
            if 2 * len(bits) >= width:
                full = np.zeros(n_docs, bool)
                full[bits] = True
                bits = np.packbits(full)
            found["bits"].append(bits.tobytes())
        found["pairs"].append(distinct[own])
        found["planes"].append(np.full(len(own), plane, np.int32))
        found["ones"].append(sizes.astype(np.int32))
    return {k: v if k == "bits" else np.concatenate(v) for k, v in found.items()}


def numbers_of(bits: list[bytes], n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """(which bitmap, document number) for every document in some bitmaps."""
    width = (n_docs + 7) // 8
    found = [np.flatnonzero(np.unpackbits(np.frombuffer(b, np.uint8), count=n_docs)) if len(b) == width
             else np.frombuffer(b, "<u2") for b in bits]
    return np.repeat(np.arange(len(bits)), [len(f) for f in found]), np.concatenate([*found, np.zeros(0, np.int64)]).astype(np.int64)


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


def index_alignments(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align every text of ``docs`` (doc_id, text) and index the linked pairs.

    ``byte_file`` is a byte-level tokenizer of the tokenizers library, given a
    space and the text; ``piece_file`` a sentencepiece model that adds that space.
    Special tokens in a text are plain text. One row for a block of documents:
    what each document has, and the bitmaps of each pair (first id << 32 | second).
    """
    schema = to_arrow_schema(StructType.fromDDL(INDEX))

    def pack(block: int, doc_ids: list, counts: list, groups: list, pairs: list, texts: list) -> pa.RecordBatch:
        each = np.concatenate(counts)
        row = {"block": block, "doc_ids": doc_ids, "n_a": each[:, 0], "n_b": each[:, 1], "n_groups": each[:, 2],
               "n_links": each[:, 2], "groups": groups,
               **bitmaps(np.concatenate(pairs), np.concatenate(texts), len(doc_ids))}
        return pa.RecordBatch.from_pylist([row], schema)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(byte_file, piece_file), TaskContext.get().partitionId() << 32
        doc_ids, counts, groups, pairs, texts, size = [], [], [], [], [], 0
        for batch in batches:
            own, lengths = batch["doc_id"].to_pylist(), np.cumsum(pa.compute.binary_length(batch["text"]).fill_null(0))
            row = 0
            while row < len(own):
                done = lengths[row - 1] if row else 0
                end = max(row + 1, int(np.searchsorted(lengths, done + BLOCK_CHARS // 8)))
                end = min(end, row + BLOCK_DOCS - len(doc_ids))
                count, digest, text, pair = aligner.align(batch["text"].slice(row, end - row).to_pylist())
                texts.append(text + len(doc_ids))
                doc_ids += own[row:end]
                counts.append(count)
                groups += digest
                pairs.append(pair)
                size, row = size + lengths[end - 1] - done, end
                if size >= BLOCK_CHARS or len(doc_ids) == BLOCK_DOCS:
                    yield pack(block, doc_ids, counts, groups, pairs, texts)
                    doc_ids, counts, groups, pairs, texts, size, block = [], [], [], [], [], 0, block + 1
        if doc_ids:
            yield pack(block, doc_ids, counts, groups, pairs, texts)

    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(work, INDEX), "alignments")


def pair_counts(index: DataFrame) -> DataFrame:
    """(pair, documents, links) over all blocks of an index. Blocks hold different
    documents, so the bits of the union of a pair's bitmaps are the sum of theirs."""
    rows = index.select(F.explode(F.arrays_zip("pairs", "planes", "ones")).alias("row")).select("row.*")
    weight = F.when(F.col("planes") == 0, 1).otherwise(F.expr("shiftleft(1L, planes - 1)"))
    return rows.groupBy(F.col("pairs").alias("pair")).agg(
        F.sum(F.when(F.col("planes") == 0, F.col("ones")).otherwise(0)).alias("documents"),
        F.sum(F.col("ones") * weight).alias("links"))


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every row of ``docs``.

    Where tokens of both kinds end at the same byte, a group ends and its last
    tokens are linked. Returns doc_id, n_a and n_b tokens, n_groups, n_links, n_best
    (links whose pair is the most frequent of all that hold the same second id),
    count_sum (for each link, how many links the whole table has of its pair) and
    groups_sha256, a digest of ``a1,a2|b1;a3|b2,b3`` with the ids of every group.

    A null or empty text, or one that either tokenizer doesn't give back byte by
    byte, has no tokens: counts are 0 and the digest is empty. Repeated ids stay rows
    of their own.
    """
    index = index_alignments(docs, byte_file, piece_file)
    counts = stored(pair_counts(index), "pairs").withColumn("second", F.col("pair").bitwiseAND(0xFFFFFFFF))
    most = counts.groupBy("second").agg(F.max("links").alias("most"))
    scores = counts.join(most, "second").select("pair", "links", (F.col("links") == F.col("most")).alias("is_best"))
    postings = index.select("block", F.explode(F.arrays_zip("pairs", "planes", "bits")).alias("row")).select("block", "row.*")
    scored = postings.join(scores, F.col("pairs") == F.col("pair")).select("block", "planes", "bits", "links", "is_best")
    schema = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    out = to_arrow_schema(StructType.fromDDL(schema))

    def collect(documents: pa.Table, found: pa.Table) -> pa.Table:
        """Give every document of a block the scores of the bitmaps it is in."""
        own = documents.to_pylist()[0]
        n = len(own["doc_ids"])
        which, doc = numbers_of(found["bits"].to_pylist(), n)
        weight = (1 << np.maximum(found["planes"].to_numpy().astype(np.int64) - 1, 0))[which]
        links, best = found["links"].to_numpy()[which], found["is_best"].to_numpy()[which]
        n_best, count_sum = np.zeros((2, n), np.int64)
        np.add.at(n_best, doc, weight * best)
        np.add.at(count_sum, doc, weight * links)
        return pa.Table.from_arrays([pa.array(v, f.type) for v, f in zip(
            (own["doc_ids"], own["n_a"], own["n_b"], own["n_groups"], own["n_links"], n_best, count_sum, own["groups"]), out)], schema=out)

    documents = index.select(F.col("block").alias("own_block"), *[c.split()[0] for c in DOCUMENT.split(", ")])
    return documents.groupBy("own_block").cogroup(scored.groupBy("block")).applyInArrow(collect, schema)
