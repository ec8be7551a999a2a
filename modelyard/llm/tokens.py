"""Token-id files: every document's ids in a given order, one wavelet matrix per
shard, written and read as a table of any store Spark reaches."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.llm.wavelet import Plane, WaveletMatrix
from modelyard.llm.words import SPACES, chunks

SHARD_TOKENS = 1 << 21
CACHED_PIECES = 1 << 20
CHUNK_BYTES = 1 << 21
END_ID = 0
SHARDS = ("shard long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
          "zeros array<long>, bits array<binary>, ones array<binary>")


class Encoder:
    """Ids of whole texts, encoding every distinct piece of text once.

    The tokenizer's own rule never joins a white-space character to the visible
    character before it, nor a punctuation mark to the letter before it, so a
    text may be cut there and encoded piece by piece.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.width = max(self.tokenizer.get_vocab_size() - 1, 1).bit_length()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Starts of white space whose previous character is surely visible, and
        of punctuation after an ASCII letter."""
        space, letter, mark = np.zeros((3, 256), bool)
        space[list(SPACES)] = True
        letter[[*range(65, 91), *range(97, 123)]] = True
        mark[list(b".,;:!?)")] = True
        at = np.flatnonzero((space[data[1:]] & ~space[data[:-1]]) | (mark[data[1:]] & letter[data[:-1]])) + 1
        one, two, three = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
        two_bytes = (two >= 0xC3) & (two <= 0xDF)
        three_bytes = (two >= 0x80) & (two <= 0xBF) & ((three == 0xE0) | ((three >= 0xE4) & (three <= 0xEF)))
        return at[((one > 0x20) & (one < 0x7F)) | ((one >= 0x80) & (two_bytes | three_bytes))]

    def _lookup(self, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known pieces, joined, and how many each has."""
        if not len(slot):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        ends, ids = np.frombuffer(self.ends, np.int64), np.frombuffer(self.ids, np.uint32)
        first = ends[slot]
        lengths = ends[slot + 1] - first
        shift = first - np.cumsum(lengths) + lengths
        return ids[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, length of each text) for groups of consecutive texts; every
        text ends with END_ID."""
        for words in chunks(texts, size=CHUNK_BYTES):
            data = words.data
            begins = np.zeros(len(data) + 1, bool)
            begins[words.texts] = True
            begins[self._cuts(data)] = True
            starts = np.flatnonzero(begins[:-1])
            stops = np.append(starts[1:], len(data))[: len(starts)]
            keys, first, piece = np.unique(words.spans(starts, stops), return_index=True, return_inverse=True)
            if len(self.known) > CACHED_PIECES:
                self._forget()
            keys = keys.tolist()
            slots = np.array([self.known.get(key, -1) for key in keys], np.int64)
            new, raw = np.flatnonzero(slots < 0), data.tobytes()
            strings = [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), stops[first[new]].tolist())]
            for k, found in zip(new.tolist(), self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)):
                slots[k] = self.known[keys[k]] = len(self.ends) - 1
                self.ids.extend(found.ids)
                self.ends.append(len(self.ids))
            ids, lengths = self._lookup(slots[piece])
            before = np.concatenate([[0], np.cumsum(lengths)])
            edges = before[np.searchsorted(starts, words.texts)]
            yield np.insert(ids, edges[1:], END_ID), np.diff(edges) + 1


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> Encoder:
    """One encoder per Python worker, so that its tasks share the known pieces."""
    return Encoder(tokenizer_file)


def write_token_shards(docs: DataFrame, tokenizer_file: str, path: str, order: tuple[str, ...] = ("doc_id",)) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the ids to a new
    table at ``path``.

    Rows are sorted by the columns ``order`` over all shards, nulls first; rows
    alike in them are ordered by a hash of their text. A null or empty text has the
    end id alone. A shard is closed after the document that fills it.
    """
    def pack(doc_ids: list, ids: list[np.ndarray], lengths: list[np.ndarray], width: int, at: int) -> pa.RecordBatch:
        matrix = WaveletMatrix.of(np.concatenate(ids), width)
        return pa.RecordBatch.from_pylist([{
            "shard": at, "n_tokens": matrix.length, "doc_ids": doc_ids,
            "doc_tokens": np.concatenate(lengths).tolist(), "zeros": [p.zeros for p in matrix.planes],
            "bits": [p.bits.tobytes() for p in matrix.planes], "ones": [p.ones.tobytes() for p in matrix.planes],
        }], schema=pa.schema([("shard", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                              ("doc_tokens", pa.list_(pa.int64())), ("zeros", pa.list_(pa.int64())),
                              ("bits", pa.list_(pa.binary())), ("ones", pa.list_(pa.binary()))]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, at = _encoder(tokenizer_file), TaskContext.get().partitionId() << 32
        doc_ids, ids, lengths, size = [], [], [], 0
        for batch in batches:
            own, done = batch["doc_id"].to_pylist(), 0
            for found, each in encoder.encode(batch["text"]):
                doc_ids += own[done: done + len(each)]
                ids.append(found)
                lengths.append(each)
                done, size = done + len(each), size + len(found)
                if size >= SHARD_TOKENS:
                    yield pack(doc_ids, ids, lengths, encoder.width, at)
                    doc_ids, ids, lengths, size, at = [], [], [], 0, at + 1
        if doc_ids:
            yield pack(doc_ids, ids, lengths, encoder.width, at)

    by = [*map(F.col, order), F.xxhash64("text")]
    rest = [c for c in order if c != "doc_id"]
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *rest).repartitionByRange(*by)
     .sortWithinPartitions(*by).mapInArrow(encode, SHARDS).write.option("compression", "zstd").parquet(path))


def matrix_of(row: dict) -> WaveletMatrix:
    """The wavelet matrix that one row of a token table holds."""
    return WaveletMatrix(row["n_tokens"], [Plane(np.frombuffer(b, np.uint64), np.frombuffer(o, np.uint32), z)
                                           for b, o, z in zip(row["bits"], row["ones"], row["zeros"])])


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) from the files: where a document's
    ids start in the whole sequence, how many it has with the end id, and the
    CRC-32 of them as little-endian 32-bit integers."""
    table = spark.read.schema(SHARDS).parquet(path)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = matrix_of(row).numbers().astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_pydict({
                    "shard": [row["shard"]] * len(ends), "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "inside": starts, "n_tokens": ends - starts,
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())})

    before = F.coalesce(F.sum("n_tokens").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = table.select("shard", before.alias("before"))
    found = table.mapInArrow(check, "shard long, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return found.join(offsets, "shard").select("doc_id", (F.col("before") + F.col("inside")).alias("start"),
                                               "n_tokens", "ids_crc32")


def token_counts(spark: SparkSession, path: str, token: int) -> DataFrame:
    """(shard, occurrences) of one token id, counted on the bit-planes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "shard": batch["shard"],
                "occurrences": pa.array([matrix_of(row).count(token) for row in batch.to_pylist()], pa.int64())})

    return (spark.read.schema(SHARDS).parquet(path).select("shard", "n_tokens", "zeros", "bits", "ones")
            .mapInArrow(count, "shard long, occurrences long"))
