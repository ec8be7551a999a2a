"""Aligned tokenizers against whole-text tokenization in plain Python."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from modelyard.llm import alignment
from modelyard.llm.alignment import align_tokenizers, index_alignments, pair_counts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: prose, odd spaces and scripts, control strings, a long word, copies."""
    rng = random.Random(6)
    words = ["".join(rng.choices("etaoinshrdé'.", k=rng.randrange(1, 9))) for _ in range(300)]
    texts = [None, "", " ", "  ", "a", " a ", "a  b   ", "\n\n x\r\n\ty", "a　 b \xa0 c​ d", "▁ under ▁", "x <s> </s><|endoftext|> y",
             "{ü} 漢字テスト 🙂🙂 \x00 \x01", "don't we'll 12345 67 !!?? ,", "ab" * 3000, "a b " * 30000, "é ﬁ Ⅷ"]
    texts += [" ".join(rng.choices(words, k=rng.randrange(1, 120))) for _ in range(80)]
    return [(k if k % 9 else 0, text, "x") for k, text in enumerate(texts + texts[20:30])]


def _expected(rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    found = []
    for doc_id, text, _ in rows:
        if not text:
            found.append((doc_id, [], [], []))
            continue
        one, two = a.encode(f" {text}", add_special_tokens=False), b.encode(text)
        whole = f" {text}".encode()
        pieces = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in zip(two, b.encode(text, out_type=str))]
        if b"".join(pieces) != whole:
            found.append((doc_id, [], [], []))
            continue
        # Offsets of byte-level tokens inside a character are not exact, so their lengths come from the vocabulary's characters.
        ends_a, ends_b, at = {}, {}, 0
        for n, token in enumerate(one.tokens):
            at += len(token)
            ends_a[at] = n
        assert at == len(whole)
        at = 0
        for n, piece in enumerate(pieces):
            at += len(piece)
            ends_b[at] = n
        both = [(ends_a[e], ends_b[e]) for e in sorted(ends_a.keys() & ends_b.keys())]
        found.append((doc_id, one.ids, two, both))
    counts = Counter((a[i], b[j]) for _, a, b, both in found for i, j in both)
    most: dict = {}
    for (_, second), n in counts.items():
        most[second] = max(n, most.get(second, 0))
    result = []
    for doc_id, a, b, both in found:
        links = [(a[i], b[j]) for i, j in both]
        starts = [(-1, -1), *both]
        groups = ";".join(f"{','.join(map(str, a[p + 1:i + 1]))}|{','.join(map(str, b[q + 1:j + 1]))}"
                          for (p, q), (i, j) in zip(starts, both))
        result.append((doc_id, len(a), len(b), len(both), len(both), sum(counts[x] == most[x[1]] for x in links),
                       sum(counts[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if a else ""))
    return sorted(result), counts, found


def test_alignments_match_whole_texts(spark, rows):
    expected, counts, found = _expected(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(3)
    assert sorted(map(tuple, align_tokenizers(docs, *FILES).collect())) == expected
    held = Counter(x for _, a, b, both in found for x in {(a[i], b[j]) for i, j in both})
    pairs = {(r.pair >> 32, r.pair & 0xFFFFFFFF): (r.documents, r.links) for r in
             pair_counts(index_alignments(docs, *FILES)).collect()}
    assert pairs == {x: (held[x], n) for x, n in counts.items()}


def test_blocks_of_any_size_agree():
    import numpy as np

    rng = np.random.default_rng(1)
    for n_docs in (1, 7, 300):
        pairs, docs = rng.integers(0, 40, 3000), rng.integers(0, n_docs, 3000)
        found = alignment.bitmaps(pairs, docs, n_docs)
        which, doc = alignment.numbers_of(found["bits"], n_docs)
        back = Counter()
        for w, d in zip(which, doc):
            back[int(found["pairs"][w]), int(d)] += 1 << max(int(found["planes"][w]) - 1, 0)
        assert back == Counter(zip(pairs.tolist(), docs.tolist()))


def test_no_documents(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
