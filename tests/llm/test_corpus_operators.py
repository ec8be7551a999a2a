"""Corpus operators against brute force, round trips and held-out accuracy, on
small made-up texts."""

from __future__ import annotations

import glob
import gzip
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.llm import ngrams, queries
from modelyard.llm.archive import archived_pages, read_archive, write_archive
from modelyard.llm.components import components
from modelyard.llm.decontamination import contained_items
from modelyard.llm.language import identify_language, train_language_model
from modelyard.llm.mixing import mix_sources
from modelyard.llm.near_copies import near_copies
from modelyard.llm.nearest import top_inner_products
from modelyard.llm.ngrams import NgramModel, score_texts, train_ngrams
from modelyard.llm.repeats import COVERS, without_repeats
from modelyard.llm.tokens import read_token_shards, token_counts, write_token_shards
from modelyard.llm.toxicity import score_toxicity, train_toxicity
from modelyard.llm.wavelet import WaveletMatrix

DOCS = "doc_id long, text string, lang string, source string, block int, key long"


def _words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=3)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near-copies, a shared passage, and odd rows."""
    rng = random.Random(3)
    base, passage = _words(rng, 120), _words(rng, 60)
    texts = [base, base, base.replace(base.split()[50], "zzz"), base.upper(), None, "", " \t\n", "one", "one two",
             "a  b c\x0bd", "{ü} 漢字 テスト", passage, f"{_words(rng, 30)} {passage} {_words(rng, 30)}",
             f"{passage}\n{_words(rng, 20)}", _words(rng, 5000)]
    texts += [_words(rng, rng.randrange(1, 90)) for _ in range(25)]
    return [(k * 3 - 5, t, None, f"s{k % 4}" if k % 5 else None, 1, 2) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(4)


def _split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_difference_covers_reach_every_distance():
    for period, members in COVERS.items():
        assert {(a - b) % period for a in members for b in members} == set(range(period))


@pytest.mark.parametrize("window", [50, 7, 1])
def test_repeated_passages_match_brute_force(docs, rows, window):
    first: dict = {}
    for doc_id, text, *_ in sorted(rows):
        words = _split(text)
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k: k + window]), doc_id)
    found = {r.doc_id: r for r in without_repeats(docs, window).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        words = _split(text)
        stays = [True] * len(words)
        for k in range(len(words) - window + 1):
            if first[tuple(words[k: k + window])] < doc_id:
                stays[k: k + window] = [False] * window
        kept = b" ".join(w for w, s in zip(words, stays) if s).decode()
        assert (found[doc_id].text, found[doc_id].n_removed) == (kept, stays.count(False))


def test_near_copies_match_brute_force(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = [bytes(w).lower() for w in _split(text)]
        sets[doc_id] = {tuple(words[k: k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    found = {r.doc_id: r for r in near_copies(docs, 3, 0.85).collect()}
    assert {d: (r.n_shingles, r.component_id, r.kept) for d, r in found.items()} == {
        d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def test_components_follow_long_chains(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, 102), (102, 101), (7, 7), (None, 3)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{k: 0 for k in range(41)}, 100: 100, 101: 100, 102: 100}


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-40, 40, (900, 6)).astype(float)
    vectors[200:500] = vectors[200]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + [(None, [1.0] * 6), (9999, None)],
                                  "vec_id long, vector array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in
             top_inner_products(table, table.where("vec_id % 50 = 0"), 5).collect()}
    for q in range(0, 900, 50):
        scores = vectors @ vectors[q]
        best = sorted((-int(s), k) for k, s in enumerate(scores) if k != q)[:5]
        assert [found[q, n + 1] for n in range(5)] == [(k, -s) for s, k in best]


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(1)
    rows = [(k, "w " * rng.randrange(0, 40), f"s{min(k % 9, 3)}" if k % 7 else None) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs).collect()
    assert len(found) == len(rows) and max(r.copies for r in found) <= 2
    taken, targets = Counter(), {}
    for r in found:
        taken[r.target, r.source_size] += r.size * r.copies
        targets[r.target, r.source_size] = r.target
    assert math.isclose(sum(targets.values()), 1.5 * sum(len(t.split()) for _, t, _ in rows), rel_tol=1e-9)
    assert all(abs(taken[k] - target) <= 80 for k, target in targets.items())
    again = {r.doc_id: r.copies for r in mix_sources(docs.repartition(7)).collect()}
    assert again == {r.doc_id: r.copies for r in found}


def test_archive_round_trip(spark, tmp_path):
    shared, long = "x" * 1500, "é\r\n\r\nWARC/1.1\r\n" * 9000
    pages = [(1, "http://a/\r\nb", shared), (5, None, shared), (2, "u", "tiny"), (3, "u", "tiny"), (4, "u", None),
             (6, "u", long), (7, "u", ""), (8, "u", "é" * 200_001), (None, "u", shared)]
    path = str(tmp_path / "warc")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {r.page_id: tuple(r)[1:] for r in archived_pages(read_archive(spark, path)).collect()}
    assert found == {p: (len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
                         "revisit" if p == 1 else "response", 5 if p == 1 else None) for p, _, h in pages}

    data = b"".join(gzip.open(f).read() for f in glob.glob(f"{path}/*.gz"))
    heads = re.findall(rb"WARC/1.1\r\n(WARC-Type.*?)\r\n\r\n", data, re.S)
    assert len(heads) == len(pages) + 2 + 6
    for head in heads:
        for name in (b"WARC-Record-ID", b"WARC-Date", b"WARC-Target-URI", b"Content-Length"):
            assert head.count(name + b": ") == 1
        assert (b"WARC-Profile" in head) == head.startswith(b"WARC-Type: revisit")
    assert sum(b"WARC-Segment-Total-Length" in head for head in heads) == 2


def test_archive_without_pages(spark, tmp_path):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "warc"))
    assert archived_pages(read_archive(spark, str(tmp_path / "warc"))).isEmpty()


def _record(kind: str, block: bytes, **fields: str) -> bytes:
    """A made-up record as another writer might lay it out."""
    head = "".join(f"{name.replace('_', '-')}:  {value}\r\n" for name, value in fields.items())
    return f"WARC/1.0\r\ncontent-length: {len(block)}\r\nWARC-Type: {kind}\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def test_archives_of_other_writers_are_read(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    image = bytes(range(256)) * 600
    records = [_record("warcinfo", b"software: made up\r\n", WARC_Record_ID="<urn:a>", Content_Type="application/warc-fields"),
               _record("response", http + b"\nWARC/1.0\r\n\n", WARC_Record_ID="<urn:b>", WARC_Target_URI="<http://b/>",
                       Content_Type="application/http;\r\n msgtype=response"),
               _record("response", http + image, WARC_Record_ID="<urn:c>", WARC_Target_URI="http://c/",
                       Content_Type="application/http")]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in records))
    chunks = read_archive(spark, str(tmp_path / "other.warc.gz"))
    assert [tuple(r) for r in chunks.where("not parted").select("record", "url", "record_type", "chunk").collect()] == [
        ("<urn:a>", None, "warcinfo", b"software: made up\r\n"), ("<urn:b>", "http://b/", "response", b"\nWARC/1.0\r\n\n")]
    assert {(r.payload_bytes, r.payload_digest) for r in archived_pages(chunks).collect()} == {
        (len(p), hashlib.sha1(p).hexdigest()) for p in (b"\nWARC/1.0\r\n\n", image)}


@pytest.mark.parametrize("order", [2, 3, 4])
def test_ngram_model_is_a_distribution_and_beats_word_counts(spark, sf01, tmp_path, order):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    folder = str(tmp_path / "model")
    train_ngrams(docs.where("doc_id % 5 > 0"), folder, order)
    model = NgramModel.open(folder)
    ids = np.arange(-1, model.words.size)
    for context in (-1, 0, 17, None):
        chance = model.words.probability(ids)
        for grams in model.grams:
            before = grams.contexts - 1 if context is None else context
            chance, _ = grams.probability(np.full(len(ids), before), ids, chance)
            assert math.isclose(chance.sum(), 1, rel_tol=1e-9)
    held = score_texts(docs.where("doc_id % 5 = 0"), folder).agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def _kneser_ney(texts: list[list], order: int):
    """P(word | context) by the definition, from counts in dictionaries."""
    counts = {order: Counter(tuple(t[k - order + 1: k + 1]) for t in texts for k in range(order - 1, len(t)))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    cuts, sums = {}, {n: {} for n in counts}
    for n, found in counts.items():
        c = [max(sum(v == k for v in found.values()), 1e-9) for k in range(1, 5)]
        free = [k + 1 - (k + 2) * c[0] / (c[0] + 2 * c[1]) * c[k + 1] / c[k] for k in range(3)]
        cuts[n] = [0, *(min(max(d, 0.05), k + 0.95) for k, d in enumerate(free))]
        for gram, v in found.items():
            total, left = sums[n].get(gram[:-1], (0, 0))
            sums[n][gram[:-1]] = total + v, left + cuts[n][min(v, 3)]

    def chance(gram: tuple) -> float:
        n = len(gram)
        low = chance(gram[1:]) if n > 1 else 1 / (len(counts[1]) + 1)
        if gram[:-1] not in sums[n]:
            return low
        (total, left), v = sums[n][gram[:-1]], counts[n][gram]
        return (max(v - cuts[n][min(v, 3)], 0) + left * low) / total

    return chance


@pytest.mark.parametrize("order", [2, 3, 4])
def test_ngram_scores_match_the_definition(spark, tmp_path, monkeypatch, order):
    monkeypatch.setattr(ngrams, "SHARD_BYTES", 1 << 10)
    rng = random.Random(11)
    texts = [" ".join(rng.choices("abcdefghij", range(1, 11), k=rng.randrange(40))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate([*texts, None, "a unseen b c d", "unseen"])), "doc_id long, text string")
    train_ngrams(docs.where("doc_id < 120").repartition(3), str(tmp_path / "model"), order)
    padded = [["<"] * (order - 1) + (r.text or "").split() + [">"] for r in docs.orderBy("doc_id").collect()]
    chance = _kneser_ney(padded[:120], order)
    for row in score_texts(docs, str(tmp_path / "model")).collect():
        t = padded[row.doc_id]
        own = sum(math.log10(chance(tuple(t[k - order + 1: k + 1]))) for k in range(order - 1, len(t)))
        assert math.isclose(row.score, own, rel_tol=1e-9)


def test_contained_items_match_brute_force(spark, rows):
    rng = random.Random(9)
    item = _words(rng, 20).split()
    changed = [*item[:9], "zzzz", *item[10:]]
    docs = spark.createDataFrame([(1, f"{_words(rng, 900)} {' '.join(item)} {_words(rng, 900)}"), (2, " ".join(changed)),
                                  (3, " ".join(item[:19]).upper()), (4, None), (5, ""), (6, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (7, " ".join(item))],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.shared, r.item_shingles) for r in contained_items(docs, items).collect()}
    assert found == {(1, 7): (16, 16), (3, 7): (15, 16)}


def test_damaged_items_are_found_up_to_the_threshold(spark):
    rng = random.Random(8)
    docs = [(k, _words(rng, 1500)) for k in range(12)]
    items, expected = [], {}
    for item_id in range(150):
        doc_id, text = rng.choice(docs)
        words = text.split()
        start, length = rng.randrange(1000), rng.randrange(5, 300)
        item = words[start: start + length]
        for _ in range(rng.randrange(0, 2 + length // 20)):
            item[rng.randrange(length)] = "zzzz"
        items.append((item_id, " ".join(item)))
        own, whole = ({tuple(w[k: k + 5]) for k in range(len(w) - 4)} for w in (item, words))
        if 10 * len(own & whole) >= 8 * len(own):
            expected[doc_id, item_id] = len(own & whole), len(own)
    assert 50 < len(expected) < 140
    found = contained_items(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): (r.shared, r.item_shingles) for r in found.collect()} == expected


@pytest.mark.parametrize("containment", [0.8, 0.5])
def test_items_of_any_length_match_brute_force(spark, containment):
    rng = random.Random(21)
    docs = [(k, _words(rng, rng.randrange(0, 400), "ab")) for k in range(40)] + [(40, None), (41, "")]
    items = [(k, _words(rng, rng.randrange(1, 12), "ab")) for k in range(30)] + [(3, "aaa"), (30, None), (31, " .")]

    def runs(text, n):
        words = (text or "").split()
        return {tuple(words[k: k + n]) for k in range(len(words) - n + 1)}

    expected = {}
    for item_id, item in items:
        n = min(5, len((item or "").replace(".", "").split()))
        for doc_id, doc in docs if n else []:
            share = len(runs(item, n) & runs(doc, n)) / len(runs(item, n))
            if share >= containment:
                expected[doc_id, item_id] = max(share, expected.get((doc_id, item_id), 0))
    found = contained_items(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string"), containment=containment)
    assert {(r.doc_id, r.item_id): r.containment for r in found.collect()} == pytest.approx(expected)


def test_words_made_of_swapped_halves_stay_apart(spark, tmp_path):
    # Made up: two unlike words on which running sums modulo a power of two agree.
    one, two = "a", "b"
    for _ in range(10):
        one, two = one + two, two + one
    docs = spark.createDataFrame([(1, f"{one} " * 60), (2, f"{two} " * 60)], "doc_id long, text string")
    assert [r.n_removed for r in without_repeats(docs).collect()] == [0, 0]
    assert all(r.kept for r in near_copies(docs).collect())
    path = str(tmp_path / "tokens")
    write_token_shards(docs, queries.tokenizer_file(), path)
    assert len({r.ids_crc32 for r in read_token_shards(spark, path).collect()}) == 2
    train_ngrams(docs.where("doc_id = 1"), str(tmp_path / "model"))
    assert sorted(r.n_known for r in score_texts(docs, str(tmp_path / "model")).collect()) == [1, 61]


def test_wavelet_matrix_answers_from_its_planes():
    ids = np.random.default_rng(2).integers(0, 300, 5000).astype(np.uint32)
    matrix = WaveletMatrix.of(ids, 9)
    at = np.arange(0, 5000, 7)
    assert (matrix.numbers() == ids).all() and (matrix.at(at) == ids[at]).all()
    assert matrix.count(5, 3000) == (ids[:3000] == 5).sum() and matrix.find(5, 3) == np.flatnonzero(ids == 5)[3]
    assert len(WaveletMatrix.of(ids[:0], 9).numbers()) == 0


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    path = str(tmp_path / "tokens")
    write_token_shards(docs, queries.tokenizer_file(), path)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_shards(spark, path).collect()}
    start, every = 0, Counter()
    for doc_id, text, *_ in sorted(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert found[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        every.update(ids)
    assert token_counts(spark, path, 0).agg(F.sum("occurrences")).first()[0] == every[0]


def test_language_and_toxicity_on_held_out_documents(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    named = identify_language(docs.where("doc_id % 4 = 0"), train_language_model(docs.where("doc_id % 4 > 0")))
    right = named.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    scored = score_toxicity(docs, train_toxicity(docs.where("doc_id % 4 > 0"), labels)).join(labels, "doc_id")
    means = dict(scored.where("doc_id % 4 = 0").groupBy("toxic").agg(F.avg("score")).collect())
    assert means[1] > means[0] + 0.1


def test_odd_and_empty_tables_are_scored(spark, docs, rows, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in score_toxicity(docs, train_toxicity(docs, labels)).collect()} == {0.0}
    assert {r.lang_pred for r in identify_language(docs, train_language_model(docs)).collect()} == {"und"}
    none = docs.limit(0)
    train_ngrams(none, str(tmp_path / "none"))
    assert score_texts(docs, str(tmp_path / "none")).count() == len(rows)
    for result in (without_repeats(none), near_copies(none), mix_sources(none), contained_items(docs, none.selectExpr(
            "doc_id item_id", "text"))):
        assert result.count() == 0
    write_token_shards(none, queries.tokenizer_file(), str(tmp_path / "tokens"))
    assert read_token_shards(spark, str(tmp_path / "tokens")).count() == 0
