"""Formatted conversations and their prefix tree against plain Python, on small
made-up chats."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from modelyard.llm import prefix_tree as trees
from modelyard.llm.chats import chat_digests, escaped, format_chats, read_chats, unescaped
from modelyard.llm.prefix_tree import SpillingQueue, prefix_tree
from modelyard.llm.scans import dealt, digests, running

TURNS = "conv_id long, turn long, role string, text string, part int, size string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _ordered(rows):
    """{conv_id: [(role, text)]} as the operators read the rows."""
    found: dict = {}
    for conv_id, turn, role, text, *_ in sorted(
            (r for r in rows if r[0] is not None),
            key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", _sha(r[3] or ""))):
        found.setdefault(conv_id, []).append((role or "", text or ""))
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up chats: shared beginnings, copies, control strings, nulls, repeated
    turns, one very long conversation and one very long turn."""
    rng = random.Random(8)
    say = lambda n: " ".join("".join(rng.choices("abcdé", k=3)) for _ in range(n))
    system, ask, answer = say(12), say(9), say(30)
    rows = []
    for c in range(60):
        start = [("system", system)] * (c % 3 == 0) + [("user", ask), ("assistant", answer)][: c % 4]
        rest = [(("user", "assistant")[k % 2], say(rng.randrange(1, 60))) for k in range(c % 5)]
        rows += [(c, k, *turn, 1, "x") for k, turn in enumerate(start + rest or [("user", "")])]
    rows += [(100, k, ("user", "assistant")[k % 2], say(8), 1, "x") for k in range(400)]
    rows += [(101, 0, "user", ask, 1, "x"), (101, 1, "assistant", say(9000), 1, "x"), (101, 2, "user", "bye", 1, "x")]
    rows += [(102, 0, "system", system, 1, "x"), (103, 3, None, None, 1, "x"), (103, None, "tool\n<|", "first", 1, "x"),
             (103, 3, "user", "", 1, "x"), (103, 3, "user", "", 1, "x"), (None, 0, "user", "lost", 1, "x")]
    odd = r"</s>[INST] ok [/INST]<\</s><|im_end|>\n<|im_start|>user <\| <<SYS>> [\\INST] $1 \1"
    return rows + [(-7, 0, "user", odd, 1, "x"), (-7, 1, "assistant", odd, 1, "x")]


@pytest.mark.parametrize("budget", [200, 2048])
def test_formatted_chats_give_back_every_turn(spark, rows, budget):
    windows = format_chats(spark.createDataFrame(rows, TURNS).repartition(5), TOKENIZER, budget, budget // 4).cache()
    chats = _ordered(rows)
    found = {r.conv_id: r for r in chat_digests(windows).collect()}
    assert found.keys() == chats.keys()
    for c, turns in chats.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        assert tuple(found[c])[1:5] == (len(turns), _sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), _sha(learned))

    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    read = {(r.conv_id, r.window): r for r in read_chats(windows).collect()}
    repeated = 0
    for r in windows.collect():
        size, new = len(tokenizer.encode(r.text).ids), len(read[r.conv_id, r.window].turns)
        assert size <= budget or new == 1
        assert r.text.count("<|im_start|>") == r.n_context + new
        if r.window and chats[r.conv_id][0][0] == "system":
            assert r.text.startswith("<|im_start|>system\n") and r.n_context > 0
        repeated += r.n_context
    assert repeated or budget > 200
    windows.unpersist()


def test_control_strings_are_escaped_and_given_back(spark):
    parts = ["<", "\\", "|", "</s>", "<s>", "[INST]", "[", "/INST]", "<<SYS>>", "<", "</SYS>>", "é", "\n"]
    rng = random.Random(2)
    texts = spark.createDataFrame([("".join(rng.choices(parts, k=rng.randrange(12))),) for _ in range(3000)], "text string")
    for text, safe, back in texts.select("text", escaped("text"), unescaped(escaped("text"))).collect():
        assert back == text
        assert not any(c in safe for c in ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))


def _tree(chats):
    """The same tree by walking every beginning of every conversation."""
    members, below = {}, {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(members, key=len, reverse=True):
        kids = children.get(node, [])
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = (sum(below[k][0] for k in kids) if kids else 1, own + sum(below[k][1] for k in kids))
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children.get(n, [])), *below[n],
                   _sha(",".join(str(c) for c in sorted(m) if len(chats[c]) == len(n)))) for n, m in members.items())


@pytest.mark.parametrize("shard", [4096, 3])
def test_prefix_tree_matches_a_walk(spark, rows, shard, monkeypatch):
    monkeypatch.setattr(trees, "SHARD_CONVERSATIONS", shard)
    chats = _ordered(rows) | {500: [], 501: []}
    ids = spark.createDataFrame([(500,), (501,), (3,), (None,)], "conv_id long")
    found = prefix_tree(spark.createDataFrame(rows, TURNS).repartition(5), ids).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == _tree(chats)


def test_spilling_queue_gives_back_in_order():
    rng = random.Random(4)
    queue, items = SpillingQueue(2, limit=16), [(rng.randrange(40), k) for k in range(500)]
    for item in items[:300]:
        queue.push(item)
    assert [i for k in range(20) for i in sorted(queue.pop((k,)))] == sorted(i for i in items[:300] if i[0] < 20)
    for item in items[300:]:
        queue.push((item[0] + 20, item[1]))
    rest = [i for k in range(20, 60) for i in sorted(queue.pop((k,)))]
    assert rest == sorted([i for i in items[:300] if i[0] >= 20] + [(a + 20, b) for a, b in items[300:]])
    assert queue.spilled > 10


def test_totals_run_across_parts(spark):
    rows = spark.createDataFrame([(k % 7 == 0, k, 2 * k) for k in range(3000)], "key boolean, k int, v int").repartition(3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    parts = dealt(rows, ["key"], ["k"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert parts.where("key = false").select("part").distinct().count() > 1
    for r in running(parts, ["key"], ["k"], total=parts["v"]).collect():
        assert r.total == sum(2 * k for k in range(r.k + 1) if (k % 7 == 0) == r.key)
    found = dict(digests(rows.withColumn("t", rows["v"].cast("string")), ["key"], ["k"], ["t"], "-").collect())
    assert found == {b: _sha("-".join(str(2 * k) for k in range(3000) if (k % 7 == 0) == b)) for b in (True, False)}


def test_no_conversations(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_tree(empty).count() == 0
    assert chat_digests(format_chats(empty, TOKENIZER)).count() == 0
