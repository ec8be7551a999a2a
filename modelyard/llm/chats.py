"""Conversations as training texts: windows of whole turns within a token
budget, with the parts of the text that the loss counts."""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.scans import dealt, digests, running
from modelyard.llm.tokens import Encoder

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
# What chat templates use as control strings: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>.
_REST = r"\||/?s>|/?INST\]|</?SYS>>"


def escaped(text: Column) -> Column:
    """Put a backslash behind the first character of every control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_REST})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_REST})", "$1$2$3")


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> Encoder:
    return Encoder(tokenizer_file)


def _token_count(tokenizer_file: str):
    """Column function: the number of token ids of a text."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        lengths = [n - 1 for _, each in _encoder(tokenizer_file).encode(texts) for n in each.tolist()]
        return pa.array(lengths, pa.int64())

    return count


def format_chats(turns: DataFrame, tokenizer_file: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """Cut conversations (conv_id, turn, role, text) into training texts.

    Returns one row per window: conv_id; window, the number of tokens before its
    first new turn, by which windows are ordered; text; n_context, how many turns
    at its head an earlier window has already; and loss, the stretches of the text
    (first and last code point, from 1) that hold new turns of the assistant.

    A window starts with the conversation's system turn and the last turns, up to
    ``history`` tokens, of the window before. The loss leaves these out. New turns
    follow. Running sums of turn tokens choose the new turns: turns go by the
    stretch of equal length that they start in, and a long turn that crosses its
    end has a window of its own. Windows keep to ``budget`` tokens unless one new
    turn or the system turn alone is too long for that; no turn is ever cut.

    Turns follow ``turn``, nulls first, then role and a hash of the text. A null
    role or text counts as empty, a repeated row as another turn. Rows without a
    conv_id belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    marked = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.sha2(text.cast("binary"), 256).alias("hash"),
        F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), escaped(text), F.lit(END)).alias("piece"))
    order = ["turn", "role", "hash"]
    sized = dealt(marked.withColumn("size", _token_count(tokenizer_file)("piece")), ["conv_id"], order)
    placed = running(sized, ["conv_id"], order, position=F.lit(1), last=F.col("size")).drop("part", "turn", "hash")

    leads = (F.col("position") == 1) & (F.col("role") == "system") & (F.col("position_all") > 1)
    heads = placed.where(leads).select("conv_id", F.col("size").alias("head_size"), F.col("piece").alias("head"))
    rest = placed.where(~leads).join(heads.drop("head"), "conv_id", "left").fillna(0, ["head_size"])

    room = F.greatest(F.lit(budget - history) - F.col("head_size"), F.lit(budget // 4))
    long_turn, first = F.floor(room / 4), F.col("last") - F.col("size") - F.col("head_size")
    stretch = F.floor(first / (room - long_turn))
    crosses = (first + F.col("size") > (stretch + 1) * (room - long_turn)) & (F.col("size") > long_turn)
    rest = rest.select(
        "conv_id", "position", "role", "piece", first.alias("first"), (first + F.col("size")).alias("end"),
        (F.col("last_all") - F.col("head_size")).alias("end_all"), (2 * stretch + crosses.cast("int")).alias("stretch"))
    spans = rest.groupBy("conv_id", "stretch").agg(F.min("first").alias("window"), F.max("end").alias("next_window"))
    again = (F.col("next_window") - F.col("first") <= history) & (F.col("next_window") < F.col("end_all"))
    parts = rest.join(spans, ["conv_id", "stretch"]).select(
        "conv_id", "position", "role", "piece",
        F.explode(F.when(again, F.array("window", "next_window")).otherwise(F.array("window"))).alias("at"),
        (F.col("at") > F.col("window")).alias("seen"))
    whole = parts.groupBy("conv_id", F.col("at").alias("window")).agg(
        F.sort_array(F.collect_list(F.struct("position", "seen", "role", "piece"))).alias("parts"))
    return _assembled(whole.join(heads.drop("head_size"), "conv_id", "left"))


def _assembled(windows: DataFrame) -> DataFrame:
    """Join the pieces of each window and note where the loss counts."""
    def add(state: Column, part: Column) -> Column:
        end = state["end"] + F.length(part["piece"])
        learned = ~part["seen"] & (part["role"] == LEARNED_ROLE)
        span = F.struct((state["end"] + len(START) + len(LEARNED_ROLE) + 2).alias("first"),
                        (end - len(END)).alias("last"))
        return F.struct(end.alias("end"), F.when(learned, F.concat(state["loss"], F.array(span)))
                        .otherwise(state["loss"]).alias("loss"))

    head = F.coalesce("head", F.lit(""))
    begin = F.struct(F.length(head).alias("end"), F.expr("cast(array() as array<struct<first:int,last:int>>)").alias("loss"))
    repeated = F.size(F.filter("parts", lambda p: p["seen"])) + (F.col("head").isNotNull() & (F.col("window") > 0)).cast("int")
    return windows.select(
        "conv_id", "window", F.concat(head, F.array_join(F.col("parts")["piece"], "")).alias("text"),
        repeated.alias("n_context"), F.aggregate("parts", begin, add, lambda s: s["loss"]).alias("loss"))


def read_chats(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: (conv_id, window, text, turns, learned),
    the new turns as they were given (role, text) and the texts under the loss."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        return F.struct(F.url_decode(F.substring(role, len(START) + 1, 1 << 30)).alias("role"),
                        unescaped(F.substring(piece, F.length(role) + 2, F.length(piece))).alias("text"))

    pieces = F.split("text", END.replace("|", r"\|"))
    new = F.slice(pieces, F.col("n_context") + 1, F.size(pieces) - F.col("n_context") - 1)
    return windows.select(
        "conv_id", "window", "text", F.transform(new, turn).alias("turns"),
        F.transform("loss", lambda s: unescaped(F.substring("text", s["first"], s["last"] - s["first"] + 1))).alias("learned"))


def chat_digests(windows: DataFrame) -> DataFrame:
    """One row per conversation, read back from its windows: how many turns it
    has, a digest of them (role and text, each with a line end), length and digest
    of the text under the loss, and the length of all its windows."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    found = read_chats(windows).select(
        "conv_id", "window", F.size("turns").alias("n"), F.length("text").cast("long").alias("chars"),
        said.alias("turns_sha256"), F.array_join("learned", "").alias("loss_sha256"))
    sums = found.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum(F.length("loss_sha256").cast("long")).alias("loss_chars"),
        F.sum("chars").alias("formatted_chars"))
    return digests(found, ["conv_id"], ["window"], ["turns_sha256", "loss_sha256"]).join(sums, "conv_id").select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
