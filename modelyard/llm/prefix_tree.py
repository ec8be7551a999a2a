"""What conversations share: one node for every distinct beginning, with totals
over all that follows it."""

from __future__ import annotations

import heapq
import secrets
import struct
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from modelyard.llm.scans import dealt, digests, running
from modelyard.llm.shared import stored

SHARD_CONVERSATIONS = 4096
NODE, PARENT = ["depth", "k1", "k2"], ["up_depth", "up1", "up2"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]


class SpillingQueue:
    """A priority queue of tuples of ``width`` integers that writes itself to an
    unnamed temporary file, as a sorted run, whenever it holds ``limit`` tuples."""

    def __init__(self, width: int, limit: int = 1 << 18):
        self.entry, self.limit = struct.Struct(f"<{width}q"), limit
        self.heap: list[tuple[int, ...]] = []
        self.runs: list[tuple[tuple[int, ...], int, Iterator[tuple[int, ...]]]] = []
        self.spilled = 0

    def push(self, item: tuple[int, ...]) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) >= self.limit:
            self._spill()

    def _spill(self) -> None:
        file = tempfile.TemporaryFile()
        file.writelines(self.entry.pack(*item) for item in sorted(self.heap))
        file.seek(0)
        self.heap.clear()
        self.spilled += 1
        run = (self.entry.unpack(raw) for raw in iter(lambda: file.read(self.entry.size), b""))
        heapq.heappush(self.runs, (next(run), self.spilled, run))

    def pop(self, address: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        """Take out all tuples that begin with ``address``, which is not above
        the least one left."""
        n = len(address)
        while self.heap and self.heap[0][:n] == address:
            yield heapq.heappop(self.heap)
        while self.runs and self.runs[0][0][:n] == address:
            item, number, run = self.runs[0]
            yield item
            following = next(run, None)
            if following is None:
                heapq.heappop(self.runs)
            else:
                heapq.heapreplace(self.runs, (following, number, run))


def _pass_up(nodes: DataFrame) -> DataFrame:
    """Add each node's subtree to its totals, which hold what came from outside.

    Nodes of a shard meet in one partition, deepest first. Each takes what its
    children sent, which arrives in the order of the nodes, and sends its own totals
    to its parent unless it is the top of its shard.
    """
    columns = [*NODE, *PARENT, "is_top", "own_saved", *TOTALS]
    schema = nodes.schema
    out = to_arrow_schema(schema)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(5)
        for batch in batches:
            totals: list[list[int]] = [[], [], []]
            for depth, k1, k2, up_depth, up1, up2, is_top, saved, children, leaves, below in zip(
                    *[batch[c].to_pylist() for c in columns]):
                for message in queue.pop((-depth, k1, k2)):
                    children, leaves, below = children + 1, leaves + message[3], below + message[4]
                leaves, below = leaves if children else 1, below + saved
                if not is_top:
                    queue.push((-up_depth, up1, up2, leaves, below))
                for column, value in zip(totals, (children, leaves, below)):
                    column.append(value)
            found = dict(zip(TOTALS, totals))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[f.name], f.type) if f.name in found else batch[f.name] for f in out], schema=out)

    by = [F.col("depth").desc(), "k1", "k2"]
    return nodes.repartition("s0", "s1", "s2").sortWithinPartitions(*by).mapInArrow(work, schema)


def _steps(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """(conv_id, node, parent, chars) for every beginning of every conversation.

    A node's key combines 64-bit hashes of its turns' SHA-256 digests and places,
    twice, under seeds drawn anew for every run, so no texts can be made to clash.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.concat(F.sha2(role.cast("binary"), 256), F.sha2(text.cast("binary"), 256))
    order = ["turn", "role", "said"]
    rows = dealt(turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), said.alias("said"), F.length(text).cast("long").alias("chars")), ["conv_id"], order)
    placed = stored(running(rows, ["conv_id"], order, depth=F.lit(1)).drop("depth_all"), "placed")
    seeds = [secrets.randbits(62) for _ in range(2)]
    wide = [F.xxhash64(F.lit(seed), "depth", "said").cast("decimal(20,0)") for seed in seeds]
    keyed = running(placed, ["conv_id"], order, sum1=wide[0], sum2=wide[1])

    def low(total: Column) -> Column:
        return F.pmod(total, F.lit(1 << 62).cast("decimal(20,0)")).cast("long")

    steps = keyed.select("conv_id", "depth", low(F.col("sum1")).alias("k1"), low(F.col("sum2")).alias("k2"),
                         (F.col("depth") - 1).alias("up_depth"), low(F.col("sum1") - wide[0]).alias("up1"),
                         low(F.col("sum2") - wide[1]).alias("up2"), "chars")
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = ids.where("conv_id is not null").select("conv_id").union(turns.where("conv_id is not null").select("conv_id")).distinct()
    return stored(steps.union(roots.select("conv_id", zero, zero, zero, none, none, none, zero)), "steps")


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The tree of all beginnings of the conversations (conv_id, turn, role, text).

    A node stands for a distinct sequence of first turns, the root for the empty
    one; its members are the conversations that begin so. ``ids`` may name
    conversations (conv_id) without any turn, which belong to the root alone.

    Returns per node: conv_id, its smallest member, which with depth names the
    node; depth; parent_conv_id (null for the root); n_convs, its members;
    n_children; n_leaves, the childless nodes at or below it; saved_tokens, the code
    points that need no second reading when each text at or below it is kept once;
    ends_sha256, a digest of the ids that end here, ascending, joined by commas.

    Turns follow ``turn``, nulls first, then role and a hash of the text. A null
    role or text counts as empty, a repeated row as another turn. Rows without a
    conv_id are left out. Without any conversation there is no node.

    Totals pass from the deepest nodes up, first within shards, the subtrees of at
    most SHARD_CONVERSATIONS members, then among what lies above them, in shards of
    as many shards, up to the root. Nodes with one member need no passing.
    """
    steps = _steps(turns, ids if ids is not None else turns.select("conv_id").limit(0))
    ends = steps.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("node")).select("conv_id", "node.*")
    blocks = dealt(ends, NODE, ["conv_id"]).groupBy("part", *NODE).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ends_sha256"))
    ended = digests(blocks, NODE, ["part"], ["ends_sha256"], ",")
    nodes = stored(steps.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("chars").alias("chars"),
        *[F.min(c).alias(c) for c in PARENT]).join(ended, NODE, "left"), "nodes")

    single = F.col("n_convs") == 1
    one = F.lit(1).cast("long")
    done = [nodes.where(single).select(*NODE, F.col("ends_sha256").isNull().cast("long").alias("n_children"),
                                       one.alias("n_leaves"), (one * 0).alias("saved_tokens"))]
    sent = nodes.where(single).select(*PARENT, one.alias("n_leaves"), (one * 0).alias("saved_tokens"))
    most = nodes.agg(F.max("n_convs")).first()[0] or 0
    least, bound = 1, SHARD_CONVERSATIONS
    while least < most:
        level = nodes.where((F.col("n_convs") > least) & (F.col("n_convs") <= bound))
        work = stored(_pass_up(_with_mail(_in_shards(level, nodes, steps, bound, most), sent)), "totals")
        done.append(work.select(*NODE, *TOTALS))
        sent = sent.union(work.where("is_top").select(*PARENT, "n_leaves", "saved_tokens"))
        least, bound = bound, bound * SHARD_CONVERSATIONS
    totals = done[0]
    for more in done[1:]:
        totals = totals.union(more)
    parents = nodes.select(*[F.col(a).alias(b) for a, b in zip(NODE, PARENT)], F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(totals, NODE).join(parents, PARENT, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS,
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def _in_shards(level: DataFrame, nodes: DataFrame, steps: DataFrame, bound: int, most: int) -> DataFrame:
    """Add to each node of a level the top of its shard (s0, s1, s2): the first
    node on its path with at most ``bound`` members."""
    if most <= bound:
        return level.withColumns({s: F.lit(0).cast("long") for s in ("s0", "s1", "s2")})
    above = nodes.where(F.col("n_convs") > bound).select(*NODE)
    tops = steps.join(above, NODE, "left_anti").groupBy("conv_id").agg(F.min(F.struct(*NODE)).alias("top"))
    return level.join(tops, "conv_id").withColumns({s: F.col("top")[c] for c, s in zip(NODE, ("s0", "s1", "s2"))})


def _with_mail(level: DataFrame, sent: DataFrame) -> DataFrame:
    """Add to each node what children outside its level sent to it."""
    mail = sent.groupBy(*PARENT).agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                                     F.sum("saved_tokens").alias("saved_tokens"))
    mail = mail.select(*[F.col(a).alias(b) for a, b in zip(PARENT, NODE)], *TOTALS)
    is_top = (F.col("depth") == F.col("s0")) & (F.col("k1") == F.col("s1")) & (F.col("k2") == F.col("s2"))
    return level.join(mail, NODE, "left").fillna(0, TOTALS).select(
        *NODE, *PARENT, "s0", "s1", "s2", is_top.alias("is_top"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("own_saved"), *TOTALS)
