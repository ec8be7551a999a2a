"""Reproducible splits with exact sizes, and mini-batch assignment.

``randomSplit`` and ``sampleBy`` give approximate sizes and depend on the
partitioning. Here rows follow a seeded hash of their key instead. A split
needs no ranking: the exact hash at which each quota is full is found first,
and every row then compares its own hash with it. Only rows that share the very
hash at which a quota ends, such as copies of one row, are counted out.

Mini-batches do need ranks. Ranking the whole table with one window would run in
one task, so ranks are counted within ranges of the hash and offset by the
number of rows in the ranges below. The number of ranges grows with the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelyard.functions.stats import values_at_ranks

ROWS_PER_BUCKET = 1_000_000
COPY_CHUNK = 10_000


def hash_key(seed: int, cols: list[str | Column]) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def _bucket_bits(n: int) -> int:
    return max(0, math.ceil(math.log2(max(1, n) / ROWS_PER_BUCKET))) if n > ROWS_PER_BUCKET else 0


def rank_within(df: DataFrame, by: list[str], h: Column, tiebreak: list[Column], n_rows: int) -> DataFrame:
    """Add ``_rank`` (1-based, per ``by`` group) ordered by (h, *tiebreak)."""
    bits = _bucket_bits(n_rows)
    bucket = F.shiftright(h, 64 - bits) if bits > 0 else F.lit(0).cast("bigint")
    d = df.withColumns({"_h": h, "_bucket": bucket})
    counts = d.groupBy(*by, "_bucket").agg(F.count("*").alias("_n"))
    ow = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bucket", F.coalesce(F.sum("_n").over(ow), F.lit(0)).alias("_offset"))
    lw = Window.partitionBy(*by, "_bucket").orderBy("_h", *tiebreak)
    return d.join(offsets, [*by, "_bucket"]).withColumn("_rank", F.col("_offset") + F.row_number().over(lw)).drop(
        "_h", "_bucket", "_offset")


def expand_copies(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times. Rows with huge counts are first cut
    into chunks that are spread over tasks, so no task emits a hot group alone."""
    cols = [c for c in df.columns if c != count_col]
    small = df.where(F.col(count_col) <= COPY_CHUNK)
    small = small.select(*cols, F.lit(0).cast("bigint").alias("_k"),
                         F.posexplode(F.array_repeat(F.lit(0), F.col(count_col).cast("int"))).alias("_p", "_c"))
    big = df.where(F.col(count_col) > COPY_CHUNK)
    chunks = big.select(*cols, F.col(count_col), F.explode(
        F.sequence(F.lit(0).cast("bigint"), ((F.col(count_col) - 1) / COPY_CHUNK).cast("bigint"))).alias("_k"))
    chunks = chunks.repartition(F.col("_k"), *[F.col(c) for c in cols if _hashable(df, c)])
    size = F.least(F.lit(COPY_CHUNK).cast("bigint"), F.col(count_col) - F.col("_k") * COPY_CHUNK)
    big = chunks.select(*cols, "_k", F.posexplode(F.array_repeat(F.lit(0), size.cast("int"))).alias("_p", "_c"))
    return small.unionByName(big).drop("_c", "_k", "_p")


def _hashable(df: DataFrame, c: str) -> bool:
    return not isinstance(df.schema[c].dataType, T.MapType)


def _map_cols(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]


def collapse_copies(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Identical rows become one row with ``_copies``. Map columns are carried
    as sorted entry arrays (maps cannot be grouped) and returned by name."""
    maps = _map_cols(df)
    d = df.withColumns({m: F.array_sort(F.map_entries(F.col(m))) for m in maps})
    return d.groupBy(*d.columns).agg(F.count(F.lit(1)).alias("_copies")), maps


def restore_maps(df: DataFrame, maps: list[str]) -> DataFrame:
    return df.withColumns({m: F.map_from_entries(F.col(m)) for m in maps})


# ----------------------------------------------------------------- quotas

def stratified_quotas(class_counts: dict, test_size: float) -> dict:
    """Test rows per class: test holds ceil(test_size * n); train holds the
    rest, shared by floor of n_train * n_c / n plus one leftover row each to the
    largest fractional parts (ties to the smaller class value)."""
    n = sum(class_counts.values())
    small = [c for c, k in class_counts.items() if k < 2]
    if small:
        raise ValueError(f"classes {small} have fewer than two rows; a stratified split needs two")
    n_test = math.ceil(test_size * n)
    n_train = n - n_test
    if n_train <= 0 or n_test <= 0:
        raise ValueError("test_size leaves an empty train or test set")
    exact = {c: n_train * k / n for c, k in class_counts.items()}
    train = {c: math.floor(v) for c, v in exact.items()}
    left = n_train - sum(train.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - train[c]), c))[:left]:
        train[c] += 1
    return {c: class_counts[c] - train[c] for c in class_counts}


def split_by_hash(df: DataFrame, h: Column, group: Column, sizes: dict[object, list[tuple[str, int]]],
                  counts: dict[object, int], rest: str) -> DataFrame:
    """Add ``split``: within each group, in the order of the hash ``h``, the first
    rows get the first name of ``sizes`` until it has its number, and so on; what
    is left is ``rest``. ``counts`` are the rows of each group."""
    d = df.withColumns({"_h": h, "_group": group})
    cuts, last = [], {}
    for g, parts in sizes.items():
        for name, n in parts:
            last[g] = last.get(g, 0) + n
            if n:
                cuts.append((g, name, last[g] - n, last[g]))
    found = values_at_ranks(d.select("_h", "_group"), [
        (F.when(F.col("_group") == F.lit(g), F.col("_h")), end - 1, counts[g]) for g, _, _, end in cuts])

    split, shared, before = F.lit(rest), F.lit(False), F.lit(0)
    for (g, name, _, end), at in reversed(list(zip(cuts, found))):
        mine, here = F.col("_group") == F.lit(g), F.col("_h") == F.lit(at.value)
        split = F.when(mine & (F.col("_h") <= F.lit(at.value)), name).otherwise(split)
        if at.before + at.same > end:
            shared, before = shared | (mine & here), F.when(mine & here, at.before).otherwise(before)
    whole = d.where(~shared).withColumn("split", split).drop("_h", "_group")
    if all(at.before + at.same == end for (*_, end), at in zip(cuts, found)):
        return whole

    grouped, maps = collapse_copies(d.where(shared))
    alike = Window.partitionBy("_group", "_h").orderBy(*[c for c in grouped.columns if c != "_copies"])
    first = before + F.sum("_copies").over(alike) - F.col("_copies")
    named = [(g, name, start, end) for g, name, start, end in cuts] + [(g, rest, last[g], counts[g]) for g in sizes]
    parts = F.array(*[F.struct(F.lit(name).alias("split"), F.when(F.col("_group") == F.lit(g), F.greatest(
        F.lit(0), F.least(F.col("_first") + F.col("_copies"), F.lit(end)) - F.greatest("_first", F.lit(start))))
        .otherwise(0).alias("_n")) for g, name, start, end in named])
    counted = grouped.withColumn("_first", first).select(
        *[c for c in grouped.columns if c not in ("_copies", "_h", "_group")], F.inline(parts))
    return whole.unionByName(restore_maps(expand_copies(counted.where("_n > 0"), "_n"), maps))


def stratified_split(df: DataFrame, label: str, key: list[str], test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' / 'test') with exact per-class quotas.

    Membership depends only on the seed and the key columns, never on the
    partitioning or the row order. Rows with a NULL label are dropped.
    """
    d = df.where(F.col(label).isNotNull())
    counts = {r[0]: int(r[1]) for r in d.groupBy(label).count().collect()}
    quotas = {c: [("test", n)] for c, n in stratified_quotas(counts, test_size).items()}
    return split_by_hash(d, hash_key(seed, key), F.col(label), quotas, counts, "train")


def three_way_split(df: DataFrame, key: list[str], val_ratio: float = 0.2, test_ratio: float = 0.1,
                    seed: int = 42) -> DataFrame:
    """Add ``split``: floor(val_ratio n) 'val' rows, floor(test_ratio n) 'test'
    rows and the rest 'train', in the order of a seeded hash of the key."""
    n = df.count()
    sizes = [("val", math.floor(val_ratio * n)), ("test", math.floor(test_ratio * n))]
    return split_by_hash(df, hash_key(seed, key), F.lit(0), {0: sizes}, {0: n}, "train")


def assign_batches(df: DataFrame, key: list[str], batch_size: int = 32, epochs: list[int] = (0,),
                   seed: int = 42) -> DataFrame:
    """One row per (row, epoch) with ``batch`` = (rank - 1) div batch_size,
    ranked by a hash of (seed, epoch, key): a fresh order every epoch, and a
    short last batch kept."""
    n = df.count()
    d = df.withColumn("epoch", F.explode(F.array(*[F.lit(int(e)) for e in epochs])))
    ranked = rank_within(d, ["epoch"], F.xxhash64(F.lit(int(seed)), F.col("epoch"), *[F.col(k) for k in key]),
                         [F.col(k) for k in key], n)
    return ranked.withColumn("batch", F.floor((F.col("_rank") - 1) / F.lit(batch_size)).cast("bigint")).drop("_rank")
