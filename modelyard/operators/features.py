"""Feature engineering operators: windows, calendar parts, joins, fills,
indicator encoding, quantile flags and standardisation.

Each fitted step is split into a *fit* that computes a small, bounded piece of
state (a median, a vocabulary, means and scales) and an *apply* that is a
single narrow projection, so the expensive part of the plan stays one lazy,
fully pipelined scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelyard.functions.columns import utc_wall_clock
from modelyard.functions.joins import left_join
from modelyard.functions.stats import exact_quantiles
from modelyard.sources.tables import nan_to_null


# ---------------------------------------------------------------- windows

def trailing_window(df: DataFrame, col: str, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Rows with ``col >= as_of - days``; inclusive, with no upper bound.

    The bound is a literal, so it reaches the parquet scan as a pushed filter.
    """
    start = as_of - dt.timedelta(days=days)
    return df.where(F.col(col) >= F.lit(start))


def parse_timestamps(df: DataFrame, col: str, fmt: str | None = None) -> DataFrame:
    """Text to timestamp; malformed text raises under ANSI mode."""
    if isinstance(df.schema[col].dataType, T.StringType):
        parsed = F.to_timestamp(F.col(col), fmt) if fmt else F.to_timestamp(F.col(col))
        return df.withColumn(col, parsed)
    return df


def calendar_features(df: DataFrame, col: str) -> DataFrame:
    """``day_of_week`` with Monday = 0 and ``month`` 1..12 of the UTC date."""
    utc = utc_wall_clock(col)
    return df.withColumns({
        "day_of_week": F.weekday(utc).cast("int"),
        "month": F.month(utc).cast("int"),
    })


# ---------------------------------------------------------------- joins

def enrich(fact: DataFrame, dims: list[tuple[DataFrame, str]]) -> DataFrame:
    """Left-join the fact table to each (dimension, key) in turn.

    A dimension key that repeats multiplies rows, as a plain left join does;
    NULL keys match nothing. Small dimensions are broadcast after a size check.
    """
    out = fact
    for dim, key in dims:
        clash = [c for c in dim.columns if c != key and c in out.columns]
        if clash:
            raise ValueError(f"dimension columns {clash} clash with the fact table")
        out = left_join(out, dim, key)
    return out


# ---------------------------------------------------------------- fills

def is_missing(col: str) -> Column:
    c = F.col(col)
    return c.isNull() | F.isnan(c)


def fill_values(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULL (and NaN for doubles) by constants, one projection."""
    out = {}
    for c, v in values.items():
        dtype = df.schema[c].dataType
        col = F.col(c)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            out[c] = F.when(is_missing(c), F.lit(v).cast(dtype)).otherwise(col)
        else:
            out[c] = F.coalesce(col, F.lit(v).cast(dtype))
    return df.withColumns(out)


def fit_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact medians, NULL and NaN ignored."""
    q = exact_quantiles(df, [(c, 0.5) for c in cols])
    return {c: q[(c, 0.5)] for c in cols}


def fit_means(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    row = df.agg(*[F.avg(nan_to_null(c)).alias(c) for c in cols]).first()
    return {c: (None if row[c] is None else float(row[c])) for c in cols}


def apply_fill(df: DataFrame, stats: dict[str, float | None]) -> DataFrame:
    return fill_values(df, {c: v for c, v in stats.items() if v is not None})


# ---------------------------------------------------------------- indicators

@dataclass
class IndicatorVocabulary:
    """Fitted state of the indicator encoding.

    ``frame`` holds every (column, value) of the vocabulary and is what gets
    stored for reuse; it can be large (free-text columns), so it stays a
    DataFrame. Only each column's first value and vocabulary size, a bounded
    summary, are brought to the driver.
    """

    columns: list[str]
    first: dict[str, str | None]
    sizes: dict[str, int]
    frame: DataFrame

    def size(self) -> int:
        return sum(self.sizes.values())

    def n_indicators(self) -> int:
        """Indicator columns the wide form would have: vocabulary size minus one per column."""
        return self.size() - len(self.columns)


def fit_indicators(df: DataFrame, cols: list[str]) -> IndicatorVocabulary:
    """Vocabulary of each column: its distinct non-NULL values, sorted by code point.

    ``unpivot`` + ``distinct`` is one shuffle with map-side de-duplication;
    Spark compares strings by bytes, which is code-point order.
    """
    frame = (df.select(*[F.col(c).cast("string") for c in cols])
             .unpivot([], cols, "column", "value")
             .where(F.col("value").isNotNull()).distinct())
    summary = {r["column"]: r for r in
               frame.groupBy("column").agg(F.min("value").alias("first"),
                                           F.count(F.lit(1)).alias("n")).collect()}
    first = {c: (summary[c]["first"] if c in summary else None) for c in cols}
    sizes = {c: (int(summary[c]["n"]) if c in summary else 0) for c in cols}
    return IndicatorVocabulary(cols, first, sizes, frame)


_ENTRY = "array<struct<key:string,value:int>>"


def _entry(c: str, member: Column) -> Column:
    col = F.col(c).cast("string")
    return (F.when(member, F.array(F.struct(F.concat(F.lit(c + "_"), col).alias("key"),
                                            F.lit(1).alias("value"))))
            .otherwise(F.array().cast(_ENTRY)))


def apply_indicators(df: DataFrame, vocab: IndicatorVocabulary, out: str = "indicators",
                     fitted_on_same_rows: bool = False) -> DataFrame:
    """Add ``out`` = map '<column>_<value>' -> 1 for each vocabulary value that
    is not its column's first; NULL, the first value and unseen values give no
    entry.

    On the rows the vocabulary was fitted on, every non-NULL value is known, so
    membership is "not the first value": a constant-time projection. On new
    rows, membership comes from a left join to the stored vocabulary
    (broadcast only after a size check).
    """
    if fitted_on_same_rows:
        entries = [_entry(c, F.col(c).isNotNull() & (F.col(c).cast("string") != F.lit(vocab.first[c])))
                   for c in vocab.columns if vocab.sizes.get(c, 0) > 1]
        cur = df
    else:
        cur = df
        entries = []
        for c in vocab.columns:
            known = (vocab.frame.where(F.col("column") == c)
                     .where(F.col("value") != F.lit(vocab.first[c]))
                     .select(F.col("value").alias(f"__v_{c}"), F.lit(True).alias(f"__k_{c}")))
            cur = left_join(cur.withColumn(f"__v_{c}", F.col(c).cast("string")), known, f"__v_{c}")
            entries.append(_entry(c, F.coalesce(F.col(f"__k_{c}"), F.lit(False))))
        drop = [f"__v_{c}" for c in vocab.columns] + [f"__k_{c}" for c in vocab.columns]
        if not entries:
            return cur.drop(*drop).withColumn(out, F.create_map().cast("map<string,int>"))
        return cur.withColumn(out, F.map_from_entries(F.concat(*entries))).drop(*drop)
    if not entries:
        return cur.withColumn(out, F.create_map().cast("map<string,int>"))
    return cur.withColumn(out, F.map_from_entries(F.concat(*entries)))


# ---------------------------------------------------------------- quantile flag

def quantile_flag(col: str, threshold: float | None) -> Column:
    """1 when the value is strictly above the threshold; NULL and NaN give 0."""
    if threshold is None:
        return F.lit(0)
    c = F.col(col)
    return F.when(c.isNotNull() & ~F.isnan(c) & (c > F.lit(threshold)), 1).otherwise(0)


# ---------------------------------------------------------------- standardise

@dataclass
class ScalerStats:
    mean: dict[str, float | None]
    scale: dict[str, float]

    def to_rows(self) -> list[tuple[str, float | None, float]]:
        return [(c, self.mean[c], self.scale[c]) for c in self.mean]


def fit_standardize(df: DataFrame, cols: list[str]) -> ScalerStats:
    """Mean and population deviation of each column; deviation 0 gives scale 1."""
    aggs = []
    for c in cols:
        aggs += [F.avg(nan_to_null(c)).alias(f"m_{c}"), F.stddev_pop(nan_to_null(c)).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    mean, scale = {}, {}
    for c in cols:
        mean[c] = None if row[f"m_{c}"] is None else float(row[f"m_{c}"])
        s = row[f"s_{c}"]
        scale[c] = 1.0 if (s is None or s == 0.0) else float(s)
    return ScalerStats(mean, scale)


def apply_standardize(df: DataFrame, stats: ScalerStats) -> DataFrame:
    return df.withColumns({
        c: (F.col(c) - F.lit(stats.mean[c])) / F.lit(stats.scale[c])
        for c in stats.mean if stats.mean[c] is not None
    })


# ---------------------------------------------------------------- sample transforms

def scale_unit(col: str) -> Column:
    """Each element of a float array divided by 255, without clipping."""
    return F.transform(F.col(col), lambda x: (x / F.lit(255.0)).cast("float"))


def map_samples(df: DataFrame, fn, schema: str | None = None) -> DataFrame:
    """Apply a caller's transform to every sample.

    ``fn`` is either a function from a Column to a Column (applied to the
    ``features`` array inside the JVM) or, with ``schema``, a function from a
    pandas DataFrame to a pandas DataFrame run on Arrow batches.
    """
    if schema is None:
        return df.withColumn("features", fn(F.col("features")))

    def run(batches):
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def assemble(df: DataFrame, label: str, features: list[str] | None = None, key: list[str] = ()) -> DataFrame:
    """Ordered features as one ``array<float>`` column beside the label (and
    key); features default to every column but the label and key."""
    feats = features or [c for c in df.columns if c != label and c not in key]
    return df.select(*key, F.array(*[F.col(c).cast("float") for c in feats]).alias("features"),
                     F.col(label).alias("label"))


def save_vocabulary(vocab: IndicatorVocabulary, uri: str) -> None:
    """Store the fitted vocabularies (column, value) for reuse on new rows."""
    vocab.frame.write.mode("overwrite").partitionBy("column").parquet(uri)


def load_vocabulary(spark: SparkSession, uri: str, cols: list[str]) -> IndicatorVocabulary:
    """Reload stored vocabularies; only each column's first value and size reach the driver."""
    frame = spark.read.parquet(uri).select("column", "value")
    summary = {r["column"]: r for r in frame.groupBy("column").agg(F.min("value").alias("first"),
                                                                  F.count(F.lit(1)).alias("n")).collect()}
    return IndicatorVocabulary(cols, {c: (summary[c]["first"] if c in summary else None) for c in cols},
                               {c: (int(summary[c]["n"]) if c in summary else 0) for c in cols}, frame)
