"""Metric time series: selection, relabelling, instant vectors, counter
rates, aggregation, binary matching and alert state.

Samples are rows ``(metric, labels map, ts, value)``. A *series* is a metric
with its whole label map; it is keyed by the label entries sorted by name,
because maps cannot be grouped or joined on.

Range functions are evaluated on a grid ``t_k = start + k * step``. Instead of
a range join between grid and samples, each sample is exploded onto the grid
steps whose look-back window contains it (at most ``window / step + 1`` of
them) and grouped by (series, t).

Counter windows are summed up, not collected: a pass along each series first
notes how much of the counter its resets have hidden so far, after which a
window's first and last sample say how much it grew. That needs each sample in
one shuffle only once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.columns import json_string_map, label_key, label_value

MICROS = 1_000_000
COUNTER_SUFFIXES = ("_total", "_sum", "_count")


@dataclass(frozen=True)
class Grid:
    """Evaluation steps ``start + k * step`` for k = 0..n_steps, and the look-back window."""

    start: dt.datetime
    n_steps: int
    step_s: int = 15
    window_s: int = 300

    @property
    def start_us(self) -> int:
        return int(self.start.timestamp()) * MICROS + self.start.microsecond

    def t_of(self, k: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start_us) + k * F.lit(self.step_s * MICROS))


def parse_samples(raw: DataFrame) -> DataFrame:
    """Stored samples with the label JSON parsed into a map and a series key."""
    labels = json_string_map("labels")
    return raw.select("metric", labels.alias("labels"), label_key(labels).alias("lkey"), "ts", "value",
                      *(["ingested_at"] if "ingested_at" in raw.columns else []))


# ------------------------------------------------------------------ selection

@dataclass(frozen=True)
class Matcher:
    """A label matcher: ``=``, ``!=``, ``=~`` (fully anchored regex) or ``!~``."""

    label: str
    op: str
    value: str

    def column(self, labels: str = "labels") -> Column:
        v = label_value(labels, self.label)
        if self.op == "=":
            return v == F.lit(self.value)
        if self.op == "!=":
            return v != F.lit(self.value)
        anchored = v.rlike(rf"\A(?:{self.value})\z")
        if self.op == "=~":
            return anchored
        if self.op == "!~":
            return ~anchored
        raise ValueError(f"unknown matcher operator {self.op!r}")


@dataclass(frozen=True)
class Selector:
    metric: str
    matchers: tuple[Matcher, ...] = ()

    def column(self) -> Column:
        cond = F.col("metric") == F.lit(self.metric)
        for m in self.matchers:
            cond = cond & m.column()
        return cond


def select_series(samples: DataFrame, selector: Selector) -> DataFrame:
    return samples.where(selector.column())


# ------------------------------------------------------------------ relabelling

@dataclass(frozen=True)
class RelabelRule:
    """One relabelling rule: ``keep``, ``drop``, ``replace``, ``labelmap``,
    ``labeldrop`` or ``labelkeep``. Source values are joined by ``separator``
    and the regex is fully anchored, as scrape configurations define them."""

    action: str = "replace"
    source_labels: tuple[str, ...] = ()
    regex: str = "(.*)"
    target_label: str | None = None
    replacement: str = "$1"
    separator: str = ";"


def _java_replacement(r: str) -> str:
    # ${1} and $1 are both group references in Java's replacement syntax
    return r.replace("${", "$").replace("}", "") if "${" in r else r


def relabel(df: DataFrame, rules: list[RelabelRule], labels: str = "labels") -> DataFrame:
    """Apply rules in order to a label-map column; ``keep``/``drop`` remove rows."""
    out = df
    for r in rules:
        anchored = rf"\A(?:{r.regex})\z"
        src = F.concat_ws(r.separator, *[label_value(labels, s) for s in r.source_labels]) \
            if r.source_labels else F.lit("")
        if r.action == "keep":
            out = out.where(src.rlike(anchored))
        elif r.action == "drop":
            out = out.where(~src.rlike(anchored))
        elif r.action == "replace":
            if not r.target_label:
                raise ValueError("replace needs a target_label")
            new = F.regexp_replace(src, anchored, _java_replacement(r.replacement))
            updated = F.when(new == F.lit(""), F.map_filter(F.col(labels), lambda k, v: k != F.lit(r.target_label))) \
                .otherwise(F.map_concat(F.map_filter(F.col(labels), lambda k, v: k != F.lit(r.target_label)),
                                        F.create_map(F.lit(r.target_label), new)))
            out = out.withColumn(labels, F.when(src.rlike(anchored), updated).otherwise(F.col(labels)))
        elif r.action == "labelmap":
            mapped = F.map_from_entries(F.transform(
                F.filter(F.map_entries(F.col(labels)), lambda e: e["key"].rlike(anchored)),
                lambda e: F.struct(F.regexp_replace(e["key"], anchored, _java_replacement(r.replacement))
                                   .alias("key"), e["value"].alias("value"))))
            out = out.withColumn(labels, F.map_concat(
                F.map_filter(F.col(labels), lambda k, v: ~F.array_contains(F.map_keys(mapped), k)), mapped))
        elif r.action == "labeldrop":
            out = out.withColumn(labels, F.map_filter(F.col(labels), lambda k, v: ~k.rlike(anchored)))
        elif r.action == "labelkeep":
            out = out.withColumn(labels, F.map_filter(F.col(labels), lambda k, v: k.rlike(anchored)))
        else:
            raise ValueError(f"unknown relabel action {r.action!r}")
    return out


# ------------------------------------------------------------------ grid windows

def _floor_div(x: Column, s: int) -> Column:
    return ((x - F.pmod(x, F.lit(s))) / F.lit(s)).cast("bigint")


def within_reach(samples: DataFrame, grid: Grid) -> DataFrame:
    """The samples that any step sees, a filter that reaches the scan."""
    first_us = grid.start_us - grid.window_s * MICROS
    last_us = grid.start_us + grid.n_steps * grid.step_s * MICROS
    return samples.where(F.col("ts").between(F.timestamp_micros(F.lit(first_us)), F.timestamp_micros(F.lit(last_us))))


def on_grid(samples: DataFrame, grid: Grid) -> DataFrame:
    """Each sample repeated for every grid step t with ts in [t - window, t]."""
    samples = within_reach(samples, grid)
    rel = F.unix_micros(F.col("ts")) - F.lit(grid.start_us)
    step = grid.step_s * MICROS
    k_lo = F.greatest(-_floor_div(-rel, step), F.lit(0).cast("bigint"))
    k_hi = F.least(_floor_div(rel + F.lit(grid.window_s * MICROS), step), F.lit(grid.n_steps).cast("bigint"))
    ks = F.when(k_lo <= k_hi, F.sequence(k_lo, k_hi)).otherwise(F.array().cast("array<bigint>"))
    rest = [c for c in samples.columns if c not in ("labels", "ingested_at")]
    return samples.select(*rest, F.explode(ks).alias("k"))


def instant(samples: DataFrame, grid: Grid) -> DataFrame:
    """Latest sample of each series at each step within the look-back; gaps stay gaps."""
    g = on_grid(samples, grid).groupBy("metric", "lkey", "k").agg(
        F.max_by("value", "ts").alias("value"), F.max("ts").alias("sample_ts"))
    return g.select("metric", F.map_from_entries("lkey").alias("labels"), "lkey", grid.t_of(F.col("k")).alias("t"),
                    "value", "sample_ts")


WINDOW_SCHEMA = ("metric string, lkey array<struct<key:string,value:string>>, t_us long, n long, first_us long, "
                 "first_value double, last_us long, last_value double, resets double, prev_us long, prev_value double")


def windows(samples: DataFrame, grid: Grid) -> DataFrame:
    """What rates need of each series's distinct samples in every step's window:
    their number n, the first, the last and, where it exists, the one before the
    last, and the sum of the values that were reset within it."""
    series = ["metric", "lkey"]
    along = Window.partitionBy(*series).orderBy("us")
    counted = (within_reach(samples, grid).withColumn("us", F.unix_micros("ts")).repartition(*series)
               .dropDuplicates([*series, "us", "value"])
               .withColumns({"prev_us": F.lag("us").over(along), "prev_value": F.lag("value").over(along)}))
    lost = F.when(F.col("value") < F.col("prev_value"), F.col("prev_value")).otherwise(0.0)
    counted = counted.withColumn("lost", F.sum(lost).over(along.rowsBetween(Window.unboundedPreceding, 0)))
    found = on_grid(counted, grid).groupBy(*series, "k").agg(
        F.count("*").alias("n"), F.min("us").alias("first_us"), F.min_by("value", "us").alias("first_value"),
        F.max("us").alias("last_us"), F.max_by("value", "us").alias("last_value"),
        (F.max_by("lost", "us") - F.min_by("lost", "us")).alias("resets"),
        F.max_by("prev_us", "us").alias("prev_us"), F.max_by("prev_value", "us").alias("prev_value"))
    return found.withColumn("t_us", F.lit(grid.start_us) + F.col("k") * F.lit(grid.step_s * MICROS))


def is_counter(metric: Column) -> Column:
    cond = F.lit(False)
    for s in COUNTER_SUFFIXES:
        cond = cond | metric.endswith(s)
    return cond


def _rate_of_window(window_s: int) -> Column:
    seconds = F.lit(float(MICROS))
    n, first, last, t_us = F.col("n"), F.col("first_us"), F.col("last_us"), F.col("t_us")
    growth = F.col("last_value") - F.col("first_value") + F.col("resets")
    span = (last - first) / seconds
    avg = span / (n - 1)
    head0 = (first - (t_us - F.lit(window_s * MICROS))) / seconds
    tail0 = (t_us - last) / seconds
    head1 = F.when((growth > 0) & (F.col("first_value") >= 0), F.least(head0, span * F.col("first_value") / growth)) \
        .otherwise(head0)
    head = F.when(head1 >= avg * 1.1, avg / 2).otherwise(head1)
    tail = F.when(tail0 >= avg * 1.1, avg / 2).otherwise(tail0)
    return F.when(n >= 2, growth * (span + head + tail) / span / F.lit(float(window_s)))


def _irate_of_window() -> Column:
    last, prev = F.col("last_value"), F.col("prev_value")
    growth = F.when(last < prev, last).otherwise(last - prev)
    return F.when(F.col("n") >= 2, growth / ((F.col("last_us") - F.col("prev_us")) / F.lit(float(MICROS))))


def _window_result(wins: DataFrame, value: Column, name: str) -> DataFrame:
    out = wins.select("metric", F.map_from_entries("lkey").alias("labels"), "lkey",
                      F.timestamp_micros("t_us").alias("t"), value.alias(name))
    return out.where(F.col(name).isNotNull())


def rate(samples: DataFrame, grid: Grid) -> DataFrame:
    """Per-second counter growth over each window, corrected for resets and
    extrapolated to the window edges; fewer than two samples give no row."""
    wins = windows(samples.where(is_counter(F.col("metric"))), grid)
    return _window_result(wins, _rate_of_window(grid.window_s), "rate")


def irate(samples: DataFrame, grid: Grid) -> DataFrame:
    """Per-second rate from the last two samples in each window; after a reset
    the new value is the growth."""
    wins = windows(samples.where(is_counter(F.col("metric"))), grid)
    return _window_result(wins, _irate_of_window(), "irate")


# ------------------------------------------------------------------ vector sources

class SampleVectors:
    """Instant, rate and irate vectors computed from raw samples on a grid."""

    def __init__(self, samples: DataFrame, grid: Grid):
        self.samples, self.grid = samples, grid

    def instant(self, cond: Column) -> DataFrame:
        return instant(self.samples.where(cond), self.grid)

    def rate(self, cond: Column) -> DataFrame:
        return rate(self.samples.where(cond), self.grid)

    def irate(self, cond: Column) -> DataFrame:
        return irate(self.samples.where(cond), self.grid)


class WindowVectors:
    """The same vectors computed from windows of WINDOW_SCHEMA, as a stream closes them."""

    def __init__(self, wins: DataFrame, window_s: int = 300):
        self.wins = wins.withColumn("labels", F.map_from_entries("lkey"))
        self.window_s = window_s

    def instant(self, cond: Column) -> DataFrame:
        return self.wins.where(cond).select(
            "metric", "labels", "lkey", F.timestamp_micros("t_us").alias("t"), F.col("last_value").alias("value"),
            F.timestamp_micros("last_us").alias("sample_ts"))

    def rate(self, cond: Column) -> DataFrame:
        w = self.wins.where(cond & is_counter(F.col("metric")))
        return _window_result(w, _rate_of_window(self.window_s), "rate")

    def irate(self, cond: Column) -> DataFrame:
        w = self.wins.where(cond & is_counter(F.col("metric")))
        return _window_result(w, _irate_of_window(), "irate")


# ------------------------------------------------------------------ combining

def aggregate_series(df: DataFrame, value: str, fn: str, by: list[str] = (), out: str | None = None) -> DataFrame:
    """``sum`` or ``avg`` of a per-series value at each step, overall or by
    labels (a missing label counts as '')."""
    agg = {"sum": F.sum, "avg": F.avg, "max": F.max, "min": F.min, "count": F.count}[fn]
    keys = [label_value("labels", b).alias(b) for b in by]
    return df.groupBy(*keys, "t").agg(agg(value).alias(out or value))


def match_series(a: DataFrame, b: DataFrame, a_val: str, b_val: str) -> DataFrame:
    """One-to-one matching of two vectors on identical label sets at each step;
    unmatched series are dropped."""
    return (a.select("lkey", "t", "labels", F.col(a_val).alias("_a"))
            .join(b.select("lkey", "t", F.col(b_val).alias("_b")), ["lkey", "t"]))


def scalar_op(df: DataFrame, value: str, op: str, scalar: float, out: str | None = None) -> DataFrame:
    """Vector-scalar arithmetic (+, -, *, /); division by zero gives NULL."""
    v, s = F.col(value), F.lit(float(scalar))
    expr = {"+": v + s, "-": v - s, "*": v * s, "/": F.try_divide(v, s)}[op]
    return df.withColumn(out or value, expr)


# ------------------------------------------------------------------ alerts

@dataclass(frozen=True)
class AlertRule:
    alert: str
    op: str
    threshold: float
    for_seconds: int
    severity: str


def alert_states(series: DataFrame, rules: list[AlertRule], grid: Grid) -> DataFrame:
    """Pending/firing state at every true step of each rule's series.

    ``series`` holds (alert, labels, t, value). Consecutive true steps form a
    run (a false, NULL or missing step ends it); a true step is 'firing' once
    t - active_since reaches the rule's duration, else 'pending'.
    """
    rule_rows = [(r.alert, r.op, float(r.threshold), int(r.for_seconds), r.severity) for r in rules]
    spark = series.sparkSession
    rt = F.broadcast(spark.createDataFrame(
        rule_rows, "alert string, op string, threshold double, for_seconds int, severity string"))
    d = series.join(rt, "alert")
    v, th = F.col("value"), F.col("threshold")
    holds = (F.when(F.col("op") == ">", v > th).when(F.col("op") == "<", v < th)
             .when(F.col("op") == ">=", v >= th).when(F.col("op") == "<=", v <= th)
             .when(F.col("op") == "==", v == th).when(F.col("op") == "!=", v != th))
    k = ((F.unix_micros("t") - F.lit(grid.start_us)) / F.lit(grid.step_s * MICROS)).cast("bigint")
    true = d.where(F.coalesce(holds, F.lit(False))).withColumns({"k": k, "lkey": label_key("labels")})
    w = Window.partitionBy("alert", "lkey").orderBy("k")
    true = true.withColumn("island", F.col("k") - F.row_number().over(w))
    w2 = Window.partitionBy("alert", "lkey", "island")
    true = true.withColumn("active_since", F.min("t").over(w2))
    held = F.unix_micros("t") - F.unix_micros("active_since") >= F.col("for_seconds").cast("bigint") * MICROS
    return true.select("alert", "labels", "t", F.when(held, "firing").otherwise("pending").alias("state"),
                       "active_since", "value", "severity")


def alert_messages(states: DataFrame) -> DataFrame:
    """One notification text per firing row: rule, labels, value, start and severity."""
    return states.where(F.col("state") == "firing").select(
        "alert", "labels", "t", "severity",
        F.format_string("%s firing since %s (value %.4f, %s) %s", F.col("alert"),
                        F.col("active_since").cast("string"), F.col("value"), F.col("severity"),
                        F.to_json("labels")).alias("message"))
