"""Monitoring jobs over scraped metric samples: the dashboard panels, the
alert rules and the retention filter.

All panels share the same evaluation grid: every 15 seconds over the
three-hour dashboard range, with a five-minute look-back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import label_value, utc_wall_clock
from modelyard.operators import timeseries as ts
from modelyard.operators.timeseries import AlertRule, Grid, Matcher, RelabelRule, Selector
from modelyard.sources.tables import read_table

UTC = dt.timezone.utc
# The dashboard range: 2026-10-31 21:00 UTC for three hours, a step every 15 s.
DASHBOARD_GRID = Grid(start=dt.datetime(2026, 10, 31, 21, 0, tzinfo=UTC), n_steps=720, step_s=15, window_s=300)

PREDICTOR = ".*-predictor-.*"
SELECTORS: dict[str, Selector] = {
    "replicas": Selector("kube_deployment_spec_replicas",
                         (Matcher("namespace", "=", "kubeflow"), Matcher("deployment", "=~", PREDICTOR))),
    "cpu_idle": Selector("node_cpu_seconds_total", (Matcher("mode", "=", "idle"),)),
    "fs_free": Selector("node_filesystem_free_bytes", (Matcher("fstype", "!=", "tmpfs"),)),
    "fs_size": Selector("node_filesystem_size_bytes", (Matcher("fstype", "!=", "tmpfs"),)),
    "res_requests": Selector("kube_pod_container_resource_requests",
                             (Matcher("namespace", "=", "kubeflow"), Matcher("container", "=~", PREDICTOR))),
    "res_limits": Selector("kube_pod_container_resource_limits",
                           (Matcher("namespace", "=", "kubeflow"), Matcher("container", "=~", PREDICTOR))),
}

# The seven alert rules: comparison, threshold, hold duration and severity.
ALERT_RULES = [
    AlertRule("ModelPredictionLatencyHigh", ">", 0.5, 300, "warning"),
    AlertRule("ModelPredictionErrorRateHigh", ">", 0.05, 300, "warning"),
    AlertRule("ModelReplicaCountHigh", ">", 5, 600, "info"),
    AlertRule("GPUUtilizationLow", "<", 30, 1800, "info"),
    AlertRule("NodeCPUUsageHigh", ">", 80, 300, "warning"),
    AlertRule("NodeMemoryUsageHigh", ">", 85, 300, "warning"),
    AlertRule("DiskUsageHigh", ">", 85, 300, "warning"),
]


def samples(spark: SparkSession, root: str) -> DataFrame:
    """The stored samples with parsed label maps and series keys."""
    return ts.parse_samples(read_table(spark, root, "metric_samples"))


# ---------------------------------------------------------------- building blocks

def series_selection(spark: SparkSession, root: str) -> DataFrame:
    """Series matched by each monitoring selector, with their distinct sample counts."""
    s = samples(spark, root)
    parts = [ts.select_series(s, sel).withColumn("selector", F.lit(name)) for name, sel in SELECTORS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.groupBy("selector", "metric", "lkey").agg(F.count_distinct("ts").alias("n_samples"))
            .select("selector", "metric", F.map_from_entries("lkey").alias("labels"), "n_samples"))


def instant_samples(spark: SparkSession, root: str, grid: Grid = DASHBOARD_GRID) -> DataFrame:
    """Latest sample of every series at every dashboard step (five-minute look-back)."""
    return ts.instant(samples(spark, root), grid).drop("lkey")


def counter_rate(spark: SparkSession, root: str, grid: Grid = DASHBOARD_GRID) -> DataFrame:
    """Per-second counter rate of every counter series at every step."""
    return ts.rate(samples(spark, root), grid).drop("lkey")


def counter_irate(spark: SparkSession, root: str, grid: Grid = DASHBOARD_GRID) -> DataFrame:
    """Instant rate from the last two samples of every counter series at every step."""
    return ts.irate(samples(spark, root), grid).drop("lkey")


def series_relabel(spark: SparkSession, root: str, rules: list[RelabelRule] | None = None) -> DataFrame:
    """Distinct series label sets after a scrape job's relabelling rules.

    The default rules mirror what the serving scrape jobs do to discovered
    labels: keep only serving namespaces, copy the pod name to ``pod_name``,
    derive ``model`` from a predictor container or deployment, map labels with
    a ``__meta_`` prefix away and drop ``device``.
    """
    rules = rules if rules is not None else DEFAULT_RELABEL_RULES
    s = (samples(spark, root).select("metric", "lkey").distinct()
         .withColumn("labels", F.map_from_entries("lkey")))
    out = ts.relabel(s, rules)
    return out.select("metric", F.map_from_entries(F.col("lkey")).alias("original_labels"),
                      F.map_from_entries(F.array_sort(F.map_entries("labels"))).alias("labels"))


DEFAULT_RELABEL_RULES = [
    RelabelRule("drop", ("namespace",), "kube-system"),
    RelabelRule("replace", ("pod",), "(.+)", "pod_name", "$1"),
    RelabelRule("replace", ("container",), "(.+)-predictor-.*", "model", "$1"),
    RelabelRule("replace", ("deployment",), "(.+)-predictor-.*", "model", "$1"),
    RelabelRule("labelmap", (), "__meta_kubernetes_pod_label_(.+)", None, "$1"),
    RelabelRule("labeldrop", (), "device"),
]


# ---------------------------------------------------------------- panels

def _vectors(spark: SparkSession, root: str, grid: Grid):
    return ts.SampleVectors(samples(spark, root), grid)



def _instant_of(v, sel: Selector) -> DataFrame:
    return v.instant(sel.column())


def _replicas(v) -> DataFrame:
    return ts.aggregate_series(_instant_of(v, SELECTORS["replicas"]), "value", "sum", out="replicas")


def predictor_replicas(spark: SparkSession, root: str, grid: Grid = DASHBOARD_GRID) -> DataFrame:
    """Total replicas of predictor deployments at each step."""
    return _replicas(_vectors(spark, root, grid))


def _gpu(v) -> DataFrame:
    return ts.aggregate_series(_instant_of(v, Selector("nvidia_gpu_duty_cycle")), "value", "avg",
                               out="duty_cycle")


def gpu_duty_cycle(spark: SparkSession, root: str, grid: Grid = DASHBOARD_GRID) -> DataFrame:
    """Mean GPU duty cycle at each step."""
    return _gpu(_vectors(spark, root, grid))


def _cpu(v) -> DataFrame:
    idle = v.irate(SELECTORS["cpu_idle"].column())
    mean = ts.aggregate_series(idle, "irate", "avg", ["instance"], out="m")
    return mean.select("instance", "t", ((F.lit(1.0) - F.col("m")) * 100).alias("usage_percent"))


def node_cpu_usage(spark: SparkSession, root: str, grid: Grid = DASHBOARD_GRID) -> DataFrame:
    """CPU busy percentage per node at each step."""
    return _cpu(_vectors(spark, root, grid))


def _used_percent(a: DataFrame, b: DataFrame) -> DataFrame:
    m = ts.match_series(a, b, "value", "value")
    return m.withColumn("usage_percent", (F.lit(1.0) - F.try_divide(F.col("_a"), F.col("_b"))) * 100)


def _memory(v) -> DataFrame:
    avail = _instant_of(v, Selector("node_memory_MemAvailable_bytes"))
    total = _instant_of(v, Selector("node_memory_MemTotal_bytes"))
    m = _used_percent(avail, total)
    return m.select("labels", F.try_element_at("labels", F.lit("instance")).alias("instance"), "t",
                    "usage_percent")


def node_memory_usage(spark: SparkSession, root: str, grid: Grid = DASHBOARD_GRID) -> DataFrame:
    """Memory used percentage per node at each step."""
    return _memory(_vectors(spark, root, grid))


def _disk(v) -> DataFrame:
    m = _used_percent(_instant_of(v, SELECTORS["fs_free"]), _instant_of(v, SELECTORS["fs_size"]))
    return m.select("labels", F.try_element_at("labels", F.lit("instance")).alias("instance"),
                    F.try_element_at("labels", F.lit("mountpoint")).alias("mountpoint"), "t", "usage_percent")


def node_disk_usage(spark: SparkSession, root: str, grid: Grid = DASHBOARD_GRID) -> DataFrame:
    """Filesystem used percentage per node and mount (no tmpfs) at each step."""
    return _disk(_vectors(spark, root, grid))


def _resources(v) -> DataFrame:
    parts = []
    for kind, sel in (("requests", "res_requests"), ("limits", "res_limits")):
        agg = ts.aggregate_series(_instant_of(v, SELECTORS[sel]), "value", "sum", ["resource"], out="total")
        parts.append(agg.select(F.lit(kind).alias("kind"), "resource", "t", "total"))
    return parts[0].unionByName(parts[1])


def predictor_resources(spark: SparkSession, root: str, grid: Grid = DASHBOARD_GRID) -> DataFrame:
    """Requests and limits of predictor containers summed by resource at each step."""
    return _resources(_vectors(spark, root, grid))


def _containers(v) -> DataFrame:
    inst = _instant_of(v, Selector("kube_pod_container_status_running"))
    return ts.aggregate_series(inst, "value", "sum", ["namespace"], out="running")


def running_containers(spark: SparkSession, root: str, grid: Grid = DASHBOARD_GRID) -> DataFrame:
    """Running containers per namespace at each step."""
    return _containers(_vectors(spark, root, grid))


def _latency(v) -> DataFrame:
    rates = v.rate(F.col("metric").startswith("model_prediction_duration_seconds_"))
    total = rates.where(F.col("metric") == "model_prediction_duration_seconds_sum")
    count = rates.where(F.col("metric") == "model_prediction_duration_seconds_count")
    m = ts.match_series(total, count, "rate", "rate")
    return m.select("labels", label_value("labels", "service").alias("service"), "t",
                    F.try_divide(F.col("_a"), F.col("_b")).alias("seconds"))


def prediction_latency(spark: SparkSession, root: str, grid: Grid = DASHBOARD_GRID) -> DataFrame:
    """Mean prediction latency per serving series at each step."""
    return _latency(_vectors(spark, root, grid))


def _request_rates(v) -> DataFrame:
    return v.rate(F.col("metric").isin("model_prediction_requests_total", "model_prediction_errors_total"))


def _requests(v) -> DataFrame:
    r = _request_rates(v).where(F.col("metric") == "model_prediction_requests_total")
    return ts.aggregate_series(r, "rate", "sum", ["service"], out="requests_per_second")


def request_rate(spark: SparkSession, root: str, grid: Grid = DASHBOARD_GRID) -> DataFrame:
    """Prediction requests per second by service at each step."""
    return _requests(_vectors(spark, root, grid))


def _errors(v) -> DataFrame:
    r = _request_rates(v)
    err = r.where(F.col("metric") == "model_prediction_errors_total")
    req = r.where(F.col("metric") == "model_prediction_requests_total")
    per = (ts.aggregate_series(err, "rate", "sum", ["service"], out="e")
           .join(ts.aggregate_series(req, "rate", "sum", ["service"], out="r"), ["service", "t"]))
    overall = (ts.aggregate_series(err, "rate", "sum", out="e")
               .join(ts.aggregate_series(req, "rate", "sum", out="r"), "t", "full")
               .withColumn("service", F.lit(None).cast("string")))
    both = per.unionByName(overall)
    ratio = F.try_divide(F.col("e"), F.col("r"))
    return both.select("service", "t", ratio.alias("error_ratio"), (ratio * 100).alias("error_percent"))


def error_ratio(spark: SparkSession, root: str, grid: Grid = DASHBOARD_GRID) -> DataFrame:
    """Error share per service and overall at each step."""
    return _errors(_vectors(spark, root, grid))


def _labels_of(**named) -> F.Column:
    if not named:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[x for k, v in named.items() for x in (F.lit(k), v)])


def dashboard(v) -> DataFrame:
    """The nine panels as one long table (panel, legend, labels, t, value)."""
    lat = _latency(v).select(F.lit("prediction_latency").alias("panel"), F.col("service").alias("legend"),
                                   "labels", "t", F.col("seconds").alias("value"))
    req = _requests(v).select(F.lit("request_rate").alias("panel"), F.col("service").alias("legend"),
                                    _labels_of(service=F.col("service")).alias("labels"), "t",
                                    F.col("requests_per_second").alias("value"))
    err = _errors(v).where(F.col("service").isNotNull()).select(
        F.lit("error_rate").alias("panel"), F.col("service").alias("legend"),
        _labels_of(service=F.col("service")).alias("labels"), "t", F.col("error_percent").alias("value"))
    res = _resources(v).select(
        F.concat(F.lit("resource_"), F.col("kind")).alias("panel"),
        F.concat(F.when(F.col("kind") == "requests", F.lit("Requests - ")).otherwise(F.lit("Limits - ")),
                 F.col("resource")).alias("legend"),
        _labels_of(resource=F.col("resource")).alias("labels"), "t", F.col("total").alias("value"))
    cpu = _cpu(v).select(F.lit("cpu_usage").alias("panel"), F.col("instance").alias("legend"),
                               _labels_of(instance=F.col("instance")).alias("labels"), "t",
                               F.col("usage_percent").alias("value"))
    mem = _memory(v).select(F.lit("memory_usage").alias("panel"), F.col("instance").alias("legend"),
                                  "labels", "t", F.col("usage_percent").alias("value"))
    disk = _disk(v).select(F.lit("disk_usage").alias("panel"),
                                 F.concat_ws(" - ", "instance", "mountpoint").alias("legend"),
                                 "labels", "t", F.col("usage_percent").alias("value"))
    run = _containers(v).select(F.lit("running_containers").alias("panel"), F.col("namespace").alias("legend"),
                                      _labels_of(namespace=F.col("namespace")).alias("labels"), "t",
                                      F.col("running").alias("value"))
    out = lat
    for p in (req, err, res, cpu, mem, disk, run):
        out = out.unionByName(p)
    return out


def monitoring_dashboard(spark: SparkSession, root: str, grid: Grid = DASHBOARD_GRID) -> DataFrame:
    """All nine dashboard panels as one long table."""
    return dashboard(_vectors(spark, root, grid))


def alert_series(v) -> DataFrame:
    """The value series each alert rule compares, as (alert, labels, t, value)."""
    empty = _labels_of()
    parts = [
        _latency(v).select(F.lit("ModelPredictionLatencyHigh").alias("alert"), "labels", "t",
                                 F.col("seconds").alias("value")),
        _errors(v).where(F.col("service").isNull()).select(
            F.lit("ModelPredictionErrorRateHigh").alias("alert"), empty.alias("labels"), "t",
            F.col("error_ratio").alias("value")),
        _replicas(v).select(F.lit("ModelReplicaCountHigh").alias("alert"), empty.alias("labels"), "t",
                                  F.col("replicas").alias("value")),
        _gpu(v).select(F.lit("GPUUtilizationLow").alias("alert"), empty.alias("labels"), "t",
                             F.col("duty_cycle").alias("value")),
        _cpu(v).select(F.lit("NodeCPUUsageHigh").alias("alert"),
                             _labels_of(instance=F.col("instance")).alias("labels"), "t",
                             F.col("usage_percent").alias("value")),
        _memory(v).select(F.lit("NodeMemoryUsageHigh").alias("alert"), "labels", "t",
                                F.col("usage_percent").alias("value")),
        _disk(v).select(F.lit("DiskUsageHigh").alias("alert"), "labels", "t",
                              F.col("usage_percent").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def alert_evaluation(spark: SparkSession, root: str, grid: Grid = DASHBOARD_GRID) -> DataFrame:
    """Pending and firing states of the seven alert rules at every true step."""
    return ts.alert_states(alert_series(_vectors(spark, root, grid)), ALERT_RULES, grid)


RETENTION_AS_OF = dt.datetime(2026, 11, 15, 21, 30, tzinfo=UTC)


def retain(df: DataFrame, as_of: dt.datetime, days: int = 15, col: str = "ts") -> DataFrame:
    """Samples no older than ``days`` before ``as_of``; later samples are kept too.

    On a date-partitioned store the bound prunes whole expired partitions at
    read time."""
    return df.where(F.col(col) >= F.lit(as_of - dt.timedelta(days=days)))


def metric_retention(spark: SparkSession, root: str, as_of: dt.datetime = RETENTION_AS_OF,
                     days: int = 15) -> DataFrame:
    """Samples within the retention period before the evaluation time."""
    raw = read_table(spark, root, "metric_samples")
    return retain(raw, as_of, days).select("metric", F.from_json("labels", "map<string,string>").alias("labels"),
                                           "ts", "value", "ingested_at")


def store_samples(df: DataFrame, table: str, uri: str) -> None:
    """Append samples to a table of the catalog that keeps a partition for every
    UTC day under ``uri``."""
    (df.withColumn("day", F.to_date(utc_wall_clock("ts"))).write.mode("append").partitionBy("day").option("path", uri)
     .saveAsTable(table))


def drop_expired(spark: SparkSession, table: str, as_of: dt.datetime, days: int = 15) -> list[str]:
    """Drop the table's partitions that end before the retention period and return
    their days. No query lists or reads them again. The table does not own its
    files; those of dropped days are left to the storage's lifecycle rules."""
    kept_from = (as_of - dt.timedelta(days=days)).astimezone(UTC).date().isoformat()
    found = [r[0].removeprefix("day=") for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    expired = sorted(day for day in found if day < kept_from)
    for day in expired:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (day = DATE'{day}')")
    return expired


# Reference SQL (DuckDB) stating what the core queries return. Samples are
# joined to the 721-step grid by range; a series is keyed by its label text.

_GRID_SQL = """
s AS (SELECT DISTINCT metric, labels, ts, value FROM metric_samples),
g AS (SELECT TIMESTAMPTZ '2026-10-31 21:00:00+00' + to_seconds(15 * k) AS t FROM range(0, 721) r(k))"""

INSTANT_SAMPLES_SQL = f"""
WITH {_GRID_SQL},
j AS (SELECT s.metric, s.labels, g.t, s.ts, s.value FROM s JOIN g
      ON s.ts BETWEEN g.t - INTERVAL 300 SECOND AND g.t)
SELECT metric, CAST(labels::JSON AS MAP(VARCHAR, VARCHAR)) AS labels, t, arg_max(value, ts) AS value,
       max(ts) AS sample_ts
FROM j GROUP BY metric, labels, t
"""

_COUNTER_WINDOWS_SQL = f"""
{_GRID_SQL},
c AS (SELECT *, lag(value) OVER w AS pv, lag(ts) OVER w AS pts FROM s
      WHERE suffix(metric, '_total') OR suffix(metric, '_sum') OR suffix(metric, '_count')
      WINDOW w AS (PARTITION BY metric, labels ORDER BY ts)),
j AS (SELECT c.*, g.t FROM c JOIN g ON c.ts BETWEEN g.t - INTERVAL 300 SECOND AND g.t),
a AS (SELECT metric, labels, t, count(*) AS n, arg_min(value, ts) AS fv, arg_max(value, ts) AS lv,
             epoch_us(min(ts)) AS fus, epoch_us(max(ts)) AS lus, epoch_us(t) AS tus,
             arg_max(pv, ts) AS last_pv, epoch_us(arg_max(pts, ts)) AS last_pus,
             sum(CASE WHEN pts >= t - INTERVAL 300 SECOND AND value < pv THEN pv ELSE 0 END) AS resets
      FROM j GROUP BY metric, labels, t)"""

COUNTER_RATE_SQL = f"""
WITH {_COUNTER_WINDOWS_SQL},
b AS (SELECT *, lv - fv + resets AS growth, (lus - fus) / 1e6 AS span, (lus - fus) / 1e6 / (n - 1) AS av,
             (fus - (tus - 300000000)) / 1e6 AS head0, (tus - lus) / 1e6 AS tail0 FROM a WHERE n >= 2),
h AS (SELECT *, CASE WHEN growth > 0 AND fv >= 0 THEN least(head0, span * fv / growth) ELSE head0 END AS head1
      FROM b)
SELECT metric, CAST(labels::JSON AS MAP(VARCHAR, VARCHAR)) AS labels, t,
       growth * (span + CASE WHEN head1 >= av * 1.1 THEN av / 2 ELSE head1 END
                      + CASE WHEN tail0 >= av * 1.1 THEN av / 2 ELSE tail0 END) / span / 300 AS rate
FROM h
"""

COUNTER_IRATE_SQL = f"""
WITH {_COUNTER_WINDOWS_SQL}
SELECT metric, CAST(labels::JSON AS MAP(VARCHAR, VARCHAR)) AS labels, t,
       (CASE WHEN lv < last_pv THEN lv ELSE lv - last_pv END) / ((lus - last_pus) / 1e6) AS irate
FROM a WHERE n >= 2
"""

PREDICTOR_REPLICAS_SQL = f"""
WITH i AS ({INSTANT_SAMPLES_SQL})
SELECT t, sum(value) AS replicas FROM i
WHERE metric = 'kube_deployment_spec_replicas' AND coalesce(labels['namespace'], '') = 'kubeflow'
  AND regexp_full_match(coalesce(labels['deployment'], ''), '.*-predictor-.*')
GROUP BY t
"""

GPU_DUTY_CYCLE_SQL = f"""
WITH i AS ({INSTANT_SAMPLES_SQL})
SELECT t, avg(value) AS duty_cycle FROM i WHERE metric = 'nvidia_gpu_duty_cycle' GROUP BY t
"""

RUNNING_CONTAINERS_SQL = f"""
WITH i AS ({INSTANT_SAMPLES_SQL})
SELECT coalesce(labels['namespace'], '') AS namespace, t, sum(value) AS running FROM i
WHERE metric = 'kube_pod_container_status_running' GROUP BY ALL
"""

NODE_CPU_USAGE_SQL = f"""
WITH r AS ({COUNTER_IRATE_SQL})
SELECT coalesce(labels['instance'], '') AS instance, t, (1 - avg(irate)) * 100 AS usage_percent FROM r
WHERE metric = 'node_cpu_seconds_total' AND coalesce(labels['mode'], '') = 'idle' GROUP BY ALL
"""

REQUEST_RATE_SQL = f"""
WITH r AS ({COUNTER_RATE_SQL})
SELECT coalesce(labels['service'], '') AS service, t, sum(rate) AS requests_per_second FROM r
WHERE metric = 'model_prediction_requests_total' GROUP BY ALL
"""

NODE_MEMORY_USAGE_SQL = f"""
WITH i AS ({INSTANT_SAMPLES_SQL}),
a AS (SELECT * FROM i WHERE metric = 'node_memory_MemAvailable_bytes'),
b AS (SELECT * FROM i WHERE metric = 'node_memory_MemTotal_bytes')
SELECT a.labels, a.labels['instance'] AS instance, a.t,
       (1 - CASE WHEN b.value = 0 THEN NULL ELSE a.value / b.value END) * 100 AS usage_percent
FROM a JOIN b ON a.labels = b.labels AND a.t = b.t
"""

METRIC_RETENTION_SQL = """
SELECT metric, CAST(labels::JSON AS MAP(VARCHAR, VARCHAR)) AS labels, ts, value, ingested_at
FROM metric_samples WHERE ts >= TIMESTAMPTZ '2026-10-31 21:30:00+00'
"""

SERIES_SELECTION_SQL = """
WITH s AS (SELECT DISTINCT metric, labels, ts FROM metric_samples),
l AS (SELECT *, coalesce(json_extract_string(labels, '$.namespace'), '') AS ns,
             coalesce(json_extract_string(labels, '$.deployment'), '') AS dep,
             coalesce(json_extract_string(labels, '$.container'), '') AS ctr,
             coalesce(json_extract_string(labels, '$.mode'), '') AS mode,
             coalesce(json_extract_string(labels, '$.fstype'), '') AS fstype FROM s),
m AS (
  SELECT 'replicas' AS selector, * FROM l WHERE metric = 'kube_deployment_spec_replicas' AND ns = 'kubeflow'
         AND regexp_full_match(dep, '.*-predictor-.*')
  UNION ALL SELECT 'cpu_idle', * FROM l WHERE metric = 'node_cpu_seconds_total' AND mode = 'idle'
  UNION ALL SELECT 'fs_free', * FROM l WHERE metric = 'node_filesystem_free_bytes' AND fstype <> 'tmpfs'
  UNION ALL SELECT 'fs_size', * FROM l WHERE metric = 'node_filesystem_size_bytes' AND fstype <> 'tmpfs'
  UNION ALL SELECT 'res_requests', * FROM l WHERE metric = 'kube_pod_container_resource_requests'
         AND ns = 'kubeflow' AND regexp_full_match(ctr, '.*-predictor-.*')
  UNION ALL SELECT 'res_limits', * FROM l WHERE metric = 'kube_pod_container_resource_limits'
         AND ns = 'kubeflow' AND regexp_full_match(ctr, '.*-predictor-.*'))
SELECT selector, metric, CAST(labels::JSON AS MAP(VARCHAR, VARCHAR)) AS labels, count(DISTINCT ts) AS n_samples
FROM m GROUP BY selector, metric, labels
"""

NODE_DISK_USAGE_SQL = f"""
WITH i AS ({INSTANT_SAMPLES_SQL}),
a AS (SELECT * FROM i WHERE metric = 'node_filesystem_free_bytes' AND coalesce(labels['fstype'], '') <> 'tmpfs'),
b AS (SELECT * FROM i WHERE metric = 'node_filesystem_size_bytes' AND coalesce(labels['fstype'], '') <> 'tmpfs')
SELECT a.labels, a.labels['instance'] AS instance, a.labels['mountpoint'] AS mountpoint, a.t,
       (1 - CASE WHEN b.value = 0 THEN NULL ELSE a.value / b.value END) * 100 AS usage_percent
FROM a JOIN b ON a.labels = b.labels AND a.t = b.t
"""

PREDICTOR_RESOURCES_SQL = f"""
WITH i AS ({INSTANT_SAMPLES_SQL}),
p AS (SELECT *, CASE metric WHEN 'kube_pod_container_resource_requests' THEN 'requests' ELSE 'limits' END AS kind
      FROM i WHERE metric IN ('kube_pod_container_resource_requests', 'kube_pod_container_resource_limits')
        AND coalesce(labels['namespace'], '') = 'kubeflow'
        AND regexp_full_match(coalesce(labels['container'], ''), '.*-predictor-.*'))
SELECT kind, coalesce(labels['resource'], '') AS resource, t, sum(value) AS total FROM p GROUP BY ALL
"""

PREDICTION_LATENCY_SQL = f"""
WITH r AS ({COUNTER_RATE_SQL}),
a AS (SELECT * FROM r WHERE metric = 'model_prediction_duration_seconds_sum'),
b AS (SELECT * FROM r WHERE metric = 'model_prediction_duration_seconds_count')
SELECT a.labels, coalesce(a.labels['service'], '') AS service, a.t,
       CASE WHEN b.rate = 0 THEN NULL ELSE a.rate / b.rate END AS seconds
FROM a JOIN b ON a.labels = b.labels AND a.t = b.t
"""

ERROR_RATIO_SQL = f"""
WITH r AS ({COUNTER_RATE_SQL}),
e AS (SELECT coalesce(labels['service'], '') AS service, t, sum(rate) AS e FROM r
      WHERE metric = 'model_prediction_errors_total' GROUP BY ALL),
q AS (SELECT coalesce(labels['service'], '') AS service, t, sum(rate) AS r FROM r
      WHERE metric = 'model_prediction_requests_total' GROUP BY ALL),
ea AS (SELECT t, sum(e) AS e FROM e GROUP BY t),
qa AS (SELECT t, sum(r) AS r FROM q GROUP BY t),
per AS (SELECT e.service, e.t, e.e, q.r FROM e JOIN q ON e.service = q.service AND e.t = q.t),
tot AS (SELECT NULL::VARCHAR AS service, coalesce(ea.t, qa.t) AS t, ea.e, qa.r FROM ea FULL JOIN qa ON ea.t = qa.t),
u AS (SELECT * FROM per UNION ALL SELECT * FROM tot)
SELECT service, t, CASE WHEN r = 0 THEN NULL ELSE e / r END AS error_ratio,
       100 * CASE WHEN r = 0 THEN NULL ELSE e / r END AS error_percent FROM u
"""

ALERT_EVALUATION_SQL = f"""
WITH v AS (
  SELECT 'ModelPredictionLatencyHigh' AS alert, labels, t, seconds AS value FROM ({PREDICTION_LATENCY_SQL})
  UNION ALL SELECT 'ModelPredictionErrorRateHigh', MAP {{}}::MAP(VARCHAR, VARCHAR), t, error_ratio
    FROM ({ERROR_RATIO_SQL}) WHERE service IS NULL
  UNION ALL SELECT 'ModelReplicaCountHigh', MAP {{}}::MAP(VARCHAR, VARCHAR), t, replicas FROM ({PREDICTOR_REPLICAS_SQL})
  UNION ALL SELECT 'GPUUtilizationLow', MAP {{}}::MAP(VARCHAR, VARCHAR), t, duty_cycle FROM ({GPU_DUTY_CYCLE_SQL})
  UNION ALL SELECT 'NodeCPUUsageHigh', MAP {{'instance': instance}}, t, usage_percent FROM ({NODE_CPU_USAGE_SQL})
  UNION ALL SELECT 'NodeMemoryUsageHigh', labels, t, usage_percent FROM ({NODE_MEMORY_USAGE_SQL})
  UNION ALL SELECT 'DiskUsageHigh', labels, t, usage_percent FROM ({NODE_DISK_USAGE_SQL})),
r AS (SELECT * FROM (VALUES ('ModelPredictionLatencyHigh', '>', 0.5, 300, 'warning'),
                            ('ModelPredictionErrorRateHigh', '>', 0.05, 300, 'warning'),
                            ('ModelReplicaCountHigh', '>', 5.0, 600, 'info'),
                            ('GPUUtilizationLow', '<', 30.0, 1800, 'info'),
                            ('NodeCPUUsageHigh', '>', 80.0, 300, 'warning'),
                            ('NodeMemoryUsageHigh', '>', 85.0, 300, 'warning'),
                            ('DiskUsageHigh', '>', 85.0, 300, 'warning')) r(alert, op, threshold, secs, severity)),
h AS (SELECT v.*, r.secs, r.severity,
             (epoch_us(v.t) - epoch_us(TIMESTAMPTZ '2026-10-31 21:00:00+00')) // 15000000 AS k
      FROM v JOIN r ON v.alert = r.alert
      WHERE (r.op = '>' AND v.value > r.threshold) OR (r.op = '<' AND v.value < r.threshold)),
i AS (SELECT *, k - row_number() OVER (PARTITION BY alert, labels ORDER BY k) AS island FROM h),
a AS (SELECT *, min(t) OVER (PARTITION BY alert, labels, island) AS active_since FROM i)
SELECT alert, labels, t,
       CASE WHEN epoch_us(t) - epoch_us(active_since) >= secs * 1000000 THEN 'firing' ELSE 'pending' END AS state,
       active_since, value, severity
FROM a
"""

MONITORING_DASHBOARD_SQL = f"""
SELECT 'prediction_latency' AS panel, service AS legend, labels, t, seconds AS value FROM ({PREDICTION_LATENCY_SQL})
UNION ALL SELECT 'request_rate', service, MAP {{'service': service}}, t, requests_per_second FROM ({REQUEST_RATE_SQL})
UNION ALL SELECT 'error_rate', service, MAP {{'service': service}}, t, error_percent FROM ({ERROR_RATIO_SQL})
  WHERE service IS NOT NULL
UNION ALL SELECT 'resource_' || kind, CASE WHEN kind = 'requests' THEN 'Requests - ' ELSE 'Limits - ' END || resource,
  MAP {{'resource': resource}}, t, total FROM ({PREDICTOR_RESOURCES_SQL})
UNION ALL SELECT 'cpu_usage', instance, MAP {{'instance': instance}}, t, usage_percent FROM ({NODE_CPU_USAGE_SQL})
UNION ALL SELECT 'memory_usage', instance, labels, t, usage_percent FROM ({NODE_MEMORY_USAGE_SQL})
UNION ALL SELECT 'disk_usage', concat_ws(' - ', instance, mountpoint), labels, t, usage_percent
  FROM ({NODE_DISK_USAGE_SQL})
UNION ALL SELECT 'running_containers', namespace, MAP {{'namespace': namespace}}, t, running
  FROM ({RUNNING_CONTAINERS_SQL})
"""


def late_sample_report(spark: SparkSession, root: str, lateness_s: int = 600) -> DataFrame:
    """Samples that arrived more than ``lateness_s`` after their time, per
    metric: the rows a stream with that lateness drops."""
    raw = read_table(spark, root, "metric_samples")
    delay = F.unix_micros("ingested_at") - F.unix_micros("ts")
    return (raw.groupBy("metric").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(delay > F.lit(lateness_s * ts.MICROS)).alias("late"),
        (F.max(delay) / F.lit(float(ts.MICROS))).alias("max_delay_seconds")))


LATE_SAMPLE_REPORT_SQL = """
SELECT metric, count(*) AS samples,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 600000000) AS late,
       max(epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM metric_samples GROUP BY metric
"""
