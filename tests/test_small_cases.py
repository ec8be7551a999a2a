"""Hand-worked cases for the operators' edge rules, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from modelyard.functions.stats import exact_quantile
from modelyard.operators import evaluation as ev
from modelyard.operators import registry as reg
from modelyard.operators import splits as sp
from modelyard.operators import timeseries as ts
from modelyard.operators.features import (apply_indicators, calendar_features, enrich, fit_indicators,
                                          fit_standardize, quantile_flag)

UTC = dt.timezone.utc


def test_weekday_monday_is_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 12, tzinfo=UTC),)], "ts timestamp")
    r = calendar_features(df, "ts").first()
    assert (r.day_of_week, r.month) == (0, 1)


def test_left_join_null_key_matches_nothing_and_repeats_multiply(spark):
    fact = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c")], "k bigint, x string")
    dim = spark.createDataFrame([(1, 10.0), (1, 11.0), (None, 12.0)], "k bigint, d double")
    out = enrich(fact, [(dim, "k")]).collect()
    assert len(out) == 4
    assert [r.d for r in out if r.x == "b"] == [None]


def test_exact_median_and_quantile(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "v double")
    assert exact_quantile(df, "v", 0.5) == pytest.approx(2.5)
    q = exact_quantile(df, "v", 0.8)
    assert q == pytest.approx(5.8)
    flags = [r.f for r in df.select(quantile_flag("v", q).alias("f")).collect()]
    assert flags == [0, 0, 0, 1, 0, 0]


def test_exact_quantile_large_with_hot_value(spark):
    # a third of the rows share one value; the bracket search must still be exact
    df = spark.range(0, 30000).select(F.when(F.col("id") % 3 == 0, F.lit(7.0))
                                      .otherwise(F.col("id").cast("double")).alias("v"))
    vals = sorted(r.v for r in df.collect())
    for q in (0.1, 0.5, 0.8, 0.99):
        h = q * (len(vals) - 1)
        lo, hi = int(h), min(int(h) + 1, len(vals) - 1)
        want = vals[lo] + (h - lo) * (vals[hi] - vals[lo])
        assert exact_quantile(df, "v", q) == pytest.approx(want)


def test_indicators_drop_first_sorted_value(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",)], "g string")
    vocab = fit_indicators(df, ["g"])
    rows = [r.indicators for r in apply_indicators(df, vocab, fitted_on_same_rows=True).collect()]
    assert rows == [{"g_b": 1}, {}, {}, {"g_c": 1}]
    new = spark.createDataFrame([("c",), ("z",), ("a",)], "g string")
    assert [r.indicators for r in apply_indicators(new, vocab).orderBy("g").collect()] == [{}, {"g_c": 1}, {}]
    assert vocab.n_indicators() == 2


def test_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    st = fit_standardize(df, ["v"])
    assert st.mean["v"] == pytest.approx(4.0)
    assert st.scale["v"] == pytest.approx(3.535534, abs=1e-6)


def test_stratified_quotas():
    assert sp.stratified_quotas({0: 7, 1: 4}, 0.2) == {0: 2, 1: 1}
    with pytest.raises(ValueError):
        sp.stratified_quotas({0: 7, 1: 1}, 0.2)


def test_three_way_sizes(spark):
    df = spark.range(19).withColumnRenamed("id", "sample_id")
    c = {r.split: r["count"] for r in sp.three_way_split(df, ["sample_id"]).groupBy("split").count().collect()}
    assert c == {"train": 15, "val": 3, "test": 1}


SCORED = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 1), (0.3, 0), (0.1, 0)]


def _scored(spark):
    return spark.createDataFrame([("r", s, l, int(s >= 0.5)) for s, l in SCORED],
                                 "run_id string, score double, label int, prediction int")


def test_binary_metrics_small(spark):
    r = ev.binary_metrics(_scored(spark), ["run_id"]).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (2, 1, 1, 2)
    for v in (r.accuracy, r.precision, r.recall, r.f1):
        assert v == pytest.approx(2 / 3)


def test_auc_and_average_precision_small(spark):
    assert ev.roc_auc(_scored(spark), ["run_id"]).first().roc_auc == pytest.approx(0.833333, abs=1e-6)
    assert ev.average_precision(_scored(spark), ["run_id"]).first().average_precision == pytest.approx(
        0.805556, abs=1e-6)


def test_auc_invariant_under_monotone_rescaling(spark):
    a = ev.roc_auc(_scored(spark), ["run_id"]).first().roc_auc
    b = ev.roc_auc(_scored(spark).withColumn("score", F.exp(F.col("score") * 3)), ["run_id"]).first().roc_auc
    assert a == pytest.approx(b)


@pytest.fixture(params=["true", "false"])
def parts(spark, request):
    """Small shuffles end in one part of the scores, or in several."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_running_totals_across_parts_match_brute_force(spark, parts):
    # A hot group with most rows, a small group, tied scores and a null group key.
    rows = [("hot", round((i * 37 % 101) / 101, 2), (i * 7) % 3 == 0) for i in range(400)]
    rows += [("small", 0.5, True), ("small", 0.5, False), ("small", 0.2, True)]
    rows += [(None, 0.7, True), (None, 0.1, False)]
    df = spark.createDataFrame([(g, s, int(l)) for g, s, l in rows], "run_id string, score double, label int")
    got = {(r.run_id, r.score): r for r in ev._cumulative_desc(ev.score_counts(df, ["run_id"]), ["run_id"]).collect()}
    assert (len({r.part for r in got.values() if r.run_id == "hot"}) > 1) == (parts == "false")
    for g in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == g]
        scores = sorted({s for _, s, _ in mine}, reverse=True)
        for i, s in enumerate(scores):
            r = got[(g, s)]
            assert r.tps == sum(1 for _, x, l in mine if x >= s and l)
            assert r.fps == sum(1 for _, x, l in mine if x >= s and not l)
            assert r.idx == i + 1
            assert r.n_scores == len(scores)
            if i + 1 < len(scores):
                nxt = scores[i + 1]
                assert (r.ntp, r.nfp) == (sum(1 for _, x, l in mine if x == nxt and l),
                                          sum(1 for _, x, l in mine if x == nxt and not l))
            else:
                assert r.ntp is None and r.nfp is None
    assert len(got) == sum(len({s for g2, s, _ in rows if g2 == g}) for g in {r[0] for r in rows})


def test_curves_same_in_one_part_or_several(spark):
    rows = [("hot", round((i * 37 % 101) / 101, 2), int((i * 7) % 3 == 0)) for i in range(400)]
    rows += [("small", 0.5, 1), ("small", 0.5, 0), ("small", 0.2, 1), ("one_class", 0.3, 1)]
    df = spark.createDataFrame(rows, "run_id string, score double, label int")

    def results():
        return [sorted(tuple(r) for r in f(df, ["run_id"]).collect())
                for f in (ev.roc_curve, ev.pr_curve, ev.roc_auc, ev.average_precision)]

    whole = results()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    split = results()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for a, b in zip(whole, split):
        assert len(a) == len(b)
        for ra, rb in zip(a, b):
            assert ra[0] == rb[0]
            assert ra[1:] == pytest.approx(rb[1:])


def test_threshold_sweep_small(spark):
    rows = {round(r.threshold, 1): r for r in ev.threshold_sweep(_scored(spark), ["run_id"]).collect()}
    assert rows[0.4].precision == pytest.approx(0.75)
    assert rows[0.4].recall == pytest.approx(1.0)
    assert rows[0.4].f1 == pytest.approx(6 / 7)


def test_champion_tie_goes_to_gradient_boosting(spark):
    c = spark.createDataFrame([("e", "a", "random_forest", 0.8), ("e", "b", "gradient_boosting", 0.8)],
                              "experiment_id string, run_id string, model_type string, f1 double")
    assert ev.select_champion(c, ["experiment_id"]).first().model_type == "gradient_boosting"


def _history(spark, losses):
    return spark.createDataFrame([("r", i, float(v)) for i, v in enumerate(losses)],
                                 "run_id string, step bigint, value double")


def test_stage_replay_archives_only_latest(spark):
    ev_rows = [(1, "m", "register", None, "r1", None, None), (2, "m", "transition", 1, None, "Production", False),
               (3, "m", "register", None, "r2", None, None), (4, "m", "transition", 2, None, "Production", False),
               (5, "m", "register", None, "r3", None, None), (6, "m", "transition", 3, None, "Production", True),
               (7, "m", "transition", 9, None, "Staging", True)]
    df = spark.createDataFrame(
        [(s, dt.datetime(2026, 1, 1, tzinfo=UTC), n, a, v, r, st, ar, None, None) for s, n, a, v, r, st, ar in ev_rows],
        reg.EVENT_SCHEMA)
    got = {r.version: r.stage for r in reg.model_stages(df).collect()}
    assert got == {1: "Production", 2: "Archived", 3: "Production"}


def _counter(spark, points, metric="c_total"):
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)
    return ts.parse_samples(spark.createDataFrame(
        [(metric, "{}", base + dt.timedelta(seconds=s), float(v)) for s, v in points],
        "metric string, labels string, ts timestamp, value double"))


def test_rate_with_reset(spark):
    s = _counter(spark, [(0, 100), (60, 130), (120, 20), (180, 50), (240, 80), (300, 110)])
    g = ts.Grid(dt.datetime(2026, 1, 1, tzinfo=UTC), 20, 15, 300)
    r = [x for x in ts.rate(s, g).collect() if x.t == dt.datetime(2026, 1, 1, 0, 5)][0]
    assert r.rate == pytest.approx(140 / 300)


def test_rate_extrapolation(spark):
    s = _counter(spark, [(120, 100), (180, 160)])
    g = ts.Grid(dt.datetime(2026, 1, 1, tzinfo=UTC), 20, 15, 300)
    r = [x for x in ts.rate(s, g).collect() if x.t == dt.datetime(2026, 1, 1, 0, 5)][0]
    assert r.rate == pytest.approx(0.4)


def test_irate_after_reset(spark):
    s = _counter(spark, [(0, 130), (60, 20)])
    g = ts.Grid(dt.datetime(2026, 1, 1, tzinfo=UTC), 8, 15, 300)
    r = [x for x in ts.irate(s, g).collect() if x.t == dt.datetime(2026, 1, 1, 0, 1)][0]
    assert r.irate == pytest.approx(20 / 60)


def test_alert_pending_then_firing(spark):
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)
    g = ts.Grid(base, 40, 15, 300)
    series = spark.createDataFrame([("A", {}, base + dt.timedelta(seconds=15 * k), 1.0) for k in range(25)],
                                   "alert string, labels map<string,string>, t timestamp, value double")
    rows = sorted(ts.alert_states(series, [ts.AlertRule("A", ">", 0.5, 300, "warning")], g).collect(),
                  key=lambda r: r.t)
    assert rows[19].state == "pending" and rows[20].state == "firing"


def test_relabel_rules(spark):
    # label sets made up for the test
    rows = [({"namespace": "kubeflow", "pod": "p-1", "container": "m1-predictor-x", "device": "d"},),
            ({"namespace": "kube-system", "pod": "p-2"},),
            ({"__meta_kubernetes_pod_label_app": "web", "pod": ""},)]
    df = spark.createDataFrame(rows, "labels map<string,string>")
    rules = [ts.RelabelRule("drop", ("namespace",), "kube-system"),
             ts.RelabelRule("replace", ("pod",), "(.+)", "pod_name", "$1"),
             ts.RelabelRule("replace", ("container",), "(.+)-predictor-.*", "model", "${1}"),
             ts.RelabelRule("labelmap", (), "__meta_kubernetes_pod_label_(.+)", None, "$1"),
             ts.RelabelRule("labeldrop", (), "device")]
    got = sorted((dict(r.labels) for r in ts.relabel(df, rules).collect()), key=lambda d: len(d))
    assert got[0] == {"__meta_kubernetes_pod_label_app": "web", "pod": "", "app": "web"}
    assert got[1] == {"namespace": "kubeflow", "pod": "p-1", "container": "m1-predictor-x", "pod_name": "p-1",
                      "model": "m1"}


def test_matchers_treat_missing_labels_as_empty(spark):
    df = spark.createDataFrame([("m", {"a": "x"}), ("m", {})], "metric string, labels map<string,string>")
    assert ts.select_series(df, ts.Selector("m", (ts.Matcher("b", "=", ""),))).count() == 2
    assert ts.select_series(df, ts.Selector("m", (ts.Matcher("a", "=~", "x|y"),))).count() == 1
    assert ts.select_series(df, ts.Selector("m", (ts.Matcher("a", "!~", "x"),))).count() == 1
    assert ts.select_series(df, ts.Selector("m", (ts.Matcher("a", "=~", "."),))).count() == 1


def test_scalar_ops_and_messages(spark):
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)
    df = spark.createDataFrame([("A", {"i": "n1"}, base, 0.9)], "alert string, labels map<string,string>, "
                                                                "t timestamp, value double")
    assert ts.scalar_op(df, "value", "*", 100).first().value == pytest.approx(90.0)
    assert ts.scalar_op(df, "value", "/", 0).first().value is None
    states = df.withColumns({"state": F.lit("firing"), "active_since": F.lit(base), "severity": F.lit("warning")})
    msg = ts.alert_messages(states).first().message
    assert msg.startswith("A firing since") and "warning" in msg and "n1" in msg


def test_matchers_reject_a_trailing_newline(spark):
    from modelyard.operators.timeseries import Matcher

    df = spark.createDataFrame([({"a": "x"},), ({"a": "x\n"},)], "labels map<string,string>")
    assert df.where(Matcher("a", "=~", "x").column()).count() == 1


def test_expired_days_leave_the_sample_table(spark, tmp_path):
    from modelyard.plans import monitoring as mon

    utc = dt.timezone.utc
    rows = [("up", "{}", dt.datetime(2026, 10, day, 23, 59, tzinfo=utc), float(day), None) for day in (1, 1, 2, 3)]
    samples = spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double, ingested_at timestamp")
    spark.sql("DROP TABLE IF EXISTS kept_samples")
    for half in (samples.where("value < 2"), samples.where("value >= 2")):
        mon.store_samples(half, "kept_samples", str(tmp_path / "samples"))
    as_of = dt.datetime(2026, 10, 17, 12, tzinfo=utc)
    assert mon.drop_expired(spark, "kept_samples", as_of) == ["2026-10-01"]
    assert sorted(r.value for r in spark.table("kept_samples").collect()) == [2.0, 3.0]
    assert [r[0] for r in spark.sql("SHOW PARTITIONS kept_samples").collect()] == ["day=2026-10-02", "day=2026-10-03"]
    assert mon.drop_expired(spark, "kept_samples", as_of) == []
    mon.store_samples(samples.where("value = 3"), "kept_samples", str(tmp_path / "samples"))
    assert mon.retain(spark.table("kept_samples"), as_of).count() == 3
