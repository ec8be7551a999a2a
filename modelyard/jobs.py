"""Scheduled jobs: each reads the stored tables, computes with the plans and
writes its outputs (published sets, tracker rows, models, reports).

Run one from the command line::

    python -m modelyard.jobs sales_etl --tables /data/tables --out /data/out
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import evaluation as ev
from modelyard.operators import training as tr
from modelyard.plans import holdout, mlp, models, releases, returns, sales, tracking, tuning
from modelyard.functions.columns import utc_wall_clock
from modelyard.session import build_session, stored
from modelyard.sources import sinks, tracker
from modelyard.sources.tables import FEATURE_COLUMNS, append_table, if_written, read_table

UTC = dt.timezone.utc


def wait_for_audit(spark: SparkSession, audit: str, pipeline: str, day: dt.date, timeout_s: int = 3600,
                   poll_s: int = 60) -> bool:
    """Wait until the audit table has a 'completed' row of ``pipeline`` on ``day``."""
    deadline = time.monotonic() + timeout_s
    while True:
        rows = if_written(lambda: spark.read.schema(sinks.AUDIT_SCHEMA).parquet(audit))
        done = rows is not None and not rows.where(
            (F.col("pipeline_name") == pipeline) & (F.col("status") == "completed")
            & (F.to_date(utc_wall_clock("execution_date")) == F.lit(day))).isEmpty()
        if done or time.monotonic() >= deadline:
            return done
        time.sleep(poll_s)


def sales_etl(spark: SparkSession, tables: str, out: str, as_of: dt.datetime | None = None) -> dict:
    """Daily feature job: publish train/test sets and what their features were
    fitted with, then append the audit row."""
    return sales.run_sales_etl(spark, tables, f"{out}/sales", as_of, audit=f"{out}/audit",
                               vocabulary=f"{out}/vocabulary", numbers=f"{out}/fitted_numbers")


def preprocess_samples(spark: SparkSession, tables: str, out: str) -> dict:
    """Publish the preprocessed samples as train and test folders (features
    and labels separately, each with sample_id) and store the fill and scaling
    statistics."""
    from modelyard.plans import samples as smp

    data, state = smp.preprocess(read_table(spark, tables, "training_samples"))
    sinks.write_splits(data.select("sample_id", *FEATURE_COLUMNS, "target", "split"), f"{out}/samples", "target",
                       ["sample_id"])
    state.to_frame(spark).write.mode("overwrite").parquet(f"{out}/samples_preprocessing")
    return {"output": f"{out}/samples"}


def tree_models(spark: SparkSession, tables: str, out: str, as_of: dt.datetime | None = None,
                wait_s: int = 3600) -> DataFrame:
    """Daily training job: fit both tree models, log them as runs, store
    importances, tag the champion, save both models with their features, and the
    champion once more as a pipeline that scores raw sales."""
    now = dt.datetime.now(UTC)
    as_of = as_of or now.replace(hour=0, minute=0, second=0, microsecond=0)
    if not wait_for_audit(spark, f"{out}/audit", "ml_data_etl", now.date(), wait_s):
        raise TimeoutError("the day's feature job has not completed")
    published = sinks.read_splits(spark, f"{out}/sales", ["sale_id", "row_key"])
    m = models.fit_daily_models_on(published.select(*sales.FEATURE_COLUMNS, "split"))
    scored = m.scored.persist()
    d = scored.withColumnRenamed("is_returned", "label")
    metrics = ev.binary_metrics(d, ["model_type"]).join(ev.roc_auc(d, ["model_type"]).select("model_type", "roc_auc"),
                                                         "model_type").collect()
    params = {"random_forest": tr.RANDOM_FOREST_PARAMS, "gradient_boosting": tr.GRADIENT_BOOSTING_PARAMS}
    rows = {}
    for r in metrics:
        run_id = models.run_id_for(r["model_type"], as_of.date())
        rows[r["model_type"]] = (run_id, r)
        tracker.log_runs(tracker.run_row(spark, run_id, "daily-tree-models", f"{r['model_type']}-{as_of.date()}",
                                         params[r["model_type"]],
                                         {k: r[k] for k in ("accuracy", "precision", "recall", "f1", "roc_auc")},
                                         {"model_type": r["model_type"]}), f"{out}/tracker", now)
        tr.save_model(spark, m.models[r["model_type"]], f"{out}/models/{r['model_type']}",
                      {"model_type": r["model_type"], "features": m.design.feature_names,
                       "params": params[r["model_type"]], "run_id": run_id}, m.design.to_frame(spark))
    pairs = tr.feature_importances(m.models["random_forest"], m.design.feature_names)
    tr.rank_importances(spark, pairs, 20).withColumn("run_id", F.lit(rows["random_forest"][0])) \
        .write.mode("overwrite").parquet(f"{out}/importances")
    result = models.tree_models_daily_from(spark, m, as_of)
    best = result.where(F.col("is_best")).select("run_id", F.lit("is_best").alias("key"), F.lit("true").alias("value"))
    tracker.log_tags(best, f"{out}/tracker")
    champion, numbers = result.where("is_best").first(), spark.read.parquet(f"{out}/fitted_numbers").first()
    tr.save_model(spark, returns.return_pipeline(numbers["median_age"], numbers["amount_cut"], m.design,
                                                 m.models[champion["model_type"]]), f"{out}/champion",
                  {"model_type": champion["model_type"], "run_id": champion["run_id"], "features": m.design.feature_names})
    return result


def return_scoring(spark: SparkSession, tables: str, out: str) -> None:
    """Score every sale with the champion that the daily training job saved."""
    returns.sales_return_scoring(spark, tables, f"{out}/champion").write.mode("overwrite").parquet(f"{out}/return_scores")


def return_backtest(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Write the scores of the return model's backtest and its metrics per cut-off."""
    scored = stored(returns.return_model_backtest(spark, tables), "backtest")
    scored.write.mode("overwrite").parquet(f"{out}/backtest/scores")
    metrics = returns.backtest_metrics(scored, read_table(spark, tables, "sales_data"))
    metrics.write.mode("overwrite").parquet(f"{out}/backtest/metrics")
    return spark.read.parquet(f"{out}/backtest/metrics")


def gated_training(spark: SparkSession, tables: str, out: str, model_type: str = "random_forest",
                   hyperparams: dict | None = None, version: str = "1") -> DataFrame:
    """Fit, evaluate and gate the classifier; write its reports, log the run and
    package the model only when approved. Bad model types and parameters fail
    before any data is read."""
    hp = models.DEFAULT_HYPERPARAMS if hyperparams is None else hyperparams
    tr.classifier_spec(model_type, hp)
    now = dt.datetime.now(UTC)
    row, model, state, spec = models.gated_training(spark, tables, model_type, hp)
    summary = row.first().asDict()
    run_id = models.run_id_for("gated", model_type, json.dumps(hp, sort_keys=True), now.isoformat())
    tracker.log_runs(tracker.run_row(spark, run_id, "gated-training", model_type, hp,
                                     {k: v for k, v in summary.items() if isinstance(v, float)},
                                     {"model_type": model_type}), f"{out}/tracker", now)
    scored = models.scored_holdout(spark, tables, model, state)
    sinks.write_reports({
        "class_report": ev.classification_report(scored, []),
        "confusion": ev.confusion_matrix(scored, []),
        "roc": ev.roc_curve(scored, []),
        "pr": ev.pr_curve(scored, []),
        "thresholds": ev.threshold_sweep(scored, []),
    }, f"{out}/reports/{run_id}")
    if summary["approved"]:
        tr.save_model(spark, model, f"{out}/packages/{model_type}-v{version}",
                      {"model_type": model_type, "params": hp, "features": FEATURE_COLUMNS, "version": version,
                       "metrics": {k: v for k, v in summary.items() if isinstance(v, float)},
                       "untranslated_params": spec.untranslated}, state.to_frame(spark))
    return row


def classifier_tuning(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Choose the classifier's tree depth, log every candidate and save the chosen model."""
    return tuning.search_depth(spark, tables, f"{out}/tuning")


def mlp_training(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Train the dense network, appending the run, its parameters and its metrics
    of every epoch to the tracker tables that the tracker queries read. The running
    metrics of every few batches go to the job's outputs."""
    now = dt.datetime.now(UTC)
    result = mlp.train_mlp(spark, tables, f"{out}/mlp")
    run_id = models.run_id_for("mlp", now.isoformat())
    mlp.log_training(spark, result, tables, run_id, now)
    progress = mlp.training_progress(spark, result)
    progress.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{out}/running")
    return mlp.history_frame(spark, result)


def evaluation_logging(spark: SparkSession, tables: str, out: str) -> None:
    """Append every finished run's hold-out evaluation as eval_ metrics to the
    run metrics that the tracker queries read."""
    rows = tracker.metric_rows(holdout.evaluation_logging(spark, tables), dt.datetime.now(UTC))
    append_table(rows, tables, "run_metrics")


def deployment_validation(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Write each served model's validation result with the thresholds used."""
    res = tracking.deployment_validation(spark, tables).withColumns({
        "accuracy_threshold": F.lit(tracking.ACCURACY_MIN), "latency_threshold_ms": F.lit(tracking.LATENCY_MAX_MS),
        "validated_at": F.lit(dt.datetime.now(UTC))})
    res.write.mode("append").parquet(f"{out}/validations")
    return res


def promote(spark: SparkSession, tables: str, out: str, experiment: str = "2", model: str = "return-risk-00000"):
    """Append the promotion events to the registry log that the registry queries
    read, and log the promotion."""
    now = dt.datetime.now(UTC)
    events, state = tracking.promote(spark, tables, experiment, "accuracy", model, now)
    append_table(events, tables, "registry_events")
    events.select(F.lit(now).alias("at"), "name", "action", "version", "run_id", "stage") \
        .write.mode("append").parquet(f"{out}/promotions")
    return state


def release(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Promote every model's newest version that passes the accuracy gate, append
    the transitions to the registry log and keep a record of all decisions."""
    now = dt.datetime.now(UTC)
    events = read_table(spark, tables, "registry_events")
    path = f"{out}/releases/at={now:%Y%m%dT%H%M%S%f}"
    releases.release_decisions(events, read_table(spark, tables, "run_metrics")).write.parquet(path)
    # Read back, so that the log grows by exactly what was recorded.
    decided = spark.read.parquet(path)
    append_table(releases.release_events(decided, events, now), tables, "registry_events")
    return decided


JOBS = {"sales_etl": sales_etl, "preprocess_samples": preprocess_samples, "tree_models": tree_models, "gated_training": gated_training,
        "mlp_training": mlp_training, "evaluation_logging": evaluation_logging,
        "deployment_validation": deployment_validation, "promote": promote, "release": release,
        "return_scoring": return_scoring, "return_backtest": return_backtest, "classifier_tuning": classifier_tuning}


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="modelyard.jobs")
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    ap.add_argument("--out", required=True, help="folder for the job's outputs")
    args = ap.parse_args(argv)
    spark = build_session()
    JOBS[args.job](spark, args.tables, args.out)


if __name__ == "__main__":
    main()
