"""Choosing the sample classifier's tree depth by cross-validation."""

from __future__ import annotations

import datetime as dt
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import evaluation as ev
from modelyard.operators import splits as sp
from modelyard.operators import training as tr
from modelyard.plans import samples as smp
from modelyard.plans.models import DEFAULT_HYPERPARAMS, run_id_for
from modelyard.session import scratch_dir, stored
from modelyard.sources import tracker
from modelyard.sources.tables import FEATURE_COLUMNS, read_table

DEPTHS = (3, 5, 10)
FOLDS = 3
CANDIDATE = ["max_depth", "fold"]


def with_folds(rows: DataFrame, key: list[str], label: str, folds: int = FOLDS, seed: int = 42) -> DataFrame:
    """Deal the rows of each class in turn to ``fold`` 0 to folds - 1, in the order
    of a hash of their key, so that a class's folds differ by one row at most."""
    order = F.xxhash64(F.lit("fold"), F.lit(seed), *key)
    ranked = sp.rank_within(rows, [label], order, [F.col(k) for k in key], rows.count())
    return ranked.withColumn("fold", F.pmod("_rank", F.lit(folds)).cast("int")).drop("_rank")


def cross_validate(rows: DataFrame, specs: dict[int, tr.ClassifierSpec], at_once: int = 3) -> DataFrame:
    """(max_depth, fold, n_train, n_val, weighted_f1, roc_auc): every candidate
    fitted on all folds but one and judged on that one. ``at_once`` fits run side
    by side, as one alone leaves executors idle between its passes."""
    def fitted(task: tuple[int, int]) -> DataFrame:
        depth, fold = task
        model = tr.fit_classifier(rows.where(F.col("fold") != fold), FEATURE_COLUMNS, smp.LABEL, specs[depth])
        return tr.score(model, rows.where(F.col("fold") == fold), ["fold", F.col(smp.LABEL).alias("label")]).withColumn(
            "max_depth", F.lit(depth))

    tasks = [(depth, fold) for depth in specs for fold in range(FOLDS)]
    with ThreadPool(at_once) as pool:
        parts = pool.map(inheritable_thread_target(rows.sparkSession)(fitted), tasks)
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.union(part)
    scored = stored(scored, "fold-scores")
    f1 = ev.classification_report(scored, CANDIDATE).where("entry = 'weighted avg'").select(*CANDIDATE, F.col("f1").alias("weighted_f1"))
    sizes = scored.groupBy(*CANDIDATE).agg(F.count("*").alias("n_val"))
    return (sizes.join(f1, CANDIDATE).join(ev.roc_auc(scored, CANDIDATE).select(*CANDIDATE, "roc_auc"), CANDIDATE)
            .select(*CANDIDATE, (F.lit(rows.count()) - F.col("n_val")).alias("n_train"), "n_val", "weighted_f1", "roc_auc"))


def search_depth(spark: SparkSession, root: str, out: str, depths: tuple[int, ...] = DEPTHS) -> DataFrame:
    """Choose the depth with the best mean weighted F1 over the folds of the train
    rows, the smallest on a tie; fit it on all of them and judge it once on the
    test rows. Every candidate is logged as a run under ``out``/tracker and the
    chosen model saved as ``out``/model. Returns the folds' figures."""
    data, state = smp.preprocess(read_table(spark, root, "training_samples"))
    data = stored(data, "tuning-split")
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    specs = {depth: tr.classifier_spec("random_forest", {**DEFAULT_HYPERPARAMS, "max_depth": depth}) for depth in depths}
    found = stored(cross_validate(stored(with_folds(train, ["sample_id"], smp.LABEL), "folds"), specs), "fold-metrics")
    means = {r.max_depth: r for r in found.groupBy("max_depth").agg(
        F.avg("weighted_f1").alias("weighted_f1"), F.avg("roc_auc").alias("roc_auc")).collect()}
    best = min(means, key=lambda depth: (-means[depth].weighted_f1, depth))

    model = tr.fit_classifier(train, FEATURE_COLUMNS, smp.LABEL, specs[best])
    judged = stored(tr.score(model, test, [F.col(smp.LABEL).alias("label")]), "tuning-test")
    tested = {"test_weighted_f1": ev.classification_report(judged, []).where("entry = 'weighted avg'").first().f1,
              "test_roc_auc": ev.roc_auc(judged, []).first().roc_auc}
    now = dt.datetime.now(dt.timezone.utc)
    for depth, mean in means.items():
        metrics = {"weighted_f1": mean.weighted_f1, "roc_auc": mean.roc_auc} | (tested if depth == best else {})
        run = tracker.run_row(spark, run_id_for("tuning", str(depth), now.isoformat()), "classifier-tuning", "random_forest",
                              specs[depth].params, metrics, {"model_type": "random_forest", "chosen": str(depth == best).lower()})
        tracker.log_runs(run, f"{out}/tracker", now)
    tr.save_model(spark, model, f"{out}/model", {"model_type": "random_forest", "params": specs[best].params,
                                                 "features": FEATURE_COLUMNS, "metrics": tested}, state.to_frame(spark))
    return found.withColumn("chosen", F.col("max_depth") == best)


def hyperparameter_search(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated figures of every tree depth tried, and which was chosen."""
    return search_depth(spark, root, scratch_dir(spark, "tuning"))
