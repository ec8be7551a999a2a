"""Evaluation of every tracked run from its stored hold-out predictions.

One pass per metric family computes the metrics of all runs at once; the
per-run results feed the approval gate, the champion choice and the
``eval_`` metrics logged back to the tracker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import json_string_map
from modelyard.operators import evaluation as ev
from modelyard.sources.tables import read_table

BY = ["run_id"]


def binary_metrics_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 of every run's hold-out predictions."""
    return ev.binary_metrics(_usable_rows(spark, root), BY)


def _usable_rows(spark: SparkSession, root: str) -> DataFrame:
    # exact repeats are judged on whole rows, so de-duplicate before projecting
    t = read_table(spark, root, "holdout_scores")
    return ev.usable_predictions(t).select("run_id", "label", "prediction")


def _usable_score_rows(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, root, "holdout_scores")
    return ev.usable_scores(t).select("run_id", "label", "score")


def confusion_counts_by_run(spark: SparkSession, root: str) -> DataFrame:
    """The 2x2 confusion counts of every run, empty cells as 0."""
    return ev.confusion_matrix(_usable_rows(spark, root), BY)


def classification_report_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy, macro and weighted rows, per run."""
    return ev.classification_report(_usable_rows(spark, root), BY)


def roc_curve_by_run(spark: SparkSession, root: str) -> DataFrame:
    """ROC points of every run's hold-out scores, collinear points dropped."""
    return ev.roc_curve(_usable_score_rows(spark, root), BY)


def roc_auc_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of every run (ties count one half)."""
    return ev.roc_auc(_usable_score_rows(spark, root), BY)


def pr_curve_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall points of every run: the end point, then one per distinct score."""
    return ev.pr_curve(_usable_score_rows(spark, root), BY)


def average_precision_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Average precision of every run: step sum of precision times recall gain."""
    return ev.average_precision(_usable_score_rows(spark, root), BY)


def threshold_sweep_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Class-1 precision, recall and F1 at cut-offs 0.1 to 0.9, per run."""
    return ev.threshold_sweep(_usable_score_rows(spark, root), BY)


def approval_gate_by_run(spark: SparkSession, root: str, metric: str = "f1",
                         threshold: float = 0.75) -> DataFrame:
    """Approve each run whose support-weighted F1 reaches the threshold."""
    return ev.approval_gate(classification_report_by_run(spark, root), BY, metric, threshold)


def champion_candidates(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Active, finished runs that have hold-out metrics, with their model type."""
    model_type = F.coalesce(json_string_map("tags")["model_type"], F.lit("Unknown"))
    live = (runs.where((F.col("lifecycle_stage") == "active") & (F.col("status") == "FINISHED"))
            .select("run_id", "experiment_id", model_type.alias("model_type")))
    return live.join(metrics.select("run_id", "f1"), "run_id")


def champion_by_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Each experiment's champion run by hold-out F1, gradient boosting winning ties."""
    cands = champion_candidates(read_table(spark, root, "runs"), binary_metrics_by_run(spark, root))
    return ev.select_champion(cands, ["experiment_id"])


def champion_tags(champions: DataFrame, at: dt.datetime) -> DataFrame:
    """Tag rows marking each champion run ``is_best``, ready to append to the run tags table."""
    return champions.select("run_id", F.lit("is_best").alias("key"), F.lit("true").alias("value"),
                            F.lit(at).alias("logged_at"))


def evaluation_metrics(binary: DataFrame, auc: DataFrame, ap: DataFrame) -> DataFrame:
    """Long ``eval_``-prefixed metric rows per run at step 0; NULL values give no row."""
    wide = (binary.select("run_id", "accuracy", "precision", "recall", "f1")
            .join(auc.select("run_id", "roc_auc"), "run_id", "left")
            .join(ap.select("run_id", "average_precision"), "run_id", "left"))
    names = ["accuracy", "precision", "recall", "f1", "roc_auc", "average_precision"]
    long = wide.select("run_id", F.inline(F.array(*[
        F.struct(F.lit(f"eval_{n}").alias("key"), F.col(n).cast("double").alias("value")) for n in names])))
    return long.where(F.col("value").isNotNull()).withColumn("step", F.lit(0).cast("bigint"))


def evaluation_logging(spark: SparkSession, root: str) -> DataFrame:
    """The eval_-prefixed metric rows to log back to each evaluated run."""
    return evaluation_metrics(binary_metrics_by_run(spark, root), roc_auc_by_run(spark, root),
                              average_precision_by_run(spark, root))


# Reference SQL (DuckDB) stating what each query returns.

_USABLE = "(SELECT DISTINCT * FROM holdout_scores WHERE label IS NOT NULL AND prediction IS NOT NULL)"
_USABLE_SCORES = "(SELECT DISTINCT * FROM holdout_scores WHERE label IS NOT NULL AND score IS NOT NULL)"

_CELLS = f"""
cells AS (
  SELECT run_id,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM {_USABLE} GROUP BY run_id)"""

BINARY_METRICS_BY_RUN_SQL = f"""
WITH {_CELLS}
SELECT run_id, tp + fp + fn + tn AS n, tp, fp, fn, tn,
       CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tp + fp + fn + tn) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM cells
"""

CONFUSION_COUNTS_BY_RUN_SQL = f"""
WITH {_CELLS}
SELECT run_id, 0 AS label, 0 AS prediction, tn AS count FROM cells
UNION ALL SELECT run_id, 0, 1, fp FROM cells
UNION ALL SELECT run_id, 1, 0, fn FROM cells
UNION ALL SELECT run_id, 1, 1, tp FROM cells
"""

CLASSIFICATION_REPORT_BY_RUN_SQL = f"""
WITH u AS {_USABLE},
roles AS (SELECT run_id, label AS cls, 1 AS is_label, 0 AS is_pred, (label = prediction)::INT AS hit FROM u
          UNION ALL SELECT run_id, prediction, 0, 1, 0 FROM u),
pc AS (SELECT run_id, cls, sum(is_label) AS support, sum(is_pred) AS predicted, sum(hit) AS correct
       FROM roles GROUP BY run_id, cls),
m AS (SELECT run_id, cls, support, correct,
             CASE WHEN predicted = 0 THEN 0.0 ELSE correct::DOUBLE / predicted END AS p,
             CASE WHEN support = 0 THEN 0.0 ELSE correct::DOUBLE / support END AS r FROM pc),
f AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM m),
t AS (SELECT run_id, sum(support) AS n, sum(correct) AS c, avg(p) AS mp, avg(r) AS mr, avg(f1) AS mf,
             sum(p * support) AS wp, sum(r * support) AS wr, sum(f1 * support) AS wf FROM f GROUP BY run_id)
SELECT run_id, CAST(cls AS VARCHAR) AS entry, p AS precision, r AS recall, f1, support::BIGINT AS support FROM f
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, c::DOUBLE / n, n::BIGINT FROM t
UNION ALL SELECT run_id, 'macro avg', mp, mr, mf, n::BIGINT FROM t
UNION ALL SELECT run_id, 'weighted avg', wp / n, wr / n, wf / n, n::BIGINT FROM t
"""

_SCORE_CUM = f"""
s AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM {_USABLE_SCORES} GROUP BY run_id, score),
c AS (SELECT run_id, score, pos, neg,
             sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tps,
             sum(neg) OVER (PARTITION BY run_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fps,
             sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N,
             row_number() OVER (PARTITION BY run_id ORDER BY score DESC) AS idx,
             count(*) OVER (PARTITION BY run_id) AS ns
      FROM s)"""

ROC_CURVE_BY_RUN_SQL = f"""
WITH {_SCORE_CUM},
d AS (SELECT *, tps - lag(tps, 1, 0) OVER (PARTITION BY run_id ORDER BY score DESC) AS dtp,
                fps - lag(fps, 1, 0) OVER (PARTITION BY run_id ORDER BY score DESC) AS dfp
      FROM c WHERE P > 0 AND N > 0),
e AS (SELECT *, lead(dtp) OVER (PARTITION BY run_id ORDER BY score DESC) AS ntp,
                lead(dfp) OVER (PARTITION BY run_id ORDER BY score DESC) AS nfp FROM d),
k AS (SELECT * FROM e WHERE idx = 1 OR idx = ns OR dtp <> ntp OR dfp <> nfp)
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY score DESC) AS INTEGER) AS point,
       score AS threshold, fps::DOUBLE / N AS fpr, tps::DOUBLE / P AS tpr FROM k
UNION ALL
SELECT run_id, 0, 'inf'::DOUBLE, 0.0, 0.0 FROM k WHERE idx = 1
"""

ROC_AUC_BY_RUN_SQL = f"""
WITH u AS {_USABLE_SCORES},
pos AS (SELECT run_id, score FROM u WHERE label = 1),
neg AS (SELECT run_id, score FROM u WHERE label <> 1),
runs AS (SELECT run_id, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label <> 1) AS n_neg
         FROM u GROUP BY run_id),
pairs AS (SELECT p.run_id, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS w
          FROM pos p JOIN neg n ON p.run_id = n.run_id GROUP BY p.run_id)
SELECT r.run_id, r.n_pos, r.n_neg,
       CASE WHEN r.n_pos > 0 AND r.n_neg > 0 THEN pairs.w / (r.n_pos * r.n_neg) END AS roc_auc
FROM runs r LEFT JOIN pairs ON r.run_id = pairs.run_id
"""

PR_CURVE_BY_RUN_SQL = f"""
WITH {_SCORE_CUM}
SELECT run_id, CAST(idx AS INTEGER) AS point, score AS threshold, tps::DOUBLE / (tps + fps) AS precision,
       tps::DOUBLE / P AS recall FROM c WHERE P > 0
UNION ALL
SELECT run_id, 0, NULL, 1.0, 0.0 FROM c WHERE P > 0 AND idx = 1
"""

AVERAGE_PRECISION_BY_RUN_SQL = f"""
WITH {_SCORE_CUM}
SELECT run_id, CASE WHEN max(P) > 0 THEN sum(tps::DOUBLE / (tps + fps) * pos) / max(P) END AS average_precision
FROM c GROUP BY run_id
"""

THRESHOLD_SWEEP_BY_RUN_SQL = f"""
WITH u AS {_USABLE_SCORES},
t AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS threshold),
k AS (SELECT u.run_id, t.threshold,
             count(*) FILTER (WHERE label = 1 AND score >= t.threshold) AS tp,
             count(*) FILTER (WHERE label <> 1 AND score >= t.threshold) AS fp,
             count(*) FILTER (WHERE label = 1 AND score < t.threshold) AS fn
      FROM u, t GROUP BY u.run_id, t.threshold)
SELECT run_id, threshold,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM k
"""

APPROVAL_GATE_BY_RUN_SQL = f"""
WITH r AS ({CLASSIFICATION_REPORT_BY_RUN_SQL})
SELECT run_id, f1 AS metric_value, f1 >= 0.75 AS approved FROM r WHERE entry = 'weighted avg'
"""

CHAMPION_BY_EXPERIMENT_SQL = f"""
WITH m AS ({BINARY_METRICS_BY_RUN_SQL}),
c AS (SELECT r.experiment_id, r.run_id,
             coalesce(json_extract_string(r.tags, '$."model_type"'), 'Unknown') AS model_type, m.f1
      FROM runs r JOIN m ON r.run_id = m.run_id
      WHERE r.lifecycle_stage = 'active' AND r.status = 'FINISHED'),
o AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY f1 DESC,
                 CASE WHEN model_type = 'gradient_boosting' THEN 0 ELSE 1 END, run_id) AS rn FROM c)
SELECT experiment_id, run_id, model_type, f1 FROM o WHERE rn = 1
"""

EVALUATION_LOGGING_SQL = f"""
WITH m AS ({BINARY_METRICS_BY_RUN_SQL}),
a AS ({ROC_AUC_BY_RUN_SQL}),
p AS ({AVERAGE_PRECISION_BY_RUN_SQL}),
w AS (SELECT m.run_id, m.accuracy, m.precision, m.recall, m.f1, a.roc_auc, p.average_precision
      FROM m LEFT JOIN a ON m.run_id = a.run_id LEFT JOIN p ON m.run_id = p.run_id),
l AS (SELECT run_id, 'eval_accuracy' AS key, accuracy AS value FROM w
      UNION ALL SELECT run_id, 'eval_precision', precision FROM w
      UNION ALL SELECT run_id, 'eval_recall', recall FROM w
      UNION ALL SELECT run_id, 'eval_f1', f1 FROM w
      UNION ALL SELECT run_id, 'eval_roc_auc', roc_auc FROM w
      UNION ALL SELECT run_id, 'eval_average_precision', average_precision FROM w)
SELECT run_id, key, value, 0::BIGINT AS step FROM l WHERE value IS NOT NULL
"""


def champion_run_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tag rows (run_id, 'is_best', 'true') for each experiment's champion, ready
    to append to the tracker's tag table."""
    champs = champion_by_experiment(spark, root)
    return champs.select("experiment_id", "run_id", F.lit("is_best").alias("key"), F.lit("true").alias("value"))


CHAMPION_RUN_TAGS_SQL = f"""
SELECT experiment_id, run_id, 'is_best' AS key, 'true' AS value FROM ({CHAMPION_BY_EXPERIMENT_SQL})
"""
