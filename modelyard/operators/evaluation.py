"""Classifier evaluation as grouped aggregates.

Every operator takes ``by`` columns, so the metrics of many models (or
segments) come out of one pass. Curves are built from per-score counts: rows
are first reduced to one row per (group, distinct score) with positive and
negative counts (map-side combined), and only that table is ordered to form
running totals, part by part along the scores, so that no task orders a whole group.

Class 1 is the positive class; zero denominators give 0 unless stated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.joins import null_safe_join
from modelyard.session import stored


def _div0(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def usable_predictions(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """Rows with label and prediction present; exact repeated rows count once."""
    return df.where(F.col(label).isNotNull() & F.col(pred).isNotNull()).distinct()


def usable_scores(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Rows with label and score present; exact repeated rows count once."""
    return df.where(F.col(label).isNotNull() & F.col(score).isNotNull()).distinct()


# ------------------------------------------------------------------ counts

def confusion_cells(df: DataFrame, by: list[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """tp, fp, fn, tn per group in one aggregate."""
    lab, prd = F.col(label), F.col(pred)
    return df.groupBy(*by).agg(
        F.count_if((lab == 1) & (prd == 1)).alias("tp"),
        F.count_if((lab == 0) & (prd == 1)).alias("fp"),
        F.count_if((lab == 1) & (prd == 0)).alias("fn"),
        F.count_if((lab == 0) & (prd == 0)).alias("tn"),
    )


def binary_metrics(df: DataFrame, by: list[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """Accuracy; precision, recall and F1 of class 1."""
    c = confusion_cells(df, by, label, pred)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return c.select(
        *by, (tp + fp + fn + tn).alias("n"), "tp", "fp", "fn", "tn",
        _div0(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _div0(tp, tp + fp).alias("precision"),
        _div0(tp, tp + fn).alias("recall"),
        _div0(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def confusion_matrix(df: DataFrame, by: list[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """Long-form 2x2 confusion counts per group, empty cells as 0."""
    c = confusion_cells(df, by, label, pred)
    cells = F.array(*[
        F.struct(F.lit(l).alias("label"), F.lit(p).alias("prediction"), F.col(name).alias("count"))
        for l, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
    ])
    return c.select(*by, F.inline(cells))


def classification_report(df: DataFrame, by: list[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus 'accuracy',
    'macro avg' and 'weighted avg' rows, per group.

    Classes of a group are the values seen as label or prediction.
    """
    lab, prd = F.col(label), F.col(pred)
    roles = F.array(
        F.struct(lab.alias("cls"), F.lit(1).alias("is_label"), F.lit(0).alias("is_pred"),
                 (lab == prd).cast("int").alias("hit")),
        F.struct(prd.alias("cls"), F.lit(0).alias("is_label"), F.lit(1).alias("is_pred"),
                 F.lit(0).alias("hit")),
    )
    per_class = (df.select(*by, F.inline(roles))
                 .groupBy(*by, "cls")
                 .agg(F.sum("is_label").alias("support"), F.sum("is_pred").alias("predicted"),
                      F.sum("hit").alias("correct")))
    p = _div0(F.col("correct"), F.col("predicted"))
    r = _div0(F.col("correct"), F.col("support"))
    per_class = per_class.select(*by, F.col("cls"), p.alias("precision"), r.alias("recall"),
                                 "support", "correct")
    per_class = per_class.withColumn(
        "f1", _div0(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    totals = per_class.groupBy(*by).agg(
        F.sum("support").alias("n"), F.sum("correct").alias("correct_all"),
        F.avg("precision").alias("macro_p"), F.avg("recall").alias("macro_r"), F.avg("f1").alias("macro_f1"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    n = F.col("n")
    def entry(name, p, r, f):
        return F.struct(F.lit(name).alias("entry"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        n.cast("bigint").alias("support"))

    summary = totals.select(*by, F.inline(F.array(
        entry("accuracy", F.lit(None), F.lit(None), _div0(F.col("correct_all"), n)),
        entry("macro avg", F.col("macro_p"), F.col("macro_r"), F.col("macro_f1")),
        entry("weighted avg", _div0(F.col("wp"), n), _div0(F.col("wr"), n), _div0(F.col("wf"), n)),
    )))
    classes = per_class.select(*by, F.col("cls").cast("string").alias("entry"), "precision", "recall",
                               "f1", F.col("support").cast("bigint").alias("support"))
    return classes.unionByName(summary.withColumn("support", F.col("support").cast("bigint")))


# ------------------------------------------------------------------ score curves

def score_counts(df: DataFrame, by: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """One row per (group, distinct score): positives and negatives at that score."""
    return df.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"))


def _totals_before(rows: DataFrame, by: list[str], **sums: Column) -> DataFrame:
    """Per (group, part): each sum over the parts before it, as ``<name>_before``,
    and over the whole group, as ``<name>_all``."""
    per_part = rows.groupBy(*by, "part").agg(*[c.alias(n) for n, c in sums.items()])
    before = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select(*by, "part", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"{n}_before") for n in sums],
                           *[F.sum(n).over(Window.partitionBy(*by)).alias(f"{n}_all") for n in sums])


def _cumulative_desc(counts: DataFrame, by: list[str]) -> DataFrame:
    """Running positives/negatives with score >= s, the group totals, the
    1-based position ``idx`` of each score from the highest down, and the
    counts ``ntp``/``nfp`` at the next lower score (NULL at the lowest).

    The scores are cut into parts along (group, score); a part's running totals
    start from what the parts before it add up to.
    """
    down = F.col("score").desc()
    c = stored(counts.repartitionByRange(*by, down).withColumn("part", F.spark_partition_id()), "score-counts")
    key, groups = [*by, "part"], Window.partitionBy(*by)
    totals = _totals_before(c, by, p=F.sum("pos"), n=F.sum("neg"), scores=F.count("*"))
    heads = c.groupBy(*key).agg(F.max_by(F.struct("pos", "neg"), F.struct(F.col("score").isNotNull(), F.col("score"))).alias("head"))
    heads = heads.select(*key, F.lead("head").over(groups.orderBy("part")).alias("next_head"))
    o = Window.partitionBy(*key).orderBy(down)
    w = o.rowsBetween(Window.unboundedPreceding, 0)
    return null_safe_join(null_safe_join(c, totals, key), heads, key).select(
        *by, "part", "score", "pos", "neg",
        (F.col("p_before") + F.sum("pos").over(w)).alias("tps"),
        (F.col("n_before") + F.sum("neg").over(w)).alias("fps"),
        F.col("p_all").alias("P"), F.col("n_all").alias("N"),
        (F.col("scores_before") + F.row_number().over(o)).alias("idx"), F.col("scores_all").alias("n_scores"),
        F.coalesce(F.lead("pos").over(o), F.col("next_head.pos")).alias("ntp"),
        F.coalesce(F.lead("neg").over(o), F.col("next_head.neg")).alias("nfp"))


def _number_down(df: DataFrame, by: list[str], name: str) -> DataFrame:
    """Add ``name``: 1-based position of each row in its group by score from
    the highest down, counted per part and offset like the totals."""
    offsets = _totals_before(df, by, kept=F.count("*"))
    o = Window.partitionBy(*by, "part").orderBy(F.col("score").desc())
    return null_safe_join(df, offsets, [*by, "part"]).withColumn(name, F.col("kept_before") + F.row_number().over(o))


def roc_curve(df: DataFrame, by: list[str], label: str = "label", score: str = "score",
              drop_intermediate: bool = True) -> DataFrame:
    """ROC points per group: (0, 0) at +inf, then one point per distinct score
    (descending), collinear intermediate points dropped. Groups lacking a class
    give no rows."""
    counts = score_counts(df, by, label, score)
    cum = _cumulative_desc(counts, by).where((F.col("P") > 0) & (F.col("N") > 0))
    if drop_intermediate:
        # With one row per distinct score, the step into a point is its own
        # (pos, neg); a point is kept where the step changes.
        keep = ((F.col("idx") == 1) | (F.col("idx") == F.col("n_scores"))
                | (F.col("pos") != F.col("ntp")) | (F.col("neg") != F.col("nfp")))
        cum = cum.where(keep)
    # The points are numbered after their choice, which reads them twice.
    pts = _number_down(stored(cum.select(*by, "part", "score", "fps", "tps", "N", "P"), "roc-points"), by, "point")
    own = F.struct(F.col("point").cast("int").alias("point"), F.col("score").alias("threshold"),
                   _div0(F.col("fps"), F.col("N")).alias("fpr"), _div0(F.col("tps"), F.col("P")).alias("tpr"))
    start = F.struct(F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return _with_start(pts, by, F.col("point") == 1, start, own)


def _with_start(points: DataFrame, by: list[str], is_first: Column, start: Column, own: Column) -> DataFrame:
    """One row for each point, and one more where each group's curve starts."""
    return points.select(*by, F.inline(F.when(is_first, F.array(start, own)).otherwise(F.array(own))))


def roc_auc(df: DataFrame, by: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve, ties counting one half; NULL for one class.

    Each positive wins against the negatives scored below it (``N - fps`` at
    its score) and half the negatives sharing its score.
    """
    cum = _cumulative_desc(score_counts(df, by, label, score), by)
    agg = cum.groupBy(*by).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("N") - F.col("fps") + 0.5 * F.col("neg"))).alias("wins"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("wins") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return agg.select(*by, F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"), auc.alias("roc_auc"))


def pr_curve(df: DataFrame, by: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Precision-recall points per group: the end point (precision 1, recall 0)
    as point 0, then one point per distinct score from the highest down.
    Groups without positives give no rows."""
    cum = _cumulative_desc(score_counts(df, by, label, score), by).where(F.col("P") > 0)
    own = F.struct(F.col("idx").cast("int").alias("point"), F.col("score").alias("threshold"),
                   _div0(F.col("tps"), F.col("tps") + F.col("fps")).alias("precision"),
                   _div0(F.col("tps"), F.col("P")).alias("recall"))
    start = F.struct(F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                     F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return _with_start(cum, by, F.col("idx") == 1, start, own)


def average_precision(df: DataFrame, by: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Step sum of precision times recall gain over distinct scores; NULL without positives."""
    cum = _cumulative_desc(score_counts(df, by, label, score), by)
    prec = _div0(F.col("tps"), F.col("tps") + F.col("fps"))
    agg = cum.groupBy(*by).agg(F.sum(prec * F.col("pos")).alias("s"), F.max("P").alias("P"))
    return agg.select(*by, F.when(F.col("P") > 0, F.col("s") / F.col("P")).alias("average_precision"))


DEFAULT_THRESHOLDS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def threshold_sweep(df: DataFrame, by: list[str], label: str = "label", score: str = "score",
                    thresholds: list[float] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Precision, recall and F1 of class 1 predicting 1 when score >= t, for
    each t, from one conditional aggregate per group."""
    lab, sc = F.col(label), F.col(score)
    aggs = []
    for i, t in enumerate(thresholds):
        aggs += [F.count_if((lab == 1) & (sc >= t)).alias(f"tp{i}"),
                 F.count_if((lab != 1) & (sc >= t)).alias(f"fp{i}"),
                 F.count_if((lab == 1) & (sc < t)).alias(f"fn{i}")]
    wide = df.groupBy(*by).agg(*aggs)
    rows = []
    for i, t in enumerate(thresholds):
        tp, fp, fn = F.col(f"tp{i}"), F.col(f"fp{i}"), F.col(f"fn{i}")
        rows.append(F.struct(F.lit(float(t)).alias("threshold"), _div0(tp, tp + fp).alias("precision"),
                             _div0(tp, tp + fn).alias("recall"), _div0(2 * tp, 2 * tp + fp + fn).alias("f1")))
    return wide.select(*by, F.inline(F.array(*rows)))


# ------------------------------------------------------------------ gates

_METRIC_ALIASES = {"f1": "f1", "f1_score": "f1", "f1-score": "f1", "precision": "precision", "recall": "recall"}


def approval_gate(report: DataFrame, by: list[str], metric: str = "f1", threshold: float = 0.75) -> DataFrame:
    """Approve a group when the support-weighted metric reaches the threshold."""
    if metric not in _METRIC_ALIASES:
        raise ValueError(f"unknown gate metric {metric!r}")
    col = _METRIC_ALIASES[metric]
    return (report.where(F.col("entry") == "weighted avg")
            .select(*by, F.col(col).alias("metric_value"),
                    (F.col(col) >= F.lit(threshold)).alias("approved")))


def select_champion(candidates: DataFrame, by: list[str], metric: str = "f1",
                    preferred: str = "gradient_boosting") -> DataFrame:
    """Highest metric per group; among equal values the ``preferred`` model type
    wins, then the smallest run id."""
    order = F.struct(-F.col(metric), F.when(F.col("model_type") == preferred, 0).otherwise(1),
                     F.col("run_id"))
    return candidates.groupBy(*by).agg(
        F.min_by(F.struct("run_id", "model_type", metric), order).alias("w")
    ).select(*by, "w.run_id", "w.model_type", F.col(f"w.{metric}").alias(metric))
