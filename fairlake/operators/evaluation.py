"""Evaluation of scored rows: accuracy, confusion counts, per-class reports, ranking quality and group metrics.

Every metric here is computed from conditional counts in a single hash aggregation per group, so the rows of a
run are combined map-side and a large run never lands whole in one task. The ROC area, which needs rows in
probability order, ranks distinct probabilities inside many small probability buckets and adds each bucket's
offset from a small table of bucket totals, instead of sorting a whole run in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LABEL, PREDICTION, PROBABILITY = "label", "prediction", "probability"


def one_score_per_row(scored: DataFrame, keys: Sequence[str] = ("run_id", "row_id")) -> DataFrame:
    """Keep one line per (run, row): repeated scoring lines are identical."""
    return scored.dropDuplicates(list(keys))


def evaluable(scored: DataFrame, needs: Sequence[str] = (LABEL, PREDICTION)) -> DataFrame:
    cond = None
    for c in needs:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return scored.where(cond)


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0."""
    return F.try_divide(num.cast("double"), den)


def _ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when den is 0 (the reporting convention for precision, recall and F1)."""
    return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))


def accuracy(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows, correct predictions and accuracy per group."""
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(PREDICTION) == F.col(LABEL)).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("rows"))


def confusion_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """The four counts of a binary confusion matrix per group, as columns tn, fp, fn, tp."""
    y, p = F.col(LABEL), F.col(PREDICTION)
    return scored.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def confusion_matrix(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Long form: one row per group, label and prediction in {0, 1}, empty cells included as 0."""
    counts = confusion_counts(scored, by)
    cells = F.array(*[
        F.struct(F.lit(lab).cast("long").alias(LABEL), F.lit(pred).cast("long").alias(PREDICTION),
                 F.col(name).alias("rows"))
        for lab, pred, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
    ])
    return counts.select(*by, F.inline(cells))


def classification_report(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Precision, recall, F1 and support per class seen in labels or predictions, with macro and weighted means.

    Computed from the confusion counts; any 0/0 is reported as 0.
    """
    c = confusion_counts(scored, by)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    per_class = {}
    for cls, hit, predicted, support in (("0", tn, tn + fn, tn + fp), ("1", tp, tp + fp, tp + fn)):
        p = _ratio_or_zero(hit, predicted)
        r = _ratio_or_zero(hit, support)
        f1 = _ratio_or_zero(2 * p * r, p + r)
        present = ((predicted + support) > 0).cast("double")
        per_class[cls] = (p, r, f1, support, present)
    k = per_class["0"][4] + per_class["1"][4]
    rows = []
    for cls, (p, r, f1, support, present) in per_class.items():
        rows.append(F.struct(F.lit(cls).alias("class"), p.alias("precision"), r.alias("recall"), f1.alias("f1"),
                             support.cast("long").alias("support"), (present > 0).alias("__keep")))
    macro = [(per_class["0"][i] * per_class["0"][4] + per_class["1"][i] * per_class["1"][4]) / k for i in range(3)]
    weighted = [_ratio_or_zero(per_class["0"][i] * per_class["0"][3] + per_class["1"][i] * per_class["1"][3], n)
                for i in range(3)]
    for name, vals in (("macro avg", macro), ("weighted avg", weighted)):
        rows.append(F.struct(F.lit(name).alias("class"), vals[0].alias("precision"), vals[1].alias("recall"),
                             vals[2].alias("f1"), n.cast("long").alias("support"), F.lit(True).alias("__keep")))
    return c.select(*by, F.inline(F.array(*rows))).where("__keep").drop("__keep")


def roc_auc(scored: DataFrame, by: Sequence[str], buckets: int = 1024) -> DataFrame:
    """Area under the ROC curve per group: the share of (positive, negative) pairs ranked correctly, ties half.

    Rows are first reduced to counts per distinct probability. Within a probability bucket the distinct values
    are ordered by a window partitioned by (group, bucket); the negatives of lower buckets come from a small
    table of bucket totals. No pair of rows is ever formed.
    """
    by = list(by)
    y = F.col(LABEL)
    per_value = scored.groupBy(*by, PROBABILITY).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    ).withColumn("__bucket", F.least(F.floor(F.col(PROBABILITY) * buckets), F.lit(buckets - 1)).cast("long"))
    bucket_totals = per_value.groupBy(*by, "__bucket").agg(F.sum("neg").alias("__bucket_neg"))
    offsets = bucket_totals.select(
        *by, "__bucket",
        (F.sum("__bucket_neg").over(Window.partitionBy(*by).orderBy("__bucket")) - F.col("__bucket_neg"))
        .alias("__neg_before_bucket"),
    )
    within = Window.partitionBy(*by, "__bucket").orderBy(PROBABILITY)
    ranked = per_value.withColumn(
        "__neg_before_in_bucket", F.sum("neg").over(within) - F.col("neg")
    ).join(offsets, [*by, "__bucket"])
    credit = F.col("pos") * (F.col("__neg_before_bucket") + F.col("__neg_before_in_bucket") + F.col("neg") * 0.5)
    agg = ranked.groupBy(*by).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(credit).alias("__credit"),
    )
    return agg.select(
        *by, "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("__credit") / (F.col("positives") * F.col("negatives"))).alias("auc"),
    )


def calibration_bins(scored: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """Rows, mean probability and observed positive rate per probability bin (1.0 falls in the last bin)."""
    b = F.least(F.floor(F.col(PROBABILITY) * bins), F.lit(bins - 1)).cast("long")
    return scored.withColumn("bin", b).groupBy(*by, "bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(PROBABILITY).alias("mean_probability"),
        (F.count_if(F.col(LABEL) == 1) / F.count(F.lit(1))).alias("positive_rate"),
    )


def threshold_sweep(scored: DataFrame, by: Sequence[str], thresholds: Sequence[float]) -> DataFrame:
    """Flagged rows, true- and false-positive rates and precision if rows with probability >= t were flagged."""
    y, p = F.col(LABEL), F.col(PROBABILITY)
    aggs = [F.count_if(y == 1).alias("__pos"), F.count_if(y == 0).alias("__neg")]
    for i, t in enumerate(thresholds):
        aggs += [F.count_if(p >= F.lit(t)).alias(f"__f{i}"), F.count_if((p >= F.lit(t)) & (y == 1)).alias(f"__tp{i}"),
                 F.count_if((p >= F.lit(t)) & (y == 0)).alias(f"__fp{i}")]
    wide = scored.groupBy(*by).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"__f{i}").alias("flagged"),
                 _ratio(F.col(f"__tp{i}"), F.col("__pos")).alias("tpr"),
                 _ratio(F.col(f"__fp{i}"), F.col("__neg")).alias("fpr"),
                 _ratio(F.col(f"__tp{i}"), F.col(f"__f{i}")).alias("precision"))
        for i, t in enumerate(thresholds)
    ])
    return wide.select(*by, F.inline(rows))


def group_rates(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows, accuracy, selection rate, true- and false-positive rates per group; undefined rates are NULL."""
    y, p = F.col(LABEL), F.col(PREDICTION)
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p == y).alias("__correct"),
        F.count_if(p == 1).alias("__selected"),
        F.count_if(y == 1).alias("__pos"),
        F.count_if((y == 1) & (p == 1)).alias("__tp"),
        F.count_if(y == 0).alias("__neg"),
        F.count_if((y == 0) & (p == 1)).alias("__fp"),
    )
    return agg.select(
        *by, "rows",
        _ratio(F.col("__correct"), F.col("rows")).alias("accuracy"),
        _ratio(F.col("__selected"), F.col("rows")).alias("selection_rate"),
        _ratio(F.col("__tp"), F.col("__pos")).alias("tpr"),
        _ratio(F.col("__fp"), F.col("__neg")).alias("fpr"),
    )


def gap(rate: str) -> Column:
    """Largest minus smallest non-NULL rate across groups; NULL when fewer than two groups have one."""
    return F.when(F.count(rate) >= 2, F.max(rate) - F.min(rate))


def cohort_recall(scored: DataFrame, by: Sequence[str], cohorts: dict[str, Column]) -> DataFrame:
    """Per group and named cohort: rows, rows predicted 1, and their share (NULL for an empty cohort)."""
    p = F.col(PREDICTION)
    aggs = []
    for i, cond in enumerate(cohorts.values()):
        aggs += [F.count_if(cond).alias(f"__n{i}"), F.count_if(cond & (p == 1)).alias(f"__h{i}")]
    wide = scored.groupBy(*by).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("cohort"), F.col(f"__n{i}").alias("rows"),
                 F.col(f"__h{i}").alias("predicted_high"),
                 _ratio(F.col(f"__h{i}"), F.col(f"__n{i}")).alias("recall"))
        for i, name in enumerate(cohorts)
    ])
    return wide.select(*by, F.inline(rows))
