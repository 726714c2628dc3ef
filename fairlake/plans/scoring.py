"""Reports over the scored hold-out rows of trained models: quality, calibration, failures and fairness per run."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairlake.operators.deliveries import latest_version
from fairlake.operators.evaluation import (
    accuracy,
    calibration_bins,
    classification_report,
    cohort_recall,
    confusion_matrix,
    evaluable,
    gap,
    group_rates,
    one_score_per_row,
    roc_auc,
    threshold_sweep,
)
from fairlake.operators.intervals import gap_intervals
from fairlake.plans.census import GOLD_FEATURES, SILVER_ROWS_SQL, census_silver
from fairlake.sources.deliveries import read_features, read_scored_rows

# Equal ranges of probability in which a threshold is first looked for.
PROBABILITY_RANGES = 4096
RUN = ["run_id"]
RUN_VARIANT = ["run_id", "variant"]
THRESHOLDS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def cohorts() -> dict:
    """Cohorts of the headline comparison: high-income women and high-income men (sex is 1 for men)."""
    return {
        "female_high": (F.col("label") == 1) & (F.col("sex") == 0),
        "male_high": (F.col("label") == 1) & (F.col("sex") == 1),
    }


def _scores(spark: SparkSession, data_dir: str, needs=("label", "prediction")) -> DataFrame:
    return evaluable(one_score_per_row(read_scored_rows(spark, data_dir)), needs)


def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's accuracy on its distinct, evaluable scored rows."""
    return accuracy(_scores(spark, data_dir), RUN_VARIANT).select("run_id", "variant", "rows", "correct", "accuracy")


def fairness_gap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's gaps between women and men, with 95% confidence intervals that tell unfairness from chance."""
    return gap_intervals(_scores(spark, data_dir), RUN_VARIANT)


def confusion_matrix_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's four confusion cells, empty cells as 0."""
    return confusion_matrix(_scores(spark, data_dir), RUN)


def classification_report_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and support-weighted means, per run."""
    return classification_report(_scores(spark, data_dir), RUN)


def roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of each run's probabilities."""
    return roc_auc(_scores(spark, data_dir, ("label", "probability")), RUN)


def calibration_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability against observed positive rate in ten probability bins, per run."""
    return calibration_bins(_scores(spark, data_dir, ("label", "probability")), RUN)


def calibration_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration per run and sex group: mean probability against observed positive rate in ten bins, so a
    model that is calibrated overall but not for women shows up."""
    return calibration_bins(_scores(spark, data_dir, ("label", "probability")), ["run_id", "sex"])


def threshold_sweep_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates and precision per run if the decision threshold moved from 0.1 to 0.9."""
    return threshold_sweep(_scores(spark, data_dir, ("label", "probability")), RUN, THRESHOLDS)


def rescore_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of runs of one variant: rows both scored, how many predictions differ, largest probability gap.

    Pairs are formed only between runs (a small table); rows meet through an equi-join on (variant, row_id).
    """
    scores = one_score_per_row(read_scored_rows(spark, data_dir)).select(
        "variant", "run_id", "row_id", "prediction", "probability")
    runs = scores.select("variant", "run_id").distinct()
    pairs = runs.alias("a").join(
        runs.alias("b"), (F.col("a.variant") == F.col("b.variant")) & (F.col("a.run_id") < F.col("b.run_id"))
    ).select(F.col("a.variant").alias("variant"), F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b"))
    predicted = scores.where(F.col("prediction").isNotNull())
    a, b = predicted.alias("a"), predicted.alias("b")
    shared = a.join(b, (F.col("a.variant") == F.col("b.variant")) & (F.col("a.row_id") == F.col("b.row_id"))
                    & (F.col("a.run_id") < F.col("b.run_id"))).groupBy(
        F.col("a.variant").alias("variant"), F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")
    ).agg(
        F.count(F.lit(1)).alias("shared"),
        F.count_if(F.col("a.prediction") != F.col("b.prediction")).alias("disagree"),
        F.max(F.abs(F.col("a.probability") - F.col("b.probability"))).alias("max_probability_gap"),
    )
    return pairs.join(shared, ["variant", "run_a", "run_b"], "left").select(
        "variant", "run_a", "run_b",
        F.coalesce(F.col("shared"), F.lit(0)).cast("long").alias("shared"),
        F.coalesce(F.col("disagree"), F.lit(0)).cast("long").alias("disagree"),
        "max_probability_gap",
    )


def scoring_failures_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: all lines, distinct rows, repeats, and rows lacking a prediction, a label or a race."""
    per_row = read_scored_rows(spark, data_dir).groupBy("run_id", "row_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.first("variant").alias("variant"),
        F.max(F.col("prediction").isNull()).alias("np"),
        F.max(F.col("label").isNull()).alias("nl"),
        F.max(F.col("race").isNull()).alias("nr"),
        F.min("scored_at").alias("first"),
        F.max("scored_at").alias("last"),
    )
    return per_row.groupBy("run_id").agg(
        F.first("variant").alias("variant"),
        F.sum("lines").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("lines") - F.count(F.lit(1))).cast("long").alias("repeated"),
        F.count_if("np").alias("no_prediction"),
        F.count_if("nl").alias("no_label"),
        F.count_if("nr").alias("no_race"),
        F.min("first").alias("first_scored"),
        F.max("last").alias("last_scored"),
    )


def metrics_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, selection rate, true- and false-positive rates per run and sex."""
    return group_rates(_scores(spark, data_dir), ["run_id", "variant", "sex"]).select(
        "run_id", "variant", "sex", "rows", "accuracy", "selection_rate", "tpr", "fpr")


def metrics_by_sex_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, selection rate and true-positive rate per run, sex and race (NULL race its own group)."""
    return group_rates(_scores(spark, data_dir), ["run_id", "sex", "race"]).select(
        "run_id", "sex", "race", "rows", "accuracy", "selection_rate", "tpr")


def fairness_gaps_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: overall accuracy and the largest gap between sex groups in selection, true- and false-positive rate."""
    groups = metrics_by_group(spark, data_dir)
    right = F.round(F.col("accuracy") * F.col("rows"))
    return groups.groupBy("run_id", "variant").agg(
        (F.sum(right) / F.sum("rows")).alias("accuracy"), gap("selection_rate").alias("selection_rate_gap"),
        gap("tpr").alias("tpr_gap"), gap("fpr").alias("fpr_gap"),
    ).withColumn("equalized_odds_gap", F.greatest("tpr_gap", "fpr_gap"))


def cohort_recall_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many high-income women and high-income men each run recognises."""
    return cohort_recall(_scores(spark, data_dir, ("prediction",)), RUN_VARIANT, cohorts())


def disparate_impact_by_run(spark: SparkSession, data_dir: str, rule: float = 0.8) -> DataFrame:
    """Selection rate of women over men per run, and whether it meets the four-fifths rule."""
    s = _scores(spark, data_dir, ("prediction",))
    p, sex = F.col("prediction"), F.col("sex")
    agg = s.groupBy("run_id", "variant").agg(
        F.try_divide(F.count_if((sex == 0) & (p == 1)).cast("double"), F.count_if(sex == 0)).alias("rate_female"),
        F.try_divide(F.count_if((sex == 1) & (p == 1)).cast("double"), F.count_if(sex == 1)).alias("rate_male"),
    )
    ratio = F.try_divide(F.col("rate_female"), F.col("rate_male"))
    return agg.select("run_id", "variant", "rate_female", "rate_male", ratio.alias("ratio"),
                      (ratio >= F.lit(rule)).alias("passes"))


def accuracy_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and recall per run and collection district.

    The district of a person comes from its latest feature line. Scores meet persons on row_id, which is not
    skewed; the skewed district key is only aggregated on, with map-side combining.
    """
    district = latest_version(read_features(spark, data_dir).select("row_id", "district_id", "received_at")).select(
        "row_id", "district_id")
    s = _scores(spark, data_dir).join(district, "row_id")
    y, p = F.col("label"), F.col("prediction")
    agg = s.groupBy("run_id", "district_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p == y).alias("__correct"),
        F.count_if(y == 1).alias("positives"),
        F.count_if((y == 1) & (p == 1)).alias("__tp"),
    )
    return agg.select("run_id", "district_id", "rows", (F.col("__correct") / F.col("rows")).alias("accuracy"),
                      "positives", F.try_divide(F.col("__tp").cast("double"), F.col("positives")).alias("recall"))


SLICE_ATTRIBUTES = ["education_num", "marital_status", "native_country", "occupation", "race", "relationship", "sex", "workclass"]


def error_slices_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error rate of each run in every population group of one or two attributes, against the run's overall rate.

    Rows are first counted per run and combination of all attributes, so only these counts are repeated for the slices.
    """
    people = census_silver(spark, data_dir, columns=["row_id", *SLICE_ATTRIBUTES]).withColumn("education_num", F.col("education_num").cast("string"))
    wrong = F.col("label") != F.col("prediction")
    scores = _scores(spark, data_dir).select("run_id", "row_id", wrong.cast("long").alias("wrong"))
    cells = scores.join(people, "row_id").groupBy("run_id", *SLICE_ATTRIBUTES).agg(F.count(F.lit(1)).alias("rows"), F.sum("wrong").alias("errors"))

    def group(a: str, b: str | None) -> F.Column:
        second = F.lit(None).cast("string")
        return F.struct(F.lit(a).alias("attribute_1"), F.col(a).alias("value_1"), (F.lit(b) if b else second).alias("attribute_2"),
                        (F.col(b) if b else second).alias("value_2"))

    groups = F.array(*(group(a, None) for a in SLICE_ATTRIBUTES), *(group(a, b) for a, b in combinations(SLICE_ATTRIBUTES, 2)))
    keys = ["attribute_1", "value_1", "attribute_2", "value_2"]
    slices = cells.select("run_id", "rows", "errors", F.explode(groups).alias("g")).select("run_id", "g.*", "rows", "errors").groupBy(
        "run_id", *keys).agg(F.sum("rows").alias("rows"), F.sum("errors").alias("errors"))
    # every row is in exactly one slice of the first attribute alone
    runs = slices.where((F.col("attribute_1") == SLICE_ATTRIBUTES[0]) & F.col("attribute_2").isNull()).groupBy("run_id").agg(
        F.try_divide(F.sum("errors").cast("double"), F.sum("rows")).alias("overall"))
    rate = F.col("errors") / F.col("rows")
    return slices.join(runs, "run_id").select("run_id", *keys, "rows", "errors", rate.alias("error_rate"), F.try_divide(rate, F.col("overall")).alias("lift"))


def equal_opportunity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the women's decision threshold at which high-income women are recognised at least as often as
    high-income men at 0.5, with the rates and the accuracy before and after.

    The threshold is found in two steps, first its probability range and then the value in it, so that a run's
    probabilities are never ranked in one task.
    """
    s = _scores(spark, data_dir, ("label", "probability"))
    y, p, woman, man = F.col("label"), F.col("probability"), F.col("sex") == 0, F.col("sex") == 1
    men = s.where(y == 1).groupBy("run_id").agg(
        F.count_if(man).alias("men"), F.count_if(man & (p >= 0.5)).alias("men_found"), F.count_if(woman).alias("women"))
    values = s.where(woman & (y == 1)).groupBy("run_id", "probability").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "range", F.floor(p * PROBABILITY_RANGES))
    above = Window.partitionBy("run_id").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    enough = F.col("reached") * F.col("men") >= F.col("men_found") * F.col("women")
    first = (values.groupBy("run_id", "range").agg(F.sum("n").alias("n"))
             .withColumn("above", F.coalesce(F.sum("n").over(above), F.lit(0))).withColumn("reached", F.col("above") + F.col("n"))
             .join(men.where("men > 0"), "run_id").where(enough)
             .groupBy("run_id").agg(F.max_by(F.struct("range", "above", "men", "men_found", "women"), "range").alias("r")).select("run_id", "r.*"))
    down = Window.partitionBy("run_id").orderBy(F.desc("probability"))
    found = (values.join(first, ["run_id", "range"]).withColumn("reached", F.col("above") + F.sum("n").over(down)).where(enough)
             .groupBy("run_id").agg(F.max("probability").alias("women_threshold")))
    after = F.col("women_threshold")
    share = lambda part, whole: F.try_divide(F.count_if(part).cast("double"), F.count_if(whole))
    flagged = lambda threshold: p >= F.when(woman, threshold).otherwise(0.5)
    known = lambda value: F.when(F.first(after).isNotNull(), value)
    return s.join(found, "run_id", "left").groupBy("run_id").agg(
        F.first("variant").alias("variant"), share(man & (y == 1) & (p >= 0.5), man & (y == 1)).alias("men_tpr"),
        F.first(after).alias("women_threshold"),
        share(woman & (y == 1) & (p >= 0.5), woman & (y == 1)).alias("women_tpr_before"),
        known(share(woman & (y == 1) & (p >= after), woman & (y == 1))).alias("women_tpr_after"),
        share(woman & (y == 0) & (p >= 0.5), woman & (y == 0)).alias("women_fpr_before"),
        known(share(woman & (y == 0) & (p >= after), woman & (y == 0))).alias("women_fpr_after"),
        share(flagged(F.lit(0.5)) == (y == 1), F.lit(True)).alias("accuracy_before"),
        known(share(flagged(after) == (y == 1), F.lit(True))).alias("accuracy_after"))


def outdated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows whose person record arrived, or changed in a model feature, only after scoring.

    Only scores older than the person's latest line meet the full records. A line delivered again without a change
    makes no score outdated, and scores without a time or without any record are left out.
    """
    lines = read_features(spark, data_dir).select("row_id", "received_at", *GOLD_FEATURES)
    latest = lines.groupBy("row_id").agg(F.max("received_at").alias("latest_received_at"))
    scores = one_score_per_row(read_scored_rows(spark, data_dir)).select("run_id", "row_id", "scored_at")
    older = scores.join(latest, "row_id").where("scored_at < latest_received_at")
    known = F.when(F.col("received_at") <= F.col("scored_at"), F.col("received_at"))
    record = F.struct(*sorted(GOLD_FEATURES))
    pairs = older.join(lines, "row_id").groupBy("run_id", "row_id").agg(
        F.first("scored_at").alias("scored_at"), F.max(known).alias("used_received_at"), F.max("received_at").alias("latest_received_at"),
        F.max_by(record, known).alias("__used"), F.max_by(record, "received_at").alias("__latest"))
    changed = F.array_compact(F.array(*(
        F.when(F.col("used_received_at").isNotNull() & ~F.col(f"__used.{c}").eqNullSafe(F.col(f"__latest.{c}")), F.lit(c)) for c in sorted(GOLD_FEATURES))))
    return pairs.select("run_id", "row_id", "scored_at", "used_received_at", "latest_received_at", changed.alias("changed_features")).where(
        F.col("used_received_at").isNull() | (F.size("changed_features") > 0))


# --- reference SQL (DuckDB) ------------------------------------------------------------------------------------

_DISTINCT = "SELECT DISTINCT ON (run_id, row_id) * FROM scored_rows"
_EVAL = f"WITH s AS (SELECT * FROM ({_DISTINCT}) d WHERE label IS NOT NULL AND prediction IS NOT NULL)"
_PROB = f"WITH s AS (SELECT * FROM ({_DISTINCT}) d WHERE label IS NOT NULL AND probability IS NOT NULL)"
_PRED = f"WITH s AS (SELECT * FROM ({_DISTINCT}) d WHERE prediction IS NOT NULL)"


def _div(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE ({num})::DOUBLE / ({den}) END"


def _slice_sql(a: str, b: str | None) -> str:
    second = f"'{b}' AS attribute_2, {b}::VARCHAR AS value_2" if b else "NULL::VARCHAR AS attribute_2, NULL::VARCHAR AS value_2"
    return (f"SELECT run_id, '{a}' AS attribute_1, {a}::VARCHAR AS value_1, {second}, count(*) AS rows, "
            f"count_if(prediction <> label) AS errors FROM j GROUP BY ALL")


_SLICES = " UNION ALL ".join([*(_slice_sql(a, None) for a in SLICE_ATTRIBUTES), *(_slice_sql(a, b) for a, b in combinations(SLICE_ATTRIBUTES, 2))])
ERROR_SLICES_BY_RUN_SQL = f"""{_EVAL},
j AS (SELECT s.run_id, s.label, s.prediction, {", ".join(f"c.{a}" for a in SLICE_ATTRIBUTES)} FROM s JOIN ({SILVER_ROWS_SQL}) c ON s.row_id = c.row_id),
o AS (SELECT run_id, count_if(prediction <> label)::DOUBLE / count(*) AS overall FROM j GROUP BY run_id)
SELECT x.*, errors::DOUBLE / rows AS error_rate, CASE WHEN overall > 0 THEN errors::DOUBLE / rows / overall END AS lift
FROM ({_SLICES}) x JOIN o ON x.run_id = o.run_id"""
EQUAL_OPPORTUNITY_THRESHOLDS_SQL = f"""{_PROB},
m AS (SELECT run_id, count_if(sex = 1) AS men, count_if(sex = 1 AND probability >= 0.5) AS found, count_if(sex = 0) AS women
      FROM s WHERE label = 1 GROUP BY run_id),
w AS (SELECT m.run_id, max(a.probability) AS thr FROM m JOIN s a ON a.run_id = m.run_id AND a.sex = 0 AND a.label = 1
      WHERE m.men > 0 AND m.men * (SELECT count(*) FROM s b WHERE b.run_id = a.run_id AND b.sex = 0 AND b.label = 1
                                   AND b.probability >= a.probability) >= m.found * m.women GROUP BY m.run_id),
x AS (SELECT s.*, thr, probability >= 0.5 AS f0, probability >= CASE WHEN sex = 0 THEN thr ELSE 0.5 END AS f1
      FROM s LEFT JOIN w ON s.run_id = w.run_id)
SELECT run_id, any_value(variant) AS variant, {_div("count_if(sex = 1 AND label = 1 AND f0)", "count_if(sex = 1 AND label = 1)")} AS men_tpr,
       any_value(thr) AS women_threshold,
       {_div("count_if(sex = 0 AND label = 1 AND f0)", "count_if(sex = 0 AND label = 1)")} AS women_tpr_before,
       CASE WHEN any_value(thr) IS NOT NULL THEN {_div("count_if(sex = 0 AND label = 1 AND f1)", "count_if(sex = 0 AND label = 1)")} END AS women_tpr_after,
       {_div("count_if(sex = 0 AND label = 0 AND f0)", "count_if(sex = 0 AND label = 0)")} AS women_fpr_before,
       CASE WHEN any_value(thr) IS NOT NULL THEN {_div("count_if(sex = 0 AND label = 0 AND f1)", "count_if(sex = 0 AND label = 0)")} END AS women_fpr_after,
       count_if(f0 = (label = 1))::DOUBLE / count(*) AS accuracy_before,
       CASE WHEN any_value(thr) IS NOT NULL THEN count_if(f1 = (label = 1))::DOUBLE / count(*) END AS accuracy_after
FROM x GROUP BY run_id"""
OUTDATED_SCORES_SQL = f"""WITH s AS ({_DISTINCT}),
l AS (SELECT DISTINCT row_id, received_at, {", ".join(GOLD_FEATURES)} FROM census_features),
z AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC) = 1),
p AS (SELECT s.run_id, s.row_id, s.scored_at, u.received_at AS used_received_at, z.received_at AS latest_received_at,
        CASE WHEN u.received_at IS NULL THEN [] ELSE list_filter([{", ".join(
            f"CASE WHEN u.{c} IS DISTINCT FROM z.{c} THEN '{c}' END" for c in sorted(GOLD_FEATURES))}], lambda x: x IS NOT NULL) END AS changed_features
      FROM s JOIN z ON s.row_id = z.row_id ASOF LEFT JOIN l u ON s.row_id = u.row_id AND s.scored_at >= u.received_at)
SELECT * FROM p WHERE used_received_at IS NULL OR len(changed_features) > 0"""
ACCURACY_BY_RUN_SQL = f"""{_EVAL}
SELECT run_id, any_value(variant) AS variant, count(*) AS rows, count_if(prediction = label) AS correct,
       count_if(prediction = label)::DOUBLE / count(*) AS accuracy FROM s GROUP BY run_id"""
CONFUSION_MATRIX_BY_RUN_SQL = f"""{_EVAL}
SELECT r.run_id, c.label, c.prediction,
       (SELECT count(*) FROM s WHERE s.run_id = r.run_id AND s.label = c.label AND s.prediction = c.prediction) AS rows
FROM (SELECT DISTINCT run_id FROM s) r, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) c(label, prediction)"""
CLASSIFICATION_REPORT_BY_RUN_SQL = f"""{_EVAL},
c AS (SELECT run_id, k.cls,
        count_if(label = k.cls AND prediction = k.cls) AS hit, count_if(prediction = k.cls) AS predicted,
        count_if(label = k.cls) AS support, count(*) AS n
      FROM s, (VALUES (0), (1)) k(cls) GROUP BY run_id, k.cls),
m AS (SELECT run_id, cls, support, n,
        CASE WHEN predicted = 0 THEN 0.0 ELSE hit::DOUBLE / predicted END AS p,
        CASE WHEN support = 0 THEN 0.0 ELSE hit::DOUBLE / support END AS r
      FROM c WHERE predicted + support > 0),
f AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM m)
SELECT run_id, cls::VARCHAR AS class, p AS precision, r AS recall, f1, support FROM f
UNION ALL
SELECT run_id, 'macro avg', avg(p), avg(r), avg(f1), any_value(n) FROM f GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(p * support) / any_value(n), sum(r * support) / any_value(n),
       sum(f1 * support) / any_value(n), any_value(n) FROM f GROUP BY run_id"""
ROC_AUC_BY_RUN_SQL = f"""{_PROB},
v AS (SELECT run_id, probability, count_if(label = 1) AS pos, count_if(label = 0) AS neg
      FROM s GROUP BY run_id, probability),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY probability
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM v)
SELECT run_id, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM c GROUP BY run_id"""
CALIBRATION_BY_RUN_SQL = f"""{_PROB}
SELECT run_id, least(floor(10 * probability), 9)::BIGINT AS bin, count(*) AS rows,
       avg(probability) AS mean_probability, count_if(label = 1)::DOUBLE / count(*) AS positive_rate
FROM s GROUP BY run_id, bin"""
CALIBRATION_BY_SEX_SQL = f"""{_PROB}
SELECT run_id, sex, least(floor(10 * probability), 9)::BIGINT AS bin, count(*) AS rows,
       avg(probability) AS mean_probability, count_if(label = 1)::DOUBLE / count(*) AS positive_rate
FROM s GROUP BY run_id, sex, bin"""
THRESHOLD_SWEEP_BY_RUN_SQL = f"""{_PROB}
SELECT run_id, t.threshold, count_if(probability >= t.threshold) AS flagged,
  {_div("count_if(probability >= t.threshold AND label = 1)", "count_if(label = 1)")} AS tpr,
  {_div("count_if(probability >= t.threshold AND label = 0)", "count_if(label = 0)")} AS fpr,
  {_div("count_if(probability >= t.threshold AND label = 1)", "count_if(probability >= t.threshold)")} AS precision
FROM s, (VALUES (0.1::DOUBLE), (0.2::DOUBLE), (0.3::DOUBLE), (0.4::DOUBLE), (0.5::DOUBLE), (0.6::DOUBLE),
               (0.7::DOUBLE), (0.8::DOUBLE), (0.9::DOUBLE)) t(threshold)
GROUP BY run_id, t.threshold"""
RESCORE_DISAGREEMENTS_SQL = f"""WITH s AS ({_DISTINCT}),
runs AS (SELECT DISTINCT variant, run_id FROM s),
p AS (SELECT a.variant, a.run_id AS run_a, b.run_id AS run_b FROM runs a JOIN runs b
      ON a.variant = b.variant AND a.run_id < b.run_id),
x AS (SELECT a.variant, a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared,
        count_if(a.prediction <> b.prediction) AS disagree,
        max(abs(a.probability - b.probability)) AS max_probability_gap
      FROM s a JOIN s b ON a.variant = b.variant AND a.row_id = b.row_id AND a.run_id < b.run_id
      WHERE a.prediction IS NOT NULL AND b.prediction IS NOT NULL GROUP BY ALL)
SELECT p.variant, p.run_a, p.run_b, coalesce(x.shared, 0) AS shared, coalesce(x.disagree, 0) AS disagree,
       x.max_probability_gap
FROM p LEFT JOIN x ON p.variant = x.variant AND p.run_a = x.run_a AND p.run_b = x.run_b"""
SCORING_FAILURES_BY_RUN_SQL = f"""WITH d AS ({_DISTINCT})
SELECT r.run_id, r.variant, r.lines, r.distinct_rows, r.lines - r.distinct_rows AS repeated,
       (SELECT count_if(prediction IS NULL) FROM d WHERE d.run_id = r.run_id) AS no_prediction,
       (SELECT count_if(label IS NULL) FROM d WHERE d.run_id = r.run_id) AS no_label,
       (SELECT count_if(race IS NULL) FROM d WHERE d.run_id = r.run_id) AS no_race,
       r.first_scored, r.last_scored
FROM (SELECT run_id, any_value(variant) AS variant, count(*) AS lines, count(DISTINCT row_id) AS distinct_rows,
             min(scored_at) AS first_scored, max(scored_at) AS last_scored
      FROM scored_rows GROUP BY run_id) r"""
METRICS_BY_GROUP_SQL = f"""{_EVAL}
SELECT run_id, any_value(variant) AS variant, sex, count(*) AS rows,
       count_if(prediction = label)::DOUBLE / count(*) AS accuracy,
       count_if(prediction = 1)::DOUBLE / count(*) AS selection_rate,
       {_div("count_if(label = 1 AND prediction = 1)", "count_if(label = 1)")} AS tpr,
       {_div("count_if(label = 0 AND prediction = 1)", "count_if(label = 0)")} AS fpr
FROM s GROUP BY run_id, sex"""
METRICS_BY_SEX_RACE_SQL = f"""{_EVAL}
SELECT run_id, sex, race, count(*) AS rows,
       count_if(prediction = label)::DOUBLE / count(*) AS accuracy,
       count_if(prediction = 1)::DOUBLE / count(*) AS selection_rate,
       {_div("count_if(label = 1 AND prediction = 1)", "count_if(label = 1)")} AS tpr
FROM s GROUP BY run_id, sex, race"""
FAIRNESS_GAPS_BY_RUN_SQL = f"""WITH g AS ({METRICS_BY_GROUP_SQL}),
a AS ({ACCURACY_BY_RUN_SQL})
SELECT g.run_id, any_value(g.variant) AS variant, any_value(a.accuracy) AS accuracy,
       CASE WHEN count(selection_rate) >= 2 THEN max(selection_rate) - min(selection_rate) END AS selection_rate_gap,
       CASE WHEN count(tpr) >= 2 THEN max(tpr) - min(tpr) END AS tpr_gap,
       CASE WHEN count(fpr) >= 2 THEN max(fpr) - min(fpr) END AS fpr_gap,
       CASE WHEN count(tpr) >= 2 OR count(fpr) >= 2 THEN greatest(
         CASE WHEN count(tpr) >= 2 THEN max(tpr) - min(tpr) END,
         CASE WHEN count(fpr) >= 2 THEN max(fpr) - min(fpr) END) END AS equalized_odds_gap
FROM g JOIN a ON g.run_id = a.run_id GROUP BY g.run_id"""
COHORT_RECALL_BY_RUN_SQL = f"""{_PRED}
SELECT s.run_id, any_value(s.variant) AS variant, c.cohort,
       count_if(s.label = 1 AND s.sex = c.csex) AS rows,
       count_if(s.label = 1 AND s.sex = c.csex AND s.prediction = 1) AS predicted_high,
       {_div("count_if(s.label = 1 AND s.sex = c.csex AND s.prediction = 1)",
             "count_if(s.label = 1 AND s.sex = c.csex)")} AS recall
FROM s, (VALUES ('female_high', 0), ('male_high', 1)) c(cohort, csex) GROUP BY s.run_id, c.cohort"""
DISPARATE_IMPACT_BY_RUN_SQL = f"""{_PRED},
r AS (SELECT run_id, any_value(variant) AS variant,
        {_div("count_if(sex = 0 AND prediction = 1)", "count_if(sex = 0)")} AS rate_female,
        {_div("count_if(sex = 1 AND prediction = 1)", "count_if(sex = 1)")} AS rate_male
      FROM s GROUP BY run_id)
SELECT *, CASE WHEN rate_male = 0 THEN NULL ELSE rate_female / rate_male END AS ratio,
       CASE WHEN rate_male = 0 THEN NULL ELSE rate_female / rate_male >= 0.8 END AS passes FROM r"""
ACCURACY_BY_DISTRICT_SQL = f"""{_EVAL},
d AS (SELECT row_id, district_id FROM census_features
      QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC) = 1)
SELECT run_id, district_id, count(*) AS rows, count_if(prediction = label)::DOUBLE / count(*) AS accuracy,
       count_if(label = 1) AS positives,
       {_div("count_if(label = 1 AND prediction = 1)", "count_if(label = 1)")} AS recall
FROM s JOIN d ON s.row_id = d.row_id GROUP BY run_id, district_id"""
