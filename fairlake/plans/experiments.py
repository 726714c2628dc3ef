"""Model experiments on the gold table: train, cross-validate, tune, save and reload, and the bias comparison.

The gold rows are split once into train and test (stratified, seeded); test rows are never used for training or
tuning. Every variant trains on its own subset of the train rows:

* ``unbiased``: all train rows;
* ``biased``: the train rows that survive the biased filter (their row_id is in the biased gold table);
* ``rebalanced``: the train rows after undersampling high-income women and then oversampling every
  (sex, label) cell to the size of the largest.

Folds are assigned before any resampling, so copies of a row share its fold. Training rows are cut from their
lineage once (a reliable checkpoint on shared storage) and kept in memory for the many fits of a search.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairlake.operators import sampling as S
from fairlake.operators import training as T
from fairlake.operators.deliveries import one_line_per_key
from fairlake.operators.explaining import explain
from fairlake.operators.forest_search import search_forests
from fairlake.operators.steps import run_named_steps
from fairlake.plans.census import (
    GOLD_COLUMNS,
    GOLD_FEATURES,
    census_bronze,
    gold_rows,
    gold_steps,
    in_biased,
    silver_rows,
    silver_steps,
)
from fairlake.plans.sampling import FOLDS, KEEP_FRACTION, SEED, high_income_women, holdout_split
from fairlake.sources.catalog import LayerCatalog, shared_dir
from fairlake.sources.deliveries import TRIAL_SCHEMA, read_code_books, read_labels, read_trials
from fairlake.sources.logs import SharedLog

LABEL = "income"
TRIALS = 20
VARIANTS = ("unbiased", "biased", "rebalanced")
# Rows per training partition. The layout depends on the rows alone, so any cluster fits the same model.
ROWS_PER_PARTITION = 25_000
# Labelled rows that each cross-validation fit of a search learns from, drawn by label; whole folds are scored and the
# best setting is refitted on all training rows.
SEARCH_ROWS = 5_000
# Models fitted at the same time.
PARALLELISM = 8
EXPERIMENT_PREFIX = "/experiments/census/"


def experiment_name(variant: str) -> str:
    return f"{EXPERIMENT_PREFIX}{variant}_experiment"


def _no_null_features() -> F.Column:
    cond = F.lit(True)
    for c in GOLD_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return cond


def gold_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full gold rows with the seeded hold-out split, the label folds and the biased-variant flag.

    The biased flag comes from the bronze row each gold row was built from, so the biased subset equals the
    rows of the biased gold table without building it separately.
    """
    bronze = census_bronze(spark, data_dir).withColumn("in_biased", in_biased())
    silver = run_named_steps(bronze, silver_steps())
    gold = run_named_steps(silver, gold_steps(read_code_books(spark, data_dir))).select(*GOLD_COLUMNS, "in_biased")
    shared_dir(spark)
    split = holdout_split(gold.checkpoint(eager=True))
    return S.stratified_folds(split, LABEL, "row_id", FOLDS, SEED)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint and keep the rows in memory for repeated fits.

    Rows are dealt by ``row_id`` and sorted, so that a forest's random draws meet the same rows in the same order
    whatever the cluster and however the input was stored.
    """
    shared_dir(df.sparkSession)
    held = df.select("*").persist()  # worked out once, to count and to deal
    parts = max(1, math.ceil(held.count() / ROWS_PER_PARTITION))
    dealt = held.repartition(parts, "row_id").sortWithinPartitions("row_id", *sorted(set(df.columns) - {"row_id"})).checkpoint(eager=True)
    held.unpersist()
    return dealt.persist()


def variant_train_rows(split_rows: DataFrame, variant: str) -> DataFrame:
    """Training rows of a variant, with balanced class weights computed on those rows."""
    train = split_rows.where(F.col("split") == "train")
    if variant == "biased":
        train = train.where("in_biased")
    elif variant == "rebalanced":
        train = S.undersample(train, high_income_women(), KEEP_FRACTION, "row_id", SEED)
        train = S.oversample(train, ["sex", LABEL], "row_id", SEED).drop("copy")
    elif variant != "unbiased":
        raise ValueError(f"unknown variant {variant!r}")
    return S.with_weights(train, [LABEL], "weight", 2)


def test_rows(split_rows: DataFrame) -> DataFrame:
    """All held-out rows."""
    return split_rows.where(F.col("split") == "test")


def train_and_save(spark: SparkSession, train: DataFrame, settings: T.ForestSettings, name: str,
                   weight: str | None = "weight") -> tuple:
    """Fit the forest pipeline and save it with its input schema and five example rows; returns (model, path)."""
    model = T.fit_forest(train, GOLD_FEATURES, LABEL, settings, weight, SEED)
    path = T.save_model(model, T.model_dir(spark, name), train, GOLD_FEATURES, settings)
    return model, path


# --- single model ----------------------------------------------------------------------------------------------

def train_forest_model(spark: SparkSession, data_dir: str, settings: T.ForestSettings = T.ForestSettings()):
    """Train on the train rows with balanced class weights and score the test rows.

    Returns ``(model, path, scored)``; ``scored`` has row_id, label, probability and prediction.
    """
    rows = materialize(gold_with_split(spark, data_dir))
    model, path = train_and_save(spark, variant_train_rows(rows, "unbiased"), settings, "train_forest")
    scored = T.score(model, test_rows(rows), ["row_id", LABEL]).select(
        "row_id", F.col(LABEL).alias("label"), "probability", "prediction")
    return model, path, scored


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the held-out rows by a forest trained with the default settings."""
    return train_forest_model(spark, data_dir)[2]


def cross_validate_forest(spark: SparkSession, data_dir: str,
                          settings: T.ForestSettings = T.ForestSettings()) -> DataFrame:
    """Accuracy of one setting on each of five label-stratified folds of the train rows, and their mean."""
    rows = materialize(gold_with_split(spark, data_dir))
    train = variant_train_rows(rows, "unbiased")
    folds = T.cross_validate(train, GOLD_FEATURES, LABEL, settings, "fold", "weight", FOLDS, SEED)
    total = sum(n for _, n, _ in folds)
    mean = sum(a for _, _, a in folds) / len(folds)
    data = [(f, n, a) for f, n, a in folds] + [(None, total, mean)]
    return spark.createDataFrame(data, "fold long, rows long, accuracy double")


def batch_predict(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Predict every gold row without a NULL feature with a saved model, loaded from its path.

    Without ``model_path`` a model is first trained and saved by :func:`train_forest_model`.
    """
    if model_path is None:
        model_path = train_forest_model(spark, data_dir)[1]
    model = T.load_model(model_path)
    gold = gold_rows(silver_rows(census_bronze(spark, data_dir)), read_code_books(spark, data_dir))
    return T.score(model, gold.where(_no_null_features()), ["row_id"]).select("row_id", "prediction", "probability")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save once, load from the returned path and score the test rows with both models."""
    rows = materialize(gold_with_split(spark, data_dir))
    model, path = train_and_save(spark, variant_train_rows(rows, "unbiased"), T.ForestSettings(), "roundtrip")
    loaded = T.load_model(path)
    signature = T.load_signature(spark, path)
    if signature["features"] != GOLD_FEATURES:
        raise AssertionError(f"saved input schema lists {signature['features']}")
    test = test_rows(rows)
    before = T.score(model, test).withColumnsRenamed({"prediction": "prediction_before",
                                                      "probability": "probability_before"})
    after = T.score(loaded, test).withColumnsRenamed({"prediction": "prediction_after",
                                                      "probability": "probability_after"})
    return before.join(after, "row_id").select("row_id", "prediction_before", "prediction_after",
                                               "probability_before", "probability_after")


def explain_predictions(spark: SparkSession, data_dir: str, settings: T.ForestSettings = T.ForestSettings()) -> DataFrame:
    """How much each feature, sex included, raised or lowered every test row's probability of a high income.

    ``base`` is the forest's value when no feature is known; it and the ten contributions add up to the probability.
    """
    rows = materialize(gold_with_split(spark, data_dir))
    _, path = train_and_save(spark, variant_train_rows(rows, "unbiased"), settings, "explained")
    return explain(path, test_rows(rows), GOLD_FEATURES)


def suspect_labels(spark: SparkSession, data_dir: str, least: float = 0.2, settings: T.ForestSettings = T.ForestSettings()) -> DataFrame:
    """People whose recorded income a forest that never saw them finds less likely than ``least``.

    ``delivered`` is the label as it came, since high incomes in unusual spellings count as low ones.
    """
    rows = materialize(gold_with_split(spark, data_dir).where(_no_null_features()))
    out = None
    for fold in range(FOLDS):
        train = S.with_weights(rows.where(F.col("fold") != fold), [LABEL], "weight", 2)
        model = T.fit_forest(train, GOLD_FEATURES, LABEL, settings, "weight", SEED)
        part = T.score(model, rows.where(F.col("fold") == fold), ["row_id", LABEL])
        out = part if out is None else out.unionByName(part)
    confidence = F.when(F.col(LABEL) == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    doubted = out.select("row_id", LABEL, confidence.alias("confidence")).where(F.col("confidence") < least)
    delivered = one_line_per_key(read_labels(spark, data_dir).select("row_id", F.col("income").alias("delivered")))
    return doubted.join(delivered, "row_id", "left").select("row_id", LABEL, "confidence", "delivered")


# --- searches --------------------------------------------------------------------------------------------------

def tune_variant(spark: SparkSession, rows: DataFrame, variant: str, n_trials: int = TRIALS, seed: int = SEED,
                 search_rows: int = SEARCH_ROWS) -> tuple:
    """Seeded random search for one variant by 5-fold accuracy; refit and save the best.

    The fits of the search learn from about ``search_rows`` rows, drawn exactly and by label.

    Returns ``(trials, best, model, path)``.
    """
    train = materialize(variant_train_rows(rows, variant))
    sizes = {r[LABEL]: r["count"] for r in train.groupBy(LABEL).count().collect()}
    share = min(1.0, search_rows / max(1, sum(sizes.values())))
    quotas = spark.createDataFrame([(k, math.ceil(n * share)) for k, n in sizes.items()], f"{LABEL} long, quota long")
    drawn = materialize(S.select_lowest(train, [LABEL], quotas, "row_id", f"search-{seed}", "in_search", len(sizes)))
    settings = T.draw_settings(n_trials, seed)
    trials = search_forests(drawn, GOLD_FEATURES, LABEL, settings, F.col("in_search"), "fold", "weight", FOLDS, seed)
    best = T.best_trial(trials)
    model, path = train_and_save(spark, train, best.settings, f"{variant}-best")
    drawn.unpersist()
    train.unpersist()
    return trials, best, model, path


def tune_variants(spark: SparkSession, rows: DataFrame, variants: Sequence[str], n_trials: int = TRIALS) -> list[tuple]:
    """``(variant, result)`` of :func:`tune_variant` for each variant, searched side by side."""
    with ThreadPoolExecutor(max_workers=len(variants)) as pool:
        return list(zip(variants, pool.map(lambda v: tune_variant(spark, rows, v, n_trials), variants)))


def _trial_rows(variant: str, trials: Sequence[T.Trial], best: T.Trial) -> list[tuple]:
    return [(variant, t.trial, t.settings.n_estimators, t.settings.max_depth, t.settings.max_features,
             t.settings.bootstrap, t.settings.criterion, t.settings.min_samples_split, t.settings.min_samples_leaf,
             t.cv_accuracy, t.trial == best.trial) for t in trials]


TUNE_SCHEMA = ("variant string, trial long, n_estimators long, max_depth long, max_features string, "
               "bootstrap boolean, criterion string, min_samples_split long, min_samples_leaf long, "
               "cv_accuracy double, is_best boolean")


def tune_forest_experiment(spark: SparkSession, data_dir: str, catalog: LayerCatalog | None = None,
                           variants: Sequence[str] = ("unbiased", "biased"), n_trials: int = TRIALS) -> DataFrame:
    """Search forest settings for each variant, log every trial, refit the best and save it."""
    cat = catalog or LayerCatalog(spark)
    rows = materialize(gold_with_split(spark, data_dir))
    out = []
    for variant, (trials, best, _, _) in tune_variants(spark, rows, variants, n_trials):
        append_trials(spark, cat, data_dir, variant, uuid.uuid4().hex, trials)
        out += _trial_rows(variant, trials, best)
    return spark.createDataFrame(out, TUNE_SCHEMA)


def bias_experiment(spark: SparkSession, data_dir: str, catalog: LayerCatalog | None = None,
                    n_trials: int = TRIALS) -> DataFrame:
    """Tune and refit unbiased, biased and rebalanced forests on one split; compare them on the same test rows.

    Each refitted model is saved, loaded back by the path training returned, and used to score the test rows.
    """
    cat = catalog or LayerCatalog(spark)
    rows = materialize(gold_with_split(spark, data_dir))
    test = test_rows(rows)
    results = None
    for variant, (trials, _, _, path) in tune_variants(spark, rows, VARIANTS, n_trials):
        append_trials(spark, cat, data_dir, variant, uuid.uuid4().hex, trials)
        scored = T.score_all(T.load_model(path), test, GOLD_FEATURES, ["row_id", "sex", LABEL])
        part = cohort_accuracy(scored).withColumn("variant", F.lit(variant))
        results = part if results is None else results.unionByName(part)
    return results.select("variant", "cohort", "rows", "accuracy")


def cohort_accuracy(scored: DataFrame) -> DataFrame:
    """Rows and accuracy on high-income women, high-income men and all rows; a row without a prediction is not right."""
    y, p, sex = F.col(LABEL), F.col("prediction"), F.col("sex")
    cohorts = {"female_high": (y == 1) & (sex == 0), "male_high": (y == 1) & (sex == 1), "all": F.lit(True)}
    aggs = []
    for i, cond in enumerate(cohorts.values()):
        aggs += [F.count_if(cond).alias(f"n{i}"), F.count_if(cond & (p == y)).alias(f"c{i}")]
    wide = scored.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("cohort"), F.col(f"n{i}").alias("rows"),
                              F.try_divide(F.col(f"c{i}").cast("double"), F.col(f"n{i}")).alias("accuracy"))
                     for i, name in enumerate(cohorts)])
    return wide.select(F.inline(rows))


def group_weighted_forest(spark: SparkSession, data_dir: str,
                          settings: T.ForestSettings = T.ForestSettings()) -> DataFrame:
    """On undersampled train rows, compare class-balanced weights with (sex, label)-balanced weights."""
    rows = materialize(gold_with_split(spark, data_dir))
    kept = S.undersample(rows, high_income_women(), KEEP_FRACTION, "row_id", SEED)
    train = materialize(kept.where(F.col("split") == "train"))
    test = test_rows(rows)
    out = None
    for name, cells, bound in (("class_weighted", [LABEL], 2), ("group_weighted", ["sex", LABEL], 4)):
        weighted = S.with_weights(train, cells, "weight", bound)
        model = T.fit_forest(weighted, GOLD_FEATURES, LABEL, settings, "weight", SEED)
        part = cohort_accuracy(T.score_all(model, test, GOLD_FEATURES, ["row_id", "sex", LABEL])).withColumn("weighting", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out.select("weighting", "cohort", "rows", F.col("accuracy").alias("recall_or_accuracy"))


def underrepresentation_curve(spark: SparkSession, data_dir: str, fractions: Sequence[float] = (0.0, 0.1, 0.25, 0.5, 1.0),
                              settings: T.ForestSettings = T.ForestSettings()) -> DataFrame:
    """Recall and accuracy on the same test rows when only a fraction of the high-income women stays in training.

    The women kept for a small fraction are also kept for every larger one. A test row with a NULL feature is not right.
    """
    rows = materialize(gold_with_split(spark, data_dir))
    train, test = rows.where(F.col("split") == "train"), test_rows(rows)

    def point(fraction: float) -> tuple:
        kept = materialize(S.with_weights(S.undersample(train, high_income_women(), fraction, "row_id", SEED), [LABEL], "weight", 2))
        women, total = kept.agg(F.count_if(high_income_women()), F.count("*")).first()
        model = T.fit_forest(kept, GOLD_FEATURES, LABEL, settings, "weight", SEED)
        found = {r["cohort"]: r["accuracy"] for r in cohort_accuracy(T.score_all(model, test, GOLD_FEATURES, ["row_id", "sex", LABEL])).collect()}
        kept.unpersist()
        return float(fraction), women, total, found["female_high"], found["male_high"], found["all"]

    with ThreadPoolExecutor(max_workers=PARALLELISM) as pool:
        points = list(pool.map(point, fractions))
    return spark.createDataFrame(points, "keep_fraction double, women_kept long, train_rows long, female_recall double, male_recall double, accuracy double")


def sex_flip_audit(spark: SparkSession, data_dir: str, variants: Sequence[str] = ("unbiased", "biased"),
                   settings: T.ForestSettings = T.ForestSettings()) -> DataFrame:
    """How decisions on the test rows change when nothing but the recorded sex does, by variant and recorded sex.

    ``raised`` and ``lowered`` count decisions that turn to 1 and to 0, and ``mean_shift`` is the mean change of the
    probability of a high income. Rows with a NULL feature get no decision and are left out.
    """
    rows = materialize(gold_with_split(spark, data_dir))
    test = test_rows(rows).where(_no_null_features())
    out = None
    for variant in variants:
        model = T.fit_forest(materialize(variant_train_rows(rows, variant)), GOLD_FEATURES, LABEL, settings, "weight", SEED)
        actual = T.score(model, test, GOLD_FEATURES).withColumnsRenamed({"prediction": "decision", "probability": "chance"})
        flipped = T.score(model, actual.withColumns({"recorded": F.col("sex"), "sex": 1 - F.col("sex")}), ["recorded", "decision", "chance"])
        part = flipped.groupBy(F.lit(variant).alias("variant"), F.col("recorded").cast("long").alias("sex")).agg(
            F.count("*").alias("rows"), F.count_if(F.col("prediction") > F.col("decision")).alias("raised"),
            F.count_if(F.col("prediction") < F.col("decision")).alias("lowered"), F.avg(F.col("probability") - F.col("chance")).alias("mean_shift"))
        out = part if out is None else out.unionByName(part)
    return out


# --- trial log -------------------------------------------------------------------------------------------------

TRIAL_LOG = "trial_log"


def trial_log(spark: SparkSession, cat: LayerCatalog, data_dir: str) -> SharedLog:
    """The lake's trial log; it starts with the delivered trials."""
    log = SharedLog(spark, f"{cat.root}/{cat.namespace('ml')}.db/{TRIAL_LOG}", TRIAL_SCHEMA)
    if "delivered" not in log.additions():
        log.add("delivered", read_trials(spark, data_dir))
    return log


def _utc(seconds: float) -> dt.datetime:
    """Epoch seconds as a zone-less UTC timestamp, as the log stores them."""
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def append_trials(spark: SparkSession, cat: LayerCatalog, data_dir: str, variant: str, run_id: str,
                  trials: Sequence[T.Trial]) -> DataFrame:
    """Append a search's trials under its experiment and run, and return them as logged.

    If the run is in the log already, nothing is added, so a retried append never duplicates trials.
    """
    log = trial_log(spark, cat, data_dir)
    if run_id not in log.additions():
        ids = log.claim(len(trials), log.rows().agg(F.coalesce(F.max("trial_uid"), F.lit(0))).first()[0])
        rows = [(uid, experiment_name(variant), run_id, t.trial, t.settings.n_estimators, t.settings.max_depth, t.settings.max_features,
                 t.settings.bootstrap, t.settings.criterion, t.settings.min_samples_split, t.settings.min_samples_leaf, t.cv_accuracy,
                 t.status, _utc(t.started_at), _utc(t.ended_at)) for uid, t in zip(ids, trials)]
        log.add(run_id, spark.createDataFrame(rows, TRIAL_SCHEMA).coalesce(1))
    return log.rows(run_id)


def append_trial_log(spark: SparkSession, data_dir: str, catalog: LayerCatalog | None = None,
                     variant: str = "unbiased") -> DataFrame:
    """Run one search for a variant and append its trials to the trial log; returns the appended rows."""
    cat = catalog or LayerCatalog(spark)
    rows = materialize(gold_with_split(spark, data_dir))
    trials, _, _, _ = tune_variant(spark, rows, variant)
    return append_trials(spark, cat, data_dir, variant, uuid.uuid4().hex, trials).select(*TRIAL_SCHEMA.names)
