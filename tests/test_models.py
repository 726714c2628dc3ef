"""The model jobs keep their laws: exact row counts, repeatable fits, equal predictions after reloading."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairlake.operators import training as T
from fairlake.plans import experiments, sampling
from fairlake.plans.census import GOLD_FEATURES
from fairlake.sources.catalog import LayerCatalog

SMALL = T.ForestSettings(n_estimators=10, max_depth=5)


@pytest.fixture(scope="module")
def split(spark, sf0001):
    return experiments.gold_with_split(spark, sf0001).persist()


def _has_gap():
    return F.greatest(*(F.col(c).isNull().cast("int") for c in GOLD_FEATURES)) == 1


def test_folds_count_every_training_row(spark, sf0001, split):
    got = {r["fold"]: r for r in experiments.cross_validate_forest(spark, sf0001, SMALL).collect()}
    train = split.where("split = 'train'")
    assert train.where(_has_gap()).count() > 0
    assert {k: r["rows"] for k, r in got.items()} == {None: train.count(), **{r["fold"]: r["count"] for r in train.groupBy("fold").count().collect()}}
    assert all(0 <= r["accuracy"] <= 1 for r in got.values())


def test_training_does_not_depend_on_the_input_layout(spark, split):
    predictions = []
    for parts in (1, 7):
        rows = experiments.materialize(split.repartition(parts, F.rand(parts)))
        model = T.fit_forest(experiments.variant_train_rows(rows, "unbiased"), GOLD_FEATURES, "income", SMALL)
        predictions.append(sorted(T.score(model, experiments.test_rows(rows)).collect()))
    assert predictions[0] == predictions[1]


def test_large_fits_keep_no_table_of_nodes(spark, sf0001, split, monkeypatch):
    kept, fit = [], T.Forest._fit
    monkeypatch.setattr(T.Forest, "_fit", lambda self, rows: kept.append(self.getCacheNodeIds()) or fit(self, rows))
    experiments.underrepresentation_curve(spark, sf0001, (1.0,), SMALL)
    experiments.tune_variant(spark, split, "unbiased", n_trials=1)
    assert kept == [False, False]


def test_scores_recall_and_reload(spark, sf0001, split):
    _, path, scored = experiments.train_forest_model(spark, sf0001, SMALL)
    rows = scored.collect()
    test = split.where("split = 'test'")
    assert len(rows) == test.where(~_has_gap()).count()
    recalls = [sum(r["prediction"] == y for r in rows if r["label"] == y) / sum(r["label"] == y for r in rows) for y in (0, 1)]
    assert sum(recalls) / 2 >= 0.6
    assert all(r["prediction"] == (r["probability"] > 0.5) for r in rows if r["probability"] != 0.5)
    everyone = {r["row_id"]: r["probability"] for r in experiments.batch_predict(spark, sf0001, path).collect()}
    assert len(everyone) == split.where(~_has_gap()).count()
    assert all(abs(everyone[r["row_id"]] - r["probability"]) < 1e-12 for r in rows)


def test_weightings_train_on_the_undersampled_rows_and_score_all(spark, sf0001, split):
    got = experiments.group_weighted_forest(spark, sf0001, SMALL).collect()
    test = split.where("split = 'test'")
    want = {"all": test.count(), "female_high": test.where("sex = 0 AND income = 1").count(), "male_high": test.where("sex = 1 AND income = 1").count()}
    assert sorted((r["weighting"], r["cohort"], r["rows"]) for r in got) == sorted((w, c, n) for w in ("class_weighted", "group_weighted") for c, n in want.items())


def test_bias_comparison_and_search(spark, sf0001, split):
    cat = LayerCatalog(spark, namespaces={"ml": "ml_models_test"})
    got = {(r["variant"], r["cohort"]): r for r in experiments.bias_experiment(spark, sf0001, cat, n_trials=2).collect()}
    women = split.where("split = 'test' AND sex = 0 AND income = 1").count()
    assert {got[v, "female_high"]["rows"] for v in experiments.VARIANTS} == {women} and len(got) == 9
    assert got["biased", "female_high"]["accuracy"] <= got["unbiased", "female_high"]["accuracy"]
    trials = experiments.tune_forest_experiment(spark, sf0001, cat, n_trials=2).collect()
    assert len(trials) == 4 and sum(r["is_best"] for r in trials) == 2
    assert all(r["cv_accuracy"] <= max(t["cv_accuracy"] for t in trials if t["variant"] == r["variant"]) for r in trials)


def test_folds_of_the_registered_job_hold_every_row(spark, sf0001, split):
    assert sampling.stratified_folds(spark, sf0001).count() == split.count()


def test_fewer_women_in_training_lower_their_recall(spark, sf0001, split):
    got = experiments.underrepresentation_curve(spark, sf0001, (0.0, 0.25, 1.0), SMALL).collect()
    women = split.where("split = 'train' AND sex = 0 AND income = 1").count()
    assert [r["women_kept"] for r in got] == [0, int(0.25 * women + 0.5), women]
    assert {r["train_rows"] - r["women_kept"] for r in got} == {split.where("split = 'train'").count() - women}
    assert got[0]["female_recall"] <= got[2]["female_recall"] - 0.3


def test_flipping_sex_counts_every_scorable_test_row(spark, sf0001, split):
    got = experiments.sex_flip_audit(spark, sf0001, settings=SMALL).collect()
    want = {r["sex"]: r["count"] for r in split.where("split = 'test'").where(~_has_gap()).groupBy("sex").count().collect()}
    for variant in ("unbiased", "biased"):
        assert {r["sex"]: r["rows"] for r in got if r["variant"] == variant} == want
    assert all(r["raised"] + r["lowered"] <= r["rows"] and -1 <= r["mean_shift"] <= 1 for r in got)


def test_a_reloaded_model_predicts_the_same(spark, sf0001, split, monkeypatch):
    monkeypatch.setattr(T, "ForestSettings", lambda: SMALL)
    got = experiments.model_roundtrip(spark, sf0001).collect()
    scorable = {r["row_id"] for r in split.where("split = 'test'").where(~_has_gap()).select("row_id").collect()}
    assert {r["row_id"] for r in got} == scorable and len(got) == len(scorable)
    assert all(r["prediction_before"] == r["prediction_after"] and r["probability_before"] == r["probability_after"] for r in got)
    assert len({r["probability_after"] for r in got}) > 10


def test_training_rows_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = experiments.materialize(spark.range(500).withColumnRenamed("id", "row_id").mapInPandas(count, "row_id long"))
    assert rows.count() == 500 and seen.value == 500


def test_scores_are_those_of_mllib(spark, tmp_path):
    # made-up rows, one without a feature
    rng = np.random.default_rng(3)
    rows = [(i, float(a), float(b), int((a > 3) ^ (b > .5) ^ (c < .1)), 1.0 + i % 2) for i, (a, b, c) in enumerate(zip(rng.integers(0, 9, 2000), rng.random(2000), rng.random(2000)))]
    df = spark.createDataFrame([*rows, (-1, None, 0.5, 1, 1.0)], "row_id long, a double, b double, y long, weight double")
    settings = T.ForestSettings(7, 6)
    model = T.fit_forest(df, ["a", "b"], "y", settings)
    loaded = T.load_model(T.save_model(model, str(tmp_path / "m"), df, ["a", "b"], settings))
    want = sorted((r["row_id"], int(r["prediction"]), float(r["probability"][1])) for r in model.transform(df).collect())
    assert len(want) == 2000 and len({p for _, _, p in want}) > 50
    for own in (model, loaded):
        assert sorted(tuple(r) for r in T.score(own, df).collect()) == want
