"""Appending a search to the trial log: new uids, one run id, earlier rows untouched, retries not duplicated."""

from __future__ import annotations

import time

from fairlake.operators import training as T
from fairlake.plans import experiments
from fairlake.sources.catalog import LayerCatalog


def test_append_is_idempotent(spark, sf0001):
    cat = LayerCatalog(spark, namespaces={"ml": "ml_log_test"})
    now = time.time()
    # trial results made up for the test; no model is fitted
    trials = [T.Trial(i, s, 0.5 + i / 100, "FINISHED", now + i, now + i + 1) for i, s in enumerate(T.draw_settings(3, 7))]
    trials.append(T.Trial(3, T.ForestSettings(), None, "FAILED", now, now + 0.5, "boom"))
    log = experiments.trial_log(spark, cat, sf0001)
    earlier = sorted(tuple(r) for r in log.rows().collect())
    first = experiments.append_trials(spark, cat, sf0001, "biased", "r" * 32, trials).collect()
    again = experiments.append_trials(spark, cat, sf0001, "biased", "r" * 32, trials).collect()
    assert sorted(first) == sorted(again) and len(first) == 4
    log = log.rows()
    assert log.count() == len(earlier) + 4
    old_uids = {r[0] for r in earlier}
    assert not old_uids & {r.trial_uid for r in first}
    assert {r.experiment for r in first} == {"/experiments/census/biased_experiment"}
    failed = [r for r in first if r.status == "FAILED"]
    assert len(failed) == 1 and failed[0].cv_accuracy is None
    assert all(r.started_at <= r.ended_at for r in first)
    assert sorted(tuple(r) for r in log.where(log.run_id != "r" * 32).collect()) == earlier
