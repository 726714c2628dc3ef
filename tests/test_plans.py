"""Plan shape: filters and column pruning reach the scan, cleaning and encoding add no shuffle, no Python UDFs."""

from __future__ import annotations

import pytest

from fairlake.plans import census, profiles, sampling, scoring
from fairlake.sources.deliveries import read_code_books


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [profiles.pct_high_income_by_sex, profiles.imbalance_profile,
                                profiles.cleaning_rule_hits, scoring.roc_auc_by_run,
                                scoring.accuracy_by_district, sampling.stratified_holdout_split])
def test_no_python_udf(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_reads_only_needed_columns(spark, sf001):
    plan = _plan(profiles.pct_high_income_by_sex(spark, sf001))
    assert "ReadSchema: struct<row_id:bigint,sex:string,received_at:timestamp_ntz>" in plan


def test_silver_and_gold_add_no_shuffle(spark, sf001):
    bronze = census.census_bronze(spark, sf001).checkpoint()
    gold = census.gold_rows(census.silver_rows(bronze), read_code_books(spark, sf001))
    assert "Exchange" not in _plan(gold)


def test_reports_read_only_the_columns_they_use(spark, sf0001):
    for job, unused in ((sampling.balanced_class_weights, ["sex", "race", "remarks"]), (sampling.sex_label_weights, ["race", "age"]),
                        (profiles.positive_rate_by_sex_race, ["age", "workclass"]), (profiles.age_band_positive_rate, ["race", "education"])):
        read = _plan(job(spark, sf0001))
        schemas = [part.split("\n")[0] for part in read.split("ReadSchema: ")[1:]]
        assert schemas and not any(f"{c}:" in s for c in unused for s in schemas), job.__name__
