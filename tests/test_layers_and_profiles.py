"""Layer jobs, profiles and delivery audits against their reference SQL, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from fairlake.plans import census, deliveries, profiles
from tests.conftest import assert_same_rows, duck

CASES = [
    (census.bronze_ingest, census.BRONZE_INGEST_SQL),
    (census.bronze_biased_copy, census.BRONZE_BIASED_COPY_SQL),
    (census.silver_clean, census.SILVER_CLEAN_SQL),
    (census.silver_clean_biased, census.SILVER_CLEAN_BIASED_SQL),
    (census.gold_encode, census.GOLD_ENCODE_SQL),
    (census.gold_encode_biased, census.GOLD_ENCODE_BIASED_SQL),
    (census.census_layers_refresh, census.CENSUS_LAYERS_REFRESH_SQL),
    (profiles.income_value_counts, profiles.INCOME_VALUE_COUNTS_SQL),
    (profiles.sex_value_counts, profiles.SEX_VALUE_COUNTS_SQL),
    (profiles.sex_income_counts, profiles.SEX_INCOME_COUNTS_SQL),
    (profiles.sex_education_ranked, profiles.SEX_EDUCATION_RANKED_SQL),
    (profiles.pct_high_income_by_sex, profiles.PCT_HIGH_INCOME_BY_SEX_SQL),
    (profiles.category_domains, profiles.CATEGORY_DOMAINS_SQL),
    (profiles.preview_bronze, profiles.PREVIEW_BRONZE_SQL),
    (profiles.imbalance_profile, profiles.IMBALANCE_PROFILE_SQL),
    (profiles.positive_rate_by_sex_race, profiles.POSITIVE_RATE_BY_SEX_RACE_SQL),
    (profiles.age_band_positive_rate, profiles.AGE_BAND_POSITIVE_RATE_SQL),
    (profiles.representation_by_variant, profiles.REPRESENTATION_BY_VARIANT_SQL),
    (profiles.cleaning_rule_hits, profiles.CLEANING_RULE_HITS_SQL),
    (profiles.unknown_category_values, profiles.UNKNOWN_CATEGORY_VALUES_SQL),
    (profiles.gold_null_audit, profiles.GOLD_NULL_AUDIT_SQL),
    (profiles.high_income_cohort, profiles.HIGH_INCOME_COHORT_SQL),
    (profiles.variant_feature_shift, profiles.VARIANT_FEATURE_SHIFT_SQL),
    (profiles.numeric_feature_stats_by_label, profiles.NUMERIC_FEATURE_STATS_BY_LABEL_SQL),
    (profiles.conflicting_twin_profiles, profiles.CONFLICTING_TWIN_PROFILES_SQL),
    (profiles.district_imbalance_profile, profiles.DISTRICT_IMBALANCE_PROFILE_SQL),
    (deliveries.dedupe_feature_deliveries, deliveries.DEDUPE_FEATURE_DELIVERIES_SQL),
    (deliveries.align_features_labels, deliveries.ALIGN_FEATURES_LABELS_SQL),
    (deliveries.redelivery_changes, deliveries.REDELIVERY_CHANGES_SQL),
    (deliveries.label_repair_audit, deliveries.LABEL_REPAIR_AUDIT_SQL),
    (deliveries.repair_income_labels, deliveries.REPAIR_INCOME_LABELS_SQL),
    (deliveries.late_delivery_report, deliveries.LATE_DELIVERY_REPORT_SQL),
    (deliveries.quarantine_invalid_records, deliveries.QUARANTINE_INVALID_RECORDS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), duck(sf001), sql)


def test_approx_quantiles_within_rank_error(spark, sf001):
    import bisect
    import math

    out = {r.sex: r for r in profiles.approx_age_quantiles_by_sex(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.execute(f"SELECT sex, age, hours_per_week FROM ({census.SILVER_ROWS_SQL}) s").fetchall()
    groups = {}
    for sex, age, hours in rows:
        groups.setdefault(sex, ([], []))
        if age is not None:
            groups[sex][0].append(age)
        if hours is not None:
            groups[sex][1].append(hours)
    assert set(out) == set(groups)
    for sex, (ages, hours) in groups.items():
        r = out[sex]
        assert r.n == len(ages)
        for values, got, q in ((ages, r.age_q1, 0.25), (ages, r.age_median, 0.5), (ages, r.age_q3, 0.75),
                               (hours, r.hours_median, 0.5)):
            if not values:
                assert got is None
                continue
            values = sorted(values)
            m = len(values)
            lo, hi = bisect.bisect_left(values, got) + 1, bisect.bisect_right(values, got)
            target = math.ceil(q * m)
            assert lo <= hi, f"{got} is not a value of the group"
            assert max(lo - target, target - hi, 0) <= 0.01 * m


def test_approx_persons_within_ten_percent(spark, sf001):
    out = {r.district_id: r for r in profiles.approx_persons_per_district(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT district_id, count(*), count(DISTINCT row_id) FROM census_features GROUP BY district_id").fetchall()
    assert len(out) == len(exact)
    for district, lines, persons in exact:
        r = out[district]
        assert r.lines == lines
        assert abs(r.persons_estimate - persons) <= 0.1 * persons
        assert r.persons_estimate >= 1


def test_second_repair_changes_only_trailing_periods(spark, sf001):
    from fairlake.functions.labels import needs_repair, repaired_label
    from fairlake.sources.catalog import LayerCatalog

    cat = LayerCatalog(spark, namespaces={"bronze": "bronze_repair_twice"})
    deliveries.repair_income_labels(spark, sf001, cat)
    before = {r.row_id: r.income for r in cat.table("bronze", deliveries.LABEL_TABLE).collect()}
    deliveries.update_where(cat, "bronze", deliveries.LABEL_TABLE, "income", repaired_label("income"),
                            needs_repair("income"))
    after = {r.row_id: r.income for r in cat.table("bronze", deliveries.LABEL_TABLE).collect()}
    assert before.keys() == after.keys()
    changed = [k for k in before if before[k] != after[k]]
    assert changed, "the data holds labels with a period followed by a space"
    assert all(before[k].endswith(".") for k in changed)
