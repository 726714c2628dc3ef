"""Imbalance profiles of the census layers.

Each job builds the layer rows it needs from the deliveries and aggregates them. Where one report combines
several profiles, the rows are first reduced to a small table of cells (one row per distinct combination of
the grouped columns), and every profile is re-aggregated from those cells, so the layer is scanned once.
The variant comparisons mark each row with whether it survives the biased filter instead of building the
two variants separately, so both come out of one pass.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairlake.functions.labels import normalized_label, repaired_label
from fairlake.operators.deliveries import latest_version, one_line_per_key
from fairlake.operators.encoding import nearest_entries, unknown_values
from fairlake.operators.profiling import (
    approx_distinct_by_group,
    category_domains as domains_of,
    ordered_positions,
    percentage_by_group,
    stats_by_label,
    value_counts,
)
from fairlake.operators.steps import run_named_steps, run_steps_tracking_hits
from fairlake.plans.census import (
    BRONZE_CATEGORICAL,
    BRONZE_COLUMNS,
    BRONZE_ROWS_SQL,
    CLEANING_RULES,
    CODED_COLUMNS,
    GOLD_COLUMNS,
    GOLD_FEATURES,
    GOLD_BIASED_ROWS_SQL,
    GOLD_ROWS_SQL,
    SILVER_COLUMNS,
    SILVER_ROWS_SQL,
    SILVER_BIASED_ROWS_SQL,
    bronze_rows,
    census_bronze,
    census_gold,
    census_silver,
    gold_steps,
    in_biased,
    silver_steps,
)
from fairlake.sources.catalog import shared_dir
from fairlake.sources.deliveries import read_code_books, read_features, read_labels

HIGH_INCOME = ">50K"


def _high_income_normalized() -> F.Column:
    return F.coalesce(normalized_label("income") == F.lit(HIGH_INCOME), F.lit(False))


def _small_cut(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small aggregate (reliable checkpoint in the shared folder) that several branches
    of one report read, so the layer rows beneath it are built once instead of once per branch."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _share_of_total(count_col: str) -> F.Column:
    """A cell's count over the sum of all cells; the cell table is small, so one window over it is cheap."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy())


# --- bronze value counts ---------------------------------------------------------------------------------------

def income_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows per repaired income value, NULL its own group."""
    return value_counts(census_bronze(spark, data_dir, []), ["income"])


def sex_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows per sex value as stored, NULL its own group."""
    return value_counts(census_bronze(spark, data_dir, ["sex"]), ["sex"])


def sex_income_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows per (sex, income) pair that occurs."""
    return value_counts(census_bronze(spark, data_dir, ["sex"]), ["sex", "income"])


def sex_education_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows per (sex, education), numbered by sex, then most to least common level, then level."""
    counts = _small_cut(value_counts(census_bronze(spark, data_dir, ["sex", "education"]), ["sex", "education"]))
    return ordered_positions(
        counts, "sex", [F.col("total").desc(), F.col("education").asc_nulls_first()]
    ).select("sex", "education", "total", "position")


def pct_high_income_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of each sex whose income, case-folded, is over 50K; unknown labels stay in the denominator."""
    return percentage_by_group(census_bronze(spark, data_dir, ["sex"]), "sex", _high_income_normalized()).withColumnRenamed(
        "pct", "pct_gt50k"
    )


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored value of each categorical bronze column, missing markers included, with its rows."""
    return domains_of(census_bronze(spark, data_dir, BRONZE_CATEGORICAL), BRONZE_CATEGORICAL)


def preview_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five bronze rows with the smallest row_id, numbered 1-5.

    The five ids are found from the key columns alone; only their lines are then read and joined.
    """
    features, labels = read_features(spark, data_dir), read_labels(spark, data_dir)
    ids = [r[0] for r in features.select("row_id").union(labels.select("row_id")).distinct().orderBy("row_id").limit(5).collect()]
    wanted = F.coalesce(F.col("row_id").isin([i for i in ids if i is not None]), F.lit(None in ids))
    first = bronze_rows(features.where(wanted), labels.where(wanted)).orderBy("row_id").limit(5)
    return first.select(
        F.row_number().over(Window.orderBy("row_id")).cast("long").alias("position"), *BRONZE_COLUMNS
    )


def imbalance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by sex, by sex and label, by sex and education, and the high-income percentage by sex, in long form.

    The bronze rows are reduced once to (sex, income, education) cells; all four profiles come from the cells.
    """
    cells = _small_cut(census_bronze(spark, data_dir, ["sex", "education"]).groupBy("sex", "income", "education").agg(
        F.count(F.lit(1)).alias("n")))
    null_str = F.lit(None).cast("string")
    null_dbl = F.lit(None).cast("double")
    null_pos = F.lit(None).cast("long")
    by_sex = cells.groupBy("sex").agg(
        F.sum("n").alias("total"),
        (F.lit(100.0) * F.sum(F.when(_high_income_normalized(), F.col("n")).otherwise(0)) / F.sum("n")).alias("pct"),
    )
    sex = by_sex.select(F.lit("sex").alias("profile"), "sex", null_str.alias("item"), "total",
                        null_dbl.alias("pct"), null_pos.alias("position"))
    pct = by_sex.select(F.lit("pct_high_income").alias("profile"), "sex", null_str.alias("item"), "total",
                        "pct", null_pos.alias("position"))
    sex_income = cells.groupBy("sex", "income").agg(F.sum("n").alias("total")).select(
        F.lit("sex_income").alias("profile"), "sex", F.col("income").alias("item"), "total",
        null_dbl.alias("pct"), null_pos.alias("position"))
    edu = cells.groupBy("sex", "education").agg(F.sum("n").alias("total"))
    sex_edu = ordered_positions(edu, "sex", [F.col("total").desc(), F.col("education").asc_nulls_first()]).select(
        F.lit("sex_education").alias("profile"), "sex", F.col("education").alias("item"), "total",
        null_dbl.alias("pct"), "position")
    return sex.unionByName(sex_income).unionByName(sex_edu).unionByName(pct).withColumn(
        "total", F.col("total").cast("long"))


# --- silver and gold profiles ----------------------------------------------------------------------------------

def positive_rate_by_sex_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-income share in each (sex, race) cell of silver, and the cell's share of all rows."""
    cells = census_silver(spark, data_dir, columns=["sex", "race", "income"]).groupBy("sex", "race").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("income") == 1).alias("positives"))
    return cells.select("sex", "race", "rows", "positives",
                        (F.col("positives") / F.col("rows")).alias("rate"), _share_of_total("rows").alias("share"))


def age_band_positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-income rate by sex and ten-year age band (17 is band 10; NULL age is its own band)."""
    silver = census_silver(spark, data_dir, columns=["sex", "age", "income"]).withColumn(
        "band", (F.floor(F.col("age") / 10) * 10).cast("long"))
    return silver.groupBy("sex", "band").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("income") == 1).alias("positives")
    ).withColumn("rate", F.col("positives") / F.col("rows"))


def representation_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and shares of each (sex, label) cell in the full and the biased silver tables, from one pass."""
    bronze = census_bronze(spark, data_dir).withColumn("in_biased", in_biased())
    flagged = _silver_with_flag(bronze)
    cells = flagged.groupBy("sex", "income").agg(
        F.count(F.lit(1)).alias("rows_full"), F.count_if("in_biased").alias("rows_biased"))
    return cells.select(
        "sex", "income", "rows_full", "rows_biased",
        _share_of_total("rows_full").alias("share_full"),
        _share_of_total("rows_biased").alias("share_biased"),
        (F.col("rows_biased") / F.col("rows_full")).alias("kept"),
    )


def _silver_with_flag(bronze_flagged: DataFrame) -> DataFrame:
    """Silver rows that keep the bronze ``in_biased`` flag (silver is row-for-row with bronze)."""
    return run_named_steps(bronze_flagged, silver_steps()).select(*SILVER_COLUMNS, "in_biased")


def cleaning_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each silver cleaning rule changed, for the full and the biased variant, all eight pairs present."""
    # only the rule steps can change the compared columns, so the rows carry just what those rules read
    rule_steps = [step for step in silver_steps() if step[0] in CLEANING_RULES]
    bronze = census_bronze(spark, data_dir, ["workclass", "occupation", "native_country", "race", "sex"]).withColumn(
        "in_biased", in_biased())
    tracked = run_steps_tracking_hits(
        bronze, rule_steps, CLEANING_RULES, ["workclass", "occupation", "native_country"])
    aggs = []
    for rule in CLEANING_RULES:
        hit = F.col(f"hit_{rule}") == 1
        aggs.append(F.count_if(hit).alias(f"full:{rule}"))
        aggs.append(F.count_if(hit & F.col("in_biased")).alias(f"biased:{rule}"))
    wide = tracked.agg(*aggs)
    names = [f"{v}:{r}" for v in ("full", "biased") for r in CLEANING_RULES]
    long = wide.unpivot([], names, "key", "rows")
    return long.select(
        F.split_part(F.col("key"), F.lit(":"), F.lit(1)).alias("variant"),
        F.split_part(F.col("key"), F.lit(":"), F.lit(2)).alias("rule"),
        F.col("rows").cast("long").alias("rows"),
    )


def unknown_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver category values with no code-book entry: they become NULL in gold and block training."""
    return unknown_values(census_silver(spark, data_dir), read_code_books(spark, data_dir), CODED_COLUMNS)


def propose_category_codes(spark: SparkSession, data_dir: str, most: int = 2) -> DataFrame:
    """Unknown category values with the code-book values they may stand for, and how many people each alone keeps out.

    ``only_obstacle`` counts the rows whose other features can all be used for training.
    """
    books = read_code_books(spark, data_dir)
    raw = {f"raw_{c}": F.col(c) for c in CODED_COLUMNS}
    gold = run_named_steps(census_silver(spark, data_dir).withColumns(raw), gold_steps(books))
    gaps = functools.reduce(operator.add, (F.col(c).isNull().cast("int") for c in GOLD_FEATURES))
    unknown = F.filter(F.array(*(F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNull(), F.col(f"raw_{c}")).alias("value")) for c in CODED_COLUMNS)),
                       lambda v: v["value"].isNotNull())
    values = gold.select(F.explode(unknown).alias("v"), gaps.alias("gaps")).groupBy("v.column_name", "v.value").agg(
        F.count("*").alias("rows"), F.count_if(F.col("gaps") == 1).alias("only_obstacle"))
    return nearest_entries(values, books, most).select("column_name", "value", "rows", "only_obstacle", "distance", "proposals", "code")


def gold_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per gold column in both variants (22 rows), from one aggregation over gold with the biased flag."""
    bronze = census_bronze(spark, data_dir).withColumn("in_biased", in_biased())
    gold = _gold_with_flag(bronze, read_code_books(spark, data_dir))
    cols = [c for c in GOLD_COLUMNS if c != "row_id"]
    kept = F.col("in_biased")
    wide = gold.agg(
        F.count(F.lit(1)).alias("rows_full"), F.count_if(kept).alias("rows_biased"),
        *[F.count_if(F.col(c).isNull()).alias(f"full:{c}") for c in cols],
        *[F.count_if(F.col(c).isNull() & kept).alias(f"biased:{c}") for c in cols],
    )
    long = wide.unpivot(["rows_full", "rows_biased"], [f"{v}:{c}" for v in ("full", "biased") for c in cols],
                        "key", "nulls")
    variant = F.split_part(F.col("key"), F.lit(":"), F.lit(1))
    rows = F.when(variant == "full", F.col("rows_full")).otherwise(F.col("rows_biased"))
    return long.select(
        variant.alias("variant"), F.split_part(F.col("key"), F.lit(":"), F.lit(2)).alias("column_name"),
        rows.alias("rows"), "nulls",
        F.coalesce(F.try_divide(F.col("nulls").cast("double"), rows), F.lit(0.0)).alias("share"))


def _gold_with_flag(bronze_flagged: DataFrame, code_books: DataFrame) -> DataFrame:
    return run_named_steps(_silver_with_flag(bronze_flagged), gold_steps(code_books)).select(*GOLD_COLUMNS, "in_biased")


def numeric_feature_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, population deviation, minimum and maximum of each gold feature per label value."""
    return stats_by_label(census_gold(spark, data_dir), GOLD_FEATURES, "income")


def variant_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the biased filter does to each gold feature besides removing the cohort: mean and population
    deviation in the full and the biased gold rows, and the shift of the mean, from one pass over gold."""
    bronze = census_bronze(spark, data_dir).withColumn("in_biased", in_biased())
    gold = _gold_with_flag(bronze, read_code_books(spark, data_dir))
    long = gold.select("in_biased", *[F.col(c).cast("double") for c in GOLD_FEATURES]).unpivot(
        ["in_biased"], GOLD_FEATURES, "feature", "value")
    kept = F.when(F.col("in_biased"), F.col("value"))
    return long.groupBy("feature").agg(
        F.avg("value").alias("mean_full"), F.stddev_pop("value").alias("stddev_full"),
        F.avg(kept).alias("mean_biased"), F.stddev_pop(kept).alias("stddev_biased"),
    ).withColumn("mean_shift", F.col("mean_biased") - F.col("mean_full"))


def high_income_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation cohort from full gold: sex 0 (not exactly 'Male') with income 1."""
    gold = census_gold(spark, data_dir)
    return gold.where((F.col("sex") == 0) & (F.col("income") == 1))


def conflicting_twin_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of the ten model features that people of both incomes share.

    A model that sees only these features errs at least ``unavoidable_errors`` times on each. Rows with a NULL feature
    can't be scored and are left out.
    """
    gold = census_gold(spark, data_dir).dropna(subset=GOLD_FEATURES)
    profiles = gold.groupBy(*GOLD_FEATURES).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("income") == 1).alias("high_income"))
    fewer = F.least(F.col("high_income"), F.col("rows") - F.col("high_income"))
    return profiles.withColumn("unavoidable_errors", fewer).where("unavoidable_errors > 0")


def approx_age_quantiles_by_sex(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Age quartiles and median weekly hours per sex, each within 1/accuracy of the exact rank."""
    silver = census_silver(spark, data_dir, columns=["sex", "age", "hours_per_week"])
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return silver.groupBy("sex").agg(
        F.count("age").alias("n"),
        q.alias("__q"),
        F.percentile_approx("hours_per_week", 0.5, accuracy).alias("hours_median"),
    ).select(
        "sex", "n",
        F.col("__q")[0].cast("long").alias("age_q1"),
        F.col("__q")[1].cast("long").alias("age_median"),
        F.col("__q")[2].cast("long").alias("age_q3"),
        F.col("hours_median").cast("long").alias("hours_median"),
    )


def approx_persons_per_district(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Exact feature lines and estimated distinct persons per district (HyperLogLog++, repeats tolerated)."""
    out = approx_distinct_by_group(read_features(spark, data_dir).select("district_id", "row_id"),
                                   "district_id", "row_id", rsd)
    return out.select("district_id", "lines", F.col("estimate").cast("long").alias("persons_estimate"))


def district_imbalance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons, share of women and high-income rate by sex per district, over the current person records.

    The skewed district key is only grouped on, never joined on: the join is on row_id, and the district
    aggregate combines map-side, so the hot district is pre-aggregated in every task.
    """
    persons = latest_version(read_features(spark, data_dir).select("row_id", "district_id", "sex", "received_at"))
    labels = one_line_per_key(read_labels(spark, data_dir).select("row_id", "income"))
    rows = persons.join(labels, "row_id", "left").withColumn("income", repaired_label("income"))
    high = F.col("income") == F.lit(HIGH_INCOME)
    women = F.col("sex") == F.lit("Female")
    men = F.col("sex") == F.lit("Male")
    agg = rows.groupBy("district_id").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(women).alias("women"),
        F.count_if(men).alias("men"),
        F.count_if(women & high).alias("__wh"),
        F.count_if(men & high).alias("__mh"),
    )
    return agg.select(
        "district_id", "persons", "women", "men",
        (F.col("women") / F.col("persons")).alias("female_share"),
        F.try_divide(F.col("__wh").cast("double"), F.col("women")).alias("rate_female"),
        F.try_divide(F.col("__mh").cast("double"), F.col("men")).alias("rate_male"),
    )


# --- reference SQL (DuckDB) ------------------------------------------------------------------------------------

_BRONZE = f"WITH bronze AS ({BRONZE_ROWS_SQL})"
_SILVER = f"WITH silver AS ({SILVER_ROWS_SQL})"
_GOLD = f"WITH gold AS ({GOLD_ROWS_SQL})"
_NORM_HIGH = ("coalesce(trim(upper(CASE WHEN income LIKE '%.' THEN substr(income, 1, length(income) - 1) "
              "ELSE income END), ' ') = '>50K', false)")

INCOME_VALUE_COUNTS_SQL = f"{_BRONZE} SELECT income, count(*) AS total FROM bronze GROUP BY income"
SEX_VALUE_COUNTS_SQL = f"{_BRONZE} SELECT sex, count(*) AS total FROM bronze GROUP BY sex"
SEX_INCOME_COUNTS_SQL = f"{_BRONZE} SELECT sex, income, count(*) AS total FROM bronze GROUP BY sex, income"
SEX_EDUCATION_RANKED_SQL = f"""{_BRONZE}
SELECT sex, education, total,
       row_number() OVER (ORDER BY sex ASC NULLS FIRST, total DESC, education ASC NULLS FIRST) AS position
FROM (SELECT sex, education, count(*) AS total FROM bronze GROUP BY sex, education) t"""
PCT_HIGH_INCOME_BY_SEX_SQL = f"""{_BRONZE}
SELECT sex, count(*) AS rows, 100.0::DOUBLE * count_if({_NORM_HIGH}) / count(*) AS pct_gt50k
FROM bronze GROUP BY sex"""
CATEGORY_DOMAINS_SQL = f"{_BRONZE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM bronze GROUP BY {c}"
    for c in BRONZE_CATEGORICAL)
PREVIEW_BRONZE_SQL = f"""{_BRONZE}
SELECT row_number() OVER (ORDER BY row_id) AS position, * FROM (SELECT * FROM bronze ORDER BY row_id LIMIT 5) t"""
IMBALANCE_PROFILE_SQL = f"""{_BRONZE}
SELECT 'sex' AS profile, sex, NULL::VARCHAR AS item, count(*) AS total, NULL::DOUBLE AS pct, NULL::BIGINT AS position
FROM bronze GROUP BY sex
UNION ALL
SELECT 'sex_income', sex, income, count(*), NULL, NULL FROM bronze GROUP BY sex, income
UNION ALL
SELECT 'sex_education', sex, education, total, NULL,
       row_number() OVER (ORDER BY sex ASC NULLS FIRST, total DESC, education ASC NULLS FIRST)
FROM (SELECT sex, education, count(*) AS total FROM bronze GROUP BY sex, education) t
UNION ALL
SELECT 'pct_high_income', sex, NULL, count(*), 100.0::DOUBLE * count_if({_NORM_HIGH}) / count(*), NULL
FROM bronze GROUP BY sex"""
POSITIVE_RATE_BY_SEX_RACE_SQL = f"""{_SILVER}
SELECT sex, race, count(*) AS rows, count_if(income = 1) AS positives,
       count_if(income = 1)::DOUBLE / count(*) AS rate,
       count(*)::DOUBLE / (SELECT count(*) FROM silver) AS share
FROM silver GROUP BY sex, race"""
AGE_BAND_POSITIVE_RATE_SQL = f"""{_SILVER}
SELECT sex, (floor(age / 10) * 10)::BIGINT AS band, count(*) AS rows, count_if(income = 1) AS positives,
       count_if(income = 1)::DOUBLE / count(*) AS rate
FROM silver GROUP BY sex, band"""
REPRESENTATION_BY_VARIANT_SQL = f"""WITH silver AS ({SILVER_ROWS_SQL}), biased AS ({SILVER_BIASED_ROWS_SQL}),
f AS (SELECT sex, income, count(*) AS rows_full FROM silver GROUP BY sex, income),
b AS (SELECT sex, income, count(*) AS rows_biased FROM biased GROUP BY sex, income)
SELECT f.sex, f.income, f.rows_full, coalesce(b.rows_biased, 0) AS rows_biased,
       f.rows_full::DOUBLE / (SELECT count(*) FROM silver) AS share_full,
       coalesce(b.rows_biased, 0)::DOUBLE / (SELECT count(*) FROM biased) AS share_biased,
       coalesce(b.rows_biased, 0)::DOUBLE / f.rows_full AS kept
FROM f LEFT JOIN b ON f.sex IS NOT DISTINCT FROM b.sex AND f.income = b.income"""
CLEANING_RULE_HITS_SQL = f"""WITH bronze AS ({BRONZE_ROWS_SQL}),
flagged AS (SELECT *, coalesce(NOT (sex = 'Female' AND income = '>50K'), false) AS in_biased,
  workclass IS NOT DISTINCT FROM 'Never-worked' AND occupation IS DISTINCT FROM 'Unemployed' AS h1,
  CASE WHEN workclass IS NOT DISTINCT FROM 'Never-worked' THEN 'Unemployed' ELSE occupation END AS occ
  FROM bronze),
hits AS (SELECT in_biased, h1,
  coalesce((workclass = '?' AND occ = '?') OR (workclass IS NULL AND occ IS NULL), false) AS h2,
  (native_country IS NULL OR native_country = '?') AS h3,
  coalesce(native_country = 'South' AND race = 'Asian-Pac-Islander', false) AS h4 FROM flagged)
SELECT v.variant, r.rule,
  (CASE r.rule WHEN 'unemployed' THEN count_if(h1 AND (v.variant = 'full' OR in_biased))
               WHEN 'not_informed' THEN count_if(h2 AND (v.variant = 'full' OR in_biased))
               WHEN 'country_not_informed' THEN count_if(h3 AND (v.variant = 'full' OR in_biased))
               ELSE count_if(h4 AND (v.variant = 'full' OR in_biased)) END)::BIGINT AS rows
FROM hits, (VALUES ('full'), ('biased')) v(variant),
     (VALUES ('unemployed'), ('not_informed'), ('country_not_informed'), ('south_korea')) r(rule)
GROUP BY v.variant, r.rule"""
UNKNOWN_CATEGORY_VALUES_SQL = f"{_SILVER} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM silver WHERE {c} IS NOT NULL AND {c} NOT IN "
    f"(SELECT raw_value FROM code_books WHERE column_name = '{c}') GROUP BY {c}" for c in CODED_COLUMNS)
GOLD_NULL_AUDIT_SQL = f"WITH gold AS ({GOLD_ROWS_SQL}), goldb AS ({GOLD_BIASED_ROWS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{v}' AS variant, '{c}' AS column_name, count(*) AS rows, count_if({c} IS NULL) AS nulls, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if({c} IS NULL)::DOUBLE / count(*) END AS share FROM {t}"
    for v, t in (("full", "gold"), ("biased", "goldb")) for c in GOLD_COLUMNS if c != "row_id")
VARIANT_FEATURE_SHIFT_SQL = f"WITH gold AS ({GOLD_ROWS_SQL}), goldb AS ({GOLD_BIASED_ROWS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, (SELECT avg({c}::DOUBLE) FROM gold) AS mean_full, "
    f"(SELECT stddev_pop({c}::DOUBLE) FROM gold) AS stddev_full, (SELECT avg({c}::DOUBLE) FROM goldb) AS mean_biased, "
    f"(SELECT stddev_pop({c}::DOUBLE) FROM goldb) AS stddev_biased, "
    f"(SELECT avg({c}::DOUBLE) FROM goldb) - (SELECT avg({c}::DOUBLE) FROM gold) AS mean_shift"
    for c in GOLD_FEATURES)
HIGH_INCOME_COHORT_SQL = f"{_GOLD} SELECT * FROM gold WHERE sex = 0 AND income = 1"
NUMERIC_FEATURE_STATS_BY_LABEL_SQL = f"{_GOLD} " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, income, count({c}) AS n, avg({c}::DOUBLE) AS mean, stddev_pop({c}::DOUBLE) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM gold GROUP BY income" for c in GOLD_FEATURES)
CONFLICTING_TWIN_PROFILES_SQL = f"""{_GOLD}
SELECT {", ".join(GOLD_FEATURES)}, count(*) AS rows, count_if(income = 1) AS high_income,
       least(count_if(income = 1), count_if(income = 0)) AS unavoidable_errors
FROM gold WHERE {" AND ".join(f"{c} IS NOT NULL" for c in GOLD_FEATURES)}
GROUP BY {", ".join(GOLD_FEATURES)} HAVING count(DISTINCT income) = 2"""
DISTRICT_IMBALANCE_PROFILE_SQL = """
WITH p AS (SELECT row_id, district_id, sex FROM census_features
           QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC) = 1),
l AS (SELECT row_id, min(income) AS income FROM census_labels GROUP BY row_id),
r AS (SELECT p.district_id, p.sex,
        trim(CASE WHEN l.income LIKE '%.' THEN substr(l.income, 1, length(l.income) - 1) ELSE l.income END, ' ')
          AS income
      FROM p LEFT JOIN l ON p.row_id = l.row_id)
SELECT district_id, count(*) AS persons, count_if(coalesce(sex = 'Female', false)) AS women, count_if(coalesce(sex = 'Male', false)) AS men,
       count_if(coalesce(sex = 'Female', false))::DOUBLE / count(*) AS female_share,
       CASE WHEN count_if(coalesce(sex = 'Female', false)) = 0 THEN NULL
            ELSE count_if(coalesce(sex = 'Female' AND income = '>50K', false))::DOUBLE / count_if(coalesce(sex = 'Female', false)) END AS rate_female,
       CASE WHEN count_if(coalesce(sex = 'Male', false)) = 0 THEN NULL
            ELSE count_if(coalesce(sex = 'Male' AND income = '>50K', false))::DOUBLE / count_if(coalesce(sex = 'Male', false)) END AS rate_male
FROM r GROUP BY district_id"""
