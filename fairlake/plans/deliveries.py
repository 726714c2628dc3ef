"""Jobs over the raw deliveries: deduplication, alignment, corrections, lateness, label repair and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairlake.functions.labels import needs_repair, repaired_label
from fairlake.operators.deliveries import (
    align_deliveries,
    late_lines,
    latest_version,
    one_line_per_key,
    version_changes,
)
from fairlake.plans.census import BRONZE_COLUMNS, BRONZE_ROWS_SQL, VALID_LABELS, bronze_with_presence
from fairlake.sources.catalog import LayerCatalog, shared_dir
from fairlake.sources.deliveries import FEATURE_NAMES, FEATURE_SCHEMA, read_features, read_labels

LABEL_TABLE = "census_labels"


def dedupe_feature_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each person record (latest received_at), with the number of lines it had."""
    out = latest_version(read_features(spark, data_dir), count_as="copies")
    return out.select(*FEATURE_SCHEMA.names, "copies")


def align_features_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row_id in either delivery: which side is present and how many lines and versions each side sent."""
    return align_deliveries(read_features(spark, data_dir), read_labels(spark, data_dir))


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered in several versions and the columns that changed between the first and the latest."""
    compared = [*FEATURE_NAMES, "district_id", "remarks"]
    return version_changes(read_features(spark, data_dir), compared)


def label_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered income spelling: its repair, the persons holding it and whether the repair makes it valid."""
    labels = one_line_per_key(read_labels(spark, data_dir).select("row_id", "income"))
    counts = labels.groupBy(F.col("income").alias("income_raw")).agg(F.count(F.lit(1)).alias("rows"))
    repaired = repaired_label("income_raw")
    return counts.select(
        "income_raw",
        repaired.alias("income_repaired"),
        "rows",
        F.coalesce(repaired.isin(*VALID_LABELS), F.lit(False)).alias("valid"),
    )


def late_delivery_report(spark: SparkSession, data_dir: str, late_after_days: float = 2.0) -> DataFrame:
    """Lines per delivery file and how many landed ``late_after_days`` or more after the file's wave date."""
    features = late_lines(read_features(spark, data_dir).select("source_file", "received_at"), "features",
                          late_after_days)
    labels = late_lines(read_labels(spark, data_dir).select("source_file", "received_at"), "labels", late_after_days)
    return features.unionByName(labels)


def update_where(cat: LayerCatalog, layer: str, table: str, column: str, value: F.Column, where: F.Column) -> DataFrame:
    """``UPDATE table SET column = value WHERE where`` on a Parquet table, by a staged copy and a swap.

    Rows where the predicate is false or NULL keep their value. The new version is written beside the old one
    and the catalog entry is swapped only after the write succeeded. Of a table stored by ranges of ``row_id``, only
    ranges with a row to update are rewritten.
    """
    ranges = cat.ranges_of(cat.table(layer, table).where(where)) if cat.by_range(layer, table) else None
    current = cat.table(layer, table, ranges)
    updated = current.withColumn(column, F.when(F.coalesce(where, F.lit(False)), value).otherwise(F.col(column)))
    if ranges is not None:
        return cat.write_ranges(updated, layer, table, ranges) if ranges else current
    return cat.write(updated.select(*current.columns), layer, table)


def repair_income_labels(spark: SparkSession, data_dir: str, catalog: LayerCatalog | None = None) -> DataFrame:
    """Store one label per person, then repair the stored labels in place: one final '.' and spaces removed.

    Returns each person's delivered and stored label and whether the repair changed it.
    """
    cat = catalog or LayerCatalog(spark)
    cat.create_layers(["bronze"])
    raw = one_line_per_key(read_labels(spark, data_dir).select("row_id", "income"))
    cat.write_ranges(raw, "bronze", LABEL_TABLE)
    stored = update_where(cat, "bronze", LABEL_TABLE, "income", repaired_label("income"), needs_repair("income"))
    delivered = raw.withColumnRenamed("income", "income_raw")
    return delivered.join(stored, "row_id").select(
        "row_id", "income_raw", "income", (~F.col("income").eqNullSafe(F.col("income_raw"))).alias("changed"))


QUARANTINE_RULES = ("no_features", "no_label", "bad_label", "bad_sex", "bad_age", "bad_hours")


def first_broken_rule(age_range=(17, 90), hours_range=(1, 99)) -> F.Column:
    """The first validation rule a bronze row breaks, in a fixed order, or NULL when it passes all."""
    age, hours = F.col("age"), F.col("hours_per_week")
    return (
        F.when(~F.col("has_features"), F.lit("no_features"))
        .when(F.col("income").isNull(), F.lit("no_label"))
        .when(~F.col("income").isin(*VALID_LABELS), F.lit("bad_label"))
        .when(~F.coalesce(F.col("sex").isin("Male", "Female"), F.lit(False)), F.lit("bad_sex"))
        .when(age.isNull() | (age < age_range[0]) | (age > age_range[1]), F.lit("bad_age"))
        .when(hours.isNull() | (hours < hours_range[0]) | (hours > hours_range[1]), F.lit("bad_hours"))
    )


def quarantine_invalid_records(
    spark: SparkSession, data_dir: str, catalog: LayerCatalog | None = None, age_range=(17, 90), hours_range=(1, 99)
) -> DataFrame:
    """Validate bronze rows; write failures with their first broken rule to a quarantine table and the rest to a
    validated table. The checked rows are cut from their lineage once (reliable checkpoint on shared storage) so
    both writes read them without recomputing the deduplication."""
    cat = catalog or LayerCatalog(spark)
    cat.create_layers(["bronze"])
    shared_dir(spark)
    checked = bronze_with_presence(read_features(spark, data_dir), read_labels(spark, data_dir)).withColumn(
        "reason", first_broken_rule(age_range, hours_range)).checkpoint(eager=True)
    quarantined = cat.write(checked.where(F.col("reason").isNotNull()).select("row_id", "reason"),
                            "bronze", "census_quarantine")
    cat.write(checked.where(F.col("reason").isNull()).select(*BRONZE_COLUMNS), "bronze", "census_validated")
    return quarantined


# --- reference SQL (DuckDB) ------------------------------------------------------------------------------------

_REPAIR = "trim(CASE WHEN {c} LIKE '%.' THEN substr({c}, 1, length({c}) - 1) ELSE {c} END, ' ')"

DEDUPE_FEATURE_DELIVERIES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC) AS rn,
         count(*) OVER (PARTITION BY row_id) AS copies
  FROM census_features) t WHERE rn = 1"""
ALIGN_FEATURES_LABELS_SQL = """
WITH f AS (SELECT row_id, count(*) AS feature_lines, count(DISTINCT received_at) AS feature_versions
           FROM census_features GROUP BY row_id),
l AS (SELECT row_id, count(*) AS label_lines, bool_or(income IS NOT NULL) AS has_label
      FROM census_labels GROUP BY row_id)
SELECT coalesce(f.row_id, l.row_id) AS row_id, f.row_id IS NOT NULL AS has_features,
       coalesce(l.has_label, false) AS has_label, coalesce(feature_lines, 0) AS feature_lines,
       coalesce(label_lines, 0) AS label_lines, coalesce(feature_versions, 0) AS feature_versions
FROM f FULL OUTER JOIN l ON f.row_id = l.row_id"""
LABEL_REPAIR_AUDIT_SQL = f"""
SELECT income AS income_raw, {_REPAIR.format(c='income')} AS income_repaired, count(*) AS rows,
       coalesce({_REPAIR.format(c='income')} IN ('>50K', '<=50K'), false) AS valid
FROM (SELECT row_id, min(income) AS income FROM census_labels GROUP BY row_id) t GROUP BY income"""
REPAIR_INCOME_LABELS_SQL = f"""
SELECT row_id, income AS income_raw, {_REPAIR.format(c='income')} AS income,
       coalesce({_REPAIR.format(c='income')} <> income, false) AS changed
FROM (SELECT row_id, min(income) AS income FROM census_labels GROUP BY row_id) t"""
LATE_DELIVERY_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{src}' AS source, source_file, wave_date, count(*) AS rows,
       count_if(lag_us >= 2 * 86400000000) AS late_rows, max(lag_us) / 3600000000.0 AS max_lag_hours
FROM (SELECT source_file,
             CAST(regexp_extract(source_file, 'wave_date=(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS wave_date,
             epoch_us(received_at) - epoch_us(CAST(CAST(regexp_extract(source_file,
               'wave_date=(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS TIMESTAMP)) AS lag_us
      FROM {tbl}) t GROUP BY source_file, wave_date""" for src, tbl in (("features", "census_features"),
                                                                          ("labels", "census_labels")))
QUARANTINE_INVALID_RECORDS_SQL = f"""
WITH b AS ({BRONZE_ROWS_SQL}),
ids AS (SELECT DISTINCT row_id FROM census_features)
SELECT row_id, reason FROM (
  SELECT b.row_id,
    CASE WHEN ids.row_id IS NULL THEN 'no_features'
         WHEN income IS NULL THEN 'no_label'
         WHEN income NOT IN ('>50K', '<=50K') THEN 'bad_label'
         WHEN sex IS NULL OR sex NOT IN ('Male', 'Female') THEN 'bad_sex'
         WHEN age IS NULL OR age < 17 OR age > 90 THEN 'bad_age'
         WHEN hours_per_week IS NULL OR hours_per_week < 1 OR hours_per_week > 99 THEN 'bad_hours'
    END AS reason
  FROM b LEFT JOIN ids ON b.row_id = ids.row_id) t
WHERE reason IS NOT NULL"""
REDELIVERY_CHANGES_SQL = """
WITH v AS (SELECT * FROM census_features
           QUALIFY row_number() OVER (PARTITION BY row_id, received_at ORDER BY received_at) = 1),
k AS (SELECT row_id, count(*) AS versions, min(received_at) AS first_received_at, max(received_at) AS last_received_at
      FROM v GROUP BY row_id HAVING count(*) >= 2)
SELECT k.row_id, k.versions, k.first_received_at, k.last_received_at,
  list_filter([""" + ", ".join(
    f"CASE WHEN a.{c} IS DISTINCT FROM z.{c} THEN '{c}' END"
    for c in sorted([*FEATURE_NAMES, "district_id", "remarks"])) + """], lambda x: x IS NOT NULL) AS changed_columns
FROM k JOIN v a ON a.row_id = k.row_id AND a.received_at = k.first_received_at
       JOIN v z ON z.row_id = k.row_id AND z.received_at = k.last_received_at"""
