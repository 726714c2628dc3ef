"""The census preset: layer builders and the jobs that write the six layer tables.

Bronze holds one current row per person: the latest feature line of each ``row_id`` fully outer joined to its
label, with the label repaired. Silver applies the cleaning rules; gold encodes every column as a number with the
fixed code books. The biased variant removes every high-income woman from bronze, and its silver and gold tables
are built from the biased inputs, never from the full ones.

Each layer builder is a pure DataFrame function; the jobs write through :class:`LayerCatalog`, whose staged
copy and swap makes a rerun, or a run restarted after a stop, replace the tables and never append.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairlake.functions.labels import needs_repair, repaired_label
from fairlake.operators.cleaning import (
    binarize_target,
    drop_columns,
    exclude_cohort,
    fill_jointly_missing,
    fill_missing,
    impute_from_column,
    recode_with_context,
)
from fairlake.operators.deliveries import latest_version, one_line_per_key
from fairlake.operators.encoding import encode_binary, encode_categories
from fairlake.operators.steps import run_named_steps
from fairlake.sources.catalog import LayerCatalog
from fairlake.sources.deliveries import FEATURE_COLUMNS, FEATURE_NAMES, read_code_books, read_features, read_labels

BRONZE_COLUMNS = ["row_id", *FEATURE_NAMES, "income"]
SILVER_DROPPED = ["fnlwgt", "education", "capital_gain", "capital_loss"]
SILVER_COLUMNS = [c for c in BRONZE_COLUMNS if c not in SILVER_DROPPED]
GOLD_COLUMNS = SILVER_COLUMNS
# Categorical bronze columns, the ones whose domains are profiled.
BRONZE_CATEGORICAL = [
    "workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country",
]
# Columns encoded through the code books; sex is encoded as a Male flag instead.
CODED_COLUMNS = ["workclass", "marital_status", "occupation", "relationship", "race", "native_country"]
# The ten model features, in training order.
GOLD_FEATURES = [c for c in GOLD_COLUMNS if c not in ("row_id", "income")]
LABEL = "income"
POSITIVE_LABEL = ">50K"
VALID_LABELS = (">50K", "<=50K")
MISSING_MARKER = "?"
NOT_INFORMED = "Not-Informed"
# The cohort removed to bias the data: high-income women.
BIASED_OUT = {"sex": "Female", "income": ">50K"}

TABLE = "census"
BIASED_TABLE = "census_biased"
VARIANT_TABLES = {"full": TABLE, "biased": BIASED_TABLE}


def silver_steps() -> list:
    """The cleaning rules as ordered named steps: label, dropped columns, then the fills and recodes."""
    return [
        ("set_target", binarize_target, {"target": LABEL, "positive": POSITIVE_LABEL}),
        ("drop_columns", drop_columns, {"columns": SILVER_DROPPED}),
        ("unemployed", impute_from_column,
         {"when_column": "workclass", "when_value": "Never-worked", "target": "occupation", "value": "Unemployed"}),
        ("not_informed", fill_jointly_missing,
         {"columns": ["workclass", "occupation"], "marker": MISSING_MARKER, "value": NOT_INFORMED}),
        ("country_not_informed", fill_missing,
         {"column": "native_country", "marker": MISSING_MARKER, "value": NOT_INFORMED}),
        ("south_korea", recode_with_context,
         {"column": "native_country", "value": "South", "context_column": "race",
          "context_value": "Asian-Pac-Islander", "new_value": "South Korea"}),
    ]


CLEANING_RULES = ["unemployed", "not_informed", "country_not_informed", "south_korea"]


def gold_steps(code_books: DataFrame) -> list:
    return [
        ("categories", encode_categories, {"code_books": code_books, "columns": CODED_COLUMNS}),
        ("sex", encode_binary, {"column": "sex", "positive": "Male"}),
    ]


def bronze_with_presence(features: DataFrame, labels: DataFrame, columns=None) -> DataFrame:
    """Bronze rows plus ``has_features``: whether the person has a feature line at all.

    Both sides are reduced to one row per ``row_id`` by hash aggregation; the full outer join then reuses that
    partitioning on ``row_id``. ``columns`` limits the feature columns carried (all by default): the latest
    version is picked as one struct, which the optimiser cannot prune, so a report that needs two columns
    should ask for two.
    """
    keep = [c for c in FEATURE_NAMES if columns is None or c in columns]
    f = latest_version(features.select("row_id", *keep, "received_at")).drop("received_at")
    lab = one_line_per_key(labels.select("row_id", "income"))
    joined = f.withColumn("__f", F.lit(True)).join(lab, "row_id", "full")
    return joined.select(
        "row_id",
        *keep,
        F.when(needs_repair("income"), repaired_label("income")).otherwise(F.col("income")).alias("income"),
        F.coalesce(F.col("__f"), F.lit(False)).alias("has_features"),
    )


def bronze_rows(features: DataFrame, labels: DataFrame, columns=None) -> DataFrame:
    return bronze_with_presence(features, labels, columns).drop("has_features")


def in_biased() -> F.Column:
    """True when a bronze row survives the biased filter, false otherwise (never NULL)."""
    cohort = None
    for c, v in BIASED_OUT.items():
        term = F.col(c) == F.lit(v)
        cohort = term if cohort is None else cohort & term
    return F.coalesce(~cohort, F.lit(False))


def biased_rows(bronze: DataFrame) -> DataFrame:
    """Remove every high-income woman with SQL three-valued logic (NULL comparisons drop the row)."""
    return exclude_cohort(bronze, BIASED_OUT)


def silver_rows(bronze: DataFrame) -> DataFrame:
    return run_named_steps(bronze, silver_steps()).select(*SILVER_COLUMNS)


def gold_rows(silver: DataFrame, code_books: DataFrame) -> DataFrame:
    return run_named_steps(silver, gold_steps(code_books)).select(*GOLD_COLUMNS)


# --- convenience: layers computed straight from the deliveries -------------------------------------------------

def census_bronze(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Bronze rows from the deliveries; ``columns`` names the feature columns a report needs (all by default)."""
    return bronze_rows(read_features(spark, data_dir), read_labels(spark, data_dir), columns)


# Columns that a cleaning rule reads besides the one it fills.
CLEANED_WITH = {"workclass": ["occupation"], "occupation": ["workclass"], "native_country": ["race"]}


def census_silver(spark: SparkSession, data_dir: str, variant: str = "full", columns=None) -> DataFrame:
    """Silver rows from the deliveries; ``columns`` names the ones a report needs (all by default).

    Feature columns that neither the result nor a cleaning rule behind it needs are never read: they enter the steps
    as typed NULL placeholders, so the steps still check their names while the scan skips them.
    """
    types = dict((n, t) for n, t in FEATURE_COLUMNS)
    kept = {c for c in FEATURE_NAMES if c not in SILVER_DROPPED and (columns is None or c in columns)}
    kept |= {other for c in kept for other in CLEANED_WITH.get(c, [])}
    if variant == "biased":
        kept |= set(BIASED_OUT) & set(FEATURE_NAMES)
    bronze = census_bronze(spark, data_dir, sorted(kept)).withColumns(
        {c: F.lit(None).cast(types[c]) for c in FEATURE_NAMES if c not in kept})
    silver = silver_rows(biased_rows(bronze) if variant == "biased" else bronze)
    return silver if columns is None else silver.select(*columns)


def census_gold(spark: SparkSession, data_dir: str, variant: str = "full", columns=None) -> DataFrame:
    """Gold rows from the deliveries; ``columns`` names the ones a report needs (all by default)."""
    silver = census_silver(spark, data_dir, variant, columns)
    if columns is None:
        return gold_rows(silver, read_code_books(spark, data_dir))
    books = read_code_books(spark, data_dir)
    coded = [c for c in CODED_COLUMNS if c in columns]
    gold = encode_categories(silver, books, coded) if coded else silver
    return encode_binary(gold, "sex", "Male") if "sex" in columns else gold


# --- jobs that write the layer tables --------------------------------------------------------------------------

def _catalog(spark: SparkSession, catalog: LayerCatalog | None) -> LayerCatalog:
    return catalog or LayerCatalog(spark)


def _write_bronze(spark: SparkSession, data_dir: str, cat: LayerCatalog) -> DataFrame:
    cat.create_layers()
    return cat.write(census_bronze(spark, data_dir), "bronze", TABLE)


def _write_biased_bronze(spark: SparkSession, cat: LayerCatalog) -> DataFrame:
    view = f"{cat.namespace('bronze')}_census_biased_rows"
    cat.replace_view(biased_rows(cat.table("bronze", TABLE)), view)
    return cat.write(spark.table(view), "bronze", BIASED_TABLE)


def _write_silver(cat: LayerCatalog, variant: str) -> DataFrame:
    table = VARIANT_TABLES[variant]
    return cat.write(silver_rows(cat.table("bronze", table)), "silver", table)


def _write_gold(spark: SparkSession, data_dir: str, cat: LayerCatalog, variant: str) -> DataFrame:
    table = VARIANT_TABLES[variant]
    return cat.write(gold_rows(cat.table("silver", table), read_code_books(spark, data_dir)), "gold", table)


def bronze_ingest(spark: SparkSession, data_dir: str, catalog: LayerCatalog | None = None) -> DataFrame:
    """Ingest both deliveries into ``bronze.census``: one current row per person, label repaired before the write."""
    return _write_bronze(spark, data_dir, _catalog(spark, catalog))


def bronze_biased_copy(spark: SparkSession, data_dir: str, catalog: LayerCatalog | None = None) -> DataFrame:
    """Write ``bronze.census_biased`` from a session view of the biased rows of a freshly ingested bronze."""
    cat = _catalog(spark, catalog)
    _write_bronze(spark, data_dir, cat)
    return _write_biased_bronze(spark, cat)


def silver_clean(spark: SparkSession, data_dir: str, catalog: LayerCatalog | None = None) -> DataFrame:
    """Ingest bronze and clean it into ``silver.census``."""
    cat = _catalog(spark, catalog)
    _write_bronze(spark, data_dir, cat)
    return _write_silver(cat, "full")


def silver_clean_biased(spark: SparkSession, data_dir: str, catalog: LayerCatalog | None = None) -> DataFrame:
    """Ingest bronze, cut the biased copy and clean that copy into ``silver.census_biased``."""
    cat = _catalog(spark, catalog)
    _write_bronze(spark, data_dir, cat)
    _write_biased_bronze(spark, cat)
    return _write_silver(cat, "biased")


def gold_encode(spark: SparkSession, data_dir: str, catalog: LayerCatalog | None = None) -> DataFrame:
    """Build bronze and silver, then encode silver into ``gold.census`` with the code books."""
    cat = _catalog(spark, catalog)
    _write_bronze(spark, data_dir, cat)
    _write_silver(cat, "full")
    return _write_gold(spark, data_dir, cat, "full")


def gold_encode_biased(spark: SparkSession, data_dir: str, catalog: LayerCatalog | None = None) -> DataFrame:
    """Build the biased bronze and silver copies, then encode into ``gold.census_biased``."""
    cat = _catalog(spark, catalog)
    _write_bronze(spark, data_dir, cat)
    _write_biased_bronze(spark, cat)
    _write_silver(cat, "biased")
    return _write_gold(spark, data_dir, cat, "biased")


def census_layers_refresh(spark: SparkSession, data_dir: str, catalog: LayerCatalog | None = None) -> DataFrame:
    """Rebuild all six layer tables from the raw deliveries and report their row counts as read back."""
    cat = _catalog(spark, catalog)
    _write_bronze(spark, data_dir, cat)
    _write_biased_bronze(spark, cat)
    # the two variants of a layer are independent: each pair is written as two concurrent Spark jobs
    with ThreadPoolExecutor(max_workers=len(VARIANT_TABLES)) as pool:
        list(pool.map(lambda v: _write_silver(cat, v), VARIANT_TABLES))
        list(pool.map(lambda v: _write_gold(spark, data_dir, cat, v), VARIANT_TABLES))
    return layer_counts(cat)


def layer_counts(cat: LayerCatalog) -> DataFrame:
    """Row count of each of the six layer tables, as stored."""
    parts = [
        cat.table(layer, table).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(variant).alias("variant"), "rows"
        )
        for layer in ("bronze", "silver", "gold")
        for variant, table in VARIANT_TABLES.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- reference SQL (DuckDB) for the layer rows -----------------------------------------------------------------

# Bronze rows over the delivered tables census_features and census_labels.
BRONZE_ROWS_SQL = """
SELECT coalesce(f.row_id, l.row_id) AS row_id, f.age, f.workclass, f.fnlwgt, f.education, f.education_num,
       f.marital_status, f.occupation, f.relationship, f.race, f.sex, f.capital_gain, f.capital_loss,
       f.hours_per_week, f.native_country,
       trim(CASE WHEN l.income LIKE '%.' THEN substr(l.income, 1, length(l.income) - 1) ELSE l.income END, ' ')
         AS income
FROM (SELECT * FROM census_features
      QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC) = 1) f
FULL OUTER JOIN (SELECT row_id, min(income) AS income FROM census_labels GROUP BY row_id) l
  ON f.row_id = l.row_id
"""

# Biased bronze rows: NOT (sex = 'Female' AND income = '>50K') under three-valued logic.
BIASED_ROWS_SQL = f"SELECT * FROM ({BRONZE_ROWS_SQL}) b WHERE NOT (b.sex = 'Female' AND b.income = '>50K')"


def silver_rows_sql(bronze_sql: str) -> str:
    """Silver rows over a bronze query."""
    return f"""
SELECT row_id, age,
       CASE WHEN ni THEN 'Not-Informed' ELSE workclass END AS workclass,
       education_num, marital_status,
       CASE WHEN ni THEN 'Not-Informed' ELSE occ END AS occupation,
       relationship, race, sex, hours_per_week,
       CASE WHEN native_country IS NULL OR native_country = '?' THEN 'Not-Informed'
            WHEN native_country = 'South' AND race IS NOT DISTINCT FROM 'Asian-Pac-Islander' THEN 'South Korea'
            ELSE native_country END AS native_country,
       CASE WHEN income IS NOT DISTINCT FROM '>50K' THEN 1 ELSE 0 END::BIGINT AS income
FROM (SELECT *, coalesce((workclass = '?' AND occ = '?') OR (workclass IS NULL AND occ IS NULL), false) AS ni
      FROM (SELECT *, CASE WHEN workclass IS NOT DISTINCT FROM 'Never-worked' THEN 'Unemployed'
                           ELSE occupation END AS occ
            FROM ({bronze_sql}) b0) b1) b2
"""


SILVER_ROWS_SQL = silver_rows_sql(BRONZE_ROWS_SQL)
SILVER_BIASED_ROWS_SQL = silver_rows_sql(BIASED_ROWS_SQL)


def gold_rows_sql(silver_sql: str) -> str:
    """Gold rows over a silver query and the code_books table."""
    def code(c: str) -> str:
        return f"(SELECT cb.code FROM code_books cb WHERE cb.column_name = '{c}' AND cb.raw_value = s.{c}) AS {c}"

    return f"""
SELECT s.row_id, s.age, {code('workclass')}, s.education_num, {code('marital_status')}, {code('occupation')},
       {code('relationship')}, {code('race')},
       CASE WHEN s.sex IS NOT DISTINCT FROM 'Male' THEN 1 ELSE 0 END::BIGINT AS sex,
       s.hours_per_week, {code('native_country')}, s.income
FROM ({silver_sql}) s
"""


GOLD_ROWS_SQL = gold_rows_sql(SILVER_ROWS_SQL)
GOLD_BIASED_ROWS_SQL = gold_rows_sql(SILVER_BIASED_ROWS_SQL)

BRONZE_INGEST_SQL = BRONZE_ROWS_SQL
BRONZE_BIASED_COPY_SQL = BIASED_ROWS_SQL
SILVER_CLEAN_SQL = SILVER_ROWS_SQL
SILVER_CLEAN_BIASED_SQL = SILVER_BIASED_ROWS_SQL
GOLD_ENCODE_SQL = GOLD_ROWS_SQL
GOLD_ENCODE_BIASED_SQL = GOLD_BIASED_ROWS_SQL

CENSUS_LAYERS_REFRESH_SQL = f"""
SELECT 'bronze' AS layer, 'full' AS variant, count(*) AS rows FROM ({BRONZE_ROWS_SQL}) t
UNION ALL SELECT 'bronze', 'biased', count(*) FROM ({BIASED_ROWS_SQL}) t
UNION ALL SELECT 'silver', 'full', count(*) FROM ({BRONZE_ROWS_SQL}) t
UNION ALL SELECT 'silver', 'biased', count(*) FROM ({BIASED_ROWS_SQL}) t
UNION ALL SELECT 'gold', 'full', count(*) FROM ({BRONZE_ROWS_SQL}) t
UNION ALL SELECT 'gold', 'biased', count(*) FROM ({BIASED_ROWS_SQL}) t
"""


def census_steps() -> list:
    """Silver cleaning followed by gold encoding as one ordered list of named steps (code books bound later)."""
    return silver_steps() + [("select_silver", lambda df, columns: df.select(*columns), {"columns": SILVER_COLUMNS})]


def run_census_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning and encoding rules as one named-step chain over freshly ingested bronze rows.

    The chain is lazy; Catalyst collapses it into one projection over the bronze scan.
    """
    code_books = read_code_books(spark, data_dir)
    steps = census_steps() + gold_steps(code_books) + [
        ("select_gold", lambda df, columns: df.select(*columns), {"columns": GOLD_COLUMNS})]
    return run_named_steps(census_bronze(spark, data_dir), steps)


RUN_CENSUS_STEPS_SQL = GOLD_ROWS_SQL
