"""Declared schemas and readers for the delivered tables.

Every reader states its schema instead of inferring it, so a delivery with a changed column type fails at the
scan rather than silently changing the layers downstream. A table is one Parquet file or folder named
``<name>.parquet`` inside ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The fourteen person features, in delivery order, with their types.
FEATURE_COLUMNS = [
    ("age", T.LongType()),
    ("workclass", T.StringType()),
    ("fnlwgt", T.LongType()),
    ("education", T.StringType()),
    ("education_num", T.LongType()),
    ("marital_status", T.StringType()),
    ("occupation", T.StringType()),
    ("relationship", T.StringType()),
    ("race", T.StringType()),
    ("sex", T.StringType()),
    ("capital_gain", T.LongType()),
    ("capital_loss", T.LongType()),
    ("hours_per_week", T.LongType()),
    ("native_country", T.StringType()),
]
FEATURE_NAMES = [name for name, _ in FEATURE_COLUMNS]

FEATURE_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(n, t) for n, t in FEATURE_COLUMNS]
    + [
        T.StructField("district_id", T.LongType()),
        T.StructField("remarks", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

LABEL_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("income", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

CODE_BOOK_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("raw_value", T.StringType()),
        T.StructField("code", T.LongType()),
    ]
)

TRIAL_SCHEMA = T.StructType(
    [
        T.StructField("trial_uid", T.LongType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("trial_number", T.LongType()),
        T.StructField("n_estimators", T.LongType()),
        T.StructField("max_depth", T.LongType()),
        T.StructField("max_features", T.StringType()),
        T.StructField("bootstrap", T.BooleanType()),
        T.StructField("criterion", T.StringType()),
        T.StructField("min_samples_split", T.LongType()),
        T.StructField("min_samples_leaf", T.LongType()),
        T.StructField("cv_accuracy", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
    ]
)

TRIAL_FOLD_SCHEMA = T.StructType(
    [
        T.StructField("trial_uid", T.LongType()),
        T.StructField("fold", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

SCORED_SCHEMA =T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("sex", T.LongType()),
        T.StructField("race", T.LongType()),
        T.StructField("label", T.LongType()),
        T.StructField("prediction", T.LongType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Scan one delivered table with its declared schema."""
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                   missing: str | None = None) -> DataFrame:
    """Scan delimited text deliveries with a declared schema.

    Leading spaces after each comma are dropped (the census files write ``39, State-gov, ...``); ``missing``
    optionally names a marker read as NULL. A ``?`` stays a value unless it is named here.
    """
    reader = spark.read.schema(schema).option("header", header).option("ignoreLeadingWhiteSpace", True)
    if missing is not None:
        reader = reader.option("nullValue", missing)
    return reader.csv(path)


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_features", FEATURE_SCHEMA)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_labels", LABEL_SCHEMA)


def read_code_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "code_books", CODE_BOOK_SCHEMA)


def read_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tuning_trials", TRIAL_SCHEMA)


def read_trial_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trial_folds", TRIAL_FOLD_SCHEMA)


def read_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_rows", SCORED_SCHEMA)
