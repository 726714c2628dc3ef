"""Keeping bronze current from arriving delivery files, by stream or by incremental runs.

Both deliveries are read as file streams with declared schemas. Each micro-batch is merged into a bronze state
table keyed by ``row_id``: a feature line replaces the stored features only when its ``received_at`` is later,
and a label line sets the repaired income. The merge is idempotent (re-applying a batch leaves the state
unchanged), so a batch that is replayed after a restart cannot double-count, and the file source's checkpoint
guarantees no file is lost or read twice in normal operation.

The state and the bronze table are stored by ranges of ``row_id`` (see
:class:`~fairlake.sources.catalog.LayerCatalog`), so a batch reads and rewrites only the ranges that hold its rows.
The join that applies a batch is keyed by ``row_id`` on both sides, so it is an ordinary shuffle join with no hot key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairlake.functions.labels import repaired_label
from fairlake.operators.deliveries import latest_version, one_line_per_key
from fairlake.plans.census import BRONZE_COLUMNS, VARIANT_TABLES
from fairlake.sources.catalog import LayerCatalog, shared_dir
from fairlake.sources.deliveries import FEATURE_NAMES, FEATURE_SCHEMA, LABEL_SCHEMA

STATE_TABLE = "census_state"
STATE_COLUMNS = ["row_id", *FEATURE_NAMES, "received_at", "has_features", "income", "has_label"]


def stream_table(spark: SparkSession, source_dir: str, name: str, schema, max_files_per_trigger: int | None = None):
    """A file stream over what arrives in ``source_dir`` as ``<name>*.parquet``, single files or folders of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir}/{name}*.parquet")


def delivery_lines(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Both deliveries as one stream of lines: features carry the feature columns, labels the income."""
    f = features.select("row_id", *FEATURE_NAMES, "received_at", F.lit(True).alias("is_feature"),
                        F.lit(None).cast("string").alias("income"))
    lab = labels.select("row_id", *[F.lit(None).cast(t).alias(n) for n, t in
                                    [(c.name, c.dataType) for c in FEATURE_SCHEMA.fields if c.name in FEATURE_NAMES]],
                        "received_at", F.lit(False).alias("is_feature"), "income")
    return f.unionByName(lab)


def empty_state(spark: SparkSession) -> DataFrame:
    schema = ", ".join(
        [f"{f.name} {f.dataType.simpleString()}" for f in FEATURE_SCHEMA.fields if f.name in ("row_id", *FEATURE_NAMES)]
        + ["received_at timestamp_ntz", "has_features boolean", "income string", "has_label boolean"])
    return spark.createDataFrame([], schema)


def merge_lines(state: DataFrame, lines: DataFrame) -> DataFrame:
    """Apply a batch of delivery lines to the bronze state (idempotent, order-independent)."""
    feats = latest_version(lines.where("is_feature").select("row_id", *FEATURE_NAMES, "received_at"))
    labs = one_line_per_key(lines.where(~F.col("is_feature")).select("row_id", "income")).select(
        "row_id", repaired_label("income").alias("income"), F.lit(True).alias("has_label"))
    touched = feats.withColumn("has_features", F.lit(True)).join(labs, "row_id", "full")
    s, t = state.alias("s"), touched.alias("t")
    newer = F.col("t.has_features") & (F.col("s.received_at").isNull() | (F.col("t.received_at") > F.col("s.received_at")))
    merged = s.join(t, "row_id", "full")
    feature_cols = [F.when(newer, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
                    for c in (*FEATURE_NAMES, "received_at")]
    return merged.select(
        "row_id", *feature_cols,
        F.coalesce(F.col("s.has_features"), F.lit(False)) | F.coalesce(F.col("t.has_features"), F.lit(False)),
        F.when(F.col("t.has_label"), F.col("t.income")).otherwise(F.col("s.income")).alias("income"),
        F.coalesce(F.col("s.has_label"), F.lit(False)) | F.coalesce(F.col("t.has_label"), F.lit(False)),
    ).toDF(*STATE_COLUMNS)


def bronze_from_state(state: DataFrame) -> DataFrame:
    return state.select(*BRONZE_COLUMNS)


def current_state(spark: SparkSession, cat: LayerCatalog, ranges: list[int] | None = None) -> DataFrame:
    """The bronze state, or its rows in some ranges of ``row_id``."""
    return cat.table("bronze", STATE_TABLE, ranges) if cat.recover("bronze", STATE_TABLE) else empty_state(spark)


def checkpoint_location(spark: SparkSession, name: str) -> str:
    """A new streaming checkpoint folder on shared storage; pass an existing one to resume a stopped stream."""
    return f"{shared_dir(spark)}/streams/{name}-{uuid.uuid4().hex[:12]}"


def start_or_resume(cat: LayerCatalog, layer: str, table: str, empty: DataFrame, checkpoint: str | None) -> None:
    """Start a stream's table empty, or find the one that a stopped stream left; without it a resumed stream would
    skip the files already read and lose their rows."""
    cat.create_layers([layer])
    if checkpoint is None:
        cat.write(empty, layer, table)
    elif not cat.recover(layer, table):
        raise ValueError(f"no table {layer}.{table} belongs to the checkpoint {checkpoint}")


def upsert_bronze_from_stream(spark: SparkSession, data_dir: str, catalog: LayerCatalog | None = None,
                              checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                              on_batch=None) -> DataFrame:
    """Stream both deliveries from ``data_dir`` into bronze until every available file is read.

    A new stream (no ``checkpoint``) starts from an empty state; passing the checkpoint of a stopped stream
    resumes it on the state it left. ``on_batch(state_before, state_after, batch, batch_id)`` may maintain
    derived tables from the same batch and gets the state of the ranges that the batch touches; it runs before the state is written, so a derived table written first
    and tagged with the batch id survives a stop between the two writes. Returns the bronze table as it stands
    after the last batch.
    """
    cat = catalog or LayerCatalog(spark)
    full = VARIANT_TABLES["full"]
    start_or_resume(cat, "bronze", STATE_TABLE, empty_state(spark), checkpoint)
    start_or_resume(cat, "bronze", full, bronze_from_state(empty_state(spark)), checkpoint)
    lines = delivery_lines(stream_table(spark, data_dir, "census_features", FEATURE_SCHEMA, max_files_per_trigger),
                           stream_table(spark, data_dir, "census_labels", LABEL_SCHEMA, max_files_per_trigger))

    def apply(batch: DataFrame, batch_id: int) -> None:
        ranges = cat.ranges_of(batch)
        before = current_state(spark, cat, ranges)
        merged = merge_lines(before, batch)
        if on_batch is not None:
            on_batch(before, merged, batch, batch_id)
        cat.write_ranges(merged, "bronze", STATE_TABLE, ranges)
        cat.write_ranges(bronze_from_state(current_state(spark, cat, ranges)), "bronze", full, ranges)
        for table in (STATE_TABLE, full):
            cat.drop_replaced("bronze", table)

    query = (lines.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint or checkpoint_location(spark, "bronze-upsert"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return bronze_from_state(cat.table("bronze", STATE_TABLE))


COUNTS_TABLE = "census_sex_income_counts"
COUNTS_SCHEMA = "sex string, income string, total long, through_batch long"


def stream_sex_income_counts(spark: SparkSession, data_dir: str, catalog: LayerCatalog | None = None,
                             checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep (sex, income) counts of bronze live as deliveries stream in.

    Each batch changes the counts by the contribution of the rows it touched: their cells before the merge are
    subtracted and their cells after it added, so a corrected or late line replaces its row's earlier
    contribution. Only touched rows are read, and the counts table is as small as the number of cells. The
    counts record the last batch applied, so a batch replayed after a restart is not counted twice.
    """
    cat = catalog or LayerCatalog(spark)
    cat.create_layers(["bronze"])

    def update_counts(before: DataFrame, after: DataFrame, batch: DataFrame, batch_id: int) -> None:
        current = cat.table("bronze", COUNTS_TABLE)
        done = current.agg(F.max("through_batch")).first()[0]
        if done is not None and done >= batch_id:
            return
        keys = batch.select("row_id").distinct()
        old = before.join(keys, "row_id").groupBy("sex", "income").agg((-F.count(F.lit(1))).alias("total"))
        new = after.join(keys, "row_id").groupBy("sex", "income").agg(F.count(F.lit(1)).alias("total"))
        merged = current.select("sex", "income", "total").unionByName(old).unionByName(new).groupBy(
            "sex", "income").agg(F.sum("total").cast("long").alias("total")).where(F.col("total") != 0)
        cat.write(merged.withColumn("through_batch", F.lit(batch_id).cast("long")), "bronze", COUNTS_TABLE)

    start_or_resume(cat, "bronze", COUNTS_TABLE, spark.createDataFrame([], COUNTS_SCHEMA), checkpoint)
    upsert_bronze_from_stream(spark, data_dir, cat, checkpoint, max_files_per_trigger, update_counts)
    return cat.table("bronze", COUNTS_TABLE).select("sex", "income", "total")
