"""Incremental refresh of the six layer tables from delivery files not processed before.

A run takes the delivery files (``source_file`` values) that no earlier run recorded, merges their lines into the
bronze state exactly as the streaming upsert does, and then updates the layer tables. All are stored by the same ranges
of ``row_id``: a range with a touched person is rebuilt from that range of the table before it, without a shuffle, and
other ranges are neither read nor rewritten. The files are recorded last, so a run stopped midway is simply repeated: the
merge is idempotent, and the same ranges are rebuilt.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairlake.plans.census import (
    BIASED_TABLE,
    TABLE,
    biased_rows,
    gold_rows,
    layer_counts,
    silver_rows,
)
from fairlake.sources.catalog import LayerCatalog
from fairlake.sources.deliveries import read_code_books, read_features, read_labels
from fairlake.streaming.bronze import (
    STATE_TABLE,
    bronze_from_state,
    current_state,
    delivery_lines,
    merge_lines,
)

PROCESSED_TABLE = "processed_files"
PROCESSED_SCHEMA = "source string, source_file string, run_id string"


def source_catalog(spark: SparkSession, data_dir: str) -> LayerCatalog:
    """A lake of its own for one delivery folder, so two sources never share processed-file records."""
    tag = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:8]
    return LayerCatalog(spark, namespaces={layer: f"{layer}_{tag}" for layer in ("bronze", "silver", "gold")})


def _processed(spark: SparkSession, cat: LayerCatalog) -> DataFrame:
    if not cat.recover("bronze", PROCESSED_TABLE):
        cat.write(spark.createDataFrame([], PROCESSED_SCHEMA), "bronze", PROCESSED_TABLE)
    return cat.table("bronze", PROCESSED_TABLE)


def incremental_layer_refresh(spark: SparkSession, data_dir: str, catalog: LayerCatalog | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Process the delivery files not seen before and update the six layer tables; returns their row counts.

    ``max_files`` processes at most that many new files (in name order) in this run; later runs take the rest.
    """
    cat = catalog or source_catalog(spark, data_dir)
    cat.create_layers()
    seen = _processed(spark, cat).select("source", "source_file")
    features = read_features(spark, data_dir).withColumn("__source", F.lit("features"))
    labels = read_labels(spark, data_dir).withColumn("__source", F.lit("labels"))
    files = (features.select(F.col("__source").alias("source"), "source_file")
             .unionByName(labels.select(F.col("__source").alias("source"), "source_file"))
             .distinct().join(seen, ["source", "source_file"], "left_anti"))
    if max_files is not None:
        files = files.orderBy("source_file", "source").limit(max_files)
    new_files = files.collect() if max_files is not None else None
    if new_files is not None:
        files = spark.createDataFrame([tuple(r) for r in new_files], "source string, source_file string")
    if files.limit(1).count() == 0:
        return _counts_after(spark, cat)

    # one row for each delivered file, so the lines need not be shuffled to find theirs
    new = lambda source: F.broadcast(files.where(F.col("source") == source).select("source_file"))
    lines = delivery_lines(features.join(new("features"), "source_file"), labels.join(new("labels"), "source_file"))
    ranges = cat.ranges_of(lines)
    cat.write_ranges(merge_lines(current_state(spark, cat, ranges), lines), "bronze", STATE_TABLE, ranges)

    code_books = read_code_books(spark, data_dir)
    known = lambda state: bronze_from_state(state.where("row_id IS NOT NULL"))
    encoded = lambda silver: gold_rows(silver, code_books)
    for layer, table, source, build in (
            ("bronze", TABLE, ("bronze", STATE_TABLE), known), ("bronze", BIASED_TABLE, ("bronze", TABLE), biased_rows),
            ("silver", TABLE, ("bronze", TABLE), silver_rows), ("silver", BIASED_TABLE, ("bronze", BIASED_TABLE), silver_rows),
            ("gold", TABLE, ("silver", TABLE), encoded), ("gold", BIASED_TABLE, ("silver", BIASED_TABLE), encoded)):
        cat.write_ranges(build(cat.table(*source, ranges)), layer, table, ranges, dealt=True)
    run_id = uuid.uuid4().hex
    cat.append(files.select("source", "source_file", F.lit(run_id).alias("run_id")), "bronze", PROCESSED_TABLE)
    return layer_counts(cat)


def _counts_after(spark: SparkSession, cat: LayerCatalog) -> DataFrame:
    for layer in ("bronze", "silver", "gold"):
        for table in (TABLE, BIASED_TABLE):
            if not cat.recover(layer, table):
                return spark.createDataFrame([], "layer string, variant string, rows long")
    return layer_counts(cat)
