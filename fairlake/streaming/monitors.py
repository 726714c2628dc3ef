"""Streaming monitors: arrivals per delivery wave and hourly model accuracy.

Both are stateful streaming aggregations whose state lives in the query's checkpoint, so a stream restarted from
its checkpoint neither loses nor double-counts lines. Results are written per batch to a small catalog table
(one row per wave or per run and hour), replacing the previous snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairlake.operators.deliveries import lag_microseconds, wave_date
from fairlake.sources.catalog import LayerCatalog
from fairlake.sources.deliveries import FEATURE_SCHEMA, LABEL_SCHEMA, SCORED_SCHEMA
from fairlake.streaming.bronze import checkpoint_location, start_or_resume, stream_table


def _run_to_table(spark: SparkSession, agg: DataFrame, cat: LayerCatalog, layer: str, table: str,
                  checkpoint: str | None, name: str, empty_schema: str) -> DataFrame:
    """Run a complete-mode aggregation over all available input, keeping its latest snapshot in a table."""
    start_or_resume(cat, layer, table, spark.createDataFrame([], empty_schema), checkpoint)

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        cat.write(batch, layer, table)

    query = (agg.writeStream.outputMode("complete").foreachBatch(snapshot)
             .option("checkpointLocation", checkpoint or checkpoint_location(spark, name))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return cat.table(layer, table)


WAVES_SCHEMA = "source string, wave_date date, rows long, dropped long"


def stream_wave_arrivals(spark: SparkSession, data_dir: str, catalog: LayerCatalog | None = None,
                         allowance_days: int = 7, checkpoint: str | None = None) -> DataFrame:
    """Lines counted per source and wave date, accepting a line only if it lands within ``allowance_days`` of
    its wave date; later lines are counted as dropped. The verdict depends only on the line, never on when it
    is processed, so the final counts do not depend on arrival order or batch sizes."""
    cat = catalog or LayerCatalog(spark)
    limit_us = allowance_days * 86_400_000_000
    parts = []
    for source, name, schema in (("features", "census_features", FEATURE_SCHEMA),
                                 ("labels", "census_labels", LABEL_SCHEMA)):
        lines = stream_table(spark, data_dir, name, schema).select("source_file", "received_at")
        parts.append(lines.select(F.lit(source).alias("source"), wave_date().alias("wave_date"),
                                  (lag_microseconds() < F.lit(limit_us)).alias("on_time")))
    both = parts[0].unionByName(parts[1])
    agg = both.groupBy("source", "wave_date").agg(
        F.count_if("on_time").alias("rows"), F.count_if(~F.col("on_time")).alias("dropped"))
    return _run_to_table(spark, agg, cat, "bronze", "wave_arrivals", checkpoint, "wave-arrivals", WAVES_SCHEMA)


SCORED_ACCURACY_SCHEMA = "run_id string, window_start timestamp_ntz, rows long, correct long, accuracy double"


def stream_scored_accuracy(spark: SparkSession, data_dir: str, catalog: LayerCatalog | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Accuracy per run in hourly windows of ``scored_at`` as scored rows stream in.

    A repeated (run_id, row_id) line counts once, whenever it arrives: the de-duplication keys are kept in the
    checkpointed state.
    """
    cat = catalog or LayerCatalog(spark)
    scored = stream_table(spark, data_dir, "scored_rows", SCORED_SCHEMA)
    evaluable = scored.dropDuplicates(["run_id", "row_id"]).where(
        F.col("label").isNotNull() & F.col("prediction").isNotNull())
    agg = evaluable.groupBy("run_id", F.window("scored_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == F.col("prediction")).alias("correct"))
    out = agg.select("run_id", F.col("w.start").alias("window_start"), "rows", "correct",
                     (F.col("correct") / F.col("rows")).alias("accuracy"))
    return _run_to_table(spark, out, cat, "gold", "scored_accuracy_hourly", checkpoint, "scored-accuracy",
                         SCORED_ACCURACY_SCHEMA)


# --- reference SQL (DuckDB) ------------------------------------------------------------------------------------

_WAVE = "CAST(regexp_extract(source_file, 'wave_date=([0-9-]+)', 1) AS DATE)"
_LAG = f"epoch_us(received_at) - epoch_us(CAST({_WAVE} AS TIMESTAMP))"
STREAM_WAVE_ARRIVALS_SQL = " UNION ALL ".join(
    f"SELECT '{src}' AS source, {_WAVE} AS wave_date, count_if({_LAG} < 7 * 86400000000) AS rows, "
    f"count_if({_LAG} >= 7 * 86400000000) AS dropped FROM {tbl} GROUP BY 1, 2"
    for src, tbl in (("features", "census_features"), ("labels", "census_labels")))
STREAM_SCORED_ACCURACY_SQL = """
WITH s AS (SELECT * FROM (SELECT DISTINCT ON (run_id, row_id) * FROM scored_rows) d
           WHERE label IS NOT NULL AND prediction IS NOT NULL)
SELECT run_id, time_bucket(INTERVAL 1 HOUR, scored_at) AS window_start, count(*) AS rows,
       count_if(prediction = label) AS correct, count_if(prediction = label)::DOUBLE / count(*) AS accuracy
FROM s GROUP BY 1, 2"""
