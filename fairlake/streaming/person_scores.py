"""Scores of people that follow their records: a person is scored on arrival, and again when the record is corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairlake.operators import training as T
from fairlake.operators.deliveries import latest_version
from fairlake.plans.census import GOLD_FEATURES, gold_rows, silver_rows
from fairlake.plans.experiments import train_forest_model
from fairlake.sources.catalog import LayerCatalog, shared_dir
from fairlake.sources.deliveries import FEATURE_NAMES, FEATURE_SCHEMA, read_code_books
from fairlake.streaming.bronze import checkpoint_location, start_or_resume, stream_table

SCORES_TABLE = "person_scores"
SCORES_SCHEMA = "row_id long, received_at timestamp_ntz, prediction long, probability double"


def stream_person_scores(spark: SparkSession, data_dir: str, catalog: LayerCatalog | None = None, checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None, model_path: str | None = None) -> DataFrame:
    """Stream feature lines into a table with one score per person, by the model saved in ``model_path``.

    Only people whose latest line is newer than the scored one are scored, so repeated and late older lines change nothing.
    A person with an unknown or missing feature has a NULL prediction. Without ``model_path`` a model is first trained and
    saved; to resume a stopped stream, pass its ``checkpoint`` and the model it used.
    """
    cat = catalog or LayerCatalog(spark)
    model = T.load_model(model_path or train_forest_model(spark, data_dir)[1])
    books = read_code_books(spark, data_dir)
    start_or_resume(cat, "ml", SCORES_TABLE, spark.createDataFrame([], SCORES_SCHEMA), checkpoint)
    shared_dir(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = cat.table("ml", SCORES_TABLE)
        latest = latest_version(batch.select("row_id", *FEATURE_NAMES, "received_at"))
        known = current.select("row_id", F.col("received_at").alias("scored"))
        fresh = latest.join(known, "row_id", "left").where("scored IS NULL OR received_at > scored").drop("scored").checkpoint()
        gold = gold_rows(silver_rows(fresh.withColumn("income", F.lit(None).cast("string"))), books)
        scores = T.score_all(model, gold, GOLD_FEATURES).join(fresh.select("row_id", "received_at"), "row_id")
        kept = current.join(fresh.select("row_id"), "row_id", "left_anti")
        cat.write(kept.unionByName(scores), "ml", SCORES_TABLE)

    query = (stream_table(spark, data_dir, "census_features", FEATURE_SCHEMA, max_files_per_trigger).writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint or checkpoint_location(spark, "person-scores")).trigger(availableNow=True).start())
    query.awaitTermination()
    return cat.table("ml", SCORES_TABLE)
