"""From raw documents to training shards: each stage works on everything that the one before it kept.

``run(spark, data_dir)`` applies ``STAGES`` to the documents of a folder. Every stage is written to the shared folder
and read again, so a lost executor never sets the work back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairlake.llm import decontamination, language, mixing, queries, simhash, tokens


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set each document's language; those in which none can be found go."""
    return language.keep_identified(docs, language.train(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_each(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that small sources get a larger share, in random order."""
    return mixing.mix(docs, mixing.tempered_weights(docs))


def token_output(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token ids in the mixture's order, and return where each document stands."""
    path = queries.new_folder(spark, "tokens")
    tokens.write_shards(docs, path, queries.tokenizer_file(), queries.END_ID, in_order=False)
    return tokens.document_index(spark, path)


STAGES = [
    ("language ID", language_id),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's result for the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = queries.new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, data_dir)
