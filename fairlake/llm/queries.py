"""The corpus operators with production settings, each over the whole tables of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairlake.llm import decontamination, embeddings, language, licenses, mixing, personal, phrases, simhash, tokens, toxicity
from fairlake.llm.common import held_out
from fairlake.sources.catalog import shared_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SHINGLE_WORDS = 4
MAX_BITS = 4


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that each source's share follows the square root of its length."""
    docs = _table(spark, data_dir, "documents")
    return mixing.mix(docs, mixing.tempered_weights(docs))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to shards, and read back where each document stands and its checksum."""
    path = new_folder(spark, "tokens")
    tokens.write_shards(_table(spark, data_dir, "documents"), path, tokenizer_file(), END_ID)
    return tokens.document_index(spark, path)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents; the rest is held out."""
    docs = _table(spark, data_dir, "documents")
    apart = held_out(F.col("doc_id"), 4, 2)
    found = language.identify(docs, language.train(docs.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark."""
    return decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")).drop("spans", "items")


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which vectors are nearly the same, whatever their labels."""
    return embeddings.linked_vectors(_table(spark, data_dir, "embeddings"), cosine=0.95)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learned from four fifths of the labels; the rest is held out."""
    docs = _table(spark, data_dir, "documents")
    apart = held_out(F.col("doc_id"), 5, 0)
    index = toxicity.train(docs, _table(spark, data_dir, "labels").where(~apart))
    return toxicity.score_documents(docs, index).select("doc_id", apart.alias("held_out"), "score", "predicted", "evidence")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal.find_personal_data(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which license notices each document holds."""
    return licenses.find_notices(_table(spark, data_dir, "documents"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return phrases.mine_phrases(_table(spark, data_dir, "documents"))
