"""The corpus jobs by name: each takes a session and the folder of the tables, and returns the
full result over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm import exact_copies as copies
from ordermill.llm import (
    decontamination, licences, mixing, near_copies, near_vectors, phrases, repeated_passages, token_files, web_archives, whitening,
)
from ordermill.llm import toxicity as toxic


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copy_groups(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mixing.mixed_amounts(_table(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays."""
    return copies.exact_copies(_table(spark, tables_dir, "documents"))


def token_files_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids lie in the token files of the corpus. The tokenizer is
    ``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.tokenized(_table(spark, tables_dir, "documents"), tokenizer)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive record of each web page."""
    return web_archives.archived_pages(_table(spark, tables_dir, "pages"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items."""
    return decontamination.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that appeared before."""
    return repeated_passages.without_repeats(_table(spark, tables_dir, "documents")).drop("kept")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, by a model fitted on the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    return toxic.toxicity(docs, toxic.learn(docs, _table(spark, tables_dir, "labels")))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in the documents."""
    return licences.licence_notices(_table(spark, tables_dir, "documents"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))


def near_vectors_linked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each embedding belongs to."""
    return near_vectors.near_vectors(_table(spark, tables_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings' principal components, scaled to unit variance."""
    rows = whitening.whitened(_table(spark, tables_dir, "embeddings"))
    return rows.withColumn("deviation", rows["deviation"].cast("long"))
