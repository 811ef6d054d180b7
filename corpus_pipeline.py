"""From raw documents to token ids for training: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last return the columns of
``documents``.  ``run`` writes each stage's rows to the session's shared folder and hands the written table on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.benchmark_leaks import drop_leaking_documents
from tessera.llm.jobs import PIECE_MODEL, corpus_table, tokenizer_path
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.quality import drop_low_quality
from tessera.llm.repeated_passages import cut_repeated_passages
from tessera.llm.sentence_pieces import encode_pieces
from tessera.llm.stages import stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are too short, repeat themselves or don't read like any language."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    return cut_repeated_passages(docs).select(*docs.columns)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a test item."""
    return drop_leaking_documents(docs, corpus_table(spark, data_dir, "benchmark"))


def piece_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_leaks", benchmark_leaks),
    ("piece_ids", piece_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name}")
    return docs
