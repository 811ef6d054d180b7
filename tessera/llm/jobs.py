"""Ready jobs over the corpus tables ``documents``, ``benchmark`` and ``pages``: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.benchmark_leaks import find_leaks
from tessera.llm.language_id import identify_languages
from tessera.llm.licenses import scan_licenses
from tessera.llm.near_duplicates import near_duplicate_groups
from tessera.llm.pseudo_likelihood import score_documents
from tessera.llm.quality import assess_quality
from tessera.llm.repeated_passages import cut_repeated_passages
from tessera.llm.sentence_pieces import decode_pieces, encode_pieces
from tessera.llm.token_files import read_token_files, write_token_files
from tessera.session import output_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on all of them."""
    return score_documents(corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and number of edits."""
    return find_leaks(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, with text profiles learned from the labelled documents."""
    return identify_languages(corpus_table(spark, data_dir, "pages"), corpus_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives its text again."""
    model = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = decode_pieces(encode_pieces(docs, model), model)
    return rows.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                       (F.col("decoded") == F.col("text")).alias("restored"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return assess_quality(docs).drop("lang")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(corpus_table(spark, data_dir, "documents"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and where they stood."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return cut_repeated_passages(docs)


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files, read them back, and list each document's place, length and checksum."""
    folder = output_folder(spark, "llm/token_files", out_dir)
    docs = corpus_table(spark, data_dir, "documents")
    write_token_files(docs, folder, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and which one of each group stays."""
    return near_duplicate_groups(corpus_table(spark, data_dir, "documents"))
