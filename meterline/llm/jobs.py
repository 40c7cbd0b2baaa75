"""Corpus jobs: each takes (spark, folder) and covers a whole table of the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import (
    decontamination,
    fingerprints,
    language_id,
    licence_scan,
    main_text,
    near_duplicates,
    repeated_lines,
    repeated_passages,
    secret_scan,
    source_mixing,
    token_counts,
    whitening,
)

CONTEXT_TOKENS = 4096
BENCHMARK_WINDOW = 10
SHINGLE_WORDS = 3
SIMHASH_BITS = 2
REPEAT_BYTES = 400
WHITENED_COMPONENTS = 16


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 4096 tokens.

    The vocabulary piece_bpe_32k.model lies in the folder that TOKENIZER_DIR names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.with_token_counts(table(spark, folder, "documents"), model, CONTEXT_TOKENS)


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page, without everything around it."""
    return main_text.extract_pages(table(spark, folder, "pages"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat passages of benchmark items."""
    benchmark = table(spark, folder, "benchmark")
    return decontamination.benchmark_overlap(table(spark, folder, "documents"), benchmark, BENCHMARK_WINDOW)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of passwords, keys and tokens in each document."""
    return secret_scan.secret_report(table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from two thirds of the labelled ones."""
    return language_id.identify_languages(table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere."""
    return repeated_passages.repeat_report(table(spark, folder, "documents"), REPEAT_BYTES)


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, before and after an edit of its second half."""
    return fingerprints.edit_report(table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicate documents that each document belongs to."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), SHINGLE_WORDS, SIMHASH_BITS)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document."""
    return source_mixing.mixture_report(table(spark, folder, "documents"))


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in each document."""
    return licence_scan.licence_report(table(spark, folder, "documents"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that an earlier document holds."""
    kept = repeated_lines.without_repeated_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on its 16 leading principal components, scaled to unit variance."""
    codes = whitening.grid_codes(F.col("embedding"))
    return whitening.whiten(table(spark, folder, "embeddings"), "vec_id", codes, WHITENED_COMPONENTS)
