"""Turns raw documents into a training mix: filter, deduplicate, clean, and mix.

Each stage takes (spark, docs, folder) and works on all that the stage before it kept.
run() writes the result of each stage to the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import decontamination, language_id, near_duplicates, secret_scan, source_mixing
from meterline.llm.jobs import BENCHMARK_WINDOW, SHINGLE_WORDS, SIMHASH_BITS, table
from meterline.sources.workspace import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language cannot be told: those without any letter.

    The predicted language and its score reject nothing. Without labelled documents
    there is no prediction, and the texts are searched for letters alone.
    """
    apart = language_id.held_out(F.col("doc_id"))
    model = language_id.train(docs.where(~apart).select("doc_id", "text", "lang"))
    if not model.languages:
        return docs.where(language_id.packed_presence(F.col("text")).isNotNull())
    found = language_id.predicted_language(docs, F.col("text"), model)["lang_pred"]
    return docs.where(found != language_id.UNDETERMINED)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near duplicates: that with the least id.

    Rows without an id come last. Rows that share an id, or have none, are told apart by
    a digest of all their columns.
    """
    digest = F.sha2(F.to_json(F.struct(*docs.columns)), 256)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), digest.alias("digest"))
    groups = near_duplicates.near_duplicate_groups(docs.select(rank.alias("doc_id"), "text"), SHINGLE_WORDS, SIMHASH_BITS)
    firsts = groups.select(F.col("component_id")["digest"].alias("digest")).distinct()
    rows = docs.select(digest.alias("digest"), F.struct(*docs.columns).alias("row"))
    return rows.join(firsts, "digest", "left_semi").dropDuplicates(["digest"]).select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat a passage of a benchmark item."""
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    found = decontamination.find_benchmark_passages(rows, table(spark, folder, "benchmark"), BENCHMARK_WINDOW)
    return found.where(F.size("shared.runs") == 0).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets within the texts; every document stays."""
    return secret_scan.without_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents as often as their source's share calls for."""
    return source_mixing.mixed_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", mask_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
