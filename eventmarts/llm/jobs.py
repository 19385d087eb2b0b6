"""Corpus jobs over a folder of source tables, each with its production parameters.

Every job takes a session and a folder with one ``<name>.parquet`` per table, works
on the whole table, and returns one row per document or page unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts.llm import (
    backoff,
    decontamination,
    fingerprints,
    licences,
    near_duplicates,
    pieces,
    quality,
    repeated_lines,
    repeated_passages,
    toxicity,
    url_rules,
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def quality_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``quality`` (0 to 1) and ``keep`` of every document, learned without labels."""
    docs = _documents(spark, folder)
    return quality.rate_quality(docs, quality.fit_quality(docs)).drop("text")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links``: documents alike in 80% of their five-word sequences."""
    return near_duplicates.similar_classes(_documents(spark, folder))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``ids``, ``n_ids`` and ``exact``: each text as piece ids, and whether they decode to it."""
    vocabulary = pieces.load_pieces()
    coded = pieces.decode(pieces.encode(_documents(spark, folder), vocabulary), vocabulary)
    return coded.select("doc_id", "ids", "n_ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares with benchmark items, in windows of ten words.

    ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the
    item ids, sorted as strings and joined by commas), ``contaminated``, ``spans``.
    """
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    ids = F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>")))
    return decontamination.mark_overlaps(_documents(spark, folder), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``text`` without lines that recur in other documents, and ``n_dropped`` lines."""
    return repeated_lines.drop_repeated_lines(_documents(spark, folder))


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and statements in each document; see ``licences.scan_licences``."""
    return licences.scan_licences(_documents(spark, folder))


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of each page by ``URL_RULES``."""
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in URL_RULES.items()))
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return url_rules.judge_urls(pages, spark.range(1).select(F.inline(rules)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of each document.

    A quarter of the documents, chosen by a checksum of their ids, is held out:
    their labels are not learned from.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted")
    )


def paragraph_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (hexadecimal) of every document."""
    found = fingerprints.fingerprints(_documents(spark, folder), ["doc_id"])
    return found.select("doc_id", fingerprints.as_text(F.col("fingerprint")).alias("fingerprint"))


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` and ``mean_log_score`` by the corpus's own three-word sequences."""
    return backoff.backoff_scores(_documents(spark, folder))


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes or more that earlier documents have.

    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept_sha256``.
    """
    left = repeated_passages.drop_repeated_passages(_documents(spark, folder))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
