"""Runnable jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from skyweave.llm import decontaminate, language, licences, lines, packing, passages, quality, scoring, similar, urls, warc
from skyweave.session import run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and read the archives back."""
    return warc.archive_pages(_table(spark, tables_dir, "pages"), run_folder(spark, "warc"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the URL rules let into the corpus."""
    return urls.page_verdicts(_table(spark, tables_dir, "pages"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark."""
    return decontaminate.document_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from labelled ones."""
    return language.document_languages(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of each document."""
    return quality.judge_documents(_table(spark, tables_dir, "documents"), labels=_table(spark, tables_dir, "labels"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are licence texts, and which licences their lines name."""
    return licences.document_licences(_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return packing.pack_digests(_table(spark, tables_dir, "documents"), tokenizer_path())


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar.near_duplicates(_table(spark, tables_dir, "documents"))


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats an earlier passage, and what is left."""
    return passages.unrepeated_texts(_table(spark, tables_dir, "documents"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a language model of the corpus."""
    return scoring.document_scores(_table(spark, tables_dir, "documents"))


def unshared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document stand in many others, and what is left without them."""
    return lines.document_lines(_table(spark, tables_dir, "documents"))
