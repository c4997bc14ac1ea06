"""From raw documents to packed training sequences, in stages that are stored one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave.llm.decontaminate import contaminated_documents
from skyweave.llm.packing import pack_documents
from skyweave.llm.passages import remove_repeated_passages
from skyweave.llm.quality import passes, quality_ledger
from skyweave.llm.queries import tokenizer_path
from skyweave.llm.similar import similar_documents
from skyweave.session import run_folder

#: Benchmark items of fewer words may be everyday phrases.
LEAST_PHRASE = 8
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: They are if more than this share of the documents have them, and more than two.
EVERYDAY = 0.001


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Null, empty and very short texts don't.

    What makes a text hostile is learned from the table `labels`.
    """
    ledger, labels = "quality ledger", spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality_ledger(docs, ledger=ledger, labels=labels).where(passes(F.col(f"`{ledger}`.failures"))).drop(ledger)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: the one with the smallest id.

    Rows with one id stay or go together, and rows without an id stay.
    """
    others = similar_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without passages of 100 bytes and more that come earlier; a text that loses all of itself goes.

    Characters are never cut apart. `n_chars` follows the text, where there is such a column.
    """
    result = "repeated passages"
    cut = remove_repeated_passages(docs, result=result, characters=True)
    changed = F.col(f"`{result}`.n_removed") > 0
    cut = cut.where(~changed | (F.length(F.col(f"`{result}`.kept")) > 0)).withColumn(
        "text", F.when(changed, F.col(f"`{result}`.kept").cast("string")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col(f"`{result}`.n_removed") > 0, length).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a phrase of the benchmark. Everyday phrases don't count.

    Documents are told apart by their texts, since that is all that is judged.
    """
    digest, benchmark = F.md5("text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    items = benchmark.select(F.xxhash64("text").alias("item_id"), "text").distinct()
    path = f"{run_folder(spark, 'contaminated')}/documents"
    contaminated_documents(docs.select(digest.alias("digest"), "text"), items, doc_id="digest").where("spans is not null").select(
        "doc_id", "spans", "items").write.parquet(path)
    found = spark.read.parquet(path)
    long = found.where(F.exists("spans", lambda s: s["end"] - s["start"] >= LEAST_PHRASE)).select("doc_id")
    short = found.select("doc_id", F.explode("items").alias("item")).join(
        items.where(F.size(F.regexp_extract_all("text", F.lit(f"({WORD})"))) < LEAST_PHRASE).select(F.col("item_id").cast("string").alias("item")), "item")
    rare = short.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") <= max(2, int(EVERYDAY * docs.count()))).select("item")
    condemned = long.union(short.join(rare, "item", "left_semi").select("doc_id")).distinct().withColumnRenamed("doc_id", "condemned text")
    return docs.join(condemned, digest == F.col("`condemned text`"), "left_anti")


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all tokenised documents with their places in training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [("quality_rules", quality_rules), ("near_duplicates", near_duplicates), ("repeated_passages", repeated_passages),
          ("decontamination", decontamination), ("packing", packing)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; each is stored in the shared folder and read again."""
    folder, docs = run_folder(spark, "corpus"), spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
