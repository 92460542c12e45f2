"""From raw documents to packed training windows.

The stages clean and reject documents, take out lines that many sites share, keep one document of
each group of near duplicates, replace secrets, and pack the rest into windows of token ids.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import line_quality, packing, secret_scan, simhash, site_lines
from fleetscope.session import ensure_checkpoint_dir
from fleetscope.tables import table_path


def _with_text(columns: list[str]) -> Column:
    """The columns of ``doc`` with ``clean_text`` as text and its length as ``n_chars``."""
    def column(name: str) -> Column:
        if name == "text":
            return F.col("clean_text").alias(name)
        if name == "n_chars":
            return F.length("clean_text").cast("long").alias(name)
        return F.col(f"doc.`{name}`").alias(name)

    return F.struct(*map(column, columns)).alias("doc")


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents worth keeping, without their menu, notice and fragment lines."""
    judged = line_quality.clean_lines(docs).select(_with_text(docs.columns), "kept")
    return line_quality.settled(judged).where("kept").select("doc.*")


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return site_lines.remove_widespread_lines(docs).select(_with_text(docs.columns)).select("doc.*")


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Documents that share an id, or have none, are told apart by their texts, so every group keeps
    one. A document without an id stays only if its whole group has none.
    """
    text = F.coalesce("doc.text", F.lit(""))
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", F.unhex(F.md5(text)).alias("digest"))
    # The columns stay in one struct, so that none can clash with the key's.
    keyed = docs.select(F.struct("*").alias("doc")).withColumn("key", key)
    groups = simhash.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "doc.text"))
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("key"))
    kept = keyed.join(first, "key", "left_semi")
    if not first.groupBy("key").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["key"])
    return kept.select("doc.*")


def secret_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with a mark in place of every credential."""
    redacted = secret_scan.redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, piece by piece, with their places in the training windows."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("secret_removal", secret_removal),
    ("pack_windows", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``.

    Every stage's result is written to a new folder below the shared checkpoint folder and read
    back, so a lost executor costs no finished stage.
    """
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
