"""The corpus operators applied to whole tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import (
    byte_bpe,
    line_quality,
    main_text,
    middle_filling,
    packing,
    personal_data,
    repeated_units,
    secret_scan,
    simhash,
    site_lines,
    source_mixing,
    triplet_digest,
    word_runs,
)
from fleetscope.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is worth keeping."""
    judged = line_quality.clean_lines(documents(spark, data_dir).select("doc_id", "text"))
    return line_quality.settled(judged.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "lost_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the basic kinds and all spans."""
    found = secret_scan.find_secrets(documents(spark, data_dir))
    base = F.filter("spans", lambda s: s.kind.isin("assign", "access", "hex"))
    return found.select(
        "doc_id", *[_count("spans", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    cleaned = site_lines.remove_widespread_lines(documents(spark, data_dir).select("doc_id", "source", "text"))
    return cleaned.select("doc.doc_id", "n_lines", "n_removed", "clean_text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(documents(spark, data_dir)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def triplet_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document, half replaced by the next one, and how alike they are."""
    return triplet_digest.neighbour_digests(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every later copy of a passage with the place of the copy that stays."""
    return repeated_units.repeated_units(documents(spark, data_dir))


def packed_windows(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training windows."""
    packed = packing.pack_documents(documents(spark, data_dir), tokenizers or os.environ["TOKENIZER_DIR"])
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)
    decoded = byte_bpe.decode_texts(byte_bpe.encode_texts(documents(spark, data_dir), path), path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of what the rules find, and all spans."""
    found = personal_data.find_personal_data(documents(spark, data_dir))
    return found.select(
        "doc_id", *[_count("rule_spans", kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(_joined(F.col("rule_spans")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def word_run_digests(docs: DataFrame) -> DataFrame:
    """The number of periodic runs of every document, its longest one, and digests of the rest."""
    found = word_runs.collapse_runs(docs)
    # The longest run, then the first one, then the one with the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("beat"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select("*", longest.alias("top")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.before")).alias("start"), "top.length",
        (-F.col("top.beat")).alias("period"),
        F.floor(1000 * F.col("top.length") / -F.col("top.beat")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the training mix takes and when it is first due, in that order."""
    planned = source_mixing.plan_mixture(documents(spark, data_dir))
    return planned.select("doc_id", "size", "source_size", "target", "taken",
                          F.get("copies", F.lit(0)).position.alias("position")).orderBy("position", "doc_id")


def middle_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and lengths of every document rearranged for filling in the middle, and digests."""
    restored = middle_filling.restore_texts(middle_filling.fill_in_middle(documents(spark, data_dir)))
    return restored.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                           F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))
