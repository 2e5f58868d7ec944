"""Corpus jobs over one data folder: each takes ``(spark, data_folder)``.

Models are fitted on the labelled documents of all folds but one, so the scores
of the remaining fold show how good a model is on documents it never saw.  The
fold of a document follows from the CRC-32 of its id.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import Tables
from tessera.llm import decontamination, fill_in_middle, fingerprints, language_id, near_duplicates, packing
from tessera.llm import quality_classifier, quality_rules, sharding, source_divergence, token_counts, toxicity, web_archives
from tessera.llm.storage import written

SEQUENCE_TOKENS = 1024
LONG_DOCUMENT_TOKENS = 2048
SHARDS = 40


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, folds: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item: ``doc_id, item_id, n_shared, n_item_shingles``."""
    tables = Tables(spark, root)
    return decontamination.benchmark_matches(tables.documents, tables.benchmark)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every document; one fold of three is held out."""
    documents = Tables(spark, root).documents
    fitted = language_id.fit_languages(documents.where(~in_fold(1, 3)))
    found = language_id.identify_languages(documents, fitted)
    return found.select("doc_id", in_fold(1, 3).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's pieces lie in training sequences, with a checksum of their token ids."""
    pieces = packing.tokenized_pieces(Tables(spark, root).documents, tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=2)
    pieces = written(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")), "piece-sums")
    return (packing.sequence_places(pieces, SEQUENCE_TOKENS)
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; one fold of four is held out."""
    tables = Tables(spark, root)
    machine = toxicity.fit_toxicity(tables.documents, tables.labels.where(~in_fold(2, 4)))
    return (toxicity.toxicity_scores(tables.documents, machine)
            .select("doc_id", in_fold(2, 4).alias("held_out"), "score",
                    (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(Tables(spark, root).documents, shingle_words=3, percent=85)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; one fold of five is held out."""
    tables = Tables(spark, root)
    model = quality_classifier.fit_quality(tables.documents, tables.labels.where(~in_fold(0, 5)))
    return (quality_classifier.quality_scores(tables.documents, model)
            .select("doc_id", in_fold(0, 5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of every document among 40 equal shards, and its shard if there were one more."""
    placed = sharding.assign_shards(Tables(spark, root).documents, [1.0] * SHARDS, [1.0] * (SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule measures of every document, and whether it and its host pass."""
    return quality_rules.judge_documents(Tables(spark, root).documents)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document."""
    counts = token_counts.token_counts(Tables(spark, root).documents, tokenizer_path("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LONG_DOCUMENT_TOKENS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's record as read back from the archives that the job writes."""
    return (web_archives.archive_pages(Tables(spark, root).pages)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints, as hexadecimal digits, differ in at most three bits."""
    groups = fingerprints.fingerprint_groups(Tables(spark, root).documents)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """How much the sources of each language differ, and by which terms."""
    return source_divergence.source_divergence(Tables(spark, root).documents)


def middle_filling_texts(spark: SparkSession, root: str) -> DataFrame:
    """Form, lengths and checksums of every document's text for fill-in-the-middle
    training, and the checksum of the text restored from it."""
    texts = fill_in_middle.fill_in_middle(Tables(spark, root).documents)
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored, 256).alias("restored_sha256"))
