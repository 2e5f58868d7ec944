"""From raw documents to training sequences.

Each stage reads what the stage before it kept, written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.catalog import Tables
from tessera.llm import decontamination, near_duplicates, packing, quality_rules, toxicity
from tessera.llm.jobs import SEQUENCE_TOKENS, tokenizer_path
from tessera.llm.storage import written


def quality_rules_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from an acceptable host."""
    return quality_rules.without_rejected(docs)


def toxicity_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones among them, lets pass."""
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, Tables(spark, sf_dir).labels))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark_items(docs, Tables(spark, sf_dir).benchmark)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents' tokens, packed into sequences."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", quality_rules_stage),
    ("toxicity", toxicity_stage),
    ("near duplicates", near_duplicate_stage),
    ("benchmark decontamination", decontamination_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = Tables(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
