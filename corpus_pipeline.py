"""Cleans and packs a document collection: five stages, each reading what the one before it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm import exact_dedup, importance, near_dedup, packing, quality_rules
from encore.llm.frames import stored

STAGES = [
    ("quality rules", quality_rules.good_documents),
    ("quality classifier", importance.likely_good_documents),
    ("exact dedup", exact_dedup.distinct_documents),
    ("near dedup", near_dedup.dissimilar_documents),
    ("packing", packing.training_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
