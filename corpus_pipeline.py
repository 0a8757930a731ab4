"""The stages that make packed training sequences from raw documents.

Each stage takes what the one before has kept.  All but the last return rows of
``documents`` with its own columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tunestack.llm import decontamination, near_duplicates, packing, quality, rules
from tunestack.llm.common import read_documents, stored


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    return quality.classify(docs, labels, "quality_score").where(f"quality_score >= {quality.KEEP_FROM}").select(*docs.columns)


def within_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return rules.keep_good(docs)


def without_doubles(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_leaks(docs, spark.read.parquet(os.path.join(folder, "benchmark.parquet")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of the documents lies in the training sequences."""
    return packing.place_of_pieces(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", within_rules),
    ("near duplicates", without_doubles),
    ("benchmark decontamination", without_test_items),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, writing what each returns."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
