"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept. All but the last return the columns
of ``documents``; the last returns the pieces of the packed sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.llm import mixing, packing, quality, rules, simhash
from martlet.llm.common import read, stored

# Documents that score below this are rejected.
LEAST_QUALITY = 0.3


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that resemble those labelled as poor."""
    model = quality.train(docs, read(spark, sf_dir, "labels"))
    return quality.drop_poor(docs, model, LEAST_QUALITY)


def check_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that break the quality rules of their language and source."""
    return rules.drop_rejected(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", check_rules),
    ("near-duplicates", remove_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    Every stage's result is written once to the shared scratch folder, so that a later stage
    never repeats an earlier one.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
