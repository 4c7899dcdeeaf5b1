"""Turns raw documents into packed training sequences, one written stage after another.

Each stage reads what the one before it kept. The models of the first two stages
are learned from the labels of the raw documents in the tables folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areamail.llm import jobs, packing, quality_model, quality_rules, simhash, surrogates
from areamail.llm.common import table, written


def keep_graded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model expects to be better than poor."""
    model = jobs.quality_grades(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return quality_model.score_quality(docs, model).where("kept").select(*docs.columns)


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rule and the learned quality rules."""
    rules = quality_rules.learn_from_labels(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return quality_rules.keep_good(docs, rules)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_per_group(docs)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data and secrets, and their length brought up to date."""
    return surrogates.replace_private(docs) \
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, each piece with its place in the training sequences."""
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_graded),
    ("quality_rules", keep_well_formed),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is stored before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
