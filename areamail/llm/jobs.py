"""One job for each corpus operator: reads the tables of a folder and returns the operator's result for all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areamail.llm import (alignment, byte_bpe, licenses, merkle, metric_search, packing, quality_model, quality_rules, simhash, surrogates, toxicity,
                          url_filter, vector_dedup)
from areamail.llm.common import table


def held_out() -> Column:
    """Whether a document's label is kept for measuring and never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document, learned from the labels that are not held out."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(~held_out()))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model) \
        .select("doc_id", held_out().alias("held_out"), "score", "predicted")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.summarize_spans(licenses.license_spans(table(spark, tables_dir, "documents").select("doc_id", "text")))


def quality_rules_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of the base and learned quality rules."""
    docs = table(spark, tables_dir, "documents")
    rules = quality_rules.learn_from_labels(docs, table(spark, tables_dir, "labels"))
    return quality_rules.judge(docs.select("doc_id", "text"), rules) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                "failed_rule")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), packing.read_tokenizer()) \
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as checksums of both."""
    return byte_bpe.round_trip(table(spark, tables_dir, "documents").select("doc_id", "text"), byte_bpe.read_ranks())


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page's url."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, url_filter.rule_table(spark, url_filter.EXAMPLE_RULES)) \
        .select("page_id", "host", "path", "rule", "verdict")


def private_data_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced by surrogates."""
    return surrogates.replace_private(table(spark, tables_dir, "documents"))


def quality_grades(docs: DataFrame, labels: DataFrame) -> quality_model.QualityModel:
    """Quality model on three grades: 0 for poor texts, 1 for well-formed toxic ones, 2 for the rest."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return quality_model.learn_quality(docs, labels.select("doc_id", grade.alias("grade")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document and its chance to be better than poor."""
    docs = table(spark, tables_dir, "documents")
    model = quality_grades(docs, table(spark, tables_dir, "labels").where(~held_out()))
    return quality_model.score_quality(docs.select("doc_id", "text"), model) \
        .select("doc_id", held_out().alias("held_out"), "expected_grade", "tail_probability", "kept")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents").select("doc_id", "text"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and group of every embedding."""
    return vector_dedup.near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Merkle proof of every document, checked on a copy in which some documents have one character more on record."""
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    return merkle.dataset_manifest(table(spark, tables_dir, "documents"), {"n_chars": F.col("n_chars") + changed.cast("int")}) \
        .select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("siblings")).alias("proof_sha256"), "folded_root",
                "verified")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far two tokenizers agree in every document, and how usual the ids are that meet there."""
    return alignment.link_statistics(table(spark, tables_dir, "documents").select("doc_id", "text"), *alignment.read_tokenizers()) \
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    return metric_search.highest_products(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
