"""The corpus jobs on whole test tables, against separate direct calculations where their results are fixed."""

import os
import re

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from areamail.llm import jobs
from areamail.llm.common import table

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts(spark):
    return {r["doc_id"]: r["text"] for r in table(spark, TABLES, "documents").collect()}


def test_license_phrases_equal_a_direct_search(spark, texts):
    rows = jobs.license_scan(spark, TABLES).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(texts[row["doc_id"]]))
        found = [(n, label) for phrase, label in PHRASES.items() for n in range(len(words))
                 if words[n:n + len(phrase.split())] == phrase.split()]
        places = [n for n, _ in found]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (
            len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found})))
        assert {x for _, x in found} <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_fingerprints_equal_a_direct_calculation(spark, texts):
    for row in jobs.document_groups(spark, TABLES).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(texts[row["doc_id"]]))
        shingles = [" ".join(words[n:n + 4]) for n in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row["fingerprint"] == f"{bits:016x}"


def test_every_job_returns_its_columns_for_every_row(spark, texts):
    expected = {
        jobs.toxicity_scores: "doc_id held_out score predicted", jobs.private_data_replaced: "doc_id text lang source n_chars",
        jobs.quality_scores: "doc_id held_out expected_grade tail_probability kept",
        jobs.byte_bpe_round_trip: "doc_id n_tokens ids_sha256 decoded_sha256",
        jobs.manifest_proofs: "doc_id leaf subroot root proof_sha256 folded_root verified",
        jobs.token_alignment: "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256",
    }
    for job, columns in expected.items():
        found = job(spark, TABLES)
        assert found.columns == columns.split()
        assert sorted(r["doc_id"] for r in found.select("doc_id").collect()) == sorted(texts), job


def test_the_pipeline_packs_what_its_stages_keep(spark, texts):
    docs = table(spark, TABLES, "documents")
    packed = corpus_pipeline.run(spark, TABLES)
    kept = packed.select("doc_id").distinct().count()
    assert 0.3 * len(texts) < kept < len(texts)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    assert packed.where("ids is not null and octet_length(ids) = 4 * length").count() == packed.count() > 0
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), TABLES).columns == docs.columns, name
