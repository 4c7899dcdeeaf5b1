"""Toxicity, quality model and quality rules: held-out accuracy, exact counts and odd rows."""

import os
import re
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql import functions as F

from areamail.llm import jobs, quality_model, quality_rules, toxicity
from areamail.llm.common import table

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_a_clause_is_read_with_its_target_negation_and_quoting():
    assert toxicity.read_clause(["target", "other", "insult"]) == "insult target"
    assert toxicity.read_clause(["negation", "other", "insult"]) == "insult negated"
    assert toxicity.read_clause(["negation", "other", "other", "other", "insult"]) == "insult"
    assert toxicity.read_clause(["report", "insult"]) == "insult report"
    assert toxicity.read_clause(["target", "other"]) == ""


def test_clause_context_changes_the_score():
    model = toxicity.ToxicityModel()
    score = lambda text: model.score(text, {})
    assert score("You are an idiot.") > 0.7 > score("He is not an idiot.") > score("A fine day.") == 0
    assert score("They will kill you.") > score("We kill time.")


def test_mild_clauses_do_not_add_up(spark):
    model = toxicity.learn_toxicity(table(spark, TABLES, "documents"), table(spark, TABLES, "labels"))
    for mild in ("We kill time. ", "He is not an idiot. "):
        assert model.score(200 * mild, {}) < 0.7
    assert model.score(200 * "A fine day. " + "You are an idiot.", {}) >= 0.7


def test_toxicity_finds_held_out_labels(spark):
    labels = table(spark, TABLES, "labels")
    rows = jobs.toxicity_scores(spark, TABLES).where("held_out").join(labels, "doc_id").collect()
    toxic = [r for r in rows if r["toxic"] == 1]
    assert sum(r["predicted"] for r in toxic) >= 0.85 * len(toxic)
    assert sum(r["predicted"] for r in rows if r["toxic"] == 0) <= 0.03 * len(rows)


def test_toxicity_takes_odd_rows(odd_docs, no_docs):
    model = toxicity.ToxicityModel()
    found = toxicity.score_toxicity(odd_docs, model)
    assert found.columns == ["doc_id", "rule", "score", "predicted"]
    assert [r["score"] for r in found.collect()] == [0.0] * 9
    assert toxicity.score_toxicity(no_docs, model).count() == 0


def test_quality_model_separates_held_out_grades(spark):
    labels = table(spark, TABLES, "labels")
    rows = jobs.quality_scores(spark, TABLES).where("held_out").join(labels, "doc_id").collect()
    assert sum(r["kept"] == (r["quality"] == 1) for r in rows) >= 0.97 * len(rows)


def test_quality_model_takes_odd_rows_and_no_ratings(spark, odd_docs, no_docs):
    ratings = spark.createDataFrame([], "doc_id bigint, grade int")
    model = quality_model.learn_quality(odd_docs, ratings)
    assert {r["tail_probability"] for r in quality_model.score_quality(odd_docs, model).collect()} == {0.5}
    assert quality_model.score_quality(no_docs, model).count() == 0


def test_fitting_the_quality_model_holds_one_copy_of_the_features(spark):
    docs = spark.range(1000).selectExpr("id AS doc_id", "concat('text number ', id) AS text")
    ratings = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("grade"))
    tracemalloc.start()
    try:
        quality_model.learn_quality(docs, ratings)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 1.75 * 1000 * quality_model.BUCKETS * 4


def _expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_text_statistics_equal_a_direct_count(spark):
    texts = [None, "", " ", "a", "a b c", "a b c a b c", "a a a a a", "x\nx\n\nx y\nx", "#1 <b>é 漢字|　z\x0bq", "a b " * 500,
             " ".join(map(str, range(400_000))) + " 1 2 3"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = quality_rules.text_statistics(rows).orderBy("doc_id").select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert [tuple(r) for r in found] == [_expected_counts(t) for t in texts]


def test_rules_are_learned_pruned_and_applied_in_order(spark, odd_docs, no_docs):
    docs, labels = table(spark, TABLES, "documents"), table(spark, TABLES, "labels")
    rules = quality_rules.learn_from_labels(docs, labels)
    assert 1 <= len(rules) <= 8
    judged = quality_rules.judge(docs.select("doc_id", "text"), rules).join(labels, "doc_id").where("not base_failed")
    assert judged.where((F.col("quality") == 1) != F.col("kept")).count() <= 0.01 * judged.count()
    kept = quality_rules.keep_good(odd_docs, rules)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) in ([0, 1, 5], [])
    assert quality_rules.keep_good(no_docs, rules).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_without_poor_examples_there_are_no_rules(spark, odd_docs, labels):
    assert quality_rules.learn_from_labels(odd_docs, spark.createDataFrame(labels, "doc_id bigint, quality int")) == []


def test_value_ranges_take_one_comparison_for_any_number_of_edges(spark):
    below = quality_rules._edges_below("n", [float(edge) for edge in range(100)])
    rows = spark.createDataFrame([(-1.0,), (0.0,), (0.5,), (500.0,), (None,)], "n double").select("n", below.alias("below"))
    assert {r["n"]: r["below"] for r in rows.collect()} == {-1.0: 0, 0.0: 0, 0.5: 1, 500.0: 100, None: 0}
    assert str(below).count(">") < 10
