"""License scan, url filter, near duplicates and vectors against brute force."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from areamail.llm import licenses, simhash, url_filter, vector_dedup
from areamail.llm.components import connected_components


def test_license_phrases_and_notices(spark, odd_docs, no_docs):
    texts = ["CC-BY and cc by; All rights\nreserved.", "GNU General Public Licence", "cc. nothing by",
             "Licensed under the brand new Apache License, Version 2.0.", None]
    found = {r["doc_id"]: r for r in licenses.summarize_spans(licenses.license_spans(
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))).collect()}
    assert (found[0]["n_base"], found[0]["first_word"], found[0]["last_word"], found[0]["base_labels"]) == (3, 0, 5, "cc-by,reserved")
    assert [found[k]["n_base"] for k in (1, 2, 3, 4)] == [0, 0, 0, 0]
    assert found[3]["labels"] == "apache-2.0"
    assert licenses.license_spans(odd_docs).count() == 9
    clashing = odd_docs.withColumnsRenamed({"score": "spans", "rule": "_id"}).withColumn("n_words", F.lit("x"))
    assert licenses.license_spans(clashing).columns == ["doc_id", "_id", "n_words", "spans"]
    assert licenses.license_spans(no_docs).count() == 0


def test_urls_get_the_longest_rule(spark):
    urls = ["http://Example.org/es/1", "https://www.example.org/en/12?x=/es/", "http://a.b.com/de/", "http://notexample.org/es/",
            "http://com/fr/x", "http://x.net/de/", "no url", None, "http://example.org", "http://org/", "http://example.org.evil.net/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string") \
        .withColumns({name: F.lit("x") for name in ("stack", "best", "page", "rule")})
    rules = url_filter.EXAMPLE_RULES
    for row in url_filter.judge_urls(pages, url_filter.rule_table(spark, rules)).collect():
        host, path = row["host"], row["path"]
        fits = [(len(r.host + r.path), r.host + r.path, r.verdict) for r in rules
                if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        assert (row["rule"], row["verdict"]) == (max(fits)[1:] if fits else (None, "allow")), row
    assert url_filter.judge_urls(pages.limit(0), url_filter.rule_table(spark, rules)).count() == 0


def test_components_of_a_chain_a_star_and_a_lone_link(spark):
    links = [(n, n + 1) for n in range(1, 40)] + [(100, n) for n in range(101, 140)] + [(201, 200), (300, 300), (None, 1)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {**{n: 1 for n in range(2, 41)}, **{n: 100 for n in range(101, 140)}, 201: 200}


def test_bit_planes_find_all_close_pairs():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2 ** 63, 150, dtype=np.uint64)
    values = np.concatenate([values, values ^ (np.uint64(1) << rng.integers(0, 64, 150, dtype=np.uint64)), values[:20]])
    for radius in (0, 1, 4, 7):
        i, j = simhash.close_pairs(values, values, radius)
        expected = {(a, b) for a, b in itertools.product(range(len(values)), repeat=2)
                    if int(values[a] ^ values[b]).bit_count() <= radius}
        assert set(zip(i.tolist(), j.tolist())) == expected


def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(5)
    texts = []
    for _ in range(40):
        words = [f"w{rng.randrange(5000)}" for _ in range(300)]
        texts.append(" ".join(words))
        for _ in range(3):
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in simhash.near_duplicates(rows).collect()}
    prints = {k: int(r["fingerprint"], 16) for k, r in found.items()}
    group = {k: k for k in prints}
    for _ in range(10):
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    assert {k: r["component_id"] for k, r in found.items()} == group
    assert simhash.near_duplicates(odd_docs).count() == 9
    assert simhash.one_per_group(odd_docs).columns == odd_docs.columns
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("rows", [0, 600])
def test_vectors_link_as_by_brute_force(spark, rows):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    vectors = [(n, (centres[n % 20] + rng.normal(size=16) * 0.15).tolist(), n % 2) for n in range(rows)]
    odd = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] * 16, 1), (9004, [1.0] * 16, None)]
    table = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(table).collect()}
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in (9001, 9002, 9003, 9004))
    expected = 0
    for label in (0, 1) if rows else ():
        ids = [v[0] for v in vectors if v[2] == label]
        units = np.array([v[1] for v in vectors if v[2] == label])
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        links = (units @ units.T >= 0.93).sum(axis=1) - 1
        assert all(found[k]["n_links"] <= n for k, n in zip(ids, links))
        expected += links.sum()
    assert sum(r["n_links"] for r in found.values()) >= 0.9 * expected


def test_vectors_at_the_least_cosine_link_with_the_long_codes_of_large_labels(spark):
    rng = np.random.default_rng(4)
    units = rng.normal(size=(150, 10))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    pairs = np.concatenate([units, vector_dedup.close_partners(units, 0.931)])
    table = spark.createDataFrame([(n, v.tolist(), 0) for n, v in enumerate(pairs)], "vec_id bigint, embedding array<double>, label int")
    # One row to a unit gives 300 vectors the parts that 75,000 get by default.
    found = vector_dedup.near_duplicate_vectors(table, unit_rows=1)
    assert found.where("n_links > 0").count() >= 0.9 * len(pairs)


@pytest.mark.parametrize("shift", [0, 0.8])
def test_index_tables_bring_close_vectors_together_in_labels_of_millions(shift):
    rng = np.random.default_rng(6)
    index = vector_dedup.CodeIndex(rng.normal(size=(3000, 64)) + shift, 4_200_000, 0.93, 256)
    units = rng.normal(size=(3000, 64)) + shift
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    same = index.codes(units) == index.codes(vector_dedup.close_partners(units, 0.93, seed=8))
    assert same.any(axis=1).mean() >= 0.9
    assert index.bits == 16
