"""Exact search against comparing all pairs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from areamail.llm import metric_search

ROWS = "vec_id bigint, embedding array<float>, score string"


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_search_equals_comparing_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(metric_search, "LEAST_PAGE", 40)
    monkeypatch.setattr(metric_search, "QUERIES_AT_ONCE", 20)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 8))
    vectors = (centres[rng.integers(0, 12, 900)] + spread * rng.normal(size=(900, 8))).astype(np.float32)
    vectors[300:600] = vectors[7]
    rows = [(n, v.tolist(), "x") for n, v in enumerate(vectors)]
    odd = [(900, None, None), (950, [float("nan")] * 8, None), (960, [None] * 8, None), (None, [9.0] * 8, None), (0, rows[0][1], "x")]
    found = metric_search.highest_products(spark.createDataFrame(rows + odd, ROWS), F.col("vec_id") % 10 == 0)
    whole = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    expected = set()
    for query in range(0, 900, 10):
        scores = whole @ whole[query]
        order = [n for n in np.lexsort((np.arange(900), -scores)) if n != query][:5]
        expected |= {(query, rank, int(n), int(scores[n])) for rank, n in enumerate(order, 1)}
    assert {tuple(r) for r in found.collect()} == expected and found.columns == ["query_id", "rank", "vec_id", "score"]


def test_small_and_empty_tables(spark):
    rows = [(0, [1.0, 2.0], None), (1, [0.5], None), (2, [], None)]
    found = metric_search.highest_products(spark.createDataFrame(rows, ROWS), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in sorted(found)] == [(0, 1, 1, 256 * 128), (0, 2, 2, 0)]
    assert metric_search.highest_products(spark.createDataFrame([], ROWS), F.lit(True)).count() == 0


def test_a_far_node_is_left_out():
    root = metric_search.MetricRoot(np.array([[10.0, 0], [-10.0, 0]]), 100.0, np.array([1.0, 1.0]), np.array([1, 1]))
    query = np.array([[10.0, 0]])
    away, reach = root.distances(query, queries=True), root.reach(query, np.array([95.0]))
    assert (away - root.radii <= reach[:, None]).tolist() == [[True, False]]


def test_queries_are_sent_to_their_pages_in_small_parts():
    rng = np.random.default_rng(9)
    root = metric_search.MetricRoot(rng.normal(size=(100, 4)), 30.0, np.full(100, 50.0), np.full(100, 2))
    queries = pd.DataFrame({"query": range(3000), "v": list(rng.normal(size=(3000, 4))), "least": np.nan})
    sent = [part[["query", "part", "page"]] for part in metric_search._routes(iter([queries]), root, nearest=False)]
    assert max(map(len, sent)) <= metric_search.ROWS_AT_ONCE
    assert len(pd.concat(sent).drop_duplicates()) == sum(map(len, sent)) == 3000 * 99 * 2
