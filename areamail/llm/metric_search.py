"""Exact search for the highest inner products with a paged metric tree, visited best node first."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from areamail.llm.common import written

LEAST_PAGE, LARGEST_PAGE, MOST_NODES = 512, 65_536, 128
QUERIES_AT_ONCE = 20_000
ROWS_AT_ONCE, SCORED_AT_ONCE = 2_000, 128
FIRST_LOOK = 64


def _matrix(vectors: pd.Series, width: int, kind: type = np.float64) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    found = np.zeros((len(vectors), width), dtype=kind)
    for row, vector in zip(found, vectors):
        row[:len(vector)] = vector
    return found


@dataclass
class MetricRoot:
    """The root page: a routing object for each node, with the radius that covers the node's vectors.

    Every vector gets one further component that brings its length to the
    greatest length of all, and a query gets a zero there. The nearest vector then has the
    highest inner product, so the bounds of a metric tree hold.
    """

    objects: np.ndarray
    longest: float  # squared
    radii: np.ndarray | None = None
    pages: np.ndarray | None = None

    def _filled(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest - (vectors ** 2).sum(axis=1), 0))
        return np.hstack([vectors, rest[:, None]])

    def distances(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """From each vector to each routing object."""
        ends = np.hstack([vectors, np.zeros((len(vectors), 1))]) if queries else self._filled(vectors)
        squared = (ends ** 2).sum(axis=1)[:, None] + self.longest - 2 * ends @ self._filled(self.objects).T
        return np.sqrt(np.maximum(squared, 0))

    def reach(self, vectors: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How near a vector must be to reach the score ``least``, with room for rounding."""
        squared = (vectors ** 2).sum(axis=1) + self.longest - 2 * least
        return np.sqrt(np.maximum(squared, 0) + 1e-9 * (self.longest + 1)) + 1e-6 * math.sqrt(self.longest + 1)


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches in parts small enough to be compared with every routing object at once."""
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.iloc[at:at + ROWS_AT_ONCE]


def _best(scores: np.ndarray, nodes: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, ties to the smaller id, in order."""
    if len(scores) > most:
        least = np.partition(scores, len(scores) - most)[len(scores) - most]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((nodes[near], -scores[near]))][:most]


def _search_page(page: pd.DataFrame, queries: pd.DataFrame, root: MetricRoot, most: int) -> pd.DataFrame:
    """The best vectors of a page for each query.

    The distance of a vector to the page's routing object is stored. If it differs from
    that of the query by more than the query's reach, the vector is left out unseen.
    The vectors whose distance is most alike are seen first, to shorten the reach.
    """
    found = []
    if len(page) and len(queries):
        page, queries = page.sort_values("away"), queries.sort_values("away")
        # Scores are whole numbers of at most ``longest``, so each kind holds them exactly.
        kind = np.float32 if root.longest < 2 ** 24 else np.float64 if root.longest < 2 ** 53 else np.int64
        width = root.objects.shape[1]
        vectors, away, nodes = _matrix(page["v"], width, kind), page["away"].to_numpy(), page["node"].to_numpy()
        for at in range(0, len(queries), SCORED_AT_ONCE):
            part = queries.iloc[at:at + SCORED_AT_ONCE]
            asked, start = _matrix(part["v"], width, kind), part["away"].to_numpy()
            least = part["least"].fillna(-np.inf).to_numpy(np.float64, copy=True)
            for n, middle in enumerate(np.searchsorted(away, start)):
                scores = vectors[max(0, middle - FIRST_LOOK // 2):middle + FIRST_LOOK // 2] @ asked[n]
                if len(scores) >= most:
                    least[n] = max(least[n], float(np.partition(scores, len(scores) - most)[len(scores) - most]))
            reach = root.reach(asked.astype(np.float64), least)
            low, high = np.searchsorted(away, start - reach), np.searchsorted(away, start + reach, side="right")
            first = low.min()
            scores = asked @ vectors[first:high.max()].T
            for query, of_query, begin, end, score in zip(part["query"], scores, low, high, least):
                near = begin + np.flatnonzero(of_query[begin - first:end - first] >= score)
                best = near[_best(of_query[near - first], nodes[near], most)]
                found += [(query, int(nodes[k]), int(of_query[k - first])) for k in best]
    return pd.DataFrame(found, columns=["query", "node", "score"])


def _first_per(rows: DataFrame, keys: list[str], order: list[Column], most: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(W.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= most)


def _metric_tree(classes: DataFrame) -> tuple[MetricRoot, DataFrame]:
    """The root page, and ``classes`` with their node's number, their page in it and their distance to its routing object."""
    squared = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows, width, longest = classes.agg(F.count("*"), F.max(F.size("v")), F.max(squared)).first()
    page_rows = min(LARGEST_PAGE, max(LEAST_PAGE, rows // MOST_NODES))
    chosen = classes.orderBy(F.xxhash64("node"), "node").limit(min(MOST_NODES, 1 + rows // page_rows)).select("v").toPandas()
    root = MetricRoot(_matrix(chosen["v"], width or 0), longest or 0.0)
    shared = classes.sparkSession.sparkContext.broadcast(root)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _slices(batches):
            away = shared.value.distances(_matrix(batch["v"], width), queries=False)
            nearest = away.argmin(axis=1)
            yield batch.assign(part=nearest, away=away[np.arange(len(batch)), nearest])

    placed = written(classes.select("node", "v").mapInPandas(assign, "node bigint, v array<bigint>, part int, away double"),
                     "metric-nodes")
    root.radii, root.pages = np.zeros(len(chosen)), np.zeros(len(chosen), dtype=int)
    for row in placed.groupBy("part").agg(F.max("away").alias("radius"), F.count("*").alias("rows")).collect():
        root.radii[row["part"]], root.pages[row["part"]] = row["radius"], -(-row["rows"] // page_rows)
    pages = F.element_at(F.lit(root.pages.tolist() or [1]), F.col("part") + 1)
    return root, placed.withColumn("page", F.pmod(F.xxhash64("node"), pages).cast("int"))


def _routes(batches: Iterator[pd.DataFrame], root: MetricRoot, nearest: bool) -> Iterator[pd.DataFrame]:
    """Each query once for every page it is to visit, a bounded number of rows at a time."""
    for batch in _slices(batches):
        vectors = _matrix(batch["v"], root.objects.shape[1])
        away = root.distances(vectors, queries=True)
        first = np.arange(away.shape[1]) == away.argmin(axis=1)[:, None]
        reach = root.reach(vectors, batch["least"].fillna(-np.inf).to_numpy(np.float64))
        row, part = np.nonzero(first if nearest else ~first & (away - root.radii <= reach[:, None]))
        times = root.pages[part]
        page = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        row, part = np.repeat(row, times), np.repeat(part, times)
        for at in range(0, len(row), ROWS_AT_ONCE):
            some = slice(at, at + ROWS_AT_ONCE)
            yield batch.iloc[row[some]].assign(part=part[some], page=page[some], away=away[row[some], part[some]])


def _visit(queries: DataFrame, placed: DataFrame, root: MetricRoot, most: int, nearest: bool) -> DataFrame:
    """The best vectors of each query's nearest node, or of all other nodes that may hold a better one than ``least``."""
    shared = queries.sparkSession.sparkContext.broadcast(root)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _routes(batches, shared.value, nearest)

    # Few queries become many rows, so they are dealt out before.
    dealt = queries.repartition(queries.sparkSession.sparkContext.defaultParallelism, "query")
    routed = written(dealt.mapInPandas(route, "query bigint, v array<bigint>, least bigint, part int, page int, away double"),
                     "routed-queries")
    blocks = written(routed.groupBy("part", "page").agg(F.ceil(F.count("*") / QUERIES_AT_ONCE).cast("int").alias("blocks")),
                     "query-blocks")
    unit = ["part", "page", "block"]
    asked = routed.join(blocks, ["part", "page"]).withColumn("block", F.pmod(F.xxhash64("query"), F.col("blocks")).cast("int"))
    pages = placed.join(blocks.toDF(*blocks.columns), ["part", "page"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return pages.groupBy(*unit).cogroup(asked.groupBy(*unit)).applyInPandas(
        lambda page, queries: _search_page(page, queries, shared.value, most), "query bigint, node bigint, score bigint")


def highest_products(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256, key: str = "vec_id",
                     vector: str = "embedding") -> DataFrame:
    """The ``k`` other vectors with the highest inner product for each row where ``queries`` holds.

    Components x are compared as floor(``scale`` * x), so scores are exact integers.
    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``; ties go to the
    smaller key, and with fewer other vectors all are returned. Vectors that are NULL or hold a NULL
    or non-finite component, and rows without a key, take no part. Shorter vectors are read as if they
    ended in zeros. Of several vectors with one key the smallest counts. Scores must fit in 64 bits.

    Equal vectors are searched once. The tree is entered at the most promising
    node, whose best scores then rule out other nodes unseen; the driver holds
    at most ``MOST_NODES`` routing objects.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = written(vectors.where(finite & F.col(key).isNotNull())
                   .groupBy(F.col(key).cast("long").alias("id"), F.coalesce(queries, F.lit(False)).alias("asks"))
                   .agg(F.min(whole).alias("v")), "whole-vectors")
    # Of equal vectors no more than k can be in a result, beside the query itself.
    members = _first_per(rows.select("id", "v"), ["v"], [F.col("id")], k + 1)
    classes = written(members.groupBy("v").agg(F.min("id").alias("node"), F.collect_list("id").alias("ids")), "vector-classes")
    root, placed = _metric_tree(classes)
    asking = written(rows.where("asks").select("id", "v").join(classes.select("v", "node"), "v"), "queries")
    entering = asking.groupBy(F.col("node").alias("query")).agg(F.first("v").alias("v"), F.lit(None).cast("long").alias("least"))
    by_score = [F.desc("score"), F.col("node")]
    first = written(_visit(entering, placed, root, k + 1, nearest=True), "first-visit")
    reached = _first_per(first, ["query"], by_score, k + 1).where(F.col("rank") == k + 1).select("query", F.col("score").alias("least"))
    others = _visit(entering.drop("least").join(reached, "query", "left"), placed, root, k + 1, nearest=False)
    best = _first_per(first.unionByName(others), ["query"], by_score, k + 1).drop("rank")
    found = best.join(classes.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias(key))
    by_key = [F.desc("score"), F.col(key)]
    results = asking.select(F.col("id").alias("query_id"), F.col("node").alias("query")) \
        .join(_first_per(found, ["query"], by_key, k + 1).drop("rank"), "query").where(F.col("query_id") != F.col(key))
    return _first_per(results, ["query_id"], by_key, k).select("query_id", "rank", key, "score")
