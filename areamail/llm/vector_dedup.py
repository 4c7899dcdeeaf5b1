"""Near-duplicate vectors by learned binary codes, multi-index tables and exact cosine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areamail.llm.common import work_units, written
from areamail.llm.components import connected_components
from areamail.llm.simhash import spanning_links


def learn_rotation(sample: np.ndarray, rounds: int = 30, seed: int = 7) -> np.ndarray:
    """Iterative quantisation: the rotation whose signs lose least of the centred unit vectors.

    Each round takes the signs as codes, then the rotation that best maps the
    vectors onto them. With few or no vectors the rotation is random.
    """
    width = sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))[0]
    for _ in range(rounds if len(sample) > 1 else 0):
        left, _, right = np.linalg.svd(np.where(sample @ rotation >= 0, 1.0, -1.0).T @ sample)
        rotation = (left @ right).T
    return rotation


def close_partners(units: np.ndarray, least_cosine: float, seed: int = 7) -> np.ndarray:
    """For each unit vector another one at exactly the least cosine, in a random direction."""
    side = np.random.default_rng(seed).normal(size=units.shape)
    side -= (side * units).sum(axis=1, keepdims=True) * units
    side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-12)
    return least_cosine * units + math.sqrt(1 - least_cosine ** 2) * side


class CodeIndex:
    """Tables of code parts for groups of up to ``rows`` vectors of one width.

    Parts are long enough that their groups stay near ``unit_rows``. Every table
    reads bits of its own: when a rotation's bits are used up, a further one is
    learned. Tables are added until they bring together ``recall`` of the pairs
    at the least cosine, as measured on a fifth of the sample that the rotations
    are not learned on. Where that takes more than ``most_tables``, parts get
    shorter and their groups larger.
    """

    def __init__(self, sample: np.ndarray, rows: int, least_cosine: float, unit_rows: int,
                 recall: float = 0.97, most_tables: int = 64):
        units = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        self.middle = units.mean(axis=0)
        held = np.arange(len(units)) % 5 == 0
        tried = np.resize(units[held], (max(4000, held.sum()), units.shape[1]))
        partners = close_partners(tried, least_cosine) - self.middle
        tried, learned = tried - self.middle, units[~held] - self.middle
        planes, differs = np.empty((units.shape[1], 0)), np.empty((len(tried), 0), dtype=bool)
        self.bits = max(2, (2 * rows // unit_rows).bit_length())
        rotations = tables = 0
        apart = np.ones(len(tried), dtype=bool)
        while apart.mean() > 1 - recall:
            if tables == most_tables and self.bits > 1:
                self.bits, tables, apart = self.bits - 1, 0, np.ones(len(tried), dtype=bool)
            end = (tables + 1) * self.bits
            while planes.shape[1] < end:
                rotation = learn_rotation(learned, seed=7 + rotations)
                planes, rotations = np.hstack([planes, rotation]), rotations + 1
                differs = np.hstack([differs, (tried @ rotation >= 0) != (partners @ rotation >= 0)])
            apart &= differs[:, end - self.bits:end].any(axis=1)
            tables += 1
        self.planes = planes[:, :tables * self.bits]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """The part of each table, one row for each vector."""
        units = vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
        signs = (units - self.middle) @ self.planes >= 0
        return signs.reshape(*signs.shape[:-1], -1, self.bits) @ (1 << np.arange(self.bits))


def _usable(vector: Column) -> Column:
    """Vectors with a direction: not NULL, not zero, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _with_codes(classes: DataFrame, indexes: dict[int, CodeIndex]) -> DataFrame:
    """One row for each class and table, with the table's part of the code and the parts of all tables."""
    shared = classes.sparkSession.sparkContext.broadcast(indexes)

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(codes=[shared.value[len(v)].codes(v.astype(np.float64)) for v in batch["vector"]])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
    return classes.mapInPandas(code, f"{kinds}, codes array<bigint>") \
        .select("*", F.posexplode("codes").alias("place", "code"))


def _links_of_unit(unit: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Link counts of the unit's classes, and links that connect what is linked.

    A pair that several tables bring together counts in the first of them only.
    """
    table = int(unit["place"].iat[0])
    vectors = np.stack(unit["vector"].to_numpy()).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    codes = np.stack(unit["codes"].to_numpy())
    first = unit["chunk"].to_numpy() == unit["left_chunk"].to_numpy()
    inner = unit["left_chunk"].iat[0] == unit["right_chunk"].iat[0]
    left = np.flatnonzero(first)
    right = left if inner else np.flatnonzero(~first)
    close = vectors[left] @ vectors[right].T >= least_cosine
    if inner:
        close = np.triu(close, 1)
    i, j = np.nonzero(close)
    i, j = left[i], right[j]
    new = ~(codes[i, :table] == codes[j, :table]).any(axis=1)
    i, j = i[new], j[new]
    copies = unit["copies"].to_numpy()
    linked = np.zeros(len(unit), dtype=np.int64)
    np.add.at(linked, i, copies[j])
    np.add.at(linked, j, copies[i])
    nodes = unit["node"].to_numpy()
    a, b = spanning_links(nodes, i, j)
    has = linked > 0
    return pd.DataFrame({"a": np.concatenate([nodes[has], a]), "b": np.concatenate([nodes[has], b]),
                         "n": np.concatenate([linked[has], np.zeros(len(a), dtype=np.int64)])})


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.93, sample_rows: int = 5000,
                           unit_rows: int = 256, key: str = "vec_id", group: str = "label",
                           vector: str = "embedding") -> DataFrame:
    """Direct links and component of every vector, among vectors of the same ``group``.

    Returns ``key``, ``n_links`` (other vectors with a cosine of at least
    ``least_cosine``), ``component_id`` (the smallest key reachable over links, itself
    included) and ``kept`` (whether that is its own). Vectors that are NULL or zero,
    hold a NULL or non-finite component, or have no group link with nothing.

    The rotations are learned on at most ``sample_rows`` vectors; all vectors are
    indexed. Two vectors are compared when one part of their codes is equal; their
    cosine is then computed in double precision, so no link is wrong.
    ``CodeIndex`` adds parts until few links are missed, however large a group is.
    Equal vectors are compared once and count as often as they occur.
    Repeated rows are vectors of their own; an empty table gives an empty result.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(group).alias("label"), F.col(vector).alias("vector")) \
        .withColumn("usable", _usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull())
    usable = rows.where("usable")
    classes = written(usable.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("id").alias("copies")),
                      "vector-classes")
    width = F.size("vector").alias("size")
    largest = classes.groupBy("label", width).count().groupBy("size").agg(F.max("count")).collect()
    indexes = {}
    for size, rows_of_label in largest:
        sample = classes.where(F.size("vector") == size).orderBy(F.xxhash64("node"), "node").limit(sample_rows)
        values = np.array([r[0] for r in sample.select("vector").collect()], dtype=np.float64)
        indexes[size] = CodeIndex(values, rows_of_label, least_cosine, unit_rows)
    coded = _with_codes(classes, indexes).withColumn("size", F.size("vector"))
    keys = ["label", "size", "place", "code"]
    found = written(work_units(coded, keys, "node", unit_rows).groupBy(*keys, "left_chunk", "right_chunk").applyInPandas(
        lambda unit: _links_of_unit(unit, least_cosine), "a bigint, b bigint, n bigint"), "vector-links")
    counts = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    named = classes.join(counts, "node", "left").join(connected_components(found.select("a", "b")), "node", "left") \
        .select("label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component_id"))
    linked = usable.join(written(named, "vector-groups"), ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~F.col("usable")).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(key), "n_links", "component_id",
                                            (F.col("id") == F.col("component_id")).alias("kept"))
