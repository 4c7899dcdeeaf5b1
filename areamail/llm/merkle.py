"""Merkle manifest of a document table: leaf places from ranked id bitmaps, levels folded in keyed slot arrays."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from areamail.llm.common import written

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SLOT_BITS = 8  # levels that one slot array folds, so it has 256 slots
DIGIT_BITS = 20  # of a directory level


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of the values in order, each as its UTF-8 length, ``:`` and itself; ``-`` stands for NULL."""
    told = lambda text: F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
    return F.sha2(F.concat(*(F.coalesce(told(v.cast("string")), F.lit("-")) for v in values)), 256)


def _digest(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def levels_of(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes and the ``levels`` levels above them; a node without a neighbour is hashed alone."""
    found = [nodes]
    for _ in range(levels):
        below = found[-1]
        found.append([_digest("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return found


def siblings_of(found: list[list[str]], slot: int) -> list[str]:
    """The way up from a slot: each level's sibling after ``<`` or ``>``, the side it stands on, or an empty text."""
    way = []
    for nodes in found[:-1]:
        other = slot ^ 1
        way.append(("<" if other < slot else ">") + nodes[other] if other < len(nodes) else "")
        slot >>= 1
    return way


def fold(leaf: str, siblings: list[str]) -> str:
    """The root that ``leaf`` leads to with these siblings."""
    for sibling in siblings:
        leaf = _digest(sibling[1:] + leaf if sibling[:1] == "<" else leaf + sibling[1:])
    return leaf


def _depth(size: Column) -> Column:
    """Levels above ``size`` nodes: none above a single one."""
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


def _rows_before(counts: DataFrame, levels: int = 3) -> DataFrame:
    """For each (tree, at, n): the tree's rows at smaller places as ``before``, and its ``size``.

    The directory has a level for each ``DIGIT_BITS`` bits of a place, so that no
    window spans more rows than a digit has values.
    """
    above = F.shiftright("at", DIGIT_BITS) if levels > 1 else F.lit(0).cast("long")
    counts = counts.withColumn("above", above)
    earlier = W.partitionBy("tree", "above").orderBy("at").rowsBetween(W.unboundedPreceding, -1)
    counts = counts.withColumn("within", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    totals = counts.groupBy("tree", F.col("above").alias("at")).agg(F.sum("n").alias("n"))
    upper = _rows_before(totals, levels - 1) if levels > 1 else \
        totals.select("tree", "at", F.lit(0).alias("before"), F.col("n").alias("size"))
    return counts.join(upper.select("tree", F.col("at").alias("above"), "before", "size"), ["tree", "above"]) \
        .withColumn("before", F.col("before") + F.col("within")).drop("above", "within")


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with the ``size`` of their tree and their ``place`` in it, by rank in the tree's id bitmap.

    The bitmap is kept as its 64-bit words that are not zero. Leaves that share an
    id with different content are told apart by their digests.
    """
    leaves = leaves.withColumns({"at": F.expr("shiftright(key, 6) - IF(doc_id IS NULL, shiftleft(1L, 58), 0L)"),
                                 "bit": F.expr("CAST(key & 63 AS INT)")})
    words = leaves.groupBy("tree", "at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("word"), F.count("*").alias("n"))
    directory = written(_rows_before(words), "id-bitmaps")
    found = leaves.join(directory, ["tree", "at"])
    shared = F.col("n") != F.bit_count("word")
    ranked = found.where(~shared).withColumn("rank", F.expr("bit_count(word & ~shiftleft(-1L, bit))"))
    in_order = W.partitionBy("tree", "at").orderBy("key", "leaf", "received")
    tied = found.where(shared).withColumn("rank", F.row_number().over(in_order) - 1)
    return ranked.unionByName(tied).withColumn("place", F.col("before") + F.col("rank")) \
        .drop("at", "bit", "word", "n", "before", "rank", "key")


def _slot_arrays(nodes: DataFrame, columns: list[str]) -> DataFrame:
    """One row for every 256 neighbouring places of a tree: ``slots`` and, in the same order, the ``columns``."""
    slot = F.col("place").bitwiseAND((1 << SLOT_BITS) - 1).cast("int").alias("slots")
    return nodes.groupBy("tree", "depth", F.shiftright("place", SLOT_BITS).alias("block")) \
        .agg(F.collect_list(F.struct(slot, *columns)).alias("rows")) \
        .select("tree", "depth", "block", *(F.col("rows")[c].alias(c) for c in ["slots", *columns]))


def _in_slots(slots, values) -> list:
    placed = [None] * len(slots)
    for slot, value in zip(slots, values):
        placed[slot] = value
    return placed


def _with_top(arrays: DataFrame, nodes: str, done: int) -> DataFrame:
    """``arrays`` with the node that each slot array is folded to."""
    @F.pandas_udf("string")
    def top(slots: pd.Series, nodes: pd.Series, levels: pd.Series) -> pd.Series:
        return pd.Series([levels_of(_in_slots(s, n), k)[-1][0] for s, n, k in zip(slots, nodes, levels)], dtype=object)

    levels = F.least(F.lit(SLOT_BITS), F.greatest(F.lit(0), F.col("depth") - done))
    return arrays.withColumn("levels", levels).withColumn("top", top("slots", nodes, "levels"))


def _ways_down(arrays: DataFrame, ways: DataFrame) -> DataFrame:
    """The way to the root for each node in ``arrays``, given that of each array's top."""
    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for tree, block, slots, nodes, levels, way in zip(*(batch[c] for c in (
                    "tree", "block", "slots", "node", "levels", "way"))):
                found = levels_of(_in_slots(slots, nodes), levels)
                rows += [(tree, (block << SLOT_BITS) + slot, [*siblings_of(found, slot), *way]) for slot in range(len(slots))]
            yield pd.DataFrame(rows, columns=["tree", "block", "way"])

    return arrays.join(ways, ["tree", "block"]).select("tree", "block", "slots", "node", "levels", "way") \
        .mapInPandas(extend, "tree string, block bigint, way array<string>")


def dataset_manifest(docs: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """Proves each document's part in one root digest, and checks a received copy of its columns against it.

    The leaves of a language stand in the order of ``doc_id``. Every two
    neighbours are hashed together, level by level, until one node is left: the
    language's ``subroot``. The subroots, NULL first and then in byte order, are
    folded to ``root`` in the same way. ``received`` gives columns as they are in
    the copy to be checked; those not named are taken as unchanged.

    Returns ``doc_id``, ``leaf``, ``siblings`` (the way to the root, see
    ``siblings_of``), ``subroot``, ``root``, ``folded_root`` (where the received leaf
    leads) and ``verified``. Other columns than ``LEAF_COLUMNS`` are not read. Equal
    rows are one leaf and each get its result. Leaves without a ``doc_id`` stand first, in
    the order of their digests. An empty table gives an empty result.

    Documents are hashed once; later steps move digests only. The driver sees one
    subroot for each language.
    """
    copy = {**{c: F.col(c) for c in LEAF_COLUMNS}, **(received or {})}
    hashed = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree"), F.col("doc_id").cast("long"),
        leaf_digest([F.col(c) for c in LEAF_COLUMNS]).alias("leaf"),
        F.when(F.lit(bool(received)), leaf_digest([copy[c] for c in LEAF_COLUMNS])).alias("received"))
    leaves = written(hashed.groupBy("tree", "doc_id", "leaf", "received").agg(F.count("*").alias("copies")), "leaves") \
        .withColumn("key", F.coalesce("doc_id", F.conv(F.left("leaf", F.lit(15)), 16, 10).cast("long")))
    placed = _placed(leaves).withColumn("depth", _depth(F.col("size")))
    base = written(_with_top(_slot_arrays(placed, ["doc_id", "leaf", "received", "copies"]), "leaf", 0), "slot-arrays")
    deepest = base.agg(F.max("depth")).first()[0] or 0
    upper = [base]
    for done in range(SLOT_BITS, deepest, SLOT_BITS):
        nodes = upper[-1].select("tree", "depth", F.col("block").alias("place"), F.col("top").alias("node"))
        upper.append(written(_with_top(_slot_arrays(nodes, ["node"]), "node", done), "slot-arrays"))
    subroots = sorted((r["tree"].encode(), r["top"]) for r in upper[-1].select("tree", "top").collect())
    found = levels_of([top for _, top in subroots], max(len(subroots) - 1, 0).bit_length())
    tops = [(tree.decode(), top, siblings_of(found, n)) for n, (tree, top) in enumerate(subroots)]
    trees = docs.sparkSession.createDataFrame(tops, "tree string, subroot string, way array<string>")
    ways = trees.select("tree", F.lit(0).cast("long").alias("block"), "way")
    for arrays in reversed(upper[1:]):
        ways = _ways_down(arrays, ways)
    root = found[-1][0] if subroots else ""

    def prove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                order = _in_slots(row["slots"], range(len(row["slots"])))
                leaves = [row["leaf"][k] for k in order]
                found = levels_of(leaves, row["levels"])
                siblings = [[*siblings_of(found, slot), *row["way"]] for slot in range(len(order))]
                held = [row["received"][k] or row["leaf"][k] for k in order]
                yield pd.DataFrame({"doc_id": pd.array([row["doc_id"][k] for k in order], dtype="Int64"), "leaf": leaves,
                                    "siblings": siblings, "subroot": row["subroot"], "folded_root": list(map(fold, held, siblings)),
                                    "copies": [row["copies"][k] for k in order]})

    proofs = base.join(ways, ["tree", "block"]).join(trees.select("tree", "subroot"), "tree") \
        .select("slots", "doc_id", "leaf", "received", "copies", "levels", "way", "subroot") \
        .mapInPandas(prove, "doc_id bigint, leaf string, siblings array<string>, subroot string, folded_root string, copies bigint")
    return proofs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))) \
        .select("doc_id", "leaf", "siblings", "subroot", F.lit(root).alias("root"), "folded_root",
                (F.col("folded_root") == root).alias("verified"))


def proof_digest(siblings: Column) -> Column:
    """One digest of all siblings on the way to the root, in order."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.substring(s, 2, 64)), ""), 256)
