"""The Merkle manifest against a direct calculation, with odd rows and a tampered copy."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from areamail.llm import merkle

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, place string, leaf string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def direct_leaf(row, more_chars=0):
    chars = None if row["n_chars"] is None else row["n_chars"] + more_chars
    values = [row["doc_id"], row["source"], row["lang"], chars, row["text"]]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def direct_tree(nodes):
    """(root, siblings of each node), one level after another."""
    ways, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, at in zip(ways, where):
            way += nodes[at ^ 1:(at ^ 1) + 1]
        where = [at // 2 for at in where]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], ways


@pytest.mark.parametrize("rows", [1, 2, 700])
def test_manifest_equals_a_direct_calculation(spark, rows):
    docs = [(n * n * 977 - 5000, f"text {n} é" if n % 9 else None, [None, "de", "en", "Ω"][(n * n) % 7 % 4], "s" * (n % 3),
             n if n % 5 else None, "x", "y") for n in range(rows)]
    table = spark.createDataFrame(docs, DOCS).repartition(5)
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    found = {r["doc_id"]: r for r in merkle.dataset_manifest(
        table, {"n_chars": F.col("n_chars") + tampered.cast("int")})
        .withColumn("proof", merkle.proof_digest(F.col("siblings"))).collect()}
    by_lang = {}
    for row in sorted(table.collect(), key=lambda r: r["doc_id"]):
        by_lang.setdefault((row["lang"] or "").encode(), []).append(row)
    trees = [direct_tree([direct_leaf(r) for r in by_lang[lang]]) for lang in sorted(by_lang)]
    root, upper = direct_tree([subroot for subroot, _ in trees])
    for lang, (subroot, ways), above in zip(sorted(by_lang), trees, upper):
        for row, way in zip(by_lang[lang], ways):
            result = found.pop(row["doc_id"])
            changed = zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0 and row["n_chars"] is not None
            assert (result["leaf"], result["subroot"], result["root"]) == (direct_leaf(row), subroot, root)
            assert result["proof"] == digest(*way, *above)
            assert result["verified"] == (result["folded_root"] == root) == (not changed)
    assert not found


def test_manifest_takes_repeated_and_missing_ids(spark):
    rows = [(1, "a", "en", None, 1, None, None)] * 3 + [(1, "b", "en", None, 1, None, None), (None, "c", "en", None, 1, None, None),
                                                        (None, None, "en", None, None, None, None), (2, "", None, "", 0, "", "")]
    table = spark.createDataFrame(rows, DOCS)
    found = merkle.dataset_manifest(table).collect()
    assert len(found) == 7 and all(r["verified"] for r in found)
    assert len({tuple(r["siblings"]) for r in found if r["doc_id"] == 1}) == 2
    assert merkle.dataset_manifest(table.limit(0)).count() == 0
