"""Near-duplicate documents by SimHash fingerprints compared bit plane by bit plane."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areamail.llm.common import work_units, written
from areamail.llm.components import connected_components

BITS = 64
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash: a bit is set when more than half of the shingle hashes have it.

    Words are runs of characters other than ASCII white space, after A-Z is
    lower-cased. A text with fewer words than a shingle is one shingle; a text
    without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), []
    at = -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(end + 1 for end in ends[:-1])]
    last = max(0, len(words) - shingle_words)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                          for a, b in zip(starts[:last + 1], ends[min(shingle_words, len(words)) - 1:])),
                         dtype="<u8", count=last + 1)
    return int(_majority(hashes))


def _majority(hashes: np.ndarray) -> np.uint64:
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 15):  # bounds the unpacked bits of a very long text
        part = hashes[start:start + (1 << 15)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0]


def fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (a signed 64-bit long) of every row; a NULL text counts as empty."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(x, shingle_words) for x in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"key": batch["key"], "fingerprint": values.view(np.int64)})

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(of, f"key {kind}, fingerprint bigint").withColumnRenamed("key", key)


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit planes: row p holds bit p of every value, 64 values to a word."""
    bits = np.zeros((-(-len(values) // BITS) * BITS, BITS), dtype=np.uint8)
    bits[:len(values)] = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view("<u8")


def _over(counter: list[np.ndarray], overflow: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose counter exceeds ``radius``."""
    above, equal = np.zeros_like(overflow), ~np.zeros_like(overflow)
    for place in reversed(range(len(counter))):
        if radius >> place & 1:
            equal &= counter[place]
        else:
            above |= equal & counter[place]
            equal &= ~counter[place]
    return above | overflow


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes (i, j) with at most ``radius`` differing bits between ``left[i]`` and ``right[j]``.

    64 distances are counted at once: each differing bit plane is added into
    vertical carry-save counters, and a block of 64 values is abandoned as soon
    as all its counters exceed the radius.
    """
    planes = _planes(right)
    lanes = planes.shape[1]
    masks = np.where(np.unpackbits(left.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") > 0,
                     np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0)).astype(np.uint64)
    row, lane = np.repeat(np.arange(len(left)), lanes), np.tile(np.arange(lanes), len(left))
    counter = [np.zeros(len(row), dtype=np.uint64) for _ in range(max(1, radius.bit_length()))]
    overflow = np.zeros(len(row), dtype=np.uint64)
    for p in range(BITS):
        carry = planes[p][lane] ^ masks[row, p]
        for place in counter:
            place ^= carry
            carry &= ~place  # a bit that went from 1 to 0 carries
        overflow |= carry
        if p % 8 == 7:
            alive = _over(counter, overflow, radius) != np.uint64(0xFFFFFFFFFFFFFFFF)
            row, lane, overflow = row[alive], lane[alive], overflow[alive]
            counter = [place[alive] for place in counter]
    within = np.unpackbits((~_over(counter, overflow, radius)).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    block, bit = np.nonzero(within)
    i, j = row[block], lane[block] * BITS + bit
    real = j < len(right)
    return i[real], j[real]


def spanning_links(nodes: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs (i, j) connect, one for each node but the smallest of a group."""
    root = np.arange(len(nodes))
    order = np.argsort(nodes, kind="stable")
    rank = np.empty_like(order)
    rank[order] = root
    i, j = rank[i], rank[j]
    while True:
        low = root.copy()
        np.minimum.at(low, i, root[j])
        np.minimum.at(low, j, root[i])
        low = low[low]
        if np.array_equal(low, root):
            break
        root = low
    linked = root != np.arange(len(nodes))
    return nodes[order][linked], nodes[order][root[linked]]


def _bands(rows: int, radius: int, unit_rows: int) -> tuple[int, int]:
    """Blocks to cut the fingerprint into, and how many of them a band joins.

    Two values within the radius agree on all but ``radius`` blocks, so some band
    of the remaining blocks is equal. More rows get more blocks, so that bands
    are wide enough to keep their groups near ``unit_rows``.
    """
    blocks = radius + 1
    while blocks < 2 * radius + 4 and 2 ** (BITS // blocks * (blocks - radius)) * unit_rows < rows:
        blocks += 1
    return blocks, blocks - radius


def _band_keys(value: Column, blocks: int, joined: int, bits: int) -> Column:
    """Array of (band, key): the equal part that links within the radius must share."""
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    keep = -(-bits // joined)
    bands = []
    for band, chosen in enumerate(combinations(range(blocks), joined)):
        parts = [F.shiftrightunsigned(value, edges[k]).bitwiseAND(F.lit((1 << min(keep, edges[k + 1] - edges[k])) - 1))
                 for k in chosen]
        bands.append(F.struct(F.lit(band).alias("band"), F.xxhash64(*parts).alias("part")))
    return F.array(*bands)


def fingerprint_links(classes: DataFrame, radius: int, unit_rows: int = 256) -> DataFrame:
    """Links (a, b) between the ``node`` of rows whose ``fingerprint`` differ in at most ``radius`` bits.

    ``classes`` has one row for each distinct fingerprint. Within each unit of
    work only the links of a spanning forest are returned, so a large group of
    near copies gives as many links as it has members, not all its pairs.
    """
    n = classes.count()
    blocks, joined = _bands(n, radius, unit_rows)
    bits = max(1, (max(1, n // unit_rows)).bit_length())
    rows = classes.select("node", "fingerprint",
                          F.explode(_band_keys(F.col("fingerprint"), blocks, joined, bits)).alias("b")) \
        .select("node", "fingerprint", "b.*")

    def compare(unit: pd.DataFrame) -> pd.DataFrame:
        inner = unit["left_chunk"].iat[0] == unit["right_chunk"].iat[0]
        first = unit["chunk"].to_numpy() == unit["left_chunk"].to_numpy()
        left = np.flatnonzero(first)
        right = left if inner else np.flatnonzero(~first)
        values = unit["fingerprint"].to_numpy().view(np.uint64)
        i, j = close_pairs(values[left], values[right], radius)
        a, b = spanning_links(unit["node"].to_numpy(), left[i], right[j])
        return pd.DataFrame({"a": a, "b": b})

    keys = ["band", "part", "left_chunk", "right_chunk"]
    return work_units(rows, ["band", "part"], "fingerprint", unit_rows).groupBy(*keys) \
        .applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Fingerprint and component of every document.

    Returns ``key``, ``fingerprint`` (16 hex digits) and ``component_id``: the
    smallest key reachable over links between fingerprints that differ in at
    most ``max_bits`` bits, the document itself included.

    Equal fingerprints are one class, so exact copies are never compared. Rows
    with a NULL key get the component of their fingerprint, or NULL when no
    keyed document has a linked one; repeated rows each give a row; texts
    without words share fingerprint 0; an empty table gives an empty result.
    ``key`` must be a long. Other columns are ignored.
    """
    prints = written(fingerprints(docs, shingle_words, key, text), "fingerprints")
    classes = written(prints.groupBy("fingerprint").agg(F.min(key).alias("node")), "fingerprint-classes")
    linked = connected_components(fingerprint_links(classes.where("node is not null"), max_bits))
    named = written(classes.join(linked, "node", "left")
                    .select("fingerprint", F.coalesce("component", "node").alias("component_id")), "fingerprint-groups")
    return prints.join(named, "fingerprint") \
        .select(key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without near duplicates: of each component the document with the smallest ``doc_id`` stays.

    Rows with a NULL ``doc_id`` stay, since no other row can stand for them.
    Rows that repeat the ``doc_id`` of a kept document are that document and stay.
    """
    extra = near_duplicates(docs, shingle_words, max_bits).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti")
