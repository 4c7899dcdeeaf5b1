"""Alignment of two tokenizers' tokens by the places where both end one, and counts of the ids that meet there."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from areamail.llm.common import written

SLICE_CHARS = 500_000  # worked on at once; a longer text is a slice of its own
WIDE_GROUP = 4096  # links from which on a group's equal ids are counted before they are paired

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself where it is printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(0x100 + n): b for n, b in enumerate(others)}}


class TokenizerPair:
    """A byte-level tokenizer A and a piece tokenizer B, with the bytes of each token.

    The vocabulary of A must list its merged tokens in the order of their merges, so that
    ids are ranks. Strings of special tokens are ordinary text to both.
    """

    def __init__(self, definition: str, model: bytes) -> None:
        content, letters = json.loads(definition), _byte_letters()
        special = {token["content"] for token in content["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): n for token, n in content["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model)
        self.lengths_a = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.lengths_a[list(ranks.values())] = list(map(len, ranks))
        pieces = [self.b.id_to_piece(n) for n in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(n) else p.replace("▁", " ").encode()
                        for n, p in enumerate(pieces)]
        self.lengths_b = np.array(list(map(len, self.bytes_b)))

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[list[int]]]:
        """Ids of a space and the text by both; none where the bytes of B differ from that. Those of A never do."""
        found_a, found_b = [], self.b.encode([t or "" for t in texts], num_threads=1)
        for n, text in enumerate(texts):
            if text and b"".join([self.bytes_b[i] for i in found_b[n]]) == (" " + text).encode():
                found_a.append(self.a.encode_to_numpy(" " + text, disallowed_special=()))
            else:
                found_a.append(())
                found_b[n] = ()
        return found_a, found_b

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """For each text the ids of both tokenizers and the group sizes of both, each as a column of lists.

        All texts are aligned as one: their own ends are cuts.
        """
        found_a, found_b = self.encode(texts)
        ends_a, ends_b = (np.cumsum(list(map(len, found)), dtype=np.int64) for found in (found_a, found_b))
        if not ends_a[-1]:
            return [_lists(np.array([]), ends_a)] * 4
        a, b = np.concatenate(found_a), np.fromiter(chain.from_iterable(found_b), dtype=np.int32, count=int(ends_b[-1]))
        a = a.astype(np.int32)
        bytes_a, bytes_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        cuts = shared_ends(bytes_a, bytes_b)
        groups = np.searchsorted(cuts, ends_a - 1, side="right")
        return [_lists(a, ends_a), _lists(b, ends_b), _lists(np.diff(cuts, prepend=-1), groups),
                _lists(np.diff(np.searchsorted(bytes_b, bytes_a[cuts]), prepend=-1), groups)]


@lru_cache(maxsize=2)
def _tokenizers(definition: str, model: bytes) -> TokenizerPair:
    return TokenizerPair(definition, model)


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` of a folder, by default TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` whose value is in ``b`` too. Both ascend and end with the same value.

    Divide and conquer over all open intervals at once: from the middle of each,
    bisection leads from one list to the other until they agree on a cut. What lies
    before the middle and what lies after the cut is searched in turn; an interval
    without a cut is done.
    """
    cuts = [np.array([len(a) - 1])]
    low, high = np.array([0]), np.array([len(a) - 1])
    while len(low):
        middle = (low + high) // 2
        at, searching = middle.copy(), np.arange(len(low))
        while len(searching):
            ends = a[at[searching]]
            following = b[np.searchsorted(b, ends)]
            apart = following != ends
            searching = searching[apart]
            at[searching] = np.searchsorted(a, following[apart])
            searching = searching[at[searching] < high[searching]]
        cuts.append(at[at < high])
        low, high = np.stack([low, at + 1], axis=1).ravel(), np.stack([middle, high], axis=1).ravel()
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(cuts))


def _text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose ``text`` has ``SLICE_CHARS`` characters at most, or one longer row."""
    for batch in batches:
        first = total = 0
        for row, size in enumerate(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()):
            if total + size > SLICE_CHARS and row > first:
                yield batch.slice(first, row - first)
                first, total = row, 0
            total += size
        if first < len(batch):
            yield batch.slice(first)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values, pa.int32()))


def align(docs: DataFrame, definition: str, model: bytes, text: str = "text") -> DataFrame:
    """The tokens of both tokenizers for each text, cut into groups where both end a token.

    Instead of the text: ``tokens_a`` and ``tokens_b`` (ids), and ``sizes_a`` and
    ``sizes_b`` (how many of them each group holds). A space stands before the
    text. NULL and empty texts, and texts that a tokenizer does not give back byte for byte,
    have none. Repeated rows are aligned alike; columns of ``docs`` named
    like an added one are replaced; an empty table gives an empty result.
    """
    added = ["tokens_a", "tokens_b", "sizes_a", "sizes_b"]
    columns = [c for c in docs.columns if c not in (text, *added)]
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))  # vocabulary files, under 3 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*shared.value)
        for rows in _text_slices(batches):
            found = tokenizers.align(rows.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *found], names=[*columns, *added])

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in columns)
    return docs.select(*columns, F.col(text).alias("text")).mapInArrow(run, kinds + ", ".join(f"{c} array<int>" for c in added))


class _Links:
    """The links of aligned texts: pairs of an A and a B token that share a group.

    ``pair`` numbers the two ids, the one of A first. Each text's different pairs stand
    in order, with how often they occur (``times``); ``ends`` says where each text's end.
    """

    def __init__(self, columns: list[pa.Array], size_of_b: int) -> None:
        self.a, self.b, self.size_a, self.size_b = (x.flatten().to_numpy().astype(np.int64) for x in columns)
        self.n_a, self.n_b, self.n_groups = (pc.list_value_length(x).to_numpy().astype(np.int64) for x in columns[:3])
        self.end_a, self.end_b = np.cumsum(self.size_a), np.cumsum(self.size_b)
        first_a, first_b, links = self.end_a - self.size_a, self.end_b - self.size_b, self.size_a * self.size_b
        row_of = np.repeat(np.arange(len(self.n_a)), self.n_groups)
        self.n_links = np.bincount(row_of, weights=links, minlength=len(self.n_a)).astype(np.int64)
        narrow = np.flatnonzero(links <= WIDE_GROUP)
        group = np.repeat(narrow, links[narrow])
        within = np.arange(len(group)) - np.repeat(np.cumsum(links[narrow]) - links[narrow], links[narrow])
        pair = self.a[first_a[group] + within // self.size_b[group]] * size_of_b \
            + self.b[first_b[group] + within % self.size_b[group]]
        rows, pairs, times = [row_of[group]], [pair], [np.ones(len(pair), dtype=np.int64)]
        for g in np.flatnonzero(links > WIDE_GROUP):
            ids_a, times_a = np.unique(self.a[first_a[g]:self.end_a[g]], return_counts=True)
            ids_b, times_b = np.unique(self.b[first_b[g]:self.end_b[g]], return_counts=True)
            pairs.append((ids_a[:, None] * size_of_b + ids_b).ravel())
            times.append(np.outer(times_a, times_b).ravel())
            rows.append(np.full(len(pairs[-1]), row_of[g]))
        row, pair, times = map(np.concatenate, (rows, pairs, times))
        order = np.lexsort((pair, row))
        row, pair = row[order], pair[order]
        new = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (row[1:] != row[:-1]))[:len(pair)])
        self.pair, self.times = pair[new], np.add.reduceat(times[order], new) if len(new) else times
        self.ends = np.searchsorted(row[new], np.arange(len(self.n_a)), side="right")

    def group_texts(self, names: list[str]) -> list[str]:
        """Each row's groups as ``a1,a2|b1;a3|b2``. ``names`` is from ``_id_names``."""
        groups = np.arange(len(self.size_a))
        of_a, of_b = np.repeat(groups, self.size_a), np.repeat(groups, self.size_b)
        place_a = np.arange(len(self.a)) + (self.end_b - self.size_b)[of_a]
        place_b = np.arange(len(self.b)) + self.end_a[of_b]
        number = np.zeros(len(self.a) + len(self.b), dtype=np.int64)
        number[place_a], number[place_b] = 3 * self.a, 3 * self.b
        number[self.end_a - 1 + self.end_b - self.size_b] += 1
        number[self.end_a + self.end_b - 1] += 2
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        parts = number.tolist()
        return ["".join([names[i] for i in parts[first:end]])[:-1] for first, end in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def _id_names(most: int) -> list[str]:
    """Each id as text with a comma, a bar and a semicolon after it."""
    return [f"{n}{mark}" for n in range(most) for mark in ",|;"]


def _cut(values: np.ndarray, ends: np.ndarray, kind: type) -> pa.Array:
    """The values of each row as packed integers."""
    width = np.dtype(kind).itemsize
    offsets = pa.py_buffer((width * np.append(0, ends)).astype(np.int32).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(values.astype(kind).tobytes())])


def _linked(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Counts, group digest and different linked pairs of each ``text``; the other columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))
    columns, counts = [c for c in docs.columns if c != "text"], ["n_a", "n_b", "n_groups", "n_links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*shared.value)
        names = _id_names(max(len(tokenizers.lengths_a), len(tokenizers.lengths_b)))
        for rows in _text_slices(batches):
            links = _Links(tokenizers.align(rows.column("text").to_pylist()), len(tokenizers.lengths_b))
            digests = [sha256(t.encode("ascii")).hexdigest() if t else "" for t in links.group_texts(names)]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in columns), *(pa.array(getattr(links, c)) for c in counts), pa.array(digests, pa.string()),
                 _cut(links.pair, links.ends, np.int64), _cut(links.times, links.ends, np.int32)],
                names=[*columns, *counts, "groups_sha256", "pairs", "times"])

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in columns)
    return docs.select(*columns, "text").mapInArrow(
        run, f"{kinds}n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs binary, times binary")


def _numbers(packed: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype=kind)


def _pair_counts(linked: DataFrame, size_of_b: int) -> DataFrame:
    """How many rows hold each linked ``pair``, and whether it is the ``best`` of its A id (ties included)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                pairs, rows = np.unique(_numbers(batch.column("pairs").slice(first, 1000), np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(rows)], names=["pair", "n"])

    counts = written(linked.select("pairs").mapInArrow(count, "pair bigint, n bigint").groupBy("pair")
                     .agg(F.sum("n").alias("n")), "pair-counts").withColumn("id_a", F.floor(F.col("pair") / size_of_b))
    highest = counts.groupBy("id_a").agg(F.max("n").alias("highest"))
    return counts.join(highest, "id_a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def link_statistics(docs: DataFrame, definition: str, model: bytes, text: str = "text", most_shared: int = 500_000) -> DataFrame:
    """How far the tokens of both tokenizers agree in each text, and how usual its links are in all of ``docs``.

    Instead of the text: ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (pairs of tokens
    in one group), ``n_best`` (links whose pair of ids is in as many texts as any with
    the same A id), ``count_sum`` (over the links: how many texts hold the pair) and
    ``groups_sha256`` (of the groups' ids; empty without tokens). Odd rows are as in ``align``.

    The ``most_shared`` pairs that most texts hold are sent to every task (9 MB).
    Links of rarer pairs, of which there are few in a text, are joined with their counts.
    """
    added = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    columns = [c for c in docs.columns if c not in (text, *added)]
    rows = docs.select(F.struct(*columns).alias("doc"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    linked = written(_linked(rows, definition, model), "linked-tokens")
    counts = written(_pair_counts(linked, SentencePieceProcessor(model_proto=model).get_piece_size()), "best-pairs")
    usual = counts.orderBy(F.desc("n"), "pair").limit(most_shared).toPandas().sort_values("pair")
    # The last pair is none, so that every search ends at a pair.
    shared = docs.sparkSession.sparkContext.broadcast((np.append(usual["pair"].to_numpy(np.int64), -1), np.append(
        usual["n"].to_numpy(np.int64), 0), np.append(usual["best"].to_numpy(bool), False)))

    passed = ["doc", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                pair, times = _numbers(part.column("pairs"), np.int64), _numbers(part.column("times"), np.int32).astype(np.int64)
                ends = np.cumsum(pc.binary_length(part.column("pairs")).to_numpy() // 8)
                at = np.searchsorted(pairs[:-1], pair)
                at[pairs[at] != pair] = len(pairs) - 1
                total = lambda values: pa.array(np.diff(np.append(0, np.cumsum(values))[ends], prepend=0))
                rare = at == len(pairs) - 1
                left = np.append(0, np.cumsum(rare))[ends]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in passed), total(best[at] * times), total(counts[at] * times),
                     *(pa.ListArray.from_arrays(pa.array(np.append(0, left), pa.int32()), pa.array(x[rare])) for x in (pair, times))],
                    names=[*passed, "n_best", "count_sum", "rare", "each"])

    kinds = "".join(f"{c} {linked.schema[c].dataType.simpleString()}, " for c in passed)
    found = linked.mapInArrow(look_up, f"{kinds}n_best bigint, count_sum bigint, rare array<bigint>, each array<bigint>")
    if counts.count() > most_shared:
        found = written(found, "usual-links")
        more = found.select("row", F.inline(F.arrays_zip(F.col("rare").alias("pair"), F.col("each").alias("times")))) \
            .join(counts, "pair").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                                                     F.sum(F.col("n") * F.col("times")).alias("more_count"))
        found = found.join(more, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
            "count_sum": F.col("count_sum") + F.coalesce("more_count", F.lit(0))})
    return found.select(*(F.col("doc")[c].alias(c) for c in columns), *added)
