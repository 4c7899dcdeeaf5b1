"""Packing of tokenized documents into fixed-length training sequences by fitted length patterns."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from areamail.llm.common import WHITE, written

# Runs without white space: the tokenizer never joins characters across it.
CHUNK = re.compile(f"[^{WHITE}]+")
SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to str.split, but not to the tokenizer
PUNCTUATION, LETTERS = ".,;:!?", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
RANK_BUCKETS = 64


class WordTokenizer:
    """A tokenizer that drops white space and parts words from punctuation, with the ids of frequent words remembered.

    Ids are packed as little-endian 32-bit integers.
    """

    def __init__(self, definition: str, most_words: int = 1_000_000) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        vocabulary, suffix = self.tokenizer.get_vocab(), json.loads(definition)["model"].get("end_of_word_suffix")
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[number for token, number in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.most_words = most_words
        self.words: dict[str, bytes] = {}

    def _encode_words(self, words: list[str]) -> None:
        """Words of letters are encoded together: each ends with the one token that ends a word."""
        plain = [word for word in words if word.isalpha()]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        if len(ends) == len(plain):
            packed = ids.tobytes()
            self.words.update(zip(plain, [packed[first:end] for first, end in zip([0, *ends], ends)]))
            words = [word for word in words if not word.isalpha()]
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.words[word] = array("I", found.ids).tobytes()

    def _learn(self, new: set[str]) -> None:
        """Encodes new words; one that ends in punctuation is put together from its parts, which more often repeat."""
        known, ended = self.words, {}
        for word in new:
            stem = word.rstrip(PUNCTUATION)
            if stem != word and stem[-1:] in LETTERS and stem:
                ended[word] = stem, word[len(stem):]
        parts = {part for pair in ended.values() for part in pair}
        alone = [*((new - ended.keys()) | (parts - known.keys()))]
        self._encode_words(alone)
        for word, (stem, end) in ended.items():
            known[word] = known[stem] + known[end]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each whole text."""
        words = [_words(text or "") for text in texts]
        new = set().union(*words) - self.words.keys()
        if len(self.words) + len(new) > self.most_words:
            self.words.clear()
            new = set().union(*words)
        if new:
            self._learn(new)
        known = self.words
        return [b"".join([known[word] for word in of_text]) for of_text in words]


def _words(text: str) -> list[str]:
    """The runs without white space in a text."""
    return CHUNK.findall(text) if any(c in text for c in SEPARATORS) else text.split()


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
    return WordTokenizer(definition)


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file; by default ``word_bpe_49k.json`` of the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_pieces(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The token ids of each document in pieces of at most ``capacity``.

    Returns the columns of ``docs`` but ``text``, and ``piece`` (from 0), ``start``
    (ids of the document before it), ``length`` and ``ids`` (little-endian 32-bit
    integers). ``end_id`` follows each document, so NULL and empty texts have one piece of one id. Only
    documents over ``capacity`` are cut. Repeated rows give repeated pieces.
    """
    columns = [c for c in docs.columns if c not in ("text", "piece", "start", "length", "ids")]
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # a vocabulary file, under 2 MB
    end, size = np.array([end_id], dtype="<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.iloc[first:first + 500]
                rows = [(row, at // size, at // 4, min(size, len(ids) - at) // 4, ids[at:at + size])
                        for row, ids in enumerate(text + end for text in tokenizer.encode(part["text"].tolist()))
                        for at in range(0, len(ids), size)]
                row, piece, start, length, ids = zip(*rows)
                yield part[columns].iloc[list(row)].assign(piece=piece, start=start, length=length, ids=ids)

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in columns)
    return docs.select(*columns, "text").mapInPandas(
        cut, f"{kinds}piece int, start bigint, length bigint, ids binary")


def _patterns(lengths: np.ndarray, capacity: int, partners: int = 6) -> np.ndarray:
    """Rows of up to three lengths that nearly fill a sequence; 0 stands for none."""
    rows = [(n, 0, 0) for n in lengths]
    for a in lengths:
        room = capacity - a
        seconds = lengths[(lengths <= room) & (lengths <= a)]
        for b in [*seconds[-partners:], *seconds[::max(1, len(seconds) // partners)]]:
            third = lengths[(lengths <= room - b) & (lengths <= b)]
            rows.append((a, b, third[-1] if len(third) else 0))
    return np.unique(np.array(rows, dtype=np.int64).reshape(-1, 3), axis=0)


def _fitted_repeats(patterns: np.ndarray, counts: np.ndarray, capacity: int, steps: int = 600) -> np.ndarray:
    """Non-negative least squares: how often each pattern is used, so that lengths meet their ``counts``.

    Accelerated projected gradient, started from the pairs that fill a sequence: they
    spare the short pieces that long ones need.
    """
    used = (patterns > 0).astype(float)
    fit = lambda x: np.bincount(patterns.ravel(), weights=(used * x[:, None]).ravel(), minlength=capacity + 1)[1:]
    target = counts[1:].astype(float)
    slope = lambda x: ((fit(x) - target)[np.maximum(patterns, 1) - 1] * used).sum(axis=1)
    pairs = (patterns.sum(axis=1) == capacity) & (patterns[:, 2] == 0) & (patterns[:, 1] > 0)
    x = np.where(pairs, np.minimum(counts[patterns[:, 0]], counts[patterns[:, 1]]), 0).astype(float)
    ahead, momentum = x, 1.0
    rate = 1 / max(1.0, 3.0 * np.bincount(patterns.ravel(), minlength=2)[1:].max(initial=1))
    for _ in range(steps):
        new = np.maximum(0.0, ahead - rate * slope(ahead))
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    return x


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """(lengths of a sequence, how many such sequences), which use each length exactly ``counts[length]`` times.

    Patterns are fitted to the counts. Those that fill a sequence wholly are rounded
    down and used first, pairs before triples. What they leave is packed largest first,
    each time with the largest length that still fits. The plan is as long as
    there are different patterns, however many documents there are.
    """
    left, plan = counts.astype(np.int64).copy(), []

    def use(lengths: list[int], times: int) -> None:
        if times > 0:
            plan.append((lengths, int(times)))
            np.subtract.at(left, lengths, times)

    lengths = np.flatnonzero(left)
    if len(lengths):
        patterns = _patterns(lengths, capacity)
        repeats = np.floor(_fitted_repeats(patterns, left, capacity)).astype(np.int64)
        fill = patterns.sum(axis=1)
        for k in np.lexsort((-repeats, (patterns > 0).sum(axis=1))):
            if repeats[k] and fill[k] == capacity:
                chosen = [int(n) for n in patterns[k] if n]
                use(chosen, min(repeats[k], min(left[n] // chosen.count(n) for n in chosen)))
    while left.any():
        chosen, room = [], capacity
        spare = left.copy()
        while room and len(fitting := np.flatnonzero(spare[:room + 1])):
            chosen.append(int(fitting[-1]))
            spare[fitting[-1]] -= 1
            room -= int(fitting[-1])
        use(chosen, min(left[n] // chosen.count(n) for n in set(chosen)))
    return plan


class _Slots:
    """For each length, where its pieces go: runs of equal sequences, in order."""

    def __init__(self, plan: list[tuple[list[int], int]], capacity: int) -> None:
        runs: dict[int, list[tuple[int, int, int, int]]] = {}
        given, sequence = np.zeros(capacity + 1, dtype=np.int64), 0
        for lengths, times in plan:
            offset = 0
            for n in dict.fromkeys(lengths):
                each = lengths.count(n)
                runs.setdefault(n, []).append((int(given[n]), sequence, each, offset))
                given[n] += each * times
                offset += each * n
            sequence += times
        self.runs = {n: np.array(r, dtype=np.int64).T for n, r in runs.items()}

    def place(self, length: int, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces of one length with these ranks."""
        first, sequence, each, offset = self.runs[length]
        run = np.searchsorted(first, rank, side="right") - 1
        within = rank - first[run]
        return sequence[run] + within // each[run], offset[run] + within % each[run] * length


def pack(pieces: DataFrame, keys: list[str], capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most ``capacity``, filled without gaps.

    ``length`` is 1 to ``capacity``; ``keys`` tell the pieces apart. A piece that fills a
    sequence gets one with a number below 0. The others are numbered within their
    length, and the number decides the place. The numbers are dealt in
    ``RANK_BUCKETS`` parts, so that a length which many documents share is not ordered
    in one task. The driver sees one count for each length and part. ``pieces`` must be a
    stored table, which reads alike each time. An empty table gives an empty result.
    """
    whole = pieces.where(F.col("length") == capacity) \
        .withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    parts = pieces.where(F.col("length") < capacity).withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(RANK_BUCKETS)).cast("int"))
    sizes = np.zeros((capacity + 1, RANK_BUCKETS), dtype=np.int64)
    for row in parts.groupBy("length", "_part").count().collect():
        sizes[row["length"], row["_part"]] = row["count"]
    slots = _Slots(plan_sequences(sizes.sum(axis=1), capacity), capacity)
    before = np.cumsum(sizes, axis=1) - sizes
    ranked = parts.withColumn("_rank", F.row_number().over(W.partitionBy("length", "_part").orderBy(*keys)) - 1)
    shared = pieces.sparkSession.sparkContext.broadcast((slots, before))  # bounded by the capacity
    columns = pieces.columns

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots, before = shared.value
        for batch in batches:
            length, part = batch["length"].to_numpy(), batch["_part"].to_numpy()
            rank = batch["_rank"].to_numpy() + before[length, part]
            sequence, offset = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=np.int64)
            for n in np.unique(length):
                rows = length == n
                sequence[rows], offset[rows] = slots.place(int(n), rank[rows])
            yield batch[columns].assign(sequence_id=sequence, offset=offset)

    kinds = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in columns)
    return ranked.mapInPandas(place, f"{kinds}, sequence_id bigint, offset bigint").unionByName(whole)


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The token ids of each piece of each document, their checksum, and where they go in the sequences.

    A sequence is the ``ids`` of its pieces, joined in the order of ``offset``.
    """
    pieces = token_pieces(docs.select("doc_id", "text"), definition, capacity, end_id) \
        .withColumn("ids_crc32", F.crc32("ids"))
    return pack(written(pieces, "token-pieces"), ["doc_id", "piece", "start", "ids_crc32"], capacity)
