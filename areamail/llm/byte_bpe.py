"""Byte-level BPE encoding by a lazily built finite-state transducer, and streaming decoding."""

from __future__ import annotations

import base64
import gc
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from areamail.llm.common import WHITE

PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+"
                       rf"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
# Coarser parts whose borders are borders of PIECES too; they repeat often enough to be remembered.
# A word stands apart from a comma or full stop after it, so it is found again without them.
CHUNKS = re.compile(rf" ?[^\W\d_]++(?=[.,])| ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
LONGEST_REMEMBERED = 64


class _State(dict):
    """The arcs to further states by byte, each with the ids it emits, and what is still open here.

    ``pending`` are the bytes after the last certain border; ``last`` has the last token
    of each of their prefixes (the first is the token before them); ``growing`` are the places
    from which a token may still grow; ``end`` are the ids that the end of the input emits.
    """

    __slots__ = ("pending", "last", "growing", "end")

    def __init__(self, pending: bytes, last: list[bytes], growing: list[int]) -> None:
        self.pending, self.last, self.growing, self.end = pending, last, growing, None


class BpeTransducer:
    """Turns bytes into token ids in one pass, with states built when they are first reached.

    A token sequence is the BPE encoding of its bytes exactly if each two
    neighbours are the encoding of theirs. So every prefix of the input has one last
    token, and the prefixes form a tree. A state is what may still change: the bytes
    after the last border that every live branch shares, with the token before it.
    An arc emits the tokens whose borders have become certain.
    """

    def __init__(self, ranks: dict[bytes, int], most_states: int = 300_000) -> None:
        self.ranks = ranks
        self.most_states = most_states
        # Twice the rank of a token, and one more where longer tokens begin with it; 1 for what only begins tokens.
        self.known = {token: 2 * rank for token, rank in ranks.items()}
        for prefix in {token[:n] for token in ranks for n in range(1, len(token))}:
            self.known[prefix] = self.known.get(prefix, 0) | 1
        self.halves: dict[bytes, tuple[bytes, bytes]] = {}
        self._reset()

    def _reset(self) -> None:
        self.start = _State(b"", [b""], [0])
        self.states = {(b"", b""): self.start}
        self.apart: dict[tuple[bytes, bytes], bool] = {}

    def _split(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens that ``token`` is merged from last: plain BPE with the token itself left out."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, i = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        known = self.halves[token] = (parts[0], parts[1])
        return known

    def _neighbours(self, a: bytes, b: bytes) -> bool:
        """Whether tokens ``a`` and ``b`` stay apart when their bytes are encoded together.

        Undoes their merges from the latest back: they join if the parts that
        touch could have merged before one of them was taken up by its own token.
        """
        rank, halves, limit = self.ranks.get, self.halves, 1 << 60
        rank_a, rank_b = rank(a) if len(a) > 1 else -1, rank(b) if len(b) > 1 else -1
        while rank(a + b, limit) >= limit:
            if rank_a > rank_b:
                limit, a = rank_a, (halves.get(a) or self._split(a))[1]
                rank_a = rank(a) if len(a) > 1 else -1
            elif rank_b >= 0:
                limit, b = rank_b + 1, (halves.get(b) or self._split(b))[0]
                rank_b = rank(b) if len(b) > 1 else -1
            else:
                return True
        return False

    def _tokens(self, last: list[bytes], end: int) -> tuple[int, ...]:
        """The ids of the tokens that lead to the border ``end``."""
        ids = []
        while end:
            token = last[end]
            ids.append(self.ranks[token])
            end -= len(token)
        return tuple(ids[::-1])

    def _arc(self, state: _State, byte: int) -> tuple[_State, tuple[int, ...]]:
        pending, last = state.pending + bytes((byte,)), state.last
        final, live, known = b"", [], self.known.get
        for start in state.growing:
            token = pending[start:]
            found = known(token)
            if found:
                if found & 1:
                    live.append(start)
                if not final and token in self.ranks:
                    before = last[start]
                    apart = self.apart.get((before, token)) if before else True
                    if apart is None:
                        apart = self.apart[before, token] = self._neighbours(before, token)
                    if apart:
                        final = token
        last = [*last, final]
        if final:
            live.append(len(pending))
        # The last border that all live branches share: of each two, the farther one steps back until they meet.
        at = live[-1]
        for other in live[-2::-1]:
            while at != other:
                if at > other:
                    at -= len(last[at])
                else:
                    other -= len(last[other])
        rest = pending[at:]
        # The token before matters only while a token may still grow from its border.
        before = last[at] if live[0] == at else b""
        following = self.states.get((before, rest))
        if following is None:
            following = self.states[before, rest] = _State(rest, [before, *last[at + 1:]], [start - at for start in live])
        arc = state[byte] = (following, self._tokens(last, at) if at else ())
        return arc

    def encode(self, data: bytes) -> list[int]:
        """Token ids of one piece of the split pattern."""
        if len(self.states) > self.most_states or len(self.apart) > 2 * self.most_states:
            self._reset()
        ids: list[int] = []
        state = self.start
        for byte in data:
            state, sent = state.get(byte) or self._arc(state, byte)
            if sent:
                ids += sent
        if state.end is None:
            state.end = self._tokens(state.last, len(state.pending))
        ids += state.end
        return ids


class BpeCodec:
    """Encodes whole texts and decodes token ids, with the ranks of a ``.tiktoken`` file.

    The ids of usual words are remembered. When ``most_remembered`` are, a new table is begun,
    and the full one serves for words that it still lacks until it is full too.
    """

    def __init__(self, ranks: dict[bytes, int], most_remembered: int = 400_000) -> None:
        self.transducer = BpeTransducer(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.decimals = {rank: str(rank) for rank in self.tokens}
        self.most_remembered = most_remembered
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode_piece(self, piece: str) -> bytes:
        packed = self.older.get(piece) or array("i", self.transducer.encode(piece.encode("utf-8"))).tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self.known) >= self.most_remembered:
                self.older = self.known.copy()
                self.known.clear()
            self.known[piece] = packed
        return packed

    def _encode_chunk(self, chunk: str) -> bytes:
        """The ids of a chunk; one that is a single piece is remembered as such."""
        known = self.known.get
        if chunk in self.older:
            return self._encode_piece(chunk)
        return b"".join([known(piece) or self._encode_piece(piece) for piece in PIECES.findall(chunk)])

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of the whole text; none for NULL."""
        known = self.known
        packed = b"".join([known.get(chunk) or self._encode_chunk(chunk) for chunk in CHUNKS.findall(text or "")])
        return np.frombuffer(packed, dtype=np.int32)

    def decode(self, ids: Sequence[int], part: int = 4096) -> str:
        """The text of ``ids``, read ``part`` tokens at a time; malformed bytes become U+FFFD."""
        reader, tokens = Utf8Reader(), self.tokens
        parts = (b"".join(map(tokens.__getitem__, ids[at:at + part])) for at in range(0, len(ids), part))
        return "".join([*map(reader.read, parts), reader.close()])


def _utf8_ranges() -> dict[int, tuple[int, int, int]]:
    """For each first byte of a character of more than one byte: its length and the range of the second byte."""
    table = {first: (2, 0x80, 0xBF) for first in range(0xC2, 0xE0)}
    table |= {first: (3, 0xA0 if first == 0xE0 else 0x80, 0x9F if first == 0xED else 0xBF) for first in range(0xE0, 0xF0)}
    return table | {first: (4, 0x90 if first == 0xF0 else 0x80, 0x8F if first == 0xF4 else 0xBF)
                    for first in range(0xF0, 0xF5)}


class Utf8Reader:
    """A UTF-8 state machine for bytes that arrive in parts: it holds an unfinished character until the rest comes."""

    FIRST = _utf8_ranges()

    def __init__(self) -> None:
        self.held = b""

    def _unfinished(self, data: bytes) -> int:
        """How many bytes at the end begin a character that may still be completed."""
        for back in range(1, min(3, len(data)) + 1):
            first = data[-back]
            if first >= 0xC0:
                size, low, high = self.FIRST.get(first, (1, 0, 0))
                return back if back < size and (back == 1 or low <= data[1 - back] <= high) else 0
            if first < 0x80:
                return 0
        return 0

    def read(self, part: bytes) -> str:
        """The characters that ``part`` completes."""
        data = self.held + part
        done = len(data) - self._unfinished(data)
        self.held = data[done:]
        return data[:done].decode("utf-8", "replace")

    def close(self) -> str:
        """What an unfinished character at the end is read as."""
        held, self.held = self.held, b""
        return held.decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> BpeCodec:
    """The codec of a rank file's content; one for each Python process, so its states are kept between tasks."""
    gc.set_threshold(200_000, 20, 20)  # its many small objects would be searched for cycles again and again
    return BpeCodec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token})


def read_ranks(path: str | None = None) -> bytes:
    """The content of a ``.tiktoken`` file; by default ``byte_bpe_50k`` of the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (array of int) instead of the text.

    NULL and empty texts have no ids; strings of special tokens are ordinary text;
    repeated rows encode alike; an existing ``ids`` column is replaced.
    """
    columns = [c for c in docs.columns if c not in (text, "ids")]
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file, under 2 MB

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = codec(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                yield part[columns].assign(ids=[bpe.encode(t) for t in part[text]])

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in columns)
    return docs.select(*columns, text).mapInPandas(run, f"{kinds}ids array<int>")


def decode(encoded: DataFrame, ranks: bytes, into: str = "text") -> DataFrame:
    """``encoded`` with the text of its ``ids`` in the column ``into``; NULL ids give an empty text."""
    columns = [c for c in encoded.columns if c != into]
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = codec(shared.value)
        for batch in batches:
            yield batch[columns].assign(**{into: [bpe.decode(() if x is None else x.tolist()) for x in batch["ids"]]})

    kinds = "".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}, " for c in columns)
    return encoded.select(*columns).mapInPandas(run, f"{kinds}`{into}` string")


def round_trip(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Encodes each text and decodes the ids again, and tells what both gave by digests.

    Instead of the text: ``n_tokens``, ``ids_sha256`` (of the decimal ids, with a space
    between them) and ``decoded_sha256`` (of the decoded bytes). Odd rows are as in
    ``encode``. Ids and texts stay in the task that made them.
    """
    added = ["n_tokens", "ids_sha256", "decoded_sha256"]
    columns = [c for c in docs.columns if c not in (text, *added)]
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digests(bpe: BpeCodec, content: str | None) -> tuple[int, str, str]:
        ids = bpe.encode(content).tolist()
        return len(ids), sha256(" ".join(map(bpe.decimals.__getitem__, ids)).encode("ascii")).hexdigest(), \
            sha256(bpe.decode(ids).encode("utf-8")).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = codec(shared.value)
        for batch in batches:
            found = pd.DataFrame([digests(bpe, t) for t in batch[text]], columns=added, index=batch.index)
            yield pd.concat([batch[columns], found], axis=1)

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in columns)
    return docs.select(*columns, text).mapInPandas(run, f"{kinds}n_tokens bigint, ids_sha256 string, decoded_sha256 string")
