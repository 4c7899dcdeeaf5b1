"""Tokenizer alignment against a direct, quadratic calculation."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from areamail.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["A plain text, plainly.", "a plain text", "  two  spaces\n\n\tand tabs ", "Unveränderlichkeit größer café", "日本語のテキスト 😀😀",
         "<|endoftext|> and <s> stay text", "aaaaaaaaaaaaaaaaaaaaaaaa" * 20, "▁ is a piece mark", "", None, "a plain text"]


def direct_groups(text):
    """Groups of (A ids, B ids), by comparing all byte lengths of token prefixes."""
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    letters = {v: k for k, v in alignment._byte_letters().items()}
    assert decoders.ByteLevel().decode(["".join(letters[x] for x in " é😀".encode())]) == " é😀"
    read_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    bytes_a = [bytes(alignment._byte_letters()[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [read_b(i) for i in ids_b]
    if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
        return []
    groups, left_a, left_b = [([], [])], list(zip(ids_a, bytes_a)), list(zip(ids_b, bytes_b))
    size_a = size_b = 0
    while left_a or left_b:
        if size_a <= size_b and left_a:
            token, data = left_a.pop(0)
            groups[-1][0].append(token)
            size_a += len(data)
        else:
            token, data = left_b.pop(0)
            groups[-1][1].append(token)
            size_b += len(data)
        if size_a == size_b and (left_a or left_b):
            groups.append(([], []))
    return groups


@pytest.mark.parametrize("most_shared", [500_000, 5])
def test_link_statistics_equal_a_direct_calculation(spark, most_shared):
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(TEXTS)], "doc_id bigint, text string, n_a string").repartition(3)
    groups = {n: direct_groups(t or "") for n, t in enumerate(TEXTS)}
    links = {n: [(a, b) for g in found for a in g[0] for b in g[1]] for n, found in groups.items()}
    counts = Counter(pair for found in links.values() for pair in set(found))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(highest.get(a, 0), n)
    found = {r["doc_id"]: r for r in alignment.link_statistics(docs, *alignment.read_tokenizers(), most_shared=most_shared).collect()}
    assert len(found) == len(TEXTS)
    for n, row in found.items():
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups[n])
        assert tuple(row)[1:] == (
            sum(len(a) for a, _ in groups[n]), sum(len(b) for _, b in groups[n]), len(groups[n]), len(links[n]),
            sum(counts[p] == highest[p[0]] for p in links[n]), sum(counts[p] for p in links[n]),
            sha256(text.encode()).hexdigest() if text else ""), TEXTS[n]


def test_links_of_wide_groups_are_counted_alike(monkeypatch):
    lists = [[[1, 2, 1, 3], [], [4]], [[5, 5, 6], [], [7, 7]], [[3, 1], [], [1]], [[2, 1], [], [2]]]
    columns = [pa.array(x, pa.list_(pa.int32())) for x in lists]
    counted = lambda: [x.tolist() for links in [alignment._Links(columns, 10)] for x in (links.pair, links.times, links.ends)]
    narrow = counted()
    monkeypatch.setattr(alignment, "WIDE_GROUP", 1)
    assert counted() == narrow == [[15, 25, 36, 47], [4, 2, 1, 2], [3, 3, 4]]


def test_shared_ends_equal_an_intersection():
    rng = np.random.default_rng(3)
    for size in (1, 2, 5, 300):
        for share in (0.1, 0.5, 0.9):
            a, b = (np.append(np.flatnonzero(rng.random(size) < share), size) for _ in range(2))
            assert alignment.shared_ends(a, b).tolist() == np.flatnonzero(np.isin(a, b)).tolist()


def test_alignment_takes_odd_rows(odd_docs, no_docs):
    tokenizers = alignment.read_tokenizers()
    found = alignment.align(odd_docs, *tokenizers)
    assert found.columns == ["doc_id", "score", "rule", "tokens_a", "tokens_b", "sizes_a", "sizes_b"] and found.count() == 9
    assert alignment.link_statistics(no_docs, *tokenizers).count() == 0
