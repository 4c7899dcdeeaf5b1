"""Byte-level BPE, packing and surrogates: exact round trips and equal ids."""

import random
import re
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from areamail.llm import byte_bpe, packing, surrogates

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_encoding_equals_tiktoken_and_decodes_back():
    ranks = byte_bpe.read_ranks()
    codec, rng = byte_bpe.codec(ranks), random.Random(3)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={
        token: rank for rank, token in codec.tokens.items()}, special_tokens={})
    letters = "abcdefgh THE the  \n\t\x85\xa0\x1c日本語éèß😀's't'll don't12³½_#!!..<|endoftext|>"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(3000)]
    for text in [*texts, "", "a" * 30_000, " " * 5000 + "x"]:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert codec.decode(ids.tolist()) == text


def test_words_are_remembered_without_the_comma_or_stop_after_them():
    text = "to, be. x\u00b2, a1, 'll, don't, e.g., \u65e5\u672c, (so), _a."
    chunks = byte_bpe.CHUNKS.findall(text)
    assert chunks[:5] == ["to", ",", " be", ".", " x\u00b2"]
    assert [piece for chunk in chunks for piece in byte_bpe.PIECES.findall(chunk)] == byte_bpe.PIECES.findall(text)


def test_a_character_split_over_parts_is_held_until_it_is_whole():
    rng = random.Random(4)
    for _ in range(3000):
        data = bytes(rng.choice(b"A\x80\xc3\xe2\x82\xac\xf0\x9f\x98\xed\xa0\xff\xbf") for _ in range(rng.randrange(8)))
        reader = byte_bpe.Utf8Reader()
        assert "".join(reader.read(bytes([b])) for b in data) + reader.close() == data.decode("utf-8", "replace")


def test_bpe_takes_odd_rows(odd_docs, no_docs):
    ranks = byte_bpe.read_ranks()
    texts = lambda df: sorted((r["text"] or "") for r in df.collect())
    assert texts(byte_bpe.decode(byte_bpe.encode(odd_docs, ranks), ranks)) == texts(odd_docs)
    assert byte_bpe.encode(no_docs, ranks).count() == 0
    for row in byte_bpe.round_trip(odd_docs.select("text", F.col("text").alias("whole")), ranks).collect():
        ids, digest = byte_bpe.codec(ranks).encode(row["whole"]), lambda x: sha256(x.encode()).hexdigest()
        assert tuple(row)[1:] == (len(ids), digest(" ".join(map(str, ids))), digest(row["whole"] or ""))


def test_pieces_have_the_tokenizer_ids_and_fill_sequences_without_gaps(odd_docs, no_docs):
    definition = packing.read_tokenizer()
    plain = Tokenizer.from_str(definition)
    rows = packing.pack_documents(odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]), definition).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    sequences = defaultdict(list)
    for row in rows:
        ids = plain.encode(texts[row["doc_id"]], add_special_tokens=False).ids + [0]
        part = np.array(ids[row["start"]:row["start"] + 2048], dtype="<u4")
        assert (row["length"], row["ids_crc32"]) == (len(part), zlib.crc32(part.tobytes()))
        assert row["ids"] == part.tobytes()
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048
    assert packing.pack_documents(odd_docs, definition).count() == len(rows) + 2
    assert packing.pack_documents(no_docs, definition).count() == 0


def test_words_part_where_the_tokenizer_parts_them():
    definition = packing.read_tokenizer()
    texts = ["one\x1ctwo three\x1f", "a\x85b\xa0c\u2003d\u3000e", "\tone\n\n two. ", ""]
    plain = [np.array(Tokenizer.from_str(definition).encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    assert packing.WordTokenizer(definition).encode(texts) == plain


def test_a_plan_uses_every_length_and_few_sequences():
    rng = np.random.default_rng(6)
    counts = np.bincount(rng.integers(1, 2049, 20_000), minlength=2049)
    plan = packing.plan_sequences(counts, 2048)
    used = np.zeros(2049, dtype=int)
    for lengths, times in plan:
        assert sum(lengths) <= 2048
        np.add.at(used, lengths, times)
    assert (used == counts).all()
    least = -(-(counts * np.arange(2049)).sum() // 2048)
    assert sum(times for _, times in plan) <= 1.02 * least


def test_surrogates_keep_type_gender_script_and_identity(spark, odd_docs, no_docs):
    # All names, numbers and keys are made up for this test.
    texts = ["Mail jo.doe@mail.com or JO.doe@mail.com, 4111111111111111, not 4111111111111112.", "Mr. John Smith met Mrs Anna Smith",
             "Mr Smith: 10.1.2.3, +1 (988) 555-2485", "Госпожа Анна Иванова", "password=e9b9ed9cc9999999d9 stays private", "v1.2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    new = {r["doc_id"]: r["text"] for r in surrogates.replace_private(docs, "key").collect()}
    first, second = new[0].split()[1], new[0].split()[3].rstrip(",")
    assert first == second and first.endswith(".example") and "4111111111111111" not in new[0] and "4111111111111112" in new[0]
    family = new[1].split()[2]
    assert new[1].split()[-1] == family and new[2].startswith(f"Mr {family}:") and new[1].split()[-2].endswith("a")
    assert "10.1.2.3" not in new[2] and "555-2485" not in new[2]
    assert new[3].startswith("Госпожа ") and new[3] != texts[3] and all(c == " " or c > "Ѐ" for c in new[3])
    assert new[4].startswith("password=") and "e9b9ed" not in new[4] and new[5] == "v1.2"
    same = lambda df: sorted(map(str, df.collect()))
    assert same(surrogates.replace_private(odd_docs, "key")) == same(odd_docs)
    assert surrogates.replace_private(no_docs, "key").count() == 0


def test_no_real_name_or_number_stays_beside_its_surrogate(spark):
    # All names and numbers are made up for this test.
    texts = ["Mr. John Smith met us. Later John Smith left; Smith's car stayed.", "MR JOHN SMITH and Prof. Dr. Ada O'Brien. O'Brien spoke.",
             "Call 555 123 4567 now", "Pay to DE89 3704 0044 0532 0130 00 or GB29NWBK60161331926819.",
             "From 2001:db8::ff00:42:8329 at 12:30:45", "Mrs Anna Maria Berg, then Anna Maria Berg", "Dr. J. Miller; Miller agreed"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    new = {r["doc_id"]: r["text"] for r in surrogates.replace_private(docs).collect()}
    for real in ("John", "Smith", "JOHN", "SMITH", "Ada", "Brien", "123 4567", "3704", "NWBK", "db8", "Anna", "Berg", "Miller"):
        assert not any(real in text for text in new.values()), (real, new)
    words = re.findall(r"\w+", new[0])
    assert words[1:3] == words[6:8] and words[9] == words[2] and new[0].startswith("Mr. ") and "'s car stayed." in new[0]
    assert new[1].startswith("MR ") and new[1].split()[1].isupper() and " Prof. Dr. " in new[1]
    assert re.fullmatch(r"Call \d{3} \d{3} \d{4} now", new[2]) and re.match(r"Pay to DE\d\d \d{4} \d{4} .* or GB\d\d[A-Z]{4}\d{14}\.$", new[3])
    assert re.fullmatch(r"From [0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f:]+ at 12:30:45", new[4])
    assert new[5].split(", then ")[0] == "Mrs " + new[5].split(", then ")[1]


def test_cards_are_found_beside_other_digits(spark):
    # All numbers are made up for this test; the cards are the usual sample numbers.
    cases = [("4111111111111111", "{} 12/27"), ("4111 1111 1111 1111", "{} 123"), ("4111111111111111", "no 12 {}"),
             ("4111-1111-1111-1111", "2027 {} 5"), ("3782 822463 10005", "{} 1234"), ("41 11111111 111111", "{}."),
             ("4111111111111111", "{} {}"), ("6222 0212 3456 7890 128", "{}")]
    texts = [form.replace("{}", card) for card, form in cases] + [
        "4111111111111111 555-123-4567", "4111111111111111 10.1.2.3", "only 4111111111111112 12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    new = {r["doc_id"]: r["text"] for r in surrogates.replace_private(docs, "key").collect()}
    for n, (card, form) in enumerate(cases):
        assert card not in new[n] and re.fullmatch(re.escape(form).replace(r"\{\}", r"\d[\d -]{11,21}\d"), new[n]), new[n]
    assert "4111111111111111" not in new[8] + new[9] and "123-4567" not in new[8] and "10.1.2.3" not in new[9]
    assert new[10] == texts[10]


def test_many_similar_values_get_distinct_surrogates(spark):
    mentions = spark.range(20_000).selectExpr("concat('+1 (200) 555-', lpad(id % 10000, 4, '0')) as mention").distinct()
    found = surrogates.surrogate_table(mentions, "key").collect()
    assert len({r["replacement"] for r in found}) == len(found) == 10_000
    assert not {r["replacement"] for r in found} & {r["mention"] for r in found}


