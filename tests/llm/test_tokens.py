"""Encoding, token counts and packing against the tokenizer libraries."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dailyvitals.llm import byte_bpe, packing, token_counts
from dailyvitals.llm.vocabulary import LONG_SPACE, byte_encoder, encode_text, vocabulary_path

RANKS = vocabulary_path("byte_bpe_50k.tiktoken")
WORDS = vocabulary_path("word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, task int, rank int"

# Made-up texts: nulls, blanks, odd characters, special strings, long runs.
TEXTS = [
    None, "", " ", "a", "a", "It's  the\n\n  end.\t", "İstanbul ſtraße Σίσυφος 日本語 🎉",
    "<|endoftext|>x<|startoftext|>", "x" * 400, " " * 300 + "end", "word " * 3000,
    "don't  stop 123,456 \r\n" * 200, "é" * 150 + " é ﬁ",
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(n, text, None, 5, 5) for n, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None, None)], SCHEMA)


@pytest.mark.parametrize("chunk,overlap", [(65536, 1024), (64, 32), (50, 7)])
def test_chunked_encoding_equals_whole_encoding(texts, chunk, overlap):
    encoded = byte_bpe.encode_documents(texts, RANKS, chunk_chars=chunk, overlap_chars=overlap)
    got = sorted(map(tuple, byte_bpe.token_digests(encoded, RANKS).collect()), key=str)
    want = []
    for row in texts.collect():
        text = row["text"] or ""
        ids = np.array(byte_encoder(RANKS).encode_ordinary(text), "<u4")
        want.append((row["doc_id"], len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                     hashlib.sha256(text.encode()).hexdigest()))
    assert got == sorted(want, key=str)


def test_decoding_returns_the_text(texts):
    encoded = byte_bpe.encode_documents(texts, RANKS, chunk_chars=64, overlap_chars=32)
    got = {r["doc_id"]: bytes(r["decoded"]).decode() for r in byte_bpe.decode_documents(encoded, RANKS).collect()}
    assert all(got[n] == (text or "") for n, text in enumerate(TEXTS))


@pytest.mark.parametrize("after", ["", "x", "!", "<|endoftext|>", "\x1c"])
@pytest.mark.parametrize("specials", [(), packing.SPECIALS])
def test_long_white_space_is_encoded_like_any_other(after, specials):
    text = "It's" + " \n" * LONG_SPACE + after + " and\u3000" + "\t" * LONG_SPACE + "end"
    encoder = byte_encoder(RANKS, specials)
    assert encode_text(text, RANKS, specials) == encoder.encode(text, allowed_special="all", disallowed_special=())


def test_white_space_of_any_length_is_encoded():
    text = " " * 3_000_000 + "end"
    assert byte_encoder(RANKS).decode(encode_text(text, RANKS)) == text


def test_token_counts_equal_the_library(texts):
    library = Tokenizer.from_file(WORDS)
    for row in token_counts.count_tokens(texts, WORDS, limit=100).collect():
        text = TEXTS[row["doc_id"]] or "" if row["doc_id"] is not None else "no id"
        count = len(library.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), count, count > 100)


def test_prefix_table_gives_every_truncation(spark):
    text = "Wonderful things happened in 1984; weren't they über-nice?  Yes"
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = token_counts.prefix_tables(frame, WORDS).first()
    library = Tokenizer.from_file(WORDS)
    for cut in range(len(text) + 1):
        want = len(library.encode(text[:cut], add_special_tokens=False).ids)
        assert token_counts.tokens_within(row["ends"], row["counts"], cut) == want


def test_counts_of_random_texts():
    random.seed(3)
    counter, library = token_counts.PrefixCounter(WORDS), Tokenizer.from_file(WORDS)
    signs = "abcdeinrstéÉİß's't \t\n\x1c\x1f\x8512½ΣςÅ日🎉!?Ǆकि"
    for _ in range(3000):
        text = "".join(random.choices(signs, k=random.randint(0, 20)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_packing_places_every_token_once(spark, texts):
    got = packing.pack_documents(texts, RANKS, capacity=128).collect()
    library = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    for n, text in enumerate(TEXTS):
        if n == 5:
            continue
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r for r in got if r["doc_id"] == n), key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(len(pieces)))
        assert all(r["length"] == 128 for r in pieces[1:]) and len(pieces) == -(-len(ids) // 128)
        at = 0
        for r in pieces:
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    _gapless(got, 128)
    assert sum(r["doc_id"] == 5 for r in got) == 2 and sum(r["doc_id"] is None for r in got) == 1


def _gapless(rows, capacity):
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(end <= capacity for end in ends.values())
    return len(ends)


def test_plan_is_close_to_the_least_number_of_sequences():
    random.seed(1)
    lengths = [min(1024, int(random.lognormvariate(5.8, 0.9)) + 1) for _ in range(20000)]
    histogram = {n: lengths.count(n) for n in set(lengths)}
    rows, seen = [], {}
    runs = sorted(packing.plan_runs(histogram))
    for n, count in histogram.items():
        own = [r for r in runs if r.length == n]
        for run, after in zip(own, [*(r.rank for r in own[1:]), count]):
            rows += [{"sequence_id": run.sequence + k, "offset": run.offset, "length": n}
                     for k in range(after - run.rank)]
    assert len(rows) == len(lengths)
    assert _gapless(rows, 1024) <= -(-sum(lengths) // 1024) * 1.005 + 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(empty, RANKS).count() == 0
    assert token_counts.count_tokens(empty, WORDS).count() == 0
    assert byte_bpe.token_digests(byte_bpe.encode_documents(empty, RANKS), RANKS).count() == 0
