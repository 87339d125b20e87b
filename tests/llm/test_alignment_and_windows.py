"""Token alignment and online window packing against plain versions."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from dailyvitals.llm import token_alignment, window_packing
from dailyvitals.llm.vocabulary import vocabulary_path

RANKS = vocabulary_path("byte_bpe_50k.tiktoken")
PIECES = vocabulary_path("piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, task int, n_a int, block string"

# Made-up texts: nulls, blanks, characters without a piece, special strings.
TEXTS = [
    None, "", " ", "a", "The theory of everything, unabridged.", "The theory", "x▁y", "日本 é ﬁ 🎉\n\n\tend",
    "<|endoftext|><s>", "Thunderstorms " * 40, "a" * 333, "\x00\x01 İstanbul ſtraße",
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(n, text, 7, None, "x") for n, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "The theory", 1, 1, None)], SCHEMA).repartition(3)


def _tokens(text):
    """Per side, the id, first and last byte of every token, by the libraries."""
    library = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    whole = (" " + text).encode()
    a, b, at = [], [], 0
    for n in library.encode(" " + text, add_special_tokens=False).ids:
        size = len(token_alignment._byte_vocabulary(RANKS).tokens[n])
        a.append((n, at, at + size))
        at += size
    at = 0
    for n in model.encode(text):
        piece = model.id_to_piece(n)
        token = bytes.fromhex(piece[3:5]) if model.is_byte(n) else piece.replace("▁", " ").encode()
        if whole[at : at + len(token)] != token:
            return [], []
        b.append((n, at, at + len(token)))
        at += len(token)
    return (a, b) if at == len(whole) else ([], [])


def test_alignment_equals_all_pairs(texts):
    want, held = [], []
    for row in texts.collect():
        a, b = _tokens(row["text"]) if row["text"] else ([], [])
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [
            "|".join(",".join(str(t[0]) for t in side if start < t[2] <= end) for side in (a, b))
            for start, end in zip([0, *ends], ends)
        ]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        held.append(links)
        want.append([row["doc_id"], len(a), len(b), len(groups), len(links), digest])
    counts = Counter(pair for links in held for pair in set(links))
    highest = defaultdict(int)
    for (a, _), count in counts.items():
        highest[a] = max(highest[a], count)
    for row, links in zip(want, held):
        row[5:5] = [sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links)]
    got = [list(row) for row in token_alignment.align_tokens(texts, RANKS, PIECES).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert max(row[3] for row in want) > 20 and any(row[4] > row[3] for row in want)


def test_blocks_of_any_size_give_the_same_counts(texts):
    results = [
        sorted(map(str, token_alignment.align_tokens(texts, RANKS, PIECES, block_links=size).collect()))
        for size in (1, 40, 1 << 20)
    ]
    assert results[0] == results[1] == results[2]


def _checked_windows(pieces, capacity):
    """Windows have no gaps and are full or a power of two long."""
    ends = defaultdict(int)
    for piece in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert piece["offset"] == ends[piece["sequence_id"]]
        ends[piece["sequence_id"]] += piece["length"]
    assert all(end == capacity or end < capacity and end.bit_count() == 1 for end in ends.values())
    return len(ends)


@pytest.mark.parametrize("capacity", [64, 2048])
def test_windows_hold_every_token_once(texts, capacity):
    got = window_packing.pack_windows(texts, RANKS, capacity=capacity, open_windows=3).collect()
    library = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    for n, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted((r for r in got if r["doc_id"] == n), key=lambda r: r["start"])
        assert sum(r["length"] for r in pieces) == len(ids) * (2 if n == 4 else 1)
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
        for r in pieces:
            part = ids[r["start"] : r["start"] + r["length"]]
            assert r["length"] == len(part) and r["ids_crc32"] == zlib.crc32(part.tobytes())
    assert sum(r["doc_id"] is None for r in got) >= 1
    _checked_windows(got, capacity)


def test_few_documents_are_cut():
    random.seed(4)
    packer = window_packing.WindowPacker(2048)
    lengths = [int(random.lognormvariate(6.3, 0.9)) + 1 for _ in range(10_000)]
    for n, length in enumerate(lengths):
        packer.add(window_packing.Piece(n, 0, np.zeros(length, "<u4"), length))
        assert packer.n_open == packer.levels.sum() <= 1024
    packer.finish()
    assert sum(len(p.ids) for window in packer.closed for p in window) == sum(lengths)
    pieces = Counter(p.doc_id for window in packer.closed for p in window)
    assert sum(pieces[n] > -(-length // 2048) for n, length in enumerate(lengths)) < 150


def test_level_keeps_the_sum_of_squares_smallest():
    random.seed(5)
    packer = window_packing.WindowPacker(16)
    for n in range(300):
        length = random.randint(1, 16)
        levels = packer.levels.copy()

        def squares(level):
            after = levels.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 16
            return int((after**2).sum())

        choices = [h for h in range(17 - length) if h == 0 or levels[h]]
        assert squares(packer._best_level(length)) == min(map(squares, choices))
        packer.add(window_packing.Piece(n, 0, np.zeros(length, "<u4"), length))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert window_packing.pack_windows(empty, RANKS).count() == 0
    assert token_alignment.align_tokens(empty, RANKS, PIECES).count() == 0
