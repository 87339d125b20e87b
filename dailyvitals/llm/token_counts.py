"""Exact token counts at every prefix of a text, by dynamic programming.

Byte-pair encoding of a prefix ends in exactly one token whose left
neighbour it is compatible with: the two encode, taken together, to
themselves. So the encoding of each prefix is that of a shorter prefix plus
one token, and one pass over a word finds the count at every prefix. Counts
add up over words, because no token spans two of them. A truncation point or
a token budget is then a lookup, with no text encoded again.
"""

from __future__ import annotations

import json
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from dailyvitals.llm.vocabulary import WHITE_SPACE, small_batches, vocabulary_path

TOKEN_LIMIT = 2048
# Words and token pairs remembered per Python worker; beyond that the oldest
# go, which costs time only.
REMEMBERED = 400_000
TAIL = 4

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class PrefixCounter:
    """Token counts of a lower-casing BPE vocabulary with word ends, as its
    tokenizer file gives them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        # Per token: the tokens it may follow, as far as they are known.
        self.lefts: dict[str, dict[str, bool]] = {token: {} for token in model["vocab"]}
        self.n_pairs = 0
        # Length of the longest token that ends in these TAIL characters; a
        # tail not listed ends shorter tokens only.
        self.reach: dict[str, int] = {}
        self.ended_reach: dict[str, int] = {}
        for token in self.lefts:
            plain = token.removesuffix(self.end)
            reach = self.reach if plain == token else self.ended_reach
            reach[plain[-TAIL:]] = max(reach.get(plain[-TAIL:], 0), len(plain))
        specials = [re.escape(token["content"]) for token in spec["added_tokens"]]
        self.specials = re.compile("|".join(specials)) if specials else None
        self.byte_chars = _byte_characters()
        self.words = regex.compile(WORD_PATTERN)
        self.latin_words = re.compile(_latin_pattern())
        self.totals: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Tokens of a whole text; special strings in it count one each."""
        if self.specials is None or "<|" not in text:
            return self._count_plain(text)
        parts = self.specials.split(text)
        return len(parts) - 1 + sum(map(self._count_plain, parts))

    def _count_plain(self, text: str) -> int:
        return sum(map(self._total, self.split(text)))

    def split(self, text: str) -> list[str]:
        """Normalised words of a text without special strings."""
        if _BEYOND_LATIN.search(text) is None:
            return self.latin_words.findall(text.lower())
        text = "".join(map(str.lower, unicodedata.normalize("NFC", text)))
        return self.words.findall(text)

    def _total(self, word: str) -> int:
        total = self.totals.get(word)
        if total is None:
            total = self.older.get(word)
            if total is None:
                symbols = self._symbols(word)
                total = self._last_step(symbols, *self._prefix_table(symbols))
            if len(self.totals) >= REMEMBERED:
                self.older, self.totals = self.totals, {}
            self.totals[word] = total
        return total

    def prefix_counts(self, text: str) -> tuple[list[int], list[int]]:
        """Ends of all prefixes that add a character to a word, and the exact
        token count of the text cut there. Between two ends the count stays.
        Positions are those of the normalised text."""
        text = re.sub(f"[{WHITE_SPACE}]", " ", "".join(map(str.lower, unicodedata.normalize("NFC", text))))
        ends, counts, before = [], [], 0
        for match in self.words.finditer(text):
            word = match[0]
            symbols = self._symbols(word)
            last, so_far = self._prefix_table(symbols)
            size, total = 0, 0
            for offset, char in enumerate(word, 1):
                size += len(char.encode())
                total = self._last_step(symbols[:size], last, so_far)
                ends.append(match.start() + offset)
                counts.append(before + total)
            before += total
        return ends, counts

    def _symbols(self, word: str) -> str:
        return "".join(map(self.byte_chars.__getitem__, word.encode()))

    def _prefix_table(self, symbols: str) -> tuple[list[str], list[int]]:
        """For each prefix that goes on: its last token and its token count."""
        last, counts = [""], [0]
        lefts, reach = self.lefts, self.reach
        for end in range(1, len(symbols)):
            start = end - reach.get(symbols[end - TAIL : end], TAIL) if end > TAIL else 0
            for start in range(start if start > 0 else 0, end):
                known = lefts.get(symbols[start:end])
                if known is not None:
                    left = last[start]
                    fits = known.get(left)
                    if fits is None:
                        fits = self._learn(left, symbols[start:end])
                    if fits:
                        last.append(symbols[start:end])
                        counts.append(counts[start] + 1)
                        break
        return last, counts

    def _last_step(self, symbols: str, last: list[str], counts: list[int]) -> int:
        """Count of a whole word, whose last token carries the word end."""
        size = len(symbols)
        start = size - self.ended_reach.get(symbols[-TAIL:], TAIL)
        for start in range(max(0, start), size):
            token = symbols[start:] + self.end
            known = self.lefts.get(token)
            if known is not None:
                fits = known.get(last[start])
                if self._learn(last[start], token) if fits is None else fits:
                    return counts[start] + 1
        raise ValueError(f"no tokens for {symbols!r}")

    def _learn(self, left: str, right: str) -> bool:
        """Whether the two tokens side by side encode to themselves."""
        if self.n_pairs >= REMEMBERED:
            self._forget_pairs()
        self.n_pairs += 1
        fits = self.lefts[right][left] = not left or self._merge(left + right) == [left, right]
        return fits

    def _forget_pairs(self) -> None:
        """Start the memory of token pairs afresh, per right-hand token."""
        self.n_pairs = 0
        for known in self.lefts.values():
            known.clear()

    def _merge(self, symbols: str) -> list[str]:
        """Byte-pair merges of a short string, lowest rank first."""
        ended = symbols.endswith(self.end)
        parts = list(symbols.removesuffix(self.end))
        if ended:
            parts[-1] += self.end
        unknown = len(self.ranks)
        while len(parts) > 1:
            ranks = [self.ranks.get(pair, unknown) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == unknown:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


def tokens_within(ends: list[int], counts: list[int], characters: int) -> int:
    """Token count of the text cut after `characters`, from its prefix table."""
    at = bisect_right(ends, characters)
    return counts[at - 1] if at else 0


def _byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies use per byte:
    itself where it is visible, else the next one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(hidden)) for byte in range(256)]


# Up to here normal form C changes no character and the split pattern can be
# written with plain ranges, which the standard library matches faster.
_BEYOND_LATIN = re.compile("[^\\x00-\\u024f]")


def _latin_pattern() -> str:
    """WORD_PATTERN with its letter, number and space classes as character ranges.
    The dot that lower-casing U+0130 leaves behind is a mark, not a letter."""
    pattern = WORD_PATTERN.replace(r"\s", WHITE_SPACE)
    for name in ("L", "N"):
        members = regex.compile(rf"\p{{{name}}}")
        found = "".join(f"\\u{code:04x}" for code in range(0x250) if members.match(chr(code)))
        pattern = pattern.replace(rf"\p{{{name}}}", found)
    return pattern


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def count_tokens(
    documents: DataFrame,
    vocabulary: str,
    limit: int = TOKEN_LIMIT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """`doc_id`, `n_bytes`, `n_tokens` and `over_limit` of every text.

    A null text counts as empty: no bytes, no tokens. Every input row gives
    one row; other columns are ignored. No row is shuffled.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    counted = texts.withColumn("n_bytes", F.octet_length("text").cast("long")).mapInArrow(
        lambda batches: _count_rows(batches, vocabulary), "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def prefix_tables(
    documents: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """`doc_id`, `ends` and `counts`: the exact token count at every prefix of
    every text, to answer truncation and budget questions by lookup. Texts
    with special strings count those as ordinary text here."""
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    return texts.mapInArrow(
        lambda batches: _table_rows(batches, vocabulary),
        "doc_id long, ends array<int>, counts array<int>",
    )


def _count_rows(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    count = prefix_counter(vocabulary).count
    for batch in small_batches(batches):
        totals = [count(text) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64())],
            ["doc_id", "n_bytes", "n_tokens"],
        )


def _table_rows(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    counter = prefix_counter(vocabulary)
    for batch in small_batches(batches, 16):
        tables = [counter.prefix_counts(text) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([ends for ends, _ in tables], pa.list_(pa.int32())),
                pa.array([counts for _, counts in tables], pa.list_(pa.int32())),
            ],
            ["doc_id", "ends", "counts"],
        )


def document_token_counts(spark, root: str) -> DataFrame:
    """Token count of every document against the model's context limit."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return count_tokens(documents, vocabulary_path("word_bpe_49k.json"))
