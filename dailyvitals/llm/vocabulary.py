"""Public tokenizer vocabularies, loaded once per Python worker."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken

BYTE_BPE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# White space as the tokenizers' patterns take it; Python's own class has four
# control characters more.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The encoder's pattern fails on white space of about a million characters.
LONG_SPACE = 100_000
_LONG_SPACE = re.compile(f"[{WHITE_SPACE}]{{{LONG_SPACE},}}")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def byte_encoder(
    ranks_path: str, specials: tuple[tuple[str, int], ...] = (), pattern: str = BYTE_BPE_PATTERN
) -> tiktoken.Encoding:
    """Byte-level BPE encoder of a rank file, with optional special tokens."""
    with open(ranks_path, "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    return tiktoken.Encoding(
        os.path.basename(ranks_path),
        pat_str=pattern,
        mergeable_ranks=ranks,
        special_tokens=dict(specials),
    )


def encode_text(text: str, ranks_path: str, specials: tuple[tuple[str, int], ...] = ()) -> list[int]:
    """Token ids of a whole text; the strings of `specials` in it are their
    tokens. A very long run of white space is encoded by itself, as the split
    pattern has it: up to the last character if a word follows."""
    encoder = byte_encoder(ranks_path, specials)

    def encode(part: str) -> list[int]:
        return encoder.encode(part, allowed_special="all") if specials else encoder.encode_ordinary(part)

    if len(text) < LONG_SPACE:
        return encode(text)
    names = tuple(name for name, _ in specials)
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        word_follows = run.end() < len(text) and not text.startswith(names, run.end())
        end = run.end() - word_follows
        ids += encode(text[at : run.start()])
        ids += byte_encoder(ranks_path, pattern="(?s).+").encode_ordinary(text[run.start() : end])
        at = end
    return ids + encode(text[at:])


def small_batches(
    batches: Iterator[pa.RecordBatch], rows: int = 256
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows`, which bounds the Python
    objects alive at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
