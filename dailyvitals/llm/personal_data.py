"""Personal data in texts: patterns for addresses and numbers with a fixed
form, and a sequence model for secrets and identifiers that have none."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from dailyvitals.llm.sequence_labels import LABELS, Chain, find_words, fit_chain, labelled_examples
from dailyvitals.llm.vocabulary import small_batches

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, *LABELS[1:])

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits either matches from its start or not at all, so runs are
# taken whole; that keeps the time linear in long ones.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_AROUND = "\"'`.,;:!?()[]{}#*$%&|<>="

Span = tuple[int, int]


def _emails(text: str) -> Iterator[Span]:
    """Each address ends at the first @ that a domain follows; its local part
    is all that may stand before that @."""
    low = 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at - len(text[low:at]) + len(text[low:at].rstrip(_LOCAL_PART))
        if domain and start < at:
            yield start, domain.end()
            low = domain.end()
        else:
            low = at + 1
        at = text.find("@", low)


def _is_card(digits: str) -> bool:
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d // 10 + d % 10 for d in doubled)) % 10 == 0


def _is_address(numbers: str) -> bool:
    parts = [part.lstrip("0") for part in numbers.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def base_spans(text: str) -> list[list[Span]]:
    """Spans of each of BASE_KINDS in order, in code points, end exclusive."""
    def digits(found: str) -> str:
        return re.sub("[^0-9]", "", found)

    return [
        list(_emails(text)),
        [m.span() for m in _IP.finditer(text) if _is_address(m[0])],
        [m.span() for m in _CARD.finditer(text) if _is_card(digits(m[0]))],
        [m.span() for m in _PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15],
    ]


@lru_cache(maxsize=1)
def trained_chain() -> Chain:
    """The sequence model, fitted to the labelled lines of this package."""
    return fit_chain(*labelled_examples())


def all_spans(texts: list[str], chain: Chain) -> list[list[list[Span]]]:
    """Spans of each of KINDS, per text. The model reads all texts at once; it
    adds spans, without punctuation around them, where no base span is."""
    found = [base_spans(text) + [[] for _ in LABELS[1:]] for text in texts]
    joined = "\n".join(texts)
    first = np.cumsum([0, *(len(text) + 1 for text in texts)])
    words = find_words(joined)
    labels = chain.label(words)
    for at in np.flatnonzero(labels):
        start, end = int(words.start[at]), int(words.end[at])
        # An assignment without spaces: the value is what counts.
        named = re.match(r"\w+[=:](?=.)", joined[start:end])
        start += named.end() if named else 0
        end = start + len(joined[start:end].rstrip(_AROUND))
        start = end - len(joined[start:end].lstrip(_AROUND))
        number = int(np.searchsorted(first, start, "right")) - 1
        start, end = start - int(first[number]), end - int(first[number])
        own = found[number]
        taken = (span for spans in own[: len(BASE_KINDS)] for span in spans)
        if start < end and all(end <= a or b <= start for a, b in taken):
            own[len(BASE_KINDS) + labels[at] - 1].append((start, end))
    return found


def find_personal_data(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """`doc_id`, the number of spans of each base kind, `base_sha256` over the
    base spans and `spans`, all spans as `kind:start:end`, by kind and start.

    A null or empty text has no spans. Every input row gives one row; other
    columns are ignored. No row is shuffled.
    """
    chain = trained_chain()
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    return texts.mapInArrow(
        lambda batches: _span_rows(batches, chain),
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string",
    )


def _listed(kinds: tuple[str, ...], spans: list[list[Span]]) -> list[str]:
    return [f"{kind}:{start}:{end}" for kind, own in zip(kinds, spans) for start, end in own]


def _span_rows(batches: Iterator[pa.RecordBatch], chain: Chain) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        counts, digests, listed = [], [], []
        for spans in all_spans(batch.column("text").to_pylist(), chain):
            counts.append([len(own) for own in spans[: len(BASE_KINDS)]])
            fixed = ",".join(_listed(BASE_KINDS, spans))
            digests.append(hashlib.sha256(fixed.encode()).hexdigest())
            listed.append(",".join(_listed(KINDS, spans)))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                *(pa.array(own, pa.int64()) for own in zip(*counts)),
                pa.array(digests),
                pa.array(listed),
            ],
            ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"],
        )


def redact(text: str, spans: list[list[Span]]) -> str:
    """The text with each span of personal data replaced by its kind in angle
    brackets; overlapping spans become one, named by the first."""
    parts, at = [], 0
    for start, end, kind in sorted((a, b, kind) for kind, own in zip(KINDS, spans) for a, b in own):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_documents(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """`documents` with personal data in the text replaced; all rows and other
    columns stay as they were, null texts null."""
    chain = trained_chain()
    schema = documents.schema
    return documents.mapInArrow(lambda batches: _redacted_rows(batches, chain, text_column), schema)


def _redacted_rows(
    batches: Iterator[pa.RecordBatch], chain: Chain, text_column: str
) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        at = batch.schema.get_field_index(text_column)
        texts = batch.column(at).to_pylist()
        found = all_spans([text or "" for text in texts], chain)
        texts = [text and redact(text, spans) for text, spans in zip(texts, found)]
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))


def personal_data_in_documents(spark, root: str) -> DataFrame:
    """Personal data found in every document."""
    return find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
