"""Personal data: base patterns against plain regular expressions, the model on
lines it has not seen. All addresses, numbers and keys are made up."""

import hashlib
import random
import re

import numpy as np

from dailyvitals.llm import personal_data, sequence_labels

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        own = []
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == 0 or kind == 1 and all(int(n) <= 255 for n in match[0].split("."))
                    or kind == 2 and 16 <= len(digits) <= 19 and luhn(digits)
                    or kind == 3 and 8 <= len(digits) <= 15):
                own.append(match.span())
        found.append(own)
    return found


def test_base_spans_equal_plain_patterns():
    random.seed(8)
    for _ in range(30000):
        signs = random.choice(["a@.-1 é", "12.+( )-", "a@@b..c%", "0123456789 -", "+1 ().-23"])
        text = "".join(random.choices(signs, k=random.randint(0, 30)))
        assert personal_data.base_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 150_000, "1." * 150_000, "+1" + " " * 300_000):
        personal_data.base_spans(text)


def test_model_on_unseen_lines():
    lines = [
        "an then token = \"{secret|71c0de9a8b7f6e5d4c3b2a190817263544f5e6d7}\" of the end",
        "password: {secret|Zx81mQ7ppLw2} was set by her",
        "ACCOUNT {identifier|NL00ABNA0417164300} of his",
        "his number {identifier|321-54-9876} is there",
        "version 7.4 of 2023-11-30 costs 45 or (555) 555-0199, she said",
        "Über allen Gipfeln ist Ruh, in allen Wipfeln",
    ]
    words, labels = sequence_labels.labelled_examples("\n".join(lines))
    assert (personal_data.trained_chain().label(words) == labels).all()


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(3)
    size = len(sequence_labels.LABELS)
    chain = sequence_labels.Chain(*(rng.normal(size=(sequence_labels.SHAPES, size)) for _ in range(3)), rng.normal(size=(size, size)))
    words = sequence_labels.find_words("a b1 C.\n\nd\n e-5 f f f=7\nZ @ 12345")
    got = chain.label(words)
    scores = sequence_labels._emissions(words, chain.here, chain.before, chain.after)
    for line in set(words.line):
        at = np.flatnonzero(words.line == line)
        paths = np.array(np.meshgrid(*[range(size)] * len(at))).reshape(len(at), -1).T
        value = [sum(scores[w, k] for w, k in zip(at, p)) + sum(chain.moves[a, b] for a, b in zip(p, p[1:])) for p in paths]
        assert (paths[int(np.argmax(value))] == got[at]).all()


def test_documents(spark):
    text = "é me@mail.example.com, 10.0.0.300 or 10.0.0.7\n4000001234567899 +1 (555) 555-0100"
    rows = [(1, text, 9), (1, None, 9), (None, "", None), (2, "plain words " * 50000, 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = personal_data.find_personal_data(frame).collect()
    want = [f"{k}:{a}:{b}" for k, own in zip(personal_data.BASE_KINDS, plain_spans(text)) for a, b in own]
    assert got[0]["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
    assert got[0]["spans"].split(",") == want and [r["spans"] for r in got[1:]] == ["", "", ""]
    redacted = personal_data.redact_documents(frame)
    assert redacted.schema == frame.schema
    texts = [r["text"] for r in redacted.collect()]
    assert texts[0].startswith("é <EMAIL>, 10.0.0.300 or <IP>\n") and "@" not in texts[0]
    assert texts[1:] == [row[1] for row in rows[1:]]
    assert personal_data.find_personal_data(frame.limit(0)).count() == 0
