"""Spelling variants against a comparison of all words with all others."""

import random
import re
from collections import Counter

import pytest

from dailyvitals.llm import spelling

SCHEMA = "doc_id long, text string, word string, n long, home boolean"


def _distance_is_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:n] + long[n + 1 :] == short for n in range(len(long)))


def _plain(texts, letters, uses):
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), text or "") for text in texts]
    counts = Counter(w for text in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", text))
    words = {w: n for w, n in counts.items() if len(w) >= letters and n >= uses}
    near = {w: [v for v in words if _distance_is_one(w, v)] for w in words}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 2 * words[w] else None
    rows = []
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, n, len(near[w]), words.get(forms[w])))
    return sorted(rows)


def _made_up_texts():
    """Random words with misspellings, accents, anagrams and very long runs."""
    random.seed(8)
    stems = ["".join(random.choices("etanoiéÀ", k=random.randint(1, 9))) for _ in range(60)]
    stems += ["x" * 70 + "yz", "x" * 70 + "z", "y" + "x" * 70 + "z", "Theatre", "theater", "theatres"]
    texts = [None, "", "  12 ?!", "e" * 1_000_000 + " " + "e" * 999_999]
    texts.append("colouurs " * 3 + "colours " * 6 + "colors " * 12 + "COLOR " * 24)
    for _ in range(600):
        words = random.choices(stems, weights=[1 / (n + 1) for n in range(len(stems))], k=30)
        for at in random.sample(range(30), 6):
            cut = random.randrange(len(words[at]))
            words[at] = words[at][:cut] + random.choice(["", "a", "é", "ß"]) + words[at][cut + random.randint(0, 1) :]
        texts.append(random.choice([" ", "-", "_"]).join(words))
    return texts


@pytest.fixture(scope="module")
def texts():
    return _made_up_texts()


@pytest.mark.parametrize("letters,uses", [(5, 3), (1, 1)])
def test_variants_equal_all_pairs(spark, texts, letters, uses):
    some = texts if letters > 1 else texts[4:60]
    frame = spark.createDataFrame([(n, text, "x", 1, None) for n, text in enumerate(some)], SCHEMA)
    got = spelling.spelling_variants(frame, least_letters=letters, least_uses=uses)
    rows = sorted(map(tuple, got.collect()))
    assert rows == _plain(some, letters, uses)
    assert len(rows) > 100
    assert letters == 1 or ("colouurs", "colours", "color", 3, 1, 6) in rows


@pytest.mark.parametrize("home_words", [3, 100_000])
def test_split_keys_find_the_same_words(spark, texts, home_words):
    counted = spelling.word_counts(spark.createDataFrame([(t,) for t in texts[4:]], "text string"))
    words = counted.where("length(word) > 2").cache()
    got = {row["word"]: row["n_near"] for row in spelling.near_words(words, home_words).collect()}
    every = [row["word"] for row in words.collect()]
    want = {w: sum(_distance_is_one(w, v) for v in every) for w in every}
    assert got == {w: n for w, n in want.items() if n}


def test_no_words(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert spelling.spelling_variants(empty).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")).count() == 0
