"""Groups of spelling variants among the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. The alphabet is dealt into groups of letters, and a word's vector
says how many letters of each group it has. One edit adds at most one letter to
a group and takes at most one from a group, so near words have vectors within a
surplus and a deficit of one. The words are arranged in a trie by the counts of
successive groups; a depth-first search spends that budget on its way down, and
the words at the leaves it reaches are compared letter by letter.

The top levels of the trie deal the words over the cluster: each word lives
under one key and visits the keys within budget. Keys with many words are split
into parts that all their visitors go to.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from dailyvitals.llm.components import stored
from dailyvitals.llm.vocabulary import small_batches

LEAST_LETTERS = 5
LEAST_USES = 3
# A word's most frequent near word is its form if it occurs so many times as often.
FORM_FACTOR = 2

# Letters A-Z and U+00C0-U+00FF in UTF-8, upper-case ASCII already lowered.
RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
# Letter groups in the order of the trie's levels, each with frequent and rare
# letters of European languages. All other letters are dealt over them in turn.
LETTER_GROUPS = ("ek", "nv", "aj", "oz", "iy", "tx", "rq", "hw", "sp", "ub", "lg", "dc", "mf")
LEVELS = len(LETTER_GROUPS)

# Distinct words counted in a task before they are passed on.
COUNTED_WORDS = 500_000
# Words at home under one key and part.
HOME_WORDS = 16_384
PAIRS_AT_ONCE = 1 << 19
# Letters compared at once from either end; longer matches are compared whole.
COMPARED = 64

NEAR = "word string, n_near long, form string, form_n long"


def word_counts(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """`word` and `n`, how often it occurs: runs of letters, A-Z as lower case."""
    texts = documents.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counted = texts.mapInArrow(_counted_words, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in small_batches(batches):
        for text in batch.column("text").to_pylist():
            counts.update(RUN.findall(text.encode().lower()))
        if len(counts) > COUNTED_WORDS:
            yield rows()
            counts.clear()
    yield rows()


def _letter_levels() -> np.ndarray:
    """The trie level of every letter, by its Latin-1 byte."""
    levels = np.arange(256) % LEVELS
    for level, letters in enumerate(LETTER_GROUPS):
        levels[list(letters.encode("latin-1"))] = level
    return levels


LETTER_LEVELS = _letter_levels()


class Words:
    """Words as Latin-1 bytes with their letter-group counts and both ends."""

    def __init__(self, words: list[bytes]):
        self.words = words
        self.lengths = np.array([len(word) for word in words], np.int64)
        letters = LETTER_LEVELS[np.frombuffer(b"".join(words), np.uint8)]
        cells = np.repeat(np.arange(len(words)), self.lengths) * LEVELS + letters
        self.vectors = np.bincount(cells, minlength=len(words) * LEVELS).reshape(-1, LEVELS)
        self.front = _padded(words)
        self.back = _padded([word[::-1] for word in words])

    def __len__(self) -> int:
        return len(self.words)

    def take(self, order: np.ndarray) -> Words:
        return Words([self.words[n] for n in order.tolist()])


def _padded(words: list[bytes]) -> np.ndarray:
    """The first letters of each word as a row, zeros after its end."""
    return np.array(words, f"S{COMPARED}").view(np.uint8).reshape(-1, COMPARED)


def _one_edit(a: bytes, b: bytes) -> bool:
    """Whether two different words are one edit apart."""
    shorter = min(len(a), len(b))
    front = next((n for n in range(shorter) if a[n] != b[n]), shorter)
    rest = max(len(a), len(b)) - front - 1
    return abs(len(a) - len(b)) <= 1 and a != b and a[len(a) - rest :] == b[len(b) - rest :]


class LetterTrie:
    """Words arranged by the counts of successive letter groups."""

    def __init__(self, words: Words, uses: np.ndarray):
        order = np.lexsort(words.vectors.T[::-1])
        self.words = words.take(order)
        self.uses = uses[order]
        # Place of each word by falling use, ties in code-point order.
        by_use = sorted(range(len(order)), key=lambda n: (-self.uses[n], self.words.words[n]))
        self.place = np.empty(len(order), np.int64)
        self.place[by_use] = np.arange(len(order))
        self.by_use = np.array(by_use)

    def near(self, queries: Words) -> tuple[np.ndarray, np.ndarray]:
        """How many near words each query has here, and the most used of them
        (any number if none)."""
        found = np.zeros(len(queries), np.int64)
        best = np.full(len(queries), len(self.words))
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def verify() -> None:
            query, word = (np.concatenate(side) for side in zip(*held))
            near = self._one_edit_pairs(queries, query, word)
            np.add.at(found, query[near], 1)
            np.minimum.at(best, query[near], self.place[word[near]])
            held.clear()

        budget = np.ones(len(queries), np.int64)
        for first, last, rows in self._leaves(0, 0, len(self.words), queries.vectors, np.arange(len(queries)), budget, budget):
            step = max(1, PAIRS_AT_ONCE // (last - first))
            for at in range(0, len(rows), step):
                part = rows[at : at + step]
                held.append((np.repeat(part, last - first), np.tile(np.arange(first, last), len(part))))
                size += len(held[-1][0])
                if size >= PAIRS_AT_ONCE:
                    verify()
                    size = 0
        if held:
            verify()
        return found, self.by_use[np.minimum(best, len(self.words) - 1)]

    def _leaves(
        self, level: int, first: int, last: int, wanted: np.ndarray, rows: np.ndarray, surplus: np.ndarray, deficit: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Leaves (words `first` to `last`) that the queries `rows` reach, with
        the letters that these words may still have too many or too few."""
        if last - first == 1:
            # A branch with one word is followed to its end at once.
            more = self.words.vectors[first, level:] - wanted[rows, level:]
            fits = (np.maximum(more, 0).sum(axis=1) <= surplus) & (np.maximum(-more, 0).sum(axis=1) <= deficit)
            if fits.any():
                yield first, last, rows[fits]
            return
        if level == LEVELS:
            yield first, last, rows
            return
        counts = self.words.vectors[first:last, level]
        starts = [first, *(first + 1 + np.flatnonzero(counts[1:] != counts[:-1])).tolist(), last]
        asked = wanted[rows, level]
        for start, end in zip(starts, starts[1:]):
            more = self.words.vectors[start, level] - asked
            fits = np.flatnonzero((more <= surplus) & (-more <= deficit))
            if len(fits):
                more = more[fits]
                yield from self._leaves(
                    level + 1, start, end, wanted, rows[fits], surplus[fits] - (more > 0), deficit[fits] - (more < 0)
                )

    def _one_edit_pairs(self, queries: Words, query: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Which of the given pairs are exactly one edit apart."""
        # One edit leaves the first or the last letter as it is, unless the
        # shorter word has a single letter or none.
        same_end = (
            (queries.front[query, 0] == self.words.front[word, 0])
            | (queries.back[query, 0] == self.words.back[word, 0])
            | (np.minimum(queries.lengths[query], self.words.lengths[word]) < 2)
        )
        at = np.flatnonzero(same_end)
        query, word = query[at], word[at]
        width = min(COMPARED, int(max(queries.lengths[query].max(initial=1), self.words.lengths[word].max(initial=1))))

        def shared(side: str) -> np.ndarray:
            differ = getattr(queries, side)[query, :width] != getattr(self.words, side)[word, :width]
            return np.where(differ.any(axis=1), differ.argmax(axis=1), COMPARED)

        front, back = shared("front"), shared("back")
        longest = np.maximum(queries.lengths[query], self.words.lengths[word])
        near = (front + back >= longest - 1) & (front < COMPARED) & (back < COMPARED)
        for n in np.flatnonzero(((front == COMPARED) | (back == COMPARED)) & (longest > COMPARED)).tolist():
            near[n] = _one_edit(queries.words[query[n]], self.words.words[word[n]])
        return at[near]


def _steps(levels: int) -> np.ndarray:
    """All changes of the first `levels` counts within the budget."""
    unit = np.eye(levels + 1, levels, dtype=np.int64)
    changes = unit[:, None] - unit[None]
    return np.unique(changes.reshape(-1, levels), axis=0)


def _keyed_words(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """Every word once at home and once per key that it visits."""
    steps = _steps(levels)
    shifts = np.arange(levels) * (63 // levels)
    # Larger counts share keys with smaller ones; the trie tells them apart.
    mask = (1 << (63 // levels)) - 1
    for batch in small_batches(batches, 2048):
        words = [word.encode("latin-1") for word in batch.column("word").to_pylist()]
        counts = Words(words).vectors[:, :levels]
        visited = counts[:, None] + steps[None]
        row, step = np.nonzero((visited >= 0).all(axis=2))
        keys = ((visited[row, step] & mask) << shifts).sum(axis=1)
        home = ((counts & mask) << shifts).sum(axis=1)
        everyone = np.concatenate([np.arange(len(words)), row])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([home, keys])),
                pa.array(words, pa.binary()).take(pa.array(everyone)),
                batch.column("n").take(pa.array(everyone)),
                pa.array(np.arange(len(everyone)) < len(words)),
            ],
            ["key", "word", "n", "home"],
        )


def _near_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of the visitors of each key and part. Rows come sorted, those
    at home first, so only the homes of one part are kept."""
    group, homes, uses, trie = None, [], [], None
    for batch in batches:
        keys, parts = batch.column("key").to_numpy(), batch.column("part").to_numpy()
        home = batch.column("home").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(parts) != 0) | (np.diff(home) != 0)) + 1
        bounds = [0, *cuts.tolist(), len(keys)] if len(keys) else []
        for start, end in zip(bounds, bounds[1:]):
            if group != (keys[start], parts[start]):
                group, homes, uses, trie = (keys[start], parts[start]), [], [], None
            words = batch.column("word").slice(start, end - start).to_pylist()
            if home[start]:
                homes += words
                uses += batch.column("n").slice(start, end - start).to_pylist()
            elif homes:
                trie = trie or LetterTrie(Words(homes), np.array(uses, np.int64))
                found, best = trie.near(Words(words))
                some = np.flatnonzero(found).tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([words[n].decode("latin-1") for n in some], pa.string()),
                        pa.array(found[some]),
                        pa.array([trie.words.words[n].decode("latin-1") for n in best[some]], pa.string()),
                        pa.array(trie.uses[best[some]]),
                    ],
                    ["word", "n_near", "form", "form_n"],
                )


def near_words(words: DataFrame, home_words: int = HOME_WORDS) -> DataFrame:
    """For each of the distinct `word`s (with uses `n`) that has near ones:
    their number `n_near`, and the most used as `form` with its `form_n`."""
    # Each level parts the words about threefold.
    levels = min(max(2, math.ceil(math.log(max(words.count() / home_words, 1), 3)) + 1), LEVELS)
    keyed = words.mapInArrow(
        lambda batches: _keyed_words(batches, levels), "key long, word binary, n long, home boolean"
    )
    crowded = (
        keyed.where("home").groupBy("key").count().where(F.col("count") > home_words)
        .select("key", F.ceil(F.col("count") / home_words).cast("int").alias("parts"))
    )
    split = keyed.join(crowded, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    visits = F.sequence(F.lit(0), F.col("parts") - 1)
    found = (
        split.withColumn("part", F.explode(F.when(F.col("home"), F.array(own)).otherwise(visits)))
        .select("key", "part", "word", "n", "home")
        .repartition("key", "part")
        .sortWithinPartitions("key", "part", F.desc("home"))
        .mapInArrow(_near_rows, NEAR)
    )
    best = F.min(F.struct((-F.col("form_n")).alias("falling"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.falling")).alias("form_n")
    )


def roots(forms: DataFrame) -> DataFrame:
    """`word` and `root`, the last word that following `form` from it leads
    to. Each round doubles the steps taken."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = reached.join(further, "root", "left")
        after = stored(
            step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "word-roots",
        )
        reached = after.drop("moved")
        if after.where("moved").isEmpty():
            return reached


def spelling_variants(
    documents: DataFrame,
    least_letters: int = LEAST_LETTERS,
    least_uses: int = LEAST_USES,
    form_factor: float = FORM_FACTOR,
    text_column: str = "text",
) -> DataFrame:
    """The words of a corpus with at least `least_letters` letters and
    `least_uses` occurrences, each with its more usual spelling.

    Returns `word`, `n`, `n_near` (words one edit away), `form`, the most used
    of these if it occurs at least `form_factor` times as often (else null)
    with its `form_n`, and `root`, where following the forms ends. Of equally
    used near words the first in code-point order counts. Words are runs of
    letters A-Z (as lower case) and U+00C0 to U+00FF, of any length. Null
    texts have no words, repeated rows count again, other columns are ignored.
    """
    counted = word_counts(documents, text_column)
    words = stored(
        counted.where((F.length("word") >= least_letters) & (F.col("n") >= least_uses)), "corpus-words"
    )
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("form_n") >= form_factor * F.col("n")
    judged = stored(
        near.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("form")).alias("form"),
            F.when(is_form, F.col("form_n")).alias("form_n"),
        ),
        "near-words",
    )
    led = judged.join(roots(judged.where("form is not null")), "word", "left")
    return led.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
