"""A linear-chain conditional random field over word shapes, in numpy.

Words are runs of anything but ASCII white space, sequences are lines. A
word's shape is a number: which kinds of characters it has, how many digits,
how long it is. Features of the shapes of a word and of both neighbours weigh
in on its label; labels also depend on the one before. Lines of a batch are
decoded together by Viterbi's algorithm, one word position at a time.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np

from dailyvitals.llm.labelled_words import LABELLED_LINES

LABELS = ("other", "secret", "identifier")
STEPS = 400
RATE = 0.1
L2 = 2e-3

_KINDS = ("[a-z]", "[A-Z]", "[0-9]", "@", "[.]", "[-_]", "[+()]", "[\"'`]", "[=:]")
_LETTER, _CAPITAL, _DIGIT, _DASH, _QUOTE, _EQUALS = (1 << k for k in (0, 1, 2, 5, 7, 8))
_DIGIT_STEPS = np.array([1, 4, 8, 9, 10, 16])
_LENGTH_STEPS = np.array([4, 9, 16])
_DIGITS, _LENGTHS = len(_DIGIT_STEPS) + 1, len(_LENGTH_STEPS) + 1
SHAPES = 1024 * _DIGITS * _LENGTHS


def _character_kinds() -> np.ndarray:
    """Kind of each character below U+0080 as a bit; the rest are letters."""
    kinds = np.full(129, 1 << 9, np.int64)
    for bit, characters in enumerate(_KINDS):
        for code in range(128):
            if re.match(characters, chr(code)):
                kinds[code] = 1 << bit
    kinds[[9, 10, 11, 12, 13, 32]] = 0
    kinds[128] = _LETTER
    return kinds


_CHARACTER_KINDS = _character_kinds()


class Words(NamedTuple):
    """Words of one or more texts: first and last position (end exclusive),
    shape, and the number of the line each is on."""

    start: np.ndarray
    end: np.ndarray
    shape: np.ndarray
    line: np.ndarray


def find_words(text: str) -> Words:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds = _CHARACTER_KINDS[np.minimum(codes, 128)]
    edges = np.flatnonzero(np.diff(np.r_[False, kinds != 0, False]))
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return Words(*[np.empty(0, np.int64)] * 4)
    # White space adds no bits, so each word may run on to the next one.
    has = np.bitwise_or.reduceat(kinds, start)
    digits = np.add.reduceat((kinds == _DIGIT).astype(np.int64), start)
    shape = (has * _DIGITS + np.searchsorted(_DIGIT_STEPS, digits, "right")) * _LENGTHS
    shape += np.searchsorted(_LENGTH_STEPS, end - start, "right")
    return Words(start, end, shape, np.searchsorted(np.flatnonzero(codes == 10), start))


def _shape_features() -> np.ndarray:
    """Features of every shape: its parts and a few telling combinations."""
    shape = np.arange(SHAPES)
    has, digits, length = shape // _LENGTHS // _DIGITS, shape // _LENGTHS % _DIGITS, shape % _LENGTHS
    columns = [has >> bit & 1 for bit in range(10)]
    columns += [digits == step for step in range(_DIGITS)]
    columns += [length == step for step in range(_LENGTHS)]
    letters = (has & (_LETTER | _CAPITAL)) > 0
    mixed = letters & (has & _DIGIT > 0)
    plain = has & ~(_LETTER | _CAPITAL | _DIGIT | _QUOTE | 1 << 9) == 0
    columns += [mixed & plain & (length == step) for step in (1, 2, 3)]
    columns += [(has & _DASH > 0) & (digits == step) & ~letters for step in (2, 3)]
    columns += [has == _EQUALS, (has & _EQUALS > 0) & letters, (has & _QUOTE > 0) & mixed, digits == 0]
    return np.stack(columns, axis=1).astype(float)


class Chain(NamedTuple):
    """Scores of every shape for each label as the word itself, the one before
    and the one after, and of each label after another."""

    here: np.ndarray
    before: np.ndarray
    after: np.ndarray
    moves: np.ndarray

    def label(self, words: Words) -> np.ndarray:
        """The most likely labels of all words, line by line."""
        labels = np.zeros(len(words.start), np.int8)
        if not len(labels):
            return labels
        scores = _emissions(words, self.here, self.before, self.after)
        starts = np.flatnonzero(np.r_[True, np.diff(words.line) > 0])
        sizes = np.diff(np.r_[starts, len(labels)])
        # Longest lines first: those with a word at a position are then a prefix.
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
        best = scores[starts]
        came_from = np.zeros((len(labels), len(LABELS)), np.int8)
        final = np.empty(len(starts), np.int8)
        for position in range(1, int(sizes[0])):
            going = active[position]
            final[going : len(best)] = best[going:].argmax(axis=1)
            paths = best[:going, :, None] + self.moves
            at = starts[:going] + position
            came_from[at] = paths.argmax(axis=1)
            best = paths.max(axis=1) + scores[at]
        final[: len(best)] = best.argmax(axis=1)
        label = np.empty(0, np.int8)
        for position in range(int(sizes[0]) - 1, -1, -1):
            going = active[position]
            at = starts[:going] + position
            label = np.concatenate([label, final[len(label) : going]])
            labels[at] = label
            label = came_from[at, label]
        return labels


def _emissions(words: Words, here, before, after) -> np.ndarray:
    same_line = words.line[1:] == words.line[:-1]
    scores = here[words.shape]
    scores[1:] += before[words.shape[:-1]] * same_line[:, None]
    scores[:-1] += after[words.shape[1:]] * same_line[:, None]
    return scores


def labelled_examples(lines: str = LABELLED_LINES) -> tuple[Words, np.ndarray]:
    """Words of the marked-up lines and their labels."""
    text, spans = "", []
    for part in re.split(r"(\{\w+\|[^}]*\})", lines.strip()):
        if marked := re.fullmatch(r"\{(\w+)\|([^}]*)\}", part):
            spans.append((len(text), LABELS.index(marked[1])))
            part = marked[2]
        text += part
    words = find_words(text)
    labels = np.zeros(len(words.start), np.int8)
    for position, label in spans:
        labels[np.searchsorted(words.start, position, "right") - 1] = label
    return words, labels


def fit_chain(words: Words, labels: np.ndarray) -> Chain:
    """Maximum likelihood with a small penalty, by gradient steps with
    momentum scaling. The likelihood's gradient is the difference between the
    labels and their chances, which a forward and a backward pass give."""
    features = _shape_features()
    size, kinds = features.shape[1], len(LABELS)
    weights = np.zeros(3 * size * kinds + kinds * kinds)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    starts = np.r_[True, np.diff(words.line) > 0]
    same_line = ~starts[1:]
    truth = np.eye(kinds)[labels]
    moved = truth[:-1][same_line].T @ truth[1:][same_line]
    own = features[words.shape]
    previous = np.vstack([np.zeros(size), own[:-1] * same_line[:, None]])
    following = np.vstack([own[1:] * same_line[:, None], np.zeros(size)])
    inputs = np.hstack([own, previous, following])
    for step in range(1, STEPS + 1):
        emission, moves = weights[: -kinds * kinds].reshape(-1, kinds), weights[-kinds * kinds :].reshape(kinds, kinds)
        chances, move_chances = _chances(inputs @ emission, moves, starts)
        slope = np.concatenate([(inputs.T @ (chances - truth)).ravel(), (move_chances - moved).ravel()])
        slope = slope / len(labels) + L2 * weights / 10
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weights = weights - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    emission = weights[: -kinds * kinds].reshape(3, size, kinds)
    return Chain(*(features @ part for part in emission), weights[-kinds * kinds :].reshape(kinds, kinds))


def _chances(scores: np.ndarray, moves: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each label per word, and the expected moves between labels."""
    lift, step = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(moves)
    forward, backward = np.empty_like(lift), np.ones_like(lift)
    for at in range(len(lift)):
        forward[at] = lift[at] if starts[at] else (forward[at - 1] @ step) * lift[at]
        forward[at] /= forward[at].sum()
    for at in range(len(lift) - 2, -1, -1):
        if not starts[at + 1]:
            backward[at] = step @ (lift[at + 1] * backward[at + 1])
            backward[at] /= backward[at].sum()
    chances = forward * backward
    chances /= chances.sum(axis=1, keepdims=True)
    pairs = forward[:-1, :, None] * step * (lift[1:] * backward[1:])[:, None, :]
    pairs = pairs[~starts[1:]]
    return chances, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
