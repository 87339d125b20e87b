"""Plans for corpora with few distinct lengths."""

import numpy as np

from dailyvitals.llm import packing


def test_gaps_take_several_pieces():
    runs = packing.plan_runs({600: 1000, 140: 3000}, 1024)
    assert max(run.sequence for run in runs) < 1000


def test_frequent_lengths_are_tried():
    counts = packing.np.zeros(1025, int)
    counts[300:700] = 1
    counts[[401, 322, 301]] = 500
    assert (401, 322, 301) in packing._full_patterns(counts, 1024)


def test_never_more_sequences_than_best_fit():
    lengths = np.random.default_rng(0).choice(np.arange(1, 1025), 200, False)
    for seed in range(5):
        counts = np.random.default_rng(seed).integers(1, 500, 200)
        histogram = dict(zip(lengths.tolist(), counts.tolist()))
        by_length = np.bincount(lengths, counts, 1025).astype(int)
        alone = sum(times for _, times in packing._best_fit(by_length, 1024))
        starts = {}
        runs = sorted(packing.plan_runs(histogram))
        for run, following in zip(runs, runs[1:] + [None]):
            until = following.rank if following and following.length == run.length else histogram[run.length]
            for at in range(run.sequence, run.sequence + until - run.rank):
                starts.setdefault(at, []).append((run.offset, run.length))
        assert len(starts) <= alone
        for pieces in starts.values():
            ends = np.cumsum([length for _, length in sorted(pieces)])
            assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 1024
