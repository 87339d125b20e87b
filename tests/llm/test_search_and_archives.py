"""Vector search against brute force; archives as an exact round trip."""

import hashlib

import numpy as np
import pytest

from dailyvitals.llm import vector_search, web_archive


def brute_force(rows, asked, count):
    usable = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    found = {}
    for q in asked:
        if q in usable:
            scores = [(-(usable[q] * v).sum(), i) for i, v in usable.items() if i != q]
            found[q] = [i for _, i in sorted(scores)[:count]]
    return found


def search(spark, rows, asked, count):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest_vectors(frame, frame.where(frame.vec_id.isin(asked)), count).collect()
    return {q: [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] for q in {r["query_id"] for r in got}}


@pytest.mark.parametrize("block", [16384, 700])
def test_recall(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 30)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 48)) * rng.uniform(0.5, 1.5, (3000, 1))
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    asked = list(range(0, 3000, 50))
    got, want = search(spark, rows, asked, 20), brute_force(rows, asked, 20)
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in asked]) >= 0.9


def test_recall_with_norms_of_any_size(spark):
    """One vector five times as long as the others, and a few far shorter or longer."""
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4000, 48))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[7] *= 5
    vectors[8], vectors[9] = vectors[8] * 1e-30, vectors[9] * 1e30
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    asked = [7, 8, 9, *range(0, 4000, 100)]
    got, want = search(spark, rows, asked, 20), brute_force(rows, asked, 20)
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in asked]) >= 0.95


def test_repeated_ids_and_other_columns(spark):
    rows = [(1, [1.0, 0.0], 9, "a"), (1, [1.0, 0.0], 8, "b"), (2, [3.0, 0.0], 7, "c"), (3, [1.0, 1.0, 1.0], 6, "d"), (4, [0.0, 1.0], 5, "e")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id long, block string")
    got = vector_search.nearest_vectors(frame, frame.where("vec_id in (1, 3)"), 5).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 3.0), (1, 2, 4, 0.0)]
    huge = spark.createDataFrame([(1, [1e300, 1e300]), (2, [1e300, 0.0]), (3, [5e-324, 0.0])], "vec_id long, embedding array<double>")
    assert vector_search.nearest_vectors(huge, huge, 5).count() == 6


def test_few_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [0.0, 0.0]), (5, None), (6, [nan, 1.0]),
            (7, [inf, 1.0]), (8, [None, 1.0]), (9, [-2.0, 3.0]), (None, [1.0, 1.0])]
    assert search(spark, rows, [1, 4, 5, 6, 7, 8, 9], 3) == {1: [2, 3, 9], 9: [1, 2, 3]}
    assert search(spark, rows[3:5], [4, 5], 3) == {}


def test_archive_round_trip(spark, scratch, monkeypatch):
    big, other = "<p>é</p>" * 200, "<b>x</b>" * 300
    rows = [(1, "http://a/1", big), (2, "http://a/\r\n2", big), (3, None, big), (4, "u", "small"), (5, "u", "small"),
            (6, "u", None), (7, "u", ""), (8, "u", other), (3, None, big), (None, "u", big), (9, "u", "a\r\n\r\nWARC/1.1\r\n" * 90000)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")
    folder = f"file://{scratch}"
    index = web_archive.write_archives(pages, folder)
    want = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        refers = 3 if html == big and page_id != 3 else None
        want.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if refers else "response", refers))
    got = [tuple(r) for r in web_archive.read_archives(index, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    entry = index.where("page_id = 8").first()
    assert other.encode() in web_archive.read_page(entry, folder) and index.count() == len(rows)
    assert web_archive.read_archives(web_archive.write_archives(pages.limit(0), folder), folder).count() == 0
