"""Quality rules and boosted trees: plain recounts and held-out accuracy."""

import random
import re

import numpy as np

from dailyvitals.llm import boosting, quality


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    repeated = sum(bool(re.search(r"[^\x20\x09-\x0D]", l)) and l in lines[:i] for i, l in enumerate(lines))
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)]


def test_statistics_against_a_plain_count():
    random.seed(4)
    texts = ["", " ", "\n\n", "é ü 日本 \x0b a\x85b", "a a a a"]
    texts += ["".join(random.choices(["a ", "b ", "c\n", "é# ", "\t", "a b c ", "\n"], k=30)) for _ in range(300)]
    for text in texts:
        assert quality.document_statistics(text)[0] == plain_statistics(text)


def test_trees_keep_their_trends():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 3))
    good = rows[:, 0] + 0.3 * np.sin(9 * rows[:, 0]) - rows[:, 1] + 0.2 * rng.random(3000) > 0
    trees = boosting.fit_trees(rows[:2000], good[:2000], np.array([1, -1, 0]))
    assert ((trees.score(rows[2000:]) > 0) == good[2000:]).mean() > 0.93
    for feature, sign in ((0, 1), (1, -1)):
        for row in rows[:50]:
            steps = np.repeat(row[None], 60, axis=0)
            steps[:, feature] = np.linspace(0, 1, 60)
            assert (sign * np.diff(trees.score(steps)) >= -1e-9).all()


def test_held_out_accuracy_and_filter(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    model = quality.fit_quality_model(documents, labels.where("doc_id % 2 = 0"))
    judged = quality.judge_documents(documents, model).join(labels.where("doc_id % 2 = 1"), "doc_id")
    rows = judged.where("not base_failed").select("kept", "quality").collect()
    assert np.mean([r["kept"] == (r["quality"] == 1) for r in rows]) > 0.98


def test_odd_rows(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, None, 7), (1, good, 7), (None, good, None), (2, "", 1), (3, good + " x" * 90000, 2)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score int")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = quality.fit_quality_model(frame, none)
    got = quality.judge_documents(frame, model).collect()
    assert [(r["doc_id"], r["kept"]) for r in got] == [(1, False), (1, True), (None, True), (2, False), (3, False)]
    kept = quality.keep_good_documents(frame, model)
    assert kept.schema == frame.schema and [tuple(r) for r in kept.collect()] == rows[1:3]
    assert quality.judge_documents(frame.limit(0), model).count() == 0
