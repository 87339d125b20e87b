"""Recurring lines, reply threads and the pipeline on small made-up texts."""

import random
import time
from collections import defaultdict

import corpus_pipeline
from dailyvitals.llm import line_templates, threads

PASSAGE = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))


def _shortened(spark, rows):
    """`doc_id` to text after recurring lines are gone."""
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(frame).collect()}


def test_recurring_lines(spark):
    notice = "Page {} of our site was last changed by the team and may be used by anyone named {} for free today"
    rows = [
        (1, f"own one two\n{PASSAGE}\nlast", "x"),
        (2, f"own three\n{PASSAGE}", "x"),
        (2, f"own three\n{PASSAGE}", None),
        (3, notice.format(17, "Ada") + "\nclean line that is only here, with enough words to be long", "x"),
        *((n, notice.format(9123 + n, "Grace") + "\n\n" + "e" * n, "x") for n in range(40, 60)),
        (5, PASSAGE, "x"), (6, None, "x"), (7, "", "x"), (None, PASSAGE, "x"),
        *((n, "All rights reserved.\nmine " + "z" * n, "x") for n in range(10, 16)),
        *((n, "Only in four.\nOf.", "x") for n in range(20, 24)),
        (30, "y " * 100000 + "\n" + PASSAGE, "x"),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string, line string")
    got = line_templates.drop_recurring_lines(frame)
    assert got.schema == frame.schema
    texts = sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=str)
    want = []
    for doc_id, text, _ in rows:
        if doc_id in (2, 5, 30):
            text = "\n".join(line for line in text.split("\n") if line != PASSAGE)
        elif doc_id and doc_id > 40:
            text = "\n" + "e" * doc_id
        elif doc_id and 10 < doc_id < 16:
            text = text.split("\n")[1]
        want.append((doc_id, text))
    assert texts == sorted(want, key=str)
    assert line_templates.drop_recurring_lines(frame.limit(0)).count() == 0


def test_facts_that_differ_in_a_number_or_a_name_stay(spark):
    """Made-up facts, each in its own document."""
    facts = [
        "Take 20 mg of the drug twice a day", "Take 500 mg of the drug twice a day",
        *(f"The population of the town was {n}00 in 19{n}" for n in (12, 31, 50)),
        *(f"The chemical symbol of the element {name} in every table" for name in ("gold is Au", "iron is Fe", "lead is Pb")),
    ]
    facts += [f"The river Avon{'abcdefghijklmnop'[n]} is {n + 20} miles long from its source to the sea" for n in range(15)]
    rows = list(enumerate(facts))
    assert _shortened(spark, rows) == dict(rows)


def test_rows_of_numbers_stay(spark):
    rows = [
        (n, f"{n} 45.{n} {n * 7}\n| {n} | - | {n + 3} |\n" + " ".join(["0"] * 12 + [str(n)]) + f"\nPage {n} of our report")
        for n in range(1, 31)
    ]
    assert _shortened(spark, rows) == {n: text if n == 1 else text.rsplit("\n", 1)[0] for n, text in rows}


def test_variable_words_and_short_lines(spark):
    names = ["Ada", "Grace", "Alan", "Edsger", "Barbara", "Donald"]
    notice = "This page is kept by {} and all of the members, please write to {} if you find a mistake in it"
    words = PASSAGE.split()
    rows = [
        (n, "\n".join([
            f"Posted by {names[n % 6]} in News",
            notice.format(names[n % 6], names[-n % 6]),
            "版权所有未经许可不得转载" if n < 4 else "",
            *([" ".join(words[at : at + 8]) for at in range(0, 60, 8)] if n < 5 else []),
            f"{names[n % 6]} wrote this {'x' * n}",
        ]))
        for n in range(30)
    ]
    assert _shortened(spark, rows) == {
        n: text if n == 0 else ("\n" if n > 3 else "") + text.split("\n")[-1] for n, text in rows
    }


def test_altered_passages(spark):
    words = PASSAGE.split()
    altered = " ".join([*words[:30], "changed", *words[31:]])
    other = " ".join([*words[:30], *(f"other{w}" for w in words[30:])])
    rows = [(1, PASSAGE), (2, f"a\n{altered}"), (3, other)]
    # The word that differs is variable, so the second passage is a copy.
    assert _shortened(spark, rows) == {1: PASSAGE, 2: "a", 3: other}


def _plain_dropped(rows):
    """Recurring lines by the same rules, in plain Python on whole tokens."""
    lines = [(doc, n, line.split()) for doc, text in rows for n, line in enumerate(text.split("\n")) if len(line.split()) > 2]
    wild = [(doc, n, t, tuple("*" if any(map(str.isdigit, w)) else w for w in t)) for doc, n, t in lines]
    dropped = set()
    for key, least in ((lambda x: tuple(x[2]), lambda docs, key, own: max(2, 15 / len(key))), (None, None)):
        if key is None:
            leaves = defaultdict(set)
            for doc, _, _, masked in wild:
                if 2 * sum(w != "*" for w in masked) >= len(masked):
                    leaves[len(masked), masked[:2]].add((doc, masked))

            def key(x):
                masked = x[3]
                leaf = leaves[len(masked), masked[:2]]
                if 2 * sum(w != "*" for w in masked) < len(masked):
                    return None
                fixed = [w != "*" and sum(m[at] == w for _, m in leaf) >= 10 for at, w in enumerate(masked)]
                enough = sum(fixed) >= 0.75 * sum(w != "*" for w in masked)
                return tuple(w if f else "*" for w, f in zip(masked, fixed)) if enough else None

            def least(docs, key, own):
                return 20 if own > 0.5 * docs else 10
        groups = defaultdict(list)
        for x in wild:
            if (k := key(x)) is not None:
                groups[k].append(x)
        for k, members in groups.items():
            docs = {x[0] for x in members}
            # One line speaks for each document; here no document has two of a template.
            if len(docs) >= least(len(docs), k, len({tuple(x[2]) for x in members})):
                dropped |= {x[:2] for x in members if x[0] > min(docs)}
    return dropped


def test_recurring_lines_equal_a_plain_version(spark):
    random.seed(7)
    forms = ["the {} page of {} was read", "see {} for more on {}", "a {} b {} c {} d", "{} {} 7 8", "not the same as {} at all"]
    values = ["12", "3", "x9", "red", "blue", "green", *(f"w{chr(97 + n)}" for n in range(20))]
    rows = []
    for doc in range(150):
        text = [form.format(*random.choices(values, weights=[9, 9, 9, 9, 5, 5] + [1] * 20, k=3))
                for form in random.sample(forms, 3)]
        rows.append((doc, "\n".join(text)))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r["doc_id"], n) for r in line_templates.recurring_lines(frame).collect() for n in r["dropped"]}
    want = _plain_dropped(rows)
    assert got == want and 50 < len(want) < 400


def test_threads(spark):
    rows = [
        (1, 0, "user", "How do I bake bread?\nI have flour."),
        (1, 1, "assistant", "Mix and wait.\n\nOn Monday, someone wrote:\n> How do I bake bread?\n> I have flour."),
        (1, 2, "user", "> > how do I  bake bread?\n> Mix and wait.\nHow long?"),
        (1, 3, "user", "Two loaves\n>> Mix and wait.\n> a line nobody wrote"),
        (2, 0, "user", "Forwarded:\n> How long?"),
        (2, 1, "user", None), (None, 1, "user", "> How long?\nno id"), (3, None, "user", "no turn"),
        (3, 1, None, "> > >"), (2, 0, "user", "Forwarded:\n> How long?"),
    ]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, depth int")
    got = sorted((tuple(r) for r in threads.link_quotes(frame).collect()), key=str)
    want = [
        (1, 0, 0, 1, 0, None, None, "user", rows[0][3]),
        (1, 0, 1, 1, 1, 1, 0, "assistant", "Mix and wait."),
        (1, 0, 2, 1, 2, 1, 1, "user", "How long?"),
        (1, 0, 2, 1, 3, 1, 1, "user", "Two loaves"),
        *[(1, 0, 3, 2, 0, 1, 2, "user", "Forwarded:")] * 2,
        (2, 1, 0, 2, 1, None, None, "user", None),
        (None, 1, 0, None, 1, None, None, "user", "no id"),
        (3, None, 0, 3, None, None, None, "user", "no turn"),
        (3, 1, 0, 3, 1, None, None, None, ""),
    ]
    assert got == sorted(want, key=str)
    assert threads.link_quotes(frame.limit(0)).count() == 0


def test_altered_quotes(spark):
    """Made-up mail: wrapped, shortened and signed passages."""
    sign = "This message is meant only for the person it was sent to, and nobody else"
    rows = [
        (1, 0, f"Lunch on Friday?\n{sign}"),
        (1, 1, f"The meeting moves to the large room on the second floor\nBring the plans\nAnd coffee\n{sign}"),
        (1, 2, f"> Bring the plans\n> And coffee\n> {sign}\n>> Lunch on Friday?\nI will"),
        (1, 3, "> The meeting moves to the large\n> room on the second floor Bring\n> the plans And coffee This message is meant only for\n"
               "> the person it was sent to, and nobody else\n>> Lunch on Friday?\nWhen?"),
        (1, 4, "> The meeting moves to the large room on the [...]\n> And coffee\n>> Lunch on Friday?\nTea too"),
        *((n, 0, f"Report {n}\n{sign}") for n in range(2, 14)),
        (14, 0, f"> Report 9\n> {sign}\nRead it"),
    ]
    frame = spark.createDataFrame([(c, t, "user", text) for c, t, text in rows], "conv_id long, turn long, role string, text string")
    got = {(r["conv_id"], r["turn"]): (r["reply_to_conv_id"], r["reply_to_turn"]) for r in threads.link_quotes(frame).collect()}
    assert {k: v for k, v in got.items() if v != (None, None)} == {
        (1, 2): (1, 1), (1, 3): (1, 1), (1, 4): (1, 1), (14, 0): (9, 0)
    }


def _plain_answer(message, texts):
    """The answered message by the same rules, all messages compared. Texts are
    lists of own lines and of lines quoted at the first level."""
    own, quoted = texts[message]
    votes = defaultdict(float)
    passages = [((line,), 1) for line in dict.fromkeys(quoted)] + [(("whole", *quoted), len(set(quoted)))]
    for passage, lines in passages if quoted else []:
        writers = sorted(m for m, (said, _) in texts.items() if said and (passage == ("whole", *said) or len(passage) == 1 and passage[0] in said))
        here = [m for m in writers if m[0] == message[0] and m < message]
        found = here[-1:] or [m for m in writers[:1] if m < message]
        if found:
            votes[found[0]] += lines * 1_000_000 // len(writers)
    return max(votes, key=lambda m: (votes[m], m[0] == message[0], m), default=(None, None))


def test_answers_equal_a_plain_search(spark):
    """Made-up chat in which many messages say the same lines."""
    random.seed(9)
    common = ["thanks", "best wishes", "see below"]
    texts = {}
    for conv in range(12):
        for turn in range(12):
            own = random.sample([f"idea {random.randint(0, 60)}", *common], random.randint(0, 3))
            earlier = [m for m in texts if m[0] == conv or random.random() < 0.1]
            quoted = list(texts[random.choice(earlier)][0]) if earlier else []
            if random.random() < 0.4:
                quoted = quoted[:1]
            texts[conv, turn] = own, quoted
    rows = [(*m, "user", "\n".join([*(f"> {line}" for line in quoted), *own])) for m, (own, quoted) in texts.items()]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r["conv_id"], r["turn"]): (r["reply_to_conv_id"], r["reply_to_turn"]) for r in threads.link_quotes(frame).collect()}
    assert got == {m: _plain_answer(m, texts) for m in texts}


def test_the_nearest_of_equal_messages_is_answered(spark):
    rows = [(1, n, "user", "Sounds good") for n in range(20)] + [(1, 20, "user", "> Sounds good\nThen let us go")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert threads.link_quotes(frame).where("turn = 20").first()["reply_to_turn"] == 19


def test_very_long_messages(spark):
    rows = [
        (1, 0, "user", "a" + " " * 1_000_000 + "b"), (1, 1, "user", ">" * 20_000 + " deep"), (1, 2, "user", " >" * 20_000),
        (1, 3, "user", "> a b\n" + "\n" * 200_000 + "yes" + "\t " * 200_000),
        (1, 4, "user", "on " + " " * 300_000 + "wrote"),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    started = time.monotonic()
    got = {r["turn"]: r for r in threads.link_quotes(frame).collect()}
    assert time.monotonic() - started < 60
    assert got[3]["reply_to_turn"] == 0 and got[3]["text"] == "yes"
    assert got[1]["text"] == got[2]["text"] == ""


def test_nothing_is_left_of_a_copy(spark, small):
    extra = "One more line that only the copy has"
    text = f"{PASSAGE}\n{PASSAGE[::-1]}"
    rows = [(1, text), (2, f"{text}\n{extra}"), (3, f"{PASSAGE}\n" + "own words here " * 20), (4, extra[:20]), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.line_dedup(spark, docs, small).collect()}
    assert got == {1: text, 2: "", 3: "own words here " * 20, 4: extra[:20], 5: None}


def test_pipeline(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, small)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert result.dtypes == docs.dtypes
            docs = corpus_pipeline.stored(result, "test-stage")
    assert 0 < docs.count() < 200
    assert result.select("doc_id").distinct().count() == docs.count()
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, small).count() == 0
