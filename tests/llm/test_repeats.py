from __future__ import annotations

import random

from gridlock.llm.repeats import remove_repeated_passages


def brute(rows, window):
    words = {i: (t or "").encode().split() for i, t in rows}
    least = {}
    for i, w in words.items():
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            least[key] = min(i, least.get(key, i))
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if least[tuple(w[k : k + window])] < i:
                gone.update(range(k, k + window))
        out[i] = (b" ".join(x for k, x in enumerate(w) if k not in gone).decode(), len(w), len(gone))
    return out


def corpus():
    """Random texts made up for the test, with shared passages, copies and odd rows."""
    rnd = random.Random(5)
    vocabulary = [f"w{k}é" for k in range(400)]
    say = lambda n: rnd.choices(vocabulary, k=n)
    shared = [say(rnd.randint(8, 40)) for _ in range(6)]
    rows = []
    for i in range(120):
        words = say(rnd.randint(0, 60))
        for passage in rnd.sample(shared, rnd.randint(0, 2)):
            at = rnd.randint(0, len(words))
            words[at:at] = passage
        rows.append((i * 3, rnd.choice([" ", "\n", " \t "]).join(words)))
    rows += [(1000, rows[5][1]), (1001, rows[5][1]), (1002, None), (1003, ""), (1004, "  \n "), (1005, "a " * 3000), (1006, "a " * 2000), (-4, rows[7][1])]
    return rows


def test_equals_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, removed string, part int").repartition(5)
    got = {r.id: (r.kept_text, r.n_words, r.n_removed) for r in remove_repeated_passages(docs, window=8).collect()}
    assert got == brute(rows, 8)


def test_intervals_are_maximal_and_add_up(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h"), (2, "x a b c d e y f g h z"), (3, "d e f g h")], "doc_id long, text string")
    got = {r.id: [tuple(s) for s in r.removed] for r in remove_repeated_passages(docs, window=3).collect()}
    assert got == {1: [], 2: [(1, 5), (7, 3)], 3: [(0, 5)]}


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a b c d"), (1, "a b c d"), (1, "a b c d"), (2, "a b c d")], schema)
    got = sorted((r.id is not None, r.id or 0, r.n_removed) for r in remove_repeated_passages(docs, window=3).collect())
    assert got == [(False, 0, 0), (True, 1, 0), (True, 1, 0), (True, 2, 4)]
    assert remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
