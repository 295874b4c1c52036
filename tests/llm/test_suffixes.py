from __future__ import annotations

import random

import pyarrow as pa

from gridlock.llm import suffixes
from gridlock.llm import textblocks as tb


def brute(rows, least):
    words = {i: (t or "").split() for i, t in rows}
    earliest = {}
    for i in sorted(words):
        for k in range(len(words[i]) - least + 1):
            earliest.setdefault(tuple(words[i][k : k + least]), i)
    out = {}
    for i, w in words.items():
        covered = {p for k in range(len(w) - least + 1) if earliest[tuple(w[k : k + least])] < i for p in range(k, k + least)}
        out[i] = (len(w), len(covered), sorted(covered))
    return out


def corpus():
    """Random texts made up for the test, with passages that many of them share, and odd rows."""
    rnd = random.Random(8)
    say = lambda n: rnd.choices([f"w{k}" for k in range(900)], k=n)
    shared = [say(n) for n in (20, 20, 25, 33, 70, 140)]
    rows = []
    for i in range(150):
        words = say(rnd.randint(0, 80))
        for passage in rnd.sample(shared, rnd.randint(0, 2)):
            at = rnd.randint(0, len(words))
            words[at:at] = passage
        rows.append((i * 2 % 151 * 3, " ".join(words)))
    return rows + [(900, rows[4][1]), (901, None), (902, ""), (903, "b " * 500), (904, "b " * 400)]


def test_equals_brute_force(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in corpus()], "doc_id long, text string, df int").repartition(4)
    got = {r.id: (r.n_words, r.n_repeated, [p for s in r.repeated for p in range(s.start, s.stop)]) for r in suffixes.repeated_spans(docs, least=20).collect()}
    assert got == brute(corpus(), 20)


def found_in(spark, rows, least):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    return {r.id: (r.n_words, r.n_repeated, [p for s in r.repeated for p in range(s.start, s.stop)]) for r in suffixes.repeated_spans(docs, least=least).collect()}


def leading_run():
    """Eight words whose hash is so small that they represent nearly every window around them."""
    runs = [" ".join(f"r{k}x{i}" for i in range(suffixes.GRAM)) for k in range(5000)]
    return runs[int(tb.windows_of(tb.words_of(pa.array(runs)), suffixes.GRAM)[0].argmin())].split()


def test_passages_around_a_very_common_run(spark):
    """Pairs of documents share a passage, thousands of others and the first document only the run in its middle."""
    run = leading_run()
    text = lambda tag: " ".join([f"{tag}a{k}" for k in range(6)] + run + [f"{tag}b{k}" for k in range(6)])
    rows = [(i, text(f"alone{i}")) for i in range(4500)] + [(5000 + i, text(f"pair{i % 20}")) for i in range(40)]
    got = found_in(spark, rows, 20)
    assert got == brute(rows, 20)
    assert sum(n for _, n, _ in got.values()) == 20 * 20


def test_passages_among_many_closer_texts(spark):
    """Two documents share a passage, and many others agree with one of them further to one side, but in too few words."""
    run, rows = leading_run(), [(0, " ".join(leading_run()))]
    for g in range(5):
        say = lambda tag, n: [f"{tag}g{g}n{k}" for k in range(n)]
        left, right = say("before", 6), say("after", 6)
        texts = [say("p", 5) + say("u", 3) + left + run + right + say("v", 3) + say("q", 5), say("x", 8) + left + run + right + say("y", 8)]
        texts += [say(f"c{k}", 9) + run + right + say("v", 3) + say(f"d{k}", 3) for k in range(60)]
        texts += [say(f"e{k}", 3) + say("u", 3) + left + run + say(f"f{k}", 9) for k in range(60)]
        rows += [(1000 * g + k + 1, " ".join(t)) for k, t in enumerate(texts)]
    got = found_in(spark, rows, 20)
    assert got == brute(rows, 20)
    assert sum(n for _, n, _ in got.values()) == 5 * 20


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a " * 60), (1, "a " * 60), (1, "a " * 60), (2, "a " * 60)], schema)
    assert {r.id: r.n_repeated for r in suffixes.repeated_spans(docs).collect()} == {None: 0, 1: 0, 2: 60}
    assert suffixes.repeated_spans(spark.createDataFrame([], schema)).count() == 0


def test_a_window_may_span_batches():
    rows = [(1, 0, 5), (2, 3, 5), (2, 4, 5), (3, 1, 5), (3, 2, 6), (3, 9, 6), (4, 7, 6)]
    for size in (1, 2, 3, 7):
        batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[a : a + size])], names=["id", "start", "window"]) for a in range(0, len(rows), size)]
        got = [tuple(r.values()) for b in suffixes._later(iter(batches)) for r in b.to_pylist()]
        assert got == [(2, 3), (2, 4), (3, 1), (4, 7)]
