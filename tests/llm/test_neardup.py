from __future__ import annotations

import random

from gridlock.llm import neardup


def brute(rows):
    sets = {}
    for i, t in rows:
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                label[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def corpus():
    """Random texts made up for the test: edited copies near the threshold, copies, shared openings and odd rows."""
    rnd = random.Random(3)
    say = lambda n: [f"v{rnd.randrange(5000)}" for _ in range(n)]
    opening = say(40)
    rows = []
    for family in range(12):
        base = say(rnd.randint(60, 300))
        for _ in range(rnd.randint(1, 25)):
            words = list(base)
            for _ in range(rnd.randint(0, len(base) // 40)):
                words[rnd.randrange(len(words))] = say(1)[0]
            rows.append((len(rows) * 7 % 1009, " ".join(words)))
    rows += [(2000 + k, " ".join(opening + say(60))) for k in range(30)]
    rows += [(3000, None), (3001, ""), (3002, " \n"), (3003, "One two"), (3004, "one\ttwo "), (3005, "two one"), (3006, rows[0][1].upper()), (3007, "a b " * 4000)]
    return rows


def check(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, keys string, rep int").repartition(6)
    got = {r.id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicate_groups(docs).collect()}
    assert got == brute(rows)


def test_equals_brute_force(spark):
    check(spark, corpus())


def test_chunks_of_large_groups_all_meet(spark, monkeypatch):
    monkeypatch.setattr(neardup, "LIST_CHUNK", 4)
    monkeypatch.setattr(neardup, "SHINGLES_PER_CHUNK", 600)
    check(spark, corpus())


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (2, "A b c")], schema)
    got = sorted((r.id or 0, r.component_id, r.kept) for r in neardup.near_duplicate_groups(docs).collect())
    assert got == [(0, None, True), (2, 2, True), (4, 2, False), (4, 2, False)]
    assert neardup.near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0


def test_matches_needed_follow_the_similarity():
    assert [neardup.least_matches(p) for p in (100, 85, 80, 0)] == [48, 30, 26, 1]
