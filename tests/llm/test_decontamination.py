from __future__ import annotations

import hashlib
import random
import re

import pytest

from gridlock.llm import decontamination, queries

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[bytes]:
    letters = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    return WORD.findall((text or "").encode().translate(letters))


def brute(docs, items, window=10):
    """Every window of every item against every place of every document."""
    out = []
    for id, text in docs:
        own, hit, names = words(text), set(), set()
        for name, item in items:
            item = words(item)
            size = min(window, len(item))
            for a in range(len(item) - size + 1 if item else 0):
                for b in range(len(own) - size + 1):
                    if own[b : b + size] == item[a : a + size]:
                        hit |= set(range(b, b + size))
                        names |= {str(name)} if name is not None else set()
        kept = [w for i, w in enumerate(own) if i not in hit]
        out.append((id, len(own), len(hit), sorted(names), kept))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables():
    """Invented texts that hold passages of invented items, whole, cut, in other letters and side by side."""
    rnd = random.Random(8)
    vocabulary = ["Alpha", "beta", "é漢", "x1", "Delta", "e", "o"]
    some = lambda n: [rnd.choice(vocabulary) for _ in range(n)]
    items = [(k, ", ".join(some(rnd.choice([3, 9, 10, 14, 30])))) for k in range(12)]
    items += [(3, " ".join(some(12))), (None, " ".join(some(11))), (50, None), (51, ""), (52, "?!"), (items[0]), (2, "Delta"), (53, items[5][1])]
    docs = [(None, items[4][1]), (1, None), (2, ""), (3, " .,\n"), (4, "x"), (4, "x")]
    for i in range(5, 60):
        parts = [" ".join(some(rnd.randint(0, 40)))]
        for _ in range(rnd.randint(0, 3)):
            leak = (rnd.choice(items)[1] or "").upper().split(", ")
            parts += ["-".join(leak[rnd.randint(0, 1) :]), " ".join(some(rnd.randint(0, 5)))]
        docs.append((i, "... ".join(parts) + "!"))
    return docs, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_leaks_equal_a_search_for_each_window(spark, tables, block_bytes):
    docs, items = tables
    left = spark.createDataFrame([(*d, "z") for d in docs], "doc_id long, text string, items string").repartition(5)
    right = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.remove_test_items(left, right, block_bytes=block_bytes).collect()
    assert sorted([(r.id, r.n_words, r.n_hit, r["items"], words(r.kept_text)) for r in found], key=str) == brute(docs, items)
    clean = {r.id: r.kept_text for r in found if not r.n_hit}
    assert clean and all(clean[i] == (t or "") for i, t in docs if i in clean)


def test_empty_tables_and_a_stored_corpus(spark, tables, tmp_path):
    docs, items = tables
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame(docs, "doc_id long, text string")
    no_items = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.remove_test_items(none, no_items).count() == 0
    assert {r.n_hit for r in decontamination.remove_test_items(some, no_items).collect()} == {0}
    some.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = sorted(queries.benchmark_leaks(spark, str(tmp_path)).collect(), key=str)
    digest = lambda names: hashlib.sha256(",".join(names).encode()).hexdigest()
    expected = [(i, n, hit, len(names), digest(names), hit > 0) for i, n, hit, names, _ in brute(docs, items)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
