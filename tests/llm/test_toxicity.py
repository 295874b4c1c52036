from __future__ import annotations

import random

from gridlock.llm import toxicity


def corpus(seed, first, n=600):
    """Made-up texts; toxic ones hold one or two sentences with words from a small list."""
    rnd = random.Random(seed)
    plain = [f"wo{k}rd" for k in range(800)]
    bad = ["grumble", "snarlish", "snarlent", "mudhead"]
    rows = []
    for i in range(first, first + n):
        sentences = [rnd.choices(plain, k=rnd.randint(3, 12)) for _ in range(rnd.randint(1, 40))]
        toxic = int(rnd.random() < 0.2)
        for s in rnd.sample(sentences, min(len(sentences), 2)) if toxic else []:
            s.insert(rnd.randint(0, len(s)), rnd.choice(bad))
            s.insert(rnd.randint(0, len(s)), rnd.choice(bad))
        rows.append((i, ". ".join(" ".join(s) for s in sentences) + ".", toxic))
    return rows


def test_held_out_accuracy_and_located_sentences(spark):
    rows = corpus(1, 0)
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = toxicity.fit(docs.select("doc_id", "text"), docs.selectExpr("doc_id", "label as toxic"))
    new = corpus(2, 10_000)
    odd = [(-1, None, 0), (-2, "", 0), (-3, " .\n. ", 0), (-4, "wo1rd. " * 20_000, 0), (None, "Mudhead SNARLISH grumble!", 1)]
    scored = toxicity.score(spark.createDataFrame(new + odd, "doc_id long, text string, id int"), weights).collect()
    truth = {i: (t, y) for i, t, y in new + odd}
    assert len(scored) == len(truth)
    assert sum(r.predicted == truth[r.id][1] for r in scored) / len(scored) > 0.97
    for r in scored:
        assert 0 <= r.score <= 1
        for s in r.offending if truth[r.id][1] else []:
            sentence = truth[r.id][0].encode()[s.start : s.end].decode().lower()
            assert any(w in sentence for w in ("grumble", "snarl", "mudhead")) and "." not in sentence


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    weights = toxicity.fit(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    assert [(r.score, r.predicted) for r in toxicity.score(docs, weights).collect()] == [(0.0, 0)]
    assert toxicity.score(docs.limit(0), weights).count() == 0
