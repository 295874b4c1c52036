from __future__ import annotations

import numpy as np

import corpus_pipeline
from gridlock.llm import packing
from gridlock.llm.queries import tokenizer_file


def test_sequences_hold_all_tokens(spark, tokenizer_dir):
    """Made-up texts, with a repeated and a missing id."""
    rows = [(1, "one two three"), (1, "another text of the same id"), (None, "no id"), (2, None), (3, "long text " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    wanted = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)).collect()
    got = sorted((str(r.doc_id), r.start, np.frombuffer(r.ids, "<u2").tolist()) for r in packed)
    assert got == sorted((str(r.id), r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in wanted)
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(places, places[1:]))


def test_near_duplicates_link_from_four_fifths(spark):
    """Two texts share 90 of 110 word shingles (0.82), two others 88 of 112 (0.79)."""
    words = lambda tag, n: [f"{tag}{k}" for k in range(n)]
    rows = [(10 * p + k, " ".join(words(f"p{p}w", same) + words(f"p{p}k{k}v", 104 - same))) for p, same in ((1, 94), (2, 92)) for k in range(2)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [10, 20, 21]


def test_toxic_rows_go_whatever_their_id(spark, tmp_path):
    """Made-up texts; an invented word stands for an insult."""
    text = lambda i: f"a plain remark number {i} about roads. " + ("you are a grumblefoot. " if i % 3 == 0 else "it was a calm day. ")
    docs = spark.createDataFrame([(i, text(i), "x") for i in range(300)] + [(None, text(3), "x"), (None, text(4), "x"), (7, text(6), "x")], "doc_id long, text string, id string")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted([str(i) for i in range(300) if i % 3] + ["None"])


def test_cut_passages_keep_the_number_of_rows(spark):
    """Made-up words; two equal rows, a missing id, an emptied document and columns named like those of the operator."""
    passage = " ".join(f"w{k}" for k in range(60))
    rows = [(1, passage), (2, "new " + passage), (2, "new " + passage), (None, passage), (3, passage), (4, None)]
    docs = spark.createDataFrame([(i, t, "mine", 9) for i, t in rows], "doc_id long, text string, kept_text string, id int")
    got = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    assert sorted((str(r.doc_id), r.text or "") for r in got) == [("1", passage), ("2", "new"), ("2", "new"), ("4", ""), ("None", passage)]
    assert {(r.kept_text, r.id) for r in got} == {("mine", 9)}
