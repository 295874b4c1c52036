from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from gridlock.llm import alignment, queries
from gridlock.llm.perfecthash import PerfectHash, build

NAMES = ("id", "n_left", "n_right", "n_groups", "n_links", "n_best", "count_sum", "groups")


def byte_letters() -> dict[str, int]:
    """The letters that a byte-level vocabulary writes for bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def brute(rows, folder):
    """Compare each token of one side with each of the other; ids from the tokenizers' own files."""
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = byte_letters()

    def spans(tokens):
        ends = np.cumsum([len(t) for _, t in tokens]).tolist()
        return [(i, e - len(t), e) for (i, t), e in zip(tokens, ends)]

    texts, counts = [], Counter()
    for id, text in rows:
        a = [(i, bytes(letters[c] for c in left.id_to_token(i))) for i in left.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, bytes([i - 3]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode()) for i in right.encode(text)] if text else []
        whole = f" {text}".encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a = b = []
        a, b = spans(a), spans(b)
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        counts.update(links)
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        inside = lambda side, lo, hi: ",".join(str(i) for i, _, e in side if lo < e <= hi)
        groups = [f"{inside(a, lo, hi)}|{inside(b, lo, hi)}" for lo, hi in zip([0, *ends], ends)]
        texts.append((id, len(a), len(b), links, groups))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(id, a, b, len(g), len(l), sum(counts[p] == most[p[1]] for p in l), sum(counts[p] for p in l), ";".join(g)) for id, a, b, l, g in texts]


@pytest.fixture(scope="module")
def rows():
    """Invented texts with letters of several scripts, special tokens as plain text, and a sign that one side cannot spell."""
    rnd = random.Random(4)
    parts = ["tion", "the ", "  ", "\n", "é漢", "🙂", "x1", " era", "ing ", "\x00", "don't", "<|endoftext|>", "</s>", "<0x0A>"]
    some = [(i, "".join(rnd.choices(parts, k=rnd.randint(1, 60)))) for i in range(60)]
    return some + [(60, None), (61, ""), (62, " "), (63, "a▁b"), (None, "the era"), (5, some[5][1]), (5, some[5][1]), (64, "ab" * 700)]


@pytest.mark.parametrize("sizes", [{}, {"shard_pairs": 40, "block_pairs": 90}])
def test_alignment_equals_a_comparison_of_all_tokens(spark, tokenizer_dir, rows, sizes, monkeypatch):
    monkeypatch.setattr(alignment, "HELD", 50 if sizes else alignment.HELD)
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, groups string").repartition(6)
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as file:
        found = alignment.align_tokens(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken"), file.read(), **sizes)
    assert tuple(found.columns) == NAMES
    assert sorted(map(tuple, found.collect()), key=str) == sorted(brute(rows, tokenizer_dir), key=str)


def test_stored_documents_and_an_empty_table(spark, tokenizer_dir, rows, tmp_path):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda groups: hashlib.sha256(groups.encode()).hexdigest() if groups else ""
    found = queries.aligned_tokens(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(*r[:-1], digest(r[-1])) for r in brute(rows, tokenizer_dir)], key=str)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert queries.aligned_tokens(spark, f"{tmp_path}/none").count() == 0


def test_a_perfect_hash_numbers_each_key_once():
    rnd = np.random.default_rng(1)
    shards = [np.unique(rnd.integers(0, 1 << 32, n)) for n in (5000, 0, 1, 300)]
    table = PerfectHash(*zip(*map(build, shards)))
    keys, shard = np.concatenate(shards), np.repeat(np.arange(4), list(map(len, shards)))
    numbers = table.number(keys, shard)
    assert sorted(numbers) == list(range(len(keys)))
    assert (np.diff([numbers[shard == k].min() for k in (0, 2, 3)]) > 0).all()
