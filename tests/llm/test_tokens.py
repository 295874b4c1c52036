from __future__ import annotations

import base64
import os
import random
import zlib

import numpy as np
import pytest

from gridlock.llm import bytepairs, packing

ODD = [None, "", " ", "Hello  world, it's\n\n fine. ", "a" * 5000, " \t\n" * 50, "é漢字🙂 ½ x1234567", "don't DON'T 'll", "<|endoftext|> x", "ab" * 2000 + "aab" * 700]


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")) as file:
        return file.read()


def test_encoding_equals_the_public_library_and_decodes(spark, ranks):
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(str.split, ranks.splitlines())}
    expected = tiktoken.Encoding("own", pat_str=bytepairs.SPLIT, mergeable_ranks=table, special_tokens={})
    rnd = random.Random(1)
    texts = ODD + ["".join(rnd.choices("abcdetionéß .,'\n12\x00", k=rnd.randint(1, 900))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in bytepairs.decode_ids(bytepairs.encode_texts(docs, ranks), ranks).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == expected.encode_ordinary(texts[r.id] or "")
        assert bytes(r.decoded).decode() == (texts[r.id] or "")


def test_pieces_hold_every_id_once_and_pack_tightly(spark, tokenizer_dir, ranks):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))  # the same vocabulary in another library
    model.encode_special_tokens = True
    rnd = random.Random(2)
    texts = ODD + [" ".join(rnd.choices(["tion", "era", "the", "x"], k=int(rnd.expovariate(1 / 400)))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = packing.pack(packing.token_pieces(docs, ranks)).collect()
    held = {}
    for r in sorted(rows, key=lambda r: (r.id, r.start)):
        assert len(held.setdefault(r.id, [])) == r.start and len(r.ids) == 4 * r.length
        held[r.id] += np.frombuffer(r.ids, "<u4").tolist()
    assert held == {i: [*model.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048 and sorted(sequences) == list(range(len(sequences)))
    assert sum(sequences.values()) / (2048 * len(sequences)) > 0.97


def test_plan_places_every_piece(spark):
    rnd = np.random.default_rng(0)
    for _ in range(20):
        histogram = np.where(rnd.random(66) < 0.5, rnd.integers(0, 500, 66), 0)
        histogram[0] = histogram[65] = 0
        placed = np.zeros(66, int)
        for pattern, times in packing.cutting_plan(histogram, 64):
            assert sum(size * n for size, n in pattern.items()) <= 64
            for size, n in pattern.items():
                placed[size] += n * times
        assert (placed == histogram).all()
    assert packing.pack(spark.createDataFrame([], "id long, length long")).count() == 0
