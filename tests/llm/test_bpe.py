"""Tree reduction against encoding whole texts in one go, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest

from adrecon.llm.bpe import RANK_FILE, ByteBpe, encode_texts, round_trip


@pytest.fixture(scope="module")
def rank_file() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def test_joined_halves_equal_the_whole(rank_file):
    whole, halves = ByteBpe(rank_file, leaf_chars=10**9), ByteBpe(rank_file, leaf_chars=7)
    pick = random.Random(3)
    pieces = ["it's", "we'll", " ", "  ", "\n", "\n\n ", "naïve", "abcabcabc", "12345", "!?", "'", "s", "語", "🙂", " ", "\x1f",
              "a" * 90, " " * 40, "-" * 33, "\t"]
    for _ in range(1500):
        text = "".join(pick.choices(pieces, k=pick.randrange(0, 40)))
        ids = halves.encode(text)
        assert ids == whole.encode(text), repr(text)
        assert halves.decode(ids) == text.encode()


def test_rows(spark):
    rows = [(1, None), (2, ""), (2, "Hello  world"), (None, "x" * 50_000 + " y"), (5, "é\n\n" * 30_000)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, token_ids int")
    found = round_trip(docs).collect()
    assert sorted(bytes(r["decoded"]) for r in found) == sorted((t or "").encode() for _, t in rows)
    assert all(r["n_tokens"] == len(r["ids_text"].split()) for r in found)
    encoded = encode_texts(docs)
    assert encoded.columns == ["doc_id", "token_ids", "exact"]
    assert [r["token_ids"] for r in encoded.where("doc_id = 1").collect()] == [[]]
    assert encoded.where("exact").count() == len(rows)
    assert encode_texts(docs.limit(0)).count() == 0
