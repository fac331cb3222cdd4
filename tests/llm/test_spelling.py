"""Spelling variants against a comparison of every word with every other, over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from adrecon.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _brute_force(words: list[str], min_length: int, min_count: int) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, n, len(near[w]), counts.get(forms[w])))
    return rows


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "The ÉTÉ's end—été, x2y"), (2, None), (3, ""), (None, "A b")], "doc_id long, text string")
    found = sorted((r["id"] or 0, r["word"]) for r in spelling.document_words(docs).collect())
    assert found == sorted([(1, "the"), (1, "ÉtÉ"), (1, "s"), (1, "end"), (1, "été"), (1, "x"), (1, "y"), (0, "a"), (0, "b")])


@pytest.mark.parametrize("symbols", [2, 8])
def test_variants_match_comparing_all_words(spark, symbols):
    draw = random.Random(5)
    words = ["".join(draw.choice("abé") for _ in range(draw.randint(3, 6))) for _ in range(3000)]
    words += ["colour"] * 40 + ["color"] * 9 + ["colr"] * 3 + ["aaaaa"] * 7 + ["aaaaaa"] * 20
    long = "x" * 30_000
    words += [long] * 3 + [long + "y"] * 6 + [long[1:] + "z"] * 12
    docs = spark.createDataFrame([(i, w, 1) for i, w in enumerate(words)] + [(-1, None, 1)], "id long, word string, n int")
    found = spelling.spelling_variants(docs, min_length=4, symbols=symbols).collect()
    assert len(found) == len({r["word"] for r in found})
    assert {tuple(r) for r in found} == _brute_force(words, 4, 3)


def test_codes_of_edits_are_codes_of_edited_words():
    symbols, letters = 4, np.array([[1, 1, 3, 4, 4], [2, 1, 2, 1, 2]], np.uint64)
    code = lambda row: int(spelling._running_codes(np.array([row], np.uint64))[0, -1]) if row else 0
    for k, row in enumerate(letters.tolist()):
        found = [int(c) for near, exists in spelling._edits(letters, symbols) for c in near[k][exists[k]]]
        expected = {code(row[:i] + row[i + 1:]) for i in range(5)} | {
            code(row[:i] + [s] + row[i + 1:]) for i in range(5) for s in range(row[i] + 1, symbols + 1)}
        assert len(found) == len(set(found)) and set(found) == expected


def test_no_words(spark):
    none = spark.createDataFrame([], "word string")
    found = spelling.spelling_variants(none)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"] and found.isEmpty()


def test_letter_runs_split_like_the_pattern():
    assert re.findall(spelling.LETTER_RUN, "été_Ωx") == ["été", "x"]
