"""Words of many texts at once, as flat Arrow arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters that don't belong to a word at its start or end.
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»„“”‘’…–—¿¡"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The raw words of all texts in a row, and each word's text number.  Null texts have none."""
    lists = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    words, of = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    some = pc.not_equal(words, "")
    return words.filter(some), of[some.to_numpy(zero_copy_only=False)]


def plain(words: pa.Array) -> pa.Array:
    """Words in lower case without punctuation around them; pure punctuation becomes empty."""
    return pc.utf8_lower(pc.utf8_trim(words, characters=EDGES))


def numbers_in(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Each word's place in the vocabulary, or -1."""
    return pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy()
