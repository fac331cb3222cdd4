"""Training documents that contain benchmark items.

The items, in pieces of a few dozen words, form an inverted index with BM25
weights.  Every passage of every document is a query against it, answered the
way block-max WAND does: words common to many pieces can't lift a piece over
the threshold alone, so only postings of the other words are read; a piece
stays a candidate if what it has so far and the most that its block could add
reach the threshold; only candidates are scored in full.  A piece that passes
is checked against the document: both the item's question and its answer must
occur in it word by word.  Items of a few words, too short for a score to mean
anything, are looked up by their exact sequence of words.  Characters of scripts
that put no spaces between words count as a word each.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecon.llm.tables import drop_rows, with_row_keys
from adrecon.llm.words import numbers_in, plain, split_words
from adrecon.session import ship_package

#: Half a passage, and the longest piece of an item, in words: every piece lies whole in some passage.
PIECE_WORDS = 48

#: Share of a piece's own BM25 score that a passage must reach.
THRESHOLD = 0.5

#: Share of the question's and of the answer's word triples that the document must have.
LEAST_OVERLAP = 0.6

#: Items with fewer words are looked up by their exact sequence.
LEAST_SCORED_WORDS = 6

#: Items with fewer words can't be told from ordinary prose and are left out.
LEAST_ITEM_WORDS = 3

#: Characters of scripts without spaces between words.
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"

#: Items indexed at a time, which bounds the index that every executor holds.
INDEX_ITEMS = 20_000

BLOCK_PIECES = 64
K1, B = 1.2, 0.75


def _runs(words: list[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*[words[i:] for i in range(length)], strict=False))


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for long arrays of numbers much faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _spaced(texts: pa.Array) -> pa.Array:
    """The texts with a space on both sides of every character that is a word of its own."""
    texts = pc.fill_null(texts, "")
    unspaced = pc.match_substring_regex(texts, UNSPACED)
    if not pc.any(unspaced).as_py():
        return texts
    return pc.replace_with_mask(texts, unspaced, pc.replace_substring_regex(texts.filter(unspaced), f"({UNSPACED})", r" \1 "))


def _sequences(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of so many codes."""
    keys = np.zeros(max(len(codes) - length + 1, 0), np.uint64)
    for i in range(length):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + len(keys)].astype(np.uint64) + np.uint64(1)
    return keys


class ItemIndex:
    """BM25 index of one lot of benchmark items."""

    def __init__(self, items: list[tuple[object, str]], threshold: float = THRESHOLD):
        texts = [re.split(r"(?<=[.!?:])\s+|(?<=[。！？：])\s*(?=\S)|\n+", text.strip()) for _, text in items]
        words_of = lambda text: [w for w in plain(split_words(_spaced(pa.array([text])))[0]).to_pylist() if w]
        # The last sentence is the answer, what comes before it the question.
        parts = [(words_of(" ".join(s[:-1])), words_of(s[-1])) for s in texts]
        kept = [i for i, (q, a) in enumerate(parts) if len(q) + len(a) >= LEAST_SCORED_WORDS]
        short = [i for i, (q, a) in enumerate(parts) if LEAST_ITEM_WORDS <= len(q) + len(a) < LEAST_SCORED_WORDS]
        number: dict[str, int] = {}
        for i in (*kept, *short):
            for w in (*parts[i][0], *parts[i][1]):
                number.setdefault(w, len(number))
        self.vocabulary = pa.array(list(number), pa.string())
        self.ids = [items[i][0] for i in (*kept, *short)]
        #: Numbers of the short items by their sequence of words, which several may share.
        self.short: dict[tuple[int, ...], list[int]] = defaultdict(list)
        for at, i in enumerate(short, len(kept)):
            self.short[tuple(number[w] for part in parts[i] for w in part)].append(at)
        self.short_keys = {n: np.unique(np.concatenate([_sequences(np.array(s), n) for s in self.short if len(s) == n]))
                           for n in {len(s) for s in self.short}}
        coded = [tuple([number[w] for w in part] for part in parts[i]) for i in kept]
        #: Of question and answer the length of the word runs compared, and the runs.
        self.parts = [[(n := min(3, len(part)), _runs(part, n)) for part in both if part] for both in coded]
        self.threshold = threshold

        self.item_of, pieces = [], []
        for i, (q, a) in enumerate(coded):
            count = math.ceil(len(q + a) / PIECE_WORDS)
            for piece in np.array_split(np.array(q + a), count):
                self.item_of.append(i)
                pieces.append(Counter(piece.tolist()))
        frequency = Counter(t for piece in pieces for t in piece)
        average = sum(p.total() for p in pieces) / max(len(pieces), 1)
        self.weights: list[dict[int, float]] = []
        for piece in pieces:
            raw = {t: math.log(1 + (len(pieces) - frequency[t] + 0.5) / (frequency[t] + 0.5)) * n * (K1 + 1)
                   / (n + K1 * (1 - B + B * piece.total() / average)) for t, n in piece.items()}
            own = sum(raw.values())
            self.weights.append({t: w / own for t, w in raw.items()})

        # Common words, as many as together stay below half the threshold in any piece.
        most = np.zeros(len(number))
        postings = defaultdict(list)
        for p, weights in enumerate(self.weights):
            for t, w in weights.items():
                most[t] = max(most[t], w)
                postings[t].append((p, w))
        common, total = [], 0.0
        for t, _ in frequency.most_common():
            if total + most[t] > threshold / 2:
                break
            common.append(t)
            total += most[t]
        self.common_row = np.full(len(number) + 1, -1)
        self.common_row[common] = np.arange(len(common))
        blocks = len(pieces) // BLOCK_PIECES + 1
        self.block_most = np.zeros((len(common), blocks))
        for row, t in enumerate(common):
            for p, w in postings[t]:
                self.block_most[row, p // BLOCK_PIECES] = max(self.block_most[row, p // BLOCK_PIECES], w)
        read = [[] if self.common_row[t] >= 0 else postings[t] for t in range(len(number))]
        self.sizes = np.array([*map(len, read), 0])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)[:-1]])
        self.posted = np.array([p for r in read for p, _ in r], np.int64)
        self.impacts = np.array([w for r in read for _, w in r], np.float64)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float, float]]:
        """(text number, item number, score, question overlap, answer overlap) of each item found."""
        words, of = split_words(_spaced(texts))
        words = plain(words)
        some = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
        codes, of = numbers_in(words, self.vocabulary)[some], of[some]
        if not len(codes) or not self.ids:
            return
        yield from self._short_items(codes, of)
        begins = np.searchsorted(of, np.arange(len(texts) + 1))
        # Cells of PIECE_WORDS words; a passage is two neighbouring cells, and an empty cell parts the texts.
        cells_of_text = (np.diff(begins) + PIECE_WORDS - 1) // PIECE_WORDS + 1
        first_cell = np.concatenate([[0], np.cumsum(cells_of_text)])
        cell = first_cell[of] + (np.arange(len(of)) - begins[of]) // PIECE_WORDS

        best: dict[int, dict[int, float]] = defaultdict(dict)
        for c, piece in self._candidates(cell, codes):
            lo, hi = np.searchsorted(cell, [c, c + 2])
            present = set(codes[lo:hi].tolist())
            score = sum(w for t, w in self.weights[piece].items() if t in present)
            if score >= self.threshold:
                found, item = best[int(of[lo])], self.item_of[piece]
                found[item] = max(found.get(item, 0.0), score)
        for text, found in best.items():
            there = codes[begins[text]:begins[text + 1]].tolist()
            runs = {n: _runs(there, n) for n in (1, 2, 3)}
            for item, score in found.items():
                overlaps = [len(part & runs[n]) / len(part) for n, part in self.parts[item]]
                yield text, item, score, overlaps[0], overlaps[-1]

    def _short_items(self, codes: np.ndarray, of: np.ndarray) -> Iterator[tuple[int, int, float, float, float]]:
        found = set()
        for length, keys in self.short_keys.items():
            for at in np.flatnonzero(np.isin(_sequences(codes, length), keys)):
                if of[at] == of[at + length - 1]:
                    found.update((int(of[at]), item) for item in self.short.get(tuple(codes[at:at + length].tolist()), ()))
        for text, item in sorted(found):
            yield text, item, 1.0, 1.0, 1.0

    def _candidates(self, cell: np.ndarray, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Passages, by their first cell, and pieces that may reach the threshold in them."""
        pieces, terms = len(self.item_of), len(self.vocabulary)
        known = codes >= 0
        at, term = np.divmod(_distinct(cell[known] * terms + codes[known]), terms)
        sizes = self.sizes[term]
        rows = np.repeat(self.starts[term] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        keys, place = np.unique(np.repeat(at, sizes) * pieces + self.posted[rows], return_inverse=True)
        if not len(keys):
            return iter(())
        have = np.append(np.bincount(place, self.impacts[rows]), 0.0)

        def score_at(key: np.ndarray) -> np.ndarray:
            found = np.searchsorted(keys, key)
            return have[np.where(keys[np.minimum(found, len(keys) - 1)] == key, found, -1)]

        passages = _distinct(np.concatenate([keys, keys - pieces]))
        so_far = score_at(passages) + score_at(passages + pieces)
        likely = so_far >= self.threshold / 2
        common = self.common_row[term]
        common_at, common = at[common >= 0], common[common >= 0]
        c, piece = np.divmod(passages[likely], pieces)
        low, high = np.searchsorted(common_at, c), np.searchsorted(common_at, c + 2)
        block, bound = piece // BLOCK_PIECES, so_far[likely]
        for b in np.unique(block):
            # What the passage's common words can add to any piece of the block; one in both cells counts twice.
            here, added = block == b, np.append(0.0, np.cumsum(self.block_most[common, b]))
            bound[here] += added[high[here]] - added[low[here]]
        reach = bound >= self.threshold
        return zip(c[reach].tolist(), piece[reach].tolist(), strict=True)


def find_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text",
                      index_items: int = INDEX_ITEMS) -> DataFrame:
    """One row per document and benchmark item that it contains.

    Columns: the document's id, the item's id, ``score`` (best passage's share
    of the item's own BM25 score), ``question_overlap`` and ``answer_overlap``.
    Null texts, null items and items of one or two words match nothing; an item
    of three to five words must occur as it is.  Rows that repeat an id give
    repeated rows.  The benchmark is indexed in lots of about
    ``index_items`` items, each held in memory once per worker.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}, "
              "score double, question_overlap double, answer_overlap double")
    lots = max(1, math.ceil(items.count() / index_items))
    found = spark.createDataFrame([], schema)
    for lot in range(lots):
        chosen = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(lots)) == lot)
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in chosen.collect()]))
        found = found.union(rows.mapInArrow(_searcher(index, found.schema), found.schema))
    overlapping = (F.col("question_overlap") >= LEAST_OVERLAP) & (F.col("answer_overlap") >= LEAST_OVERLAP)
    return found.where(overlapping).withColumnsRenamed({"id": id_col, "item": item_col})


def _searcher(index, schema):
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(0, rows.num_rows, 512):
                part = rows.slice(at, 512)
                found = [(part.column(0)[text].as_py(), index.value.ids[item], *scores)
                         for text, item, *scores in index.value.search(part.column(1))]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), arrow, strict=True)], schema=arrow)

    return search


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that contain a benchmark item, all columns kept."""
    found = find_contaminated(with_row_keys(docs, id_col, text_col), benchmark, "row", "text")
    return drop_rows(docs, found.select("row.id", "row.digest"), id_col, text_col)
