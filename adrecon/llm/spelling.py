"""Spelling variants of one vocabulary: words one edit apart, found over a reduced alphabet.

Letters are hashed to a few symbols, which turns every word into a code.  Two
words one edit apart have codes that are equal or one edit apart, and over a
few symbols a code has few neighbours.  So all codes one edit from each code
are generated and looked up among the codes that exist; only words behind a
pair of existing codes are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrecon.llm.tables import written
from adrecon.session import materialize, ship_package

#: Runs of basic and Latin-1 letters.
LETTER_RUN = "[A-Za-zÀ-ÿ]+"

#: Letters are hashed to this many symbols.  More symbols mean fewer words to compare but more codes to look up.
SYMBOLS = 8

#: Codes generated at once in a task, which bounds its memory for words of any length.
CODES_AT_ONCE = 1_000_000

#: Codes are polynomials in this odd number, modulo 2**64; its inverse takes a factor out again.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``word`` for every run of letters in every text, repeats included.

    A-Z become lower case; accented letters stay as they are.  A null or empty
    text has no words.
    """
    runs = docs.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(text_col, F.lit(LETTER_RUN), F.lit(0))).alias("run"))
    return runs.select("id", _lower_ascii(F.col("run")).alias("word"))


def _lower_ascii(run: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(run) == F.length(run), F.lower(run)).otherwise(F.translate(run, upper, upper.lower()))


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, dominance: float = 2,
                      symbols: int = SYMBOLS) -> DataFrame:
    """One row per word of the column ``word``: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words shorter than ``min_length`` characters or rarer than ``min_count``
    are left out; ``n`` counts a word's occurrences.  Near words differ by one
    inserted, deleted or replaced character.  A word's form is its most
    frequent near word, the first in code-point order among equals, if it
    occurs at least ``dominance`` times as often as the word; ``dominance``
    must be over 1.  ``root`` follows forms to the last.  Null words don't
    count.  Other columns are ignored, and no words give no rows.
    """
    if dominance <= 1:
        raise ValueError("dominance must be over 1, or forms could lead in a circle")
    spark = words.sparkSession
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = materialize(spark, _with_codes(counts.where(F.col("n") >= min_count), symbols), "vocabulary")
    pairs = near_words(vocabulary, symbols)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))).alias("p")).select("p.*")
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    found = vocabulary.select("word", "n").join(best, "word", "left")
    has_form = -F.col("best.minus_n") >= dominance * F.col("n")
    forms = materialize(spark, found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, -F.col("best.minus_n")).alias("form_n")), "forms")
    roots = _last_forms(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_words(vocabulary: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Every pair of near words once: ``a``, ``a_n``, ``b``, ``b_n``.  ``vocabulary`` has distinct ``word``, ``n`` and ``code``."""
    spark = vocabulary.sparkSession
    ship_package(spark)
    existing = vocabulary.groupBy("code").agg(F.min("word").alias("word"))
    codes, _ = written(spark, existing.select(F.col("code").alias("near_code")), "codes")
    generated = existing.mapInArrow(lambda batches: _neighbourhoods(batches, symbols), "code long, near_code long")
    code_pairs = materialize(spark, generated.join(codes, "near_code", "left_semi").distinct(), "code-pairs")
    a = vocabulary.select("code", F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = vocabulary.select(F.col("code").alias("near_code"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    # Words of one code meet in both orders, of which one is enough.
    once = (F.col("code") != F.col("near_code")) | (F.col("a") < F.col("b"))
    near = once & (F.abs(F.length("a") - F.length("b")) <= 1) & (F.levenshtein("a", "b", 1) == 1)
    return code_pairs.join(a, "code").join(b, "near_code").where(near).select("a", "a_n", "b", "b_n")


def _last_forms(links: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the links from word to ``root`` end.

    Every pass doubles the steps that each link spans, so a chain of n words takes about log2(n) passes.
    """
    spark = links.sparkSession
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = materialize(spark, links.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return links


# ---- codes, many words of one length at a time ---------------------------------

def _with_codes(words: DataFrame, symbols: int) -> DataFrame:
    ship_package(words.sparkSession)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros(len(batch), np.uint64)
            for at, letters in _by_length(batch["word"], symbols):
                codes[at] = _running_codes(letters)[:, -1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes.view(np.int64))], [*batch.schema.names, "code"])

    return words.mapInArrow(add, "word string, n long, code long")


def _by_length(words: pa.Array, symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length: their places, and their symbols (1 and up) as a row each."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        step = max(1, CODES_AT_ONCE // (int(length) * symbols))
        for at in (places[i:i + step] for i in range(0, len(places), step)):
            text = "".join(words.take(pa.array(at)).to_pylist())
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(at), length)
            yield at, points.astype(np.uint64) % np.uint64(symbols) + np.uint64(1)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, BASE)]), dtype=np.uint64)


def _running_codes(letters: np.ndarray) -> np.ndarray:
    """The code of every beginning of every row; the last is the whole word's."""
    return np.cumsum(letters * _powers(letters.shape[1]), axis=1, dtype=np.uint64)


def _neighbourhoods(batches: Iterator[pa.RecordBatch], symbols: int) -> Iterator[pa.RecordBatch]:
    """Each word's code with the codes one edit away, and with itself.

    A pair of codes is generated from one side: from the longer word by
    deletion, or from the word with the smaller symbol by replacement.
    """
    for batch in batches:
        own = batch["code"].to_numpy().view(np.uint64)
        for at, letters in _by_length(batch["word"], symbols):
            of = own[at]
            yield _pairs(of, of)
            for near, exists in _edits(letters, symbols):
                yield _pairs(np.broadcast_to(of[:, None], near.shape)[exists], near[exists])


def _edits(letters: np.ndarray, symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes after an edit at every position, and whether the position has that edit."""
    until = _running_codes(letters)
    whole, powers = until[:, -1:], _powers(letters.shape[1])
    before = until - letters * powers
    # Deleting any of several equal symbols in a row gives the same word, so only the last of them goes.
    last_of_run = np.ones(letters.shape, bool)
    last_of_run[:, :-1] = letters[:, 1:] != letters[:, :-1]
    yield before + (whole - until) * INVERSE, last_of_run
    for symbol in range(2, symbols + 1):
        yield whole + (np.uint64(symbol) - letters) * powers, letters < symbol


def _pairs(codes: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array(np.ascontiguousarray(x).view(np.int64)) for x in (codes, near)]
    return pa.RecordBatch.from_arrays(arrays, ["code", "near_code"])
