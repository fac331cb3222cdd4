"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter trigram is the product
of its letters' vectors, each rotated by the letter's place, and a text is the
sum of its trigrams.  A language's prototype is the sum of the normalised texts
known to be in it; a text takes the language whose prototype has the highest
cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrecon.llm.tables import drop_rows, text_digest, written
from adrecon.session import ship_package

DIMENSIONS = 512
SYMBOLS = 4096
SEED = 20_240_229

#: Texts that prototypes are learned from, about so many for each language.
SAMPLE_PER_LANGUAGE = 4_000

#: Below this cosine a text resembles none of the learned languages.
LEAST_SCORE = 0.1

#: With fewer letters a text has too few trigrams to come near any prototype, so its cosine can't tell.
LEAST_LETTERS = 24

UNDETERMINED = "und"


@cache
def _symbol_table() -> np.ndarray:
    """A number for every code point: 0 unless it is a letter; letters beyond the table's size share numbers."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return np.where(letters, 1 + np.arange(0x110000) % (SYMBOLS - 1), 0).astype(np.int64)


@cache
def _letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each symbol's vector, rotated by two, one and no places."""
    plain = np.random.default_rng(SEED).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    return np.roll(plain, 2, axis=1), np.roll(plain, 1, axis=1), plain


def text_vector(text: str | None, stretch: int = 1_000_000) -> np.ndarray | None:
    """The text's unit vector; None if it has no letters.

    Case is ignored and any run of other characters counts as one space.  Long
    texts are summed in stretches, which bounds the memory a text takes.
    """
    first, second, third = _letter_vectors()
    total, seen = np.zeros(DIMENSIONS, np.float64), False
    for at in range(0, len(text or ""), stretch):
        piece = f" {text[at:at + stretch + 2].lower()} "
        symbols = _symbol_table()[np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)]
        symbols = symbols[np.append(True, (symbols[1:] > 0) | (symbols[:-1] > 0))]
        if len(symbols) < 3:
            continue
        seen = True
        grams, counts = np.unique((symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:], return_counts=True)
        for g in range(0, len(grams), 8192):
            code = grams[g:g + 8192]
            bound = first[code // SYMBOLS**2] * second[code // SYMBOLS % SYMBOLS] * third[code % SYMBOLS]
            total += counts[g:g + 8192].astype(np.float32) @ bound.astype(np.float32)
    norm = np.linalg.norm(total)
    return total / norm if seen and norm else None


def learn_prototypes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     key: Column | None = None, per_language: int = SAMPLE_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Prototypes of the languages in ``lang_col``; rows without a text or language are left out.

    About ``per_language`` texts of each language are used, chosen by a hash
    of ``key`` (by default, of the text), so that the choice repeats.
    """
    ship_package(labelled.sparkSession)
    drawn_by = key if key is not None else F.col(text_col)
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                           F.pmod(F.xxhash64(drawn_by, F.lit("sample")), F.lit(1_000_000)).alias("draw")) \
        .where("lang is not null and text is not null")
    # Written and counted, so that the few languages go to the texts and not the texts to their language.
    counts, _ = written(labelled.sparkSession, rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")), "language-counts")
    sample = rows.join(counts, "lang").where(F.col("draw") * F.col("n") < F.lit(per_language * 1_000_000)) \
        .select("lang", "text")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for rows in batches:
            for lang, text in zip(rows.column(0), rows.column(1), strict=True):
                vector = text_vector(text.as_py())
                if vector is not None:
                    name = lang.as_py()
                    sums[name] = sums.get(name, 0) + vector
        for name, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(total)],
                names=["lang", "dimension", "value"])

    parts = sample.mapInArrow(bundle, "lang string, dimension int, value double")
    summed = parts.groupBy("lang", "dimension").agg(F.sum("value").alias("value")) \
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("dimension", "value"))).alias("values"))
    prototypes = {}
    for row in summed.orderBy("lang").collect():
        vector = np.array([v["value"] for v in row["values"]])
        prototypes[row["lang"]] = vector / (np.linalg.norm(vector) or 1.0)
    return prototypes


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``lang_pred`` and ``score``, the cosine with that language (0 to 1).

    A text that is null or has no letters gets ``und`` and 0, and so does
    every text if no language was learned.  Equal cosines go to the language
    first in the alphabet.  Ids may repeat or be null.
    """
    ship_package(docs.sparkSession)
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names]).reshape(len(names), DIMENSIONS)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found, scores = [], []
            for text in rows.column(1):
                vector = text_vector(text.as_py())
                if vector is None or not names:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                cosines = matrix @ vector
                best = int(cosines.argmax())
                found.append(names[best])
                scores.append(float(min(max(cosines[best], 0.0), 1.0)))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.string()),
                                              pa.array(scores, pa.float64())], names=["id", "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def keep_known_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id",
                         text_col: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without texts that are in none of the learned languages, all columns kept.

    Texts with letters, but too few to tell, stay.
    """
    enough = F.length(F.regexp_replace(text_col, r"\P{L}+", "")) >= LEAST_LETTERS
    rows = docs.select(F.struct(F.col(id_col).alias("id"), text_digest(text_col).alias("digest"), enough.alias("enough")).alias("row"), F.col(text_col).alias("text"))
    predicted = predict_language(rows, prototypes, "row", "text")
    rejected = predicted.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < least_score) & F.col("row.enough"))
    return drop_rows(docs, rejected.select("row.id", "row.digest"), id_col, text_col)
