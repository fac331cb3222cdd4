"""Toxicity scores: gradient-boosted trees over a dozen dense features, calibrated by isotonic regression.

The features are rates of insults, of insults near a second person, of
capitals, of loud punctuation and of disguised words.  Insults come from a
short built-in list and from a lexicon of words and word beginnings that the
labelled texts show to be typical of toxic ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrecon.llm.words import numbers_in, plain, split_words
from adrecon.session import materialize, ship_package

#: Labelled texts that the model is fitted on, at most about so many.
SAMPLE_ROWS = 20_000

#: Entries of the learned lexicon, the most telling ones, and the labelled toxic texts each must occur in.
LEXICON_SIZE = 2_000
LEAST_TEXTS = 3

#: Lengths of the word beginnings that the lexicon may hold, besides whole words.
STEMS = (4, 5, 6, 7, 8)

#: Common insults in English, German, French and Spanish.
INSULTS = """idiot idiots moron morons stupid dumb loser losers pathetic worthless scum trash clown disgusting filthy ugly
    imbecile cretin jerk bastard bitch asshole crap shit fuck fucking dumbass retard coward liar pig vermin
    dummkopf trottel blödmann arschloch scheiße abschaum versager schwachkopf wichser drecksau
    imbécile crétin connard salope abruti débile ordure merde ta-gueule minable
    estúpido imbécil tonto basura mierda cabrón gilipollas asqueroso payaso inútil""".split()

#: Words that address someone.
SECOND_PERSON = """you your yours you're u ur du dich dir dein deine ihr euch tu toi te ton ta tes vous votre vos
    tú ti tu tus usted ustedes vosotros""".split()

FEATURES = ["insults", "learned", "learned_weight", "hits", "addressed", "capitals", "shouted", "loud", "disguised", "length"]

#: Characters that stand in for letters in disguised words, and the letters.
_STAND_INS = str.maketrans("013457@$!", "oieastasi")


def _near(flags: np.ndarray, of: np.ndarray, reach: int = 5) -> np.ndarray:
    """Whether any of the neighbouring words of the same text has its flag set."""
    near = flags.copy()
    for step in range(1, reach + 1):
        same = of[step:] == of[:-step]
        near[step:] |= flags[:-step] & same
        near[:-step] |= flags[step:] & same
    return near


def text_features(texts: pa.Array, lexicon: dict[str, float]) -> np.ndarray:
    """A row of ``FEATURES`` per text; null and empty texts have zeros."""
    raw, of = split_words(texts)
    words, n = plain(raw), len(texts)
    counts = np.maximum(np.bincount(of, minlength=n), 1)
    sums = lambda values: np.bincount(of, values, minlength=n)

    # Disguised words have a stand-in character between letters; they count under the word they hide, too.
    odd = pc.match_substring_regex(raw, r"^\W*[A-Za-z]+[013457@$!*.][A-Za-z013457@$!*.]*[A-Za-z]").to_numpy(zero_copy_only=False)
    insults = numbers_in(words, pa.array(INSULTS)) >= 0
    places = np.flatnonzero(odd)
    shown = [w.translate(_STAND_INS).replace(".", "").replace("*", "") for w in words.take(pa.array(places)).to_pylist()]
    insults[places] |= np.isin(np.array(shown, object).astype(str), INSULTS) if shown else False

    weight = np.zeros(len(of))
    if lexicon:
        entries, values = pa.array(list(lexicon)), np.append(list(lexicon.values()), 0.0)
        for length in STEMS:
            stem = pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, length), "*", "")
            weight = np.maximum(weight, values[numbers_in(stem, entries)])
        weight = np.maximum(weight, values[numbers_in(words, entries)])
    hit = insults | (weight > 0)
    addressed = hit & _near(numbers_in(words, pa.array(SECOND_PERSON)) >= 0, of)

    filled = pc.fill_null(texts, "")
    length = np.maximum(pc.utf8_length(filled).to_numpy(), 1)
    rate = lambda pattern: pc.count_substring_regex(filled, pattern).to_numpy() / length
    return np.stack([
        sums(insults) / counts, sums(weight > 0) / counts, sums(weight) / counts, np.log1p(sums(hit)), sums(addressed) / counts,
        rate("[A-Z]"), sums(pc.utf8_is_upper(raw).to_numpy(zero_copy_only=False)) / counts, rate(r"[!?*#$%&@]"),
        sums(odd) / counts, np.log1p(np.bincount(of, minlength=n))], 1)


def _with_features(rows: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``rows`` without its column ``text``, which must be last, and with the features."""
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = text_features(part.column(part.num_columns - 1), lexicon)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *map(pa.array, found.T)], names=[*part.schema.names[:-1], *FEATURES])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{kept}, {', '.join(f'{name} double' for name in FEATURES)}")


def learn_lexicon(rows: DataFrame, size: int = LEXICON_SIZE) -> dict[str, float]:
    """Words and word beginnings (ending in ``*``) typical of toxic texts, with the log of how much likelier they are there."""
    ship_package(rows.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = {0: Counter(), 1: Counter()}
            for label, text in zip(*batch.columns, strict=True):
                words = set(plain(split_words(pa.array([text.as_py()]))[0]).to_pylist()) - {""}
                texts[label.as_py()].update(words | {w[:n] + "*" for w in words for n in STEMS})
            terms = list(texts[0].keys() | texts[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([texts[1][t] for t in terms], pa.int64()),
                                              pa.array([texts[0][t] for t in terms], pa.int64())], names=["term", "toxic", "clean"])

    toxic, clean = rows.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    ratio = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1))
    best = rows.select("label", "text").mapInArrow(count, "term string, toxic long, clean long").groupBy("term") \
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") >= LEAST_TEXTS) \
        .select("term", F.log(ratio).alias("weight"), "toxic").where(F.col("weight") > math.log(8)) \
        .orderBy(F.desc(F.col("weight") * F.log1p("toxic")), "term").limit(size)
    return {r["term"]: r["weight"] for r in best.collect()}


@dataclass
class ToxicityModel:
    """A fitted model; without trees every text gets ``base``."""

    lexicon: dict[str, float]
    trees: PipelineModel | None = None
    calibration: IsotonicRegressionModel | None = None
    base: float = 0.0

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row per row of ``docs``: the id and ``score``, how likely the text is toxic (0 to 1).

        Null texts count as empty.  Ids may repeat or be null.
        """
        rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        if self.trees is None:
            return rows.select(F.col("id").alias(id_col), F.lit(self.base).alias("score"))
        scored = self.calibration.transform(_probability(self.trees, _with_features(rows, self.lexicon)))
        score = F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0))
        return scored.select(F.col("id").alias(id_col), F.coalesce(F.nanvl(score, F.lit(self.base)), F.lit(self.base)).alias("score"))


def _probability(trees: PipelineModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("chance", vector_to_array("probability")[1])


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", key: Column | None = None,
                 sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on about ``sample_rows`` of the labelled rows, chosen by a hash of ``key`` (by default, of the text).

    A half of them teaches the lexicon, three tenths the trees and the rest
    the calibration, so that none is judged by what it taught.  Rows with a
    null label are left out.  Without rows of both labels in every part, the
    score is the share of toxic rows.
    """
    drawn_by = key if key is not None else F.col(text_col)
    rows = labelled.select(F.col(label_col).cast("int").alias("label"), F.pmod(F.xxhash64(drawn_by), F.lit(1_000_000)).alias("draw"),
                           F.pmod(F.xxhash64(drawn_by, F.lit("part")), F.lit(10)).alias("part"),
                           F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("label in (0, 1)")
    n = rows.count()
    sample = materialize(labelled.sparkSession, rows.where(F.col("draw") * n < F.lit(sample_rows * 1_000_000)).drop("draw"), "labelled-sample")
    lexicon_part, tree_part, calibration_part = F.col("part") < 5, F.col("part").between(5, 7), F.col("part") > 7
    counts = sample.agg(F.coalesce(F.avg("label"), F.lit(0.0)), *[
        F.count_if(part & (F.col("label") == label)) for part in (lexicon_part, tree_part, calibration_part) for label in (0, 1)]).first()
    if not all(counts[1:]):
        return ToxicityModel({}, base=counts[0])

    lexicon = learn_lexicon(sample.where(lexicon_part).select("label", "text"))
    featured = materialize(labelled.sparkSession, _with_features(sample.where(~lexicon_part).select("part", "label", "text"), lexicon),
                           "labelled-features").coalesce(4)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    boosting = GBTClassifier(labelCol="label", maxIter=20, maxDepth=3, stepSize=0.2, seed=7)
    trees = PipelineModel([assembler, boosting.fit(assembler.transform(featured.where(tree_part)))])
    calibration = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="calibrated") \
        .fit(_probability(trees, featured.where(calibration_part)))
    return ToxicityModel(lexicon, trees, calibration, counts[0])
