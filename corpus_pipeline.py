"""From crawled documents to tokens: keep known languages, drop copies, near copies and benchmark leaks, encode.

Every stage takes (spark, docs, folder) and returns a DataFrame.  All but the
last return the columns of ``documents`` with fewer rows; each works on what
its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecon.llm import bpe, decontamination, exact_dedup, jobs, language_id, simhash
from adrecon.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that resemble none of the languages that the documents' own labels teach."""
    return language_id.keep_known_languages(docs, language_id.learn_prototypes(docs, key=F.col("doc_id")))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the table ``benchmark``."""
    return decontamination.drop_contaminated(docs, jobs.read(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document left, checked by decoding them."""
    return bpe.encode_texts(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_duplicates),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing what each one but the last keeps."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
