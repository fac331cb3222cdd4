"""Ready-made jobs: each takes a Spark session and a folder of Parquet tables and returns a DataFrame."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecon.llm import bpe, decontamination, exact_dedup, language_id, licences, main_text, private_data, sharding, simhash, toxicity, web_archive
from adrecon.session import work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """A row's fold for held-out tests, from the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return exact_dedup.exact_duplicates(read(spark, folder, "documents"), carry={"text_sha256": F.sha2(text, 256)})


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the bytes they decode to."""
    return bpe.round_trip(read(spark, folder, "documents")).select(
        "doc_id", "n_tokens", F.sha2("ids_text", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two thirds of them; the rest measure how right it is."""
    docs = read(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    prototypes = language_id.learn_prototypes(docs.where(~held_out), key=F.col("doc_id"))
    predicted = language_id.predict_language(docs, prototypes)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of near-equal byte size."""
    shards = sharding.balanced_shards(read(spark, folder, "documents"), 8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=4, distance=4)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that is, or in some line names, a known licence."""
    return licences.scan_licences(read(spark, folder, "documents"))


def documents_without_private_data(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with surrogates in place of personal data and secrets.

    Who knows ``key`` can test guesses against the surrogates, so keep it secret.
    Without one, a random key is drawn that serves this call alone.
    """
    return private_data.replace_private_data(read(spark, folder, "documents"), key=key or secrets.token_hex(32))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return decontamination.find_contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    return main_text.extract_main_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labelled ones; the rest measure how right it is."""
    docs = read(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    labels = read(spark, folder, "labels").where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    labelled = docs.select("doc_id", "text").join(labels, "doc_id")
    scored = toxicity.fit_toxicity(labelled, key=F.col("doc_id")).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its WARC record tells, after all pages were written to bundles and read back."""
    path = work_dir(spark, "web-archive")
    web_archive.write_bundles(read(spark, folder, "pages"), path)
    return web_archive.read_bundles(spark, path, payload=False).select(
        F.col("record_id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").try_cast("long").alias("refers_to"))
