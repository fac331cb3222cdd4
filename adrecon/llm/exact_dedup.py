"""Exact duplicates by progressive refinement: equal length, then equal beginning, then equal whole text.

Each step looks closer at fewer rows.  Lengths and a hash of the first
characters are narrow columns; the digest of the whole text is computed only
for rows whose length and beginning occur more than once.  Texts themselves
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrecon.llm.tables import BROADCAST_ROWS, drop_rows, keep_one_of_repeated, text_digest, written
from adrecon.session import materialize

#: Characters that the second step compares.
PREFIX_CHARS = 128

#: A group of copies is large if it holds over this part of all rows.  So there are at most this many large groups.
LARGE_GROUPS = 100_000


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: Mapping[str, Column] | None = None, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """One row per row of ``docs``: the id, ``keep_id``, ``group_size``, ``kept``, then the ``carry`` expressions.

    Texts are equal when they are identical; null counts as the empty text.
    Of equal texts the row with the largest id stays.  Rows that repeat both
    id and text are one document and share its decision.  A row with a null id
    stays only if none of its group has an id.  An empty table gives no rows.
    """
    spark, carry = docs.sparkSession, dict(carry or {})
    text = F.coalesce(F.col(text_col), F.lit(""))
    length, head = F.octet_length(text), F.xxhash64(F.substring(text, 1, prefix_chars))

    outline = materialize(spark, docs.select(length.alias("length"), head.alias("head")), "outlines")
    lengths, _ = written(spark, outline.groupBy("length").count().where("count > 1").select("length"), "repeated-lengths")
    heads = outline.join(lengths, "length", "left_semi") \
        .groupBy("length", "head").count().where("count > 1") \
        .select(F.col("length").alias("same_length"), F.col("head").alias("same_head"))
    repeated, n = written(spark, heads, "repeated-beginnings")

    row = docs.select(F.col(id_col).alias("id"), text.alias("text"), length.alias("length"), head.alias("head"),
                      F.struct(F.lit(0).alias("none"), *[c.alias(name) for name, c in carry.items()]).alias("carried"))
    content = F.sha2("text", 256)
    if n <= BROADCAST_ROWS:
        # The short list of repeated beginnings goes to the texts; a text beyond it needs no digest.
        row = row.join(repeated, (row["length"] == repeated["same_length"]) & (row["head"] == repeated["same_head"]),
                       "left")
        content = F.when(F.col("same_head").isNotNull(), content).otherwise(F.concat_ws("-", "length", F.hex("head")))
    # With a longer list, moving texts to it would cost more than a digest of each.
    row = materialize(spark, row.select("id", "carried", content.alias("content")), "contents")

    groups = materialize(spark, row.groupBy("content").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                         .where("group_size > 1"), "groups-of-copies")
    # The rows of a large group stay where they are instead of meeting in one task.
    is_large = F.col("group_size") > row.count() / LARGE_GROUPS
    large = F.broadcast(groups.where(is_large))
    joined = row.join(large, "content").unionByName(
        row.join(large, "content", "left_anti").join(groups.where(~is_large), "content", "left"))
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    keep = F.when(size > 1, F.col("keep_id")).otherwise(F.col("id"))
    return joined.select(
        F.col("id").alias(id_col), keep.alias("keep_id"), size.alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), *[F.col("carried")[name].alias(name) for name in carry])


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    decided = materialize(docs.sparkSession, exact_duplicates(docs, id_col, text_col, {"digest": text_digest(text_col)})
                          .where("not kept or group_size > 1").select(F.col(id_col).alias("id"), "digest", "kept"), "decided-copies")
    left = drop_rows(docs, decided.where("not kept").select("id", "digest"), id_col, text_col)
    return keep_one_of_repeated(left, decided.where("kept").select("id", "digest"), id_col, text_col)
