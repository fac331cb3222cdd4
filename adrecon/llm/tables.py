"""Small helpers shared by the text operators: written key tables and row filters by id and text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecon.session import materialize

#: A written table of ids or hashes with at most this many rows (some 16 MB in memory) is broadcast.
BROADCAST_ROWS = 1_000_000


def written(spark: SparkSession, df: DataFrame, name: str,
            limit: int = BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """Write a narrow table once and count it; mark it for broadcast if it has at most ``limit`` rows."""
    table = materialize(spark, df, name)
    n = table.count()
    return (F.broadcast(table) if n <= limit else table), n


def text_digest(text_col: str) -> Column:
    """Tells texts of rows with the same id apart; null counts as the empty text."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def with_row_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row``, a key of id and text in which null ids come last, and ``text``."""
    return docs.select(F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), text_digest(text_col).alias("digest"))
                       .alias("row"), F.col(text_col).alias("text"))


def drop_rows(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose id and text digest are in the two-column table ``dropped``; every column is kept.

    The keys are written first: a short list is broadcast, so texts aren't
    shuffled; a long one takes an ordinary join.
    """
    keys, _ = written(docs.sparkSession, dropped.toDF("dropped_id", "dropped_digest").distinct(), "dropped-rows")
    return docs.join(keys, _is_row(docs, keys, id_col, text_col), "left_anti")


def keep_one_of_repeated(docs: DataFrame, rows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each id and text digest that the two-column table ``rows`` has more than once."""
    repeated = rows.toDF("dropped_id", "dropped_digest").groupBy("dropped_id", "dropped_digest").count().where("count > 1").drop("count")
    keys, n = written(docs.sparkSession, repeated, "repeated-rows")
    if n == 0:
        return docs
    same = _is_row(docs, keys, id_col, text_col)
    once = docs.join(keys, same, "left_semi").withColumn("digest of text", text_digest(text_col)) \
        .dropDuplicates([id_col, "digest of text"]).drop("digest of text")
    return docs.join(keys, same, "left_anti").unionByName(once)


def _is_row(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str) -> Column:
    return docs[id_col].eqNullSafe(keys["dropped_id"]) & (text_digest(text_col) == keys["dropped_digest"])
