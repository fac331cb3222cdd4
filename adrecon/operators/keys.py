"""Keys derived from text, computed once per distinct spelling.

Brand and channel spellings repeat across millions of rows while there are
only thousands of distinct ones, and their keys take a chain of Unicode and
regular-expression steps.  So the keys are computed on the distinct texts,
written as a small table, and joined back.  Because the table is written, the
planner knows its real size: under the broadcast threshold it ships to every
task and the wide log rows never move; above it the join is a shuffle join.
Channels and brands have a table each, so a few dozen channels are always
broadcast, however many brands there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrecon.session import materialize


def with_key(df: DataFrame, text_col: str, name: str, key: Callable[[Column], Column], persist: bool = True) -> DataFrame:
    """Add the column ``name``, the key of each text of ``text_col``; null texts have none.

    With ``persist`` the table of keys is written once, with no extra counting pass.
    """
    texts = df.select(F.col(text_col).alias("_text")).where("_text is not null").distinct()
    table = texts.select("_text", key(F.col("_text")).alias(name))
    if persist:
        table = materialize(df.sparkSession, table, f"{name}s")
    return df.join(table, df[text_col] == table["_text"], "left").drop("_text")
