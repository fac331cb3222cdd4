"""Reading the input tables and binding their columns.

Inputs are Parquet tables, one folder or file per table, named after the
table.  Airing logs come from monitoring exports whose headers drift between
exports, so their key fields are bound by a tolerant header search and a
missing key field stops the job with a clear message instead of producing an
empty report.
"""

from __future__ import annotations

import os
import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: A scan with at least this many splits (some 4 GB at Spark's default split size) is parallel enough as it is.
SMALL_SCAN_SPLITS = 32


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``, spread over the cluster's cores."""
    return spread(spark.read.parquet(os.path.join(folder, f"{name}.parquet")))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a small scan that yields fewer splits than the cluster has cores.

    A small table stored as one Parquet row group is read by a single task,
    and every row-wise parse after it then runs on one core.  A scan of
    ``SMALL_SCAN_SPLITS`` splits or more passes through unchanged, however many
    cores there are, so only small tables are ever shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SMALL_SCAN_SPLITS):
        return df.repartition(cores)
    return df


def read_spend_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read spend rows exported as CSV with a header line, a file or a folder of files with the same header.

    Every column is read as text; the spend conform step parses amounts and the
    year and month numbers itself, so a bad cell never fails the read.  Header
    names are trimmed and empty cells are null.
    """
    cells = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    cells = cells.toDF(*[c.strip() for c in cells.columns])
    return cells.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in cells.columns])


def fold_header(name: str) -> str:
    """A header in upper case without accents, with single spaces."""
    s = unicodedata.normalize("NFKD", str(name).strip())
    s = "".join(ch for ch in s if not unicodedata.combining(ch))
    return " ".join(s.upper().split())


def find_column(columns: list[str], candidates: list[str]) -> str | None:
    """First column, in table order, whose folded header contains a candidate."""
    wanted = [fold_header(c) for c in candidates]
    for col in columns:
        folded = fold_header(col)
        if any(w in folded for w in wanted):
            return col
    return None


# Header candidates of the key fields of each airing log layout.
LAYOUT_A_KEYS = {
    "date": ["datep", "date"],
    "channel": ["supportp", "support", "chaine", "station"],
    "time": ["heurep", "heure"],
    "brand": ["marque"],
}
LAYOUT_B_KEYS = {
    "date": ["date"],
    "channel": ["chaine", "chaîne", "support"],
    "time": ["h.debut", "h début", "heure debut", "hdeb", "début"],
    "brand": ["marque"],
}
LAYOUT_KEYS = {"A": LAYOUT_A_KEYS, "B": LAYOUT_B_KEYS}


def bind_key_columns(df: DataFrame, keys: dict[str, list[str]], layout: str) -> dict[str, str]:
    """Map each key field to a column of ``df`` or raise naming the missing ones."""
    bound = {field: find_column(df.columns, cands) for field, cands in keys.items()}
    missing = [field for field, col in bound.items() if col is None]
    if missing:
        raise ValueError(
            f"airing log layout {layout}: missing required column(s) {', '.join(missing)}; "
            f"columns present: {', '.join(df.columns)}"
        )
    return bound
