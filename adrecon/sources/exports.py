"""Loading folders of delimited text files exported from monitoring and spend tools.

Every cell is read as text and quoted cells may hold separators, quotes and
line breaks.  Cells that can't be read as the number or date they should be
become null (or 0 for amounts) and their rows are also kept apart, with the
raw text, so an export with bad cells neither stops a job nor hides them.
"""

from __future__ import annotations

import csv
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adrecon.functions.dates import day_first_date
from adrecon.plans.review import conform_spend, unreadable_amounts
from adrecon.session import materialize, work_dir, write_table
from adrecon.sources.tables import LAYOUT_KEYS, bind_key_columns, fold_header, read_spend_csv

#: Columns of each layout's log and their types.
LOG_COLUMNS = {
    "A": {
        "row_id": "bigint", "source_file": "string", "received_at": "timestamp_ntz", "datep": "date", "supportp": "string",
        "heurep": "string", "marque": "string", "message": "string", "produit": "string", "raison_sociale": "string",
        "format_sec": "int", "avant": "string", "apres": "string", "rang_e": "int", "encomb_e": "int",
    },
    "B": {
        "row_id": "bigint", "source_file": "string", "received_at": "timestamp_ntz", "date": "date", "chaine": "string",
        "n_mois": "int", "annee": "int", "annonceur": "string", "marque": "string", "produit": "string", "h_debut": "double",
        "h_fin": "double", "duree": "int", "code_ecran": "string", "programme_apres": "string", "programme_avant": "string",
        "position": "string", "rang": "int", "encombrement": "int", "storyboard": "string", "tm_pct": "double", "tme": "double",
    },
}
#: Which key field each key column is; keys are bound by the tolerant search that tables get, too.
_KEY_FIELDS = {
    "A": {"datep": "date", "supportp": "channel", "heurep": "time", "marque": "brand"},
    "B": {"date": "date", "chaine": "channel", "h_debut": "time", "marque": "brand"},
}


def _plain(header: str) -> str:
    """A header's letters and digits alone: ``H.Début`` and ``h_debut`` are the same, and so are ``TM%`` and ``tm_pct``."""
    return re.sub("[^a-z0-9]", "", fold_header(header.replace("%", " pct")).lower())


def load_spend_csv(spark: SparkSession, path: str, unreadable_path: str | None = None) -> DataFrame:
    """Conformed spend rows of a folder of CSV files that share one header.

    Rows whose amount is neither empty nor a plain decimal count as 0 and are
    also written to ``unreadable_path``.  Raises ValueError without an amount column.
    """
    raw = read_spend_csv(spark, path)
    spend = conform_spend(raw)
    write_table(unreadable_amounts(raw), unreadable_path or work_dir(spark, "unreadable-amounts"))
    return spend


def load_log_exports(spark: SparkSession, path: str, unreadable_path: str | None = None, sep: str = ",", layout: str = "A") -> DataFrame:
    """Log rows of a folder of text files whose headers differ in case, accents, punctuation and order.

    Dates are read day first.  Rows with an unreadable date have a null date
    and are also written to ``unreadable_path`` with ``date_text``.  Raises
    ValueError if a file lacks its date, channel, time or brand column.  A header is a file's first line.
    """
    columns, key_fields = LOG_COLUMNS[layout], _KEY_FIELDS[layout]
    file = F.col("_metadata.file_path")
    lines = spark.read.text(path).where("_metadata.file_block_start = 0").select(
        file.alias("file"), "value", F.monotonically_increasing_id().alias("at"))
    headers = lines.groupBy("file").agg(F.min_by("value", "at").alias("header")) \
        .groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    rows = None
    # One read for each distinct header, however many files share it.
    for header, files in sorted(headers):
        # Names that repeat get their place added, as a file may hold columns that nothing here reads.
        names = [name.strip() for name in next(csv.reader([header.lstrip("\ufeff")], delimiter=sep))]
        names = [n if n and n.lower() not in (x.lower() for x in names[:i]) else f"{n} {i}" for i, n in enumerate(names)]
        schema = StructType([StructField(n, StringType()) for n in names])
        cells = (spark.read.schema(schema).option("header", True).option("sep", sep)
                 .option("multiLine", True).option("escape", '"').csv(path).where(file.isin(files)))
        bound, found = bind_key_columns(cells, LAYOUT_KEYS[layout], layout), {_plain(n): n for n in reversed(names)}
        source = {c: bound[key_fields[c]] if c in key_fields else found.get(_plain(c)) for c in columns}
        text = lambda name: F.nullif(F.col(f"`{name.replace('`', '``')}`"), F.lit("")) if name else F.lit(None).cast("string")
        part = cells.select(*[text(source[c]).alias(c) for c in columns])
        rows = part if rows is None else rows.unionByName(part)
    if rows is None:
        raise ValueError(f"no log export with a header in {path}")
    date = next(c for c, field in key_fields.items() if field == "date")
    dated = rows.withColumn("date_text", F.col(date)).withColumn(date, day_first_date(F.col("date_text")))
    # Written, so that the text is parsed once for the rows set apart and for whatever reads the log.
    typed = materialize(spark, dated.select(*[F.col(c).try_cast(t).alias(c) for c, t in columns.items()], "date_text"), f"exports-{layout}")
    write_table(typed.where(F.col(date).isNull() & F.col("date_text").isNotNull()).drop(date),
                unreadable_path or work_dir(spark, "unreadable-dates"))
    return typed.drop("date_text")
