"""Conforming the raw inputs of the reconciliation: airing logs and plan workbooks.

Each function maps raw Spark DataFrames to conformed ones with fixed column
names and types; nothing is collected except the two dates of a log's
reconciliation window, which then reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adrecon.config import RECON
from adrecon.functions.dates import day_first_date
from adrecon.functions.text import WS_CLASS, brand_key, channel_key, trim_ws
from adrecon.functions.times import air_seconds_of, broadcast_minute, code_digits, code_parts, text_air_seconds, trim_code
from adrecon.operators.keys import with_key
from adrecon.session import materialize
from adrecon.sources.tables import LAYOUT_A_KEYS, LAYOUT_B_KEYS, bind_key_columns, find_column


def default_cutoff() -> dt.date:
    """The day before the run: the last day a monitoring export can be complete."""
    return dt.date.today() - dt.timedelta(days=1)


def log_date(raw: DataFrame, column: str) -> Column:
    """A log's air date.  Text is read day first; what can't be read as a day is null."""
    if isinstance(raw.schema[column].dataType, StringType):
        return day_first_date(F.col(column))
    return F.col(column).try_cast("date")


def date_window(df: DataFrame, date_col: str, cutoff: dt.date | None = None):
    """(first, last) air date of a log, the last capped by ``cutoff``; None if no date.

    One aggregate row reaches the driver; the bounds then filter the log at its scan.
    """
    cutoff = cutoff or default_cutoff()
    date = log_date(df, date_col)
    row = df.agg(F.min(date).alias("lo"), F.max(date).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], min(row["hi"], cutoff)


def window_table(spark, windows: dict[str, tuple | None]) -> DataFrame:
    """One row per layout that has a window: layout, date_min, date_max."""
    rows = [(k, v[0], v[1]) for k, v in sorted(windows.items()) if v is not None]
    return spark.createDataFrame(rows, "layout string, date_min date, date_max date")


def _optional(df: DataFrame, name: str, candidates: list[str], dtype: str) -> Column:
    if name in df.columns:
        return F.col(name).try_cast(dtype).alias(name)
    found = find_column(df.columns, candidates)
    return (F.col(found) if found else F.lit(None)).try_cast(dtype).alias(name)


def _in_window(date: Column, window) -> Column:
    if window is None:
        return F.lit(False)
    return date.between(F.lit(window[0]), F.lit(window[1]))


def _with_air_times(log: DataFrame, persist: bool) -> DataFrame:
    """The log with ``air_seconds`` and ``air_minute`` instead of the exported ``_time``; each distinct text is searched once."""
    dtype = log.schema["_time"].dataType
    if isinstance(dtype, StringType):
        timed = with_key(log, "_time", "air_seconds", text_air_seconds, persist)
    else:
        timed = log.withColumn("air_seconds", air_seconds_of(F.col("_time"), dtype))
    return timed.withColumn("air_minute", broadcast_minute(F.col("air_seconds"))).drop("_time")


def conform_airings_a(raw: DataFrame, window, persist: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """Layout A log inside its window, with trimmed names, keys and air time; columns in ``carry`` stay as they are.

    Raises ValueError when the date, channel, time or brand column is missing.
    """
    keys = bind_key_columns(raw, LAYOUT_A_KEYS, "A")
    date = log_date(raw, keys["date"])
    channel = trim_ws(F.col(keys["channel"]).cast("string"))
    client = trim_ws(F.col(keys["brand"]).cast("string"))
    payload = [
        _optional(raw, "message", ["message", "storyboard"], "string"),
        _optional(raw, "produit", ["produit"], "string"),
        _optional(raw, "raison_sociale", ["raisonsociale", "raison sociale", "raison_sociale"], "string"),
        _optional(raw, "format_sec", ["formatsec", "format"], "int"),
        _optional(raw, "avant", ["avant"], "string"),
        _optional(raw, "apres", ["apres", "après"], "string"),
        _optional(raw, "rang_e", ["range", "rang"], "int"),
        _optional(raw, "encomb_e", ["encombe", "encombrement"], "int"),
    ]
    out = (
        raw.where(_in_window(date, window))
        .select(
            F.col("row_id").cast("bigint").alias("row_id"),
            date.alias("date"),
            channel.alias("channel"),
            client.alias("client"),
            F.col(keys["time"]).alias("_time"),
            *payload, *carry,
        )
    )
    out = _with_air_times(out, persist)
    out = with_key(out, "channel", "channel_key", channel_key, persist)
    out = with_key(out, "client", "brand_key", brand_key, persist)
    return out.select("row_id", "date", "channel", "channel_key", "client", "brand_key", "air_seconds",
                      "air_minute", "message", "produit", "raison_sociale", "format_sec", "avant", "apres",
                      "rang_e", "encomb_e", *carry)


LAYOUT_B_PAYLOAD = [
    ("code_ecran", "string"), ("n_mois", "int"), ("annee", "int"), ("annonceur", "string"),
    ("produit", "string"), ("h_fin", "double"), ("duree", "int"), ("programme_apres", "string"),
    ("programme_avant", "string"), ("position", "string"), ("rang", "int"), ("encombrement", "int"),
    ("storyboard", "string"), ("tm_pct", "double"), ("tme", "double"),
]


def conform_airings_b(raw: DataFrame, window, channels=RECON.layout_b_channels,
                      persist: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """Layout B log inside its window and channel allow-list, with keys, air time and screen code.

    Columns in ``carry`` stay as they are.

    Raises ValueError when the date, channel, start time or brand column is missing.
    """
    keys = bind_key_columns(raw, LAYOUT_B_KEYS, "B")
    date = log_date(raw, keys["date"])
    payload = [_optional(raw, name, [name], dtype) for name, dtype in LAYOUT_B_PAYLOAD]
    out = (
        raw.where(_in_window(date, window))
        .select(
            F.col("row_id").cast("bigint").alias("row_id"),
            date.alias("date"),
            trim_ws(F.col(keys["channel"]).cast("string")).alias("channel"),
            trim_ws(F.col(keys["brand"]).cast("string")).alias("client"),
            F.col(keys["time"]).alias("_time"),
            *payload, *carry,
        )
    )
    out = with_key(_with_air_times(out, persist), "code_ecran", "screen_digits", code_digits, persist)
    out = with_key(out, "channel", "channel_key", channel_key, persist).where(F.col("channel_key").isin(*channels))
    out = with_key(out, "client", "brand_key", brand_key, persist)
    return out.select("row_id", "date", "channel", "channel_key", "client", "brand_key", "air_seconds",
                      "air_minute", "screen_digits", *[n for n, _ in LAYOUT_B_PAYLOAD], *carry)


def channel_vocabulary(conformed: DataFrame, base=RECON.base_channel_vocabulary) -> DataFrame:
    """Channel keys a sheet label may end with: those of the log plus the base channels."""
    spark = conformed.sparkSession
    seen = conformed.where(F.col("channel").isNotNull()).select("channel_key")
    fixed = spark.createDataFrame([(k,) for k in base], "channel_key string")
    return seen.unionByName(fixed).distinct()


def sheet_labels(sheet_names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Split each distinct plan sheet label into brand and channel.

    Among suffixes of 1 to 4 tokens whose channel key is in the vocabulary and
    that leave a non-empty brand, the longest wins; otherwise the last token is
    the channel.  Works on distinct labels, then joins back, so the fold runs
    once per label rather than once per plan row.
    """
    labels = (
        sheet_names.select("sheet_name").distinct()
        .withColumn("tokens", F.split(trim_ws(F.col("sheet_name")), f"{WS_CLASS}+"))
        .withColumn("n", F.size("tokens"))
    )
    cands = (
        labels.select(
            "sheet_name", "tokens", "n",
            F.explode(F.filter(F.sequence(F.lit(1), F.lit(4)), lambda k: k < F.col("n"))).alias("k"),
        )
        .withColumn("suffix", F.array_join(F.slice("tokens", F.col("n") - F.col("k") + 1, F.col("k")), " "))
        .withColumn("suffix_key", channel_key(F.col("suffix")))
        .join(vocabulary.withColumnRenamed("channel_key", "suffix_key"), "suffix_key", "left_semi")
        .groupBy("sheet_name")
        .agg(F.max_by(F.struct("k", "suffix"), F.col("k")).alias("best"))
    )
    out = labels.join(cands, "sheet_name", "left")
    last = F.element_at("tokens", -1)
    head = F.array_join(F.slice("tokens", 1, F.greatest(F.col("n") - 1, F.lit(1))), " ")
    channel = F.coalesce(F.col("best.suffix"), last)
    brand = F.when(
        F.col("best").isNotNull(),
        F.array_join(F.slice("tokens", 1, F.col("n") - F.col("best.k")), " "),
    ).when(F.col("n") > 1, head).otherwise(trim_ws(F.col("sheet_name")))
    return out.select(
        "sheet_name",
        brand.alias("brand"),
        brand_key(brand).alias("brand_key"),
        channel.alias("channel"),
        channel_key(channel).alias("channel_key"),
    )


def _with_plan_checks(plan_cells: DataFrame) -> DataFrame:
    """Plan rows with their trimmed code, parsed day and reject reason (null when kept).

    A plan repeats its days in every workbook, so each distinct text is parsed once.
    """
    checked = with_key(plan_cells.withColumn("_code", trim_code(F.col("plan_code"))), "date_raw", "date", day_first_date)
    reason = (
        F.when(F.col("row_no") <= 1, F.lit("header"))
        .when(F.col("plan_code").isNull() | (F.col("_code") == ""), F.lit("blank_code"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
    )
    return checked.withColumn("reason", reason)


def plan_rejects(plan_cells: DataFrame) -> DataFrame:
    """Plan workbook rows that cannot become booked slots, with the first reason that applies."""
    return (
        _with_plan_checks(plan_cells)
        .where(F.col("reason").isNotNull())
        .select("slot_id", "workbook", "sheet_name", "row_no", "date_raw", "plan_code", "reason")
    )


def with_code_parts(df: DataFrame, code_col: str, prefix: str = "") -> DataFrame:
    """Add the code's digits and its parsed parts as columns.

    The digits are a column of their own so the parts reference them instead
    of repeating the digit extraction in every part.
    """
    out = df.withColumn(f"{prefix}code_digits", code_digits(F.col(code_col)))
    parts = code_parts(F.col(f"{prefix}code_digits"))
    return out.withColumn(f"{prefix}parts", parts)


def check_plan(plan_cells: DataFrame) -> DataFrame:
    """Every plan row with its trimmed code, parsed day, code parts and reject reason.

    Parsing is the costly part of the plan, so callers that need both the
    kept and the rejected rows should write this once and filter it.
    """
    checked = _with_plan_checks(plan_cells).select(
        F.col("slot_id").cast("bigint").alias("slot_id"), "workbook", "sheet_name", "row_no", "date_raw",
        F.col("plan_code").alias("raw_code"), "date", F.col("_code").alias("plan_code"), "reason")

    def parts(code: Column) -> Column:
        digits = code_digits(code)
        return F.struct(digits.alias("digits"), code_parts(digits).alias("parts"))

    rows = with_key(checked, "plan_code", "code", parts)
    return rows.select("slot_id", "workbook", "sheet_name", "row_no", "date_raw", "raw_code", "date", "plan_code",
                       F.col("code.digits").alias("code_digits"), F.coalesce("code.parts.overnight", F.lit(False)).alias("overnight"),
                       F.col("code.parts.plan_minute").alias("plan_minute"), "reason")


def label_plan(checked: DataFrame, vocabulary: DataFrame, persist: bool = True) -> DataFrame:
    """Kept plan rows of ``check_plan`` with brand and channel read from their sheet label.

    With ``persist`` the (small) label table is written first, so the planner
    sees its real size and broadcasts it when it fits.
    """
    kept = checked.where(F.col("reason").isNull())
    labels = sheet_labels(kept, vocabulary)
    if persist:
        labels = materialize(kept.sparkSession, labels, "sheet-labels")
    return kept.join(labels, "sheet_name", "left").select(
        "slot_id", "workbook", "sheet_name", "brand", "brand_key", "channel", "channel_key",
        "date", "plan_code", "overnight", "plan_minute", "code_digits")


def conform_plan(plan_cells: DataFrame, vocabulary: DataFrame, persist: bool = True) -> DataFrame:
    """Booked slots: brand and channel from the sheet label, day, code and broadcast minute."""
    return label_plan(check_plan(plan_cells), vocabulary, persist)


def _parts(keys: DataFrame, key: str, part: str, others: DataFrame) -> DataFrame:
    """``keys`` with every part of ``key`` as long as some key in the only column of ``others``, in the column ``part``."""
    lengths = others.agg(F.collect_set(F.length(others.columns[0])).alias("_lengths"))
    n = F.length(key)
    parts = F.transform(F.filter("_lengths", lambda m: m <= n), lambda m: F.transform(
        F.sequence(F.lit(1), n - m + 1), lambda i: F.substring(F.col(key), i, m)))
    # The table of lengths has one row.
    return keys.crossJoin(F.broadcast(lengths)).select(*keys.columns, F.explode(F.array_distinct(F.flatten(parts))).alias(part))


def brand_resolution(clients: DataFrame, plan_keys: DataFrame) -> DataFrame:
    """Plan brand keys of each aired client: exact key match, else containment either way.

    ``clients`` has (client, client_key), ``plan_keys`` has (plan_key).  The
    containment fallback is run as two equi-joins on parts of the keys, only
    those as long as some key of the other side, so it never compares every
    client with every plan key, and a very long key has few parts.
    Empty keys never match.
    """
    clients = clients.where(F.col("client").isNotNull() & (F.col("client_key") != "")).distinct()
    plan_keys = plan_keys.where(F.col("plan_key").isNotNull() & (F.col("plan_key") != "")).distinct()
    exact = clients.join(plan_keys, clients["client_key"] == plan_keys["plan_key"]).select(
        "client", "client_key", "plan_key", F.lit("exact").alias("method")
    )
    rest = clients.join(exact.select("client").distinct(), "client", "left_anti")
    plan_subs = _parts(plan_keys, "plan_key", "client_key", rest.select("client_key"))
    plan_contains = rest.join(plan_subs, "client_key").select("client", "client_key", "plan_key")
    rest_subs = _parts(rest, "client_key", "plan_key", plan_keys)
    client_contains = rest_subs.join(plan_keys, "plan_key").select("client", "client_key", "plan_key")
    contains = plan_contains.unionByName(client_contains).distinct().withColumn("method", F.lit("contains"))
    return exact.unionByName(contains)
