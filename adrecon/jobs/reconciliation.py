"""Reconciliation jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the tables
(``airing_log_a``, ``airing_log_b``, ``plan_cells``) and returns a DataFrame.
Jobs that the monitoring desk runs stage by stage (conform, resolve, match,
label, report) are exposed separately so each stage can be inspected and
re-run on its own.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adrecon.functions.text import brand_key, brand_normalized, channel_key, fold, section_label
from adrecon.functions.times import broadcast_minute, fraction_air_seconds, text_air_seconds
from adrecon.operators.matching import AIRING
from adrecon.plans import conform
from adrecon.plans.reconcile import REPORT_COLUMNS, REPORT_COLUMNS_B, Reconciliation
from adrecon.session import read_by_folder, work_dir, write_by_folder, write_table
from adrecon.sources.exports import load_log_exports
from adrecon.sources.tables import read_table


def reconciliation(spark: SparkSession, folder: str, layout: str = "A",
                   cutoff: dt.date | None = None, **kw) -> Reconciliation:
    log = read_table(spark, folder, "airing_log_a" if layout == "A" else "airing_log_b")
    plan = read_table(spark, folder, "plan_cells")
    return Reconciliation(spark, log, plan, layout=layout, cutoff=cutoff, **kw)


# ---- keys and parsing ----------------------------------------------------

def channel_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every channel spelling of both logs with its folded text and matching key."""
    a = read_table(spark, folder, "airing_log_a").select(F.col("supportp").alias("channel_text"))
    b = read_table(spark, folder, "airing_log_b").select(F.col("chaine").alias("channel_text"))
    texts = a.unionByName(b).where(F.col("channel_text").isNotNull()).distinct()
    return texts.select("channel_text", fold(F.col("channel_text")).alias("folded"),
                        channel_key(F.col("channel_text")).alias("channel_key"))


def brand_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every brand spelling of both logs with its normalized text and plan lookup key."""
    a = read_table(spark, folder, "airing_log_a").select(F.col("marque").alias("brand_text"))
    b = read_table(spark, folder, "airing_log_b").select(F.col("marque").alias("brand_text"))
    texts = a.unionByName(b).where(F.col("brand_text").isNotNull()).distinct()
    return texts.select("brand_text", brand_normalized(F.col("brand_text")).alias("normalized"),
                        brand_key(F.col("brand_text")).alias("brand_key"))


def code_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every booked or screen break code read as digits, minutes and overnight flag."""
    p = read_table(spark, folder, "plan_cells").select(F.col("plan_code").alias("code"))
    b = read_table(spark, folder, "airing_log_b").select(F.col("code_ecran").alias("code"))
    codes = conform.with_code_parts(p.unionByName(b).where(F.col("code").isNotNull()).distinct(), "code")
    return codes.select("code", F.col("code_digits").alias("digits"), "parts.raw_minutes", "parts.clock_minute",
                        "parts.overnight", "parts.plan_minute")


def air_times_a(spark: SparkSession, folder: str) -> DataFrame:
    """Layout A air-time text parsed to seconds of day and broadcast minute."""
    secs = text_air_seconds(F.col("heurep"))
    return read_table(spark, folder, "airing_log_a").select(
        "row_id", secs.alias("air_seconds"), broadcast_minute(secs).alias("air_minute"))


def air_times_b(spark: SparkSession, folder: str) -> DataFrame:
    """Layout B start time (day fraction) as seconds of day and broadcast minute."""
    secs = fraction_air_seconds(F.col("h_debut"))
    return read_table(spark, folder, "airing_log_b").select(
        "row_id", secs.alias("air_seconds"), broadcast_minute(secs).alias("air_minute"))


# ---- conform -------------------------------------------------------------

def airing_window(spark: SparkSession, folder: str, cutoff: dt.date | None = None) -> DataFrame:
    """Reconciliation window of each log: first air date to the last, capped by the cutoff."""
    a = conform.date_window(read_table(spark, folder, "airing_log_a"), "datep", cutoff)
    b = conform.date_window(read_table(spark, folder, "airing_log_b"), "date", cutoff)
    return conform.window_table(spark, {"A": a, "B": b})


def airing_conform_a(spark: SparkSession, folder: str, cutoff: dt.date | None = None) -> DataFrame:
    """Conformed layout A log, written as a table and read back."""
    return reconciliation(spark, folder, "A", cutoff).airings


def airing_conform_b(spark: SparkSession, folder: str, cutoff: dt.date | None = None) -> DataFrame:
    """Conformed layout B log (2M and ALAOULA), written as a table and read back."""
    r = reconciliation(spark, folder, "B", cutoff)
    return r.airings.select("row_id", "date", "channel", "channel_key", "client", "brand_key", "air_seconds",
                            "air_minute", "screen_digits", "code_ecran", "n_mois", "annee", "annonceur",
                            "produit", "h_fin", "duree", "programme_apres", "programme_avant", "position",
                            "rang", "encombrement", "storyboard", "tm_pct", "tme")


def channel_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Channel keys each layout's sheet labels may end with."""
    out = None
    for layout in ("A", "B"):
        v = reconciliation(spark, folder, layout, persist=False).vocabulary
        v = v.select(F.lit(layout).alias("layout"), "channel_key")
        out = v if out is None else out.unionByName(v)
    return out


def sheet_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each plan sheet label split into brand and channel, with their keys (layout A vocabulary)."""
    r = reconciliation(spark, folder, "A", persist=False)
    return conform.sheet_labels(r.plan_cells, r.vocabulary)


def plan_conform(spark: SparkSession, folder: str, layout: str = "A") -> DataFrame:
    """Booked slots conformed from the plan workbook rows, written as a table and read back."""
    r = reconciliation(spark, folder, layout)
    rejects = r.checked_plan.where(F.col("reason").isNotNull()).select(
        "slot_id", "workbook", "sheet_name", "row_no", "date_raw", F.col("raw_code").alias("plan_code"), "reason")
    write_table(rejects, work_dir(spark, "plan-rejects"))
    return r.plan.drop("code_digits")


def plan_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Plan workbook rows kept apart from the booked slots, with the reason."""
    return conform.plan_rejects(read_table(spark, folder, "plan_cells"))


def brand_resolution(spark: SparkSession, folder: str, layout: str = "A") -> DataFrame:
    """Plan brand keys each aired client resolves to, and how."""
    return reconciliation(spark, folder, layout).resolution


# ---- groups --------------------------------------------------------------

def passthrough_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Layout A airings left unlabelled, with the reason."""
    return reconciliation(spark, folder, "A").passthrough.select("row_id", "client", "date", "channel", "reason")


def day_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Airings of each client, channel and day numbered by broadcast minute, untimed last."""
    a = reconciliation(spark, folder, "A").airings.where(
        F.col("client").isNotNull() & F.col("channel").isNotNull())
    keys = ["client", "channel_key", "date"]
    w = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("air_minute"), "row_id")
    return a.select("row_id", *keys, "air_minute", F.row_number().over(w).alias("seq"),
                    F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("n_in_day")) \
        .select("row_id", "client", "channel_key", "date", "air_minute", F.col("seq").cast("int"),
                F.col("n_in_day").cast("int"))


def day_spine_aired_days(spark: SparkSession, folder: str) -> DataFrame:
    """Layout A day groups: days with an airing, for clients with a plan."""
    return reconciliation(spark, folder, "A").spine


def day_spine_full_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Layout B day groups: days with an airing or a booked slot, for clients with a plan."""
    return reconciliation(spark, folder, "B").spine


def report_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Sections of the layout A report: one per client and channel."""
    d = reconciliation(spark, folder, "A").channel_display
    label = section_label(F.concat_ws(" - ", "client", "channel"))
    return d.select("client", "channel_key", "channel", label.alias("section_label"),
                    F.count(F.lit(1)).over(Window.partitionBy("client")).alias("n_sections"))


def channel_display(spark: SparkSession, folder: str) -> DataFrame:
    """Layout B channel spelling per client and channel key."""
    return reconciliation(spark, folder, "B").channel_display


# ---- matching ------------------------------------------------------------

def _pairs(r: Reconciliation, method: str | None) -> DataFrame:
    m = r.matches.where((F.col("kind") == AIRING) & F.col("partner").isNotNull())
    if method:
        m = m.where(F.col("method") == method)
    return m.select("client", "channel_key", "date", F.col("id").alias("row_id"),
                    F.col("partner").alias("slot_id"), "method", "gap")


def exact_code_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Layout B spots paired with the booked break carrying the same code."""
    r = reconciliation(spark, folder, "B")
    pairs = _pairs(r, "exact")
    digits = r.group_airings.select("client", "row_id", F.col("screen_digits").alias("digits"))
    return pairs.join(digits, ["client", "row_id"]).select(
        "client", "channel_key", "date", "row_id", "slot_id", "digits")


def slot_alignment(spark: SparkSession, folder: str, layout: str = "A") -> DataFrame:
    """Pairs made by the minimum-cost alignment step."""
    return _pairs(reconciliation(spark, folder, layout), "aligned").drop("method")


def nearest_free_slot(spark: SparkSession, folder: str, layout: str = "A") -> DataFrame:
    """Pairs made by the nearest-free-slot step."""
    return _pairs(reconciliation(spark, folder, layout), "nearest").drop("method")


def spot_matching(spark: SparkSession, folder: str, layout: str = "A") -> DataFrame:
    """All pairs of a layout with both minutes and the slot's code."""
    return reconciliation(spark, folder, layout).pairs.select(
        "client", "channel_key", "date", "row_id", "slot_id", "method", "air_minute", "plan_minute",
        "plan_code")


def positional_swap_matching(spark: SparkSession, folder: str, layout: str = "A") -> DataFrame:
    """Pairs made by the rank-and-swap alternative to the alignment step."""
    r = reconciliation(spark, folder, layout, positional=True)
    return _pairs(r, None).drop("gap")


def shift_flags(spark: SparkSession, folder: str, layout: str = "A") -> DataFrame:
    """Matched airings with their slot's code, flagged shifted beyond 60 minutes."""
    return reconciliation(spark, folder, layout).shift_flags.drop("plan_minute")


def unaired_slots(spark: SparkSession, folder: str, layout: str = "A") -> DataFrame:
    """Booked slots of reconciled days that no airing took."""
    r = reconciliation(spark, folder, layout)
    display = r.channel_display
    return r.unaired.join(display, ["client", "channel_key"], "left").select(
        "client", "channel_key", "channel", "date", "slot_id", "plan_code", "plan_minute", "month", "year",
        "comment")


def make_good_backlog(spark: SparkSession, folder: str, layout: str = "A") -> DataFrame:
    """Unpaired airings settled against the carried backlog of missed slots."""
    return reconciliation(spark, folder, layout).make_goods.select(
        "client", "channel_key", "date", "row_id", "comment", "consumed_minute")


def make_good_lag(spark: SparkSession, folder: str, layout: str = "B") -> DataFrame:
    """Each make-good spot with the missed slot it settled and how many days later it aired.

    A long lag means a client waited weeks for compensation; the per-row
    table lets a desk rank channels by how fast they make good.
    """
    mg = reconciliation(spark, folder, layout).make_goods.where(F.col("consumed_slot_id").isNotNull())
    return mg.select("client", "channel_key", "date", "row_id", "comment",
                     F.col("consumed_slot_id").alias("slot_id"), F.col("consumed_date").alias("missed_date"),
                     F.datediff("date", "consumed_date").alias("lag_days"))


# ---- reports -------------------------------------------------------------

def report_order(spark: SparkSession, folder: str, layout: str = "A") -> DataFrame:
    """Report row order of each client."""
    return reconciliation(spark, folder, layout).report.select("client", "row_id", "slot_id", "seq")


def reconcile_aired_days(spark: SparkSession, folder: str, cutoff: dt.date | None = None) -> DataFrame:
    """Whole layout A reconciliation, written partitioned by client and channel and read back."""
    r = reconciliation(spark, folder, "A", cutoff)
    return write_report(spark, r.report, work_dir(spark, "report-A"), REPORT_COLUMNS)


def reconcile_full_calendar(spark: SparkSession, folder: str, cutoff: dt.date | None = None) -> DataFrame:
    """Whole layout B reconciliation, written partitioned by client and channel and read back."""
    r = reconciliation(spark, folder, "B", cutoff)
    return write_report(spark, r.report, work_dir(spark, "report-B"), REPORT_COLUMNS_B)


def reports_from_exports(spark: SparkSession, logs: dict[str, str], plan_cells: DataFrame,
                         cutoff: dt.date | None = None, path: str | None = None) -> DataFrame:
    """Finished client reports of every layout in ``logs``, which names the folder of text exports of each.

    Each report is written under ``path`` with a folder for each client and
    channel and with all columns of its layout.  Rows with an unreadable date
    are kept there too, under ``unreadable-<layout>``, with their raw date text.
    Returns the reports together, with the columns they share.
    """
    path = path or work_dir(spark, "reports")
    reports = []
    for layout, folder in sorted(logs.items()):
        log = load_log_exports(spark, folder, f"{path}/unreadable-{layout}", layout=layout)
        report = Reconciliation(spark, log, plan_cells, layout=layout, cutoff=cutoff).report
        written = write_report(spark, report, f"{path}/report-{layout}", REPORT_COLUMNS_B if layout == "B" else REPORT_COLUMNS)
        reports.append(written.select(F.lit(layout).alias("layout"), *REPORT_COLUMNS))
    return reduce(DataFrame.unionByName, reports)


def write_report(spark: SparkSession, report: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Write a report partitioned by client and channel key, rows in seq order, and read it back.

    Range partitioning on (client, channel_key, seq) splits a large client
    over several tasks while keeping each file in seq order; file names
    follow the range order.  Only the partitions produced are replaced.

    Opening files takes most of the time, and ranges of small clients have far
    more of them than others.  So there are several ranges for each core,
    which Spark would otherwise join into one by their size.
    """
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    ranged = report.repartitionByRange(ranges, "client", "channel_key", "seq")
    write_by_folder(ranged.select(*columns), path, ["client", "channel_key"], ("seq",))
    return read_report(spark, path, columns, report.schema)


def read_report(spark: SparkSession, path: str, columns: list[str], schema) -> DataFrame:
    return read_by_folder(spark, path, schema).select(*columns)


def report_write(spark: SparkSession, folder: str, layout: str = "A") -> DataFrame:
    """The written report table read back, with the layout B month and year columns."""
    r = reconciliation(spark, folder, layout)
    cols = REPORT_COLUMNS_B if layout == "B" else REPORT_COLUMNS
    out = write_report(spark, r.report, work_dir(spark, f"report-{layout}"), cols)
    if layout == "A":
        out = out.withColumn("month", F.lit(None).cast("int")).withColumn("year", F.lit(None).cast("int"))
    return out


def client_delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per client, channel and month: counts of each delivery outcome in the layout B report."""
    r = reconciliation(spark, folder, "B")
    rows = r.report_rows.join(r.resolved_clients, "client", "left_semi").where(F.col("channel_key").isNotNull())
    c = F.col("comment")
    aired = F.col("row_id").isNotNull()

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return rows.groupBy("client", "channel_key", F.trunc("date", "month").alias("month")).agg(
        n(aired & F.col("slot_id").isNotNull() & c.isNull()).alias("on_time"),
        n(c == "Décalage").alias("shifted"),
        n(c == "Non diffusé").alias("not_aired"),
        n(c == "Compensation").alias("make_good"),
        n(c == "Compensation (loin)").alias("make_good_far"),
        n(c == "Passage supplémentaire").alias("extra"),
    )
