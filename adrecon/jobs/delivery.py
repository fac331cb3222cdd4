"""What happened to booked slots: delivery rates and value, claims, slots without a report, disputes between logs, restated reports.

Each job compares finished reconciliations, so it reads the written match
results instead of numbering a report first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecon.config import RECON
from adrecon.jobs.reconciliation import reconciliation
from adrecon.operators.matching import SLOT
from adrecon.plans import conform
from adrecon.plans.reconcile import NOT_AIRED, SHIFTED, Reconciliation
from adrecon.session import materialize, work_dir, write_by_folder
from adrecon.sources.tables import read_table


def _slots(r: Reconciliation) -> DataFrame:
    """Each client's slots of reconciled days with the airing that took them, if any."""
    late = F.abs(F.col("partner_minute") - F.col("minute")) > RECON.shift_minutes
    return r.matches.where(F.col("kind") == SLOT).select(
        "client", "channel_key", "date", F.col("id").alias("slot_id"), F.col("label").alias("plan_code"),
        F.col("partner").alias("row_id"), F.col("partner_minute").alias("air_minute"),
        F.when(late, F.lit(SHIFTED)).alias("shifted"))


def delivery_rate_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Share of booked slots aired on time, shifted, made good or missed, per log layout, client and month.

    A make-good counts in the month of the slot it settled, not the month it aired in.
    """
    month = F.trunc("date", "month").alias("month")
    zero = F.lit(0).cast("bigint")
    out = None
    for layout in ("A", "B"):
        r = reconciliation(spark, folder, layout)
        paired = F.col("row_id").isNotNull()
        slots = _slots(r).groupBy("client", month).agg(
            F.count(F.lit(1)).alias("booked"),
            F.count_if(paired & F.col("shifted").isNull()).alias("on_time"),
            F.count_if(paired & F.col("shifted").isNotNull()).alias("shifted"), zero.alias("made_good"))
        settled = r.make_goods.where(F.col("consumed_slot_id").isNotNull()).groupBy(
            "client", F.trunc("consumed_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("made_good"))
        settled = settled.select("client", "month", *[zero.alias(c) for c in ("booked", "on_time", "shifted")], "made_good")
        counts = slots.unionByName(settled).withColumn("layout", F.lit(layout))
        out = counts if out is None else out.unionByName(counts)
    kinds = ["booked", "on_time", "shifted", "made_good"]
    total = out.groupBy("layout", "client", "month").agg(*[F.sum(c).alias(c) for c in kinds]).withColumn(
        "missed", F.col("booked") - F.col("on_time") - F.col("shifted") - F.col("made_good"))
    return total.select("layout", "client", "month", F.col("booked").alias("booked_slots"),
                        *[(F.col(c) / F.col("booked") * 100).alias(f"{c}_pct")
                          for c in ("on_time", "shifted", "made_good", "missed")])


def _outcomes(r: Reconciliation, layout: str) -> DataFrame:
    """Each client's reported slots with their ``outcome``: on_time, shifted, made_good or missed."""
    settled = r.make_goods.where(F.col("consumed_slot_id").isNotNull()).select(
        "client", F.col("consumed_slot_id").alias("slot_id"), F.lit("made_good").alias("settled"))
    aired = F.when(F.col("row_id").isNotNull(), F.coalesce(F.when(F.col("shifted").isNotNull(), "shifted"), F.lit("on_time")))
    return _slots(r).join(settled, ["client", "slot_id"], "left").select(
        F.lit(layout).alias("layout"), "client", "slot_id", "date", F.coalesce(aired, "settled", F.lit("missed")).alias("outcome"))


def _prices(spark: SparkSession, folder: str) -> DataFrame:
    """Booked length and price of each slot; should a slot have several lines, the dearest counts."""
    lines = read_table(spark, folder, "slot_prices").groupBy("slot_id").agg(F.max(F.struct("net_price", "format_sec")).alias("line"))
    return lines.select("slot_id", "line.*")


def delivered_value(spark: SparkSession, folder: str) -> DataFrame:
    """Money booked per log layout, client and month, and how much of it aired on time, shifted, was made good or missed.

    Slots without a known price count as 0 and are counted apart; a make-good counts in the month of the slot it settled.
    """
    slots = _outcomes(reconciliation(spark, folder, "A"), "A").unionByName(_outcomes(reconciliation(spark, folder, "B"), "B"))
    priced = slots.join(_prices(spark, folder), "slot_id", "left")
    value, seconds = F.coalesce("net_price", F.lit(0)), F.coalesce("format_sec", F.lit(0))
    total = lambda amount, outcome=None: F.sum(amount if outcome is None else F.when(F.col("outcome") == outcome, amount).otherwise(0))
    out = priced.groupBy("layout", "client", F.trunc("date", "month").alias("month")).agg(
        total(value).cast("decimal(18,2)").alias("booked_value"),
        *[total(value, kind).cast("decimal(18,2)").alias(f"{kind}_value") for kind in ("on_time", "shifted", "made_good", "missed")],
        total(seconds).cast("bigint").alias("booked_seconds"), total(seconds, "missed").cast("bigint").alias("missed_seconds"),
        F.count_if(F.col("net_price").isNull()).alias("unpriced_slots"))
    delivered = F.try_divide((F.col("booked_value") - F.col("missed_value")).cast("double"), F.col("booked_value").cast("double")) * 100
    return out.select("layout", "client", "month", "booked_value", "on_time_value", "shifted_value", "made_good_value", "missed_value",
                      delivered.alias("delivered_pct"), "booked_seconds", "missed_seconds", "unpriced_slots")


def channel_claims(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Booked slots that no log saw and no make-good settled: what each channel still owes, with the price.

    The claims are written under ``path``, a folder for each channel, and read back.  ``missed_in`` names the
    logs whose report holds the slot.
    """
    a, b = (reconciliation(spark, folder, layout) for layout in ("A", "B"))
    held = _outcomes(a, "A").unionByName(_outcomes(b, "B")).groupBy("slot_id").agg(
        F.array_join(F.array_sort(F.collect_set("layout")), "").alias("missed_in"), F.bool_and(F.col("outcome") == "missed").alias("owed"))
    owed = materialize(spark, held.where("owed").drop("owed"), "owed-slots")
    booked = lambda r, claims: r.plan.join(claims, "slot_id").select(
        "slot_id", "missed_in", "brand", "channel_key", "date", "plan_code", "plan_minute")
    claims = booked(a, owed.where("missed_in <> 'B'")).unionByName(booked(b, owed.where("missed_in = 'B'")))
    claims = claims.join(_prices(spark, folder), "slot_id", "left").select(*claims.columns, "format_sec", "net_price")
    path = path or work_dir(spark, "claims")
    write_by_folder(claims, path, ["channel_key"], ("date", "slot_id"))
    return spark.read.schema(claims.schema).parquet(path).select(*claims.columns)


def campaign_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Audience that each client's spots reached per channel and month, and what a rating point cost.

    Ratings and costs are those of the layout B log and its report.  Only
    booked spots with both a rating and a price count towards the cost of a
    point; points of make-goods and extra spots are also summed apart.
    """
    r = reconciliation(spark, folder, "B")
    ratings = r.airings.groupBy("row_id").agg(F.max(F.nanvl("tm_pct", F.lit(None).cast("double"))).alias("rating"))
    spots = r.report_rows.where("row_id is not null and client is not null and channel_key is not null")
    spots = spots.join(ratings, "row_id", "left").join(_prices(spark, folder), "slot_id", "left")
    price = F.when(F.col("rating").isNotNull(), F.col("net_price"))
    points = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("rating"))), F.lit(0.0))
    out = spots.groupBy("client", "channel_key", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("spots"), F.count("rating").alias("rated_spots"), points(F.lit(True)).alias("rating_points"),
        points(F.col("slot_id").isNull()).alias("unbooked_points"), F.coalesce(F.sum(price), F.lit(0)).cast("decimal(18,2)").alias("cost"),
        points(price.isNotNull()).alias("paid_points"))
    return out.withColumn("cost_per_point", F.try_divide(F.col("cost").cast("double"), "paid_points")).drop("paid_points")


def unreported_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Booked slots that no layout A report shows, with the first reason that applies.

    'outside_window', 'brand_not_aired' (no client resolves to the brand),
    'channel_not_aired' (its clients never aired there) or 'day_not_aired'.
    """
    r = reconciliation(spark, folder, "A")
    reported = r.matches.where(F.col("kind") == SLOT).select(F.col("id").alias("slot_id")).distinct()
    brands = r.resolution.select(F.col("plan_key").alias("brand_key")).distinct().withColumn("brand_aired", F.lit(True))
    channels = (r.resolution.select("client", F.col("plan_key").alias("brand_key"))
                .join(r.airings.select("client", "channel_key").distinct(), "client")
                .select("brand_key", "channel_key").distinct().withColumn("channel_aired", F.lit(True)))
    inside = F.col("date").between(*map(F.lit, r.window)) if r.window else F.lit(False)
    reason = (F.when(~inside, "outside_window").when(F.col("brand_aired").isNull(), "brand_not_aired")
              .when(F.col("channel_aired").isNull(), "channel_not_aired").otherwise("day_not_aired"))
    return (r.plan.join(reported, "slot_id", "left_anti").join(brands, "brand_key", "left")
            .join(channels, ["brand_key", "channel_key"], "left")
            .select("slot_id", "brand", "channel_key", "date", "plan_code", "plan_minute", reason.alias("reason")))


def disputed_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Slots that one log reports as not aired while the other saw their spot, with that spot.

    Where several spellings of a client have a spot for the slot, the lowest row stands for them.
    """
    spot = ["row_id", "client", "date", "channel_key", "air_minute", "plan_code", F.col("shifted").alias("comment")]

    def seen(layout: str) -> DataFrame:
        return _slots(reconciliation(spark, folder, layout)).groupBy("slot_id").agg(
            F.min(F.when(F.col("row_id").isNotNull(), F.struct(*spot))).alias(layout))

    both = seen("A").join(seen("B"), "slot_id").where(F.col("A").isNull() != F.col("B").isNull())
    return both.select("slot_id", F.when(F.col("A").isNotNull(), "A").otherwise("B").alias("aired_in"),
                       F.coalesce("A", "B").alias("spot")).select("slot_id", "aired_in", "spot.*")


def report_restatements(spark: SparkSession, folder: str, sent_on: dt.date | None = None) -> DataFrame:
    """What rows received after ``sent_on`` changed in the layout A report sent that day.

    The report covers air dates up to the day before; without ``sent_on`` it
    is the log's last air date.  One row per airing or not-aired slot of a
    client that was added, removed, or has another code or comment.
    """
    log, plan = read_table(spark, folder, "airing_log_a"), read_table(spark, folder, "plan_cells")
    sent_on = sent_on or log.agg(F.max("datep")).first()[0]
    cutoff = sent_on - dt.timedelta(days=1) if sent_on else None
    sent, current = (Reconciliation(spark, log, plan, "A", cutoff) for _ in range(2))
    # Both reports hold every row of theirs up to the cutoff, so the log is conformed and the plan checked once for both.
    airings = materialize(spark, conform.conform_airings_a(log, current.window, carry=["received_at"]), "airings-A")
    received = airings.where(F.to_date("received_at") <= F.lit(sent_on).cast("date"))
    vars(current).update(airings=airings)
    vars(sent).update(airings=received, checked_plan=current.checked_plan)
    versions = [_entries(sent, "sent"), _entries(current, "current")]

    def of(version: str) -> Column:
        return F.max(F.when(F.col("version") == version, F.struct("date", "channel_key", "plan_code", "comment"))).alias(version)

    both = versions[0].unionByName(versions[1]).groupBy("client", "kind", "entry_id").agg(of("sent"), of("current"))
    same = F.struct("sent.plan_code", "sent.comment").eqNullSafe(F.struct("current.plan_code", "current.comment"))
    change = (F.when(F.col("sent").isNull(), "added").when(F.col("current").isNull(), "removed")
              .when(~same, "changed"))
    latest = F.coalesce("current", "sent")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "client", "kind", "entry_id", latest["date"].alias("date"), latest["channel_key"].alias("channel_key"), "change",
        F.col("sent.plan_code").alias("old_plan_code"), F.col("current.plan_code").alias("new_plan_code"),
        F.col("sent.comment").alias("old_comment"), F.col("current.comment").alias("new_comment"))


def _entries(r: Reconciliation, version: str) -> DataFrame:
    """The airings and not-aired slots of a report, written so that both versions are compared once."""
    missed = F.col("row_id").isNull() & (F.col("comment") == NOT_AIRED)
    rows = r.report_rows.select(
        "client", F.when(missed, "not_aired").otherwise("airing").alias("kind"),
        F.coalesce("row_id", "slot_id").alias("entry_id"), "date", "channel_key", "plan_code", "comment",
        F.lit(version).alias("version"))
    return materialize(r.spark, rows, f"report-{version}")
