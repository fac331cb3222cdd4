"""Plan-versus-aired reconciliation of every client, channel and day in one Spark plan.

Two monitoring layouts share the same stages and differ by profile:

* layout A (``aired_days``): only days with at least one airing are
  reconciled; planned days without airings give no rows and feed no backlog;
  there is no exact-code step;
* layout B (``full_calendar``): channels 2M and ALAOULA only; every day with
  an airing or a booked slot is reconciled; spots carrying a screen code are
  first paired with the booked break of the same code.

Stages: conform the log and the plan, resolve each aired client to its plan
brands, build the day groups (client, channel, date), match spots to slots
per group, flag shifts, settle unpaired spots against the make-good backlog,
report unused slots as not aired, and order each client's report.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecon.config import RECON, ReconConfig
from adrecon.operators.backlog import settle_make_goods
from adrecon.operators.matching import AIRING, SLOT, match_spots
from adrecon.operators.sequence import block_sequence
from adrecon.plans import conform
from adrecon.sources.tables import LAYOUT_KEYS, bind_key_columns
from adrecon.session import materialize

NOT_AIRED = "Non diffusé"
SHIFTED = "Décalage"

REPORT_COLUMNS = ["client", "seq", "row_id", "slot_id", "date", "channel_key", "channel", "air_minute",
                  "plan_minute", "plan_code", "comment"]
REPORT_COLUMNS_B = REPORT_COLUMNS + ["month", "year"]


@dataclass(frozen=True)
class Layout:
    name: str
    date_column: str
    exact_codes: bool
    full_calendar: bool


LAYOUT_A = Layout("A", "datep", exact_codes=False, full_calendar=False)
LAYOUT_B = Layout("B", "date", exact_codes=True, full_calendar=True)
LAYOUTS = {"A": LAYOUT_A, "B": LAYOUT_B}


class Reconciliation:
    """All stages of one layout's reconciliation over raw log and plan DataFrames.

    Stages are lazy DataFrames.  With ``persist`` the conformed log, the
    conformed plan and the match results are written once to the shared
    checkpoint folder and read back, so stages that use them several times
    do not recompute them and a lost executor does not restart the job.
    """

    def __init__(self, spark: SparkSession, log_raw: DataFrame, plan_cells: DataFrame,
                 layout: str = "A", cutoff: dt.date | None = None, cfg: ReconConfig = RECON,
                 persist: bool = True, positional: bool = False, window=None,
                 clients: DataFrame | None = None):
        """``window`` fixes the date window instead of deriving it from the log;
        ``clients`` (one ``client`` column, nulls allowed) limits the report to
        those clients, for incremental runs that redo only affected clients.
        """
        self.spark = spark
        self.log_raw = log_raw
        self.plan_cells = plan_cells
        self.layout = LAYOUTS[layout]
        self.cutoff = cutoff
        self.cfg = cfg
        self.persist = persist
        self.positional = positional
        self._window = window
        self.clients = clients

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(self.spark, df, f"{name}-{self.layout.name}") if self.persist else df

    # ---- conform -------------------------------------------------------
    @cached_property
    def window(self):
        if self._window is not None:
            return self._window
        keys = bind_key_columns(self.log_raw, LAYOUT_KEYS[self.layout.name], self.layout.name)
        return conform.date_window(self.log_raw, keys["date"], self.cutoff)

    @cached_property
    def airings(self) -> DataFrame:
        if self.layout.name == "A":
            df = conform.conform_airings_a(self.log_raw, self.window, self.persist)
        else:
            df = conform.conform_airings_b(self.log_raw, self.window, self.cfg.layout_b_channels, self.persist)
        return self._keep(df, "airings")

    @cached_property
    def client_airings(self) -> DataFrame:
        """Conformed airings of the clients this run reports on."""
        if self.clients is None:
            return self.airings
        wanted = self.clients.select(F.col("client").alias("_c")).distinct()
        return self.airings.join(wanted, self.airings["client"].eqNullSafe(wanted["_c"]), "left_semi")

    @cached_property
    def vocabulary(self) -> DataFrame:
        return conform.channel_vocabulary(self.airings, self.cfg.base_channel_vocabulary)

    @cached_property
    def checked_plan(self) -> DataFrame:
        """Every plan row parsed and checked once; kept and rejected rows are filtered from it."""
        return self._keep(conform.check_plan(self.plan_cells), "plan-checked")

    @cached_property
    def plan(self) -> DataFrame:
        """Booked slots: the conformed plan table that every later stage reads."""
        return self._keep(conform.label_plan(self.checked_plan, self.vocabulary, self.persist), "plan")

    @cached_property
    def resolution(self) -> DataFrame:
        clients = self.client_airings.select("client", F.col("brand_key").alias("client_key"))
        plan_keys = self.plan.select(F.col("brand_key").alias("plan_key"))
        return self._keep(conform.brand_resolution(clients, plan_keys), "resolution")

    # ---- groups --------------------------------------------------------
    @cached_property
    def resolved_clients(self) -> DataFrame:
        return self.resolution.select("client").distinct()

    @cached_property
    def group_airings(self) -> DataFrame:
        """Airings of clients with a plan, on a known channel: the ones that get matched."""
        a = self.client_airings.where(F.col("client").isNotNull() & F.col("channel").isNotNull())
        return a.join(self.resolved_clients, "client", "left_semi")

    @cached_property
    def client_slots(self) -> DataFrame:
        """Each client's booked slots: plan rows whose brand key resolves to the client.

        A slot booked under a brand that two client spellings resolve to
        appears once for each.
        """
        res = self.resolution.select("client", F.col("plan_key").alias("brand_key"))
        slots = self.plan.where(F.col("date").isNotNull()).join(res, "brand_key")
        if self.layout.full_calendar:
            lo, hi = self.window if self.window else (None, None)
            slots = slots.where(F.col("channel_key").isin(*self.cfg.layout_b_channels))
            slots = slots.where(F.col("date").between(F.lit(lo), F.lit(hi)) if lo else F.lit(False))
        return slots.select("client", "slot_id", "channel_key", "date", "channel", "plan_code",
                            "code_digits", "plan_minute")

    @cached_property
    def group_slots(self) -> DataFrame:
        if self.layout.full_calendar:
            return self.client_slots
        days = self.group_airings.select("client", "channel_key", "date").distinct()
        return self.client_slots.join(days, ["client", "channel_key", "date"], "left_semi")

    @cached_property
    def spine(self) -> DataFrame:
        keys = ["client", "channel_key", "date"]
        a = self.group_airings.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_airings"))
        s = self.group_slots.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_slots"))
        how = "full_outer" if self.layout.full_calendar else "left"
        return a.join(s, keys, how).select(
            *keys,
            F.coalesce("n_airings", F.lit(0)).cast("bigint").alias("n_airings"),
            F.coalesce("n_slots", F.lit(0)).cast("bigint").alias("n_slots"),
        )

    # ---- matching ------------------------------------------------------
    @cached_property
    def matches(self) -> DataFrame:
        """One row per group airing and group slot: partner, method, gap, both minutes and codes."""
        none = F.lit(None).cast("string")
        code = F.col("screen_digits") if self.layout.exact_codes else none
        airs = self.group_airings.select(
            "client", "channel_key", "date", F.lit(AIRING).alias("kind"), F.col("row_id").alias("id"),
            F.col("air_minute").alias("minute"), code.alias("code"), none.alias("label"))
        slot_code = F.col("code_digits") if self.layout.exact_codes else none
        slots = self.group_slots.select(
            "client", "channel_key", "date", F.lit(SLOT).alias("kind"), F.col("slot_id").alias("id"),
            F.col("plan_minute").alias("minute"), slot_code.alias("code"), F.col("plan_code").alias("label"))
        out = match_spots(airs.unionByName(slots), exact=self.layout.exact_codes,
                          positional=self.positional, cfg=self.cfg)
        return self._keep(out, "matches-positional" if self.positional else "matches")

    @cached_property
    def pairs(self) -> DataFrame:
        """Matched pairs with both minutes and the slot's code."""
        return self.matches.where((F.col("kind") == AIRING) & F.col("partner").isNotNull()).select(
            "client", "channel_key", "date", F.col("id").alias("row_id"), F.col("partner").alias("slot_id"),
            "method", "gap", F.col("minute").alias("air_minute"), F.col("partner_minute").alias("plan_minute"),
            F.col("partner_label").alias("plan_code"))

    def _shift(self) -> Column:
        return F.when(F.col("air_minute").isNotNull() & F.col("plan_minute").isNotNull()
                      & (F.abs(F.col("air_minute") - F.col("plan_minute")) > self.cfg.shift_minutes),
                      F.lit(SHIFTED))

    @cached_property
    def shift_flags(self) -> DataFrame:
        """Matched airings with their slot's code, flagged when aired too far from it."""
        return self.pairs.select("client", "row_id", "slot_id", "plan_code", "plan_minute",
                                 self._shift().alias("comment"))

    @cached_property
    def unaired(self) -> DataFrame:
        """Slots of a reconciled day that no airing took."""
        return self.matches.where((F.col("kind") == SLOT) & F.col("partner").isNull()).select(
            "client", "channel_key", "date", F.col("id").alias("slot_id"), F.col("label").alias("plan_code"),
            F.col("minute").alias("plan_minute"), F.month("date").alias("month"), F.year("date").alias("year"),
            F.lit(NOT_AIRED).alias("comment"))

    @cached_property
    def make_goods(self) -> DataFrame:
        airs = self.matches.where((F.col("kind") == AIRING) & F.col("partner").isNull()).select(
            "client", "channel_key", "date", F.col("id").alias("row_id"), F.col("minute").alias("air_minute"))
        return settle_make_goods(airs, self.unaired, self.cfg)

    @cached_property
    def labelled_airings(self) -> DataFrame:
        """Airings of ``matches`` with the make-good label of those left over."""
        labels = self.make_goods.select("client", F.col("row_id").alias("id"), "comment")
        return self.matches.where(F.col("kind") == AIRING).join(labels, ["client", "id"], "left")

    # ---- report --------------------------------------------------------
    @cached_property
    def passthrough(self) -> DataFrame:
        """Airings left unlabelled: no client, a client without plan, or no channel."""
        planned = self.resolved_clients.withColumn("_planned", F.lit(True))
        a = self.client_airings.join(planned, "client", "left")
        reason = (
            F.when(F.col("client").isNull(), F.lit("no_client"))
            .when(F.col("_planned").isNull(), F.lit("no_plan"))
            .when(F.col("channel").isNull(), F.lit("no_channel"))
        )
        return a.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_planned")

    @cached_property
    def channel_display(self) -> DataFrame:
        """One channel spelling per client and channel key: first airing's, else first slot's."""
        aired = (self.client_airings.where(F.col("client").isNotNull() & F.col("channel").isNotNull())
                 .groupBy("client", "channel_key")
                 .agg(F.min_by("channel", "row_id").alias("channel")))
        if not self.layout.full_calendar:
            return aired
        planned = (self.client_slots.groupBy("client", "channel_key")
                   .agg(F.min_by("channel", "slot_id").alias("slot_channel")))
        return aired.join(planned, ["client", "channel_key"], "full_outer").select(
            "client", "channel_key", F.coalesce("channel", "slot_channel").alias("channel"))

    @cached_property
    def report_rows(self) -> DataFrame:
        """Report rows before numbering, with the keys that order them; written, as numbering reads them twice."""
        b = self.layout.name == "B"
        month = F.col("n_mois") if b else F.lit(None).cast("int")
        year = F.col("annee") if b else F.lit(None).cast("int")
        passthrough = self.passthrough.select(
            "client", "row_id", F.lit(None).cast("bigint").alias("slot_id"), "date", "channel_key",
            "channel", "air_minute", F.lit(None).cast("int").alias("plan_minute"),
            F.lit(None).cast("string").alias("plan_code"), F.lit(None).cast("string").alias("comment"),
            month.alias("month"), year.alias("year"), F.lit(2).alias("_part"))
        display = self.channel_display.withColumnRenamed("channel", "_display")
        aired = self.labelled_airings.select(
            "client", "channel_key", "date", F.col("id").alias("row_id"), F.col("partner").alias("slot_id"),
            F.col("minute").alias("air_minute"), F.col("partner_minute").alias("plan_minute"),
            F.col("partner_label").alias("plan_code"), F.col("comment").alias("_mg"))
        if b:
            months = self.group_airings.select("client", "row_id", "n_mois", "annee")
            aired = aired.join(months, ["client", "row_id"])
        aired = (aired.join(display, ["client", "channel_key"], "left")
                 .select("client", "row_id", "slot_id", "date", "channel_key", F.col("_display").alias("channel"),
                         "air_minute", "plan_minute", "plan_code",
                         F.when(F.col("slot_id").isNotNull(), self._shift()).otherwise(F.col("_mg")).alias("comment"),
                         month.alias("month"), year.alias("year"), F.lit(0).alias("_part")))
        missed = self.unaired.join(display, ["client", "channel_key"], "left").select(
            "client", F.lit(None).cast("bigint").alias("row_id"), "slot_id", "date", "channel_key",
            F.col("_display").alias("channel"), F.lit(None).cast("int").alias("air_minute"), "plan_minute",
            "plan_code", "comment", "month", "year", F.lit(1).alias("_part"))
        return self._keep(aired.unionByName(missed).unionByName(passthrough), "report-rows")

    @cached_property
    def report(self) -> DataFrame:
        """The reconciled report of every client, numbered in report order."""
        rows = self.report_rows.join(
            self.resolved_clients.withColumn("_planned", F.lit(True)), "client", "left")
        planned = F.col("_planned").isNotNull()
        in_group = planned & (F.col("_part") != 2)
        # Blocks: 0 = a planned client's channel and day, 1 = its rows without
        # channel, 2 = a client without plan, numbered by row_id buckets.
        blk_a = F.when(in_group, F.lit(0)).when(planned, F.lit(1)).otherwise(F.lit(2))
        blk_b = F.when(in_group, F.col("channel_key"))
        blk_c = (F.when(in_group, F.datediff("date", F.lit("1970-01-01")).cast("bigint"))
                 .when(~planned, F.shiftright(F.col("row_id"), 12)))
        sort_minute = F.coalesce("air_minute", "plan_minute")
        keyed = rows.select(
            *[c for c in rows.columns if c not in ("_planned",)],
            blk_a.alias("_ba"), blk_b.alias("_bb"), blk_c.alias("_bc"),
            F.when(in_group, sort_minute).alias("_m"),
            F.when(in_group, F.when(F.col("_part") == 1, 0).otherwise(1)).alias("_na"),
            F.when(in_group & (F.col("_part") == 1), F.col("plan_minute")).alias("_pm"),
            F.when(in_group & (F.col("_part") == 1), F.col("slot_id")).alias("_sid"),
        )
        order = [F.asc_nulls_last("_m"), F.asc("_na"), F.asc_nulls_last("_pm"), F.asc("_sid"),
                 F.asc("row_id")]
        numbered = block_sequence(keyed, ["client"], ["_ba", "_bb", "_bc"], order)
        cols = REPORT_COLUMNS_B if self.layout.name == "B" else REPORT_COLUMNS
        return numbered.select(*cols)
