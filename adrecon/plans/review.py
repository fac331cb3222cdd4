"""Market spend review of every sector at once.

A review compares a sector's last three years present: yearly totals, media
mix, seasonality, top advertisers and their share of spend, supports per
medium, growth, and the numbers behind each chart.  Every table here is a
grouping or window over the conformed spend rows; segments (sectors) are a
grouping key, never a driver loop, so one plan covers all sectors.

Top-k rankings use ``row_number`` filters, which Spark turns into a partial
per-task limit before the shuffle, so a sector with millions of brands ships
only its candidates.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrecon.config import REVIEW, ReviewConfig
from adrecon.functions.text import trim_ws
from adrecon.operators.sequence import block_sequence
from adrecon.sources.tables import find_column

SPEND = "decimal(18,2)"
_AMOUNT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _amount_column(raw: DataFrame) -> str:
    found = next((c for c in raw.columns if "tarif" in c.strip().lower()), None)
    if found is None:
        raise ValueError("spend rows: no column whose header contains 'tarif'")
    return found


def _amount(text: Column) -> Column:
    """An optionally signed plain decimal with a point as its value; null for any other text."""
    return F.when(text.rlike(_AMOUNT), text.try_cast(SPEND))


def unreadable_amounts(raw: DataFrame) -> DataFrame:
    """Rows whose amount is neither empty nor a plain decimal, with ``amount_text``, the amount as it stands."""
    amount = F.col(f"`{_amount_column(raw)}`").cast("string")
    text = trim_ws(amount)
    return raw.where((text != "") & _amount(text).isNull()).withColumn("amount_text", amount)


def conform_spend(raw: DataFrame) -> DataFrame:
    """Spend rows with trimmed sector names and amounts read from text.

    The amount column is the first whose header contains 'tarif' (any case).
    An amount that isn't a plain decimal (empty, words, comma decimals, '-')
    counts as 0.
    """
    def col(name: str, candidates: list[str]) -> Column:
        found = name if name in raw.columns else find_column(raw.columns, candidates)
        return F.col(found) if found else F.lit(None)

    spend = _amount(trim_ws(F.col(f"`{_amount_column(raw)}`").cast("string")))
    return raw.select(
        trim_ws(col("secteur", ["secteur"]).cast("string")).alias("sector"),
        trim_ws(col("sous_secteur", ["soussecteur", "sous secteur"]).cast("string")).alias("sub_sector"),
        col("anp", ["anp"]).try_cast("int").alias("year"),
        col("moisp", ["moisp"]).try_cast("int").alias("month"),
        col("media", ["media"]).cast("string").alias("media"),
        col("supportp", ["supportp", "support"]).cast("string").alias("support"),
        col("marque", ["marque"]).cast("string").alias("brand"),
        F.coalesce(spend, F.lit(0).cast(SPEND)).alias("spend"),
    )


def select_segment(spend: DataFrame, sector: str = "", sub_sectors: list[str] | None = None) -> DataFrame:
    """Rows of one review selection: a sector and optionally some of its sub-sectors."""
    sector = (sector or "").strip()
    subs = [s.strip() for s in (sub_sectors or [])]
    out = spend
    if sector:
        out = out.where(F.col("sector") == sector)
    if subs:
        out = out.where(F.col("sub_sector").isin(*subs))
    return out


def selection_key(sector: Column, label: Column) -> Column:
    """One text for a sector and the label of a selection of it; ``selection_parts`` reads it."""
    return F.to_json(F.array(sector, label))


def selection_parts(key: Column) -> Column:
    """The sector and the label of a selection key, as an array."""
    return F.from_json(key, "array<string>")


def select_segments(spend: DataFrame, selections: DataFrame) -> DataFrame:
    """Spend rows of many review selections at once, with the selection's key as their sector.

    ``selections`` has ``secteur`` and ``segment_label``: the sector's own name
    for all of it, or sub-sectors joined by ' + '.  Rows that several
    selections share appear once for each.
    """
    wanted = selections.select("secteur", "segment_label").where("secteur is not null and segment_label is not null").distinct()
    wanted = wanted.select(
        selection_key(F.col("secteur"), F.col("segment_label")).alias("selection"), trim_ws(F.col("secteur")).alias("sector"),
        F.when(F.col("secteur") != F.col("segment_label"), F.split("segment_label", r" \+ ")).alias("parts"))
    whole = spend.join(wanted.where("parts is null").select("selection", "sector"), "sector")
    parts = wanted.where("parts is not null").select("selection", "sector", F.explode("parts").alias("part"))
    some = parts.select("selection", "sector", trim_ws(F.col("part")).alias("sub_sector")).distinct()
    rows = whole.unionByName(spend.join(some, ["sector", "sub_sector"]))
    return rows.drop("sector").withColumnRenamed("selection", "sector")


def facets(spend: DataFrame) -> DataFrame:
    """Each sector with its sorted sub-sectors, sorted years and row count."""
    s = spend.where(F.col("sector").isNotNull() & (F.col("sector") != ""))
    return s.groupBy("sector").agg(
        F.array_sort(F.collect_set("sub_sector")).alias("sub_sectors"),
        F.array_sort(F.collect_set("year")).alias("years"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _sum(c: str = "spend") -> Column:
    return F.sum(c).cast(SPEND)


def _zero() -> Column:
    return F.lit(0).cast(SPEND)


def _pct(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double")) * 100


def _growth(new: Column, old: Column) -> Column:
    return F.when(old != 0, (new - old).cast("double") / F.abs(old).cast("double") * 100)


BASE_KEYS = ["sector", "year", "month", "media", "support", "brand"]

#: Most rows that differ in their keys, so a task that sums this many holds nearly as many sums, some 100 MB.
ROWS_PER_TASK = 250_000


def summed(rows: DataFrame) -> DataFrame:
    """Spend summed per ``BASE_KEYS``, with the largest single row; ``rows`` has ``spend`` and ``max_spend``.

    Rows are dealt out by their keys first, to more tasks the more rows there
    are.  Summing where they are read would save little and hold the sums of a whole file split in memory.
    """
    tasks = max(-(-rows.count() // ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(tasks, *BASE_KEYS).groupBy(*BASE_KEYS).agg(
        F.sum("spend").cast(SPEND).alias("spend"), F.max("max_spend").alias("max_spend"))


class SpendReview:
    """Review tables of every sector of a conformed spend DataFrame.

    With ``persist`` the tables derive from one base aggregate, written once:
    spend summed per sector, year, month, medium, support and brand, with the
    largest single row (``max_spend``, for "any row above 0" rules).  Tables
    that others build on are written once, too.  Without it every table
    aggregates the spend rows directly, which suits a single table.
    ``spend`` may hold sums already, with ``max_spend`` beside them.
    """

    def __init__(self, spend: DataFrame, cfg: ReviewConfig = REVIEW, persist: bool = False):
        self.cfg = cfg
        self.persist = persist
        rows = spend.where(F.col("sector").isNotNull() & (F.col("sector") != ""))
        rows = rows.select(*BASE_KEYS, "spend", F.col("max_spend" if "max_spend" in spend.columns else "spend").alias("max_spend"))
        if persist:
            self.rows = self._keep(summed(rows), "spend-base")
        else:
            self.rows = rows

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table every review table reads, so later joins see its real (small) size."""
        if not self.persist:
            return df
        from adrecon.session import materialize

        return materialize(df.sparkSession, df, name)

    @property
    def known(self) -> list[str]:
        return list(self.cfg.media_order)

    def _media_name(self, code: Column) -> Column:
        names = F.create_map(*[F.lit(x) for k, v in self.cfg.media_names.items() for x in (k, v)])
        return F.coalesce(F.try_element_at(names, code), code)

    # ---- years and totals ---------------------------------------------
    @cached_property
    def years(self) -> DataFrame:
        """(sector, year) present: the sector's distinct non-null years."""
        return self.rows.where(F.col("year").isNotNull()).select("sector", "year").distinct()

    @cached_property
    def review_years(self) -> DataFrame:
        ys = self.years.groupBy("sector").agg(F.sort_array(F.collect_list("year"), asc=False).alias("ys"))
        return self._keep(ys.select(
            "sector",
            F.col("ys")[0].alias("year_last"),
            F.try_element_at("ys", F.lit(2)).alias("year_prev"),
            F.try_element_at("ys", F.lit(3)).alias("year_prev2"),
            F.size("ys").alias("n_years"),
        ), "review-years")

    @cached_property
    def total_by_year(self) -> DataFrame:
        return self._keep(self.rows.where(F.col("year").isNotNull()).groupBy("sector", "year")
                          .agg(_sum().alias("total")), "total-by-year")

    @cached_property
    def latest_rows(self) -> DataFrame:
        """The segment's rows of its latest year."""
        last = self.review_years.select("sector", F.col("year_last").alias("year"))
        return self.rows.join(last, ["sector", "year"])

    @cached_property
    def media_cells(self) -> DataFrame:
        """Spend per (sector, year present, non-null media)."""
        return (self.rows.where(F.col("year").isNotNull() & F.col("media").isNotNull())
                .groupBy("sector", "year", "media").agg(_sum().alias("spend")))

    @cached_property
    def year_media_matrix(self) -> DataFrame:
        seen = self.rows.where(F.col("media").isNotNull()).select("sector", "media").distinct()
        known = self.rows.select("sector").distinct().select(
            "sector", F.explode(F.array(*[F.lit(m) for m in self.known])).alias("media"))
        media = seen.unionByName(known).distinct()
        spine = self.years.join(media, "sector")
        return spine.join(self.media_cells, ["sector", "year", "media"], "left").select(
            "sector", "year", "media", F.coalesce("spend", _zero()).alias("spend"))

    @cached_property
    def seasonality(self) -> DataFrame:
        yrs = (self.rows.where(F.col("year").isNotNull() & F.col("month").isNotNull())
               .select("sector", "year").distinct())
        spine = yrs.select("sector", "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
        cells = (self.rows.where(F.col("year").isNotNull() & F.col("month").between(1, 12))
                 .groupBy("sector", "year", "month").agg(_sum().alias("spend")))
        return self._keep(spine.join(cells, ["sector", "year", "month"], "left").select(
            "sector", "year", "month", F.coalesce("spend", _zero()).alias("spend")), "seasonality")

    @cached_property
    def media_year_totals(self) -> DataFrame:
        known = self.media_cells.where(F.col("media").isin(*self.known))
        spine = self.years.select("sector", "year", F.explode(F.array(*[F.lit(m) for m in self.known]))
                                  .alias("media"))
        return self._keep(spine.join(known, ["sector", "year", "media"], "left").select(
            "sector", "media", "year", F.coalesce("spend", _zero()).alias("spend")), "media-year-totals")

    @cached_property
    def medias_present(self) -> DataFrame:
        positive = F.collect_set(F.when((F.col("max_spend") > 0) & F.col("media").isin(*self.known), F.col("media")))
        got = self.rows.groupBy("sector").agg(positive.alias("_got"))
        ordered = F.filter(F.array(*[F.lit(m) for m in self.known]), lambda m: F.array_contains("_got", m))
        return self._keep(got.select("sector", ordered.alias("medias")), "medias-present")

    @cached_property
    def media_mix(self) -> DataFrame:
        last = self.review_years.select("sector", F.col("year_last").alias("year"))
        cells = self.year_media_matrix.join(last, ["sector", "year"])
        w = Window.partitionBy("sector")
        with_total = cells.withColumn("_total", F.sum("spend").over(w))
        return self._keep(with_total.where((F.col("spend") > 0) & (F.col("_total") != 0)).select(
            "sector", "year", "media", "spend", _pct(F.col("spend"), F.col("_total")).alias("share_pct")), "media-mix")

    @cached_property
    def media_share_by_year(self) -> DataFrame:
        totals = self.media_cells.groupBy("sector", "year").agg(F.sum("spend").alias("_year_total"))
        included = (self.media_year_totals.groupBy("sector", "media").agg(F.sum("spend").alias("_all"))
                    .where(F.col("_all") > 0).select("sector", "media"))
        order = F.create_map(*[F.lit(x) for i, m in enumerate(self.cfg.chart_media_order)
                               for x in (m, i + 1)])
        cells = self.media_year_totals.join(included, ["sector", "media"]).join(totals, ["sector", "year"], "left")
        share = F.when((F.col("spend") > 0) & (F.col("_year_total") != 0),
                       F.try_divide(F.col("spend").cast("double"), F.col("_year_total").cast("double")))
        return cells.select("sector", "year", "media", F.try_element_at(order, F.col("media")).alias("media_order"),
                            share.alias("share"))

    # ---- rankings --------------------------------------------------------
    def _top(self, rows: DataFrame, keys: list[str], n: int) -> DataFrame:
        sums = rows.where(F.col("brand").isNotNull()).groupBy(*keys, "brand").agg(_sum().alias("spend"))
        w = Window.partitionBy(*keys).orderBy(F.desc("spend"), F.asc("brand"))
        return sums.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)

    @cached_property
    def top_advertisers_by_year(self) -> DataFrame:
        rows = self.rows.where(F.col("year").isNotNull())
        return self._keep(self._top(rows, ["sector", "year"], self.cfg.top_n).select(
            "sector", "year", "rank", "brand", "spend"), "top-advertisers-by-year")

    @cached_property
    def top_advertisers_media(self) -> DataFrame:
        rows = self.latest_rows.where(F.col("media").isin(*self.known))
        return self._keep(self._top(rows, ["sector", "media", "year"], self.cfg.top_n).select(
            "sector", "media", "year", "rank", "brand", "spend"), "top-advertisers-media")

    @cached_property
    def share_of_spend(self) -> DataFrame:
        last = self.review_years.select("sector", F.col("year_last").alias("year"))
        tops = self.top_advertisers_by_year.join(last, ["sector", "year"])
        totals = self.total_by_year.where(F.col("total") != 0)
        return tops.join(totals, ["sector", "year"]).select(
            "sector", "year", "rank", "brand", "spend", _pct(F.col("spend"), F.col("total")).alias("sos_pct"))

    @cached_property
    def advertiser_moves(self) -> DataFrame:
        """Every advertiser of a sector's two latest years: spend, share and rank in both, and what became of it."""
        pair = self.review_years.where(F.col("year_prev").isNotNull()).select("sector", "year_last", "year_prev")
        last = (F.col("year") == F.col("year_last")).alias("is_last")
        sums = (self.rows.where(F.col("brand").isNotNull()).join(pair, "sector")
                .where(F.col("year").isin(F.col("year_last"), F.col("year_prev")))
                .groupBy("sector", last, "brand").agg(_sum().alias("spend")))
        # Advertisers of like size form a block, so a sector's long tail isn't ranked in one task.
        size = (-F.floor(F.log2(F.greatest(F.col("spend").cast("double"), F.lit(1.0))) * 4)).alias("size")
        ranked = block_sequence(self._keep(sums.select("*", size), "advertiser-years"), ["sector", "is_last"], ["size"],
                                [F.desc("spend"), F.asc("brand")], "rank")
        moves = ranked.groupBy("sector", "brand").agg(*[
            F.max(F.when(F.col("is_last") == is_last, F.col(c))).alias(f"{c}_{name}")
            for name, is_last in (("last", True), ("prev", False)) for c in ("spend", "rank")])
        totals = self.total_by_year
        for name in ("last", "prev"):
            pair = pair.join(totals.select("sector", F.col("year").alias(f"year_{name}"), F.col("total").alias(f"total_{name}")),
                             ["sector", f"year_{name}"], "left")
        now, before = F.coalesce("spend_last", _zero()), F.coalesce("spend_prev", _zero())
        status = (F.when(F.col("rank_prev").isNull(), "new").when(F.col("rank_last").isNull(), "left").otherwise("stayed"))
        return moves.join(pair, "sector").select(
            "sector", "brand", status.alias("status"), now.alias("spend_last"), before.alias("spend_prev"),
            _growth(now, before).alias("growth_pct"), _pct(now, F.col("total_last")).alias("sos_last"),
            _pct(before, F.col("total_prev")).alias("sos_prev"), "rank_last", "rank_prev")

    @cached_property
    def media_latest_totals(self) -> DataFrame:
        """Each known medium's latest-year spend per sector, over all its rows."""
        return (self.latest_rows.where(F.col("media").isin(*self.known))
                .groupBy("sector", "media").agg(_sum().alias("total")))

    @cached_property
    def share_of_spend_media(self) -> DataFrame:
        totals = self.media_latest_totals.where(F.col("total") != 0)
        return self.top_advertisers_media.join(totals, ["sector", "media"]).select(
            "sector", "media", "rank", "brand", "spend", _pct(F.col("spend"), F.col("total")).alias("sos_pct"))

    @cached_property
    def support_split(self) -> DataFrame:
        rows = self.latest_rows.where(F.col("media").isin(*self.known) & F.col("support").isNotNull())
        sums = rows.groupBy("sector", "media", "support").agg(_sum().alias("spend"))
        w = Window.partitionBy("sector", "media")
        shared = sums.withColumn("_total", F.sum("spend").over(w)).withColumn(
            "share_pct", _pct(F.col("spend"), F.col("_total")))
        small = F.coalesce(F.col("share_pct") < self.cfg.support_min_pct, F.lit(False))
        main = shared.where(~small)
        ranked = main.withColumn("position", F.row_number().over(
            Window.partitionBy("sector", "media").orderBy(F.desc("spend"), F.asc("support"))))
        kept = ranked.where(F.col("position") <= self.cfg.support_top_n)
        others = (shared.where(small).groupBy("sector", "media")
                  .agg(_sum().alias("spend"), F.first("_total").alias("_total"))
                  .where(F.col("spend") > 0))
        n_main = kept.groupBy("sector", "media").agg(F.count(F.lit(1)).alias("_n"))
        autres = others.join(n_main, ["sector", "media"], "left").select(
            "sector", "media", (F.coalesce("_n", F.lit(0)) + 1).cast("int").alias("position"),
            F.lit("Autres").alias("support"), "spend", _pct(F.col("spend"), F.col("_total")).alias("share_pct"))
        main = kept.select("sector", "media", F.col("position").cast("int"), "support", "spend", "share_pct")
        return self._keep(main.unionByName(autres), "support-split")

    # ---- headline figures ----------------------------------------------
    @cached_property
    def peak_and_dominant(self) -> DataFrame:
        labels = F.array(*[F.lit(x) for x in self.cfg.month_labels])
        ry = self.review_years.select("sector", F.col("year_last").alias("year"))
        seas = self.seasonality.join(ry, ["sector", "year"])
        peak = seas.groupBy("sector").agg(
            F.max_by("month", F.struct(F.col("spend"), -F.col("month"))).alias("peak_month"),
            F.max_by("spend", F.struct(F.col("spend"), -F.col("month"))).alias("peak_value"))
        dom = self.media_mix.groupBy("sector").agg(
            F.min_by("media", F.struct(-F.col("share_pct"), F.col("media"))).alias("dominant_media"),
            F.max("share_pct").alias("dominant_pct"))
        return ry.join(peak, "sector", "left").join(dom, "sector", "left").select(
            "sector", "year", F.col("peak_month").cast("int"),
            F.when(F.col("peak_month").isNotNull(), F.element_at(labels, F.col("peak_month"))).alias("peak_label"),
            F.col("peak_value").cast(SPEND).alias("peak_value"),
            "dominant_media", F.coalesce("dominant_pct", F.lit(0.0)).alias("dominant_pct"))

    @cached_property
    def peak_months(self) -> DataFrame:
        labels = F.array(*[F.lit(x) for x in self.cfg.month_labels])
        w = Window.partitionBy("sector", "year").orderBy(F.desc("spend"), F.asc("month"))
        top = self.seasonality.where(F.col("spend") > 0).withColumn("rank", F.row_number().over(w))
        return top.where(F.col("rank") <= 3).select(
            "sector", "year", F.col("rank").cast("int"), "month",
            F.element_at(labels, F.col("month")).alias("month_label"), "spend")

    @cached_property
    def segment_kpis(self) -> DataFrame:
        ry = self.review_years
        t = self.total_by_year

        def total_for(col: str, alias: str) -> DataFrame:
            return t.select("sector", F.col("year").alias(col), F.col("total").alias(alias))

        k = (ry.join(total_for("year_last", "total_last"), ["sector", "year_last"], "left")
             .join(total_for("year_prev", "total_prev"), ["sector", "year_prev"], "left")
             .join(total_for("year_prev2", "total_prev2"), ["sector", "year_prev2"], "left"))
        sos = self.share_of_spend.groupBy("sector").agg(
            F.min_by("brand", "rank").alias("top1_brand"),
            F.min_by("spend", "rank").alias("top1_spend"),
            F.min_by("sos_pct", "rank").alias("top1_sos"),
            F.sum(F.when(F.col("rank") <= 3, F.col("sos_pct"))).alias("_top3"),
            F.count(F.lit(1)).alias("_n"))
        out = k.join(sos, "sector", "left")
        tl = F.coalesce("total_last", _zero())
        tp = F.coalesce("total_prev", _zero())
        tp2 = F.coalesce("total_prev2", _zero())
        return self._keep(out.select(
            "sector", "year_last", tl.alias("total_last"), tp.alias("total_prev"), tp2.alias("total_prev2"),
            _growth(tl, tp).alias("evol_vs_prev"), _growth(tl, tp2).alias("evol_vs_prev2"),
            "top1_brand", "top1_spend", F.coalesce("top1_sos", F.lit(0.0)).alias("top1_sos"),
            F.when(F.col("_n") >= 2, F.col("_top3")).alias("top3_sos"),
        ), "segment-kpis")

    @cached_property
    def media_kpis(self) -> DataFrame:
        ry = self.review_years.select("sector", "year_last", "year_prev")
        myt = self.media_year_totals
        last = myt.join(ry.select("sector", F.col("year_last").alias("year")), ["sector", "year"]) \
            .where(F.col("spend") > 0).select("sector", "media", F.col("spend").alias("media_last"))
        prev = myt.join(ry.select("sector", F.col("year_prev").alias("year")), ["sector", "year"]) \
            .select("sector", "media", F.col("spend").alias("media_prev"))
        sup = self.support_split.where(F.col("position") == 1).select(
            "sector", "media", F.upper(F.replace(F.col("support"), F.lit("_"), F.lit(" "))).alias("top_support"),
            F.col("spend").alias("_sup_spend"))
        lead = self.share_of_spend_media.where(F.col("rank") == 1).select(
            "sector", "media", F.col("brand").alias("top1_brand"), F.col("sos_pct").alias("top1_sos"))
        out = (last.join(prev, ["sector", "media"], "left").join(sup, ["sector", "media"], "left")
               .join(lead, ["sector", "media"], "left"))
        mp = F.coalesce("media_prev", _zero())
        return self._keep(out.select(
            "sector", "media", "media_last", mp.alias("media_prev"), _growth(F.col("media_last"), mp).alias("media_evol"),
            "top_support", _pct(F.col("_sup_spend"), F.col("media_last")).alias("top_support_pct"),
            "top1_brand", "top1_sos"), "media-kpis")

    @cached_property
    def chart_ceiling(self) -> DataFrame:
        steps = F.array(*[F.lit(float(s)) for s in self.cfg.ceiling_steps])
        sectors = self.rows.select("sector").distinct()
        series = sectors.select("sector", F.explode(F.array(F.lit("TOTAL"), *[F.lit(m) for m in self.known]))
                                .alias("series"))
        vals = (self.total_by_year.select("sector", F.lit("TOTAL").alias("series"), F.col("total").alias("v"))
                .unionByName(self.media_year_totals.select("sector", F.col("media").alias("series"),
                                                           F.col("spend").alias("v"))))
        top = vals.where(F.col("v") > 0).groupBy("sector", "series").agg(
            (F.max("v").cast("double") / 1e6).alias("m"))
        p = F.pow(F.lit(10.0), F.floor(F.log10("m")))
        step = F.element_at(F.filter(steps, lambda s: p * s >= F.col("m") * self.cfg.ceiling_headroom), 1)
        ceiling = p * step
        return series.join(top, ["sector", "series"], "left").select(
            "sector", "series", F.when(F.col("m").isNull(), F.lit(1.0)).otherwise(ceiling).alias("ceiling"))
