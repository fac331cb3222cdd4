"""Review texts, chart tables and section outline of every sector.

The rule-based French commentary is built from the review tables with
string functions only.  A commentary writer may also send replies (JSON
objects of section texts); ``merge_replies`` takes each sector's latest
usable reply and falls back to the rule-based text when the reply is an
error, is not a JSON object, or is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrecon.functions.format import growth_text, millions_text, round_half_even, whole_text, year_text
from adrecon.functions.text import WS_CLASS, trim_ws
from adrecon.plans.review import SpendReview

HEAD_SECTIONS = ["slide2_global", "slide2_headline", "slide3_annonceurs"]


def _media_section(code: Column) -> Column:
    return F.concat(F.lit("slide_"), F.lower(code))


def _empty(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def headline(review: SpendReview) -> DataFrame:
    """'2025: 10.0 M MAD (+150.0% vs 2023), (N/A vs N-1)' per sector."""
    k = review.segment_kpis.join(review.review_years.select("sector", "year_prev", "year_prev2"), "sector")
    text = F.concat(
        F.col("year_last").cast("string"), F.lit(": "), millions_text(F.col("total_last")),
        F.lit(" ("), growth_text(F.col("evol_vs_prev")), F.lit(" vs "), year_text(F.col("year_prev")),
        F.lit("), ("), growth_text(F.col("evol_vs_prev2")), F.lit(" vs "), year_text(F.col("year_prev2")),
        F.lit(")"),
    )
    return k.select("sector", text.alias("headline"))


def review_commentary(review: SpendReview) -> DataFrame:
    """Headline, overview and advertiser texts per sector."""
    mix = review.media_mix.select(
        "sector", "media",
        F.concat(review._media_name(F.col("media")), F.lit(" "), whole_text(F.col("share_pct")), F.lit("%"))
        .alias("_part"))
    mix_text = mix.groupBy("sector").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("media", "_part"))), lambda x: x["_part"]),
                     ", ").alias("_mix"))
    k = (review.segment_kpis.join(headline(review), "sector")
         .join(review.peak_and_dominant.select("sector", "peak_label", "peak_value"), "sector", "left")
         .join(mix_text, "sector", "left"))
    y = F.col("year_last").cast("string")
    overview = F.concat(
        F.lit("Mix médias "), y, F.lit(": "), _empty(F.col("_mix")), F.lit(". Pic saisonnalité: "),
        _empty(F.col("peak_label")), F.lit(" ("), millions_text(F.col("peak_value")), F.lit(")."))
    advertisers = F.concat(
        F.lit("Leader "), y, F.lit(": "), _empty(F.col("top1_brand")), F.lit(" avec "),
        millions_text(F.col("top1_spend")), F.lit(" (SOS "), whole_text(F.col("top1_sos")),
        F.lit("%). Top 3 = "), whole_text(F.col("top3_sos")), F.lit("% du marché."))
    texts = F.array(
        F.struct(F.lit("slide2_headline").alias("section"), F.col("headline").alias("text")),
        F.struct(F.lit("slide2_global").alias("section"), overview.alias("text")),
        F.struct(F.lit("slide3_annonceurs").alias("section"), advertisers.alias("text")),
    )
    return k.select("sector", F.inline(texts))


def media_commentary(review: SpendReview) -> DataFrame:
    """One French paragraph per sector and medium with latest-year spend."""
    k = review.media_kpis.join(review.review_years.select("sector", "year_last", "year_prev", "year_prev2"),
                               "sector")
    name = review._media_name(F.col("media"))
    y = F.col("year_last").cast("string")
    evol = F.col("media_evol")
    trend = F.when(evol > 0, F.lit("en hausse")).otherwise(F.lit("en baisse"))
    dominance = F.when(F.coalesce(F.col("top1_sos"), F.lit(0.0)) > 50, F.lit("position dominante")) \
        .otherwise(F.lit("marché fragmenté"))
    outlook = (F.when(evol > 10, F.lit("Tendance positive — regain d'intérêt."))
               .when(evol < -10, F.lit("Tendance négative — réallocations vers autres médias."))
               .otherwise(F.lit("Évolution modérée — marché en stabilisation.")))
    text = F.concat(
        name, F.lit(" "), y, F.lit(": "), millions_text(F.col("media_last")), F.lit(" ("), growth_text(evol),
        F.lit(" vs "), year_text(F.col("year_prev")), F.lit("). Le marché "), F.lower(name), F.lit(" est "), trend,
        F.lit(" sur "), year_text(F.col("year_prev2")), F.lit("–"), y, F.lit(". Support dominant: "),
        _empty(F.col("top_support")), F.lit(" = "), whole_text(F.col("top_support_pct")),
        F.lit("% des invest. "), y, F.lit(". Leader: "), _empty(F.col("top1_brand")), F.lit(" SOS "),
        whole_text(F.col("top1_sos")), F.lit("% ("), dominance, F.lit("). "), outlook)
    return k.select("sector", "media", _media_section(F.col("media")).alias("section"), text.alias("text"))


def briefs(review: SpendReview) -> DataFrame:
    """A digest of each sector's figures for a commentary writer, with the expected section keys."""
    order = F.create_map(*[F.lit(x) for i, m in enumerate(review.known) for x in (m, i)])
    media_lines = review.media_kpis.select(
        "sector",
        F.struct(
            F.try_element_at(order, F.col("media")).alias("o"),
            F.col("media").alias("media"),
            F.concat(F.col("media"), F.lit(": "), millions_text(F.col("media_last")), F.lit(" | Évol "),
                     growth_text(F.col("media_evol")), F.lit(" | Top: "), _empty(F.col("top_support")),
                     F.lit(" ("), whole_text(F.col("top_support_pct")), F.lit("%) | Leader: "),
                     _empty(F.col("top1_brand")), F.lit(" (SOS "), whole_text(F.col("top1_sos")), F.lit("%)"))
            .alias("line"),
        ).alias("m"))
    per_media = media_lines.groupBy("sector").agg(F.array_sort(F.collect_list("m")).alias("ms"))
    mix = review.media_mix.groupBy("sector").agg(F.array_join(F.array_sort(F.collect_list(
        F.concat(F.col("media"), F.lit(":"), whole_text(F.col("share_pct")), F.lit("%")))), ", ").alias("_mix"))
    k = (review.segment_kpis.join(review.review_years.select("sector", "year_prev", "year_prev2"), "sector")
         .join(review.peak_and_dominant.select("sector", "peak_label", "peak_value"), "sector", "left")
         .join(mix, "sector", "left").join(per_media, "sector", "left"))
    y = F.col("year_last").cast("string")
    lines = F.concat_ws(
        "\n",
        F.concat(F.lit("Secteur: "), F.col("sector"), F.lit(" | Période: "), _empty(F.col("year_prev2")),
                 F.lit("–"), y),
        F.concat(F.lit("GLOBAL: "), y, F.lit(": "), millions_text(F.col("total_last")), F.lit(" | "),
                 year_text(F.col("year_prev")), F.lit(": "), millions_text(F.col("total_prev")), F.lit(" | "),
                 year_text(F.col("year_prev2")), F.lit(": "), millions_text(F.col("total_prev2"))),
        F.concat(F.lit("Évol vs "), year_text(F.col("year_prev")), F.lit(": "), growth_text(F.col("evol_vs_prev")),
                 F.lit(" | Évol vs "), year_text(F.col("year_prev2")), F.lit(": "),
                 growth_text(F.col("evol_vs_prev2"))),
        F.concat(F.lit("Mix: "), _empty(F.col("_mix")), F.lit(" | Pic: "), _empty(F.col("peak_label")),
                 F.lit(" ("), millions_text(F.col("peak_value")), F.lit(")")),
        F.concat(F.lit("Top annonceur: "), _empty(F.col("top1_brand")), F.lit(" — "),
                 millions_text(F.col("top1_spend")), F.lit(" — SOS "), whole_text(F.col("top1_sos")), F.lit("%")),
        F.array_join(F.transform(F.coalesce(F.col("ms"), F.array()), lambda x: x["line"]), "\n"),
    )
    keys = F.concat(F.array(*[F.lit(s) for s in HEAD_SECTIONS]),
                    F.transform(F.coalesce(F.col("ms"), F.array()), lambda x: _media_section(x["media"])))
    return k.select("sector", lines.alias("brief"), keys.alias("section_keys"))


def _clean_reply(text: Column) -> Column:
    """Reply text without markdown code fences and white space around it or them."""
    s = F.regexp_replace(trim_ws(text), rf"(?md)^```json{WS_CLASS}*", "")
    s = F.regexp_replace(s, r"(?md)```$", "")
    return trim_ws(s)


def with_reply_object(replies: DataFrame) -> DataFrame:
    """``replies`` with ``v``: the JSON object that ``reply_text`` consists of, null where it is anything else."""
    framed = replies.withColumn("_reply", _clean_reply(F.col("reply_text"))).withColumns({
        "_listed": F.try_parse_json(F.concat(F.lit("["), "_reply", F.lit("]"))),
        "_closed": F.try_parse_json(F.concat(F.lit('{"reply":'), "_reply", F.lit("}")))})
    # Within brackets, text after the object makes the whole unreadable, and a second object shows as one.  A reply
    # that closes the brackets itself, to go on after them, is unreadable within braces.
    lone = F.col("_closed").isNotNull() & F.variant_get("_listed", "$[1]", "variant").isNull()
    found = framed.withColumn("v", F.when(lone, F.variant_get("_listed", "$[0]", "variant"))).drop("_reply", "_listed", "_closed")
    return found.withColumn("v", F.when(F.schema_of_variant("v").startswith("OBJECT"), F.col("v")))


def merge_replies(review: SpendReview, replies: DataFrame) -> DataFrame:
    """Each sector's section texts from its latest usable writer reply, else the rule-based text."""
    keys = review.segment_kpis.select("sector", F.explode(F.array(*[F.lit(s) for s in HEAD_SECTIONS])).alias("section")) \
        .unionByName(review.media_kpis.select("sector", _media_section(F.col("media")).alias("section")))
    rule = review_commentary(review).unionByName(media_commentary(review).drop("media"))
    w = Window.partitionBy("secteur").orderBy(F.desc("received_at"), F.desc("reply_id"))
    latest = (replies.where(F.col("secteur") == F.col("segment_label"))
              .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
              .withColumnRenamed("secteur", "sector"))
    latest = with_reply_object(latest).select("sector", "http_status", "v")
    usable = (F.col("http_status") == 200) & F.col("v").isNotNull()
    merged = keys.join(latest, "sector", "left").join(rule, ["sector", "section"], "left")
    sections = sorted({*HEAD_SECTIONS, *[f"slide_{m.lower()}" for m in review.known]})
    picked = F.lit(None).cast("string")
    for s in sections:
        value = F.variant_get(F.col("v"), f"$.{s}", "variant")
        as_text = F.when(F.schema_of_variant(value) == "STRING", F.variant_get(F.col("v"), f"$.{s}", "string"))
        picked = F.when(F.col("section") == s, as_text).otherwise(picked)
    return merged.select(
        "sector", "section",
        F.when(usable, F.lit("reply")).otherwise(F.lit("fallback")).alias("source"),
        F.when(usable, F.coalesce(picked, F.lit(""))).otherwise(_empty(F.col("text"))).alias("text"),
    )


def chart_data(review: SpendReview) -> DataFrame:
    """The numbers behind every review chart, one row per sector, chart, series and category."""
    labels = F.array(*[F.lit(x) for x in review.cfg.month_labels])

    def millions(c: str, decimals: int = 2) -> Column:
        return round_half_even(F.col(c).cast("double") / 1e6, decimals)

    sectors = review.review_years.select("sector", "year_last", "year_prev", "year_prev2")
    annual = review.total_by_year.select(
        "sector", F.lit("annual").alias("chart"), F.lit("Total").alias("series"),
        F.row_number().over(Window.partitionBy("sector").orderBy("year")).alias("position"),
        F.col("year").cast("string").alias("category"), millions("total").alias("value"))
    seas_vals = review.seasonality.select("sector", "year", "month", "spend")
    seas = review.years.select("sector", "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")) \
        .join(seas_vals, ["sector", "year", "month"], "left").select(
        "sector", F.lit("seasonality").alias("chart"), F.col("year").cast("string").alias("series"),
        F.col("month").alias("position"), F.element_at(labels, F.col("month")).alias("category"),
        round_half_even(round_half_even(F.coalesce(F.col("spend"), F.lit(0)).cast("double") / 1e6, 4), 2)
        .alias("value"))
    share = review.media_share_by_year.select(
        "sector", F.lit("media_share").alias("chart"), F.col("media").alias("series"),
        F.row_number().over(Window.partitionBy("sector", "media").orderBy("year")).alias("position"),
        F.col("year").cast("string").alias("category"),
        F.coalesce(round_half_even(F.col("share"), 6), F.lit(0.0)).alias("value"))
    last3 = sectors.select("sector", F.explode(F.array("year_last", "year_prev", "year_prev2")).alias("year")) \
        .where(F.col("year").isNotNull())
    adv = review.top_advertisers_by_year.join(last3, ["sector", "year"]).select(
        "sector", F.concat(F.lit("advertisers_"), F.col("year").cast("string")).alias("chart"),
        F.col("year").cast("string").alias("series"), F.col("rank").alias("position"),
        F.col("brand").alias("category"), millions("spend").alias("value"))
    present = review.medias_present.select("sector", F.explode("medias").alias("media"))
    m_annual = review.media_year_totals.join(present, ["sector", "media"]).select(
        "sector", F.concat(F.lit("annual_"), F.col("media")).alias("chart"), F.col("media").alias("series"),
        F.row_number().over(Window.partitionBy("sector", "media").orderBy("year")).alias("position"),
        F.col("year").cast("string").alias("category"), millions("spend").alias("value"))
    m_support = review.support_split.join(present, ["sector", "media"]).select(
        "sector", F.concat(F.lit("support_"), F.col("media")).alias("chart"), F.col("media").alias("series"),
        "position", F.col("support").alias("category"), millions("spend").alias("value"))
    m_top = review.top_advertisers_media.join(present, ["sector", "media"]).select(
        "sector", F.concat(F.lit("top_"), F.col("media")).alias("chart"), F.col("media").alias("series"),
        F.col("rank").alias("position"), F.col("brand").alias("category"), millions("spend").alias("value"))
    out = annual
    for part in (seas, share, adv, m_annual, m_support, m_top):
        out = out.unionByName(part)
    return out.join(sectors.select("sector"), "sector", "left_semi").select(
        "sector", "chart", "series", F.col("position").cast("int"), "category", "value")


def outline(review: SpendReview, label: Column | None = None) -> DataFrame:
    """Ordered review sections of each sector with titles and year range; ``label`` names it in titles."""
    yr = review.years.groupBy("sector").agg(F.min("year").alias("y0"), F.max("year").alias("y1"))
    base = yr.join(review.medias_present, "sector", "left").select(
        "sector", F.concat(F.col("y0").cast("string"), F.lit(" – "), F.col("y1").cast("string")).alias("year_range"),
        F.coalesce("medias", F.array()).alias("medias"))
    label = F.col("sector") if label is None else label
    fixed = F.array(
        F.struct(F.lit(1).alias("position"), F.lit("cover").alias("section"),
                 F.concat(F.lit("Media Review\n"), label, F.lit("\n| "), F.col("year_range")).alias("title")),
        F.struct(F.lit(2).alias("position"), F.lit("overview").alias("section"),
                 F.concat(F.lit("Investissements média — "), label).alias("title")),
        F.struct(F.lit(3).alias("position"), F.lit("advertisers").alias("section"),
                 F.concat(F.lit("Investissement média par annonceur — "), label).alias("title")),
    )
    per_media = F.transform(
        F.col("medias"),
        lambda m, i: F.struct((i + 4).alias("position"), m.alias("section"),
                              F.concat(F.lit("Investissements média "), review._media_name(m), F.lit(" — "), label)
                              .alias("title")))
    return base.select("sector", "year_range", F.inline(F.concat(fixed, per_media))).select(
        "sector", F.col("position").cast("int"), "section", "title", "year_range")
