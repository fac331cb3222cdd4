"""Spend review jobs over a folder of input tables (``spend_rows``, ``review_replies``).

Each job takes a Spark session and the folder and returns a DataFrame
covering every sector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecon.plans import commentary as C
from adrecon.plans.review import (SpendReview, conform_spend, facets, select_segment, select_segments, selection_key,
                                  selection_parts)
from adrecon.session import materialize, work_dir, write_table
from adrecon.sources.tables import read_table


def spend(spark: SparkSession, folder: str) -> DataFrame:
    return conform_spend(read_table(spark, folder, "spend_rows"))


def review(spark: SparkSession, folder: str) -> SpendReview:
    return SpendReview(spend(spark, folder), persist=True)


def single(spark: SparkSession, folder: str) -> SpendReview:
    """A review for one table that needs a pass or two over the spend rows, without a stored base."""
    return SpendReview(spend(spark, folder))


def spend_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed spend rows, written as a table and read back."""
    return materialize(spark, spend(spark, folder), "spend")


def spend_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Sectors with their sub-sectors, years and row counts, for choosing a review."""
    raw = read_table(spark, folder, "spend_rows")
    return facets(conform_spend(raw))


def segment_rows(spark: SparkSession, folder: str, sector: str = "",
                 sub_sectors: list[str] | None = None) -> DataFrame:
    """Spend rows of one review selection (all rows when no sector is given)."""
    return select_segment(spend(spark, folder), sector, sub_sectors)


def review_years(spark: SparkSession, folder: str) -> DataFrame:
    return single(spark, folder).review_years


def total_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return single(spark, folder).total_by_year


def year_media_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return review(spark, folder).year_media_matrix


def seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return single(spark, folder).seasonality


def media_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    return review(spark, folder).media_year_totals


def medias_present(spark: SparkSession, folder: str) -> DataFrame:
    return single(spark, folder).medias_present


def media_mix(spark: SparkSession, folder: str) -> DataFrame:
    return review(spark, folder).media_mix


def media_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return review(spark, folder).media_share_by_year


def top_advertisers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return single(spark, folder).top_advertisers_by_year


def top_advertisers_media(spark: SparkSession, folder: str) -> DataFrame:
    return review(spark, folder).top_advertisers_media


def share_of_spend(spark: SparkSession, folder: str) -> DataFrame:
    return review(spark, folder).share_of_spend


def share_of_spend_media(spark: SparkSession, folder: str) -> DataFrame:
    return review(spark, folder).share_of_spend_media


def support_split(spark: SparkSession, folder: str) -> DataFrame:
    return review(spark, folder).support_split


def peak_and_dominant(spark: SparkSession, folder: str) -> DataFrame:
    return review(spark, folder).peak_and_dominant


def peak_months(spark: SparkSession, folder: str) -> DataFrame:
    return single(spark, folder).peak_months


def segment_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return review(spark, folder).segment_kpis


def media_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return review(spark, folder).media_kpis


def chart_ceiling(spark: SparkSession, folder: str) -> DataFrame:
    return review(spark, folder).chart_ceiling


def review_headline(spark: SparkSession, folder: str) -> DataFrame:
    return C.headline(review(spark, folder))


def review_commentary(spark: SparkSession, folder: str) -> DataFrame:
    return C.review_commentary(review(spark, folder))


def media_commentary(spark: SparkSession, folder: str) -> DataFrame:
    return C.media_commentary(review(spark, folder))


def review_briefs(spark: SparkSession, folder: str) -> DataFrame:
    return C.briefs(review(spark, folder))


def commentary_merge(spark: SparkSession, folder: str) -> DataFrame:
    return C.merge_replies(review(spark, folder), read_table(spark, folder, "review_replies"))


def chart_data(spark: SparkSession, folder: str) -> DataFrame:
    return C.chart_data(review(spark, folder))


def review_outline(spark: SparkSession, folder: str) -> DataFrame:
    return C.outline(review(spark, folder))


def advertiser_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Advertisers that entered, left, gained or lost ground between a sector's two latest years."""
    return review(spark, folder).advertiser_moves


def selection_reviews(spark: SparkSession, folder: str, charts_path: str | None = None,
                      outline_path: str | None = None) -> DataFrame:
    """Figures and commentary of every selection that the writer was asked about, whole sectors or some sub-sectors.

    Also writes each selection's chart numbers and outline as tables, by
    default in the shared work folder.
    """
    replies = read_table(spark, folder, "review_replies")
    r = SpendReview(select_segments(spend(spark, folder), replies), persist=True)
    secteur, label = (selection_parts(F.col("sector"))[i] for i in (0, 1))

    def named(table: DataFrame) -> DataFrame:
        return table.select(secteur.alias("secteur"), label.alias("segment_label"), *[c for c in table.columns if c != "sector"])

    write_table(named(C.chart_data(r)), charts_path or work_dir(spark, "selection-charts"))
    write_table(named(C.outline(r, label)), outline_path or work_dir(spark, "selection-outlines"))
    key = selection_key(F.col("secteur"), F.col("segment_label"))
    texts = C.merge_replies(r, replies.withColumns({"secteur": key, "segment_label": key}))
    figures = r.segment_kpis.select("sector", "year_last", "total_last", "evol_vs_prev", "evol_vs_prev2")
    return named(texts.join(figures, "sector").select(
        "sector", "section", "year_last", "total_last", "evol_vs_prev", "evol_vs_prev2", "source", "text"))


def approx_advertiser_counts(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct advertisers per sector, year and medium (HyperLogLog++)."""
    rows = spend(spark, folder).where(
        F.col("sector").isNotNull() & (F.col("sector") != "") & F.col("year").isNotNull()
        & F.col("media").isNotNull())
    return rows.groupBy("sector", "year", "media").agg(
        F.approx_count_distinct("brand", rsd).cast("double").alias("n_brands"))


def market_review(spark: SparkSession, folder: str) -> DataFrame:
    """The whole review of every sector, one nested row per sector.

    The conformed spend is written once and every section is derived from
    it: years, totals, media mix, seasonality, top advertisers with share of
    spend, supports, growth figures, merged commentary, chart numbers and the
    section outline.  Each nested list is bounded by years, media, months or
    the top-k limits, so gathering them per sector stays small.
    """
    r = SpendReview(spend(spark, folder), persist=True)
    replies = read_table(spark, folder, "review_replies")

    def nest(df: DataFrame, name: str, order: list[str]) -> DataFrame:
        cols = [c for c in df.columns if c != "sector"]
        return df.groupBy("sector").agg(
            F.array_sort(F.collect_list(F.struct(*order, *[c for c in cols if c not in order]))).alias(name))

    out = r.segment_kpis
    parts = [
        (r.total_by_year, "totals", ["year"]),
        (r.media_mix, "media_mix", ["media"]),
        (r.seasonality, "seasonality", ["year", "month"]),
        (r.share_of_spend, "top_advertisers", ["rank"]),
        (r.media_kpis, "media", ["media"]),
        (r.support_split, "supports", ["media", "position"]),
        (C.merge_replies(r, replies), "commentary", ["section"]),
        (C.outline(r), "outline", ["position"]),
        (C.chart_data(r), "charts", ["chart", "series", "position"]),
    ]
    for df, name, order in parts:
        out = out.join(nest(df, name, order), "sector", "left")
    return out.join(r.peak_and_dominant.drop("year"), "sector", "left")
