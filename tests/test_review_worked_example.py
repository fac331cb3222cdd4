"""One sector's review worked by hand, and the writer-reply merge on made-up replies."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from adrecon.plans import commentary as C
from adrecon.plans import review
from adrecon.plans.review import SpendReview, conform_spend, select_segments

SCHEMA = ("secteur string, sous_secteur string, anp int, moisp int, media string, supportp string, "
          "marque string, tarif string")

ROWS = [
    ("BOISSONS", "EAUX", 2023, 1, "TV", "2M", "A", "4000000"),
    ("BOISSONS", "EAUX", 2025, 3, "TV", "2M", "A", "6000000"),
    ("BOISSONS", "EAUX", 2025, 3, "TV", "al_aoula", "B", "1900000"),
    ("BOISSONS", "EAUX", 2025, 7, "TV", "MBC5", "B", "100000"),
    ("BOISSONS", "EAUX", 2025, 7, "RD", "hit_radio", None, "2000000"),
    ("BOISSONS ", "EAUX", 2025, 8, "PR", "daily", "C", "n/a"),
    # odd rows: blank sector, comma decimal, null year
    ("  ", "EAUX", 2025, 1, "TV", "2M", "Z", "5"),
    ("BOISSONS", "EAUX", None, 2, "AF", "Rabat", "D", " 1,5 "),
]


@pytest.fixture(scope="module")
def rv(spark):
    return SpendReview(conform_spend(spark.createDataFrame(ROWS, SCHEMA)))


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_years_and_totals(rv):
    y = _one(rv.review_years)
    assert (y.sector, y.year_last, y.year_prev, y.year_prev2, y.n_years) == ("BOISSONS", 2025, 2023, None, 2)
    totals = {r.year: r.total for r in rv.total_by_year.collect()}
    assert totals == {2023: Decimal("4000000.00"), 2025: Decimal("10000000.00")}
    k = _one(rv.segment_kpis)
    assert k.evol_vs_prev == pytest.approx(150.0) and k.evol_vs_prev2 is None
    assert k.total_prev2 == Decimal("0.00")


def test_mix_peak_and_shares(rv):
    mix = {r.media: r.share_pct for r in rv.media_mix.collect()}
    assert mix == {"TV": pytest.approx(80.0), "RD": pytest.approx(20.0)}
    p = _one(rv.peak_and_dominant)
    assert (p.peak_month, p.peak_label, p.peak_value, p.dominant_media) == (3, "Mar", Decimal("7900000.00"), "TV")
    sos = {r.brand: r.sos_pct for r in rv.share_of_spend.collect()}
    assert sos == {"A": pytest.approx(60.0), "B": pytest.approx(20.0), "C": pytest.approx(0.0)}
    k = _one(rv.segment_kpis)
    assert k.top1_brand == "A" and k.top3_sos == pytest.approx(80.0)


def test_support_split_and_media_kpis(rv):
    tv = [(r.position, r.support, r.spend) for r in rv.support_split.where("media = 'TV'").orderBy("position").collect()]
    assert tv == [(1, "2M", Decimal("6000000.00")), (2, "al_aoula", Decimal("1900000.00")),
                  (3, "Autres", Decimal("100000.00"))]
    kp = {r.media: r for r in rv.media_kpis.collect()}
    assert set(kp) == {"TV", "RD"}
    assert kp["TV"].media_evol == pytest.approx(100.0) and kp["TV"].top_support_pct == pytest.approx(75.0)
    assert kp["RD"].media_evol is None and kp["RD"].top1_brand is None


def test_presence_ceiling_and_headline(rv):
    assert _one(rv.medias_present).medias == ["TV", "RD"]
    ceil = {r.series: r.ceiling for r in rv.chart_ceiling.collect()}
    assert ceil["TOTAL"] == 12.0 and ceil["CN"] == 1.0
    assert _one(C.headline(rv)).headline == "2025: 10.0 M MAD (+150.0% vs 2023), (N/A vs N-1)"


def test_commentary_texts(rv):
    texts = {r.section: r.text for r in C.review_commentary(rv).collect()}
    assert texts["slide2_global"] == "Mix médias 2025: Radio 20%, TV 80%. Pic saisonnalité: Mar (7.9 M MAD)."
    assert texts["slide3_annonceurs"] == "Leader 2025: A avec 6.0 M MAD (SOS 60%). Top 3 = 80% du marché."
    media = {r.section: r.text for r in C.media_commentary(rv).collect()}
    assert media["slide_tv"] == (
        "TV 2025: 8.0 M MAD (+100.0% vs 2023). Le marché tv est en hausse sur N-1–2025. "
        "Support dominant: 2M = 75% des invest. 2025. Leader: A SOS 75% (position dominante). "
        "Tendance positive — regain d'intérêt.")


def test_writer_replies_merge(spark, rv):
    at = dt.datetime(2026, 7, 1, 9, 0)
    # Made-up writer replies for the test: a usable fenced one, an older one, and an error.
    replies = spark.createDataFrame([
        (1, "BOISSONS", "BOISSONS", at, 200, '{"slide2_global": "old"}'),
        (2, "BOISSONS", "BOISSONS", at + dt.timedelta(hours=1), 200,
         '```json\n{"slide2_global": "Texte", "slide_tv": 3, "slide2_headline": "H"}\n```'),
        (3, "BOISSONS", "BOISSONS + EAUX", at + dt.timedelta(hours=2), 500, None),
    ], "reply_id bigint, secteur string, segment_label string, received_at timestamp, http_status int, "
       "reply_text string")
    got = {r.section: (r.source, r.text) for r in C.merge_replies(rv, replies).collect()}
    assert got["slide2_global"] == ("reply", "Texte")
    assert got["slide2_headline"] == ("reply", "H")
    assert got["slide_tv"] == ("reply", "")
    assert got["slide3_annonceurs"] == ("reply", "")
    assert set(got) == {"slide2_global", "slide2_headline", "slide3_annonceurs", "slide_tv", "slide_rd"}


def test_unusable_reply_falls_back(spark, rv):
    at = dt.datetime(2026, 7, 1, 9, 0)
    # Made-up reply led by prose, which makes it unusable.
    replies = spark.createDataFrame([(1, "BOISSONS", "BOISSONS", at, 200, 'Voici: {"slide2_global": "x"}')],
                                    "reply_id bigint, secteur string, segment_label string, "
                                    "received_at timestamp, http_status int, reply_text string")
    got = {r.section: (r.source, r.text) for r in C.merge_replies(rv, replies).collect()}
    assert got["slide2_headline"] == ("fallback", "2025: 10.0 M MAD (+150.0% vs 2023), (N/A vs N-1)")


def test_only_a_lone_object_is_a_usable_reply(spark):
    """Made-up replies around one object: white space and a fence don't matter, anything else does."""
    usable = ['{"a": "x"}', ' \n ```json\n{"a": "x"}\n``` \n', '```json {"a": "x"}```', '\t{"a": "x"}  ']
    other = ['{"a": "x"}] and more', '{"a": "x"}} and more', '{"a": "x"} {}', '{"a": "x"}, {}', '{"a": "x"}, "b": {}', 'So: {"a": "x"}', '["a"]', '"a"',
             "", None, '{"a": ']
    replies = spark.createDataFrame([(t,) for t in usable + other], "reply_text string")
    found = {r["reply_text"]: r["a"] for r in C.with_reply_object(replies).selectExpr("reply_text", "variant_get(v, '$.a', 'string') a").collect()}
    assert found == {t: "x" for t in usable} | {t: None for t in other}


def test_outline_and_chart_numbers(rv):
    outline = [(r.position, r.section, r.title) for r in C.outline(rv).orderBy("position").collect()]
    assert outline == [
        (1, "cover", "Media Review\nBOISSONS\n| 2023 – 2025"), (2, "overview", "Investissements média — BOISSONS"),
        (3, "advertisers", "Investissement média par annonceur — BOISSONS"),
        (4, "TV", "Investissements média TV — BOISSONS"), (5, "RD", "Investissements média Radio — BOISSONS")]
    charts = {(r.chart, r.series, r.category): r.value for r in C.chart_data(rv).collect()}
    assert charts["annual", "Total", "2023"] == 4.0 and charts["annual", "Total", "2025"] == 10.0
    assert charts["media_share", "TV", "2025"] == 0.8 and charts["media_share", "RD", "2023"] == 0.0
    assert charts["seasonality", "2025", "Mar"] == 7.9
    assert charts["support_TV", "TV", "Autres"] == 0.1 and charts["top_TV", "TV", "A"] == 6.0


def test_advertiser_moves(rv):
    got = {r.brand: tuple(r)[2:] for r in rv.advertiser_moves.collect()}
    million = lambda n: Decimal(n) * 1_000_000
    assert got == {
        "A": ("stayed", million(6), million(4), pytest.approx(50.0), pytest.approx(60.0), pytest.approx(100.0), 1, 1),
        "B": ("new", million(2), 0, None, pytest.approx(20.0), 0.0, 2, None),
        "C": ("new", 0, 0, None, 0.0, 0.0, 3, None)}


def test_advertiser_ranks_equal_a_plain_ranking(spark):
    # Made-up amounts over many magnitudes, with ties and negative sums.
    amounts = [0, -5, 1, 1, 2, 999, 1000, 1000, 1001, 1_000_000, 64, 64, 63.99]
    rows = [("S", "x", 2024 + i % 2, 1, "TV", "2M", f"b{i // 2:02}", str(a)) for i, a in enumerate(amounts * 2)]
    moves = SpendReview(conform_spend(spark.createDataFrame(rows, SCHEMA))).advertiser_moves.collect()
    for name in ("last", "prev"):
        there = [r for r in moves if r[f"rank_{name}"]]
        by_rank = sorted(there, key=lambda r: r[f"rank_{name}"])
        assert by_rank == sorted(there, key=lambda r: (-r[f"spend_{name}"], r.brand))
        assert [r[f"rank_{name}"] for r in by_rank] == list(range(1, len(there) + 1))


def test_selections_are_reviewed_apart(spark):
    # Made-up spend of two sub-sectors, reviewed whole, in part, and in both orders of the label.
    rows = [("S", " x", 2024, 1, "TV", "2M", "A", "1000000"), ("S", "y", 2025, 1, "TV", "2M", "B", "3000000"),
            ("S ", "x", 2025, 2, "TV", "2M", "A", "2000000"), ("S", "z", 2025, 2, "TV", "2M", "C", "4000000"),
            ("T", "x", 2025, 2, "TV", "2M", "D", "9000000")]
    wanted = spark.createDataFrame([("S", "S"), ("S", "x"), ("S", "x + y"), ("S", "y + x"), ("S", "none"), ("S", "x")],
                                   "secteur string, segment_label string")
    review = SpendReview(select_segments(conform_spend(spark.createDataFrame(rows, SCHEMA)), wanted))
    got = {tuple(json.loads(r.sector)): (r.total_last, r.total_prev) for r in review.segment_kpis.collect()}
    assert got == {("S", "S"): (9_000_000, 1_000_000), ("S", "x"): (2_000_000, 1_000_000),
                   ("S", "x + y"): (5_000_000, 1_000_000), ("S", "y + x"): (5_000_000, 1_000_000)}


def test_spend_is_summed_by_more_tasks_the_more_rows_there_are(spark, monkeypatch):
    monkeypatch.setattr(review, "ROWS_PER_TASK", 10)
    rows = spark.createDataFrame([("s", 2025, 1, "TV", "2M", str(i % 150), Decimal(i), Decimal(i)) for i in range(200)],
                                 "sector string, year int, month int, media string, support string, brand string, "
                                 "spend decimal(18,2), max_spend decimal(18,2)")
    sums = review.summed(rows)
    assert sums.rdd.getNumPartitions() == 20
    got = {r["brand"]: (r["spend"], r["max_spend"]) for r in sums.collect()}
    assert got == {str(i): (i, i) if i >= 50 else (2 * i + 150, i + 150) for i in range(150)}
