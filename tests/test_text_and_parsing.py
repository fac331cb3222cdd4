"""Worked examples and properties of the text keys, time, code and date parsers."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adrecon.functions import dates, format as fmt, text, times


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_fold_examples(spark):
    assert _eval(spark, ["  Chaîne   télé ", None, "a b c\td"], text.fold) == \
        ["CHAINE TELE", None, "A B C D"]


def test_brand_key_examples(spark):
    got = _eval(spark, ["PM Café-Noir Ramadan TV V2 01/03/2026", "Radio", "  Lomido Tika ", "ravana café"],
                text.brand_key)
    assert got == ["CAFENOIR", "", "LOMIDOTIKA", "RAVANACAFE"]


def test_channel_key_examples(spark):
    got = _eval(spark, ["Al Aoula TV", "aoula", "Medi1 TV", "MBC 5", " 2m", "Al Aouola", "Télé Atlas",
                        "Sahara TV", "2M Maroc"], text.channel_key)
    assert got == ["ALAOULA", "ALAOULA", "MEDI1", "MBC5", "2M", "ALAOULA", "TELEATLAS", "SAHARA", "2MMAROC"]


def test_section_label(spark):
    got = _eval(spark, ["Acme: Big/Brand [x] - 2M TV with a long suffix here"], text.section_label)
    assert got == ["Acme Big Brand x - 2M TV with a"]


_TEXT = st.text(alphabet=st.sampled_from(list("aAéÉèçÇœŒßﬁ½ \t  -/_0123456789PMTVRADIOvV")),
                max_size=24)


@settings(max_examples=40, deadline=None)
@given(st.lists(_TEXT, min_size=1, max_size=20))
def test_keys_ignore_case_accents_and_spacing(spark, values):
    keys = _eval(spark, values, text.brand_key)
    assert all(re.fullmatch("[A-Z0-9]*", k) for k in keys)
    assert _eval(spark, [v.lower().replace(" ", "  ") + " " for v in values], text.brand_key) == keys
    assert _eval(spark, [unicodedata.normalize("NFD", v) for v in values], text.brand_key) == keys


def test_fold_decomposes_every_character(spark):
    decomposing = [c for c in map(chr, [*range(0x80, 0xAC00), *range(0xE000, 0x110000)])
                   if unicodedata.category(c) != "Cn" and unicodedata.normalize("NFKD", c) != c
                   and "\u0264" not in unicodedata.normalize("NFKD", c)]  # its capital is newer than some Unicode tables
    assert len(decomposing) > 5000
    folded = _eval(spark, [f"5{c}m" for c in decomposing], text.fold)
    assert [(c, f) for c, f in zip(decomposing, folded) if f != text.fold_py(f"5{c}m")] == []
    assert _eval(spark, ["5\u338f", "\U0001d7daM"], text.brand_key) == ["5KG", "2M"]


def test_text_air_times(spark):
    got = _eval(spark, ["25h10 - 23:50", "25h10", "31:00", "1899-12-30 20:31:05", "0.854745", "junk", None,
                        "5 h 07"], times.text_air_seconds)
    assert got == [23 * 3600 + 50 * 60, 3600 + 600, None, 20 * 3600 + 31 * 60, None, None, None, 5 * 3600 + 420]
    minutes = _eval(spark, [0, 21599, 21600, 86399], times.broadcast_minute, "int")
    assert minutes == [1440, 1799, 360, 1439]


def test_fraction_air_times(spark):
    got = _eval(spark, [0.5, 1.02, None, float("nan"), -0.1, 0.5 / 86400], times.fraction_air_seconds, "double")
    assert got == [43200, 86399, None, None, 0, 0]


def test_code_parse_examples(spark):
    codes = ["730", "7h30", "E2030R", "20305", "prime", "0130", "2530", "2075", "0600", None, "12-30"]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    out = df.withColumn("d", times.code_digits(F.col("code"))).withColumn("p", times.code_parts(F.col("d")))
    rows = {r["code"]: r for r in out.collect()}
    assert [rows[c]["d"] for c in codes[:5]] == ["730", "0730", "2030", "2030", None]
    assert rows["730"]["p"]["plan_minute"] == 450
    assert rows["0130"]["p"]["plan_minute"] == 1530 and rows["2530"]["p"]["plan_minute"] == 1530
    assert rows["2530"]["p"]["overnight"] is True and rows["0130"]["p"]["overnight"] is False
    assert rows["2075"]["p"]["plan_minute"] is None and rows["2075"]["p"]["overnight"] is False
    assert rows["0600"]["p"]["plan_minute"] == 360
    assert rows["12-30"]["d"] == "1230"


def test_day_first_dates(spark):
    got = _eval(spark, ["05/03/2026", "5/3/2026", "05-03-2026", "2026-03-05", "2026-03-05 00:00:00", "TBC",
                        "32/01/2026", " 05/03/2026 ", None, "29/02/2026", "5-3-2026"], dates.day_first_date)
    d = dt.date(2026, 3, 5)
    assert got == [d, d, d, d, d, None, None, d, None, None, None]


def test_number_texts_round_the_double_half_even(spark):
    vals = [0.15, 10.05, 0.25, -0.04, 2.5, 1234567.25]
    assert _eval(spark, vals, lambda c: fmt.fixed(c, 1), "double") == [f"{v:.1f}" for v in vals]
    assert _eval(spark, vals, lambda c: fmt.fixed(c, 0), "double") == [f"{v:.0f}" for v in vals]
    assert _eval(spark, [0.0, None, 10e6], fmt.millions_text, "double") == ["N/A", "N/A", "10.0 M MAD"]
    assert _eval(spark, [150.0, None, 0.0, -3.04], fmt.growth_text, "double") == \
        ["+150.0%", "N/A", "0.0%", "-3.0%"]


def test_python_fold_reference_is_nfkd():
    s = "ﬁ Ça"
    assert text.fold_py(s) == "".join(
        c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c)).upper()
