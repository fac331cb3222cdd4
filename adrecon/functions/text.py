"""Text folding and the matching keys built on it, as Spark column expressions.

Brands and channels are written many ways (case, accents, spacing, prefixes
such as ``PM`` or wave dates), so matching never compares raw text.  Every key
here is a chain of built-in string functions and runs inside whole-stage
codegen; nothing leaves the JVM.

Spark has no Unicode normalisation function, so the compatibility
decomposition is expressed as data: a ``translate`` table derived from
``unicodedata`` at import time maps every character
whose decomposition (combining marks dropped) is a single character, and drops
combining marks.  Characters decomposing into several characters (ligatures,
``½``, ``™``, enclosed numbers) are expanded through a constant map, only on
the rare values that contain one.  Only Hangul syllables stay composed: they
decompose into Hangul letters, and keys hold none but A-Z and 0-9.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python treats as white space (str.isspace), as a Java
# regular-expression class, and the same characters as a plain string.
WS_CLASS = r"[\t\n\x0B\f\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
WS_CHARS = "".join(chr(c) for c in range(0x10000) if chr(c).isspace())


def _decompose(ch: str) -> str:
    d = unicodedata.normalize("NFKD", ch)
    return "".join(c for c in d if not unicodedata.combining(c))


@lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    src, dst, drops, multi = [], [], [], []
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF or 0xAC00 <= cp <= 0xD7A3:
            continue
        ch = chr(cp)
        out = _decompose(ch)
        if out == ch:
            continue
        if out == "":
            drops.append(ch)
        elif len(out) == 1:
            src.append(ch)
            dst.append(out)
        else:
            multi.append((ch, out))
    # translate() deletes the characters listed past the end of the replacement.
    return "".join(src) + "".join(drops), "".join(dst), tuple(multi)


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


@lru_cache(maxsize=1)
def _map_literal(multi: tuple) -> str:
    """The multi-character decompositions as one SQL map literal (parsed once per use)."""
    return "map(" + ", ".join(f"{_sql_text(k)}, {_sql_text(v)}" for k, v in multi) + ")"


def trim_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, no-break spaces...)."""
    return F.btrim(col, F.lit(WS_CHARS))


def fold(col: Column) -> Column:
    """Compatibility-decompose, drop combining marks, upper-case, collapse white space, trim.

    Null stays null.
    """
    src, dst, multi = _fold_tables()
    # Rare values holding a multi-character decomposition are expanded char by
    # char through a constant map; the map is folded into one literal.
    table = F.expr(_map_literal(multi))
    rewritten = F.array_join(
        F.transform(F.split(col, ""), lambda c: F.coalesce(F.try_element_at(table, c), c)), "")
    multi_chars = "".join(ch for ch, _ in multi)
    has_multi = F.length(F.translate(col, multi_chars, "")) != F.length(col)
    expanded = F.when(has_multi, rewritten).otherwise(col)
    decomposed = F.translate(expanded, src, dst)
    upper = F.upper(decomposed)
    collapsed = F.regexp_replace(upper, f"{WS_CLASS}+", " ")
    return trim_ws(collapsed)


# A whole word: not preceded or followed by a letter, digit or underscore.
_NW_BEFORE = r"(?<![\p{L}\p{N}_])"
_NW_AFTER = r"(?![\p{L}\p{N}_])"


def brand_normalized(col: Column) -> Column:
    """Brand text reduced to the words that identify the brand.

    Removes, in order: the words PM, RAMADAN, TV, RADIO and OOH; version words
    such as V2; wave dates such as 1/3/26; then every character outside A-Z,
    0-9 and space.  Spaces are collapsed and the result trimmed.
    """
    s = fold(col)
    for word in ("PM", "RAMADAN", "TV|RADIO|OOH"):
        s = F.regexp_replace(s, f"{_NW_BEFORE}(?:{word}){_NW_AFTER}", " ")
    s = F.regexp_replace(s, rf"{_NW_BEFORE}V\p{{Nd}}+{_NW_AFTER}", " ")
    s = F.regexp_replace(
        s, rf"{_NW_BEFORE}\p{{Nd}}{{1,2}}[-/]\p{{Nd}}{{1,2}}[-/]\p{{Nd}}{{2,4}}{_NW_AFTER}", " "
    )
    s = F.regexp_replace(s, r"[^A-Z0-9 ]+", " ")
    s = F.regexp_replace(s, r" +", " ")
    return F.trim(s)


def brand_key(col: Column) -> Column:
    """Brand key used to find a client's plan: the normalized brand without spaces."""
    return F.replace(brand_normalized(col), F.lit(" "), F.lit(""))


def channel_key(col: Column) -> Column:
    """Channel key used for matching: folded A-Z0-9 text without 'TV', Al Aoula unified."""
    s = F.regexp_replace(fold(col), r"[^A-Z0-9]+", "")
    s = F.replace(s, F.lit("TV"), F.lit(""))
    return F.when(s.isin("AOULA", "ALAOUOLA"), F.lit("ALAOULA")).otherwise(s)


def section_label(col: Column) -> Column:
    """Short report section label: forbidden sheet characters blanked, spaces collapsed, 31 chars."""
    s = F.regexp_replace(col, r"[:\\/*?\[\]]", " ")
    s = F.regexp_replace(s, f"{WS_CLASS}+", " ")
    return F.substring(trim_ws(s), 1, 31)


def fold_py(text: str | None) -> str | None:
    """Plain-Python fold, for checks and for driver-side labels."""
    if text is None:
        return None
    s = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
    return " ".join(s.upper().split())
