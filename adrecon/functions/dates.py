"""Lenient day-first dates of plan workbooks, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adrecon.functions.text import trim_ws

# Day-first shapes accepted in plan workbooks, each optionally followed by a
# midnight time: d/m/yyyy (one or two digits), dd-mm-yyyy, yyyy-mm-dd.
_SLASH = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: 00:00:00)?$"
_DASH = r"^(\d{2})-(\d{2})-(\d{4})(?: 00:00:00)?$"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})(?: 00:00:00)?$"


# Marks texts already rewritten to year-month-day, so that a text of another
# shape that happens to look like one is not accepted.
_MARK = "\u0001"


def day_first_date(raw: Column) -> Column:
    """Date of a day-first text, or null when the text is not a valid calendar day.

    Each accepted shape is rewritten to a marked year-month-day text by a
    chain of regular-expression replacements (each reads the text once), then
    parsed strictly; impossible days such as 32/01 give null.
    """
    s = trim_ws(raw)
    s = F.regexp_replace(s, _SLASH, _MARK + "$3-$2-$1")
    s = F.regexp_replace(s, _DASH, _MARK + "$3-$2-$1")
    s = F.regexp_replace(s, _ISO, _MARK + "$1-$2-$3")
    return F.when(s.startswith(_MARK), F.try_to_date(F.substring(s, 2, 12), "y-M-d"))


def month_start(d: Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(d, "month")
