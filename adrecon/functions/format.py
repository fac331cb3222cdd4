"""Number formatting for review texts and chart tables, as Spark column expressions.

Review figures are rounded from the double value itself, exact halves to
even, the way printf-style formatting of a binary double behaves.  Spark's
``bround`` rounds the shortest decimal spelling of the double instead (0.15
becomes 0.2 although the double is slightly below 0.15), so these helpers go
through ``format_number``, whose decimal formatter rounds the exact binary
value half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(x: Column, decimals: int) -> Column:
    """Text of a double with ``decimals`` decimals, no grouping; null stays null."""
    return F.replace(F.format_number(x.cast("double"), decimals), F.lit(","), F.lit(""))


def round_half_even(x: Column, decimals: int) -> Column:
    """Double rounded to ``decimals`` decimals from its exact binary value, halves to even."""
    return fixed(x, decimals).cast("double")


def millions_text(v: Column) -> Column:
    """'12.3 M MAD'; 'N/A' when the amount is 0 or missing."""
    d = v.cast("double")
    return F.when(d.isNull() | (d == 0), F.lit("N/A")).otherwise(
        F.concat(fixed(d / 1e6, 1), F.lit(" M MAD"))
    )


def growth_text(g: Column) -> Column:
    """'+4.5%' for growth, '-3.0%' for decline, '0.0%' for none; 'N/A' when missing."""
    d = g.cast("double")
    sign = F.when(d > 0, F.lit("+")).otherwise(F.lit(""))
    return F.when(d.isNull(), F.lit("N/A")).otherwise(F.concat(sign, fixed(d, 1), F.lit("%")))


def whole_text(x: Column) -> Column:
    """Whole number text of a percentage; missing counts as 0."""
    return fixed(F.coalesce(x.cast("double"), F.lit(0.0)), 0)


def year_text(y: Column) -> Column:
    """The year as digits, or 'N-1' when there is no such year."""
    return F.coalesce(y.cast("string"), F.lit("N-1"))
