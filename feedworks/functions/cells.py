"""Column helpers for counter cells, report dates and short text fields.

A counter cell of the city feed is text in one of three states: digits (a count),
the suppression marker (a count from 1 to 14 that may not be published), or junk.
The helpers below keep those states apart; none of them reads junk as zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUPPRESSED_MARKER = "<15"
# ASCII digits only: no sign, point, space or line break (\z, not $).
DIGITS_ONLY = r"\A[0-9]+\z"
ISO_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Characters stripped from scraped texts: white space and the no-break space U+00A0.
SPACE_CLASS = "[\\s\\u00a0]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric_cell(c) -> Column:
    """True when the cell is one or more ASCII digits and nothing else."""
    return F.coalesce(_col(c).rlike(DIGITS_ONLY), F.lit(False))


def counter_value(c) -> Column:
    """The integer of a digits-only cell, else null."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_ONLY), c.try_cast("bigint"))


def is_suppressed(c, marker: str = SUPPRESSED_MARKER) -> Column:
    """True exactly when the cell equals the suppression marker (null gives false)."""
    return F.coalesce(_col(c) == F.lit(marker), F.lit(False))


def is_chartable(c, marker: str = SUPPRESSED_MARKER) -> Column:
    """A cell that can be drawn: present and not suppressed (junk stays, as the charts do)."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(marker))


def parse_counter(c, marker: str = SUPPRESSED_MARKER) -> Column:
    """struct<value: bigint, suppressed: boolean> keeping count, suppression and junk apart."""
    return F.struct(counter_value(c).alias("value"), is_suppressed(c, marker).alias("suppressed"))


def report_date(c) -> Column:
    """A ``YYYY-MM-DD`` text read as a calendar date; anything else gives null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))


def day_key(day, days_back: int = 1) -> Column:
    """ISO text of the calendar day ``days_back`` days before ``day``."""
    return F.date_format(F.date_sub(_col(day), days_back), "yyyy-MM-dd")


def first_token(c) -> Column:
    """Text before the first space, or all of it."""
    return F.substring_index(_col(c), " ", 1)


def strip_quotes(c) -> Column:
    """Remove straight single and double quotes; curly quotes stay."""
    return F.translate(_col(c), "'\"", "")


def strip_spaces(c) -> Column:
    """Trim white space and U+00A0 from both ends."""
    return F.regexp_replace(_col(c), f"\\A{SPACE_CLASS}+|{SPACE_CLASS}+\\z", "")


def share(numerator, denominator) -> Column:
    """numerator / denominator as a fraction; null when either is null or the denominator is 0."""
    d = _col(denominator).cast("double")
    return F.when(d != 0, _col(numerator).cast("double") / d)
