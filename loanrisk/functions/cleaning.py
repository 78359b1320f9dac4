"""Cleaning of loan-tape text fields into numbers and dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January first.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_from_text(c, strip_percent: bool = True) -> Column:
    """Trimmed text read as a number; one trailing '%' removed; unreadable -> null."""
    text = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    if strip_percent:
        text = F.regexp_replace(text, "%$", "")
    valid = text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    return F.when(valid, text.try_cast("double"))


def term_months(c) -> Column:
    """The integer in the term text after trimming (' 36 months' -> 36), else null."""
    digits = F.regexp_extract(F.trim(_col(c)), r"(\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def emp_length_years(c, lenient: bool = False) -> Column:
    """Employment length text as whole years.

    '< 1 year' and 'n/a' give 0, '1 year' gives 1, 'k years' gives k (k = 2..9),
    '10+ years' gives 10; anything else is null.  ``lenient`` also accepts
    'k year' / 'k years' for any k.
    """
    col = _col(c)
    if lenient:
        k = F.regexp_extract(col, r"^(\d+) years?$", 1)
    else:
        k = F.when(col == "1 year", F.lit("1")).otherwise(F.regexp_extract(col, r"^([2-9]) years$", 1))
    return (F.when(col.isin("< 1 year", "n/a"), F.lit(0))
            .when(col == "10+ years", F.lit(10))
            .when(k != "", k.try_cast("int")))


def month_year_date(c, as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """'Mon-yy' text (trimmed) as the first day of that month.

    The two-digit year is read in the 2000s; a date after ``as_of`` moves back a
    century, so 'Jan-62' is 1962-01-01.  Unparsable text gives null.
    """
    text = F.trim(_col(c))
    pattern = r"^([A-Z][a-z]{2})-(\d{2})$"
    month_map = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    month = F.try_element_at(month_map, F.regexp_extract(text, pattern, 1))
    year = F.lit(2000) + F.regexp_extract(text, pattern, 2).try_cast("int")
    later = (year > as_of.year) | ((year == as_of.year) & (month > as_of.month))
    return F.make_date(year - F.when(later, F.lit(100)).otherwise(F.lit(0)), month, F.lit(1))


def months_before(date: Column, ref: dt.date) -> Column:
    """Whole months from ``date`` to ``ref``: 12 * year gap + month gap."""
    return (F.lit(12) * (F.lit(ref.year) - F.year(date)) + (F.lit(ref.month) - F.month(date))).cast("int")


def clip(x: Column, lo=None, hi=None) -> Column:
    """Null-safe clip: a null stays null (``greatest`` alone would skip it)."""
    out = x
    if lo is not None:
        out = F.greatest(out, F.lit(lo))
    if hi is not None:
        out = F.least(out, F.lit(hi))
    return F.when(x.isNotNull(), out)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (never an error)."""
    return F.try_divide(num, den)
