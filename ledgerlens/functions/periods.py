"""Billing period parsing.

A billing month is printed as ``<Month name> <year>``. Time is counted in
whole months as ``year * 12 + month`` so that gaps and recency are integer
differences.
"""

from pyspark.sql import Column, functions as F

# Full English month names and their numbers; matching is case-sensitive.
MONTH_NUMBERS = {
    "January": 1, "February": 2, "March": 3, "April": 4, "May": 5, "June": 6,
    "July": 7, "August": 8, "September": 9, "October": 10, "November": 11,
    "December": 12,
}

# Months with no known number sort after every real month of their year.
UNKNOWN_MONTH_KEY = 13


def _month_map() -> Column:
    pairs = []
    for name, number in MONTH_NUMBERS.items():
        pairs += [F.lit(name), F.lit(number)]
    return F.create_map(*pairs)


def billing_year(billing_month: Column) -> Column:
    """The first four consecutive ASCII digits as an INT, else NULL."""
    digits = F.regexp_extract(billing_month, r"([0-9]{4})", 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def month_name(billing_month: Column) -> Column:
    """The first run of ASCII letters, else NULL."""
    return F.nullif(F.regexp_extract(billing_month, r"([A-Za-z]+)", 1), F.lit(""))


def month_number(name: Column) -> Column:
    """1-12 for a full English month name, case-sensitive, else NULL."""
    return F.try_element_at(_month_map(), name)


def time_index(year: Column, month: Column) -> Column:
    """Months since year 0: ``year * 12 + month``; NULL if either is."""
    return year * F.lit(12) + month


def month_sort_key(month: Column) -> Column:
    """Month number with unknown months placed after December."""
    return F.coalesce(month, F.lit(UNKNOWN_MONTH_KEY))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_month_start(ts: Column) -> Column:
    """First instant of the UTC calendar month holding ``ts``.

    Built from epoch seconds, so the session time zone plays no part: the
    UTC calendar date comes from whole days since the epoch, and the month's
    first instant is made explicitly in UTC.
    """
    date = utc_date(ts)
    return F.make_timestamp(F.year(date), F.month(date), F.lit(1), F.lit(0), F.lit(0),
                            F.lit(0), F.lit("UTC"))


def next_month_start_utc(year: Column, month: Column) -> Column:
    """First instant (UTC) of the month after ``year``/``month``."""
    next_year = year + F.floor(month / F.lit(12)).cast("int")
    next_month = F.pmod(month, F.lit(12)) + F.lit(1)
    return F.try_make_timestamp(next_year, next_month, F.lit(1), F.lit(0), F.lit(0),
                                F.lit(0), F.lit("UTC"))


def late_cutoff(year: Column, month: Column, days: int) -> Column:
    """``days`` days (of 24 hours) after the first instant (UTC) of the month
    after the billing month: extractions from then on count as late. Computed
    in epoch microseconds, so daylight-saving rules of the session zone
    cannot shift it."""
    start = F.unix_micros(next_month_start_utc(year, month))
    return F.timestamp_micros(start + F.lit(days * 86_400_000_000))


def days_after_close(ts: Column, year: Column, month: Column) -> Column:
    """Days, with fractions, from the close of the billing month to ``ts``."""
    close = next_month_start_utc(year, month)
    return (F.unix_micros(ts) - F.unix_micros(close)) / F.lit(86_400_000_000.0)
