"""Periods, month labels, date parsing and tenure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter lower-case Spanish month abbreviations, January to December,
# as used in month labels such as 'ene-23' and panel headers such as 'ene_23'.
SPANISH_MONTHS = ["ene", "feb", "mar", "abr", "may", "jun",
                  "jul", "ago", "set", "oct", "nov", "dic"]

# Accepted text forms of a deactivation date, in the order they are tried.
DATE_FORMATS = ["yyyy-MM-dd HH:mm:ss", "d/M/yyyy", "dd/MM/yyyy HH:mm"]

# Tenure bands of a deactivated line, by whole days since activation.
BAND_UP_TO_240 = "Entre 0 y 240 dias"
BAND_UP_TO_360 = "Entre 241 y 360 dias"
BAND_OVER_360 = "Mayor a 360 dias"


def period_key(ts: Column) -> Column:
    """yyyymm integer of a timestamp: 100 * year + month."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def month_label(period: Column, sep: str = "-") -> Column:
    """Spanish label of a yyyymm period, e.g. 202301 -> 'ene-23'."""
    month = (period % 100).cast("int")
    year = ((period / 100).cast("int") % 100)
    names = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    return F.concat(F.try_element_at(names, month), F.lit(sep), F.lpad(year.cast("string"), 2, "0"))


def label_to_period(label: Column) -> Column:
    """yyyymm of a panel header such as 'dic_24' (two-digit years are 20yy)."""
    names = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    month = F.array_position(names, F.lower(F.substring(label, 1, 3)))
    year = F.substring(label, 5, 2).try_cast("int")
    return F.when(month > 0, ((year + 2000) * 100 + month).cast("int"))


def parse_any_date(text: Column, formats: list[str] | None = None) -> Column:
    """Parse text under the first format that fits; anything else is null.

    Impossible calendar dates (31/02/2024) and junk ('N/A', '-') give null.
    """
    fmts = formats or DATE_FORMATS
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in fmts]).cast("timestamp_ntz")


def format_timestamp(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text for export; null becomes empty text."""
    return F.coalesce(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit(""))


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``: floor(seconds / 86400), may be negative."""
    seconds = F.timestamp_diff("SECOND", start, end)
    return F.floor(seconds / F.lit(86400)).cast("int")


def tenure_band(days: Column) -> Column:
    """Tenure band of a deactivation; null days fall in the last band."""
    return (F.when(days < 241, F.lit(BAND_UP_TO_240))
            .when(days < 361, F.lit(BAND_UP_TO_360))
            .otherwise(F.lit(BAND_OVER_360)))
