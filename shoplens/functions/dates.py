"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MICROS_PER_DAY = 86_400_000_000


def parse_iso_date(text: Column) -> Column:
    """Text in strict ``yyyy-MM-dd`` form naming a real day, else NULL.

    The shape test rejects day-first or unpadded text; ``try_to_date`` rejects
    impossible days such as 2024-02-30.
    """
    return F.when(text.rlike(ISO_DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def order_year(day: Column) -> Column:
    return F.year(day)


def order_month(day: Column) -> Column:
    """Month number 1-12 (years pooled)."""
    return F.month(day)


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def micros_since_day_start(ts: Column, day: Column) -> Column:
    """Microseconds from 00:00 UTC of ``day`` to the instant ``ts``."""
    return F.unix_micros(ts) - F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)
