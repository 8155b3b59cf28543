"""Normalised matching keys for customer records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(name: Column) -> Column:
    """Upper-cased name with white-space runs collapsed to one space, ends trimmed."""
    return F.trim(F.regexp_replace(F.upper(name), r"\s+", " "))


def phone_key(phone: Column) -> Column:
    """Last 10 digits of the part of a phone number before its first letter.

    Extensions such as 'x123' or 'ext. 4' start with a letter and are cut off.
    NULL when fewer than 10 digits remain.
    """
    number_part = F.regexp_extract(phone, r"^[^\p{L}]*", 0)
    digits = F.regexp_replace(number_part, r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))
