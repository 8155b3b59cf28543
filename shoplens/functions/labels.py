"""Business labels derived from an order's amount and number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default thresholds of the shop's order classification rules.
SIZE_MEDIUM_FROM = 1000
SIZE_LARGE_FROM = 5000
PRIORITY_MEDIUM_ABOVE = 2000
PRIORITY_HIGH_ABOVE = 5000
LARGE_ORDER_ABOVE = 3000


def order_size(amount: Column, medium_from: float = SIZE_MEDIUM_FROM, large_from: float = SIZE_LARGE_FROM) -> Column:
    """'Small' below ``medium_from``, 'Medium' below ``large_from``, else 'Large'.

    A NULL amount fails both tests and is therefore 'Large'.
    """
    return (
        F.when(amount < F.lit(medium_from), F.lit("Small"))
        .when(amount < F.lit(large_from), F.lit("Medium"))
        .otherwise(F.lit("Large"))
    )


def order_priority(
    amount: Column, medium_above: float = PRIORITY_MEDIUM_ABOVE, high_above: float = PRIORITY_HIGH_ABOVE
) -> Column:
    """'High' above ``high_above``, 'Medium' above ``medium_above``, else 'Low' (NULL is 'Low')."""
    return (
        F.when(amount > F.lit(high_above), F.lit("High"))
        .when(amount > F.lit(medium_above), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def large_order_flag(amount: Column, above: float = LARGE_ORDER_ABOVE) -> Column:
    """True above the threshold, false at or below it, NULL for a NULL amount."""
    return amount > F.lit(above)


def order_code(order_number: Column) -> Column:
    """'ORDER-' and the number zero-padded to at least 5 digits, never cut (NULL stays NULL)."""
    return F.when(order_number.isNotNull(), F.format_string("ORDER-%05d", order_number))


def upper_name(name: Column) -> Column:
    """Unicode upper case of a name ('ß' becomes 'SS'); NULL stays NULL."""
    return F.upper(name)
