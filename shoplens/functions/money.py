"""Exact money arithmetic.

Amounts are stored as doubles with two decimal places.  Summing doubles drifts
(0.1 + 0.2 != 0.3), so every sum is taken over whole cents held in a ``long``:
exact, fixed-width (so hash aggregation and code generation apply) and checked
for overflow under ANSI mode.  Results are turned back into doubles last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount: Column | str) -> Column:
    """Whole cents of a two-place money value (NULL stays NULL).

    ``x * 100`` lies within a rounding error of an integer, so adding one half
    and flooring recovers that integer for positive and negative amounts alike.
    """
    return F.floor(_col(amount) * F.lit(100.0) + F.lit(0.5))


def from_cents(total_cents: Column | str) -> Column:
    """A cent count as a money double (NULL stays NULL)."""
    return _col(total_cents).cast("double") / F.lit(100.0)


def sum_cents(amount: Column | str) -> Column:
    """Aggregate: exact sum of non-NULL amounts, in cents; NULL when there are none."""
    return F.sum(cents(amount))


def half_up_quotient(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` rounded half away from zero to an integer, exactly.

    Only integral division is used, so no intermediate rounding can tip a value
    lying just below one half.  NULL when the denominator is 0 or NULL.
    """
    num = _col(numerator).cast("decimal(38,0)")
    den = _col(denominator).cast("decimal(38,0)")
    magnitude = F.call_function("div", F.abs(num) * 2 + den, den * 2)
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    return F.when(den > 0, signed).cast("long")


def mean_half_up(total_cents: Column | str, count: Column | str) -> Column:
    """Exact mean of a cent sum over a count, rounded half up to 2 places, as a double."""
    return from_cents(half_up_quotient(total_cents, count))


def mean_unrounded(total_cents: Column | str, count: Column | str) -> Column:
    """Mean of a cent sum over a count as a double (about 1 ulp from exact); NULL for count 0."""
    return F.try_divide(from_cents(total_cents), _col(count).cast("double"))


def round_money(amount: Column | str, places: int = 2) -> Column:
    """Round a two-place money value half up to ``places`` decimals, from its exact value."""
    return F.round(_col(amount).cast("decimal(20,2)"), places).cast("double")
