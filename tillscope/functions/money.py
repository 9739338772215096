"""Money arithmetic whose results do not depend on summation order.

Amounts are summed in ticks (ten-thousandths of the currency unit) stored as doubles. Doubles add
integers exactly up to 2**53, so sums of prices with up to four decimal places are exact to about
900 billion. Higher-precision prices and larger sums fall back to ordinary floating point instead
of failing or being truncated, and aggregation keeps the performance of a primitive type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    format_string,
    lit,
    nanvl,
    nullifzero,
    rint,
    try_divide,
    try_mod,
    when,
)

TICKS_PER_UNIT = 10_000.0

_QUADRILLION = 10**15


def is_positive_amount(amount: Column) -> Column:
    """Check that an amount is finite and positive. NaN fails, as Spark sorts it above infinity."""
    return (amount > 0) & (amount < float("inf"))


def to_ticks(amount: Column) -> Column:
    """Convert an amount to ticks; amounts with up to four decimal places give whole numbers."""
    scaled = amount * TICKS_PER_UNIT
    rounded = rint(scaled)
    return when(rounded / TICKS_PER_UNIT == amount, rounded).otherwise(scaled)


def from_ticks(ticks: Column) -> Column:
    """Convert ticks to currency units."""
    return ticks / TICKS_PER_UNIT


def line_total() -> Column:
    """Return `quantity * unit_price` for an invoice line or live order; null if either is null."""
    return col("quantity") * col("unit_price")


def line_ticks() -> Column:
    """Return `line_total` in ticks, for summing."""
    return col("quantity") * to_ticks(col("unit_price"))


def round_money(amount: Column) -> Column:
    """Round an amount to the four decimal places used for ranking and reporting."""
    return F.round(amount, 4)


def ticks_to_revenue(ticks: Column) -> Column:
    """Convert a sum of ticks to a rounded amount, treating null as 0."""
    return round_money(from_ticks(coalesce(ticks, lit(0.0))))


def mean_in_cents(value: Column, weight: Column | None = None) -> Column:
    """Aggregate decimal values to their exact mean, rounded to two places, half away from zero.

    Rounding uses integer division, since floating-point error can push a mean that ends in half a
    cent to either side of the tie. To avoid decimal overflow, values are split into high (whole
    quadrillions) and low parts and divided by long division.
    """
    weight = lit(1) if weight is None else weight
    count = F.sum(when(value.isNotNull(), weight))
    low = nanvl(value.cast("double") % _QUADRILLION, lit(0.0))
    high_total = F.sum((value - low) / _QUADRILLION * weight)
    carry = nanvl(try_mod(high_total, count), lit(0.0))
    low_total = F.sum(low.cast("decimal(23,8)") * weight.cast("decimal(13,0)"))
    doubled_cents = low_total * 200 + carry.cast("decimal(13,0)") * (200 * _QUADRILLION)
    cents = call_function("div", F.abs(doubled_cents) + count, nullifzero(count) * 2)
    high_mean = try_divide(high_total - carry, count) * _QUADRILLION
    return high_mean + when(doubled_cents < 0, -cents).otherwise(cents) / 100.0


def format_dollars(amount: Column) -> Column:
    """Format an amount as `$1234.50`, preserving nulls."""
    return when(amount.isNotNull(), format_string("$%.2f", amount))
