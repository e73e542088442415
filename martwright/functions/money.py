"""Money arithmetic. Amounts stay decimal throughout and are rounded half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

PRICE_TYPE = "decimal(14,2)"
TOTAL_TYPE = "decimal(24,2)"
WIDE_TOTAL_TYPE = "decimal(38,2)"

QUOTIENT_SCALE = 18
QUOTIENT_TYPE = f"decimal(30,{QUOTIENT_SCALE})"


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def unit_price(amount: Column, quantity: Column) -> Column:
    """Return the price per unit with enough precision for averaging, or null if the quantity is zero."""
    # High-precision decimal division is expensive, and most line items have a quantity of 1.
    return when(quantity == 1, amount.cast(QUOTIENT_TYPE)).otherwise(
        try_divide(amount, quantity).cast(QUOTIENT_TYPE)
    )


def mean_price(price_sum: Column, price_count: Column) -> Column:
    """Return the mean unit price rounded to cents, or null if there are no prices.

    Repeating decimals such as thirds and sixths can sum to exactly half a cent, while their finite-precision values
    fall just short. Rounding off the last two digits first restores these ties.
    """
    mean = F.round(try_divide(price_sum, price_count), QUOTIENT_SCALE - 2)
    return when(price_count == 1, price_sum.cast(PRICE_TYPE)).otherwise(
        mean.cast(PRICE_TYPE)
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
