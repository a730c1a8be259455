"""Money, ratio and percentage expressions.

Money is ``decimal(18,2)``. Ratios divide with ``try_divide`` so a zero
denominator gives NULL instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstream.schema import MONEY_TYPE, RATIO_TYPE

_COUNT_DECIMAL = "decimal(20,0)"


def purchase_amount(event_type: Column, price: Column, quantity: Column) -> Column:
    """price x quantity for a purchase (NULL if either is NULL), else 0."""
    return (
        F.when(event_type == "purchase", (price * quantity).cast(MONEY_TYPE))
        .otherwise(F.lit(0).cast(MONEY_TYPE))
    )


def money_sum(col: Column) -> Column:
    """Sum of money values as decimal(18,2); NULL when every value is NULL."""
    return F.sum(col).cast(MONEY_TYPE)


def percent(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator x 100 in double, rounded half up to 2 places."""
    return F.round(F.try_divide(numerator.cast("double"), denominator.cast("double")) * 100, 2)


def fraction(numerator: Column, denominator: Column) -> Column:
    """Exact count ratio as decimal(10,4), rounded half up; NULL on zero."""
    exact = F.try_divide(numerator.cast(_COUNT_DECIMAL), denominator.cast(_COUNT_DECIMAL))
    return F.round(exact, 4).cast(RATIO_TYPE)


def per_unit(money: Column, count: Column) -> Column:
    """Money divided by a count, rounded half up to cents; NULL on zero."""
    return F.round(F.try_divide(money, count.cast(_COUNT_DECIMAL)), 2).cast(MONEY_TYPE)


def ratio2(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator in double rounded half up to 2 places."""
    return F.round(F.try_divide(numerator.cast("double"), denominator.cast("double")), 2)
