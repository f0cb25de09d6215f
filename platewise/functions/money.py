"""Exact money arithmetic.

Money is stored as double, but doubles summed in a distributed plan give low
digits that depend on row order. Every sum here runs over decimals with six
places and is converted to double once, at the end, so results are exact to
the cent and identical whatever the partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

MONEY_TYPE = DecimalType(38, 6)
# Unit prices fit 21 integer digits; a product with an int quantity stays exact.
PRICE_TYPE = DecimalType(27, 6)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """A double (or decimal) amount as an exact decimal with six places."""
    return _col(c).try_cast(MONEY_TYPE)


def line_amount(price, quantity) -> Column:
    """price x quantity as an exact decimal; NULL when either side is NULL."""
    return _col(price).try_cast(PRICE_TYPE) * _col(quantity)


def exact_sum(c) -> Column:
    """Sum of amounts as exact decimals, returned as double; NULL if all inputs are NULL."""
    return F.sum(money(c)).cast(DoubleType())


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast(DoubleType()), _col(denominator).cast(DoubleType()))
