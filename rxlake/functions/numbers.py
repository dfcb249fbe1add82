"""Exact arithmetic for rates and means."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(
    numerator: str, denominator: str, precision: int, scale: int
) -> Column:
    """Divide two integer or decimal SQL expressions, rounding once, half away from zero.

    Integer division avoids the double rounding of floating-point and decimal division, which can
    change results near a tie. The denominator must be non-negative, and a zero denominator
    returns null.
    """
    num, denom = f"({numerator})", f"({denominator})"
    unscaled_value = f"({2 * 10**scale}L * {num} + IF({num} < 0, -{denom}, {denom})) div (2L * {denom})"
    scale_factor = Decimal(1).scaleb(-scale)
    return F.expr(
        f"CAST(IF({denom} > 0, {unscaled_value}, NULL) * {scale_factor:f}BD AS decimal({precision}, {scale}))"
    )
