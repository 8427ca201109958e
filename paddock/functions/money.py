"""Decimal arithmetic for order-like data."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def discounted_amount(price: Column | str, discount: Column | str, scale: int = 2) -> Column:
    """The negated product of price and discount as DECIMAL(16, scale).

    Inputs are taken as decimals first (price to 2 places, discount to 4) so the product is exact
    and the final rounding is half away from zero. The discount is a fraction, not a percentage:
    it is not divided by 100. NULL in either input gives NULL.
    """
    p = (F.col(price) if isinstance(price, str) else price).cast(DecimalType(18, 2))
    d = (F.col(discount) if isinstance(discount, str) else discount).cast(DecimalType(9, 4))
    return (-(p * d)).cast(DecimalType(16, scale))


def register_discounted_amount(spark: SparkSession) -> None:
    """Makes ``discounted_amount(price, discount)`` callable from SQL text in this session."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION discounted_amount(price DECIMAL(18,2), discount DECIMAL(9,4)) "
              "RETURNS DECIMAL(16,2) RETURN CAST(-(price * discount) AS DECIMAL(16,2))")
