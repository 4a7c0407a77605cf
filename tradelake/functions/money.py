"""Trade value, signed value, fee, and reproducible money sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fee charged on the unsigned value of every buy and sell.
FEE_RATE = 0.0025

# Scale at which money is accumulated: sums are exact in decimal and so independent of the
# order in which partitions are combined.
SUM_SCALE = 18


def gross_value(quantity: Column, price: Column) -> Column:
    return quantity * price


def signed_value(side: Column, gross: Column) -> Column:
    """Positive for a sale (VENDA), negative for a purchase (COMPRA), else 0."""
    return (F.when(side == F.lit("VENDA"), gross)
            .when(side == F.lit("COMPRA"), -gross)
            .otherwise(F.lit(0.0)))


def fee_revenue(gross: Column, rate: float = FEE_RATE) -> Column:
    """Unrounded fee on the unsigned value."""
    return gross * F.lit(rate)


def money_sum(value: Column, scale: int = SUM_SCALE) -> Column:
    """Sum of a double money column, accumulated as a decimal and returned as a double."""
    return F.sum(value.cast(f"decimal(38,{scale})")).cast("double")
