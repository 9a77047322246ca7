"""Money: values are rounded half up to cents and summed exactly as decimals,
so totals do not depend on the order rows are added in."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

CENTS_TYPE = "decimal(38,2)"


def cents(value: Column) -> Column:
    """A DOUBLE amount as an exact DECIMAL rounded half up to cents.

    The double is read by its shortest decimal form (35.425 is 35.425, not the
    binary 35.42499..), then rounded half up. Infinite, NaN or out-of-range
    values give NULL instead of failing the job.
    """
    return F.coalesce(F.round(value.try_cast("decimal(38,10)"), 2).cast(CENTS_TYPE), value.try_cast(CENTS_TYPE))


def cents_to_double(total: Column) -> Column:
    """An exact decimal total returned as DOUBLE."""
    return total.cast("double")
