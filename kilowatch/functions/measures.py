"""Per-invoice measures derived from the consumption bands and meter indexes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEVELS = [f"consommation_level_{i}" for i in range(1, 5)]

# Added to every month count before dividing, so that zero-month invoices do
# not divide by zero (they yield 100 times their amount).
MONTHS_OFFSET = 0.01


def total_consumption() -> Column:
    """Sum of the four bands; NULL when any band is NULL."""
    c = F.col(LEVELS[0])
    for name in LEVELS[1:]:
        c = c + F.col(name)
    return c


def index_diff() -> Column:
    """new_index - old_index; negative after a meter reset."""
    return F.col("new_index") - F.col("old_index")


def per_month(amount: Column) -> Column:
    return F.try_divide(amount, F.col("months_number") + F.lit(MONTHS_OFFSET))
