"""Exact arithmetic on monetary amounts that are stored as doubles with cent precision.

Results are also doubles with cent precision, so they can be stored and aggregated further. A double can
distinguish cents in amounts up to 70 trillion.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint

_MILLION = 1e6


def money_sum(
    amount: Column | str = "total_item_cost", over: WindowSpec | None = None
) -> Column:
    """Sum the amounts in a group or window; null if there are none.

    Summing doubles would make the last digits depend on row order, and decimals are several times slower. Each
    amount is split into whole millions and remaining cents. Both are integers that sum exactly in primitive
    types, so even an extremely large amount does not overflow the sum.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    millions = rint(amount / _MILLION)
    cents = rint((amount - millions * _MILLION) * 100).try_cast("long")
    total_millions, total_cents = (
        F.sum(part).over(over) if over else F.sum(part) for part in (millions, cents)
    )
    return (total_millions * (100 * _MILLION) + coalesce_zero(total_cents)) / 100


def multiply_money(amount: str, multiplier: Column) -> Column:
    """Multiply an amount by an integer."""
    return rint(col(amount) * 100) * multiplier / 100


def coalesce_zero(column: Column | str) -> Column:
    """Replace a null sum or count with 0."""
    return coalesce(column, lit(0))
