"""Column expressions for TIMESTAMP_NTZ values. None of them depends on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, month, substring_index, trunc, year


def at(moment: datetime | None) -> Column:
    """Build a TIMESTAMP_NTZ literal. A plain `lit` would interpret the value in the system time zone."""
    return expr(
        f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'"
        if moment
        else "CAST(NULL AS TIMESTAMP_NTZ)"
    )


def truncate_to_day(column: str) -> Column:
    """Truncate a timestamp to its date."""
    return col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(truncate_to_day(column), "month")


def month_offset(start_month: Column | str, end_month: Column | str) -> Column:
    """Return the number of months between two first-of-month dates."""
    return (
        (year(end_month) - year(start_month)) * 12
        + month(end_month)
        - month(start_month)
    )


def format_feed_timestamp(column: str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, the format used by the feeds.

    `date_format` is avoided because it shifts timestamps that fall into a daylight-saving gap in the session time zone.
    """
    return substring_index(col(column).cast("string"), ".", 1)
