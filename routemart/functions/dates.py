"""Parsers for the date strings exported by the source systems."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day_first_date(column: str) -> Column:
    """Parse a strict dd-MM-yyyy date, returning null for invalid dates or other formats."""
    return _parse_strict_date(
        column, r"\d\d-\d\d-(?!0000)\d{4}", year_at=7, month_at=4, day_at=1
    )


def parse_compact_date(column: str) -> Column:
    """Parse a strict yyyyMMdd date, returning null for invalid dates or other formats."""
    return _parse_strict_date(column, r"(?!0000)\d{8}", year_at=1, month_at=5, day_at=7)


def _parse_strict_date(
    column: str, regex: str, year_at: int, month_at: int, day_at: int
) -> Column:
    # Casting an ISO string is independent of the session time zone and time parser policy.
    quoted_col = f"`{column}`"
    widths = {year_at: 4, month_at: 2, day_at: 2}
    parts = ", ".join(
        f"substr({quoted_col}, {pos}, {width})" for pos, width in widths.items()
    )
    return F.expr(
        rf"if({quoted_col} RLIKE r'\A{regex}\z', try_cast(concat_ws('-', {parts}) AS date), NULL)"
    )
