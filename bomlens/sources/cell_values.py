"""Format numeric workbook cell values as strings."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from decimal import Decimal

# IDs of Excel's built-in date and time number formats.
_DATE_FORMATS = {*range(14, 23), 45, 46, 47}
# Matches literal text and colour or locale specifiers in a format code.
_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')


def number_text(value: str) -> str:
    """Format a number as its shortest decimal string, with no exponent or trailing ".0"."""
    if value.lstrip("-").isdecimal():
        return str(int(value))
    return format(Decimal(repr(float(value) + 0)), "f").removesuffix(".0")


def is_date_format(format_id: int, format_code: str | None) -> bool:
    """Return whether a built-in or custom number format represents a date or time."""
    if format_code is None:
        return format_id in _DATE_FORMATS
    return (
        re.search("[dmyhs]", _LITERALS.sub("", format_code), re.IGNORECASE) is not None
    )


def date_text(value: str, from_1904: bool) -> str:
    """Format an Excel serial date as a datetime, or as a time if in [0, 1). Fall back to a number on overflow."""
    days = float(value)
    # The 1900 date system includes the nonexistent 29 February 1900 as serial number 60.
    epoch = (
        datetime(1904, 1, 1)
        if from_1904
        else datetime(1899, 12, 31 if 0 < days < 60 else 30)
    )
    try:
        timestamp = epoch + timedelta(milliseconds=round(days * 86_400_000))
    except OverflowError:
        return number_text(value)
    return str(timestamp.time() if 0 <= days < 1 else timestamp)
