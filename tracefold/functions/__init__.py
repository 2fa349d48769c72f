"""Column expressions built only from Spark built-ins (no Python UDFs)."""

from tracefold.functions.dates import (
    day_of,
    hour_floor,
    parse_export_datetime,
    seconds_between,
)
from tracefold.functions.text import (
    is_email,
    is_marker,
    is_na_token,
    is_uuid,
    strip_leading_bom,
    text_length,
)

__all__ = [
    "day_of",
    "hour_floor",
    "is_email",
    "is_marker",
    "is_na_token",
    "is_uuid",
    "parse_export_datetime",
    "seconds_between",
    "strip_leading_bom",
    "text_length",
]
