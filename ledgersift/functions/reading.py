"""Strict parsing of raw strings into declared types.

Spark's casts accept many formats that are invalid in the feeds, such as ``1e3``, ``NaN`` or ``2026-7``.
Each type therefore has one accepted format, and any other input parses to null.
"""

from ledgersift.functions.dates import from_utc_ntz
from ledgersift.functions.text import matches

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_NUMBER_PATTERN = r" *[+-]?\d+(?:\.\d+)? *"

# Maps each declared type to (validation regex, SQL cast template).
_PARSERS = {
    "date": (rf" *{_DATE_PATTERN} *", "try_cast({} AS DATE)"),
    "month": (r" *(?!0000)\d{4}-\d\d *", "try_cast({} AS DATE)"),
    "compact_date": (
        r"(?!0000)\d{8}",
        "try_cast(concat_ws('-', substr({0}, 1, 4), substr({0}, 5, 2), substr({0}, 7, 2)) AS DATE)",
    ),
    "timestamp": (
        rf" *{_DATE_PATTERN}[T ]{_TIME_PATTERN}Z? *",
        from_utc_ntz("try_cast(substring_index({}, 'Z', 1) AS TIMESTAMP_NTZ)"),
    ),
    "int": (r" *[+-]?\d+ *", "try_cast({} AS INT)"),
    "double": (_NUMBER_PATTERN, "try_cast({} AS DOUBLE)"),
    "decimal(12,2)": (_NUMBER_PATTERN, "try_cast({} AS DECIMAL(12,2))"),
    "decimal(18,2)": (_NUMBER_PATTERN, "try_cast({} AS DECIMAL(18,2))"),
    "boolean": (r" *(?i:true|t|yes|y|1|false|f|no|n|0) *", "try_cast({} AS BOOLEAN)"),
}


def parse_as(value: str, declared_type: str) -> str:
    """Parse a string as ``declared_type``, returning null if it is blank or invalid. Timestamps are UTC."""
    pattern, cast_template = _PARSERS[declared_type]
    return f"IF({matches(value, pattern)}, {cast_template.format(value)}, NULL)"
