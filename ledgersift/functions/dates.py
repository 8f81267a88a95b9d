"""Date and timestamp expressions in UTC, independent of the session time zone."""

_SECONDS_PER_DAY = 86400
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Age bands as (label, exclusive upper bound in completed years).
_AGE_BANDS = (
    ("Under 18", 18),
    ("18-25", 26),
    ("26-35", 36),
    ("36-45", 46),
    ("46-55", 56),
    ("56-65", 66),
)


def to_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY}) AS INT))"


def start_of_day(date: str) -> str:
    """Return the timestamp for 00:00 UTC on ``date``."""
    return f"timestamp_seconds(unix_date({date}) * {_SECONDS_PER_DAY}L)"


def is_after_day(timestamp: str, date: str) -> str:
    """Check whether the timestamp's UTC date is later than ``date``."""
    return f"({timestamp} >= {start_of_day(f'date_add({date}, 1)')})"


def date_key(date: str) -> str:
    """Convert a date to an integer ``yyyyMMdd`` key. Null maps to 0, the unknown date key."""
    return f"coalesce(year({date}) * 10000 + month({date}) * 100 + day({date}), 0)"


def timestamp_to_date_key(timestamp: str) -> str:
    """Return the date key for a timestamp's UTC date."""
    return date_key(to_date(timestamp))


def age_band(birth_date: str, as_of_date: str) -> str:
    """Return the age band for a person's age in completed years on ``as_of_date``."""
    age = f"({date_key(as_of_date)} - {date_key(birth_date)}) DIV 10000"
    when_clauses = " ".join(
        f"WHEN {age} < {upper_bound} THEN '{label}'"
        for label, upper_bound in _AGE_BANDS
    )
    return (
        f"CASE WHEN {birth_date} IS NULL THEN 'Unknown' {when_clauses} ELSE '66+' END"
    )


def to_utc_ntz(timestamp: str) -> str:
    """Convert a ``TIMESTAMP`` to a ``TIMESTAMP_NTZ`` in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), {_EPOCH})"


def from_utc_ntz(timestamp_ntz: str) -> str:
    """Convert a ``TIMESTAMP_NTZ`` in UTC to a ``TIMESTAMP``."""
    return f"timestamp_seconds(CAST(CAST({timestamp_ntz} - {_EPOCH} AS INTERVAL SECOND) AS DECIMAL(20,6)))"
