"""Predicates and normalization for raw strings. Trimming removes only spaces; digits are ASCII."""

# Full email address patterns: the strict one validates raw rows, the lax one is used in cleaning reports.
STRICT_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
LAX_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z0-9.-]+"

# PII in free text: email addresses, international phone numbers, and card numbers with or
# without separators. Digits and word boundaries are ASCII.
PII_PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    r"\+\d{6,15}",
    r"\b\d{13,19}\b",
    r"\b\d{4}[- ]?\d{4}[- ]?\d{4}[- ]?\d{4}\b",
)

# The same four patterns, rewritten to match after an @, a + or a digit. Anchoring on these characters
# is four times as fast, stays linear on very long words, and avoids the JVM's \b, which is not
# ASCII-only in every version. A test verifies that the two forms are equivalent.
_PII_CONTINUATION_PATTERNS = (
    r"(?<=[A-Za-z0-9._%+-]@)[A-Za-z0-9.-]+\.[A-Za-z]{2}",
    r"(?<=\+)\d{6}",
    r"(?<=(?<!\w)\d)\d{12,18}(?!\w)",
    r"(?<=(?<!\w)\d)\d{3}(?:[- ]?\d{4}){3}(?!\w)",
)


def empty(value: str) -> str:
    """Check whether a string is null or empty."""
    return f"(coalesce({value}, '') = '')"


def blank(value: str) -> str:
    """Check whether a string is null, empty or only spaces."""
    return empty(f"trim({value})")


def is_not_blank(value: str) -> str:
    """Return the negation of :func:`blank`."""
    return f"({value} IS NOT NULL AND trim({value}) != '')"


def lower_code(value: str) -> str:
    """Trim and lowercase a code."""
    return f"lower(trim({value}))"


def upper_code(value: str) -> str:
    """Trim and uppercase a code."""
    return f"upper(trim({value}))"


def extract_digits(value: str) -> str:
    """Remove all non-digit characters from a string."""
    return f"regexp_replace({value}, '[^0-9]+', '')"


def contains(value: str, pattern: str) -> str:
    """Check whether the regex matches anywhere in the string."""
    return f"({value} RLIKE r'{pattern}')"


def matches(value: str, pattern: str) -> str:
    """Check whether the regex matches the entire string, including any trailing newline."""
    return contains(value, rf"\A(?:{pattern})\z")


def has_personal_data(value: str) -> str:
    """Check whether any of :data:`PII_PATTERNS` matches anywhere in the string."""
    return contains(value, r"[@+\d](?:" + "|".join(_PII_CONTINUATION_PATTERNS) + ")")
