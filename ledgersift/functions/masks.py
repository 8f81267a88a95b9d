"""Masking and tokenization expressions for sensitive values. All of them preserve nulls."""

from pyspark.sql import SparkSession

from ledgersift.functions.sql import literal
from ledgersift.functions.text import blank, extract_digits, matches

IPV4 = r"\d{1,3}(?:\.\d{1,3}){3}"


def mask_name(value: str) -> str:
    """Mask a name as its first character followed by three asterisks."""
    return f"IF({blank(value)}, {value}, concat(left(trim({value}), 1), '***'))"


def mask_email(value: str) -> str:
    """Mask an email address, keeping only the first character of the local part, if any."""
    initial = f"IF(instr({value}, '@') > 1, left(trim({value}), 1), '')"
    return f"IF({blank(value)}, {value}, concat({initial}, '***@***'))"


def mask_phone(value: str) -> str:
    """Mask a phone number, keeping only the last four digits."""
    return f"concat('******', {_last_four_digits(value, fallback='')})"


def mask_pan(value: str) -> str:
    """Mask a card number (PAN), keeping only the last four digits."""
    return f"concat('XXXX-XXXX-XXXX-', {_last_four_digits(value, fallback='XXXX')})"


def mask_network(value: str) -> str:
    """Mask an IPv4 address to its /24 subnet, and replace any other value with a truncated hash."""
    subnet = f"concat(substring_index({value}, '.', 3), '.0/24')"
    digest = f"concat('NETWORK_REDACTED_', left(sha2({value}, 256), 12))"
    return f"IF({matches(value, IPV4)}, {subnet}, {digest})"


def redact(value: str) -> str:
    """Replace any non-null value with a fixed redaction marker."""
    return f"IF({value} IS NULL, NULL, '***REDACTED***')"


def hide(value: str) -> str:
    """Replace the value with a null of the same data type."""
    return f"IF(false, {value}, NULL)"


def salted_hash(value: str, salt: str) -> str:
    """Compute the SHA-256 hash of the value with the salt appended. It is deterministic, so joins still work."""
    return f"sha2(concat({value}, {salt}), 256)"


def salted_token(value: str, salt: str, prefix: str = "TOK_") -> str:
    """Build a token from ``prefix`` and the first 16 hex characters of the salted hash."""
    return f"concat({literal(prefix)}, left({salted_hash(value, salt)}, 16))"


def masked_reference(label: str, value: str, visible_chars: int) -> str:
    """Build a masked, customer-facing ID, such as ``Account ••••0042``."""
    return f"concat({literal(label + ' ••••')}, right({value}, {visible_chars}))"


def _last_four_digits(value: str, fallback: str) -> str:
    return f"IF(length({extract_digits(value)}) < 4, {literal(fallback)}, right({extract_digits(value)}, 4))"


SQL_FUNCTIONS = {
    "mask_name": ("STRING", mask_name),
    "mask_email": ("STRING", mask_email),
    "mask_phone": ("STRING", mask_phone),
    "mask_pan": ("STRING", mask_pan),
    "mask_network": ("STRING", mask_network),
    "redact_text": ("STRING", redact),
    "hide_text": ("STRING", hide),
    "hide_date": ("DATE", hide),
}


def register_masks(spark: SparkSession) -> None:
    """Register the masks as temporary SQL functions, which Spark inlines into queries."""
    for name, (sql_type, mask_fn) in SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(raw {sql_type}) "
            f"RETURNS {sql_type} RETURN {mask_fn('raw')}"
        )
