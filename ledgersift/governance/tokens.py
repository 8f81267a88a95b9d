"""Irreversibly tokenize identifiers in copies of Silver tables, keeping equal values joinable."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.masks import (
    mask_email,
    mask_network,
    mask_pan,
    mask_phone,
    salted_hash,
    salted_token,
)
from ledgersift.functions.sql import alias_expressions
from ledgersift.functions.text import matches
from ledgersift.validation.inspection import Inspection


@dataclass(frozen=True)
class TokenizationRule:
    """The SQL expression that replaces a column, and the regex that its output must match."""

    sql: str
    shape: str


def _token_rule(column: str, prefix: str = "TOK_") -> TokenizationRule:
    return TokenizationRule(
        salted_token(column, "_salt", prefix), prefix + "[0-9a-f]{16}"
    )


def _hash_rule(column: str) -> TokenizationRule:
    return TokenizationRule(salted_hash(column, "_salt"), "[0-9a-f]{64}")


# Output columns of each tokenized table. ``None`` marks a passthrough column; unlisted columns are dropped.
TOKENIZATION_RULES: dict[str, dict[str, TokenizationRule | None]] = {
    "customers": {
        "customer_id": None,
        "first_name": _token_rule("first_name"),
        "last_name": _token_rule("last_name"),
        "age_band": None,
        "email": TokenizationRule(mask_email("email"), r".?\*{3}@\*{3}"),
        "phone": TokenizationRule(mask_phone("phone"), r"\*{6}(\d{4})?"),
        "address": _hash_rule("address"),
        "tax_id": _hash_rule("tax_id"),
    },
    "employees": {
        "employee_id": None,
        "full_name": _hash_rule("full_name"),
        "email": _hash_rule("email"),
        "team": None,
        "role": None,
    },
    "cards": {
        "card_id": None,
        "account_id": None,
        "card_type": None,
        "pan": TokenizationRule(mask_pan("pan"), r"(XXXX-){3}(\d{4}|XXXX)"),
        "status": None,
    },
    "transaction_devices": {
        "device_id": _token_rule("device_id", "DEV_"),
        "transaction_id": None,
        "device_type": None,
        "ip": TokenizationRule(
            mask_network("ip"), r"(\d{1,3}\.){3}0/24|NETWORK_REDACTED_[0-9a-f]{12}"
        ),
        "geo_country": None,
    },
}


def tokenize(df: DataFrame, feed: str, salt: str) -> DataFrame:
    """Return a tokenized copy of a Silver table. Tokens are deterministic across runs for a given salt."""
    columns = {
        name: rule.sql if rule else name
        for name, rule in TOKENIZATION_RULES[feed].items()
    }
    return df.withColumn("_salt", F.lit(salt)).selectExpr(*alias_expressions(columns))


def validate_token_formats(tables: Mapping[str, DataFrame]) -> list[Inspection]:
    """Check that protected values match their expected format. Sample rows include only passthrough columns."""
    inspections = []
    for feed, df in tables.items():
        rules = TOKENIZATION_RULES[feed]
        failure_conditions = {
            f"{name}_shape": f"NOT {matches(name, rule.shape)}"
            for name, rule in rules.items()
            if rule
        }
        inspections.append(
            Inspection(
                [feed],
                df,
                failure_conditions,
                [name for name, rule in rules.items() if not rule],
            )
        )
    return inspections
