"""Helpers for building SQL expression strings."""

from collections.abc import Iterable, Mapping
from datetime import date

Scalar = str | int | float | bool | date | None


def literal(value: Scalar) -> str:
    """Render a Python constant as a SQL literal. Use ``F.lit`` for values that come from data."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks, escaping any that it contains."""
    return "`" + name.replace("`", "``") + "`"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Convert ``{column: expression}`` to aliased expressions for ``selectExpr``."""
    return [
        f"{expression} AS {quote_identifier(name)}"
        for name, expression in expressions.items()
    ]


def one_of(value: str, allowed_values: Iterable[Scalar]) -> str:
    """Build an ``IN`` predicate, which is null for a null ``value``. An empty list always yields false."""
    literals = ", ".join(map(literal, allowed_values))
    return f"({value} IN ({literals}))" if literals else "false"


def holds(condition: str) -> str:
    """Coalesce a null ``condition`` to false so that negating it does not silently drop rows."""
    return f"coalesce({condition}, false)"


def any_of(conditions: Iterable[str]) -> str:
    """Combine ``conditions`` with ``OR``, or return false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def matching_labels(conditions: Mapping[str, str]) -> str:
    """Return the comma-separated labels whose conditions are true, or an empty string if none match."""
    cases = [
        f"IF({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    ]
    return f"concat_ws(',', {', '.join(cases)})" if cases else "''"


def json_object(columns: Iterable[str]) -> str:
    """Serialize the columns to a compact JSON object, including null fields."""
    return f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false'))"
