"""Detect PII and internal identifiers in the data exposed to assistants."""

from collections.abc import Callable, Collection, Iterator
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from ledgersift.errors import PolicyError
from ledgersift.functions.reading import parse_as
from ledgersift.functions.sql import quote_identifier, literal, alias_expressions
from ledgersift.functions.text import contains, has_personal_data
from ledgersift.operators.frames import summarise
from ledgersift.operators.joins import lookup

# Field names that identify a person, an account or a device.
IDENTIFYING_FIELDS = {
    "customer_id",
    "employee_id",
    "owner_employee_id",
    "author_employee_id",
    "account_id",
    "card_id",
    "party_id",
    "device_id",
    "ip",
    "pan",
    "phone",
    "email",
    "address",
    "tax_id",
    "contact_id",
}

# Matches the ID prefixes of customers, accounts, cards, employees, devices and contacts.
INTERNAL_ID_PATTERN = r"(?:CUST|ACC|CARD|EMP|DEV|CTL)-\d"

LEAK_DETECTORS: dict[str, Callable[[str], str]] = {
    "personal_data": has_personal_data,
    "identifier": lambda expr: contains(expr, INTERNAL_ID_PATTERN),
}


def check_no_identifying_fields(
    table: str, schema: StructType, allowed: Collection[str] = ()
) -> None:
    """Raise :class:`PolicyError` if a field at any nesting level has an identifying name not in ``allowed``."""
    if forbidden_fields := sorted(
        (set(_field_names(schema)) & IDENTIFYING_FIELDS) - set(allowed)
    ):
        raise PolicyError(f"{table} would expose: {', '.join(forbidden_fields)}")


def check_no_legal_holds(documents: DataFrame, raw_cases: DataFrame) -> None:
    """Raise :class:`PolicyError` if a document's case is flagged for legal hold in any raw row."""
    legal_hold_cases = (
        raw_cases.where(parse_as("legal_hold", "boolean")).select("case_id").distinct()
    )
    if violation_count := lookup(
        documents.select("case_id"), legal_hold_cases, ["case_id"], "semi"
    ).count():
        raise PolicyError(
            f"{violation_count} documents belong to cases under legal hold."
        )


def scan_for_leaks(
    documents: DataFrame, key: str, is_first_page: str = "true"
) -> DataFrame:
    """Count strings containing PII or internal IDs, per ``key``, ``field_path`` and ``leak_kind``.

    String fields are discovered from the schema, so new fields are covered automatically. Nested
    arrays are aggregated within each row, so only matches are shuffled. Non-array columns repeat on
    every page of a document and are counted on the first page only.
    """
    count_structs = []
    for column, (kind, detector) in product(
        documents.schema.fields, LEAK_DETECTORS.items()
    ):
        should_count = (
            "true" if isinstance(column.dataType, ArrayType) else is_first_page
        )
        for path, count_expr in _leak_count_expressions(
            column.name, quote_identifier(column.name), column.dataType, detector
        ):
            fields = {
                "field_path": literal(path),
                "leak_kind": literal(kind),
                "hits": f"IF({should_count}, {count_expr}, 0)",
            }
            count_structs.append(f"struct({', '.join(alias_expressions(fields))})")
    leaks_df = documents.selectExpr(
        key, f"inline(filter(array({', '.join(count_structs)}), each -> each.hits > 0))"
    )
    return summarise(leaks_df, [key, "field_path", "leak_kind"], hit_count="sum(hits)")


def _leak_count_expressions(
    path: str, expr: str, data_type: DataType, detector: Callable[[str], str]
) -> Iterator[tuple[str, str]]:
    """Recursively yield each string field's path and a SQL expression counting its detector matches."""
    if isinstance(data_type, StringType):
        yield path, f"IF({detector(expr)}, 1, 0)"
    elif isinstance(data_type, StructType):
        for field in data_type.fields:
            yield from _leak_count_expressions(
                f"{path}.{field.name}",
                f"{expr}.{quote_identifier(field.name)}",
                field.dataType,
                detector,
            )
    elif isinstance(data_type, ArrayType):
        for item_path, count_expr in _leak_count_expressions(
            path, "item", data_type.elementType, detector
        ):
            yield item_path, f"coalesce(aggregate({expr}, 0, (total, item) -> total + {count_expr}), 0)"


def _field_names(data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _field_names(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type.fields:
            yield field.name.lower()
            yield from _field_names(field.dataType)
