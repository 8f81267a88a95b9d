"""Independent reference queries in DuckDB SQL, which the tests compare with each job's output.

Each ``sql/<name>.sql`` next to the jobs is a single SELECT over the tables of an export, assuming
default settings. It may select from other statements by name and apply the macros below to a column.
``<job>_core`` covers only the job's exact columns.

The ``raw_<feed>`` statements add these columns to every row: ``record_id``, ``recency`` (1 for the
latest batch), ``has_own_key`` (the key is populated and unique within the batch) and
``is_candidate`` (``has_own_key`` and in the latest batch).
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

from ledgersift.concurrency import resolve_dependencies

PACKAGE_DIR = Path(__file__).parent

_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
_YEAR_PATTERN = "([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])"

# Type -> (regex for the trimmed text, SQL conversion). $1 is the column placeholder.
_TYPE_PARSING_RULES = {
    "number": (_NUMBER_PATTERN, "try_cast($1 AS DOUBLE)"),
    "decimal12": (
        _NUMBER_PATTERN,
        "try_cast(try_cast($1 AS DECIMAL(38, 2)) AS DECIMAL(12, 2))",
    ),
    "decimal18": (
        _NUMBER_PATTERN,
        "try_cast(try_cast($1 AS DECIMAL(38, 2)) AS DECIMAL(18, 2))",
    ),
    "int": ("[+-]?[0-9]+", "try_cast($1 AS INTEGER)"),
    "date": (_YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}", "try_cast($1 AS DATE)"),
    "month": (_YEAR_PATTERN + "-[0-9]{2}", "try_cast(trim($1, ' ') || '-01' AS DATE)"),
    "compact_date": (
        _YEAR_PATTERN + "[0-9]{4}",
        "CASE WHEN length($1) = 8 THEN try_strptime($1, '%Y%m%d')::DATE END",
    ),
    "timestamp": (
        _YEAR_PATTERN
        + "-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z?",
        "try_cast(trim($1, ' Z') AS TIMESTAMP)",
    ),
    "boolean": (
        "(?i)true|t|yes|y|1|false|f|no|n|0",
        "lower(trim($1, ' ')) IN ('true', 't', 'yes', 'y', '1')",
    ),
}
_PARSE_EXPRESSIONS = {
    name: f"CASE WHEN regexp_full_match(trim($1, ' '), '{pattern}') THEN {cast_expr} END"
    for name, (pattern, cast_expr) in _TYPE_PARSING_RULES.items()
}
_IS_BLANK = "$1 IS NULL OR trim($1, ' ') = ''"
_LAST_FOUR_DIGITS = (
    "nullif(regexp_extract(regexp_replace($1, '[^0-9]', '', 'g'), '[0-9]{4}$'), '')"
)

_SQL_MACROS = {
    **{f"read_{name}": expr for name, expr in _PARSE_EXPRESSIONS.items()},
    **{
        f"unreadable_{name}": f"NOT ({_IS_BLANK}) AND {expr} IS NULL"
        for name, expr in _PARSE_EXPRESSIONS.items()
    },
    "is_blank": _IS_BLANK,
    "date_key": "coalesce(strftime($1, '%Y%m%d')::INTEGER, 0)",
    "batch_number": r"try_cast(regexp_extract($1, '(?:^|[^0-9])([0-9]{1,18})\.csv$', 1) AS BIGINT)",
    "has_personal_data": (
        r"regexp_matches($1, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}|\+\d{6,15}|\b\d{13,19}\b"
        r"|\b\d{4}[- ]?\d{4}[- ]?\d{4}[- ]?\d{4}\b')"
    ),
    "last_four_digits": _LAST_FOUR_DIGITS,
    "masked_name": f"CASE WHEN {_IS_BLANK} THEN $1 ELSE left(trim($1, ' '), 1) || '***' END",
    "masked_email": (
        f"CASE WHEN {_IS_BLANK} THEN $1 WHEN contains($1, '@') AND NOT starts_with($1, '@') "
        "THEN left(trim($1, ' '), 1) || '***@***' ELSE '***@***' END"
    ),
    "masked_phone": f"CASE WHEN $1 IS NOT NULL THEN concat('******', {_LAST_FOUR_DIGITS}) END",
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+)\)")


class StatementRegistry:
    """The SQL statements under the given directories, indexed by name."""

    def __init__(self, *directories: Path):
        self._files = {
            file.stem: file
            for directory in directories
            for file in directory.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def query(self, name: str) -> str:
        """Build a self-contained query for a statement, with its dependencies as CTEs."""
        sorted_names = TopologicalSorter(
            resolve_dependencies([name], self._used_by)
        ).static_order()
        ctes = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{self._text(cte_name)})"
            for cte_name in sorted_names
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _text(self, name: str) -> str:
        sql = self._files[name].read_text(encoding="utf-8")
        return _MACRO_CALL_PATTERN.sub(
            lambda match: f"({_SQL_MACROS[match[1]].replace('$1', match[2])})", sql
        )

    def _used_by(self, name: str) -> list[str]:
        referenced_tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", self._text(name))
        return [table for table in dict.fromkeys(referenced_tables) if table in self]
