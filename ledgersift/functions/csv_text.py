"""SQL expressions for parsing CSV text into records and fields.

Spark's CSV source applies one header to the whole scan, by position, and drops extra fields. The
feeds reorder and add columns between files, so they are parsed with SQL expressions instead.

A quote is an opening quote only at the start of a field, a doubled quote inside it is an escaped
quote, and an unclosed quote extends to the end of the file. Regex quantifiers are possessive, so
matching takes linear time and constant stack space.
"""

from ledgersift.functions.text import matches

BYTE_ORDER_MARK = "\ufeff"

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED_TEXT}'
_LINE = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?+(.*)'
_UNCLOSED_QUOTE = rf'(?:{_FIELD}(?:,|\r?\n))*+"{_INSIDE_QUOTES}'


def strip_byte_order_marks(content: str) -> str:
    """Strip leading byte order marks (BOMs) from a file's content."""
    return f"trim(LEADING '{BYTE_ORDER_MARK}' FROM {content})"


def first_line(content: str) -> str:
    """Return the first non-empty line of a file, or an empty string if there is none."""
    return f"regexp_extract({strip_byte_order_marks(content)}, r'{_LINE}', 0)"


def header_fields(line: str) -> str:
    """Split a :func:`first_line` result into trimmed fields, in order. Return null if the line is empty."""
    return f"IF({line} = '', NULL, transform({fields(line)}, name -> trim(name)))"


def column_names(header: str) -> str:
    """Return the header's column names in order, without blanks or duplicates."""
    return f"array_distinct(array_remove({header}, ''))"


def records(content: str) -> str:
    """Return the non-empty records after the header. Quoted fields may span multiple lines."""
    lines = f"regexp_extract_all({strip_byte_order_marks(content)}, r'{_LINE}', 0)"
    return f"slice({lines}, 2, octet_length({content}))"


def fields(line: str) -> str:
    """Split a CSV line into unquoted, unescaped field values."""
    quoted_text = f"regexp_extract(field, r'{_QUOTED_FIELD}', 1)"
    trailing_text = f"regexp_extract(field, r'{_QUOTED_FIELD}', 2)"
    unescaped = f"""IF(startswith(field, '"'), concat(replace({quoted_text}, '""', '"'), {trailing_text}), field)"""
    parsed_fields = f"transform(regexp_extract_all(concat(',', {line}), r',({_FIELD})', 1), field -> {unescaped})"
    return f"""IF(contains({line}, '"'), {parsed_fields}, split({line}, ','))"""


def ends_inside_quotes(text: str) -> str:
    """Check whether one or more lines that start outside a quoted field leave a quote unclosed."""
    return f"""(contains({text}, '"') AND {matches(text, _UNCLOSED_QUOTE)})"""


def stays_inside_quotes(text: str) -> str:
    """Check whether text that starts inside a quoted field has no closing quote."""
    return matches(text, _INSIDE_QUOTES)
