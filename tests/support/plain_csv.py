"""A character-by-character CSV parser, used as the reference implementation for the Spark SQL expressions."""

import re
from dataclasses import dataclass


@dataclass
class ParsedFile:
    """A parsed CSV file. ``names`` is ``None`` if there is no header. Each record is a (state, non-null values) pair."""

    names: list[str] | None
    records: list[tuple[str, dict[str, str]]]


def split_lines(content: str) -> list[tuple[list[str], bool]]:
    """Return the fields of each non-empty line and whether all of its quoted fields are closed."""
    text, lines = content.lstrip("\ufeff"), []
    fields = [""]
    in_quotes = False
    line_start = 0
    field_start = 0
    pos = 0
    while pos < len(text):
        step = 1
        if in_quotes and text.startswith('""', pos):
            fields[-1] += '"'
            step = 2
        elif text[pos] == '"' and (in_quotes or pos == field_start):
            in_quotes = not in_quotes
        elif not in_quotes and text[pos] == ",":
            fields.append("")
            field_start = pos + 1
        elif not in_quotes and text.startswith(("\n", "\r\n"), pos):
            if pos > line_start:
                lines.append((fields, True))
            step = 1 if text[pos] == "\n" else 2
            fields = [""]
            line_start = pos + step
            field_start = pos + step
        else:
            fields[-1] += text[pos]
        pos += step
    return lines + [(fields, not in_quotes)] * (pos > line_start)


def parse_csv(content: str) -> ParsedFile:
    lines = split_lines(content)
    if not lines:
        return ParsedFile(None, [])
    header = [name.strip(" ") for name in lines[0][0]]
    column_names = [name for name in dict.fromkeys(header) if name]
    records = []
    for fields, quotes_closed in lines[1:]:
        if not quotes_closed or len(fields) < len(header):
            records.append(("corrupt", {}))
        else:
            values = {
                name: fields[header.index(name)]
                for name in column_names
                if fields[header.index(name)]
            }
            records.append(("rescued" if len(fields) > len(header) else "ok", values))
    return ParsedFile(column_names, records)


def parse_batch_id(file_name: str) -> int | None:
    match = re.search(r"([0-9]+)\.csv\Z", file_name)
    return int(match[1]) if match and len(match[1]) <= 18 else None
