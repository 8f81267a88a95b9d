"""Tests for scalar SQL expressions. All names, addresses and card numbers are synthetic."""

import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgersift.functions import csv_text, dates, lineage, masks
from ledgersift.functions.reading import parse_as
from ledgersift.functions.sql import literal
from ledgersift.functions.text import PII_PATTERNS, has_personal_data
from tests.support.compare import to_row_multiset, session_conf
from tests.support.plain_csv import split_lines


def evaluate(spark, expression, texts):
    """Evaluate a SQL expression with each text as column ``x`` and return a mapping of input to result."""
    df = spark.createDataFrame([(text,) for text in texts], "x STRING")
    return dict(to_row_multiset(df.selectExpr("x", f"{expression} AS value")).keys())


PARSING_CASES = {
    "date": {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "2023-02-29": None,
        "2024-2-9": None,
    },
    "month": {
        "2026-07": date(2026, 7, 1),
        "2026-13": None,
        "2026-07-01": None,
        "0000-01": None,
    },
    "compact_date": {"20260706": date(2026, 7, 6), " 20260706": None, "20260231": None},
    "timestamp": {
        "2026-03-08T02:30:00Z ": datetime(2026, 3, 8, 2, 30),
        " 1969-12-31 23:59:59": datetime(1969, 12, 31, 23, 59, 59),
        "9999-12-31T23:59:59": datetime(9999, 12, 31, 23, 59, 59),
        "2026-03-08T02:30:00+01:00": None,
        "2026-03-08T23:59:60Z": None,
        "2026-03-08": None,
    },
    "int": {"+7": 7, "-2147483648": -2147483648, "2147483648": None, "7.0": None},
    "double": {" -0.5": -0.5, "1e3": None, "Infinity": None, ".5": None, "1\n": None},
    "decimal(12,2)": {
        "2.675": Decimal("2.68"),
        "-0.005": Decimal("-0.01"),
        "9999999999.995": None,
        "1,5": None,
    },
    "boolean": {" YES ": True, "0": False, "F": False, "on": None},
}


@pytest.mark.parametrize("declared_type", PARSING_CASES)
def test_parse_as_accepts_only_valid_formats(spark, declared_type):
    expected = {None: None, "": None, "  ": None, **PARSING_CASES[declared_type]}
    with session_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(spark, parse_as("x", declared_type), expected) == expected


def test_age_bands_change_on_birthdays(spark):
    expected = {
        "2030-01-01": "Under 18",
        "2008-07-07": "Under 18",
        "2008-07-06": "18-25",
        "1960-07-07": "56-65",
        "1960-07-06": "66+",
        None: "Unknown",
    }
    assert (
        evaluate(spark, dates.age_band("date(x)", literal(date(2026, 7, 6))), expected)
        == expected
    )


def test_run_id_is_parsed_from_file_name_suffix(spark):
    expected = {
        "a_3.csv": "RUN-03",
        "a_12_0100.csv": "RUN-100",
        "a_3.CSV": None,
        "a_3.csv\n": None,
    }
    expected[f"a_{'1' * 19}.csv"] = None
    assert (
        evaluate(spark, lineage.run_id(lineage.batch_number("x")), expected) == expected
    )


def test_literal_escapes_quotes_and_backslashes(spark):
    text = "it's a \\n, not a \n"
    assert evaluate(spark, literal(text), [""]) == {"": text}


def test_pii_detection_matches_reference_regex(spark):
    reference_regex = re.compile("|".join(PII_PATTERNS), re.ASCII)
    rng = random.Random(1)
    parts = [
        "1234",
        "1234",
        "1234 ",
        "1234-",
        "5",
        "+",
        "@",
        ".",
        "ab",
        "a",
        " ",
        "_",
        "é",
        "٣",
        "\n",
    ]
    texts = {"".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(40_000)}
    expected = {text: bool(reference_regex.search(text)) for text in texts}
    assert 500 < sum(expected.values()) < len(texts) - 500
    assert evaluate(spark, has_personal_data("x"), texts) == expected


def test_detects_pii_at_end_of_very_long_word(spark):
    clean_text = "a" * 2_000_000
    pii_text = "a" * 2_000_000 + "@example.test"
    assert evaluate(spark, has_personal_data("x"), [clean_text, pii_text]) == {
        clean_text: False,
        pii_text: True,
    }


def test_csv_expressions_match_reference_parser(spark):
    rng = random.Random(2)
    parts = ["a", "b ", ",", ",", '"', '"', "\n", "\r\n", "\r", "\\", "😀"]
    texts = {
        "h\n" + "".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(10_000)
    }
    line_expr = f"struct({csv_text.fields('line')} AS fields, NOT {csv_text.ends_inside_quotes('line')} AS closes)"
    expected = {
        text: tuple(
            (tuple(fields), quotes_closed)
            for fields, quotes_closed in split_lines(text)[1:]
        )
        for text in texts
    }
    assert (
        evaluate(
            spark, f"transform({csv_text.records('x')}, line -> {line_expr})", texts
        )
        == expected
    )


def test_csv_expressions_handle_very_long_fields_and_lines(spark):
    text = 'h\n"' + 'say ""hi""\n' * 100_000 + '"' + ",x" * 100_000
    assert evaluate(
        spark, f"size({csv_text.fields(csv_text.records('x') + '[0]')})", [text]
    ) == {text: 100_001}


MASKING_CASES = {
    "mask_name": {" 😀va": "😀***", "  ": "  "},
    "mask_email": {
        " ann@example.test": "a***@***",
        "@example.test": "***@***",
        "ann": "***@***",
        "": "",
    },
    "mask_phone": {"+1 (555) 01-99": "******0199", "x12": "******"},
    "mask_pan": {
        "4000 0000 0000 0002 ": "XXXX-XXXX-XXXX-0002",
        "123": "XXXX-XXXX-XXXX-XXXX",
    },
    "mask_network": {"192.0.2.77": "192.0.2.0/24", "": "NETWORK_REDACTED_e3b0c44298fc"},
    "redact_text": {"": "***REDACTED***"},
    "hide_text": {"secret": None},
}


@pytest.mark.parametrize("name", MASKING_CASES)
def test_masks_work_as_sql_functions(spark, name):
    masks.register_masks(spark)
    expected = {None: None, **MASKING_CASES[name]}
    assert evaluate(spark, f"{name}(x)", expected) == expected
