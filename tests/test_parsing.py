"""Tests for parsing raw text into typed values, using synthetic and deliberately malformed inputs."""

import csv
import io
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import parse_datetime, evaluate, session_settings
from tillhouse.functions.csv import first_line, split_fields, split_lines, unquote
from tillhouse.functions.parsing import parse_identifier, parse_number, parse_time
from tillhouse.functions.text import WHITE_SPACE


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_parse_number(any_mode):
    valid = {
        "6": "6",
        " +6\t": "6",
        ".85": "0.85",
        "6.": "6",
        "1e2": "100",
        "-1.5E-1": "-0.15",
        "1.0005": "1.001",
        "-1.0005": "-1.001",
        "0.00049999999999999999999999999999999999999999": "0",
        "9999999999999.9994": "9999999999999.999",
        "1e-999999999": "0",
        "0e999999999": "0",
        "0" * 60 + "7": "7",
    }
    malformed = [
        None,
        "",
        ".",
        "+",
        "e2",
        "1e",
        "1,000",
        "1 0",
        "0x1A",
        "1.5d",
        "nan",
        "inf",
        "٣",
    ]
    out_of_range = ["1e13", "1e999999999"]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        malformed + out_of_range
    )
    assert evaluate(any_mode, parse_number, expected) == expected


def test_parse_identifier(any_mode):
    max_long = str(2**63 - 1)
    valid = {
        "7": "7",
        " 007.0 ": "7",
        "-3": "-3",
        "-0": "0",
        "1.5e3": "1500",
        "700e-2": "7",
        max_long: max_long,
    }
    invalid = [
        None,
        "",
        "guest",
        "C1",
        "7.5",
        "6.9",
        "1e-50",
        "7." + "0" * 40 + "1",
        str(2**63),
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(any_mode, parse_identifier, expected) == expected


def test_parse_time(any_mode):
    valid = {
        "2022-03-05 09:07:01": "2022-03-05 09:07:01",
        "\xa03/5/2022 9:07 ": "2022-03-05 09:07",
        "05/10/2022 09:07": "2022-05-10 09:07",
        "25/03/2022 09:07": "2022-03-25 09:07",
        "2/29/2024 0:00": "2024-02-29 00:00",
        # This timestamp falls in a daylight saving time gap in the session time zone.
        "2022-03-13 02:30:00": "2022-03-13 02:30",
    }
    out_of_range = ["2022-02-29 09:07:00", "2022-03-05 24:00:00", "2022-03-05 09:07:60"]
    out_of_range += ["13/13/2022 9:07", "3/5/0000 9:07"]
    malformed = [
        None,
        "",
        "2022-03-05",
        "2022-3-5 9:07:00",
        "2022-03-05T09:07:00",
        "3/5/22 9:07",
        "3/5/2022  9:07",
    ]
    expected = {
        text: parse_datetime(value) for text, value in valid.items()
    } | dict.fromkeys(out_of_range + malformed)
    assert evaluate(any_mode, parse_time, expected) == expected


def test_parse_time_trims_whitespace_in_all_formats(spark):
    timestamps = ["2022-03-25 09:07:00", "3/25/2022 9:07", "25/03/2022 09:07"]
    expected = {
        f"{space}{text}{space}": parse_datetime("2022-03-25 09:07")
        for text in timestamps
        for space in WHITE_SPACE
    }
    assert evaluate(spark, parse_time, expected) == expected


def test_csv_fields_round_trip(spark):
    rng, expected = random.Random(3), {}
    for _ in range(500):
        fields = [
            "".join(rng.choices('a ,"é', k=rng.choice([0, 1, 4, 3000])))
            for _ in range(rng.randrange(2, 5))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(fields)
        expected[buffer.getvalue()] = fields
    assert (
        evaluate(spark, lambda line: F.transform(split_fields(line), unquote), expected)
        == expected
    )


def test_split_fields_returns_null_for_malformed_quotes(spark):
    lines = ['7" tin,2', '"open,2', '"a"b,2', ' "a",2', 'a,"""']
    assert evaluate(spark, split_fields, lines) == dict.fromkeys(lines)


def test_lines_split_on_lf_or_crlf(spark):
    expected = {
        "": [],
        "\r\n\n": [],
        "\r\na\r\n\nb": ["a", "b"],
        "a\rb\r\r\nc\n": ["a\rb\r", "c"],
    }
    assert evaluate(spark, split_lines, expected) == expected
    assert evaluate(spark, first_line, expected) == {
        text: next(iter(lines), None) for text, lines in expected.items()
    }
