"""Tests for log line validation and parsing. The malformed lines are synthetic test data."""

import json
import math
import random
import re
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from logwake.operators.parsing import (
    filter_valid,
    parse_records,
    filter_invalid,
    validate,
)
from logwake.operators.repairs import repair_messages
from logwake.schemas import RECORD_FIELDS, REQUIRED_FIELDS
from tests.comparing import collect_rows
from tests.samples import create_dataframe, make_json_line, make_message, make_record

BASE_LINE = make_json_line()


def make_line_with_members(members: str) -> str:
    """Return the base line with JSON members appended, overriding any with the same key."""
    return f"{BASE_LINE[:-1]},{members}}}"


VALID_LINES = {
    BASE_LINE: {},
    json.dumps(make_record()): {},
    json.dumps(make_record(), sort_keys=True, indent=1): {},
    f" \t{BASE_LINE}\r\n": {},
    BASE_LINE.replace('"', "'"): {},
    BASE_LINE.replace('"user_id"', "user_id"): {},
    BASE_LINE.replace('"lat":1.5,"lng":-2.5,', ""): {"lat": None, "lng": None},
    make_json_line(lat=None): {"lat": None},
    make_json_line(user_id="", timestamp="bad"): {"user_id": "", "timestamp": "bad"},
    make_json_line(user_agent="x" * 200_000): {"user_agent": "x" * 200_000},
    make_json_line(user_agent='\\"' * 50_000): {"user_agent": '\\"' * 50_000},
    make_json_line(user_id='{"x":1}', ip="[1]"): {"user_id": '{"x":1}', "ip": "[1]"},
    make_json_line(user_id="it's: 5, 'a':'b'"): {"user_id": "it's: 5, 'a':'b'"},
    make_json_line(num_bytes=2**63 - 1, http_response=-(2**63)): {
        "num_bytes": 2**63 - 1,
        "http_response": -(2**63),
    },
    make_line_with_members(
        '"edge":{"ip":"x","num_bytes":[{}]},"_fence":1,"error":"e","items":[]'
    ): {},
    make_line_with_members('"user_id":7'): {"user_id": "7"},
    make_line_with_members('"user_id":1.50,"ip":-0,"user_agent":1E+2'): {
        "user_id": "1.50",
        "ip": "-0",
        "user_agent": "1E+2",
    },
    make_line_with_members('"user_id":true'): {"user_id": "true"},
    make_line_with_members(r'"user_id":"é😀\n"'): {"user_id": "é\U0001f600\n"},
    make_line_with_members("""'user_id':'a"b\\'c'"""): {"user_id": "a\"b'c"},
    make_line_with_members('"num_bytes":"7","lat":"-1e1"'): {
        "num_bytes": 7,
        "lat": -10.0,
    },
    make_line_with_members('"num_bytes":13.04e2,"http_response":4040E-1'): {
        "num_bytes": 1304,
        "http_response": 404,
    },
    make_line_with_members('"num_bytes":9007199254740993.0'): {
        "num_bytes": 9007199254740993
    },
    make_line_with_members('"num_bytes":-0.0e999999999999'): {"num_bytes": 0},
    '{"num_bytes":"x",' + BASE_LINE[1:]: {},
}

INVALID_LINES = {
    "blank": ["", " \t "],
    "bad_syntax": [
        "null",
        "417",
        "junk",
        "\n",
        BASE_LINE[:-1],
        BASE_LINE + " x",
        BASE_LINE + "}",
        BASE_LINE + BASE_LINE,
        f"{BASE_LINE},{BASE_LINE}",
        f'{BASE_LINE}],"items":[{BASE_LINE},{BASE_LINE}',
        f"{BASE_LINE},{{}}]}}",
        f"[{BASE_LINE}]",
        f"web[1]: {BASE_LINE}",
        "\N{BYTE ORDER MARK}" + BASE_LINE,
        json.dumps(BASE_LINE),
        BASE_LINE.replace("Agent", "Ag\tent"),
        make_line_with_members(""),
        *(
            make_line_with_members(f'"lat":{value}')
            for value in ("NaN", "01", "1.", "+1", ".5", r'"\x"', "north", "[1}")
        ),
    ],
    "missing_field": [
        "{}",
        BASE_LINE.replace("user_id", "USER_ID"),
        make_line_with_members('"ip":null'),
        make_line_with_members('"ip":null,"lat":[]'),
    ],
    "wrong_type": [
        *(make_line_with_members(f'"user_id":{value}') for value in ('{"x":1}', "[]")),
        *(
            make_line_with_members(f'"lat":{value}')
            for value in ('"n/a"', '""', '"NaN"', '"1d"', "1e999", "true")
        ),
        *(
            make_line_with_members(f'"num_bytes":{value}')
            for value in ("1.5", '"-"', '" 1"', '"01"', '"+1"', r'"1\n"', 2**63)
        ),
        *(
            make_line_with_members(f'"num_bytes":{value}')
            for value in ("1e-999999999", "1e999999999", "1." + "0" * 40 + "1")
        ),
    ],
}


def parse(spark, lines) -> dict:
    """Map each line to its validation error, or to its parsed record if it is valid."""
    parsed_df = parse_records(
        create_dataframe(spark, [{"value": text} for text in lines], "log_lines")
    )
    return {
        row.value: row.problem or {name: row[name] for name in RECORD_FIELDS}
        for row in parsed_df.collect()
    }


def parse_in_python(text: str):
    """Apply the same parsing rules using Python's json module, as a reference for standard JSON."""
    if not text.strip(" \t"):
        return "blank"
    try:
        members = json.loads(text, parse_int=str, parse_float=str, parse_constant=int)
    except ValueError:
        return "bad_syntax"
    if not isinstance(members, dict):
        return "bad_syntax"
    if any(members.get(name) is None for name in REQUIRED_FIELDS):
        return "missing_field"
    try:
        return {name: cast_field(name, members.get(name)) for name in RECORD_FIELDS}
    except ValueError:
        return "wrong_type"


def cast_field(name: str, value):
    if value is None:
        return None
    if isinstance(value, dict | list):
        raise ValueError
    text = json.dumps(value) if isinstance(value, bool) else value
    if name not in ("lat", "lng", "http_response", "num_bytes"):
        return text
    if not re.fullmatch(
        r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", text
    ) or math.isinf(float(text)):
        raise ValueError
    if name in ("lat", "lng"):
        return float(text)
    if Decimal(text) != int(Decimal(text)) or not -(2**63) <= Decimal(text) < 2**63:
        raise ValueError
    return int(Decimal(text))


def test_valid_lines_parse_to_expected_records(spark):
    assert parse(spark, VALID_LINES) == {
        text: make_record(**overrides) for text, overrides in VALID_LINES.items()
    }


@pytest.mark.parametrize("problem", INVALID_LINES)
def test_invalid_lines_report_expected_error(spark, problem):
    assert parse(spark, INVALID_LINES[problem]) == dict.fromkeys(
        INVALID_LINES[problem], problem
    )


def test_fuzzed_lines_match_python_reference_parser(spark):
    rng = random.Random(1)
    seed_lines = [
        BASE_LINE,
        json.dumps(make_record(lat=None, ipe="x", lat1=1.5), sort_keys=True),
        json.dumps(
            make_record(
                user_agent='a"\\b', edge={"ip": [1.5, None, True]}, num_bytes="20"
            )
        ),
    ]
    lines = set()
    for _ in range(30_000):
        text = rng.choice(seed_lines)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text))
            text = (
                text[:index]
                + rng.choice(["", *'{}[]":,\\ \t-.e019'])
                + text[index + rng.randint(0, 2) :]
            )
        # Python's json module does not support unquoted field names.
        if not re.search(r"[{,]\s*[\w-]+\s*:", text):
            lines.add(text)
    assert parse(spark, lines) == {text: parse_in_python(text) for text in lines}


texts = st.text()
positions = st.none() | st.floats(allow_nan=False, allow_infinity=False)
bigints = st.integers(-(2**63), 2**63 - 1)
records = st.tuples(
    texts, texts, positions, positions, texts, texts, texts, bigints, bigints
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(records, min_size=10, max_size=30), escape=st.booleans())
def test_records_round_trip_through_json(spark, rows, escape):
    input_records = [dict(zip(RECORD_FIELDS, row)) for row in rows]
    expected = {
        json.dumps(record, ensure_ascii=escape): record for record in input_records
    }
    assert parse(spark, expected) == expected


def test_every_row_is_either_accepted_or_rejected(spark):
    validated_df = validate(
        create_dataframe(
            spark,
            [{"value": text} for text in (BASE_LINE, BASE_LINE, "", "{}")],
            "log_lines",
        )
    )
    assert collect_rows(filter_valid(validated_df).select("value")) == [
        (BASE_LINE,),
        (BASE_LINE,),
    ]
    assert collect_rows(filter_invalid(validated_df).select("value")) == [
        ("",),
        ("{}",),
    ]


def test_strict_mode_fails_even_if_no_field_is_used(spark):
    parsed_df = parse_records(
        create_dataframe(spark, [{"value": BASE_LINE}, {"value": "junk"}], "log_lines")
    )
    with pytest.raises(PySparkException, match="bad_syntax"):
        filter_valid(parsed_df, strict=True).count()


def test_repair_recovers_only_unambiguous_wrapped_records(spark):
    expected_repairs = {
        f" {json.dumps(BASE_LINE)}\n": "decoded",
        f"web[1]: {BASE_LINE}": "extracted",
        f"[{BASE_LINE}]": "extracted",
        BASE_LINE[:50] + BASE_LINE: "extracted",
        f'"{BASE_LINE}"': "extracted",
        json.dumps(json.dumps(BASE_LINE)): None,
        BASE_LINE + BASE_LINE[:50]: None,
        BASE_LINE[1:]: None,
        "{}": None,
    }
    messages = [make_message(0, value=text) for text in (BASE_LINE, *expected_repairs)]
    attempts = repair_messages(
        create_dataframe(spark, messages * 2, "log_messages")
    ).collect()
    assert len(attempts) == len(expected_repairs)
    assert {
        row.value: None if row.problem else row.repair for row in attempts
    } == expected_repairs
