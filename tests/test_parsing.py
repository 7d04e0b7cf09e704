"""Tests for parsing export lines. The lines are synthetic, and many are deliberately malformed."""

import json
from collections import defaultdict
from datetime import UTC, datetime

import pytest

from loglantern.operators.landing import evolve_landing_schema, profile_field_types
from loglantern.operators.parsing import (
    normalize_logs,
    parse_lines,
    split_valid_and_rejected,
)
from loglantern.schema import EXPORT_LINE_SCHEMA, camel_case
from tests.support import NOW, make_df, values

JSON_OBJECT_LINES = [
    "{}",
    ' \t{"a": 1}  ',
    '{"a": 1, "b": "x", "a": "last"}',
    '{"b": "1", "c": 1.0, "d": 9223372036854775807, "e": 9223372036854775808, "f": null, "g": true}',
    '{"c": 2, "d": -4, "g": false, "h": {"a": [1]}, "i": [], "j": "true", "k": "{}", "l": 1e3}',
    r'{"": "", "m": "say \"hi\" \\", "n\"": "ä😀", "A": 1, "i": [{"x": "],["}]}',
]
NON_OBJECT_LINES = [
    "plain text",
    "null",
    "17",
    '"text"',
    "[]",
    '[{"a": 1}]',
    "{'a': 1}",
    "{a: 1}",
    '{"a": 1',
    '{"a": "cut',
    '{"a": 1,}',
    '{"a": 1} trailing',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{"a": 2}',
    '{"a": 1},{"seal": 1}]}',
    '{"a": 1}}',
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 01.5}',
    '{"a": +1.5}',
    '{"a": 1.5.5}',
    "{1.5: 2}",
    '{"a": "raw\ttab"}',
    r'{"a": "\q"}',
    '{"a": 1 /* note */}',
]


def parse_texts(spark, texts):
    lines = [
        {"file_name": "f", "line_no": i, "file_time": NOW, "line_text": text}
        for i, text in enumerate(texts)
    ]
    return parse_lines(make_df(spark, lines, EXPORT_LINE_SCHEMA))


def typed(spark, column, json_values):
    field = camel_case(column)
    logs = normalize_logs(
        parse_texts(spark, [f'{{"{field}": {value}}}' for value in json_values]),
        "line_no",
    )
    return dict(zip(json_values, values(logs.orderBy("line_no"), column), strict=True))


def test_only_strict_json_objects_are_accepted(spark):
    valid, rejected = split_valid_and_rejected(
        parse_texts(spark, [*JSON_OBJECT_LINES, *NON_OBJECT_LINES, "", " \t"])
    )
    assert valid.count() == len(JSON_OBJECT_LINES)
    reasons = dict.fromkeys(NON_OBJECT_LINES, "malformed") | {
        "": "blank",
        " \t": "blank",
    }
    assert dict(values(rejected, "line_text", "reason")) == reasons


def test_timestamp_parsing(spark):
    timestamp = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    valid = [
        "2025-03-09T02:30:00Z",
        "2025-03-09 02:30:00",
        "2025-03-08T21:30:00-05:00",
        "2025-03-09T08:00+0530",
    ]
    invalid = [
        "2025-02-30T00:00:00Z",
        "2025-03-09T25:00:00Z",
        "0000-01-01T00:00:00Z",
        "2025-03-09",
        "now",
        "",
    ]
    expected = {f'"{text}"': timestamp for text in valid} | {
        f'"{text}"': None for text in invalid
    }
    expected |= {
        '"2025-03-09T02:30:00.1234567Z"': timestamp.replace(microsecond=123456),
        "1741487400": None,
    }
    assert typed(spark, "source_timestamp", list(expected)) == expected


@pytest.mark.parametrize(
    ("column", "readable", "unreadable"),
    [
        (
            "status_code",
            {"503": 503, '"503"': 503, "-1": -1},
            ["500.0", "5e2", "2147483648", '" 5"', "true"],
        ),
        (
            "duration_ms",
            {"12": 12.0, '"-1.5"': -1.5, "1e3": 1000.0},
            ['"NaN"', "1e999", '"12d"', '""', "[1]"],
        ),
        (
            "api_status",
            {
                "503": "503",
                "true": "true",
                '{"a":[1]}': '{"a":[1]}',
                '" \\u00e4"': " ä",
            },
            ["null"],
        ),
    ],
)
def test_values_are_cast_to_column_type(spark, column, readable, unreadable):
    assert typed(spark, column, [*readable, *unreadable]) == readable | dict.fromkeys(
        unreadable
    )


def test_string_columns_preserve_number_formatting(spark):
    literals = [
        "1234e567",
        "1.10",
        "20250331.120",
        "12345678901234567890.5",
        "-0",
        "1E+2",
        '{"a":[1.10,"2.50,",-0.0]}',
    ]
    strings = {r'"say \"1.10,\" \\"': 'say "1.10," \\', '"[1.10]"': "[1.10]"}
    assert (
        typed(spark, "deployment_sha", [*literals, *strings])
        == dict(zip(literals, literals)) | strings
    )


def test_keys_are_case_sensitive_and_duplicates_keep_last_value(spark):
    logs = normalize_logs(
        parse_texts(
            spark,
            [
                '{"route": "/a", "page": "/p", "route": "/b", "page": null, "Route": "/c"}'
            ],
        )
    )
    assert values(logs, "route", "page") == [("/b", None)]


def test_missing_timestamp_falls_back_to_file_time_unless_required(spark):
    lines = parse_texts(spark, ['{"ingestTimestamp": 17}'])
    assert values(normalize_logs(lines), "ingest_timestamp", "log_date") == [
        (NOW, NOW.date())
    ]
    valid, rejected = split_valid_and_rejected(lines, require_time=True)
    assert valid.isEmpty()
    assert values(rejected, "reason") == ["no_ingest_timestamp"]


def test_inferred_types_match_python_json_parser(spark):
    type_names = {
        bool: "boolean",
        int: "long",
        float: "double",
        str: "string",
        dict: "struct",
        list: "array",
    }
    types_by_field = defaultdict(list)
    for line in JSON_OBJECT_LINES:
        for name, value in json.loads(
            line, parse_int=lambda text: (int if int(text) < 2**63 else float)(text)
        ).items():
            types_by_field[name] += [] if value is None else [type_names[type(value)]]

    def get_common_type(types):
        return (
            types[0]
            if len(set(types)) == 1
            else "double" if set(types) == {"long", "double"} else "string"
        )

    schema = evolve_landing_schema(
        profile_field_types(parse_texts(spark, [*JSON_OBJECT_LINES, *NON_OBJECT_LINES]))
    )
    expected = [
        (name, get_common_type(types), len(types))
        for name, types in types_by_field.items()
    ]
    assert sorted(
        values(schema, "field_name", "inferred_type", "value_count")
    ) == sorted(expected)
