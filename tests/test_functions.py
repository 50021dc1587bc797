"""Tests comparing the scalar functions with Python reference implementations on fuzzed synthetic text."""

import json
import random
import re
from datetime import datetime, timedelta

import pytest

from tests.support import flights, table
from tripmart.functions import json_text, text, time_text
from tripmart.functions.quoting import identifier, literal
from tripmart.models.staging import has_segments_sql, segment_count, segment_list_sql
from tripmart.sources.bucket import derive_table_name
from tripmart.sources.json_lines import parse_lines


def evaluate(spark, values, *expressions):
    rows = (
        table(spark, list(enumerate(values)), "n int, t string")
        .selectExpr("n", *expressions)
        .collect()
    )
    return [
        tuple(row)[1:] if len(expressions) > 1 else row[1]
        for row in sorted(rows, key=lambda row: row.n)
    ]


def mutate_texts(seeds, alphabet, count):
    rng = random.Random(1)
    texts = list(seeds)
    for _ in range(count):
        characters = list(rng.choice(seeds))
        for _ in range(rng.randint(1, 2)):
            index = rng.randint(0, len(characters))
            characters[index : index + rng.randint(0, 1)] = rng.choice(
                [[], [rng.choice(alphabet)]]
            )
        texts.append("".join(characters))
    return texts


def loads(value, **options):
    """Return the parsed value in a single-element list, or None if the text is not valid JSON."""
    try:
        return [json.loads(value, **options)]
    except ValueError:
        return None


JSON_SEEDS = [
    json.dumps(flights("LHR-JFK-LHR")),
    '{"a":"x\\\\","b":"\\"q\\" ","c":[1,2.5,NaN,"NaN",{"d":null}],"e":{"f":true}}',
    '[{"a":"1"},"{}",null,-3,[ ]," "]',
    '{"a":1},{"a":2}',
    '{"a":"1"},"value":{"a":"2"}',
    '{"a":"1"}}}',
    ' {"a" : "é予約", "a": 2} ',
    "{}",
    "[]",
]
JSON_TEXTS = mutate_texts(
    JSON_SEEDS, [*"{}[]\",:\\ \t\n'0x-.", "null", '"}', "]}"], 6000
)


def test_valid_json_requires_exactly_one_top_level_value(spark):
    actual = evaluate(
        spark,
        JSON_TEXTS,
        json_text.is_json("t"),
        f"{json_text.parse_json('t', 'struct<a: string>')} IS NOT NULL",
    )
    parsed = list(map(loads, JSON_TEXTS))
    assert dict(zip(JSON_TEXTS, actual)) == {
        value: (result is not None, result is not None and isinstance(result[0], dict))
        for value, result in zip(JSON_TEXTS, parsed)
    }


def test_marked_members_and_elements_preserve_values_and_types(spark):
    members_expr = json_text.members(json_text.mark_quotes("t"), strict=True)
    pairs_expr = (
        f"transform({members_expr}, m -> (m.key, {json_text.as_json('m.value')}))"
    )
    results = evaluate(spark, JSON_TEXTS, pairs_expr, json_text.array_elements("t"))
    for value, (members, elements) in zip(JSON_TEXTS, results):
        (expected,) = loads(value) or [None]
        assert (members is not None) == isinstance(expected, dict), value
        assert (elements is not None) == isinstance(expected, list), value
        if members is not None:
            actual = {key[1:]: json.loads(member or "null") for key, member in members}
            assert len(actual) == len(members)
            assert json.dumps(actual, sort_keys=True) == json.dumps(
                expected, sort_keys=True
            )
        if elements is not None:
            assert json.dumps(
                [json.loads(element) for element in elements]
            ) == json.dumps(expected)


def test_strings_resembling_escaped_numbers_are_preserved(spark):
    texts = [
        "\x7f12",
        '"\x7f1.5"',
        "\x7f!",
        "\x7f",
        "\\\x7f1",
        "\\u007f1",
        "\\\\u007F",
        "a\x7f\x7f-0!",
    ]
    texts.append("number_7c1e40:12")
    escaped_lines = [
        f'{{"text": {text}, "number": 1.50, "list": [{text}, 2e0]}}'
        for text in map(json.dumps, texts)
    ]
    raw_lines = [
        f'{{"text": {json.dumps(text, ensure_ascii=False)}}}' for text in texts
    ]
    assert "\\u007f" in escaped_lines[0] and "\x7f" in raw_lines[0]
    parsed = parse_lines(
        table(spark, [(line,) for line in escaped_lines + raw_lines], "line string"),
        ["text", "number", "list"],
    )
    parsed = parsed.collect()
    assert [row.text for row in parsed] == texts * 2
    for row, text in zip(parsed, texts):
        assert (
            row.number == "1.50"
            and row.list.endswith("2e0]")
            and json.loads(row.list) == [text, 2]
        )


def test_segment_lists_match_strict_json_parser(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    departures_expr = (
        f"transform({segment_list_sql('t')}, element -> element.DepartureAirportCode)"
    )
    for value, actual in zip(
        JSON_TEXTS,
        evaluate(
            spark,
            JSON_TEXTS,
            has_segments_sql("t"),
            segment_count("t"),
            departures_expr,
        ),
    ):
        (parsed,) = loads(value, parse_constant=reject_constant) or [None]
        elements = parsed if isinstance(parsed, list) else []
        expected = [
            element.get("DepartureAirportCode") if isinstance(element, dict) else None
            for element in elements
        ]
        assert (actual[0], actual[1], actual[2] or []) == (
            bool(elements),
            len(elements),
            expected,
        ), value


def test_long_segment_list_is_fully_validated(spark):
    segments_json = json.dumps(flights("-".join(["LHR", "JFK"] * 20_000)))
    assert evaluate(spark, [segments_json, segments_json[:-1]], segment_count("t")) == [
        39_999,
        0,
    ]


def reference_parse_timestamp(value):
    stripped = re.sub(r"\s*UTC\s*", "", value).strip()
    time_pattern = r"(\d\d:\d\d:\d\d)(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)?"
    for pattern, date_format in [
        (rf"(\d{{4}}-\d\d-\d\d)(?:[ T]{time_pattern})?", "%Y-%m-%d"),
        (rf"(\d\d/\d\d/\d{{4}})(?: {time_pattern})?", "%m/%d/%Y"),
        (rf"(\d{{4}}/\d\d/\d\d) {time_pattern}", "%Y/%m/%d"),
    ]:
        if match := re.fullmatch(pattern, stripped, re.ASCII):
            day, time, fraction, zone = match.groups("")
            try:
                local_time = datetime.strptime(
                    f"{day} {time or '00:00:00'}", f"{date_format} %H:%M:%S"
                )
            except ValueError:
                return None
            offset = (
                timedelta(hours=int(zone[1:3]), minutes=int(zone[4:]))
                if len(zone) > 1
                else timedelta()
            )
            if offset > timedelta(hours=18):
                return None
            millis = timedelta(milliseconds=int(fraction[1:4].ljust(3, "0")))
            return local_time + millis + (offset if "-" in zone else -offset)
    return None


def test_timestamp_parsing_matches_strptime(spark):
    seeds = [
        "2024-03-10 02:30:00.123999 UTC",
        "2024-03-01T10:00:00+02:00",
        "1969-12-31T23:59:59.999999999Z",
        "03/04/2024 23:59:59.5-08:00",
        "2024/02/29 00:00:00",
        "2024-02-29",
        "1500-03-01",
        "\u00a012/31/2024\t",
        "0000-00-00 00:00:00",
        "10:00:00",
    ]
    values = mutate_texts(seeds, [*"0123569-/:. TZ+", "UTC"], 6000)
    assert dict(zip(values, evaluate(spark, values, time_text.parse_time("t")))) == {
        v: reference_parse_timestamp(v) for v in values
    }


def test_utc_detection_and_stripping_match_python_regex(spark):
    values = mutate_texts(
        ["a UTC b", "DUTCH", " UTC\t", "UTCUTC x ", "utc", "é"],
        [*" \t\n\u2003\x1fé_7-𝒜", "UTC", "U"],
        3000,
    )
    assert evaluate(spark, values, text.has_utc_word("t"), text.strip_utc("t")) == [
        (bool(re.search(r"\bUTC\b", value)), re.sub(r"\s*UTC\s*", "", value).strip())
        for value in values
    ]


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            text.to_int("t"),
            {
                "+2": 2,
                "02": 2,
                "-2147483648": -(2**31),
                "2147483648": None,
                " 2": None,
                "2\n": None,
                "1.0": None,
                "": None,
            }
            | {"٣": None, "+": None, "1e2": None, "0" * 30 + "7": 7, None: None},
        ),
        (text.normalize_label("t"), {" one way ": "ONE WAY", "\té": "\té"}),
        (text.is_blank("t"), {"": True, " \t\u3000": True, " x": False}),
        (
            text.table_name("t"),
            {
                key: derive_table_name(key)
                for key in ("a/Fares.json.json", "É.json", "a.json/b", ".json")
            },
        ),
    ],
)
def test_text_functions(spark, expression, cases):
    assert evaluate(spark, list(cases), expression) == list(cases.values())


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    timestamp_expr = "CAST(t AS timestamp_ntz)"
    elapsed_millis_expr = time_text.millis_between(
        "TIMESTAMP_NTZ '2024-03-10 02:30:00.0005'", timestamp_expr
    )
    actual = evaluate(
        spark,
        ["2024-03-10 02:30:00", "2024-03-10 03:30:01"],
        time_text.truncate_to_hour(timestamp_expr),
        time_text.month_label(timestamp_expr),
        elapsed_millis_expr,
    )
    assert actual == [
        (datetime(2024, 3, 10, 2), "2024-03", -1),
        (datetime(2024, 3, 10, 3), "2024-03", 3_600_999),
    ]


def test_quoting_preserves_special_characters(spark):
    special_text = "it's `a.b` \\n ${spark.app.name}"
    assert spark.sql(f"SELECT {literal(special_text)}").first()[0] == special_text
    assert spark.sql(f"SELECT 1 AS {identifier('a.`b c')}").columns == ["a.`b c"]
