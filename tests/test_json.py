"""Tests for strict JSON document validation and lenient field parsing."""

import json

from pyspark.sql.functions import try_parse_json
from pyspark.sql.types import ArrayType

from scorebox.functions import variant
from scorebox.functions.json_text import parse_typed_field, parse_strict_object
from scorebox.schemas import INT, TEXT, schema
from tests.support.tables import rows_of

VALID_JSON_OBJECTS = [
    "{}",
    ' \n{"a": [1, {"b": null}]}\r\n',
    '{"_error": 1, "_checksum": {}}',
    '{"é": "\\""}',
]

# Synthetic, deliberately malformed inputs.
INVALID_JSON_OBJECTS = [
    *(None, "", " ", "null", "7", '"{}"', "[]", "[{}]", "<html></html>", "\ufeff{}"),
    *(
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
    ),
    *(
        "{} junk",
        "{}{}",
        "{},{}",
        "{}}",
        "{}]}",
        '{}],"b":[{}',
        '{},{"_checksum": "1"}]}',
    ),
]


def evaluate(spark, texts, expression) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "content string")
    parsed = df.withColumn("value", try_parse_json("content"))
    return dict(rows_of(parsed.select("content", expression.alias("result"))))


def test_strict_parser_accepts_only_a_single_json_object(spark):
    is_object = parse_strict_object("content", "a: variant").isNotNull()

    results = evaluate(spark, VALID_JSON_OBJECTS + INVALID_JSON_OBJECTS, is_object)

    assert results == dict.fromkeys(VALID_JSON_OBJECTS, True) | dict.fromkeys(
        INVALID_JSON_OBJECTS, False
    )


def test_type_mismatch_parses_as_null_without_affecting_other_fields(spark):
    data_type = ArrayType(schema(name=TEXT, runs=INT))
    cases = [
        ({"name": "Ann", "runs": 4}, {"name": "Ann", "runs": 4}),
        ({"name": 7, "runs": "4"}, {"name": "7", "runs": 4}),
        ({"name": "[]", "runs": 4}, {"name": "[]", "runs": 4}),
        ({"name": [], "runs": 4}, {"name": None, "runs": 4}),
        ({"name": {"first": "Ann"}}, {"name": None, "runs": None}),
        ({"name": "Ann", "runs": {"runs": 4}}, {"name": "Ann", "runs": None}),
        ({"name": "Ann", "runs": 10**12}, {"name": "Ann", "runs": None}),
        ({"name": "Ann", "runs": True}, {"name": "Ann", "runs": None}),
        ({"name": "Ann", "runs": 2.7}, {"name": "Ann", "runs": None}),
        ({"NAME": "Ann", "Runs": 4}, {"name": None, "runs": None}),
        (["Ann", 4], {"name": None, "runs": None}),
    ]
    valid = {"name": "Bea", "runs": 1}
    expected = {
        json.dumps({"balls": [raw, valid]}): [parsed, valid] for raw, parsed in cases
    }
    expected |= dict.fromkeys(
        ['{"balls": {}}', '{"balls": "none"}', '{"balls": null}', "{}"]
    )

    assert (
        evaluate(spark, expected, parse_typed_field("content", "balls", data_type))
        == expected
    )


def test_scalars_read_as_text_and_containers_as_null(spark):
    expected = {'"2019/20"': "2019/20", "2019": "2019", '""': "", "true": "true"}
    expected |= dict.fromkeys(["null", "[1]", "{}"])

    assert evaluate(spark, expected, variant.text("value")) == expected


def test_get_date_accepts_only_valid_yyyy_mm_dd_dates(spark):
    expected = {'"2024-02-29"': "2024-02-29"}
    expected |= dict.fromkeys(
        ['"2023-02-29"', '"2024-2-9"', '"2024-02-09T10"', '"2024"', "2024"]
    )

    assert (
        evaluate(spark, expected, variant.get_date("value", "$").cast("string"))
        == expected
    )
