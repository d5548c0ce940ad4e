"""Tests for the string, timestamp, type conversion and JSON column expressions."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopweave.functions import json_text
from shopweave.functions.clock import truncate_to_hour, seconds_between
from shopweave.functions.text import loose_key
from shopweave.functions.text_form import to_raw, to_typed
from tests.support.compare import collect_rows
from tests.support.plain_values import compact

# This local time does not exist in the test session's time zone because of daylight saving.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


def apply_column_function(spark, function, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [value for value, in collect_rows(df.select(function(F.col("text"))))]


def random_objects() -> list[dict]:
    texts = st.text('ab"\\/:,{}[]\n\t ñ🌿uD8', max_size=6)
    values = st.recursive(
        st.none() | st.booleans() | st.integers() | texts,
        lambda inner: st.lists(inner, max_size=3)
        | st.dictionaries(texts, inner, max_size=3),
        max_leaves=6,
    )
    objects = []

    @settings(max_examples=300, database=None, derandomize=True)
    @given(st.dictionaries(texts, values, max_size=5))
    def gather(value):
        objects.append(value)

    gather()
    return objects


def test_loose_key_ignores_case_accents_and_trailing_spaces_only(spark):
    equivalent = [
        "Peñón",
        "PENON  ",
        "pen\N{COMBINING TILDE}o\N{COMBINING ACUTE ACCENT}n",
    ]
    different = [" penon", "penon\t", "", None]
    assert (
        apply_column_function(spark, loose_key, equivalent + different)
        == ["penon"] * 3 + different
    )


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    timestamps_df = spark.createDataFrame(
        [(datetime(2025, 3, 9, 1), DST_GAP_TIMESTAMP)],
        "early timestamp_ntz, late timestamp_ntz",
    )
    result_df = timestamps_df.select(
        seconds_between("early", "late"), truncate_to_hour("late")
    )
    assert collect_rows(result_df) == [(5_400, datetime(2025, 3, 9, 2))]


def test_string_conversion_round_trips_at_any_depth(spark):
    schema = "code string, held struct<flag boolean, at timestamp_ntz>, prices array<decimal(10,2)>"
    rows = [("007", (True, DST_GAP_TIMESTAMP), [Decimal("5"), None]), ("ñ", None, [])]
    raw_df = to_raw(spark.createDataFrame(rows, schema))
    assert collect_rows(raw_df) == [
        ("007", ("1", "2025-03-09 02:30:00"), ["5.00", None]),
        ("ñ", None, []),
    ]
    assert collect_rows(to_typed(raw_df, schema)) == rows


def test_malformed_leaf_values_become_null(spark):
    raw_df = spark.createDataFrame(
        [("[]", "true", " 1", "1.005")], "a string, b string, c string, d string"
    )
    typed_df = to_typed(raw_df, "a timestamp_ntz, b boolean, c int, d decimal(10,2)")
    assert collect_rows(typed_df) == [(None, None, None, None)]


def test_strict_json_parsing_requires_single_complete_value(spark):
    # The malformed inputs are synthetic.
    malformed = [
        '{"a":"1"',
        '{"a":"1"} x',
        '{"a":"1"},{}',
        "{'a':'1'}",
        '[{"a":"1"}]',
        "null",
        "",
    ]
    parsed = apply_column_function(
        spark,
        lambda text: json_text.parse_json_strict(text, json_text.JSON_OBJECT_TYPE),
        [' {"a":1}\n', *malformed],
    )
    assert parsed == [{"a": "1"}] + [None] * len(malformed)


def test_json_object_round_trip_is_lossless(spark):
    objects = random_objects()
    texts = [json.dumps(obj, indent=1) for obj in objects]
    serialized = apply_column_function(
        spark,
        lambda text: json_text.serialize_object(json_text.parse_object_fields(text)),
        texts,
    )
    assert serialized == [compact(obj) for obj in objects]
    assert apply_column_function(spark, json_text.string_fields, texts) == [
        {name: value if isinstance(value, str) else None for name, value in obj.items()}
        for obj in objects
    ]


def test_skeleton_blanks_only_string_field_values(spark):
    def blank_string_fields(value):
        if isinstance(value, dict):
            return {
                name: "" if isinstance(child, str) else blank_string_fields(child)
                for name, child in value.items()
            }
        return (
            list(map(blank_string_fields, value)) if isinstance(value, list) else value
        )

    objects = random_objects()
    assert apply_column_function(
        spark, json_text.skeleton, map(compact, objects)
    ) == list(map(compact, blank_string_fields(objects)))


def test_duplicate_field_keeps_first_position_and_last_value(spark):
    def round_trip(text):
        return json_text.serialize_object(json_text.parse_object_fields(text))

    assert apply_column_function(spark, round_trip, ['{"a":"1","b":2,"a":[]}']) == [
        '{"a":[],"b":2}'
    ]
