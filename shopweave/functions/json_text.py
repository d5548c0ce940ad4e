"""Lossless handling of JSON text with built-in expressions.

Documents have no fixed schema: field order matters, null differs from missing, and ``"3"`` differs
from ``3``. Structs and variants each lose one of these distinctions, so objects are parsed into
ordered maps from field name to text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopweave.functions.expressions import let

JSON_OBJECT_TYPE = "map<string,string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Matches the content of a JSON string, excluding the enclosing quotes.
STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Unicode noncharacter (reserved for internal use) that marks numbers encoded as strings.
_NUMBER_MARKER = "\ufdd0"


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse text that is exactly one JSON value of the given type; otherwise return null.

    ``from_json`` ignores trailing content and keeps partial results, so the text is wrapped in an
    object whose final ``complete`` field is only reached if parsing succeeds.
    """
    wrapped = F.concat(F.lit('{"value":['), text, F.lit('],"complete":true}'))
    schema = f"value array<{data_type}>, complete boolean, corrupt string"
    return let(
        F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS),
        lambda parsed: F.when(
            parsed["complete"]
            & parsed["corrupt"].isNull()
            & (F.size(parsed["value"]) == 1),
            parsed["value"][0],
        ),
    )


def to_compact_json(value: Column | str) -> Column:
    """Serialize a struct, map or array as compact JSON, keeping null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def split_json_array(text: Column) -> Column:
    """Split a JSON array of objects into an array of compact JSON strings."""
    elements = F.from_json(_quote_numbers(text), "array<string>")
    return F.transform(
        elements, lambda element: _unquote_numbers(_unescape_surrogates(element))
    )


def minify_json(text: Column) -> Column:
    """Remove insignificant whitespace from a JSON object."""
    return F.get(split_json_array(F.concat(F.lit("["), text, F.lit("]"))), 0)


def parse_object_fields(text: Column) -> Column:
    """Parse a JSON object into an ordered map from field name to the value's compact JSON."""

    def serialize_value(value: Column, marked_value: Column) -> Column:
        non_string_json = F.when(
            ~marked_value.startswith('"'), _unescape_surrogates(value)
        )
        return _unquote_numbers(non_string_json.otherwise(_quote(value)))

    def parse_fields(quoted_text: Column) -> Column:
        marked_values = F.map_values(_parse_with_string_markers(quoted_text))
        return let(
            deduplicate_keys(F.from_json(quoted_text, JSON_OBJECT_TYPE)),
            lambda fields: F.map_from_arrays(
                F.map_keys(fields),
                F.zip_with(F.map_values(fields), marked_values, serialize_value),
            ),
        )

    return let(_quote_numbers(text), parse_fields)


def read_fields(text: Column, schema: str) -> Column:
    """Parse selected JSON fields. Pass those read as strings to :func:`extract_exact_field`."""
    return F.from_json(_quote_numbers(text), schema)


def extract_exact_field(
    value: Column, text: Column, path: list[str | Column]
) -> Column:
    """Restore the exact ``value`` read at ``path``: strings unchanged, others as compact JSON."""
    exact_json = reduce(lambda acc, name: parse_object_fields(acc)[name], path, text)
    repaired = let(
        exact_json, lambda field_json: F.when(~field_json.startswith('"'), field_json)
    )
    may_need_repair = value.contains(_NUMBER_MARKER) | value.contains(r"\uD")
    return F.coalesce(F.when(may_need_repair, repaired), value)


def text_cells(text: Column) -> Column:
    """Parse a JSON object into an ordered map of its :func:`extract_exact_field` values."""
    fields = deduplicate_keys(read_fields(text, JSON_OBJECT_TYPE))
    return F.transform_values(
        fields, lambda name, value: extract_exact_field(value, text, [name])
    )


def string_fields(text: Column) -> Column:
    """Parse a JSON object into a map from field name to string; non-string values become null."""
    return _extract_string_values(_parse_with_string_markers(text))


def extract_element_strings(text: Column, field_name: str) -> Column:
    """Return the :func:`string_fields` of each element of the array field ``field_name``.

    Non-object elements become null. If the field is not an array, the result is empty.
    """

    def parse_element(element: Column) -> Column:
        fields = F.from_json(F.when(element.startswith("{"), element), JSON_OBJECT_TYPE)
        return _extract_string_values(deduplicate_keys(fields))

    array_json = let(
        _parse_with_string_markers(text)[f'"{field_name}'],
        lambda value: F.when(value.startswith("["), value),
    )
    return F.coalesce(
        F.transform(F.from_json(array_json, "array<string>"), parse_element), F.array()
    )


def skeleton(text: Column | str) -> Column:
    """Replace string field values in compact JSON with empty strings, keeping the structure."""
    field_pattern = f'("{STRING_CONTENT_PATTERN}")(?:(:"){STRING_CONTENT_PATTERN}("))?'
    return F.regexp_replace(text, field_pattern, "$1$2$3")


def get_populated_paths(text: Column) -> Column:
    """Return the distinct ``field`` and ``field.child`` paths with non-null values in an object.

    A child is a field of an object nested in a top-level field, either directly or in an array.
    """

    def drop_nulls(fields: Column) -> Column:
        return F.map_filter(fields, lambda _, value: value.isNotNull())

    def get_field_paths(field: Column) -> Column:
        name = _strip_marker(field["key"])
        value = field["value"]
        elements = F.when(value.startswith("["), F.from_json(value, "array<string>"))
        objects = F.filter(
            F.coalesce(elements, F.array(value)),
            lambda element: element.startswith("{"),
        )
        child_keys = F.transform(
            objects,
            lambda obj: F.map_keys(drop_nulls(F.from_json(obj, JSON_OBJECT_TYPE))),
        )
        child_paths = F.transform(
            F.array_distinct(F.flatten(child_keys)),
            lambda child_key: F.concat_ws(".", name, _strip_marker(child_key)),
        )
        return F.array_append(child_paths, name)

    return F.array_distinct(
        F.flatten(
            F.transform(
                F.map_entries(drop_nulls(_parse_with_string_markers(text))),
                get_field_paths,
            )
        )
    )


def serialize_object(fields: Column) -> Column:
    """Serialize a map produced by :func:`parse_object_fields` back to compact JSON."""
    members = F.transform(
        F.map_entries(fields),
        lambda field: F.concat_ws(":", _quote(field["key"]), field["value"]),
    )
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def concat_objects(*objects: Column) -> Column:
    """Concatenate the members of compact JSON objects into one object, preserving order."""
    members = [
        let(
            text,
            lambda obj: F.when(obj != "{}", obj.substr(F.lit(2), F.length(obj) - 2)),
        )
        for text in objects
    ]
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def upsert_fields(fields: Column, updates: Column) -> Column:
    """Upsert into an ordered map: existing keys keep their position and new keys are appended."""

    def merge(existing: Column) -> Column:
        updated = F.transform_values(
            existing,
            lambda name, value: F.when(
                F.map_contains_key(updates, name), updates[name]
            ).otherwise(value),
        )
        inserted = F.map_filter(
            updates, lambda name, _: ~F.map_contains_key(existing, name)
        )
        return F.map_concat(updated, inserted)

    return let(fields, merge)


def drop_fields(fields: Column | str, *names: str) -> Column:
    """Remove the given keys from an ordered map."""
    return F.map_filter(fields, lambda name, _: ~name.isin(*names))


def deduplicate_keys(fields: Column) -> Column:
    """Deduplicate a parsed object's keys, keeping each key's first position and last value."""

    def deduplicate(parsed: Column) -> Column:
        def get_last_value(name: Column) -> Column:
            return F.element_at(
                F.map_values(F.map_filter(parsed, lambda key, _: key == name)), -1
            )

        names = F.array_distinct(F.map_keys(parsed))
        deduplicated = F.map_from_arrays(names, F.transform(names, get_last_value))
        return F.when(F.size(names) == F.size(parsed), parsed).otherwise(deduplicated)

    return let(fields, deduplicate)


def _quote(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def _quote_numbers(text: Column) -> Column:
    """Encode non-integer numbers as marked strings, as ``from_json`` would read them as doubles."""
    prefix_pattern = rf'(?:"{STRING_CONTENT_PATTERN}"|[^"0-9-]++|-?[0-9]++(?![.eE]))*+'
    return F.regexp_replace(
        text, rf"\G({prefix_pattern})(-?[0-9][0-9.eE+-]*+)", f'$1"{_NUMBER_MARKER}$2"'
    )


def _unquote_numbers(text: Column) -> Column:
    return F.regexp_replace(text, f'"{_NUMBER_MARKER}([0-9.eE+-]+)"', "$1")


def _parse_with_string_markers(text: Column) -> Column:
    """Parse an object, prefixing each string with a quote to distinguish it from other types."""
    marked_text = F.regexp_replace(text, f'"({STRING_CONTENT_PATTERN}")', r'"\\"$1')
    return deduplicate_keys(F.from_json(marked_text, JSON_OBJECT_TYPE))


def _extract_string_values(marked_fields: Column) -> Column:
    return F.transform_values(
        F.transform_keys(marked_fields, lambda name, _: _strip_marker(name)),
        lambda _, value: F.when(value.startswith('"'), _strip_marker(value)),
    )


def _strip_marker(text: Column) -> Column:
    return F.substr(text, F.lit(2))


def _unescape_surrogates(text: Column) -> Column:
    """Restore surrogate pairs (e.g. emoji) that ``from_json`` escapes in nested values.

    All other escape sequences are escaped again, then the whole text is parsed as one JSON string.
    """
    backslash = "\\"
    escaped = F.replace(text, F.lit(2 * backslash), F.lit(2 * f"{backslash}u005C"))
    escaped = F.regexp_replace(escaped, r'\\(?!u005C|uD[89A-F])|"', r"\\$0")
    restored = F.from_json(
        F.concat(F.lit('["'), escaped, F.lit('"]')), "array<string>"
    )[0]
    return F.when(text.contains(r"\uD"), restored).otherwise(text)
