"""Strict JSON parsing and typed field conversion using built-in Spark expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglantern.functions.values import evaluate_once

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
)
INTEGER = r"^[+-]?\d+\z"
DECIMAL_PATTERN = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d+)?\z"

# Spark's parser would reformat negative zero and numbers with a fraction or an exponent. The pattern consumes
# whole strings, punctuation and other tokens between these numbers, so it never matches inside a string.
_LOSSY_NUMBER_PATTERN = r"(?:-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0)(?=[ \t\r\n]*+[,\]}])"
NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_LOSSY_NUMBER_PATTERN})[\w.+-]++)*+)({_LOSSY_NUMBER_PATTERN})'


def parse_strict_object(text: Column, field_names: Sequence[str] = ()) -> Column:
    """Parse the given top-level fields into a struct, or return null unless the text is exactly one strict JSON object.

    Strings are decoded; other values remain JSON text with numbers preserved verbatim. Duplicate keys use the last value.
    """
    # Spark's parser ignores trailing content after the first value. To detect it, parse the text as the middle element
    # of an array, between two sentinels derived from its hash, which unbalanced brackets in the text cannot forge.
    item_schema = ", ".join(f"{name} string" for name in ("seal", *field_names))

    def parse(sentinel: Column) -> Column:
        def extract_payload(parsed: Column) -> Column:
            first, payload, last = (F.get(parsed["items"], index) for index in range(3))
            is_well_formed = (
                parsed["unreadable"].isNull()
                & (F.size(parsed["items"]) == 3)
                & payload.isNotNull()
            )
            sentinels_match = (first["seal"] == sentinel) & (last["seal"] == sentinel)
            field_values = F.transform(
                F.array(*(payload[name] for name in field_names)),
                lambda value: _unwrap_numbers(value, sentinel),
            )
            fields = evaluate_once(
                field_values,
                lambda text: F.struct(
                    *(text[index].alias(name) for index, name in enumerate(field_names))
                ),
            )
            return F.when(
                is_well_formed & sentinels_match, fields if field_names else F.struct()
            )

        sentinel_item = F.concat(F.lit('{"seal":'), sentinel, F.lit("}"))
        items = F.concat_ws(
            ",", sentinel_item, _wrap_numbers(text, sentinel), sentinel_item
        )
        envelope = F.concat(F.lit('{"items":['), items, F.lit("]}"))
        return evaluate_once(
            F.from_json(
                envelope,
                f"items array<struct<{item_schema}>>, unreadable string",
                STRICT_JSON_OPTIONS,
            ),
            extract_payload,
        )

    return evaluate_once(_make_sentinel(text), parse)


def parse_fields(json_object: Column) -> Column:
    """Parse all top-level fields of a valid JSON object into a map, with values as in ``parse_strict_object``."""

    def parse(sentinel: Column) -> Column:
        return F.transform_values(
            _parse_json_map(_wrap_numbers(json_object, sentinel)),
            lambda _, value: _unwrap_numbers(value, sentinel),
        )

    return evaluate_once(_make_sentinel(json_object), parse)


def parse_marked_fields(json_object: Column) -> Column:
    """Parse like ``parse_fields``, marking keys for ``unmark_field_name`` and values for ``get_json_type``.

    Parsing loses the distinction between ``1`` and ``"1"``. Inserting a space after every quote preserves it:
    strings then start with that space, and whitespace between tokens is ignored.
    """
    return _parse_json_map(F.replace(json_object, F.lit('"'), F.lit('" ')))


def unmark_field_name(marked_name: Column) -> Column:
    """Restore the original field name by removing the marker spaces."""
    return F.replace(F.substr(marked_name, F.lit(2)), F.lit('" '), F.lit('"'))


def get_json_type(marked_value: Column) -> Column:
    """Return the type name of a marked JSON value, or null for JSON null."""
    return (
        F.when(marked_value.startswith(" "), "string")
        .when(marked_value.startswith("{"), "struct")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .when(read_integer(marked_value, "long").isNotNull(), "long")
        .when(marked_value.isNotNull(), "double")
    )


def append_raw_field(json_object: Column, name: str, json_value: Column) -> Column:
    """Append a field with an already serialized value to a compact, non-empty JSON object."""
    object_prefix = F.left(json_object, F.length(json_object) - 1)
    return F.concat(object_prefix, F.lit(f',"{name}":'), json_value, F.lit("}"))


def read_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    # Spark's cast requires seconds before an offset, and falls back to the session time zone if there is no offset.
    suffix_pos = len("2025-01-02T03:04") + 1
    suffix = F.substr(text, F.lit(suffix_pos))
    with_seconds = F.when(suffix.startswith(":"), text).otherwise(
        F.overlay(text, F.lit(":00"), suffix_pos, 0)
    )
    zone = F.when(suffix.rlike("[Z+-]"), "").otherwise("Z")
    normalized = F.concat(F.replace(with_seconds, F.lit(","), F.lit(".")), zone)
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), normalized.try_cast("timestamp"))


def read_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an integer, returning null if it is invalid or overflows ``data_type``."""
    return F.when(text.rlike(INTEGER), text.try_cast(data_type))


def read_double(text: Column) -> Column:
    """Parse a decimal number as a double, returning null if it is invalid or not finite."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def _make_sentinel(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _wrap_numbers(text: Column, sentinel: Column) -> Column:
    """Preserve numbers that the parser would reformat by wrapping them in sentinel-delimited strings."""
    replacement = F.concat(F.lit('$1"'), sentinel, F.lit("#$2#"), sentinel, F.lit('"'))
    return F.regexp_replace(text, F.lit(NEXT_LOSSY_NUMBER_PATTERN), replacement)


def _unwrap_numbers(value: Column, sentinel: Column) -> Column:
    """Undo ``_wrap_numbers``. Scalar numbers are already unquoted; those nested in an object or array are not."""
    nested = F.replace(
        F.replace(value, F.concat(F.lit('"'), sentinel, F.lit("#"))),
        F.concat(F.lit("#"), sentinel, F.lit('"')),
    )
    number = F.split_part(value, F.lit("#"), F.lit(2))
    return (
        F.when(~value.contains(sentinel), value)
        .when(value.startswith(sentinel), number)
        .otherwise(nested)
    )


def _parse_json_map(json_object: Column) -> Column:
    return evaluate_once(
        F.from_json(json_object, "map<string, string>"), _deduplicate_map_keys
    )


def _deduplicate_map_keys(fields: Column) -> Column:
    keys = F.map_keys(fields)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    deduplicated = F.map_from_entries(
        F.filter(F.map_entries(fields), is_last_occurrence)
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), fields).otherwise(
        deduplicated
    )
