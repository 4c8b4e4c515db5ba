"""Helpers for parsing JSON string columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    inline,
    lit,
    regexp_like,
    schema_of_variant,
    size,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_array(text: Column | str, schema: str) -> Column:
    """Parse a JSON array of objects, treating a single object as a one-element array. Return null for any other input.

    Fields with a type mismatch are null, as are all fields of a non-object element. Spark's parser ignores trailing
    content, so the text is wrapped in an object with its hash as a sentinel, which must parse as the next field.
    """
    sentinel = xxhash64(text)
    is_object = starts_with_json_object(text)
    prefix = when(is_object, '{"list":[').otherwise('{"list":')
    suffix = when(is_object, "]").otherwise("")
    wrapped = concat(
        prefix, text, suffix, lit(',"end":'), sentinel.cast("string"), lit("}")
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(
            (parsed["end"] == sentinel) & (~is_object | (size(parsed["list"]) == 1)),
            parsed["list"],
        )

    def parse_as(array_type: str) -> Column:
        return transform(
            array(
                from_json(
                    wrapped, f"list {array_type}, `end` bigint", _STRICT_JSON_OPTIONS
                )
            ),
            unwrap_if_valid,
        )[0]

    def parse_element(element: Column) -> Column:
        element_json = to_json(element)
        return from_json(
            when(element_json.startswith("{"), element_json).when(
                element_json != "null", "{}"
            ),
            schema,
        )[0]

    # A single non-object element fails the typed parse of the whole array, so fall back to parsing each element.
    return coalesce(
        parse_as(schema), transform(parse_as("array<variant>"), parse_element)
    )


def unpack_json(
    text: Column | str, extract_fields: Callable[[Column], Column]
) -> Column:
    """Parse ``text`` once into a variant, pass it to ``extract_fields`` and expand the resulting struct into columns.

    The variant is null unless the text is exactly one complete JSON value. Spark's parser ignores trailing content,
    so the text is wrapped in an array with its hash as a sentinel, which must parse as the next element.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return when(is_valid, try_variant_get(parsed, "$[0]", "variant"))

    return inline(transform(transform(array(wrapped), unwrap_if_valid), extract_fields))


def starts_with_json_object(text: Column | str) -> Column:
    """Check whether the text starts with ``{``, ignoring leading whitespace."""
    return regexp_like(text, lit(r"^\s*\{"))


def string_at(variant: Column, path: str) -> Column:
    """Extract the JSON string at ``path`` from a variant. Return null for any other type."""
    return when(
        _type_at(variant, path) == "STRING", try_variant_get(variant, path, "string")
    )


def number_at(variant: Column, path: str) -> Column:
    """Extract the JSON number at ``path`` from a variant. Return null for any other type, including numeric strings."""
    return when(
        ~_type_at(variant, path).isin("STRING", "BOOLEAN"),
        try_variant_get(variant, path, "double"),
    )


def _type_at(variant: Column, path: str) -> Column:
    return schema_of_variant(try_variant_get(variant, path, "variant"))
