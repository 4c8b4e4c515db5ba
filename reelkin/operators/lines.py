"""Parse raw JSON Lines in a ``line_text`` column into typed records. Both parsers support batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct, try_variant_get, when

from reelkin.functions.json_text import (
    number_at,
    starts_with_json_object,
    string_at,
    unpack_json,
)

# Column name, JSON field and data type for each document field other than the id.
_DOCUMENT_FIELDS = (
    ("title", "title", "string"),
    ("genres", "genres", "array<string>"),
    ("plot", "plot", "string"),
    ("cast_names", "cast", "array<string>"),
    ("directors", "directors", "array<string>"),
)
DOCUMENT_COLUMNS = ("doc_oid", *(column for column, _, _ in _DOCUMENT_FIELDS))


def parse_pair_lines(lines: DataFrame) -> DataFrame:
    """Add ``title_i``, ``title_j``, ``score`` and ``good``, true for a single object with two strings and a number."""

    def extract_fields(value: Column) -> Column:
        return struct(
            string_at(value, "$.title_i").alias("title_i"),
            string_at(value, "$.title_j").alias("title_j"),
            number_at(value, "$.cosine_similarity").alias("score"),
        )

    parsed = lines.select("*", unpack_json("line_text", extract_fields))
    return parsed.withColumn(
        "good",
        expr("title_i IS NOT NULL AND title_j IS NOT NULL AND score IS NOT NULL"),
    )


def parse_document_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` (``ok``, ``no_id`` or ``unreadable``) and, for ``ok`` lines, the document's columns.

    Non-array values in array fields become null, and numeric titles are cast to strings.
    """

    def extract_fields(value: Column) -> Column:
        oid = string_at(value, "$._id['$oid']")
        is_object = value.isNotNull() & starts_with_json_object("line_text")
        status = (
            when(oid.isNotNull(), "ok").when(is_object, "no_id").otherwise("unreadable")
        )
        values = (
            try_variant_get(value, f"$.{field}", dtype).alias(column)
            for column, field, dtype in _DOCUMENT_FIELDS
        )
        document = when(oid.isNotNull(), struct(oid.alias("doc_oid"), *values))
        return struct(status.alias("status"), document.alias("document"))

    return lines.select("*", unpack_json("line_text", extract_fields)).select(
        *lines.columns, "status", "document.*"
    )
