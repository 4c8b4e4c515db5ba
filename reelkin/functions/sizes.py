"""In-memory row size estimates, used to size broadcasts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_SLOT_BYTES = 8


def total_bytes(schema: StructType) -> Column:
    """Build an aggregate size estimate: 8 bytes per row and value (including nested), plus string and binary bytes."""
    return expr(
        f"coalesce(sum({_build_sum_expr(_build_size_terms('', schema, 0))}), 0L)"
    )


def _build_size_terms(
    value_expr: str, data_type: DataType, depth: int
) -> list[int | str]:
    """Return the constants and SQL expressions that sum to a value's estimated size in bytes."""
    match data_type:
        case StringType() | BinaryType():
            return [_SLOT_BYTES, f"coalesce(octet_length({value_expr}), 0)"]
        case StructType():
            fields = (
                (
                    f"{value_expr}{value_expr and '.'}`{field.name.replace('`', '``')}`",
                    field.dataType,
                )
                for field in data_type
            )
            return [
                _SLOT_BYTES,
                *(
                    term
                    for field_expr, field_type in fields
                    for term in _build_size_terms(field_expr, field_type, depth)
                ),
            ]
        case MapType():
            key_terms = _build_size_terms(
                f"map_keys({value_expr})", ArrayType(data_type.keyType), depth
            )
            return key_terms + _build_size_terms(
                f"map_values({value_expr})", ArrayType(data_type.valueType), depth
            )
        case ArrayType():
            element_terms = _build_size_terms(
                f"item{depth}", data_type.elementType, depth + 1
            )
            if all(isinstance(term, int) for term in element_terms):
                return [
                    _SLOT_BYTES,
                    f"coalesce(array_size({value_expr}), 0) * {_build_sum_expr(element_terms)}",
                ]
            return [
                _SLOT_BYTES,
                f"coalesce(aggregate({value_expr}, 0L, (n, item{depth}) -> n + {_build_sum_expr(element_terms)}), 0)",
            ]
    return [_SLOT_BYTES]


def _build_sum_expr(terms: list[int | str]) -> str:
    constant = sum(term for term in terms if isinstance(term, int))
    return " + ".join(
        [f"{constant}L", *(term for term in terms if isinstance(term, str))]
    )
