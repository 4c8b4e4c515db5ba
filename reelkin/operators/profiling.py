"""Profiling of duplicate rows and duplicate keys. Nulls are treated as equal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    xxhash64,
)
from pyspark.sql.types import AtomicType

# A HyperLogLog sketch with 2^15 registers has a standard error of about 0.6%.
_SKETCH_BITS = 15


def profile_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``n_rows``, ``n_distinct_rows``, ``n_keys`` and ``n_distinct_keys``, using a single scan."""
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    key_counts = row_counts.groupBy(key).agg(
        F.sum("_copies").alias("_rows"), count("*").alias("_distinct")
    )
    return key_counts.selectExpr(
        "coalesce(sum(_rows), 0) AS n_rows",
        "coalesce(sum(_distinct), 0) AS n_distinct_rows",
        "coalesce(sum(_rows), 0) AS n_keys",
        "count(*) AS n_distinct_keys",
    )


def profile_title_dedup(df: DataFrame, source: str) -> DataFrame:
    """Profile duplicates ``before`` and ``after`` deduplicating by title, which makes all four counts equal."""
    return profile_duplicates(df, "title").select(
        lit(source).alias("source"),
        F.expr(
            "stack(2, 'before', n_rows, n_distinct_rows, n_keys, n_distinct_keys, "
            "'after', n_distinct_keys, n_distinct_keys, n_distinct_keys, n_distinct_keys) "
            "AS (stage, n_rows, n_distinct_rows, n_titles, n_distinct_titles)"
        ),
    )


def sketch_duplicates(
    df: DataFrame, title_columns: Sequence[str] = ("title",)
) -> DataFrame:
    """Return one row with ``n_rows``, ``est_distinct_rows`` and ``est_distinct_titles``, shuffling only sketches."""
    title_sketch = None
    for column in title_columns:
        column_sketch = hll_sketch_agg(xxhash64(column), _SKETCH_BITS)
        title_sketch = (
            column_sketch
            if title_sketch is None
            else hll_union(title_sketch, column_sketch)
        )
    return df.agg(
        count("*").alias("n_rows"),
        hll_sketch_estimate(hll_sketch_agg(_row_hash(df), _SKETCH_BITS)).alias(
            "est_distinct_rows"
        ),
        hll_sketch_estimate(title_sketch).alias("est_distinct_titles"),
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row.

    Spark's hash functions ignore nulls and array boundaries, so nulls are flagged and nested values hashed as JSON.
    """
    column_exprs = (
        (
            f"`{field.name}`"
            if isinstance(field.dataType, AtomicType)
            else f"to_json(`{field.name}`)"
        )
        for field in df.schema
    )
    return F.expr(
        f"xxhash64({', '.join(f'{expr}, isnull({expr})' for expr in column_exprs)})"
    )
