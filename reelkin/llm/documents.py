"""Shared helpers for operators on document DataFrames.

Operators select the columns they need before adding new ones, so extra input columns never cause name collisions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64

from reelkin.operators.skew import get_input_bytes, join_spread

_MIN_TASK_BYTES = 1 << 19
_MIN_SPLIT_BYTES = 4 << 20


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def identity() -> Column:
    """Build a composite key of id and text hash that distinguishes documents even if ids are null or duplicated."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(text_or_empty()).alias("text_hash")).alias(
        "identity"
    )


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, non-null ``text`` and ``extra_cols``, repartitioning if needed for expensive per-row work."""
    return repartition_if_small(
        docs.select(col("doc_id").cast("long"), text_or_empty(), *extra_cols)
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to give each core a file split. Larger inputs are not shuffled."""
    input_bytes = get_input_bytes(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * _MIN_TASK_BYTES <= input_bytes < n_cores * _MIN_SPLIT_BYTES:
        return df.repartition(min(n_cores, input_bytes // _MIN_TASK_BYTES))
    return df


def pack_rows_with_identity(docs: DataFrame) -> DataFrame:
    """Return each document's ``identity``, with all its columns packed into a ``row`` struct."""
    return docs.select(identity(), struct("*").alias("row"))


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``identity`` appears in ``rejected``, preserving all columns."""
    return join_spread(
        pack_rows_with_identity(docs),
        rejected.select("identity").distinct(),
        ["identity"],
        "anti",
    ).select("row.*")


def bounded_sample(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows for model fitting, taking those whose ``keys`` have the lowest hashes."""
    normalized_hash = pmod(xxhash64(*keys), lit(1 << 53)) / (1 << 53)
    sample_fraction = (1.2 * max_rows + 50) / max(df.count(), 1)
    return (
        df.where(normalized_hash < sample_fraction)
        .orderBy(normalized_hash, *keys)
        .limit(max_rows)
    )
