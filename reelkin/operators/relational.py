"""Generic DataFrame operations used by the catalog jobs."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, monotonically_increasing_id

from reelkin.operators.ranking import top_k
from reelkin.operators.skew import join_spread
from reelkin.sources.files import Schema, to_struct_type


def project_rename(
    df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``columns`` in the given order and apply ``renames``."""
    return df.select(*columns).withColumnsRenamed(dict(renames or {}))


def conform_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Reorder, drop and cast columns, including nested fields, to match ``schema``. Missing columns become null."""
    return df.to(to_struct_type(schema))


def filter_in_list(
    df: DataFrame, column: str, values: Sequence | DataFrame
) -> DataFrame:
    """Keep rows whose ``column`` exactly equals one of ``values``: a short list or a one-column table of any size."""
    if isinstance(values, DataFrame):
        return join_spread(
            df, values.toDF(column).distinct(), [column], "left_semi"
        ).select(*df.columns)
    return df.where(col(column).isin(list(values)))


def add_row_id(df: DataFrame, name: str) -> DataFrame:
    """Add a unique, non-negative, non-consecutive ID. IDs depend on partitioning, so materialize them before use."""
    return df.withColumn(name, monotonically_increasing_id())


def count_rows(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count in ``n_rows``."""
    return df.agg(count("*").alias("n_rows"))


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: str | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``, or any row if omitted. Null keys form one group."""
    return (
        df.dropDuplicates(list(keys))
        if order_by is None
        else top_k(df, keys, order_by, 1, "_place").drop("_place")
    )


def sql_over_views(
    spark: SparkSession,
    statement: str,
    views: Mapping[str, DataFrame],
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query over named DataFrames, binding ``args`` to its ``:name`` parameters as literals.

    The names are scoped to this statement, so no session views are replaced or left behind.
    """
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{view{i}}})" for i, name in enumerate(views)
    )
    body = statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    view_dfs = {f"view{i}": df for i, df in enumerate(views.values())}
    return spark.sql(
        f"WITH {ctes} ({body}\n)" if views else statement, dict(args or {}), **view_dfs
    )
