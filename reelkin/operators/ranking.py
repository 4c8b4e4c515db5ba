"""Top-k selection, row numbering and pagination. ``order`` arguments hold the text of a SQL ``ORDER BY`` clause."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod

from reelkin.operators.skew import has_hot_key, join_spread, row_hash, get_task_count
from reelkin.sources.scratch import materialize

LIST_LENGTH = 20
PAGE_SIZE = 12


def row_number(by: Sequence[str], order: str) -> Column:
    """Return the 1-based row number within each group. One task sorts each group, so group sizes should be bounded."""
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    return expr(f"row_number() OVER ({partition_clause} ORDER BY {order})")


def top_k(
    df: DataFrame, by: Sequence[str], order: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each group, or of the whole table if ``by`` is empty, ranked from 1.

    A hot key never sends all its rows to one task, because Spark keeps ``k`` rows per group before the shuffle. That
    optimization only applies up to a threshold on ``k``; for larger ``k``, a salted first pass has the same effect.
    """
    if k < 1:
        raise ValueError("the list length must be at least 1")
    spark = df.sparkSession
    if not by:
        return sort_by(df, order).limit(k).withColumn(rank_col, row_number(by, order))
    if k >= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salted = df.withColumn("_salt", pmod(row_hash(df), lit(get_task_count(spark))))
        df = (
            salted.withColumn(rank_col, row_number([*by, "_salt"], order))
            .where(f"{rank_col} <= {k}")
            .drop("_salt", rank_col)
        )
    return df.withColumn(rank_col, row_number(by, order)).where(f"{rank_col} <= {k}")


def topk_by_score(
    df: DataFrame, k: int = LIST_LENGTH, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by ``score``, breaking ties by ``title``. Zero scores and duplicate titles are kept."""
    return top_k(df, by, "score DESC, title", k)


def sort_by(df: DataFrame, order: str) -> DataFrame:
    """Sort the table globally using range partitioning."""
    return df.sparkSession.sql(f"SELECT * FROM {{rows}} ORDER BY {order}", rows=df)


def add_row_numbers(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    output_col: str,
    has_large_groups: bool | None = None,
) -> DataFrame:
    """Add a 1-based ``bigint`` row number within each group. The ``by`` columns must not be null.

    With ``has_large_groups``, a range-partitioned sort spreads each group over as many partitions as it needs. A row's
    number is then its position within the group in its partition plus the group's row count in earlier partitions. If
    ``has_large_groups`` is None, it is inferred from the group sizes.
    """
    if has_large_groups is None:
        has_large_groups = not by or has_hot_key(df, by)
    if not has_large_groups:
        return df.withColumn(output_col, row_number(by, order).cast("bigint"))
    sorted_df = sort_by(materialize(df), ", ".join([*by, order]))
    indexed = materialize(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS _run", "monotonically_increasing_id() AS _at"
        )
    )
    partition_stats = indexed.groupBy(*by, "_run").agg(
        count("*").alias("_size"), F.max("_at").alias("_last")
    )
    offsets = partition_stats.selectExpr(
        *by,
        "_run",
        f"sum(_size) OVER (PARTITION BY {', '.join(by) or 'true'} ORDER BY _run) - _last AS _offset",
    )
    return join_spread(indexed, offsets, [*by, "_run"]).select(
        *df.columns, expr("_at + _offset").alias(output_col)
    )


def paginate(
    df: DataFrame, order: str, page: int = 0, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of ``df`` (0-based) with ``slot``, ``prev_page`` and ``next_page`` (-1 on the last page).

    ``order`` must define a total order. One extra row is fetched to detect a next page without counting the table.
    """
    if page < 0 or page_size < 1:
        raise ValueError("page must not be negative and size must be at least 1")
    page_rows = (
        sort_by(df, order)
        .offset(page * page_size)
        .limit(page_size + 1)
        .withColumn("slot", row_number([], order))
    )
    return page_rows.selectExpr(
        "*",
        f"{page - 1} AS prev_page",
        f"if(count(*) OVER () > {page_size}, {page + 1}, -1) AS next_page",
    ).where(f"slot <= {page_size}")
