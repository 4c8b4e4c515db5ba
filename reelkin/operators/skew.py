"""Skew-aware joins that stay balanced when one key accounts for a large share of the rows.

A row's salt is a hash of its values and its partition ID, which spreads even exact duplicates. Unlike a random number
or a row counter, neither input changes when a task is retried, so no row is dropped or duplicated.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from reelkin.settings import BROADCAST_BYTES, ROWS_PER_TASK, TASK_BYTES
from reelkin.sources.scratch import (
    checkpoint_with_aggregates,
    is_materialized,
    materialize,
    get_in_memory_bytes,
)

# Hot keys are hashed into this many slots, which bounds the broadcast table regardless of the number of hot keys. All
# keys in a slot use the salt count of its most skewed key.
KEY_SLOTS = 1 << 20

_STORED_BYTES_PER_ROW = 8
_PARTS_PER_TASK = 16


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to use the whole cluster."""
    n_cores = spark.sparkContext.defaultParallelism
    return max(
        n_cores, int(spark.conf.get("spark.sql.shuffle.partitions", str(n_cores)))
    )


def estimate_task_count(df: DataFrame, n_bytes: float = 0) -> int:
    """Return :func:`get_task_count`, or one task per core for a small input.

    If the stage is known to sort or group ``n_bytes``, the count is raised as needed to bound the bytes per task.
    """
    n_tasks = get_task_count(df.sparkSession)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    min_tasks = math.ceil(n_bytes / TASK_BYTES.get(df.sparkSession))
    return max(min_tasks, n_cores if n_tasks > n_cores and is_small(df) else n_tasks)


def fan_out(df: DataFrame, *keys: str, n_bytes: float = 0) -> DataFrame:
    """Repartition by ``keys`` across all cores before a step that multiplies rows, sized for ``n_bytes`` if known.

    Adaptive query execution sizes a stage by its input, so it would run a small input with a large output in one task.
    """
    return df.repartition(estimate_task_count(df, n_bytes), *keys)


def estimate_output_bytes(df: DataFrame, row_bytes_expr: str) -> float:
    """Estimate the output size from a SQL expression for the bytes each row produces. Return 0 for a small input."""
    return (
        0
        if is_small(df)
        else df.selectExpr(f"sum(double({row_bytes_expr}))").first()[0] or 0
    )


def estimate_join_bytes(
    left: DataFrame, right: DataFrame, keys: Sequence[str], bytes_per_row: int
) -> float:
    """Estimate an inner join's output size from per-key row counts alone, using :func:`estimate_output_bytes`."""
    return estimate_output_bytes(
        _join_key_counts(left, right, keys),
        f"double(n_left) * n_right * {bytes_per_row}",
    )


def get_input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the sources ``df`` reads. Sources of unknown size are treated as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is so small that detecting hot keys would cost more than any skew."""
    return (
        get_input_bytes(df)
        <= ROWS_PER_TASK.get(df.sparkSession) * _STORED_BYTES_PER_ROW
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize an expensive join input unless it is small, since hot key detection reads it a second time."""
    return df if is_small(df) else materialize(df)


def fits_broadcast(df: DataFrame, shares: int = 1) -> bool:
    """Return whether ``df`` is materialized and its measured size, divided by ``shares``, fits the broadcast limit."""
    max_bytes = shares * BROADCAST_BYTES.get(df.sparkSession)
    return (
        is_materialized(df)
        and get_input_bytes(df) <= max_bytes
        and get_in_memory_bytes(df) <= max_bytes
    )


def row_hash(df: DataFrame) -> Column:
    """Return the hash of a row's values and partition ID, from which its salt is derived."""
    return F.hash(*df.columns, spark_partition_id())


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash slots and salt counts of keys with too many rows for one task, or None if there are none."""
    if is_small(df):
        return None
    salt_counts = _count_by_key(df, keys, "rows").selectExpr(
        "_key", f"{_parts('rows', df.sparkSession)} AS _salts"
    )
    return _aggregate_salts_by_slot(salt_counts.where("_salts > 1"))


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has too many rows for one task."""
    return find_hot_keys(df, keys) is not None


class Salting:
    """Salt counts for one table's hot keys. Build it once and reuse it across joins with that table."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._hot = find_hot_keys(df, keys)
        self.join_keys = self._keys if self._hot is None else [*keys, "_salt"]

    def split(self, df: DataFrame) -> DataFrame:
        """Distribute the rows of each hot key across its salt values."""
        return self._salted(df, pmod(row_hash(df), "_salts"))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row on the other side of the join once per salt value of its key."""
        return self._salted(df, expr("explode(sequence(0, _salts - 1))"))

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if self._hot is None:
            return df
        return (
            _with_salt_counts(df, self._keys, self._hot)
            .withColumn("_salt", salt)
            .drop("_salts")
        )


def join_spread(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join where ``left`` may have hot keys and ``right`` has few rows per key.

    ``right`` is materialized and measured. It is broadcast if it fits; otherwise the hot keys of ``left`` are salted.
    """
    right = materialize(right)
    if fits_broadcast(right):
        return left.join(broadcast(right), list(keys), how)
    # A shuffle hash join avoids sorting the large side, and is safe if each task's build side fits the broadcast limit.
    join_hint = (
        "shuffle_hash"
        if fits_broadcast(right, shares=get_task_count(right.sparkSession))
        else "merge"
    )
    salting = Salting(left, keys)
    return (
        salting.split(left)
        .join(salting.replicate(right).hint(join_hint), salting.join_keys, how)
        .drop("_salt")
    )


def join_tiled(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform an inner join where a key may have many rows on both sides.

    The cross product of such a key is split into near-square tiles, which are distributed across tasks. Keys are
    counted regardless of input size, since two small tables can produce a very large output.
    """
    grids = _join_key_counts(left, right, keys).selectExpr(
        "_key",
        f"{_parts('double(n_left) * n_right', left.sparkSession)} AS tiles",
        "int(least(tiles, ceil(sqrt(double(tiles) * n_left / n_right)))) AS _rows",
        "int(ceil(tiles / _rows)) AS _columns",
    )
    hot_slots = _aggregate_salts_by_slot(grids.where("tiles > 1").drop("tiles"))
    if hot_slots is None:
        # Spark's size estimates ignore exploded arrays, so they must not be used to choose a broadcast join.
        if fits_broadcast(right):
            return left.join(broadcast(right), list(keys))
        return _repartition_and_merge_join(left, right, keys)
    tiled_left = (
        _with_salt_counts(left, keys, hot_slots)
        .withColumn("_row", pmod(row_hash(left), "_rows"))
        .select(
            *left.columns, "_row", expr("explode(sequence(0, _columns - 1)) AS _column")
        )
    )
    tiled_right = (
        _with_salt_counts(right, keys, hot_slots)
        .withColumn("_column", pmod(row_hash(right), "_columns"))
        .select(
            *right.columns, "_column", expr("explode(sequence(0, _rows - 1)) AS _row")
        )
    )
    return _repartition_and_merge_join(
        tiled_left, tiled_right, [*keys, "_row", "_column"]
    ).drop("_row", "_column")


def _repartition_and_merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    n_tasks = get_task_count(left.sparkSession)
    return left.repartition(n_tasks, *keys).join(
        right.repartition(n_tasks, *keys).hint("merge"), list(keys)
    )


def _parts(row_count_expr: str, spark: SparkSession) -> str:
    """Return SQL for a key's split count, capped at a few splits per task since more would only add replication."""
    return f"int(least(ceil({row_count_expr} / {ROWS_PER_TASK.get(spark)}), {_PARTS_PER_TASK * get_task_count(spark)}))"


def _join_key_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return _count_by_key(left, keys, "n_left").join(
        _count_by_key(right, keys, "n_right").hint("merge"), "_key"
    )


def _count_by_key(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    return df.groupBy(_key_hash(keys)).agg(count("*").alias(count_col))


def _key_hash(keys: Sequence[str]) -> Column:
    # Cast to string so that equal int and bigint join keys get the same hash.
    return xxhash64(*(col(key).cast("string") for key in keys)).alias("_key")


def _slot(key_hash: Column) -> Column:
    return pmod(key_hash, lit(KEY_SLOTS)).alias("_slot")


def _aggregate_salts_by_slot(salt_counts: DataFrame) -> DataFrame | None:
    max_exprs = (
        F.max(name).alias(name) for name in salt_counts.columns if name != "_key"
    )
    hot_slots, totals = checkpoint_with_aggregates(
        salt_counts.groupBy(_slot(col("_key"))).agg(*max_exprs), "count(*) AS slots"
    )
    return hot_slots if totals.slots else None


def _with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_slots: DataFrame
) -> DataFrame:
    joined = (
        df.select("*", _slot(_key_hash(keys)))
        .join(broadcast(hot_slots), "_slot", "left")
        .drop("_slot")
    )
    return joined.fillna(1, [name for name in hot_slots.columns if name != "_slot"])
