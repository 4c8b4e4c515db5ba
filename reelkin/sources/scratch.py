"""Scratch storage for intermediate results in the shared checkpoint directory, where they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from reelkin.functions.sizes import total_bytes
from reelkin.sources.filesystem import get_fs_and_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)
# Maps each materialized DataFrame to its in-memory size in bytes, or None if not yet measured.
_materialized_sizes: WeakKeyDictionary[DataFrame, int | None] = WeakKeyDictionary()


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder that goes away with the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        fs, hadoop_path = get_fs_and_path(spark, configured_dir)
        if current_dir is None or not current_dir.startswith(
            f"{fs.makeQualified(hadoop_path).toString()}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
            )
        temp_dir = tempfile.mkdtemp(prefix="reelkin-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path in the scratch directory."""
    return _register_for_cleanup(
        f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables and checkpoints created in the block on exit. Write all results before exiting."""
    created_paths: list[str] = []
    reset_token = _scope_paths.set(created_paths)
    try:
        yield
    finally:
        _scope_paths.reset(reset_token)
        for path in created_paths:
            fs, hadoop_path = get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def read_materialized(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table and register it, so that :func:`materialize` skips it and its size can be looked up."""
    df = spark.read.schema(schema).parquet(path)
    _materialized_sizes[df] = None
    return df


def is_materialized(df: DataFrame) -> bool:
    """Return whether ``df`` is registered as a direct scan of a table on disk."""
    return df in _materialized_sizes


def get_in_memory_bytes(df: DataFrame) -> int:
    """Return the in-memory size of a materialized DataFrame, which can be many times its size on disk."""
    if _materialized_sizes[df] is None:
        _materialized_sizes[df] = df.agg(total_bytes(df.schema)).first()[0]
    return _materialized_sizes[df]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, unless it is already materialized.

    Use it for results with several consumers: each gets column pruning, and joins see accurate size statistics.
    """
    if is_materialized(df):
        return df
    return materialize_parts([df])


def materialize_parts(dfs: Iterable[DataFrame]) -> DataFrame:
    """Materialize one or more DataFrames with the same columns sequentially into a single scratch table."""
    path, size_bytes = None, 0
    for df in dfs:
        path = path or new_scratch_path(df.sparkSession, "table")
        size_bytes += append_rows(df, path)
    materialized = read_materialized(df.sparkSession, path, df.schema)
    _materialized_sizes[materialized] = size_bytes
    return materialized


def append_rows(df: DataFrame, path: str) -> int:
    """Append rows to a scratch directory and return their in-memory size in bytes."""
    observation = Observation()
    writer = df.observe(observation, total_bytes(df.schema).alias("bytes")).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        path, mode="append"
    )
    return observation.get["bytes"]


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of ``df``. This is cheaper than a scratch table, so it suits iterative state."""
    get_scratch_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    _register_for_cleanup(
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed


def checkpoint_with_aggregates(
    df: DataFrame, *aggregates: str
) -> tuple[DataFrame, Row]:
    """Checkpoint ``df`` and evaluate named SQL aggregates over it in the same pass."""
    observation = Observation()
    checkpointed = truncate_lineage(df.observe(observation, *map(expr, aggregates)))
    return checkpointed, Row(**observation.get)


def _register_for_cleanup(path: str) -> str:
    """Register ``path`` for deletion by the enclosing :func:`scratch_scope`, if any, and return it."""
    created_paths = _scope_paths.get()
    if created_paths is not None:
        created_paths.append(path)
    return path
