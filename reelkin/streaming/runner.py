"""Run streaming queries that write to versioned tables.

Spark delivers each micro-batch at least once, always with the same batch ID. Versioned tables skip IDs they have already
committed, which gives exactly-once results. A job's checkpoint and tables therefore share one output directory and
must be kept together. No job sets a watermark, since all of them must handle arbitrarily late data.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.skew import get_task_count
from reelkin.sources.scratch import materialize, scratch_scope

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Process all available data and return or, given a trigger ``interval`` such as ``"1 minute"``, run until stopped.

    Each micro-batch is materialized before it is passed to ``write_batch``. This commits the streaming state even when
    a replayed batch has nothing left to write, and lets ``write_batch`` read the batch several times.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            write_batch(materialize(batch), batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _stream_defaults(stream.sparkSession):
        query = writer.start(checkpointLocation=f"{output_dir}/checkpoint")
    query.awaitTermination()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs that a streaming query captures at startup for its lifetime.

    Without a watermark, state grows unbounded, so it is kept on disk. AQE does not size state store partitions.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(get_task_count(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
