"""Corpus-wide lookups that never shuffle the text.

The corpus is written once in blocks of a few megabytes, as a table bucketed by block. Each block pre-aggregates its
lookup requests and sends them to shards; the responses are shuffled back to it. This limits skew: a hot key reaches
its shard once per block, not once per occurrence.

Records are batched into messages: one Spark row holds all records from one sender to one receiver.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    monotonically_increasing_id,
    octet_length,
)

from reelkin.llm.arrays import sizes_to_offsets, find_run_starts, find_runs
from reelkin.operators.skew import get_task_count
from reelkin.settings import IntSetting
from reelkin.sources.scratch import read_materialized, new_scratch_path, scratch_scope

# Target text size per block, in bytes. A block's intermediate arrays are tens of times larger.
BLOCK_BYTES = IntSetting("spark.reelkin.textBlockBytes", 4 << 20)

MESSAGE_SCHEMA = "receiver long, sender long, size int, payload binary"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_BYTES = 64
_MAX_BUCKETS = 100_000
_MIN_COMPRESSION_BYTES = 512
_COUNT_DTYPE = np.dtype([("key", "u4"), ("count", "u2")])


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus materialized in blocks. ``rows`` has the input columns, a unique ``row`` ID and the ``block`` ID."""

    rows: DataFrame
    shards: int

    def send(
        self, func: Callable[[pa.Table], pa.Table], schema: str = MESSAGE_SCHEMA
    ) -> DataFrame:
        """Apply ``func`` to each block's rows, sorted by ``row``."""
        return self.rows.groupBy("block").applyInArrow(
            lambda rows: func(rows.sort_by("row")), schema
        )

    def receive(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block's rows with the responses that have it as ``receiver``, and apply ``func``."""
        groups = self.rows.groupBy("block").cogroup(responses.groupBy("receiver"))
        return groups.applyInArrow(
            lambda rows, block_responses: func(rows.sort_by("row"), block_responses),
            schema,
        )


def write_blocks(docs: DataFrame, scale: int = 1) -> BlockedCorpus:
    """Write ``docs`` to shared scratch storage, in blocks of about ``scale * BLOCK_BYTES`` bytes of ``text``."""
    spark = docs.sparkSession
    block_bytes = scale * BLOCK_BYTES.get(spark)

    @arrow_udf("long")
    def assign_local_block_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        base_offset = 0
        for sizes in batches:
            offsets = base_offset + sizes_to_offsets(sizes.to_numpy())
            base_offset = offsets[-1]
            yield pa.array(offsets[:-1] // block_bytes)

    observation = Observation()
    table_name = f"reelkin_blocks_{uuid.uuid4().hex}"
    (
        docs.withColumn(
            "block", assign_local_block_ids(octet_length("text") + _ROW_BYTES)
        )
        .withColumn(
            "block", expr("shiftleft(bigint(spark_partition_id()), 32) + block")
        )
        .withColumn("row", monotonically_increasing_id())
        .observe(observation, F.sum(octet_length("text")).alias("bytes"))
        .write.bucketBy(min(get_task_count(spark), _MAX_BUCKETS), "block")
        .options(path=new_scratch_path(spark, "blocks"), compression="zstd")
        .option("parquet.compression.codec.zstd.level", 1)
        .saveAsTable(table_name, format="parquet")
    )
    rows = spark.table(table_name)
    # The catalog entry was only needed to give the reader the bucketing metadata. Dropping it keeps the data files.
    spark.sql(f"DROP TABLE {table_name}")
    return BlockedCorpus(
        rows,
        (observation.get["bytes"] or 0) // block_bytes
        + spark.sparkContext.defaultParallelism,
    )


def materialize_and_clean_up(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of ``job`` to shared scratch storage, and delete its intermediate scratch tables.

    Steps exchange data through materialized tables, so each step's shuffle files are released as soon as it ends.
    """
    path = new_scratch_path(spark, "result")
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark):
            result = job()
            result.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    return read_materialized(spark, path, result.schema)


def pack_messages(sender: int, receivers: np.ndarray, records: np.ndarray) -> pa.Table:
    """Serialize records into one message per receiver. Records for the same receiver must be contiguous."""
    starts, sizes = find_runs(receivers)
    data = memoryview(records.view(np.uint8))
    offsets = (sizes_to_offsets(sizes) * records.itemsize).tolist()
    payloads = [
        _compress(data[start:end])
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    return pa.table(
        {
            "receiver": receivers[starts].astype(np.int64),
            "sender": np.full(len(starts), sender, np.int64),
            "size": sizes.astype(np.int32),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def unpack_messages(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize message payloads into one concatenated array of records."""
    sizes = (size * dtype.itemsize for size in messages["size"].to_pylist())
    chunks = (
        (
            payload
            if len(payload) == size
            else pa.decompress(payload, size, "zstd", asbytes=True)
        )
        for payload, size in zip(messages["payload"].to_pylist(), sizes, strict=True)
    )
    return np.frombuffer(b"".join(chunks), dtype)


def get_record_senders(messages: pa.Table) -> np.ndarray:
    """Return the sender of each record produced by :func:`unpack_messages`."""
    return np.repeat(messages["sender"].to_numpy(), messages["size"].to_numpy())


def get_block_id(rows: pa.Table) -> int:
    """Return the ID of the block that these rows belong to."""
    return rows["block"][0].as_py()


def _compress(data: memoryview) -> bytes:
    if len(data) >= _MIN_COMPRESSION_BYTES and len(
        compressed := pa.compress(data, "zstd", asbytes=True)
    ) < len(data):
        return compressed
    return bytes(data)


class BlockHashCounter:
    """Per-block state for counting 64-bit hashes across the corpus.

    Within a shard, hashes are keyed by 32 bits, so collisions may inflate a count. All blocks still get the same
    count for the same hash, and a count of 1 guarantees that the hash is unique.
    """

    def __init__(self, hashes: np.ndarray, n_shards: int):
        self._keys, self._places, self._counts = np.unique(
            hashes % np.uint64(n_shards << 32), return_inverse=True, return_counts=True
        )

    def requests(self, block_id: int) -> pa.Table:
        """Build messages with this block's partial counts, for :func:`aggregate_hash_counts`."""
        records = np.empty(len(self._keys), _COUNT_DTYPE)
        records["key"], records["count"] = self._keys, np.minimum(self._counts, 0xFFFF)
        return pack_messages(block_id, self._keys >> 32, records)

    def totals(self, responses: pa.Table) -> np.ndarray:
        """Return the corpus-wide count of each hash, in input order."""
        return unpack_messages(responses.sort_by("sender"), np.dtype(np.uint32))[
            self._places
        ]


def aggregate_hash_counts(requests: DataFrame) -> DataFrame:
    """Sum partial hash counts across all blocks, and respond to each request with the totals."""

    def sum_shard_counts(messages: pa.Table) -> pa.Table:
        records = unpack_messages(messages, _COUNT_DTYPE)
        order = np.argsort(records["key"])
        starts = find_run_starts(records["key"][order])
        sums = np.add.reduceat(records["count"][order], starts, dtype=np.int64)
        totals = np.empty(len(records), np.uint32)
        totals[order] = np.repeat(
            np.minimum(sums, 0xFFFFFFFF), np.diff(starts, append=len(order))
        )
        return pack_messages(
            messages["receiver"][0].as_py(), get_record_senders(messages), totals
        )

    return apply_per_shard(requests, sum_shard_counts)


def apply_per_shard(
    messages: DataFrame, func: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply ``func`` to each shard's messages."""
    return messages.groupBy("receiver").applyInArrow(func, MESSAGE_SCHEMA)
