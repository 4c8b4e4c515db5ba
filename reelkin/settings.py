"""Tuning thresholds read from the Spark configuration. They affect execution plans but never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer configuration setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum number of rows per key in a single task before the key is split.
ROWS_PER_TASK = IntSetting("spark.reelkin.rowsPerTask", 500_000)

# Approximate maximum bytes that one task sorts or aggregates. Larger stages get more tasks.
TASK_BYTES = IntSetting("spark.reelkin.taskBytes", 128 << 20)

# Broadcast threshold, compared against a table's measured in-memory size.
BROADCAST_BYTES = IntSetting("spark.reelkin.broadcastBytes", 16 << 20)

# Approximate maximum bytes of row data per CSV file. The files are not splittable, so one task reads each in full.
CSV_FILE_BYTES = IntSetting("spark.reelkin.csvFileBytes", 16 << 20)

# Maximum number of items sharing a token that can be scored directly as a single block.
BLOCK_SIZE = IntSetting("spark.reelkin.blockSize", 4096)

# Maximum number of common tokens to inline in a filter; larger sets are joined as a table.
INLINE_TOKENS = IntSetting("spark.reelkin.inlineTokens", 1000)

# Maximum number of items sharing a title to compare individually; larger groups use the neighbor search.
RARE_TOKEN_THRESHOLD = IntSetting("spark.reelkin.fewBearers", 32)
