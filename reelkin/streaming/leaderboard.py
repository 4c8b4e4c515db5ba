"""Persistent top-k title rankings for non-decreasing values, such as maximum scores and running counts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelkin.operators.ranking import top_k
from reelkin.sources.stored import StoredTable, hash_partition_expr


@dataclass(frozen=True)
class Leaderboard:
    """A table with one row per ``board``, holding its top ``k`` titles by ``value``.

    An evicted title can only re-enter with a higher value, which a later batch would supply. The top-k entries are
    therefore the only state needed, and each batch reads and rewrites only the affected boards.
    """

    spark: SparkSession
    path: str
    board_type: str
    value_type: str
    k: int

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch with columns ``board``, ``title`` and ``value`` into the rankings."""
        existing = (
            self._table.lookup(batch.select("board"))
            .selectExpr("board", "inline(entries)")
            .drop("rank")
        )
        max_values = (
            existing.unionByName(batch)
            .groupBy("board", "title")
            .agg(F.max("value").alias("value"))
        )
        top_by_board = top_k(
            max_values, ["board"], "value DESC, title", self.k
        ).groupBy("board")
        self._table.add(
            top_by_board.agg(
                expr("collect_list(struct(rank, title, value)) AS entries")
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per entry, with columns ``board``, ``rank``, ``title`` and ``value``."""
        return self._table.read().selectExpr("board", "inline(entries)")

    @property
    def _table(self) -> StoredTable:
        schema = f"board {self.board_type}, entries array<struct<rank:int, title:string, value:{self.value_type}>>"
        return StoredTable(
            self.spark, self.path, schema, ("board",), hash_partition_expr("board")
        )
