"""Versioned Parquet tables with atomic commits, so an interrupted job never exposes a partial write."""

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct

from reelkin.sources.files import Schema, create_small_dataframe
from reelkin.sources.filesystem import exists, list_names
from reelkin.sources.scratch import read_materialized

# Number of versions at one compaction level that are merged into a single version at the next level.
MAX_CHANGES = 16

VERSION_GLOB = "[0-9]" * 10 + "-{*full,change,batch*,fold*}"


def hash_partition_expr(column: str, num_partitions: int = 8) -> str:
    """Return a hash partitioning expression to use as ``part`` when a table's key has no natural ranges."""
    return f"pmod(xxhash64({column}), {num_partitions})"


class _Version(NamedTuple):
    """A version directory covering writes ``first`` through ``number``, at compaction level ``level``."""

    name: str
    number: int
    first: int
    level: int

    @classmethod
    def parse(cls, name: str) -> "_Version":
        number, kind = name.split("-", 1)
        if compaction_match := re.fullmatch(r"fold(\d+)-from-(\d+)", kind):
            return cls(
                name, int(number), int(compaction_match[2]), int(compaction_match[1])
            )
        return (
            cls(name, int(number), 0, -1)
            if kind.endswith("full")
            else cls(name, int(number), int(number), 0)
        )


@dataclass(frozen=True)
class StoredTable:
    """A table stored as numbered Parquet directories: the latest full snapshot plus subsequent deltas.

    Each write goes to a new directory and is committed by Spark's ``_SUCCESS`` marker, so readers see either the old
    or the new version, and a job can read the table it replaces. Nothing is overwritten or deleted. Concurrent writers
    are not supported. Deltas are compacted in tiers, so read and write amplification grow only logarithmically with
    the number of writes.

    If ``key`` is set, added rows are upserted by that key. If ``schema`` is set, a table that was never written reads
    as empty. ``part`` is an integer SQL expression, such as a day number or a hash of the key, used to partition each
    version; all writers of a table must use the same expression.
    """

    spark: SparkSession
    path: str
    schema: Schema | None = None
    key: tuple[str, ...] = ()
    part: str | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._current())

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later writes do not affect the returned DataFrame."""
        versions = self._current()
        if not versions and self.schema is None:
            raise FileNotFoundError(f"No table at {self.path}")
        if not self.key or len(versions) <= 1:
            return self._scan(self._folders(versions))
        base = self._scan(self._folders(versions[:1]))
        deltas = self._scan(self._folders(versions[1:]))
        return self._newest(deltas).unionByName(
            base.join(deltas, list(self.key), "left_anti")
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys`` on all of its columns, reading only the relevant partitions."""
        paths = self._folders(self._current())
        if self.part and paths:
            partitions = {
                f"part={row[0]}"
                for row in keys.selectExpr(self.part).distinct().collect()
            }
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in list_names(self.spark, path)
                if name in partitions
            ]
        df = self._scan(paths)
        if self.key and paths:
            return self._newest(df, keys)
        return df.join(keys.distinct(), keys.columns, "left_semi").select(*df.columns)

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Replace the table with ``df`` and return the stored rows. A ``tag`` is committed atomically with them."""
        version_dir = self._write(df, f"{tag}-full" if tag else "full")
        return (
            self._scan([version_dir])
            if self.part
            else read_materialized(self.spark, version_dir, df.schema)
        )

    def tags(self) -> list[str]:
        """Return the tags of all committed full snapshots, oldest first."""
        matches = (
            re.fullmatch(r"\d+-(.+)-full", version.name) for version in self._versions()
        )
        return [match[1] for match in matches if match and self._finished(match[0])]

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df``, or upsert it if the table has a key, in which case its rows must be unique by that key.

        An already committed ``batch_id`` is skipped, which makes replaying a micro-batch idempotent.
        """
        kind = "change" if batch_id is None else f"batch{batch_id}"
        attempts = (
            version.name
            for version in self._versions()
            if version.name.endswith(f"-{kind}")
        )
        if batch_id is None or not any(map(self._finished, attempts)):
            self._fold()
            self._write(df, kind)

    def _fold(self) -> None:
        # Compacting without a declared schema preserves columns that only other readers use.
        raw_table = StoredTable(
            self.spark, self.path, self.schema if self.part else None
        )
        while (
            len(latest := self._current()[-MAX_CHANGES:]) == MAX_CHANGES
            and len({v.level for v in latest}) == 1
        ):
            df = raw_table._scan(self._folders(latest))
            self._write(
                self._newest(df) if self.key else df,
                f"fold{latest[0].level + 1}-from-{latest[0].first}",
            )

    def _newest(self, df: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Deduplicate by key, keeping the row from the latest version. ``keys`` filters rows before the shuffle."""
        rows = df.select(
            *self.key, struct(*df.columns).alias("_row"), "_metadata.file_path"
        )
        if keys is not None:
            rows = rows.join(keys.distinct(), keys.columns, "left_semi")
        return (
            rows.groupBy(*self.key)
            .agg(max_by("_row", "file_path").alias("_row"))
            .select("_row.*")
        )

    def _versions(self) -> list[_Version]:
        return [
            _Version.parse(name)
            for name in list_names(self.spark, self.path)
            if re.match(r"\d+-", name)
        ]

    def _finished(self, name: str) -> bool:
        return exists(self.spark, f"{self.path}/{name}/_SUCCESS")

    def _current(self) -> list[_Version]:
        active_versions: list[_Version] = []
        for version in reversed(self._versions()):
            if (
                not active_versions or version.number < active_versions[-1].first
            ) and self._finished(version.name):
                active_versions.append(version)
        return active_versions[::-1]

    def _folders(self, versions: list[_Version]) -> list[str]:
        return [f"{self.path}/{version.name}" for version in versions]

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        reader = (
            self.spark.read.schema(self.schema)
            if self.schema
            else self.spark.read.option("mergeSchema", True)
        )
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _write(self, df: DataFrame, kind: str) -> str:
        version_dir = f"{self.path}/{max((version.number for version in self._versions()), default=0) + 1:010d}-{kind}"
        writer = df.write
        if self.part:
            writer = (
                df.withColumn("part", expr(self.part))
                .hint("rebalance", "part")
                .write.partitionBy("part")
            )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(version_dir)
        return version_dir
