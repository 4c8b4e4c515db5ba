"""Change history of each title's recommendations across loads."""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelkin.operators.pair_store import (
    PAIR_KEY,
    symmetrize_pairs,
    normalize_pair_order,
)
from reelkin.operators.ranking import PAGE_SIZE, top_k
from reelkin.operators.skew import fan_out

_INTERVAL_SCHEMA = pa.schema(
    {
        "seed_title": pa.string(),
        "title": pa.string(),
        "entered_at": pa.timestamp("us"),
        "left_at": pa.timestamp("us"),
        "entry_rank": pa.int32(),
        "entry_score": pa.float64(),
    }
)


def build_top_k_history(pairs: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Return one row per contiguous interval a ``title`` is in the top ``k`` of ``seed_title``, by running max score.

    Rows hold the load time ``entered_at``, the ``entry_rank`` and ``entry_score``, and ``left_at`` (null while open).

    Scores never decrease, so the top ``k`` after a load depends only on the previous top ``k`` and that load's own.
    Spark prunes each load before the shuffle. A task then replays a seed's loads in order, holding only its top ``k``.
    """
    loads = (
        normalize_pair_order(pairs)
        .groupBy(*PAIR_KEY, "loaded_at")
        .agg(F.max("score").alias("score"))
    )
    candidates = top_k(
        symmetrize_pairs(loads), ["seed", "loaded_at"], "score DESC, title", k
    )

    def generate_intervals(rows: Iterator[tuple]) -> Iterator[tuple]:
        for seed, seed_rows in groupby(rows, itemgetter(0)):
            top_scores, open_intervals = {}, {}
            for loaded_at, load in groupby(seed_rows, itemgetter(1)):
                scores = top_scores | {
                    title: max(score, top_scores.get(title, score))
                    for _, _, title, score in load
                }
                top_scores = dict(
                    sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:k]
                )
                for title in open_intervals.keys() - top_scores.keys():
                    entered_at, *entry = open_intervals.pop(title)
                    yield seed, title, entered_at, loaded_at, *entry
                for rank, (title, score) in enumerate(top_scores.items(), 1):
                    open_intervals.setdefault(title, (loaded_at, rank, score))
            for title, (entered_at, *entry) in open_intervals.items():
                yield seed, title, entered_at, None, *entry

    def replay_loads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            (batch[0], batch[1].cast(pa.int64()), batch[2], batch[3])
            for batch in batches
        )
        rows = (
            row
            for batch in columns
            for row in zip(*(c.to_numpy(False).tolist() for c in batch), strict=True)
        )
        for intervals in batched(generate_intervals(rows), 10_000):
            yield pa.record_batch(
                list(zip(*intervals, strict=True)), schema=_INTERVAL_SCHEMA
            )

    schema = from_arrow_schema(_INTERVAL_SCHEMA, prefer_timestamp_ntz=True)
    partitioned = fan_out(
        candidates.select("seed", "loaded_at", "title", "score"), "seed"
    )
    return partitioned.sortWithinPartitions("seed", "loaded_at").mapInArrow(
        replay_loads, schema
    )
