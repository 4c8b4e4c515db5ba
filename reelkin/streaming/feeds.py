"""Streaming jobs for supplier feeds: score files, listings and documents. Each job returns its output table's rows."""

from pyspark.sql import DataFrame

from reelkin.operators.bags import tokens_from_arrays
from reelkin.operators.catalog import current_listings
from reelkin.operators.lines import parse_pair_lines
from reelkin.operators.pair_store import PAIR_KEY, symmetrize_pairs
from reelkin.operators.ranking import PAGE_SIZE
from reelkin.operators.vocabulary import token_counts
from reelkin.schemas import FILM_LISTINGS, PAIR_LINES
from reelkin.sources.stored import StoredTable, hash_partition_expr
from reelkin.streaming.leaderboard import Leaderboard
from reelkin.streaming.runner import run_stream

_LOADED_PAIR_SCHEMA = (
    "line_id bigint, file_name string, title_i string, title_j string, score double"
)
_TOKEN_COUNT_SCHEMA = "token string, term_count bigint, doc_count bigint"


def load_pairs(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Append valid score lines to ``pairs`` and invalid ones to ``quarantine``, exactly once."""
    pairs = StoredTable(lines.sparkSession, f"{output_dir}/pairs", _LOADED_PAIR_SCHEMA)
    quarantine = StoredTable(lines.sparkSession, f"{output_dir}/quarantine", PAIR_LINES)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        pairs.add(
            batch.where("good").select("line_id", "file_name", *PAIR_KEY, "score"),
            batch_id,
        )
        quarantine.add(batch.where("NOT good").select(*lines.columns), batch_id)

    run_stream(parse_pair_lines(lines), write_batch, output_dir, interval)
    return pairs.read()


def track_partners(
    lines: DataFrame, output_dir: str, k: int = PAGE_SIZE, interval: str | None = None
) -> DataFrame:
    """Maintain each title's top ``k`` neighbors in ``partners``, ranked by the highest score seen for the pair."""
    leaderboard = Leaderboard(
        lines.sparkSession, f"{output_dir}/partners", "string", "double", k
    )
    scores = symmetrize_pairs(
        parse_pair_lines(lines).where("good").select(*PAIR_KEY, "score")
    )
    run_stream(
        scores.toDF("board", "title", "value"), leaderboard.update, output_dir, interval
    )
    return leaderboard.read().toDF("seed_title", "rank", "title", "best_score")


def track_listings(
    listings: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Upsert each film's latest listing into ``listings``, in any arrival order. Null IDs go to ``without_id``."""
    table = StoredTable(
        listings.sparkSession,
        f"{output_dir}/listings",
        FILM_LISTINGS,
        ("id",),
        hash_partition_expr("id"),
    )
    quarantine = StoredTable(
        listings.sparkSession, f"{output_dir}/without_id", FILM_LISTINGS
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        existing = table.lookup(batch.select("id")).selectExpr(
            "id", "struct(revised_at, listing_id) AS stored"
        )
        joined = current_listings(batch).join(existing, "id", "left")
        table.add(
            joined.where(
                "stored IS NULL OR struct(revised_at, listing_id) > stored"
            ).drop("stored"),
            batch_id,
        )
        quarantine.add(batch.where("id IS NULL"), batch_id)

    run_stream(listings, write_batch, output_dir, interval)
    return table.read()


def count_tokens(
    docs: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain term and document counts per token in ``token_counts``. Each batch upserts only the changed counts."""
    table = StoredTable(
        docs.sparkSession, f"{output_dir}/token_counts", _TOKEN_COUNT_SCHEMA, ("token",)
    )
    run_stream(
        token_counts(tokens_from_arrays(docs)),
        table.add,
        output_dir,
        interval,
        "update",
    )
    return table.read()
