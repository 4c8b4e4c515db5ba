"""Helpers for generating synthetic text and for writing, reading and querying corpus tables."""

import random
import re
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

CONFLICTING_COLUMNS = [
    f"'extra' AS {name}"
    for name in "identity row block node count size keep perplexity spans ids steps shard item part turns".split()
]
SYLLABLES = "ta re mo li sen dor ka ven the ing or al".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random words of one to three syllables each."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    """Return the five-word shingles of a text (reference implementation)."""
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def write_corpus(
    data_dir: Path, create_df: Callable, docs_df: DataFrame, items: list[tuple]
) -> None:
    """Write documents, benchmark items and labels that mark document IDs 0 to 9 as trusted."""
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    create_df("item_id long, text string", items).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    labels_df = create_df(
        "doc_id long, quality int, toxic int", [(n, 1, 0) for n in range(10)]
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))


def read_corpus_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus table without Spark."""
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values(), strict=True))


def run_duckdb_query(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the documents and benchmark tables and return its rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(query).fetchall()
