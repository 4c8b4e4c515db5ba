"""Jobs that load, upsert, retitle and compact the stored pair table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit

from reelkin.jobs.outcome import Outcome
from reelkin.operators.lines import parse_pair_lines
from reelkin.operators.pair_store import (
    PAIR_KEY,
    compact_pairs,
    from_storage_schema,
    normalize_pair_order,
    to_storage_schema,
    upsert_pairs,
)
from reelkin.operators.relational import dedup_by_key, filter_in_list
from reelkin.operators.retitling import rename_titles, find_title_changes
from reelkin.schemas import PAIR_SCHEMA, STORED_PAIR_SCHEMA
from reelkin.sources.files import read_jsonl
from reelkin.sources.scratch import materialize
from reelkin.sources.stored import StoredTable


def get_pair_table(spark: SparkSession, table_dir: str) -> StoredTable:
    """Return the versioned pair table at ``table_dir``."""
    return StoredTable(spark, table_dir, STORED_PAIR_SCHEMA)


def load_append(spark: SparkSession, scores_dir: str, table_dir: str) -> Outcome:
    """Append a directory of JSON Lines scores as is and report the table's row count. Rerunning duplicates the rows."""
    table = get_pair_table(spark, table_dir)
    now_utc = expr("convert_timezone('UTC', localtimestamp())")
    table.add(
        read_jsonl(spark, scores_dir, PAIR_SCHEMA).withColumn("loaded_at", now_utc)
    )
    stored_pairs = table.read()
    return Outcome(stored_pairs, {"rows": stored_pairs.count()})


def load_pair_files(lines: DataFrame, table_dir: str) -> Outcome:
    """Idempotently append score files whose lines are all valid, and return one row of statistics per file.

    All new files are appended in a single write, and each row records its source file. An interrupted run therefore
    leaves no file partially loaded, and a restart can identify loaded files from the table itself.
    """
    spark = lines.sparkSession
    table = get_pair_table(spark, table_dir)
    parsed_lines = materialize(parse_pair_lines(lines).drop("line_text"))
    file_stats = materialize(
        parsed_lines.groupBy("file_name").agg(
            expr("count(*) AS n_lines"),
            expr("count_if(NOT good) AS n_bad"),
            expr("if(every(good), 'loaded', 'rejected') AS status"),
            expr("if(every(good), count(*), 0) AS n_appended"),
            expr("if(every(good), sum(score), 0D) AS score_sum"),
        )
    )
    pending_files = file_stats.where("n_bad = 0").join(
        _read_loaded_files(spark, table_dir), "file_name", "left_anti"
    )
    new_rows = filter_in_list(
        parsed_lines, "file_name", pending_files.select("file_name")
    )
    table.add(
        to_storage_schema(
            new_rows.selectExpr(
                *PAIR_KEY, "score", "written_at AS loaded_at", "file_name"
            )
        )
    )
    n_table_rows = table.read().count()
    return Outcome(
        file_stats.selectExpr("*", f"{n_table_rows}L AS table_rows"),
        {"rows": n_table_rows},
    )


def upsert_pair_lines(lines: DataFrame, table_dir: str, rejects_dir: str) -> Outcome:
    """Upsert each pair's latest valid line, replacing all its stored rows. Write invalid lines to ``rejects_dir``."""
    spark = lines.sparkSession
    parsed_lines = materialize(
        parse_pair_lines(lines).withColumn(
            "line_text", expr("if(good, NULL, line_text)")
        )
    )
    StoredTable(spark, rejects_dir).replace(
        parsed_lines.where("NOT good").select(*lines.columns)
    )
    latest_pairs = dedup_by_key(
        normalize_pair_order(parsed_lines.where("good")),
        PAIR_KEY,
        "written_at DESC, line_id DESC",
    )
    updates = latest_pairs.selectExpr(*PAIR_KEY, "score", "written_at AS loaded_at")
    return Outcome(
        _overwrite_pair_table(
            table_dir,
            upsert_pairs(
                from_storage_schema(get_pair_table(spark, table_dir).read()), updates
            ),
        )
    )


def compact_pair_table(films: DataFrame, table_dir: str) -> Outcome:
    """Keep one current row per pair of catalog titles, and report the row counts before and after compaction."""
    original_pairs = from_storage_schema(
        get_pair_table(films.sparkSession, table_dir).read()
    )
    compacted_pairs = _overwrite_pair_table(
        table_dir, compact_pairs(original_pairs, films)
    )
    return Outcome(
        compacted_pairs,
        {"rows_before": original_pairs.count(), "rows_after": compacted_pairs.count()},
    )


def retitle_pair_table(
    films: DataFrame, listings: DataFrame, table_dir: str, rejects_dir: str
) -> Outcome:
    """Update stored pairs with the current listing titles. Write changes that cannot be applied to ``rejects_dir``.

    Renames are logged in a ledger under a tag and count as applied once the overwrite with that tag commits. After a
    failure at any point, the next run applies only the pending renames, so a title swap is never reverted.
    """
    spark = films.sparkSession
    table = get_pair_table(spark, table_dir)
    if not table.exists():
        raise FileNotFoundError(f"No table at {table_dir}")
    changes = materialize(find_title_changes(films, listings))
    rejected_changes = StoredTable(spark, rejects_dir).replace(
        changes.where("obstacle IS NOT NULL")
    )
    ledger = StoredTable(
        spark,
        f"{table_dir}/renames",
        "id bigint, title string, new_title string, tag string",
    )
    tag_position = array_position(
        lit(table.tags()).cast("array<string>"), col("tag")
    ).alias("age")
    applied_changes = dedup_by_key(
        ledger.read().select("*", tag_position).where("age > 0"), ["id"], "age DESC"
    )
    valid_changes = changes.where("obstacle IS NULL").drop("obstacle")
    pending_changes = materialize(
        valid_changes.join(applied_changes, valid_changes.columns, "left_anti")
    )
    n_titles = pending_changes.select("title").distinct().count()
    if n_titles:
        tag = uuid.uuid4().hex
        ledger.add(pending_changes.withColumn("tag", lit(tag)))
        _overwrite_pair_table(
            table_dir,
            rename_titles(from_storage_schema(table.read()), pending_changes),
            tag,
        )
    stored_pairs = (
        StoredTable(spark, table_dir, f"{STORED_PAIR_SCHEMA}, renamed boolean")
        .read()
        .fillna(False, ["renamed"])
    )
    return Outcome(
        from_storage_schema(stored_pairs),
        {"renamed_titles": n_titles, "set_aside": rejected_changes.count()},
    )


def _get_file_ledger(spark: SparkSession, table_dir: str) -> StoredTable:
    return StoredTable(spark, f"{table_dir}/loaded_files", "file_name string")


def _read_loaded_files(spark: SparkSession, table_dir: str) -> DataFrame:
    source_files = (
        StoredTable(spark, table_dir, "file_name string")
        .read()
        .where("file_name IS NOT NULL")
    )
    return source_files.union(_get_file_ledger(spark, table_dir).read()).distinct()


def _overwrite_pair_table(
    table_dir: str, pairs: DataFrame, tag: str | None = None
) -> DataFrame:
    """Overwrite the table. Rewritten rows lose their source file name, so save those names to a ledger first."""
    spark = pairs.sparkSession
    _get_file_ledger(spark, table_dir).replace(_read_loaded_files(spark, table_dir))
    return from_storage_schema(
        get_pair_table(spark, table_dir).replace(to_storage_schema(pairs), tag)
    )
