"""Test file format round trips, versioned table guarantees and scratch storage."""

import csv
import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from reelkin.operators.lines import parse_pair_lines
from reelkin.operators.relational import conform_schema, sql_over_views
from reelkin.sources import files
from reelkin.sources.scratch import (
    CHECKPOINT_DIR,
    truncate_lineage,
    materialize,
    scratch_scope,
    get_scratch_dir,
)
from reelkin.sources.stored import StoredTable
from tests.compare import assert_rows

RECORD_SCHEMA = "n bigint, left string, right string, at timestamp_ntz"
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '"',
    '""',
    '"a",',
    "\\",
    '\\"',
    "a\\",
    "\n",
    "a\r\nb\rc",
    " é🎬\t",
    "#",
    "null",
    "\\N",
    "left",
]
TEXTS = st.lists(
    st.none() | st.text('",\\\n\r #aé🎬', max_size=8), min_size=40, max_size=60
)


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
@example(texts=EDGE_CASE_STRINGS)
def test_file_formats_round_trip(spark, tmp_path_factory, texts):
    rows = [
        (n, text, texts[-n], datetime(2025, 3, 9, 2, 30, 0, n))
        for n, text in enumerate(texts)
    ]
    df = files.create_small_dataframe(spark, rows, RECORD_SCHEMA)
    path = str(tmp_path_factory.mktemp("files"))
    files.write_csv(df, path)
    assert_rows(files.read_multiline_csv(spark, path, RECORD_SCHEMA), rows)
    files.write_jsonl(df, path)
    assert_rows(files.read_jsonl(spark, path, RECORD_SCHEMA), rows)
    files.write_json_array(df, path, 3)
    assert_rows(files.read_json_array(spark, path, RECORD_SCHEMA), rows)


def test_csv_output_is_readable_by_standard_parser(table, tmp_path):
    files.write_csv(
        table("n int, text string", list(enumerate(EDGE_CASE_STRINGS))).coalesce(1),
        str(tmp_path),
    )
    with next(tmp_path.glob("*.csv")).open(newline="", encoding="utf-8") as file:
        assert [record["text"] for record in csv.DictReader(file)] == [
            text or "" for text in EDGE_CASE_STRINGS
        ]


def test_large_partition_is_split_into_csv_files_within_size_limit(
    spark, configure, tmp_path
):
    configure({"spark.reelkin.csvFileBytes": 200_000})
    text_expr = "repeat('a,\\n', if(id < 8192, 1, 300)) AS text"
    df = spark.range(10_000, numPartitions=1).selectExpr("id", text_expr)
    files.write_csv(df, str(tmp_path))
    assert max(path.stat().st_size for path in tmp_path.glob("*.csv")) <= 200_000
    assert_rows(files.read_multiline_csv(spark, str(tmp_path)), df.collect())


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_overwrite_replaces_existing_rows(spark, tmp_path, file_format):
    for ids in (range(5), range(7, 9), range(0)):
        files.overwrite_table(
            spark.range(ids.start, ids.stop), str(tmp_path), file_format
        )
        assert_rows(spark.read.load(str(tmp_path), file_format, "id bigint"), zip(ids))


@pytest.mark.parametrize(("n_rows", "n_files"), [(0, 2), (2, 5), (50, 1), (50, 4)])
def test_each_exported_file_is_one_json_array(spark, tmp_path, n_rows, n_files):
    files.write_json_array(spark.range(n_rows), str(tmp_path), n_files)
    arrays = [json.loads(path.read_text()) for path in tmp_path.glob("part-*")]
    assert len(arrays) == n_files and sorted(
        record["id"] for array in arrays for record in array
    ) == list(range(n_rows))


def test_text_export_keeps_one_value_per_line(table, tmp_path):
    files.write_text_column(
        table("title string", [('a, "b"',), ("c\nd",), (None,)]), "title", str(tmp_path)
    )
    assert sorted(
        line
        for path in tmp_path.glob("part-*")
        for line in path.read_text().splitlines()
    ) == ['a, "b"', "c d"]


def test_pair_line_must_be_single_valid_json_object(table):
    # The malformed lines are synthetic test data.
    valid = '{"title_i": "a", "title_j": "\\u00e9", "cosine_similarity": 2}'
    malformed = [
        valid * 2,
        f"{valid},{valid}",
        f"{valid}]",
        f"[{valid}]",
        valid.replace('"', "'"),
        valid.replace('"a"', "1"),
        "",
        None,
    ]
    malformed += [
        valid.replace("2", score) for score in ('"2"', "NaN", "true", "null", "[2]")
    ]
    parsed = parse_pair_lines(
        table(
            "line_text string",
            list(zip([f" {valid}\r", valid.replace("2", "2.5e-1"), *malformed])),
        )
    )
    assert_rows(
        parsed.where("good").select("title_i", "title_j", "score"),
        [("a", "é", 2), ("a", "é", 0.25)],
    )


def test_conform_schema_reorders_drops_and_adds_columns(table):
    assert_rows(
        conform_schema(
            table("extra int, b int, a string", [(0, 1, "x")]),
            "a string, b bigint, c string",
        ),
        [("x", 1, None)],
    )


def test_sql_binds_parameters_and_leaves_no_temp_views(spark, table):
    title = 'it\'s "{x}" OR 1 = 1'
    statement = "WITH found AS (SELECT * FROM films WHERE title = :title) SELECT title, '{y}' FROM found -- the end"
    views_before = spark.catalog.listTables()
    result = sql_over_views(
        spark,
        statement,
        {"films": table("title string", [(title,), ("other",)])},
        {"title": title},
    )
    assert_rows(result, [(title, "{y}")])
    assert spark.catalog.listTables() == views_before


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path))
    stored.replace(spark.range(3))
    failing_df = spark.range(10).selectExpr("if(id = 9, raise_error('stop'), id) AS id")
    for write in (stored.replace, stored.add):
        with pytest.raises(Exception, match="stop"):
            write(failing_df)
        assert stored.read().count() == 3
    stored.replace(stored.read().where("id > 0"))
    assert_rows(stored.read(), [(1,), (2,)])


def test_upserts_are_idempotent_across_replays_and_compaction(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("reelkin.sources.stored.MAX_CHANGES", 2)
    stored = StoredTable(spark, str(tmp_path / "table"), "k int, v int", ("k",))
    assert not stored.exists() and stored.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5):
        stored.add(table("k int, v int", [(batch_id % 4, batch_id)]), batch_id)
    stored.add(table("k int, v int", [(9, 9)]), batch_id=5)
    assert_rows(stored.read(), [(0, 4), (1, 5), (2, 2), (3, 3)])


def test_appended_batches_are_compacted_into_few_directories(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("reelkin.sources.stored.MAX_CHANGES", 4)
    stored = StoredTable(spark, str(tmp_path), "n int")
    for batch_id in [*range(50), 3, 49]:
        stored.add(
            table("n int, note string", [(batch_id, "kept")] * 2).coalesce(1), batch_id
        )
    assert_rows(
        StoredTable(spark, str(tmp_path)).read(), [(n, "kept") for n in range(50)] * 2
    )
    assert len({Path(name).parent for name in stored.read().inputFiles()}) <= 6


@pytest.mark.parametrize(
    ("key", "expected"), [((), [(12, 0), (12, 1)]), (("k",), [(12, 1)])]
)
def test_lookup_prunes_partitions(spark, table, tmp_path, key, expected):
    stored = StoredTable(spark, str(tmp_path), "k int, v int", key, "k DIV 10")
    keys = table("k int", [(12,), (99,)])
    assert stored.lookup(keys).isEmpty()
    for version in range(2):
        stored.add(table("k int, v int", [(k, version) for k in range(40)]))
    assert_rows(stored.lookup(keys), expected)
    assert {Path(name).parent.name for name in stored.lookup(keys).inputFiles()} == {
        "part=1"
    }


def test_scratch_scope_removes_its_checkpoints(spark):
    scratch_dir = Path(urlparse(get_scratch_dir(spark)).path)
    before = set(scratch_dir.iterdir())
    with scratch_scope(spark):
        checkpointed = truncate_lineage(spark.range(3))
        assert checkpointed.count() == 3 and set(scratch_dir.iterdir()) - before
    assert set(scratch_dir.iterdir()) <= before


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope(spark):
        scoped_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get(CHECKPOINT_DIR)
        )
    assert not scoped_file.exists() and outer_df.count() == 2


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_scratch_dir(cluster_session)
