"""Test batch jobs end to end, mostly through the CLI, including restarts and idempotency."""

import gzip
import json
import random
from datetime import datetime

import pytest

from reelkin import cli
from reelkin.commands import get_named_queries
from reelkin.jobs import pair_store, refresh
from reelkin.plans.inputs import DEFAULT_SEEDS, DEFAULT_TITLE
from reelkin.plans.neighbors import (
    FILMS_LIKE_TITLE_SQL,
    RECOMMENDER_REBUILD_SQL,
    REVISED_FILM_NEIGHBORS_SQL,
)
from reelkin.plans.pair_store import RECOMMENDATION_HISTORY_SQL, recommendation_history
from reelkin.schemas import PAIR_LINES, STORED_PAIR_SCHEMA
from reelkin.sources.files import write_csv, write_jsonl
from reelkin.sources.stored import StoredTable
from reelkin.sources.tables import read_table, read_tables
from tests.awkward import write_part
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.stops import stop_after_writing


@pytest.fixture
def run(spark, tmp_path_factory, capsys):
    """Provide a function that runs a CLI command and returns its result DataFrame and report."""

    def run_cli(*args):
        output_path = tmp_path_factory.mktemp("result") / "rows"
        cli.run_command(
            spark,
            cli.build_parser().parse_args(
                [*map(str, args), "--show", "0", "--save", str(output_path)]
            ),
        )
        return spark.read.parquet(str(output_path)), json.loads(
            capsys.readouterr().out or "{}"
        )

    return run_cli


@pytest.fixture
def stored(spark):
    return lambda path: StoredTable(spark, str(path)).read()


def read_output_lines(output_dir):
    return [
        line
        for path in output_dir.glob("part-*")
        for line in path.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def test_published_scores_are_complete_and_compress_well(spark, run, tmp_path):
    n = 600
    films_df = spark.range(n).selectExpr(
        "id", "md5(string(id)) AS title", "to_json(struct('Drama' AS name)) AS genres"
    )
    write_jsonl(films_df, str(tmp_path / "films"))
    write_csv(
        films_df.selectExpr("id AS movie_id", "title", "'[]' AS cast", "'[]' AS crew"),
        str(tmp_path / "credits"),
    )
    command = (
        "publish-pairs",
        tmp_path / "films",
        tmp_path / "credits",
        tmp_path / "out",
    )
    run(*command)
    compressed_parts = [
        path.read_bytes() for path in tmp_path.glob("out/scores/part-*")
    ]
    assert sum(map(len, compressed_parts)) < 10 * n * (n - 1) / 2
    lines = [
        line
        for part in compressed_parts
        for line in gzip.decompress(part).decode().splitlines()
    ]
    assert len(lines) == len(set(lines)) == n * (n - 1) / 2
    run(*command, "--compression", "none")
    assert sorted(read_output_lines(tmp_path / "out" / "scores")) == sorted(lines)


def test_load_catalog_overwrites_table_unless_input_is_malformed(run, stored, tmp_path):
    input_dir = tmp_path / "inbox"
    serving_dir = tmp_path / "serving"
    input_dir.mkdir()
    for title in ("Old", " New\n"):
        (input_dir / "films.json").write_text(
            json.dumps([{"id": 1, "title": title}, {"id": 2, "title": ""}], indent=2)
        )
        assert run("load-catalog", input_dir, serving_dir)[1] == {"rows": 2}
    # Simulate a truncated JSON file.
    (input_dir / "films.json").write_text('[{"id": 3}, {"id"')
    with pytest.raises(Exception, match="films.json"):
        run("load-catalog", input_dir, serving_dir)
    assert_rows(stored(serving_dir).select("id", "title"), [(1, " New\n"), (2, "")])
    (tmp_path / "nothing").mkdir()
    assert (
        run("load-catalog", tmp_path / "nothing", serving_dir)[1] == {"rows": 0}
        and "vote_count" in stored(serving_dir).columns
    )


def test_each_document_line_is_stored_or_quarantined(
    run, stored, awkward_dir, tmp_path
):
    result_df, _ = run("ingest-documents", awkward_dir, tmp_path)
    assert_rows(
        stored(tmp_path / "documents").select("_id.$oid"),
        collect_sorted_rows(result_df.where("status = 'ok'").select("doc_oid")),
    )
    assert_rows(
        stored(tmp_path / "quarantine").select("line_id"),
        collect_sorted_rows(result_df.where("status <> 'ok'").select("line_id")),
    )


@pytest.mark.parametrize(
    ("command", "source"),
    [("upsert-catalog", "films"), ("upsert-pairs", "stored_pairs")],
)
def test_upsert_is_idempotent(run, stored, awkward_dir, tmp_path, command, source):
    run("start-table", awkward_dir, source, tmp_path / "table")
    first_df, second_df = (
        run(command, awkward_dir, tmp_path / "table", tmp_path / "rejects")[0]
        for _ in range(2)
    )
    assert_rows(
        second_df.drop("action", "origin"),
        collect_sorted_rows(first_df.drop("action", "origin")),
    )
    assert not stored(tmp_path / "rejects").isEmpty()


def test_compaction_is_idempotent(run, awkward_dir, tmp_path):
    run("start-table", awkward_dir, "stored_pairs", tmp_path)
    (first_df, first_report), (second_df, second_report) = (
        run("compact-pairs", awkward_dir, tmp_path) for _ in range(2)
    )
    assert (
        first_report["rows_before"]
        > first_report["rows_after"]
        == second_report["rows_before"]
        == second_report["rows_after"]
    )
    assert_rows(second_df, collect_sorted_rows(first_df))


def test_no_score_file_is_loaded_twice(table, tmp_path):
    valid_line = json.dumps({"title_i": "a", "title_j": "b", "cosine_similarity": 1})
    file_lines = [
        ("one", valid_line),
        ("one", valid_line),
        ("spoiled", valid_line),
        ("spoiled", None),
        ("two", valid_line),
    ]
    lines_df = table(
        PAIR_LINES,
        [
            (n, name, datetime(2025, 3, 3), text)
            for n, (name, text) in enumerate(file_lines)
        ],
    )
    with stop_after_writing(tmp_path.name):
        pair_store.load_pair_files(lines_df.where("file_name <> 'two'"), str(tmp_path))
    assert pair_store.load_pair_files(lines_df, str(tmp_path)).report == {"rows": 3}
    pair_store.compact_pair_table(
        table("title string", [("a",), ("b",)]), str(tmp_path)
    )
    assert pair_store.load_pair_files(lines_df, str(tmp_path)).report == {"rows": 1}


def test_append_pairs_does_not_deduplicate(run, tmp_path):
    (tmp_path / "scores.json").write_text(
        json.dumps({"title_i": "a", "title_j": "b", "cosine_similarity": 1})
    )
    assert [
        run("append-pairs", tmp_path / "scores.json", tmp_path / "table")[1]["rows"]
        for _ in range(2)
    ] == [1, 2]


def test_failed_rebuild_resumes_at_next_stage(run, awkward_dir, tmp_path):
    with stop_after_writing("pairs"):
        run("rebuild", awkward_dir, tmp_path)
    result_df, report = run("rebuild", awkward_dir, tmp_path)
    assert report == {"stages_run": ["recommendations"]}
    assert_matches_sql(result_df, RECOMMENDER_REBUILD_SQL, awkward_dir)


@pytest.mark.parametrize("k", [3, 20])
def test_out_of_order_and_restarted_refreshes_match_full_rebuild(
    spark, awkward_dir, tmp_path, k
):
    films_df, credits_df, listings_df = read_tables(
        spark, awkward_dir, "films", "film_credits", "film_listings"
    )
    refresh.build_neighbor_store(
        films_df, credits_df, listings_df.where("listing_id > 50"), str(tmp_path), k
    )
    with stop_after_writing("lists"):
        refresh.refresh_neighbor_store(
            credits_df, listings_df.where("listing_id < 20"), str(tmp_path), k
        )
    refresh.refresh_neighbor_store(credits_df, listings_df, str(tmp_path), k)
    rerun = refresh.refresh_neighbor_store(credits_df, listings_df, str(tmp_path), k)
    assert rerun.report == {"revised_films": 0, "changed_films": 0}
    assert_matches_sql(
        rerun.rows,
        f"SELECT * FROM ({REVISED_FILM_NEIGHBORS_SQL}) WHERE rank <= {k}",
        awkward_dir,
    )


def test_invalid_requests_are_skipped_with_reason(run, stored, awkward_dir, tmp_path):
    run("answer-baskets", awkward_dir, tmp_path / "baskets", "--k", 2)
    pages_df, _ = run(
        "answer-searches", awkward_dir, tmp_path / "searches", "--page-size", 2
    )
    assert_rows(pages_df.select("slot").distinct(), [(1,), (2,)])
    assert_rows(
        stored(tmp_path / "baskets/skipped").select("reason").distinct(),
        zip(["too_many", "empty"]),
    )
    assert_rows(
        stored(tmp_path / "searches/skipped").select("reason").distinct(),
        zip(["null_pattern", "invalid_pattern", "negative_page"]),
    )


def test_title_index_is_unique_per_catalog_row(spark, run, awkward_dir):
    result_df, _ = run("query", "title_index", awkward_dir)
    assert_rows(
        result_df.drop("movie_index"),
        collect_sorted_rows(
            read_table(spark, awkward_dir, "films").select("id", "title")
        ),
    )
    assert (
        result_df.where("movie_index >= 0").select("movie_index").distinct().count()
        == result_df.count()
    )


def test_ad_hoc_recommend_search_and_sql_commands(run, small_dir):
    assert (
        0
        < run("recommend", small_dir, *DEFAULT_SEEDS, "--k", 5)[0]
        .select("title")
        .distinct()
        .count()
        <= 5
    )
    with pytest.raises(ValueError, match="too_many"):
        run("recommend", small_dir, *"abcd")
    assert_rows(
        run("search", small_dir, "^a bell for o")[0].select("title").distinct(),
        [(DEFAULT_TITLE,)],
    )
    result_df, _ = run(
        "sql",
        small_dir,
        "SELECT DISTINCT title FROM films WHERE title = :t",
        "films",
        "--bind",
        f"t={DEFAULT_SEEDS[1]}",
    )
    assert_rows(result_df, [(DEFAULT_SEEDS[1],)])


@pytest.mark.parametrize(
    "command",
    [
        "export-documents",
        "export-listings",
        "fit-vocabulary",
        "build-neighbors",
        "load-pair-files",
    ],
)
def test_commands_write_output_files(run, small_dir, tmp_path, command):
    assert not run(command, small_dir, tmp_path)[0].isEmpty() and list(
        tmp_path.rglob("part-*")
    )


def test_queries_run_by_name(run, small_dir):
    assert {
        "film_neighbors",
        "title_search",
        "stream_pair_load",
    } <= get_named_queries().keys()
    assert run("query", "pair_count", small_dir)[0].first().n_rows > 0
    with pytest.raises(ValueError, match="choose from"):
        run("query", "no_such_query", small_dir)


def test_queries_accept_bind_parameters(run, small_dir):
    seeds = json.dumps([DEFAULT_SEEDS[1]])
    rows = collect_sorted_rows(
        run("query", "best_pairs_of_seeds", small_dir, "--bind", f"seeds={seeds}")[0]
    )
    assert rows and all(DEFAULT_SEEDS[1] in row for row in rows)


def test_serving_commands_read_latest_committed_tables(run, tmp_path):
    input_dir = tmp_path / "inbox"
    serving_dir = tmp_path / "serving"

    def load_scores(file_id, *scores):
        texts = [
            json.dumps({"title_i": a, "title_j": b, "cosine_similarity": score})
            for a, b, score in scores
        ]
        lines = [
            (10 * file_id + n, f"file{file_id}", datetime(2025, 3, 3), text)
            for n, text in enumerate(texts)
        ]
        write_part(input_dir, "pair_lines", lines, file_id)
        run("load-pair-files", input_dir, serving_dir / "stored_pairs.parquet")

    (tmp_path / "films.json").write_text(
        json.dumps([{"id": n, "title": title} for n, title in enumerate("ABCC")])
    )
    run("load-catalog", tmp_path / "films.json", serving_dir / "films")
    with pytest.raises(Exception, match="stored_pairs"):
        run("recommend", serving_dir, "A")
    (serving_dir / "stored_pairs.parquet" / "0000000001-change").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="finished"):
        run("recommend", serving_dir, "A")
    load_scores(1, ("A", "B", 2), ("B", "C", 9))
    assert_rows(run("recommend", serving_dir, "A")[0].select("rank", "id"), [(1, 1)])
    load_scores(2, ("A", "C", 3))
    assert_rows(
        run("recommend", serving_dir, "A")[0].select("rank", "id"),
        [(1, 2), (2, 3), (3, 1)],
    )
    assert_rows(run("search", serving_dir, "^c")[0].select("id"), [(2,), (3,)])
    assert_rows(
        run("top-pairs", serving_dir, "A", "Z", "B")[0],
        [("A", "C", 3, 1), ("A", "B", 2, 2)],
    )
    for titles, ids, status, missing in [
        ("CA", [0, 2, 3], "ok", None),
        ("ZAY", [], "unknown_title", "Z,Y"),
        ("AAAA", [], "too_many", None),
        ("", [], "empty", None),
    ]:
        cards_df, report = run("stage", serving_dir, *titles)
        assert report == {"status": status, "missing": missing}
        assert_rows(cards_df.select("id"), zip(ids))


def test_load_serving_is_idempotent(run, awkward_dir, tmp_path):
    first_report, second_report = (
        run("load-serving", awkward_dir, tmp_path)[1] for _ in range(2)
    )
    assert first_report == second_report and first_report["rejected_files"] > 0


@pytest.mark.parametrize("stopped_after", ["renames", "pairs"])
def test_restart_applies_renames_exactly_once(
    spark, table, stored, tmp_path, stopped_after
):
    revisions = [
        ("A", "B"),
        ("B", "A"),
        ("C", "X"),
        ("C", "Y"),
        ("D", None),
        (None, "E"),
        ("F", ""),
        ("G", "G"),
    ]
    films_df = table(
        "id bigint, title string", [(n, old) for n, (old, _) in enumerate(revisions)]
    )
    listings_df = table(
        "id bigint, title string", [(n, new) for n, (_, new) in enumerate(revisions)]
    )
    listings_df = listings_df.selectExpr(
        "*", "id AS listing_id", "timestamp_ntz'2025-03-03' AS revised_at"
    )
    pairs = [
        ("A", "C", 1),
        ("A", "C", 1),
        ("C", "B", 2),
        ("D", "C", 3),
        ("D", "F", 4),
        ("A", "B", 5),
    ]
    paths = str(tmp_path / "pairs"), str(tmp_path / "rejects")
    StoredTable(spark, paths[0]).replace(
        table(STORED_PAIR_SCHEMA, [(*pair, datetime(2025, 1, 1)) for pair in pairs])
    )
    with stop_after_writing(stopped_after):
        pair_store.retitle_pair_table(films_df, listings_df, *paths)
    renamed_pairs = [
        ("B", "C", 1),
        ("B", "C", 1),
        ("A", "C", 2),
        ("", "D", 4),
        ("A", "B", 5),
    ]
    assert_rows(
        pair_store.retitle_pair_table(films_df, listings_df, *paths).rows.drop(
            "loaded_at"
        ),
        [*((*pair, True) for pair in renamed_pairs), ("D", "C", 3, False)],
    )
    assert_rows(
        stored(paths[1]).select("id", "obstacle"),
        [
            (2, "films_disagree"),
            (3, "films_disagree"),
            (4, "no_new_title"),
            (5, "no_old_title"),
        ],
    )


def test_history_tracks_titles_reentering_recommendations_across_loads(spark, tmp_path):
    rng = random.Random(0)
    hours = [rng.randrange(24) for _ in range(1500)]
    rows = [
        (
            rng.choice("012"),
            str(rng.randrange(40)),
            rng.randint(0, h),
            datetime(2025, 3, 9, h),
        )
        for h in hours
    ]
    write_part(tmp_path, "stored_pairs", rows)
    history_df = recommendation_history(spark, str(tmp_path))
    assert_matches_sql(history_df, RECOMMENDATION_HISTORY_SQL, str(tmp_path))
    assert (
        not history_df.groupBy("seed_title", "title")
        .count()
        .where("count > 1")
        .isEmpty()
    )
