"""Test that each stream's final output matches its reference SQL, regardless of how the input arrives."""

import os
import random

import pytest

from reelkin import commands
from reelkin.plans import streams
from reelkin.plans.baskets import BASKET_RECOMMEND_SQL
from tests import awkward
from tests.compare import assert_matches_sql
from tests.stops import stop_after_writing

CASES = {
    "pairs": (streams.stream_pair_load, streams.GOOD_PAIR_LINES_SQL),
    "partners": (streams.stream_title_neighbors, streams.BEST_PARTNERS_SQL),
    "listings": (streams.stream_catalog_upsert, streams.CURRENT_LISTINGS_SQL),
    "tokens": (streams.stream_token_counts, streams.TOKEN_COUNTS_SQL),
    "answers": (streams.stream_basket_recommend, BASKET_RECOMMEND_SQL),
    "statuses": (streams.stream_basket_status, streams.HOURLY_STATUS_COUNTS_SQL),
    "trending": (streams.stream_trending_seeds, streams.TRENDING_SEEDS_SQL),
    "conversions": (streams.stream_search_to_stage, streams.SEARCH_TO_STAGE_SQL),
}

pytestmark = pytest.mark.parametrize("name", commands.STREAMS)


def test_single_run_on_sample_tables_matches_sql(spark, medium_dir, name):
    query, expected_sql = CASES[name]
    assert_matches_sql(query(spark, medium_dir), expected_sql, medium_dir)


def test_out_of_order_batches_match_sql_after_crash_before_commit(
    spark, configure, tmp_path, name
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    _, streaming_tables, static_tables = commands.STREAMS[name]
    tables = awkward.generate_tables(seed=1)
    input_dir = tmp_path / "inbox"
    for table in streaming_tables:
        random.Random(0).shuffle(tables[table])
    for table in static_tables:
        awkward.write_part(input_dir, table, tables[table])

    def write_input_batch(part, row_slice):
        for table in streaming_tables:
            awkward.write_part(input_dir, table, tables[table][row_slice], part)

    def run_stream():
        commands.stream(
            spark, name, str(input_dir), str(tmp_path / "output"), files_per_batch=1
        )

    write_input_batch(0, slice(0, None, 3))
    run_stream()
    write_input_batch(1, slice(1, None, 3))
    with stop_after_writing():
        run_stream()
    write_input_batch(2, slice(0))
    write_input_batch(3, slice(2, None, 3))
    for late_file in input_dir.glob("*/part-3.parquet"):
        os.utime(late_file, (0, late_file.stat().st_mtime - 30 * 24 * 3600))
    run_stream()
    query, expected_sql = CASES[name]
    assert_matches_sql(
        query(spark, str(input_dir), str(tmp_path / "output")),
        expected_sql,
        str(input_dir),
    )
