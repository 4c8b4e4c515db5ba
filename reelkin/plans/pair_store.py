"""Queries that read, audit and maintain the serving pair table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs.pair_store import (
    compact_pair_table,
    load_pair_files,
    retitle_pair_table,
    upsert_pair_lines,
)
from reelkin.operators import pair_store
from reelkin.operators.history import build_top_k_history
from reelkin.operators.ranking import LIST_LENGTH, PAGE_SIZE, topk_by_score
from reelkin.operators.relational import count_rows
from reelkin.plans import sql_parts as sql
from reelkin.plans.inputs import (
    DEFAULT_SEEDS,
    DEFAULT_TITLE,
    load_film_bags,
    load_stored_pairs,
    create_table_copy,
)
from reelkin.sources.scratch import new_scratch_path
from reelkin.sources.tables import read_table, read_tables

_SEEDS_IN_LIST = f"({sql.quote_literals(DEFAULT_SEEDS)})"
_ORDERED_PAIRS_CTE = """
ordered AS (
  SELECT least(title_i, title_j) AS low, greatest(title_i, title_j) AS high, cosine_similarity AS score, *
  FROM stored_pairs)"""


def pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the pair table."""
    return count_rows(load_stored_pairs(spark, data_dir))


PAIR_COUNT_SQL = "SELECT count(*) AS n_rows FROM stored_pairs"


def pairs_of_seeds(
    spark: SparkSession, data_dir: str, seeds: Sequence[str] = DEFAULT_SEEDS
) -> DataFrame:
    """Return the stored pairs in which either title is a seed."""
    return pair_store.filter_pairs_by_seeds(
        load_stored_pairs(spark, data_dir), seeds
    ).drop("loaded_at")


PAIRS_OF_SEEDS_SQL = f"""
SELECT title_i, title_j, cosine_similarity AS score FROM stored_pairs WHERE title_i IN {_SEEDS_IN_LIST} OR title_j IN {_SEEDS_IN_LIST}
"""


def best_pairs_of_seeds(
    spark: SparkSession, data_dir: str, seeds: Sequence[str] = DEFAULT_SEEDS
) -> DataFrame:
    """Return the 10 highest-scoring stored pairs that contain either of the first two seeds."""
    return pair_store.top_pairs_for_seeds(load_stored_pairs(spark, data_dir), seeds)


BEST_PAIRS_OF_SEEDS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY score DESC, title_i, title_j)::INT AS rank
FROM ({PAIRS_OF_SEEDS_SQL}) QUALIFY rank <= 10
"""


def candidates_of_seeds(
    spark: SparkSession, data_dir: str, seeds: Sequence[str] = DEFAULT_SEEDS
) -> DataFrame:
    """Return the stored pairs that link a seed to a non-seed title, with the seed first."""
    return pair_store.orient_pairs(load_stored_pairs(spark, data_dir), seeds)


CANDIDATES_OF_SEEDS_SQL = f"""
SELECT if(title_i IN {_SEEDS_IN_LIST}, title_i, title_j) AS seed, if(seed = title_i, title_j, title_i) AS title,
       cosine_similarity AS score
FROM stored_pairs WHERE (title_i IN {_SEEDS_IN_LIST}) <> (title_j IN {_SEEDS_IN_LIST})
"""


def partners_of_title(
    spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE
) -> DataFrame:
    """Return the other title and the score for each stored pair that contains ``title``."""
    return pair_store.unpivot_pairs(
        pair_store.filter_pairs_by_seeds(load_stored_pairs(spark, data_dir), [title]),
        title,
    )


PARTNERS_OF_TITLE_SQL = f"""
SELECT title, cosine_similarity AS score FROM stored_pairs, unnest([title_i, title_j]) AS ends(title)
WHERE '{DEFAULT_TITLE}' IN (title_i, title_j) AND title <> '{DEFAULT_TITLE}'
"""


def best_partners_of_title(
    spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top-k neighbors of ``title`` by stored score."""
    return topk_by_score(partners_of_title(spark, data_dir, title), k)


BEST_PARTNERS_OF_TITLE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY score DESC, title)::INT AS rank FROM ({PARTNERS_OF_TITLE_SQL}) QUALIFY rank <= 20
"""


def stored_title_neighbors(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each title's top-k neighbors by stored score."""
    return pair_store.top_pairs_per_title(
        load_stored_pairs(spark, data_dir), k
    ).selectExpr("seed AS seed_title", "rank", "title", "score")


STORED_TITLE_NEIGHBORS_SQL = """
SELECT seed_title, row_number() OVER (PARTITION BY seed_title ORDER BY score DESC, title)::INT AS rank, title, score
FROM (SELECT unnest([title_i, title_j]) AS seed_title, unnest([title_j, title_i]) AS title, cosine_similarity AS score
      FROM stored_pairs WHERE title_i <> title_j)
QUALIFY rank <= 20
"""


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored score quantiles per title, to help choose thresholds for pruning the pair table."""
    return pair_store.compute_score_quantiles(load_stored_pairs(spark, data_dir))


def stored_pairs_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the stored pairs against the current catalog to identify stale scores."""
    return pair_store.rescore_pairs(
        load_stored_pairs(spark, data_dir), load_film_bags(spark, data_dir)
    )


STORED_PAIRS_RESCORE_SQL = f"""
WITH {sql.FILM_SCORES_CTES}, {_ORDERED_PAIRS_CTE}
SELECT low AS title_i, high AS title_j, max(o.score) AS stored_score, max(s.score) AS fresh_score
FROM ordered o LEFT JOIN scores s ON s.title = low AND other_title = high WHERE low <> high GROUP BY low, high
"""


def pair_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each load of the pair table for reversed, duplicate and orphaned pairs."""
    return pair_store.audit_loads(
        load_stored_pairs(spark, data_dir), read_table(spark, data_dir, "films")
    )


_KNOWN_TITLES_EXPR = "coalesce(low IN (SELECT title FROM films) AND high IN (SELECT title FROM films), false)"
PAIR_STORE_AUDIT_SQL = f"""
WITH {_ORDERED_PAIRS_CTE}
SELECT loaded_at, count(*) AS n_rows, count(*) FILTER (title_i = title_j) AS n_self,
       count(*) FILTER (title_i > title_j) AS n_reversed, count(*) FILTER (score = 0) AS n_zero,
       count(*) FILTER (NOT known) AS n_orphaned, count(DISTINCT (low, high)) FILTER (loaded_at = debut) AS n_new_pairs
FROM (SELECT *, {_KNOWN_TITLES_EXPR} AS known, min(loaded_at) OVER (PARTITION BY low, high) AS debut FROM ordered)
GROUP BY loaded_at
"""


def pair_store_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the pair table, keeping the latest row for each pair of catalog titles."""
    return compact_pair_table(
        read_table(spark, data_dir, "films"),
        create_table_copy(spark, data_dir, "stored_pairs"),
    ).rows


PAIR_STORE_COMPACT_SQL = f"""
WITH {_ORDERED_PAIRS_CTE}
SELECT DISTINCT ON (low, high) low AS title_i, high AS title_j, score, loaded_at
FROM ordered WHERE low <> high AND {_KNOWN_TITLES_EXPR} ORDER BY loaded_at DESC, score DESC
"""


def pair_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid score files to a copy of the pair table and return per-file load statistics.

    Each file is either loaded in full or rejected.
    """
    return load_pair_files(
        read_table(spark, data_dir, "pair_lines"),
        create_table_copy(spark, data_dir, "stored_pairs"),
    ).rows


PAIR_FILE_LOAD_SQL = f"""
WITH {sql.PARSED_PAIR_LINES_CTE},
files AS (
  SELECT file_name, count(*) AS n_lines, count(*) FILTER (NOT good) AS n_bad,
         if(n_bad = 0, 'loaded', 'rejected') AS status,
         if(n_bad = 0, n_lines, 0) AS n_appended, if(n_bad = 0, sum(score), 0) AS score_sum
  FROM parsed GROUP BY file_name)
SELECT *, ((SELECT count(*) FROM stored_pairs) + sum(n_appended) OVER ())::BIGINT AS table_rows FROM files
"""


def pair_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new score lines into a copy of the pair table and return the updated table."""
    lines = read_table(spark, data_dir, "pair_lines")
    table_dir = create_table_copy(spark, data_dir, "stored_pairs")
    return upsert_pair_lines(
        lines, table_dir, new_scratch_path(spark, "rejects")
    ).rows.drop("loaded_at")


PAIR_STORE_UPSERT_SQL = f"""
WITH {sql.PARSED_PAIR_LINES_CTE}, {_ORDERED_PAIRS_CTE},
winners AS (
  SELECT DISTINCT ON (low, high) least(title_i, title_j) AS low, greatest(title_i, title_j) AS high, score
  FROM parsed WHERE good ORDER BY written_at DESC, line_id DESC)
SELECT title_i, title_j, score, 'kept' AS origin FROM ordered ANTI JOIN winners USING (low, high)
UNION ALL SELECT *, 'replaced' FROM winners SEMI JOIN ordered USING (low, high)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN ordered USING (low, high)
"""


def pair_store_retitle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the supplier's title changes to a copy of the pair table, so renamed films keep their pairs."""
    films, listings = read_tables(spark, data_dir, "films", "film_listings")
    table_dir = create_table_copy(spark, data_dir, "stored_pairs")
    return retitle_pair_table(
        films, listings, table_dir, new_scratch_path(spark, "rejects")
    ).rows


PAIR_STORE_RETITLE_SQL = f"""
WITH {sql.CURRENT_LISTINGS_CTE},
titled AS (
  SELECT f.title, if(l.id IS NULL, f.title, l.title) AS new FROM films f LEFT JOIN current_listings l USING (id)),
renames AS (
  SELECT title, min(new) AS new FROM titled GROUP BY title
  HAVING count(DISTINCT new) = 1 AND count(new) = count(*) AND min(new) <> title),
replaced AS (
  SELECT p.*, coalesce(i.new, title_i) AS a, coalesce(j.new, title_j) AS b,
         coalesce(i.new, j.new) IS NOT NULL AS renamed
  FROM stored_pairs p LEFT JOIN renames i ON i.title = title_i LEFT JOIN renames j ON j.title = title_j)
SELECT if(renamed, least(a, b), a) AS title_i, if(renamed, greatest(a, b), b) AS title_j, cosine_similarity AS score,
       loaded_at, renamed
FROM replaced
"""


def recommendation_history(
    spark: SparkSession, data_dir: str, k: int = PAGE_SIZE
) -> DataFrame:
    """Return when titles entered and left each title's top-k recommendations, to show the effect of each load."""
    return build_top_k_history(load_stored_pairs(spark, data_dir), k)


RECOMMENDATION_HISTORY_SQL = """
WITH loads AS (
  SELECT loaded_at AS load, row_number() OVER (ORDER BY loaded_at) AS n,
         lead(loaded_at) OVER (ORDER BY loaded_at) AS next
  FROM (SELECT DISTINCT loaded_at FROM stored_pairs)),
directed AS (
  SELECT unnest([title_i, title_j]) AS seed_title, unnest([title_j, title_i]) AS title, cosine_similarity, loaded_at
  FROM stored_pairs WHERE title_i <> title_j),
lists AS (
  SELECT *, row_number() OVER (PARTITION BY seed_title, n ORDER BY score DESC, title)::INT AS rank
  FROM (SELECT seed_title, title, loads.*, max(cosine_similarity) AS score FROM directed JOIN loads ON loaded_at <= load
        GROUP BY ALL)
  QUALIFY rank <= 12)
SELECT seed_title, title, min(load) AS entered_at, arg_max_null(next, n) AS left_at, arg_min(rank, n) AS entry_rank,
       arg_min(score, n) AS entry_score
FROM (SELECT *, n - row_number() OVER (PARTITION BY seed_title, title ORDER BY n) AS stay FROM lists)
GROUP BY seed_title, title, stay
"""
