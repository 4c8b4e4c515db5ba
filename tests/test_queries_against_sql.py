"""Compare every batch query expressible in SQL with its DuckDB reference.

Each query runs on the sample tables, and on edge-case tables with the stress configuration.
"""

import pytest

from reelkin.plans import (
    baskets,
    catalog,
    exports,
    graph,
    neighbors,
    pair_store,
    search,
    tokens,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    baskets.basket_best_candidates: baskets.BASKET_BEST_CANDIDATES_SQL,
    baskets.basket_cards_by_best_score: baskets.BASKET_CARDS_BY_BEST_SCORE_SQL,
    baskets.basket_recommend: baskets.BASKET_RECOMMEND_SQL,
    baskets.basket_size_checks: baskets.BASKET_SIZE_CHECKS_SQL,
    baskets.basket_stage_cards: baskets.BASKET_STAGE_CARDS_SQL,
    baskets.basket_title_scores: baskets.BASKET_TITLE_SCORES_SQL,
    baskets.basket_validate: baskets.BASKET_VALIDATE_SQL,
    baskets.load_and_serve: baskets.LOADED_RECOMMENDATIONS_SQL,
    baskets.missing_entries: baskets.MISSING_ENTRIES_SQL,
    baskets.missing_title_lists: baskets.MISSING_TITLE_LISTS_SQL,
    baskets.recommendation_exposure: baskets.RECOMMENDATION_EXPOSURE_SQL,
    baskets.recommendation_hit_rate: baskets.RECOMMENDATION_HIT_RATE_SQL,
    baskets.seed_top_pairs: baskets.SEED_TOP_PAIRS_SQL,
    baskets.titles_picked_together: baskets.TITLES_PICKED_TOGETHER_SQL,
    baskets.visit_funnel: baskets.VISIT_FUNNEL_SQL,
    catalog.cards_for_titles: catalog.CARDS_FOR_TITLES_SQL,
    catalog.cards_in_request_order: catalog.CARDS_IN_REQUEST_ORDER_SQL,
    catalog.catalog_credits_reconcile: catalog.CATALOG_CREDITS_RECONCILE_SQL,
    catalog.catalog_title_join: catalog.CATALOG_TITLE_JOIN_SQL,
    catalog.catalog_upsert: catalog.CATALOG_UPSERT_SQL,
    catalog.conformed_documents: catalog.CONFORMED_DOCUMENTS_SQL,
    catalog.credited_titles: catalog.CREDITED_TITLES_SQL,
    catalog.credits_duplicates: catalog.CREDITS_DUPLICATES_SQL,
    catalog.director_actor_teams: catalog.DIRECTOR_ACTOR_TEAMS_SQL,
    catalog.doc_lines_ingest: catalog.DOC_LINES_INGEST_SQL,
    catalog.docs_dedup_by_title: catalog.DOCS_DEDUP_BY_TITLE_SQL,
    catalog.duplicate_profile: catalog.DUPLICATE_PROFILE_SQL,
    catalog.films_credits_sql: catalog.ATTACHED_CREDITS_SQL,
    catalog.films_with_credits: catalog.FILMS_WITH_CREDITS_SQL,
    catalog.genre_decade_coverage: catalog.GENRE_DECADE_COVERAGE_SQL,
    catalog.last_listing_per_title: catalog.LAST_LISTING_PER_TITLE_SQL,
    catalog.listings_with_posters: catalog.LISTINGS_WITH_POSTERS_SQL,
    catalog.loose_title_merge: catalog.LOOSE_TITLE_MERGE_SQL,
    catalog.requested_cards: catalog.REQUESTED_CARDS_SQL,
    catalog.title_match_audit: catalog.TITLE_MATCH_AUDIT_SQL,
    exports.catalog_export: exports.ALL_FILMS_SQL,
    exports.doc_collection_export: exports.ALL_DOCUMENTS_SQL,
    exports.listings_csv_export: exports.ALL_LISTINGS_SQL,
    exports.pairs_jsonl_export: exports.ALL_PAIRS_SQL,
    exports.titles_text_export: exports.TITLE_LINES_SQL,
    graph.similarity_components: graph.SIMILARITY_COMPONENTS_SQL,
    graph.title_hop_distances: graph.TITLE_HOP_DISTANCES_SQL,
    neighbors.approx_pair_table_size: neighbors.PAIR_TABLE_SIZE_SQL,
    neighbors.basket_profile_recommend: neighbors.BASKET_PROFILE_RECOMMEND_SQL,
    neighbors.cosine_neighbors: neighbors.COSINE_NEIGHBORS_SQL,
    neighbors.doc_neighbors: neighbors.DOC_NEIGHBORS_SQL,
    neighbors.film_neighbors: neighbors.FILM_NEIGHBORS_SQL,
    neighbors.film_score_histogram: neighbors.FILM_SCORE_HISTOGRAM_SQL,
    neighbors.film_score_totals: neighbors.FILM_SCORE_TOTALS_SQL,
    neighbors.films_like_title: neighbors.FILMS_LIKE_TITLE_SQL,
    neighbors.neighbor_explanations: neighbors.NEIGHBOR_EXPLANATIONS_SQL,
    neighbors.neighbors_incremental_refresh: neighbors.REVISED_FILM_NEIGHBORS_SQL,
    neighbors.new_film_neighbors: neighbors.NEW_FILM_NEIGHBORS_SQL,
    neighbors.overlap_pairs: neighbors.OVERLAP_PAIRS_SQL,
    neighbors.pair_rows_per_title: neighbors.PAIR_ROWS_PER_TITLE_SQL,
    neighbors.rarity_weighted_neighbors: neighbors.RARITY_WEIGHTED_NEIGHBORS_SQL,
    neighbors.recommender_rebuild: neighbors.RECOMMENDER_REBUILD_SQL,
    neighbors.scores_against_title: neighbors.SCORES_AGAINST_TITLE_SQL,
    neighbors.serving_pair_table: neighbors.SERVING_PAIR_TABLE_SQL,
    neighbors.strong_pairs: neighbors.STRONG_PAIRS_SQL,
    pair_store.best_pairs_of_seeds: pair_store.BEST_PAIRS_OF_SEEDS_SQL,
    pair_store.best_partners_of_title: pair_store.BEST_PARTNERS_OF_TITLE_SQL,
    pair_store.candidates_of_seeds: pair_store.CANDIDATES_OF_SEEDS_SQL,
    pair_store.pair_count: pair_store.PAIR_COUNT_SQL,
    pair_store.pair_file_load: pair_store.PAIR_FILE_LOAD_SQL,
    pair_store.pair_store_audit: pair_store.PAIR_STORE_AUDIT_SQL,
    pair_store.pair_store_compact: pair_store.PAIR_STORE_COMPACT_SQL,
    pair_store.pair_store_retitle: pair_store.PAIR_STORE_RETITLE_SQL,
    pair_store.pair_store_upsert: pair_store.PAIR_STORE_UPSERT_SQL,
    pair_store.pairs_of_seeds: pair_store.PAIRS_OF_SEEDS_SQL,
    pair_store.partners_of_title: pair_store.PARTNERS_OF_TITLE_SQL,
    pair_store.recommendation_history: pair_store.RECOMMENDATION_HISTORY_SQL,
    pair_store.stored_pairs_rescore: pair_store.STORED_PAIRS_RESCORE_SQL,
    pair_store.stored_title_neighbors: pair_store.STORED_TITLE_NEIGHBORS_SQL,
    search.catalog_page: search.CATALOG_PAGE_SQL,
    search.matching_cards: search.MATCHING_CARDS_SQL,
    search.matching_documents: search.MATCHING_DOCUMENTS_SQL,
    search.search_hit_counts: search.SEARCH_HIT_COUNTS_SQL,
    search.search_page: search.SEARCH_PAGE_SQL,
    search.title_search: search.TITLE_SEARCH_SQL,
    tokens.all_doc_names: tokens.ALL_DOC_NAMES_SQL,
    tokens.cleaned_doc_cast: tokens.CLEANED_DOC_CAST_SQL,
    tokens.cleaned_keywords: tokens.CLEANED_KEYWORDS_SQL,
    tokens.credit_entries: tokens.CREDIT_ENTRIES_SQL,
    tokens.doc_token_counts: tokens.DOC_TOKEN_COUNTS_SQL,
    tokens.doc_tokens: tokens.DOC_TOKENS_SQL,
    tokens.film_count_vectors: tokens.FILM_COUNT_VECTORS_SQL,
    tokens.film_tags: tokens.FILM_TAGS_SQL,
    tokens.film_tokens: tokens.FILM_TOKENS_SQL,
    tokens.first_directors: tokens.FIRST_DIRECTORS_SQL,
    tokens.leading_cast: tokens.LEADING_CAST_SQL,
    tokens.leading_doc_cast: tokens.LEADING_DOC_CAST_SQL,
    tokens.token_collisions: tokens.TOKEN_COLLISIONS_SQL,
    tokens.token_vocabulary: tokens.TOKEN_VOCABULARY_SQL,
}

pytestmark = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


def test_matches_sql_on_sample_tables(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), SQL_BY_QUERY[query], medium_dir)


def test_matches_sql_on_edge_case_tables(spark, awkward_dir, strained, query):
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)
