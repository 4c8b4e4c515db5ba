"""Multi-hop queries over the similarity graph defined by the stored scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import graph
from reelkin.operators.communities import find_communities
from reelkin.plans.inputs import DEFAULT_SEEDS, DEFAULT_TITLE, load_stored_pairs

_LINKS_CTE = """
links AS (
  SELECT unnest([title_i, title_j]) AS title, unnest([title_j, title_i]) AS neighbor, cosine_similarity AS score
  FROM stored_pairs)"""


def similarity_components(
    spark: SparkSession, data_dir: str, min_score: float = 5
) -> DataFrame:
    """Find connected components of titles, such as film series, over edges scoring at least ``min_score``."""
    return graph.find_title_components(load_stored_pairs(spark, data_dir), min_score)


SIMILARITY_COMPONENTS_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
reach AS (
  SELECT title, title AS relative FROM links
  UNION SELECT r.title, neighbor FROM reach r JOIN links l ON l.title = relative AND score >= 5)
SELECT title, min(relative) AS family, count(*) AS family_size FROM reach GROUP BY title
"""


def title_hop_distances(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_TITLE, min_score: float = 4
) -> DataFrame:
    """Compute shortest paths and hop counts from ``start`` over edges scoring at least ``min_score``."""
    return graph.compute_hop_distances(
        load_stored_pairs(spark, data_dir), start, min_score
    )


TITLE_HOP_DISTANCES_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
visited(title, hops, previous_title) USING KEY (title) AS (
  SELECT DISTINCT title, 0, NULL::VARCHAR FROM links WHERE title = '{DEFAULT_TITLE}'
  UNION ALL
  SELECT neighbor, min(hops) + 1, min(title) FROM visited JOIN links USING (title)
  WHERE score >= 4 AND neighbor NOT IN (SELECT title FROM recurring.visited) GROUP BY neighbor)
SELECT * FROM visited
"""


def title_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's centrality in the similarity graph, as a fallback ranking for unknown seeds."""
    return graph.centrality(load_stored_pairs(spark, data_dir))


def random_walk_affinity(
    spark: SparkSession, data_dir: str, seeds: Sequence[str] = DEFAULT_SEEDS
) -> DataFrame:
    """Score titles by multi-hop random walks from the seeds, including titles with no direct edge to a seed."""
    return graph.compute_walk_affinity(load_stored_pairs(spark, data_dir), seeds)


def similarity_communities(
    spark: SparkSession, data_dir: str, resolution: float = 1.0
) -> DataFrame:
    """Detect densely connected communities of titles that can serve as browsing categories."""
    return find_communities(load_stored_pairs(spark, data_dir), resolution)
