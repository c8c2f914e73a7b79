"""DuckDB reference queries that compute exact results for the approximate jobs."""

from reelkin.plans.common_sql import (
    VALID_RATINGS_CTE,
    pair_scores_cte,
    top_ten_neighbors_cte,
)
from reelkin.plans.neighbors_sql import AUDIENCE_OVERLAPS_CTE

STRONGEST_PAIRS_SQL = f"""
WITH {VALID_RATINGS_CTE}, {pair_scores_cte("usable")}
SELECT movie_a, movie_b, strength, (sum(strength) OVER ())::BIGINT AS total_strength
FROM scores QUALIFY 10000 * strength >= total_strength
"""

COSINE_NEIGHBORS_SQL = f"""
WITH {VALID_RATINGS_CTE}, {top_ten_neighbors_cte("usable", "cosine", 0.97, 50)} SELECT * FROM neighbors
"""

STRONG_PAIR_SCORES_SQL = f"""
WITH {VALID_RATINGS_CTE}, {pair_scores_cte("usable")} SELECT * FROM scores WHERE strength > 10
"""

SHARED_AUDIENCE_SQL = f"""
WITH {AUDIENCE_OVERLAPS_CTE}
SELECT movie_id AS movie_a, neighbor_id AS movie_b, n_shared, jaccard
FROM audience_overlaps WHERE movie_id < neighbor_id AND n_shared > 10 AND jaccard >= 0.5
"""

AUDIENCE_AND_PARTNERS_SQL = f"""
WITH {AUDIENCE_OVERLAPS_CTE}
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters,
       (SELECT count(*) FROM audience_overlaps o WHERE o.movie_id = usable.movie_id) AS n_partners
FROM usable GROUP BY movie_id
"""

WHOLE_VECTOR_COSINE_SQL = f"""
WITH {VALID_RATINGS_CTE},
vectors AS (
  SELECT *, sqrt(sum(value * value) OVER (PARTITION BY movie_id)) AS norm
  FROM (SELECT user_id, movie_id, avg(rating) AS value FROM usable GROUP BY ALL)
)
SELECT x.movie_id AS movie_a, y.movie_id AS movie_b,
       coalesce(sum(x.value * y.value / nullif(x.norm * y.norm, 0)), 0) AS score
FROM vectors x JOIN vectors y USING (user_id) WHERE x.movie_id < y.movie_id GROUP BY ALL
"""
