"""DuckDB reference queries for the output of each streaming job after all input is processed."""

from reelkin.plans.common_sql import VALID_RATINGS_CTE
from reelkin.plans.loading_sql import COLON_RATINGS_CTE, SPACED_RATINGS_CTE
from reelkin.plans.maintenance_sql import MERGED_RATINGS_SQL
from reelkin.plans.neighbors_sql import REQUEST_ANSWERS_SQL, TARGET_LOOKUP_SQL
from reelkin.plans.similarity_sql import COSINE_TABLE_SQL

FILE_TOTALS_SQL = f"""
WITH {SPACED_RATINGS_CTE}, {COLON_RATINGS_CTE}
SELECT source, file_name, count(*) FILTER (reason IS NULL) AS n_loaded,
       count(reason) AS n_quarantined,
       count(DISTINCT user_id) FILTER (reason IS NULL) AS n_users,
       count(DISTINCT movie_id) FILTER (reason IS NULL) AS n_movies,
       coalesce(sum(rating) FILTER (reason IS NULL), 0) AS rating_sum
FROM (SELECT 'spaced' AS source, * FROM spaced_lines UNION ALL SELECT 'colon', * FROM colon_lines)
GROUP BY source, file_name
"""

USER_TOTALS_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
FROM usable GROUP BY user_id
"""

TRENDING_MOVIES_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY n_ratings DESC, movie_id)::INT AS rank
FROM (
  SELECT date_trunc('week', make_timestamp(epoch_us(rated_at)))::DATE AS week_start, movie_id,
         count(*) AS n_ratings, avg(rating) AS mean_rating
  FROM usable WHERE rated_at IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 10
"""

MOVIE_TOTALS_SQL = f"""
SELECT movie_id, count(*) AS n_raters, avg(rating) AS mean_rating
FROM ({MERGED_RATINGS_SQL}) GROUP BY movie_id
"""

STRONG_COSINES_SQL = f"SELECT * FROM ({COSINE_TABLE_SQL}) WHERE strength > 10"

TARGET_TOP_TEN_SQL = f"""
SELECT neighbor_id AS movie_id, neighbor_title AS title, score, strength, rank
FROM ({TARGET_LOOKUP_SQL})
"""

SAME_SESSION_PAIRS_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT x.movie_id AS movie_a, y.movie_id AS movie_b, count(*) AS strength,
       max(greatest(x.rated_at, y.rated_at)) AS last_rated_at
FROM usable x JOIN usable y USING (user_id)
WHERE x.movie_id < y.movie_id AND abs(epoch_us(x.rated_at) - epoch_us(y.rated_at)) <= 3600e6
GROUP BY movie_a, movie_b HAVING strength > 10
"""

ANSWER_LISTS_SQL = f"""
SELECT request_id,
       CASE WHEN movie_id IS NULL OR score_gt IS NULL OR strength_gt IS NULL
              OR coalesce(top_k, 0) < 1
              OR coalesce(metric, '') NOT IN ('cosine', 'pearson', 'half_centered', 'centered')
            THEN 'invalid' WHEN ids IS NULL THEN 'empty' ELSE 'ok' END AS status,
       coalesce(ids, []) AS neighbor_ids
FROM (SELECT DISTINCT * FROM similar_requests)
LEFT JOIN (
  SELECT request_id, list(neighbor_id ORDER BY rank) AS ids
  FROM ({REQUEST_ANSWERS_SQL}) GROUP BY request_id
) USING (request_id)
"""
