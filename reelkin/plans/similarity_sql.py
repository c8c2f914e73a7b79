"""DuckDB reference queries for the rating normalisation and similarity jobs."""

from reelkin.plans.common_sql import (
    LATEST_RATINGS_CTE,
    VALID_RATINGS_CTE,
    pair_scores_cte,
)

_CO_RATINGS_CTE = f"""{VALID_RATINGS_CTE},
co_ratings AS (
  SELECT x.movie_id AS movie_a, y.movie_id AS movie_b, x.rating AS a, y.rating AS b
  FROM usable x JOIN usable y USING (user_id) WHERE x.movie_id < y.movie_id
)"""


def _similarity_table_sql(metric: str) -> str:
    return f"""WITH {VALID_RATINGS_CTE}, {pair_scores_cte("usable")}
SELECT movie_a, movie_b, {metric} AS score, strength FROM scores"""


COSINE_TABLE_SQL = _similarity_table_sql("cosine")
PEARSON_TABLE_SQL = _similarity_table_sql("pearson")
HALF_CENTERED_TABLE_SQL = _similarity_table_sql("half_centered")
CENTERED_TABLE_SQL = _similarity_table_sql("centered")

USER_MEANS_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM usable GROUP BY user_id
"""

CENTERED_RATINGS_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, movie_id, rating, avg(rating) OVER (PARTITION BY user_id) AS mean_rating,
       rating - mean_rating AS centered
FROM usable
"""

CO_RATING_COUNTS_SQL = f"""
WITH {_CO_RATINGS_CTE}
SELECT movie_a, movie_b, a AS rating_a, b AS rating_b, count(*) AS n_co_ratings
FROM co_ratings GROUP BY ALL
"""

PAIR_STATISTICS_SQL = f"""
WITH {_CO_RATINGS_CTE}
SELECT movie_a, movie_b, count(*) AS strength, sum(a) AS sum_a, sum(b) AS sum_b,
       sum(a * a) AS sum_aa, sum(b * b) AS sum_bb, sum(a * b) AS sum_ab
FROM co_ratings GROUP BY ALL
"""

TARGET_SCORES_SQL = f"""
WITH {VALID_RATINGS_CTE}, {pair_scores_cte("usable", target=50)}
SELECT neighbor_id AS movie_id, strength, cosine, pearson, half_centered, centered
FROM scores_both_ways s WHERE s.movie_id = 50
"""

CAPPED_HISTORY_SQL = f"""
WITH {LATEST_RATINGS_CTE},
recent AS (
  SELECT * FROM latest
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, movie_id) <= 50
), {pair_scores_cte("recent")}
SELECT movie_a, movie_b, cosine AS score, strength FROM scores WHERE strength > 10
"""
