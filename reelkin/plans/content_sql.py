"""DuckDB reference queries for the content-based jobs."""

from reelkin.plans.common_sql import (
    CATALOG_CTE,
    GENRES_CTE,
    VALID_RATINGS_CTE,
    flag_dot_product_sql,
    pair_scores_cte,
    tag_match_count_sql,
)

TARGET_OVERLAP_SQL = f"""
WITH {CATALOG_CTE}
SELECT m.movie_id,
       {flag_dot_product_sql("m.flags", "t.flags", 0, 17)} AS flags_0_17,
       {flag_dot_product_sql("m.flags", "t.flags", 1, 17)} AS flags_1_17,
       {flag_dot_product_sql("m.flags", "t.flags", 0, 18)} AS flags_0_18,
       {tag_match_count_sql("m.tags", "t.tags")} AS tag_overlap
FROM catalog m LEFT JOIN catalog t ON t.movie_id = 50
"""

COLD_START_SQL = f"""
WITH {VALID_RATINGS_CTE}, {CATALOG_CTE},
tags AS (
  SELECT movie_id, coalesce(n, 0) AS n_ratings, unnest(tags) AS tag
  FROM catalog LEFT JOIN (SELECT movie_id, count(*) AS n FROM usable GROUP BY ALL) USING (movie_id)
),
matches AS (
  SELECT x.movie_id, y.movie_id AS neighbor_id, count(*) AS content_score, y.n_ratings
  FROM tags x JOIN tags y USING (tag) WHERE x.n_ratings <= 10 AND x.movie_id != y.movie_id
  GROUP BY ALL
)
SELECT *, row_number() OVER (
  PARTITION BY movie_id ORDER BY content_score DESC, n_ratings DESC, neighbor_id)::INT AS rank
FROM matches QUALIFY rank <= 10
"""

GENRE_PAIRS_SQL = f"""
WITH {VALID_RATINGS_CTE}, {GENRES_CTE}, {pair_scores_cte("usable")}
SELECT genre_a, genre_b, count(*) AS n_pairs, avg(pearson) AS mean_score
FROM (
  SELECT DISTINCT movie_a, movie_b, pearson,
         least(x.genre, y.genre) AS genre_a, greatest(x.genre, y.genre) AS genre_b
  FROM scores JOIN genres x ON x.movie_id = movie_a JOIN genres y ON y.movie_id = movie_b
  WHERE strength > 10
)
GROUP BY ALL
"""

GENRE_PROFILES_SQL = f"""
WITH {VALID_RATINGS_CTE}, {CATALOG_CTE}
SELECT user_id, tag, count(*) AS n_ratings, avg(rating) AS mean_rating,
       round(avg(rating) - any_value(overall), 9) + 0.0 AS affinity
FROM (SELECT *, avg(rating) OVER (PARTITION BY user_id) AS overall FROM usable)
JOIN (SELECT movie_id, unnest(list_distinct(tags)) AS tag FROM catalog) USING (movie_id)
WHERE tag != ''
GROUP BY user_id, tag
"""
