"""DuckDB reference queries for the expected output of the nearest-neighbor jobs."""

from reelkin.plans.common_sql import (
    CATALOG_CTE,
    LATEST_RATINGS_CTE,
    VALID_RATINGS_CTE,
    flag_dot_product_sql,
    pair_scores_cte,
    top_ten_neighbors_cte,
)
from reelkin.plans.loading_sql import (
    COLON_RATINGS_CTE,
    ID_MAPPING_CTE,
    SPACED_RATINGS_CTE,
)

TITLED_NEIGHBORS_SQL = f"""
WITH {VALID_RATINGS_CTE}, {CATALOG_CTE}, {top_ten_neighbors_cte("usable")}
SELECT n.*, own.title, theirs.title AS neighbor_title
FROM neighbors n
LEFT JOIN catalog own ON own.movie_id = n.movie_id
LEFT JOIN catalog theirs ON theirs.movie_id = n.neighbor_id
"""

TARGET_LOOKUP_SQL = f"SELECT * FROM ({TITLED_NEIGHBORS_SQL}) WHERE movie_id = 50"

SHRUNK_NEIGHBORS_SQL = f"""
WITH {VALID_RATINGS_CTE}, {pair_scores_cte("usable")}
SELECT movie_id, neighbor_id, round(pearson * (strength / (strength + 25)), 9) AS score, strength,
       pearson AS raw_score,
       row_number() OVER (
         PARTITION BY movie_id ORDER BY score DESC, strength DESC, neighbor_id)::INT AS rank
FROM scores_both_ways WHERE score > 0.25
QUALIFY rank <= 10
"""

REPORT_LINES_SQL = f"""
WITH {VALID_RATINGS_CTE}, {CATALOG_CTE}, {top_ten_neighbors_cte("usable", "half_centered", 0.7, 50)},
shown AS (
  SELECT n.*, coalesce(theirs.title, n.neighbor_id::TEXT) AS name,
         {flag_dot_product_sql("own.flags", "theirs.flags", 1, 17)} AS overlap
  FROM neighbors n
  JOIN catalog own ON own.movie_id = n.movie_id
  LEFT JOIN catalog theirs ON theirs.movie_id = n.neighbor_id
),
lines AS (
  SELECT movie_id, [0, 0, 0] AS place,
         'Top 10 similar movies for ' || coalesce(title, movie_id::TEXT) AS line
  FROM catalog
  UNION ALL
  SELECT movie_id, [1, 0, rank],
         concat_ws(chr(9), name, printf('score: %.9f', score), 'strength: ' || strength)
  FROM shown
  UNION ALL
  SELECT movie_id, [2, -overlap, rank], name || ' ' || overlap FROM shown
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY place)::INT AS line_no, line
FROM lines
"""

REQUEST_ANSWERS_SQL = f"""
WITH {VALID_RATINGS_CTE}, {pair_scores_cte("usable")},
partners AS (
  UNPIVOT scores_both_ways ON cosine, pearson, half_centered, centered INTO NAME metric VALUE score
)
SELECT request_id, neighbor_id, score, strength,
       row_number() OVER (
         PARTITION BY request_id ORDER BY score DESC, strength DESC, neighbor_id)::INT AS rank
FROM (SELECT DISTINCT * FROM similar_requests) JOIN partners USING (movie_id, metric)
WHERE score > score_gt AND strength > strength_gt
QUALIFY rank <= top_k
"""

USER_RECOMMENDATIONS_SQL = f"""
WITH {VALID_RATINGS_CTE}, {top_ten_neighbors_cte("usable")},
offers AS (
  SELECT user_id, neighbor_id AS movie_id, round(sum(score), 9) AS weight,
         first(liked.movie_id ORDER BY score DESC, liked.movie_id) AS because_of
  FROM (SELECT DISTINCT user_id, movie_id FROM usable WHERE rating >= 4) liked
  JOIN neighbors USING (movie_id)
  GROUP BY user_id, neighbor_id
)
SELECT user_id, movie_id, weight,
       row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, movie_id)::INT AS rank,
       because_of
FROM offers ANTI JOIN usable USING (user_id, movie_id)
QUALIFY rank <= 10
"""

FILLED_RECOMMENDATIONS_SQL = f"""
WITH {VALID_RATINGS_CTE}, personal AS ({USER_RECOMMENDATIONS_SQL}),
chart AS (
  SELECT movie_id, count(DISTINCT user_id) AS n_fans FROM usable WHERE rating >= 4
  GROUP BY movie_id
),
choices AS (
  SELECT user_id, movie_id, 'neighbors' AS source, rank AS place FROM personal
  UNION ALL
  SELECT user_id, movie_id, 'chart', -n_fans
  FROM (SELECT * FROM (SELECT DISTINCT user_id FROM usable), chart)
  ANTI JOIN usable USING (user_id, movie_id) ANTI JOIN personal USING (user_id, movie_id)
)
SELECT user_id, movie_id,
       row_number() OVER (PARTITION BY user_id ORDER BY source DESC, place, movie_id)::INT AS rank,
       source
FROM choices QUALIFY rank <= 10
"""

AUDIENCE_OVERLAPS_CTE = f"""{VALID_RATINGS_CTE},
links AS (
  SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience
  FROM (SELECT DISTINCT user_id, movie_id FROM usable)
),
audience_overlaps AS (
  SELECT x.movie_id, y.movie_id AS neighbor_id, count(*) AS n_shared,
         n_shared / (max(x.audience + y.audience) - n_shared) AS jaccard
  FROM links x JOIN links y USING (user_id) WHERE x.movie_id != y.movie_id
  GROUP BY x.movie_id, y.movie_id
)"""

AUDIENCE_NEIGHBORS_SQL = f"""
WITH {AUDIENCE_OVERLAPS_CTE}
SELECT *, row_number() OVER (
  PARTITION BY movie_id ORDER BY jaccard DESC, n_shared DESC, neighbor_id)::INT AS rank
FROM audience_overlaps WHERE n_shared > 10
QUALIFY rank <= 10
"""

SIMILAR_USERS_SQL = f"""
WITH {LATEST_RATINGS_CTE},
turned AS (
  SELECT l.movie_id AS user_id, l.user_id AS movie_id, rating FROM latest l
  QUALIFY count(*) OVER (PARTITION BY l.user_id) > 25
), {top_ten_neighbors_cte("turned", "pearson", 0.5, 25)}
SELECT movie_id AS user_id, neighbor_id, score, strength, rank FROM neighbors
"""

POOLED_NEIGHBORS_SQL = f"""
WITH {SPACED_RATINGS_CTE}, {COLON_RATINGS_CTE}, {ID_MAPPING_CTE},
pooled AS (
  SELECT 2 * user_id::HUGEINT AS user_id, movie_id, rating FROM colon
  UNION ALL
  SELECT 2 * user_id::HUGEINT + 1, match_id, rating FROM spaced JOIN id_mapping USING (movie_id)
  WHERE source = 'flag' AND status = 'matched'
), {top_ten_neighbors_cte("pooled", "cosine", 0.97, 50)}
SELECT * FROM neighbors
"""
