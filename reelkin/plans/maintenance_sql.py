"""DuckDB reference queries that fully recompute the expected output of the incremental jobs."""

from reelkin.plans.common_sql import (
    LATEST_RATINGS_CTE,
    VALID_RATINGS_CTE,
    LATEST_CHANGES_CTE,
    pair_scores_cte,
    top_ten_neighbors_cte,
)

MERGED_RATINGS_SQL = f"""
WITH {LATEST_RATINGS_CTE}, {LATEST_CHANGES_CTE}
SELECT user_id, movie_id, coalesce(w.rating, l.rating) AS rating,
       coalesce(changed_at, rated_at) AS rated_at,
       CASE WHEN op IS NULL THEN 'kept' WHEN l.rating IS NULL THEN 'inserted'
            ELSE 'updated' END AS origin
FROM latest l FULL JOIN winners w USING (user_id, movie_id)
WHERE op IS DISTINCT FROM 'delete'
"""


def _changed_pairs_sql(metric: str) -> str:
    return f"""
WITH {VALID_RATINGS_CTE}, {LATEST_CHANGES_CTE},
changed AS (
  SELECT user_id, movie_id, rating FROM usable ANTI JOIN winners USING (user_id, movie_id)
  UNION ALL
  SELECT user_id, movie_id, rating FROM winners WHERE op = 'upsert'
), {pair_scores_cte("usable", "earlier")}, {pair_scores_cte("changed", "later")}
SELECT movie_a, movie_b,
       earlier.{metric} AS old_score, coalesce(earlier.strength, 0) AS old_strength,
       later.{metric} AS new_score, coalesce(later.strength, 0) AS new_strength
FROM earlier FULL JOIN later USING (movie_a, movie_b)
WHERE old_strength != new_strength OR old_score != new_score
"""


CHANGED_PAIRS_SQL = _changed_pairs_sql("cosine")
CHANGED_CENTERED_PAIRS_SQL = _changed_pairs_sql("centered")

LIST_CHANGES_SQL = f"""
WITH {VALID_RATINGS_CTE},
older AS (
  SELECT * FROM usable WHERE load_date < (SELECT date_trunc('month', max(load_date)) FROM usable)
), {top_ten_neighbors_cte("older", name="earlier")}, {top_ten_neighbors_cte("usable", name="later")}
SELECT movie_id, neighbor_id, earlier.rank AS old_rank, later.rank AS new_rank,
       CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'removed'
            ELSE 'moved' END AS action
FROM earlier FULL JOIN later USING (movie_id, neighbor_id)
WHERE old_rank IS DISTINCT FROM new_rank
"""

YEARLY_SNAPSHOTS_SQL = f"""
WITH {VALID_RATINGS_CTE},
snapshots AS (
  SELECT * FROM usable
  JOIN (SELECT DISTINCT year(load_date)::INT AS load_year FROM usable)
    ON year(load_date) <= load_year
),
moments AS (
  SELECT load_year, x.movie_id AS movie_a, y.movie_id AS movie_b, count(*) AS strength,
         strength * sum(x.rating * y.rating) - sum(x.rating) * sum(y.rating) AS joint,
         strength * sum(x.rating * x.rating) - sum(x.rating) * sum(x.rating) AS spread_a,
         strength * sum(y.rating * y.rating) - sum(y.rating) * sum(y.rating) AS spread_b
  FROM snapshots x JOIN snapshots y USING (load_year, user_id) WHERE x.movie_id < y.movie_id
  GROUP BY load_year, movie_a, movie_b
)
SELECT load_year, movie_a, movie_b,
       round(coalesce(joint / nullif(sqrt(spread_a * spread_b), 0), 0), 9) + 0.0 AS score, strength
FROM moments WHERE strength > 10
"""
