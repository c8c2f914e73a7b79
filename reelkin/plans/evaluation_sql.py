"""DuckDB reference queries for the holdout evaluation jobs."""

from reelkin.plans.common_sql import (
    CATALOG_CTE,
    TRAIN_TEST_CTE,
    flag_dot_product_sql,
    pair_scores_cte,
    top_ten_neighbors_cte,
)

RATING_PREDICTIONS_SQL = f"""
WITH {TRAIN_TEST_CTE}, {pair_scores_cte("train")},
wanted AS (SELECT user_id, movie_id, avg(rating) AS actual FROM test GROUP BY ALL),
support AS (
  SELECT w.user_id, w.movie_id, t.rating, pearson
  FROM wanted w JOIN train t USING (user_id)
  JOIN scores_both_ways s ON s.movie_id = w.movie_id AND s.neighbor_id = t.movie_id
  WHERE pearson > 0.5 AND strength > 10
)
SELECT user_id, movie_id, actual, sum(rating * pearson) / sum(pearson) AS predicted,
       count(rating) AS n_support
FROM wanted LEFT JOIN support USING (user_id, movie_id) GROUP BY ALL
"""

HIT_RATE_SQL = f"""
WITH {TRAIN_TEST_CTE}, {top_ten_neighbors_cte("train")},
weights AS (
  SELECT user_id, neighbor_id AS movie_id, round(sum(score), 9) AS weight
  FROM (SELECT DISTINCT user_id, movie_id FROM train) JOIN neighbors USING (movie_id)
  GROUP BY user_id, neighbor_id
),
offers AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, movie_id) AS place
  FROM weights ANTI JOIN train USING (user_id, movie_id)
),
hits AS (SELECT user_id, place FROM offers JOIN test USING (user_id, movie_id) WHERE rating >= 4)
SELECT *, n_hit / nullif(n_users, 0) AS hit_rate
FROM (
  SELECT k::INT AS k,
         (SELECT count(DISTINCT user_id) FROM train SEMI JOIN test USING (user_id)) AS n_users,
         (SELECT count(DISTINCT user_id) FROM hits WHERE place <= lengths.k) AS n_hit
  FROM range(1, 11) lengths(k)
)
"""

HITS_BY_POSITION_SQL = f"""
WITH {TRAIN_TEST_CTE}, {CATALOG_CTE}, {top_ten_neighbors_cte("train", "cosine", 0.97, 50)},
liked AS (SELECT DISTINCT user_id, movie_id FROM test WHERE rating >= 4),
together AS (
  SELECT x.movie_id, y.movie_id AS neighbor_id, count(*) AS hits
  FROM liked x JOIN liked y USING (user_id) GROUP BY ALL
),
ranked AS (
  SELECT rank, coalesce(hits, 0) AS hits, row_number() OVER (
           PARTITION BY n.movie_id
           ORDER BY {flag_dot_product_sql("own.flags", "theirs.flags", 0, 17)} DESC, rank
         )::INT AS content_rank
  FROM neighbors n LEFT JOIN together USING (movie_id, neighbor_id)
  LEFT JOIN catalog own ON own.movie_id = n.movie_id
  LEFT JOIN catalog theirs ON theirs.movie_id = n.neighbor_id
)
SELECT ordering, rank, count(*) AS n_neighbors, sum(hits)::BIGINT AS n_hits
FROM (SELECT 'score' AS ordering, rank, hits FROM ranked
      UNION ALL SELECT 'content', content_rank, hits FROM ranked)
GROUP BY ALL
"""
