"""DuckDB reference queries for the diagnostic jobs."""

from reelkin.plans.common_sql import (
    PEARSON_EXPR,
    VALID_RATINGS_CTE,
    pair_scores_cte,
    top_ten_neighbors_cte,
)

_PARTNERS_CTE = f"""{VALID_RATINGS_CTE}, {pair_scores_cte("usable")},
partners AS (
  UNPIVOT (SELECT * FROM scores_both_ways WHERE strength > 10)
  ON cosine, pearson, half_centered, centered INTO NAME metric VALUE score
)"""

THRESHOLD_SWEEP_SQL = f"""
WITH {_PARTNERS_CTE},
grid AS (
  SELECT * FROM unnest(['cosine', 'pearson', 'half_centered', 'centered']) m(metric),
                unnest([0.5, 0.7, 0.96, 0.97]::DOUBLE[]) s(score_gt),
                unnest([10, 50, 1000]) t(strength_gt)
),
passed AS (
  SELECT metric, score_gt, strength_gt, movie_id, count(*) AS n,
         count(*) FILTER (movie_id < neighbor_id) AS n_higher
  FROM grid JOIN partners USING (metric) WHERE score > score_gt AND strength > strength_gt
  GROUP BY ALL
)
SELECT metric, score_gt, strength_gt, coalesce(sum(n_higher), 0)::BIGINT AS n_pairs,
       count(movie_id) AS n_movies, count(*) FILTER (n >= 10) AS n_full_lists
FROM grid LEFT JOIN passed USING (metric, score_gt, strength_gt) GROUP BY ALL
"""

METRIC_AGREEMENT_SQL = f"""
WITH {_PARTNERS_CTE},
lists AS (
  SELECT movie_id, metric,
         list(neighbor_id ORDER BY score DESC, strength DESC, neighbor_id)[:10] AS ids
  FROM partners GROUP BY movie_id, metric
)
SELECT movie_id, x.metric AS metric_a, y.metric AS metric_b, len(x.ids)::INT AS n_listed,
       len(list_intersect(x.ids, y.ids))::INT AS n_shared, x.ids[1] = y.ids[1] AS same_first
FROM lists x JOIN lists y USING (movie_id) WHERE x.metric < y.metric
"""

NEIGHBOR_EXPOSURE_SQL = f"""
WITH {VALID_RATINGS_CTE}, {top_ten_neighbors_cte("usable")}
SELECT movie_id, n_ratings,
       (SELECT count(*) FROM neighbors n WHERE n.movie_id = m.movie_id) AS n_neighbors,
       (SELECT count(*) FROM neighbors n WHERE n.neighbor_id = m.movie_id) AS n_shown,
       (SELECT count(*) FROM neighbors x
        JOIN neighbors y ON x.movie_id = y.neighbor_id AND x.neighbor_id = y.movie_id
        WHERE x.movie_id = m.movie_id) AS n_mutual
FROM (SELECT movie_id, count(*) AS n_ratings FROM usable GROUP BY movie_id) m
"""

SHORT_ANSWERS_SQL = f"""
WITH {VALID_RATINGS_CTE}, {pair_scores_cte("usable")},
partners AS (
  UNPIVOT scores_both_ways ON cosine, pearson, half_centered, centered INTO NAME metric VALUE score
),
requests AS (
  SELECT DISTINCT * FROM similar_requests
  WHERE movie_id IS NOT NULL AND score_gt IS NOT NULL AND strength_gt IS NOT NULL
    AND metric IN ('cosine', 'pearson', 'half_centered', 'centered')
),
counted AS (
  SELECT request_id, top_k, count(neighbor_id) AS n_partners,
         count(*) FILTER (strength > strength_gt) AS n_strong,
         count(*) FILTER (strength > strength_gt AND score > score_gt) AS n_passing,
         list(score ORDER BY score DESC) FILTER (strength > strength_gt) AS best_scores,
         list(strength ORDER BY strength DESC) FILTER (score > score_gt) AS best_strengths
  FROM requests LEFT JOIN partners USING (movie_id, metric) GROUP BY request_id, top_k
)
SELECT request_id, n_partners, n_strong, n_passing,
       CASE WHEN n_partners < top_k THEN 'partners' WHEN n_strong < top_k THEN 'strength'
            ELSE 'score' END AS cause,
       best_scores[top_k] AS fill_score, best_strengths[top_k] AS fill_strength
FROM counted WHERE n_passing < top_k
"""

USER_INFLUENCE_SQL = f"""
WITH {VALID_RATINGS_CTE}, {top_ten_neighbors_cte("usable")},
co_ratings AS (
  SELECT n.movie_id, n.neighbor_id, x.user_id, x.rating AS a, y.rating AS b
  FROM neighbors n JOIN usable x ON x.movie_id = n.movie_id
  JOIN usable y ON y.movie_id = n.neighbor_id AND y.user_id = x.user_id
),
raters AS (SELECT DISTINCT movie_id, neighbor_id, user_id AS left_out FROM co_ratings),
trials AS (
  SELECT r.movie_id, r.neighbor_id, left_out, {PEARSON_EXPR} AS trial_score, count(a) AS trial_strength
  FROM raters r LEFT JOIN co_ratings c
    ON c.movie_id = r.movie_id AND c.neighbor_id = r.neighbor_id AND user_id != left_out
  GROUP BY r.movie_id, r.neighbor_id, left_out
)
SELECT movie_id, neighbor_id, score, strength, count(*) AS n_users,
       min(trial_score) AS min_score, max(trial_score) AS max_score,
       first(left_out ORDER BY trial_score, left_out) AS lifting_user,
       count(*) FILTER (trial_score <= 0.5 OR trial_strength <= 10) AS n_critical
FROM neighbors JOIN trials USING (movie_id, neighbor_id)
GROUP BY movie_id, neighbor_id, score, strength
"""
