"""DuckDB reference queries for the expected output of the graph jobs."""

from reelkin.plans.common_sql import (
    GENRES_CTE,
    VALID_RATINGS_CTE,
    pair_scores_cte,
    top_ten_neighbors_cte,
)

EDGES_CTE = f"""{VALID_RATINGS_CTE}, {pair_scores_cte("usable")},
edges AS MATERIALIZED (
  SELECT movie_id, neighbor_id FROM scores_both_ways WHERE pearson > 0.5 AND strength > 10
)"""

COMPONENTS_SQL = f"""
WITH RECURSIVE {EDGES_CTE},
labels(movie_id, component_id) USING KEY (movie_id) AS (
  SELECT DISTINCT movie_id, movie_id FROM usable
  UNION ALL
  SELECT e.neighbor_id, min(l.component_id)
  FROM labels l JOIN edges e USING (movie_id)
  JOIN recurring.labels known ON known.movie_id = e.neighbor_id
  WHERE l.component_id < known.component_id
  GROUP BY e.neighbor_id
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
"""

CENTRALITY_SQL = f"""
WITH RECURSIVE {VALID_RATINGS_CTE}, {top_ten_neighbors_cte("usable")},
shares AS MATERIALIZED (
  SELECT movie_id, neighbor_id, score / sum(score) OVER (PARTITION BY movie_id) AS share
  FROM neighbors
  UNION ALL
  SELECT DISTINCT movie_id, movie_id, 0 FROM neighbors
),
walk AS (
  SELECT 0 AS step, count(*) OVER () AS n, movie_id, 1 / n AS centrality
  FROM shares WHERE movie_id = neighbor_id
  UNION ALL
  SELECT step + 1, n, neighbor_id, 0.15::DOUBLE / n + 0.85 * sum(centrality * share)
  FROM walk JOIN shares USING (movie_id) WHERE step < 20 GROUP BY step, n, neighbor_id
)
SELECT movie_id, centrality FROM walk WHERE step = 20
"""

RANDOM_WALK_SQL = f"""
WITH RECURSIVE {VALID_RATINGS_CTE},
links AS MATERIALIZED (
  SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_users,
         count(*) OVER (PARTITION BY user_id) AS n_movies
  FROM (SELECT DISTINCT user_id, movie_id FROM usable)
),
walk AS (
  SELECT 0 AS step, 50::BIGINT AS movie_id, 1::DOUBLE AS probability
  UNION ALL
  SELECT step + 1, movie_id, 0.85 * sum(got / n_movies) + if(movie_id = 50, 0.15, 0)
  FROM (
    SELECT step, user_id, sum(probability / n_users) AS got
    FROM walk JOIN links USING (movie_id) WHERE step < 10 GROUP BY step, user_id
  ) JOIN links USING (user_id)
  GROUP BY step, movie_id
)
SELECT movie_id, probability FROM walk WHERE step = 10 AND probability > 0
"""

HOPS_SQL = f"""
WITH RECURSIVE {VALID_RATINGS_CTE}, {top_ten_neighbors_cte("usable")},
steps AS MATERIALIZED (SELECT movie_id, neighbor_id FROM neighbors),
reached(movie_id, hops, via_id) USING KEY (movie_id) AS (
  SELECT 50::BIGINT, 0, NULL::BIGINT
  UNION ALL
  SELECT neighbor_id, min(hops) + 1, min(movie_id) FROM reached JOIN steps USING (movie_id)
  WHERE neighbor_id NOT IN (SELECT movie_id FROM recurring.reached)
  GROUP BY neighbor_id
)
SELECT * FROM reached
"""

PROPAGATED_GENRES_SQL = f"""
WITH RECURSIVE {EDGES_CTE}, {GENRES_CTE},
known(movie_id, genre, round_no) USING KEY (movie_id, genre) AS (
  SELECT movie_id, genre, 0 FROM genres
  UNION ALL
  SELECT neighbor_id, genre, min(round_no) + 1 FROM known JOIN edges USING (movie_id)
  WHERE neighbor_id NOT IN (SELECT movie_id FROM recurring.known)
  GROUP BY neighbor_id, genre
  QUALIFY row_number() OVER (PARTITION BY neighbor_id ORDER BY count(*) DESC, genre) = 1
)
SELECT * FROM known WHERE round_no > 0
"""

_BIAS_ITERATION_CTES = ",\n".join(f"""movies_{step} AS MATERIALIZED (
  SELECT movie_id, count(*) AS n_ratings, sum(excess - bias) / (count(*) + 5) AS bias
  FROM excesses JOIN users_{step - 1} USING (user_id) GROUP BY movie_id
),
users_{step} AS MATERIALIZED (
  SELECT user_id, count(*) AS n_ratings, sum(excess - bias) / (count(*) + 5) AS bias
  FROM excesses JOIN movies_{step} USING (movie_id) GROUP BY user_id
)""" for step in range(1, 11))

BIASES_SQL = f"""
WITH {VALID_RATINGS_CTE},
excesses AS MATERIALIZED (SELECT *, rating - avg(rating) OVER () AS excess FROM usable),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM usable),
{_BIAS_ITERATION_CTES}
SELECT 'user' AS kind, user_id AS id, n_ratings, bias FROM users_10
UNION ALL SELECT 'movie', * FROM movies_10
"""

DENSE_CORE_SQL = f"""
WITH RECURSIVE {VALID_RATINGS_CTE},
peeled AS (
  SELECT DISTINCT user_id, movie_id, false AS settled FROM usable
  UNION ALL
  SELECT user_id, movie_id, bool_and(dense) OVER ()
  FROM (
    SELECT *, least(count(*) OVER (PARTITION BY user_id),
                    count(*) OVER (PARTITION BY movie_id)) >= 10 AS dense
    FROM peeled WHERE NOT settled
  )
  QUALIFY dense
)
SELECT 'user' AS kind, user_id AS id, count(*) AS degree FROM peeled WHERE settled GROUP BY ALL
UNION ALL SELECT 'movie', movie_id, count(*) FROM peeled WHERE settled GROUP BY ALL
"""

FREQUENT_SETS_SQL = f"""
WITH RECURSIVE {VALID_RATINGS_CTE},
liked AS MATERIALIZED (SELECT DISTINCT user_id, movie_id FROM usable WHERE rating >= 4),
holders AS (
  SELECT user_id, [movie_id] AS ids FROM liked
  UNION ALL
  SELECT user_id, list_append(ids, movie_id) FROM holders JOIN liked USING (user_id)
  WHERE movie_id > ids[-1]
  WINDOW same_set AS (PARTITION BY ids, movie_id)
  QUALIFY count(*) OVER same_set > 10
      AND 200 * count(*) OVER same_set >= (SELECT count(DISTINCT user_id) FROM liked)
)
SELECT array_to_string(ids, ',') AS movie_ids, len(ids)::INT AS n_movies, count(*) AS n_users
FROM holders WHERE len(ids) > 1 GROUP BY ids
"""
