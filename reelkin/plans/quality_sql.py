"""DuckDB reference queries for the expected output of the data quality and profiling jobs."""

from reelkin.plans.common_sql import VALID_RATINGS_CTE

RATING_AUDIT_SQL = """
WITH checked AS (
  SELECT *, user_id IS NULL OR movie_id IS NULL AS missing_id,
         NOT missing_id AND coalesce(isfinite(rating), false) AS usable,
         row_number() OVER (PARTITION BY usable, user_id, movie_id ORDER BY load_date) AS copy_no
  FROM ratings
)
SELECT load_date, count(*) AS n_rows,
       count(*) FILTER (missing_id) AS n_missing_id,
       count(*) FILTER (NOT missing_id AND NOT usable) AS n_bad_rating,
       count(*) FILTER (usable) AS n_usable,
       count(*) FILTER (usable AND (rating < 1 OR rating > 5)) AS n_off_scale,
       count(*) FILTER (usable AND copy_no > 1) AS n_repeats,
       count(*) FILTER (usable AND load_date - make_timestamp(epoch_us(rated_at))::DATE >= 2)
         AS n_late
FROM checked GROUP BY load_date
"""

CATALOG_COVERAGE_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, count(entry_id) AS n_entries, count(rating) AS n_ratings,
       count(DISTINCT user_id) AS n_raters, avg(rating) AS mean_rating,
       CASE WHEN n_entries = 0 THEN 'unlisted' WHEN n_ratings = 0 THEN 'unrated'
            ELSE 'ok' END AS status
FROM (SELECT movie_id, entry_id FROM movies UNION ALL BY NAME SELECT * FROM usable)
GROUP BY movie_id
"""

INFLATED_PAIRS_SQL = f"""
WITH {VALID_RATINGS_CTE},
shares AS (
  SELECT x.movie_id AS movie_a, y.movie_id AS movie_b, user_id, count(*) AS n
  FROM usable x JOIN usable y USING (user_id) WHERE x.movie_id < y.movie_id GROUP BY ALL
)
SELECT movie_a, movie_b, sum(n)::BIGINT AS strength, count(*) AS n_users,
       first(user_id ORDER BY n DESC, user_id) AS top_user, max(n) AS top_strength
FROM shares GROUP BY movie_a, movie_b HAVING strength > 10 AND n_users <= 10
"""

VOLUME_PROFILE_SQL = f"""
WITH {VALID_RATINGS_CTE},
users AS (SELECT user_id, count(*) AS n_rows FROM usable GROUP BY user_id),
made AS (
  SELECT user_id, count(*) AS n_made
  FROM usable x JOIN usable y USING (user_id) WHERE x.movie_id < y.movie_id GROUP BY user_id
)
SELECT pow(2, floor(log2(n_rows)))::BIGINT AS size_band, count(*) AS n_users,
       sum(n_rows)::BIGINT AS n_ratings, coalesce(sum(n_made), 0)::BIGINT AS n_co_ratings,
       coalesce(sum(n_made) / (SELECT sum(n_made) FROM made), 0) AS co_rating_share
FROM users LEFT JOIN made USING (user_id) GROUP BY size_band
"""
