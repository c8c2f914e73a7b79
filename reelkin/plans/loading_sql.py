"""DuckDB reference queries for the expected output of the loading jobs."""

from reelkin.plans.common_sql import (
    CATALOG_CTE,
    WHITESPACE,
    ascii_title_sql,
    clean_tags_sql,
)

_NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _try_cast_sql(
    field: str, data_type: str = "BIGINT", pattern: str = "[+-]?[0-9]+"
) -> str:
    extract_expr = (
        f"regexp_extract({field}, '^{WHITESPACE}*({pattern}){WHITESPACE}*$', 1)"
    )
    return f"TRY_CAST({extract_expr} AS {data_type})"


def _rating_lines(name: str, split_expr: str) -> str:
    return f"""{name}_lines AS (
  SELECT *, {_try_cast_sql("f[1]")} AS user_id, {_try_cast_sql("f[2]")} AS movie_id,
         {_try_cast_sql("f[3]", "DOUBLE", _NUMBER_PATTERN)} AS rating,
         CASE WHEN regexp_full_match(line, '{WHITESPACE}*') THEN 'blank'
              WHEN len(f) < 3 THEN 'too_few_fields'
              WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
              WHEN rating IS NULL OR NOT isfinite(rating) THEN 'bad_rating' END AS reason
  FROM (SELECT *, {split_expr} AS f FROM {name}_rating_lines)
),
{name} AS (SELECT line_no, user_id, movie_id, rating FROM {name}_lines WHERE reason IS NULL)"""


SPACED_RATINGS_CTE = _rating_lines(
    "spaced", r"regexp_extract_all(line, '[^ \t\r\n\v\f]+')"
)
COLON_RATINGS_CTE = _rating_lines("colon", "string_split(line, '::')")

_LAST_TITLE_EXPR = ascii_title_sql("last(f[2] ORDER BY line_no)")

FLAG_MOVIES_CTE = f"""flag_lines AS (
  SELECT *, {_try_cast_sql("f[1]")} AS movie_id, [{_try_cast_sql("x", "INT")} FOR x IN f[6:24]] AS flags,
         CASE WHEN regexp_full_match(line, '{WHITESPACE}*') THEN 'blank'
              WHEN len(f) < 24 THEN 'too_few_fields'
              WHEN movie_id IS NULL THEN 'bad_id'
              WHEN list_count(flags) < 19 THEN 'bad_flag' END AS reason
  FROM (SELECT *, string_split(line, '|') AS f FROM flag_catalog_lines)
),
flag_movies AS (
  SELECT movie_id, {_LAST_TITLE_EXPR} AS title, first(flags ORDER BY line_no) AS flags,
         count(*) AS n_lines
  FROM flag_lines WHERE reason IS NULL GROUP BY movie_id
),
title_movies AS (
  SELECT movie_id, {_LAST_TITLE_EXPR} AS title
  FROM flag_lines WHERE movie_id IS NOT NULL AND len(f) > 1 GROUP BY movie_id
)"""

TAG_MOVIES_CTE = f"""tag_lines AS (
  SELECT *, {_try_cast_sql("f[1]")} AS movie_id,
         CASE WHEN regexp_full_match(line, '{WHITESPACE}*') THEN 'blank'
              WHEN len(f) < 3 THEN 'too_few_fields'
              WHEN movie_id IS NULL THEN 'bad_id' END AS reason
  FROM (SELECT *, string_split(line, '::') AS f FROM tag_catalog_lines)
),
tag_movies AS (
  SELECT movie_id, {_LAST_TITLE_EXPR} AS title,
         flatten(list({clean_tags_sql("string_split(f[3], '|')")} ORDER BY line_no)) AS tags,
         count(*) AS n_lines
  FROM tag_lines WHERE reason IS NULL GROUP BY movie_id
)"""

ID_MAPPING_CTE = f"""{FLAG_MOVIES_CTE}, {TAG_MOVIES_CTE},
named AS (
  SELECT source, movie_id,
         lower(regexp_replace(title, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')) AS name,
         count(*) OVER (PARTITION BY source, name) AS namesakes
  FROM (SELECT 'flag' AS source, movie_id, title FROM flag_movies
        UNION ALL SELECT 'tag', movie_id, title FROM tag_movies)
),
id_mapping AS (
  SELECT DISTINCT x.source, x.movie_id,
         CASE WHEN y.name IS NULL THEN 'unmatched'
              WHEN x.namesakes = 1 AND y.namesakes = 1 THEN 'matched'
              ELSE 'ambiguous' END AS status,
         CASE WHEN status = 'matched' THEN y.movie_id END AS match_id
  FROM named x LEFT JOIN named y ON nullif(x.name, '') = y.name AND x.source != y.source
)"""

SPACED_RATINGS_SQL = f"WITH {SPACED_RATINGS_CTE} SELECT * FROM spaced"
COLON_RATINGS_SQL = f"WITH {COLON_RATINGS_CTE} SELECT * FROM colon"
FLAG_CATALOG_SQL = f"WITH {FLAG_MOVIES_CTE} SELECT * FROM flag_movies"
TAG_CATALOG_SQL = f"WITH {TAG_MOVIES_CTE} SELECT * FROM tag_movies"
COLLAPSED_CATALOG_SQL = f"WITH {CATALOG_CTE} SELECT * FROM catalog"
CATALOG_MATCHES_SQL = f"WITH {ID_MAPPING_CTE} SELECT * FROM id_mapping"

MALFORMED_LINES_SQL = f"""
WITH {SPACED_RATINGS_CTE}, {COLON_RATINGS_CTE}, {FLAG_MOVIES_CTE}, {TAG_MOVIES_CTE}
SELECT * FROM (
  SELECT 'spaced_rating_lines' AS source, line_no, line, reason FROM spaced_lines
  UNION ALL SELECT 'colon_rating_lines', line_no, line, reason FROM colon_lines
  UNION ALL SELECT 'flag_catalog_lines', line_no, line, reason FROM flag_lines
  UNION ALL SELECT 'tag_catalog_lines', line_no, line, reason FROM tag_lines
) WHERE reason IS NOT NULL
"""
