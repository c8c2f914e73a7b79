"""Shared CTEs and expressions for the DuckDB reference queries.

The queries expect each input table to be registered as a view of the same name. They use naive
all-pairs joins and share none of the optimizations of the Spark jobs they are compared with.
"""

WHITESPACE = r"[ \t\r\n\v\f]"
HOLDOUT_START = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"

VALID_RATINGS_CTE = """usable AS (
  SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)"""

TRAIN_TEST_CTE = f"""{VALID_RATINGS_CTE},
train AS (SELECT * FROM usable WHERE rated_at < {HOLDOUT_START}),
test AS (SELECT * FROM usable WHERE rated_at >= {HOLDOUT_START})"""

LATEST_RATINGS_CTE = f"""{VALID_RATINGS_CTE},
latest AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
)"""

LATEST_CHANGES_CTE = """winners AS (
  SELECT * FROM rating_changes
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    AND (op = 'delete' OR (op = 'upsert' AND isfinite(rating)))
  QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""


def ascii_title_sql(title: str) -> str:
    """Return SQL that strips non-ASCII characters from a title."""
    return rf"regexp_replace({title}, '[^\x00-\x7F]', '', 'g')"


def clean_tags_sql(tags: str) -> str:
    """Return SQL that drops nulls from a tag list and trims trailing whitespace from each tag."""
    return f"[regexp_replace(t, '{WHITESPACE}+$', '') FOR t IN {tags} IF t IS NOT NULL]"


CATALOG_CTE = f"""catalog AS (
  SELECT movie_id, {ascii_title_sql("last(title ORDER BY entry_id)")} AS title,
         first(flags ORDER BY entry_id) AS flags,
         flatten(list({clean_tags_sql("coalesce(tags, [])")} ORDER BY entry_id)) AS tags,
         count(*) AS n_entries
  FROM movies GROUP BY movie_id
)"""

GENRES_CTE = f"""{CATALOG_CTE},
genres AS (
  SELECT movie_id, unnest([g::INT FOR g IN range(19) IF flags[g + 1] > 0]) AS genre FROM catalog
)"""


def flag_dot_product_sql(a: str, b: str, first: int, last: int) -> str:
    """Return SQL for the dot product of two flag lists over a range of indices.

    ``first`` and ``last`` are zero-based and inclusive.
    """
    terms = f"coalesce({a}[i + 1]::BIGINT * {b}[i + 1], 0) FOR i IN range({first}, {last + 1})"
    return f"list_sum([{terms}])::BIGINT"


def tag_match_count_sql(a: str, b: str) -> str:
    """Return SQL that counts matching tag pairs between two lists, including duplicates."""
    return (
        f"coalesce(list_sum([len([y FOR y IN {b} IF y = x]) FOR x IN {a}]), 0)::BIGINT"
    )


def _score_sql(numerator: str, squared_denominator: str) -> str:
    ratio = f"({numerator}) / nullif(sqrt(greatest({squared_denominator}, 0)), 0)"
    return f"round(coalesce({ratio}, 0), 9) + 0.0"


def _cosine_sql(a: str, b: str) -> str:
    return _score_sql(f"sum({a} * {b})", f"sum({a} * {a}) * sum({b} * {b})")


def _covariance_sql(a: str, b: str) -> str:
    return f"(count(*) * sum({a} * {b}) - sum({a}) * sum({b}))"


PEARSON_EXPR = _score_sql(
    _covariance_sql("a", "b"),
    f"{_covariance_sql('a', 'a')} * {_covariance_sql('b', 'b')}",
)


def pair_scores_cte(
    ratings_table: str, name: str = "scores", target: int | None = None
) -> str:
    """Return CTEs with the strength and four scores of all pairs, or those containing ``target``."""
    target_filter = (
        "true" if target is None else f"{target} IN (x.movie_id, y.movie_id)"
    )
    return f"""{name} AS (
  SELECT movie_a, movie_b, count(*) AS strength,
         {_cosine_sql("a", "b")} AS cosine,
         {PEARSON_EXPR} AS pearson,
         {_cosine_sql("a", "(b - mean)")} AS half_centered,
         {_cosine_sql("(a - mean)", "(b - mean)")} AS centered
  FROM (
    SELECT x.movie_id AS movie_a, y.movie_id AS movie_b, x.rating AS a, y.rating AS b, mean
    FROM {ratings_table} x JOIN {ratings_table} y USING (user_id)
    JOIN (SELECT user_id, avg(rating) AS mean FROM {ratings_table} GROUP BY user_id) USING (user_id)
    WHERE x.movie_id < y.movie_id AND {target_filter}
  )
  GROUP BY movie_a, movie_b
),
{name}_both_ways AS (
  SELECT movie_a AS movie_id, movie_b AS neighbor_id, * EXCLUDE (movie_a, movie_b) FROM {name}
  UNION ALL
  SELECT movie_b, movie_a, * EXCLUDE (movie_a, movie_b) FROM {name}
)"""


def top_ten_neighbors_cte(
    ratings_table: str,
    metric: str = "pearson",
    score_gt: float = 0.5,
    strength_gt: int = 10,
    name: str = "neighbors",
    target: int | None = None,
) -> str:
    """Return CTEs with the top ten neighbours above both thresholds, per movie or for ``target``."""
    target_filter = "true" if target is None else f"movie_id = {target}"
    return f"""{pair_scores_cte(ratings_table, f"{name}_scores", target)},
{name} AS (
  SELECT movie_id, neighbor_id, {metric} AS score, strength,
         row_number() OVER (
           PARTITION BY movie_id ORDER BY {metric} DESC, strength DESC, neighbor_id)::INT AS rank
  FROM {name}_scores_both_ways
  WHERE {metric} > {score_gt} AND strength > {strength_gt} AND {target_filter}
  QUALIFY rank <= 10
)"""
