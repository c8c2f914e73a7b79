"""DuckDB reference queries for the expected output of the similar-movies jobs."""

from reelkin.plans.common_sql import (
    CATALOG_CTE,
    VALID_RATINGS_CTE,
    flag_dot_product_sql,
    tag_match_count_sql,
    top_ten_neighbors_cte,
)
from reelkin.plans.loading_sql import (
    COLON_RATINGS_CTE,
    FLAG_MOVIES_CTE,
    SPACED_RATINGS_CTE,
    TAG_MOVIES_CTE,
)

_TARGET_COLUMNS = "n.neighbor_id AS movie_id, theirs.title, own.title AS target_title"
_PAIR_COLUMNS = "n.movie_id, n.neighbor_id"
_TITLED_PAIR_COLUMNS = f"{_PAIR_COLUMNS}, own.title, theirs.title AS neighbor_title"
_SHARED_TAGS_EXPR = tag_match_count_sql("own.tags", "theirs.tags")


def _shared_flags_sql(first_index: int, last_index: int) -> str:
    return flag_dot_product_sql("own.flags", "theirs.flags", first_index, last_index)


def _select_neighbors_sql(
    columns: str, catalog_table: str, overlap_expr: str | None
) -> str:
    rerank_columns = f""", {overlap_expr} AS content_score, row_number() OVER (
         PARTITION BY n.movie_id ORDER BY content_score DESC, rank)::INT AS content_rank"""
    return f"""SELECT {columns}, score, strength, rank {rerank_columns if overlap_expr else ""}
FROM neighbors n
LEFT JOIN {catalog_table} own ON own.movie_id = n.movie_id
LEFT JOIN {catalog_table} theirs ON theirs.movie_id = n.neighbor_id"""


COSINE_FLAGS_SQL = f"""
WITH {SPACED_RATINGS_CTE}, {FLAG_MOVIES_CTE}, {top_ten_neighbors_cte("spaced", "cosine", 0.97, 50, target=50)}
{_select_neighbors_sql(_TARGET_COLUMNS, "flag_movies", _shared_flags_sql(0, 17))}
"""

USERNORM_FLAGS_SQL = f"""
WITH {SPACED_RATINGS_CTE}, {FLAG_MOVIES_CTE}, {top_ten_neighbors_cte("spaced", "half_centered", 0.7, 50, target=50)}
{_select_neighbors_sql(_TARGET_COLUMNS, "flag_movies", _shared_flags_sql(1, 17))}
"""

CENTERED_FLAGS_SQL = f"""
WITH {SPACED_RATINGS_CTE}, {FLAG_MOVIES_CTE}, {top_ten_neighbors_cte("spaced", "centered", 0.7, 50, target=50)}
{_select_neighbors_sql(_TARGET_COLUMNS, "flag_movies", _shared_flags_sql(0, 18))}
"""

PEARSON_SQL = f"""
WITH {SPACED_RATINGS_CTE}, {FLAG_MOVIES_CTE}, {top_ten_neighbors_cte("spaced", "pearson", 0.5, 10, target=50)}
{_select_neighbors_sql(_TARGET_COLUMNS, "title_movies", None)}
"""

COSINE_TAGS_SQL = f"""
WITH {COLON_RATINGS_CTE}, {TAG_MOVIES_CTE}, {top_ten_neighbors_cte("colon", "cosine", 0.96, 1000, target=260)}
{_select_neighbors_sql(_TARGET_COLUMNS, "tag_movies", _SHARED_TAGS_EXPR)}
"""

TYPED_COSINE_FLAGS_SQL = f"""
WITH {VALID_RATINGS_CTE}, {CATALOG_CTE}, {top_ten_neighbors_cte("usable", "cosine", 0.97, 50, target=50)}
SELECT * EXCLUDE (title, neighbor_title), title, neighbor_title FROM (
  {_select_neighbors_sql(_TITLED_PAIR_COLUMNS, "catalog", _shared_flags_sql(0, 17))}
)
"""

FLAG_RERANKED_NEIGHBORS_SQL = f"""
WITH {SPACED_RATINGS_CTE}, {FLAG_MOVIES_CTE}, {top_ten_neighbors_cte("spaced", "cosine", 0.97, 50)}
{_select_neighbors_sql(_PAIR_COLUMNS, "flag_movies", _shared_flags_sql(0, 17))}
"""

TAG_RERANKED_NEIGHBORS_SQL = f"""
WITH {COLON_RATINGS_CTE}, {TAG_MOVIES_CTE}, {top_ten_neighbors_cte("colon", "cosine", 0.96, 10)}
{_select_neighbors_sql(_PAIR_COLUMNS, "tag_movies", _SHARED_TAGS_EXPR)}
"""

# Sort key and line-formatting expression for each type of report listing.
_SCORES_LISTING = "rank, concat_ws(chr(9), name, printf('score: %.9f', score), 'strength: ' || strength)"
_TITLES_LISTING = "content_rank, name"
_CONTENT_LISTING = "content_rank, name || ' ' || content_score"


def _report_sql(
    preset_name: str,
    rule: tuple[str, float, int],
    overlap_expr: str | None,
    *listings: str,
) -> str:
    name_expr = "coalesce(theirs.title, n.neighbor_id::TEXT) AS name"
    sections = " UNION ALL ".join(
        f"SELECT {section}, {listing} FROM shown"
        for section, listing in enumerate(listings, 1)
    )
    return f"""(
WITH {VALID_RATINGS_CTE}, {CATALOG_CTE}, {top_ten_neighbors_cte("usable", *rule, target=50)},
shown AS ({_select_neighbors_sql(name_expr, "catalog", overlap_expr)}),
lines(section, place, line) AS (
  SELECT 0, 0, 'Top 10 similar movies for ' || coalesce(max(title), '50')
  FROM catalog WHERE movie_id = 50
  UNION ALL {sections}
)
SELECT '{preset_name}' AS preset, row_number() OVER (ORDER BY section, place)::INT AS line_no, line
FROM lines
)"""


PRESET_REPORTS_SQL = " UNION ALL ".join(
    _report_sql(*preset)
    for preset in [
        (
            "cosine_flags",
            ("cosine", 0.97, 50),
            _shared_flags_sql(0, 17),
            _TITLES_LISTING,
        ),
        (
            "usernorm_flags",
            ("half_centered", 0.7, 50),
            _shared_flags_sql(1, 17),
            _SCORES_LISTING,
            _CONTENT_LISTING,
        ),
        (
            "centered_flags",
            ("centered", 0.7, 50),
            _shared_flags_sql(0, 18),
            _SCORES_LISTING,
            _CONTENT_LISTING,
        ),
        ("pearson", ("pearson", 0.5, 10), None, _SCORES_LISTING),
        ("cosine_tags", ("cosine", 0.96, 1000), _SHARED_TAGS_EXPR, _CONTENT_LISTING),
        ("cosine_tags_wide", ("cosine", 0.96, 10), _SHARED_TAGS_EXPR, _CONTENT_LISTING),
    ]
)
