"""DuckDB reference query for the job that validates neighbours across rating exports."""

from reelkin.plans.common_sql import pair_scores_cte, top_ten_neighbors_cte
from reelkin.plans.loading_sql import (
    COLON_RATINGS_CTE,
    ID_MAPPING_CTE,
    SPACED_RATINGS_CTE,
)

CONFIRMED_NEIGHBORS_SQL = f"""
WITH {SPACED_RATINGS_CTE}, {COLON_RATINGS_CTE}, {ID_MAPPING_CTE}, {top_ten_neighbors_cte("spaced", "cosine", 0.97, 50)},
{pair_scores_cte("colon", "other")},
matches AS (SELECT * FROM id_mapping WHERE source = 'flag' AND status = 'matched')
SELECT n.*, o.cosine AS other_score,
       CASE WHEN own.match_id IS NOT NULL AND theirs.match_id IS NOT NULL
            THEN coalesce(o.strength, 0) END AS other_strength,
       CASE WHEN other_strength IS NULL THEN 'unmatched' WHEN other_strength <= 1000 THEN 'thin'
            WHEN other_score > 0.96 THEN 'confirmed' ELSE 'refuted' END AS status
FROM neighbors n
LEFT JOIN matches own ON own.movie_id = n.movie_id
LEFT JOIN matches theirs ON theirs.movie_id = n.neighbor_id
LEFT JOIN other_both_ways o ON o.movie_id = own.match_id AND o.neighbor_id = theirs.match_id
"""
