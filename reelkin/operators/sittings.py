"""Co-ratings made by the same user within a time window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from reelkin.operators.pairs import CO_RATINGS, aggregate_to_cells
from reelkin.operators.tiles import tiled_join


def count_ratings_by_timestamp(ratings: DataFrame) -> DataFrame:
    """Return the row count ``n`` per user, movie and ``rated_at``, excluding null timestamps."""
    return aggregate_to_cells(
        ratings.filter("rated_at IS NOT NULL"), CO_RATINGS, apart=["rated_at"]
    )


def find_co_ratings_in_window(
    new_cells: DataFrame, existing_cells: DataFrame, within_seconds: int
) -> DataFrame:
    """Return the co-ratings that ``new_cells`` form with each other and with ``existing_cells``.

    Each row has ``movie_a``, ``movie_b``, ``strength`` and ``last_rated_at``. The join key is the
    user and a time bucket, which avoids a full self-join of a long rating history.
    """
    window_micros = within_seconds * 1_000_000
    bucket_micros = max(4 * window_micros, 1)

    def time_bucket_sql(offset_micros: int) -> str:
        return f"(unix_micros(rated_at) + {offset_micros}) DIV {bucket_micros}"

    overlapping_buckets = expr(
        f"explode(sequence({time_bucket_sql(-window_micros)}, {time_bucket_sql(window_micros)}))"
    )
    all_cells = new_cells.withColumn("is_new", lit(True)).unionByName(
        existing_cells.withColumn("is_new", lit(False))
    )
    candidates = tiled_join(
        new_cells.withColumn("stretch", overlapping_buckets),
        all_cells.withColumn("stretch", expr(time_bucket_sql(0))),
        ["user_id", "stretch"],
        ["movie_id", "rated_at"],
    )
    # Deduplicate pairs of new cells, which the join emits in both directions.
    deduplicated = candidates.filter(
        "if(b.is_new, a.movie_id < b.movie_id, a.movie_id != b.movie_id)"
    )
    in_window = deduplicated.filter(
        f"abs(unix_micros(a.rated_at) - unix_micros(b.rated_at)) <= {window_micros}"
    )
    return in_window.selectExpr(
        "least(a.movie_id, b.movie_id) AS movie_a",
        "greatest(a.movie_id, b.movie_id) AS movie_b",
        "a.n * b.n AS strength",
        "greatest(a.rated_at, b.rated_at) AS last_rated_at",
    )
