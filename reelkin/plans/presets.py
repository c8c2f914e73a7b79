"""Preset configurations for the jobs that compute similar movies from raw text inputs."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from reelkin.operators.content import FlagOverlap, Overlap, TagOverlap, rerank
from reelkin.operators.neighbors import COSINE_RULE, PEARSON_RULE, NeighborRule
from reelkin.operators.report import CONTENT, SCORES, TITLES, Listing
from reelkin.sources.formats import (
    COLON_RATINGS,
    FLAG_CATALOG,
    SPACED_RATINGS,
    TAG_CATALOG,
    TITLE_CATALOG,
    LineFormat,
)

DEFAULT_TARGET = 50


@dataclass(frozen=True)
class Preset:
    """Settings for neighbor selection, optional genre re-ranking, input formats and reporting.

    ``target`` and ``partitions`` (the minimum number of shuffle partitions) apply only to
    single-movie runs.
    """

    rule: NeighborRule
    overlap: Overlap | None
    listings: tuple[Listing, ...]
    rating_format: LineFormat = SPACED_RATINGS
    catalog_format: LineFormat = FLAG_CATALOG
    target: int = DEFAULT_TARGET
    partitions: int | None = None

    def rerank(self, neighbors: DataFrame, entries: DataFrame) -> DataFrame:
        """Re-rank neighbors by genre overlap, or return them unchanged if ``overlap`` is unset."""
        return rerank(neighbors, entries, self.overlap) if self.overlap else neighbors

    def with_rule(self, **overrides: object) -> "Preset":
        """Return a copy of this preset with the given rule fields (e.g. thresholds) overridden."""
        return replace(self, rule=replace(self.rule, **overrides))


# Cosine similarity, re-ranked by all genre flags except the last.
COSINE_FLAGS = Preset(COSINE_RULE, FlagOverlap(range(0, 18)), (TITLES,))

# Cosine with one side mean-centered, re-ranked by all genre flags except the first and last.
USERNORM_FLAGS = Preset(
    NeighborRule("half_centered", score_gt=0.7, strength_gt=50),
    FlagOverlap(range(1, 18)),
    (SCORES, CONTENT),
)

# A more principled variant of USERNORM_FLAGS: centers both sides and uses all genre flags.
CENTERED_FLAGS = Preset(
    NeighborRule("centered", score_gt=0.7, strength_gt=50),
    FlagOverlap(),
    (SCORES, CONTENT),
)

# Pearson correlation, without re-ranking.
PEARSON = Preset(PEARSON_RULE, None, (SCORES,), catalog_format=TITLE_CATALOG)

# Cosine similarity on the large '::'-delimited exports, re-ranked by genre tags.
COSINE_TAGS = Preset(
    NeighborRule("cosine", score_gt=0.96, strength_gt=1000),
    TagOverlap(),
    (CONTENT,),
    rating_format=COLON_RATINGS,
    catalog_format=TAG_CATALOG,
    target=260,
    partitions=100,
)

# COSINE_TAGS for the full catalog. The strength threshold is lower because few movies outside
# the most popular reach 1,000 co-ratings.
COSINE_TAGS_WIDE = replace(COSINE_TAGS.with_rule(strength_gt=10), partitions=None)

PRESETS = {
    "cosine_flags": COSINE_FLAGS,
    "usernorm_flags": USERNORM_FLAGS,
    "centered_flags": CENTERED_FLAGS,
    "pearson": PEARSON,
    "cosine_tags": COSINE_TAGS,
    "cosine_tags_wide": COSINE_TAGS_WIDE,
}
