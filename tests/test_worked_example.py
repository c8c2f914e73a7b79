"""Tests on a synthetic dataset of 23 ratings, small enough to verify by hand."""

from dataclasses import replace

import pytest

from reelkin.cli import main
from reelkin.operators.similarity import compute_pair_scores, compute_target_scores
from reelkin.plans.presets import PRESETS
from reelkin.plans.similar_movies import similar_movies
from tests.support import (
    make_df,
    make_ratings_df,
    read_stored_table,
    collect_sorted_rows,
)

HISTORIES = {
    1: {10: 5, 20: 4, 30: 5, 40: 3, 50: 1, 60: 5},
    2: {10: 3, 20: 2, 30: 3, 40: 3, 50: 4, 60: 3},
    3: {10: 4, 20: 5, 30: 4, 40: 3, 50: 2},
    4: {20: 1, 30: 1, 50: 5},
    5: {20: 3, 30: 3},
    6: {70: 4},
}
RATINGS = [
    (user_id, *movie_rating)
    for user_id, history in HISTORIES.items()
    for movie_rating in history.items()
]

GENRE_BY_FLAG_INDEX = {
    0: "unknown",
    1: "Action",
    5: "Comedy",
    8: "Drama",
    15: "Sci-Fi",
    18: "Western",
}
MOVIES = [
    (
        movie_id,
        title,
        [int(i in flag_indices) for i in range(19)],
        [GENRE_BY_FLAG_INDEX[i] for i in flag_indices],
    )
    for movie_id, title, flag_indices in [
        (10, "Alpha (1990)", [18]),
        (20, "Café Beta (1991)", [1, 15]),
        (30, "Gamma: The Return (1992)", [0, 1, 15, 18]),
        (40, '"Delta" Story, The (1993)', [0]),
        (50, "Epsilon (1994)", [5]),
        (60, "Zeta (1995)", [1, 18]),
        (70, "Eta (1996)", [8]),
    ]
]

# movie_a, movie_b, strength, cosine, pearson, half_centered, centered
EXPECTED_PAIRS_WITH_MOVIE_30 = [
    (10, 30, 3, 1.0, 1.0, 0.852350336, 1.0),
    (20, 30, 5, 0.974834873, 0.852802865, 0.395943793, 0.638647481),
    (30, 40, 3, 0.979795897, 0.0, -0.904374103, -0.957171856),
    (30, 50, 4, 0.619380104, -0.962140471, -0.482495514, -0.955067032),
    (30, 60, 2, 1.0, 1.0, 0.857492926, 1.0),
]
EXPECTED_HEADER = "Top 10 similar movies for Gamma: The Return (1992)"


@pytest.fixture(scope="module")
def ratings(spark):
    return make_ratings_df(spark, RATINGS)


@pytest.fixture(scope="module")
def entries(spark):
    schema = "entry_id bigint, movie_id bigint, title string, flags array<int>, tags array<string>"
    return make_df(
        spark, schema, [(entry_id, *movie) for entry_id, movie in enumerate(MOVIES)]
    )


@pytest.fixture
def run_on_text(spark, tmp_path, capsys):
    """Write the example data as Latin-1 text files, run a CLI command and return its stdout lines."""

    def run_cli(
        command: str, preset: str, *options: str, excluded_movie_id: int | None = None
    ) -> list[str]:
        catalog_movies = [movie for movie in MOVIES if movie[0] != excluded_movie_id]
        if "tags" in preset:
            rating_lines = ["{}::{}::{}::900000000".format(*row) for row in RATINGS]
            catalog_lines = [
                f"{movie_id}::{title}::{'|'.join(tags)}"
                for movie_id, title, _, tags in catalog_movies
            ]
        else:
            rating_lines = ["{}\t{}\t{}\t900000000".format(*row) for row in RATINGS]
            catalog_lines = [
                "|".join(map(str, [movie_id, title, "", "", "", *flags]))
                for movie_id, title, flags, _ in catalog_movies
            ]
        argv = [
            command,
            "--preset",
            preset,
            "--output",
            str(tmp_path / "out"),
            *options,
        ]
        for name, lines in (("ratings", rating_lines), ("catalog", catalog_lines)):
            (tmp_path / name).write_bytes("\r\n".join(lines).encode("latin-1"))
            argv += [f"--{name}", (tmp_path / name).as_uri()]
        assert main(argv) == 0
        return capsys.readouterr().out.splitlines()

    return run_cli


def test_pair_and_target_scores_match_expected(ratings):
    all_pairs = collect_sorted_rows(compute_pair_scores(ratings))
    assert len(all_pairs) == 15
    assert sum(pair[2] for pair in all_pairs) == 44
    assert [
        pair for pair in all_pairs if 30 in pair[:2]
    ] == EXPECTED_PAIRS_WITH_MOVIE_30
    assert (
        collect_sorted_rows(compute_target_scores(ratings, 30))
        == EXPECTED_PAIRS_WITH_MOVIE_30
    )


@pytest.mark.parametrize(
    ("preset", "changes", "by_score", "by_content"),
    [
        ("cosine_flags", {}, [10, 60, 40, 20], [20, 60, 40, 10]),
        ("usernorm_flags", {}, [60, 10], [60, 10]),
        ("centered_flags", {}, [10, 60], [60, 10]),
        ("cosine_tags", {}, [10, 60, 40, 20], [60, 20, 10, 40]),
        ("cosine_flags", {"strength_gt": 2}, [10, 40, 20], [20, 40, 10]),
        ("cosine_flags", {"score_gt": 1.0}, [], []),
        ("cosine_flags", {"k": 2}, [10, 60], [60, 10]),
    ],
)
def test_thresholds_are_exclusive_and_top_k_precedes_reranking(
    ratings, entries, preset, changes, by_score, by_content
):
    settings = replace(PRESETS[preset], target=30).with_rule(
        **{"strength_gt": 1} | changes
    )
    rows = similar_movies(ratings, entries, settings).collect()
    assert [
        row.neighbor_id for row in sorted(rows, key=lambda row: row.rank)
    ] == by_score
    assert [
        row.neighbor_id for row in sorted(rows, key=lambda row: row.content_rank)
    ] == by_content


@pytest.mark.parametrize(
    ("preset", "expected"),
    [
        (
            "cosine_flags",
            [
                "Caf Beta (1991)",
                "Zeta (1995)",
                '"Delta" Story, The (1993)',
                "Alpha (1990)",
            ],
        ),
        (
            "usernorm_flags",
            [
                "Zeta (1995)\tscore: 0.857492926\tstrength: 2",
                "Alpha (1990)\tscore: 0.852350336\tstrength: 3",
                "Zeta (1995) 1",
                "Alpha (1990) 0",
            ],
        ),
        (
            "pearson",
            [
                "Alpha (1990)\tscore: 1.000000000\tstrength: 3",
                "Zeta (1995)\tscore: 1.000000000\tstrength: 2",
                "Caf Beta (1991)\tscore: 0.852802865\tstrength: 5",
            ],
        ),
        (
            "cosine_tags",
            [
                "Zeta (1995) 2",
                "Caf Beta (1991) 2",
                "Alpha (1990) 1",
                '"Delta" Story, The (1993) 1',
            ],
        ),
    ],
)
def test_prints_report_from_text_files(run_on_text, preset, expected):
    assert run_on_text("similar", preset, "--target=30", "--strength-gt=1") == [
        EXPECTED_HEADER,
        *expected,
    ]


def test_report_without_neighbors_prints_only_header(run_on_text):
    assert run_on_text("similar", "cosine_flags", "--target=30") == [EXPECTED_HEADER]
    assert run_on_text("similar", "cosine_flags", "--target=99") == [
        "Top 10 similar movies for 99"
    ]


def test_report_falls_back_to_id_for_movie_missing_from_catalog(run_on_text):
    lines = run_on_text(
        "similar", "cosine_tags", "--target=30", "--strength-gt=1", excluded_movie_id=60
    )
    assert lines[-1] == "60 0"


def test_publishes_neighbors_from_text_files(spark, run_on_text, tmp_path):
    run_on_text("publish", "cosine_flags", "--strength-gt=1", "--partitions=3")
    neighbors = read_stored_table(spark, tmp_path / "out", "neighbors").filter(
        "movie_id = 30"
    )
    ranked_rows = collect_sorted_rows(neighbors.select("content_rank", "neighbor_id"))
    assert ranked_rows == [(1, 20), (2, 60), (3, 40), (4, 10)]
