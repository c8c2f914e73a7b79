"""Small input tables covering edge cases. All ratings, titles and malformed lines are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
POPULAR_MOVIE_IDS = [50, 260, 7, LARGEST, -3, 300]
MOVIE_IDS = [*POPULAR_MOVIE_IDS, SMALLEST, 0, *range(100, 150)]
UNLISTED_MOVIE_IDS = (7, 149)
GENRES = [
    "Chase",
    "chase",
    " Chase",
    "Farce ",
    "Fable\r",
    "",
    "Féerie",
    "Quest",
    "Heist",
    "Revue",
]

_START = datetime(2022, 11, 1, tzinfo=timezone.utc)
_NEW_YEAR = datetime(2025, 1, 1, tzinfo=timezone.utc)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    return {
        "ratings": _make_ratings(rng),
        "movies": _make_movies(rng),
        "rating_changes": _make_rating_changes(rng),
        "similar_requests": _make_requests(rng),
        "spaced_rating_lines": _rating_lines(rng, ["\t", " ", " \t\x0b"], copies=1),
        "colon_rating_lines": _rating_lines(rng, ["::", " :: "], copies=35),
        "flag_catalog_lines": _make_flag_lines(rng),
        "tag_catalog_lines": _make_tag_lines(rng),
    }


def _make_correlated_ratings(rng: random.Random) -> list[tuple[int, int, float]]:
    """Generate ratings with a consistent per-user bias, so that movies correlate."""
    rows = []
    for user in [LARGEST, SMALLEST, *range(200)]:
        base_rating = rng.choice([2, 3, 4.5])
        movie_pool = MOVIE_IDS[6 + user % 4 * 9 :][:9]
        rated_movies = rng.sample(POPULAR_MOVIE_IDS, 5) + rng.sample(
            movie_pool, rng.randint(0, 8)
        )
        rated_movies += rng.sample(MOVIE_IDS, 1)
        rows += [
            (user, movie, base_rating + rng.choice([-0.5, 0, 0, 0.5]))
            for movie in rated_movies
        ]
    # A few heavy users rate most of the catalogue and give similar ratings.
    for user in range(300, 306):
        rated_movies = rng.sample(MOVIE_IDS, 42)
        rows += [
            (user, movie, movie % 4 + rng.choice([1, 1.5])) for movie in rated_movies
        ]
    # Rate popular movies higher than the rest, so that mean-centred scores are high too.
    return [
        (user, movie, rating + 2 * (movie in POPULAR_MOVIE_IDS))
        for user, movie, rating in rows
    ]


def _make_ratings(rng: random.Random) -> list[tuple]:
    rows = []
    for user, movie, rating in _make_correlated_ratings(rng):
        session_offset = timedelta(days=user % 97 * 6 + (rng.random() < 0.3) * 200)
        rated_at = (
            _START
            + session_offset
            + timedelta(seconds=rng.choice([0, 1800, 3600, 3601, 50_000]))
        )
        load_date = rated_at.date() + timedelta(days=rng.choice([0, 0, 1, 2, 40]))
        rows.append(
            (user, movie, rating, rated_at if rng.random() > 0.03 else None, load_date)
        )
    rows += rng.sample(rows, 60)
    cutoff_date = date(2024, 7, 1)
    cutoff = datetime(2024, 7, 1, tzinfo=timezone.utc)
    rows += [
        (900, movie, 4.0, cutoff, cutoff_date) for movie in (147, 148) for _ in range(4)
    ]
    rows += [
        (None, 50, 4.0, cutoff, cutoff_date),
        (1, None, 4.0, cutoff, cutoff_date),
        (None, None, None, None, date(2021, 1, 1)),
        (1, 50, None, cutoff, cutoff_date),
        (2, 50, float("nan"), cutoff, cutoff_date),
        (3, 50, float("inf"), cutoff, date(2026, 1, 1)),
        (4, 50, float("-inf"), cutoff, cutoff_date),
        (901, 50, 0.0, cutoff, cutoff_date),
        (901, 9000, 0.0, cutoff - timedelta(microseconds=1), cutoff_date),
        (
            902,
            9001,
            -1.0,
            datetime(1969, 12, 28, 23, 59, tzinfo=timezone.utc),
            cutoff_date,
        ),
        (903, 50, 10.0, None, cutoff_date),
    ]
    rng.shuffle(rows)
    return rows


def _make_catalog_ids(rng: random.Random) -> list[int]:
    """Return movie ids in catalogue order, with some missing, some unrated and some duplicated."""
    ids = [movie for movie in MOVIE_IDS if movie not in UNLISTED_MOVIE_IDS] + list(
        range(500, 520)
    )
    return ids + [50, 260, 260] + rng.sample(ids, 12)


def _make_title(rng: random.Random, movie: int) -> str:
    if movie in POPULAR_MOVIE_IDS:
        return rng.choice([f"Café {movie}", f" CAFÉ {movie} "])
    return rng.choice(
        [f"Café {movie}", f" CAFÉ {movie} ", f'"{movie}" 映画', "Twin (1999)", ""]
    )


def _make_tags(rng: random.Random) -> list[str]:
    return rng.choices(GENRES, k=rng.choice([1, 1, 2, 3, 4, 25]))


def _make_movies(rng: random.Random) -> list[tuple]:
    ids = _make_catalog_ids(rng)
    rows = []
    for entry_id, movie in zip(rng.sample(range(-500, 500), len(ids)), ids):
        flags = rng.choices(
            [0, 1, 2, None], [20, 5, 1, 1], k=rng.choice([19, 19, 19, 3, 22])
        )
        rows.append(
            (
                entry_id,
                movie,
                _make_title(rng, movie) if rng.random() > 0.1 else None,
                None,
                flags if rng.random() > 0.2 else None,
                rng.choice(
                    [
                        _make_tags(rng),
                        _make_tags(rng),
                        [None, *_make_tags(rng)],
                        [],
                        None,
                    ]
                ),
            )
        )
    return rows


def _make_rating_changes(rng: random.Random) -> list[tuple]:
    rows = [
        (
            change_id,
            rng.choices(["upsert", "delete", "UPSERT", None], [12, 8, 1, 1])[0],
            rng.choice([*range(12), LARGEST, 900, 950, None]),
            rng.choice([*POPULAR_MOVIE_IDS, 100, 147, 148, 9500, None]),
            rng.choice([0.0, 1.0, 2.5, 4.0, 5.0, 5.0, None, float("nan")]),
            _NEW_YEAR + timedelta(days=rng.choice([-2000, 0, 1, 2])),
        )
        for change_id in range(400)
    ]
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def _make_requests(rng: random.Random) -> list[tuple]:
    rows = [
        (
            request_id,
            rng.choice([*POPULAR_MOVIE_IDS, 100, 120, 500, None]),
            rng.choice(
                ["cosine", "pearson", "half_centered", "centered"] * 3
                + ["Cosine", None]
            ),
            rng.choice([-1.0, 0.0, 0.5, 0.97, 1.0, None]),
            rng.choice([-1, 0, 10, 50, 2**31 - 1, None]),
            rng.choice([1, 3, 10, 10, 11, 100, 1001, 2**31 - 1, 0, -1, None]),
            _NEW_YEAR,
        )
        for request_id in range(250)
    ]
    return rows + rng.sample(rows, 40)


def _rating_lines(
    rng: random.Random, separators: list[str], copies: int
) -> list[tuple]:
    def format_line(*fields: object) -> str:
        return rng.choice(separators).join(map(str, fields))

    lines = [
        rng.choice(["", "", "\t"])
        + format_line(*rating_row, *rng.choice([(), (1700000000,), ("x", "révu")]))
        + rng.choice(["", "", "\r"])
        for rating_row in _make_correlated_ratings(rng)
    ]
    lines += [format_line(77, movie, 4) for movie in POPULAR_MOVIE_IDS] * copies
    lines += [
        format_line("+007", "050", rating)
        for rating in ("4.", ".5", "+4e0", "-0", "25E-1")
    ]
    lines += [
        format_line(1, 50, invalid_rating)
        for invalid_rating in ("NaN", "Infinity", "3,5", "4f", "0x1p2", "1e999", ".")
    ]
    lines += [
        format_line(invalid_id, 50, 4)
        for invalid_id in ("1.0", '"1"', 2**63, "١", "1\x00", "-", "1 ")
    ]
    lines += [
        "",
        " \t",
        "\r",
        format_line(1, 50),
        "1\xa050\xa04",
        "1,50,4",
        "1:::50::4",
        "1::::4",
    ]
    rng.shuffle(lines)
    return [
        (line_number, f"export-{line_number % 3}.txt", text)
        for line_number, text in enumerate(lines)
    ]


def _make_flag_lines(rng: random.Random) -> list[tuple]:
    def format_line(movie: object, title: str, last_flag: object = 1) -> str:
        flags = rng.choices(["0", "1", " 2 "], [10, 6, 1], k=18)
        return "|".join(
            [str(movie), title, "01-Jan-1999", "", "link", *flags, str(last_flag)]
        )

    suffixes = ["", "\r", "|x"]
    lines = [
        format_line(movie, _make_title(rng, movie)) + rng.choice(suffixes)
        for movie in _make_catalog_ids(rng)
    ]
    lines += [
        "",
        "300|Title Only",
        "300",
        format_line("m1", "Bad Id"),
        format_line(-3, "Split|Title"),
    ]
    lines += [format_line(50, "Bad Flag", "x"), format_line(50, "Huge Flag", 2**31)]
    return list(enumerate(lines))[::-1]


def _make_tag_lines(rng: random.Random) -> list[tuple]:
    lines = [
        f"{movie}::{_make_title(rng, movie)}::{'|'.join(_make_tags(rng))}"
        for movie in _make_catalog_ids(rng)
    ]
    lines += ["", "300::No Tags", "x::Bad Id::Farce"]
    lines += [" 0100 ::Ends In:::Farce::extra", "101::A|B::"]
    return list(enumerate(lines))[::-1]
