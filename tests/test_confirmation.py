"""Test validating one export's neighbors against another export, using synthetic text files."""

import re
from unittest import mock

import pytest

from reelkin.cli import main
from reelkin.plans import confirmation
from reelkin.sources.formats import COLON_RATINGS, filter_parsed_lines, parse_lines
from reelkin.sources.lines import read_lines
from tests.support import read_stored_table, collect_sorted_rows


@pytest.fixture
def command(tmp_path) -> list[str]:
    titles = ["First", "Twin", "Rival", "Rare", "Unrated", "Lonely"]
    other_ratings = {11: (5, 1), 12: (5, 1), 13: (1, 5), 14: (4,)}
    files = {
        "spaced": [f"{user} {movie} 4" for user in (1, 2) for movie in range(1, 7)]
        + ["1 x 4"],
        "flags": [
            f"{movie}|{title}|||" + "|0" * 19 for movie, title in enumerate(titles, 1)
        ],
        "colon": [
            f"{u}::{movie}::{r}"
            for movie in other_ratings
            for u, r in enumerate(other_ratings[movie])
        ],
        "tags": [
            f"{movie}::{title.upper()}::" for movie, title in enumerate(titles[:-1], 11)
        ],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    path_args = [f"--{name}={tmp_path / name}" for name in files]
    threshold_args = ["--strength-gt=1", "--other-strength-gt=1"]
    return [
        "confirm",
        *path_args,
        *threshold_args,
        f"--output={tmp_path / 'out'}",
        "--partitions=3",
    ]


def test_report_includes_status_for_each_neighbor(spark, tmp_path, command):
    confirmation_spy = mock.Mock(wraps=confirmation.second_opinions)
    with mock.patch.object(confirmation, "second_opinions", confirmation_spy):
        assert main(command) == 0
    output_dir = tmp_path / "out"
    neighbors = read_stored_table(spark, output_dir, "neighbors").filter("movie_id = 1")
    assert collect_sorted_rows(
        neighbors.select("neighbor_id", "other_score", "other_strength", "status")
    ) == [
        (2, 1.0, 2, "confirmed"),
        (3, round(10 / 26, 9), 2, "refuted"),
        (4, 1.0, 1, "thin"),
        (5, None, 0, "thin"),
        (6, None, None, "unmatched"),
    ]
    report = "".join(
        file.read_text() for file in output_dir.glob("report/*/part-*.txt")
    )
    assert (
        "Top 10 similar movies for First\n"
        "Twin\tscore: 1.000000000\tstrength: 2\tconfirmed\n"
        "Rival\tscore: 1.000000000\tstrength: 2\trefuted\n"
    ) in report
    assert collect_sorted_rows(
        read_stored_table(spark, output_dir, "quarantine").drop("file_name")
    ) == [("spaced_rating_lines", 13, "1 x 4", "bad_id")]
    assert {table_dir.name for table_dir in output_dir.iterdir()} == {
        "neighbors",
        "report",
        "quarantine",
    }

    plan = (
        confirmation_spy.call_args.args[0]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    exchanges = re.findall(r"hashpartitioning\((user_id|movie_a)#[^)]*, (\d+)\)", plan)
    assert set(exchanges) == {("user_id", "3"), ("movie_a", "3")}


def test_strict_mode_fails_before_writing_output(spark, tmp_path, command, capsys):
    assert main([*command, "--strict"]) == 1
    assert "spaced:13: bad_id" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_filtering_parsed_lines_does_not_repeat_split(spark, tmp_path, command):
    parsed = parse_lines(read_lines(spark, str(tmp_path / "colon")), COLON_RATINGS)
    valid_df = filter_parsed_lines(parsed, "reason IS NULL").filter(
        "user_id > 0 AND movie_id > 0"
    )
    plan = valid_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
    assert valid_df.count() == 3
