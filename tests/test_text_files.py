"""Tests for reading, parsing and loading text files. The malformed lines are synthetic."""

import gzip

import pytest

from reelkin.cli import main
from reelkin.plans.loading import load_catalog, load_ratings, validate_inputs
from reelkin.sources.formats import (
    COLON_RATINGS,
    FLAG_CATALOG,
    SPACED_RATINGS,
    TAG_CATALOG,
    MalformedInputError,
    parse_lines,
)
from reelkin.sources.lines import LINES_SCHEMA, ChangedInputError, read_lines
from reelkin.storage.quarantine import quarantined
from tests.support import (
    make_df,
    stopped_while_writing,
    read_stored_table,
    collect_sorted_rows,
    write_tables,
    count_commits,
)


def parse(spark, line_format, lines, *columns):
    lines_df = make_df(
        spark, LINES_SCHEMA, [("input", *line) for line in enumerate(lines)]
    )
    parsed_df = parse_lines(lines_df, line_format)
    assert parsed_df.schema.simpleString() == line_format.parsed_schema().simpleString()
    return [
        row[1:] for row in collect_sorted_rows(parsed_df.select("line_no", *columns))
    ]


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_parses_well_formed_rating_lines(spark):
    lines = [
        "1\t30\t5\t900",
        "\t 1 \x0b30  3.5\r",
        "+007 -0 +4e0 x y",
        "1 30 .5",
        "1 30 4.",
    ]
    assert parse(
        spark, SPACED_RATINGS, lines, "user_id", "movie_id", "rating", "reason"
    ) == [
        (1, 30, 5.0, None),
        (1, 30, 3.5, None),
        (7, 0, 4.0, None),
        (1, 30, 0.5, None),
        (1, 30, 4.0, None),
    ]


def test_reports_first_matching_rejection_reason(spark):
    reason_by_line = {
        "": "blank",
        " \t\r": "blank",
        "1::30": "too_few_fields",
        "\xa0": "too_few_fields",
        "user::movie::rating": "bad_id",
        "1.0::30::4": "bad_id",
        "1:::30::4": "bad_id",
        "1::9223372036854775808::4": "bad_id",
        "1::30::": "bad_rating",
        "1::30::4f": "bad_rating",
        "1::30::NaN": "bad_rating",
        "1::30::1e999": "bad_rating",
    }
    assert (
        dict(parse(spark, COLON_RATINGS, reason_by_line, "line", "reason"))
        == reason_by_line
    )


def test_parses_catalog_fields(spark):
    flag_lines = [
        "1|A|||" + "|2" * 19 + "|more",
        "1|A|||" + "|0" * 18,
        "1|A|||" + "|0" * 18 + "|",
    ]
    assert parse(spark, FLAG_CATALOG, flag_lines[:1], "flags") == [([2] * 19,)]
    assert parse(spark, FLAG_CATALOG, flag_lines[1:], "reason") == [
        ("too_few_fields",),
        ("bad_flag",),
    ]
    tag_lines = ['1::"A" B: C::X | y|X\r', "2::A|B::"]
    assert parse(spark, TAG_CATALOG, tag_lines, "title", "tags") == [
        ('"A" B: C', ["X", " y", "X"]),
        ("A|B", [""]),
    ]


def test_line_numbers_are_preserved_across_splits_and_files(spark, inbox, small_splits):
    content = "".join(f"{line_no}\n" for line_no in range(1, 5001)).encode()
    (inbox / "a.txt").write_bytes(content)
    (inbox / "b.txt").write_bytes(content)
    (inbox / "c.txt.gz").write_bytes(gzip.compress(content))
    lines_df = read_lines(spark, str(inbox))
    assert lines_df.rdd.getNumPartitions() > 10
    assert sum(file.endswith(".txt") for file in lines_df.inputFiles()) == 2
    assert (
        lines_df.filter("line_no = bigint(line)").count() == lines_df.count() == 15_000
    )


def test_reads_latin1_and_utf8_and_splits_only_on_line_feeds(spark, inbox):
    (inbox / "mixed").write_bytes(b"Caf\xe9\r\nCaf\xc3\xa9\n\na\rb")
    lines_df = read_lines(spark, str(inbox)).select("line_no", "line")
    assert collect_sorted_rows(lines_df) == [
        (1, "Café\r"),
        (2, "Café"),
        (3, ""),
        (4, "a\rb"),
    ]


def test_catalog_is_ordered_by_file_then_line(spark, inbox, output_dir):
    (inbox / "2.dat").write_text("1::Lást::C\n", encoding="latin-1")
    (inbox / "1.dat").write_text("1::First::A\nbroken\n1::Second::B|A\n")
    movies = load_catalog(spark, str(inbox), TAG_CATALOG, output_dir)
    assert collect_sorted_rows(movies) == [(1, "Lst", ["A", "B", "A", "C"], 3)]
    quarantined_df = quarantined(read_stored_table(spark, output_dir, "catalog_lines"))
    errors_df = quarantined_df.select("line_no", "line", "reason")
    assert collect_sorted_rows(errors_df) == [(2, "broken", "too_few_fields")]


def test_text_files_are_loaded_exactly_once(spark, inbox, output_dir):
    def load():
        return collect_sorted_rows(
            load_ratings(spark, str(inbox), SPACED_RATINGS, output_dir)
        )

    (inbox / "day 1+2 100%.txt").write_text("1 10 4\n1 10 4\n")
    (inbox / "all bad.txt").write_text("oops\n")
    assert load() == [(2, 1, 10, 4.0), (3, 1, 10, 4.0)]

    (inbox / "day [3].txt").write_text("2 10 5\n")
    with stopped_while_writing("ratings"):
        load()
    assert load() == load() == [(2, 1, 10, 4.0), (3, 1, 10, 4.0), (4, 2, 10, 5.0)]
    assert count_commits(output_dir, "ratings") == 2
    assert collect_sorted_rows(
        quarantined(read_stored_table(spark, output_dir, "ratings")).select("line")
    ) == [("oops",)]

    (inbox / "day [3].txt").write_text("2 10 5\n3 10 1\n")
    with pytest.raises(ChangedInputError, match="had 7 bytes"):
        load()


def test_line_table_files_are_loaded_exactly_once(spark, tmp_path, output_dir):
    path = str(tmp_path / "colon_rating_lines.parquet")
    write_tables(tmp_path, colon_rating_lines=[(1, "a", "1::10::4")])
    load_ratings(spark, path, COLON_RATINGS, output_dir)
    write_tables(
        tmp_path, colon_rating_lines=[(2, "b", "2::10::5"), (3, "a", "3::10::1")]
    )
    loaded_df = load_ratings(spark, path, COLON_RATINGS, output_dir)
    assert collect_sorted_rows(loaded_df) == [
        (1, 1, 10, 4.0),
        (2, 2, 10, 5.0),
        (3, 3, 10, 1.0),
    ]


def test_strict_load_fails_before_writing(spark, inbox, output_dir, capsys):
    (inbox / "ratings.txt").write_text("1 10 4\n1 ten 4\n")
    command = ["load", "--format=spaced", "--input", str(inbox), "--output", output_dir]
    assert main([*command, "--strict"]) == 1
    assert "ratings.txt:2: bad_id: '1 ten 4'" in capsys.readouterr().err
    assert count_commits(output_dir, "ratings") == 0
    assert main(command) == 0


def test_strict_validation_fails_after_writing_results(spark, inbox, output_dir):
    (inbox / "ratings").write_text("1 10 4\n\n\n")
    (inbox / "movies").write_text("1::A::B\n")
    (inbox / "flags").write_text("")
    file_names = {
        SPACED_RATINGS: "ratings",
        TAG_CATALOG: "movies",
        FLAG_CATALOG: "flags",
    }
    paths = {line_format: str(inbox / name) for line_format, name in file_names.items()}
    with pytest.raises(MalformedInputError, match="blank"):
        validate_inputs(spark, paths, output_dir, strict=True)
    assert collect_sorted_rows(
        read_stored_table(spark, output_dir, "malformed").select("line_no")
    ) == [(2,), (3,)]
    assert collect_sorted_rows(read_stored_table(spark, output_dir, "line_counts")) == [
        ("flag_catalog_lines", 0, 0),
        ("spaced_rating_lines", 1, 2),
        ("tag_catalog_lines", 1, 0),
    ]
