import random
from collections import Counter

import pytest

from reelkin.llm.jobs import read_corpus_table
from reelkin.llm.quality import QualityRule, assess_quality, filter_quality_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    generate_text,
    uses_python_workers,
    split_words,
)

GOOD_TEXT = generate_text(1, 200, 20)
# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "n_words": generate_text(2, 49),
    "repeat_word_ratio": f"{generate_text(3, 40)} " * 2,
    "mean_word_length": GOOD_TEXT.replace("ka", "ka" * 30),
    "symbol_ratio": GOOD_TEXT.replace("a", "a#"),
    "stop_word_ratio": " ".join(word for word in GOOD_TEXT.split() if len(word) > 3),
    "dup_line_ratio": "\nmenu\nmenu\n".join(GOOD_TEXT.split("\n")),
    "bullet_line_ratio": "- " + GOOD_TEXT.replace("\n", "\n  • "),
    "ellipsis_line_ratio": GOOD_TEXT.replace("\n", "... \r\n"),
}


def compute_text_stats(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        pos for pos, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_stats_match_python_reference(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "😀\n",
        "<#>\t",
        "\n",
        " \x0b",
        "\xa0",
        "\r\n",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(LOW_QUALITY_TEXTS.values()),
        (50, generate_text(4, 70_000, 3)),
    ]
    rows += [
        (100 + size, "".join(rng.choices(fragments, k=size))) for size in range(80)
    ]
    result_df = assess_quality(documents(spark, rows, "n_words", "kept"))
    stats_df = result_df[
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ]
    assert bag(stats_df) == bag(
        (doc_id, *compute_text_stats(text)) for doc_id, text in rows
    )
    assert not uses_python_workers(result_df)


def test_each_rule_flags_only_its_low_quality_example(spark):
    result_df = assess_quality(
        documents(spark, list(enumerate([GOOD_TEXT, *LOW_QUALITY_TEXTS.values()])))
    ).sort("doc_id")
    assert [(row.failed_rules, row.kept) for row in result_df.collect()] == [
        ([], True),
        *(([metric], False) for metric in LOW_QUALITY_TEXTS),
    ]


def test_filter_preserves_passing_rows_and_columns(spark):
    valid_rows = [(1, GOOD_TEXT), (1, GOOD_TEXT), (None, generate_text(5, 50))]
    filtered_df = filter_quality_documents(
        documents(spark, [*valid_rows, *EDGE_CASE_ROWS], "kept", "n_words")
    )
    assert bag(filtered_df) == bag((*row, "kept", "n_words") for row in valid_rows)
    assert assess_quality(documents(spark, [])).count() == 0


def test_quality_rules_are_configurable(spark):
    docs_df = documents(spark, [(1, "Och så"), (2, "och en två"), (3, "the end")])
    rules = [
        QualityRule("n_words", at_most=2),
        QualityRule("stop_word_ratio", at_least=0.5),
    ]
    assert bag(filter_quality_documents(docs_df, rules, ["och"])) == bag(
        [(1, "Och så")]
    )
    with pytest.raises(ValueError, match="no such measure"):
        assess_quality(docs_df, [QualityRule("beauty")])


def test_quality_assessment_agrees_with_sample_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    confusion_matrix = bag(
        assess_quality(docs_df)
        .join(labels_df, "doc_id")
        .filter("n_words >= 50")["quality", "kept"]
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
