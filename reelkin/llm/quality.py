"""Document quality filtering: threshold rules compiled into one projection of built-in functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelkin.llm.frames import bind_once, null_to_empty

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by are this at from have not
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par avec pas sur au
    el y los las se del por con no una su para es al lo
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds for one of the metrics computed by ``assess_quality``."""

    measure: str
    at_least: float = -inf
    at_most: float = inf


BASE_RULES = (
    QualityRule("n_words", at_least=50),
    QualityRule("repeat_word_ratio", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", at_least=2.5, at_most=12),
    QualityRule("symbol_ratio", at_most=0.25),
    QualityRule("stop_word_ratio", at_least=0.03),
    QualityRule("dup_line_ratio", at_most=0.5),
    QualityRule("bullet_line_ratio", at_most=0.9),
    QualityRule("ellipsis_line_ratio", at_most=0.5),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, quality metrics, ``failed_rules`` and a ``kept`` flag for each row.

    Words are split on ASCII whitespace, and lines without words are ignored. The counts are
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_stop_words``, ``n_repeat_words`` (words in a
    repeated trigram), ``n_lines``, ``n_dup_lines``, ``n_bullet_lines`` and ``n_ellipsis_lines``.
    The ratios used in ``RULES`` are these counts divided by the word or line count.

    All metrics are 0 for null or blank text, and long texts are never truncated. Rows are evaluated
    independently, regardless of id. Other columns are ignored; empty input returns no rows.
    """
    # A generator keeps Spark from copying the whole expression into each output column.
    return docs.select(
        "doc_id", inline(array(_evaluate_text(col("text"), rules, stop_words)))
    )


def filter_quality_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with all columns unchanged."""
    return docs.filter(_evaluate_text(col("text"), rules, stop_words)["kept"])


def _evaluate_text(
    text: Column, rules: Sequence[QualityRule], stop_words: Sequence[str]
) -> Column:
    """Build a struct of the text's quality metrics and rule results."""
    text = null_to_empty(text)
    tokenized = struct(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )

    def evaluate_tokens(tokens: Column) -> Column:
        counts = _compute_text_counts(
            text, tokens["words"], tokens["lines"], stop_words
        )
        return bind_once(
            _named_struct(counts),
            lambda row: _apply_rules({name: row[name] for name in counts}, rules),
        )

    return bind_once(tokenized, evaluate_tokens)


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> dict[str, Column]:
    def ends_with_ellipsis(line: Column) -> Column:
        line = rtrim(line, lit(" \t\r"))
        return line.endswith("...") | line.endswith("…")

    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > 3, _count_repeated_trigram_words(words)
        ).otherwise(0),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_lines": size(lines),
        "n_bullet_lines": size(F.filter(lines, lambda line: line.rlike(r"^\s*[-*•]"))),
        "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _apply_rules(counts: dict[str, Column], rules: Sequence[QualityRule]) -> Column:
    def ratio_per(denominator: str, numerator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    metrics = counts | {
        "mean_word_length": ratio_per("n_words", "word_chars"),
        "symbol_ratio": ratio_per("n_words", "n_symbols"),
        "stop_word_ratio": ratio_per("n_words", "n_stop_words"),
        "repeat_word_ratio": ratio_per("n_words", "n_repeat_words"),
        "dup_line_ratio": ratio_per("n_lines", "n_dup_lines"),
        "bullet_line_ratio": ratio_per("n_lines", "n_bullet_lines"),
        "ellipsis_line_ratio": ratio_per("n_lines", "n_ellipsis_lines"),
    }
    if unknown := {rule.measure for rule in rules} - metrics.keys():
        raise ValueError(f"no such measure: {', '.join(sorted(unknown))}")
    rule_checks = [
        when(~metrics[rule.measure].between(rule.at_least, rule.at_most), rule.measure)
        for rule in rules
    ]
    failed_rules = array_compact(array(rule_checks).cast("array<string>"))
    return _named_struct(
        metrics | {"failed_rules": failed_rules, "kept": size(failed_rules) == 0}
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes equal trigrams adjacent. Each trigram's hash and position are first packed into a
    long, which is cheap to sort; the few trigrams with a duplicate hash are then compared exactly.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def pack_hash_and_position(pos: Column) -> Column:
        return shiftleft(xxhash64(*trigram_at(pos)), 32).bitwiseOR(pos)

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *trigram_at(pos)).alias("wording"), pos.alias("at")
        )

    def accumulate_coverage(acc: Column, pos: Column) -> Column:
        return array(acc[0] + least(lit(3), pos - acc[1]), pos)

    packed_trigrams = transform(
        sequence(lit(0), size(words) - 3), pack_hash_and_position
    )
    candidates = _filter_duplicates_by_key(
        packed_trigrams, lambda packed: shiftright(packed, 32)
    )
    repeated = _filter_duplicates_by_key(
        transform(candidates, unpack_trigram), lambda trigram: trigram["wording"]
    )
    return aggregate(
        sort_array(repeated["at"]), array(lit(0), lit(-3)), accumulate_coverage
    )[0]


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the array elements with a duplicate key. Elements must sort by that key first."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(get(sorted_values, i - 1)))
            | (key(value) == key(get(sorted_values, i + 1))),
        )

    return bind_once(sort_array(values), keep_adjacent_duplicates)


def _named_struct(fields: dict[str, Column]) -> Column:
    return struct([value.alias(name) for name, value in fields.items()])
