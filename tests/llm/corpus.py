"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter
from itertools import combinations

import xxhash

from tests.support import make_df

_SYLLABLES = "ka lo mi ne su ra te vo bi du é ñu".split()
_STOP_WORDS = "the of and to".split()

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (
        None,
        "a row without an id, which is long enough to hold more than one window of fifty bytes",
    ),
    (None, None),
    (
        903,
        "a row without an id, which is long enough to hold more than one window of fifty bytes",
    ),
    (
        904,
        "this very row comes twice, id and all, and it too is longer than any window here",
    ),
    (
        904,
        "this very row comes twice, id and all, and it too is longer than any window here",
    ),
    (904, "the same id with another text"),
    (-(2**63), "Ünïcödé 日本語 text 😀 with\x00nul\r\nand a second line"),
    (2**63 - 1, "one"),
]


def generate_text(seed: int, n_words: int, words_per_line: int = 10**9) -> str:
    """Generate synthetic text with a newline after every ``words_per_line`` words."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.2
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]
    lines = [
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    ]
    return "\n".join(" ".join(line) for line in lines)


def apply_random_edits(text: str, seed: int, n_edits: int = 1) -> str:
    """Return ``text`` with ``n_edits`` random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        new_word = f"x{rng.randrange(999)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [], [new_word, words[index]]]
        )
    return " ".join(words)


def documents(spark, rows, *extra_columns: str):
    """Create a ``doc_id``/``text`` DataFrame, filling each extra column with its own name."""
    docs_df = make_df(spark, "doc_id bigint, text string", rows)
    return docs_df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in extra_columns))


def bag(rows) -> Counter:
    """Return the rows of a DataFrame or list as a multiset, for order-insensitive comparison."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def uses_python_workers(df) -> bool:
    """Return whether the DataFrame's physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def weighted_simhash(features) -> int:
    """Compute the 64-bit SimHash of ``(text, weight)`` pairs by strict weighted majority per bit."""
    weighted_hashes = [
        (xxhash.xxh64_intdigest(text.encode(), 42), weight) for text, weight in features
    ]
    total_weight = sum(weight for _, weight in weighted_hashes)
    bit_weights = [
        sum(weight for hash_value, weight in weighted_hashes if hash_value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_weights[bit] > total_weight)


def shingle_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(1, len(words) - 3)) if words else []
    return weighted_simhash(
        (" ".join(words[start : start + 4]), 1) for start in shingle_starts
    )


def find_connected_components(nodes, has_edge) -> dict:
    """Map each node to its connected component, using brute-force pairwise comparison."""
    components = {node: {node} for node in nodes}
    for a, b in combinations(components, 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for row, char_a in enumerate(a, 1):
        diagonal, costs[0] = costs[0], row
        for column, char_b in enumerate(b, 1):
            min_cost = min(
                costs[column] + 1, costs[column - 1] + 1, diagonal + (char_a != char_b)
            )
            diagonal, costs[column] = costs[column], min_cost
    return costs[-1]


def find_duplicate_bytes(rows, window_size: int) -> list[set[int]]:
    """Return each row's byte offsets covered by a window that also occurs under a smaller id."""
    encoded_docs = [
        (doc_id, b"" if doc_id is None else (text or "").encode())
        for doc_id, text in rows
    ]
    min_id_by_window = {}
    for doc_id, text in encoded_docs:
        for start in range(len(text) - window_size + 1):
            window = text[start : start + window_size]
            min_id_by_window[window] = min(min_id_by_window.get(window, doc_id), doc_id)
    return [
        {
            offset
            for start in range(len(text) - window_size + 1)
            if min_id_by_window[text[start : start + window_size]] < doc_id
            for offset in range(start, start + window_size)
        }
        for doc_id, text in encoded_docs
    ]
