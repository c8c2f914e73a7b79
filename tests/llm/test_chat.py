"""Tests for conversation formatting and branch selection. All conversations are synthetic."""

import random

from reelkin.llm.chat import format_conversations, parse_conversations
from reelkin.llm.reply_trees import to_reply_chains, select_best_branches
from tests.llm.corpus import bag
from tests.support import make_df

MESSAGES_SCHEMA = "conv_id bigint, message_id int, parent_id int, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string, score string"


def brute_force_turns(messages, max_branches: int) -> list[tuple]:
    result = []
    for conv_id in {message[0] for message in messages}:
        tree = {message[1]: message for message in messages if message[0] == conv_id}
        paths = []
        for leaf in tree.keys() - {message[2] for message in tree.values()}:
            path = [tree[leaf]]
            while path[0][2] in tree:
                path.insert(0, tree[path[0][2]])
            paths.append(
                (-sum(node[5] for node in path) / len(path), -len(path), leaf, path)
            )
        for branch, (neg_score, _, _, path) in enumerate(
            sorted(paths)[:max_branches], 1
        ):
            for turn, node in enumerate(path):
                result.append(
                    (conv_id, branch, turn, *node[3:5], -neg_score, len(path))
                )
    return result


def test_best_branches_match_brute_force(spark):
    rng, messages = random.Random(3), []
    for conv_id, max_parent_offset in [(1, 2), (2, 5), (None, 30), (4, 1)]:
        for message_id in range(17):
            parent_id = (
                message_id - rng.randint(1, max_parent_offset) if message_id else None
            )
            score = rng.choice([0.0, 1.0, 2.0])
            messages.append(
                (conv_id, message_id, parent_id, "user", f"say {message_id}", score)
            )
    messages_df = make_df(spark, MESSAGES_SCHEMA, messages).selectExpr(
        "*", "1 AS node", "2 AS turn"
    )
    assert bag(select_best_branches(messages_df, 3)) == bag(
        brute_force_turns(messages, 3)
    )


def test_handles_cycles_duplicates_and_nulls(spark):
    messages = [
        (1, 1, 2, "user", "in a cycle", 9.0),
        (1, 2, 1, "user", "in a cycle", 9.0),
        (1, 3, 2, "user", "below a cycle", 9.0),
        (1, 4, 4, "user", "its own parent", 9.0),
        (1, None, 5, "user", "without an id", 9.0),
        (1, 5, None, None, None, None),
        (1, 5, None, None, None, float("nan")),
        (1, 6, 5, "assistant", "worse", 1.0),
        (1, 6, 5, "assistant", "better", 3.0),
    ]
    expected_text = "### : </turn>\n### assistant: better</turn>\n"
    formatted_df = format_conversations(
        make_df(spark, MESSAGES_SCHEMA, messages), branches=5
    )
    assert bag(formatted_df) == bag([(1, 1, 0, 1, 1.5, expected_text, [(29, 35)])])


def test_arbitrary_text_round_trips_without_delimiter_injection(spark):
    rng = random.Random(4)
    fragments = ["### ", "assistant", ": ", "</turn>", "</tu", *"#\n\\bhec😀"]

    def random_text(n_fragments: int) -> str:
        return "".join(rng.choices(fragments, k=n_fragments))

    turns = [
        (rng.choice(["assistant", "user", random_text(3)]), random_text(9))
        for _ in range(200)
    ]
    turns[0] = ("assistant", "long ### " * 50_000)
    rows = [(i // 4, i, *turn) for i, turn in enumerate(turns)]
    result = parse_conversations(
        format_conversations(to_reply_chains(make_df(spark, TURNS_SCHEMA, rows)))
    ).collect()
    assert len(result) == 50
    for row in result:
        expected_turns = turns[4 * row.conv_id :][:4]
        assert row.text.count("###") == row.text.count("</turn>") == 4
        assert [tuple(turn) for turn in row.read.turns] == expected_turns
        assert row.read.loss_texts == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_reply_chains_are_ordered_by_turn_with_nulls_last(spark):
    rows = [
        (1, None, "user", "d"),
        (1, 9, "user", "c"),
        (1, 2, "user", "b"),
        (1, 2, "user", "b"),
    ]
    chain_df = to_reply_chains(make_df(spark, TURNS_SCHEMA, rows))[
        "message_id", "parent_id", "text"
    ]
    assert bag(chain_df) == bag([(1, None, "b"), (2, 1, "b"), (3, 2, "c"), (4, 3, "d")])


def test_skewed_conversation_is_numbered_across_ranges(spark):
    skewed_rows = [(None, i % 3, "user", f"say {i:03d}") for i in range(200)]
    skewed_rows += [(None, 1, "user", "the same row")] * 100
    rows = [*skewed_rows, (1, 0, "user", "a"), (1, 1, "assistant", "b")]
    chains_df = to_reply_chains(make_df(spark, TURNS_SCHEMA, rows), range_rows=25)
    expected = [
        (None, message_id, row[3])
        for message_id, row in enumerate(sorted(skewed_rows), 1)
    ]
    expected += [(1, 1, "a"), (1, 2, "b")]
    assert bag(chains_df["conv_id", "message_id", "text"]) == bag(expected)


def test_long_conversation_is_split_into_parts(spark):
    turns = [(["user", "assistant"][i % 2], f"say {i}") for i in range(7)]
    messages = [(1, i, i - 1, *turn, 0.0) for i, turn in enumerate(turns)]
    formatted_df = format_conversations(
        make_df(spark, MESSAGES_SCHEMA, messages), part_turns=3
    )
    parts = sorted(
        parse_conversations(formatted_df).collect(), key=lambda row: row.part
    )
    assert [(row.part, row.n_parts) for row in parts] == [(0, 3), (1, 3), (2, 3)]
    expected_text = "".join(f"### {role}: {text}</turn>\n" for role, text in turns)
    assert "".join(row.text for row in parts) == expected_text
    assert [row.read.loss_texts for row in parts] == [["say 1"], ["say 3", "say 5"], []]


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(make_df(spark, MESSAGES_SCHEMA, [])).collect() == []
