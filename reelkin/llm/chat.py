"""Format conversations as training text with a loss mask, and parse that text back into turns."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrow_udf,
    collect_list,
    concat,
    expr,
    length,
    lit,
    replace,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from reelkin.llm.batches import configure_arrow_batch_size
from reelkin.llm.frames import null_to_empty
from reelkin.llm.reply_trees import select_best_branches

# Each turn is serialized as OPEN + role + SEPARATOR + text + CLOSE.
OPEN, SEPARATOR, CLOSE = "### ", ": ", "</turn>\n"

# Escape sequence for each control string. The backslash is escaped first and unescaped last.
_TEXT_ESCAPES = {"\\": r"\b", "###": r"\h", "</turn>": r"\e"}
_ROLE_ESCAPES = _TEXT_ESCAPES | {":": r"\c"}

_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
_PARSED_CONVERSATION_TYPE = pa.struct(
    {"turns": pa.list_(_TURN_TYPE), "loss_texts": pa.list_(pa.string())}
)


def format_conversations(
    messages: DataFrame,
    branches: int = 1,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = 1024,
) -> DataFrame:
    """Format each branch chosen by ``select_best_branches`` as ``text`` with ``loss_spans``.

    Each span holds the ``start`` and ``stop`` code-point offsets of a message whose role is in
    ``loss_roles``. Control strings in roles and texts are escaped, so a message cannot inject
    another turn. Null roles and texts are treated as empty, and texts are never truncated. See
    ``select_best_branches`` for other edge cases.

    At most ``part_turns`` turns are collected into one row. A longer conversation is split into
    ``n_parts`` rows ordered by the zero-based ``part``, with spans relative to each part's text.
    """
    turns = select_best_branches(messages, branches).select(
        "conv_id",
        "branch",
        "score",
        "turn",
        expr(f"turn div {part_turns} AS part"),
        expr(f"(n_turns - 1) div {part_turns} + 1 AS n_parts"),
        concat(lit(OPEN), _escape("role", _ROLE_ESCAPES), lit(SEPARATOR)).alias("head"),
        _escape("text", _TEXT_ESCAPES).alias("body"),
        null_to_empty("role").isin(list(loss_roles)).alias("has_loss"),
    )
    part_keys = ["conv_id", "branch", "part", "n_parts"]
    running_window = Window.partitionBy(part_keys).orderBy("turn")
    stop = F.sum(length("head") + length("body") + len(CLOSE)).over(
        running_window
    ) - len(CLOSE)
    formatted_turn = struct(
        "turn",
        concat("head", "body", lit(CLOSE)).alias("text"),
        expr("if(has_loss, struct(stop - length(body) AS start, stop), NULL) AS span"),
    )
    return (
        turns.withColumn("stop", stop)
        .groupBy(*part_keys, "score")
        .agg(sort_array(collect_list(formatted_turn)).alias("turns"))
        .select(
            *part_keys,
            "score",
            array_join("turns.text", "").alias("text"),
            array_compact("turns.span").alias("loss_spans"),
        )
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Parse formatted text into a ``read`` struct of unescaped ``turns`` and ``loss_texts``."""
    configure_arrow_batch_size(conversations.sparkSession)

    @arrow_udf(from_arrow_type(_PARSED_CONVERSATION_TYPE))
    def parse_udf(texts: pa.Array, loss_spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_parse_conversation, texts.to_pylist(), loss_spans.to_pylist()),
            _PARSED_CONVERSATION_TYPE,
        )

    return conversations.withColumn("read", parse_udf("text", "loss_spans"))


def _parse_conversation(
    text: str, spans: list[dict]
) -> tuple[list[tuple[str, str]], list[str]]:
    turns = [
        turn.removeprefix(OPEN).split(SEPARATOR, 1) for turn in text.split(CLOSE)[:-1]
    ]
    return (
        [
            (_unescape(role, _ROLE_ESCAPES), _unescape(body, _TEXT_ESCAPES))
            for role, body in turns
        ],
        [
            _unescape(text[span["start"] : span["stop"]], _TEXT_ESCAPES)
            for span in spans
        ],
    )


def _escape(column: str, escapes: dict[str, str]) -> Column:
    text = null_to_empty(column)
    for control, escape_sequence in escapes.items():
        text = replace(text, lit(control), lit(escape_sequence))
    return text


def _unescape(text: str, escapes: dict[str, str]) -> str:
    for control, escape_sequence in reversed(escapes.items()):
        text = text.replace(escape_sequence, control)
    return text
