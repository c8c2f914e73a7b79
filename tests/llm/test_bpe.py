import itertools
import json
import random
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelkin.llm import bpe
from reelkin.llm.automaton import TokenAutomaton
from reelkin.llm.jobs import TRAINING_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpus import EDGE_CASE_ROWS, bag, documents, generate_text
from tests.support import make_df

EDGE_CASE_FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'s",
        "'LL",
        "İ",
        "ΟΔΟΣ",
        "e\u0301",
    ],
    *[
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "the",
        "ß",
        "12",
        "!",
        "😀",
    ],
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, TRAINING_TOKENIZER])
def pair(request):
    path = bpe.resolve_tokenizer_path(request.param)
    return bpe.BytePairCodec(path), Tokenizer.from_file(path)


def round_trip_with_library(
    tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def apply_merges_sequentially(tokens: list[int], merges) -> list[int]:
    for left, right, merged in merges:
        pos = 0
        while pos < len(tokens):
            if tokens[pos : pos + 2] == [left, right]:
                tokens[pos : pos + 2] = [merged]
            pos += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_sequential_merges(seed):
    rng, merges = random.Random(seed), []
    for merged in range(2, 18):
        merges.append(
            (*(rng.randrange(rng.randrange(merged) + 1) for _ in "lr"), merged)
        )
    words = [
        list(word)
        for size in range(9)
        for word in itertools.product([0, 1], repeat=size)
    ]
    ids, offsets = TokenAutomaton([0, 1], merges).encode(
        np.array(sum(words, [])), np.cumsum([0, *map(len, words)])
    )
    actual = [word_ids.tolist() for word_ids in np.split(ids, offsets[1:-1])]
    assert actual == [apply_merges_sequentially(word, merges) for word in words]


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        )
    )
)
def test_codec_matches_reference_tokenizer_on_arbitrary_text(pair, texts):
    codec, tokenizer = pair
    ids = codec.encoder()(pa.array(texts, pa.string()))
    actual = list(zip(ids.to_pylist(), codec.decoder(ids).to_pylist()))
    assert actual == [round_trip_with_library(tokenizer, text) for text in texts]


def test_encodes_latin_characters_when_cache_overflows(pair, monkeypatch):
    codec, tokenizer = pair
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 4000)
    encode = codec.encoder()
    for start in range(0, 384, 32):
        texts = [
            f"A{c}b {c}1 {c}{c} \n!{c}" for c in map(chr, range(start, start + 32))
        ]
        expected = [round_trip_with_library(tokenizer, text)[0] for text in texts]
        assert encode(pa.array(texts)).to_pylist() == expected


def test_long_words_need_few_transition_lookups(pair):
    codec, tokenizer = pair
    texts = [
        "".join(generate_text(1, 20_000).split()),
        "a" * 50_000,
        generate_text(2, 100),
    ]
    has_arc = TokenAutomaton.has_arc
    with mock.patch.object(
        TokenAutomaton, "has_arc", autospec=True, side_effect=has_arc
    ) as spy:
        ids = codec.encoder()(pa.array(texts)).to_pylist()
    assert ids == [round_trip_with_library(tokenizer, text)[0] for text in texts]
    assert spy.call_count < 20


def test_encodes_and_decodes_dataframe(spark, pair):
    codec, tokenizer = pair
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 20_000, 30)),
        (2, "a" * 3000),
        (3, "".join(EDGE_CASE_FRAGMENTS)),
    ]
    result_df = bpe.decode(
        bpe.encode(documents(spark, rows, "other", "ids"), codec), codec
    )
    assert bag(result_df) == bag(
        (*row, "other", *round_trip_with_library(tokenizer, row[1])) for row in rows
    )
    assert bpe.encode(documents(spark, []), codec).collect() == []

    single_pass_df = bpe.encode_and_decode(
        documents(spark, rows, "other", "ids"), codec
    )
    assert bag(single_pass_df) == bag(result_df)
    assert (
        single_pass_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("round_trips(")
        == 1
    )


def test_decode_skips_null_and_unknown_ids(spark, pair):
    codec, tokenizer = pair
    ids_df = make_df(
        spark, "ids array<int>", [(None,), ([],), ([500, None, -4, 10**6, 130],)]
    )
    decoded = [row.decoded for row in bpe.decode(ids_df, codec).collect()]
    assert decoded == ["", "", tokenizer.decode([500, 130])]


def test_rejects_unsupported_tokenizer_configs(tmp_path):
    config = json.loads(
        Path(bpe.resolve_tokenizer_path(WORD_TOKENIZER)).read_text("utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="not supported"):
        bpe.BytePairCodec(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="before any merge uses it"):
        TokenAutomaton([0, 1], [(0, 3, 2), (0, 1, 3)])
