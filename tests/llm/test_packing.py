import struct
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelkin.llm.bpe import BytePairCodec, resolve_tokenizer_path
from reelkin.llm.jobs import TRAINING_TOKENIZER
from reelkin.llm.packing import FirstFitBins, pack_documents, build_training_sequences
from tests.llm.corpus import EDGE_CASE_ROWS, bag, documents, generate_text

CAPACITY, END, PAD = 64, 7, 9
ROWS = [
    *EDGE_CASE_ROWS,
    (500, generate_text(1, 3000)),
    *((seed, generate_text(seed, seed % 50)) for seed in range(400)),
]


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(resolve_tokenizer_path(TRAINING_TOKENIZER))


def unpack_token_ids(chunk) -> list[int]:
    return list(struct.unpack(f"<{chunk.length}I", chunk.tokens))


@given(st.lists(st.integers(1, 20)))
def test_first_fit_bins_match_linear_scan(sizes):
    bins, loads = FirstFitBins(20), [0] * len(sizes)
    for size in sizes:
        expected_bin = next(i for i, load in enumerate(loads) if load + size <= 20)
        assert bins.put(size) == (expected_bin, loads[expected_bin])
        loads[expected_bin] += size


def test_packs_every_token_once_with_little_padding(spark, codec):
    docs_df = documents(spark, ROWS, "length", "group")
    packed_df = pack_documents(docs_df, codec, CAPACITY, END, docs_per_group=150)
    chunks = sorted(packed_df.collect(), key=lambda chunk: chunk.offset)

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TRAINING_TOKENIZER))
    expected = []
    for doc_id, text in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        starts = range(0, len(ids), CAPACITY)
        expected += [
            (doc_id, start, len(ids), ids[start : start + CAPACITY]) for start in starts
        ]
    assert bag(
        (c.doc_id, c.start, c.doc_tokens, unpack_token_ids(c)) for c in chunks
    ) == bag(expected)

    sequences = defaultdict(list)
    lengths = defaultdict(list)
    for chunk in chunks:
        assert (
            chunk.offset == len(sequences[chunk.sequence_id]) <= CAPACITY - chunk.length
        )
        sequences[chunk.sequence_id] += unpack_token_ids(chunk)
        lengths[chunk.sequence_id].append(chunk.length)
    assert sum(map(len, sequences.values())) > 0.98 * CAPACITY * len(sequences)
    assert len({sequence_id >> 32 for sequence_id in sequences}) == 3

    repacked_df = pack_documents(
        docs_df.repartition(3, "text"), codec, CAPACITY, END, docs_per_group=150
    )
    assert bag(build_training_sequences(repacked_df, CAPACITY, PAD)) == bag(
        (sequence_id, ids + [PAD] * (CAPACITY - len(ids)), lengths[sequence_id])
        for sequence_id, ids in sequences.items()
    )


def test_duplicate_rows_are_distributed_across_all_groups(spark, codec):
    rows = [(None, "the same row")] * 250 + [(None, None), (None, "one")]
    rows += [(doc_id, "one") for doc_id in range(48)]
    packed_df = pack_documents(
        documents(spark, rows, "copy"), codec, CAPACITY, END, docs_per_group=30
    )
    chunks = packed_df.collect()
    expected = [(doc_id, len((text or "").split()) + 1) for doc_id, text in rows]
    assert bag((chunk.doc_id, chunk.length) for chunk in chunks) == bag(expected)
    group_sizes = Counter(chunk.sequence_id >> 32 for chunk in chunks)
    assert len(group_sizes) == 10 and max(group_sizes.values()) < 45


def test_empty_input_returns_no_sequences(spark, codec):
    assert pack_documents(documents(spark, []), codec, CAPACITY, END).collect() == []
