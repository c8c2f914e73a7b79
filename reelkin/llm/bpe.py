"""Byte-pair encoding (BPE) and decoding of a corpus, using the automaton in ``automaton``.

Output matches the ``tokenizers`` library for the same tokenizer file. Each task splits its texts
into chunks at whitespace, pre-tokenizes each uncached chunk into words, and runs each uncached
word through the automaton.
"""

import json
import os
import re
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from reelkin.llm.automaton import TokenAutomaton
from reelkin.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    configure_arrow_batch_size,
)
from reelkin.llm.frames import unique_column_name

# Default regex of the byte-level pre-tokenizer, used when the tokenizer file defines none.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# In a vocabulary, printable Latin-1 bytes map to themselves and the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 256)
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
# This byte never occurs in valid UTF-8, so a word prefixed with it can only be an added token.
_ADDED_TOKEN_MARKER = b"\xff"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_REMEMBERED_BYTES = 24 << 20
_CHUNK_BATCH_SIZE = 131_072
_WORD_BATCH_SIZE = 16_384


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class BytePairCodec:
    """A byte-level BPE tokenizer, compiled once and shipped to tasks as lookup tables."""

    def __init__(self, path: str):
        config_json = Path(path).read_text("utf-8")
        config = json.loads(config_json)
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported = ["dropout", "continuing_subword_prefix", "ignore_merges"]
        if model["type"] != "BPE" or any(map(model.get, unsupported)):
            raise ValueError("only plain BPE models are supported")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {decoder} is not supported")

        vocabulary = model["vocab"]
        self._splitter = _PreTokenizer(config, Tokenizer.from_str(config_json))
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._word_end = model.get("end_of_word_suffix")
        alphabet = [
            chr(codepoint)
            for codepoint in sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get)
        ]
        alphabet += [symbol + self._word_end for symbol in alphabet if self._word_end]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._automaton = TokenAutomaton(
            [vocabulary[symbol] for symbol in alphabet],
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges],
        )
        self.decoder = _make_label_decoder(
            vocabulary | self._added, as_bytes=bool(decoder)
        )

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts as token ids, caching results across calls."""
        added_token_ids = {
            _ADDED_TOKEN_MARKER + content.encode(): [id_]
            for content, id_ in self._added.items()
        }
        get_word_ids = _memoize_batched(
            self._encode_words, _WORD_BATCH_SIZE, added_token_ids
        )

        def encode_chunks(chunks: pa.Array) -> pa.ListArray:
            words = self._splitter.split(chunks)
            return _concat_list_groups(get_word_ids(words.values), words.offsets)

        get_chunk_ids = _memoize_batched(encode_chunks, _CHUNK_BATCH_SIZE, {})

        def encode_texts(texts: pa.Array) -> pa.ListArray:
            data, offsets = flatten_bytes(texts)
            boundaries = _find_chunk_boundaries(data, offsets)
            return _concat_list_groups(
                get_chunk_ids(unflatten_bytes(data, boundaries)),
                np.searchsorted(boundaries, offsets),
            )

        return encode_texts

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        symbols = data.astype(np.int16)
        if self._word_end:
            symbols[offsets[1:] - 1] += 256
        ids, id_offsets = self._automaton.encode(symbols, offsets)
        return pa.ListArray.from_arrays(id_offsets, ids)


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add an ``ids`` column with the token ids of ``text``, without truncation.

    Special tokens are not inserted, but any that appear literally in the text are encoded. Null
    and empty texts produce no tokens. Rows are processed independently and keep their columns,
    except that an existing ``ids`` column is overwritten. Empty input returns no rows.
    """
    configure_arrow_batch_size(docs.sparkSession)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec.encoder(), batches)

    return docs.withColumn("ids", encode_udf("text"))


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a ``decoded`` column with the text of the tokens in ``ids``, including special tokens.

    If the tokenizer file has no decoder, the raw token strings are joined with spaces. Null and
    unknown ids are skipped, and a null array decodes to an empty string. Otherwise, rows are
    handled as in ``encode``.
    """
    configure_arrow_batch_size(df.sparkSession)
    return df.withColumn("decoded", arrow_udf(codec.decoder, "string")("ids"))


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""
    configure_arrow_batch_size(docs.sparkSession)

    @arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(codec.encoder(), batches):
            yield pa.StructArray.from_arrays(
                [ids, codec.decoder(ids)], ["ids", "decoded"]
            )
            pa.default_memory_pool().release_unused()

    temp_col = unique_column_name(docs, "round_trip")
    output_cols = {field: col(temp_col)[field] for field in ("ids", "decoded")}
    return (
        docs.withColumn(temp_col, round_trip_udf("text"))
        .withColumns(output_cols)
        .drop(temp_col)
    )


class _PreTokenizer:
    """Applies the normalization and word splitting configured in a tokenizer file."""

    def __init__(self, config: dict, tokenizer: Tokenizer):
        normalizers = _get_stage_steps(config["normalizer"], "normalizers")
        collapse_spaces = {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        for step in normalizers:
            if step not in ({"type": "NFC"}, {"type": "Lowercase"}, collapse_spaces):
                raise ValueError(f"the normalizer {step} is not supported")
        unsupported = ["single_word", "lstrip", "rstrip", "normalized"]
        if any(
            token[option] for token in config["added_tokens"] for option in unsupported
        ):
            raise ValueError(
                "only added tokens that are matched as they stand are supported"
            )

        self._lower_case = {"type": "Lowercase"} in normalizers
        self._words = regex.compile(_get_word_pattern(config["pre_tokenizer"]))
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        sample_words = self._words.findall("a b.\n1 . c\n2\n")
        if any(re.search(r"\S\s", word) for word in sample_words + added_tokens):
            raise ValueError("words that run on into white space are not supported")
        self._added = re.compile(
            "(%s)" % ("|".join(map(re.escape, added_tokens[::-1])) or r"[^\s\S]")
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

    def split(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into words, returned as bytes.

        Unicode versions differ between libraries, so the much faster regex path handles only plain
        Latin-1 chunks. The rest fall back to the tokenizer's own normalizer and pre-tokenizer.
        """
        chunks = chunks.cast(pa.large_string())
        fast_path_mask = pc.and_not(
            pc.match_substring_regex(chunks, "^ ?[!-~¡-ÿ]+$"),
            pc.match_substring_regex(chunks, self._added.pattern),
        )
        find_words = self._words.findall
        normalize_case = str.lower if self._lower_case else str
        words = [
            (
                find_words(normalize_case(chunk))
                if use_fast_path
                else list(self._split_by_library(chunk))
            )
            for chunk, use_fast_path in zip(
                chunks.to_numpy(False), fast_path_mask.to_numpy(False).tolist()
            )
        ]
        return pa.array(words, pa.list_(pa.large_binary()))

    def _split_by_library(self, chunk: str) -> Iterator[bytes]:
        for index, part in enumerate(self._added.split(chunk)):
            if index % 2:
                yield _ADDED_TOKEN_MARKER + part.encode()
                continue
            part = self._normalizer.normalize_str(part) if self._normalizer else part
            for word, _ in self._pre_tokenizer.pre_tokenize_str(part):
                yield _label_to_bytes(word)


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _get_word_pattern(pre_tokenizer: dict | None) -> str:
    match _get_stage_steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"the pre-tokenizer {pre_tokenizer} is not supported")


def _label_to_bytes(label: str) -> bytes:
    return label.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _make_label_decoder(ids_by_label: Mapping[str, int], as_bytes: bool) -> Callable:
    labels = [None] * (max(ids_by_label.values()) + 2)
    for label, id_ in ids_by_label.items():
        is_byte_level = as_bytes and all(
            ord(character) in _CODEPOINT_TO_BYTE for character in label
        )
        labels[id_] = _label_to_bytes(label) if is_byte_level else label.encode()
    has_label = np.array([label is not None for label in labels])
    labels = pa.array(labels, pa.binary())

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy().clip(-1, len(labels) - 1)
        end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        offsets = np.append(
            0,
            end_offsets - np.searchsorted(np.flatnonzero(~has_label[ids]), end_offsets),
        )
        label_lists = pa.ListArray.from_arrays(
            offsets, labels.take(ids[has_label[ids]])
        )
        texts = pc.binary_join(label_lists, b"" if as_bytes else b" ").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return decode_ids


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or newlines that follow non-whitespace.

    No word spans one of these offsets.
    """
    space_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_byte, second_prev_byte = (
        data.take(space_offsets - lag, mode="clip") for lag in (1, 2)
    )
    may_follow_space = (prev_byte <= 0x20) | (prev_byte >= 0x80) & np.isin(
        second_prev_byte, _MULTIBYTE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[space_offsets[~may_follow_space]] = True
    return np.flatnonzero(is_boundary)


def _concat_list_groups(
    lists: pa.ListArray, group_offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _memoize_batched(
    compute: Callable[[pa.Array], pa.ListArray],
    batch_size: int,
    initial_entries: Mapping[bytes, list[int]],
) -> Callable[[pa.Array], pa.ListArray]:
    """Wrap ``compute`` to run only on cache misses. A full cache resets to ``initial_entries``."""
    initial_cache = pa.array(initial_entries.keys(), pa.large_binary()), pa.array(
        initial_entries.values(), _TOKEN_IDS_TYPE
    )
    cache_keys, results = initial_cache

    def get_or_compute(values: pa.Array) -> pa.ListArray:
        nonlocal cache_keys, results
        if cache_keys.nbytes + results.nbytes > _REMEMBERED_BYTES:
            cache_keys, results = initial_cache
        n_cached = len(cache_keys)
        dict_encoded = pa.concat_arrays([cache_keys, values]).dictionary_encode()
        cache_keys = dict_encoded.dictionary
        batch_starts = range(n_cached, len(cache_keys), batch_size)
        results = pa.concat_arrays(
            [
                results,
                *(
                    compute(cache_keys.slice(start, batch_size))
                    for start in batch_starts
                ),
            ]
        )
        return results.take(dict_encoded.indices[n_cached:])

    return get_or_compute
