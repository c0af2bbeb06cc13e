"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from kerbwatch.llm.columns import with_struct_fields
from kerbwatch.llm.words import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    make_text_udf,
)

ID_BYTES = 4

_SLICE_BYTES = 2 << 20
_MAX_CACHE_BYTES = 8 << 20
_WORDS_PER_CALL = 256
_ID_LIST_TYPE = pa.list_(pa.uint32())


def with_token_ids(docs_df: DataFrame, tokenizer_file: str, eos_id: int) -> DataFrame:
    """Add ``token_ids``: the ids of ``text`` followed by ``eos_id``, as little-endian uint32.

    The tokenizer adds no special tokens and does not truncate or pad. Null or empty text yields
    only ``eos_id``. The file is read on the driver and serialized with the tasks.
    """
    encoder = _CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8"), eos_id)
    return with_struct_fields(
        docs_df, make_text_udf(encoder.encode, "token_ids binary", _SLICE_BYTES)("text")
    )


class _CachingEncoder:
    """Encodes texts, caching token ids per word within a task when the tokenizer allows it.

    A plain byte-level tokenizer never merges across the boundaries from :func:`_word_starts`, so a
    text's ids are the concatenated ids of its words. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str, eos_id: int) -> None:
        self._definition = tokenizer_json
        self._end_id = eos_id
        self._by_words = _is_plain_byte_level(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> pa.StructArray:
        id_lists = (
            self._from_words(texts) if self._by_words else self._from_tokenizer(texts)
        )
        counts = id_lists.value_lengths().to_numpy()
        ids = np.insert(
            id_lists.flatten().to_numpy(), np.cumsum(counts), self._end_id
        ).astype("<u4")
        return to_struct_array(
            token_ids=_slice_by_offsets(
                ids, counts_to_offsets(counts + 1) * ID_BYTES, pa.binary()
            )
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. The vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(added_token.content.encode())
        return byte_lengths

    def _from_tokenizer(self, texts: pa.Array) -> pa.ListArray:
        # One text per call keeps the tokenizer from using more cores than the task has.
        encode = self._tokenizer.encode_batch_fast
        id_lists = (
            encode([text.as_py()], add_special_tokens=False)[0].ids for text in texts
        )
        return pa.array([np.array(ids, np.uint32) for ids in id_lists], _ID_LIST_TYPE)

    def _from_words(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = _get_bytes_and_offsets(texts)
        is_boundary = _word_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded_words = _slice_by_offsets(
            data, word_offsets, pa.string()
        ).dictionary_encode()
        ids_per_word = self._look_up(encoded_words.dictionary).take(
            encoded_words.indices
        )
        counts = np.diff(
            ids_per_word.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        )
        return to_list_array(ids_per_word.flatten(), counts)

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(distinct_words.take(cache_misses))
        return self._ids.take(cache_indices)

    def _learn(self, new_words: pa.Array) -> None:
        """Encode and cache words in batches, using token byte lengths to split the ids by word."""
        data, offsets = _get_bytes_and_offsets(new_words)
        is_batch_boundary = ~_word_starts(data)[offsets] | (
            np.arange(len(offsets)) % _WORDS_PER_CALL == 0
        )
        ids = self._from_tokenizer(
            _slice_by_offsets(data, offsets[is_batch_boundary], pa.string())
        ).flatten()
        counts = np.diff(
            np.searchsorted(
                counts_to_offsets(self._token_bytes[ids.to_numpy()]), offsets
            )
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, to_list_array(ids, counts)])

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], _ID_LIST_TYPE)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and config.get("normalizer") is None
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(map(_is_split_safe, config.get("added_tokens", ())))
    )


def _is_split_safe(added_token: dict) -> bool:
    is_context_dependent = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    return not (
        is_context_dependent
        or _word_starts(np.frombuffer(added_token["content"].encode(), "u1")).any()
    )


def _get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``strings`` and their boundary offsets."""
    offsets = counts_to_offsets(pc.binary_length(strings).to_numpy())
    joined = pc.binary_join(to_list_array(strings, np.array([len(strings)])), "")[0]
    return np.frombuffer(joined.as_buffer(), np.uint8), offsets


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a word starts.

    A word starts at a space or newline after a visible character, or at a period or comma after a
    lowercase ASCII letter. Printable ASCII and two-byte characters from U+00C0 count as visible.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (is_whitespace[1:] & is_visible[:-1]) | (
        is_punctuation[1:] & is_lowercase[:-1]
    )
    return is_start


def _slice_by_offsets(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
