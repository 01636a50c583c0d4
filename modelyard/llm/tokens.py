"""DataFrame tokenization with any byte-level tokenizer that pre-tokenizes by ``SPLIT_PATTERN``.

Token ids are stored in one binary value as little-endian unsigned 32-bit integers, the format trainers memory-map.
Most words in a corpus recur, so each batch is split into chunks that can be encoded independently, and only chunks
missing from the worker's cache are passed to the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer, pre_tokenizers

from modelyard.llm import arrays
from modelyard.llm.corpus import add_arrow_columns, text_or_empty
from modelyard.llm.words import is_space
from modelyard.llm.workers import WorkerLocal
from modelyard.session import broadcast_bytes

# GPT-2 pre-tokenization pattern, applied before BPE merges: contractions, words, numbers, punctuation, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<u4")

Encoder = Callable[[pa.LargeBinaryArray], pa.LargeBinaryArray]

_MAX_CACHE_BYTES = 48 << 20
_CHUNKS_PER_CALL = 256


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read a vocabulary file, by default from ``$TOKENIZER_DIR``. Raises if it is too large to broadcast."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if file.stat().st_size > max(broadcast_bytes(spark), _MAX_CACHE_BYTES):
        raise ValueError(f"{file} is too large to send to every executor")
    return file.read_bytes()


def add_token_ids(
    docs: DataFrame, encoder: WorkerLocal[Encoder], text: str
) -> DataFrame:
    """Add ``token_ids``. Null text yields no tokens, and invalid UTF-8 is encoded as the replacement character."""
    valid_text = make_valid_utf8(text_or_empty(text))
    return add_arrow_columns(
        docs,
        lambda texts: {"token_ids": encoder.get()(texts)},
        "token_ids binary",
        valid_text,
    )


def tokenize(
    docs: DataFrame, tokenizer_file: str | None = None, text: str = "text"
) -> DataFrame:
    """Add ``token_ids`` using a Hugging Face ``tokenizers`` file. Special tokens are neither added nor recognised."""
    spark = docs.sparkSession
    content = read_vocabulary(spark, tokenizer_file, "byte_bpe_50k.json")
    return add_token_ids(docs, WorkerLocal(spark, library_encoder, content), text)


class ChunkedEncoder:
    """Encodes texts chunk by chunk, keeping each chunk's token ids in a size-bounded LRU cache."""

    def __init__(
        self, encode_chunks: Encoder, remembered_bytes: int = _MAX_CACHE_BYTES
    ) -> None:
        self._encode_chunks = encode_chunks
        self._remembered_bytes = remembered_bytes
        self._chunks = self._ids = pa.array([], pa.large_binary())
        self._last_used = np.zeros(0, np.int32)
        self._calls = 0

    def __call__(self, texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        data, text_offsets = arrays.get_data_and_offsets(texts)
        split_offsets = _find_safe_split_offsets(data, text_offsets)
        chunks = arrays.binary_array_from_buffers(
            data, split_offsets
        ).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        return arrays.concatenate_segments(
            ids, np.searchsorted(split_offsets, text_offsets)
        )

    def _ids_of(self, chunks: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        input_indices = (
            pc.index_in(self._chunks, chunks).fill_null(len(chunks)).to_numpy()
        )
        cache_indices = np.full(len(chunks) + 1, -1)
        cache_indices[input_indices] = np.arange(len(self._chunks))
        cache_indices = cache_indices[:-1]
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            uncached_chunks = chunks.take(misses)
            cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_chunks(uncached_chunks)]
            )
            self._chunks = pa.concat_arrays([self._chunks, uncached_chunks])
            self._last_used = np.pad(self._last_used, (0, len(misses)))
        self._calls += 1
        self._last_used[cache_indices] = self._calls
        ids = self._ids.take(cache_indices)
        if self._chunks.nbytes + self._ids.nbytes > self._remembered_bytes:
            is_recent = self._last_used > np.quantile(self._last_used, 0.25)
            self._chunks, self._ids = self._chunks.filter(is_recent), self._ids.filter(
                is_recent
            )
            self._last_used = self._last_used[is_recent]
        return ids


def library_encoder(content: bytes) -> Encoder:
    """Build an encoder from a ``tokenizers`` file. Encodes whole texts if it does not split by ``SPLIT_PATTERN``."""
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        ids = (
            tokenizer.encode(text.decode(), add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(token_ids, ID_TYPE).tobytes() for token_ids in ids],
            pa.large_binary(),
        )

    if not _uses_split_pattern(tokenizer):
        return encode_texts
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode_chunks(chunks: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        token_ids = []
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = (
                chunks[start : start + _CHUNKS_PER_CALL]
                .view(pa.large_string())
                .to_pylist()
            )
            token_ids += tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            ).ids
        ids = np.array(token_ids, ID_TYPE)
        offsets = np.searchsorted(
            arrays.lengths_to_offsets(token_lengths[ids]),
            arrays.get_data_and_offsets(chunks)[1],
        )
        return arrays.binary_array_from_buffers(
            ids.view(np.uint8), ID_TYPE.itemsize * offsets
        )

    return ChunkedEncoder(encode_chunks)


def _uses_split_pattern(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where a ``SPLIT_PATTERN`` match starts regardless of the wider context.

    These are text boundaries, the last whitespace before a non-whitespace character in the same text, and any ASCII
    non-letter that follows an ASCII letter. Non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    """
    is_ascii_space = is_space(data)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    maybe_space = is_ascii_space | (data == 0xC2) | (data - np.uint8(0xE1) < 3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_ascii_space[:-1] & ~maybe_space[1:]
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
