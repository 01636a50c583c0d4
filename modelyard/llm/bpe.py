"""Byte-level BPE for DataFrames: encoding with a finite-state transducer, and streaming decoding.

Rank-based merging appears to need the whole word, but a token is final once every possible continuation of the word
agrees on it, which takes bounded lookahead (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Merging
can therefore be compiled into a transducer that reads each byte once. The full transition table would be huge, so
each worker lazily determinises only the states that its texts reach.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from modelyard.functions import quoted
from modelyard.llm import arrays
from modelyard.llm.corpus import add_arrow_columns, text_or_empty
from modelyard.llm.tokens import (
    ID_TYPE,
    SPLIT_PATTERN,
    ChunkedEncoder,
    Encoder,
    add_token_ids,
    read_vocabulary,
)
from modelyard.llm.workers import WorkerLocal

_DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
_NO_MERGE = 1 << 32
_IDS_PER_STEP = 2048


def encode(
    docs: DataFrame, ranks_file: str | None = None, text: str = "text"
) -> DataFrame:
    """Add ``token_ids``: the full text encoded as packed ids with a ``.tiktoken`` rank file, without special tokens.

    Null or empty text produces no ids. Rows are encoded independently and without a shuffle, so duplicate rows get
    the same ids and empty input gives empty output. An existing ``token_ids`` column is overwritten.
    """
    spark = docs.sparkSession
    encoder = WorkerLocal(
        spark, transducer_encoder, read_vocabulary(spark, ranks_file, _DEFAULT_RANKS)
    )
    return add_token_ids(docs, encoder, text)


def decode(
    docs: DataFrame,
    ranks_file: str | None = None,
    ids: str = "token_ids",
    step: int = _IDS_PER_STEP,
) -> DataFrame:
    """Add ``decoded``: the packed ids decoded to text by a ``Utf8StreamDecoder``, ``step`` ids at a time.

    Null ids decode to an empty string. Unknown ids and invalid UTF-8 decode to the replacement character.
    Rows are decoded independently, and an existing ``decoded`` column is overwritten.
    """
    spark = docs.sparkSession
    vocabulary = WorkerLocal(
        spark, _build_decode_table, read_vocabulary(spark, ranks_file, _DEFAULT_RANKS)
    )

    def decode_block(packed_ids: pa.LargeBinaryArray) -> dict[str, list[str]]:
        return {"decoded": _decode_incrementally(vocabulary.get(), packed_ids, step)}

    return add_arrow_columns(docs, decode_block, "decoded string", col(quoted(ids)))


def round_trip(
    docs: DataFrame, ranks_file: str | None = None, text: str = "text"
) -> DataFrame:
    """Add the columns of :func:`encode` followed by :func:`decode`, using one Python worker per task instead of two."""
    spark = docs.sparkSession
    content = read_vocabulary(spark, ranks_file, _DEFAULT_RANKS)
    encoder = WorkerLocal(spark, transducer_encoder, content)
    vocabulary = WorkerLocal(spark, _build_decode_table, content)

    def round_trip_block(texts: pa.LargeBinaryArray) -> dict[str, pa.Array | list[str]]:
        packed_ids = encoder.get()(texts)
        return {
            "token_ids": packed_ids,
            "decoded": _decode_incrementally(
                vocabulary.get(), packed_ids, _IDS_PER_STEP
            ),
        }

    return add_arrow_columns(
        docs,
        round_trip_block,
        "token_ids binary, decoded string",
        make_valid_utf8(text_or_empty(text)),
    )


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file with one base64 token and its rank per line. The rank is also the token id."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.strip().splitlines())
    }


class BpeTransducer:
    """Encodes the bytes of one word as packed token ids, with one table lookup per byte.

    A state represents the bytes that have been read but not yet emitted. It covers every candidate start position of
    the current token; the tokens on which all candidates agree are the output of the incoming arc. State ids are
    multiples of 256, so ``state + byte`` identifies an arc. The table is reset once it reaches ``max_arcs`` arcs.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 400_000) -> None:
        self._ranks, self._max_arcs = ranks, max_arcs
        self._token_prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._token_bytes = {rank: len(token) for token, rank in ranks.items()}
        self._arcs: dict[int, tuple[bytes, int]] = {}
        self._clear()

    def encode(self, word: bytes) -> bytes:
        arcs, state, output = self._arcs, 0, []
        for byte in word:
            emitted, state = arcs.get(state + byte) or self._determinise(state, byte)
            output.append(emitted)
        output.append(self._final_output[state >> 8])
        return b"".join(output)

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any state built so far."""
        return max(map(len, self._pending))

    def _determinise(self, state: int, byte: int) -> tuple[bytes, int]:
        """Build and cache the arc from ``state`` for the input ``byte``."""
        pending = self._pending[state >> 8]
        if len(self._arcs) >= self._max_arcs:
            self._clear()
            state = self._state_of(pending)
        buffer = pending + bytes([byte])
        starts = [
            start
            for start in range(len(buffer))
            if buffer[start:] in self._token_prefixes
        ]
        common_prefix = os.path.commonprefix(
            [
                self._final_output[self._state_of(buffer[:start]) >> 8]
                for start in starts
            ]
        )
        ids = struct.unpack_from(
            f"<{len(common_prefix) // ID_TYPE.itemsize}I", common_prefix
        )
        emitted_length = sum([self._token_bytes[token_id] for token_id in ids])
        output = self._final_output[self._state_of(buffer[:emitted_length]) >> 8]
        arc = self._arcs[state + byte] = output, self._state_of(buffer[emitted_length:])
        return arc

    def _state_of(self, pending: bytes) -> int:
        if pending not in self._states:
            ids = [self._ranks[token] for token in self._merge(pending)]
            self._states[pending] = len(self._pending) << 8
            self._pending.append(pending)
            self._final_output.append(struct.pack(f"<{len(ids)}I", *ids))
        return self._states[pending]

    def _merge(self, data: bytes) -> list[bytes]:
        """Tokenize ``data`` as a complete word, merging adjacent pairs by lowest rank, leftmost first."""
        parts = [data[index : index + 1] for index in range(len(data))]
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, _NO_MERGE)
                for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == _NO_MERGE:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts

    def _clear(self) -> None:
        self._arcs.clear()
        self._states, self._pending, self._final_output = {b"": 0}, [b""], [b""]


def transducer_encoder(content: bytes) -> Encoder:
    transducer = BpeTransducer(parse_ranks(content))
    split = regex.compile(SPLIT_PATTERN).findall

    def encode_chunks(chunks: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        texts = chunks.view(pa.large_string()).to_numpy(zero_copy_only=False)
        ids = [
            b"".join([transducer.encode(word.encode()) for word in split(text)])
            for text in texts
        ]
        return pa.array(ids, pa.large_binary())

    return ChunkedEncoder(encode_chunks)


class Utf8StreamDecoder:
    """Incrementally decodes chunks of UTF-8, handling tokens that end in the middle of a character.

    The state is the buffered bytes of an incomplete character and the number of bytes still missing. UTF-8
    resynchronises at every leading byte, so only the last three bytes of a chunk go through the state machine.
    """

    def __init__(self) -> None:
        self._held, self._lacking = b"", 0

    def feed(self, chunk: bytes) -> str:
        """Consume ``chunk`` and return the characters it completes."""
        n_buffered, n_missing = (
            (len(self._held), self._lacking) if len(chunk) <= 3 else (0, 0)
        )
        for byte in chunk[-3:]:
            if 0xC2 <= byte <= 0xF4:
                n_buffered = 1
                n_missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            elif 0x80 <= byte <= 0xBF and n_missing > 1:
                n_buffered = n_buffered + 1
                n_missing = n_missing - 1
            else:
                n_buffered, n_missing = 0, 0
        data = self._held + chunk
        n_complete = len(data) - n_buffered
        self._held, self._lacking = data[n_complete:], n_missing
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        remainder, self._held, self._lacking = self._held, b"", 0
        return remainder.decode(errors="replace")


def _decode_incrementally(
    tokens: pa.LargeBinaryArray, packed_ids: pa.LargeBinaryArray, step: int
) -> list[str]:
    data, row_offsets = arrays.get_data_and_offsets(packed_ids)
    if (row_offsets % ID_TYPE.itemsize).any():
        raise ValueError("packed ids must be whole 32-bit integers")
    data, token_offsets = arrays.get_data_and_offsets(
        tokens.take(np.minimum(data.view(ID_TYPE), len(tokens) - 1))
    )
    decoder, texts = Utf8StreamDecoder(), []
    for start, end in pairwise((row_offsets // ID_TYPE.itemsize).tolist()):
        chunk_offsets = [*token_offsets[start:end:step], token_offsets[end]]
        texts.append(
            "".join(
                decoder.feed(data[a:b].tobytes()) for a, b in pairwise(chunk_offsets)
            )
            + decoder.finish()
        )
    return texts


def _build_decode_table(content: bytes) -> pa.LargeBinaryArray:
    """Build the id-to-bytes lookup table, with one extra entry for all out-of-range ids."""
    tokens = {rank: token for token, rank in parse_ranks(content).items()}
    unknown = "\N{REPLACEMENT CHARACTER}".encode()
    return pa.array(
        [tokens.get(rank, unknown) for rank in range(max(tokens) + 2)],
        pa.large_binary(),
    )
