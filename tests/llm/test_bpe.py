import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm import arrays, bpe
from modelyard.llm.jobs import round_trip_tokens
from modelyard.llm.tokens import ID_TYPE, SPLIT_PATTERN, ChunkedEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_by_id,
    documents,
    prose,
    with_clashing_columns,
)

EDGE_CASE_TEXT_STRATEGY = st.text(
    "ab estT'l1.-é日🙂 \n\t\r\x0b\x1c\x85\xa0  —　", max_size=40
)


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request, tokenizer_dir):
    content = Path(tokenizer_dir, request.param).read_bytes()
    return bpe.transducer_encoder(content), reference_encoder(bpe.parse_ranks(content))


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return bpe.parse_ranks(Path(tokenizer_dir, "byte_bpe_50k.tiktoken").read_bytes())


def reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), ID_TYPE
    ).tobytes()


def test_sample_matches_tiktoken_and_round_trips(spark, small_dir, sample_texts, ranks):
    def summarize(text):
        token_ids = encode(text)
        return (
            len(token_ids) // 4,
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    encode = reference_encoder(ranks)
    result_df = round_trip_tokens(spark, small_dir)
    assert collect_by_id(result_df, *result_df.columns[1:]) == {
        doc_id: summarize(text) for doc_id, text in sample_texts.items()
    }


def test_handles_edge_case_texts(odd_docs, ranks):
    encode = reference_encoder(ranks)
    result_df = bpe.decode(
        bpe.encode(with_clashing_columns(odd_docs, "token_ids", "decoded")), step=3
    )
    assert collect_by_id(result_df, "token_ids", "decoded") == {
        n: (encode(text), text or "") for n, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, no_docs):
    docs = documents(spark, [(None, "a"), (1, "b"), (1, "b")])
    assert collect_multiset(bpe.decode(bpe.encode(docs)), "doc_id", "decoded") == {
        (None, "a"): 1,
        (1, "b"): 2,
    }
    assert bpe.decode(bpe.encode(no_docs)).collect() == []


def test_decode_handles_nulls_unknown_ids_and_incomplete_utf8(spark, ranks):
    rows = [None, [ranks[b"a"], 99_999], [ranks[b"a"], ranks[b"\xe6"]]]
    encoded_df = spark.createDataFrame(
        [(row and np.array(row, ID_TYPE).tobytes(),) for row in rows],
        "token_ids binary",
    )
    assert [row.decoded for row in bpe.decode(encoded_df).collect()] == ["", "a�", "a�"]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=6))
def test_generated_texts_match_tiktoken(encoders, texts):
    encode, reference_encode = encoders
    assert encode(
        arrays.to_binary_array(pa.array(texts, pa.string()))
    ).to_pylist() == list(map(reference_encode, texts))


def test_lookahead_does_not_grow_with_word_length(ranks):
    transducer = bpe.BpeTransducer(ranks)
    encode = reference_encoder(ranks)
    for word in ("a" * 9000, "-" * 9000, prose(2000, 0).replace(" ", "")):
        assert transducer.encode(word.encode()) == encode(word)
    assert transducer.lookahead <= 2 * max(map(len, ranks))


def test_cache_eviction_does_not_change_results(ranks):
    word = prose(300, 0).replace(" ", "")
    assert bpe.BpeTransducer(ranks, max_arcs=7).encode(
        word.encode()
    ) == reference_encoder(ranks)(word)
    identity_encoder = ChunkedEncoder(lambda chunks: chunks, remembered_bytes=20_000)
    for seed in range(12):
        texts = arrays.to_binary_array(pa.array([prose(200, seed)]))
        assert identity_encoder(texts) == texts


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x97\x9f\xa5\xbf\xc0\xc3\xe0\xe6\xed\xf0\xf4\xff"),
            max_size=6,
        )
    )
)
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = bpe.Utf8StreamDecoder()
    chunks = list(map(bytes, chunks))
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == b"".join(
        chunks
    ).decode(errors="replace")


def test_decoder_emits_each_character_as_soon_as_it_is_complete():
    decoder = bpe.Utf8StreamDecoder()
    assert [decoder.feed(bytes([byte])) for byte in "a🙂é".encode()] == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
        "é",
    ]
