import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ROWS,
    assert_other_columns_unchanged,
    collect_ordered_by_id,
    make_corpus,
    make_edge_case_corpus,
    prose,
    unpacked,
)
from tests.support import collect_multiset, make_df, plan_of
from windrow.llm import bpe
from windrow.llm.bpe import (
    Decoder,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from windrow.llm.chunks import ChunkCache
from windrow.llm.transducer import MergeTransducer
from windrow.llm.utf8 import IncrementalUtf8Decoder
from windrow.llm.vocabularies import read_tokenizer_file, tokenizer_path

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return tokenizer_path("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def expected_ids():
    return brute_force.build_tiktoken_encoding(brute_force.ranks()).encode_ordinary


def test_token_ids_match_tiktoken(ranks_path, expected_ids):
    encode = bpe._build_encoder(read_tokenizer_file(ranks_path), bpe.SPLIT_PATTERN)

    @settings(deadline=None, database=None, max_examples=400)
    @given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=5))
    def check(texts):
        encoded = encode(pa.array(texts)).tolist()
        assert list(map(unpacked, encoded)) == list(map(expected_ids, texts))

    check()


@pytest.mark.parametrize("seed", range(20))
def test_transducer_respects_arbitrary_ranks_under_state_eviction(seed):
    rng = random.Random(seed)
    candidates = [
        bytes(token) for size in (2, 3, 4) for token in product(b"ab", repeat=size)
    ]
    ranks = BYTE_RANKS | {
        token: rank for rank, token in enumerate(rng.sample(candidates, 16), 256)
    }
    transducer = MergeTransducer(ranks, max_arcs=25)
    reference = brute_force.build_tiktoken_encoding(ranks)
    for _ in range(200):
        piece = "".join(rng.choices("ab", k=rng.randrange(30)))
        assert unpacked(transducer.encode(piece.encode())) == reference.encode_ordinary(
            piece
        )


@pytest.mark.parametrize("unit", ["a", "-", " ", "ha", "梦", "thermo"])
def test_lookahead_is_bounded_for_long_input(expected_ids, unit):
    transducer = MergeTransducer(brute_force.ranks())
    assert unpacked(transducer.encode(unit.encode() * 5_000)) == expected_ids(
        unit * 5_000
    )
    assert transducer.longest_lookahead < 100


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\xc3\xa9\xe0\xed\xf0\xf4\x80\x9f\xa0\xff")).map(
            bytes
        )
    )
)
def test_incremental_decoding_matches_one_shot_decoding(chunks):
    decoder = IncrementalUtf8Decoder()
    decoded = "".join(map(decoder.feed, chunks)) + decoder.close()
    assert decoded == b"".join(chunks).decode(errors="replace")


def test_decoder_emits_multibyte_character_on_final_byte():
    blocks = [np.array([byte]) for byte in "a🙂".encode()]
    assert list(Decoder(BYTE_RANKS).stream(blocks)) == ["a", "", "", "", "🙂", ""]


def test_edge_case_rows_round_trip(spark, ranks_path, expected_ids):
    result_df = decode_documents(
        encode_documents(make_edge_case_corpus(spark), ranks_path), ranks_path
    )
    assert plan_of(result_df).count("ArrowEvalPython") == 2
    rows = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    for row in rows:
        assert unpacked(row.token_ids) == expected_ids(row.text or "")
        assert row.decoded == (row.text or "")
    assert_other_columns_unchanged(result_df, "token_ids", "decoded")

    fused_df = encode_and_decode(make_edge_case_corpus(spark), ranks_path)
    assert (
        plan_of(fused_df).count("ArrowEvalPython")
        == plan_of(fused_df).count("apply(")
        == 1
    )
    assert collect_multiset(fused_df) == collect_multiset(result_df)


def test_invalid_utf8_is_encoded_with_replacement_characters(
    spark, ranks_path, expected_ids
):
    docs = make_corpus(spark, [""]).withColumn("text", lit(b"a\xffb").cast("string"))
    (token_ids,) = collect_ordered_by_id(
        encode_documents(docs, ranks_path), "token_ids"
    )
    assert unpacked(token_ids) == expected_ids("a\ufffdb")


def test_corrupt_token_ids_decode_to_replacement_characters(spark, ranks_path):
    def encode_tokens(*tokens: bytes) -> bytes:
        token_ids = [brute_force.ranks().get(token, 2**32 - 1) for token in tokens]
        return np.array(token_ids, "<u4").tobytes()

    values = [
        None,
        encode_tokens(b"a", b"no such token"),
        encode_tokens(b"\xe2"),
        encode_tokens(b"a") + b"\x01",
    ]
    encoded_df = make_df(
        spark, list(enumerate(values)), "doc_id BIGINT, token_ids BINARY"
    )
    assert collect_ordered_by_id(
        decode_documents(encoded_df, ranks_path), "decoded"
    ) == ["", "a\ufffd", "\ufffd", "a"]


def test_custom_split_pattern_is_applied_to_full_text(spark, ranks_path):
    text, pattern = "it's so. it's", r"(?s)(.{1,5})"
    encoded_df = encode_documents(make_corpus(spark, [text]), ranks_path, pattern)
    expected = brute_force.build_tiktoken_encoding(
        brute_force.ranks(), pattern
    ).encode_ordinary(text)
    assert unpacked(*collect_ordered_by_id(encoded_df, "token_ids")) == expected


def test_chunk_cache_evicts_when_full_without_changing_results():
    cache = ChunkCache(
        lambda chunks: [chunk.upper().encode() for chunk in chunks], capacity=150
    )
    for text in map(prose, range(20)):
        assert cache(pa.array([text, ""])).tolist() == [text.upper().encode(), b""]
        assert len(cache._known) <= 200
