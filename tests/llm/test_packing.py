from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import shiftright, spark_partition_id
from tokenizers import Tokenizer

from tests.brute_force import group_by
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    make_corpus,
    make_edge_case_corpus,
    prose,
    unpacked,
)
from tests.support import collect_multiset, make_df
from windrow.llm.packing import (
    Piece,
    attention_cost,
    balance_steps,
    pack_documents,
    pack_by_context_length,
    training_sequences,
)
from windrow.llm.tokenizing import text_encoder
from windrow.llm.vocabularies import read_tokenizer_file, tokenizer_path

TEXTS = [None, "", *(prose(seed, sentences=1 + seed**2 % 90) for seed in range(120))]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return tokenizer_path("byte_bpe_50k.json")


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70), max_size=40))
def test_packs_every_token_once_with_at_most_one_partial_sequence(lengths):
    packed = pack_by_context_length(lengths, [4, 8, 16])
    sequences = [(tier, pieces) for tier in packed for pieces in packed[tier]]
    pad_lengths = sorted(
        tier - sum(piece.length for piece in pieces) for tier, pieces in sequences
    )
    assert not any(pad_lengths[:-1]) and all(
        pad_length >= 0 for pad_length in pad_lengths
    )
    pieces = [piece for _, sequence_pieces in sequences for piece in sequence_pieces]
    tokens = sorted((p.document, p.start + i) for p in pieces for i in range(p.length))
    assert tokens == [(n, i) for n, length in enumerate(lengths) for i in range(length)]


def test_fills_long_contexts_from_shorter_tiers_and_packs_remainder_by_tier():
    assert pack_by_context_length([11, 5, 6, 2, 4], [4, 8, 16]) == {
        16: [[Piece(0, 0, 11), Piece(1, 0, 5)]],
        8: [[Piece(2, 0, 6), Piece(3, 0, 2)]],
        4: [[Piece(4, 0, 4)]],
    }


def test_balance_steps_groups_sequences_by_attention_cost():
    whole = [Piece(0, 0, 8)]
    halves = [Piece(0, 0, 4), Piece(0, 0, 4)]
    steps = balance_steps(
        {8: [whole, halves, whole, halves], 4: [halves[:1]] * 4}, step_tokens=16
    )
    costs = [(tier, list(map(attention_cost, sequences))) for tier, sequences in steps]
    assert costs == [(8, [64, 64]), (8, [32, 32]), (4, [16] * 4)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(name):
    reference = Tokenizer.from_file(tokenizer_path(name))
    encode = text_encoder(read_tokenizer_file(tokenizer_path(name)))

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=5))
    def check(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            list(map(unpacked, encode(pa.array(["skipped", *texts])[1:]).tolist()))
            == expected
        )

    check()


def test_pieces_reconstruct_documents_and_fill_sequences(spark, tokenizer):
    pieces = pack_documents(
        make_corpus(spark, TEXTS), tokenizer, shard_bytes=100_000
    ).collect()
    pieces_by_doc = group_by(
        sorted(pieces, key=lambda piece: piece.start), lambda piece: piece.doc_id
    )
    for doc_id, ids in enumerate(brute_force.encode_with_eos(TEXTS)):
        group = pieces_by_doc[doc_id]
        assert unpacked(b"".join(piece.token_ids for piece in group)) == ids
        assert [0, *accumulate(p.length for p in group)] == [
            *(p.start for p in group),
            len(ids),
        ]
        assert {piece.doc_tokens for piece in group} == {len(ids)}

    partial_count_by_shard = Counter()
    for group in group_by(
        sorted(pieces, key=lambda p: p.offset), lambda p: p.sequence_id
    ).values():
        *offsets, total_length = [0, *accumulate(piece.length for piece in group)]
        assert (
            offsets == [piece.offset for piece in group]
            and total_length <= group[0].context
        )
        partial_count_by_shard[group[0].sequence_id >> 32] += (
            total_length < group[0].context
        )
    assert len(partial_count_by_shard) > 1 and max(partial_count_by_shard.values()) <= 1
    assert {piece.context for piece in pieces} == {256, 512, 1024}
    for group in group_by(pieces, lambda piece: piece.step_id).values():
        assert (
            len({piece.context for piece in group}) == 1
            and sum(p.length for p in group) <= 8_192
        )


def test_result_is_independent_of_partitioning_and_batch_size(
    spark, tokenizer, set_conf
):
    expected = collect_multiset(
        pack_documents(make_corpus(spark, TEXTS), tokenizer, shard_bytes=50_000)
    )
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    set_conf("spark.sql.adaptive.enabled", "false")
    repartitioned_df = make_corpus(spark, TEXTS).repartition(5)
    assert (
        collect_multiset(
            pack_documents(repartitioned_df, tokenizer, shard_bytes=50_000)
        )
        == expected
    )


def test_larger_corpus_increases_task_count_not_task_size(spark, tokenizer):
    pieces_df = pack_documents(
        make_corpus(spark, ["a b c"] * 1_000), tokenizer, [8], shard_bytes=100
    )
    shard_assignments = collect_multiset(
        pieces_df, spark_partition_id(), shiftright("sequence_id", 32)
    )
    assert Counter(
        partition_id for partition_id, _ in shard_assignments
    ) == dict.fromkeys(range(4), 15)


def test_packs_edge_case_rows_without_losing_tokens(spark, tokenizer):
    expected, actual = Counter(), Counter()
    for (doc_id, _), ids in zip(
        EDGE_CASE_ROWS,
        brute_force.encode_with_eos([text for _, text in EDGE_CASE_ROWS]),
    ):
        expected.update((doc_id, token) for token in ids)
    for piece in pack_documents(make_edge_case_corpus(spark), tokenizer).collect():
        actual.update((piece.doc_id, token) for token in unpacked(piece.token_ids))
    assert actual == expected


def test_training_sequences_concatenates_pieces_in_order_and_pads(spark, tokenizer):
    pieces = sorted(
        pack_documents(make_edge_case_corpus(spark), tokenizer).collect(),
        key=lambda p: p.offset,
    )
    expected = group_by(
        pieces, lambda piece: (piece.sequence_id, piece.context, piece.step_id)
    )
    rows = training_sequences(make_edge_case_corpus(spark), tokenizer).collect()
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert sum(sum(row.lengths) < row.context for row in rows) == 1
    for row in rows:
        sequence_pieces = expected[row[:3]]
        ids = unpacked(b"".join(piece.token_ids for piece in sequence_pieces))
        assert unpacked(row.token_ids) == ids + [0] * (row.context - len(ids))
        assert list(zip(row.doc_ids, row.lengths)) == [
            (p.doc_id, p.length) for p in sequence_pieces
        ]
    assert training_sequences(make_corpus(spark, []), tokenizer).collect() == []


def test_heavily_duplicated_row_packs_without_position_collisions(spark, tokenizer):
    docs = make_df(spark, [(1, "a b c")] * 600, DOCS_SCHEMA)
    positions = collect_multiset(
        pack_documents(docs, tokenizer, [8], shard_bytes=100), "sequence_id", "offset"
    )
    assert len(positions) == positions.total() == 600


def test_rejects_context_length_exceeding_step_tokens(spark, tokenizer):
    with pytest.raises(ValueError, match="step_tokens"):
        pack_documents(make_corpus(spark, []), tokenizer, [64], step_tokens=32)
