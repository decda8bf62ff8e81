import json
import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ROWS,
    assert_other_columns_unchanged,
    make_edge_case_corpus,
    unpacked,
)
from windrow.llm import token_counts
from windrow.llm.token_counts import LongestMatchAutomaton, count_tokens
from windrow.llm.vocabularies import read_word_pieces, tokenizer_path


@pytest.fixture(scope="module")
def pieces() -> list[str]:
    return read_word_pieces(tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def expected_counts(pieces):
    vocabulary = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    def compute_counts(text: str | None) -> tuple[int, int, int]:
        encoding = tokenizer.encode(text or "")
        return len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0)

    return compute_counts


@pytest.mark.parametrize("seed", range(20))
def test_automaton_counts_equal_greedy_longest_match(seed):
    rng = random.Random(seed)
    stems = [
        "".join(letters)
        for length in (1, 2, 3, 4)
        for letters in product("ab", repeat=length)
    ]
    vocabulary = {
        prefix + stem for stem in stems for prefix in ("", "##") if rng.random() < 0.45
    }
    automaton = LongestMatchAutomaton(vocabulary)
    for _ in range(300):
        word = "".join(rng.choices("ab", k=rng.randint(1, 12)))
        assert automaton.count(word) == brute_force.greedy_piece_count(word, vocabulary)


def test_long_partial_match_does_not_backtrack():
    automaton = LongestMatchAutomaton(["a", "##a", "##" + "a" * 5_000 + "b"])
    assert automaton.count("a" * 300_000) == 300_000


def test_counts_match_wordpiece_tokenizer(pieces, expected_counts):
    token_counter = token_counts._build_token_counter("\n".join(pieces))

    @settings(deadline=None, database=None, max_examples=300)
    @given(EDGE_CASE_TEXTS)
    def assert_counts_match(text):
        chunk_counts = unpacked(*token_counter(pa.array([text])).tolist())
        assert tuple(sum(chunk_counts[n::3]) for n in range(3)) == expected_counts(text)

    assert_counts_match()


def test_counts_tokens_in_edge_case_rows(spark, pieces, expected_counts):
    counts_df = count_tokens(make_edge_case_corpus(spark), pieces)
    rows = counts_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    for row in rows:
        counts = row.n_words, row.n_tokens, row.n_unknown
        if row.text == "x" * 50_000:
            assert counts == (1, LongestMatchAutomaton(pieces).count(row.text), 0)
        else:
            assert counts == expected_counts(row.text)
    assert_other_columns_unchanged(counts_df, "n_words", "n_tokens")


def test_reads_vocabularies_from_text_and_tokenizer_files(tmp_path):
    model = {"continuing_subword_prefix": "##", "vocab": {"a": 0, "##b": 1}}
    (tmp_path / "pieces.json").write_text(json.dumps({"model": model}))
    (tmp_path / "pieces.txt").write_text("a\n##b\n")
    for filename in ("pieces.json", "pieces.txt"):
        assert read_word_pieces(str(tmp_path / filename)) == ["a", "##b"]
    with pytest.raises(ValueError, match="continuing pieces"):
        read_word_pieces(tokenizer_path("byte_bpe_50k.json"))
