import random
from collections import Counter

import pytest
from pyspark.sql.functions import length

from tests.brute_force import group_by
from tests.llm import brute_force
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_other_columns_unchanged,
    make_corpus,
    make_edge_case_corpus,
    prose,
)
from tests.support import collect_multiset, make_df
from windrow.llm import exact_dedup
from windrow.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from windrow.sizing import BROADCAST_LIMIT_SETTING


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_groups_duplicates_by_normalised_text(spark, set_conf, broadcast_limit):
    set_conf(BROADCAST_LIMIT_SETTING, broadcast_limit)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab \n\t\xa0é", k=rng.randrange(7))) for _ in range(400)
    ]
    texts += ["hot  copy"] * 200 + [None]
    groups = group_by(
        range(len(texts)), lambda n: brute_force.normalise_whitespace(texts[n])
    )
    expected = [
        (n, ids[0], len(ids), n == ids[0]) for ids in groups.values() for n in ids
    ]
    assert collect_multiset(
        find_exact_duplicates(make_corpus(spark, texts), prefix_chars=2)
    ) == Counter(expected)


def test_computes_full_hash_only_when_length_and_prefix_match(spark, monkeypatch):
    hashed_ids = []
    original_checkpoint = exact_dedup.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        if "full_hash" in checkpointed_df.columns:
            hashed_ids.extend(row.doc_id for row in checkpointed_df.collect())
        return checkpointed_df

    monkeypatch.setattr(exact_dedup, "checkpoint", checkpoint_spy)
    docs = make_corpus(spark, ["abc 1", "abc 2", "abc\n1", "xyz 1", "abc longer"])
    result_df = find_exact_duplicates(
        docs, prefix_chars=3, extras={"size": length("text")}
    )
    assert sorted(hashed_ids) == [0, 1, 2]
    expected = [(0, 0, 5), (1, 1, 5), (2, 0, 5), (3, 3, 5), (4, 4, 10)]
    assert sorted(collect_multiset(result_df, "doc_id", "keep_id", "size")) == expected


def test_returns_duplicate_status_for_every_edge_case_row(spark):
    actual = collect_multiset(find_exact_duplicates(make_edge_case_corpus(spark)))
    assert actual.total() == len(EDGE_CASE_ROWS)
    assert (
        actual[1, 1, 3, True]
        == actual[2, 1, 3, False]
        == actual[None, 1, 3, False]
        == 1
    )
    assert actual[5, 5, 2, True] == actual[6, 6, 1, True] == 2
    assert actual[None, None, 1, True] == 1


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    deduped_df = drop_exact_duplicates(make_edge_case_corpus(spark))
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        set(EDGE_CASE_ROWS) - {(2, ""), (None, None)}
    )
    assert_other_columns_unchanged(deduped_df)


def test_keeps_one_row_when_duplicates_share_an_id(spark):
    rows = [
        (7, "a b"),
        (7, "a\nb"),
        (None, prose(1)),
        (None, prose(1).replace(" ", "  ")),
    ]
    assert collect_multiset(
        drop_exact_duplicates(make_df(spark, rows, DOCS_SCHEMA)), "doc_id"
    ) == {(7,): 1, (None,): 1}
