"""Test the named queries on the sample tables against SQL, plain Python or held-out labels."""

import inspect
from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pytest

from tests.llm import brute_force
from tests.support import collect_multiset, mapping_to_multiset
from windrow.llm import queries, statements
from windrow.llm.tables import read_corpus_table

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


def serialize_token_ids(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def count_holdout_outcomes(
    spark, query, data_dir, label_col: str, prediction_col: str
) -> Counter:
    labels_df = read_corpus_table(spark, str(data_dir), "labels")
    return collect_multiset(
        query(spark, str(data_dir)).filter("held_out").join(labels_df, "doc_id"),
        label_col,
        prediction_col,
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, folder_of, query):
    assert query(spark, folder_of()).collect() == []


def test_exact_duplicates_match_reference_sql(spark, tables):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tables}/documents.parquet").create_view("documents")
        expected = conn.sql(statements.EXACT_DUPLICATES)
        result_df = queries.exact_duplicates(spark, tables)
        assert (result_df.columns, collect_multiset(result_df)) == (
            expected.columns,
            Counter(expected.fetchall()),
        )


def test_packed_segment_checksums_match_token_ids(spark, tables, texts):
    ids_by_doc = dict(zip(texts, brute_force.encode_with_eos(list(texts.values()))))
    packed_lengths = Counter()
    for segment in queries.packed_sequences(spark, tables).collect():
        token_ids = ids_by_doc[segment.doc_id][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == crc32(serialize_token_ids(token_ids))
        packed_lengths[segment.doc_id, segment.doc_tokens] += segment.length
    assert packed_lengths == {
        (doc_id, len(token_ids)): len(token_ids)
        for doc_id, token_ids in ids_by_doc.items()
    }


def test_toxicity_holdout_has_high_recall_and_few_false_positives(spark, data_root):
    data_dir = data_root / "sf0.1"
    confusion_matrix = count_holdout_outcomes(
        spark, queries.toxicity_scores, data_dir, "toxic", "predicted"
    )
    assert confusion_matrix[1, 1] >= 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_holdout_labels_do_not_leak_into_training(spark, folder_of):
    held_out = [crc32(str(n).encode()) % 3 == 1 for n in range(300)]
    documents = [
        (n, "zwoddle" if n % 2 else "fine", None, None, None) for n in range(300)
    ]
    labels = [(n, 1, n % 2 * held_out[n]) for n in range(300)]
    scores_df = queries.toxicity_scores(
        spark, folder_of(documents=documents, labels=labels)
    )
    expected = Counter((n, held_out[n], 0) for n in range(300))
    assert collect_multiset(scores_df, "doc_id", "held_out", "predicted") == expected


def test_secret_digests_match_brute_force(spark, tables, texts):
    expected = {}
    for doc_id, text in texts.items():
        spans = brute_force.find_base_secrets(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected[doc_id] = (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert any(serialized_spans for *_, serialized_spans in expected.values())
    assert collect_multiset(queries.secret_spans(spark, tables)) == mapping_to_multiset(
        expected
    )


def test_url_filter_applies_site_rules(spark, tables):
    urls = dict(
        read_corpus_table(spark, tables, "pages").select("page_id", "url").collect()
    )
    rows = queries.url_filter_results(spark, tables).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    for row in rows:
        *parts, verdict = brute_force.match_site_rule(
            urls[row.page_id], queries.SITE_RULES
        )
        assert row[1:5] == (*parts, verdict or ("block" if row.mined_rule else "allow"))


def test_mined_rules_block_unfetched_spam_urls_and_allow_legitimate_sites(
    spark, folder_of
):
    # These sites are synthetic test data.
    cases = [(f"https://lucky.test/{n}", "<h1>Casino</h1>", "block") for n in range(10)]
    cases += [
        (f"https://news.test/{n}", "<h1>Weather</h1>", "allow") for n in range(30)
    ]
    cases += [("https://news.test/99", "<h1>Casino closes</h1>", "allow")]
    cases += [("https://m.lucky.test/new", None, "block")]
    pages = [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    verdicts = collect_multiset(
        queries.url_filter_results(spark, folder_of(pages=pages)), "page_id", "verdict"
    )
    assert verdicts == Counter((n, verdict) for n, (*_, verdict) in enumerate(cases))


def test_every_word_has_at_least_one_token(spark, tables, texts):
    rows = queries.word_piece_counts(spark, tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert len(brute_force.words(texts[row.doc_id])) <= row.n_words <= row.n_tokens


def test_bpe_round_trip_preserves_documents(spark, tables, texts):
    encoding = brute_force.build_tiktoken_encoding(brute_force.ranks())
    expected = {}
    for doc_id, text in texts.items():
        token_ids = encoding.encode_ordinary(text or "")
        digests = (
            sha256(data).hexdigest()
            for data in (serialize_token_ids(token_ids), (text or "").encode())
        )
        expected[doc_id] = len(token_ids), *digests
    assert collect_multiset(
        queries.bpe_round_trip(spark, tables)
    ) == mapping_to_multiset(expected)


def test_simhash_components_match_brute_force(spark, tables, texts):
    actual = collect_multiset(
        queries.simhash_components(spark, tables),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    expected = brute_force.find_near_duplicates(texts).items()
    assert actual == Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, (fingerprint, component_id) in expected
    )


def test_rejects_documents_that_fail_base_rules(spark, tables, texts):
    rows = queries.quality_rule_results(spark, tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row[1:6] == brute_force.compute_text_metrics(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert sum(row.kept for row in rows) > 0.7 * len(rows)


def test_quality_holdout_has_high_accuracy(spark, data_root):
    data_dir = data_root / "sf0.01"
    confusion_matrix = count_holdout_outcomes(
        spark, queries.quality_scores, data_dir, "quality", "kept"
    )
    assert (
        confusion_matrix[1, True] + confusion_matrix[0, False]
        >= 0.97 * confusion_matrix.total()
    )
