"""Tests for the corpus pipeline. The toxic term and password are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.brute_force import group_by
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_ROWS, prose, unpacked, with_conflicting_columns
from tests.support import collect_multiset, make_df
from windrow.llm.tables import SCHEMAS
from windrow.storage import write_table


def test_each_stage_consumes_previous_stage_output(spark, folder_of):
    long_text = prose(0, sentences=200)
    texts = {n: prose(n) + " Zwoddle!" * (n % 4 == 0) for n in range(1, 80)}
    labels = [(n, 1, int(n % 4 == 0)) for n in texts]
    texts |= {
        100: long_text,
        101: long_text.replace(" ", "  "),
        102: f"{long_text} More.",
    }
    texts[103] = "password=madeUpMadeUp1 ok"
    documents = [(n, text, "en", "test", len(text)) for n, text in texts.items()]

    pieces = corpus_pipeline.run(
        spark, folder_of(documents=documents, labels=labels)
    ).collect()
    expected_texts = {n: text for n, text in texts.items() if n < 80 and n % 4}
    expected_texts |= {100: long_text, 103: "password=[SECRET] ok"}
    pieces_by_doc = group_by(
        sorted(pieces, key=lambda piece: piece.start), lambda piece: piece.doc_id
    )
    token_ids_by_doc = {
        n: unpacked(b"".join(p.token_ids for p in doc_pieces))
        for n, doc_pieces in pieces_by_doc.items()
    }
    assert token_ids_by_doc == dict(
        zip(expected_texts, brute_force.encode_with_eos(list(expected_texts.values())))
    )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, folder_of):
    rows = [
        (*row, None, None, None)
        for row in [*EDGE_CASE_ROWS, (11, "token: madeUpMadeUp1")]
    ]
    docs = with_conflicting_columns(make_df(spark, rows, SCHEMAS["documents"]))
    sf_dir = folder_of()
    expected_dtypes = docs.dtypes
    row_counts = []
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs = write_table(stage(spark, docs, sf_dir))
        assert docs.dtypes == expected_dtypes
        row_counts.append(docs.count())
    assert row_counts == [len(rows), len(rows) - 3, len(rows) - 4, len(rows) - 4]
    assert collect_multiset(
        docs.filter("doc_id IN (1, 11)"), "text", "n_chars"
    ) == Counter([(None, None), ("token: [SECRET]", 15)])
    assert set(collect_multiset(pack(spark, docs, sf_dir), "doc_id")) == set(
        collect_multiset(docs, "doc_id")
    )


def test_empty_corpus_returns_empty_result(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of()).collect() == []
