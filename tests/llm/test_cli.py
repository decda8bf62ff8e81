"""Tests for the corpus CLI. The toxic term, password and sites are synthetic."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.support import (
    LABELS_SCHEMA,
    collect_ordered_by_id,
    make_corpus,
    prose,
    unpacked,
)
from tests.support import collect_multiset, make_df
from windrow.llm.cli import main
from windrow.llm.vocabularies import tokenizer_path


@pytest.fixture(autouse=True)
def keep_the_test_session_settings(spark, monkeypatch):
    monkeypatch.setattr("windrow.llm.cli.build_session", lambda app_name: spark)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a CLI command on a DataFrame and reads back its output."""

    def run_command(command, input_df, *options, labels=None):
        work_dir = tmp_path_factory.mktemp(command)
        input_df.write.parquet(f"{work_dir}/input")
        if labels is not None:
            labels.write.parquet(f"{work_dir}/labels")
            options += ("--labels", f"{work_dir}/labels")
        main([command, f"{work_dir}/input", f"{work_dir}/output", *options])
        return spark.read.parquet(f"{work_dir}/output")

    return run_command


def test_commands_chain_from_raw_texts_to_training_sequences(spark, run):
    text = "password=madeUpMadeUp1 is all"
    docs = make_corpus(spark, [text, text.replace(" ", "\n"), text.upper()])
    exact_deduped_df = run("drop-copies", docs)
    assert collect_multiset(exact_deduped_df, "doc_id") == Counter([(0,), (2,)])
    near_deduped_df = run("drop-near-copies", exact_deduped_df, "--max-distance", "0")
    redacted_df = run("redact", near_deduped_df, "--placeholder", "?")
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    (row,) = run(
        "pack", redacted_df, "--tokenizer", tokenizer, "--tiers", "16"
    ).collect()
    (ids,) = brute_force.encode_with_eos(["password=? is all"])
    assert unpacked(row.token_ids) == ids + [0] * (16 - len(ids))


def test_encode_decode_and_count_tokens_commands(spark, run):
    docs = make_corpus(spark, ["Grüße, Welt", None])
    ranks_args = "--ranks", tokenizer_path("byte_bpe_multi_50k.tiktoken")
    decoded_df = run("decode", run("encode", docs, *ranks_args), *ranks_args)
    assert collect_ordered_by_id(decoded_df, "decoded") == ["Grüße, Welt", ""]
    counts_df = run(
        "count-tokens", docs, "--vocabulary", tokenizer_path("piece_bpe_32k.model")
    )
    assert collect_ordered_by_id(counts_df, "n_words") == [3, 0]


def test_classifies_documents_with_rules_and_trained_models(spark, run):
    expected_kept = [n % 4 > 0 for n in range(80)]
    texts = [
        prose(n) if is_clean else "Zwoddle!" for n, is_clean in enumerate(expected_kept)
    ]
    docs = make_corpus(spark, texts).withColumn("url", lit("https://news.test/"))
    labels = make_df(
        spark,
        [
            (n, int(is_clean), int(not is_clean))
            for n, is_clean in enumerate(expected_kept)
        ],
        LABELS_SCHEMA,
    )
    assert collect_ordered_by_id(run("apply-rules", docs), "kept") == expected_kept
    assert (
        collect_ordered_by_id(run("score-quality", docs, labels=labels), "kept")
        == expected_kept
    )
    non_toxic_ids = collect_multiset(run("drop-toxic", docs, labels=labels), "doc_id")
    assert non_toxic_ids == Counter(
        (n,) for n, is_clean in enumerate(expected_kept) if is_clean
    )


def test_classifies_urls_from_explicit_labels_or_page_content(spark, run):
    sites = [("lucky", "Casino", False), ("news", "Weather", True)]
    rows = [
        (f"https://{host}.test/{n}", *rest) for host, *rest in sites for n in range(10)
    ]
    pages_df = make_df(spark, rows, "url STRING, html STRING, blocked BOOLEAN")
    for labels, blocked_html in ((None, "Casino"), (pages_df, "Weather")):
        classified_df = run("judge-urls", pages_df, labels=labels)
        assert collect_multiset(classified_df.filter("verdict = 'block'"), "html") == {
            (blocked_html,): 10
        }


def test_does_not_overwrite_existing_output(spark, tmp_path):
    table_path = str(tmp_path / "documents")
    make_corpus(spark, ["one"]).write.parquet(table_path)
    with pytest.raises(AnalysisException, match="already exists"):
        main(["redact", table_path, table_path])
    assert collect_ordered_by_id(spark.read.parquet(table_path), "text") == ["one"]
