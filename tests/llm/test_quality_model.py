import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import (
    DOCS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    collect_ordered_by_id,
    make_edge_case_corpus,
    prose,
)
from tests.support import collect_multiset, make_df
from windrow.llm.quality_model import classify_quality, with_site_posteriors
from windrow.sizing import BROADCAST_LIMIT_SETTING

CRAWLED_SCHEMA = f"{DOCS_SCHEMA}, url STRING"
SCORED_SCHEMA = "host STRING, path STRING, text_score DOUBLE"


def make_low_quality_text(seed: int) -> str:
    text = prose(seed)
    return [text.replace(" ", " | "), text.upper().replace(" ", "!! "), text[:150] * 6][
        seed % 3
    ]


def collect_posteriors(spark, rows) -> dict:
    posteriors = with_site_posteriors(make_df(spark, rows, SCORED_SCHEMA)).collect()
    return {row[:3]: (row.host_quality, row.path_quality) for row in posteriors}


def test_classifies_holdout_documents_by_quality(spark):
    quality_flags = [n % 4 != 0 for n in range(300)]
    texts = [
        prose(n) if is_good else make_low_quality_text(n)
        for n, is_good in enumerate(quality_flags)
    ]
    urls = [f"https://host{n % 7}.test/" if n < 250 else None for n in range(300)]
    docs_df = make_df(spark, list(zip(range(300), texts, urls)), CRAWLED_SCHEMA)
    labels_df = make_df(
        spark, [(n, int(quality_flags[n]), None) for n in range(200)], LABELS_SCHEMA
    )
    assert (
        collect_ordered_by_id(
            classify_quality(docs_df, labels_df, max_examples=150), "kept"
        )
        == quality_flags
    )


def test_site_quality_decides_only_ambiguous_texts(spark):
    ambiguous_text = prose(0).replace("a ", "a 1234 ")
    rows = [(prose(n), f"good {n % 4}", 1) for n in range(100)]
    rows += [(make_low_quality_text(n), f"bad {n % 4}", 0) for n in range(100)]
    rows += [
        (ambiguous_text, f"{kind} {n % 4}", n % 2)
        for kind in ("good", "bad")
        for n in range(40)
    ]
    rows += [
        (ambiguous_text, "good 0", None),
        (ambiguous_text, "bad 0", None),
        (make_low_quality_text(1), "good 0", None),
    ]
    docs = [
        (n, text, f"https://{host}/page/{n}") for n, (text, host, _) in enumerate(rows)
    ]
    labels = [(n, label, None) for n, (_, _, label) in enumerate(rows)]
    result_df = classify_quality(
        make_df(spark, docs, CRAWLED_SCHEMA), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert collect_multiset(result_df, "host", "path") == Counter(
        (host, "page") for _, host, _ in rows
    )
    assert collect_ordered_by_id(result_df, "kept")[-3:] == [True, False, False]


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_sparse_site_posteriors_shrink_toward_parent_level(
    spark, set_conf, broadcast_limit
):
    set_conf(BROADCAST_LIMIT_SETTING, broadcast_limit)
    rows = (
        [("large", "a", 0.9)] * 300
        + [("large", "spam", 0.1)] * 60
        + [("large", "new", 0.5)]
    )
    rows += (
        [("poor", "a", 0.1)] * 200 + [("small", "a", 0.1)] * 3 + [("single", "a", 0.1)]
    )
    rows += [("", "a", 0.9)] * 20
    global_mean = (sum(score for *_, score in rows) + 1) / (len(rows) + 2)
    posteriors = collect_posteriors(spark, rows)
    assert (
        posteriors["single", "a", 0.1]
        == pytest.approx((global_mean, global_mean))
        == posteriors["", "a", 0.9]
    )
    assert (
        0.1
        < posteriors["poor", "a", 0.1][0]
        < 0.12
        < posteriors["small", "a", 0.1][0]
        < global_mean
    )
    host_quality, path_quality = posteriors["large", "new", 0.5]
    assert path_quality == pytest.approx(host_quality) == pytest.approx(0.766, abs=0.01)
    assert posteriors["large", "spam", 0.1][1] < 0.15


def test_pools_sites_that_differ_only_by_sampling_noise(spark):
    rng = random.Random(5)
    rows = [
        (f"host {n % 60}", f"path {n % 7}", float(rng.random() < 0.8))
        for n in range(3_000)
    ]
    for posteriors in collect_posteriors(spark, rows).values():
        assert posteriors == pytest.approx((0.8, 0.8), abs=0.07)


def test_scores_all_edge_case_rows(spark):
    labels_df = make_df(
        spark,
        [(5, 1, 0), (5, 0, 0), (1, 0, 0), (None, 1, 0), (4, None, 0)],
        LABELS_SCHEMA,
    )
    host = when(col("doc_id") == 5, "a")
    rows = classify_quality(
        make_edge_case_corpus(spark), labels_df, host, path=lit(None)
    ).collect()
    expected = Counter(
        (doc_id, "a" if doc_id == 5 else "") for doc_id, _ in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.host) for row in rows) == expected
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.5) for row in rows)


def test_scores_default_to_one_half_without_labels(spark):
    labels_df = make_df(spark, [], LABELS_SCHEMA)
    result_df = classify_quality(
        make_edge_case_corpus(spark), labels_df, col("host"), col("path")
    )
    assert collect_multiset(result_df, "score", "kept") == {
        (0.5, True): len(EDGE_CASE_ROWS)
    }
