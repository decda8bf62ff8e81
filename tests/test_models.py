"""Test models on held-out rows from synthetic topics with known patterns."""

import json
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Observation

from tests import brute_force
from tests.support import make_records, at, collect_multiset, make_df
from windrow.functions.times import DAY_MS, HOUR_MS
from windrow.functions.windows import Windows
from windrow.models.clusters import (
    cluster_level_distributions,
    compute_level_distributions,
)
from windrow.models.early_warning import predict_fatal_risk
from windrow.models.levels import predict_levels, train_level_model
from windrow.models.templates import count_templates
from windrow.models.themes import compute_topic_distributions
from windrow.models.volume import forecast_day
from windrow.operators.records import peek

MESSAGES_SCHEMA = "message STRING, level STRING"
HOURLY_SCHEMA = "service STRING, hour_start BIGINT, records BIGINT"


def make_log_payload(level) -> str:
    return json.dumps({"log_event": level})


def test_saved_model_predicts_levels_for_unseen_messages(spark, tmp_path):
    templates = {
        "INFO": "served ticket {}",
        "WARN": "will retry ticket {}",
        "FATAL": "lost disk {}",
    }
    levels = ["INFO"] * 20 + ["WARN"] * 4 + ["FATAL"]
    rows = [(templates[level].format(n), level) for n, level in enumerate(levels * 12)]
    train_level_model(make_df(spark, rows[:200], MESSAGES_SCHEMA), str(tmp_path))

    holdout_df = make_df(spark, [*rows[200:], ("", "INFO")], MESSAGES_SCHEMA)
    predictions_df = predict_levels(holdout_df, str(tmp_path))
    assert collect_multiset(
        predictions_df, "message", "predicted_level"
    ) == collect_multiset(holdout_df)


@pytest.mark.parametrize("level", [None, "WARN"])
def test_level_model_handles_empty_or_single_class_training_data(
    spark, tmp_path, level
):
    model_path = str(tmp_path / "model")
    train_level_model(
        make_df(spark, [("a", level)] if level else [], MESSAGES_SCHEMA), model_path
    )
    predictions_df = predict_levels(
        make_df(spark, [("b", None)], MESSAGES_SCHEMA), model_path
    )
    assert list(collect_multiset(predictions_df, "predicted_level")) == [(level,)]


def test_warnings_increase_risk_without_future_data_leakage(spark):
    rng = random.Random(15)
    records = [(0, None, make_log_payload("FATAL")), (0, "a", None)]
    for host in "abcdefgh":
        for second in range(0, 36_000, 60):
            is_warning = rng.random() < 0.05
            records.append(
                (second, host, make_log_payload("WARN" if is_warning else "INFO"))
            )
            if is_warning and rng.random() < 0.8:
                records.append((second + 190, host, make_log_payload("FATAL")))

    def predict_risks(until_s):
        available_records = make_records(
            *[record for record in records if record[0] < until_s]
        )
        return {
            row[:2]: row
            for row in predict_fatal_risk(
                make_df(spark, available_records), at(24_000)
            ).collect()
        }

    predictions = predict_risks(until_s=40_000)
    by_label = brute_force.group_by(
        predictions.values(), lambda prediction: prediction.fatal_follows
    )
    is_concordant = [
        positive.risk > negative.risk
        for positive in by_label[True]
        for negative in by_label[False]
    ]
    assert sum(is_concordant) / len(is_concordant) > 0.9
    for key, prediction in predict_risks(until_s=30_000).items():
        assert prediction.risk == pytest.approx(predictions[key].risk, abs=1e-6)


@pytest.mark.parametrize("cutoff_s", [0, 600])
def test_risks_are_valid_probabilities_without_positive_training_examples(
    spark, cutoff_s
):
    records_df = make_df(
        spark,
        make_records(
            (0, "host", make_log_payload("INFO")),
            (600, "host", make_log_payload("WARN")),
        ),
    )
    observed_df = peek(records_df, Observation())
    risks = [
        row.risk for row in predict_fatal_risk(observed_df, at(cutoff_s)).collect()
    ]
    assert risks and all(0 <= risk <= 1 for risk in risks)


def test_forecast_beats_previous_day_baseline_despite_spike_without_leakage(spark):
    rng, target_day_ms = random.Random(16), 3 * DAY_MS
    counts = [
        (
            f"service {scale}",
            hour * HOUR_MS,
            round(scale * (2 + hour % 24) * rng.uniform(0.5, 1.5)),
        )
        for scale in range(5, 15)
        for hour in range(96)
    ]
    counts[5] = ("service 5", 5 * HOUR_MS, 9_000)
    counts += [
        ("stopped", 0, 4),
        ("new", target_day_ms, 4),
        ("stray clock", -9_000 * DAY_MS, 4),
    ]
    rows = forecast_day(make_df(spark, counts, HOURLY_SCHEMA), target_day_ms).collect()
    assert len(rows) == 12 * 24 and min(row.forecast for row in rows) >= 0
    total_abs_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert total_abs_error < 0.9 * sum(abs(row.day_before - row.actual) for row in rows)

    history_df = make_df(
        spark, [row for row in counts if row[1] < target_day_ms], HOURLY_SCHEMA
    )
    history_only_rows = forecast_day(history_df, target_day_ms).collect()
    assert {row[:2]: row.forecast for row in history_only_rows} == {
        row[:2]: row.forecast for row in rows
    }


@pytest.mark.parametrize(
    ("days", "usual"),
    [
        pytest.param(
            3, lambda day, hour, n: 1_000 if hour in (2, 3) else 100, id="nightly peak"
        ),
        pytest.param(
            2, lambda day, hour, n: 1_000 if hour == n else 100, id="peaks of their own"
        ),
        pytest.param(
            2, lambda day, hour, n: 9_000 if (day, hour) == (0, 5) else 100, id="burst"
        ),
        pytest.param(
            100, lambda day, hour, n: (50 + 9 * hour) * 1.02**day, id="long growth"
        ),
        pytest.param(9, lambda day, hour, n: 900 if day < 8 else 1_800, id="new level"),
    ],
)
def test_forecast_is_no_worse_than_previous_day_baseline(spark, days, usual):
    rng = np.random.default_rng(20)
    counts = [
        (str(n), day * DAY_MS + hour * HOUR_MS, int(rng.poisson(usual(day, hour, n))))
        for day, hour, n in product(range(days + 1), range(24), range(4))
    ]
    rows = forecast_day(make_df(spark, counts, HOURLY_SCHEMA), days * DAY_MS).collect()
    total_abs_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert total_abs_error <= 1.05 * sum(
        abs(row.day_before - row.actual) for row in rows
    )


def test_hosts_with_same_dominant_level_share_cluster(spark):
    rng = random.Random(17)
    log_levels = ["DEBUG", "INFO", "WARN", "FATAL"]
    records = [(0, "rare", make_log_payload("INFO"))] * 19 + [
        (0, "rare", make_log_payload("info"))
    ]
    records += [(0, None, make_log_payload("INFO"))] * 30
    for host in range(40):
        sampled_levels = rng.choices(log_levels + [log_levels[host % 4]] * 8, k=60)
        records += [(0, str(host), make_log_payload(level)) for level in sampled_levels]

    hosts = cluster_level_distributions(
        compute_level_distributions(make_df(spark, make_records(*records)))
    ).collect()
    assignments = {(int(host.msg_key) % 4, host.cluster_no) for host in hosts}
    assert len(hosts) == 40
    assert sorted(cluster for _, cluster in assignments) == [0, 1, 2, 3]


def test_single_host_forms_one_cluster(spark):
    distributions_df = compute_level_distributions(
        make_df(spark, make_records(*[(0, "host", make_log_payload("INFO"))] * 20))
    )
    assert list(
        collect_multiset(cluster_level_distributions(distributions_df), "cluster_no")
    ) == [(0,)]


def test_templates_are_recovered_and_every_message_is_counted(spark):
    rng = random.Random(18)
    mirror_names = ["alder", "birch", "cedar", "elm", "fir", "hazel", "oak"]
    value_generators = {
        "session <*> was closed by its owner": lambda: f"{rng.getrandbits(48):x}",
        "the pool now holds <*> idle workers": lambda: str(rng.randrange(9)),
        "could not reach mirror <*> before the deadline": lambda: rng.choice(
            mirror_names
        ),
        "nightly backup finished": str,
        "": str,
    }
    occurrences = [
        (template, rng.randrange(2_000))
        for template in value_generators
        for _ in range(150)
    ]
    events = [
        (template.replace("<*>", value_generators[template]()), ms)
        for template, ms in occurrences
    ]
    counts_df = count_templates(
        make_df(spark, [*events, (None, 0)], "message STRING, ts_ms BIGINT"),
        Windows.tumbling(1_000),
    )
    actual = {
        (row.template, row.window_start): row.records for row in counts_df.collect()
    }
    assert actual == Counter(
        (template, ms - ms % 1_000) for template, ms in occurrences
    )


def test_topic_distributions_track_channel_topic_drift(spark):
    rng = random.Random(19)
    vocabularies = [[f"{prefix}{n}" for n in range(30)] for prefix in ("sail", "bake")]
    expected_topics = {
        (str(channel), day): channel % 2 for channel in range(30) for day in range(2)
    }
    expected_topics["0", 1] = 1
    lines = [(0, None, "sail1"), (0, "0", None), (0, "wordless", "?")]
    for (channel, day), topic_id in expected_topics.items():
        text = " ".join(["the", *rng.choices(vocabularies[topic_id], k=80)])
        lines.append((day * 86_400, channel, text))

    rows = compute_topic_distributions(
        make_df(spark, make_records(*lines)), themes=2
    ).collect()
    distributions = brute_force.group_by(
        rows, lambda row: (row.msg_key, row.period_start)
    )
    assert len(distributions) == len(expected_topics)
    for (channel, day), topic_id in expected_topics.items():
        distribution = distributions[channel, at(day * 86_400)]
        assert sum(row.share for row in distribution) == pytest.approx(1)
        dominant_topic = max(distribution, key=lambda row: row.share)
        assert set(dominant_topic.theme_words.split()) <= set(vocabularies[topic_id])


def test_finds_topic_with_words_outside_5000_most_frequent(spark):
    common_words = [f"common{n}" for n in range(5_100)]
    rare_words = [f"rare{n}" for n in range(300)]
    lines = [(0, f"general {n}", " ".join(common_words[n % 3 :: 3])) for n in range(24)]
    lines += [(0, f"niche {n}", " ".join(rare_words)) for n in range(7)]
    rows = compute_topic_distributions(
        make_df(spark, make_records(*lines)), themes=6
    ).collect()
    dominant_topic = max(
        (row for row in rows if row.msg_key == "niche 0"), key=lambda row: row.share
    )
    assert dominant_topic.share > 0.9 and set(
        dominant_topic.theme_words.split()
    ) <= set(rare_words)


def test_channels_with_only_most_frequent_or_unique_words_get_distribution(spark):
    lines = make_records((0, "a", "the"), (0, "b", "the once"), (0, "c", "the the"))
    totals_df = (
        compute_topic_distributions(make_df(spark, lines), iterations=3)
        .groupBy("msg_key")
        .sum("share")
    )
    assert dict(totals_df.collect()) == pytest.approx({"a": 1, "b": 1, "c": 1})
