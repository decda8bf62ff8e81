"""Model quality tests on the sample tables, using the date held out from training."""

from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from windrow.models.clusters import compute_level_distributions
from windrow.operators.logs import with_string_fields
from windrow.plans import learning
from windrow.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return str(data_root / "sf0.01")


def test_level_model_error_is_at_most_half_of_majority_class_baseline(spark, tables):
    rows = (
        learning.predict_missing_level(spark, tables)
        .where("actual_level IS NOT NULL")
        .collect()
    )
    error_count = sum(row.actual_level != row.predicted_level for row in rows)
    majority_class_count = max(Counter(row.actual_level for row in rows).values())
    assert error_count <= (len(rows) - majority_class_count) / 2


def test_early_warning_meets_minimum_roc_auc(spark, tables):
    predictions = learning.fatal_early_warning(spark, tables).toPandas()
    positives = predictions.fatal_follows.sum()
    negatives = (~predictions.fatal_follows).sum()
    concordant_pairs = (
        predictions.risk.rank()[predictions.fatal_follows].sum()
        - positives * (positives + 1) / 2
    )
    assert concordant_pairs / (positives * negatives) >= 0.7


def test_forecast_outperforms_previous_day_baseline(spark, tables):
    rows = learning.forecast_log_volume(spark, tables).collect()
    absolute_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert absolute_error < sum(abs(row.day_before - row.actual) for row in rows)


def test_clusters_have_low_variance_and_hosts_match_nearest_centroid(spark, tables):
    distributions_df = compute_level_distributions(
        read_table(spark, tables, "log_records")
    )
    hosts = (
        learning.cluster_keys_by_levels(spark, tables)
        .join(distributions_df, "msg_key")
        .collect()
    )
    points = np.array([host.shares for host in hosts])
    _, labels = np.unique([host.cluster_no for host in hosts], return_inverse=True)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )

    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_templates_cover_all_messages_and_top_100_cover_most(spark, tables):
    logs_df = with_string_fields(read_table(spark, tables, "log_records"), "message")
    template_counts = Counter()
    for row in learning.learn_log_templates(spark, tables).collect():
        template_counts[row.template] += row.records
    assert template_counts.total() == logs_df.where("message IS NOT NULL").count()
    assert (
        sum(count for _, count in template_counts.most_common(100))
        >= 0.9 * template_counts.total()
    )


def test_theme_shares_sum_to_one_per_channel_and_period(spark, data_root):
    rows = learning.learn_line_themes(spark, str(data_root / "sf0.1")).collect()
    for distribution in brute_force.group_by(
        rows, lambda row: (row.msg_key, row.period_start)
    ).values():
        assert sum(theme.share for theme in distribution) == pytest.approx(1)
