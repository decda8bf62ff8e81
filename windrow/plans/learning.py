"""ML queries on logs and text. Predictive models train only on data before the table's last date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from windrow.functions.times import HOUR_MS, floor_to, record_ms
from windrow.functions.windows import Windows
from windrow.models.clusters import (
    cluster_level_distributions,
    compute_level_distributions,
)
from windrow.models.early_warning import predict_fatal_risk
from windrow.models.holdout import last_date_start
from windrow.models.levels import predict_levels, train_level_model
from windrow.models.templates import count_templates
from windrow.models.themes import compute_topic_distributions
from windrow.models.volume import forecast_day
from windrow.operators.aggregates import count_by
from windrow.operators.logs import FATAL, LEVEL_FIELD, LEVELS, with_string_fields
from windrow.operators.records import with_epoch_ms
from windrow.sources.tables import read_table
from windrow.storage import checkpoint, new_scratch_path


def predict_missing_level(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Predict log levels from message text for records with no standard level or on the last date."""
    model = model or new_scratch_path(spark)
    logs = read_table(spark, data_dir, "log_records")
    level = when(col(LEVEL_FIELD).isin(*LEVELS), col(LEVEL_FIELD))
    is_training = level.isNotNull() & (record_ms() < last_date_start(logs))
    messages = checkpoint(
        with_string_fields(logs, LEVEL_FIELD, "message")
        .filter("message IS NOT NULL")
        .select(
            "arrival_id", "message", level.alias("level"), is_training.alias("trains")
        )
    )
    train_level_model(messages.filter("trains"), model)
    predictions = predict_levels(messages.filter("NOT trains"), model)
    return predictions.select(
        "arrival_id", col("level").alias("actual_level"), "predicted_level"
    )


def fatal_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of a FATAL within three minutes, per host and minute of the last date."""
    logs = read_table(spark, data_dir, "log_records")
    return predict_fatal_risk(logs, last_date_start(logs))


def forecast_log_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly log volume per service for the last date."""
    logs = read_table(spark, data_dir, "log_records")
    logs_with_hour = with_string_fields(logs, "service").withColumn(
        "hour_start", floor_to(record_ms(), HOUR_MS)
    )
    return forecast_day(
        checkpoint(count_by(logs_with_hour, "service", "hour_start")),
        last_date_start(logs),
    )


def cluster_keys_by_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts into four groups by log level distribution."""
    clustered = cluster_level_distributions(
        compute_level_distributions(read_table(spark, data_dir, "log_records"))
    )
    fatal_share = col("shares")[LEVELS.index(FATAL)].alias("fatal_share")
    return clustered.select("msg_key", "records", fatal_share, "cluster_no")


def learn_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine templates from log messages and count records per template and hour."""
    messages = with_epoch_ms(
        with_string_fields(read_table(spark, data_dir, "log_records"), "message")
    )
    return count_templates(messages, Windows.tumbling(HOUR_MS))


def learn_line_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on text lines and return each channel's daily topic distribution."""
    return compute_topic_distributions(read_table(spark, data_dir, "text_lines"))
