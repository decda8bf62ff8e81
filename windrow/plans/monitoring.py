"""Host and service monitoring: alerts, sessions, inactivity, root causes and incidents."""

from pyspark.sql import DataFrame, SparkSession

from windrow.functions.windows import FATAL_WINDOWS, SUM_WINDOWS
from windrow.operators import alerts, incidents
from windrow.operators.logs import FATAL, filter_by_levels, filter_fatal_events
from windrow.operators.windows import count_per_window
from windrow.sources.tables import read_table, stream_table
from windrow.streaming import monitors
from windrow.streaming.dashboards import ServiceFatalRates
from windrow.streaming.job import Locations


def fatal_rate_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the FATAL rate per service and window, so high volume is not mistaken for failure."""
    job = ServiceFatalRates(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "log_records")).result()


def fatal_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per host and run of consecutive windows with three or more FATAL records."""
    events = filter_fatal_events(read_table(spark, data_dir, "log_records"))
    return alerts.find_alert_episodes(
        count_per_window(events, FATAL_WINDOWS, "msg_key"), FATAL_WINDOWS
    )


def fatal_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect windows where a service's FATAL count spikes above its previous-hour baseline."""
    events = filter_fatal_events(
        read_table(spark, data_dir, "log_records"), "service STRING"
    )
    counts = count_per_window(events, SUM_WINDOWS, "service")
    return alerts.detect_spikes(counts, "service", SUM_WINDOWS).withColumnRenamed(
        "records", "fatal_count"
    )


def fatal_alert_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return FATAL alerts, throttled with a ten-minute cooldown per host."""
    job = monitors.FatalAlerts(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "log_records")).result()


def fatal_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's FATAL records with a five-minute inactivity gap."""
    job = monitors.FatalSessions(spark, Locations.scratch(spark))
    sessions = job.run(stream_table(spark, data_dir, "log_records")).result()
    return sessions.withColumnRenamed("records", "fatal_count")


def errors_before_fatal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each FATAL record with the errors its host logged in the preceding three minutes."""
    job = monitors.ErrorsBeforeFatal(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "log_records")).result()


def silent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a host was inactive for more than an hour."""
    job = monitors.InactiveKeys(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "log_records")).result()


def key_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's outage and recovery history, and its current status."""
    job = monitors.StatusHistory(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "log_records")).result()


def fatal_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each FATAL event back to the root of its causal chain."""
    return incidents.find_root_causes(read_table(spark, data_dir, "log_records"))


def failed_request_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logs of requests with a FATAL record, from any host, before or after the failure."""
    job = monitors.FailedRequests(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "log_records")).result()


def service_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily causal dependencies and failure propagation between services."""
    return incidents.count_service_dependencies(
        read_table(spark, data_dir, "log_records")
    )


def fatal_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group FATAL records into incidents, linked across hosts by shared requests."""
    logs = read_table(spark, data_dir, "log_records")
    return incidents.group_incidents(filter_fatal_events(logs, "trace_id STRING"))


def cofailing_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of services that frequently fail within the same request."""
    logs = read_table(spark, data_dir, "log_records")
    failures = filter_by_levels(
        logs, "ERROR", FATAL, fields="trace_id STRING, service STRING"
    )
    return incidents.find_cofailing_services(failures)
