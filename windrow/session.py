"""SparkSession factory with default settings tuned for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Aggregation state grows with the vocabulary, so keep it off-heap and checkpoint only changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Clean up the intermediate checkpoints that long-running jobs create in every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Plans are rebuilt in every batch; capturing each column's call site makes that far slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "windrow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a SparkSession, or return the active one.

    ``SETTINGS`` never affect results, so the library also works with an externally created session.
    If ``master`` is omitted, the value passed to ``spark-submit`` is used.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
