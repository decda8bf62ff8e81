"""Time-based train/test splitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis

from windrow.functions.times import DAY_MS, floor_to


def last_date_start(records: DataFrame) -> int:
    """Return midnight UTC of the latest record's date in epoch milliseconds; 0 for empty input."""
    return records.agg(floor_to(unix_millis(F.max("ts")), DAY_MS)).collect()[0][0] or 0
