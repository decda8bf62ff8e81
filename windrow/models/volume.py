"""Forecast hourly log volume per service from its daily seasonality.

The forecast is a weighted estimate over all historical hours. Recent and high-volume days get the
most weight, so days with only a few clock-skewed records have little effect. Hours far above the
baseline for their time of day are downweighted, which suppresses one-off bursts but preserves
recurring peaks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from windrow.functions.times import DAY_MS, HOUR_MS, floor_to
from windrow.sizing import look_up
from windrow.storage import checkpoint

_HOURLY_KEYS = ["service", "hour_start"]
_SEASONAL_KEYS = ["service", "time_of_day"]

# Exponential decay factor: the weight of a day relative to the following day.
_DECAY = 0.8
# Weighted quantile of the hourly counts used as the baseline for each time of day.
_BASELINE_QUANTILE = 0.25
# An hour's weight is halved when its excess is this multiple of the baseline plus a noise margin.
_BURST_EXCESS = 2
# Record count at which the last day's level and the historical level have equal weight.
_RECORDS_FOR_OWN_LEVEL = 2_000


def forecast_day(hourly: DataFrame, day_start_ms: int) -> DataFrame:
    """Forecast the 24 hours from ``day_start_ms`` for every previously seen service.

    ``hourly`` has ``records`` per ``service`` and ``hour_start``; only earlier hours are used for
    the ``forecast``. ``actual`` and ``day_before`` are included for comparison.
    """
    hour_start = col("hour_start")
    profile = _estimate_daily_profile(
        hourly.filter(hour_start < day_start_ms), day_start_ms - DAY_MS
    )
    result = profile.withColumn("hour_start", col("time_of_day") + day_start_ms)
    for name, shift_ms in (("actual", 0), ("day_before", DAY_MS)):
        counts = hourly.select("service", hour_start + shift_ms, "records")
        result = result.join(
            counts.toDF(*_HOURLY_KEYS, name), _HOURLY_KEYS, "left"
        ).fillna(0, [name])
    return result.select(*_HOURLY_KEYS, "actual", "day_before", "forecast")


def _estimate_daily_profile(history: DataFrame, last_day_ms: int) -> DataFrame:
    """Estimate a ``forecast`` per service and ``time_of_day``.

    Each service's profile is shrunk toward the pooled profile of all services, to the extent that
    noise explains their difference. The result is scaled toward the service's last-day level.
    """
    records = col("records")
    weight = col("weight")
    service_mean = col("own")
    service_window = Window.partitionBy("service")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    last_day_damping = when(col("day") == last_day_ms, col("calm"))
    seasonal_stats = checkpoint(
        _with_hourly_weights(history, last_day_ms)
        .groupBy(*_SEASONAL_KEYS)
        .agg(
            weighted_mean(records).alias("own"),
            greatest(
                weighted_mean(records**2) - weighted_mean(records) ** 2,
                weighted_mean(records),
            ).alias("variance"),
            (F.sum(weight) / weighted_mean(weight)).alias("days"),
            coalesce(F.max(last_day_damping), lit(1.0)).alias("last_calm"),
            coalesce(F.sum(last_day_damping * records), lit(0.0)).alias("last_seen"),
        )
        .withColumn("volume", F.sum(service_mean).over(service_window))
    )
    pooled_profile = seasonal_stats.groupBy("time_of_day").agg(
        try_divide(F.sum(service_mean), F.sum("volume"))
    )
    pooled_mean = col("volume") * coalesce("share", lit(0.0))

    def service_sum(value: Column) -> Column:
        return F.sum(value).over(service_window)

    noise = service_sum(col("variance") / greatest(col("days") - 1, lit(1.0)))
    shrinkage = least(
        try_divide(noise, service_sum((service_mean - pooled_mean) ** 2)), lit(1.0)
    )
    observed = service_sum(col("last_seen"))
    expected = service_sum(col("last_calm") * service_mean)
    level = (observed + _RECORDS_FOR_OWN_LEVEL) / (expected + _RECORDS_FOR_OWN_LEVEL)
    forecast = F.round(
        level * (shrinkage * pooled_mean + (1 - shrinkage) * service_mean), 6
    )
    joined = seasonal_stats.join(
        broadcast(pooled_profile.toDF("time_of_day", "share")), "time_of_day"
    )
    return joined.select(*_SEASONAL_KEYS, forecast.alias("forecast"))


def _with_hourly_weights(history: DataFrame, last_day_ms: int) -> DataFrame:
    """Add each hour's ``weight`` and damping factor ``calm``, which falls from 1 to 0 for bursts.

    One extra row per service and time of day represents all days with no records in that hour.
    """
    hour_start = col("hour_start")
    records = col("records")
    weight = col("weight")
    day = floor_to(hour_start, DAY_MS)
    hours = history.withColumns({"day": day, "time_of_day": hour_start - day})
    recency = greatest(F.pow(_DECAY, (last_day_ms - col("day")) / DAY_MS), lit(1e-12))
    # Sum square roots so that a single burst does not inflate the weight of its whole day.
    robust_volume = F.sum(records**0.5) ** 2
    day_weights = checkpoint(
        hours.groupBy("day").agg((recency * robust_volume).alias("weight"))
    )
    observed_hours = look_up(hours, day_weights, ["day"]).select(
        *_SEASONAL_KEYS, "day", "records", "weight"
    )

    hour_offsets = explode(sequence(lit(0), lit(DAY_MS - HOUR_MS), lit(HOUR_MS)))
    grid = history.select("service").distinct().withColumn("time_of_day", hour_offsets)
    total_weight = day_weights.agg(F.sum(weight)).first()[0] or 0.0
    missing_weight = greatest(
        total_weight - coalesce(F.sum(weight), lit(0.0)), lit(0.0)
    )
    empty_hours = (
        observed_hours.unionByName(grid, allowMissingColumns=True)
        .groupBy(*_SEASONAL_KEYS)
        .agg(lit(0).alias("records"), missing_weight.alias("weight"))
    )

    seasonal_window = Window.partitionBy(*_SEASONAL_KEYS)
    reaches_quantile = (
        F.sum(weight).over(seasonal_window.orderBy(records))
        >= _BASELINE_QUANTILE * total_weight
    )
    baseline = F.min(when(col("reached"), records)).over(seasonal_window)
    tolerance = _BURST_EXCESS * (baseline + 3 * (baseline + 1) ** 0.5)
    return (
        observed_hours.unionByName(empty_hours, allowMissingColumns=True)
        .withColumn("reached", reaches_quantile)
        .withColumn(
            "calm", 1 / (1 + (greatest(records - baseline, lit(0)) / tolerance) ** 4)
        )
        .withColumn("weight", weight * col("calm"))
    )
