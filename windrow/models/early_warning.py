"""How likely a key is to log a FATAL record soon, by logistic regression on its recent counts."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    log1p,
)

from windrow.functions.times import MINUTE_MS, floor_to, record_ms
from windrow.operators.logs import FATAL, LEVEL_FIELD, with_string_fields
from windrow.operators.records import drop_null_keys
from windrow.storage import checkpoint

HORIZON_MS = 3 * MINUTE_MS

_LOOKBACK_MINUTES = (1, 3, 15)
_FEATURE_LEVELS = {"warnings": "WARN", "errors": "ERROR", "fatals": FATAL}


def build_warning_examples(records: DataFrame) -> DataFrame:
    """One row per key and minute with records but no FATAL one.

    ``fatal_follows`` says whether one comes within the next three minutes. ``features`` hold the
    key's counts over the last few minutes and its shares so far, and use no later minute.
    """
    minute = floor_to(record_ms(), MINUTE_MS).alias("minute_start")
    counts = [
        count_if(col(LEVEL_FIELD) == level).alias(name)
        for name, level in _FEATURE_LEVELS.items()
    ]
    minutes = (
        with_string_fields(drop_null_keys(records), LEVEL_FIELD)
        .groupBy("msg_key", minute)
        .agg(count("*").alias("records"), *counts)
    )
    in_time = Window.partitionBy("msg_key").orderBy("minute_start")

    def total(name: str, from_ms: int, to_ms: int = 0) -> Column:
        return F.sum(name).over(in_time.rangeBetween(from_ms, to_ms))

    recent = [
        log1p(total(name, (1 - lookback) * MINUTE_MS))
        for lookback in _LOOKBACK_MINUTES
        for name in ("records", *_FEATURE_LEVELS)
    ]
    ever = Window.unboundedPreceding
    habits = [
        log((total(name, ever) + 1) / (total("records", ever) + 10))
        for name in _FEATURE_LEVELS
    ]
    described = minutes.withColumns(
        {
            "fatal_follows": coalesce(total("fatals", MINUTE_MS, HORIZON_MS), lit(0))
            > 0,
            "features": array(*recent, *habits),
        }
    )
    cases = described.filter("fatals = 0")
    return cases.select("msg_key", "minute_start", "fatal_follows", "features")


def predict_fatal_risk(records: DataFrame, cutoff_ms: int) -> DataFrame:
    """Learn from the records before ``cutoff_ms`` and give every later case a ``risk``."""
    cases = checkpoint(build_warning_examples(records))
    # The outcome of a case just before the cutoff would depend on records after it.
    risk = _fit_risk_expression(
        cases.filter(col("minute_start") + HORIZON_MS < cutoff_ms)
    )
    later = cases.filter(col("minute_start") >= cutoff_ms)
    return later.select("msg_key", "minute_start", "fatal_follows", risk.alias("risk"))


def _fit_risk_expression(cases: DataFrame) -> Column:
    """The fitted probability, as an expression over ``features``.

    The model's own ``transform`` sends its session along to the executors, which fails once that
    session has used an ``Observation``.
    """
    if cases.isEmpty():
        return lit(0.5)
    training = cases.select(
        array_to_vector("features"), col("fatal_follows").cast("double")
    )
    model = LogisticRegression(regParam=0.001, maxIter=15).fit(
        training.toDF("features", "label")
    )
    weights = enumerate(model.coefficients.toArray().tolist())
    score = sum(
        (col("features")[i] * weight for i, weight in weights), lit(model.intercept)
    )
    return 1 / (1 + exp(-score))
