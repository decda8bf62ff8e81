"""Helpers for sanitizing text columns and passing them to Arrow UDFs in size-bounded slices."""

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Space, tab, line feed, vertical tab, form feed and carriage return, for use in a character class.
ASCII_WHITESPACE = r"\x20\x09-\x0D"
SLICE_BYTES = 2 * 2**20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or binary array into slices of at most ``SLICE_BYTES`` plus one value.

    Values are never split, so the last value in a slice can be arbitrarily large.
    """
    sizes = pc.binary_length(values).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def make_sliced_udf(func: Callable[[pa.Array], pa.Array | list], result_type: str):
    """Create an Arrow UDF that applies ``func`` to slices of a non-null string or binary column."""
    prepare_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield pa.array(func(batch[batch_slice]), arrow_type)
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply, result_type)


@lru_cache(maxsize=1)
def resident(build: Callable, *settings):
    """Return ``build(*settings)``, caching the most recent result on each worker across tasks."""
    return build(*settings)


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size for Python workers, unless the session already configures it.

    Also adds the library to ``PYTHONPATH`` so local workers can import it when it is not installed.
    Remote workers get it from ``--py-files`` or from their own environment.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES)
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [*filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)), root]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))
