"""Running sums, maxima and neighbours per key, without sorting a hot key in a single task.

A window over a key needs all its rows in one task, and one key may hold most of a topic. So a
sample picks out the hot keys and cuts each into blocks of about equal size. Windows run inside each
block, and a summary with one row per block carries the result over from the blocks before. The
sample decides only how evenly the work is spread, never the result.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from windrow.sizing import SAMPLES_PER_BLOCK, sample_for_blocks

# The position of saved state that is put in front of a batch's records.
MIN_ORDER_VALUE = -(2**63)


@dataclass(frozen=True, eq=False)
class Scan:
    """A value computed along a key's rows, from the first on or ``backward`` from the last."""

    value: Column
    backward: bool = False

    def within(self, rows: WindowSpec) -> Column:
        """The result as far as the row's own block determines it."""
        raise NotImplementedError

    def summary(self, order: Sequence[str]) -> Column:
        """The aggregate that a block hands on."""
        raise NotImplementedError

    def carry(self, summary: Column, blocks: WindowSpec) -> Column:
        """What a block receives from the summaries before it."""
        raise NotImplementedError

    def combine(self, within: Column, carry: Column) -> Column:
        raise NotImplementedError

    def window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(
            *map(desc if self.backward else asc, order)
        )


class Sum(Scan):
    """The sum of a non-null value up to and including each row."""

    def within(self, rows):
        return F.sum(self.value).over(rows.rowsBetween(Window.unboundedPreceding, 0))

    def summary(self, order):
        return F.sum(self.value)

    def carry(self, summary, blocks):
        return F.sum(summary).over(blocks.rowsBetween(Window.unboundedPreceding, -1))

    def combine(self, within, carry):
        return within + coalesce(carry, lit(0))


class Max(Scan):
    """The greatest value up to and including each row."""

    def within(self, rows):
        return F.max(self.value).over(rows.rowsBetween(Window.unboundedPreceding, 0))

    def summary(self, order):
        return F.max(self.value)

    def carry(self, summary, blocks):
        return F.max(summary).over(blocks.rowsBetween(Window.unboundedPreceding, -1))

    def combine(self, within, carry):
        return greatest(within, carry)


class Lag(Scan):
    """The non-null value of the row before; null for a key's first row."""

    def within(self, rows):
        return lag(self.value).over(rows)

    def summary(self, order):
        position = struct(*order) if len(order) > 1 else order[0]
        return (min_by if self.backward else max_by)(self.value, position)

    def carry(self, summary, blocks):
        return lag(summary).over(blocks)

    def combine(self, within, carry):
        return coalesce(within, carry)


def with_scans(
    rows: DataFrame,
    keys: Sequence[str] = (),
    order: Sequence[str] = ("arrival_id",),
    guide: DataFrame | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add one column per named scan, computed per key along the integer columns ``order``.

    Keys must not be null and ``order`` must be unique within a key. Without keys the scans run
    over all rows. The rows are shuffled once but read several times, so keep costly ones cached,
    or give a cheaper ``guide`` whose keys and order are distributed like theirs.
    """
    blocks = with_block_scans(
        rows, keys, order, scans, rows if guide is None else guide, rows
    )
    return blocks.drop("block", "is_hot")


def with_block_scans(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, Scan],
    guide: DataFrame,
    outline: DataFrame,
) -> DataFrame:
    """``running``, plus each row's ``block`` and whether its key ``is_hot`` and may have several.

    Grouping the result by the keys and ``block`` needs no further shuffle. The blocks' summaries
    are made from ``outline``: the same rows, with at least the columns that the scans read.
    """
    position = array(xxhash64(lit(0), *keys), *order)
    borders = _compute_hot_key_boundaries(guide.select(position))
    if not borders:
        whole = rows.withColumns(
            {n: s.within(s.window(keys, order)) for n, s in scans.items()}
        )
        return whole.withColumns({"block": lit(0), "is_hot": lit(False)})

    hot_keys = sorted({border[0] for border in borders})
    is_hot = expr(f"position[0] IN ({', '.join(map(str, hot_keys))})")
    place = col("position")
    # A key that is not hot is one block, which is named by its hash.
    block = when(is_hot, _bisect_boundaries(place, borders)).otherwise(place[0])
    group = [*keys, "block"]

    def blocked(some: DataFrame) -> DataFrame:
        return some.withColumn("position", position).withColumns(
            {"block": block, "is_hot": is_hot}
        )

    summaries = (
        blocked(outline)
        .filter("is_hot")
        .groupBy(*group)
        .agg(*[scan.summary(order).alias(name) for name, scan in scans.items()])
    )
    carried = [
        s.carry(col(n), s.window(keys, ["block"])).alias(n) for n, s in scans.items()
    ]
    # One row per block of a hot key, and there are at most twice MAX_BLOCKS of those.
    carries = broadcast(summaries.select(*group, struct(*carried).alias("carried")))

    # Rows that are already partitioned by the keys alone would otherwise stay that way.
    dealt = blocked(rows).repartition("block")
    local = dealt.withColumns(
        {n: s.within(s.window(group, order)) for n, s in scans.items()}
    )
    results = [s.combine(col(n), col("carried")[n]).alias(n) for n, s in scans.items()]
    return local.join(carries, group, "left").select(
        *rows.columns, *results, "block", "is_hot"
    )


def _compute_hot_key_boundaries(positions: DataFrame) -> list[list[int]]:
    """Sorted positions that cut the keys with more than a block's worth of rows into blocks."""
    sample = sorted(position for (position,) in sample_for_blocks(positions).collect())
    borders = sample[::SAMPLES_PER_BLOCK]
    per_key = Counter(border[0] for border in borders)
    return [border for border in borders if per_key[border[0]] > 1]


def _bisect_boundaries(position: Column, borders: list[list[int]]) -> Column:
    """How many of the sorted ``borders`` are at or before ``position``, by binary search."""
    table = from_json(lit(json.dumps(borders)), "array<array<bigint>>")
    steps = lit([2**bit for bit in reversed(range(len(borders).bit_length()))])

    def advance(reached: Column, step: Column) -> Column:
        passed = try_element_at(table, reached + step) <= position
        return when(passed, reached + step).otherwise(reached)

    return aggregate(steps, lit(0), advance)


def split_in_arrival_order(
    records: DataFrame, first_size: int
) -> tuple[DataFrame, DataFrame]:
    """The first ``first_size`` records in arrival order, and the rest."""
    places = with_scans(records.select("arrival_id"), place=Sum(lit(1)))
    last_id = (
        places.filter(col("place") <= first_size)
        .agg(F.max("arrival_id"))
        .collect()[0][0]
    )
    early = lit(False) if last_id is None else col("arrival_id") <= last_id
    return records.filter(early), records.filter(~early)
