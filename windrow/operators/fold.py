"""Fold each key's values in arrival order with a caller-supplied function."""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from windrow.functions.times import floor_div
from windrow.operators.ordered import Sum, with_scans
from windrow.operators.records import union_all
from windrow.storage import checkpoint, working_tables

FoldFunction = Callable[[Column, Column], Column]

RUN_LENGTH = 100_000
# After this many correction passes, keep speculating only while each pass halves the stale runs.
_FREE_PASSES = 2


def fold_in_order(
    df: DataFrame,
    keys: Sequence[str],
    rule: FoldFunction,
    initial: Column,
    previous: DataFrame | None = None,
    additive: bool = False,
    run_length: int = RUN_LENGTH,
    combine: FoldFunction | None = None,
) -> DataFrame:
    """Fold the ``value`` column per non-null key, updating the state with ``rule(state, value)``.

    Returns the keys, the number of values ``folded``, the final ``state`` and the ``peak`` of all
    states. The rule must be deterministic and preserve the type of ``initial``. Keys found in
    ``previous``, the result of an earlier call, resume from their saved state.

    Each key's values are split into runs of ``run_length``, which are folded speculatively in
    parallel from estimated start states. Runs whose start state differs from their predecessor's
    end state are refolded until convergence, so the result is exact for any rule.

    Rules where the effect of old values decays, such as smoothing, converge in two passes. So do
    rules that only add to an integer state, if declared ``additive``, and rules with a ``combine``
    function that merges the states of two segments, each folded from ``initial``. If convergence
    is too slow, each key's remaining runs are folded sequentially, so the total work is linear for
    any rule.
    """
    run = [*keys, "run_no"]
    runs = _split_into_runs(df, keys, run_length).withColumn("entry", initial)
    if previous is not None:
        saved_states = previous.select(*keys, struct("state").alias("resumed"))
        should_resume = col("resumed").isNotNull() & (
            (col("run_no") == 0) | lit(combine is None)
        )
        start_state = when(should_resume, col("resumed.state")).otherwise(initial)
        runs = (
            runs.join(saved_states, list(keys), "left")
            .withColumn("entry", start_state)
            .drop("resumed")
        )
        previous = previous.withColumn("run_no", lit(-1))
    runs = checkpoint(runs)
    speculative_runs = runs.filter("run_no > 0").drop("entry")

    results = _fold_runs(runs, run, rule)
    if not speculative_runs.isEmpty():
        if combine is not None:
            start_state = aggregate(
                collect_list("state").over(_preceding_runs_window(keys)),
                initial,
                combine,
            )
            later_runs = speculative_runs.join(
                results.select(*run, start_state.alias("entry")), run
            )
            results = _fold_runs(
                runs.filter("run_no = 0").unionByName(later_runs), run, rule
            )
        results = _refold_until_converged(
            results, speculative_runs, keys, rule, additive
        )
    return _merge_run_results(union_all(results.drop("entry"), previous), keys).drop(
        "run_no"
    )


def _merge_run_results(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the results of consecutive runs into one row per key."""
    return results.groupBy(*keys).agg(
        F.max("run_no").alias("run_no"),
        F.sum("folded").alias("folded"),
        max_by("state", "run_no").alias("state"),
        F.max("peak").alias("peak"),
    )


def _split_into_runs(df: DataFrame, keys: Sequence[str], run_length: int) -> DataFrame:
    numbered = with_scans(df, keys, place=Sum(lit(1)))
    ordered_values = sort_array(collect_list(struct("place", "value"))).getField(
        "value"
    )
    run_no = floor_div(col("place") - 1, run_length).alias("run_no")
    return numbered.groupBy(*keys, run_no).agg(ordered_values.alias("values"))


def _fold_runs(runs: DataFrame, run: Sequence[str], rule: FoldFunction) -> DataFrame:
    def make_acc(state: Column, peak: Column) -> Column:
        return struct(state.alias("state"), peak.alias("peak"))

    result = aggregate(
        "values",
        make_acc(col("entry"), col("entry")),
        lambda acc, value: make_acc(
            rule(acc.state, value), greatest(acc.state, acc.peak)
        ),
        lambda acc: make_acc(acc.state, greatest(acc.state, acc.peak)),
    )
    return runs.select(
        *run, "entry", size("values").alias("folded"), inline(array(result))
    )


def _preceding_runs_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over a key's preceding runs. It holds one row per run, not per value."""
    return (
        Window.partitionBy(*keys)
        .orderBy("run_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _estimate_start_state(keys: Sequence[str], additive: bool) -> Column:
    """Estimate a run's start state, assuming the preceding runs started from correct states."""
    window = _preceding_runs_window(keys)
    start_state = col("entry")
    end_state = col("state")
    if additive:
        return first(start_state).over(window) + F.sum(end_state - start_state).over(
            window
        )
    # Runs that left the state unchanged, such as runs of one repeated value, are likely no-ops for
    # any state. Skipping them propagates a correction across all of them in a single pass.
    has_changed = (col("run_no") == 0) | ~end_state.eqNullSafe(start_state)
    return last(when(has_changed, struct(end_state)), ignorenulls=True).over(window)[
        "state"
    ]


def _refold_until_converged(
    results: DataFrame,
    speculative_runs: DataFrame,
    keys: Sequence[str],
    rule: FoldFunction,
    additive: bool,
) -> DataFrame:
    """Refold runs until each run's start state matches its predecessor's end state."""
    run = [*keys, "run_no"]
    is_stale = (col("run_no") > 0) & ~col("entry").eqNullSafe(col("handed_on"))
    first_stale = F.min(when(is_stale, col("run_no"))).over(Window.partitionBy(*keys))
    columns = results.columns
    converged = []
    previous_stale_count = 0
    with working_tables(results.sparkSession) as materialize:
        for pass_no in count():
            checked = results.withColumn(
                "handed_on", _estimate_start_state(keys, additive)
            )
            checked = materialize(checked.withColumn("first_stale", first_stale))
            converged.append(checked.filter(isnull("first_stale")))
            unconverged = checked.filter(isnotnull("first_stale"))
            stale_runs = checked.filter(is_stale).select(
                *run, col("handed_on").alias("entry")
            )
            stale_count = stale_runs.count()
            if not stale_count or (
                pass_no >= _FREE_PASSES and stale_count > previous_stale_count / 2
            ):
                break
            refolded = _fold_runs(speculative_runs.join(stale_runs, run), run, rule)
            results = (
                unconverged.filter(~is_stale).select(*columns).unionByName(refolded)
            )
            previous_stale_count = stale_count

        totals = _merge_run_results(union_all(*converged), keys)
        if stale_count:
            valid_prefix = _merge_run_results(
                unconverged.filter("run_no < first_stale"), keys
            )
            totals = totals.unionByName(
                _fold_sequentially(
                    valid_prefix, speculative_runs, keys, rule, materialize
                )
            )
        return checkpoint(totals)


def _fold_sequentially(
    totals: DataFrame,
    runs: DataFrame,
    keys: Sequence[str],
    rule: FoldFunction,
    materialize: Callable,
) -> DataFrame:
    """Fold one run per key into ``totals`` at each step. Partition pruning skips all other runs."""
    keys, totals = list(keys), materialize(totals)
    pending = runs.join(totals.select(*keys, col("run_no").alias("reached")), keys)
    pending = pending.withColumn("step", col("run_no") - col("reached")).filter(
        "step > 0"
    )
    pending = materialize(pending, partition_by=["step"])
    for step in range(1, pending.agg(F.max("step")).first()[0] + 1):
        start_states = totals.select(*keys, col("state").alias("entry"))
        current_runs = pending.filter(pending.step == step).join(start_states, keys)
        folded = _fold_runs(current_runs, [*keys, "run_no"], rule)
        totals = materialize(
            _merge_run_results(totals.unionByName(folded.drop("entry")), keys)
        )
    return totals
