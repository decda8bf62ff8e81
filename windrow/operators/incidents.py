"""Failure correlation: root cause analysis, incident grouping and co-failing services."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from windrow.functions.times import MINUTE_MS, record_ms, utc_date
from windrow.operators.graphs import connected_components, find_chain_roots
from windrow.operators.logs import FATAL, LEVEL_FIELD, with_string_fields
from windrow.operators.sessions import aggregate_pane_spans, with_pane, with_session_no
from windrow.sizing import look_up
from windrow.storage import checkpoint, write_table


def _deduplicate_events(records: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the first arrival, and write the result to a table."""
    parsed = with_string_fields(
        records, "event_id", "caused_by", "service", LEVEL_FIELD
    )
    is_fatal = col(LEVEL_FIELD).eqNullSafe(FATAL).alias("fatal")
    details = struct("caused_by", "service", is_fatal, record_ms())
    return write_table(
        parsed.filter(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(min_by(details, "arrival_id").alias("first"))
        .select("event_id", "first.*")
    )


def count_service_dependencies(records: DataFrame) -> DataFrame:
    """Count total and FATAL cross-service causal links per date and service pair."""
    events = _deduplicate_events(records).filter(isnotnull("service"))
    effects = events.filter(isnotnull("caused_by"))
    causes = events.select("event_id", "service", "fatal")
    return (
        look_up(
            effects,
            causes.toDF("caused_by", "from_service", "from_fatal"),
            ["caused_by"],
        )
        .filter("service != from_service")
        .groupBy(
            utc_date(col("ts_ms")).alias("ts_date"),
            "from_service",
            col("service").alias("to_service"),
        )
        .agg(
            count("*").alias("links"),
            count_if("fatal").alias("fatal_effects"),
            count_if(col("fatal") & col("from_fatal")).alias("fatal_both"),
        )
    )


def find_root_causes(records: DataFrame) -> DataFrame:
    """Trace each FATAL event to its root cause by following ``caused_by``.

    ``ending`` is ``root``, ``broken`` (the chain references a missing event) or ``cycle``. Records
    are deduplicated by ``event_id``, keeping the first arrival.
    """
    label = struct(
        when(isnull("caused_by"), "root").otherwise("broken").alias("ending"),
        col("event_id").alias("origin_id"),
        col("service").alias("origin_service"),
    )
    edges = _deduplicate_events(records).select("event_id", "caused_by", "fatal", label)
    return find_chain_roots(edges.toDF("node", "parent", "wanted", "label")).select(
        col("node").alias("event_id"),
        coalesce("label.ending", lit("cycle")).alias("ending"),
        "label.origin_id",
        "label.origin_service",
        "hops",
    )


def group_incidents(events: DataFrame, gap_ms: int = MINUTE_MS) -> DataFrame:
    """Assign each event to an incident, with the incident's size, key count and start time.

    Events are linked if they share a ``trace_id``, or share a key and are at most ``gap_ms``
    apart. To avoid enumerating all pairs, each session of a key is collapsed into one node, and
    the nodes of each trace are connected to the one with the lowest ID.
    """
    events = checkpoint(events.select("arrival_id", "msg_key", "ts_ms", "trace_id"))
    session_id = F.min("first_arrival_id").over(
        Window.partitionBy("msg_key", "session_no")
    )
    sessions = with_session_no(aggregate_pane_spans(events, gap_ms), gap_ms).select(
        "msg_key", "pane", session_id.alias("burst")
    )
    sessionized = look_up(
        with_pane(events, gap_ms), checkpoint(sessions), ["msg_key", "pane"], "left"
    )
    node = coalesce("burst", "arrival_id").alias("node")
    events = checkpoint(sessionized.select(*events.columns, node))

    trace_nodes = events.select("trace_id", col("node").alias("src")).dropna()
    hubs = trace_nodes.groupBy("trace_id").agg(
        F.min("src").alias("dst"), F.max("src").alias("last")
    )
    edges = look_up(
        trace_nodes, checkpoint(hubs.filter("dst != last").drop("last")), ["trace_id"]
    )
    members = checkpoint(
        look_up(
            events, connected_components(edges.select("src", "dst")), ["node"], "left"
        ).select(
            "arrival_id",
            "msg_key",
            "ts_ms",
            coalesce("component", "node").alias("component"),
        )
    )
    incidents = members.groupBy("component").agg(
        F.min("arrival_id").alias("incident_id"),
        count("*").alias("incident_records"),
        count_distinct("msg_key").alias("incident_keys"),
        F.min("ts_ms").alias("incident_start_ms"),
    )
    enriched = look_up(
        members.drop("msg_key", "ts_ms"), checkpoint(incidents), ["component"]
    )
    return enriched.drop("component")


def find_cofailing_services(
    failures: DataFrame, min_traces: int = 2, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find sets of two or more services that frequently fail in the same trace, using FP-growth.

    Services below the minimum support are dropped first, which bounds the list of services
    collected per trace regardless of its record count.
    """
    trace_services = checkpoint(
        failures.select("trace_id", "service").dropna().distinct()
    )
    trace_count = trace_services.select("trace_id").distinct().count()
    min_count = max(min_traces, math.ceil(trace_count * min_share))

    frequent = checkpoint(
        trace_services.groupBy("service").count().filter(col("count") >= min_count)
    )
    baskets = checkpoint(
        look_up(trace_services, frequent, ["service"], "left_semi")
        .groupBy("trace_id")
        .agg(collect_list("service").alias("items"))
        .filter(size("items") >= 2)
        .select("items")
    )
    basket_count = baskets.count()
    if basket_count < min_count:
        itemsets = baskets.withColumn("freq", lit(0).cast("long")).filter(lit(False))
    else:
        # FP-growth uses ceil(minSupport * basket_count), so subtract 0.5 to get exactly min_count.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / basket_count)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.filter(size("items") >= 2).select(
        array_join(sort_array("items"), ",").alias("services"),
        size("items").alias("set_size"),
        col("freq").alias("traces"),
        lit(trace_count).cast("long").alias("all_traces"),
    )
