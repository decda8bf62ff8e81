"""URL filtering using explicit site rules first, then block rules mined from labelled URLs.

FP-growth finds frequent token itemsets among the URLs labelled as blocked. Itemsets with enough
support and confidence become rules, which are matched to URLs through an inverted index.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from windrow.llm.urls import url_host, url_path, url_tokens
from windrow.sizing import look_up
from windrow.storage import checkpoint

ALLOW, BLOCK = "allow", "block"
# FP-growth enumerates every subset of a frequent basket, so cap the size of its input baskets.
_MAX_SHORT_BASKET_SIZE = 12


class SiteRule(NamedTuple):
    """An allow or block rule for the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def mine_block_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_count: int = 5,
    min_confidence: float = 0.8,
    max_rule_tokens: int = 3,
) -> DataFrame:
    """Mine block rules from the ``url`` and ``blocked`` columns.

    Returns ``tokens``, ``key``, ``support`` and ``confidence``. A rule has up to
    ``max_rule_tokens`` tokens, of which ``key`` is the rarest. Its ``support``, the number of
    blocked URLs containing all of them, must reach both ``min_count`` and the fraction
    ``min_support`` of all labelled URLs. A rule is pruned if it still holds with one token removed.

    URLs are deduplicated and count as blocked if any of their rows is blocked. Rows containing a
    null are ignored, and empty input yields no rules.
    """
    # Dropping nulls first would duplicate a potentially expensive label expression in the filter.
    deduplicated = (
        labelled_urls.groupBy("url").agg(bool_or("blocked").alias("blocked")).dropna()
    )
    examples = checkpoint(deduplicated.withColumn("own", url_tokens(col("url"))))
    support_threshold = max(min_count, min_support * examples.count(), 1)

    postings = examples.select("url", "blocked", explode("own").alias("token"))
    count_aggs = [count("*").alias("urls"), count_if("blocked").alias("support")]
    frequent_tokens = checkpoint(
        postings.groupBy("token")
        .agg(*count_aggs)
        .filter(col("support") >= support_threshold)
    )
    per_url = look_up(
        postings.filter("blocked"), frequent_tokens, ["token"], "left_semi"
    ).groupBy("url")
    baskets = checkpoint(per_url.agg(sort_array(collect_list("token")).alias("items")))
    candidates = _key_by_rarest_token(
        _mine_candidate_itemsets(baskets, support_threshold, max_rule_tokens),
        frequent_tokens,
    )

    candidate_counts = (
        _join_matching_rules(examples, checkpoint(candidates))
        .groupBy("tokens", "key")
        .agg(*count_aggs)
    )
    rules = candidate_counts.withColumn(
        "confidence", col("support") / col("urls")
    ).drop("urls")
    meets_thresholds = (col("support") >= support_threshold) & (
        col("confidence") >= min_confidence
    )
    return checkpoint(_drop_redundant_rules(checkpoint(rules.filter(meets_thresholds))))


def _mine_candidate_itemsets(
    baskets: DataFrame, min_count: float, max_size: int
) -> DataFrame:
    """Return a superset of the itemsets in at least ``min_count`` baskets, as sorted ``tokens``.

    A globally frequent itemset must reach the same relative support in either the short or the
    long baskets. Short baskets are mined with FP-growth; for long baskets, only subsets of up to
    ``max_size`` items are enumerated.
    """
    is_short = size("items") <= _MAX_SHORT_BASKET_SIZE
    num_baskets, num_long_baskets = baskets.agg(count("*"), count_if(~is_short)).first()
    # Subtract 0.5 so that rounding error cannot drop an itemset exactly at the threshold.
    min_support = min(1.0, (min_count - 0.5) / max(num_baskets, 1))
    frequent_itemsets = (
        FPGrowth(minSupport=min_support).fit(baskets.filter(is_short)).freqItemsets
    )
    candidates = frequent_itemsets.select(sort_array("items").alias("tokens")).filter(
        size("tokens") <= max_size
    )

    subsets = baskets.filter(~is_short).groupBy("items").count()
    subsets = subsets.withColumn("tokens", array().cast("array<string>"))
    for _ in range(max_size if num_long_baskets else 0):
        subsets = subsets.select(
            "*", posexplode("items").alias("place", "item")
        ).select(
            F.slice("items", col("place") + 2, size("items")).alias("items"),
            array_append("tokens", col("item")).alias("tokens"),
            "count",
        )
        subset_counts = subsets.groupBy("tokens").agg(F.sum("count").alias("count"))
        candidates = candidates.union(
            subset_counts.filter(col("count") >= min_support * num_long_baskets).select(
                "tokens"
            )
        )
    return candidates


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    parent_itemsets = transform("tokens", lambda token: array_remove("tokens", token))
    parents = rules.select(
        col("tokens").alias("child"), explode(parent_itemsets).alias("tokens")
    )
    redundant = parents.join(rules, "tokens", "left_semi").select(
        col("child").alias("tokens")
    )
    return rules.join(redundant, "tokens", "left_anti")


def _key_by_rarest_token(itemsets: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    itemset_tokens = itemsets.withColumn("token", explode("tokens")).join(
        frequent_tokens, "token"
    )
    return itemset_tokens.groupBy("tokens").agg(
        F.min(struct("urls", "token"))["token"].alias("key")
    )


def _join_matching_rules(urls: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Join each URL to the materialized rules whose ``tokens`` are a subset of its ``own`` column.

    Each rule is indexed by its rarest token only, so the join produces few false candidates.
    """
    probes = urls.withColumn("key", explode("own"))
    return look_up(probes, rule_index, ["key"]).filter(
        size(array_except("tokens", "own")) == 0
    )


def judge_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Classify each ``url`` as allowed or blocked.

    Adds ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence``, replacing
    existing columns with those names.

    The longest matching site rule takes precedence and is reported in ``rule``; ties go to the
    first listed. Otherwise a URL is blocked if it contains all tokens of a mined rule, and allowed
    if not. The matching mined rule with the highest confidence is reported either way.

    A null or malformed URL gets an empty host and path and is allowed. Rows are evaluated
    independently, without deduplication or truncation, and empty input yields no rows.
    """
    rows = pages.select(struct("*").alias("row"), coalesce("url", lit("")).alias("url"))
    matched = look_up(
        rows, _best_mined_rules(rows.select("url"), mined_rules), ["url"], "left"
    )
    parsed = matched.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )

    mined_verdict = when(isnull("mined_rule"), ALLOW).otherwise(BLOCK)
    site_decisions = [
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted(site_rules, key=lambda rule: -len(rule.name))
    ]
    decision = coalesce(*site_decisions, array(lit(None), mined_verdict))
    classified = parsed.withColumns({"rule": decision[0], "verdict": decision[1]})

    result_cols = ["host", "path", "rule", "verdict", "mined_rule", "confidence"]
    passthrough_cols = [
        name for name in pages.columns if name.lower() not in result_cols
    ]
    return classified.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def _best_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    matches = _join_matching_rules(
        urls.withColumn("own", url_tokens(col("url"))), rules
    )
    rule = struct(
        "confidence", "support", array_join("tokens", " ").alias("mined_rule")
    )
    best_matches = matches.groupBy("url").agg(F.max(rule).alias("best"))
    return checkpoint(best_matches.select("url", "best.mined_rule", "best.confidence"))
