"""URL filtering with allow/block lists, falling back to association rules mined from labels.

FP-growth finds frequent token itemsets in blocked URLs. Each is evaluated on all labelled URLs and
kept as a rule if it meets the support and confidence thresholds and no shorter rule subsumes it.
URLs are matched to rules through an inverted index keyed on each rule's rarest token.
If URLs have too many tokens for FP-growth, an Apriori-style level-wise search is used instead.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    isnull,
    lit,
    lower,
    max_by,
    md5,
    min_by,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    translate,
    when,
)

from seriesforge.llm.skew import lookup_join
from seriesforge.session import create_local_df
from seriesforge.workspace import materialise, materialise_as_parquet

_RULES_SCHEMA = "anchor string, tokens array<string>, support double, confidence double"


class ListedRule(NamedTuple):
    """An "allow" or "block" rule matching a host (including subdomains) and a path prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for mining block rules.

    A rule must match a ``min_support`` fraction of blocked URLs, and at least ``min_count`` of
    them. At least a ``min_confidence`` fraction of the labelled URLs it matches must be blocked.
    FP-growth enumerates every subset of a frequent itemset, so level-wise search is used if any
    blocked URL has more than ``max_tokens`` candidate tokens. Both produce the same rules.
    """

    min_support: float = 0.01
    min_count: int = 3
    min_confidence: float = 0.9
    max_tokens: int = 10


def mine_block_rules(
    labelled_df: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine block rules from rows with a ``url`` and a boolean ``blocked`` label.

    Returns ``tokens``, ``support``, ``confidence`` and ``anchor``, the token a rule is indexed by.
    URLs are deduplicated and count as blocked if any of their rows is. Rows with a null in either
    input column are ignored. The result is empty if there are no blocked URLs.
    """
    by_url = labelled_df.select("url", "blocked").dropna().groupBy("url")
    examples = by_url.agg(
        F.max("blocked").alias("blocked"), _tokenize_url().alias("url_tokens")
    )
    examples = materialise_as_parquet(examples, "labelled-urls")
    blocked_count = examples.filter("blocked").count()
    min_support_count = max(
        settings.min_count, math.ceil(settings.min_support * blocked_count), 1
    )
    tokens_df = examples.select("url", "blocked", explode("url_tokens").alias("token"))
    frequent_tokens = materialise(
        _count_labels(tokens_df, "token").filter(col("blocks") >= min_support_count)
    )
    if frequent_tokens.isEmpty():
        return create_local_df(labelled_df.sparkSession, [], _RULES_SCHEMA)

    # Longer rules never need a token that is already a rule or that occurs in every allowed URL.
    excludes_some_allowed = _allowed_count() < examples.filter("NOT blocked").count()
    weak_tokens = frequent_tokens.filter(
        ~_meets_min_confidence(settings) & excludes_some_allowed
    )
    candidates = frequent_tokens.select(
        array("token").alias("tokens"), col("token").alias("anchor")
    )
    if not weak_tokens.isEmpty():
        itemsets = _with_anchor_token(
            _mine_frequent_itemsets(
                tokens_df, weak_tokens, min_support_count, settings
            ),
            weak_tokens,
        )
        candidates = materialise(candidates.unionByName(itemsets))
    # Many URLs differ only in their digits, so group by tokens and match each group once.
    basket_counts = _count_labels(examples, "url_tokens").withColumn(
        "url", col("url_tokens")
    )
    by_rule = _match_rules(basket_counts, candidates).groupBy("anchor", "tokens")
    rule_metrics = by_rule.agg(
        (F.sum("blocks") / blocked_count).alias("support"),
        (F.sum("blocks") / F.sum("count")).alias("confidence"),
    )
    rules = materialise(
        rule_metrics.filter(col("confidence") >= settings.min_confidence)
    )
    rules_as_urls = rules.select(
        col("tokens").alias("url"), col("tokens").alias("url_tokens")
    )
    redundant_rules = (
        _match_rules(rules_as_urls, rules)
        .filter("tokens <> url")
        .selectExpr("url AS tokens")
    )
    return materialise(
        rules.join(redundant_rules, "tokens", "left_anti").select(*rules.columns)
    )


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, listed ``rule``, ``mined_rule`` and ``verdict``.

    The host spans from the first "://" to "/", "?" or "#", with ASCII letters lower-cased. The path
    follows it, up to "?" or "#". Both are empty if the URL is null or has no "://".

    The longest matching listed rule takes precedence, with ties broken by longer host, then by
    "block". If none matches, the URL is blocked when a mined rule matches, and ``mined_rule`` holds
    the highest-confidence match. All rows are preserved. Listed rules are inlined in the query
    plan, so use at most a few hundred.
    """
    if any(rule.verdict not in ("allow", "block") for rule in listed_rules):
        raise ValueError('a listed verdict is "allow" or "block"')
    unlisted_urls = (
        _apply_listed_rules(pages.select("url"), listed_rules)
        .filter("listed IS NULL")
        .select("url")
    )
    matches = _match_rules(
        unlisted_urls.withColumn("url_tokens", _tokenize_url()), mined_rules
    )
    best_rule = max_by("tokens", struct("confidence", "support", "tokens")).alias(
        "mined_rule"
    )
    blocked_urls = materialise(
        matches.groupBy(md5("url").alias("url_key")).agg(best_rule)
    )

    keyed_df = pages.select(
        struct("*").alias("row"), "url", md5("url").alias("url_key")
    )
    with_partition_id = keyed_df.withColumn("partition", spark_partition_id())
    classified_df = _apply_listed_rules(
        lookup_join(
            with_partition_id, blocked_urls, ["url_key"], ["partition"], "left"
        ),
        listed_rules,
    )
    mined_verdict = when(isnull("mined_rule"), "allow").otherwise("block")
    row = (
        col("row")
        .withField("host", col("host"))
        .withField("path", col("path"))
        .withField("rule", col("listed.rule"))
        .withField("mined_rule", col("mined_rule"))
        .withField("verdict", coalesce("listed.verdict", mined_verdict))
    )
    return classified_df.select(row.alias("row")).select("row.*")


def url_host(url_col: str = "url") -> Column:
    """Extract the host from a URL, as described in ``classify_urls``."""
    host = regexp_extract(coalesce(url_col, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _path() -> Column:
    return regexp_extract(coalesce("url", lit("")), "://[^/?#]*([^?#]*)", 1)


def _tokenize_url() -> Column:
    """Split ``url`` into distinct lower-case alphabetic tokens, prefixed by their URL component."""
    query = regexp_extract(coalesce("url", lit("")), r"://[^?#]*\??([^#]*)", 1)

    def tokenize(prefix: str, component: Column) -> Column:
        words = regexp_extract_all(lower(component), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    token_arrays = (
        tokenize("host", url_host()),
        tokenize("path", _path()),
        tokenize("query", query),
    )
    return array_distinct(concat(*token_arrays))


def _apply_listed_rules(
    urls: DataFrame, listed_rules: Sequence[ListedRule]
) -> DataFrame:
    """Add ``host``, ``path`` and ``listed``, the top-priority matching rule and verdict or null."""

    def build_rule_expr(rule: ListedRule) -> Column:
        host = col("host")
        host_matches = (host == rule.host.lower()) | host.endswith(
            f".{rule.host.lower()}"
        )
        result = struct(lit(rule.host + rule.path), lit(rule.verdict))
        return when(host_matches & col("path").startswith(rule.path), result)

    ranked_rules = sorted(
        listed_rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)
    )
    best_match = coalesce(*map(build_rule_expr, reversed(ranked_rules)), lit(None))
    parsed_urls = urls.withColumns({"host": url_host(), "path": _path()})
    return parsed_urls.withColumn(
        "listed", best_match.cast("struct<rule: string, verdict: string>")
    )


def _mine_frequent_itemsets(
    tokens_df: DataFrame,
    weak_tokens: DataFrame,
    min_support_count: int,
    settings: MiningSettings,
) -> DataFrame:
    """Return frequent itemsets of low-confidence ``tokens``, including every multi-token rule."""
    filtered_tokens = lookup_join(
        tokens_df, weak_tokens.select("token"), ["token"], ["url"]
    )
    items = sort_array(collect_list("token")).alias("url_tokens")
    urls = filtered_tokens.groupBy("url", "blocked").agg(items)
    baskets = materialise(
        urls.filter("blocked").select(col("url_tokens").alias("items"))
    )
    num_baskets, max_basket_size = baskets.agg(count("*"), F.max(size("items"))).first()
    if max_basket_size > settings.max_tokens:
        return _mine_levelwise(
            materialise_as_parquet(_count_labels(urls, "url_tokens"), "baskets"),
            weak_tokens,
            min_support_count,
            settings,
        )

    model = FPGrowth(minSupport=(min_support_count - 0.5) / num_baskets).fit(baskets)
    return model.freqItemsets.filter("size(items) > 1").select(
        sort_array("items").alias("tokens")
    )


def _mine_levelwise(
    baskets: DataFrame,
    weak_tokens: DataFrame,
    min_support_count: int,
    settings: MiningSettings,
) -> DataFrame:
    """Extend frequent itemsets one token at a time and return those that reach minimum confidence.

    An itemset is pruned if it matches as many allowed URLs as one of its subsets: any extension
    would have at least the same confidence without the redundant token.
    """
    baskets = baskets.withColumn("url", col("url_tokens"))
    frontier = weak_tokens.select(
        array("token").alias("tokens"), _allowed_count().alias("allows")
    )
    confident_itemsets = frontier.select("tokens").limit(0)
    extension_tokens = F.filter(
        "url_tokens", lambda token: token > element_at("tokens", -1)
    )
    subsets = transform("grown", lambda token: array_remove("grown", token))
    while not frontier.isEmpty():
        matches = _match_rules(
            baskets, materialise(_with_anchor_token(frontier, weak_tokens))
        )
        extensions = matches.withColumn("token", explode(extension_tokens))
        itemset_counts = _sum_label_counts(
            extensions, array_append("tokens", col("token")).alias("grown")
        )
        frequent_itemsets = materialise(
            itemset_counts.filter(col("blocks") >= min_support_count)
        )
        subsets_df = frequent_itemsets.withColumn("tokens", explode(subsets))
        by_itemset = lookup_join(subsets_df, frontier, ["tokens"], ["grown"]).groupBy(
            *frequent_itemsets.columns
        )
        subset_counts = by_itemset.agg(
            count_if(col("allows") > _allowed_count()).alias("wider_parts")
        )
        candidates = subset_counts.filter(
            "wider_parts = size(grown)"
        ).withColumnRenamed("grown", "tokens")
        candidates = materialise(candidates)
        confident_itemsets = confident_itemsets.union(
            candidates.filter(_meets_min_confidence(settings)).select("tokens")
        )
        frontier = candidates.filter(~_meets_min_confidence(settings)).select(
            "tokens", _allowed_count().alias("allows")
        )
    return confident_itemsets


def _with_anchor_token(itemsets: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return each itemset's ``tokens``, with its rarest token as ``anchor``."""
    exploded_df = itemsets.withColumn("token", explode("tokens"))
    rarest_token = min_by("token", struct("count", "token")).alias("anchor")
    return (
        lookup_join(exploded_df, token_counts, ["token"], ["tokens"])
        .groupBy("tokens")
        .agg(rarest_token)
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to every rule whose tokens are a subset of its ``url_tokens``."""
    postings = urls.withColumn("anchor", explode("url_tokens"))
    candidate_pairs = lookup_join(postings, rules, ["anchor"], ["url"])
    return candidate_pairs.filter(size(array_except("tokens", "url_tokens")) == 0)


def _count_labels(labelled_df: DataFrame, *keys: str) -> DataFrame:
    counts = count("*").alias("count"), count_if("blocked").alias("blocks")
    return labelled_df.groupBy(*keys).agg(*counts)


def _sum_label_counts(label_counts: DataFrame, key: Column) -> DataFrame:
    return label_counts.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in ("count", "blocks"))
    )


def _allowed_count() -> Column:
    return col("count") - col("blocks")


def _meets_min_confidence(settings: MiningSettings) -> Column:
    return col("blocks") / col("count") >= settings.min_confidence
